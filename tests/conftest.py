import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from slabline.schema import EVENT_SCHEMA


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("slabline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="slabline-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)


def events_from_rows(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


# Sixteen made-up order-event lines covering the report rules: one order on
# several lines, truncation before summing, aliases, samples, placeholder
# dates, missing and zero order numbers, empty quantity and material,
# reversed dates, days at and beyond the calendar's end and a NULL type.
GOLDEN = """\
2017-03-01 08:00:00|Acme|C1|101|10.9|Granite|G1|slab|3cm|Accepted|Production|2017-03-06|2017-03-01 07:00:00|2017-03-03|Austin
2017-03-01 09:00:00|Acme|C1|101|5.9|GRANITE|G1|slab|3cm|Accepted|Production|2017-03-06|2017-03-01 07:00:00|2017-03-03|Austin
2017-03-01 10:00:00|Acme|C1|101|2|Quartz|Q1|slab|2cm|Accepted|Production|2017-03-06|2017-03-01 07:00:00|2017-03-03|Austin
2017-03-01 11:00:00|Birch|C2|102|20|Granite|G1|slab|3cm|Accepted|Model|2017-03-06|2017-03-01 07:00:00|2017-03-03|Dallas
2017-03-01 12:00:00|Birch|C2|103|7|Quartz|Q1|slab|2cm|Accepted|PULL OFF SHELF|1900-01-01|2017-03-01 07:00:00||Dallas
2017-03-01 13:00:00|Birch|C2|104|99|Granite|G1|slab|3cm|Accepted|SAMPLE|2017-03-06|2017-03-01 07:00:00||Dallas
2017-03-01 14:00:00|Acme|C1||4|Granite|G1|slab|3cm|Accepted|Production|2017-03-06|2017-03-01 07:00:00||Austin
2017-03-01 15:00:00|Acme|C1|0|3|Granite|G1|slab|3cm|Accepted|Production|2017-03-06|2017-03-01 07:00:00||Austin
2017-07-05 08:00:00|Cedar|C3|105|30|||||Shipped|Rework|2017-07-05|2017-06-30 07:00:00||Houston
2017-07-05 09:00:00|Cedar|C3|106|-3.9|Marble|M1|slab|2cm|Cancelled|Remake|2017-07-05|2017-07-05 07:00:00||San Antonio
2017-07-05 10:00:00|Cedar|C3|107|8|Marble|M1|slab|2cm|On Hold|Production|2017-07-06|2017-07-05 07:00:00||Austin
2017-07-05 11:00:00|Cedar|C3|108|6|Marble|M1|slab|2cm|Fabricated|production|2017-07-08|2017-07-10 07:00:00||El Paso
2018-01-20 08:00:00|Dune|C4|109|11|Quartz|Q1|slab|2cm|Shipped|Color Match|2018-01-02|2017-12-29 07:00:00||Houston
2018-01-21 08:00:00|Dune|C4|110|12|Quartz|Q1|slab|2cm|Shipped|Production|2018-01-22|2018-01-19 07:00:00||Houston
2017-03-02 08:00:00|Acme|C1|111||||||Accepted|Rework|1900-01-01|2017-03-02 07:00:00||Austin
2017-03-03 08:00:00|Acme|C1|112|5|Quartz|Q1|slab|2cm|Accepted|\\N|2017-03-03|2017-03-03 07:00:00||Dallas
"""


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
