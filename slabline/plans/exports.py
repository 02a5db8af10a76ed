"""Exporting the event table as Parquet partitioned by event month, so a
report over some months reads only those folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slabline.functions.dates import parse_iso_day
from slabline.functions.text import event_day
from slabline.schema import EVENT_COLUMNS, EVENT_FIELDS
from slabline.sources.tables import open_partitions

UNKNOWN_MONTH = "__unknown__"
#: Months that a task writes side by side.
OPEN_MONTHS = 24


def event_month() -> F.Column:
    """yyyy-MM of a real event day, else ``__unknown__``."""
    day = parse_iso_day(event_day("eventDate"))
    return F.when(day.isNotNull(), F.substring("eventDate", 1, 7)).otherwise(F.lit(UNKNOWN_MONTH))


def with_event_month(events: DataFrame) -> DataFrame:
    return events.select(event_month().alias("event_month"), *[F.col(c) for c in EVENT_COLUMNS])


def export_by_month(events: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the events partitioned by event month.

    No shuffle and no sort: each task writes the months its input split
    holds side by side. The events arrive mostly in time order, so a split
    holds few months.
    """
    with open_partitions(events.sparkSession, OPEN_MONTHS):
        with_event_month(events).write.mode("overwrite").partitionBy("event_month").parquet(path)


EXPORT_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in EVENT_FIELDS] + [T.StructField("event_month", T.StringType(), True)]
)


def read_export(spark: SparkSession, path: str, months: list[str] | None = None) -> DataFrame:
    """The exported rows, month first; ``months`` prunes the folders read."""
    df = spark.read.schema(EXPORT_SCHEMA).parquet(path)
    if months is not None:
        df = df.where(F.col("event_month").isin(*months))
    return df.select("event_month", *EVENT_COLUMNS)
