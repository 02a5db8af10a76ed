"""Catalog tables over staged files, and reading a folder of tables.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet``. The event table itself can also be declared in the
catalog over a folder of pipe-delimited text, as the staging system
delivers it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from slabline.schema import EVENT_FIELDS
from slabline.sources.delimited import parse_event_lines
from slabline.sources.folders import shared_path


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared storage and read back,
    for rows that several jobs read."""
    path = shared_path(df.sparkSession, "intermediate", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def open_partitions(spark: SparkSession, files: int) -> Iterator[None]:
    """Partitioned writes inside this block keep up to ``files`` files open in
    each task, so that a task holds no rows back to sort them by partition.
    Only rows of partitions beyond that number are still sorted."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, files)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A whole catalog table."""
    return spark.table(name)


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def register_text_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Declare a text table of raw lines over ``location`` if it is absent,
    and a view ``<name>_rows`` that parses the lines into the 15 typed
    event columns. Returns the parsed rows."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(name)} (value STRING) USING text "
        f"OPTIONS (lineSep '\\n') LOCATION '{location}'"
    )
    rows = parse_event_lines(spark.table(name))
    rows.createOrReplaceTempView(f"{name}_rows".replace(".", "_"))
    return rows


def refresh_table(spark: SparkSession, name: str) -> None:
    """Make files that arrived since the table was read visible."""
    spark.catalog.refreshTable(name)


EVENT_DDL = ", ".join(
    f"`{n}` {t.simpleString()}" for n, t in EVENT_FIELDS
)
