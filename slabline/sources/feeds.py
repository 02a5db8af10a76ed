"""Dashboard feeds: one compact JSON array of records per report.

The records are sorted by range and written in parallel as parts of the
array's text. The file system then joins the parts into the named file, so a
feed of any size fits.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slabline.config import DEFAULT, ReportConfig
from slabline.operators.calendar import position_in
from slabline.sources import files


def dense_feed_order(dimension: str, values: Sequence[str], cfg: ReportConfig = DEFAULT) -> list[Column]:
    """Day, then status and dimension in list order, then the orders-0 row
    first within a cell."""
    return [
        F.col("eventDay"),
        position_in(F.col("status"), cfg.statuses),
        position_in(F.col(dimension), values),
        F.col("orders"),
    ]


def sparse_feed_order(dimension: str) -> list[Column]:
    """Ascending day, status and dimension."""
    return [F.col("eventDay"), F.col("status"), F.col(dimension)]


REPORT_COLUMNS = ("eventDay", "status", "{dim}", "orders", "sqFt")


def feed_records(report: DataFrame, columns: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The records of ``columns`` as compact JSON objects, one per row, in
    the feed's order."""
    return report.sort(*order).select(F.to_json(F.struct(*columns)).alias("record"))


def report_feed(report: DataFrame, kind: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The feed records of a type, region, lead or material report."""
    dim = {"type": "type", "region": "region", "lead": "leadTime", "material": "material"}[kind]
    if kind == "type":
        order = dense_feed_order(dim, cfg.order_types, cfg)
    elif kind == "region":
        order = dense_feed_order(dim, cfg.regions, cfg)
    else:
        order = sparse_feed_order(dim)
    columns = [c.format(dim=dim) for c in REPORT_COLUMNS]
    return feed_records(report, columns, order)


def write_json_array(records: DataFrame, path: str) -> str:
    """Overwrite ``path`` with the records as one JSON array and a newline.

    The tasks write the array's text, brackets and commas included: all
    records end in a brace, which separates the lines of the parts, and the
    very first row has number 0."""
    spark = records.sparkSession
    staging = f"{path.rstrip('/')}.writing-{uuid.uuid4().hex}"
    before = F.when(F.monotonically_increasing_id() == 0, "[").otherwise(",")
    text = F.concat(before, F.expr("left(record, length(record) - 1)"))
    records.select(text.alias("value")).write.option("lineSep", "}").text(f"{staging}/parts")
    parts = files.list_files(spark, f"{staging}/parts", ".txt")
    if parts:
        feed = files.join_files(spark, parts, end="]\n", first="[")
    else:
        feed = files.write_short_text(spark, f"{staging}/empty", "[]\n")
    files.move_into_place(spark, feed, path)
    files.delete(spark, staging)
    return path


def write_feed(report: DataFrame, kind: str, path: str, cfg: ReportConfig = DEFAULT) -> str:
    """Overwrite ``path`` with the report's feed: one array and a newline."""
    return write_json_array(report_feed(report, kind, cfg), path)


def write_report_feeds(views: dict[str, DataFrame], folder: str, cfg: ReportConfig = DEFAULT) -> dict[str, str]:
    """Overwrite ``<folder>/<kind>.json`` with the feed of each report view
    (kind: type, region, lead or material)."""
    return {kind: write_feed(view, kind, f"{folder}/{kind}.json", cfg) for kind, view in views.items()}
