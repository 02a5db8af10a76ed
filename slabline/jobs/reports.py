"""Entry points of the dashboard reports.

Each published report writes, under its output folder, the rows it left
out as invalid (``quarantine/``, with the reason), the report itself
(``report/``) and, where the dashboard reads one, the feed file
(``<report>.json``), and returns the written report.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabline.config import DEFAULT, ReportConfig
from slabline.jobs.common import order_events, write_parquet
from slabline.plans import reports as R
from slabline.sources.feeds import feed_records, write_feed, write_json_array
from slabline.sources.files import exists
from slabline.sources.folders import output_dir
from slabline.sources.tables import open_partitions


def publish_report(
    spark: SparkSession,
    name: str,
    events: DataFrame,
    spec: R.ReportSpec,
    feed: str | None = None,
    cfg: ReportConfig = DEFAULT,
    out_dir: str | None = None,
) -> DataFrame:
    """Read the events once: the per-order totals and the rejected rows
    come from one aggregation, kept while both outputs are written."""
    out = output_dir(spark, out_dir, name)
    agg = R.totals_and_rejects(events, spec, cfg).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        R.rejected_rows(agg).write.mode("overwrite").parquet(f"{out}/quarantine")
        built = spec.build(R.valid_totals(agg, spec), spec.config(cfg))
        report = write_parquet(built, f"{out}/report")
    finally:
        agg.unpersist()
    if feed is not None:
        write_feed(report, feed, f"{out}/{name}.json", cfg)
    return report


def daily_orders_by_type(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Zero-filled type report on the 385-day calendar, with its feed."""
    return publish_report(
        spark, "daily_orders_by_type", order_events(spark, data_dir), R.TYPE_REPORT, "type", DEFAULT, out_dir,
    )


def daily_orders_by_region(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Zero-filled region report on the 385-day calendar, with its feed."""
    return publish_report(
        spark, "daily_orders_by_region", order_events(spark, data_dir), R.REGION_REPORT, "region", DEFAULT, out_dir,
    )


def daily_orders_by_lead_time(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Business-day lead-time report, with its feed."""
    return publish_report(
        spark, "daily_orders_by_lead_time", order_events(spark, data_dir), R.LEAD_REPORT, "lead", DEFAULT, out_dir,
    )


def daily_orders_by_lead_time_exclude_end(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Lead-time report counting reversed ranges over (installed, received]."""
    cfg = DEFAULT.with_options(reversed_range="exclude_end")
    return publish_report(
        spark, "daily_orders_by_lead_time_exclude_end", order_events(spark, data_dir),
        R.LEAD_REPORT, None, cfg, out_dir,
    )


def daily_orders_by_material(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Material report, with its feed."""
    return publish_report(
        spark, "daily_orders_by_material", order_events(spark, data_dir), R.MATERIAL_REPORT, "material", DEFAULT, out_dir,
    )


def complete_daily_by_type(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type report over complete records only, with its feed: all order-0
    rows first, each part in ascending key order."""
    name = "complete_daily_by_type"
    out = output_dir(spark, out_dir, name)
    report = publish_report(spark, name, order_events(spark, data_dir), R.COMPLETE_REPORT, None, DEFAULT, out)
    order = [F.col("orders") != 0, F.col("eventDay"), F.col("status"), F.col("type"), F.col("orders")]
    feed = feed_records(report, ["eventDay", "status", "type", "orders", "sqFt"], order)
    write_json_array(feed, f"{out}/{name}.json")
    return report


def daily_orders_by_type_merged(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type report with one row per calendar cell."""
    cfg = DEFAULT.with_options(unnumbered="merge")
    return publish_report(
        spark, "daily_orders_by_type_merged", order_events(spark, data_dir), R.TYPE_REPORT, None, cfg, out_dir,
    )


def daily_orders_by_region_merged(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Region report with one row per calendar cell."""
    cfg = DEFAULT.with_options(unnumbered="merge")
    return publish_report(
        spark, "daily_orders_by_region_merged", order_events(spark, data_dir), R.REGION_REPORT, None, cfg, out_dir,
    )


def daily_orders_by_status(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Zero-filled status report with the unnumbered share of square feet."""
    return publish_report(
        spark, "daily_orders_by_status", order_events(spark, data_dir), R.STATUS_REPORT, None, DEFAULT, out_dir,
    )


def daily_orders_by_type_and_region(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Zero-filled report per status, order type and region."""
    return publish_report(
        spark, "daily_orders_by_type_and_region", order_events(spark, data_dir),
        R.TYPE_REGION_REPORT, None, DEFAULT, out_dir,
    )


def order_totals_by_type(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Square feet per day, order, status and type over every row."""
    return publish_report(
        spark, "order_totals_by_type", order_events(spark, data_dir), R.ORDER_TOTALS_BY_TYPE, None, DEFAULT, out_dir,
    )


def order_totals_by_region(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Square feet per day, order, status and region over every row."""
    return publish_report(
        spark, "order_totals_by_region", order_events(spark, data_dir), R.ORDER_TOTALS_BY_REGION, None, DEFAULT, out_dir,
    )


def order_totals_by_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square feet per day, order, status and lower-cased material."""
    return R.order_totals_by_material(order_events(spark, data_dir))


def line_lead_times(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Calendar-day lead time of every valid row. One read of the events
    writes them as JSON Lines under ``rejected=false`` and the rows that
    cannot be read, with the reason, under ``rejected=true``; returns the
    written lead times."""
    out = output_dir(spark, out_dir, "line_lead_times")
    lines = R.judged_lines(order_events(spark, data_dir))
    with open_partitions(spark, 2):
        lines.withColumn("rejected", F.col("reason").isNotNull()).write.mode("overwrite").partitionBy("rejected").json(out)
    schema = lines.select(*R.LINE_COLUMNS).schema
    if not exists(spark, f"{out}/rejected=false"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(f"{out}/rejected=false")


def line_business_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business lead time of every row with readable days, both conventions."""
    return R.line_business_lead_times(order_events(spark, data_dir))


def lead_time_histogram_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled daily lead-time histogram per status."""
    return R.lead_time_histogram_dense(order_events(spark, data_dir))
