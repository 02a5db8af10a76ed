"""Merging newly staged event files into a stored daily type report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabline.config import DEFAULT, ReportConfig
from slabline.plans.staging import parsed_event_lines
from slabline.schema import EVENT_COLUMNS
from slabline.streaming.store import BASE_SOURCE, TypeReportStore


def upsert_daily_type_totals(
    spark: SparkSession,
    events: DataFrame,
    staged_lines: DataFrame,
    store_dir: str,
    cfg: ReportConfig = DEFAULT,
) -> DataFrame:
    """Merge the base event table (once) and every staged file not merged
    yet into the store at ``store_dir``; return the stored report.

    Each staged file is its own source: its totals replace only its own
    partition and its days are recomputed, so a file merged twice, or a
    merge stopped part way and run again, counts once.
    """
    store = TypeReportStore(spark, store_dir, cfg)
    merged = store.merged_sources()
    if merged.where(F.col("source") == BASE_SOURCE).isEmpty():
        store.merge(
            events.select(*EVENT_COLUMNS, F.lit(BASE_SOURCE).alias("file_name")),
            sources=events.limit(1).select(F.lit(BASE_SOURCE).alias("source")),
        )
    new_lines = staged_lines.join(
        merged.withColumnRenamed("source", "file_name"), "file_name", "left_anti"
    )
    if not new_lines.isEmpty():
        new_files = new_lines.select(F.col("file_name").alias("source")).distinct()
        store.merge(parsed_event_lines(new_lines), sources=new_files)
    return store.report()
