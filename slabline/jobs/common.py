"""Helpers shared by the entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slabline.sources.tables import read_table


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_events")


def event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_files")


def session_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_lines")


def holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holidays")


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return the written table, read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
