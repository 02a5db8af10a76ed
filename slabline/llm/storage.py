"""Intermediate tables that survive the loss of an executor.

Steps that are read more than once, or that end an iteration, are written
as Parquet under the cluster's shared folder and read back, which also cuts
their lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from slabline.sources.folders import shared_path


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of the shared storage that nothing uses yet."""
    return shared_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str, *parts: str) -> DataFrame:
    """``df`` written to a new folder of the shared storage and read back.
    Rows lie apart by the columns ``parts``, so that a filter on them reads
    no others."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.partitionBy(*parts).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
