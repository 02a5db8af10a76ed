"""The shared output folder.

Jobs write their tables, feeds and streaming checkpoints under the folder
the cluster names in ``spark.checkpoint.dir``: a location every executor
and the Spark driver can reach, never a machine-local temporary folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, from the session's checkpoint setting."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for job outputs"
        )
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_root(spark), "slabline", *parts])


def output_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """``out_dir`` when given, else the job's folder in the shared root."""
    return out_dir.rstrip("/") if out_dir else shared_path(spark, job)
