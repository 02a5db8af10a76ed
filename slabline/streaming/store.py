"""A stored type report that new event lines are merged into.

The store keeps three tables under its folder:

* ``totals/``  square feet per source, day, status, type and order,
  partitioned by event day. A merge reads only the days its lines touch
  (partition pruning), drops the rows of the sources it brings, adds their
  new rows and replaces just those day partitions; merging the same source
  again therefore changes nothing.
* ``cells/``   the report's cells, partitioned by event day, recomputed for
  the touched days from the same rows.
* ``merged/``  the sources merged so far, for skipping them next time.

A merge's new day partitions are first written to a staging table of its
own (so the overwrite never reads the folder it replaces), then moved into
place by a dynamic partition overwrite. Each step is idempotent, so a merge
stopped at any point and run again ends in the same state, and every
source counts exactly once.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slabline.config import DEFAULT, ReportConfig
from slabline.functions.dates import parse_iso_day
from slabline.operators.aggregation import count_orders
from slabline.operators.calendar import calendar_grid, densify, in_calendar_text
from slabline.operators.lines import TYPE_LINES, report_lines
from slabline.sources import files

BASE_SOURCE = "__base__"

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("orderNumber", T.IntegerType()),
        T.StructField("Sqrft", T.LongType()),
        T.StructField("eventDay", T.StringType()),
    ]
)
CELLS_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("unnumbered", T.BooleanType()),
        T.StructField("orders", T.LongType()),
        T.StructField("sqFt", T.LongType()),
        T.StructField("eventDay", T.StringType()),
    ]
)
MERGED_SCHEMA = T.StructType(
    [T.StructField("source", T.StringType()), T.StructField("merged_at", T.TimestampType())]
)


class TypeReportStore:
    """The daily type report kept current under ``root``."""

    def __init__(self, spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT):
        self.spark = spark
        self.root = root.rstrip("/")
        self.cfg = cfg

    @property
    def totals_path(self) -> str:
        return f"{self.root}/totals"

    @property
    def cells_path(self) -> str:
        return f"{self.root}/cells"

    @property
    def merged_path(self) -> str:
        return f"{self.root}/merged"

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        if not files.exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def totals(self) -> DataFrame:
        return self._read(self.totals_path, TOTALS_SCHEMA)

    def cells(self) -> DataFrame:
        return self._read(self.cells_path, CELLS_SCHEMA)

    def merged_sources(self) -> DataFrame:
        return self._read(self.merged_path, MERGED_SCHEMA).select("source").distinct()

    def merge(self, rows: DataFrame, source: str = "file_name", sources: DataFrame | None = None) -> None:
        """Merge event rows (the 15 event columns plus a ``source`` column
        naming where each row came from) into the store.

        ``sources`` lists the rows' sources once each, in a column ``source``,
        if the caller can find them without parsing the rows again."""
        cfg = self.cfg
        lines = report_lines(rows, TYPE_LINES, cfg, {"source": F.col(source)}).where(
            in_calendar_text(F.col("eventDay"), cfg.calendar_start, cfg.calendar_end)
            & F.col("status").isin(*cfg.statuses)
            & F.col("dimension").isin(*cfg.order_types)
            & parse_iso_day("eventDay").isNotNull()
        )
        partial = (
            lines.groupBy("source", "eventDay", "status", "dimension", "orderNumber")
            .agg(F.sum("sqft").alias("Sqrft"))
            .select(*[f.name for f in TOTALS_SCHEMA.fields])
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        if sources is None:
            sources = rows.select(F.col(source).alias("source")).distinct()
        incoming = sources.persist(StorageLevel.MEMORY_AND_DISK)
        staging = f"{self.root}/_merging/{uuid.uuid4().hex}"
        try:
            # Touched days: real days of the calendar, so few enough to broadcast.
            touched = F.broadcast(partial.select("eventDay").distinct())
            kept = (
                self.totals()
                .join(touched, "eventDay", "left_semi")
                .join(incoming, "source", "left_anti")
                .select(*[f.name for f in TOTALS_SCHEMA.fields])
            )
            kept.unionByName(partial).write.mode("overwrite").parquet(staging)
            new_rows = self.spark.read.schema(TOTALS_SCHEMA).parquet(staging)
            self._replace_days(new_rows.hint("rebalance", "eventDay"), self.totals_path)
            # A day has few cells, but its folder takes time: all tasks share the days.
            tasks = self.spark.sparkContext.defaultParallelism
            self._replace_days(self._cells_of(new_rows).repartition(tasks, "eventDay"), self.cells_path)
            incoming.withColumn("merged_at", F.current_timestamp()).write.mode("append").parquet(self.merged_path)
        finally:
            partial.unpersist()
            incoming.unpersist()
            files.delete(self.spark, staging)

    @staticmethod
    def _replace_days(df: DataFrame, path: str) -> None:
        """Overwrite the day partitions present in ``df``, keep the rest.

        The rows come gathered by day, so that a day has few files. For the
        totals a rebalance does this: a day too large for one task is split."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("eventDay")
            .parquet(path)
        )

    def _cells_of(self, totals: DataFrame) -> DataFrame:
        per_order = totals.groupBy("eventDay", "status", "dimension", "orderNumber").agg(
            F.sum("Sqrft").alias("Sqrft")
        )
        cells = count_orders(
            per_order,
            ("eventDay", "status", "dimension"),
            zero_is_order=False,
            separate_zero=self.cfg.unnumbered == "separate",
        )
        return cells.select(*[f.name for f in CELLS_SCHEMA.fields])

    def report(self) -> DataFrame:
        """The stored report: every grid cell, zero-filled."""
        cfg = self.cfg
        domains = [("status", cfg.statuses), ("dimension", cfg.order_types)]
        grid = calendar_grid(self.spark, cfg.calendar_start, cfg.calendar_end, domains)
        dense = densify(
            grid, self.cells(), ("eventDay", "status", "dimension"), ["orders", "sqFt"]
        )
        return dense.select(
            "eventDay", "status", F.col("dimension").alias("type"), "orders", "sqFt"
        )
