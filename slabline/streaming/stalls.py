"""Alerts for open orders that make no progress, from the stream of staged
event files.

An order makes progress when it gets a status that it never had. The job
keeps a log of these first arrivals, one row per order and status. Once files
have arrived later than an order's progress may wait, the log tells whether
it has stalled. Time is that of the files' arrival, so alerts are raised as
files of any order come in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slabline.config import DEFAULT, ReportConfig
from slabline.operators.lines import is_sample
from slabline.plans.orders import is_numbered, status_key
from slabline.sources.delimited import parse_event_lines
from slabline.streaming.jobs import _start, read_staged

_CLOSED = ("shipped", "cancelled")
_LOG = "orderNumber int, status string, day date, batch long"

#: Batches after which the log is written whole again, so that a batch reads
#: no more than these, however long the stream has run.
_WHOLE_EVERY = 100


def _arrived_day():
    return F.date_from_unix_date(F.floor(F.unix_seconds("arrived_at") / 86400).cast("int"))


def order_statuses(lines: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The statuses of numbered orders in staged lines, with the day on which
    each line arrived."""
    rows = parse_event_lines(lines, keep=("arrived_at",))
    return rows.where(is_numbered() & ~is_sample(cfg) & F.col("orderStatus").isNotNull()).select(
        "orderNumber", status_key().alias("status"), _arrived_day().alias("day"))


def stalled_orders(first_arrivals: DataFrame, days: int = 21) -> DataFrame:
    """One row per possible stall: an order without progress in the ``days``
    days after ``last_progress``, neither shipped nor cancelled. ``status`` is
    what it reached then. A stall is certain once files have arrived after its
    ``alert_day``."""
    order = Window.partitionBy("orderNumber").orderBy("day")
    progress = first_arrivals.repartition("orderNumber").groupBy("orderNumber", "day").agg(
        F.max("status").alias("status"), F.max(F.col("status").isin(*_CLOSED)).alias("closes"))
    progress = progress.select(
        "*", F.lead("day").over(order).alias("next"), F.max("closes").over(order).alias("closed"))
    alert_day = F.date_add("day", days)
    return progress.where(~F.col("closed") & (F.col("next").isNull() | (F.col("next") > alert_day))).select(
        "orderNumber", F.col("day").alias("last_progress"), "status", alert_day.alias("alert_day"))


def start_stalled_order_alerts(
    spark: SparkSession,
    staging_dir: str,
    out_dir: str,
    days: int = 21,
    available_now: bool = False,
    interval: str = "1 hour",
    files_per_batch: int = 50,
) -> StreamingQuery:
    """Write an alert for every stall under ``alerts/`` and the log of first
    arrivals under ``progress/``. Files must be staged in the order in which
    they arrived. A batch that is run again after a stop overwrites its own
    alerts and its own part of the log, so each stall is reported once."""
    log = f"{out_dir}/progress"

    def arrivals(first: int, last: int) -> DataFrame:
        if last < 0:
            return spark.createDataFrame([], _LOG)
        return spark.read.schema(_LOG).parquet(log).where(F.col("batch").between(first, last))

    def follow(batch: DataFrame, batch_id: int) -> None:
        whole = max(batch_id - 1, 0) // _WHOLE_EVERY * _WHOLE_EVERY
        known = arrivals(whole, batch_id - 1)
        before = known.agg(F.max("day")).first()[0]
        # A row without an order keeps the last day on which a file arrived.
        last = batch.agg(F.max(_arrived_day()).alias("day")).select(
            F.lit(None).cast("int").alias("orderNumber"), F.lit(None).cast("string").alias("status"), "day")
        seen = known.select("orderNumber", "status", "day", F.lit(False).alias("new")).union(
            order_statuses(batch).union(last).select("*", F.lit(True)))
        firsts = seen.groupBy("orderNumber", "status").agg(
            F.min("day").alias("first"), F.max("day").alias("last"), F.min("new").alias("new"))
        if batch_id % _WHOLE_EVERY:
            firsts = firsts.where(F.col("new") | F.col("orderNumber").isNull())
        firsts.select("orderNumber", "status", F.when(F.col("orderNumber").isNull(), F.col("last")).otherwise(
            F.col("first")).alias("day")).write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

        known = arrivals(batch_id if batch_id % _WHOLE_EVERY == 0 else whole, batch_id)
        until = known.agg(F.max("day")).first()[0]
        stalls = stalled_orders(known.where(F.col("orderNumber").isNotNull()), days).where(F.col("alert_day") < F.lit(until))
        if before is not None:  # earlier batches have reported the others
            stalls = stalls.where(F.col("alert_day") >= F.lit(before))
        stalls.write.mode("overwrite").parquet(f"{out_dir}/alerts/batch={batch_id}")

    return _start(
        read_staged(spark, staging_dir, files_per_batch).writeStream.foreachBatch(follow),
        f"{out_dir}/_checkpoint", available_now, interval)
