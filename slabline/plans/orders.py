"""Order lifecycle: status history, latest status, backlog, transitions,
cancellations, lateness and order sizes.

Everything here groups by order number first, which spreads evenly over
the cluster (the unnumbered order 0 and missing numbers are left out), and
then aggregates the per-order rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slabline.config import DEFAULT, ReportConfig
from slabline.functions.dates import event_time, installed_day, parse_iso_day
from slabline.functions.text import event_day, fold_case
from slabline.operators.calendar import calendar_grid
from slabline.operators.lines import REGION_LINES, aliased_type, is_sample, report_lines
from slabline.operators.series import running_total

def is_numbered():
    return F.col("orderNumber").isNotNull() & (F.col("orderNumber") != 0)


def _iso_event_day():
    return parse_iso_day(event_day("eventDate"))


def order_status_history(events: DataFrame) -> DataFrame:
    """Per order and status (as written): first and last event day, rows
    and distinct days."""
    day = _iso_event_day()
    rows = events.where(is_numbered() & F.col("orderStatus").isNotNull() & day.isNotNull()).select(
        "orderNumber", "orderStatus", day.alias("day")
    )
    return rows.groupBy("orderNumber", "orderStatus").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("day").cast("int").alias("days"),
    )


def order_latest_status(events: DataFrame) -> DataFrame:
    """Each order's latest status and time; ties at the latest time go to
    the greatest status text."""
    t = event_time("eventDate")
    rows = events.where(is_numbered() & F.col("orderStatus").isNotNull() & t.isNotNull()).select(
        "orderNumber", F.col("orderStatus").alias("status"), t.alias("t")
    )
    # Times are reduced per status first, so only an order's few statuses
    # are compared as pairs.
    per_status = rows.groupBy("orderNumber", "status").agg(F.max("t").alias("last"), F.min("t").alias("first"))
    agg = per_status.groupBy("orderNumber").agg(
        F.max(F.struct(F.col("last").alias("t"), "status")).alias("latest"),
        F.min("first").alias("first_time"),
        F.count(F.lit(1)).cast("int").alias("statuses"),
    )
    return agg.select(
        "orderNumber",
        F.col("latest.status").alias("latest_status"),
        F.col("latest.t").alias("latest_time"),
        "first_time",
        "statuses",
    )


def status_key():
    return F.lower(F.regexp_replace(F.col("orderStatus"), r"^\s+|\s+$", ""))


def _backlog(events: DataFrame, cfg: ReportConfig, by_region: bool) -> DataFrame:
    """Daily open orders, acceptances and closings, optionally per region
    (an order's least region text).

    Each order contributes +1 on its accepted day and -1 on its closing
    day; the backlog is the running sum of the daily changes, so only one
    row per day (and region) ever leaves the per-order aggregation."""
    day = _iso_event_day()
    st = status_key()
    rows = events.where(is_numbered() & ~is_sample(cfg) & day.isNotNull()).select(
        "orderNumber", day.alias("day"), st.alias("st"), "regionName"
    )
    # Days are reduced per region text first, so only an order's few texts
    # are compared.
    per_text = rows.groupBy("orderNumber", *(["regionName"] if by_region else [])).agg(
        F.min(F.when(F.col("st") == "accepted", F.col("day"))).alias("accepted_day"),
        F.min(F.when(F.col("st").isin("shipped", "cancelled"), F.col("day"))).alias("closed_day"),
    )
    per_order = (per_text.groupBy("orderNumber").agg(
        F.min("accepted_day").alias("accepted_day"), F.min("closed_day").alias("closed_day"), F.min("regionName").alias("region"),
    ) if by_region else per_text.withColumn("region", F.lit(None).cast("string"))).where(F.col("accepted_day").isNotNull())
    if by_region:
        per_order = per_order.where(F.col("region").isin(*cfg.regions))
    opens = F.col("closed_day").isNull() | (F.col("closed_day") > F.col("accepted_day"))
    changes = per_order.select(
        "region",
        F.explode(
            F.array(
                F.struct(
                    F.col("accepted_day").alias("day"),
                    F.when(opens, 1).otherwise(0).alias("delta"),
                    F.lit(1).alias("accepted"),
                    F.lit(0).alias("closed"),
                ),
                F.struct(
                    F.col("closed_day").alias("day"),
                    F.when(opens, -1).otherwise(0).alias("delta"),
                    F.lit(0).alias("accepted"),
                    F.lit(1).alias("closed"),
                ),
            )
        ).alias("c"),
    ).select("region", "c.*").where(F.col("day").isNotNull())
    # Changes before the calendar carry into its first day: their day is
    # clamped to the start for the running sum, but they are not counted as
    # that day's acceptances or closings.
    start = F.lit(cfg.calendar_start).cast("date")
    inside = F.col("day") >= start
    keys = ["region"] if by_region else []
    daily = (
        changes.where(F.col("day") <= F.lit(cfg.calendar_end).cast("date"))
        .groupBy(F.greatest(F.col("day"), start).alias("day"), *keys)
        .agg(
            F.sum("delta").alias("delta"),
            F.sum(F.when(inside, F.col("accepted")).otherwise(0)).alias("accepted"),
            F.sum(F.when(inside, F.col("closed")).otherwise(0)).alias("closed"),
        )
    )
    spark = events.sparkSession
    domains = [("region", cfg.regions)] if by_region else []
    calendar = calendar_grid(spark, cfg.calendar_start, cfg.calendar_end, domains).select(
        F.col("eventDay").cast("date").alias("day"), *keys
    )
    # Calendar-sized on both sides: the join and the running sum never see
    # more than one row per day and region.
    series = calendar.join(F.broadcast(daily), ["day", *keys], "left").select(
        "day",
        *keys,
        F.coalesce("delta", F.lit(0)).alias("delta"),
        F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
        F.coalesce("closed", F.lit(0)).cast("long").alias("closed"),
    )
    return series.select(
        "day",
        *keys,
        running_total(F.col("delta"), order_by="day", partition_by=keys).cast("long").alias("open_orders"),
        "accepted",
        "closed",
    )


def open_order_backlog(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per calendar day: orders accepted and not yet shipped or cancelled
    (status compared trimmed and in any case), with the day's acceptances
    and closings. An order closed before it was accepted is never open."""
    return _backlog(events, cfg, by_region=False)


def region_backlog_by_day(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The open-order backlog per listed region (an order's least region
    text), for per-branch capacity planning."""
    return _backlog(events, cfg, by_region=True).select(
        "day", "region", "open_orders", "accepted", "closed"
    )


def status_transition_counts(events: DataFrame) -> DataFrame:
    """Orders moving from each status to the next, statuses ordered by
    their first event time (ties by status text)."""
    t = event_time("eventDate")
    firsts = (
        events.where(is_numbered() & F.col("orderStatus").isNotNull() & t.isNotNull())
        .select("orderNumber", F.col("orderStatus").alias("status"), t.alias("t"))
        .groupBy("orderNumber", "status")
        .agg(F.min("t").alias("t"))
    )
    w = Window.partitionBy("orderNumber").orderBy("t", "status")
    pairs = firsts.select(
        F.col("status").alias("from_status"), F.lead("status").over(w).alias("to_status")
    ).where(F.col("to_status").isNotNull())
    return pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("orders"))


def cancellation_rate_by_type(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per month of an order's first event and order type: orders, how many
    of them were cancelled, and the share."""
    day = _iso_event_day()
    rows = events.where(
        is_numbered() & ~is_sample(cfg) & F.col("orderType").isNotNull() & day.isNotNull()
    ).select(
        "orderNumber",
        aliased_type(cfg).alias("type"),
        day.alias("day"),
        (F.col("orderStatus") == "Cancelled").alias("cancel"),
    )
    per_type = rows.groupBy("orderNumber", "type").agg(
        F.min("day").alias("first"), F.max(F.coalesce("cancel", F.lit(False))).alias("cancel")
    )
    w = Window.partitionBy("orderNumber")
    per_order = per_type.select(
        "type",
        F.min("first").over(w).alias("first"),
        F.max("cancel").over(w).alias("cancelled"),
    )
    out = per_order.groupBy(F.date_format("first", "yyyy-MM").alias("month"), "type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("cancelled").cast("long")).alias("cancelled"),
    )
    return out.select(
        "month", "type", "orders", "cancelled", (F.col("cancelled") / F.col("orders")).alias("rate")
    )


def late_installations(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Orders installed after their planned completion day."""
    inst = installed_day("installationDate")
    rows = events.where(
        is_numbered()
        & F.col("plannedCompletionDate").isNotNull()
        & inst.isNotNull()
        & (F.col("installationDate") != cfg.placeholder_date)
    ).select("orderNumber", "plannedCompletionDate", inst.alias("inst"))
    per_order = rows.groupBy("orderNumber").agg(
        F.min("plannedCompletionDate").alias("planned_day"), F.max("inst").alias("installed_day")
    )
    return per_order.select(
        "orderNumber",
        "planned_day",
        "installed_day",
        F.datediff("installed_day", "planned_day").cast("int").alias("days_late"),
    ).where(F.col("days_late") > 0)


# Size bands of an order's accepted square feet: label and lower bound.
SIZE_BANDS = (("<25", None), ("25-50", 25), ("50-100", 50), ("100-200", 100), ("200-500", 200), (">=500", 500))


def size_band(size):
    band = F.lit(SIZE_BANDS[0][0])
    for label, low in SIZE_BANDS[1:]:
        band = F.when(size >= low, F.lit(label)).otherwise(band)
    return band


def order_size_distribution(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Orders per region and size band of accepted square feet."""
    lines = report_lines(events, REGION_LINES, cfg, {"region": F.col("regionName")}).where(
        (F.col("status") == "Accepted") & (F.col("orderNumber") != 0) & F.col("region").isNotNull()
    )
    sizes = lines.groupBy("region", "orderNumber").agg(F.sum("sqft").alias("size"))
    return sizes.groupBy("region", size_band(F.col("size")).alias("band")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("size").alias("sqFt")
    )


__all__ = [
    "order_status_history",
    "order_latest_status",
    "open_order_backlog",
    "status_transition_counts",
    "cancellation_rate_by_type",
    "late_installations",
    "order_size_distribution",
]


def order_cycle_times(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Days from an order's first Accepted row to its first Shipped row,
    per region and month of acceptance: orders shipped, mean, least and
    greatest days, and orders shipped within a week.

    Numbered, non-sample orders with a real event day; statuses exact.
    An order's region is its least region text; orders shipped before
    they were accepted are left out."""
    day = _iso_event_day()
    rows = events.where(is_numbered() & ~is_sample(cfg) & day.isNotNull()).select(
        "orderNumber", "regionName", "orderStatus", day.alias("day")
    )
    per_region = rows.groupBy("orderNumber", "regionName").agg(
        F.min(F.when(F.col("orderStatus") == "Accepted", F.col("day"))).alias("accepted"),
        F.min(F.when(F.col("orderStatus") == "Shipped", F.col("day"))).alias("shipped"),
    )
    per_order = per_region.groupBy("orderNumber").agg(
        F.min("accepted").alias("accepted"), F.min("shipped").alias("shipped"), F.min("regionName").alias("region")
    )
    cycles = per_order.where(
        F.col("region").isNotNull() & (F.col("shipped") >= F.col("accepted"))
    ).select(
        "region",
        F.date_format("accepted", "yyyy-MM").alias("month"),
        F.datediff("shipped", "accepted").alias("days"),
    )
    return cycles.groupBy("month", "region").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("days").alias("avg_days"),
        F.min("days").cast("int").alias("min_days"),
        F.max("days").cast("int").alias("max_days"),
        F.count(F.when(F.col("days") <= 7, F.lit(1))).alias("within_week"),
    )


def rework_rate_by_material(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per lower-cased material: numbered, non-sample orders with a line of
    that material, how many of them log a Rework or Remake line (type in
    any case, untrimmed), and the share. An order with several materials
    counts under each."""
    rows = events.where(is_numbered() & ~is_sample(cfg) & F.col("material").isNotNull() & (F.col("material") != "")).select(
        "orderNumber",
        fold_case("material").alias("material"),
        F.lower(F.col("orderType")).isin("rework", "remake").alias("rework"),
    )
    per_pair = rows.groupBy("orderNumber", "material").agg(F.max(F.coalesce("rework", F.lit(False))).alias("rework"))
    in_order = F.max("rework").over(Window.partitionBy("orderNumber"))
    out = per_pair.select("material", in_order.alias("rework")).groupBy("material").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("rework").cast("long")).alias("reworked")
    )
    return out.select("material", "orders", "reworked", (F.col("reworked") / F.col("orders")).alias("rate"))
