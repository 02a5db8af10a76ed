"""How long orders wait: the chance that an open order ships soon, and how
many orders waited for fabrication beside it.

Both views turn an order's wait into its first and last day and count the
changes at these ends. Running sums over days then give the counts, so no
order is ever compared with another one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slabline.config import DEFAULT, ReportConfig
from slabline.functions.dates import parse_iso_day
from slabline.functions.text import event_day
from slabline.operators.lines import is_sample
from slabline.plans.orders import is_numbered, status_key
from slabline.sources.tables import written_once


def first_status_days(events: DataFrame, until: _dt.date | None = None, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """(orderNumber, stage, day): when each numbered, non-sample order first
    had a status, trimmed and in lower case, as logged ``until`` a day."""
    day = parse_iso_day(event_day("eventDate"))
    rows = events.where(is_numbered() & ~is_sample(cfg) & F.col("orderStatus").isNotNull()).select(
        "orderNumber", status_key().alias("stage"), day.alias("day"))
    known = F.col("day").isNotNull() if until is None else F.col("day") <= F.lit(until)
    return rows.where(known).groupBy("orderNumber", "stage").agg(F.min("day").alias("day"))


def _stages(events: DataFrame, until: _dt.date, cfg: ReportConfig) -> DataFrame:
    """Every stage of the accepted orders, with the days on which the next
    one started and the order was accepted, closed and shipped."""
    order = Window.partitionBy("orderNumber")
    first = lambda *names: F.min(F.when(F.col("stage").isin(*names), F.col("day"))).over(order)
    return first_status_days(events, until, cfg).select(
        "*", F.lead("day").over(order.orderBy("day", "stage")).alias("next_day"),
        first("accepted").alias("accepted"), first("shipped", "cancelled").alias("closed"), first("shipped").alias("shipped"),
    ).where(F.col("accepted").isNotNull())


def open_order_survival(
    events: DataFrame, today: _dt.date, horizons: tuple[int, ...] = (7, 14, 28), cfg: ReportConfig = DEFAULT
) -> DataFrame:
    """For each order open on ``today``, the share of earlier orders that
    shipped within each of ``horizons`` days after they had been as long in
    the same stage.

    Orders that never shipped stay in the count, so the shares are not
    biased towards quick ones; days too recent to know the outcome of the
    longest horizon are left out. ``cases`` tells how many orders a share
    rests on; without any it is NULL.
    """
    stages = written_once(_stages(events, today, cfg), "stages")
    now = stages.where(F.col("closed").isNull() & F.col("next_day").isNull()).select(
        "orderNumber", "stage", F.datediff(F.lit(today), "day").alias("days_in_stage"))

    # The days in a stage on which an order was open are low..high. It ships
    # within h days on those of them from ``shipped - h`` on.
    settled = F.lit(today - _dt.timedelta(days=max(horizons) - 1))
    high = F.datediff(F.least("next_day", "closed", settled), "day") - 1
    low = F.greatest(F.lit(0), F.datediff("accepted", "day"))
    spells = stages.select("stage", low.alias("low"), high.alias("high"), F.datediff("shipped", "day").alias("shipped_at")).where("low <= high")
    counted = {"cases": F.col("low")} | {f"within_{h}": F.greatest("low", F.col("shipped_at") - h) for h in horizons}
    here = lambda name, own: F.lit(1 if name == own else 0).alias(name)
    changes = []
    for name, begin in counted.items():
        inside = (begin <= F.col("high")) & (F.lit(name == "cases") | F.col("shipped_at").isNotNull())
        for at, sign in ((begin, 1), (F.col("high") + 1, -1)):
            changes.append(F.when(inside, F.struct(at.alias("days_in_stage"), *[(here(n, name) * sign).alias(n) for n in counted])))
    changes = spells.select("stage", F.explode(F.array_compact(F.array(*changes))).alias("c")).select("stage", "c.*")
    asked = now.select("stage", "days_in_stage", *[F.lit(0).alias(n) for n in counted]).distinct()
    so_far = Window.partitionBy("stage").orderBy("days_in_stage")
    table = changes.union(asked).groupBy("stage", "days_in_stage").agg(*[F.sum(n).alias(n) for n in counted]).select(
        "stage", "days_in_stage", *[F.sum(n).over(so_far).alias(n) for n in counted])
    return now.join(table, ["stage", "days_in_stage"]).select(
        "orderNumber", "stage", "days_in_stage", "cases",
        *[F.when(F.col("cases") > 0, F.col(f"within_{h}") / F.col("cases")).alias(f"ships_within_{h}") for h in horizons])


def _running(days: DataFrame, day: str, name: str) -> DataFrame:
    """(day, name): how many orders have a ``day`` up to each day."""
    counts = days.groupBy(F.col(day).alias("day")).agg(F.count("*").alias("n"))
    return counts.select("day", F.sum("n").over(Window.orderBy("day")).alias(name))


def _up_to(rows: DataFrame, day: str, counts: DataFrame, name: str) -> DataFrame:
    """Adds the running count at the latest counted day not after ``day``."""
    points = rows.select(F.col(day).alias("day")).distinct().join(counts, "day", "full")
    filled = points.select(F.col("day").alias(day), F.coalesce(
        F.last(name, ignorenulls=True).over(Window.orderBy("day")), F.lit(0)).alias(name))
    return rows.join(filled, day)


def _inside(cells: DataFrame) -> DataFrame:
    """For each (accepted_day, fabricated_day) how many orders were accepted
    later and fabricated earlier: running sums along both days, over a grid
    of the days that occur."""
    days = cells.select("accepted_day").union(cells.select("fabricated_day")).distinct().toDF("day")
    days = written_once(days.select("day", F.row_number().over(Window.orderBy("day")).cast("long").alias("i")), "days")
    numbered = cells.join(days.toDF("accepted_day", "x"), "accepted_day").join(days.toDF("fabricated_day", "y"), "fabricated_day")
    last = days.count()
    grid = cells.sparkSession.range(1, last).select(F.col("id").alias("x"), F.explode(F.sequence(F.col("id") + 1, F.lit(last))).alias("y"))
    grid = grid.join(numbered.select("x", "y", "n"), ["x", "y"], "left")
    sooner = grid.select("x", "y", F.sum("n").over(Window.partitionBy("x").orderBy("y").rowsBetween(
        Window.unboundedPreceding, -1)).alias("sooner"))
    both = sooner.select("x", "y", F.sum("sooner").over(Window.partitionBy("y").orderBy(F.desc("x")).rowsBetween(
        Window.unboundedPreceding, -1)).alias("overtaken_by"))
    return numbered.join(both, ["x", "y"]).select("accepted_day", "fabricated_day", F.coalesce("overtaken_by", F.lit(0)).alias("overtaken_by"))


def load_during_stage(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """For each fabricated order, how many other orders waited for
    fabrication on at least one of the same days, and how many of the
    fabricated ones came later and were done earlier.

    An order waits from its first accepted day to the day before it is
    fabricated, shipped or cancelled; one without such a day waits on."""
    status = lambda *names: F.min(F.when(F.col("stage").isin(*names), F.col("day")))
    waits = first_status_days(events, cfg=cfg).groupBy("orderNumber").agg(
        status("accepted").alias("accepted_day"), status("fabricated", "shipped", "cancelled").alias("end"),
        status("fabricated").alias("fabricated_day"),
    ).where(F.col("accepted_day").isNotNull() & (F.col("end").isNull() | (F.col("end") > F.col("accepted_day"))))
    waits = written_once(waits, "waits")
    done = waits.where(F.col("fabricated_day") == F.col("end"))

    # Of all that came before this order's end, those that ended by its
    # first day are no longer there.
    cells = done.groupBy("accepted_day", "fabricated_day").agg(F.count("*").alias("n"))
    loads = cells.withColumn("last_day", F.date_sub("fabricated_day", 1))
    loads = _up_to(loads, "last_day", _running(waits, "accepted_day", "came"), "came")
    loads = _up_to(loads, "accepted_day", _running(waits.where(F.col("end").isNotNull()), "end", "gone"), "gone")
    loads = loads.join(_inside(cells), ["accepted_day", "fabricated_day"])
    return done.join(loads, ["accepted_day", "fabricated_day"]).select(
        "orderNumber", "accepted_day", "fabricated_day",
        F.datediff("fabricated_day", "accepted_day").alias("waited_days"),
        (F.col("came") - F.col("gone") - 1).alias("orders_alongside"), "overtaken_by")
