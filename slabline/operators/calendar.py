"""Calendar grids and zero-filling.

The dense reports show every day of a fixed calendar times every status
times every value of one dimension, with 0 where nothing happened. The
grid's size is fixed by the calendar and the domain lists, never by the
data, so it is built in a single small partition and joined to the
aggregated totals, which are at most two rows per grid cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def date_range(spark: SparkSession, start: str, end: str, name: str = "eventDay") -> DataFrame:
    """One yyyy-MM-dd text per day from ``start`` to ``end``, both included,
    with its position ``day_pos`` (0-based)."""
    if start > end:
        raise ValueError(f"date range starts after it ends: {start} > {end}")
    days = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return spark.range(1).select(F.posexplode(days).alias("day_pos", "d")).select(
        F.col("d").cast("string").alias(name), "day_pos"
    )


def position_in(c: Column, values: Sequence[str]) -> Column:
    """0-based position of an exact value in a list, NULL when absent."""
    return (F.array_position(F.array(*[F.lit(v) for v in values]), c) - 1).cast("int")


def calendar_grid(
    spark: SparkSession,
    start: str,
    end: str,
    domains: Sequence[tuple[str, Sequence[str]]],
) -> DataFrame:
    """Every day of the calendar times every value of each domain, in list
    order, with the position columns ``day_pos`` and ``<name>_pos``."""
    grid = date_range(spark, start, end)
    for name, values in domains:
        arr = F.array(*[F.lit(v) for v in values])
        grid = grid.select("*", F.posexplode(arr).alias(f"{name}_pos", name))
    return grid


def densify(
    grid: DataFrame,
    totals: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    keep: Column | None = None,
) -> DataFrame:
    """Left join from the grid: totals outside the grid vanish, empty cells
    get 0 for every measure. A cell can match more than one total row.

    Totals whose keys meet the condition ``keep`` stay outside the grid too."""
    if keep is None:
        joined = grid.join(totals, list(keys), "left")
    else:
        marked = grid.withColumn("_on_grid", F.lit(True))
        joined = marked.join(totals, list(keys), "full").where(F.col("_on_grid").isNotNull() | keep).drop("_on_grid")
    return joined.withColumns(
        {m: F.coalesce(F.col(m), F.lit(0)).cast("long") for m in measures}
    )


def in_calendar_text(day: Column, start: str, end: str) -> Column:
    """Cheap range test on day text before aggregating; the grid join does
    the exact match."""
    return day.between(F.lit(start), F.lit(end))
