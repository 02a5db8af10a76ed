"""Values that are computed once for each row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_values(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Add columns that are computed once per row, however often they are
    used. Plain columns are computed again in every filter on them, because
    filters move below the projection; they stay above a generated row."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in values.items()]))))
