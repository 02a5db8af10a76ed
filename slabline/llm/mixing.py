"""Mixing sources to target weights by systematic sampling.

Every source gets a target size from its weight. Within a source each
document is expected as often as the target is larger than the source; the
running total of these expectations plus one random offset says how many
copies a document gets: one for each whole number the total passes.
Documents are taken in order of size, so the copies' sizes add up to nearly
the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

#: Documents of a source are numbered in buckets of similar size, each dealt
#: into this many parts, so that no task numbers a whole source.
BUCKET_PARTS = 64
BUCKETS_PER_DOUBLING = 32


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Targets from one row per source (source, source_size).

    The weights repeat over the sources in code point order, null last. The
    targets add up to ``share`` times all sizes (``most`` times at most); a
    target stops at ``most`` times its source's size and the excess goes to
    the other sources by weight. Sources are few, so one task orders them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    number = F.row_number().over(by_name) - 1
    weighted = (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), number % len(weights) + 1))
        .withColumn("stop", F.col("source_size") * float(most))
        .withColumn("total", F.sum("source_size").over(everything) * float(min(share, most)))
    )
    # level: a source's target is weight x level unless it stops before
    by_stop = Window.partitionBy(F.lit(0)).orderBy(F.col("stop") / F.col("weight"), F.col("source").asc_nulls_last())
    stopped = F.coalesce(F.sum("stop").over(by_stop.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_stop.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.withColumn("level", (F.col("total") - stopped) / rest)
    reached = F.when(F.col("level") * F.col("weight") <= F.col("stop"), F.col("level"))
    level = F.max(reached).over(everything)  # levels fall after the first that is reached
    return levels.select(
        "source", "source_size",
        F.least("stop", F.coalesce(level * F.col("weight"), F.col("stop"))).alias("target"),
    )


def mixture(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
            weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2, seed: int = 0) -> DataFrame:
    """Per document: doc_id, size (its words), source, source_size, target
    (its source's), copies and taken (copies x size).

    Null texts have no words. Null is a source of its own. A source without
    words has the target 0 and gives no copies. Ids are unique; the result
    depends on them, the sizes and the seed only, so reruns agree.
    """
    sized = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).select(
        "*",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
        F.floor(F.log2(F.col("size") + 1.0) * BUCKETS_PER_DOUBLING).cast("int").alias("bucket"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BUCKET_PARTS)).cast("int").alias("part"),
    )
    place = ["source_key", "bucket", "part"]
    counts = sized.groupBy(*place).agg(
        F.first("source").alias("source"), F.count("*").alias("n"), F.sum("size").alias("words"))
    targets = source_targets(
        counts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most
    ).withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    earlier = Window.partitionBy("source_key").orderBy("bucket", "part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(*place, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")).join(
        targets.drop("source"), "source_key")
    number = F.row_number().over(Window.partitionBy(*place).orderBy("size", "doc_id"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # a multiple of 2**-20, so that whole rates give whole copies
    offset = F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    passed = lambda n: F.floor(rate * n + offset)
    placed = sized.withColumn("number", number).join(before, place).withColumn("end", F.col("before") + F.col("number"))
    return placed.withColumn("copies", passed(F.col("end")) - passed(F.col("end") - 1)).select(
        "doc_id", "size", "source", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mixed corpus: each document as often as the mixture takes it,
    with all its columns and the number of the copy, from 1, in a column
    ``copy``. If the table has one, underscores are added to the name."""
    taken = mixture(docs, id_col, text_col, source_col, **options).where("copies > 0").select(
        F.col("doc_id").alias("_taken"), F.col("copies").cast("int").alias("_copies"))
    rows = docs.join(taken, docs[id_col] == taken["_taken"])
    name, taken_names = "copy", {c.lower() for c in docs.columns}
    while name in taken_names:
        name += "_"
    return rows.select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), "_copies")).alias(name))
