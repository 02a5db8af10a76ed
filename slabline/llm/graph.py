"""Connected components of an edge table, by alternating star operations.

Each round links every node's larger neighbours to its least neighbour and
then its smaller neighbours to the least of them, until the edges form
stars around each component's least node. Minima are combined before the
shuffle, so a node with very many neighbours needs no large task, and no
round makes more edges than it was given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slabline.llm.storage import stored


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node a to the smaller node b."""
    return (
        edges.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    larger = edges.select(F.col("b").alias("a"), F.col("a").alias("larger"))
    return _downward(larger.join(least, "a").select(F.col("larger").alias("a"), F.col("least").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    linked = edges.join(least, "a")
    return _downward(
        linked.select(F.col("b").alias("a"), F.col("least").alias("b"))
        .union(least.select("a", F.col("least").alias("b")))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected edges (a, b) that
    has a neighbour; the component is its least node. Repeated edges and
    loops are ignored; without edges the result is empty."""
    edges = stored(_downward(edges.select("a", "b")), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("a").cast("double"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        edges = stored(_small_star(_large_star(edges)), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
