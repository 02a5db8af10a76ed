"""Builders entered under several spellings.

Names are compared by the runs of three characters they share. Names that
differ only in case, quotes and spacing are compared once, as one text, and
texts are paired only where they share one of their rarest runs: two texts
that are similar enough cannot differ in all of these. No name is compared
with all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slabline.sources.tables import written_once

#: Least similarity of two spellings of one name, in fifths.
FIFTHS = 4


def name_text(name):
    """A name in lower case, with one space for each run of characters other
    than letters and digits, and one at each end."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", " ")), F.lit(" "))


def _pieces(text):
    """The distinct runs of three characters of a text."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(text) - 2), lambda i: F.substring(text, i, F.lit(3))))


def _similar_texts(texts: DataFrame) -> DataFrame:
    """(text_a, text_b, similarity) for all texts that are similar enough,
    each with itself too; texts has distinct rows (text, pieces)."""
    pieces = texts.select("text", F.size("pieces").alias("n"), F.explode("pieces").alias("piece"))
    rarity = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("texts"))
    marks = pieces.join(rarity, "piece").groupBy("text", "n").agg(F.collect_list(F.struct("texts", "piece")).alias("all"))
    enough = F.col("n") - F.ceil(F.col("n") * FIFTHS / 5).cast("int") + 1
    marks = marks.select("text", "n", F.explode(F.slice(F.array_sort("all"), F.lit(1), enough)).alias("mark"))
    a = marks.select(F.col("text").alias("text_a"), F.col("n").alias("n_a"), F.col("mark.piece").alias("piece"))
    b = marks.select(F.col("text").alias("text_b"), F.col("n").alias("n_b"), F.col("mark.piece").alias("piece"))
    close = 5 * F.least("n_a", "n_b") >= FIFTHS * F.greatest("n_a", "n_b")
    pairs = a.join(b, "piece").where((F.col("text_a") <= F.col("text_b")) & close).select("text_a", "text_b").distinct()
    both = pairs.join(texts.toDF("text_a", "pieces_a"), "text_a").join(texts.toDF("text_b", "pieces_b"), "text_b").select(
        "text_a", "text_b", F.size(F.array_intersect("pieces_a", "pieces_b")).alias("shared"),
        (F.size("pieces_a") + F.size("pieces_b")).alias("sum"))
    either = F.col("sum") - F.col("shared")
    return both.where(5 * F.col("shared") >= FIFTHS * either).select(
        "text_a", "text_b", (F.col("shared") / either).alias("similarity"))


def builder_name_matches(events: DataFrame) -> DataFrame:
    """Pairs of different customer names with a similarity of 0.8 or more:
    the share of three-character runs, out of those in either name, that both
    have. ``customers`` counts the customer codes used with either name.

    The events are read once, for the names and codes in use; each name's
    text is made once."""
    rows = written_once(
        events.where(F.col("customerName").isNotNull()).select(F.col("customerName").alias("name"), "customerCode").distinct(),
        "customer-names")
    names = written_once(rows.select("name").distinct().withColumn("text", name_text(F.col("name"))), "name-texts")
    names = names.where(F.trim("text") != "")
    similar = _similar_texts(names.select("text").distinct().select("text", _pieces(F.col("text")).alias("pieces")))
    one, two = names.toDF("one", "text_a"), names.toDF("two", "text_b")
    different = (F.col("text_a") != F.col("text_b")) | (F.col("one") < F.col("two"))
    pairs = similar.join(one, "text_a").join(two, "text_b").where(different).select(
        F.least("one", "two").alias("name_a"), F.greatest("one", "two").alias("name_b"), "similarity")
    used = pairs.select("*", F.explode(F.array("name_a", "name_b")).alias("name")).join(rows, "name", "left")
    return used.groupBy("name_a", "name_b", "similarity").agg(F.count_distinct("customerCode").alias("customers"))
