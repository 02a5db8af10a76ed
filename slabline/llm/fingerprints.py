"""Document fingerprints that add up.

A text's fingerprint is the sum of a wide vector of hashes over its
paragraphs, each component modulo a power of two. The order of paragraphs
does not matter, and adding or taking away a paragraph adds or subtracts its
vector. Texts with the same paragraphs have equal fingerprints.

The vector has two parts: four wide components tell texts apart, and 62
counts of single hash bits tell how much two texts have in common. All of it
runs as native column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slabline.llm.storage import stored

#: Ends of paragraphs: a line break, or a sentence's end within a line.
PARAGRAPH_END = r"\n|(?<=[.!?]) "

WIDE, WIDE_BITS = 4, 32
PAIRS, COUNT_BITS = 31, 16
#: Two bit counts share one 64-bit sum, 31 bits apart.
_PAIR_MASK = (1 << PAIRS) | 1
_HALF_MASK = (1 << PAIRS) - 1


def paragraph_sums(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """keys, sums: for each row of texts its summed vector. A null text is
    empty, and an empty text is one empty paragraph. No sum can overflow in
    a text of up to two billion paragraphs."""
    paragraph = F.explode(F.split(F.coalesce(text_col, F.lit("")), PARAGRAPH_END))
    hashed = texts.select(*keys, paragraph.alias("paragraph")).select(
        *keys, F.xxhash64("paragraph").alias("h"), F.xxhash64("paragraph", F.lit(1)).alias("g"),
        F.xxhash64("paragraph", F.lit(2)).alias("bits"))
    low = lambda c: c.bitwiseAND(F.lit((1 << WIDE_BITS) - 1))
    h, g = F.col("h"), F.col("g")
    wide = [low(h), low(F.shiftrightunsigned(h, WIDE_BITS)), low(g), low(F.shiftrightunsigned(g, WIDE_BITS))]
    pairs = [F.shiftrightunsigned("bits", i).bitwiseAND(F.lit(_PAIR_MASK)) for i in range(PAIRS)]
    parts = [*wide, *pairs, F.lit(1).cast("long")]
    summed = hashed.groupBy(*keys).agg(*[F.sum(x).alias(f"s{i}") for i, x in enumerate(parts)])
    return summed.select(*keys, F.array(*[f"s{i}" for i in range(len(parts))]).alias("sums"))


def merged(sums: Column, others: Column, sign: int = 1) -> Column:
    """The sums of two texts' paragraphs together, or without the others."""
    return F.zip_with(sums, others, lambda a, b: a + b * sign)


def fingerprint(sums: Column) -> Column:
    """The sums modulo powers of two, as hexadecimal text: four wide sums
    and the number of paragraphs of 8 digits each, then the bit counts of 4."""
    wide = F.transform(F.concat(F.slice(sums, 1, WIDE), F.slice(sums, -1, 1)),
                       lambda x: F.lpad(F.hex(x.bitwiseAND(F.lit((1 << WIDE_BITS) - 1))), 8, "0"))
    count = lambda x: F.lpad(F.hex(x.bitwiseAND(F.lit((1 << COUNT_BITS) - 1))), 4, "0")
    pairs = F.transform(F.slice(sums, WIDE + 1, PAIRS), lambda x: F.concat(count(x), count(F.shiftrightunsigned(x, PAIRS))))
    return F.concat(F.array_join(wide, ""), F.array_join(pairs, ""))


def likeness(a: Column, b: Column) -> Column:
    """How much two texts have in common, from 0 (nothing) to 1 (the same
    paragraphs): the cosine between their counts of hash bits, which are
    independent for different paragraphs.

    It follows from the fingerprints alone. A count lies near half the
    paragraphs, so the one nearest to that is taken of all that its last 16
    bits allow."""
    wrap = 1 << (COUNT_BITS + 1)

    def centred(sums: Column) -> Column:
        n = F.element_at(sums, -1)
        near = lambda x: F.pmod(x * 2 - n + wrap // 2, F.lit(wrap)) - wrap // 2
        both = F.concat(
            F.transform(F.slice(sums, WIDE + 1, PAIRS), lambda x: x.bitwiseAND(F.lit(_HALF_MASK))),
            F.transform(F.slice(sums, WIDE + 1, PAIRS), lambda x: F.shiftrightunsigned(x, PAIRS)))
        return F.transform(both, lambda x: near(x).cast("double"))

    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)
    x, y = centred(a), centred(b)
    norm = F.sqrt(dot(x, x) * dot(y, y))
    return F.when(a == b, 1.0).otherwise(F.when(norm > 0, F.least(F.greatest(dot(x, y) / norm, F.lit(0.0)), F.lit(1.0))).otherwise(0.0))


def _in_order(lengths: DataFrame) -> DataFrame:
    """(doc_id, before_id, before_chars): for each document the one before
    it by id, and the last for the first. Only the least rows of each sorted
    part meet in one task."""
    parts = stored(lengths.sort("doc_id").withColumn("part", F.spark_partition_id()), "ordered")
    inside = Window.partitionBy("part").orderBy("doc_id")
    across = Window.orderBy("part")
    ends = parts.groupBy("part").agg(F.max(F.struct("doc_id", "n_chars")).alias("end"))
    ends = ends.select("part", F.coalesce(
        F.lag("end").over(across), F.last("end").over(across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ).alias("previous"))
    within = parts.withColumn("before", F.lag(F.struct("doc_id", "n_chars")).over(inside))
    return within.join(ends, "part").withColumn("before", F.coalesce("before", "previous")).select(
        "doc_id", F.col("before.doc_id").alias("before_id"), F.col("before.n_chars").alias("before_chars"))


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints follow an edit: per document its fingerprint and that
    of an edited text, whose last quarter is replaced by the beginning of
    the next document by id (the first, after the last).

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited text and to the next
    document). Ids are unique; null texts are empty.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    order = _in_order(texts.select("doc_id", F.char_length("text").alias("n_chars")))
    placed = texts.join(order, "doc_id")
    quarter = lambda n: F.floor(F.col(n) / 4).cast("int")
    lent = placed.select(F.col("before_id").alias("doc_id"), F.substring("text", F.lit(1), quarter("before_chars")).alias("lent"))
    edited = placed.select("doc_id", "text", F.char_length("text").alias("n_chars")).join(lent, "doc_id").select(
        "doc_id", "text", "n_chars",
        F.concat(F.substring("text", F.lit(1), F.col("n_chars") - quarter("n_chars")), "lent").alias("edited"))
    both = edited.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        F.posexplode(F.array("text", "edited")).alias("version", "text"))
    sums = paragraph_sums(both, ["doc_id", "n_chars", "edited_sha256", "version"])
    version = lambda i: F.max(F.when(F.col("version") == i, F.col("sums")))
    pairs = stored(sums.groupBy("doc_id", "n_chars", "edited_sha256").agg(
        version(0).alias("own"), version(1).alias("changed")), "sums")
    following = pairs.select("doc_id", F.col("own").alias("following")).join(order, "doc_id").select(
        F.col("before_id").alias("doc_id"), "following")
    return pairs.join(following, "doc_id").select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256",
        fingerprint(F.col("own")).alias("fingerprint"), fingerprint(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"))
