"""Near-duplicate documents by SuperMinHash signatures.

A document is the set of its distinct word shingles. Each shingle draws a
random permutation of the signature's registers and offers its rank plus a
random fraction to them in turn; a register keeps the least offer. Ranks of
one shingle differ between registers, which makes the estimate less noisy
than independent hashes, and a document stops as soon as no register can
still improve.

Signatures only propose candidates: documents that agree on a band of
registers fall into one candidate group. Links are then confirmed on the
full sets, and linked documents are joined into components.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slabline.llm.graph import connected_components
from slabline.llm.storage import stored
from slabline.llm.words import blocks, hashed_words, mix, shingles, text_buffer

BANDS = 40
BAND_ROWS = 6

#: Shingles compared in one task; larger candidate groups are compared in
#: several pairs of blocks.
BLOCK_SHINGLES = 400_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_FRACTION_BITS = 22


def _distinct(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each text, sorted."""
    sets = [np.unique(values[i:j]) for i, j in zip(first[:-1], first[1:])]
    return (
        np.concatenate(sets) if sets else values,
        np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64),
    )


def text_sets(column: pa.Array, words_per_shingle: int):
    """Per block of texts: its first text, the distinct shingles and where
    each text's begin."""
    data, starts = text_buffer(column)
    for i, j in blocks(starts, 1 << 19):
        words, first, _, _ = hashed_words(data, starts[i : j + 1], lower=True)
        yield i, *_distinct(*shingles(words, first, words_per_shingle))


def superminhash(elements: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Signatures (texts x registers) of the sets elements[first[i]:first[i+1]]."""
    texts = len(first) - 1
    registers = np.full((texts, size), np.iinfo(np.uint32).max, np.uint32)
    flat = registers.reshape(-1)
    owner = np.repeat(np.arange(texts), np.diff(first))
    seeds, order = elements, None
    for rank in range(size):
        if rank:
            open_texts = registers.max(axis=1) >= np.uint32(rank << _FRACTION_BITS)
            stay = open_texts[owner]
            if not stay.all():
                owner, seeds, order = owner[stay], seeds[stay], order[stay]
        if not len(owner):
            break
        if order is None:
            order = np.broadcast_to(np.arange(size, dtype=np.uint16), (len(owner), size))
        draw = mix(seeds + np.uint64((rank + 1) * int(_STEP) % 2**64))
        pick = rank + ((draw >> np.uint64(32)) % np.uint64(size - rank)).astype(np.int64)
        row = np.arange(len(owner))
        register = order[row, pick].astype(np.int64)
        offer = (draw & np.uint64((1 << _FRACTION_BITS) - 1)).astype(np.uint32) + np.uint32(rank << _FRACTION_BITS)
        np.minimum.at(flat, owner * size + register, offer)
        if rank == 0:  # most long texts are complete after the first round
            stay = (registers.max(axis=1) >= np.uint32(1 << _FRACTION_BITS))[owner]
            owner, seeds, pick, register = owner[stay], seeds[stay], pick[stay], register[stay]
            order = np.tile(np.arange(size, dtype=np.uint16), (len(owner), 1))
            row = np.arange(len(owner))
        order[row, pick] = order[row, rank]
    return registers


def band_keys(registers: np.ndarray, bands: int, rows: int) -> np.ndarray:
    keys = np.arange(1, bands + 1, dtype=np.uint64) * _STEP + np.zeros((len(registers), 1), np.uint64)
    for r in range(rows):
        keys = mix(keys + registers[:, r::rows].astype(np.uint64) * _STEP)
    return keys


def signatures(docs: DataFrame, id_col: str, text_col: str, words_per_shingle: int,
               bands: int, band_rows: int) -> DataFrame:
    """Per document: its set's size, a 128-bit hash of the set and its band
    keys (none for an empty set)."""

    def batch(batches):
        for b in batches:
            sizes, low, high, keys = [], [], [], []
            for _, elements, first in text_sets(b.column(1), words_per_shingle):
                sums = np.zeros((2, len(elements) + 1), np.uint64)
                np.cumsum(mix(elements), out=sums[0, 1:])
                np.cumsum(mix(elements ^ _STEP), out=sums[1, 1:])
                sizes.append(np.diff(first))
                low.append(sums[0, first[1:]] - sums[0, first[:-1]])
                high.append(sums[1, first[1:]] - sums[1, first[:-1]])
                keys.append(band_keys(superminhash(elements, first, bands * band_rows), bands, band_rows))
            size = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
            key = np.concatenate(keys).view(np.int64)[size > 0] if keys else np.zeros((0, bands), np.int64)
            ends = np.concatenate([[0], np.cumsum(np.where(size > 0, bands, 0))]).astype(np.int32)
            join = lambda parts: np.concatenate(parts).view(np.int64) if parts else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(size), pa.array(join(low)), pa.array(join(high)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(key.reshape(-1)))],
                names=["doc_id", "n_shingles", "set_low", "set_high", "bands"],
            )

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        batch, "doc_id long, n_shingles long, set_low long, set_high long, bands array<long>"
    )


def link_sets(elements: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """A label per set: sets joined by a chain of pairs whose intersection is
    at least ``percent`` % of their union share one."""
    n = len(first) - 1
    label = np.full(n, -1)
    _, ids = np.unique(elements, return_inverse=True)
    size = np.diff(first)
    present = np.zeros(len(ids) and ids.max() + 1, bool)
    rest = np.arange(n)  # sets without a label, their elements and starts
    rest_ids, rest_first = ids, first[:-1]
    queue: list[int] = []
    while True:
        if not queue:
            waiting = rest[label[rest] < 0]
            if not len(waiting):
                return label
            queue.append(int(waiting[0]))
            label[waiting[0]] = waiting[0]
        x = queue.pop()
        open_rest = label[rest] < 0
        if open_rest.sum() < 0.8 * len(rest):  # leave out what has a label by now
            keep = np.repeat(open_rest, size[rest])
            rest, rest_ids = rest[open_rest], rest_ids[keep]
            rest_first = np.concatenate([[0], np.cumsum(size[rest])[:-1]]).astype(np.int64) if len(rest) else rest
            open_rest = np.ones(len(rest), bool)
        if not len(rest):
            continue
        own = ids[first[x] : first[x + 1]]
        present[own] = True
        shared = np.add.reduceat(present[rest_ids], rest_first, dtype=np.int64)
        present[own] = False
        linked = rest[open_rest & (100 * shared >= percent * (size[x] + size[rest] - shared))]
        label[linked] = label[x]
        queue.extend(linked.tolist())


def _compare_block(words_per_shingle: int, percent: int):
    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        parts = list(text_sets(table.column("text"), words_per_shingle))
        elements = np.concatenate([p[1] for p in parts])
        first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p[2]) for p in parts]))])
        label = link_sets(elements, first, percent)
        return pa.table({"a": ids, "b": ids[label]})

    return compare


def _blocks_of_groups(members: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Each member once per block pair it is compared in. Linked sets differ
    in size by 100/percent at most, so only neighbouring size classes meet;
    a class over ``block_shingles`` is dealt into several blocks."""
    width = math.log(100 / percent * 1.01)
    classed = members.withColumn("c", F.floor(F.log("n_shingles") / F.lit(width)).cast("int"))
    # int() of a total is safe: a block count is far below 2**31
    per_class = classed.groupBy("grp", "c").agg(F.sum("n_shingles").alias("s"))
    whole = per_class.groupBy("grp").agg(F.sum("s").alias("total"))
    blocks_in = per_class.select("grp", "c", F.ceil(F.col("s") / block_shingles).cast("int").alias("n"))
    near = lambda by, name: blocks_in.select("grp", (F.col("c") + by).alias("c"), F.col("n").alias(name))
    sized = (
        blocks_in.join(near(1, "below"), ["grp", "c"], "left")
        .join(near(-1, "above"), ["grp", "c"], "left")
        .join(whole, "grp")
        .fillna(0, ["below", "above"])
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("n")).cast("int")
    pair = lambda c1, b1, c2, b2: F.struct(c1.alias("c1"), b1.alias("b1"), c2.alias("c2"), b2.alias("b2"))
    upto = lambda n, make: F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), make)).otherwise(F.array().cast(
        "array<struct<c1:int,b1:int,c2:int,b2:int>>"))
    c = F.col("c")
    pairs = F.concat(
        upto(F.col("n"), lambda j: pair(c, F.least("own", j), c, F.greatest("own", j))),
        upto(F.col("above"), lambda j: pair(c, F.col("own"), c + 1, j)),
        upto(F.col("below"), lambda j: pair(c - 1, j, c, F.col("own"))),
    )
    one = F.array(pair(F.lit(-1), F.lit(0), F.lit(-1), F.lit(0)))
    return (
        classed.join(sized, ["grp", "c"])
        .withColumn("own", own)
        .select("doc_id", "grp", F.explode(F.when(F.col("total") <= block_shingles, one).otherwise(pairs)).alias("block"))
    )


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words_per_shingle: int = 5, percent: int = 80,
                          bands: int = BANDS, band_rows: int = BAND_ROWS,
                          block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Per document: n_shingles, component_id (the least id reachable over
    links, its own included) and kept (the document is that least one).

    Two documents are linked if the intersection of their sets of
    lower-cased word shingles is at least ``percent`` % of the union. Ids
    are unique integers. Null, empty and blank texts have an empty set and
    no links; a text of fewer words than a shingle is one shingle.
    Documents with equal sets are compared once. Other columns are ignored.

    Linked documents share a band, and so a candidate group, with a
    probability of 0.999995 at the threshold and more above it.
    """
    marks = stored(signatures(docs, id_col, text_col, words_per_shingle, bands, band_rows), "signatures")
    filled = marks.where("n_shingles > 0")
    classes = stored(
        filled.groupBy("set_low", "set_high").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")),
        "classes",
    )
    different = filled.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    banded = different.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a != last")
    proposed = banded.join(shared.select("band", "a"), "band").select("a", F.col("doc_id").alias("b"))
    groups = connected_components(proposed)

    members = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("grp")).join(
        different.select("doc_id", "n_shingles"), "doc_id"
    )
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    links = (
        texts.join(_blocks_of_groups(members, percent, block_shingles), "doc_id")
        .groupBy("grp", "block")
        .applyInArrow(_compare_block(words_per_shingle, percent), "a long, b long")
    )
    components = connected_components(links)

    class_of = classes.join(components, classes.first_id == components.node, "left").select(
        "set_low", "set_high", F.coalesce("component", "first_id").alias("component_id")
    )
    found = marks.drop("bands").join(class_of, ["set_low", "set_high"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without those that have a linked document of smaller
    id in their component; all columns stay."""
    groups = near_duplicate_groups(docs, id_col, text_col, **options)
    dropped = groups.where(~F.col("kept")).select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")
