"""Lines repeated across documents, kept in a reversible index.

The index counts exactly which documents hold each line. Documents can be
added and removed at any time; the counts, and with them the lines that are
repeated often enough to go, follow. For each shard of the lines a cuckoo
filter holds those repeated lines, so that almost all other lines of a
document are passed without looking up their counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabline.llm.cuckoo import CuckooFilter
from slabline.llm.storage import new_folder, stored
from slabline.llm.words import blocks, hashed_lines, text_buffer

#: Filters are sent to every task up to this size in total. Beyond it all
#: lines are looked up in the exact counts, with the same result.
FILTER_BYTES = 64 << 20

#: Repeated lines for each shard, and the fewest shards. The number of shards is
#: a power of two, so that signed and unsigned hashes agree on the shard.
SHARD_LINES = 1 << 15
LEAST_SHARDS = 64


def _lines_of(docs: DataFrame, id_col: str, text_col: str, min_chars: int, filters: dict[int, bytes] | None,
              shards: int = 1) -> DataFrame:
    """(doc_id, line, size): each document's distinct lines of at least
    ``min_chars`` code points; with filters, only those that may be
    repeated."""

    def batch(batches):
        tests = {k: CuckooFilter.from_bytes(v) for k, v in (filters or {}).items()}
        for b in batches:
            data, starts = text_buffer(b.column(1))
            ids = b.column(0).to_numpy(zero_copy_only=False)
            for i, j in blocks(starts):
                line, points, first, _, _ = hashed_lines(data, starts[i : j + 1])
                owner = np.repeat(np.arange(i, j), np.diff(first))
                keep = points >= min_chars
                if filters is not None:
                    shard = line % np.uint64(shards)
                    for k in np.unique(shard[keep]).tolist():
                        at = np.flatnonzero(keep & (shard == k))
                        keep[at] = tests[k].contains(line[at]) if k in tests else False
                owner, line, points = owner[keep], line[keep], points[keep]
                rows = np.unique(np.rec.fromarrays([owner, line, points]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[rows.f0]), pa.array(rows.f1.view(np.int64)), pa.array(rows.f2.astype(np.int32))],
                    names=["doc_id", "line", "size"],
                )

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(batch, "doc_id long, line long, size int")


def _updated_filter(key, stored_filter: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """A shard's filter after lines became repeated or ceased to be. All its
    repeated lines come along, for the case that it must grow."""
    keys = changes["line"].to_numpy(np.int64).view(np.uint64)
    before, after = changes["before"].to_numpy(bool), changes["after"].to_numpy(bool)
    held = CuckooFilter.from_bytes(stored_filter["data"].iloc[0]) if len(stored_filter) else None
    if held is not None:
        held.remove(keys[before & ~after])
    if held is None or not held.insert(keys[after & ~before]):
        room = int(after.sum())
        held = CuckooFilter.for_keys(room)
        while not held.insert(keys[after]):
            room *= 2
            held = CuckooFilter.for_keys(room)
    return pd.DataFrame({"shard": [key[0]], "data": [held.to_bytes()]})


class LineIndex:
    """Lines of a changing set of documents.

    A line counts without white space at its ends and without regard to
    ASCII case, if that leaves at least ``min_chars`` code points. It is
    repeated if at least ``min_docs`` documents hold it.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, min_chars: int = 40, min_docs: int = 5):
        self.spark, self.min_chars, self.min_docs = spark, min_chars, min_docs
        self.folder = folder or new_folder(spark, "lines")
        self.filters: DataFrame | None = None
        self.shards = LEAST_SHARDS
        self.batches = 0

    def _references(self) -> DataFrame:
        return self.spark.read.schema("doc_id long, line long, size int, n int, batch int").parquet(
            f"{self.folder}/references")

    def _append(self, rows: DataFrame) -> None:
        """Count references that came or went, then mend the filters."""
        self.batches += 1
        rows.withColumn("batch", F.lit(self.batches)).write.mode("append").parquet(f"{self.folder}/references")
        new = F.col("batch") == self.batches
        held = self._references().groupBy("line", "size", "doc_id").agg(
            F.sum(F.when(new, 0).otherwise(F.col("n"))).alias("was"), F.sum("n").alias("now"))
        counts = held.groupBy("line", "size").agg(
            F.count_if(F.col("was") > 0).alias("was"), F.count_if(F.col("now") > 0).alias("now"),
            F.max(F.when(F.col("now") > 0, F.col("doc_id"))).alias("keeper"))
        often = self.min_docs
        self.counts = stored(counts.where((F.col("was") >= often) | (F.col("now") >= often)), "line-counts")
        lines = self.counts.where(F.col("now") >= often).count()
        shards = max(LEAST_SHARDS, 1 << (lines // SHARD_LINES).bit_length())
        if shards != self.shards:
            self.filters, self.shards = None, shards  # built anew from the counts
        # a filter knows lines by hash alone, so sizes that share one are merged
        changes = self.counts.groupBy("line").agg(
            F.max(F.col("was") >= often).alias("before"), F.max(F.col("now") >= often).alias("after"),
        ).withColumn("shard", F.pmod("line", F.lit(shards)).cast("int"))
        filters = self.filters or self.spark.createDataFrame([], "shard int, data binary")
        self.filters = stored(
            filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(
                _updated_filter, "shard int, data binary"), "line-filters")

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Count the lines of documents that are not in the index yet."""
        self._append(_lines_of(docs, id_col, text_col, self.min_chars, None).withColumn("n", F.lit(1)))

    def remove(self, ids: DataFrame, id_col: str = "doc_id") -> None:
        """Undo the additions of these documents; unknown ids are ignored."""
        gone = self._references().join(ids.select(F.col(id_col).cast("long").alias("doc_id")).distinct(), "doc_id", "left_semi")
        net = gone.groupBy("doc_id", "line", "size").agg((-F.sum("n")).cast("int").alias("n")).where("n != 0")
        self._append(stored(net, "line-removals"))

    def repeated(self) -> DataFrame:
        """(line, size, n_docs, keeper): repeated lines, with the largest id
        of a document that holds each."""
        return self.counts.where(F.col("now") >= self.min_docs).select("line", "size", F.col("now").alias("n_docs"), "keeper")

    def clean(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """(doc, text, n_lines, n_dropped): each document as a struct, and
        its text without the repeated lines that another document keeps.

        All equal lines of a document stay or go together. A null text stays
        null and counts as one empty line.
        """
        size = self.filters.agg(F.sum(F.length("data"))).first()[0] or 0
        filters = {r["shard"]: bytes(r["data"]) for r in self.filters.collect()} if size <= FILTER_BYTES else None
        found = _lines_of(docs, id_col, text_col, self.min_chars, filters, self.shards).join(self.repeated(), ["line", "size"])
        gone = found.where("doc_id != keeper").groupBy("doc_id").agg(F.collect_list("line").alias("gone"))
        rows = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("doc_id"))
        joined = rows.join(gone, "doc_id", "left").select("doc", "text", "gone")

        def batch(batches):
            for b in batches:
                yield _without_lines(b)

        schema = joined.select("doc", "text").schema.add("n_lines", "long").add("n_dropped", "long")
        return joined.mapInArrow(batch, schema)


def _without_lines(b: pa.RecordBatch) -> pa.RecordBatch:
    data, starts = text_buffer(b.column(1))
    gone = b.column(2)
    n_lines = np.ones(b.num_rows, np.int64)
    n_dropped = np.zeros(b.num_rows, np.int64)
    changed: dict[int, str] = {}
    for i, j in blocks(starts):
        line, _, first, begin, end = hashed_lines(data, starts[i : j + 1])
        n_lines[i:j] = np.diff(first)
        for t in range(i, j):
            if gone[t].is_valid:
                own = slice(first[t - i], first[t - i + 1])
                drop = np.isin(line[own], np.array(gone[t].as_py(), np.int64).view(np.uint64))
                n_dropped[t] = drop.sum()
                kept = [data[x:y].tobytes() for x, y in zip(begin[own][~drop], end[own][~drop])]
                changed[t] = b"\n".join(kept).decode("utf-8", "replace")
    text = b.column(1)
    if changed:
        at = np.zeros(b.num_rows, bool)
        at[list(changed)] = True
        text = pc.replace_with_mask(text, pa.array(at), pa.array([changed[t] for t in sorted(changed)], text.type))
    return pa.RecordBatch.from_arrays([b.column(0), text, pa.array(n_lines), pa.array(n_dropped)],
                                      names=["doc", "text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """The documents with all their columns, and their texts without the
    lines that repeat across them; the largest id keeps each line. Documents
    that this leaves without text go."""
    index = LineIndex(docs.sparkSession, None, min_chars, min_docs)
    index.add(docs, id_col, text_col)
    emptied = (F.col("n_dropped") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    cleaned = index.clean(docs, id_col, text_col).where(~F.coalesce(emptied, F.lit(False)))
    return cleaned.select(*[F.col("text").alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns])
