"""Long passages repeated across documents, found with sharded FM-indexes.

Every window of consecutive words belongs to the word sequence in it with
the least hash, so equal windows meet at the same sequence wherever they
stand. Consecutive windows of one sequence form a segment. Sequences in one
document only are done, and equal segments need no comparison. What is left
are different segments around the same sequence, for example where copies of
a passage begin to differ: they are dealt into shards by sequence, each
shard is indexed, and backward search finds all occurrences of each window.
A sequence with more different segments than a shard holds, such as a phrase
of a licence, is not indexed: its windows are grouped by their own hash,
which spreads them over all tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slabline.llm.fm_index import FMIndex
from slabline.llm.storage import stored
from slabline.llm.words import blocks, hashed_words, shingles, span_hashes, text_buffer

#: Words of the sequences that windows meet at.
SEQUENCE = 8

#: Steps of the backward search for a window; each adds a fifth of its words.
STEPS = 5

#: Words indexed in one shard, on average.
SHARD_WORDS = 1_000_000


def _segments(words: np.ndarray, first: np.ndarray, window: int):
    """Runs of windows that share their least sequence: the sequence, a hash
    of the run's words, its text, its first window and its windows."""
    sequence = np.concatenate([shingles(words, np.array([0, len(words)]), SEQUENCE)[0], np.zeros(0, np.uint64)])
    count = window - SEQUENCE + 1
    n = len(words) - window + 1
    if n <= 0:
        return [np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64)]
    least, span = sequence, 1
    while span * 2 <= count:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[count - span : count - span + n])
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[:n]
    inside = np.flatnonzero(np.arange(n) + window <= first[text + 1])
    new = np.ones(len(inside), bool)
    new[1:] = (least[inside[1:]] != least[inside[:-1]]) | (text[inside[1:]] != text[inside[:-1]])
    begin = inside[new]
    many = np.diff(np.append(np.flatnonzero(new), len(inside)))
    return least[begin], span_hashes(words, begin, begin + many + window - 1), text[begin], begin - first[text[begin]], many


def _all_segments(texts: DataFrame, window: int) -> DataFrame:
    def batch(batches):
        for b in batches:
            data, starts = text_buffer(b.column(1))
            ids = b.column(0).to_numpy()
            for i, j in blocks(starts):
                words, first, _, _ = hashed_words(data, starts[i : j + 1])
                key, content, text, begin, many = _segments(words, first, window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[i + text]), pa.array(key.view(np.int64)), pa.array(content.view(np.int64)),
                     pa.array(begin.astype(np.int32)), pa.array(many.astype(np.int32))],
                    names=["doc_id", "key", "content", "begin", "many"])

    return texts.mapInArrow(batch, "doc_id long, key long, content long, begin int, many int")


def _words_of(segments: DataFrame, window: int) -> DataFrame:
    """The words, as hashes, of listed segments of each text."""

    def batch(batches):
        for b in batches:
            data, starts = text_buffer(b.column(1))
            ids, lists = b.column(0).to_numpy(), b.column(2)
            for i, j in blocks(starts):
                words, first, _, _ = hashed_words(data, starts[i : j + 1])
                rows = []
                for t in range(i, j):
                    for s in lists[t].as_py():
                        at = first[t - i] + s["begin"]
                        rows.append((ids[t], s["key"], s["content"], words[at : at + s["many"] + window - 1].tobytes()))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                        names=["doc_id", "key", "content", "words"])

    return segments.mapInArrow(batch, "doc_id long, key long, content long, words binary")


def earlier_windows(words: np.ndarray, first: np.ndarray, ids: np.ndarray, window: int) -> np.ndarray:
    """For each window of each segment, in order, whether it also occurs in a
    segment of a smaller id."""
    stride = window // STEPS
    symbols = np.unique(shingles(words, np.array([0, len(words)]), stride)[0], return_inverse=True)[1] + 1
    count = np.diff(first) - stride + 1  # symbols of each segment
    segment = np.repeat(np.arange(len(count)), count)
    offset = np.arange(len(segment)) - np.repeat(np.cumsum(count) - count, count)
    place = first[segment] + offset
    # every stride-th symbol in turn, each sequence ended by a 0
    order = np.lexsort((offset, offset % stride, segment))
    turn = (segment * stride + offset % stride)[order]
    gap = np.concatenate([[0], np.cumsum(turn[1:] != turn[:-1])]) + np.arange(len(order))
    text = np.zeros(gap[-1] + 2, np.int64)
    owner = np.full(len(text), np.iinfo(np.int64).max)
    text[gap], owner[gap] = symbols[place[order]], ids[segment[order]]
    index = FMIndex(text)

    asked = offset + window <= np.diff(first)[segment]
    at = place[asked]
    low, high = np.zeros(len(at), np.int64), np.full(len(at), len(text))
    for step in reversed(range(STEPS)):
        low, high = index.extend(symbols[at + step * stride], low, high)
    # intervals of equal length patterns are the same or apart
    begins, which = np.unique(low, return_inverse=True)
    ends = np.zeros_like(begins)
    ends[which] = high
    bounds = np.stack([begins, ends], axis=1).reshape(-1)
    padded = np.append(owner[index.suffixes], np.iinfo(np.int64).max)
    least = np.minimum.reduceat(padded, bounds)[::2]
    return least[which] < ids[segment[asked]]


def _search_shard(window: int):
    def search(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(w.as_py(), np.uint64) for w in table.column("words")]
        first = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        found = earlier_windows(np.concatenate(parts), first, table.column("doc_id").to_numpy(), window)
        segment = np.repeat(np.arange(len(parts)), np.diff(first) - window + 1)
        at = np.arange(len(found)) - np.repeat(first[:-1] - np.arange(len(parts)) * (window - 1), np.diff(first) - window + 1)
        hit = np.flatnonzero(found)
        new = np.ones(len(hit), bool)
        new[1:] = (np.diff(hit) > 1) | (np.diff(segment[hit]) > 0)
        begin = hit[new]
        many = np.diff(np.append(np.flatnonzero(new), len(hit)))
        take = pa.array(segment[begin])
        return pa.table({"key": table.column("key").take(take), "content": table.column("content").take(take),
                         "skip": pa.array(at[begin].astype(np.int32)), "run": pa.array(many.astype(np.int32))})

    return search


def _windows_of(segments: DataFrame, window: int) -> DataFrame:
    """Each window of listed segments: its place in the segment and its hash."""

    def batch(batches):
        for b in batches:
            for i, data in enumerate(b.column(3)):
                words = np.frombuffer(data.as_buffer(), np.uint64)
                at = np.arange(len(words) - window + 1)
                take = pa.array(np.full(len(at), i))
                yield pa.RecordBatch.from_arrays(
                    [*(b.column(c).take(take) for c in range(3)), pa.array(at.astype(np.int32)),
                     pa.array(span_hashes(words, at, at + window).view(np.int64))],
                    names=["doc_id", "key", "content", "skip", "hash"])

    return _words_of(segments, window).mapInArrow(batch, "doc_id long, key long, content long, skip int, hash long")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50,
                      shard_words: int = SHARD_WORDS) -> DataFrame:
    """(doc_id, begin, length): the runs of words covered by windows of
    ``window`` words that also occur in a document of smaller id. Runs may
    overlap. ``window`` is a multiple of STEPS."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    segments = stored(_all_segments(texts, window), "segments")
    kinds = segments.groupBy("key", "content").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"), F.min(F.struct("doc_id", "begin", "many")).alias("sample"))
    size = F.col("sample.many") + (window - 1)
    shared = stored(
        kinds.join(
            kinds.groupBy("key").agg(
                F.count("*").alias("kinds"), F.sum(size).alias("words"), F.min("earliest").alias("a"), F.max("latest").alias("b"))
            .where("a != b").select("key", "kinds", "words"), "key"), "shared-segments")

    def with_texts(kinds: DataFrame) -> DataFrame:
        lists = kinds.groupBy(F.col("earliest").alias("doc_id")).agg(F.collect_list(F.struct(
            "key", "content", F.col("sample.begin").alias("begin"), F.col("sample.many").alias("many"))).alias("segments"))
        return texts.join(lists, "doc_id")

    different = shared.where("kinds > 1")
    fits = F.col("words") <= shard_words
    total, too_wide = different.agg(F.sum(F.when(fits, size)), F.count_if(~fits)).first()
    shard = F.pmod(F.xxhash64("key"), F.lit(-(-(total or 0) // shard_words) or 1))
    later = (
        _words_of(with_texts(different.where(fits)), window).groupBy(shard.alias("shard"))
        .applyInArrow(_search_shard(window), "key long, content long, skip int, run int")
    )
    if too_wide:
        windows = stored(_windows_of(with_texts(different.where(~fits)), window), "windows")
        earliest = windows.groupBy("key", "hash").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a != b")
        later = later.union(
            windows.join(earliest, ["key", "hash"]).where("doc_id != a").select("key", "content", "skip", F.lit(1).alias("run")))
    held = segments.join(shared.select("key", "content", "earliest"), ["key", "content"])
    copies = held.where("doc_id != earliest").select("doc_id", "begin", (F.col("many") + (window - 1)).alias("length"))
    originals = held.where("doc_id = earliest").join(later, ["key", "content"]).select(
        "doc_id", (F.col("begin") + F.col("skip")).alias("begin"), (F.col("run") + (window - 1)).alias("length"))
    return copies.union(originals)


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """(doc_id, kept, n_words, n_removed): each document's words without
    those in passages that an earlier document holds, joined by one space.

    A word is a run of bytes other than ASCII white space. Null, empty and
    blank texts have no words and give an empty text. Passages are judged
    on the given texts, not on what is left. Ids are unique integers.
    """
    runs = repeated_passages(docs, id_col, text_col, **options).groupBy("doc_id").agg(
        F.collect_list(F.struct("begin", "length")).alias("runs"))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def batch(batches):
        for b in batches:
            data, starts = text_buffer(b.column(1))
            kept, n_words, n_removed = [], [], []
            for i, j in blocks(starts):
                _, first, begins, ends = hashed_words(data, starts[i : j + 1])
                for t in range(i, j):
                    own = slice(first[t - i], first[t - i + 1])
                    begin, end = begins[own], ends[own]
                    keep = np.ones(len(begin), bool)
                    if b.column(2)[t].is_valid:
                        change = np.zeros(len(begin) + 1, np.int64)
                        runs_here = np.array([(r["begin"], r["length"]) for r in b.column(2)[t].as_py()])
                        np.add.at(change, runs_here[:, 0], 1)
                        np.add.at(change, runs_here.sum(axis=1), -1)
                        keep = np.cumsum(change)[:-1] == 0
                    kept.append(b" ".join(data[x:y].tobytes() for x, y in zip(begin[keep], end[keep])))
                    n_words.append(len(begin))
                    n_removed.append(len(begin) - int(keep.sum()))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(kept, pa.binary()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                names=["doc_id", "kept", "n_words", "n_removed"])

    return texts.join(runs, "doc_id", "left").mapInArrow(
        batch, "doc_id long, kept binary, n_words long, n_removed long").withColumn("kept", F.col("kept").cast("string"))
