"""Benchmark passages in training documents, edited ones included.

A passage with few edits still shares many character q-grams with its
original, and all near one diagonal of the alignment: by the q-gram lemma a
text of m characters with k edits keeps at least m - q + 1 - kq of them.
Shared q-grams are counted in overlapping bands of diagonals; only bands
that reach this bound are aligned, within the band.

Items too short for this are searched as they stand, as whole words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slabline.llm.words import LOWER, SPACE, blocks, span_hashes, text_buffer

#: Length of the shared stretches that are counted; eight bytes are one integer.
Q = 8

#: Bytes of benchmark text compared in one pass over the documents.
PASS_BYTES = 5 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BITS = 22

#: ASCII letters and digits, and all bytes of other characters.
_LETTER = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def plain(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Consecutive texts in lower case, with each run of white space as one
    space, and where each text starts."""
    part, edges = data[starts[0] : starts[-1]], starts - starts[0]
    space = SPACE[part]
    keep = np.ones(len(part), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    keep[edges[:-1][edges[:-1] < len(part)]] = True
    before = np.concatenate([[0], np.cumsum(keep)])
    return np.where(space, 32, LOWER[part])[keep].astype(np.uint8), before[edges]


def _grams(text: np.ndarray) -> np.ndarray:
    """The Q bytes from each position as one integer."""
    n = max(len(text) - Q + 1, 0)
    out = np.zeros(n, np.uint64)
    for i in range(Q):
        out |= text[i : i + n].astype(np.uint64) << np.uint64(8 * i)
    return out


class Passages:
    """Benchmark items cut into overlapping stretches, with their q-grams.
    Every window of an item lies whole in one of its stretches."""

    def __init__(self, items: list[tuple[int, bytes]], window: int, edit_share: float):
        self.window = window
        texts, self.item = [], []
        step = window // 2
        for item, text in items:
            for at in range(0, max(len(text) - window, 1), step):
                texts.append(text[at : at + window + step])
                self.item.append(item)
        self.length = np.array([len(t) for t in texts], np.int64)
        self.part = np.minimum(self.length, window)  # what a document must hold
        self.edits = (self.part * edit_share).astype(np.int64)
        self.needed = np.maximum(self.part - Q + 1 - self.edits * Q, 1)
        self.bytes = np.zeros((len(texts), window + step), np.uint8)
        grams, owner, at = [], [], []
        for i, t in enumerate(texts):
            self.bytes[i, : len(t)] = np.frombuffer(t, np.uint8)
            g = _grams(self.bytes[i, : len(t)])
            grams.append(g)
            owner.append(np.full(len(g), i))
            at.append(np.arange(len(g)))
        grams = np.concatenate(grams)
        order = np.argsort(grams, kind="stable")
        self.owner, self.at = np.concatenate(owner)[order], np.concatenate(at)[order]
        self.grams, self.first = np.unique(grams[order], return_index=True)
        self.first = np.append(self.first, len(order))
        self.seen = np.zeros(1 << _BITS, bool)
        self.seen[self._slot(self.grams)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return ((grams * _MULTIPLIER) >> np.uint64(64 - _BITS)).astype(np.int64)

    def shared(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The stretch and the diagonal of every shared q-gram."""
        grams = _grams(text)
        at = np.flatnonzero(self.seen[self._slot(grams)])
        where = np.searchsorted(self.grams, grams[at])
        real = self.grams[np.minimum(where, len(self.grams) - 1)] == grams[at]
        at, where = at[real], where[real]
        many = self.first[where + 1] - self.first[where]
        entry = np.arange(many.sum()) + np.repeat(self.first[where] - (np.cumsum(many) - many), many)
        return self.owner[entry], np.repeat(at, many) - self.at[entry]


def band_distance(text: np.ndarray, low: np.ndarray, high: np.ndarray, diagonal: np.ndarray, width: int,
                  passages: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Least edits between each passage and a stretch of text[low:high], over
    alignments that stay within ``width`` diagonals from ``diagonal``."""
    lanes = np.arange(width)
    cost = np.zeros((len(low), width), np.int32)
    best = np.full(len(low), np.iinfo(np.int32).max)
    for j in range(int(length.max()) if len(length) else 0):
        at = diagonal[:, None] + lanes + j
        inside = (at >= low[:, None]) & (at < high[:, None])
        char = np.where(inside, text[np.clip(at, 0, len(text) - 1)], 0)
        step = cost + (char != passages[:, j : j + 1])
        step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(step - lanes, axis=1) + lanes
        done = length == j + 1
        best[done] = cost[done].min(axis=1)
    return best


def _leaks_in(text: np.ndarray, edges: np.ndarray, passages: Passages) -> list[tuple[int, int, int]]:
    """(text number, item, edits) for each passage window found."""
    owner, diagonal = passages.shared(text)
    half = max(int(passages.edits.max()), 8)  # two neighbours make a band
    band = diagonal // half + 1
    key = owner * (len(text) // half + 2 * passages.window + 4) + band
    keys, counts = np.unique(np.concatenate([key, key - 1]), return_counts=True)
    owner, band = np.divmod(keys, len(text) // half + 2 * passages.window + 4)
    enough = counts >= passages.needed[owner]
    owner, start = owner[enough], (band[enough] - 1) * half
    if not len(owner):
        return []
    # a band can reach over the edge between two texts: try both
    middle = start + half + passages.length[owner] // 2
    found = []
    for shift in (-half - passages.length[owner] // 2, 0, half + passages.length[owner] // 2):
        t = np.clip(np.searchsorted(edges, np.clip(middle + shift, 0, len(text) - 1), "right") - 1, 0, len(edges) - 2)
        found.append(np.stack([t, owner, start]))
    t, owner, start = np.unique(np.concatenate(found, axis=1), axis=1)
    # each window of the stretch
    many = passages.length[owner] - passages.part[owner] + 1
    skip = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    t, owner, start = (np.repeat(x, many) for x in (t, owner, start))
    columns = np.arange(passages.window)
    out = []
    for i in range(0, len(t), 4096):
        part = slice(i, i + 4096)
        o, at = owner[part], skip[part]
        window = passages.bytes[o[:, None], at[:, None] + columns]
        edits = band_distance(text, edges[t[part]], edges[t[part] + 1], start[part] + at, 2 * half, window, passages.part[o])
        ok = edits <= passages.edits[o]
        out += [(int(a), passages.item[b], int(e)) for a, b, e in zip(t[part][ok], o[ok], edits[ok])]
    return out


class ShortItems:
    """Items that are found only word for word."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.items: dict[bytes, list[int]] = {}
        for item, text in items:
            self.items.setdefault(text, []).append(item)
        self.lengths = sorted({len(t) for t in self.items})
        self.hashes = np.array([span_hashes(np.frombuffer(t, np.uint8), np.array([0]), np.array([len(t)]))[0] for t in self.items])

    def found_in(self, text: np.ndarray, edges: np.ndarray) -> list[tuple[int, int, int]]:
        """(text number, item, 0) for each item between word boundaries."""
        letter = _LETTER[text]
        edge = np.ones(len(text) + 1, bool)
        edge[1:-1] = ~(letter[1:] & letter[:-1])
        edge[edges] = True
        begins = np.flatnonzero(edge[:-1])
        begin, end = [], []
        for n in self.lengths:
            at = begins[begins + n <= len(text)]
            at = at[edge[at + n]]
            begin.append(at)
            end.append(at + n)
        begin, end = np.concatenate(begin), np.concatenate(end)
        hit = np.isin(span_hashes(text, begin, end), self.hashes)
        begin, end = begin[hit], end[hit]
        owner = np.searchsorted(edges, begin, "right") - 1
        inside = end <= edges[owner + 1]
        return sorted({(int(t), item, 0) for t, a, b in zip(owner[inside], begin[inside], end[inside])
                       for item in self.items.get(text[a:b].tobytes(), ())})


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text",
               window: int = 96, edit_share: float = 0.08, min_chars: int = 40) -> DataFrame:
    """(doc_id, item_id, edits): the benchmark items that each document
    holds, whole or in part, with the fewest edits in a window of them.

    Texts are compared in lower case and with white space run together,
    byte by byte. A document holds an item if it has a window of ``window``
    bytes of it, or all of a shorter item, with at most ``edit_share`` of
    its length in edits. Items under ``min_chars`` bytes are too short for
    edits and count where they stand word for word, between word boundaries.
    Blank and null texts and null item ids are left out. The benchmark is compared in passes of bounded size.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where(
        "item is not null and text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-total // PASS_BYTES)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    schema = "doc_id long, item_id long, edits int"
    found = docs.sparkSession.createDataFrame([], schema)
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).distinct().toArrow()
        data, starts = text_buffer(rows.column("text"))
        text, edges = plain(data, starts)
        spans = [(i, text[a:b].tobytes().strip()) for i, a, b in zip(rows.column("item").to_pylist(), edges[:-1], edges[1:])]
        spans = sorted((i, t) for i, t in spans if t)
        if spans:
            found = found.union(texts.mapInArrow(_search(spans, window, edit_share, max(min_chars, Q)), schema))
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def _search(spans, window, edit_share, min_chars):
    long = [(i, t) for i, t in spans if len(t) >= min_chars]
    short = [(i, t) for i, t in spans if len(t) < min_chars]

    def batch(batches):
        passages = Passages(long, window, edit_share) if long else None
        words = ShortItems(short) if short else None
        for b in batches:
            data, starts = text_buffer(b.column(1))
            ids = b.column(0).to_pylist()
            for i, j in blocks(starts):
                text, edges = plain(data, starts[i : j + 1])
                leaks = _leaks_in(text, edges, passages) if long else []
                if short and len(text):
                    leaks += words.found_in(text, edges)
                if leaks:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([ids[i + t] for t, _, _ in leaks], pa.int64()), pa.array([x[1] for x in leaks], pa.int64()),
                         pa.array([x[2] for x in leaks], pa.int32())], names=["doc_id", "item_id", "edits"])

    return batch


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaked = find_leaks(docs, benchmark, id_col, text_col, **options).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, docs[id_col] == leaked["_leaked"], "left_anti")
