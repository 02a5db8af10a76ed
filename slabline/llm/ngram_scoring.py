"""Language-model scores from a log-frequency Bloom filter.

The model is a bigram model over all words, backed by their frequencies.
Bigram counts are rounded down to powers of a base, and each bigram is
stored in a Bloom filter once per power up to its own, so that its count is
read by probing power after power until one is missing. The filter is made
of segments whose number grows with the texts that are learned from. They
are sent to the workers in passes of bounded size. The texts are cut into
tokens once, and each token is filed under the pass that its bigram belongs
to; a pass learns from and scores its own share alone, so that the work
stays in proportion to the texts however many passes there are.

Word counts themselves are exact. Frequent words are looked up in a table of
bounded size; the others are joined with the counts of the whole corpus.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slabline.llm.storage import stored
from slabline.llm.words import blocks, hashed_words, mix, text_buffer

#: Words whose counts are sent to the workers, 16 bytes each.
FREQUENT_WORDS = 1 << 20

BASE = 1.5
HASHES = 6
BITS_PER_ENTRY = 12

#: Learned tokens for each segment of the filter.
SEGMENT_TOKENS = 1 << 16

#: Most bytes of the filter sent to the workers in one pass.
PASS_BYTES = 96 << 20

#: Bytes of text that a worker cuts into words at a time. It needs about 60
#: times as much memory for this.
TEXT_BYTES = 1 << 20

#: Weight of the word frequencies against the bigram counts.
PRIOR = 200.0

UNSEEN = 0.1
_STEP = np.uint64(0x9E3779B97F4A7C15)

#: Stands before the first word of a text and after its last.
_END = np.uint64(0)

#: Bytes of a bigram's hash. Two bigrams share one far more rarely than the
#: filter errs.
_PAIR_BYTES = 6

#: Steps a natural logarithm in which a filed token's word count is rounded.
_SIZE_STEPS = 10


def _tokens(data, starts):
    """The tokens of consecutive texts, each text's words and its end, with
    the text each belongs to and its bigram with the token before."""
    words, first, _, _ = hashed_words(data, starts, lower=True)
    texts = len(first) - 1
    line = np.full(len(words) + texts + 1, _END)  # starts with an end
    line[np.arange(len(words)) + np.repeat(np.arange(texts), np.diff(first)) + 1] = words
    return line[1:], np.repeat(np.arange(texts), np.diff(first) + 1), (
        mix(line[:-1] * _STEP + line[1:]) >> np.uint64(64 - 8 * _PAIR_BYTES))


def _narrow(pairs: np.ndarray) -> np.ndarray:
    """Bigrams as rows of _PAIR_BYTES bytes."""
    return np.ascontiguousarray(pairs.view(np.uint8).reshape(-1, 8)[:, :_PAIR_BYTES])


def _wide(data: np.ndarray) -> np.ndarray:
    """Bigrams from the bytes that ``_narrow`` gave."""
    out = np.zeros((len(data) // _PAIR_BYTES, 8), np.uint8)
    out[:, :_PAIR_BYTES] = data.reshape(-1, _PAIR_BYTES)
    return out.view(np.uint64).ravel()


def _sum_by_key(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, count = np.concatenate(keys), np.concatenate(counts)
    key, where = np.unique(key, return_inverse=True)
    return key, np.bincount(where, count, len(key)).astype(np.int64)


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs, by its hash."""

    def count(batches):
        for b in batches:
            data, starts = text_buffer(b.column(0))
            words, counts = [], []
            for i, j in blocks(starts, 1 << 22):
                found = [np.unique(hashed_words(data, starts[i + a : i + b + 1], lower=True)[0], return_counts=True)
                         for a, b in blocks(starts[i : j + 1], TEXT_BYTES)]
                word, n = _sum_by_key(*map(list, zip(*found)))
                words.append(word.view(np.int64))
                counts.append(n)
            if words:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (words, counts)], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """Words above a count that at most ``most`` words reach. A histogram of
    rounded counts, of a few thousand rows, gives the limit."""
    level = F.floor(F.log("n") * 64)
    total, least = 0, math.inf
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    return counts.where(level >= least if least < math.inf else F.lit(False))


def _packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Stretches of an array as binary values."""
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [
        None, pa.py_buffer((cuts * values.strides[0]).astype(np.int32).tobytes()), pa.py_buffer(values.tobytes())])


def _pair_counts(filed: DataFrame, segments: int) -> DataFrame:
    """(segment, pairs, counts): bigrams and how often they occur, packed
    by segment for each batch of filed tokens."""

    def count(batches):
        for b in batches:
            data, starts = text_buffer(b.column(0))
            keys, counts = [], []
            for i, j in blocks(starts, 1 << 23):
                key, n = np.unique(_wide(data[starts[i] : starts[j]]), return_counts=True)
                keys.append(key)
                counts.append(n)
            if keys:
                key, n = _sum_by_key(keys, counts)
                segment = (key % np.uint64(segments)).astype(np.int64)
                order = np.argsort(segment, kind="stable")
                segment, cuts = np.unique(segment[order], return_index=True)
                cuts = np.append(cuts, len(order))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(segment), _packed(_narrow(key[order]), cuts), _packed(n[order].astype(np.int32), cuts)],
                    names=["segment", "pairs", "counts"])

    return filed.select("pairs").mapInArrow(count, "segment long, pairs binary, counts binary")


def _places(pairs: np.ndarray, level: np.ndarray | int, bits: np.ndarray | int):
    """The bits that stand for each bigram at a level, one hash at a time."""
    at = mix(pairs + np.asarray(level).astype(np.uint64) * _STEP)
    step = mix(at) | np.uint64(1)
    for _ in range(HASHES):
        yield (at % np.asarray(bits).astype(np.uint64)).astype(np.int64)
        at = at + step


def _filled(table: pa.Table) -> pa.Table:
    """One segment of the filter from its packed bigrams."""
    unpack = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    pair, n = _sum_by_key([_wide(unpack("pairs", np.uint8))], [unpack("counts", np.int32)])
    level = np.floor(np.log(n) / math.log(BASE) + 1e-9).astype(np.int64) + 1
    size = -(-int(level.sum()) * BITS_PER_ENTRY // 8)
    bits = np.zeros(size * 8, bool)
    for k in range(1, int(level.max()) + 1):
        for at in _places(pair[level >= k], k, size * 8):
            bits[at] = True
    return pa.table({"segment": table.column("segment")[:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})


class CountFilter:
    """Rounded bigram counts in those segments of a Bloom filter that
    belong to one of several passes; rows are sorted by segment."""

    def __init__(self, rows: pa.Table, segments: int, passes: int):
        self.segments, self.passes = segments, passes
        self.bits, starts = text_buffer(rows.column("bits"))
        size = np.zeros(-(-segments // passes), np.int64)
        size[rows.column("segment").to_numpy() // passes] = np.diff(starts)
        self.start = np.concatenate([[0], np.cumsum(size)])

    def levels(self, pairs: np.ndarray) -> np.ndarray:
        """The level of each bigram of this pass; 0 if it was never stored."""
        slot = (pairs % np.uint64(self.segments)).astype(np.int64) // self.passes
        start, size = self.start[slot], self.start[slot + 1] - self.start[slot]
        level = np.zeros(len(pairs), np.int64)
        left = np.flatnonzero(size)
        while len(left):
            there = np.ones(len(left), bool)
            for at in _places(pairs[left], level[left] + 1, size[left] * 8):
                there &= (self.bits[start[left] + (at >> 3)] >> (7 - (at & 7)).astype(np.uint8)) & 1 > 0
            left = left[there]
            level[left] += 1
        return level


def _base(n, mass: float, log10=np.log10):
    """log10 of a word's smoothed frequency."""
    return log10((n + UNSEEN) / mass)


def _bigram(n, level, mass: float, log10=np.log10, least=np.minimum, power=lambda k: np.where(k > 0, BASE ** (k - 1.0), 0)):
    """log10 of what a bigram counts for, with its word's frequency as prior.
    A bigram is no more frequent than its word."""
    return log10(least(power(level), n) + (n + UNSEEN) * (PRIOR / mass))


def _context(n, log10=np.log10):
    """log10 of what the word before a bigram counts for."""
    return log10(n + PRIOR)


_FILED = """part int, training boolean, docs array<long>, many array<int>, pairs binary, sizes binary, words binary,
    totals array<struct<doc_id:long,training:boolean,n_tokens:long,n_known:long,base_score:double,score:double>>"""


def _filed(texts: DataFrame, frequent: pa.Table, ends: int, mass: float, segments: int, passes: int) -> DataFrame:
    """All tokens by the pass of their bigram, and apart by ``training``.

    A row holds the tokens of a block of texts: ``docs`` and ``many`` tell
    whose they are, ``pairs`` are their bigrams, ``sizes`` their words'
    rounded counts, or 0 for words outside the frequent ones, which are
    listed in ``words``. One more row, of part -1, has what the frequent
    words add to each text's numbers without regard to bigrams: every token
    stands once after a token and once before one, so its own count is also
    that of a context.
    """
    shared = texts.sparkSession.sparkContext.broadcast(
        (frequent.column("word").to_numpy(), frequent.column("n").to_numpy()))

    def file(batches):
        head, head_count = shared.value
        for b in batches:
            data, starts = text_buffer(b.column(1))
            ids, learned = b.column(0), b.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for i, j in blocks(starts, TEXT_BYTES):
                token, owner, pair = _tokens(data, starts[i : j + 1])
                word, where = np.unique(token.view(np.int64), return_inverse=True)
                at = np.minimum(np.searchsorted(head, word), max(len(head) - 1, 0))
                there = head[at] == word if len(head) else np.zeros(len(word), bool)
                n = np.where(there, head_count[at] if len(head) else 0, 0)
                n[word == _END], there[word == _END] = ends, True
                total = lambda x: np.bincount(owner, np.where(there, x, 0)[where], j - i)
                totals = pa.StructArray.from_arrays(
                    [ids.slice(i, j - i), pa.array(learned[i:j]), pa.array(np.bincount(owner, minlength=j - i)),
                     pa.array(total(n > 0).astype(np.int64)), pa.array(total(_base(n, mass))), pa.array(total(-_context(n)))],
                    ["doc_id", "training", "n_tokens", "n_known", "base_score", "score"])
                size = np.where(there, 1 + np.rint(np.log(np.maximum(n, 1)) * _SIZE_STEPS), 0).astype(np.uint8)[where]

                row = 2 * (pair % np.uint64(segments) % np.uint64(passes)).astype(np.int64) + learned[i:j][owner]
                order = np.argsort(row.astype(np.min_scalar_type(2 * passes)), kind="stable")
                row, owner, size = row[order], owner[order], size[order]
                new = np.diff(row, prepend=-1) != 0
                cuts = np.append(np.flatnonzero(new), len(row))
                runs = np.append(np.flatnonzero(new | (np.diff(owner, prepend=-1) != 0)), len(row))
                run_cuts = pa.array(np.searchsorted(runs, cuts).astype(np.int32))
                rare = size == 0
                rare_cuts = np.concatenate([[0], np.cumsum(rare)])[cuts]
                part, count = row[cuts[:-1]], len(cuts) - 1
                rows = [
                    pa.array((part // 2).astype(np.int32)), pa.array(part % 2 > 0),
                    pa.ListArray.from_arrays(run_cuts, ids.take(pa.array(i + owner[runs[:-1]]))),
                    pa.ListArray.from_arrays(run_cuts, pa.array(np.diff(runs).astype(np.int32))),
                    _packed(_narrow(pair[order]), cuts), _packed(size, cuts), _packed(token[order][rare], rare_cuts),
                    pa.nulls(count, pa.list_(totals.type)),
                ]
                names = ["part", "training", "docs", "many", "pairs", "sizes", "words", "totals"]
                yield pa.RecordBatch.from_arrays(rows, names=names)
                last = [pa.array([-1], pa.int32()), *[pa.nulls(1, x.type) for x in rows[1:-1]],
                        pa.ListArray.from_arrays(pa.array([0, j - i], pa.int32()), totals)]
                yield pa.RecordBatch.from_arrays(last, names=names)

    filed = stored(texts.select("doc_id", "text", "training").mapInArrow(file, _FILED), "filed-tokens", "part")
    shared.destroy()  # the tokens are stored
    return filed


def score_texts(docs: DataFrame, training, id_col: str = "doc_id", text_col: str = "text",
                pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Score every document by a model of those for which the condition
    ``training`` on docs holds.

    Returns doc_id, training, n_tokens (words and one end), n_known (tokens
    that occur in training texts), train_tokens, base_score (add-0.1 word
    frequencies) and score (the bigram model), both log10 probabilities of
    the whole text. Null texts are empty: only their end is scored. Rows
    that share an id are one document of several texts: their numbers add
    up. Without training texts every token is unknown.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                        F.coalesce(training, F.lit(False)).alias("training"))
    learned = texts.where("training")
    counts = stored(word_counts(learned), "word-counts")
    frequent = _most_frequent(counts, FREQUENT_WORDS).select("word", "n").orderBy("word").toArrow()
    ends = learned.count()
    totals = counts.agg(F.count("*").alias("v"), F.sum("n").alias("n")).first()
    tokens, known = (totals["n"] or 0) + ends, totals["v"] + (ends > 0)
    mass = tokens + UNSEEN * (known + 1)

    # a bigram has no more entries than occurrences, which bounds a segment
    segments = tokens // SEGMENT_TOKENS + 1
    passes = min(-(-tokens * BITS_PER_ENTRY // 8 // pass_bytes) or 1, segments)
    filed = _filed(texts, frequent, ends, mass, segments, passes)
    filled = stored(_pair_counts(filed.where("part >= 0 and training"), segments).groupBy("segment").applyInArrow(
        _filled, "segment long, bits binary"), "segments")

    sums = ("n_tokens", "n_known", "base_score", "score")
    plain = filed.where("part = -1").select(F.explode("totals").alias("t")).select("t.*")
    parts = [plain]
    for k in range(passes):
        rows = filled.where(F.col("segment") % passes == k).orderBy("segment").toArrow()
        parts.append(_scored(filed.where(F.col("part") == k), CountFilter(rows, segments, passes), counts, mass))
        del rows
    return reduce(DataFrame.union, parts).groupBy("doc_id").agg(
        F.max("training").alias("training"), *[F.sum(c).alias(c) for c in sums]).select(
        "doc_id", "training", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def _scored(filed: DataFrame, pair_counts: CountFilter, counts: DataFrame, mass: float) -> DataFrame:
    """What the bigrams of one pass, and all that is to know of its rare
    words, add to each text's numbers, in one or more rows a text."""
    # broadcast as a value: inside the function, workers would keep two copies
    shared = filed.sparkSession.sparkContext.broadcast(pair_counts)
    pa.default_memory_pool().release_unused()  # the filter's memory
    counts_of_size = np.concatenate([[0], np.exp(np.arange(255) / _SIZE_STEPS)])

    def score(batches):
        filter_ = shared.value
        for b in batches:
            pairs, starts = text_buffer(b.column(2))
            sizes, size_starts = text_buffer(b.column(3))
            words, word_starts = text_buffer(b.column(4))
            runs = b.column(1).offsets.to_numpy()
            for i, j in blocks(starts, 1 << 22):
                docs = b.column(0).values.slice(runs[i], runs[j] - runs[i])
                many = b.column(1).values.to_numpy()[runs[i] : runs[j]]
                pair, where = np.unique(_wide(pairs[starts[i] : starts[j]]), return_inverse=True)
                level = filter_.levels(pair)[where]
                size = sizes[size_starts[i] : size_starts[j]]
                value = np.where(size > 0, _bigram(counts_of_size[size], level, mass), 0)
                begin = np.cumsum(many) - many
                rare = np.flatnonzero(size == 0)
                owner = np.searchsorted(begin, rare, "right") - 1
                word = np.frombuffer(words[word_starts[i] : word_starts[j]].tobytes(), np.int64)
                offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(many)))])
                unsure = pa.ListArray.from_arrays(
                    pa.array(offsets.astype(np.int32)),
                    pa.StructArray.from_arrays([pa.array(word), pa.array(level[rare].astype(np.int32))], ["word", "level"]))
                yield pa.RecordBatch.from_arrays(
                    [docs, pa.array(np.add.reduceat(value, begin)), unsure], names=["doc_id", "score", "rare"])

    scored = stored(filed.select("docs", "many", "pairs", "sizes", "words").mapInArrow(
        score, "doc_id long, score double, rare array<struct<word:long,level:int>>"), "scores")
    shared.destroy()  # the scores are stored
    # words outside the frequent ones are spread evenly: none is common
    rare = scored.select("doc_id", F.explode("rare").alias("rare")).select("doc_id", "rare.*").join(counts, "word", "left")
    n = F.coalesce("n", F.lit(0))
    power = lambda k: F.when(k > 0, F.pow(F.lit(BASE), k - 1)).otherwise(0.0)
    both = _bigram(n, F.col("level"), mass, F.log10, F.least, power) - _context(n, F.log10)
    unknown, none = F.lit(None).cast("boolean"), F.lit(0).cast("long")
    return scored.select("doc_id", unknown, none, none, F.lit(0.0), "score").union(
        rare.select("doc_id", unknown, none, F.col("n").isNotNull().cast("long"), _base(n, mass, F.log10), both))
