"""Language identification by segmentation-marginalised unigrams.

A text is a sequence of words, and a word can be cut into pieces of a fixed
public vocabulary in many ways. Each language has a probability for every
piece; a word's probability in a language sums over all its segmentations
(forward algorithm). The best language is the one that makes the whole text
most probable.
"""

from __future__ import annotations

import base64
import math
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slabline.llm.storage import stored
from slabline.llm.words import LOWER, blocks, hashed_words, text_buffer

UNKNOWN = "und"

#: Longest piece used, in bytes: a piece is looked up as one 64-bit integer.
PIECE_BYTES = 8

#: Longer words are scored in stretches of this many bytes.
WORD_BYTES = 48

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = 18


def read_pieces(path: str | None = None) -> list[bytes]:
    """The pieces of up to PIECE_BYTES bytes of a vocabulary file with one
    base64 piece and its rank per line; by default the multilingual one of
    the folder TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]).lower() for line in lines if line.strip()}
    pieces |= {bytes([b]) for b in range(256)}  # every text can be cut
    return sorted(p for p in pieces if len(p) <= PIECE_BYTES and b"\0" not in p)


class PieceTable:
    """Finds pieces in byte strings, all positions at once."""

    def __init__(self, pieces: list[bytes]):
        self.size = len(pieces)
        self.longest = max(map(len, pieces))
        self.keys = np.zeros(1 << _TABLE_BITS, np.uint64)
        self.ids = np.full(1 << _TABLE_BITS, -1, np.int32)
        for i, piece in enumerate(pieces):
            key = int.from_bytes(piece, "little")
            slot = (key * int(_MULTIPLIER) % 2**64) >> (64 - _TABLE_BITS)
            while self.ids[slot] >= 0:
                slot = (slot + 1) % len(self.ids)
            self.keys[slot], self.ids[slot] = key, i

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which byte strings, as integers, are pieces, and which pieces."""
        slot = ((keys * _MULTIPLIER) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
        there = self.keys[slot]
        same = there == keys
        open_ = np.flatnonzero(~same & (there != 0))  # other pieces sit in the slot
        while len(open_):
            slot[open_] = (slot[open_] + 1) % len(self.ids)
            there = self.keys[slot[open_]]
            hit = there == keys[open_]
            same[open_[hit]] = True
            open_ = open_[~hit & (there != 0)]
        at = np.flatnonzero(same)
        return at, self.ids[slot[at]]


def _distinct_words(data: np.ndarray, starts: np.ndarray):
    """Every word of consecutive texts as a number, the first word of each
    text, and the distinct words' bytes, each after a space."""
    words, first, begins, ends = hashed_words(data, starts, lower=True)
    # stretches of long words count as words of their own
    _, sample, number = np.unique(words, return_index=True, return_inverse=True)
    begin, length = begins[sample], ends[sample] - begins[sample]
    cuts = -(-length // WORD_BYTES)
    part = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    part_begin = np.repeat(begin, cuts) + part * WORD_BYTES
    part_length = np.minimum(np.repeat(length, cuts) - part * WORD_BYTES, WORD_BYTES) + 1
    first_byte = np.concatenate([[0], np.cumsum(part_length)])
    at = np.arange(first_byte[-1]) - np.repeat(first_byte[:-1], part_length) - 1
    text = np.where(at < 0, 32, LOWER[data[np.maximum(np.repeat(part_begin, part_length) + at, 0)]]).astype(np.uint8)
    return number, first, np.cumsum(cuts) - cuts, text, first_byte


def _pieces_by_end(text: np.ndarray, first_byte: np.ndarray, table: PieceTable):
    """The pieces in words sorted from long to short. For each end position,
    how many words reach it, and the start, words and pieces of all matches
    that end there. Also returns the sort order first."""
    length = np.diff(first_byte)
    order = np.argsort(-length, kind="stable")
    begin, length = first_byte[:-1][order], length[order]

    def ends():
        keys: dict[int, np.ndarray] = {}
        for end in range(1, (int(length[0]) if len(length) else 0) + 1):
            live = int(np.searchsorted(-length, -end, "right"))
            byte = text[begin[:live] + end - 1].astype(np.uint64)
            keys.pop(end - 1 - table.longest, None)
            keys[end - 1] = np.zeros(live, np.uint64)
            matches = []
            for start in keys:
                keys[start] = keys[start][:live] | (byte << np.uint64(8 * (end - 1 - start)))
                matches.append((start, *table.find(keys[start])))
            yield end, live, matches

    return order, length, ends()


def word_scores(text: np.ndarray, first_byte: np.ndarray, table: PieceTable, chance: np.ndarray) -> np.ndarray:
    """log P(word | language), summed over all segmentations; chance holds a
    row of piece probabilities per piece."""
    order, length, ends = _pieces_by_end(text, first_byte, table)
    total = np.zeros((len(order), chance.shape[1]))
    forward = {}  # probability of the bytes before a position
    for end, live, matches in ends:
        reach = np.zeros((live, chance.shape[1]))
        for start, word, piece in matches:
            gain = chance.take(piece, axis=0)
            if start:
                gain *= forward[start].take(word, axis=0)
            gain += reach.take(word, axis=0)
            reach[word] = gain
        done = int(np.searchsorted(-length, -end, "left"))
        total[done:live] = reach[done:]
        forward[end] = reach
        forward.pop(end - table.longest, None)
    out = np.empty_like(total)
    out[order] = np.log(total)
    return out


def piece_counts(docs: DataFrame, pieces: list[bytes]) -> DataFrame:
    """(lang, piece, n): how often each piece occurs in the words of each
    language's texts, from docs (lang, text)."""

    def count(batches):
        table = PieceTable(pieces)
        for b in batches:
            data, starts = text_buffer(b.column(1))
            langs = np.array(b.column(0).to_pylist(), object)
            for lang in sorted(set(langs)):
                sums = np.zeros(len(pieces))
                for i in np.flatnonzero(langs == lang):
                    number, _, first_part, text, first_byte = _distinct_words(data, starts[i : i + 2])
                    if not len(number):
                        continue
                    parts = np.diff(np.concatenate([first_part, [len(first_byte) - 1]]))
                    order, _, ends = _pieces_by_end(text, first_byte, table)
                    weight = np.repeat(np.bincount(number), parts)[order]
                    for _, _, matches in ends:
                        for _, word, piece in matches:
                            sums += np.bincount(piece, weight[word], len(pieces))
                some = np.flatnonzero(sums)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(some), pa.string()), pa.array(some.astype(np.int32)), pa.array(sums[some].astype(np.int64))],
                    names=["lang", "piece", "n"],
                )

    parts = docs.select("lang", "text").mapInArrow(count, "lang string, piece int, n long")
    return parts.groupBy("lang", "piece").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Piece probabilities of each language."""

    def __init__(self, languages: list[str], pieces: list[bytes], chance: np.ndarray):
        self.languages, self.pieces, self.chance = languages, pieces, chance


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          vocabulary: str | None = None, texts_per_language: int = 2000) -> LanguageModel:
    """Learn from labelled documents: per language the ``texts_per_language``
    texts whose ids have the least hashes. Rows without a label or text are
    left out; without any labelled row the model knows no language."""
    labelled = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    known = labelled.where("lang is not null and text is not null").select("id", "lang")
    # first drop the ids whose hashes are too great to be chosen: ten standard
    # deviations above the share wanted leave enough, and few more than that
    room = texts_per_language + 10 * math.sqrt(texts_per_language) + 100
    sizes = known.groupBy("lang").count()
    place = F.xxhash64("id") / 2.0**64 + 0.5
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (
        known.join(F.broadcast(sizes), "lang")  # a row for each language
        .where(place <= room / F.col("count"))
        .select("id", "lang", F.row_number().over(order).alias("rank"))
        .where(F.col("rank") <= texts_per_language)
        .select("id", "lang")
        .distinct()
    )
    pieces = read_pieces(vocabulary)
    # at most texts_per_language ids for each language
    sample = labelled.join(F.broadcast(chosen), ["id", "lang"], "left_semi")
    rows = piece_counts(sample, pieces).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.full((len(languages), len(pieces)), 0.5)
    for i, lang in enumerate(languages):
        own = rows[rows["lang"] == lang]
        counts[i, own["piece"].to_numpy()] += own["n"].to_numpy()
    return LanguageModel(languages, pieces, (counts / counts.sum(axis=1, keepdims=True)).T.copy())


def _has_letter(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether each text has a letter of any script."""
    lower = LOWER[data]
    ascii_letters = np.concatenate([[0], np.cumsum((lower >= 97) & (lower <= 122))])
    out = ascii_letters[starts[1:]] > ascii_letters[starts[:-1]]
    for i in np.flatnonzero(~out & (starts[1:] > starts[:-1])):
        out[i] = any(c.isalpha() for c in data[starts[i] : starts[i + 1]].tobytes().decode("utf-8", "replace"))
    return out


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score, fit) for every document, from its whole text only.

    The score is the language's share of the text's probability over all
    learned languages, from 0 to 1; fit is the logarithm of that probability
    for each byte of the text. Null texts, texts without a letter, and
    every text when no language was learned get ``und`` and 0. Equal texts
    get equal results; ties go to the first language by name.
    """
    languages, pieces, chance = np.array([*model.languages, UNKNOWN], object), model.pieces, model.chance

    def batch(batches):
        table = PieceTable(pieces)
        for b in batches:
            data, starts = text_buffer(b.column(1))
            best = np.full(b.num_rows, len(languages) - 1)
            score, fit = np.zeros(b.num_rows), np.full(b.num_rows, -np.inf)
            for i, j in blocks(starts) if len(languages) > 1 else ():
                number, first, first_part, text, first_byte = _distinct_words(data, starts[i : j + 1])
                if not len(number):
                    continue
                scores = np.add.reduceat(word_scores(text, first_byte, table, chance), first_part)
                sums = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(scores[number], axis=0)])
                total = sums[first[1:]] - sums[first[:-1]]
                share = np.exp(total - total.max(axis=1, keepdims=True))
                named = _has_letter(data[starts[i] : starts[j]], starts[i : j + 1] - starts[i])
                best[i:j] = np.where(named, share.argmax(axis=1), best[i:j])
                score[i:j] = np.where(named, share.max(axis=1) / share.sum(axis=1), 0)
                fit[i:j] = total.max(axis=1) / np.maximum(starts[i + 1 : j + 1] - starts[i:j], 1)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(languages[best], pa.string()), pa.array(score), pa.array(fit)], names=["id", "lang_pred", "score", "fit"]
            )

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        batch, f"id {kind}, lang_pred string, score double, fit double"
    )


def in_known_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                      min_score: float = 0.5, most_unlike: float = 1.35, **options) -> DataFrame:
    """The documents in a language that labelled ones are written in, with
    all their columns. Texts without any letter go.

    A language is recognised with at least ``min_score``. As the score only
    compares the learned languages, a text must also read like one of them:
    it is refused if its letters are less probable, by ``most_unlike`` times
    in log probability a byte, than those of the language's labelled texts in
    the median. Digits and signs tell no language and are left out.
    """
    letters = docs.withColumn(text_col, F.regexp_replace(text_col, r"[^\p{L}\p{M}]+", " "))
    model = train(letters, id_col, text_col, lang_col, **options)
    found = stored(identify(letters, model, id_col, text_col), "languages")
    labelled = found.join(docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang_pred")), ["id", "lang_pred"])
    usual = labelled.groupBy("lang_pred").agg(F.percentile_approx("fit", 0.5).alias("usual"))
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score) & (F.col("fit") >= F.col("usual") * most_unlike)
    refused = found.join(F.broadcast(usual), "lang_pred", "left").where(~F.coalesce(known, F.lit(False))).select(
        F.col("id").alias("_refused"))  # one row of ``usual`` for each language
    return docs.join(refused, docs[id_col] == refused["_refused"], "left_anti")
