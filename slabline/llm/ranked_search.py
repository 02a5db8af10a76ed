"""Ranked lexical search of all documents for a set of query items.

Only terms that some item holds can add to a score, so every document is
reduced to its bag: the frequencies of those terms. Bags repeat, in copies
and in short documents, and two documents of the same bag and the same
length norm score alike for every item. Such classes are found by a hash of
both, which is confirmed on the bags themselves, and each class is scored
once. The best classes of an item are then expanded into their documents by
ascending id.

Items are taken in blocks, each against all documents, so that what is sent
to the workers stays bounded.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slabline.llm.storage import stored
from slabline.llm.words import blocks, hashed_words, text_buffer

#: Distinct (item, term) pairs of one block of items, about 20 bytes each.
BLOCK_TERMS = 1 << 20

#: Numbers that one step of scoring works on.
_CELLS = 1 << 21

#: Bytes that stand between terms: all of ASCII but letters and digits.
_APART = np.ones(256, bool)
_APART[48:58] = _APART[65:91] = _APART[97:123] = _APART[128:] = False

_ENTRY = np.dtype([("term", "<u4"), ("tf", "<u4")])

#: The same ranking in SQL over views ``documents`` and ``benchmark``, for
#: tables small enough to join every document with every item.
RANKING_SQL = r"""
WITH terms_of AS (
  SELECT doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents),
item_terms AS (
  SELECT item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark),
tf AS (SELECT doc_id, term, count(*) AS tf FROM terms_of GROUP BY ALL),
norm AS (
  SELECT doc_id, 25 + (75 * count(*) * (SELECT count(DISTINCT doc_id) FROM terms_of))
    // (SELECT count(*) FROM terms_of) AS m
  FROM terms_of GROUP BY doc_id),
weight AS (
  SELECT term, CAST(floor(1000 * ln((2 * (SELECT count(DISTINCT doc_id) FROM terms_of) + 2)
    / (2 * count(*) + 1))) AS BIGINT) AS w
  FROM tf GROUP BY term),
scores AS (
  SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m))) AS BIGINT) AS score
  FROM item_terms JOIN tf USING (term) JOIN weight USING (term) JOIN norm USING (doc_id)
  GROUP BY item_id, doc_id),
ranked AS (
  SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
    doc_id, score
  FROM scores WHERE score > 0)
SELECT * FROM ranked WHERE rank <= 10
"""


def _terms(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The terms of consecutive texts and the text each belongs to."""
    terms, first, _, _ = hashed_words(data, starts, lower=True, apart=_APART)
    return terms, np.repeat(np.arange(len(first) - 1), np.diff(first))


def item_terms(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item, term, n): how often each item holds each of its terms. Repeated
    rows count once; different texts of one id make up one item."""

    def count(batches):
        for b in batches:
            term, owner = _terms(*text_buffer(b.column(1)))
            yield pa.RecordBatch.from_arrays(
                [b.column(0).take(pa.array(owner)), pa.array(term.view(np.int64))], names=["item", "term"])

    texts = items.select(F.col(id_col).cast("long").alias("item"), F.col(text_col).alias("text")).distinct()
    return texts.mapInArrow(count, "item long, term long").groupBy("item", "term").agg(F.count("*").alias("n"))


def _bags(texts: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n, bag): the terms of each text, repeats included, and the
    frequencies of those in the sorted ``vocabulary``. Texts without a term
    are left out."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def reduce_texts(batches):
        known = shared.value
        for b in batches:
            data, starts = text_buffer(b.column(1))
            sizes, bags = [], []
            for i, j in blocks(starts):
                term, owner = _terms(data, starts[i : j + 1])
                sizes.append(np.bincount(owner, minlength=j - i))
                at = np.searchsorted(known, term)
                here = known[np.minimum(at, len(known) - 1)] == term
                key, tf = np.unique(owner[here] * len(known) + at[here], return_counts=True)
                entry = np.empty(len(key), _ENTRY)
                entry["term"], entry["tf"] = key % len(known), tf
                cuts = np.searchsorted(key, np.arange(j - i + 1) * len(known))
                bags += [entry[x:y].tobytes() for x, y in zip(cuts[:-1], cuts[1:])]
            n = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
            some = pa.array(n > 0)
            yield pa.RecordBatch.from_arrays(
                [x.filter(some) for x in (b.column(0), pa.array(n), pa.array(bags, pa.binary()))], names=["doc_id", "n", "bag"])

    return texts.mapInArrow(reduce_texts, "doc_id long, n long, bag binary")


def _entries(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The entries of consecutive bags, and where each bag's begin."""
    data, starts = text_buffer(column)
    first = (starts - starts[0]) // _ENTRY.itemsize
    return data[starts[0] : starts[-1]].view(_ENTRY), first


def _document_counts(bags: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each term of the vocabulary."""

    def count(batches):
        held = np.zeros(terms, np.int64)
        for b in batches:
            held += np.bincount(_entries(b.column(0))[0]["term"], minlength=terms)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["term", "df"])

    rows = bags.select("bag").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    df = np.zeros(terms, np.int64)
    df[rows.column("term").to_numpy()] = rows.column("df").to_numpy()
    return df


class _Best:
    """The k best classes of every item seen so far, by score and then by
    the class's smallest document."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.zeros(items, np.int64)
        self.item = self.score = self.doc = np.zeros(0, np.int64)

    def offer(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """scores: classes x items."""
        row, item = np.nonzero(scores >= np.maximum(self.least, 1))
        item, score, doc = (np.concatenate(x) for x in (
            (self.item, item), (self.score, scores[row, item]), (self.doc, docs[row])))
        order = np.lexsort((doc, -score, item))
        item, score, doc = item[order], score[order], doc[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        kept = rank < self.k
        self.item, self.score, self.doc = item[kept], score[kept], doc[kept]
        last = rank == self.k - 1
        self.least[item[last]] = score[last]


def _scored(classes: DataFrame, ids: np.ndarray, first: np.ndarray, item: np.ndarray, weight: np.ndarray, k: int) -> DataFrame:
    """Each task's best classes of every item. ``item`` and ``weight`` hold,
    from first[t] to first[t + 1], the items with term t, by their place in
    ``ids``."""
    shared = classes.sparkSession.sparkContext.broadcast((ids, first, item, weight))

    def score(batches):
        ids, first, item, weight = shared.value
        items = len(ids)
        best = _Best(items, k)
        rows = max(_CELLS // items, 1)
        for b in batches:
            entry, at = _entries(b.column(2))
            tf, term = entry["tf"].astype(np.int64), entry["term"]
            owner = np.repeat(np.arange(b.num_rows), np.diff(at))
            part = 1_000_000_000 * tf // (1000 * tf + 8 * b.column(1).to_numpy()[owner])
            many = first[term + 1] - first[term]
            work = np.concatenate([[0], np.cumsum(many)])
            docs, i = b.column(0).to_numpy(), 0
            while i < b.num_rows:
                j = int(np.searchsorted(work[at], work[at[i]] + _CELLS, "right")) - 1
                j = min(max(j, i + 1), i + rows, b.num_rows)
                x, y = at[i], at[j]
                each = np.repeat(np.arange(x, y), many[x:y])
                place = np.arange(len(each)) - (work[each] - work[x]) + first[term[each]]
                scores = np.zeros((j - i, items), np.int64)
                np.add.at(scores.reshape(-1), (owner[each] - i) * items + item[place], weight[place] * part[each])
                best.offer(scores, docs[i:j])
                i = j
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[best.item], best.doc, best.score)], names=["item_id", "class", "score"])

    return classes.mapInArrow(score, "item_id long, class long, score long")


def _ranked(rows: DataFrame, partition: list[str], order: list, k: int, rank: str) -> DataFrame:
    return rows.withColumn(rank, F.row_number().over(Window.partitionBy(*partition).orderBy(*order))).where(F.col(rank) <= k)


def _search_block(texts: DataFrame, terms: pa.Table, k: int) -> DataFrame:
    """The ranking for one block of items, given as (item, term, n) rows."""
    ids, item = np.unique(terms.column("item").to_numpy(), return_inverse=True)
    vocabulary, term = np.unique(terms.column("term").to_numpy().view(np.uint64), return_inverse=True)
    bags = stored(_bags(texts, vocabulary), "bags")
    total = bags.agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    df = _document_counts(bags, len(vocabulary))
    weight = np.array([math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * int(x) + 1))) for x in df], np.int64)
    order = np.argsort(term, kind="stable")
    first = np.searchsorted(term[order], np.arange(len(vocabulary) + 1))

    norm = F.expr(f"25L + (75L * n * {total['docs']}L) div {max(total['terms'] or 0, 1)}L")
    alike = Window.partitionBy("hash", "m", "bag").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0)
    members = bags.where(F.length("bag") > 0).select("doc_id", "bag", norm.alias("m")).withColumn("hash", F.xxhash64("m", "bag"))
    members = members.select(
        "*", F.row_number().over(alike).alias("member"), F.first("doc_id").over(alike).alias("class")).where(F.col("member") <= k)
    members = stored(members.select(
        "class", "doc_id", "m", "member", F.when(F.col("member") == 1, F.col("bag")).alias("bag")), "classes")

    classes = members.where("member = 1").select("class", "m", "bag")
    weights = terms.column("n").to_numpy()[order] * weight[term[order]]
    best = _ranked(_scored(classes, ids, first, item[order], weights, k), ["item_id"], [F.desc("score"), "class"], k, "place")
    found = best.join(members.select("class", "doc_id"), "class")
    return _ranked(found, ["item_id"], [F.desc("score"), "doc_id"], k, "rank").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``k`` documents that score highest for each item.

    Returns item_id, rank (from 1), doc_id and score, which is above 0; equal
    scores are ranked by ascending doc_id. Items without a match, without
    text or without an id have no rows. Null texts and those without a term
    count nowhere.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    terms = stored(item_terms(items.where(F.col(item_col).isNotNull()), item_col), "item-terms")
    parts = -(-terms.count() // block_terms)
    block = F.pmod(F.xxhash64("item"), F.lit(max(parts, 1)))
    dealt = (terms.where(block == i).toArrow() for i in range(parts))
    found = [_search_block(texts, own, k) for own in dealt if own.num_rows]
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
