"""Corpus jobs over a folder of tables: each takes the session and the
folder, and covers the whole ``documents`` or ``pages`` table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabline.llm import (
    decontamination, fingerprints, hard_negatives, html_text, language_id, line_dedup, mixing, near_dedup,
    ngram_scoring, packing, ranked_search, substring_dedup, url_reputation,
)
from slabline.llm.url_reputation import Rule
from slabline.sources.tables import read_table

URL_RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def _held_out(folds: int):
    """A fixed share of documents that models never learn from."""
    return F.expr(f"crc32(cast(cast(doc_id as string) as binary)) % {folds} = 0")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document goes into a corpus of one and a half times the
    size, with sources weighted 5, 2, 1 in turn and at most doubled."""
    return mixing.mixture(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents contain, with the edits found."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many lines repeat across documents and go, and a
    digest of the text that stays."""
    docs = read_table(spark, data_dir, "documents")
    index = line_dedup.LineIndex(spark, min_chars=40, min_docs=5)
    index.add(docs)
    return index.clean(docs).select(
        F.col("doc.doc_id").alias("doc_id"), "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many words lie in passages of 50 words or more that
    an earlier document holds, and a digest of the other words."""
    kept = substring_dedup.without_repeated_passages(read_table(spark, data_dir, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep by their url: by rule, else by how many of the
    host's pages hold readable text."""
    pages = read_table(spark, data_dir, "pages")
    outcomes = pages.select(
        url_reputation.host_of(F.col("url")).alias("host"), url_reputation.wordy(F.col("html")).alias("good"))
    return url_reputation.judge_urls(pages, outcomes, URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.train(docs.where(~_held_out(5)))
    found = language_id.identify(docs, model).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", _held_out(5).alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return near_dedup.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), words_per_shingle=4, percent=80)


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is to a language model of nine tenths of
    them, beside plain word frequencies."""
    scored = ngram_scoring.score_texts(read_table(spark, data_dir, "documents"), ~_held_out(10))
    return scored.withColumn("training", ~F.col("training")).withColumnRenamed("training", "held_out")


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and how it follows an edit."""
    return fingerprints.edited_fingerprints(read_table(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of at
    most 2,048 tokens. The tokenizer is read from ``TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(read_table(spark, data_dir, "documents"), tokenizer, end_id=1)


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, where every seventh row has
    been given the next label on purpose."""
    vectors = hard_negatives.whole_vectors(read_table(spark, data_dir, "embeddings"), scale=256)
    shifted = F.when(F.col("id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors.withColumn("label", shifted), F.col("id") % 50 == 0)
