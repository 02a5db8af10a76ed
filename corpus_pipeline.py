"""From raw documents to a training corpus.

Each stage takes what the one before kept: documents in a known language,
without lines that repeat across documents, one of each group of near
duplicates, without benchmark passages, mixed by source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slabline.llm.decontamination import drop_leaks
from slabline.llm.language_id import in_known_language
from slabline.llm.line_dedup import drop_repeated_lines
from slabline.llm.mixing import mix
from slabline.llm.near_dedup import drop_near_duplicates
from slabline.llm.storage import stored
from slabline.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return in_known_language(docs)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_repeated_lines(docs)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mix(docs)


STAGES = [
    ("language", known_language),
    ("repeated lines", unrepeated_lines),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark passages", without_benchmark),
    ("source mixture", mixed_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixed corpus of the ``documents`` table of a folder. Every stage's
    result is written to the shared folder before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
