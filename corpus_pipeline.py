"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written
as Parquet and reread as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.llm import language, line_runs, mixing, packing, simhash
from gaugeflow.llm.frames import stored, table


def identify_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents whose language is not recognised."""
    return language.with_known_language(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut later copies of repeated line runs; documents that were nothing else go."""
    return line_runs.without_repeated_runs(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each SimHash near-duplicate group."""
    return simhash.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat documents until their sources have their target shares."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Tokenise and pack documents into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("identify_language", identify_language),
    ("remove_repeated_lines", remove_repeated_lines),
    ("remove_near_duplicates", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` table under ``base``; returns the packed pieces."""
    docs = table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name)
    return docs
