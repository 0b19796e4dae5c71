"""The corpus operators applied to whole tables: each job takes a session and a table folder.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels``
(``doc_id``, ``toxic``) and ``embeddings`` (``vec_id``, ``embedding``, ``label``).
Models learn from documents whose id's CRC-32, modulo 5, is not 0; the others are held out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm import bestfit, divergence, embeddings, language, line_runs, mixing, packing, passages, pii, resampling, simhash, topk, toxicity
from gaugeflow.llm.frames import table


def held_out() -> Column:
    """Whether a document is kept from the models' training rows."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def remaining_text(spark: SparkSession, base: str) -> DataFrame:
    """What stays of every document once passages that an earlier one holds are removed."""
    return passages.remaining_text(table(spark, base, "documents"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document."""
    docs = table(spark, base, "documents")
    model = language.train_language_model(docs.where(~held_out()))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "trusted")


def repeated_line_runs(spark: SparkSession, base: str) -> DataFrame:
    """Later copies of repeated line runs in all documents."""
    return line_runs.repeated_runs(table(spark, base, "documents")).drop("row")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five best partners by exact inner product of every vector whose id is divisible by 50."""
    return topk.top_inner_products(table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.simhash_groups(table(spark, base, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return embeddings.vector_groups(table(spark, base, "embeddings"))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data found in every document."""
    return pii.find_personal_data(table(spark, base, "documents"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    labels = table(spark, base, "labels").select("doc_id", "toxic").where(~held_out())
    model = toxicity.train_toxicity_model(docs, docs.join(labels, "doc_id"))
    return toxicity.score_toxicity(docs, model).withColumn("held_out", held_out())


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's pieces in training sequences of 4096 tokens, with a checksum of their ids."""
    pieces = packing.pack(table(spark, base, "documents"))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document the weighted source mix takes."""
    return mixing.mix_takes(table(spark, base, "documents"))


def whole_packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's pieces in as few sequences of 1024 tokens as possible, with a checksum of their ids."""
    pieces = bestfit.pack_whole(table(spark, base, "documents"))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def target_like_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank among the 5 % that are drawn by it."""
    return resampling.importance_draw(table(spark, base, "documents"), table(spark, base, "benchmark")).drop("row")


def source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """How the sources of each language differ, and the terms that each uses most beyond its language."""
    return divergence.source_divergence(table(spark, base, "documents"))
