"""Stages that clean a table of documents for training.

Each takes (spark, docs, folder) and returns what goes on to the next; all but
packing return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import jaccard, language, packing, secrets
from strata.llm.common import free_name, tokenizer_file

#: Posterior below which it is unclear in which of the learned languages a text is.
SURE = 0.5


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, those in none of the learned languages and those whose language is unclear."""
    model = language.learn(docs.where(~language.held_out(F.col("doc_id"))))
    if not model.languages:  # nothing to learn from: no ground to reject anything
        return docs
    return docs.where(language.known(F.col("text"), model, SURE))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near copies, also where ids are null or repeated."""
    kept = jaccard.jaccard_join(docs).where("first").select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash"))
    text = free_name(docs, "hash")
    rows = docs.withColumn(text, F.xxhash64("text")).join(
        kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col(text) == F.col("kept_hash")), "left_semi")
    # Rows that repeat an id and a text are one document.
    return rows.dropDuplicates(["doc_id", text]).drop(text)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in place of each secret; all documents stay."""
    found = free_name(docs, "secrets")
    marked = secrets.with_secrets(docs, name=found)
    text = F.when(F.size(found) > 0, secrets.redacted(F.col("text"), F.col(found))).otherwise(F.col("text"))
    marked = marked.withColumn("text", text)
    if "n_chars" in docs.columns:
        marked = marked.withColumn("n_chars", F.when(F.size(found) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return marked.select(*docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of at most 2048 tokens."""
    return packing.packed_documents(docs, tokenizer_file("byte_bpe_50k.json"))
