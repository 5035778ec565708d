"""From raw documents to packed token sequences: language, near duplicates, credentials, packing."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import language, near_duplicates, packing, secrets
from tidemark.llm.stored import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language; a missing lang becomes the predicted one.

    If no document has a lang, there is nothing to predict from: texts with a letter stay, and their lang stays null.
    """
    model = language.fit_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("lang_pred", language.language_of(F.col("text"), model)["language"])
    kept = found.where(F.col("lang_pred") != language.UNKNOWN)
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class, and one of rows that repeat id and text."""
    classes = near_duplicates.near_duplicate_classes(docs)
    dropped = stored(classes.where("doc_id <> class_id").select("doc_id"), "near-duplicates")
    if dropped.count() <= near_duplicates.BROADCAST_IDS:
        dropped = F.broadcast(dropped)
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    ids = repeated.count()
    if not ids:
        return kept
    if ids <= near_duplicates.BROADCAST_IDS:
        repeated = F.broadcast(repeated)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential in the texts; n_chars is the new length."""
    cleaned = docs.withColumn("text", secrets.masked(F.col("text")))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into token sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("credentials", mask_credentials),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each to the table that the one before it has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
