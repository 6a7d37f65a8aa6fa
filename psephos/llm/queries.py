"""The corpus jobs with production parameters: (spark, folder of tables) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from psephos.llm import jaccard, licences, mixing, packing, quality, repeated_passages, search, suffix_tree
from psephos.llm.tables import documents

ACCEPTED = 0.7  # quality from which a document is kept


def size_class() -> Column:
    """Metadata of a document: the power of two below its recorded length."""
    return F.floor(F.log2(F.greatest("n_chars", F.lit(1)))).cast("string").alias("size_class")


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the mix to 5 : 2 : 1 takes each document."""
    return mixing.mixture_report(documents(spark, source_dir))


def text_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probabilities of all texts; a fifth, by a checksum of the id, is held out of learning."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    docs = documents(spark, source_dir).select(
        "doc_id", F.coalesce(remainder == 1, F.lit(False)).alias("held_out"), "text")
    return suffix_tree.score(docs, docs.where(~F.col("held_out")))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of documents that share 85% of their distinct 4-word shingles."""
    return jaccard.near_duplicates(documents(spark, source_dir), width=4, percent=85).select(
        "doc_id", "n_shingles", "component_id", "n_links")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every text; a quarter of the labels, by a checksum of the id, is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = documents(spark, source_dir).select("doc_id", "text", size_class(), held_out.alias("held_out"))
    labels = spark.read.parquet(os.path.join(source_dir, "labels.parquet")).where(~held_out)
    machine = quality.train(quality.sample_examples(docs, labels, "quality"), ["size_class"])
    return quality.score(docs, machine, ["size_class"]).select(
        "doc_id", "held_out", "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in sequences of 2048 words, apart from its near-duplicates."""
    docs = documents(spark, source_dir)
    similar = jaccard.near_duplicates(docs).select("row_key", F.col("component").alias("cluster"))
    return packing.pack(docs, clusters=similar)


def licence_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known licences that documents consist of or hold as a line."""
    return licences.scan(documents(spark, source_dir), licences.known_licences(spark))


def similar_by_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each fiftieth document's text best, itself among them."""
    docs = documents(spark, source_dir)
    queries = docs.where(F.col("doc_id") % 50 == 0).select(F.col("doc_id").alias("query_id"), "text")
    return search.top_k(docs, queries)


def unrepeated_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of all texts without the passages of 13 words or more that an earlier document holds."""
    return repeated_passages.without_repeats(documents(spark, source_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
