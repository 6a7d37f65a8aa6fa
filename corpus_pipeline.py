"""The corpus pipeline: quality filter, near-duplicates, source mix, packing.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which
is stored and read again as the next stage's documents. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from psephos.llm import jaccard, mixing, packing, quality
from psephos.llm.queries import ACCEPTED, size_class
from psephos.llm.tables import beside, documents, semi_join, stored


def keep_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the quality labels accepts."""
    labels = spark.read.parquet(os.path.join(source_dir, "labels.parquet"))

    def accepted(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("size_class", size_class())
        machine = quality.train(quality.sample_examples(rows, labels, "quality"), ["size_class"])
        return quality.score(rows, machine, ["size_class"]).where(F.col("score") >= ACCEPTED)

    return beside(docs, accepted)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document, the one of smallest id, of each component of near-duplicates.

    Near-duplicates share four fifths of their 5-word shingles. Documents
    without words have no duplicates but repetitions of their own row.
    """
    found = jaccard.near_duplicates(docs)
    kept = (found.groupBy(F.coalesce("component", "row_key").alias("_component"))
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("one"))
            .select(F.col("one.row_key").alias("_key")).distinct())
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    return semi_join(keyed, stored(kept), "_key").dropDuplicates(["_key"]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents repeated and thinned so that sources weigh 5 : 2 : 1."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Places of all documents in sequences of 2048 words."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_one_of_similar),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = documents(spark, source_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir))
    return docs
