"""Keep silver results and gold features up to date as deliveries of result lines arrive.

Candidacies belong to one election year, so a delivery changes only the years
that occur among its lines. Those years are built again from all their lines
and replace the stored ones; other years are neither read nor written, since all
tables are partitioned by year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from psephos.operators import curate, features
from psephos.sources import bronze, store


def _paths(warehouse: str) -> tuple[str, str, str]:
    return tuple(store.table_path(warehouse, *t) for t in (
        ("bronze", "results"), ("silver", "results"), ("gold", "features")))


def refresh_results(delivery: DataFrame, affidavits: DataFrame, census: DataFrame,
                    warehouse: str) -> list[int | None]:
    """Take in raw result lines; return the election years that were built again.

    The lines join the bronze table last, so that a delivery that failed
    part-way can be given again. A delivery without lines changes nothing.
    """
    spark = delivery.sparkSession
    bronze_path, silver_path, gold_path = _paths(warehouse)
    new = store.materialized(bronze.bronze_results(delivery), "delivery")
    years = [r["year"] for r in new.select("year").distinct().collect()]
    if not years:
        return []
    held = store.read_table(spark, bronze_path)
    lines = new if held is None else held.withColumn("year", F.col("year").cast("int")).unionByName(new)
    touched = F.col("year").isin([y for y in years if y is not None])
    if None in years:
        touched = touched | F.col("year").isNull()
    silver = store.materialized(curate.silver_results(lines.where(touched)), "touched-results")
    store.replace_years(silver, silver_path)
    store.replace_years(features.gold_features(affidavits, silver, census), gold_path)
    store.append_table(new, bronze_path, ["year"])
    return years


def stored_features(spark: SparkSession, warehouse: str) -> tuple[DataFrame, DataFrame]:
    """The stored silver results and gold features."""
    return tuple(spark.read.parquet(path).withColumn("year", F.col("year").cast("int")).select(*columns)
                 for path, columns in zip(_paths(warehouse)[1:], (curate.SILVER_RESULT_COLUMNS, features.GOLD_COLUMNS)))


def rows_by_year(spark: SparkSession, warehouse: str, refreshed: list[int | None]) -> DataFrame:
    """Stored rows of each election year, and whether it is among ``refreshed``."""
    silver, gold = (t.groupBy("year").count() for t in stored_features(spark, warehouse))
    return (silver.where("year is not null").withColumnRenamed("count", "silver_rows")
            .join(gold.withColumnRenamed("count", "gold_rows"), "year", "left")
            .select("year", "silver_rows", F.coalesce("gold_rows", F.lit(0)).alias("gold_rows"),
                    F.col("year").isin([y for y in refreshed if y is not None]).alias("refreshed")))
