"""The whole flow: raw sources to bronze, the quality gate, silver curation, gold, table checks.

Each layer is written and then read back from storage by the next step, so a
failure re-runs from the last written layer, never from the raw pages. The
gate collects only its six check rows; a failed check leaves the silver
results table as it was.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from psephos.operators import curate, features, quality
from psephos.plans.layers import Layers
from psephos.sources import bronze, store

log = logging.getLogger(__name__)

TABLES = ("results", "census", "affidavits")


def check_tables_populated(spark: SparkSession, warehouse: str,
                           layers: tuple[str, ...] = ("bronze", "silver")) -> DataFrame:
    """Each (layer, table) exists and has rows; bronze failures warn, silver failures are errors."""
    rows = []
    for layer in layers:
        for table in TABLES:
            n = store.row_count(spark, store.table_path(warehouse, layer, table))
            rows.append((layer, table, n is not None, n, n is not None and n > 0,
                         "warning" if layer == "bronze" else "error"))
    return spark.createDataFrame(rows, "layer string, table_name string, exists boolean, "
                                       "rows bigint, passed boolean, severity string")


def curate_all_layers(spark: SparkSession, source_dir: str, warehouse: str) -> DataFrame:
    """Run every step into ``warehouse``; one status row per (layer, table)."""
    lay = Layers(spark, source_dir)

    def path(layer: str, table: str) -> str:
        return store.table_path(warehouse, layer, table)

    status: list[tuple[str, str, str]] = []

    store.append_table(bronze.bronze_results(lay.raw("poll_results")), path("bronze", "results"))
    store.append_table(bronze.bronze_census(lay.raw("census_rows")), path("bronze", "census"))
    store.append_table(bronze.bronze_affidavits(lay.raw("affidavit_rows"), lay.crawl), path("bronze", "affidavits"))
    status += [("bronze", t, "written") for t in TABLES]
    for r in check_tables_populated(spark, warehouse, ("bronze",)).collect():
        if not r["passed"]:
            log.warning("bronze %s is missing or empty", r["table_name"])

    bronze_results = spark.read.parquet(path("bronze", "results"))
    report = quality.quality_suite(bronze_results)
    gate = quality.gate_passes(report)

    census = curate.silver_census(spark.read.parquet(path("bronze", "census")))
    store.replace_table(census, path("silver", "census"))
    affidavits = curate.silver_affidavits(spark.read.parquet(path("bronze", "affidavits")))
    store.replace_table(affidavits, path("silver", "affidavits"))
    status += [("silver", "census", "written"), ("silver", "affidavits", "written")]
    if gate:
        store.replace_table(curate.silver_results(bronze_results), path("silver", "results"),
                            ["year"])
        status.append(("silver", "results", "written"))
    else:
        log.warning("quality gate failed; silver results kept as they were")
        status.append(("silver", "results", "blocked"))

    silver_results = store.read_table(spark, path("silver", "results"))
    if silver_results is not None:
        gold = features.gold_features(spark.read.parquet(path("silver", "affidavits")),
                                      silver_results, spark.read.parquet(path("silver", "census")))
        store.replace_table(gold, path("gold", "features"))
        status.append(("gold", "features", "written"))
    else:
        status.append(("gold", "features", "skipped"))
    for r in check_tables_populated(spark, warehouse, ("silver",)).collect():
        if not r["passed"]:
            log.error("silver %s is missing or empty", r["table_name"])

    rows = [(layer, t, store.row_count(spark, path(layer, t)), s) for layer, t, s in status]
    return spark.createDataFrame(rows, "layer string, table_name string, rows bigint, "
                                       "status string")


def curate_sources(results: DataFrame, affidavits: DataFrame, census: DataFrame, warehouse: str) -> DataFrame:
    """Replace the silver results and affidavits with those of bronze tables that may lack columns; return gold features.

    Columns that a table lacks are reported and count as null; the silver tables have all theirs.
    """
    silver = []
    for table, built in (("affidavits", curate.silver_affidavits(affidavits)), ("results", curate.silver_results(results))):
        path = store.table_path(warehouse, "silver", table)
        store.replace_table(built, path)
        silver.append(store.stored(built.sparkSession, path, built.columns, built.schema))
    return features.gold_features(*silver, census)


def quarantine_results(bronze_results: DataFrame, warehouse: str) -> DataFrame:
    """Set aside the result lines that fail a check, with the check's name; the others become silver results.

    They do so only if the vote shares of contests still add up without the failing
    lines; otherwise the silver table stays as it was.
    """
    checked = quality.failed_checks(curate.clean_results(bronze_results)).select(
        *curate.SILVER_RESULT_COLUMNS, "source_file", "line_no", "check")
    checked = store.materialized(checked, "checked-results")
    failing = checked.where("check is not null")
    log.info("%d result lines are in quarantine",
             store.replace_table(failing, store.table_path(warehouse, "quarantine", "results")))
    accepted = checked.where("check is null").select(*curate.SILVER_RESULT_COLUMNS)
    if quality.gate_passes(quality.check_group_sum(accepted)):
        store.replace_table(accepted, store.table_path(warehouse, "silver", "results"), ["year"])
    else:
        log.warning("vote shares of contests do not add up; silver results kept as they were")
    return failing.select("source_file", "line_no", *curate.CANDIDACY_KEY, "check")
