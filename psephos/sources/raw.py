"""Readers for the raw landed tables.

Raw tables are Parquet datasets named after their source: ``poll_results``,
``affidavit_rows``, ``census_rows``, ``result_pages``, ``open_data_pages`` and
``score_requests``, all under one folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("poll_results", "affidavit_rows", "census_rows", "result_pages",
              "open_data_pages", "score_requests")


def raw_path(source_dir: str, name: str) -> str:
    """Location of raw table ``name`` under ``source_dir``."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(raw_path(source_dir, name))


def table_state(spark: SparkSession, source_dir: str) -> tuple:
    """Size, number of files and time of change of each raw table; differs once files arrive or change."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    state = []
    for name in RAW_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(raw_path(source_dir, name))
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            held = fs.getContentSummary(path)
            state.append((name, held.getLength(), held.getFileCount(), fs.getFileStatus(path).getModificationTime()))
    return tuple(state)
