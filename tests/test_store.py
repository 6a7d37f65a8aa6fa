"""Stored tables that are replaced."""

import os

import pytest
from pyspark.sql import functions as F

from psephos.sources import store


def test_replacement_reads_its_own_table_and_keeps_the_old_one(spark, tmp_path):
    path = str(tmp_path / "t")
    assert store.replace_table(spark.range(3), path) == 3
    assert store.replace_table(spark.read.parquet(path).where("id > 0"), path) == 2
    assert sorted(r["id"] for r in spark.read.parquet(path).collect()) == [1, 2]
    before, = [d for d in os.listdir(tmp_path) if ".before-" in d]
    assert spark.read.parquet(str(tmp_path / before)).count() == 3


def test_failed_replacement_leaves_the_table(spark, tmp_path):
    path = str(tmp_path / "t")
    store.replace_table(spark.range(3), path)
    with pytest.raises(Exception):
        store.replace_table(spark.range(5).select(F.raise_error(F.lit("stop")).cast("long").alias("id")), path)
    assert spark.read.parquet(path).count() == 3


def test_appends_return_the_total(spark, tmp_path):
    path = str(tmp_path / "t")
    assert [store.append_table(df, path) for df in (spark.range(4), spark.range(7).where("id < 0"), spark.range(2))] == [4, 4, 6]
    assert store.row_count(spark, path) == 6
