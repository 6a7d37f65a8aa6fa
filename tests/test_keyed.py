"""Idempotent keyed appends: re-runs add nothing, a partial run completes on restart."""

import datetime
import os

from psephos.sources.keyed import append_new_keys, keyed_table, new_key_rows

SCHEMA = ("year int, state_name string, constituency_name string, candidate_name string, "
          "votes bigint, source_file string, line_no int, landed_at timestamp")
T = datetime.datetime(2025, 1, 1)


def batch(spark):
    return spark.createDataFrame([
        (2019, "S", "C", "A", 10, "f1", 2, T),
        (2019, "S", "C", "A", 99, "f1_rev", 2, T + datetime.timedelta(days=400)),
        (2019, "S", "C", "B", 5, "f1", 3, T),
        (2019, None, "C", "B", 5, "f1", 4, T),
        (2019, None, "C", "B", 5, "f1", 4, T),
    ], SCHEMA)


def test_append_is_idempotent(spark, tmp_path):
    path = os.path.join(str(tmp_path), "bronze_results")
    b = batch(spark)
    assert append_new_keys(b, path) == (3, 2)
    assert append_new_keys(b, path) == (0, 5)
    table = spark.read.parquet(path)
    assert table.count() == 3
    assert table.where("candidate_name = 'A'").collect()[0]["votes"] == 10


def test_restart_completes_a_partial_run(spark, tmp_path):
    path = os.path.join(str(tmp_path), "bronze_results")
    b = batch(spark)
    append_new_keys(b.where("candidate_name = 'B' AND state_name IS NULL"), path)
    loaded, skipped = append_new_keys(b, path)
    assert (loaded, skipped) == (2, 3)
    full = os.path.join(str(tmp_path), "one_run")
    append_new_keys(b, full)
    assert sorted(map(repr, spark.read.parquet(path).collect())) == \
        sorted(map(repr, spark.read.parquet(full).collect()))


def test_stored_keys_are_not_shuffled(spark, tmp_path):
    path = os.path.join(str(tmp_path), "bronze_results")
    b = batch(spark)
    append_new_keys(b, path, buckets=8)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored = spark.table(keyed_table(spark, path, new_key_rows(b, None), 8))
        plan = new_key_rows(b, stored, 8)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
