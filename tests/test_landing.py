"""Files as they land: new ones count, odd ones are read right or reported."""

import pytest
from pyspark.sql import functions as F

from psephos.functions.numbers import money_amount
from psephos.plans import jobs, training
from psephos.plans.layers import Layers


def test_new_files_count_in_the_next_job(spark, small_dir, tmp_path):
    rows = spark.read.parquet(f"{small_dir}/poll_results.parquet")
    rows.where("Year = '2019'").write.parquet(str(tmp_path / "poll_results.parquet"))
    first = {r["year"] for r in jobs.candidates_per_year(spark, str(tmp_path)).collect()}
    rows.where("Year = '2014'").write.mode("append").parquet(str(tmp_path / "poll_results.parquet"))
    second = {r["year"] for r in jobs.candidates_per_year(spark, str(tmp_path)).collect()}
    assert (first, second) == ({2019}, {2014, 2019})


@pytest.mark.parametrize("text, rupees", [
    ("1.5 Crore", 15_000_000), ("0.99999999", 0), ("9" * 29 + " crore", None), ("45.5 Lakh", 4_550_000),
    ("1.23456789 Crore", 12_345_678), ("Rs. 500", 500)])
def test_money_is_exact_or_null(spark, text, rupees):
    assert spark.range(1).select(money_amount(F.lit(text)).alias("x")).first()["x"] == rupees


def test_class_weights_come_from_all_gold_rows(spark, small_dir):
    gold = Layers(spark, small_dir).gold_features
    total = sum(r[1] for r in gold.groupBy("won").count().collect())
    counted = training.balanced_weights(spark, small_dir).toPandas()
    assert total in {int(counted[c].sum()) for c in counted.select_dtypes("number")}
