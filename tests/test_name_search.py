"""Searches through the trigram index find what a full search finds, and read fewer ranges."""

import re

import pytest

from psephos.operators import analytics, name_search

ROWS = [(2000 + i % 20, f"State {i % 4}", f"Seat{i % 37}pur", f"{'Asha' if i % 3 else 'BINA'} Rao{i}", "P") for i in range(400)]
ODD = [(2019, "S", None, "Zubair KHAN", "P"), (2019, "S", "zu", None, "P"), (1989, "S", "İzUbair", "ſaſa Kim", "P"),
       (None, None, None, None, None), (2019, "S", None, "Zubair KHAN", "P")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    gold = spark.createDataFrame(ROWS + ODD, "year int, state_name string, constituency_name string,"
                                             " candidate_name string, party string")
    root = str(tmp_path_factory.mktemp("explorer"))
    analytics.in_ranges(gold, 16).write.partitionBy("range_no").parquet(root + "/ranges")
    ranges = spark.read.parquet(root + "/ranges")
    name_search.trigram_index(ranges).write.parquet(root + "/index")
    return ranges, spark.read.parquet(root + "/index")


@pytest.mark.parametrize("word", ["rao", "RAO39", "zubair", "sasa", "kim", "izu", "a rao1", "zu", "", None, "ra.3$",
                                  "seat3(5|6)", "nobody"])
def test_equals_a_full_search(tables, word):
    ranges, index = tables
    key = lambda r: str(r)
    assert (sorted(name_search.search_names(ranges, index, word).collect(), key=key)
            == sorted(analytics.search_results(ranges, word).collect(), key=key))


def test_a_rare_name_reads_few_ranges(tables):
    found = name_search.search_names(*tables, "zubair")
    assert found.count() == 3
    plan = found._jdf.queryExecution().executedPlan().toString()
    numbers = re.search(r"PartitionFilters: \[range_no#\d+ (?:IN \(([\d,]+)\))", plan.replace("(range_no", "range_no"))
    assert numbers and len(numbers[1].split(",")) <= 3
