"""Grouped rates, tie rules, thresholds, pagination and exact quantiles on small rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from psephos.operators import analytics, stats

GOLD = "year int, state_name string, constituency_name string, candidate_name string, " \
       "party string, criminal_cases int, won int"


def test_party_win_rates_threshold_and_ties(spark):
    rows = [(2019, "S", "C", f"a{i}", "NINE", 0, 1 if i < 3 else 0) for i in range(9)]
    rows += [(2019, "S", "C", f"b{i}", "TEN", 0, 1 if i < 3 else 0) for i in range(10)]
    rows += [(2019, "S", "C", f"c{i}", "ALSO", 0, 1 if i < 3 else 0) for i in range(10)]
    df = spark.createDataFrame(rows, GOLD)
    out = [tuple(r) for r in analytics.party_win_rates(df).collect()]
    assert out == [(1, "ALSO", 10, 3, 30.0), (2, "TEN", 10, 3, 30.0)]


def test_win_rate_rounds_half_even_on_binary_value(spark):
    # 203 wins of 20000 candidates is 1.015%, which rounds to 1.01 as numpy does.
    rows = [(2019, "S", "C", f"n{i}", "P", 0, 1 if i < 203 else 0) for i in range(20000)]
    out = analytics.party_win_rates(spark.createDataFrame(rows, GOLD)).collect()[0]
    assert out["win_rate"] == round(203 / 20000 * 100, 2)


def test_election_summary_without_winners(spark):
    df = spark.createDataFrame([(2019, "S", "C", "A", "P", 0, 0)], GOLD)
    r = analytics.election_summary(df).collect()[0]
    assert (r["top_party"], r["top_party_wins"]) == ("N/A", 0)


def test_election_summary_tie_goes_to_smallest_code(spark):
    df = spark.createDataFrame([(2019, "S", "C1", "A", "ZED", 0, 1),
                                (2019, "S", "C2", "B", "ABC", 0, 1)], GOLD)
    assert analytics.election_summary(df).collect()[0]["top_party"] == "ABC"


def test_paginate(spark):
    df = spark.createDataFrame([(2000 + i % 7, "S", f"C{i:03d}", "A", "P", 0, 0)
                                for i in range(101)], GOLD)
    p3 = analytics.paginate_results(df, 3, 50).collect()
    assert [r["row_no"] for r in p3] == [101]
    assert p3[0]["total"] == 101 and p3[0]["total_pages"] == 3
    assert analytics.paginate_results(df, 4, 50).count() == 0
    first = analytics.paginate_results(df, 1, 50).collect()
    assert [r["year"] for r in first] == sorted([r["year"] for r in first], reverse=True)
    with pytest.raises(ValueError):
        analytics.paginate_results(df, 1, 5)


def test_search_is_case_insensitive_and_skips_nulls(spark):
    df = spark.createDataFrame([(2019, "S", "Raopur", None, "P", 0, 0),
                                (2019, "S", None, "ASHA RAO", "P", 0, 0),
                                (2019, "S", "X", "Y", "P", 0, 0)], GOLD)
    assert analytics.search_results(df, "rao").count() == 2
    assert analytics.search_results(df, "").count() == 3


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    values = [float(v) for v in rng.integers(0, 50, 3000)] + [float(v) for v in rng.normal(0, 1, 2000)]
    groups = [("a" if i % 3 else "b", v) for i, v in enumerate(values)] + [("c", None), ("c", 4.0)]
    df = spark.createDataFrame(groups, "g string, v double")
    got = {(r["g"], r["q"]): r["value"] for r in
           stats.exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], accuracy=100).collect()}
    for g in ("a", "b", "c"):
        vals = np.array([v for k, v in groups if k == g and v is not None])
        for q in (0.25, 0.5, 0.75):
            assert got[(g, q)] == pytest.approx(float(np.quantile(vals, q)), abs=1e-9)


def test_median_of_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    assert stats.exact_quantiles(df, [], "v", [0.5]).collect()[0]["value"] == 2.5


def test_histogram_bins_cover_all_rows(spark):
    rows = [(float(i % 97) / 3, 1 if i % 10 == 0 else 2) for i in range(1000)]
    res = spark.createDataFrame(rows, "vote_share double, position int")
    h = stats.histogram(res).collect()
    assert len(h) == 80 and sum(r["count"] for r in h) == 1000
    for g in ("Winner (Pos 1)", "Non-Winner"):
        part = [r for r in h if r["grp"] == g]
        assert sum(r["density"] * (r["bin_hi"] - r["bin_lo"]) for r in part) == pytest.approx(1.0)
        edges = np.histogram([v for v, p in rows if (p == 1) == (g.startswith("Winner"))], 40,
                             range=(0, 96 / 3))[0]
        assert [r["count"] for r in sorted(part, key=lambda r: r["bin"])] == list(edges)


def test_kernel_density_matches_direct_sum(spark):
    vals = [1.0, 2.0, 2.0, 3.5, 7.0]
    res = spark.createDataFrame([(v, 2) for v in vals], "vote_share double, position int")
    out = sorted(stats.kernel_density(res, points=5).collect(), key=lambda r: r["point"])
    h = np.std(vals, ddof=1) * len(vals) ** (-0.2)
    for r in out:
        direct = np.mean(np.exp(-((r["x"] - np.array(vals)) / h) ** 2 / 2) / (h * np.sqrt(2 * np.pi)))
        assert r["density"] == pytest.approx(direct)
    assert out[0]["x"] == 1.0 and out[-1]["x"] == 7.0


def test_correlation_matrix(spark):
    rows = [(i, i % 3, float(i * i), float(10 - i), float(i) * 2 + 1, i % 2) for i in range(10)]
    df = spark.createDataFrame(rows, "criminal_cases int, serious_criminal_cases int, "
                               "total_assets double, total_liabilities double, vote_share double, "
                               "won int")
    got = {(r["col_a"], r["col_b"]): r["r"] for r in stats.correlation_matrix(df).collect()}
    arr = np.array(rows, dtype=float)
    cols = stats.CORRELATION_COLUMNS
    ref = np.corrcoef(arr.T)
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            assert got[(a, b)] == pytest.approx(ref[i, j])
    const = df.withColumn("won", F.lit(1))
    assert stats.correlation_matrix(const).where("col_a = 'won'").collect()[0]["r"] is None


def test_deep_pages_read_only_their_ranges(spark, tmp_path):
    rows = [(2000 + i % 7 if i % 11 else None, f"S{i % 3}", f"C{i % 50:02d}" if i % 13 else None, "A" * (i % 4), "P", i % 5, 0)
            for i in range(900)]
    gold = spark.createDataFrame(rows + rows[:30], GOLD)
    analytics.in_ranges(gold, 12).write.partitionBy("range_no").parquet(str(tmp_path / "t"))
    stored = spark.read.parquet(str(tmp_path / "t"))
    assert stored.select("range_no").distinct().count() > 1
    last = float("inf")
    key = lambda r: (-(r[0] or last), *((x is None, x) for x in (*r[1:5], *r[5:])))
    for keep, chosen in ((lambda r: True, stored), (lambda r: r[1] == "S1", stored.where("state_name = 'S1'"))):
        want = sorted((r for r in rows + rows[:30] if keep(r)), key=key)
        for page in (1, 4, 8, 19, 20):
            got = analytics.paginate_results(chosen, page, 49).collect()
            assert [tuple(r)[:7] for r in got] == want[(page - 1) * 49:page * 49]
            assert all(r["total"] == len(want) and r["total_pages"] == -(-len(want) // 49) for r in got)
            assert [r["row_no"] for r in got] == list(range((page - 1) * 49 + 1, (page - 1) * 49 + 1 + len(got)))
    plan = analytics.paginate_results(stored, 1, 10)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(range_no" in plan.replace("PartitionFilters: [(range_no", "PartitionFilters: [isnotnull(range_no")
