"""Curation of incomplete sources, quarantine, origins of gold rows and links of misspelt names; the rows are made up."""

import datetime
import itertools

import pytest
from pyspark.sql import functions as F

from psephos.operators import curate, features
from psephos.plans import pipeline
from psephos.plans.layers import Layers

T = datetime.datetime(2025, 1, 1)
LINE = ("source_file string, line_no int, landed_at timestamp, year int, state_name string, constituency_name string, "
        "candidate_name string, vote_share double, position int")


def same(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_complete_sources_give_gold_features(spark, small_dir, tmp_path):
    full = Layers(spark, small_dir)
    gold = pipeline.curate_sources(full.bronze_results, full.bronze_affidavits, full.silver_census, str(tmp_path))
    assert same(gold, full.gold_features)


def test_absent_columns_count_as_null(spark, tmp_path):
    results = spark.createDataFrame([(2019, "goa", "north_", "asha", 1), (2019, "goa", "north", "BINA", 2)],
                                    "year int, state_name string, constituency_name string, candidate_name string, position int")
    affidavits = spark.createDataFrame([(2019, "NORTH", "Asha", 20_000_000), (2019, "North", "Nobody", 1)],
                                       "year int, constituency_name string, candidate_name string, total_assets bigint")
    census = curate.silver_census(curate.conform_census(spark.createDataFrame([], "state_name string")))
    gold, = pipeline.curate_sources(results, affidavits, census, str(tmp_path)).collect()
    assert {k: v for k, v in gold.asDict().items() if v is not None} == {
        "year": 2019, "state_name": "Goa", "constituency_name": "North", "candidate_name": "Asha", "criminal_cases": 0,
        "serious_criminal_cases": 0, "education": "Others", "total_assets": 20_000_000, "is_crorepati": True, "won": 1}
    assert spark.read.parquet(f"{tmp_path}/silver/results").columns == list(curate.SILVER_RESULT_COLUMNS)


@pytest.fixture(scope="module")
def lines(spark):
    good = [("f", n, T, 2019, "Goa", "North", name, share, n) for n, name, share in ((1, "Asha", 60.0), (2, "Bina", 40.0))]
    return spark.createDataFrame([
        *good, good[0], ("e", 1, T, 2019, "Goa", "North", "ASHA", 160.0, 1),  # lands first, but is bad
        ("g", 1, T, 2019, "Goa", None, "Chet", 500.0, 0), ("g", 2, T, 2019, "Goa", "North", "Dev", 0.0, 0),
        ("g", 3, T, 1900, "Goa", "North", "Eli", None, None), ("g", 4, T, None, "Goa", None, "Fay", None, None)], LINE)


def test_bad_lines_go_to_quarantine(spark, lines, tmp_path):
    found = pipeline.quarantine_results(lines, str(tmp_path))
    assert sorted((r["source_file"], r["line_no"], r["check"]) for r in found.collect()) == [
        ("e", 1, "range"), ("f", 1, "unique"), ("g", 1, "not_null"), ("g", 2, "positive"), ("g", 3, "year_bounds"),
        ("g", 4, "not_null")]
    silver = spark.read.parquet(f"{tmp_path}/silver/results")
    assert sorted((r["candidate_name"], r["vote_share"]) for r in silver.collect()) == [("Asha", 60.0), ("Bina", 40.0)]
    assert spark.read.parquet(f"{tmp_path}/quarantine/results").count() == 6
    # without Bina the shares do not add up, so the table stays
    pipeline.quarantine_results(lines.where("line_no <> 2"), str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/silver/results").count() == 2


def test_origins_name_lines_that_exist(spark, small_dir):
    lay = Layers(spark, small_dir)
    found = features.gold_origins(curate.kept_affidavits(lay.bronze_affidavits), lay.candidacies,
                                  curate.silver_census(lay.bronze_census, origin=True)).cache()
    assert same(found.select(*found.columns[:4]), lay.gold_features.select(*found.columns[:4]))
    for raw, kind in (("poll_results", "result"), ("affidavit_rows", "affidavit"), ("census_rows", "census")):
        named = found.select(F.col(f"{kind}_file").alias("source_file"), F.col(f"{kind}_line").alias("line_no")).dropna()
        assert named.count() and named.join(lay.raw(raw), ["source_file", "line_no"], "left_anti").isEmpty()
    # the line of a candidacy's result is the one whose votes silver holds
    votes = lay.bronze_results.select(F.col("source_file").alias("result_file"), F.col("line_no").alias("result_line"), "votes")
    held = lay.silver_results.select(*found.columns[:4], F.col("votes").alias("held"))
    assert found.join(votes.distinct(), ["result_file", "result_line"]).join(held, found.columns[:4]).where("votes <> held").isEmpty()


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_links_equal_brute_force(spark):
    stood = [(2019, place, state, name) for place, state in (("A And B", "Goa"), ("A And B", "Assam"), ("C", "Goa"))
             for name in ("Asha Rao", "Asha Rai", "ASHA RAO", "Bina Das", "Chet")]
    claims = [(2019, place, name) for place in ("A & B", "C", "D") for name in ("Asha Ra", "Asa Rao", "asha rao", "Bna Ds", "Cht", "X")]
    pairs = sorted((distance(c[2].lower(), s[3].lower()), s[3], c[2], s[2], c, s) for c, s in itertools.product(claims, stood)
                   if c[1] == s[1].replace(" And ", " & "))
    pairs = [p for p in pairs if 4 * p[0] <= max(len(p[1]), len(p[2]))]
    want, seen = {c: (None, None, None) for c in claims}, set()
    for d, name, _, state, c, s in pairs:
        if c not in seen and s not in seen:
            want[c] = (state, name, d)
        seen |= {c, s}
    got = features.link_affidavits(
        spark.createDataFrame([*claims, claims[0], (None, "C", "Chet")], "year int, constituency_name string, affidavit_name string"),
        spark.createDataFrame(stood, "year int, constituency_name string, state_name string, candidate_name string"))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == want and got.count() == len(claims)


def test_a_failed_gate_keeps_silver_results(spark, small_dir, tmp_path):
    """Lines without repeats pass the gate; the table then stays when lines that repeat arrive."""
    raw = Layers(spark, small_dir)
    for table in ("affidavit_rows", "census_rows", "result_pages"):
        for source in ("good", "bad"):
            raw.raw(table).write.parquet(f"{tmp_path}/{source}/{table}.parquet")
    results = raw.raw("poll_results")
    key = ["Year", "State_Name", "Constituency_Name", "Candidate"]
    whole = results.where("Constituency_Name is not null and Candidate is not null").dropDuplicates(key)
    shares = F.col("Position").isin("1", "2")
    good = whole.where(shares).withColumn("Vote_Share_Percentage", F.lit("50")).withColumn("Position", F.lit("1"))
    pairs = good.groupBy(*key[:3]).count().where("count = 2").select(*key[:3])
    good.join(pairs, key[:3]).select(*results.columns).write.parquet(f"{tmp_path}/good/poll_results.parquet")
    results.write.parquet(f"{tmp_path}/bad/poll_results.parquet")
    state = lambda source: {(r["layer"], r["table_name"]): (r["status"], r["rows"]) for r in pipeline.curate_all_layers(
        spark, f"{tmp_path}/{source}", f"{tmp_path}/warehouse").collect()}
    first, second = state("good"), state("bad")
    assert first["silver", "results"][0] == "written" and second["silver", "results"] == ("blocked", first["silver", "results"][1])
    checks = pipeline.check_tables_populated(spark, f"{tmp_path}/warehouse")
    assert {(r["exists"], r["passed"]) for r in checks.collect()} == {(True, True)}
    missing = pipeline.check_tables_populated(spark, f"{tmp_path}/nowhere", ("silver",)).first()
    assert (missing["exists"], missing["rows"], missing["passed"], missing["severity"]) == (False, None, False, "error")
