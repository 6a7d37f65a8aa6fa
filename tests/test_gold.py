"""Gold tables, enrichment joins and district matching on small tables with worked-out results."""

import pytest
from pyspark.sql import functions as F

from psephos.operators import curate, features
from psephos.plans.layers import Layers


@pytest.fixture(scope="module")
def table(spark, small_dir):
    """Rows in the shape of a stored table; what a row leaves out is null."""
    layers = Layers(spark, small_dir)

    def make(name, *rows):
        schema = getattr(layers, name).schema
        return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)

    return make


def seat(candidate, position, **more):
    return {"year": 2019, "state_name": "Kerala", "constituency_name": "Idukki", "candidate_name": candidate,
            "position": position, "party": "IND", "electors": 1000, "n_cand": 3} | more


@pytest.fixture(scope="module")
def tables(table):
    results = table("silver_results", seat("Asha", 1, votes=60), seat("Ravi", 2, votes=30), seat("Mina", None),
                    seat("Asha", 2, year=2014))
    affidavits = table(
        "silver_affidavits",
        {"year": 2019, "state_name": "Kerala", "constituency_name": "Idukki", "candidate_name": "Asha",
         "party": "INC", "criminal_cases": 2, "serious_criminal_cases": 0, "total_assets": 20_000_000,
         "is_crorepati": True},
        {"year": 2019, "constituency_name": "Idukki", "candidate_name": "Ravi", "party": "BJP", "criminal_cases": 0},
        {"year": 2019, "constituency_name": "Idukki", "candidate_name": "Nobody", "party": "BJP"},
        {"constituency_name": "Idukki", "candidate_name": "Asha"})
    census = table("silver_census",
                   {"state_name": "Kerala", "district_name": "Idukki", "total_population": 100, "literacy_rate": 90.0},
                   {"state_name": "Kerala", "district_name": "Kollam", "total_population": 300, "literacy_rate": 80.0},
                   {"state_name": "Goa", "district_name": "Idukki", "total_population": 7, "literacy_rate": 1.0})
    return results, affidavits, census


def test_gold_features_hold_affidavits_with_a_result(tables):
    results, affidavits, census = tables
    got = features.gold_features(affidavits, results, census).orderBy("candidate_name").collect()
    assert [(r.year, r.state_name, r.candidate_name, r.party, r.total_population, r.literacy_rate, r.total_candidates,
             r.won) for r in got] == [(2019, "Kerala", "Asha", "INC", 100, 90.0, 3, 1),
                                      (2019, "Kerala", "Ravi", "BJP", 100, 90.0, 3, 0)]


def test_gold_of_all_candidacies_keeps_those_without_affidavit(tables):
    results, affidavits, census = tables
    got = features.gold_features_all(results, affidavits, census).orderBy("year", "candidate_name").collect()
    # the affidavit of Ravi names no state and so matches no candidacy
    assert [(r.year, r.candidate_name, r.won, r.criminal_cases, r.has_criminal_case, r.total_assets, r.log_total_assets,
             r.is_crorepati, r.district_literacy_rate, r.log_district_population) for r in got] == [
        (2014, "Asha", 0, 0, False, None, 0.0, False, 85.0, 5.994),
        (2019, "Asha", 1, 2, True, 20_000_000, 16.8112, True, 85.0, 5.994),
        (2019, "Mina", 0, 0, False, None, 0.0, False, 85.0, 5.994),
        (2019, "Ravi", 0, 0, False, None, 0.0, False, 85.0, 5.994)]


def test_outcomes_keep_every_affidavit_and_rates_count_matches(tables):
    results, affidavits, census = tables
    outcomes = features.affidavit_outcomes(affidavits, results)
    assert sorted((r.candidate_name, r.year or 0, r.position or 0, r.votes or 0, r.won) for r in outcomes.collect()) == [
        ("Asha", 0, 0, 0, 0), ("Asha", 2019, 1, 60, 1), ("Nobody", 2019, 0, 0, 0), ("Ravi", 2019, 2, 30, 0)]
    marked = features.gold_features_all(results, affidavits, census, match_marker=True)
    assert {tuple(r) for r in features.join_match_rate(marked, outcomes).collect()} == {
        ("affidavits", 1, 4, 25.0), ("census", 4, 4, 100.0), ("outcomes", 2, 4, 50.0)}


def test_affidavits_keep_one_row_for_each_candidacy(table):
    line = {"candidate_name": "ASHA&nbsp;Winner", "constituency_name": "IDUKKI", "state_name": "Kerala",
            "party": "Bharatiya Janata Party", "education": "B.Com", "year": 2019, "source_file": "a.csv"}
    bronze = table("bronze_affidavits", line | {"line_no": 2, "total_assets": 10_000_001},
                   line | {"line_no": 3, "candidate_name": "asha", "total_assets": 5})
    row, = curate.silver_affidavits(bronze).collect()
    assert (row.candidate_name, row.constituency_name, row.party, row.criminal_cases, row.total_assets,
            row.is_crorepati) == ("Asha", "Idukki", "BJP", 0, 10_000_001, True)


def test_constituencies_match_the_closest_district_of_their_state(table):
    results = table("silver_results", seat("Asha", 1), seat("Ravi", 2), seat("Mina", 1, constituency_name="Kolam"),
                    seat("Om", 1, constituency_name="Ab"), seat("Lal", 1, state_name="Assam"),
                    seat("Nil", 1, constituency_name=None))
    districts = [{"state_name": "Kerala", "district_name": n} for n in ("IDUKKI", "Kollam", "Ax", "Aa", None)]
    got = features.match_districts(results, table("silver_census", *districts))
    assert {tuple(r) for r in got.collect()} == {
        ("Kerala", "Idukki", "IDUKKI", 0), ("Kerala", "Kolam", "Kollam", 1), ("Kerala", "Ab", "Aa", 1),
        ("Assam", "Idukki", None, None)}


def test_districts_are_compared_in_blocks_of_names(spark, monkeypatch):
    monkeypatch.setattr(features, "BLOCK_PLACES", 2)
    monkeypatch.setattr(features, "BLOCK_DISTRICTS", 3)
    places = ["", "a", "Kolam", "KOLLAM", "Ernakulam", "\U0001f33f Vadakara", "Thiruvananthapuram" * 5]
    names = ["Kollam", "kollam", "Kolar", "Ernakullam", "Vadakara", "b", "Wayanad", "Thiruvananthapura" * 5]
    results = spark.createDataFrame([("Kerala", p) for p in places], "state_name string, constituency_name string")
    census = spark.createDataFrame([("Kerala", n) for n in names], "state_name string, district_name string")
    distance = F.levenshtein(F.lower("constituency_name"), F.lower("district_name"))
    closest = results.join(census, "state_name").groupBy("state_name", "constituency_name").agg(
        F.min(F.struct(distance.alias("distance"), "district_name")).alias("best"))
    expected = closest.select("state_name", "constituency_name", "best.district_name", "best.distance")
    assert set(features.match_districts(results, census).collect()) == set(expected.collect())


def test_layers_keep_generated_methods_small_enough_to_be_compiled(spark, tmp_path):
    limit = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(limit)
    try:
        for own, used in (("65535", "8000"), ("20000", "20000")):
            spark.conf.set(limit, own)
            Layers(spark, str(tmp_path / own))
            assert spark.conf.get(limit) == used
    finally:
        spark.conf.set(limit, before)
