"""Figures of the dashboard, the explorer and the notebooks, with values worked out by hand on small rows."""

from decimal import Decimal

import pytest

from psephos.operators import analytics, stats

GOLD = ("year int, state_name string, constituency_name string, candidate_name string, party string, "
        "criminal_cases int, education string, won int")
OUTCOMES = ("state_name string, candidate_name string, party string, has_criminal_case boolean, has_serious_case boolean, "
            "is_crorepati boolean, position int, vote_share double, won int, total_assets bigint, year int")


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def gold(spark):
    return spark.createDataFrame([
        (2019, "Goa", "North", "Asha", "AAA", 2, "Graduate", 1),
        (2019, "Goa", "North", "Bina", "BBB", 0, "Graduate", 0),
        (2019, "Goa", "South", "Chet", "AAA", None, "10th Pass", 1),
        (2019, "Goa", "South", None, "AAA", 1, None, 0),
        (2014, "Assam", "North", "Dev", "BBB", 3, "10th Pass", 1),
        (2014, None, "North", "Eli", None, 0, "Doctorate", 0),
        (None, "Assam", "East", "Fay", "BBB", 0, "Graduate", 0)], GOLD)


@pytest.fixture(scope="module")
def outcomes(spark):
    return spark.createDataFrame([
        ("Goa", "Asha", "AAA", True, True, True, 1, 50.0, 1, 30_000_000, 2019),
        ("Goa", "Bina", "AAA", True, False, False, 2, 30.0, 0, 5_000_000, 2019),
        ("Goa", "Chet", "BBB", False, False, False, 3, None, 0, None, 2019),
        ("Assam", "Dev", "BBB", False, False, True, 1, 60.0, 1, 20_000_049, 2014),
        (None, "Eli", "BBB", True, False, False, None, None, 0, 1, 2014),
        (None, None, None, False, False, False, None, None, 0, 2, 2014)], OUTCOMES)


def test_parties(gold):
    assert rows(analytics.party_seat_table(gold, min_candidates=2)) == [(1, "AAA", 2, 2, 100.0), (2, "BBB", 3, 1, 33.33)]
    assert rows(analytics.party_seat_table(gold, min_candidates=2, k=1)) == [(1, "AAA", 2, 2, 100.0)]
    assert rows(analytics.active_parties(gold, min_rows=1)) == [(1, "AAA", 3), (2, "BBB", 3), (3, None, 1)]
    assert sorted(rows(analytics.party_year_win_rates(gold, min_candidates=1))) == [
        (2014, "BBB", 1, 1, 100.0), (2019, "AAA", 3, 2, 66.67), (2019, "BBB", 1, 0, 0.0)]


def test_groups_of_candidates(gold):
    assert rows(analytics.criminal_win_rates(gold)) == [("Clean Record", 4, 1, 25.0), ("Has Criminal Cases", 3, 2, 66.67)]
    assert rows(analytics.education_win_rates(gold)) == [
        (1, "10th Pass", 2, 2, 100.0), (2, "Graduate", 3, 1, 33.33), (3, "Doctorate", 1, 0, 0.0)]


def test_explorer_filters(gold):
    assert rows(analytics.distinct_states(gold)) == [(1, "Assam"), (2, "Goa"), (3, None)]
    names = lambda df: sorted(r["candidate_name"] or "" for r in df.collect())
    assert names(analytics.filter_results(gold, "Goa", "AAA", 2019)) == ["", "Asha", "Chet"]
    assert names(analytics.filter_results(gold, year="2014")) == ["Dev", "Eli"]
    assert analytics.filter_results(gold, "", None, "").count() == 7
    page = analytics.explore_results(gold, state="Goa", search="^(a|so)", per_page=10).collect()
    assert [(r["row_no"], r["candidate_name"], r["total"], r["total_pages"]) for r in page] == [
        (1, "Asha", 3, 1), (2, "Chet", 3, 1), (3, None, 3, 1)]


def test_cases_and_wealth(outcomes):
    assert rows(analytics.case_prevalence(outcomes)) == [(6, 3, 50.0, 1, 16.7)]
    assert rows(analytics.crime_outcomes(outcomes)) == [("Clean Record", 2, 50.0, 60.0), ("Has Cases", 2, 50.0, 40.0)]
    assert [r[1:] for r in rows(analytics.wealth_outcomes(outcomes))] == [(2, 100.0, 55.0), (2, 0.0, 30.0)]
    assert rows(analytics.party_case_share(outcomes, min_total=2)) == [
        ("AAA", 2, 100.0), ("BBB", 3, pytest.approx(100 / 3))]
    assert sorted(rows(analytics.state_case_share(outcomes))) == [
        ("Assam", 1, 0.0, None, 100.0), ("Goa", 3, pytest.approx(200 / 3), 50.0, 0.0)]


def test_affidavit_figures(outcomes):
    # the mean of 30,000,000 and 5,000,000 rupees is 1.75 crore
    assert rows(analytics.latest_year_snapshot(outcomes)) == [(2019, 2, 1, Decimal("1.75"))]
    assert sorted(rows(analytics.party_wealth_profile(outcomes, min_rows=2))) == [
        ("AAA", 2, 17_500_000.0, 50.0, 100.0), ("BBB", 3, 10_000_025.0, 33.33, 33.33)]


def test_profiles_of_tables(spark, gold):
    assert rows(stats.null_profile({"g": gold.select("year", "party"), "none": gold.limit(0).select("won")})) == [
        ("g", 1, "year", "int", 1, 7), ("g", 2, "party", "string", 1, 7), ("none", 1, "won", "int", 0, 0)]
    full = spark.createDataFrame([(2019, 1, 70.0, True, False), (2014, 0, None, False, False), (2019, 0, 1.0, False, True)],
                                 "year int, won int, district_literacy_rate double, has_criminal_case boolean, is_crorepati boolean")
    assert rows(stats.feature_summary(full)) == [(3, [2014, 2019], 1, 66.7, 33.3, 33.3)]
    quartiles = stats.approx_quartiles(spark.range(1, 101).selectExpr("id AS votes", "CAST(null AS int) AS margin"),
                                       ["votes", "margin"])
    assert sorted(rows(quartiles)) == [("margin", 0, None, None, None), ("votes", 100, 25.0, 50.0, 75.0)]
