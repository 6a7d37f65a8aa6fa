"""Elections over time, on small rows made up for the tests, with the expected rows written out."""

import datetime

import pytest

from psephos.operators import curate, elections, stats

RESULTS = ("year int, state_name string, constituency_name string, candidate_name string, party string, "
           "votes long, valid_votes long, position int, margin long, turnout_percentage double, "
           "incumbent boolean, recontest boolean")


@pytest.fixture(scope="module")
def results(spark):
    return spark.createDataFrame([
        (2014, "Goa", "North", "Asha", "AAA", 60, 100, 1, 20, 50.0, False, False),
        (2014, "Goa", "North", "Bina", "BBB", 40, 100, 2, None, 50.0, None, None),
        (2014, "Goa", "South", "Chet", "BBB", 80, 100, 1, 70, 70.0, True, True),
        (2014, "Goa", "South", None, "NOTA", 10, None, 3, None, None, False, False),
        (2019, "Goa", "North", "Asha", "AAA", 30, 90, 2, None, 40.0, True, True),
        (2019, "Goa", "North", "Dev", "BBB", 50, 90, 1, 20, 40.0, False, False),
        (2019, "Goa", "North", "Eli", None, 50, 90, 1, 20, 40.0, None, False),
        (2024, "Goa", "South", "Chet", None, None, 0, 1, None, None, True, True),
        (2024, None, "South", "Fay", "AAA", 5, 9, 1, 1, 9.0, False, False),
        (None, "Goa", "South", "Gul", "AAA", 5, 9, 1, 1, 9.0, False, False)], RESULTS)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_vote_and_seat_share(results):
    assert rows(elections.state_party_vote_share(results)) == [
        (2014, "Goa", "AAA", 60, 30.0, 1, 50.0),
        (2014, "Goa", "BBB", 120, 60.0, 1, 50.0),
        (2014, "Goa", "NOTA", 10, 5.0, 0, 0.0),
        (2019, "Goa", "AAA", 30, 30 / 90 * 100, 0, 0.0),
        (2019, "Goa", "BBB", 50, 50 / 90 * 100, 1, 50.0)]


def test_incumbents_against_first_time_candidates(results):
    assert rows(elections.incumbent_outcomes(results)) == [
        (2014, "first_time", 1, 1, 100.0), (2014, "incumbent", 1, 1, 100.0),
        (2019, "first_time", 2, 2, 100.0), (2019, "incumbent", 1, 0, 0.0),
        (2024, "first_time", 1, 1, 100.0), (2024, "incumbent", 1, 1, 100.0)]


def test_turnout_skips_years_without_figures(results):
    first, second = rows(elections.turnout_trend(results))
    assert first[:2] + first[3:] == ("Goa", 2014, None, None)
    assert first[2] == pytest.approx(170 / 3)
    assert second[:4] == ("Goa", 2019, 40.0, 2014) and second[4] == pytest.approx(40 - 170 / 3)


def test_seats_that_change_party(results):
    assert rows(elections.seat_changes(results)) == [
        (2014, "Goa", "North", "Asha", "AAA", 20, None, None, None),
        (2014, "Goa", "South", "Chet", "BBB", 70, None, None, None),
        (2019, "Goa", "North", "Dev", "BBB", 20, 2014, "AAA", True),
        (2024, "Goa", "South", "Chet", None, None, 2014, "BBB", None)]


def test_asset_growth_follows_a_person_through_names_and_seats(spark):
    stood = spark.createDataFrame(
        [("p1", 2009, "North", "Asha"), ("p1", 2014, "South", "Asha Rao"), ("p1", 2019, "South", "Asha Rao"),
         ("p2", 2014, "North", "Bina"), ("p2", 2019, "North", "Bina"), (None, 2019, "East", "Chet")],
        "pid string, year int, constituency_name string, candidate_name string")
    declared = spark.createDataFrame(
        [(2009, "North", "Asha", 200), (2014, "South", "Asha Rao", None), (2019, "South", "Asha Rao", 250),
         (2019, "South", "Asha Rao", 500), (2014, "North", "Bina", 0), (2019, "North", "Bina", 7),
         (2019, "East", "Chet", 9)],
        "year int, constituency_name string, candidate_name string, total_assets long")
    assert rows(elections.asset_growth(stood, declared)) == [
        ("p1", 2019, "Asha Rao", 500, 2009, 200, 150.0), ("p2", 2019, "Bina", 7, 2014, 0, None)]


def test_revised_votes_rank_the_contest_again(spark):
    early, late = datetime.datetime(2025, 1, 1), datetime.datetime(2026, 1, 1)
    lines = [("Asha", 50, early, "a", 2), ("Asha", 45, early, "a", 3), ("Asha", 30, late, "a_rev", 2),
             ("Bina", None, early, "a", 4), ("Bina", 40, early, "a", 5), ("Chet", 40, early, "a", 6),
             ("Dev", None, early, "a", 7), (None, 99, early, "a", 8)]
    cleaned = spark.createDataFrame(
        [(2019, "Goa", "North", *line) for line in lines],
        "year int, state_name string, constituency_name string, candidate_name string, votes long, "
        "landed_at timestamp, source_file string, line_no int")
    assert rows(elections.revised_results(cleaned)) == [
        (2019, "Goa", "North", "Asha", 50, 30, 1, 3, True),
        (2019, "Goa", "North", "Bina", 40, 40, 2, 1, False),
        (2019, "Goa", "North", "Chet", 40, 40, 2, 1, False)]


def test_wealth_bins_are_logarithmic(spark):
    def bins(*assets):
        df = spark.createDataFrame([(a,) for a in assets], "total_assets long")
        return sorted(stats.wealth_distribution(df, bins=4).collect())

    assert [tuple(r) for r in bins(0, 1, 10, 99, 10_000, None)] == [
        (0, 0.0, 1.0, 2), (1, 1.0, 2.0, 2), (2, 2.0, 3.0, 0), (3, 3.0, 4.0, 1)]
    one = bins(100)
    assert (one[0]["bin_lo"], one[-1]["bin_hi"], sum(r["count"] for r in one)) == (1.5, 2.5, 1)
    assert bins(None) == []


def test_census_with_codes_as_names(spark):
    table = spark.createDataFrame(
        [(100, 50, 50, 80, "07", "001"), (10, 0, 10, None, None, "Old Town"), (0, 0, 0, 0, "07", "003")],
        "total_population long, male_population long, female_population long, total_literate long, "
        "state_name string, district_name string")
    got = curate.silver_census(curate.conform_census(table), codes=True)
    assert rows(got) == [
        ("07", None, None, "001", 100, 50, 50, 80.0, 1000.0, None, None, None),
        (None, None, None, "Old Town", 10, 0, 10, None, None, None, None, None)]
