"""Elections over time: vote and seat shares, incumbents, turnout, seats that change hands, corrected counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from psephos.functions.numbers import percent
from psephos.operators.curate import CANDIDACY_KEY, CONTEST_KEY, dedup_keep_first


def _known(df: DataFrame, *columns: str) -> DataFrame:
    return df.dropna(subset=list(columns))


def state_party_vote_share(results: DataFrame) -> DataFrame:
    """Per year, state and party: share of the valid votes and share of the seats.

    A contest's valid votes stand on each of its candidacies and count once.
    """
    rows = _known(results, "year", "state_name")
    won = F.count_if(F.col("position") == 1)
    parties = (_known(rows, "party").groupBy("year", "state_name", "party")
               .agg(F.coalesce(F.sum("votes"), F.lit(0)).alias("votes"), won.alias("seats")))
    contests = rows.groupBy(*CONTEST_KEY).agg(F.max("valid_votes").alias("valid"), won.alias("seats"))
    states = (contests.groupBy("year", "state_name")
              .agg(F.sum(F.when(F.col("constituency_name").isNotNull(), F.col("valid"))).alias("_valid"),
                   F.sum("seats").alias("_seats")))
    return parties.join(states, ["year", "state_name"]).select(
        "year", "state_name", "party", "votes", percent(F.col("votes"), F.col("_valid"), None).alias("vote_share_pct"),
        "seats", percent(F.col("seats"), F.col("_seats"), None).alias("seat_share_pct"))


def incumbent_outcomes(results: DataFrame) -> DataFrame:
    """Per year, the win rate of incumbents standing again and of first-time candidates."""
    group = (F.when(F.col("incumbent"), F.lit("incumbent"))
             .when(~F.col("recontest"), F.lit("first_time")))
    candidates = _known(results, "year").where(~F.col("party").eqNullSafe("NOTA")).withColumn("grp", group)
    return (_known(candidates, "grp").groupBy("year", "grp")
            .agg(F.count(F.lit(1)).alias("candidates"), F.count_if(F.col("position") == 1).alias("wins"))
            .withColumn("win_rate_pct", percent(F.col("wins"), F.col("candidates"), None)))


def turnout_trend(results: DataFrame) -> DataFrame:
    """Mean turnout over the candidacies of each state and year, and its change since the election before."""
    means = (_known(results, "state_name", "year", "turnout_percentage").groupBy("state_name", "year")
             .agg(F.avg("turnout_percentage").alias("avg_turnout")))
    before = Window.partitionBy("state_name").orderBy("year")
    return means.select("state_name", "year", "avg_turnout", F.lag("year").over(before).alias("previous_year"),
                        (F.col("avg_turnout") - F.lag("avg_turnout").over(before)).alias("change"))


def seat_changes(results: DataFrame) -> DataFrame:
    """Winner and margin of every seat and election, and whether the seat changed party.

    Of several winners of a contest the one with the most votes counts.
    """
    winners = dedup_keep_first(
        _known(results, *CONTEST_KEY).where(F.col("position") == 1), CONTEST_KEY,
        [F.col("votes").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in ("candidate_name", "party", "margin")]])
    before = Window.partitionBy("state_name", "constituency_name").orderBy("year")
    return (winners.select(*CONTEST_KEY, F.col("candidate_name").alias("winner"), "party", "margin",
                           F.lag("year").over(before).alias("previous_year"),
                           F.lag("party").over(before).alias("previous_party"))
            .withColumn("changed", F.col("party") != F.col("previous_party")))


def asset_growth(candidacies: DataFrame, affidavits: DataFrame) -> DataFrame:
    """Growth of the assets of people who stand again, since their previous affidavit.

    ``candidacies`` are results with ``pid``, which identifies a person across
    elections. Of several affidavits of one year the largest assets count.
    """
    on = ["year", "constituency_name", "candidate_name"]
    declared = (_known(candidacies, "pid").select("pid", *on)
                .join(_known(affidavits, "total_assets").select(*on, "total_assets"), on)
                .groupBy("pid", "year")
                .agg(F.min("candidate_name").alias("candidate_name"), F.max("total_assets").alias("assets")))
    before = Window.partitionBy("pid").orderBy("year")
    return (declared.withColumns({"previous_year": F.lag("year").over(before),
                                  "previous_assets": F.lag("assets").over(before)})
            .where(F.col("previous_year").isNotNull())
            .select("pid", "year", "candidate_name", "assets", "previous_year", "previous_assets",
                    percent(F.col("assets") - F.col("previous_assets"), F.col("previous_assets"), None)
                    .alias("growth_pct")))


def revised_results(cleaned: DataFrame) -> DataFrame:
    """First and latest votes of every candidacy, and its place in the contest by either.

    ``cleaned`` holds all delivered lines, corrected files among them. Of the
    lines that landed together the first one with votes counts.
    """
    delivered = (_known(cleaned, *CANDIDACY_KEY, "votes").groupBy(*CANDIDACY_KEY, "landed_at")
                 .agg(F.min_by("votes", F.struct("source_file", "line_no")).alias("votes")))
    counted = delivered.groupBy(*CANDIDACY_KEY).agg(F.min_by("votes", "landed_at").alias("first_votes"),
                                                    F.max_by("votes", "landed_at").alias("votes"))
    contest = Window.partitionBy(*CONTEST_KEY)
    return counted.select(
        *CANDIDACY_KEY, "first_votes", "votes",
        F.rank().over(contest.orderBy(F.col("first_votes").desc())).alias("first_position"),
        F.rank().over(contest.orderBy(F.col("votes").desc())).alias("position"),
        (F.col("votes") != F.col("first_votes")).alias("revised"))
