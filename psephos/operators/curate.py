"""Bronze to silver: clean names, canonical codes, typed flags, one row per candidacy.

Names are cleaned before deduplication, so spelling variants of one candidacy
collapse. Deduplication keeps the first row per key in an explicit order,
as a ``row_number() = 1`` window that Spark turns into a partial top-1 on each
map task before the shuffle (window group limit), so repeats never cross the
network twice.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from psephos.functions.numbers import money_amount, money_amount_legacy, percent, round_even
from psephos.functions.text import (bucket_education, canonical_party, canonical_state,
                                    clean_place_name, clean_result_name, clean_scraped_name,
                                    normalize_constituency, parse_true_false, parse_yes_no)
from psephos.functions.vocab import CROREPATI_ASSETS
from psephos.sources.bronze import CENSUS_COUNT_COLUMNS, RESULT_DOUBLE_COLUMNS, RESULT_INT_COLUMNS

log = logging.getLogger(__name__)

CANDIDACY_KEY = ("year", "state_name", "constituency_name", "candidate_name")
CONTEST_KEY = ("year", "state_name", "constituency_name")

SILVER_RESULT_COLUMNS = (
    "year", "state_name", "constituency_name", "constituency_no", "constituency_type",
    "candidate_name", "sex", "party", "votes", "vote_share", "position", "deposit_lost",
    "electors", "turnout_percentage", "valid_votes", "n_cand", "margin", "margin_percentage",
    "candidate_type", "incumbent", "recontest", "myneta_education", "election_type")

SILVER_CENSUS_COLUMNS = (
    "state_name", "district_name", "total_population", "male_population", "female_population",
    "literacy_rate", "sex_ratio", "sc_percentage", "st_percentage", "worker_participation")

# what curation reads of the bronze tables
BRONZE_RESULTS = {
    **{c: RESULT_INT_COLUMNS.get(c, "double" if c in RESULT_DOUBLE_COLUMNS else "string") for c in SILVER_RESULT_COLUMNS},
    "landed_at": "timestamp", "source_file": "string", "line_no": "int"}

BRONZE_AFFIDAVITS = {
    **dict.fromkeys(("state_name", "constituency_name", "candidate_name", "party", "education", "source_file",
                     "source_url"), "string"),
    **dict.fromkeys(("year", "criminal_cases", "serious_criminal_cases", "line_no"), "int"),
    **dict.fromkeys(("total_assets", "total_liabilities"), "bigint")}

BRONZE_CENSUS = {
    **dict.fromkeys(("state_code", "district_code", "state_name", "district_name"), "string"),
    **dict.fromkeys(CENSUS_COUNT_COLUMNS, "bigint")}

SILVER_AFFIDAVIT_COLUMNS = (
    "year", "state_name", "constituency_name", "candidate_name", "party", "criminal_cases",
    "serious_criminal_cases", "has_criminal_case", "has_serious_case", "education",
    "total_assets", "total_liabilities", "is_crorepati")


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key (null equals null) in the given order."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_keep", F.row_number().over(w)).where("_keep = 1").drop("_keep")


def conform(table: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add the ``columns`` (name to type) that a table lacks as nulls, and report them."""
    absent = {c: F.lit(None).cast(kind) for c, kind in columns.items() if c not in table.columns}
    if absent:
        log.warning("absent columns count as null: %s", ", ".join(absent))
    return table.withColumns(absent) if absent else table


def clean_results(bronze: DataFrame) -> DataFrame:
    """Result names cleaned and titled, state and party canonical, flags typed (no dedup).

    Columns that the table lacks count as null.
    """
    return conform(bronze, BRONZE_RESULTS).withColumns({
        "state_name": clean_result_name("state_name"),
        "constituency_name": clean_result_name("constituency_name"),
        "candidate_name": clean_result_name("candidate_name", underscores=False),
        "party": canonical_party("party"),
        "deposit_lost": parse_yes_no("deposit_lost"),
        "incumbent": parse_true_false("incumbent"),
        "recontest": parse_true_false("recontest"),
    }).withColumn("state_name", canonical_state("state_name"))


def kept_results(bronze: DataFrame) -> DataFrame:
    """The earliest landed line of each candidacy, cleaned, with all bronze columns."""
    return dedup_keep_first(clean_results(bronze), CANDIDACY_KEY,
                            [F.col("landed_at").asc_nulls_last(),
                             F.col("source_file").asc_nulls_last(),
                             F.col("line_no").asc_nulls_last()])


def silver_results(bronze: DataFrame) -> DataFrame:
    """Curated results: one row per candidacy, the earliest landed line winning."""
    return kept_results(bronze).select(*SILVER_RESULT_COLUMNS)


def conform_census(table: DataFrame) -> DataFrame:
    """Give a census table that lacks columns the shape of bronze, with codes in the code columns.

    Absent columns are null. A name column whose values are all digits holds
    codes: they move to the code column, if the table has none.
    """
    for part in ("state", "district"):
        name, code = f"{part}_name", f"{part}_code"
        if name in table.columns and code not in table.columns:
            coded = table.agg(F.bool_and(F.col(name).rlike("^[0-9]+$"))).first()[0]
            if coded:
                table = table.withColumnRenamed(name, code)
    return conform(table, BRONZE_CENSUS)


def silver_census(bronze: DataFrame, codes: bool = False, origin: bool = False) -> DataFrame:
    """Curated census districts with five derived ratios; repeated lines stay.

    ``codes`` puts the state and district codes first, ``origin`` the file and line last.
    """
    df = (bronze
          .withColumn("state_name", canonical_state(clean_place_name("state_name")))
          .withColumn("district_name", clean_place_name("district_name"))
          .where(F.col("total_population") > 0))
    pop = F.col("total_population")
    return df.select(
        *(("state_code", "district_code") if codes else ()),
        "state_name", "district_name", "total_population", "male_population",
        "female_population",
        percent(F.col("total_literate"), pop).alias("literacy_rate"),
        round_even(F.try_divide(F.col("female_population").cast("double"),
                                F.col("male_population").cast("double")) * F.lit(1000.0),
                   2).alias("sex_ratio"),
        percent(F.col("sc_population"), pop).alias("sc_percentage"),
        percent(F.col("st_population"), pop).alias("st_percentage"),
        percent(F.col("total_workers"), pop).alias("worker_participation"),
        *(("source_file", "line_no") if origin else ()),
    )


def affidavit_flags(df: DataFrame) -> DataFrame:
    """Null case counts to 0; case and crorepati flags (null assets are not crorepati)."""
    return (df
            .withColumn("criminal_cases", F.coalesce(F.col("criminal_cases"), F.lit(0)))
            .withColumn("serious_criminal_cases",
                        F.coalesce(F.col("serious_criminal_cases"), F.lit(0)))
            .withColumns({
                "has_criminal_case": F.col("criminal_cases") > 0,
                "has_serious_case": F.col("serious_criminal_cases") > 0,
                "is_crorepati": F.coalesce(F.col("total_assets") > F.lit(CROREPATI_ASSETS),
                                           F.lit(False)),
            }))


def kept_affidavits(bronze: DataFrame) -> DataFrame:
    """The affidavit that counts for each candidacy, cleaned, with all bronze columns.

    File lines win over crawled page rows, then the earliest file and line.
    Columns that the table lacks count as null.
    """
    df = conform(bronze, BRONZE_AFFIDAVITS).withColumns({
        "candidate_name": clean_scraped_name("candidate_name"),
        "constituency_name": normalize_constituency("constituency_name"),
        "state_name": canonical_state(clean_place_name("state_name")),
        "party": canonical_party("party"),
        "education": bucket_education("education"),
    })
    df = affidavit_flags(df)
    order = [F.col("source_file").isNull().asc(), F.col("source_file").asc_nulls_last(),
             F.col("line_no").asc_nulls_last(), F.col("source_url").asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in ("party", "criminal_cases",
                                                  "serious_criminal_cases", "education",
                                                  "total_assets", "total_liabilities")]
    return dedup_keep_first(df, CANDIDACY_KEY, order)


def silver_affidavits(bronze: DataFrame) -> DataFrame:
    """Curated affidavits: cleaned names, canonical codes, flags, one row per candidacy."""
    return kept_affidavits(bronze).select(*SILVER_AFFIDAVIT_COLUMNS)


def state_spellings(poll_results: DataFrame) -> DataFrame:
    """Each distinct raw results state spelling, its cleaned name, and its canonical state."""
    raw = poll_results.select(F.col("State_Name").alias("raw")).where("raw IS NOT NULL").distinct()
    name = clean_result_name("raw")
    return raw.select("raw", name.alias("name"), canonical_state(name).alias("state"))


def party_spellings(poll_results: DataFrame, affidavit_rows: DataFrame) -> DataFrame:
    """Each distinct raw party spelling of results and affidavits with its canonical code."""
    raw = (poll_results.select(F.col("Party").alias("raw"))
           .unionByName(affidavit_rows.select(F.col("party").alias("raw")))
           .where("raw IS NOT NULL").distinct())
    return raw.select("raw", canonical_party("raw").alias("party"))


def money_texts(affidavit_rows: DataFrame) -> DataFrame:
    """Each distinct affidavit money text parsed by the corrected and the legacy rule."""
    raw = (affidavit_rows.select(F.col("total_assets").alias("raw"))
           .unionByName(affidavit_rows.select(F.col("total_liabilities").alias("raw")))
           .where("raw IS NOT NULL").distinct())
    return raw.select("raw", money_amount("raw").alias("amount"),
                      money_amount_legacy("raw").alias("legacy_amount"))


def education_texts(affidavit_rows: DataFrame) -> DataFrame:
    """Each distinct raw education text (null included) with its bucket."""
    raw = affidavit_rows.select("education").distinct()
    return raw.select("education", bucket_education("education").alias("bucket"))
