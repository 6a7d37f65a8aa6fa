"""Raw rows to typed bronze rows: header names, null tokens, strict numbers, provenance.

Bronze keeps every raw line (repeats included) and every text value as it
arrived; only missing-value tokens become null and number columns are parsed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from psephos.functions.numbers import (decimal_double, decimal_int, integer_text,
                                       money_amount, null_tokens)
from psephos.functions.text import strip_ws
from psephos.functions.vocab import (CENSUS_HEADER_ALIASES, CENSUS_SUMMARY_PREFIXES,
                                     RESULT_HEADER_ALIASES)

RESULT_INT_COLUMNS = {
    "year": "int", "assembly_no": "int", "constituency_no": "int", "poll_no": "int",
    "position": "int", "votes": "bigint", "valid_votes": "bigint", "electors": "bigint",
    "n_cand": "int", "margin": "bigint", "no_terms": "int", "party_id": "int",
    "last_party_id": "int",
}
RESULT_DOUBLE_COLUMNS = ("turnout_percentage", "vote_share", "margin_percentage", "enop")
PROVENANCE_COLUMNS = ("source_file", "line_no", "landed_at")

CENSUS_COUNT_COLUMNS = ("total_population", "male_population", "female_population",
                        "total_literate", "male_literate", "female_literate",
                        "sc_population", "st_population", "total_workers")


def snake_header(header: str, aliases: dict[str, str] = RESULT_HEADER_ALIASES) -> str:
    """Results header to a column name: trimmed, aliased, else lower case with ``_`` for spaces."""
    h = header.strip()
    return aliases.get(h) or re.sub(r"\s+", "_", h.lower())


def type_result_columns(df: DataFrame) -> DataFrame:
    """Null tokens to null and strict number parsing for results columns already renamed."""
    out = []
    for name, dtype in df.dtypes:
        c = F.col(name)
        if name in PROVENANCE_COLUMNS or dtype != "string":
            out.append(c.alias(name))
        elif name in RESULT_INT_COLUMNS:
            out.append(decimal_int(c, RESULT_INT_COLUMNS[name]).alias(name))
        elif name in RESULT_DOUBLE_COLUMNS:
            out.append(decimal_double(c).alias(name))
        else:
            out.append(null_tokens(c).alias(name))
    return df.select(*out)


def bronze_results(poll_results: DataFrame) -> DataFrame:
    """Typed bronze results: one row per raw line, headers renamed, provenance kept."""
    renamed = poll_results.select(*[F.col(f"`{h}`").alias(snake_header(h))
                                    for h in poll_results.columns])
    return type_result_columns(renamed)


def rename_census_headers(df: DataFrame) -> DataFrame:
    """Apply census header aliases by position; the leftmost of colliding headers wins."""
    seen: set[str] = set()
    cols = []
    for h in df.columns:
        target = CENSUS_HEADER_ALIASES.get(h.strip())
        if h in ("source_file", "line_no"):
            target = h
        if target is None or target in seen:
            continue
        seen.add(target)
        cols.append(F.col(f"`{h}`").alias(target))
    return df.select(*cols)


def _is_summary_name(name: Column) -> Column:
    low = F.lower(strip_ws(name))
    cond = F.lit(False)
    for p in CENSUS_SUMMARY_PREFIXES:
        cond = cond | low.startswith(p)
    return cond


def bronze_census(census_rows: DataFrame) -> DataFrame:
    """Typed district lines of the raw census table; see :func:`census_districts`."""
    return census_districts(rename_census_headers(census_rows))


def census_districts(df: DataFrame) -> DataFrame:
    """District lines of a hierarchical census abstract with their state's name.

    STATE lines name the state of their code; they are joined back to the
    DISTRICT lines of the same code (a small, per-state table that the runtime
    planner broadcasts). Summary lines (``Total``, ``India``, ``State ...``,
    ``All Districts``) are dropped, counts parsed as integers.
    """
    level = F.upper(F.col("level"))
    states = (df.where(level == "STATE")
              .select("state_code", F.col("name_raw").alias("state_name"))
              .distinct())
    districts = (df.where((level == "DISTRICT") & F.col("name_raw").isNotNull()
                          & ~_is_summary_name(F.col("name_raw")))
                 .withColumn("district_name", F.col("name_raw")))
    joined = districts.join(states, on="state_code", how="left")
    return joined.select(
        "state_code", "district_code", "state_name", "district_name",
        *[integer_text(F.col(c)).alias(c) for c in CENSUS_COUNT_COLUMNS],
        *[c for c in ("source_file", "line_no") if c in df.columns])


AFFIDAVIT_COLUMNS = ("candidate_name", "constituency_name", "state_name", "party",
                     "criminal_cases", "serious_criminal_cases", "education", "total_assets",
                     "total_liabilities", "year", "source_file", "line_no", "source_url")


def _type_affidavits(df: DataFrame) -> DataFrame:
    t = {c: null_tokens(F.col(c)) for c in ("candidate_name", "constituency_name", "state_name",
                                             "party", "criminal_cases", "serious_criminal_cases",
                                             "education", "total_assets", "total_liabilities")}
    year = F.col("year") if dict(df.dtypes)["year"] != "string" else integer_text(F.col("year"), "int")
    return df.select(
        t["candidate_name"].alias("candidate_name"),
        t["constituency_name"].alias("constituency_name"),
        t["state_name"].alias("state_name"),
        t["party"].alias("party"),
        decimal_int(t["criminal_cases"], "int").alias("criminal_cases"),
        decimal_int(t["serious_criminal_cases"], "int").alias("serious_criminal_cases"),
        t["education"].alias("education"),
        money_amount(t["total_assets"]).alias("total_assets"),
        money_amount(t["total_liabilities"]).alias("total_liabilities"),
        year.cast("int").alias("year"),
        F.col("source_file").cast("string").alias("source_file"),
        F.col("line_no").cast("int").alias("line_no"),
        F.col("source_url").cast("string").alias("source_url"),
        *[F.col(f"`{c}`") for c in df.columns if c not in AFFIDAVIT_COLUMNS],
    )


def bronze_affidavit_lines(affidavit_rows: DataFrame) -> DataFrame:
    """Affidavit file lines (CSV and workbook exports) as bronze rows."""
    df = affidavit_rows.select(
        F.col("candidate").alias("candidate_name"), F.col("constituency").alias("constituency_name"),
        F.col("state").alias("state_name"), "party", "criminal_cases", "serious_criminal_cases",
        "education", "total_assets", "total_liabilities", "year", "source_file", "line_no",
        F.lit(None).cast("string").alias("source_url"))
    return _type_affidavits(df)


def bronze_affidavit_exports(exports: DataFrame) -> DataFrame:
    """Affidavit exports, their columns named as in bronze, with the further columns that they hold."""
    absent = {c: F.lit(None) for c in ("line_no", "source_url")}
    return _type_affidavits(exports.withColumns(absent)).drop(*absent)


def bronze_affidavit_pages(crawl: DataFrame) -> DataFrame:
    """Crawled affidavit table records as bronze rows (no state, file or line)."""
    df = crawl.select(
        "candidate_name", "constituency_name", F.lit(None).cast("string").alias("state_name"),
        "party", "criminal_cases", "serious_criminal_cases", "education", "total_assets",
        "total_liabilities", "year", F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("int").alias("line_no"), "source_url")
    return _type_affidavits(df)


def bronze_affidavits(affidavit_rows: DataFrame, crawl: DataFrame | None = None) -> DataFrame:
    """Union of affidavit file lines and crawled page records, typed for bronze."""
    lines = bronze_affidavit_lines(affidavit_rows)
    if crawl is None:
        return lines
    return lines.unionByName(bronze_affidavit_pages(crawl))
