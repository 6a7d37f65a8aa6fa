"""Silver to gold: affidavits matched to results, census attached, win label.

Joins are plain equi-joins (null never matches). The census side is small per
state and district; the adaptive planner broadcasts it when its measured size
is under the broadcast threshold and shuffles it otherwise, so no side is
broadcast on a guess.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from psephos.functions.distance import closest_names
from psephos.functions.numbers import round_even
from psephos.functions.vocab import CROREPATI_ASSETS
from psephos.sources.store import materialized

GOLD_COLUMNS = (
    "year", "state_name", "constituency_name", "candidate_name", "party", "criminal_cases",
    "serious_criminal_cases", "education", "total_assets", "total_liabilities", "is_crorepati",
    "total_population", "literacy_rate", "sex_ratio", "sc_percentage", "st_percentage",
    "worker_participation", "electors", "turnout_percentage", "total_candidates", "won")

GOLD_ALL_COLUMNS = (
    "year", "state_name", "constituency_name", "candidate_name", "won", "party", "position",
    "votes", "vote_share", "constituency_type", "electors", "turnout_percentage",
    "criminal_cases", "serious_criminal_cases", "has_criminal_case", "has_serious_case",
    "education", "total_assets", "log_total_assets", "total_liabilities", "is_crorepati",
    "district_literacy_rate", "district_sex_ratio", "district_sc_percentage",
    "district_st_percentage", "district_worker_participation", "log_district_population")

OUTCOME_COLUMNS = (
    "year", "state_name", "constituency_name", "candidate_name", "party", "criminal_cases",
    "serious_criminal_cases", "has_criminal_case", "has_serious_case", "education",
    "total_assets", "total_liabilities", "is_crorepati", "position", "votes", "vote_share", "won")

# Names of a state that are compared at once; more districts make better use of numpy, fewer constituencies even out the work.
BLOCK_PLACES, BLOCK_DISTRICTS = 256, 4096

RATIOS = ("literacy_rate", "sex_ratio", "sc_percentage", "st_percentage", "worker_participation")


def win_label(position="position"):
    """1 for a winner (position 1), else 0, a null position included."""
    return F.when(F.col(position) == 1, F.lit(1)).otherwise(F.lit(0))


def _matched(affidavits: DataFrame, results: DataFrame, census: DataFrame) -> DataFrame:
    """Affidavits (a) with their results (e) and, where one matches, district census (c)."""
    a = affidavits.alias("a")
    e = results.alias("e")
    c = census.alias("c")
    matched = a.join(e, (F.col("a.year") == F.col("e.year"))
                     & (F.col("a.constituency_name") == F.col("e.constituency_name"))
                     & (F.col("a.candidate_name") == F.col("e.candidate_name")), "inner")
    return matched.join(c, (F.col("e.state_name") == F.col("c.state_name"))
                        & (F.col("a.constituency_name") == F.col("c.district_name")), "left")


def gold_features(affidavits: DataFrame, results: DataFrame, census: DataFrame) -> DataFrame:
    """Affidavits inner-joined to results on year, constituency and candidate; district census attached.

    A candidacy matched by two affidavits or two census rows appears that many times.
    """
    return _matched(affidavits, results, census).select(
        F.col("e.year").alias("year"), F.col("e.state_name").alias("state_name"),
        F.col("a.constituency_name").alias("constituency_name"),
        F.col("a.candidate_name").alias("candidate_name"), F.col("a.party").alias("party"),
        F.col("a.criminal_cases").alias("criminal_cases"),
        F.col("a.serious_criminal_cases").alias("serious_criminal_cases"),
        F.col("a.education").alias("education"), F.col("a.total_assets").alias("total_assets"),
        F.col("a.total_liabilities").alias("total_liabilities"),
        F.col("a.is_crorepati").alias("is_crorepati"),
        F.col("c.total_population").alias("total_population"),
        *[F.col(f"c.{r}").alias(r) for r in RATIOS],
        F.col("e.electors").alias("electors"),
        F.col("e.turnout_percentage").alias("turnout_percentage"),
        F.col("e.n_cand").alias("total_candidates"),
        F.when(F.col("e.position") == 1, F.lit(1)).otherwise(F.lit(0)).alias("won"))


def gold_origins(affidavits: DataFrame, results: DataFrame, census: DataFrame) -> DataFrame:
    """The candidacy of each gold feature row, and the file lines or stored page that it was made from.

    The tables are those of :func:`gold_features` with their source columns.
    """
    return _matched(affidavits, results, census).select(
        "e.year", "e.state_name", "a.constituency_name", "a.candidate_name",
        F.col("e.source_file").alias("result_file"), F.col("e.line_no").alias("result_line"),
        F.col("a.source_file").alias("affidavit_file"), F.col("a.line_no").alias("affidavit_line"),
        F.col("a.source_url").alias("affidavit_url"),
        F.col("c.source_file").alias("census_file"), F.col("c.line_no").alias("census_line"))


def state_census(census: DataFrame) -> DataFrame:
    """Districts rolled up to states: population summed (0 when all null), ratios as plain means."""
    return (census.where(F.col("state_name").isNotNull())
            .groupBy("state_name")
            .agg(F.coalesce(F.sum("total_population"), F.lit(0)).alias("population"),
                 *[F.avg(r).alias(f"district_{r}") for r in RATIOS]))


def gold_features_all(results: DataFrame, affidavits: DataFrame, census: DataFrame,
                      year: int | None = None, match_marker: bool = False) -> DataFrame:
    """Every candidacy (optionally of one year) with its affidavit, state census and log features.

    The ``district_*`` columns hold state-level means, as the feature table has
    always named them. The census is aggregated before it is joined.
    ``match_marker`` adds ``_affidavit`` (true when an affidavit matched).
    """
    e = results if year is None else results.where(F.col("year") == year)
    a = affidavits.select("year", "state_name", "constituency_name", "candidate_name",
                          F.col("criminal_cases").alias("a_cases"),
                          F.col("serious_criminal_cases").alias("a_serious"),
                          F.col("education").alias("a_education"),
                          F.col("total_assets").alias("a_assets"),
                          F.col("total_liabilities").alias("a_liabilities"),
                          F.lit(True).alias("_affidavit"))
    if year is not None:
        a = a.where(F.col("year") == year)
    keys = ["year", "state_name", "constituency_name", "candidate_name"]
    # one row for each state, stored so that the planner knows its size and broadcasts it
    states = materialized(state_census(census), "state-census")
    joined = e.join(a, on=keys, how="left").join(states, on="state_name", how="left")
    cases = F.coalesce(F.col("a_cases"), F.lit(0))
    serious = F.coalesce(F.col("a_serious"), F.lit(0))
    assets = F.col("a_assets")
    log_assets = F.log1p(F.greatest(F.coalesce(assets, F.lit(0)), F.lit(0)).cast("double"))
    log_pop = F.log1p(F.coalesce(F.col("population"), F.lit(0)).cast("double"))
    out = joined.select(
        "year", "state_name", "constituency_name", "candidate_name",
        win_label().alias("won"), "party", "position", "votes", "vote_share",
        "constituency_type", "electors", "turnout_percentage",
        cases.alias("criminal_cases"), serious.alias("serious_criminal_cases"),
        (cases > 0).alias("has_criminal_case"), (serious > 0).alias("has_serious_case"),
        F.col("a_education").alias("education"), assets.alias("total_assets"),
        round_even(log_assets, 4).alias("log_total_assets"),
        F.col("a_liabilities").alias("total_liabilities"),
        F.coalesce(assets > F.lit(CROREPATI_ASSETS), F.lit(False)).alias("is_crorepati"),
        *[F.col(f"district_{r}") for r in RATIOS],
        round_even(log_pop, 4).alias("log_district_population"),
        F.col("_affidavit"))
    return out if match_marker else out.drop("_affidavit")


def affidavit_outcomes(affidavits: DataFrame, results: DataFrame) -> DataFrame:
    """Every affidavit with its election outcome (left join on year, constituency, candidate)."""
    a = affidavits.alias("a")
    e = results.select("year", "constituency_name", "candidate_name", "state_name", "position",
                       "votes", "vote_share").alias("e")
    joined = a.join(e, (F.col("a.year") == F.col("e.year"))
                    & (F.col("a.constituency_name") == F.col("e.constituency_name"))
                    & (F.col("a.candidate_name") == F.col("e.candidate_name")), "left")
    cases = F.coalesce(F.col("a.criminal_cases"), F.lit(0))
    serious = F.coalesce(F.col("a.serious_criminal_cases"), F.lit(0))
    return joined.select(
        F.col("a.year").alias("year"), F.col("e.state_name").alias("state_name"),
        F.col("a.constituency_name").alias("constituency_name"),
        F.col("a.candidate_name").alias("candidate_name"), F.col("a.party").alias("party"),
        cases.alias("criminal_cases"), serious.alias("serious_criminal_cases"),
        (cases > 0).alias("has_criminal_case"), (serious > 0).alias("has_serious_case"),
        F.col("a.education").alias("education"), F.col("a.total_assets").alias("total_assets"),
        F.col("a.total_liabilities").alias("total_liabilities"),
        F.coalesce(F.col("a.total_assets") > F.lit(CROREPATI_ASSETS),
                   F.lit(False)).alias("is_crorepati"),
        F.col("e.position").alias("position"), F.col("e.votes").alias("votes"),
        F.col("e.vote_share").alias("vote_share"),
        F.when(F.col("e.position") == 1, F.lit(1)).otherwise(F.lit(0)).alias("won"))


def join_match_rate(features_all: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Matched and total rows of each enrichment join, with the match percentage."""
    def counts(df: DataFrame, **markers) -> DataFrame:
        """One pass over ``df``: for each marker the rows where it is not null, and all rows."""
        stages = F.array(*[F.struct(F.lit(name).alias("stage"), F.count(c).alias("matched"),
                                    F.count(F.lit(1)).alias("total")) for name, c in markers.items()])
        return df.agg(stages.alias("stages")).select(F.inline("stages"))

    rows = counts(features_all, affidavits="_affidavit", census="district_literacy_rate").unionByName(
        counts(outcomes, outcomes="position"))
    pct = F.try_divide(F.col("matched").cast("double"), F.col("total").cast("double")) * 100.0
    return rows.withColumn("match_pct", round_even(pct, 1))


def match_districts(results: DataFrame, census: DataFrame) -> DataFrame:
    """Each constituency with the census district of its state whose name is closest to its own.

    ``distance`` counts single-character edits between the lower-cased names;
    of equally close districts the first by code point is taken. A state
    without districts gives nulls. Names that are equal but for case are joined.
    The others are compared in blocks of a state's names, dealt over all cores.
    """
    places = results.select("state_name", "constituency_name").dropna().distinct()
    districts = census.select("state_name", "district_name").dropna().distinct()
    equal = districts.groupBy("state_name", F.lower("district_name").alias("_lower")).agg(
        F.min("district_name").alias("district_name"))
    named = materialized(places.withColumn("_lower", F.lower("constituency_name")).join(
        equal, ["state_name", "_lower"], "left").drop("_lower"), "equal-names")
    pairs = (_name_blocks(named.where("district_name is null"), "constituency_name", BLOCK_PLACES)
             .join(_name_blocks(districts, "district_name", BLOCK_DISTRICTS), "state_name"))
    cores = results.sparkSession.sparkContext.defaultParallelism
    closest = (pairs.repartition(4 * cores).mapInArrow(
        closest_names, "state_name string, constituency_name string, district_name string, distance int")
        .groupBy("state_name", "constituency_name").agg(F.min(F.struct("distance", "district_name")).alias("closest")))
    return named.join(closest, ["state_name", "constituency_name"], "left").select(
        "state_name", "constituency_name", F.coalesce("district_name", "closest.district_name").alias("district_name"),
        F.when(F.col("district_name").isNotNull(), 0).otherwise(F.col("closest.distance")).alias("distance"))


def _name_blocks(names: DataFrame, column: str, size: int) -> DataFrame:
    """The names of each state in arrays of at most ``size``, beside their lower-cased forms."""
    number = F.row_number().over(Window.partitionBy("state_name").orderBy(column)) - 1
    block = F.sort_array(F.collect_list(F.struct(F.col(column).alias("name"), F.lower(column).alias("lower"))))
    return (names.select("state_name", column, F.floor(number / size).alias("_block"))
            .groupBy("state_name", "_block").agg(block.alias(column)).drop("_block"))


def link_affidavits(affidavits: DataFrame, results: DataFrame) -> DataFrame:
    """Affidavits with the candidacy of the same election and constituency whose name is closest.

    ``affidavits`` needs year, constituency_name and affidavit_name. Names may
    differ by edits to a quarter of the longer one's characters, in lower case. A
    pair counts when it is the closest for both its affidavit and its candidacy,
    ties going by names, so no candidacy is linked twice. Affidavits without a link
    have nulls. Only the names on one constituency's ballot are compared.
    """
    place = F.replace("constituency_name", F.lit(" And "), F.lit(" & "))
    claims = affidavits.withColumn("constituency_name", place).select(
        "year", "constituency_name", "affidavit_name").dropna().distinct()
    stood = results.withColumn("constituency_name", place).select(
        "year", "constituency_name", "state_name", "candidate_name").dropna().distinct()
    pairs = (claims.join(stood, ["year", "constituency_name"])
             .withColumn("distance", F.levenshtein(F.lower("affidavit_name"), F.lower("candidate_name")))
             .where(4 * F.col("distance") <= F.greatest(F.length("affidavit_name"), F.length("candidate_name"))))
    order = ("distance", "candidate_name", "affidavit_name", "state_name")
    for end in (["affidavit_name"], ["state_name", "candidate_name"]):
        first = F.row_number().over(Window.partitionBy("year", "constituency_name", *end).orderBy(*order)) == 1
        pairs = pairs.withColumn(f"closest_{end[-1]}", first)
    links = pairs.where("closest_affidavit_name and closest_candidate_name")
    return claims.join(links, ["year", "constituency_name", "affidavit_name"], "left").select(
        "year", "constituency_name", "affidavit_name", "state_name", "candidate_name", "distance")
