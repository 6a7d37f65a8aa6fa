"""Outcome analytics over silver and gold tables: the dashboard, explorer and notebook figures.

Every figure is a grouped aggregate (partial aggregation on the map side,
one shuffle on the group key) followed, for top-k reports, by an ordered
limit. Ties are always broken by the group key so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from psephos.functions.numbers import percent, round_even
from psephos.operators.stats import exact_quantiles


def _ranked(df: DataFrame, order: list[Column], k: int | None, name: str = "rank") -> DataFrame:
    """Top ``k`` rows (all when ``k`` is None) in ``order`` with a 1-based rank column first."""
    if k is not None:
        df = df.orderBy(*order).limit(k)
    # The window sees at most k rows here, or an already aggregated, small table.
    ranked = df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(name, *[c for c in df.columns])


def win_rates(df: DataFrame, key: str | Column, candidates: Column | None = None) -> DataFrame:
    """Per non-null key: candidates, wins (sum of ``won``) and ``win_rate`` rounded to 2 places."""
    key_col = F.col(key) if isinstance(key, str) else key
    name = key if isinstance(key, str) else "label"
    cand = F.count(F.lit(1)) if candidates is None else candidates
    return (df.where(key_col.isNotNull()).groupBy(key_col.alias(name))
            .agg(cand.alias("candidates"), F.coalesce(F.sum("won"), F.lit(0)).cast("bigint")
                 .alias("wins"))
            .withColumn("win_rate", percent(F.col("wins"), F.col("candidates"))))


def party_win_rates(gold: DataFrame, min_candidates: int = 10, k: int = 15) -> DataFrame:
    """Parties with the highest win rate among those with at least ``min_candidates`` rows."""
    rates = win_rates(gold, "party").where(F.col("candidates") >= min_candidates)
    return _ranked(rates, [F.col("win_rate").desc(), F.col("party").asc()], k)


def party_seat_table(gold: DataFrame, min_candidates: int = 5, k: int = 10) -> DataFrame:
    """Top parties by wins among those with at least ``min_candidates`` named candidates."""
    rates = (win_rates(gold, "party", F.count("candidate_name"))
             .where(F.col("candidates") >= min_candidates))
    return _ranked(rates, [F.col("wins").desc(), F.col("party").asc()], k)


def criminal_win_rates(gold: DataFrame) -> DataFrame:
    """Win rate of candidates with declared criminal cases against a clean record (null is clean)."""
    label = (F.when(F.col("criminal_cases") > 0, F.lit("Has Criminal Cases"))
             .otherwise(F.lit("Clean Record")))
    return win_rates(gold, label).orderBy("label")


def active_parties(gold: DataFrame, min_rows: int = 5) -> DataFrame:
    """Parties (null as its own group) with at least ``min_rows`` rows, largest first."""
    counts = (gold.groupBy("party").agg(F.count(F.lit(1)).alias("candidates"))
              .where(F.col("candidates") >= min_rows))
    return _ranked(counts, [F.col("candidates").desc(), F.col("party").asc_nulls_last()], None,
                   "ordinal")


def education_win_rates(gold: DataFrame) -> DataFrame:
    """Win rate per education bucket, highest first."""
    rates = win_rates(gold, "education")
    return _ranked(rates, [F.col("win_rate").desc(), F.col("education").asc()], None, "ordinal")


def party_year_win_rates(gold: DataFrame, min_candidates: int = 10) -> DataFrame:
    """Win rate per election year and party, for parties with ``min_candidates`` rows that year."""
    return (gold.where(F.col("year").isNotNull() & F.col("party").isNotNull())
            .groupBy("year", "party")
            .agg(F.count(F.lit(1)).alias("candidates"),
                 F.coalesce(F.sum("won"), F.lit(0)).cast("bigint").alias("wins"))
            .where(F.col("candidates") >= min_candidates)
            .withColumn("win_rate", percent(F.col("wins"), F.col("candidates"))))


def election_summary(gold: DataFrame) -> DataFrame:
    """Candidacies, distinct constituency names and states, and the party with the most wins."""
    totals = gold.agg(F.count(F.lit(1)).alias("total_candidates"),
                      F.count_distinct("constituency_name").alias("total_constituencies"),
                      F.count_distinct("state_name").alias("total_states"))
    wins = (gold.where((F.col("won") == 1) & F.col("party").isNotNull())
            .groupBy("party").agg(F.count(F.lit(1)).alias("n")))
    top = wins.agg(F.min_by("party", F.struct((-F.col("n")).alias("m"), F.col("party")))
                   .alias("top_party"), F.max("n").alias("top_party_wins"))
    one = F.lit(0).alias("_one")
    return (totals.select("*", one).join(top.select("*", one), "_one")
            .select("total_candidates", "total_constituencies", "total_states",
                    F.coalesce("top_party", F.lit("N/A")).alias("top_party"),
                    F.coalesce("top_party_wins", F.lit(0)).cast("bigint").alias("top_party_wins")))


def distinct_states(gold: DataFrame) -> DataFrame:
    """Distinct states (null included) in code-point order, null last."""
    states = gold.select("state_name").distinct()
    return _ranked(states, [F.col("state_name").asc_nulls_last()], None, "ordinal")


def candidates_per_year(results: DataFrame, from_year: int | None = None) -> DataFrame:
    """Candidacies per non-null election year, optionally from ``from_year`` on."""
    df = results.where(F.col("year").isNotNull())
    if from_year is not None:
        df = df.where(F.col("year") >= from_year)
    return (df.groupBy("year").agg(F.count(F.lit(1)).alias("candidates")).orderBy("year"))


def top_parties_by_candidates(results: DataFrame, year: int | None = 2019,
                              k: int | None = None) -> DataFrame:
    """Parties fielding the most candidates in ``year`` (top 10), or over all years (top 20)."""
    k = k if k is not None else (20 if year is None else 10)
    df = results if year is None else results.where(F.col("year") == year)
    counts = df.groupBy("party").agg(F.count(F.lit(1)).alias("candidates"))
    return _ranked(counts, [F.col("candidates").desc(), F.col("party").asc_nulls_last()], k)


def major_party_performance(results: DataFrame, min_candidates: int = 50,
                            k: int = 15) -> DataFrame:
    """Win rate and mean vote share of parties with at least ``min_candidates`` candidacies."""
    stats = (results.where(F.col("party").isNotNull()).groupBy("party")
             .agg(F.count("candidate_name").alias("total_candidates"),
                  F.count_if(F.col("position") == 1).alias("total_wins"),
                  F.avg("vote_share").alias("avg_vote_share"))
             .where(F.col("total_candidates") >= min_candidates)
             .withColumn("win_rate_pct", percent(F.col("total_wins"), F.col("total_candidates"),
                                                 None)))
    return stats.orderBy(F.col("win_rate_pct").desc(), F.col("party").asc()).limit(k)


def state_turnout(results: DataFrame) -> DataFrame:
    """Mean turnout per state over candidate rows, highest first."""
    means = (results.where(F.col("state_name").isNotNull()).groupBy("state_name")
             .agg(F.avg("turnout_percentage").alias("turnout_percentage"))
             .where(F.col("turnout_percentage").isNotNull()))
    return _ranked(means, [F.col("turnout_percentage").desc(), F.col("state_name").asc()], None,
                   "ordinal")


def class_balance(results: DataFrame) -> DataFrame:
    """Winners and losers of the training label, their shares and the imbalance ratio."""
    won = F.col("position") == 1
    counts = results.agg(F.count_if(~F.coalesce(won, F.lit(False))).alias("lost"),
                         F.count_if(F.coalesce(won, F.lit(False))).alias("won"))
    rows = F.col("lost") + F.col("won")
    return counts.select(
        "lost", "won", percent(F.col("lost"), rows).alias("lost_pct"),
        percent(F.col("won"), rows).alias("won_pct"),
        F.expr("lost div greatest(1, won)").cast("bigint").alias("imbalance_ratio"))


def state_party_seats(results: DataFrame) -> DataFrame:
    """Seats won and candidacies per year, state and party, for groups with a seat."""
    return (results.where(F.col("year").isNotNull() & F.col("state_name").isNotNull()
                          & F.col("party").isNotNull())
            .groupBy("year", "state_name", "party")
            .agg(F.count_if(F.col("position") == 1).alias("seats"),
                 F.count(F.lit(1)).alias("contested"))
            .where(F.col("seats") >= 1))


def latest_year_snapshot(affidavits: DataFrame) -> DataFrame:
    """For the latest affidavit year: candidates with cases, crorepatis, mean assets in crore.

    The mean is exact: the integer sum and count are divided once and rounded
    half away from zero to paise of a crore.
    """
    latest = affidavits.agg(F.max("year").alias("_latest"))
    rows = affidavits.join(latest, F.col("year") == F.col("_latest"), "inner")
    agg = rows.agg(F.max("year").alias("year"),
                   F.count_if(F.col("has_criminal_case")).alias("with_criminal_cases"),
                   F.count_if(F.col("is_crorepati")).alias("crorepatis"),
                   F.sum(F.col("total_assets").cast("decimal(38,0)")).alias("_s"),
                   F.count("total_assets").alias("_n"))
    d = F.col("_n").cast("decimal(38,0)") * F.lit(10_000_000).cast("decimal(38,0)")
    cents = F.expr("(200 * _s + _d) div (2 * _d)")
    return (agg.withColumn("_d", d)
            .select("year", "with_criminal_cases", "crorepatis",
                    F.when(F.col("_n") > 0, (cents.cast("decimal(38,0)") / F.lit(100))
                           .cast("decimal(38,2)")).alias("avg_assets_cr")))


def party_case_share(outcomes: DataFrame, min_total: int = 30, k: int = 15) -> DataFrame:
    """Share of candidates declaring criminal cases per party (parties with ``min_total`` names)."""
    stats = (outcomes.where(F.col("party").isNotNull()).groupBy("party")
             .agg(F.count("candidate_name").alias("total"),
                  (F.avg(F.col("has_criminal_case").cast("int")) * 100.0).alias("pct_with_cases"))
             .where(F.col("total") >= min_total))
    return stats.orderBy(F.col("pct_with_cases").desc(), F.col("party").asc()).limit(k)


def _matched_outcomes(outcomes: DataFrame, label: Column) -> DataFrame:
    return (outcomes.where(F.col("position").isNotNull()).groupBy(label.alias("label"))
            .agg(F.count("candidate_name").alias("count"),
                 (F.avg("won") * 100.0).alias("win_rate_pct"),
                 F.avg("vote_share").alias("avg_vote_share"))
            .orderBy("label"))


def crime_outcomes(outcomes: DataFrame) -> DataFrame:
    """Matched affidavits: count, win rate and vote share with and without criminal cases."""
    return _matched_outcomes(outcomes, F.when(F.col("has_criminal_case"), F.lit("Has Cases"))
                             .otherwise(F.lit("Clean Record")))


def wealth_outcomes(outcomes: DataFrame) -> DataFrame:
    """Matched affidavits: count, win rate and vote share of crorepatis and others."""
    return _matched_outcomes(outcomes, F.when(F.col("is_crorepati"), F.lit("Crorepati (>₹1Cr)"))
                             .otherwise(F.lit("Non-Crorepati")))


def case_prevalence(outcomes: DataFrame) -> DataFrame:
    """How many affidavit candidates declare any criminal case, and how many a serious one."""
    agg = outcomes.agg(F.count(F.lit(1)).alias("total"),
                       F.count_if(F.col("has_criminal_case")).alias("with_cases"),
                       F.count_if(F.col("has_serious_case")).alias("with_serious"))
    return agg.select("total", "with_cases",
                      percent(F.col("with_cases"), F.col("total"), 1).alias("cases_pct"),
                      "with_serious",
                      percent(F.col("with_serious"), F.col("total"), 1).alias("serious_pct"))


def state_case_share(outcomes: DataFrame) -> DataFrame:
    """Per state of matched candidates: share with cases, win rates with and without cases."""
    has = F.col("has_criminal_case")
    return (outcomes.where(F.col("state_name").isNotNull()).groupBy("state_name")
            .agg(F.count(F.lit(1)).alias("candidates"),
                 F.count_if(has).alias("_cases"),
                 (F.avg(F.when(has, F.col("won"))) * 100.0).alias("win_rate_cases"),
                 (F.avg(F.when(~has, F.col("won"))) * 100.0).alias("win_rate_clean"))
            .select("state_name", "candidates",
                    percent(F.col("_cases"), F.col("candidates"), None).alias("cases_pct"),
                    "win_rate_cases", "win_rate_clean"))


def party_wealth_profile(affidavits: DataFrame, min_rows: int = 30) -> DataFrame:
    """Per party with ``min_rows`` affidavits: exact median assets, crorepati and case shares."""
    parties = (affidavits.where(F.col("party").isNotNull()).groupBy("party")
               .agg(F.count(F.lit(1)).alias("affidavits"),
                    F.count_if(F.col("is_crorepati")).alias("_crore"),
                    F.count_if(F.col("has_criminal_case")).alias("_cases"))
               .where(F.col("affidavits") >= min_rows))
    medians = (exact_quantiles(affidavits.join(parties, "party", "left_semi"), ["party"],
                               "total_assets", [0.5])
               .select("party", F.col("value").alias("median_assets")))
    return (parties.join(medians, "party", "left")
            .select("party", "affidavits", "median_assets",
                    percent(F.col("_crore"), F.col("affidavits")).alias("crorepati_pct"),
                    percent(F.col("_cases"), F.col("affidavits")).alias("cases_pct")))


def state_demographics(census: DataFrame) -> DataFrame:
    """Per-state unweighted means of the district ratios (repeated districts count each time)."""
    ratios = ("literacy_rate", "sex_ratio", "sc_percentage", "st_percentage",
              "worker_participation")
    return (census.where(F.col("state_name").isNotNull()).groupBy("state_name")
            .agg(*[F.avg(r).alias(r) for r in ratios]))


def state_literacy(census: DataFrame) -> DataFrame:
    """Mean district literacy per state, states without any literacy value dropped."""
    return (census.where(F.col("state_name").isNotNull()).groupBy("state_name")
            .agg(F.avg("literacy_rate").alias("literacy_rate"))
            .where(F.col("literacy_rate").isNotNull()))


def literacy_vs_turnout(census: DataFrame, results: DataFrame) -> DataFrame:
    """Each state's mean district literacy beside its mean candidate-row turnout."""
    turnout = (results.groupBy("state_name")
               .agg(F.avg("turnout_percentage").alias("avg_turnout")))
    return state_literacy(census).join(turnout, "state_name", "inner")


def top_districts(census: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most populous districts with literacy and sex ratio."""
    df = census.select("state_name", "district_name", "total_population", "literacy_rate",
                       "sex_ratio")
    return _ranked(df, [F.col("total_population").desc(), F.col("state_name").asc_nulls_last(),
                        F.col("district_name").asc_nulls_last()], k)


def literacy_extremes(census: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest and ``k`` lowest states by mean district literacy, tagged and ranked."""
    ranked = _ranked(state_literacy(census),
                     [F.col("literacy_rate").desc(), F.col("state_name").asc()], None)
    # One row per state: the count window runs over a small, aggregated table.
    with_n = ranked.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy()))
    top = with_n.where(F.col("rank") <= k).select(F.lit("top").alias("tag"), "rank",
                                                  "state_name", "literacy_rate")
    bottom = with_n.where(F.col("rank") > F.col("_n") - k).select(
        F.lit("bottom").alias("tag"), "rank", "state_name", "literacy_rate")
    return top.unionByName(bottom)


# Explorer -----------------------------------------------------------------

def filter_results(gold: DataFrame, state: str | None = None, party: str | None = None,
                   year: int | None = None) -> DataFrame:
    """Rows equal to each given filter; null or empty filters are ignored."""
    df = gold
    if state:
        df = df.where(F.col("state_name") == state)
    if party:
        df = df.where(F.col("party") == party)
    if year is not None and year != "":
        df = df.where(F.col("year") == int(year))
    return df


def search_results(gold: DataFrame, search: str | None = None) -> DataFrame:
    """Rows whose candidate or constituency matches a case-insensitive regular expression."""
    if not search:
        return gold
    pattern = "(?iu)" + search
    hit = (F.coalesce(F.col("candidate_name").rlike(pattern), F.lit(False))
           | F.coalesce(F.col("constituency_name").rlike(pattern), F.lit(False)))
    return gold.where(hit)


def explorer_order(df: DataFrame) -> list[Column]:
    """Explorer order: year descending nulls first, names ascending nulls last, then every column."""
    lead = ["state_name", "constituency_name", "candidate_name", "party"]
    order = [F.col("year").desc_nulls_first()] + [F.col(c).asc_nulls_last() for c in lead]
    order += [F.col(c).asc_nulls_last() for c in df.columns if c not in lead and c != "year"]
    return order


def in_ranges(gold: DataFrame, ranges: int | None = None) -> DataFrame:
    """The rows in ranges of explorer order, numbered upwards by ``range_no``, for :func:`paginate_results`.

    Written partitioned by that column, the table keeps each range in a folder of
    its own. Without a number of ``ranges``, the planner sizes them.
    """
    return gold.repartitionByRange(*([ranges] if ranges else []), *explorer_order(gold)).withColumn("range_no", F.spark_partition_id())


def paginate_results(ranges: DataFrame, page: int = 1, per_page: int = 50) -> DataFrame:
    """One page in explorer order with ``row_no``, ``total`` and ``total_pages``.

    ``ranges`` is a stored table of :func:`in_ranges`, or rows chosen from it. The
    number of rows in each range tells which ranges the page lies in; only those
    are read and sorted, however deep the page is. Rows without ``range_no`` are one range.
    """
    if not isinstance(page, int) or page < 1:
        raise ValueError("page must be an integer >= 1")
    if not isinstance(per_page, int) or not 10 <= per_page <= 200:
        raise ValueError("per_page must be an integer between 10 and 200")
    if "range_no" not in ranges.columns:
        ranges = ranges.withColumn("range_no", F.lit(0))
    first, total, before, picked = (page - 1) * per_page, 0, 0, []
    for range_no, n in sorted(map(tuple, ranges.groupBy("range_no").count().collect())):
        if total + n <= first:
            before = total + n
        elif total < first + per_page:
            picked.append(range_no)
        total += n
    rows = ranges.where(F.col("range_no").isin(picked)).drop("range_no")
    order = explorer_order(rows)
    number = F.row_number().over(Window.orderBy(*order)) + F.lit(first)
    return (rows.orderBy(*order).offset(first - before).limit(per_page)
            .withColumns({"row_no": number.cast("bigint"), "total": F.lit(total).cast("bigint"),
                          "total_pages": F.lit(-(-total // per_page)).cast("bigint")}).orderBy("row_no"))


def explore_results(ranges: DataFrame, state: str | None = None, party: str | None = None,
                    year: int | None = None, search: str | None = None, page: int = 1,
                    per_page: int = 50) -> DataFrame:
    """Filter, search, then one ordered page with totals, as the explorer requests it.

    ``ranges`` is a stored table of :func:`in_ranges`.
    """
    return paginate_results(search_results(filter_results(ranges, state, party, year), search),
                            page, per_page)
