"""Descriptive statistics: exact and approximate quantiles, profiles, histograms, densities, correlation.

Exact quantiles take two passes. A sketch (``percentile_approx``) brackets each
wanted rank; the second pass ranks only the values inside the bracket - a few
per ten thousand - and counts those below it. Groups whose bracket missed a rank
are done again with a wider one, so the answer is always exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from psephos.functions.numbers import round_even
from psephos.sources.store import materialized

SILVER_NUMERIC = ("year", "constituency_no", "votes", "vote_share", "position", "electors",
                  "turnout_percentage", "valid_votes", "n_cand", "margin", "margin_percentage")


def _brackets(rows: DataFrame, keys: list[str], probs: Sequence[float], slack: float, accuracy: int) -> DataFrame:
    """For each group and quantile the ranks k1 and k2 it lies between, and values lo and hi around them."""
    ends = [min(max(q + side, 0.0), 1.0) for q in probs for side in (-slack, slack)]
    sketch = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                     F.percentile_approx("_v", ends, accuracy).alias("_ends"))
    low, high = F.lit(float("-inf")), F.lit(float("inf"))
    spans = F.array(*[F.struct(F.lit(float(q)).alias("q"),
                               (low if q <= slack else F.col("_ends")[2 * i]).alias("lo"),
                               (high if q + slack >= 1 else F.col("_ends")[2 * i + 1]).alias("hi"))
                      for i, q in enumerate(probs)])
    place = F.col("q") * (F.col("_n") - 1)
    return sketch.select(*keys, "_n", F.inline(spans)).select(
        *keys, "q", "lo", "hi", (F.floor(place) + 1).alias("k1"), (F.ceil(place) + 1).alias("k2"),
        (place - F.floor(place)).alias("frac"))


def _at_ranks(rows: DataFrame, brackets: DataFrame, keys: list[str]) -> DataFrame:
    """The values v1 and v2 of ranks k1 and k2, and whether the bracket held both (``hit``)."""
    # all values below the bracket are counted in one row, whose value is null
    counts = (rows.join(brackets.select(*keys, "q", "lo", "hi"), keys).where("_v <= hi")
              .groupBy(*keys, "q", F.when(F.col("_v") >= F.col("lo"), F.col("_v")).alias("_v"))
              .agg(F.count(F.lit(1)).alias("_c")))
    upto = F.sum("_c").over(Window.partitionBy(*keys, "q").orderBy(F.col("_v").asc_nulls_first())
                            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.withColumn("_upto", upto).join(brackets.drop("lo", "hi"), [*keys, "q"])
    below = F.coalesce(F.max(F.when(F.col("_v").isNull(), F.col("_c"))), F.lit(0))
    return ranked.groupBy(*keys, "q", "frac").agg(
        F.min(F.when(F.col("_upto") >= F.col("k1"), F.col("_v"))).alias("v1"),
        F.min(F.when(F.col("_upto") >= F.col("k2"), F.col("_v"))).alias("v2"),
        ((below < F.first("k1")) & (F.max("_upto") >= F.first("k2"))).alias("hit"))


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value: str,
                    probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Exact quantiles of ``value`` per group, interpolated at ``q * (count - 1)``.

    Returns ``group_cols, q, value`` for every group without null keys that has
    a non-null value (numpy's ``linear`` rule: the median of an even count is
    the mean of the two middle values).
    """
    keys = list(group_cols) if group_cols else ["_all"]
    src = df if group_cols else df.withColumn("_all", F.lit(0))
    rows = base = (src.where(F.col(value).isNotNull())
                   .select(*keys, F.col(value).cast("double").alias("_v")))
    slack, found = 3.0 / accuracy, None
    while True:
        brackets = materialized(_brackets(rows, keys, probs, slack, accuracy), "brackets")
        ranked = materialized(_at_ranks(rows, brackets, keys), "quantiles")
        missed = ranked.where(~F.col("hit")).select(*keys).distinct()
        done = slack >= 1 or missed.isEmpty()
        good = ranked if done else ranked.join(missed, keys, "left_anti")
        found = good if found is None else found.unionByName(good)
        if done:
            break
        rows, slack = base.join(missed, keys, "left_semi"), slack * 10
    v1, v2, frac = F.col("v1"), F.col("v2"), F.col("frac")
    between = F.when(frac >= 0.5, v2 - (v2 - v1) * (F.lit(1.0) - frac)).otherwise(v1 + (v2 - v1) * frac)
    return found.select(*group_cols, "q", between.alias("value"))


def _long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in columns])))


def describe_long(long: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per ``column_name``."""
    moments = (long.groupBy("column_name")
               .agg(F.count("value").alias("count"), F.avg("value").alias("mean"),
                    F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
                    F.max("value").alias("max")))
    qs = exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75])
    wide = (qs.groupBy("column_name")
            .agg(*[F.max(F.when(F.col("q") == q, F.col("value"))).alias(n)
                   for q, n in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))]))
    return (moments.join(wide, "column_name", "left")
            .select("column_name", "count", "mean",
                    F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                    "min", "p25", "p50", "p75", "max"))


def describe_numeric(results: DataFrame, affidavits: DataFrame,
                     columns: Sequence[str] = SILVER_NUMERIC) -> DataFrame:
    """``describe`` of the numeric silver results columns, winners' vote share and assets in crore."""
    long = _long(results, columns)
    winners = _long(results.where(F.col("position") == 1)
                    .select(F.col("vote_share").alias("winner_vote_share")), ["winner_vote_share"])
    crore = _long(affidavits.select((F.col("total_assets") / F.lit(10_000_000.0))
                                    .alias("assets_crore")), ["assets_crore"])
    return describe_long(long.unionByName(winners).unionByName(crore))


def approx_quartiles(results: DataFrame, columns: Sequence[str] = SILVER_NUMERIC,
                     accuracy: int = 10000) -> DataFrame:
    """One-pass sketch quartiles per column (rank error at most count / ``accuracy``)."""
    long = _long(results, columns)
    return (long.groupBy("column_name")
            .agg(F.count("value").alias("count"),
                 F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_p"))
            .select("column_name", "count",
                    *[F.when(F.col("count") > 0, F.col("_p")[i]).alias(n)
                      for i, n in enumerate(("p25", "p50", "p75"))]))


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Type and null count of every column of each table, one aggregate scan per table."""
    parts = []
    for name, df in tables.items():
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(f"_n{i}")
                       for i, c in enumerate(df.columns)])
        rows = F.array(*[F.struct(F.lit(i + 1).alias("ordinal"), F.lit(c).alias("column_name"),
                                  F.lit(t).alias("data_type"), F.col(f"_n{i}").alias("nulls"))
                         for i, (c, t) in enumerate(df.dtypes)])
        parts.append(agg.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"),
                                F.inline(rows))
                     .select("table_name", "ordinal", "column_name", "data_type", "nulls", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def vote_share_groups(results: DataFrame) -> DataFrame:
    """Rows with a vote share, grouped into winners (position 1) and everyone else."""
    grp = F.when(F.col("position") == 1, F.lit("Winner (Pos 1)")).otherwise(F.lit("Non-Winner"))
    return results.where(F.col("vote_share").isNotNull()).select(
        grp.alias("grp"), F.col("vote_share").cast("double").alias("v"))


def _edge(bin_no):
    return F.col("lo") + bin_no * F.col("w")


def _bin_range(values: DataFrame, bins: int) -> DataFrame:
    """One row (lo, hi, w): range and bin width of column ``v``; no row without values."""
    single = F.col("lo0") == F.col("hi0")
    return (values.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0")).where("lo0 is not null")
            .select(F.when(single, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
                    F.when(single, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
            .withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins))))


def _binned(values: DataFrame, bounds: DataFrame, bins: int) -> DataFrame:
    """Add ``bin``, from 0, so that lo + bin * w <= v < lo + (bin + 1) * w; the last bin also holds hi."""
    near = F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int"), F.lit(bins - 1))
    return (values.crossJoin(bounds).withColumn("bin", near)  # bounds are one row
            .withColumn("bin", F.when(F.col("v") < _edge(F.col("bin")), F.col("bin") - 1)
                        .when((F.col("v") >= _edge(F.col("bin") + 1)) & (F.col("bin") < bins - 1), F.col("bin") + 1)
                        .otherwise(F.col("bin"))))


def _bin_bounds(bins: int) -> list[Column]:
    return [_edge(F.col("bin")).alias("bin_lo"),
            F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(_edge(F.col("bin") + 1)).alias("bin_hi")]


def histogram(results: DataFrame, bins: int = 40) -> DataFrame:
    """Shared equal-width bins over all vote shares; counts and per-group densities.

    Values are first counted per distinct value, so the binning work is
    bounded by distinct vote shares rather than rows.
    """
    vals = vote_share_groups(results).groupBy("grp", "v").agg(F.count(F.lit(1)).alias("c"))
    bounds = _bin_range(vals, bins)
    counts = _binned(vals, bounds, bins).groupBy("grp", "bin").agg(F.sum("c").alias("count"))
    grid = (vals.groupBy("grp").agg(F.sum("c").alias("n")).crossJoin(bounds)
            .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))))
    count = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    return grid.join(counts, ["grp", "bin"], "left").select(
        "grp", "bin", *_bin_bounds(bins), count.alias("count"), (count / (F.col("n") * F.col("w"))).alias("density"))


def wealth_distribution(outcomes: DataFrame, bins: int = 40) -> DataFrame:
    """Equal-width bins of declared assets on a base-10 logarithmic scale; amounts below 1 count as 1."""
    vals = (outcomes.where(F.col("total_assets").isNotNull())
            .groupBy(F.log10(F.greatest("total_assets", F.lit(1)).cast("double")).alias("v"))
            .agg(F.count(F.lit(1)).alias("c")))
    bounds = _bin_range(vals, bins)
    counts = _binned(vals, bounds, bins).groupBy("bin").agg(F.sum("c").alias("count"))
    grid = bounds.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    return grid.join(counts, "bin", "left").select(
        "bin", *_bin_bounds(bins), F.coalesce("count", F.lit(0)).alias("count"))


def kernel_density(results: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of vote share per group on ``points`` evenly spaced points.

    Bandwidth is Scott's rule, sample deviation * n^(-1/5). The kernel sum runs
    over distinct values weighted by their counts, so the work is bounded by
    distinct vote shares times points, whatever the row count.
    """
    g = vote_share_groups(results)
    vals = g.groupBy("grp", "v").agg(F.count(F.lit(1)).alias("c"))
    stats = (g.groupBy("grp")
             .agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd"),
                  F.min("v").alias("lo"), F.max("v").alias("hi"))
             .where((F.col("n") >= 2) & (F.col("sd") > 0))
             .withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))))
    step = (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    grid = (stats.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
            .withColumn("x", F.when(F.col("point") == points - 1, F.col("hi"))
                        .otherwise(F.col("lo") + F.col("point") * step)))
    terms = vals.join(grid.select("grp", "point", "x", "h", "n"), "grp")
    z = (F.col("x") - F.col("v")) / F.col("h")
    k = F.exp(-z * z / 2.0) * F.col("c")
    norm = F.col("h") * F.lit(math.sqrt(2.0 * math.pi)) * F.col("n")
    return (terms.groupBy("grp", "point", "x")
            .agg((F.sum(k) / F.first(norm)).alias("density"))
            .select("grp", F.col("point").cast("int").alias("point"), "x", "density"))


CORRELATION_COLUMNS = ("criminal_cases", "serious_criminal_cases", "total_assets",
                       "total_liabilities", "vote_share", "won")


def correlation_matrix(df: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where all columns are non-null."""
    rows = df.na.drop(subset=list(columns)).select(*[F.col(c).cast("double") for c in columns])
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.stddev_samp(c).alias(f"_sd_{i}") for i, c in enumerate(columns)]
    # corr divides by zero (an error under ANSI) for a constant column, so r is
    # the covariance over the product of deviations through try_divide.
    aggs += [F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))
             .alias(f"_r_{i}_{j}") for i, a in enumerate(columns)
             for j, b in enumerate(columns) if i < j]
    one = rows.agg(*aggs)
    cells = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            defined = (F.col("_n") >= 2) & (F.col(f"_sd_{i}") > 0) & (F.col(f"_sd_{j}") > 0)
            r = F.lit(1.0) if i == j else F.col(f"_r_{min(i, j)}_{max(i, j)}")
            cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                  F.when(defined, r).alias("r")))
    return one.select(F.inline(F.array(*cells)))


def linear_trend(pairs: DataFrame, x: str = "literacy_rate", y: str = "avg_turnout") -> DataFrame:
    """Pearson r and least-squares line ``y = intercept + slope * x``."""
    rows = pairs.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = rows.agg(F.count(F.lit(1)).alias("n"),
                   F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias("_r"),
                   F.try_divide(F.covar_pop(x, y), F.var_pop(x)).alias("_slope"),
                   F.avg(x).alias("_mx"), F.avg(y).alias("_my"),
                   F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"))
    agg = agg.withColumn("_icpt", F.col("_my") - F.col("_slope") * F.col("_mx"))
    fit = (F.col("n") >= 2) & (F.col("_vx") > 0)
    return agg.select("n", F.when(fit & (F.col("_vy") > 0), F.col("_r")).alias("r"),
                      F.when(fit, F.col("_slope")).alias("slope"),
                      F.when(fit, F.col("_icpt")).alias("intercept"))


def summary_percent(part, whole, places=1):
    """A share in percent rounded to ``places`` (nearest even on the binary value)."""
    return round_even(F.try_divide(part.cast("double"), whole.cast("double")) * 100.0, places)


def load_summary(bronze: DataFrame) -> DataFrame:
    """Year range, number of elections and raw state spellings of the bronze results."""
    return bronze.agg(F.min("year").alias("min_year"), F.max("year").alias("max_year"),
                      F.count_distinct("year").alias("elections"),
                      F.count_distinct("state_name").alias("states"))


def feature_summary(features_all: DataFrame) -> DataFrame:
    """Size, years, winners, census coverage and case and crorepati shares of the gold table."""
    agg = features_all.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_set("year")).alias("years"),
        F.coalesce(F.sum("won"), F.lit(0)).cast("bigint").alias("winners"),
        F.count_if(F.col("district_literacy_rate").isNotNull()).alias("_census"),
        F.count_if(F.col("has_criminal_case")).alias("_cases"),
        F.count_if(F.col("is_crorepati")).alias("_crore"))
    return agg.select("rows", "years", "winners",
                      summary_percent(F.col("_census"), F.col("rows")).alias("census_pct"),
                      summary_percent(F.col("_cases"), F.col("rows")).alias("cases_pct"),
                      summary_percent(F.col("_crore"), F.col("rows")).alias("crorepati_pct"))
