"""Named jobs: each takes a SparkSession and the folder of raw tables and returns a DataFrame.

A job builds the layers it needs from the raw tables (lazily, through
``Layers``) and applies one operator. Jobs whose purpose is to store a layer
return the stored table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from psephos.operators import analytics, curate, elections, features, name_search, quality, stats
from psephos.plans.layers import Layers
from psephos.sources import keyed, open_data, store

log = logging.getLogger(__name__)


# Cleaning dictionaries -----------------------------------------------------

def canonical_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return curate.state_spellings(Layers(spark, source_dir).raw("poll_results"))


def canonical_party(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = Layers(spark, source_dir)
    return curate.party_spellings(lay.raw("poll_results"), lay.raw("affidavit_rows"))


def parse_money(spark: SparkSession, source_dir: str) -> DataFrame:
    return curate.money_texts(Layers(spark, source_dir).raw("affidavit_rows"))


def bucket_education(spark: SparkSession, source_dir: str) -> DataFrame:
    return curate.education_texts(Layers(spark, source_dir).raw("affidavit_rows"))


# Bronze --------------------------------------------------------------------

def bronze_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).bronze_results


def bronze_census(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).bronze_census


def bronze_affidavits(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).bronze_affidavits


def bronze_open_data(spark: SparkSession, source_dir: str) -> DataFrame:
    pages = Layers(spark, source_dir).raw("open_data_pages")
    root = store.new_warehouse(spark, "bronze-open-data")
    records = open_data.bronze_open_data(pages)
    open_data.store_by_resource(records, store.table_path(root, "bronze", "open_data"))
    return store.stored(spark, store.table_path(root, "bronze", "open_data"),
                        list(records.columns), records.schema)


def open_data_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_data.open_data_coverage(Layers(spark, source_dir).raw("open_data_pages"))


def html_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).crawl_links


def html_table_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).crawl_records


def assemble_crawl(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).crawl


# Silver and gold -----------------------------------------------------------

def silver_results(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = Layers(spark, source_dir)
    before, after = lay.bronze_results.count(), lay.silver_results.count()
    log.info("results: bronze %d, silver %d, dropped %d", before, after, before - after)
    return lay.silver_results


def silver_census(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).silver_census


def silver_affidavits(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).silver_affidavits


def gold_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).gold_features


def gold_features_all(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).gold_features_all


def trace_gold_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = Layers(spark, source_dir)
    return features.gold_origins(curate.kept_affidavits(lay.bronze_affidavits), lay.candidacies,
                                 curate.silver_census(lay.bronze_census, origin=True))


def affidavit_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).affidavit_outcomes


def join_match_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = Layers(spark, source_dir)
    marked = features.gold_features_all(lay.silver_results, lay.silver_affidavits,
                                        lay.silver_census, match_marker=True)
    return features.join_match_rate(marked, lay.affidavit_outcomes)


def match_districts(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = Layers(spark, source_dir)
    return features.match_districts(lay.silver_results, lay.silver_census)


# Gold analytics --------------------------------------------------------------

def party_win_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.party_win_rates(Layers(spark, source_dir).gold_features)


def party_seat_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.party_seat_table(Layers(spark, source_dir).gold_features)


def criminal_win_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.criminal_win_rates(Layers(spark, source_dir).gold_features)


def active_parties(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.active_parties(Layers(spark, source_dir).gold_features)


def education_win_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.education_win_rates(Layers(spark, source_dir).gold_features)


def party_year_win_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.party_year_win_rates(Layers(spark, source_dir).gold_features)


def election_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.election_summary(Layers(spark, source_dir).gold_features)


def distinct_states(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.distinct_states(Layers(spark, source_dir).gold_features)


def filter_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.filter_results(Layers(spark, source_dir).gold_features,
                                    state="Uttar Pradesh", party="BJP", year=2019)


def search_results(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return name_search.search_names(layers.explorer, layers.explorer_names, "rao").drop("range_no")


def paginate_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.paginate_results(Layers(spark, source_dir).explorer, 1, 50)


def explore_results(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    found = name_search.search_names(layers.explorer, layers.explorer_names, "pur")
    return analytics.explore_results(found, state="Uttar Pradesh", page=2, per_page=20)


def feature_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.feature_summary(Layers(spark, source_dir).gold_features_all)


# Silver analytics --------------------------------------------------------------

def candidates_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.candidates_per_year(Layers(spark, source_dir).silver_results)


def top_parties_by_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_parties_by_candidates(Layers(spark, source_dir).silver_results, 2019)


def major_party_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.major_party_performance(Layers(spark, source_dir).silver_results)


def state_turnout(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.state_turnout(Layers(spark, source_dir).silver_results)


def class_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.class_balance(Layers(spark, source_dir).silver_results)


def state_party_seats(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.state_party_seats(Layers(spark, source_dir).silver_results)


def latest_year_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.latest_year_snapshot(Layers(spark, source_dir).silver_affidavits)


def party_wealth_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.party_wealth_profile(Layers(spark, source_dir).silver_affidavits)


def party_case_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.party_case_share(Layers(spark, source_dir).affidavit_outcomes)


def crime_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.crime_outcomes(Layers(spark, source_dir).affidavit_outcomes)


def wealth_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.wealth_outcomes(Layers(spark, source_dir).affidavit_outcomes)


def case_prevalence(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.case_prevalence(Layers(spark, source_dir).affidavit_outcomes)


def state_case_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.state_case_share(Layers(spark, source_dir).affidavit_outcomes)


def state_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.state_demographics(Layers(spark, source_dir).silver_census)


def literacy_vs_turnout(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = Layers(spark, source_dir)
    return analytics.literacy_vs_turnout(lay.silver_census, lay.silver_results)


def top_districts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_districts(Layers(spark, source_dir).silver_census)


def literacy_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.literacy_extremes(Layers(spark, source_dir).silver_census)


def linear_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = Layers(spark, source_dir)
    return stats.linear_trend(analytics.literacy_vs_turnout(lay.silver_census, lay.silver_results))


# Elections over time --------------------------------------------------------------

def state_party_vote_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return elections.state_party_vote_share(Layers(spark, source_dir).silver_results)


def incumbent_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    return elections.incumbent_outcomes(Layers(spark, source_dir).silver_results)


def turnout_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return elections.turnout_trend(Layers(spark, source_dir).silver_results)


def seat_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return elections.seat_changes(Layers(spark, source_dir).silver_results)


def asset_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = Layers(spark, source_dir)
    return elections.asset_growth(lay.candidacies, lay.silver_affidavits)


def revised_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return elections.revised_results(curate.clean_results(Layers(spark, source_dir).bronze_results))


# Statistics ------------------------------------------------------------------------

def describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = Layers(spark, source_dir)
    return stats.describe_numeric(lay.silver_results, lay.silver_affidavits)


def approx_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.approx_quartiles(Layers(spark, source_dir).silver_results)


def histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.histogram(Layers(spark, source_dir).silver_results)


def wealth_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.wealth_distribution(Layers(spark, source_dir).affidavit_outcomes)


def kernel_density(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.kernel_density(Layers(spark, source_dir).silver_results)


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    outcomes = Layers(spark, source_dir).affidavit_outcomes
    return stats.correlation_matrix(outcomes.where(F.col("position").isNotNull()))


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = Layers(spark, source_dir)
    return stats.null_profile({"results": lay.silver_results,
                               "affidavits": lay.silver_affidavits,
                               "census": lay.silver_census})


def load_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.load_summary(Layers(spark, source_dir).bronze_results)


# Quality ------------------------------------------------------------------------------

def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_not_null(Layers(spark, source_dir).bronze_results)


def check_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_range(Layers(spark, source_dir).bronze_results)


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_unique(Layers(spark, source_dir).bronze_results)


def check_group_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_group_sum(Layers(spark, source_dir).bronze_results)


def check_positive(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_positive(Layers(spark, source_dir).bronze_results)


def check_year_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_year_bounds(Layers(spark, source_dir).bronze_results)


def quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.quality_suite(Layers(spark, source_dir).bronze_results)


def quarantine_results(spark: SparkSession, source_dir: str) -> DataFrame:
    from psephos.plans.pipeline import quarantine_results as run
    return run(Layers(spark, source_dir).bronze_results, store.new_warehouse(spark, "quarantine"))


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = Layers(spark, source_dir)
    return quality.check_constraints({"results": lay.silver_results,
                                      "census": lay.silver_census,
                                      "affidavits": lay.silver_affidavits})


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = Layers(spark, source_dir)
    pairs = (("results", lay.bronze_results, lay.silver_results),
             ("census", lay.bronze_census, lay.silver_census),
             ("affidavits", lay.bronze_affidavits, lay.silver_affidavits))
    out = None
    for name, b, s in pairs:
        row = (b.agg(F.count(F.lit(1)).alias("bronze_rows")).withColumn("_k", F.lit(0))
               .join(s.agg(F.count(F.lit(1)).alias("silver_rows")).withColumn("_k", F.lit(0)),
                     "_k")
               .select(F.lit(name).alias("source"), "bronze_rows", "silver_rows",
                       (F.col("bronze_rows") - F.col("silver_rows")).alias("dropped")))
        out = row if out is None else out.unionByName(row)
    return out


def append_new_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the results batch into an empty bronze table by candidacy key; report counts."""
    lay = Layers(spark, source_dir)
    root = store.new_warehouse(spark, "bronze-results-keys")
    path = store.table_path(root, "bronze", "results")
    return store_append_new_keys(spark, lay.bronze_results, path)


def store_append_new_keys(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Append the batch's new candidacy keys to the table at ``path``; one row of counts."""
    loaded, skipped = keyed.append_new_keys(batch, path)
    return spark.createDataFrame([(loaded, skipped)], "loaded bigint, skipped bigint")



# End to end ------------------------------------------------------------------------

def curate_all_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    from psephos.plans.pipeline import curate_all_layers as run
    return run(spark, source_dir, store.new_warehouse(spark, "flow"))


def check_tables_populated(spark: SparkSession, source_dir: str) -> DataFrame:
    from psephos.plans.pipeline import check_tables_populated as check
    from psephos.plans.pipeline import curate_all_layers as run
    warehouse = store.new_warehouse(spark, "flow")
    run(spark, source_dir, warehouse)
    return check(spark, warehouse)
