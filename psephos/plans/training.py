"""Training and scoring jobs for the win-probability model.

The stratified split is written as a table before fitting, which cuts the
lineage back to the raw files: the forest's many passes read the stored
split, and a lost executor recomputes from it rather than from the crawl. The
fitted pipeline is saved beside it; scoring jobs load it from storage.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from psephos.operators import model as m
from psephos.plans.layers import Layers
from psephos.sources import store

log = logging.getLogger(__name__)


@dataclass
class TrainedModel:
    split: DataFrame
    model: PipelineModel
    model_path: str
    prep: m.Preprocessing

    @property
    def train(self) -> DataFrame:
        return self.split.where(F.col("split") == "train").drop("split")

    @property
    def test_predictions(self) -> DataFrame:
        return m.predict(self.model, self.split.where(F.col("split") == "test").drop("split"))


_TRAINED: dict[tuple[str, str], TrainedModel] = {}


def training_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold feature rows with a label."""
    return Layers(spark, source_dir).gold_features.where(F.col(m.LABEL).isNotNull())


def training_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seeded 80/20 stratified split of the gold rows (lazy, not stored)."""
    return m.stratified_split(training_rows(spark, source_dir))


def train_model(spark: SparkSession, source_dir: str, num_trees: int = 100,
                max_depth: int | None = None) -> TrainedModel:
    """Split, fit preprocessing and forest on the training rows, save the pipeline.

    Without ``max_depth``, rows held out of the training split choose the depth of trees.
    """
    root = store.new_warehouse(spark, "win-model")
    split_path = store.table_path(root, "gold", "training_split")
    training_split(spark, source_dir).write.mode("overwrite").parquet(split_path)
    split = spark.read.parquet(split_path)
    train = split.where(F.col("split") == "train").drop("split")
    prep = m.fit_preprocessing(train)
    fitted = m.train_forest(train, prep, num_trees=num_trees, max_depth=max_depth or m.validated_depth(train, prep))
    model_path = os.path.join(root, "models", "win_model")
    fitted.write().overwrite().save(model_path)
    return TrainedModel(split, fitted, model_path, prep)


def trained_model(spark: SparkSession, source_dir: str) -> TrainedModel:
    """The model trained on the present layers of ``source_dir``, training it on first use."""
    key = (spark.sparkContext.applicationId, Layers(spark, source_dir).root)
    if key not in _TRAINED:
        _TRAINED[key] = train_model(spark, source_dir)
    return _TRAINED[key]


# Jobs ----------------------------------------------------------------------------

def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.split_counts(training_split(spark, source_dir))


def impute_median(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.impute_median(training_rows(spark, source_dir))


def standard_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = training_rows(spark, source_dir)
    medians = {r["feature"]: r["median"] for r in m.impute_median(rows).collect()
               if not r["dropped"]}
    return m.standard_scale(rows, medians)


def one_hot_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    prep = m.fit_preprocessing(training_rows(spark, source_dir))
    return spark.createDataFrame(
        [(s["slot"], s["name"], s["source_column"], s["category"]) for s in prep.layout()],
        "slot int, name string, source_column string, category string")


def balanced_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.balanced_weights(training_rows(spark, source_dir))


def train_win_model(spark: SparkSession, source_dir: str) -> DataFrame:
    t = trained_model(spark, source_dir)
    return m.holdout_summary(t.split, t.test_predictions)


def binary_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.binary_metrics(trained_model(spark, source_dir).test_predictions)


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.classification_report(trained_model(spark, source_dir).test_predictions)


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    t = trained_model(spark, source_dir)
    return spark.createDataFrame(m.importance_rows(t.model, t.prep),
                                 "rank int, feature string, importance double")


def validate_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.validate_profiles(Layers(spark, source_dir).raw("score_requests"))


def model_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    t = trained_model(spark, source_dir)
    loaded = PipelineModel.load(t.model_path)
    return m.compare_models(t.model, loaded, validate_profiles(spark, source_dir))


def score_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    t = trained_model(spark, source_dir)
    return m.score_profiles(PipelineModel.load(t.model_path), validate_profiles(spark, source_dir))


def backtest_elections(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each election, how many contests a model trained on all earlier elections calls right."""
    rows = training_rows(spark, source_dir)
    labels = {r["year"]: r for r in rows.where("year is not null").groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set(m.LABEL).alias("won")).collect()}
    tested = []
    for year in sorted(labels):
        before = [r for y, r in labels.items() if y < year]
        if len({label for r in before for label in r["won"]}) < 2:
            continue
        past = rows.where(F.col("year") < year)
        fitted = m.train_forest(past, m.fit_preprocessing(past))
        calls = m.called_contests(m.predict(fitted, rows.where(F.col("year") == year))).first()
        tested.append((year, sum(r["n"] for r in before), *calls))
    return spark.createDataFrame(tested, "year int, train_rows bigint, test_rows bigint, contests bigint,"
                                         " winners_present bigint, called_right bigint")


def forecast_seats(spark: SparkSession, source_dir: str) -> DataFrame:
    """The likeliest winner of each seat in the latest election, from what was known before it.

    The model learns from all earlier elections. The coming turnout is unknown, so
    each seat has that of its last earlier election.
    """
    lay, rows = Layers(spark, source_dir), training_rows(spark, source_dir)
    coming = rows.agg(F.max("year")).first()[0]
    past = rows.where(F.col("year") < coming)
    columns = "state_name string, constituency_name string, candidates bigint, candidate_name string, party string, win_probability double"
    if past.select(m.LABEL).distinct().count() < 2:
        return spark.createDataFrame([], columns)
    turnout = (lay.silver_results.where((F.col("year") < coming) & F.col("turnout_percentage").isNotNull())
               .groupBy("state_name", "constituency_name")
               .agg(F.max(F.struct("year", "turnout_percentage"))["turnout_percentage"].alias("turnout_percentage")))
    standing = rows.where(F.col("year") == coming).drop(m.LABEL, "turnout_percentage").join(
        turnout, ["state_name", "constituency_name"], "left")
    calls = m.predict(m.train_forest(past, m.fit_preprocessing(past)), standing)
    best = F.max(F.struct(F.col("p_win").alias("win_probability"), "candidate_name", "party")).alias("best")
    seats = store.materialized(
        calls.dropna(subset=["state_name", "constituency_name"]).groupBy("state_name", "constituency_name")
        .agg(F.count_distinct("candidate_name").alias("candidates"), best)
        .select("state_name", "constituency_name", "candidates", "best.candidate_name", "best.party", "best.win_probability"),
        "forecast")
    for r in seats.groupBy("party").count().orderBy(F.desc("count"), "party").collect():
        log.info("%s: %d seats forecast", r["party"], r["count"])
    return seats


def calibrate_win_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a rising mapping from stated to observed win shares on rows of its own; report both on test rows.

    Balanced classes make the forest overstate wins; the mapping corrects that. It
    is saved with the forest as one pipeline, whose ``p_calibrated`` is the corrected probability.
    """
    root = store.new_warehouse(spark, "calibrated-model")
    outer = store.materialized(training_split(spark, source_dir), "split")
    inner = store.materialized(m.stratified_split(outer.where("split = 'train'").drop("split")), "split")
    fit, held, test = (rows.drop("split") for rows in (
        inner.where("split = 'train'"), inner.where("split = 'test'"), outer.where("split = 'test'")))
    fitted = m.train_forest(fit, m.fit_preprocessing(fit))
    calibrated = m.calibrate(fitted, held)
    calibrated.write().save(os.path.join(root, "models", "win_model"))
    sizes = [rows.count() for rows in (fit, held)]
    return m.calibration_gain(calibrated, test).select(
        F.lit(sizes[0]).cast("bigint").alias("fit_rows"), F.lit(sizes[1]).cast("bigint").alias("calibration_rows"), "*")
