"""The stages of the corpus pipeline on small odd documents; the texts are made up for the test."""

import numpy as np
import pytest

import corpus_pipeline
from psephos.llm import mixing, quality

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, size_class string, score string, _source string, "
          "_size int, row_key string")


def prose(seed, n):
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 300, n))


@pytest.fixture(scope="module")
def rows():
    texts = [prose(i, 60) for i in range(60)] + ["buy now!!! $$$ " * 12 + str(i) for i in range(20)]
    texts += [texts[0], texts[0] + " more", "", None]
    extra = ("a", "b", "c", 5, "d")
    out = [(i, t, "en", f"s{i % 3}", len(t or ""), *extra) for i, t in enumerate(texts)]
    return [*out, out[3], (None, None, None, None, None, *[None] * 5)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    labels = [(i, int(i < 60)) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_each_stage_keeps_the_columns_and_decides(spark, folder, rows):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.keep_quality(spark, docs, folder)
    assert good.columns == docs.columns
    kept = [r["doc_id"] for r in good.collect() if r["doc_id"] is not None and r["doc_id"] < 80]
    assert set(range(60)) <= set(kept) and not set(kept) & set(range(60, 80))
    single = corpus_pipeline.keep_one_of_similar(spark, docs, folder)
    ids = [r["doc_id"] for r in single.collect()]
    assert single.columns == docs.columns and set(range(60)) <= set(ids) and not {80, 81} & set(ids)
    assert ids.count(3) == 1
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == docs.columns and set(mixed.collect()) <= set(docs.collect())
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.agg({"words": "sum"}).first()[0] == sum(len((r[1] or "").split()) for r in rows)


def test_all_stages_together(spark, folder):
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()} <= set(range(60)) | {82}


def test_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id = -1")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_training_takes_no_more_examples_than_told(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labelled = docs.selectExpr("*", "CASE WHEN doc_id < 60 THEN 1 WHEN doc_id < 80 THEN 0 END AS label")
    few, all_rows = quality.train(labelled, max_examples=10), quality.train(labelled)
    assert 0 < np.count_nonzero(few.weight) < np.count_nonzero(all_rows.weight)
    scores = [r["score"] for r in quality.score(docs, all_rows).collect()]
    assert all(0 <= s <= 1 for s in scores)


def test_mix_report_with_clashing_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert mixing.mixture_report(docs).count() == docs.count()
