"""Texts without repeated passages, against brute force; the words are made up for the test."""

import re

import numpy as np
import pytest

from psephos.llm.repeated_passages import without_repeats

SCHEMA = "doc_id long, text string, id int, spans string, kept string"


def prose(seed: int, n: int) -> str:
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 400, n))


@pytest.fixture(scope="module")
def rows():
    shared, line = prose(1, 60), "all rights reserved by the owner of this page "
    texts = [prose(2, 50) + " " + shared, shared + "\t\n" + prose(3, 20), shared.upper(), shared, "x " + shared + " y " + shared,
             line * 9, line * 300 + prose(4, 10), line * 9, "", None, " \x0b", "é é", prose(5, 8000), prose(5, 8000)[2000:9000],
             *[shared + f" {i}" for i in range(40)]]
    out = [(i * 3, t, i, "a", "b") for i, t in enumerate(texts)]
    return [*out, out[3], out[3], (9, prose(2, 30), 0, None, None), (None, shared, None, None, None),
            (None, prose(6, 30), None, None, None), (None, prose(6, 30), None, None, None), (None, None, None, None, None)]


def expected(rows, width):
    first = {}
    key = lambda i: (i is None, i)
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows]
    for i, w in texts:
        for k in range(len(w) - width + 1):
            window = tuple(w[k:k + width])
            first[window] = min(first.get(window, i), i, key=key)
    out = []
    for i, w in texts:
        keep = [True] * len(w)
        for k in range(len(w) - width + 1):
            if key(first[tuple(w[k:k + width])]) < key(i):
                keep[k:k + width] = [False] * width
        kept = [x for x, stays in zip(w, keep) if stays]
        out.append((i, len(w), len(w) - len(kept), " ".join(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("width, held", [(13, 1 << 21), (13, 300), (5, 64), (1, 1 << 21)])
def test_equals_brute_force(spark, rows, width, held):
    """Few suffixes held make many blocks, and groups that first words alone cannot split."""
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = without_repeats(docs, width, held).collect()
    assert sorted(((r["doc_id"], r["n_words"], r["n_removed"], r["kept"]) for r in found), key=repr) == expected(rows, width)
    assert all(r["n_removed"] == sum(p["length"] for p in r["passages"]) for r in found)


def test_no_rows(spark):
    assert without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
