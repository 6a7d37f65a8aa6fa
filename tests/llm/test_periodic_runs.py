"""Periodic runs against brute force; the words are made up for the test."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from psephos.llm.periodic_runs import collapse_runs, find_runs


def expected(w):
    """All runs of one text: (start, length, smallest period)."""
    runs = {}
    for q in range(1, len(w) // 4 + 1):
        start = 0
        for i in range(len(w) - q + 1):
            if i == len(w) - q or w[i] != w[i + q]:
                if i - start + q >= max(6, 4 * q):
                    runs.setdefault((start, i - start + q), q)  # multiples of a period come later
                start = i + 1
    return sorted((s, n, q) for (s, n), q in runs.items())


piece = st.lists(st.integers(0, 2), max_size=7)
text = st.lists(st.tuples(piece, st.integers(1, 9)), max_size=5).map(lambda x: [w for part, n in x for w in part * n])


@given(st.lists(text, max_size=4))
def test_runs_equal_brute_force(texts):
    first = np.append(0, np.cumsum([len(t) for t in texts])).astype(np.int64)
    name = np.array([w for t in texts for w in t], np.uint64)
    want = [(s + at, n, q) for t, at in zip(texts, first.tolist()) for s, n, q in expected(t)]
    assert [tuple(r) for r in find_runs(name, first).tolist()] == sorted(want, key=lambda r: (r[0], r[2]))


def test_texts_collapse_to_one_period(spark):
    rows = [(1, "so a b  a b\ta b a b a c", "x"), (2, "no No no No no No no No", None), (3, None, None), (4, "", "y"),
            (None, "la " * 30000, "z"), (5, "la la la la la", None), (5, "la la la la la", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(((r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"])
                  for r in collapse_runs(docs).collect()), key=repr)
    assert got == sorted([
        (1, 11, [(1, 9, 2)], "so a b c"), (2, 8, [(0, 8, 2)], "no No"), (3, 0, [], ""), (4, 0, [], ""),
        (None, 30000, [(0, 30000, 1)], "la"), (5, 5, [], "la la la la la"), (5, 5, [], "la la la la la")], key=repr)
    assert collapse_runs(docs.where("doc_id = 9")).count() == 0
