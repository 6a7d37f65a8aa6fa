"""Hard negatives against brute force, on small vectors with odd rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from psephos.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, score int, anchor string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    centre = rng.normal(0, 0.2, 24)
    made = [(i, (rng.normal(0, 0.1, 24) + centre).astype(np.float32).tolist(), int(rng.integers(0, 3))) for i in range(400)]
    made += [(400 + i, made[5][1], i % 3) for i in range(30)]  # ties
    made += [(500, [0.5], 1), (501, [], 1), (502, [0.0] * 24, 2), (503, [-x for x in made[0][1]], 7), (510, [1.0] * 30, 0)]
    made += [(600, None, 1), (610, [0.1, None], 1), (620, [math.nan], 2), (630, [math.inf], 2), (640, [0.1] * 24, None)]
    return [(*r, "x", 1, None) for r in made]


def expected(rows, k, percent):
    use = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
           if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, v, label in use:
        if a % 10 == 0:
            ranked = sorted((-sum(x * y for x, y in zip(v, u)), i, other) for i, u, other in use if i != a)
            for score, positive, _ in [r for r in ranked if r[2] == label][:k]:
                hard = [r for r in ranked if r[2] != label and percent * -score <= 100 * -r[0] <= 100 * -score]
                out += [(a, positive, n, i, -score, -s) for n, (s, i, _) in enumerate(hard[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("k, percent", [(5, 80), (2, 99)])
def test_equals_brute_force(spark, rows, k, percent):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives(vectors, F.col("vec_id") % 10 == 0, k, percent)
    want = expected(rows, k, percent)
    assert want and sorted(map(tuple, found.collect())) == want


def test_no_rows(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
