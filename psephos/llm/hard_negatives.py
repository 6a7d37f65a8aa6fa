"""Hard negatives for anchors, by branch and bound over vertically stored vectors.

Rows lie in blocks, each dimension a column of its own. For every anchor the
columns are read in order of its own largest magnitudes. After each step the
least and the most that the columns left could add to a score bound every row,
and rows that can no longer matter leave the candidates. What remains has exact
scores, from which the windows of scores are filled.

Anchors go to the executors in groups of bounded size, so a pass over the rows
serves many anchors and no table of pairs comes up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from psephos.llm.tables import stored

ROWS = 1 << 14  # rows of a block
ANCHORS = 1 << 14  # anchors of a group
FIRST = 8  # columns of the first step; each step doubles those read
_LOW = np.iinfo(np.int64).min


def _vertical(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and one row of components for each dimension; shorter vectors end in zeros."""
    for batch in batches:
        for lo in range(0, len(batch), ROWS):
            part = batch.slice(lo, ROWS)
            lists = part.column("vector")
            n = np.diff(lists.offsets.to_numpy())
            columns = np.zeros((int(n.max()), len(part)), np.int64)
            row = np.repeat(np.arange(len(part)), n)
            columns[np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n), row] = lists.flatten().to_numpy()
            yield part.column("vec_id").to_numpy(), part.column("label").to_numpy(), columns


class _Bounds:
    """The least and most component of every dimension of a block."""

    def __init__(self, columns: np.ndarray):
        self.columns, self.low, self.high = columns, columns.min(1), columns.max(1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, keep: Callable) -> tuple[np.ndarray, np.ndarray]:
        """The rows that ``keep`` leaves, and their scores.

        ``keep`` gets the least and the most that each row's score can be and
        returns which rows may still matter.
        """
        anchor = np.append(anchor, np.zeros(max(0, len(self.low) - len(anchor)), np.int64))[: len(self.low)]
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])
        rest_low, rest_high = ends.min(0)[order], ends.max(0)[order]
        rest_low, rest_high = (np.append(np.cumsum(x[::-1])[::-1], 0) for x in (rest_low, rest_high))
        score, done, step = np.zeros(len(rows), np.int64), 0, FIRST
        while len(rows) and done < len(order):
            some = order[done : done + step]
            score = score + anchor[some] @ self.columns[some[:, None], rows]
            done += len(some)
            step = done
            left = keep(score + rest_low[done], score + rest_high[done])
            rows, score = rows[left], score[left]
        return rows, score


def _best(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smaller id."""
    return np.lexsort((ids, -score))[:k]


def _kth(values: np.ndarray, k: int) -> int:
    return int(np.partition(values, len(values) - k)[len(values) - k]) if len(values) >= k else _LOW


class _Held:
    """The best rows so far of each key."""

    def __init__(self, k: int):
        self.k, self.rows = k, {}

    def least(self, key) -> int:
        """The score below which no further row can count."""
        score = self.rows[key][0] if key in self.rows else ()
        return int(score[-1]) if len(score) == self.k else _LOW

    def add(self, key, score: np.ndarray, ids: np.ndarray) -> None:
        if key in self.rows:
            score, ids = np.append(self.rows[key][0], score), np.append(self.rows[key][1], ids)
        if len(score):
            best = _best(score, ids, self.k)
            self.rows[key] = score[best], ids[best]

    def batch(self, *names: str) -> pa.RecordBatch:
        keys = [key for key, (score, _) in self.rows.items() for _ in range(len(score))]
        found = [np.concatenate(x) for x in zip(*self.rows.values())] or [np.zeros(0, np.int64)] * 2
        return pa.RecordBatch.from_pydict({
            **{name: pa.array([key[i] for key in keys], pa.int64()) for i, name in enumerate(names)},
            "score": found[0], "vec_id": found[1]})


def _gathered(anchors: DataFrame) -> list[tuple]:
    """A bounded group of anchors: id, label, vector and, where known, the scores of positives."""
    found = anchors.toArrow()
    lists = [[np.asarray(x.values, np.int64) for x in found[c]] for c in ("vector", "scores") if c in found.column_names]
    return list(zip(found["vec_id"].to_pylist(), found["label"].to_pylist(), *lists))


def _positives(vectors: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """(anchor_id, score, vec_id): for each anchor the best rows of its label, among each task's rows."""
    sent = vectors.sparkSession.sparkContext.broadcast(_gathered(anchors))

    def scan(batches):
        held = _Held(k)
        for ids, labels, columns in _vertical(batches):
            block = _Bounds(columns)
            of_label = {label: np.flatnonzero(labels == label) for label in np.unique(labels).tolist()}
            for anchor, label, vector in sent.value:
                rows = of_label.get(label)
                if rows is None:
                    continue
                rows, least = rows[ids[rows] != anchor], held.least((anchor,))
                rows, score = block.scan(vector, rows, lambda low, high: high >= max(least, _kth(low, k)))
                held.add((anchor,), score, ids[rows])
        yield held.batch("anchor_id")

    return vectors.mapInArrow(scan, "anchor_id long, score long, vec_id long")


def _negatives(vectors: DataFrame, anchors: DataFrame, k: int, percent: int) -> DataFrame:
    """(anchor_id, positive_score, score, vec_id): the best rows of other labels below each positive's score."""
    sent = vectors.sparkSession.sparkContext.broadcast(_gathered(anchors))

    def scan(batches):
        held = _Held(k)
        for ids, labels, columns in _vertical(batches):
            block = _Bounds(columns)
            others = {label: np.flatnonzero(labels != label) for label in {a[1] for a in sent.value}}
            for anchor, label, vector, tops in sent.value:
                tops = sorted(tops.tolist())
                least = max(-(-percent * tops[0] // 100), held.least((anchor, tops[0])))

                def keep(low, high):
                    # k rows that surely lie in the lowest window outdo all below them in every window
                    return (low <= tops[-1]) & (high >= max(least, _kth(low[high <= tops[0]], k)))

                rows, score = block.scan(vector, others[label], keep)
                for top in tops:
                    some = (100 * score >= percent * top) & (score <= top)
                    held.add((anchor, top), score[some], ids[rows[some]])
        yield held.batch("anchor_id", "positive_score")

    return vectors.mapInArrow(scan, "anchor_id long, positive_score long, score long, vec_id long")


def _ranked(found: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor, k: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the ``k`` hardest negatives.

    ``vectors`` needs vec_id (long), label (int) and embedding; other columns are
    ignored. A component x counts as floor(``scale`` * x), and a score is the inner
    product, which has to fit a long. An anchor, a row where ``is_anchor`` (a
    column) is true, has as positives the ``k`` other rows of its label that score
    highest. Negatives of a positive are the best ``k`` rows of other labels that
    score between ``percent`` percent of the positive's score and that score. Ties
    go to the smaller vec_id.

    Rows with a null id, label, vector or component, or one that is not finite,
    take no part. Shorter vectors count as ending in zeros. Rows that share a
    vec_id are rows each, but never positives of each other, and as anchors the
    least of them stands for all. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
                  .select("vec_id", F.col("label").cast("long").alias("label"), F.transform(
                      "embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"),
                      F.coalesce(is_anchor, F.lit(False)).alias("anchor")))
    anchors = stored(rows.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("a"))
                     .select("vec_id", "a.*"))
    groups = anchors.count() // ANCHORS + 1
    group = F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    rows, out = rows.drop("anchor"), None
    for g in range(groups):
        some = anchors.where(group == g)
        positives = stored(_ranked(_positives(rows, some, k), k, "anchor_id"))
        scores = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("scores"))
        below = _ranked(_negatives(rows, some.join(scores, "vec_id"), k, percent), k, "anchor_id", "positive_score")
        found = positives.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).join(
            below.select("anchor_id", "positive_score", "rank", F.col("vec_id").alias("negative_id"),
                         F.col("score").alias("negative_score")), ["anchor_id", "positive_score"])
        found = found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
        out = found if out is None else out.unionByName(found)
    return out
