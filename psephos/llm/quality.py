"""A quality classifier: a factorisation machine over words, structure and metadata.

Features are the distinct words hashed to buckets, statistics of the text's
structure, and hashed metadata values. Every feature has a weight and a short
vector; a pair of features interacts by the product of their vectors. With
s = sum(x * v) and q = sum((x * v)**2), all pairs together are
(s**2 - q) / 2, so that a text is scored in the time that reading it takes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from psephos.llm.tables import stored
from psephos.llm.words import Words, mix, sliced

BUCKETS = 1 << 16
RANK = 8
MAX_EXAMPLES = 8000  # labelled documents that a model is fitted on, chosen by a hash of the id
_U = np.uint64
_KIND = np.zeros(256, np.int64)  # 0: other bytes, of letters for the most part
for _k, _bytes in enumerate((b" \t", b"\n\r\v\f", b"0123456789", bytes(range(65, 91)),
                             b".,;:'\"-()?", b"!#$%&*+/<=>@[\\]^_`{|}~"), 1):
    _KIND[list(_bytes)] = _k
STATISTICS = 12


def _statistics(w: Words, distinct: np.ndarray) -> np.ndarray:
    """Structure of each text: sizes, shares of kinds of characters, of distinct words and lines."""
    docs, size = len(w.count), np.diff(w.bounds)
    of = np.repeat(np.arange(docs), size)
    kinds = np.bincount(of * 7 + _KIND[w.data], minlength=docs * 7).reshape(docs, 7)
    share = kinds / np.maximum(size, 1)[:, None]
    words = np.maximum(w.count, 1)
    marked = np.zeros(docs)
    if len(w.hash):
        marked = np.bincount(w.text_of, _KIND[w.data[w.end - 1]] == 6, docs) / words
    return np.column_stack([
        np.log1p(size), np.log1p(w.count), size / words / 10, share[:, 1:], marked,
        distinct / words, kinds[:, 2] / words])


@dataclass
class Features:
    """Sparse rows: ``bucket`` and ``value`` of row i between ``first[i]`` and ``first[i + 1]``."""

    first: np.ndarray
    bucket: np.ndarray
    value: np.ndarray
    statistics: np.ndarray


def features(batch: pa.RecordBatch, metadata: Sequence[str]) -> Features:
    """Features of the rows' ``text`` (null: empty) and metadata columns (null is a value too)."""
    w = Words(batch.column("text"))
    docs = len(w.count)
    keys = [w.text_of.astype(_U) << _U(32) | w.hash % _U(BUCKETS)]
    for k, name in enumerate(metadata):
        values = Words(batch.column(name).cast(pa.string()))
        total = np.bincount(values.text_of, (values.hash >> _U(12)).astype(float), docs).astype(_U)
        keys.append(np.arange(docs, dtype=_U) << _U(32) | mix(total + _U(k + 1)) % _U(BUCKETS))
    keys = np.unique(np.concatenate(keys))
    row = (keys >> _U(32)).astype(np.int64)
    n = np.bincount(row, minlength=docs)
    return Features(np.append(0, np.cumsum(n)), (keys & _U(BUCKETS - 1)).astype(np.int64),
                    (1 / np.sqrt(np.maximum(n, 1)))[row], _statistics(w, n))


class Machine:
    """Weights and vectors of the buckets, followed by those of the standardised statistics."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.bias = 0.0
        self.weight = np.zeros(BUCKETS + STATISTICS)
        self.vector = rng.normal(0, 0.05, (BUCKETS + STATISTICS, RANK))
        self.mean, self.scale = np.zeros(STATISTICS), np.ones(STATISTICS)

    def _rows(self, f: Features, rows: np.ndarray):
        """Feature numbers, values and row numbers of some rows, statistics included."""
        n = f.first[rows + 1] - f.first[rows]
        at = np.repeat(f.first[rows] - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())
        dense = np.clip((f.statistics[rows] - self.mean) / self.scale, -4, 4) / 4
        return (np.concatenate([f.bucket[at], np.tile(BUCKETS + np.arange(STATISTICS), len(rows))]),
                np.concatenate([f.value[at], dense.ravel()]),
                np.concatenate([np.repeat(np.arange(len(rows)), n), np.repeat(np.arange(len(rows)), STATISTICS)]))

    def _sums(self, feature, x, row, rows):
        xv = self.vector[feature] * x[:, None]
        s = np.column_stack([np.bincount(row, xv[:, k], rows) for k in range(RANK)])
        q = np.bincount(row, (xv**2).sum(1), rows)
        return self.bias + np.bincount(row, self.weight[feature] * x, rows) + ((s**2).sum(1) - q) / 2, s, xv

    def score(self, f: Features) -> np.ndarray:
        """Probability of label 1 for each row."""
        rows = np.arange(len(f.first) - 1)
        return 1 / (1 + np.exp(-np.clip(self._sums(*self._rows(f, rows), len(rows))[0], -30, 30)))

    def fit(self, f: Features, label: np.ndarray, step: float = 0.05, decay: float = 1e-4):
        """Minimise log loss by AdaGrad over small groups of rows in a fixed random order.

        Few examples are gone through more often than many.
        """
        self.mean, self.scale = f.statistics.mean(0), f.statistics.std(0) + 1e-6
        rate = np.clip(label.mean(), 0.01, 0.99)
        self.bias = float(np.log(rate / (1 - rate)))
        rng = np.random.default_rng(2)
        seen_w, seen_v = np.full(len(self.weight), 1e-4), np.full(self.vector.shape, 1e-4)
        for _ in range(max(4, min(60, 24000 // len(label)))):
            for rows in np.array_split(rng.permutation(len(label)), max(1, len(label) // 64)):
                feature, x, row = self._rows(f, rows)
                raw, s, xv = self._sums(feature, x, row, len(rows))
                error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label[rows]) / len(rows)
                e = (error[row] * x)[:, None]
                own, back = np.unique(feature, return_inverse=True)
                order = np.argsort(back, kind="stable")
                starts = np.searchsorted(back[order], np.arange(len(own)))
                slope = np.add.reduceat(np.hstack([e, e * (s[row] - xv)])[order], starts)
                dw, dv = slope[:, 0] + decay * self.weight[own], slope[:, 1:] + decay * self.vector[own]
                seen_w[own] += dw**2
                seen_v[own] += dv**2
                self.weight[own] -= step * dw / np.sqrt(seen_w[own])
                self.vector[own] -= step * dv / np.sqrt(seen_v[own])
                self.bias -= step * error.sum()


def train(labelled: DataFrame, metadata: Sequence[str] = (), max_examples: int = MAX_EXAMPLES) -> Machine:
    """Fit a machine on at most ``max_examples`` rows of ``labelled`` (doc_id, text, label 0/1).

    Rows without a label do not count. Of more rows those count that a hash of the
    id puts first, one for each id. Without any example all texts score 0.5,
    and with one label alone close to it.
    """
    metadata = list(metadata)
    labelled = labelled.where(F.col("label").isNotNull())
    if labelled.count() > max_examples:
        order = F.xxhash64("doc_id"), "doc_id"
        chosen = labelled.select("doc_id").distinct().orderBy(*order).limit(max_examples)
        labelled = labelled.dropDuplicates(["doc_id"]).join(F.broadcast(chosen), "doc_id")

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch):
                f = features(part, metadata)
                first = pa.array(f.first.astype(np.int32))
                flat = pa.array(np.arange(len(f.first), dtype=np.int32) * STATISTICS)
                yield pa.RecordBatch.from_arrays(
                    [part.column("label"), pa.ListArray.from_arrays(first, pa.array(f.bucket.astype(np.int32))),
                     pa.ListArray.from_arrays(flat, pa.array(f.statistics.ravel()))],
                    names=["label", "buckets", "statistics"])

    rows = (labelled.select("doc_id", "text", *metadata, F.col("label").cast("int").alias("label"))
            .mapInArrow(examples, "label int, buckets array<int>, statistics array<double>")).toArrow()
    machine = Machine()
    if len(rows):
        rows = rows.combine_chunks()
        buckets = rows["buckets"].combine_chunks()
        n = np.asarray(buckets.value_lengths(), np.int64)
        f = Features(np.append(0, np.cumsum(n)), buckets.flatten().to_numpy().astype(np.int64),
                     np.repeat(1 / np.sqrt(np.maximum(n, 1)), n),
                     rows["statistics"].combine_chunks().flatten().to_numpy().reshape(-1, STATISTICS))
        machine.fit(f, rows["label"].to_numpy().astype(float))
    return machine


def sample_examples(docs: DataFrame, labels: DataFrame, label: str, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """(all columns of ``docs``, label) of at most ``max_examples`` labelled documents.

    ``labels`` holds doc_id and 0/1 columns; null labels are left out, and of
    several for one document the lowest counts. The choice follows a hash of
    the id, so it is the same on each run.
    """
    chosen = (labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.min(label).alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    # no more than max_examples rows of two numbers
    return docs.join(F.broadcast(stored(chosen)), "doc_id").withColumn("label", F.col("_label")).drop("_label")


def score(docs: DataFrame, machine: Machine, metadata: Sequence[str] = ()) -> DataFrame:
    """Add ``score``, from 0 to 1, to the columns of ``docs``; null texts count as empty."""
    metadata = list(metadata)
    shared = docs.sparkSession.sparkContext.broadcast(machine)
    schema = docs.drop("score").withColumn("score", F.lit(0.0)).schema
    names = schema.names[:-1]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch):
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in names),
                     pa.array(shared.value.score(features(part, metadata)))], names=schema.names)

    return docs.mapInArrow(rate, schema)
