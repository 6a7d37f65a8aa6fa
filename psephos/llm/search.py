"""Exact top-k search by BM25 over sharded indexes.

Each task indexes a shard of documents. Most of the work is with words that many
documents share, so their weights form a matrix, and one product scores a group
of queries against the whole shard; postings add the rarer words. These scores
are rounded. They leave out the documents that cannot be among the k best, and
the others are scored again in full precision. Shards use the statistics of all
documents, and so their best results merge to the exact answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from psephos.llm.tables import stored
from psephos.llm.words import Counts, Words, sliced

K1, B = 1.2, 0.75
COMMON = 32  # a word is common when more than one document in so many holds it
GROUP_CELLS = 1 << 20  # scores of a group of queries, one for each document of the shard
PIECE = 1 << 20  # postings that are scored in full precision at once
SHARD_BYTES = 16 << 20  # text of a shard
QUERY_TERMS = 1 << 21  # terms of the queries that are searched in one pass
_U = np.uint64


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers from start to start + size, one range after the other."""
    return np.repeat(start - np.append(0, np.cumsum(size)[:-1]), size) + np.arange(size.sum())


def _postings(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of each text's distinct words, text after text."""
    order = np.lexsort((w.hash, w.text_of))
    term, of = w.hash[order], w.text_of[order]
    new = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (of[1:] != of[:-1]))[: len(term)])
    return of[new], term[new], np.diff(np.append(new, len(term)))


class Shard:
    """The index of some documents, given by their postings in order and their lengths."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, tf: np.ndarray, length: np.ndarray, mean: float):
        self.docs = len(length)
        self.weight = tf * (K1 + 1) / (tf + K1 * (1 - B + B * length[doc] / mean))
        self.first = np.searchsorted(doc, np.arange(self.docs + 1))
        self.terms, self.term = np.unique(term, return_inverse=True)
        size = np.bincount(self.term, minlength=len(self.terms))
        self.common = size * COMMON > self.docs
        self.column = np.cumsum(self.common) - 1
        shared = self.common[self.term]
        self.matrix = np.zeros((self.docs, int(self.common.sum())), np.float32)
        self.matrix[doc[shared], self.column[self.term[shared]]] = self.weight[shared]
        rare = np.flatnonzero(~shared)
        rare = rare[np.argsort(self.term[rare], kind="stable")]
        self.rare_doc, self.rare_weight = doc[rare], self.weight[rare]
        self.start = np.append(0, np.cumsum(np.where(self.common, 0, size)))

    def search(self, query: np.ndarray, term: np.ndarray, idf: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """(query, document, score) of each query's k best documents, of all that tie with the last, and maybe of more.

        ``query`` numbers the queries from 0, for each of their terms.
        """
        at = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        key = query * len(self.terms) + at
        held = np.flatnonzero(self.terms[at] == term)
        held = held[np.argsort(key[held])]
        key, query, at, idf = key[held], query[held], at[held], idf[held]
        if not len(key):
            return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        scores = self._rounded(query, at, idf)
        floor = np.zeros(len(scores))
        if self.docs > k:
            # each addition may be off by half a unit of the last place, here and in the score compared with
            slack = 4 * (self.matrix.shape[1] + 4) * float(np.finfo(np.float32).eps)
            floor = np.partition(scores, -k, axis=1)[:, -k] * max(0.0, 1 - slack)
        of, doc = np.nonzero((scores >= floor[:, None]) & (scores > 0))
        size = self.first[doc + 1] - self.first[doc]
        pieces = np.flatnonzero(np.diff(np.cumsum(size) // PIECE)) + 1
        exact = [np.zeros(0)]
        for q, d, n in zip(*(np.split(x, pieces) for x in (of, doc, size))):
            postings = _ranges(self.first[d], n)
            sought = np.repeat(q, n) * len(self.terms) + self.term[postings]
            found = np.minimum(np.searchsorted(key, sought), len(key) - 1)
            hit = key[found] == sought
            exact.append(np.bincount(np.repeat(np.arange(len(d)), n)[hit], self.weight[postings[hit]] * idf[found[hit]], len(d)))
        return of, doc, np.concatenate(exact)

    def _rounded(self, query: np.ndarray, at: np.ndarray, idf: np.ndarray) -> np.ndarray:
        """Scores of all documents for each query, the common words' part in single precision."""
        queries, shared = int(query[-1]) + 1, self.common[at]
        asked = np.zeros((queries, self.matrix.shape[1]), np.float32)
        asked[query[shared], self.column[at[shared]]] = idf[shared]
        query, at, idf = query[~shared], at[~shared], idf[~shared]
        size = self.start[at + 1] - self.start[at]
        postings = _ranges(self.start[at], size)
        scores = np.bincount(np.repeat(query * self.docs, size) + self.rare_doc[postings],
                             self.rare_weight[postings] * np.repeat(idf, size), queries * self.docs)
        return scores.reshape(queries, self.docs) + asked @ self.matrix.T


def top_k(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each query: query_id, rank (from 1), doc_id, score.

    ``docs`` (doc_id, text) and ``queries`` (query_id, text) may hold nulls;
    null texts count as empty. Whole texts are searched for, each distinct word
    once. Of equal scores the smaller doc_id comes first. Queries without words
    or without any match have no rows. Queries go in passes of a bounded number
    of terms, each over all documents.
    """
    spark = docs.sparkSession

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, texts, words = Counts(), 0, 0
        table = lambda key, n: pa.RecordBatch.from_pydict({"term": key.view(np.int64), "n": n.astype(np.int64),
                                                           "words": pa.nulls(len(n), pa.int64())})
        for batch in batches:
            for part in sliced(batch):
                w = Words(part.column("text"))
                texts, words = texts + len(w.count), words + len(w.hash)
                for x in counts.add(_postings(w)[1]):
                    yield table(*x)
        for x in counts.rest():
            yield table(*x)
        yield pa.RecordBatch.from_pydict({"term": pa.nulls(1, pa.int64()), "n": [texts], "words": [words]})

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch):
                of, term, _ = _postings(Words(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("query_id").take(pa.array(of)), pa.array(term.view(np.int64))],
                                                 names=["query_id", "term"])

    known = stored(docs.select("text").mapInArrow(statistics, "term long, n long, words long")
                   .groupBy("term").agg(F.sum("n").alias("n"), F.sum("words").alias("words")))
    total = known.where("term is null").first()
    if not total or not total["words"]:
        return spark.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    n, mean = total["n"], total["words"] / total["n"]
    idf = F.log(1 + (n - F.col("n") + 0.5) / (F.col("n") + 0.5))
    asked = stored(queries.select("query_id", "text").mapInArrow(terms, "query_id long, term long")
                   .join(known.select("term", "n"), "term").groupBy("query_id")
                   .agg(F.collect_list("term").alias("terms"), F.collect_list(idf).alias("idf")))
    passes = asked.agg(F.sum(F.size("terms"))).first()[0] or 0
    passes = passes // QUERY_TERMS + 1
    found = None
    for number in range(passes):
        block = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(passes)) == number).toArrow().combine_chunks()
        best = stored(_search(docs, block, mean, k))
        found = best if found is None else found.union(best)
    merged = F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k)
    return (found.groupBy("query_id").agg(merged.alias("best"))
            .select("query_id", F.posexplode("best").alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.doc_id"), (-F.col("hit.cost")).alias("score")))


def _search(docs: DataFrame, queries: pa.Table, mean: float, k: int) -> DataFrame:
    """(query_id, best) of each shard: arrays of (cost = -score, doc_id)."""
    terms, idf = (queries[c].combine_chunks() for c in ("terms", "idf"))
    shared = docs.sparkSession.sparkContext.broadcast((
        queries["query_id"].combine_chunks(), np.append(0, np.cumsum(terms.value_lengths().to_numpy(zero_copy_only=False))),
        terms.flatten().to_numpy().view(_U), idf.flatten().to_numpy()))

    def results(parts: list[tuple[np.ndarray, ...]], ids: list) -> Iterator[pa.RecordBatch]:
        query_id, first, terms, idf = shared.value
        shard = Shard(*(np.concatenate(x) for x in zip(*parts)), mean)
        number = np.array([-(1 << 63) if i is None else i for i in ids])
        group = max(1, GROUP_CELLS // shard.docs)
        for lo in range(0, len(query_id) if len(shard.terms) else 0, group):
            ends = first[lo:lo + group + 1]
            query, doc, score = shard.search(np.repeat(np.arange(len(ends) - 1), np.diff(ends)), terms[ends[0]:ends[-1]],
                                             idf[ends[0]:ends[-1]], k)
            order = np.lexsort((number[doc], -score, query))
            query, doc, score = query[order], doc[order], score[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) < k
            query, doc, score = query[best], doc[best], score[best]
            of, start = np.unique(query, return_index=True)
            hits = pa.StructArray.from_arrays([pa.array(-score), pa.array([ids[d] for d in doc], pa.int64())], ["cost", "doc_id"])
            yield pa.RecordBatch.from_arrays([query_id.take(pa.array(lo + of)), pa.ListArray.from_arrays(
                pa.array(np.append(start, len(query)), pa.int32()), hits)], ["query_id", "best"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, ids, size = [], [], 0
        for batch in batches:
            for part in sliced(batch):
                words = Words(part.column("text"))
                of, term, tf = _postings(words)
                parts.append((of + len(ids), term, tf, words.count))
                ids.extend(part.column("doc_id").to_pylist())
                size += len(words.data)
                if size >= SHARD_BYTES:
                    yield from results(parts, ids)
                    parts, ids, size = [], [], 0
        if ids:
            yield from results(parts, ids)

    return docs.select("doc_id", "text").mapInArrow(search, "query_id long, best array<struct<cost:double,doc_id:long>>")
