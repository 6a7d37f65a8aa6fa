"""Passages that repeat across documents, found in suffix trees split by prefix.

Each word at which ``width`` words of one text begin starts a suffix. Suffixes
are split by their first words: by one word where few enough suffixes begin
with it, else by two, four and so on, so that the suffixes of a group fit in
memory. A group's suffixes, in order, make up a part of the corpus's suffix tree,
cut at depth ``width``: suffixes that agree so far hang below one node there, and
a deep node with leaves in several documents is a repeat. Consecutive repeats
chain into maximal passages.

Suffixes travel as packed arrays, a row for each block of text and group. Of
the suffixes of a block that agree, one goes, so that a passage in a third of
all documents costs a leaf for each block only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from psephos.llm.tables import stored
from psephos.llm.words import Words, mix, sliced

HELD = 1 << 20  # suffixes in memory at once: those of a block of texts, or of a group
_U = np.uint64
_LAST = np.iinfo(np.int64).max  # place of rows without an id
_PACKED = "slot int, block long, marks binary, places binary, ids binary, counts binary, row_keys array<long>"


def thin(x: np.ndarray) -> bytes:
    """Ascending integers as steps, byte by byte: mostly zeros, which the shuffle compresses."""
    steps = np.diff(x, prepend=x.dtype.type(0))
    return steps.view(np.uint8).reshape(len(x), x.itemsize).T.tobytes()


def thick(data: bytes, kind: type) -> np.ndarray:
    """The integers that :func:`thin` has packed."""
    size = np.dtype(kind).itemsize
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel(), dtype=kind)


def _lengths(width: int) -> list[int]:
    """Numbers of first words by which suffixes may be split: 1, 2, 4, ... and ``width``."""
    return [1 << k for k in range((width - 1).bit_length())] + [width]


def _paths(w: Words, width: int) -> Iterator[np.ndarray]:
    """For each length of prefix, the hashes of the prefixes of all suffixes, in order of place."""
    n = max(len(w.hash) - width + 1, 0)
    path, odd, wanted = np.zeros(n, _U), mix(np.arange(1, width + 1, dtype=_U)) | _U(1), _lengths(width)
    for k in range(width):
        path += w.hash[k : k + n] * odd[k]
        if k + 1 in wanted:
            yield mix(path)


def _begins(w: Words, width: int) -> np.ndarray:
    """Whether ``width`` words of one text begin at each word that has so many behind it."""
    n = max(len(w.hash) - width + 1, 0)
    return w.text_of[:n] == w.text_of[width - 1 : width - 1 + n]


def _crowded(docs: DataFrame, width: int, slots: int, most: int) -> list[np.ndarray]:
    """For each length but the last, whether more than ``most`` suffixes fall to each slot of prefixes."""

    def count(batches):
        held = np.zeros((len(_lengths(width)) - 1, slots), np.int64)
        for batch in batches:
            for part in sliced(batch):
                ok = _begins(w := Words(part.column("text"), fold=False), width)
                for k, path in zip(range(len(held)), _paths(w, width)):
                    held[k] += np.bincount((path[ok] % _U(slots)).astype(np.int64), minlength=slots)
        level, slot = np.nonzero(held)
        yield pa.RecordBatch.from_pydict({"level": level, "slot": slot, "n": held[level, slot]})

    found = (docs.select("text").mapInArrow(count, "level long, slot long, n long")
             .groupBy("level", "slot").agg(F.sum("n").alias("n")).where(F.col("n") > most).collect())
    crowded = [np.zeros(slots, bool) for _ in _lengths(width)[:-1]]
    for r in found:
        crowded[r["level"]][r["slot"]] = True
    return crowded


def _suffixes(docs: DataFrame, width: int, slots: int, most: int) -> DataFrame:
    """Blocks of texts: a row with suffixes for each group, and one of facts (no marks).

    The facts hold where each text begins, which suffixes already repeat a text of
    smaller id in the block, and which share the fate of another one.
    """
    every = docs.sparkSession.sparkContext.broadcast(_crowded(docs, width, slots, most))

    def pack(batches):
        block, held, docs_held, at = TaskContext.get().partitionId() << 32, [], [], 0

        def flush():
            mark, slot, place = (np.concatenate(x) for x in zip(*held))
            ids, keys, first = (np.concatenate(x) for x in zip(*docs_held))
            owner = ids[np.searchsorted(first, place, "right") - 1]
            order = np.argsort(mark)
            new = np.append(True, mark[order][1:] != mark[order][:-1])[: len(order)]
            node, starts = np.cumsum(new) - 1, np.flatnonzero(new)
            least, leaf = owner[order], place[order].astype(np.int64)
            if len(starts):
                least = np.minimum.reduceat(least, starts)[node]
            own = owner[order] == least
            if len(starts):  # of the leaves of smallest id, the first goes
                sent = np.minimum.reduceat(np.where(own, leaf, _LAST), starts)[node]
            else:
                sent = leaf
            goes = leaf == sent
            twin = own & ~goes
            rows = [(-1 - block % slots, b"", thin(np.sort(leaf[~own])), b"",
                     np.concatenate([leaf[twin], sent[twin]]).tobytes() + first.tobytes(), keys)]
            chosen = np.zeros(len(mark), bool)
            chosen[order[goes]] = True
            mark, slot, place, owner = (x[chosen] for x in (mark, slot, place, owner))
            order = np.argsort(slot, kind="stable")
            edges = np.flatnonzero(np.diff(slot[order], prepend=-1, append=-1)) if len(order) else [0]
            for lo, hi in zip(edges[:-1], edges[1:]):
                some = order[lo:hi]
                change = np.flatnonzero(np.append(True, owner[some][1:] != owner[some][:-1]))
                rows.append((slot[some[0]], mark[some].tobytes(), thin(place[some]), thin(owner[some][change]),
                             thin(np.append(change, hi - lo).astype(np.uint32)), None))
            slot, marks, places, owners, counts, row_keys = zip(*rows)
            return pa.RecordBatch.from_pydict({
                "slot": pa.array(slot, pa.int32()), "block": [block] * len(rows), "marks": marks, "places": places,
                "ids": owners, "counts": counts, "row_keys": pa.array(row_keys, pa.list_(pa.int64()))})

        for batch in batches:
            for part in sliced(batch):
                w = Words(part.column("text"), fold=False)
                ok = np.flatnonzero(_begins(w, width))
                slot, left = np.zeros(len(ok), np.int32), np.arange(len(ok))
                for k, path in enumerate(_paths(w, width)):
                    path = path[ok]
                    to = (path[left] % _U(slots)).astype(np.int32)
                    slot[left] = to + k * slots
                    if k < len(every.value):
                        left = left[every.value[k][to]]
                held.append((path, slot, (ok + at).astype(np.uint32)))
                docs_held.append((part.column("id").to_numpy(), part.column("row_key").to_numpy(), w.first[:-1] + at))
                at += len(w.hash)
                if at >= most:
                    yield flush()
                    block, at = block + 1, 0
                    held.clear()
                    docs_held.clear()
        if held:
            yield flush()

    return docs.mapInArrow(pack, _PACKED)


def _deep_nodes(group: pa.Table) -> pa.Table:
    """Of one group of suffixes: the places, by block, that repeat a text of smaller id. Facts pass as they are."""
    if group["slot"][0].as_py() < 0:
        return group
    rows = group.to_pylist()
    owners = [np.repeat(thick(r["ids"], np.int64), np.diff(thick(r["counts"], np.uint32)).astype(np.int64)) for r in rows]
    mark, owner = np.concatenate([np.frombuffer(r["marks"], _U) for r in rows]), np.concatenate(owners)
    order = np.argsort(mark)
    starts = np.flatnonzero(np.append(True, mark[order][1:] != mark[order][:-1]))
    least = np.repeat(np.minimum.reduceat(owner[order], starts), np.diff(starts, append=len(order)))
    repeated = np.zeros(len(mark), bool)
    repeated[order] = owner[order] > least
    found, at = [], 0
    for r, own in zip(rows, owners):
        some = thick(r["places"], np.uint32)[repeated[at : at + len(own)]]
        at += len(own)
        if len(some):
            found.append((r["slot"], r["block"], thin(some)))
    slot, block, places = zip(*found) if found else ((), (), ())
    none = pa.nulls(len(found), pa.binary())
    return pa.table({"slot": pa.array(slot, pa.int32()), "block": pa.array(block, pa.int64()), "marks": none,
                     "places": pa.array(places, pa.binary()), "ids": none, "counts": none,
                     "row_keys": pa.nulls(len(found), pa.list_(pa.int64()))})


def _passages(width: int):
    def passages(block: pa.Table) -> pa.Table:
        """Of one block: each text's repeated words, as (start, stop) of maximal stretches."""
        rows = block.to_pylist()
        facts = next(r for r in rows if r["slot"] < 0)
        n = len(facts["row_keys"])
        later = np.concatenate([thick(r["places"], np.uint32) for r in rows if r["slot"] >= 0] or [np.zeros(0, np.uint32)])
        counts = np.frombuffer(facts["counts"], np.int64)
        first = counts[len(counts) - n :]
        twin, sent = counts[: len(counts) - n].reshape(2, -1)
        at = np.sort(np.concatenate([later.astype(np.int64), thick(facts["places"], np.int64), twin[np.isin(sent, later)]]))
        text = np.searchsorted(first, at, "right") - 1
        new = np.append(True, (at[1:] > at[:-1] + width) | (text[1:] != text[:-1]))[: len(at)]
        stop = at[np.append(new[1:], True)[: len(at)]] + width - first[text[new]]
        spans = np.stack([at[new] - first[text[new]], stop], 1).astype(np.int32)
        edges = np.searchsorted(text[new], np.arange(n + 1))
        hit = np.flatnonzero(np.diff(edges))
        return pa.table({"row_key": pa.array([facts["row_keys"][i] for i in hit], pa.int64()),
                         "spans": pa.array([spans[edges[i] : edges[i + 1]].tobytes() for i in hit], pa.binary())})

    return passages


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in sliced(batch):
            w = Words(part.column("text"), fold=False)
            edge, passages = np.zeros(len(w.hash) + 1, np.int64), []
            for first, spans in zip(w.first.tolist(), part.column("spans").to_pylist()):
                spans = np.frombuffer(spans or b"", np.int32).reshape(-1, 2)
                edge[first + spans[:, 0]] += 1
                edge[first + spans[:, 1]] -= 1
                passages.append([{"start": a, "length": b - a} for a, b in spans.tolist()])
            keep = np.cumsum(edge)[:-1] == 0
            kept = np.append(0, np.cumsum(keep))[w.first]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "row_key": part.column("row_key"), "n_words": w.count,
                "n_removed": w.count - np.diff(kept),
                "passages": pa.array(passages, pa.list_(pa.struct({"start": pa.int32(), "length": pa.int32()}))),
                "kept": w.joined(keep).cast(pa.string())})


def without_repeats(docs: DataFrame, width: int = 13, held: int = HELD) -> DataFrame:
    """Every document without the passages of ``width`` words or more that one of smaller id holds too.

    ``docs`` needs doc_id (long) and text; other columns are ignored. Words are
    runs of characters other than blanks, and case counts. Returns doc_id, row_key
    (xxhash64 of doc_id and text), n_words, n_removed, the ``passages`` taken out
    (start and length in words) and ``kept``, the other words with a space between
    them. Null texts have no words. Rows without an id come after all others, and
    rows of equal id take nothing from each other, repeated rows included. ``held``
    is the number of suffixes that a task keeps in memory.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.xxhash64("doc_id", "text").alias("row_key"),
                       F.coalesce("doc_id", F.lit(_LAST)).alias("id"))
    total = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    slots = 1 << (total // (3 * held)).bit_length()  # words are six bytes or so; a slot gets half a group
    packed = _suffixes(rows.select("id", "row_key", "text"), width, slots, held)
    found = (packed.groupBy("slot").applyInArrow(_deep_nodes, _PACKED)
             .groupBy("block").applyInArrow(_passages(width), "row_key long, spans binary"))
    spans = stored(found.groupBy("row_key").agg(F.first("spans").alias("spans")))
    return rows.join(spans, "row_key", "left").select("doc_id", "row_key", "text", "spans").mapInArrow(
        _cut, "doc_id long, row_key long, n_words long, n_removed long, passages array<struct<start: int, length: int>>,"
              " kept string")
