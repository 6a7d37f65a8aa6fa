"""Periodic runs of words, proposed by a dictionary of basic factors.

The dictionary names the stretches of 1, 2, 4, ... words of every text, so that
equal stretches have equal names; a name of 2m words is the pair of names of its
halves. Where a run of period q repeats at least four times, each stretch of m >= q
words in it comes again q words later and no sooner. Successors that stand
equally far, word after word, form the arithmetic progressions of a run: they
propose its period and, as far as they go, its exact extent. Each length m
answers for the periods above m / 2, so that no run is found twice.

Stretches that do not come again in their text are dropped before they double,
and so hardly any are left after two or three steps in common prose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from psephos.llm.words import Words, sliced

REPEATS = 4  # periods that a run holds at least
SHORTEST = 6  # words of a run at least


def find_runs(name: np.ndarray, first: np.ndarray) -> np.ndarray:
    """(start, length, period) of the runs of all texts, by start, then period.

    ``name`` tells words apart; ``first`` holds the place of each text's first
    word, and the number of words at the end. Starts are places in ``name``.
    """
    end = np.repeat(first[1:], np.diff(first))
    size = np.repeat(np.diff(first), np.diff(first))
    at, m, found = np.flatnonzero(size >= SHORTEST), 1, []
    name = name[at]
    while len(at):
        order = np.argsort(name, kind="stable")
        again = name[order][1:] == name[order][:-1]
        number = np.zeros(len(at), np.int64)
        number[order[1:]] = np.cumsum(again == 0)
        gap = np.zeros(len(at), np.int64)
        gap[order[:-1]] = np.where(again, at[order[1:]] - at[order[:-1]], 0)
        gap[at + gap >= end[at]] = 0  # the successor stands in another text
        back = np.zeros(len(at), bool)
        back[order[1:]] = gap[order[:-1]] > 0

        hit = (2 * gap > m) & (gap <= m)
        place, period = at[hit], gap[hit]
        if len(place):
            new = np.append(True, (np.diff(place) != 1) | (np.diff(period) != 0) | (end[place[1:]] != end[place[:-1]]))
            starts = np.flatnonzero(new)
            last = np.append(starts[1:], len(place)) - 1
            period = period[starts]
            length = place[last] - place[starts] + period + m
            ok = length >= np.maximum(SHORTEST, REPEATS * period)
            found.append(np.stack([place[starts], length, period], 1)[ok])

        # pairs of repeated names, in texts that have room for runs of longer periods
        known = np.full(len(end) + m, -1, np.int64)
        alive = (gap > 0) | back
        known[at[alive]] = number[alive]
        at = at[alive & (size[at] > 4 * m)]
        right = known[at + m]
        at = at[(right >= 0) & (at + 2 * m <= end[at])]
        name = known[at] * (len(order) + 1) + known[at + m]
        m *= 2
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
    for batch in batches:
        for part in sliced(batch):
            w = Words(part.column("text"), fold=False)
            runs = find_runs(w.hash, w.first)
            edge = np.zeros(len(w.hash) + 1, np.int64)
            np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
            np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
            text = np.searchsorted(w.first, runs[:, 0], "right") - 1
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32)),
                pa.StructArray.from_arrays([pa.array(x) for x in (runs[:, 0] - w.first[text], runs[:, 1], runs[:, 2])],
                                           fields=list(kind)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "n_words": w.count, "runs": lists,
                "collapsed": w.joined(np.cumsum(edge)[:-1] == 0).cast(pa.string())})


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text, and the text with each run cut to its first period.

    A run is a stretch of at least six words and four periods, whose smallest
    period is ``period`` words and which no neighbouring word extends. ``docs``
    needs doc_id (long) and text; other columns are ignored, repeated rows count
    each, and case tells words apart. Returns doc_id, n_words, ``runs`` (start,
    length and period in words, by start and period) and ``collapsed``: the words
    that no run holds beyond its first period, with a space between them. Null and
    empty texts have no runs and collapse to an empty text.
    """
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _collapse, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
