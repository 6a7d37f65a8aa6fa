"""Words of Arrow text columns as flat NumPy arrays.

A word is a run of bytes other than space and 0x09-0x0D, with A-Z folded to
a-z. Words become 64-bit hashes without a Python object for each word: a
polynomial over the word's bytes, summed with ``reduceat``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_U = np.uint64
_BASE = 0x9E3779B97F4A7C13  # odd, so that it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = x ^ (x >> _U(30))
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


_BLANK = np.zeros(256, bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_FOLD = np.arange(256)
_FOLD[65:91] += 32
_CODE, _EXACT = (mix((x + 1).astype(_U) * _U(0x9E3779B97F4A7C15)) for x in (_FOLD, np.arange(256)))
_CODE[_BLANK] = _EXACT[_BLANK] = 0


class _Powers:
    """Powers of the base and of its inverse, grown as longer slices come."""

    up = down = np.ones(1, _U)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            n = max(n, 2 * len(cls.up))
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(n, base, _U)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


class Words:
    """The words of some texts: ``hash`` and byte ``start`` of each, in order.

    ``first[i]`` is the index of the first word of text i and ``first[-1]`` the
    number of words; ``bounds`` are the texts' byte offsets in ``data``. Null
    texts count as empty. Without ``fold``, words that differ in case alone differ.
    """

    def __init__(self, texts: pa.Array, fold: bool = True):
        a = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(a.buffers()[1], np.int64)[a.offset : a.offset + len(a) + 1]
        lo, hi = int(offsets[0]), int(offsets[-1])
        self.data = (np.frombuffer(a.buffers()[2], np.uint8)[lo:hi] if hi > lo
                     else np.zeros(0, np.uint8))
        self.bounds = offsets - lo
        blank = _BLANK[self.data]
        before = np.ones(len(blank) + 1, bool)  # a word may start here
        before[1:] = blank
        before[self.bounds] = True
        self.start = np.flatnonzero(~blank & before[:-1])
        self.first = np.searchsorted(self.start, self.bounds)
        self._blank, self._before = blank, before
        if len(self.start):
            up, down = _Powers.get(len(self.data))
            value = (_CODE if fold else _EXACT)[self.data]
            value *= up[: len(value)]
            self.hash = mix(np.add.reduceat(value, self.start) * down[self.start])
        else:
            self.hash = np.zeros(0, _U)

    @cached_property
    def end(self) -> np.ndarray:
        """Byte offset just behind each word."""
        return np.flatnonzero(~self._blank & self._before[1:] | ~self._blank
                              & np.append(self._blank[1:], True)) + 1

    @cached_property
    def count(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    @cached_property
    def text_of(self) -> np.ndarray:
        """Index of each word's text."""
        return np.repeat(np.arange(len(self.count)), self.count)

    def joined(self, keep: np.ndarray) -> pa.Array:
        """For each text its words marked in ``keep``, unchanged, with one space between them."""
        kept = np.flatnonzero(keep)
        edge = np.zeros(len(self.data) + 2, np.int8)
        edge[self.start[kept]] += 1
        # the blank behind a word becomes the space, but for the last word of a text
        more = np.append(self.text_of[kept][1:] == self.text_of[kept][:-1], False) if len(kept) else kept
        edge[self.end[kept] + more] -= 1
        held = np.cumsum(edge[: len(self.data)], dtype=np.int8).view(bool)
        data = np.where(self._blank, np.uint8(32), self.data)[held]
        offsets = np.append(0, np.cumsum(held, dtype=np.int64))[self.bounds]
        return pa.Array.from_buffers(pa.large_string(), len(self.bounds) - 1,
                                     [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def sliced(batch: pa.RecordBatch, column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``limit`` text bytes; a longer text stands alone."""
    size = np.asarray(pc.binary_length(batch.column(column)).fill_null(0), np.int64)
    ends = np.cumsum(size)
    lo = 0
    while lo < len(size):
        hi = int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + limit, "right"))
        hi = max(hi, lo + 1)
        yield batch.slice(lo, hi - lo)
        lo = hi


class Counts:
    """Counts of 64-bit keys, kept as sorted arrays of bounded size.

    ``add`` returns tables of (key, n) to pass on when more than ``limit`` keys
    are held; ``rest`` returns what remains. Sums over all tables are exact.
    Values that depend on the key alone can go along and follow n.
    """

    def __init__(self, limit: int = 1 << 21):
        self.limit, self.parts, self.held = limit, [], 0

    def add(self, keys: np.ndarray, *along: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        if along:
            keys, first, n = np.unique(keys, return_index=True, return_counts=True)
            self.parts.append((keys, n, *(x[first] for x in along)))
        else:
            self.parts.append(np.unique(keys, return_counts=True))
        self.held += len(self.parts[-1][0])
        if self.held > self.limit:
            self._merge()
            if self.held > self.limit // 2:
                yield from self.rest()

    def _merge(self) -> None:
        keys, n, *along = (np.concatenate(x) for x in zip(*self.parts))
        order = np.argsort(keys, kind="stable")
        keys, n = keys[order], n[order]
        start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        self.parts = [(keys[start], np.add.reduceat(n, start), *(x[order[start]] for x in along))]
        self.held = len(start)

    def rest(self) -> Iterator[tuple[np.ndarray, ...]]:
        if self.held:
            self._merge()
            yield self.parts[0]
        self.parts, self.held = [], 0
