"""Edit distances between many names at once, for ``mapInArrow``."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _letters(names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of the names, one name in each column, and the lengths of the names."""
    points = [_code_points(n) for n in names]
    lengths = np.array([len(p) for p in points])
    letters = np.zeros((lengths.max(initial=0), len(names)), np.uint32)
    for i, p in enumerate(points):
        letters[:len(p), i] = p
    return letters, lengths


class Names:
    """Names that others are compared with, all at once."""

    def __init__(self, names: list[str]):
        self.letters, self.lengths = _letters(names)
        self.points, places = np.unique(self.letters, return_inverse=True)
        self.places = places.reshape(self.letters.shape)

    def distances(self, name: str) -> np.ndarray:
        """The least number of single-character edits that turn ``name`` into each of the names."""
        points = _code_points(name)
        return self._by_bits(points) if 0 < len(points) <= 64 else self._by_rows(points)

    def _by_bits(self, name: np.ndarray) -> np.ndarray:
        """Myers' algorithm: a bit for each letter of ``name`` tells where the distance rises or falls."""
        one, last = np.uint64(1), np.uint64(len(name) - 1)
        found = np.zeros(len(self.points), np.uint64)
        for i, point in enumerate(name):
            found[self.points == point] |= one << np.uint64(i)
        up = np.full(len(self.lengths), ~np.uint64(0))
        down = np.zeros_like(up)
        distance = np.full(len(up), len(name), np.int64)
        for j, places in enumerate(self.places):
            same = found[places]
            across = (((same & up) + up) ^ up) | same
            rise, fall = down | ~(across | up), up & across
            step = ((rise >> last) & one).astype(np.int64) - ((fall >> last) & one).astype(np.int64)
            distance += np.where(j < self.lengths, step, 0)
            rise, fall = (rise << one) | one, fall << one
            level = same | down
            up, down = fall | ~(level | rise), rise & level
        return distance

    def _by_rows(self, name: np.ndarray) -> np.ndarray:
        """The table of distances row by row, for names of any length."""
        steps = np.arange(len(self.letters) + 1)[:, None]
        # less the column's number, so that a running minimum stands for any number of insertions
        row = np.zeros((len(self.letters) + 1, len(self.lengths)), np.int64)
        for point in name:
            after = row + 1
            np.minimum(after[1:], row[:-1] - (self.letters == point), out=after[1:])
            row = np.minimum.accumulate(after, axis=0)
        return (row + steps)[self.lengths, np.arange(len(self.lengths))]


def closest_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each constituency of a block, the closest district of the block beside it, the first of equally close ones."""
    for batch in batches:
        for row in range(batch.num_rows):
            state, places, districts = (batch.column(c)[row].as_py() for c in ("state_name", "constituency_name", "district_name"))
            compared = Names([d["lower"] for d in districts])
            found = []
            for place in places:
                distances = compared.distances(place["lower"])
                best = int(distances.argmin())
                found.append((place["name"], districts[best]["name"], int(distances[best])))
            names, closest, distance = zip(*found)
            yield pa.RecordBatch.from_pydict({
                "state_name": [state] * len(found), "constituency_name": names, "district_name": closest,
                "distance": pa.array(distance, pa.int32())})
