"""Pack documents into training sequences by best fit, apart from their like.

A sequence (bin) of fixed capacity never holds two pieces of one duplicate
cluster, nor more than one document of the same source. Bins are kept in order
of what they have left; each carries a bitmap of its sources and one of its
clusters. A piece goes to the tightest bin that holds it and conflicts with
neither; the search goes on from bin to bin until there is one, or opens a bin.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from psephos.llm.mixing import word_count
from psephos.llm.tables import stored

CAPACITY = 2048
GROUP = 4096  # pieces that are packed together


def place(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[tuple[int, int]]:
    """(bin, start) of each piece. Large pieces go first, equal ones in the order given."""
    source_bit = {s: 1 << k for k, s in enumerate(dict.fromkeys(sources))}
    cluster_bit = {c: 1 << k for k, c in enumerate(dict.fromkeys(clusters))}
    left: list[tuple[int, int]] = []  # (what a bin has left, bin), ascending
    used: list[list[int]] = []
    placed = [(0, 0)] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, source, cluster = sizes[i], source_bit[sources[i]], cluster_bit[clusters[i]]
        at = bisect_left(left, (size, -1))
        while at < len(left) and (used[left[at][1]][0] & source or used[left[at][1]][1] & cluster):
            at += 1
        room, number = left.pop(at) if at < len(left) else (capacity, len(used))
        if number == len(used):
            used.append([0, 0])
        used[number][0] |= source
        used[number][1] |= cluster
        placed[i] = (number, capacity - room)
        if room > size:
            insort(left, (room - size, number))
    return placed


def pack(docs: DataFrame, capacity: int = CAPACITY, clusters: DataFrame | None = None) -> DataFrame:
    """Place every document's words: doc_id, source, piece, words, bin, start.

    ``docs`` needs doc_id, text and source, which may be null. Documents longer
    than ``capacity`` words are cut into full pieces and a rest, and full pieces
    fill a bin each. Documents without words take no place and are left out.
    ``clusters`` tells duplicates by row_key (xxhash64 of doc_id and text) and
    cluster; without it, and for rows it lacks, equal texts are duplicates. Null
    sources are one source. ``bin`` is unique over the table. Groups of about ``GROUP``
    pieces are packed each by itself; rows are dealt to them at random, by a
    hash of their number, so that large clusters and sources spread.
    """
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("words"), F.xxhash64("text").alias("cluster"),
                       F.xxhash64("doc_id", "text").alias("row_key"), F.monotonically_increasing_id().alias("row")
                       ).where("words > 0")
    if clusters is not None:
        known = clusters.select("row_key", F.col("cluster").alias("_known")).dropDuplicates(["row_key"])
        rows = rows.join(known, "row_key", "left").withColumn("cluster", F.coalesce("_known", "cluster")).drop("_known")
    rows = stored(rows.drop("row_key"))
    groups = rows.count() // GROUP + 1
    full = F.floor(F.col("words") / capacity).cast("int")
    rest = rows.where(F.col("words") % capacity > 0).select(
        "doc_id", "source", full.alias("piece"), (F.col("words") % capacity).cast("int").alias("size"),
        "cluster", F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group"))

    def fit(part: pa.Table) -> pa.Table:
        part = part.sort_by([("cluster", "ascending"), ("doc_id", "ascending"), ("piece", "ascending")])
        placed = place(*(part[c].to_pylist() for c in ("size", "source", "cluster")), capacity)
        group = part["group"][0].as_py()
        return pa.table({"doc_id": part["doc_id"], "source": part["source"], "piece": part["piece"],
                         "words": part["size"], "bin": pa.array([group << 32 | b for b, _ in placed], pa.int64()),
                         "start": pa.array([s for _, s in placed], pa.int32())})

    whole = rows.where(F.col("words") >= capacity).select(
        "doc_id", "source", F.posexplode(F.sequence(F.lit(1), full)).alias("piece", "_n"),
        F.lit(capacity).alias("words"), "row")
    # bins of full pieces are numbered below zero, by row and piece
    whole = whole.select("doc_id", "source", "piece", "words",
                         (-1 - F.abs(F.xxhash64("row", "piece") % (1 << 62))).alias("bin"), F.lit(0).alias("start"))
    return rest.groupBy("group").applyInArrow(
        fit, "doc_id long, source string, piece int, words int, bin long, start int").unionByName(whole)
