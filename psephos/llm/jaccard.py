"""Jaccard join of documents on word shingles, with grouped prefixes.

Shingles are ordered by how many documents hold them, rare ones first. Two
sets that are similar enough share a shingle among the first few of each (the
prefix), and documents whose prefixes hold only shingles of their own drop out
at once. The others collapse into one group for each prefix and size; groups
that share a prefix shingle and have compatible sizes form a family, and the
members of a family are compared exactly, in blocks.

Shingles travel as packed arrays: one row for each block of documents and
bucket of shingles, four bytes a shingle.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from psephos.llm.components import components
from psephos.llm.repeated_passages import thick, thin
from psephos.llm.tables import semi_join, stored
from psephos.llm.words import Words, mix, sliced

BLOCK_BYTES = 8 << 20  # text of the documents whose shingles are packed together
BUCKET_BYTES = 16 << 20  # text for each bucket of shingles
FAMILY_BLOCK = 256  # documents of a family that are compared with as many others at a time
_U = np.uint64
_ODD = mix(np.arange(1, 17, dtype=_U)) | _U(1)


def shingle_sets(w: Words, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``width`` words.

    A text with fewer words has one shingle, the whole sequence.
    """
    n = max(len(w.hash) - width + 1, 0)
    joined = np.zeros(n, _U)
    for k in range(width):
        joined += w.hash[k : k + n] * _ODD[k]
    joined = mix(joined)
    for lo, hi in zip(w.first[:-1].tolist(), w.first[1:].tolist()):
        if hi - lo >= width:
            yield np.unique(joined[lo : hi - width + 1])
        elif hi > lo:
            yield mix((w.hash[lo:hi] * _ODD[: hi - lo]).sum(keepdims=True) + _ODD[hi - lo])
        else:
            yield joined[:0]


def _least_shared(n, percent: int):
    """Shingles that a set of size n shares at least with any similar one: ceil(n * percent / 100)."""
    return -(-n * percent // 100)


def _pack(docs: DataFrame, width: int, buckets: int) -> DataFrame:
    """Blocks of documents: a row of facts (bucket -1) and one of shingles for each bucket."""

    def pack(batches):
        block, held, size = TaskContext.get().partitionId() << 32, [], 0
        facts = {"doc_id": [], "row_key": []}

        def flush():
            counts = np.array([len(s) for s in held], np.int32)
            tokens = np.concatenate(held)
            bucket = (tokens % _U(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            of = np.repeat(np.arange(len(held), dtype=np.int64), counts)
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            marks = (tokens // _U(buckets)).astype(np.uint32)[order]
            rows = [(-1, b"", counts.tobytes(), None)]
            for b, (lo, hi) in enumerate(zip(ends[:-1], ends[1:])):
                if hi > lo:
                    own = of[order[lo:hi]]  # in rising order; only documents with a shingle here take space
                    first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                    rows.append((b, marks[lo:hi].tobytes(), thin(np.append(first, hi - lo).astype(np.uint32)),
                                 thin(own[first].astype(np.uint32))))
            keys = [int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "big", signed=True)
                    for s in held]
            rest = [None] * (len(rows) - 1)
            return pa.RecordBatch.from_pydict({
                "bucket": pa.array([r[0] for r in rows], pa.int32()), "block": [block] * len(rows),
                "marks": [r[1] for r in rows], "counts": [r[2] for r in rows],
                "docs": pa.array([r[3] for r in rows], pa.binary()),
                "doc_id": pa.array([facts["doc_id"], *rest], pa.list_(pa.int64())),
                "row_key": pa.array([facts["row_key"], *rest], pa.list_(pa.int64())),
                "set_key": pa.array([keys, *rest], pa.list_(pa.int64()))})

        for batch in batches:
            for part in sliced(batch):
                held.extend(shingle_sets(w := Words(part.column("text")), width))
                for name, values in facts.items():
                    values.extend(part.column(name).to_pylist())
                size += len(w.data)
                if size >= BLOCK_BYTES:
                    yield flush()
                    block, size = block + 1, 0
                    for x in (held, *facts.values()):
                        x.clear()
        if held:
            yield flush()

    return docs.mapInArrow(pack, "bucket int, block long, marks binary, counts binary, docs binary,"
                                 " doc_id array<long>, row_key array<long>, set_key array<long>")


def _shared_marks(group: pa.Table) -> pa.Table:
    """Of one bucket: for each block the shingles that more than one document holds.

    Owners are places in the block; ``rank`` grows with the number of holders.
    """
    marks = [np.frombuffer(x, np.uint32) for x in group["marks"].to_pylist()]
    kinds, back, n = np.unique(np.concatenate(marks), return_inverse=True, return_counts=True)
    rank = np.minimum(8 * np.log2(n), 255).astype(np.uint8)[back]
    many = n[back] > 1
    out, at = {"bucket": [], "block": [], "owners": [], "marks": [], "ranks": []}, 0
    for bucket, block, own, counts, docs in zip(group["bucket"].to_pylist(), group["block"].to_pylist(), marks,
                                                group["counts"].to_pylist(), group["docs"].to_pylist()):
        keep = many[at : at + len(own)]
        owners = np.repeat(thick(docs, np.uint32).astype(np.int32), np.diff(thick(counts, np.uint32)).astype(np.int64))
        for name, x in (("bucket", bucket), ("block", block), ("owners", owners[keep].tobytes()),
                        ("marks", own[keep].tobytes()), ("ranks", rank[at : at + len(own)][keep].tobytes())):
            out[name].append(x)
        at += len(own)
    return pa.table(out, schema=pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("owners", pa.binary()),
                                           ("marks", pa.binary()), ("ranks", pa.binary())]))


def _prefixes(percent: int):
    def prefixes(group: pa.Table) -> pa.Table:
        """Of one block: each document's prefix, as far as other documents hold its shingles."""
        rows = group.to_pylist()
        facts = next(r for r in rows if r["bucket"] == -1)
        rows = [r for r in rows if r["bucket"] >= 0]
        size = np.frombuffer(facts["counts"], np.int32).astype(np.int64)
        join = lambda name, kind: np.concatenate(
            [np.zeros(0, kind), *(np.frombuffer(r[name], kind) for r in rows)])
        owner, rank = join("owners", np.int32), join("ranks", np.uint8)
        bucket = np.repeat([r["bucket"] for r in rows], [len(r["ranks"]) for r in rows]).astype(np.int64)
        token = bucket << 32 | join("marks", np.uint32).astype(np.int64)
        shared = np.bincount(owner, minlength=len(size))
        # shingles of the document's own come first and leave this much of the prefix to others
        room = np.maximum(size - _least_shared(size, percent) + 1 - (size - shared), 0) * (size > 0)
        wanted = room[owner] > 0
        owner, rank, token = owner[wanted], rank[wanted], token[wanted]
        order = np.lexsort((token, rank, owner))
        owner, token = owner[order], token[order]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        keep = place < room[owner]
        ends = np.append(0, np.cumsum(np.bincount(owner[keep], minlength=len(size)))).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(token[keep]))
        return pa.table({"doc_id": pa.array(facts["doc_id"], pa.int64()),
                         "row_key": pa.array(facts["row_key"], pa.int64()),
                         "set_key": pa.array(facts["set_key"], pa.int64()), "size": size, "prefix": lists})

    return prefixes


def _families(sets: DataFrame, percent: int) -> DataFrame:
    """(set_key, size, family) of the distinct sets that may be similar to another one."""
    grouped = (sets.where(F.size("prefix") > 0)
               .withColumn("group", F.xxhash64("size", "prefix")))
    level = F.floor(F.log(F.col("size").cast("double")) / -math.log(percent / 100) + 1e-9)
    # sizes within the ratio fall on the same or on neighbouring levels
    held = (grouped.groupBy("group").agg(F.first("size").alias("size"), F.first("prefix").alias("prefix"))
            .select("group", F.explode("prefix").alias("token"), level.alias("level"))
            .select("group", F.explode(F.array(F.xxhash64("token", "level"),
                                               F.xxhash64("token", F.col("level") + 1))).alias("meet")))
    met = held.groupBy("meet").agg(F.min("group").alias("a"), F.max("group").alias("z")).where("a <> z")
    roots = components(held.join(met, "meet").select(F.col("group").alias("b"), "a"))
    return (grouped.select("set_key", "size", "group").distinct()
            .join(roots, F.col("group") == F.col("node"), "left")
            .select("set_key", "size", F.coalesce("root", "group").alias("family")))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, by products of 0/1 matrices over runs of shingles."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    kinds, token, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = n > 1
    column = np.cumsum(shared) - 1
    keep = shared[token]
    owner, column = owner[keep], column[token[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)))
    for lo in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, (lo, lo + 4096))
        ones = np.zeros((len(sets), 4096), np.float32)
        ones[owner[a:b], column[a:b] - lo] = 1
        total += ones @ ones.T
    return total


def _compare(width: int, percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links within each run of rows with the same family and blocks (i, j).

        For every set its number of linked documents and one linked set of
        lower place, its parent, so that parents connect what is linked.
        """
        held, now = [], None

        def links():
            i, j = now[1:]
            sets, size = [h[1] for h in held], np.array([len(h[1]) for h in held])
            both = _overlaps(sets)
            linked = 100 * both >= percent * (size[:, None] + size[None, :] - both)
            np.fill_diagonal(linked, False)
            side, copies = np.array([h[2] for h in held]), np.array([h[3] for h in held])
            if i != j:  # pairs inside a block belong to (i, i)
                counted = linked & (side[:, None] != side[None, :])
            else:
                counted = linked
            links = counted @ copies
            keys = np.array([h[0] for h in held])
            # walk each connected part from its first member
            parent, seen = keys.copy(), np.zeros(len(keys), bool)
            for first in range(len(keys)):
                front = np.array([first]) if not seen[first] else np.zeros(0, int)
                while len(front):
                    seen[front] = True
                    parent[front] = keys[first]
                    front = np.flatnonzero(linked[front].any(0) & ~seen)
            some = linked.any(1)
            return pa.RecordBatch.from_pydict({"set_key": keys[some], "parent": parent[some],
                                               "links": links[some].astype(np.int64)})

        for batch in batches:
            for part in sliced(batch):
                sets = shingle_sets(Words(part.column("text")), width)
                names = ("family", "i", "j", "set_key", "block", "copies")
                for s, f, i, j, key, side, copies in zip(sets, *(part.column(c).to_pylist() for c in names)):
                    if (f, i, j) != now:
                        if len(held) > 1:
                            yield links()
                        held, now = [], (f, i, j)
                    held.append((key, s, side, copies))
        if len(held) > 1:
            yield links()

    return compare


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row for each document: its number of shingles, its links, and the component they form.

    Two documents link when their sets of ``width``-word shingles have
    100 * intersection >= ``percent`` * union. ``docs`` needs doc_id (long) and
    text; both may be null, and other columns are ignored. Returns doc_id,
    row_key (xxhash64 of doc_id and text), n_shingles, n_links, component (a key of
    the component) and component_id, its smallest doc_id. Texts without words
    are components of their own. Repeated rows are documents each.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.xxhash64("doc_id", "text").alias("row_key"))
    total = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    packed = stored(_pack(rows, width, total // BUCKET_BYTES + 8))
    shared = (packed.where("bucket >= 0").select("bucket", "block", "marks", "counts", "docs").groupBy("bucket")
              .applyInArrow(_shared_marks, "bucket int, block long, owners binary, marks binary, ranks binary"))
    none = F.lit(None)
    facts = packed.where("bucket = -1").select(
        "bucket", "block", none.cast("binary").alias("owners"), none.cast("binary").alias("marks"),
        none.cast("binary").alias("ranks"), "counts", "doc_id", "row_key", "set_key")
    sets = stored(facts.unionByName(shared, allowMissingColumns=True).groupBy("block").applyInArrow(
        _prefixes(percent), "doc_id long, row_key long, set_key long, size long, prefix array<long>"))

    distinct = sets.where("size > 0").groupBy("set_key").agg(
        F.min("row_key").alias("one"), F.count(F.lit(1)).alias("copies"))
    family = stored(_families(sets, percent).join(distinct, "set_key"))
    blocks = (family.groupBy("family").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
              .withColumn("blocks", F.ceil(F.col("members") / FAMILY_BLOCK)))
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks"))
    placed = stored(family.join(blocks, "family").withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                      "block", "set_key", "copies", F.col("one").alias("row_key")))
    # repeated rows of one document would bring a set twice
    texts = stored(semi_join(rows.select("row_key", "text"), placed.select("row_key"), "row_key")
                   .dropDuplicates(["row_key"]))
    compared = stored(
        placed.join(texts, "row_key")
        .select("family", "i", "j", "block", "set_key", "copies", "text")
        .repartition("family", "i", "j").sortWithinPartitions("family", "i", "j")
        .mapInArrow(_compare(width, percent), "set_key long, parent long, links long"))
    roots = components(compared.select(F.col("set_key").alias("a"), F.col("parent").alias("b")))
    links = compared.groupBy("set_key").agg(F.sum("links").alias("links"))

    # an empty text gets a key of its own
    own = F.when(F.col("size") > 0, F.coalesce("root", "set_key"))
    known = (sets.drop("prefix").join(links, "set_key", "left").join(distinct.select("set_key", "copies"), "set_key", "left")
             .join(roots, F.col("set_key") == F.col("node"), "left").withColumn("component", own))
    least = known.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return known.join(least, "component", "left").select(
        "doc_id", "row_key", F.col("size").alias("n_shingles"),
        F.coalesce(F.col("links"), F.lit(0)).alias("other_links"), "copies", "component",
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    ).withColumn("n_links", F.col("other_links") + F.coalesce(F.col("copies") - 1, F.lit(0))).drop("other_links", "copies")
