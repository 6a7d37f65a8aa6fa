"""Connected components of an edge list, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from psephos.llm.tables import stored


def _star(edges: DataFrame) -> DataFrame:
    """Link each node's neighbours, and the node, to the least of them; (high, low) distinct."""
    least = edges.groupBy("high").agg(F.min("low").alias("_least"))
    moved = edges.join(least, "high").select(
        F.explode(F.array(F.struct(F.col("high").alias("n"), F.col("_least").alias("m")),
                          F.struct(F.col("low").alias("n"), F.col("_least").alias("m")))).alias("e"))
    return (moved.where("e.n > e.m").select(F.col("e.n").alias("high"), F.col("e.m").alias("low"))
            .distinct())


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b: long) but the roots, the least of each component.

    Nulls, loops and repeated edges are allowed and change nothing. Each round
    is written to the shared folder; the number of rounds grows with the
    logarithm of a component's width, not with its size.
    """
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("high"),
                                              F.least("a", "b").alias("low")).distinct())
    state = None
    while True:
        before, state = state, now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            return now.select(F.col("high").alias("node"), F.col("low").alias("root"))
        turned = now.select(F.col("low").alias("high"), F.col("high").alias("low"))
        least = (now.union(turned).groupBy("high").agg(F.min("low").alias("_m"))
                 .select(F.col("high").alias("_n"), F.least("high", "_m").alias("_m")))
        # every node hands the neighbours above it to the least node it knows
        up = (now.join(least, F.col("low") == F.col("_n"))
              .select("high", F.col("_m").alias("low")).distinct())
        now = stored(_star(up))
