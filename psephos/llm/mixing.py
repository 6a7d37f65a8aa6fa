"""Mix sources to target weights by repeating and thinning documents.

Each source gets a target size; its documents are taken at the rate target
size / own size: ``floor(rate)`` whole copies and one more with the
probability of the fraction, decided by a seeded hash of the document. Of a
few seeds each source uses the one whose draws come nearest to its target,
which matters where a few long documents make up a source. Reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from psephos.llm.tables import beside, stored

MAX_REPEATS = 3.0
SEEDS = 32


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and 0x09-0x0D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Add ``weight``: the weights repeat along the sources by code point, null last.

    ``sources`` has a row for each source, which one task numbers.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(cycle, place % len(weights)))


def source_targets(sources: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target``: shares of the total size by ``weight``, at most ``max_repeats`` sizes.

    What a capped source leaves is shared again by weight until none is above
    its cap. Sources sorted by cap / weight fill in that order, so the final
    level is found with running sums. ``sources`` (source, source_size, weight)
    has a row for each source, which one task holds. Sources of size 0 get 0.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    order = Window.orderBy(F.col("_full"), F.col("source").asc_nulls_first())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (sources
            .withColumn("_full", cap / F.col("weight"))
            .withColumn("_left", F.sum("source_size").over(everything)
                        - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
            .withColumn("_weights", F.sum("weight").over(everything)
                        - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
            # capping every source before this one puts the others at this level; the level
            # rises as long as the next source has to be capped too, so the highest is final
            .withColumn("_level", F.max(F.col("_left") / F.col("_weights")).over(everything))
            .withColumn("target", F.least(cap, F.col("_level") * F.col("weight")))
            .drop("_full", "_left", "_weights", "_level"))


def _draw(key: Column, seed: Column | int) -> Column:
    """A number from 0 to below 1 that depends on the document's key and the seed alone."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.pmod(F.xxhash64(key, seed), F.lit(1 << 30)) / (1 << 30)


def _nearest_seed(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``_whole`` and ``_part`` of each source's rate and its best ``_seed``."""
    part = F.col("_rate") - F.floor("_rate")
    rated = targets.withColumn("_part", part).withColumn("_whole", F.floor("_rate").cast("int"))
    extra = [F.sum(F.when(_draw(F.col("_key"), k) < F.col("_part"), F.col("_size")).otherwise(0))
             .alias(f"_{k}") for k in range(SEEDS)]
    drawn = (sizes.join(rated, F.col("source").eqNullSafe(F.col("_source")))
             .groupBy("_source", "_source_size", "_target", "_whole", "_part").agg(*extra))
    wanted = F.col("_target") - F.col("_whole") * F.col("_source_size")
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"_{k}") - wanted), F.lit(k).alias("seed"))
                                 for k in range(SEEDS)]))
    return drawn.withColumn("_seed", best["seed"]).drop(*[f"_{k}" for k in range(SEEDS)])


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0),
             max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``_size`` (words), ``_source_size``, ``_target`` and ``_copies`` to each document.

    ``docs`` needs doc_id, text and source; any may be null, and other columns
    stay. Null is a source of its own. A source without words has target 0 and
    gives no copies. Identical rows share one decision. An empty table gives an
    empty table.
    """
    key = F.xxhash64("doc_id", "text")
    sizes = stored(docs.select("source", word_count(F.col("text")).alias("_size"), key.alias("_key")))
    sources = sizes.groupBy("source").agg(F.sum("_size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.least(
        F.col("target") / F.col("source_size"), F.lit(float(max_repeats)))).otherwise(F.lit(0.0))
    targets = source_targets(cycled_weights(sources, weights), max_repeats).select(
        F.col("source").alias("_source"), F.col("source_size").alias("_source_size"),
        F.col("target").alias("_target"), rate.alias("_rate"))
    # stored, so that the planner knows its size when it joins whole documents with it
    plan = stored(_nearest_seed(sizes, targets))
    more = (_draw(key, F.col("_seed")) < F.col("_part")).cast("int")
    return (docs.join(plan, docs["source"].eqNullSafe(plan["_source"]), "left")
            .withColumn("_size", word_count(F.col("text")))
            .withColumn("_copies", F.col("_whole") + more)
            .drop("_source", "_whole", "_part", "_seed"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0),
        max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: every document as many times as :func:`plan_mix` says, same columns."""
    return beside(docs, lambda rows: plan_mix(rows, weights, max_repeats).where("_copies > 0").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))))


def mixture_report(docs: DataFrame) -> DataFrame:
    """For each document its size, its source's size and target, and the words the mix takes."""
    return plan_mix(docs.select("doc_id", "text", "source")).select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"), (F.col("_size") * F.col("_copies")).alias("taken"),
        F.col("_copies").alias("copies"))
