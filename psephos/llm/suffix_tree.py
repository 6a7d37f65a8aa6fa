"""A probabilistic suffix tree over words, and text scores from its longest suffix states.

A context is a run of words. Next words that follow it ``LEAST`` times or more
are told one by one; all others are left to the context's suffix, and so is one
occurrence for each told word. A context becomes a state when it tells its next
words better than its longest suffix state does. The tree grows by one word of
context at a time. Contexts that fail are extended too while a longer one may
tell more. A word's probability is the one in the longest state that ends the
text so far.

States and their next words are rows of tables, keyed by hashes. An entry holds
what it adds to the logarithm of the probability, so that a text's score is the
sum of its entries. Tasks hold the most frequent entries; the others are joined.
Filters of what is told keep all that occurs less often from being shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from psephos.llm.repeated_passages import thick, thin
from psephos.llm.tables import discard, stored
from psephos.llm.words import Counts, Words, mix, sliced

FREQUENT = 1 << 20  # entries that every task holds: at least this share of all tokens
FILTER_BITS = 29  # of a filter, at most; a full one lets more rows pass to the joins, which decide
PART_BITS = 20  # of a filter, for each row that is gathered
LEAST = 3  # occurrences of a next word that a context tells
PROGRESS = 1e-4  # nats for each token of the corpus that the states of a useful length add up to
PATIENCE = 2  # lengths in a row without such progress after which the tree is complete
_U = np.uint64
START, END = _U(0x5851F42D4C957F2D), _U(0x14057B7EF767814F)
_LONGER, _NEXT = _U(0xD1342543DE82EF95), _U(0xAF251AF3B0F025B5)


class Filter:
    """A bitmap of hashed keys. It has a bounded size and may let other keys pass, but misses none."""

    def __init__(self, tokens: int):
        self.size = 1 << min(max(tokens.bit_length() + 1, 15), FILTER_BITS)
        self.bits = np.zeros(self.size >> 3, np.uint8)

    def add(self, keys: DataFrame) -> None:
        """Add the column ``key``."""
        place = F.col("key").bitwiseAND(self.size - 1)
        self._set(keys.groupBy(F.shiftright(place, 15).alias("part")).agg(
            F.bitmap_construct_agg(place.bitwiseAND(32767)).alias("bits")), 15)

    def add_repeated(self, texts: DataFrame) -> None:
        """Add all pairs of neighbouring words that occur ``LEAST`` times or more."""
        wide = min(self.size.bit_length() - 1, PART_BITS)
        self._set(texts.mapInArrow(_pair_places(self.size, wide), "part long, places binary")
                  .groupBy("part").applyInArrow(_repeated(wide), "part long, bits binary"), wide)

    def _set(self, parts: DataFrame, wide: int) -> None:
        found, span = parts.toArrow(), 1 << wide - 3
        for part, bits in zip(found["part"].to_pylist(), found["bits"].to_pylist()):
            self.bits[part * span : (part + 1) * span] |= np.frombuffer(bits, np.uint8)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        place = keys & _U(self.size - 1)
        return (self.bits[place >> _U(3)] >> (place & _U(7)).astype(np.uint8) & 1).astype(bool)


class Stream:
    """The symbols of some texts: a start, the words, and an end for each."""

    def __init__(self, w: Words):
        size = w.count + 2
        first = np.cumsum(size) - size
        self.text = np.repeat(np.arange(len(size)), size)
        self.place = np.arange(len(self.text)) - first[self.text]
        self.symbol = np.empty(len(self.text), _U)
        self.symbol[np.arange(len(w.hash)) + 2 * w.text_of + 1] = w.hash
        self.symbol[first], self.symbol[first + size - 1] = START, END

    def longer(self, context: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
        """Keys of the contexts of ``length`` symbols before ``at``, from those one shorter."""
        return mix((context + _U(length)) * _LONGER + self.symbol[at - length])

    def moves(self, context: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Keys of the contexts with their next symbols."""
        return mix(context * _NEXT + self.symbol[at])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, n) of words and ends."""
    counts = Counts()

    def table(key, n):
        return pa.RecordBatch.from_pydict({"key": key.view(np.int64), "n": n.astype(np.int64)})

    for batch in batches:
        for part in sliced(batch):
            symbols = Stream(Words(part.column("text"))).symbol
            for x in counts.add(symbols[symbols != START]):
                yield table(*x)
    for x in counts.rest():
        yield table(*x)


def _pair_places(size: int, wide: int):
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Places of pairs of words in a filter of ``size`` bits, in parts of 2**wide."""
        counts = Counts()

        def parts(place, n):
            place = np.repeat(place, np.minimum(n, LEAST))
            cuts = np.searchsorted(place, np.arange(0, size + 1, 1 << wide).astype(_U))
            some = np.flatnonzero(np.diff(cuts))
            return pa.RecordBatch.from_pydict({"part": pa.array(some, pa.int64()), "places": pa.array(
                [thin((place[cuts[i] : cuts[i + 1]] & _U((1 << wide) - 1)).astype(np.uint32)) for i in some], pa.binary())})

        for batch in batches:
            for part in sliced(batch):
                s = Stream(Words(part.column("text")))
                at = np.flatnonzero(s.place)
                pairs = s.moves(s.longer(np.zeros(len(at), _U), at, 1), at)
                for x in counts.add(pairs & _U(size - 1)):
                    yield parts(*x)
        for x in counts.rest():
            yield parts(*x)

    return places


def _repeated(wide: int):
    def repeated(group: pa.Table) -> pa.Table:
        """Of one part: the places that come ``LEAST`` times or more, as bits."""
        seen = np.zeros(1 << wide, np.uint8)
        for data in group["places"]:
            places, n = np.unique(thick(data.as_py(), np.uint32), return_counts=True)
            seen[places] = np.minimum(seen[places] + n, LEAST)
        return pa.table({"part": group["part"][:1], "bits": [np.packbits(seen >= LEAST, bitorder="little").tobytes()]})

    return repeated


def _context_counts(length: int, shared):
    """Counts of contexts of ``length`` words and of next words that they may tell.

    The shared filter holds the shorter contexts that are extended and the next
    words told so far; for the first length, the frequent pairs of words. The
    count of a context itself has no other keys.
    """

    def table(key, n, context, shorter, whole):
        return pa.RecordBatch.from_arrays(
            [pa.array(key.view(np.int64)), pa.array(context.view(np.int64), mask=whole),
             pa.array(shorter.view(np.int64), mask=whole), pa.array(n.astype(np.int64))],
            names=["key", "context", "shorter", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, known = Counts(), shared.value
        for batch in batches:
            for part in sliced(batch):
                s = Stream(Words(part.column("text")))
                at = np.flatnonzero(s.place)
                context, move, told = np.zeros(len(at), _U), s.symbol[at], np.ones(len(at), bool)
                frequent = np.ones(len(s.symbol), bool)  # may the context and symbol here be a context in turn?
                for k in range(1, length + 1):
                    if k > 1:
                        here = (s.place[at] >= k) & frequent[at - 1]
                        frequent[at[~here]] = False
                        here &= known.may_hold(context)
                        at, context, move, told = at[here], context[here], move[here], told[here]
                    shorter, context = move, s.longer(context, at, k)
                    move = s.moves(context, at)
                    if k < length or k == 1:
                        told = told & known.may_hold(move)
                        frequent[at] = told
                keys = np.concatenate([context, move[told]])
                for x in counts.add(keys, np.concatenate([context, context[told]]),
                                    np.concatenate([context, shorter[told]]), np.arange(len(keys)) < len(context)):
                    yield table(*x)
        for x in counts.rest():
            yield table(*x)

    return count


def learn(train: DataFrame, evidence: float = 1.0) -> tuple[list[DataFrame], int, int, int, Filter]:
    """Learn the suffix tree of the ``text`` column of ``train``.

    Returns (tables of entries, length of the longest state, N, V, a filter of the
    contexts with longer ones). Entries are key, n, value (log10) and word: whether
    the entry is a word by itself, whose value is that of n + 0.5. ``evidence``:
    nats by which a state must beat its suffix, for each next word it tells, when
    every occurrence is predicted from the others.
    """
    spark = train.sparkSession
    texts = train.select("text")
    words = stored(texts.mapInArrow(_word_counts, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    entries = [words.select("key", "n", F.log10(F.col("n") + 0.5).alias("value"), F.lit(True).alias("word"))]
    past = []  # tables that the present length reads for the last time
    known = words.select("key", F.log((F.col("n") + 0.5) / (total + 0.5 * (distinct + 1))).alias("logp"))
    extended, held = Filter(int(total)), Filter(int(total))
    length = longest = useful = 0
    held.add_repeated(texts)
    while True:
        length += 1
        shared = spark.sparkContext.broadcast(held)
        counted = stored(
            texts.mapInArrow(_context_counts(length, shared), "key long, context long, shorter long, n long")
            .groupBy("key").agg(F.first("context").alias("context"), F.first("shorter").alias("shorter"),
                                F.sum("n").alias("n")).where(F.col("n") >= LEAST))
        shared.unpersist()
        told = counted.where("shorter is not null")
        n, p, kinds, untold = F.col("n"), F.exp("logp"), F.col("kinds"), F.col("all") - F.col("told")
        left, whole = untold + kinds, F.col("all") + kinds  # what goes to the suffix, of what
        contexts = (counted.where("shorter is null").select(F.col("key").alias("context"), F.col("n").alias("all"))
                    .join(told.groupBy("context").agg(F.sum("n").alias("told"), F.count(F.lit(1)).alias("kinds")), "context"))
        # what the other occurrences of the context say of this one; one fewer may leave a next word untold
        others = F.when(n > LEAST, (n - 1 + left * p) / (whole - 1)).otherwise((left + LEAST - 2) * p / (whole - 2))
        rated = stored(
            told.join(contexts, "context").join(known.withColumnRenamed("key", "shorter"), "shorter")
            .select("key", "context", "n", "all", "told", "kinds", F.log((n + left * p) / whole).alias("longer"),
                    "logp", (n * (F.log(others) - F.col("logp"))).alias("gain")))
        for table in [counted, *past]:
            discard(table)
        spark.sparkContext._jvm.System.gc()  # Spark removes shuffled data only once its objects are collected
        rest = F.when(untold > 0, untold * F.log((left - 1) / (whole - 1))).otherwise(0.0)
        fates = stored(rated.groupBy("context").agg(*(F.first(c).alias(c) for c in ("all", "told", "kinds")),
                                                    F.sum("gain").alias("gain"))
                       .withColumn("gain", F.col("gain") + rest)
                       .select("context", F.col("all").alias("n"), F.log(left / whole).alias("left"), "gain",
                               (F.col("gain") >= evidence * kinds).alias("state"),
                               ((kinds > 1) | (untold > 0)).alias("open")))
        states, going, gain = fates.agg(F.count_if("state"), F.count_if("open"),
                                        F.sum(F.when(F.col("state"), F.col("gain")))).first()
        if (gain or 0) >= PROGRESS * total:
            useful = length
        if states:
            longest = length
            ten = F.lit(float(np.log(10)))
            kept = fates.where("state")
            contexts = kept.select(F.col("context").alias("key"), "n", (F.col("left") / ten).alias("value"))
            moves = rated.join(kept.select("context", "left"), "context").select(
                "key", "n", ((F.col("longer") - F.col("logp") - F.col("left")) / ten).alias("value"))
            # stored, as scoring reads all entries more than once
            entries.append(stored(contexts.unionByName(moves).withColumn("word", F.lit(False))))
        past = [rated, fates]
        if not going or length - useful >= PATIENCE:
            for table in past:
                discard(table)
            return entries, longest, int(total), int(distinct), extended
        if length == 1:
            held = Filter(int(total))
        more = fates.where("open").select(F.col("context").alias("key"))
        extended.add(more)
        held.add(more.union(rated.select("key")))
        known = rated.join(fates.select("context", "state"), "context").select(
            "key", F.when(F.col("state"), F.col("longer")).otherwise(F.col("logp")).alias("logp"))


def score(docs: DataFrame, train: DataFrame) -> DataFrame:
    """Score every text of ``docs`` with a model learnt from ``train`` (both with ``text``).

    Keeps the columns of ``docs`` other than the text and adds n_tokens (words
    and one end), n_known (seen in training), train_tokens, base_score (log10
    probability under smoothed word frequencies) and score (under the suffix
    tree). Null and empty texts hold one end token. Repeated rows are scored
    each for itself.
    """
    tables, longest, total, distinct, extended = learn(train)
    entries = tables[0]
    for table in tables[1:]:
        entries = entries.unionByName(table)
    frequent = F.col("n") * FREQUENT >= F.lit(total)
    top = entries.where(frequent).select("key", "value").toArrow()
    keys = top["key"].to_numpy().view(_U)
    order = np.argsort(keys)
    others = entries.where(~frequent).select("key", "value", "word")
    present = Filter(total)
    present.add(entries)
    shared = docs.sparkSession.sparkContext.broadcast((keys[order], top["value"].to_numpy()[order], present, extended))
    results = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    kept = [c for c in docs.columns if c != "text" and c not in results]
    rated_schema = docs.select("text", *kept).withColumns({
        "_row": F.lit(0).cast("long"), "_tokens": F.lit(0).cast("long"),
        "_seen": F.lit(0).cast("long"), "_base": F.lit(0.0), "_tree": F.lit(0.0),
        "_rare": F.array().cast("array<long>")}).drop("text").schema

    def rate(batches):
        keys, values, present, extended = shared.value

        def look_up(asked):
            """Values (0: none), which keys have one, and which others may be among the rare ones."""
            value, found, maybe = np.zeros(len(asked)), np.zeros(len(asked), bool), present.may_hold(asked)
            if len(keys):
                some = np.flatnonzero(maybe)
                i = np.minimum(np.searchsorted(keys, asked[some]), len(keys) - 1)
                hit = keys[i] == asked[some]
                value[some[hit]], found[some[hit]], maybe[some[hit]] = values[i[hit]], True, False
            return value, found, maybe

        for batch in batches:
            for part in sliced(batch):
                w = Words(part.column("text"))
                s, docs = Stream(w), len(w.count)
                at = np.flatnonzero(s.place)
                value, found, maybe = look_up(s.symbol[at])
                base = np.bincount(s.text[at], value, docs)
                seen = np.bincount(s.text[at[found]], minlength=docs)
                tree = base.copy()
                asked, of = [s.symbol[at[maybe]]], [s.text[at[maybe]]]
                context = np.zeros(len(at), _U)
                for k in range(1, longest + 1):
                    keep = s.place[at] >= k
                    if k > 1:
                        keep &= extended.may_hold(context)
                    at = at[keep]
                    context = s.longer(context[keep], at, k)
                    value, found, maybe = look_up(context)
                    asked.append(context[maybe])
                    of.append(s.text[at[maybe]])
                    state = found | maybe
                    ends = at[state]
                    move = s.moves(context[state], ends)
                    more, _, maybe = look_up(move)
                    tree += np.bincount(s.text[ends], value[state] + more, docs)
                    asked.append(move[maybe])
                    of.append(s.text[ends[maybe]])
                asked, of = np.concatenate(asked), np.concatenate(of)
                offsets = np.append(0, np.cumsum(np.bincount(of, minlength=docs)))
                joined = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)),
                                                  pa.array(asked[np.argsort(of, kind="stable")].view(np.int64)))
                columns = [*(part.column(c) for c in [*kept, "_row"]), pa.array(w.count + 1), pa.array(seen),
                           pa.array(base), pa.array(tree), joined]
                yield pa.RecordBatch.from_arrays(columns, names=rated_schema.names)

    rated = stored(docs.withColumn("_row", F.monotonically_increasing_id())
                   .select("text", *kept, "_row").mapInArrow(rate, rated_schema))
    tail = (rated.select("_row", F.explode("_rare").alias("key")).join(others, "key")
            .groupBy("_row").agg(F.sum("value").alias("_all"), F.sum(F.when(F.col("word"), F.col("value"))).alias("_words"),
                                 F.count_if("word").alias("_found")))
    log_total = float(np.log10(total + 0.5 * (distinct + 1)))
    known = F.col("_seen") + F.coalesce("_found", F.lit(0))
    # words that were never seen count as half a one
    rest = (F.col("_tokens") - known) * float(np.log10(0.5)) - F.col("_tokens") * log_total
    return rated.drop("_rare").join(tail, "_row", "left").select(
        *kept, F.col("_tokens").alias("n_tokens"), known.alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("_base") + F.coalesce("_words", F.lit(0.0)) + rest).alias("base_score"),
        (F.col("_tree") + F.coalesce("_all", F.lit(0.0)) + rest).alias("score"))
