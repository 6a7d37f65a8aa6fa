"""Chat logs to training text: fold each conversation's events, then render its turns.

A message arrives as events in order of ``seq``: ``delta`` adds text, ``edit``
and ``regenerate`` start the message anew with theirs. Its place is that of its
first event. A turn is rendered as ``<s>[INST]role[/INST]text</s>``; where a
role or text holds one of these strings, a backslash goes behind the string's
first character (and one more where backslashes stand there already), so no
control string comes from a text and every text can be read back. Everything
is built of SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL = r"(/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """The text with its control strings broken up."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text as it was before :func:`escape`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def fold(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, place, role, text) of a log (conv_id, message, seq, role, kind, text).

    Null texts add nothing, unknown and null kinds count as deltas, and events
    with equal ``seq`` follow kind and text. A message's role is that of its
    first event. Messages are folded before conversations are gathered, so a
    long conversation reaches its task without what was superseded.
    """
    restarts = F.coalesce(F.col("kind").isin("edit", "regenerate"), F.lit(False))
    event = F.struct("seq", restarts.alias("restarts"), F.coalesce("text", F.lit("")).alias("text"), "role")
    log = F.array_sort(F.collect_list(event))
    start = F.greatest(F.array_max(F.transform("log", lambda e, i: F.when(e["restarts"], i + 1))), F.lit(1))
    return (events.groupBy("conv_id", "message").agg(log.alias("log"))
            .select("conv_id", F.col("log")[0]["seq"].alias("place"), F.col("log")[0]["role"].alias("role"),
                    F.array_join(F.transform(F.slice("log", start, F.size("log")), lambda e: e["text"]), "")
                    .alias("text")))


def render(messages: DataFrame, learnt: str = "assistant") -> DataFrame:
    """One row for each conversation: conv_id, ``pieces`` and ``formatted``, their concatenation.

    A piece has a ``text`` and ``loss``: whether a model learns to write it.
    These are the texts of role ``learnt``. A null role renders as empty.
    """
    turn = F.struct("place", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def pieces(t: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit("<s>[INST]"), escape(t["role"]), F.lit("[/INST]")).alias("text"),
                     F.lit(False).alias("loss")),
            F.struct(escape(t["text"]).alias("text"), (t["role"] == learnt).alias("loss")),
            F.struct(F.lit("</s>").alias("text"), F.lit(False).alias("loss")))

    return (messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.flatten(F.transform("turns", pieces)).alias("pieces"))
            .withColumn("formatted", F.array_join("pieces.text", "")))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a rendered conversation."""
    parts = F.split(formatted, "</s>")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, 10, 1 << 30), "[/INST]", 1)).alias("role"),
        unescape(F.regexp_replace(p, r"^(?s).*?\[/INST\]", "")).alias("text")))


def read_learnt(pieces: Column) -> Column:
    """All text under the loss mask, as it was before rendering."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")
