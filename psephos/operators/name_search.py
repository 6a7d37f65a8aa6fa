"""An index of names by trigram, so that a search for a plain word reads only the ranges that hold it.

The index has one row for each trigram of each name and range of the explorer
table. Every name that holds a word also holds the word's trigrams, so the rows
of one trigram are enough to find all ranges with matches.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from psephos.operators.analytics import search_results

NAMES = ("candidate_name", "constituency_name")
_PLAIN = re.compile(r"[A-Za-z0-9 ]{3,}")  # no sign of a regular expression


def _folded(name: Column) -> Column:
    """One spelling for all that matches when case is ignored, also for the long s and the dotted or dotless i."""
    return F.translate(F.lower(name), "\u017f\u0131\u0307", "si")


def trigram_index(ranges: DataFrame) -> DataFrame:
    """(trigram, name, range_no) of the names in a table of ranges, in order of trigrams.

    Names shorter than three characters have no trigram, and null names no row.
    """
    names = (ranges.select("range_no", F.explode(F.array(*NAMES)).alias("name"))
             .select("range_no", _folded(F.col("name")).alias("name")).where(F.length("name") >= 3).distinct())
    trigrams = F.transform(F.sequence(F.lit(1), F.length("name") - 2), lambda i: F.substring("name", i, F.lit(3)))
    return (names.select(F.explode(F.array_distinct(trigrams)).alias("trigram"), "name", "range_no")
            .repartitionByRange("trigram", "name").sortWithinPartitions("trigram"))


def search_names(ranges: DataFrame, index: DataFrame, search: str | None = None) -> DataFrame:
    """The rows that :func:`analytics.search_results` finds, from the ranges that can hold any.

    ``index`` is the stored :func:`trigram_index` of ``ranges``. Only plain words of
    three letters, digits or spaces and more use it; other patterns read all ranges.
    """
    if search and _PLAIN.fullmatch(search):
        word = search.lower()
        held = index.where((F.col("trigram") == word[:3]) & F.col("name").contains(word)).select("range_no").distinct()
        ranges = ranges.where(F.col("range_no").isin([r["range_no"] for r in held.collect()]))
    return search_results(ranges, search)
