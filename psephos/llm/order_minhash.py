"""Order MinHash fingerprints: signatures of a text that follow its edit distance.

The items are runs of words (k-mers), numbered by occurrence, so that a repeated
one is an item each time. Hashes of k-mer and number deal them to slots; each slot selects its least items, keeps their order in the text and
hashes them as a tuple. Moving text about changes tuples that a plain MinHash
would keep. Everything is built of SQL functions over one text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOTS = 64
WORDS = 2  # words in a k-mer
_PLACE = 32  # low bits of an item hold its place in the text


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def signature(text: Column, slots: int = SLOTS, words: int = WORDS) -> Column:
    """The fingerprint of a text as an array of longs, one for each slot that has items.

    Null and empty texts, and those of white space alone, have an empty array.
    Texts of fewer than ``words`` words have one item. White space and case
    count as edits only where they change words.
    """
    def items(parts: Column) -> Column:
        last = F.greatest(F.size(parts) - words, F.lit(0))
        # the hash leads, the place follows: sorted, equal k-mers lie in the order of their occurrence
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.shiftleft(
            F.xxhash64(*[F.get(parts, i + k) for k in range(words)]), _PLACE) + i)

    def numbered(kmers: Column) -> Column:
        """Items whose hash covers the k-mer and how often it came before, from sorted k-mers."""
        def of_runs(starts: Column) -> Column:
            return F.flatten(F.transform(starts, lambda start, run: F.transform(
                F.sequence(start, F.coalesce(F.get(starts, run + 1), F.size(kmers)) - 1),
                lambda i: F.shiftleft(F.xxhash64(F.shiftright(F.get(kmers, i), _PLACE), i - start), _PLACE)
                + F.get(kmers, i).bitwiseAND(_MASK))))

        places = F.sequence(F.lit(0), F.size(kmers) - 1)
        return _let(F.filter(places, lambda i: (i == 0) | (
            F.shiftright(F.get(kmers, F.greatest(i - 1, F.lit(0))), _PLACE) != F.shiftright(F.get(kmers, i), _PLACE))), of_runs)

    def tuples(least: Column) -> Column:
        def of_slot(x: Column, i: Column) -> Column:
            after = F.get(least, i + 1)
            paired = after.isNotNull() & (_slot(after, slots) == _slot(x, slots))
            a, b = F.shiftright(x, _PLACE), F.shiftright(after, _PLACE)
            order = F.when(x.bitwiseAND(_MASK) < after.bitwiseAND(_MASK), 1).otherwise(0)
            return F.when(paired, _slot(x, slots) + F.shiftleft(F.shiftright(F.xxhash64(a, b, order), 16), 8)).otherwise(
                _slot(x, slots) + F.shiftleft(F.shiftright(F.xxhash64(a), 16), 8))

        return F.filter(F.transform(least, lambda x, i: F.when(
            (i == 0) | (_slot(F.get(least, i - 1), slots) != _slot(x, slots)), of_slot(x, i))),
            lambda x: x.isNotNull())

    parts = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda p: p != "")
    found = _let(parts, lambda p: F.when(F.size(p) > 0, _let(
        F.array_sort(items(p)), lambda kmers: _let(F.array_sort(numbered(kmers)), tuples))))
    return F.coalesce(found, F.array().cast("array<long>"))


_MASK = (1 << _PLACE) - 1


def _slot(item: Column, slots: int) -> Column:
    """The slot of an item: the high bits of its hash, so that sorted items lie by slot."""
    return F.shiftright(item, 64 - (slots - 1).bit_length()) + slots // 2


def as_text(signature: Column) -> Column:
    """A signature as hexadecimal numbers with spaces between."""
    return F.array_join(F.transform(signature, lambda x: F.lower(F.hex(x))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of slots on which two signatures agree, of those that either has; 1 for two empty ones."""
    same = F.size(F.array_intersect(a, b))
    slots = F.size(F.array_distinct(F.transform(F.concat(a, b), lambda x: x.bitwiseAND(255))))
    return F.when(slots == 0, 1.0).otherwise(same / slots)
