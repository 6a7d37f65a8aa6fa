"""Text cleaning as native Column expressions (no Python UDFs).

Every function maps a Column to a Column and stays inside whole-stage codegen:
regular expressions use Java's Unicode classes (``(?U)``) so tabs and no-break
spaces count as white space, as they do for Python's ``str.strip``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from psephos.functions.vocab import EDUCATION_DEFAULT, EDUCATION_KEYS, PARTY_CODES, STATE_NAMES

# A private-use marker that splits words for initcap; see title_case.
_WORD_BREAK = " "


# All characters that ``(?U)\s`` matches.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200b))) + "\u2028\u2029\u202f\u205f\u3000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space at both ends (``trim`` only removes spaces)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def collapse_ws(c: Column | str) -> Column:
    """Turn every run of Unicode white space into one space."""
    return F.regexp_replace(_col(c), r"(?U)\s+", " ")


def title_case(c: Column | str) -> Column:
    """Upper-case a letter that starts the text or follows a non-letter; lower-case the rest.

    ``initcap`` alone only starts words after a space, so ``o'neil-rao`` would
    stay ``O'neil-rao``. A word break marker is inserted between every
    non-letter (other than a space) and the letter after it, ``initcap`` runs,
    and the markers are removed again: ``a.k. o'neil-rao`` -> ``A.K. O'Neil-Rao``.
    Names of plain letters and spaces, which are most, need no markers.
    """
    c = _col(c)
    marked = F.regexp_replace(c, r"(?<=[^\p{L} ])(?=\p{L})", _WORD_BREAK)
    return F.when(c.rlike(r"^[A-Za-z ]*\z"), F.initcap(c)).otherwise(
        F.replace(F.initcap(marked), F.lit(_WORD_BREAK), F.lit("")))


def clean_result_name(c: Column | str, underscores: bool = True) -> Column:
    """Results-file names: ``_`` to space (optional), strip, title case; inner spacing kept."""
    c = _col(c)
    if underscores:
        c = F.translate(c, "_", " ")
    return title_case(strip_ws(c))


def clean_place_name(c: Column | str) -> Column:
    """Census and affidavit place names: ``_`` to space, collapse white space, strip, title case."""
    return title_case(strip_ws(collapse_ws(F.translate(_col(c), "_", " "))))


def clean_scraped_name(c: Column | str) -> Column:
    """Affidavit candidate names: drop ``&nbsp``, a trailing winner/lost tag, then tidy as a place name."""
    c = F.regexp_replace(_col(c), r"(?i)&nbsp;?", " ")
    c = F.regexp_replace(c, r"(?iU)\s*(winner|lost|deposit lost)\s*$", "")
    return clean_place_name(c)


def normalize_constituency(c: Column | str) -> Column:
    """Affidavit constituency names: a cleaned place name with `` And `` written as `` & ``."""
    return F.replace(clean_place_name(c), F.lit(" And "), F.lit(" & "))


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    literal = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(literal, key), key)


def canonical_party(c: Column | str) -> Column:
    """Strip white space, then map known spellings (case-sensitive) to a party code."""
    return _lookup(PARTY_CODES, strip_ws(c))


def canonical_state(c: Column | str) -> Column:
    """Map an already cleaned, title-cased state name to its canonical name."""
    return _lookup(STATE_NAMES, _col(c))


def parse_yes_no(c: Column | str) -> Column:
    """Exact yes/no tokens to a boolean; anything else (padding included) is null."""
    c = _col(c)
    return (F.when(c.isin("yes", "Yes", "YES", "1", "True"), F.lit(True))
            .when(c.isin("no", "No", "NO", "0", "False"), F.lit(False)))


def parse_true_false(c: Column | str) -> Column:
    """``'True'`` and ``'False'`` to a boolean; anything else is null."""
    c = _col(c)
    return F.when(c == "True", F.lit(True)).when(c == "False", F.lit(False))


def bucket_education(c: Column | str) -> Column:
    """First education key found in the stripped, lower-cased text picks the bucket."""
    text = F.lower(strip_ws(c))
    expr = None
    for key, bucket in EDUCATION_KEYS:
        cond = text.contains(key)
        expr = F.when(cond, F.lit(bucket)) if expr is None else expr.when(cond, F.lit(bucket))
    return expr.otherwise(F.lit(EDUCATION_DEFAULT))
