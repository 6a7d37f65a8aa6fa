"""Number parsing and rounding as native Column expressions.

Raw files carry numbers as text. Parsing is strict: a regular expression
decides what is a number before any cast, because Spark's casts also accept
forms such as ``12d``, ``NaN`` or ``1.5`` for an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from psephos.functions.text import WHITE_SPACE, _col, strip_ws
from psephos.functions.vocab import NULL_TOKENS

_PLAIN_DECIMAL = r"(?U)^\s*[+-]?\d+(\.\d+)?\s*$"
# Most numbers are of this form, which is quick to match and which casts read as it stands.
_DIGITS = r"^[0-9]+\z"
_DIGITS_AND_POINT = r"^[0-9]+(\.[0-9]+)?\z"
_INTEGER = r"(?U)^\s*[+-]?\d+\s*$"
# What Python's float() reads, less underscores and inf/nan (never finite money).
_PY_FLOAT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Corrected money rule, applied to lower-cased text without commas or white space.
_MONEY = r"^(?:rs\.?)?(\d+(?:\.\d+)?|\.\d+)(crore|cr|lakh|lac)?s?\+?$"


def null_tokens(c: Column | str) -> Column:
    """Text equal to one of the missing-value tokens becomes null; other text is unchanged."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def decimal_int(c: Column | str, dtype: str = "bigint") -> Column:
    """Plain decimal text truncated toward zero (``'123.0'`` -> 123, ``'-3.7'`` -> -3); else null."""
    c = _col(c)
    whole = F.regexp_extract(c, r"(?U)^\s*([+-]?\d+)", 1)
    return F.when(c.rlike(_DIGITS), c.try_cast(dtype)).when(c.rlike(_PLAIN_DECIMAL), whole.try_cast(dtype))


def decimal_double(c: Column | str) -> Column:
    """Plain decimal text as a double; ``'12,345'``, ``'inf'`` or ``'abc'`` give null."""
    c = _col(c)
    return (F.when(c.rlike(_DIGITS_AND_POINT), c.try_cast("double"))
            .when(c.rlike(_PLAIN_DECIMAL), strip_ws(c).try_cast("double")))


def integer_text(c: Column | str, dtype: str = "bigint") -> Column:
    """Integer text (optional sign, digits) to an integer; anything else is null."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER), strip_ws(c).try_cast(dtype))


def money_amount(c: Column | str) -> Column:
    """Rupee text to whole rupees by the corrected rule.

    Lower-case, cut at the first ``~``, remove commas and white space, drop a
    leading ``rs`` or ``rs.``; what is left must be a decimal number with an
    optional unit (crore or cr = 10^7, lakh or lac = 10^5), optional ``s`` and
    ``+``. The product is exact and truncated; one beyond 64 bits is null. ``'1.5 Crore'`` gives
    15,000,000 and ``'Rs 1,23,45,678 ~ 1 Crore+'`` gives 12,345,678.
    """
    t = F.substring_index(F.lower(_col(c)), "~", 1)
    t = F.translate(t, "," + WHITE_SPACE, "")
    number = F.regexp_extract(t, _MONEY, 1)
    unit = F.regexp_extract(t, _MONEY, 2)
    places = F.when(unit.isin("crore", "cr"), 7).when(unit.isin("lakh", "lac"), 5).otherwise(0)
    # moving the decimal point in the text is exact, however long the number is
    fraction = F.rpad(F.regexp_extract(number, r"\.(\d*)", 1), places, F.lit("0"))
    amount = F.concat(F.lit("0"), F.regexp_extract(number, r"^(\d*)", 1), fraction).try_cast("bigint")
    return F.when(t.rlike(_MONEY), amount)


def _py_float(c: Column) -> Column:
    s = strip_ws(c)
    return F.when(s.rlike(_PY_FLOAT), s.try_cast("double"))


def _finite_trunc(x: Column) -> Column:
    return F.when(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), x.try_cast("bigint"))


def money_amount_legacy(c: Column | str) -> Column:
    """Rupee text to an integer by the legacy rule (kept to compare old loads).

    Remove commas and ASCII spaces; if the lower-cased text contains ``cr``,
    delete ``crore``, ``cr``, ``rs`` and ``.`` and read a number times 10^7;
    failing that, for ``lakh`` or ``lac`` likewise times 10^5; failing that,
    delete ``Rs`` and ``rs`` and read a number. The decimal point is deleted,
    so ``'1.5 Crore'`` gives 150,000,000 and ``'Rs. 500'`` gives 0.
    """
    s = F.regexp_replace(strip_ws(c), r"[, ]", "")
    low = F.lower(s)

    def drop(x: Column, *parts: str) -> Column:
        for p in parts:
            x = F.replace(x, F.lit(p), F.lit(""))
        return x

    crore = _finite_trunc(_py_float(drop(low, "crore", "cr", "rs", ".")) * F.lit(1e7))
    lakh = _finite_trunc(_py_float(drop(low, "lakh", "lac", "rs", ".")) * F.lit(1e5))
    plain = _finite_trunc(_py_float(drop(s, "Rs", "rs")))
    return F.coalesce(
        F.when(low.contains("cr"), crore),
        F.when(low.contains("lakh") | low.contains("lac"), lakh),
        plain,
    )


def round_even(c: Column | str, places: int) -> Column:
    """Round to ``places`` decimals: nearest-even integer of value * 10^places, divided back.

    This is numpy's rule on the binary value (1.015 gives 1.01), unlike
    ``bround``, which rounds the decimal expansion.
    """
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def percent(part: Column, whole: Column, places: int | None = 2) -> Column:
    """``part / whole * 100``, rounded with :func:`round_even`; null when ``whole`` is 0 or null."""
    value = F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)
    return value if places is None else round_even(value, places)
