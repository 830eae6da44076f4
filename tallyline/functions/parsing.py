"""Strict text-to-number parsers as Column expressions.

Every parser first checks the text against an anchored pattern and only then
casts, so Spark's lenient casts (which trim spaces, accept ``5.0`` for some
types, or read non-ASCII digits) never widen what counts as a number.  The
patterns end in ``\\z`` rather than ``$`` because Java's ``$`` also matches
before a final line break.  ``[0-9]`` in Java regular expressions is ASCII
only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored patterns for the text forms the raw tables use.
YEAR4 = r"^[0-9]{4}\z"
DIGITS = r"^[0-9]+\z"
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
SMALL_DIGITS = r"^[0-9]{1,9}\z"
GROUPED_DIGITS = r"^([0-9]+|[0-9]{1,3}(,[0-9]{3})+)\z"
MONEY = r"^\$([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{0,2})? *\z"
PERCENT = r"^-?[0-9]+(\.[0-9]{1,2})?%\z"
RATE = r"^-?[0-9]+(\.[0-9]{1,2})?%?\z"
SURROUNDING_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), SURROUNDING_SPACE, "")


def empty_as_null(c: Column | str) -> Column:
    """Empty text becomes null; everything else is kept unchanged."""
    c = _col(c)
    return F.when(c != "", c)


def is_ascii_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return _col(c).rlike(DIGITS)


def is_year4(c: Column | str) -> Column:
    """True when the text is exactly four ASCII digits."""
    return _col(c).rlike(YEAR4)


def parse_int32(c: Column | str) -> Column:
    """Optional sign then ASCII digits, within the 32-bit range; else null.

    ``'007'`` is 7 and ``'+4'`` is 4; ``' 5'``, ``'5.0'``, ``'n/a'`` and
    ``'2147483648'`` are null.
    """
    c = _col(c)
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast("int"))


def parse_int_or_default(c: Column | str, default: int = 0) -> Column:
    """``parse_int32`` with a default for anything that does not parse."""
    return F.coalesce(parse_int32(c), F.lit(default))


def parse_int(c: Column | str, default: int = 0) -> Column:
    """32-bit integer text with a default for anything else (alias of ``parse_int_or_default``)."""
    return parse_int_or_default(c, default)


def int_to_text(c: Column | str) -> Column:
    """Decimal rendering of a parsed integer, without sign or leading zeros for positives."""
    return _col(c).cast("string")


def parse_births(c: Column | str) -> Column:
    """Birth counts: one or more ASCII digits only, as bigint; else null."""
    c = _col(c)
    return F.when(c.rlike(DIGITS), c.try_cast("bigint"))


def parse_small_int(c: Column | str) -> Column:
    """One to nine ASCII digits as int (ranks); else null."""
    c = _col(c)
    return F.when(c.rlike(SMALL_DIGITS), c.try_cast("int"))


def parse_year(c: Column | str) -> Column:
    """Exactly four ASCII digits as int; else null."""
    c = _col(c)
    return F.when(c.rlike(YEAR4), c.cast("int"))


def parse_grouped_bigint(c: Column | str) -> Column:
    """ASCII digits, optionally with comma thousands separators, as bigint."""
    c = _col(c)
    return F.when(c.rlike(GROUPED_DIGITS), F.regexp_replace(c, ",", "").try_cast("bigint"))


def parse_money(c: Column | str) -> Column:
    """``'$32,396.00 '`` style amounts as decimal(18,2); else null."""
    c = _col(c)
    digits = F.regexp_replace(F.regexp_replace(c, r"[$, ]", ""), r"\.$", "")
    return F.when(c.rlike(MONEY), digits.try_cast("decimal(18,2)"))


def parse_percent(c: Column | str) -> Column:
    """``'6.20%'`` as decimal(9,2) 6.20 (the percentage, not a fraction)."""
    c = _col(c)
    return F.when(c.rlike(PERCENT), F.regexp_replace(c, "%", "").try_cast("decimal(9,2)"))


def parse_rate(c: Column | str) -> Column:
    """A number with at most two decimals, optionally ending in ``%``, as decimal(9,2).

    The percent sign is dropped without dividing by 100: ``'16.2%'`` is 16.20
    and ``'34.0'`` is 34.00.
    """
    c = _col(c)
    return F.when(c.rlike(RATE), F.regexp_replace(c, "%", "").try_cast("decimal(9,2)"))
