"""Label, token and rendering expressions used by the text reports."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_at(c: Column | str, sep: str, index: int) -> Column:
    """Zero-based token of ``c`` split on every literal ``sep``; null when absent.

    ``token_at(period, '-', 1)`` takes the year from ``'Calendar Year-2012'``
    and from ``'Calendar Year-2012-revised'`` alike.
    """
    return F.get(F.split(_col(c), re.escape(sep), -1), index)


def contains_any(c: Column | str, needles: Iterable[str]) -> Column:
    """True when ``c`` contains any of the literal, case-sensitive needles."""
    c = _col(c)
    cond = F.lit(False)
    for n in needles:
        cond = cond | c.contains(n)
    return cond


def is_calendar_period(c: Column | str) -> Column:
    """Period labels of calendar rows: contain ``Calendar`` and not ``Fiscal``."""
    c = _col(c)
    return c.contains("Calendar") & ~c.contains("Fiscal")


def label_value(c: Column | str, prefix: str, suffix: str = "") -> Column:
    """Wrap a value in a label and a unit: ``prefix + value + suffix``."""
    return F.concat(F.lit(prefix), _col(c), F.lit(suffix))


def render_fields(cols: Sequence[Column | str], sep: str = " ", null_text: str = "null") -> Column:
    """Join values with ``sep``; a missing value prints as ``null_text``."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit(null_text)) for c in cols])


def classify_by_content(
    c: Column | str, rules: Sequence[tuple[str, str]], default: str | None
) -> Column:
    """Tag of the first rule whose needle occurs in ``c`` (case-sensitive), else ``default``."""
    c = _col(c)
    out = None
    for needle, tag in rules:
        out = F.when(c.contains(needle), F.lit(tag)) if out is None else out.when(c.contains(needle), F.lit(tag))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))
