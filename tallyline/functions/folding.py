"""Case, space and Unicode folding of names and labels.

Spark has no built-in Unicode normalisation, so name folding runs as an
Arrow-batched pandas UDF.  Jobs apply it to *distinct* names after a partial
aggregation, never to every row, which keeps the Python work proportional to
the vocabulary rather than to the table.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyline.functions.parsing import trimmed


def fold_value(s: str | None) -> str | None:
    """Fold one Python string the way ``fold_name`` folds a column."""
    if s is None:
        return None
    return unicodedata.normalize("NFC", s).strip().upper()


def _fold_loose(s: str | None) -> str | None:
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFD", s)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return unicodedata.normalize("NFC", bare.strip().upper())


@F.pandas_udf(StringType())
def _fold_udf(s: pd.Series) -> pd.Series:
    return s.map(fold_value, na_action="ignore")


@F.pandas_udf(StringType())
def _fold_loose_udf(s: pd.Series) -> pd.Series:
    return s.map(_fold_loose, na_action="ignore")


# Spark copies a function that it knows to be repeatable into filters on its result, and would then run it twice.
_fold_udf, _fold_loose_udf = _fold_udf.asNondeterministic(), _fold_loose_udf.asNondeterministic()


def fold_name(c: Column | str) -> Column:
    """Unicode NFC, surrounding white space removed, upper-cased."""
    return _fold_udf(F.col(c) if isinstance(c, str) else c)


def fold_name_loose(c: Column | str) -> Column:
    """NFD, combining marks dropped, white space removed, upper-cased, then NFC."""
    return _fold_loose_udf(F.col(c) if isinstance(c, str) else c)


def fold_label(c: Column | str) -> Column:
    """Surrounding white space removed and upper-cased (JVM-side, no normalisation)."""
    return F.upper(trimmed(c))
