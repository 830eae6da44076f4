"""Filters, projections, counts, collections, pivots, sorts and unions.

Each operator is a plain DataFrame-to-DataFrame function.  Counts and sums
aggregate partially before the shuffle, so a hot key (one jurisdiction or one
popular name holding a large share of rows) is pre-combined on every task and
never reaches a single reducer as raw rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.labels import contains_any


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def project_constant(df: DataFrame, name: str, value) -> DataFrame:
    """Give each row a constant column, such as a weight of 1 or a marker."""
    return df.withColumn(name, F.lit(value))


def filter_equals(df: DataFrame, col: Column | str, value) -> DataFrame:
    """Whole-field, case-sensitive equality; null never matches."""
    return df.where(_col(col) == F.lit(value))


def filter_in(df: DataFrame, col: Column | str, values: Iterable) -> DataFrame:
    """Keep rows whose value is one of ``values`` (exact text)."""
    return df.where(_col(col).isin(list(values)))


def filter_contains_any(df: DataFrame, col: Column | str, needles: Iterable[str]) -> DataFrame:
    """Keep rows whose text contains any literal needle."""
    return df.where(contains_any(col, needles))


def filter_not_contains(df: DataFrame, col: Column | str, needle: str) -> DataFrame:
    """Drop rows whose text contains ``needle``; null text is dropped too."""
    return df.where(~_col(col).contains(needle))


def filter_positive(df: DataFrame, col: Column | str) -> DataFrame:
    """Keep rows whose numeric value is above zero."""
    return df.where(_col(col) > 0)


def count_by(df: DataFrame, keys: str | Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key; null keys form one group.  Counts are bigint."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(name))


def sum_by(
    df: DataFrame, keys: str | Sequence[str], value: Column | str, name: str = "total"
) -> DataFrame:
    """Sum of an integer value per key, as bigint so it cannot wrap at 32 bits."""
    return df.groupBy(*_keys(keys)).agg(F.sum(_col(value).cast("bigint")).alias(name))


def collect_by(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    max_values: int | None = None,
    count_name: str = "n_values",
    list_name: str = "values",
) -> DataFrame:
    """Sorted list of a key's values (duplicates kept) beside their number.

    With ``max_values`` set, the group sizes are checked first and the call
    raises ``ValueError`` naming an offending key before any list is built,
    so an oversized group is never gathered into one task.
    """
    keys = _keys(keys)
    if max_values is not None:
        over = (
            df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > F.lit(max_values))
            .limit(1)
            .collect()
        )
        if over:
            row = over[0].asDict()
            raise ValueError(f"key {row} has more than {max_values} values")
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.sort_array(F.collect_list(F.col(value))).alias(list_name),
    )


def pivot_by_source(
    df: DataFrame,
    keys: str | Sequence[str],
    tag: str,
    value: str,
    tags: Mapping[str, str] | Sequence[str],
    count_prefix: str | None = None,
) -> DataFrame:
    """One column per tag holding the largest value with that tag, in one aggregate.

    ``tags`` maps tag values to output column names (or lists tag values used
    as names).  With ``count_prefix`` a row count per tag is added, so repeated
    rows stay visible.  The result does not depend on row arrival order.
    """
    names = dict(tags) if isinstance(tags, Mapping) else {t: t for t in tags}
    aggs = [F.max(F.when(F.col(tag) == F.lit(t), F.col(value))).alias(n) for t, n in names.items()]
    if count_prefix is not None:
        aggs += [
            F.count_if(F.col(tag) == F.lit(t)).alias(f"{count_prefix}{n}") for t, n in names.items()
        ]
    return df.groupBy(*_keys(keys)).agg(*aggs)


def sort_by_key(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Ascending order by key bytes, nulls first."""
    return df.orderBy(*_keys(keys))


def union_sources(sources: Mapping[str, DataFrame], source_col: str = "source") -> DataFrame:
    """All rows of all inputs, duplicates kept, tagged with their source name."""
    tagged = [df.select(F.lit(name).alias(source_col), "*") for name, df in sources.items()]
    out = tagged[0]
    for t in tagged[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out
