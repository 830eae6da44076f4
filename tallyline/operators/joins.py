"""Equi-joins on text keys, with optional checks of one row per source and key.

Strict joins do not rely on an inner join, which would silently hide
missing keys and multiply duplicates.  They union the tagged sources and run
one aggregate that yields, per key, each source's row count and value, so a
multi-way join costs a single shuffle however many sources take part.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRICT_MODES = ("none", "fail", "drop")


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def join_derived_key(
    left: DataFrame, right: DataFrame, key: str, right_key_expr: Column, how: str = "inner"
) -> DataFrame:
    """Join ``left.key`` to a key derived on the right, such as a year from a period label."""
    return left.join(right.withColumn(key, right_key_expr), key, how)


def join_outer(left: DataFrame, right: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Full outer join: every pair of matching rows, plus unmatched rows with nulls."""
    return left.join(right, _keys(keys), "full")


def _tagged_values(
    sources: Mapping[str, DataFrame], keys: list[str], values: Mapping[str, Sequence[str]]
) -> DataFrame:
    types = {(src, v): sources[src].schema[v].dataType for src, vals in values.items() for v in vals}
    parts = []
    for name, df in sources.items():
        cols = [F.col(k) for k in keys] + [F.lit(name).alias("_source")]
        for src, vals in values.items():
            for v in vals:
                own = F.col(v) if src == name else F.lit(None).cast(types[(src, v)])
                cols.append(own.alias(f"{src}__{v}"))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def join_many(
    sources: Mapping[str, DataFrame],
    keys: str | Sequence[str],
    values: Mapping[str, Sequence[str]] | None = None,
    strict: str = "none",
) -> DataFrame:
    """Join several sources on ``keys``.

    ``strict='none'`` has SQL inner-join semantics: unmatched keys drop and
    duplicates multiply.  ``'fail'`` raises unless every key found in any
    source has exactly one row in each; ``'drop'`` keeps only such keys.
    ``values`` names the columns to carry from each source (default: all
    non-key columns).  Strict modes return the plain column names when they
    are unique across sources and ``<source>__<column>`` otherwise.  A key
    with a null part never matches, so strict modes treat it as failing.
    """
    if strict not in STRICT_MODES:
        raise ValueError(f"strict must be one of {STRICT_MODES}")
    keys = _keys(keys)
    if values is None:
        values = {n: [c for c in df.columns if c not in keys] for n, df in sources.items()}
    if strict == "none":
        frames = [
            df.select(*keys, *[F.col(v) for v in values[n]]) for n, df in sources.items()
        ]
        out = frames[0]
        for f in frames[1:]:
            out = out.join(f, keys, "inner")
        return out
    tagged = _tagged_values(sources, keys, values)
    counts = [F.count_if(F.col("_source") == F.lit(n)).alias(f"_n_{n}") for n in sources]
    vals = [
        F.max(F.col(f"{src}__{v}")).alias(f"{src}__{v}") for src, vs in values.items() for v in vs
    ]
    grouped = tagged.groupBy(*keys).agg(*counts, *vals)
    all_ok = F.lit(True)
    for k in keys:
        all_ok = all_ok & F.col(k).isNotNull()
    for n in sources:
        all_ok = all_ok & (F.col(f"_n_{n}") == 1)
    if strict == "fail":
        msg = F.format_string(
            "strict join: key (%s) does not have exactly one row per source",
            F.concat_ws(", ", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys]),
        )
        grouped = grouped.where(F.when(~all_ok, F.raise_error(msg)).otherwise(F.lit(True)))
    else:
        grouped = grouped.where(all_ok)
    flat = [v for vs in values.values() for v in vs]
    unique = len(set(flat)) == len(flat)
    return grouped.select(
        *keys,
        *[
            F.col(f"{src}__{v}").alias(v if unique else f"{src}__{v}")
            for src, vs in values.items()
            for v in vs
        ],
    )


def join_pair(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    strict: str = "none",
    names: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """One-to-one join of two sources; see ``join_many`` for the strict modes."""
    return join_many({names[0]: left, names[1]: right}, keys, strict=strict)


def audit_join_keys(
    sources: Mapping[str, DataFrame],
    keys: str | Sequence[str],
    source_col: str = "source",
) -> DataFrame:
    """Mark every key ``ok``, ``missing`` or ``duplicate`` for each source.

    Keys are taken from the union of all sources.  One row per key and
    source with ``n_rows`` and ``status``; a strict join succeeds for a key
    exactly when all its statuses are ``ok``.
    """
    keys = _keys(keys)
    names = list(sources)
    tagged = None
    for n, df in sources.items():
        part = df.select(*keys, F.lit(n).alias("_source"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = tagged.groupBy(*keys).agg(
        *[F.count_if(F.col("_source") == F.lit(n)).alias(f"_n{i}") for i, n in enumerate(names)]
    )
    stack = ", ".join(f"'{n}', _n{i}" for i, n in enumerate(names))
    long = counts.select(
        *keys, F.expr(f"stack({len(names)}, {stack}) as ({source_col}, n_rows)")
    )
    status = (
        F.when(F.col("n_rows") == 0, "missing").when(F.col("n_rows") == 1, "ok").otherwise("duplicate")
    )
    return long.withColumn("status", status)
