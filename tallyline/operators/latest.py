"""Latest version per natural key, and exact-duplicate detection.

The latest row is chosen by an aggregate over a struct whose leading fields
are the ordering (``max`` compares structs field by field), so corrections
of one key collapse on the map side before the shuffle and no window is
needed.  Struct buffers make Spark aggregate by sorting; a 64-bit hash of
the key is put in front of the grouping columns so the sort compares
well-spread 8-byte prefixes instead of text keys that share long prefixes.
The key columns themselves still define the groups, so hash collisions
cannot merge keys.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Different rows that one task groups by all their columns; each takes some 200 bytes, twice.
ROWS_PER_TASK = 500_000


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    payload: Sequence[str],
) -> DataFrame:
    """One row per key: the payload of the row with the largest ``order`` tuple.

    ``order`` columns must be non-null (map nulls to a sentinel first) so
    that the comparison is total.  Null keys are equal to each other.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(p).alias(p) for p in payload]
    best = F.max(F.struct(*fields)).alias("_best")
    return _grouped(df, keys).agg(best).select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def _grouped(df: DataFrame, keys: Sequence[str]):
    return df.groupBy(F.xxhash64(*[F.col(k) for k in keys]).alias("_key_hash"), *keys)


def earliest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    payload: Sequence[str],
) -> DataFrame:
    """As ``latest_per_key`` with the smallest ``order`` tuple."""
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(p).alias(p) for p in payload]
    best = F.min(F.struct(*fields)).alias("_best")
    return _grouped(df, keys).agg(best).select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def gather_copies(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The same rows, dealt out so that equal ones meet and no task gets many more than ``rows_per_task`` different ones.

    Grouping by whole rows keeps every different row in memory.  A fixed number
    of tasks would therefore need more memory the longer the table is, so their
    number follows the rows.  Rows are counted first, which reads no column of
    a Parquet table.
    """
    tasks = math.ceil(df.count() / rows_per_task)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *df.columns) if tasks > usual else df.repartition(*df.columns)


def count_copies(df: DataFrame, name: str = "copies", rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Each distinct row with its number of occurrences (null equal to null)."""
    return gather_copies(df, rows_per_task).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def drop_copies(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Each distinct row once (null equal to null)."""
    return gather_copies(df, rows_per_task).distinct()
