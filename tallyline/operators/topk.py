"""The first k rows of each group.

Spark keeps only the first k rows of a group in every task before it
shuffles them, so a large group sends at most k rows from each task to the
one that ranks it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank_no") -> DataFrame:
    """Rows ranked 1..k within each group by ``order``, which should leave no ties so that ranks are stable."""
    if k < 1:
        raise ValueError("k must be at least 1")
    ranked = df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col(rank_col) <= k)
