"""The nearest neighbours of every row, found exactly without comparing all rows.

Space is cut into blocks of about equally many points.  The nearest points
within its own block bound how far a point has to look, and only the blocks
within that reach are searched.  Rows at the same point are looked up once.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POINTS_PER_BLOCK = 500
BLOCKS_PER_TASK = 16
# Points looked at for each block to decide where to cut.  They only affect how even the blocks are.
SEEN_PER_BLOCK = 20
# Distances held at once.
CELLS = 2_000_000


def _cut(points: np.ndarray, numbers: Iterator[int]):
    """A tree of cuts ``(dimension, value, below or equal, above)`` whose leaves are block numbers."""
    best = None
    for d in range(points.shape[1] if len(points) > SEEN_PER_BLOCK else 0):
        values = np.sort(points[:, d])
        value = values[(len(values) - 1) // 2]
        if value == values[-1]:
            value = values[max(np.searchsorted(values, value) - 1, 0)]
        above = np.mean(values > value)
        # Long blocks are halved across, unless too many points share a value there.
        worth = (min(above, 1 - above, 0.3), values[-1] - values[0])
        if above and (best is None or worth > best[0]):
            best = worth, d, value
    if best is None:
        return next(numbers)
    _, d, value = best
    low = points[:, d] <= value
    return d, value, _cut(points[low], numbers), _cut(points[~low], numbers)


def _blocks_within(tree, points: np.ndarray, reach: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each block with those of ``rows`` whose points are at most ``reach`` away from it."""
    if not isinstance(tree, tuple):
        yield tree, rows
        return
    d, value, low, high = tree
    at, far = points[rows, d], reach[rows]
    yield from _blocks_within(low, points, reach, rows[at - far <= value])
    yield from _blocks_within(high, points, reach, rows[at + far > value])


def _nearest(points: np.ndarray, others: np.ndarray, scale: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, other's row and distance of the ``n`` nearest ``others``; the earlier row goes first if equally far."""
    step = max(CELLS // max(len(others), 1), 1)
    for start in range(0, len(points), step):
        part = points[start:start + step]
        squares = np.zeros((len(part), len(others)))
        for d, s in enumerate(scale):
            apart = (part[:, d, None] - others[None, :, d]) / s
            squares += apart * apart
        distance = np.sqrt(squares)
        last = np.partition(distance, n - 1, axis=1)[:, n - 1:n] if n < len(others) else math.inf
        row, other = np.nonzero(distance <= last)
        found = distance[row, other]
        order = np.lexsort((other, found, row))
        row, other, found = row[order], other[order], found[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < n
        yield row[kept] + start, other[kept], found[kept]


def nearest_rows(df: DataFrame, name: str, scales: dict[str, float], k: int, points_per_block: int = POINTS_PER_BLOCK) -> DataFrame:
    """``[<name>, rank, peer, distance]``: the ``k`` other rows nearest to each row.

    ``scales`` names the columns (double, not null) that span the space and what
    each is divided by; ``name`` identifies rows.  Equal distances are ranked by name.
    """
    columns, scale = list(scales), np.array(list(scales.values()))
    spot = ", ".join(f"`{c}` double" for c in columns)
    # One more than k, since a row finds itself too.
    n = k + 1
    copies = Window.partitionBy(*columns).orderBy(name)
    points = df.withColumn("_turn", F.row_number().over(copies)).where(F.col("_turn") <= n).groupBy(*columns).agg(
        F.array_sort(F.collect_list(name)).alias("_names")
    )
    tree, numbers = 0, itertools.count()
    if points.count() > points_per_block:
        seen = points.sample(min(SEEN_PER_BLOCK / points_per_block, 1.0), seed=1).select(*columns).toPandas()
        tree = _cut(seen.to_numpy(float) / scale, numbers)
    # Few bytes make much work here, so tasks are sized by blocks.
    tasks = next(numbers) // BLOCKS_PER_TASK + 1

    def home(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = batch[columns].to_numpy(float) / scale
            for block, rows in _blocks_within(tree, at, np.zeros(len(at)), np.arange(len(at))):
                yield batch.iloc[rows].assign(_block=block)

    def look_around(block: pd.DataFrame) -> pd.DataFrame:
        at = block[columns].to_numpy(float)
        reach = np.full(len(at), math.inf)
        if len(at) >= n:
            for row, _, distance in _nearest(at, at, scale, n):
                reach[row[n - 1::n]] = distance[n - 1::n]
        at = at / scale
        # Room for rounding.
        reach = reach * (1 + 1e-9) + 1e-9 * (1 + np.abs(at).max(axis=1))
        looking = block[columns].assign(_reach=reach)
        return pd.concat([looking.iloc[rows].assign(_block=b) for b, rows in _blocks_within(tree, at, reach, np.arange(len(at)))])

    def search(looking: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        block = block.iloc[np.argsort(block["_names"].str[0].to_numpy(object), kind="stable")]
        at, reach, names = looking[columns].to_numpy(float), looking["_reach"].to_numpy(float), block["_names"].to_numpy(object)
        parts = []
        for row, other, distance in _nearest(at, block[columns].to_numpy(float), scale, n):
            near = distance <= reach[row]
            parts.append(pd.DataFrame(at[row[near]], columns=columns).assign(distance=distance[near], _names=names[other[near]]))
        return pd.concat(parts) if parts else pd.DataFrame(columns=[*columns, "distance", "_names"])

    placed = points.mapInPandas(home, f"{spot}, _names array<string>, _block long").repartition(tasks, "_block")
    looking = placed.select(*columns, "_block").groupBy("_block").applyInPandas(look_around, f"{spot}, _reach double, _block long")
    met = looking.repartition(tasks, "_block").groupBy("_block").cogroup(placed.groupBy("_block")).applyInPandas(search, f"{spot}, distance double, _names array<string>")
    nearest = Window.partitionBy(*columns).orderBy("distance", "peer")
    peers = met.select(*columns, "distance", F.explode("_names").alias("peer")).withColumn("_turn", F.row_number().over(nearest)).where(
        F.col("_turn") <= n
    ).groupBy(*columns).agg(F.array_sort(F.collect_list(F.struct("distance", "peer"))).alias("_peers"))
    others = F.slice(F.filter("_peers", lambda p: p["peer"] != F.col(name)), 1, k)
    return df.join(peers, columns).select(name, F.posexplode(others).alias("_at", "_peer")).select(
        name, (F.col("_at") + 1).alias("rank"), "_peer.peer", "_peer.distance"
    )
