"""Connected components of a graph given as an edge table.

Each round rewires the edges around two stars: first every node links its
larger neighbours to the smallest node it knows, then every node links itself
and its smaller neighbours to the smallest of them.  Paths shorten by about
half each time, so a chain of n nodes takes some log n rounds wherever its
smallest node sits, and no step gathers a node's neighbours in one place.

Each round's edges are checkpointed, which cuts the lineage and lets the run
go on after an executor is lost; the driver only compares their count and
checksum with those of the round before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.session import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and all its neighbours."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("_least")).select("src", F.least("src", "_least").alias("_least"))
    return both.where("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("_least").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these; ``src`` is the larger end."""
    least = edges.groupBy("src").agg(F.min("dst").alias("_least"))
    moved = edges.join(least, "src").where("dst != _least").select(F.col("dst").alias("src"), F.col("_least").alias("dst"))
    return moved.unionByName(least.select("src", F.col("_least").alias("dst"))).distinct()


def connected_components(spark: SparkSession, edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``[node, component]`` for every node, component = smallest node id.

    ``edges`` has columns ``src`` and ``dst`` (treated as undirected);
    ``nodes`` (column ``node``) adds isolated nodes.  Edges with a null end
    don't count.
    """
    ensure_checkpoint_dir(spark)
    ends = edges.where("src is not null and dst is not null")
    loops = ends.where("src = dst").select(F.col("src").alias("node"))
    links = ends.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst") % (1 << 30))).first()
        if state == before:
            break
        before = state
        links = _small_star(_large_star(links)).checkpoint()
    found = links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    alone = loops if nodes is None else loops.unionByName(nodes.select("node"))
    roots = found.select(F.col("component").alias("node")).unionByName(alone).distinct()
    return found.unionByName(roots.join(found.select("node"), "node", "left_anti").select("node", F.col("node").alias("component")))
