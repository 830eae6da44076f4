"""Clusters of first-name spellings linked by folding or a single-character edit.

Names are folded (NFD, combining marks dropped, white space trimmed,
upper-cased, NFC).  Two folded forms of at least five characters are linked
when one substitution, insertion or deletion turns one into the other.
Links are found without comparing all pairs:

* substitution at position i: both forms with character i removed give the
  same string.  Every form sharing ``(deleted string, i)`` differs from every
  other only at i, so the group is a clique; it is linked as a star to its
  smallest member instead of by its pairs, which keeps the edge count linear.
* insertion or deletion: removing one character of the longer form gives the
  shorter form exactly, which is an equi-join against the set of forms.

Clusters are the connected components of that graph (see
``tallyline.operators.graph``), computed over distinct folded forms only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.folding import fold_name_loose
from tallyline.operators.graph import connected_components
from tallyline.sources.tables import read_table

MIN_EDIT_LENGTH = 5


def _deletions(col: str) -> F.Column:
    """Array of (position, string with that one character removed)."""
    s = F.col(col)
    return F.transform(
        F.sequence(F.lit(1), F.length(s)),
        lambda i: F.struct(
            i.alias("pos"),
            F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s))).alias("rest"),
        ),
    )


def variant_edges(forms: DataFrame, min_length: int = MIN_EDIT_LENGTH) -> DataFrame:
    """``[src, dst]`` edges between folded forms one edit apart (or in one clique).

    Substitution groups are linked as a star to their smallest member, which
    preserves connectivity while keeping one edge per member; groups of one
    form add nothing and are dropped by a partially combined count.
    """
    long_enough = forms.where(F.length("folded") >= min_length)
    dels = long_enough.select("folded", F.explode(_deletions("folded")).alias("d")).select(
        "folded", F.col("d.pos").alias("pos"), F.col("d.rest").alias("rest")
    )
    groups = (
        dels.groupBy("pos", "rest")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("folded").alias("hub"))
        .where(F.col("_n") > 1)
        .drop("_n")
    )
    sub_edges = (
        dels.join(groups, ["pos", "rest"])
        .where(F.col("folded") != F.col("hub"))
        .select(F.col("folded").alias("src"), F.col("hub").alias("dst"))
    )
    shorter = long_enough.select(F.col("folded").alias("rest"))
    indel_edges = (
        dels.where(F.length("folded") > min_length)
        .select("folded", "rest")
        .join(shorter, "rest")
        .select(F.col("folded").alias("src"), F.col("rest").alias("dst"))
    )
    return sub_edges.unionByName(indel_edges)


def name_variant_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[first_name, folded, cluster, cluster_size]`` for every non-blank spelling."""
    names = read_table(spark, tables_dir, "name_counts", ["first_name"])
    spellings = (
        names.where(F.col("first_name").isNotNull() & ~F.col("first_name").rlike(r"^\s*\z"))
        .select("first_name")
        .distinct()
        .withColumn("folded", fold_name_loose("first_name"))
    )
    # Folded once and reused twice; the lineage is short, so persisting is enough.
    spellings = spellings.persist()
    forms = spellings.select("folded").distinct()
    comp = connected_components(spark, variant_edges(forms)).select(
        F.col("node").alias("folded"), F.col("component").alias("cluster")
    )
    # Forms without any link are their own cluster.
    labelled = spellings.join(comp, "folded", "left").withColumn(
        "cluster", F.coalesce(F.col("cluster"), F.col("folded"))
    )
    sizes = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "cluster").select("first_name", "folded", "cluster", "cluster_size")
