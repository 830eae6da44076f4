"""Jobs over the four-level product taxonomy (``catalog_entries``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.parsing import empty_as_null, trimmed
from tallyline.operators.relational import count_by
from tallyline.plans.extracts import parse_extracts
from tallyline.sources.schemas import EXTRACT_FIELDS
from tallyline.sources.tables import read_table
from tallyline.sources.writers import write_table


def _catalog(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_entries", columns)


def load_catalog_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per commodity code, text unchanged.

    Rows sharing a commodity code are copies, so keeping one per code removes
    exact repeats; the shuffle is keyed on the code alone.
    """
    return _catalog(spark, tables_dir).dropDuplicates(["commodity_code"])


def catalog_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[level, code, parent, label, n_labels, n_rows, n_commodities]``: one agreed label and parent for each product code.

    Catalog entries and the loaded lines of landed product files each name a
    segment, a family and a class.  A code's most frequent label and parent
    count, the smallest in byte order if several are.  White space around
    labels doesn't matter; empty ones and empty parents don't count.
    """
    names = EXTRACT_FIELDS["products"]
    landed = parse_extracts(read_table(spark, tables_dir, "landed_lines")).where("loaded and kind = 'products'")
    rows = load_catalog_entries(spark, tables_dir).select(*names, F.lit(1).alias("listed")).unionByName(
        landed.select(*[F.get("fields", k).alias(n) for k, n in enumerate(names)], F.lit(0).alias("listed"))
    )
    levels, above = [], F.lit(None).cast("string")
    for level, code, label in (("segment", *names[:2]), ("family", *names[2:4]), ("class", *names[4:])):
        levels.append(F.struct(F.lit(level).alias("level"), F.col(code).alias("code"), above.alias("parent"), trimmed(label).alias("label")))
        above = empty_as_null(code)
    named = rows.select("listed", F.inline(F.array(*levels))).where("code != ''").withColumn("label", empty_as_null("label"))
    counted = named.groupBy("level", "code", "parent", "label").agg(F.count("*").alias("n"), F.sum("listed").alias("listed"))
    # Labels and parents of a code are ranked apart, in one more aggregate over both.
    labels = counted.groupBy("level", "code", "label").agg(F.sum("n").alias("n"), F.sum("listed").alias("listed"))
    parents = counted.where("parent is not null").groupBy("level", "code", "parent").agg((-F.sum("n")).alias("rank"))
    best = lambda c, rank: F.min(F.when(F.col(c).isNotNull(), F.struct(rank.alias("rank"), c)))[c].alias(c)
    return labels.unionByName(parents, allowMissingColumns=True).groupBy("level", "code").agg(
        best("parent", F.col("rank")), best("label", -F.col("n")), F.count("label").alias("n_labels"),
        F.sum("n").alias("n_rows"), F.sum("listed").alias("n_commodities"),
    )


def write_catalog_entries(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the taxonomy clustered and sorted by commodity code; reruns replace it.

    Range partitioning on the code keeps each file's code range narrow, so
    lookups by code skip files using Parquet statistics.
    """
    df = load_catalog_entries(spark, tables_dir)
    write_table(df.repartitionByRange("commodity_code").sortWithinPartitions("commodity_code"), out_dir)


def catalog_family_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Family labels that differ only in case or surrounding white space."""
    df = _catalog(spark, tables_dir, ["family"]).where(F.col("family").isNotNull())
    per_raw = count_by(df, "family", "rows").withColumn("folded", F.lower(trimmed("family")))
    # One row per distinct raw label: the window is as small as the label set.
    variants = per_raw.withColumn("variants", F.count(F.lit(1)).over(Window.partitionBy("folded")))
    return variants.where(F.col("variants") >= 2).select("folded", "family", "rows", "variants")


def catalog_classes_per_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[family, rows, classes, commodities]`` per exact family label (null a group)."""
    df = _catalog(spark, tables_dir, ["family", "class_name", "commodity_code"])
    return df.groupBy("family").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("class_name").alias("classes"),
        F.count_distinct("commodity_code").alias("commodities"),
    )


def class_counts_all_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[family, class_name, n]``: rows per family and class, every family at once."""
    return count_by(_catalog(spark, tables_dir, ["family", "class_name"]), ["family", "class_name"], "n")


# ---------------------------------------------------------------- SQL of the same results

LOAD_CATALOG_ENTRIES_SQL = "SELECT DISTINCT * FROM catalog_entries"

CATALOG_FAMILY_VARIANTS_SQL = r"""
WITH r AS (SELECT family, count(*) AS rows, lower(regexp_replace(family, '^\s+|\s+$', '', 'g')) AS folded
           FROM catalog_entries WHERE family IS NOT NULL GROUP BY family),
v AS (SELECT *, count(*) OVER (PARTITION BY folded) AS variants FROM r)
SELECT folded, family, rows, variants FROM v WHERE variants >= 2
"""

CATALOG_CLASSES_PER_FAMILY_SQL = """
SELECT family, count(*) AS rows, count(DISTINCT class_name) AS classes,
       count(DISTINCT commodity_code) AS commodities
FROM catalog_entries GROUP BY family
"""

CLASS_COUNTS_ALL_FAMILIES_SQL = """
SELECT family, class_name, count(*) AS n FROM catalog_entries GROUP BY family, class_name
"""
