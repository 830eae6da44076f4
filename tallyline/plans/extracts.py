"""Loading landed name, product and incident files, and reports straight from them.

Landed files arrive as raw lines (``landed_lines``), named after what they hold:
``names_01.csv``, ``products_01.csv`` or ``incidents_01.csv``.  Each line is
parsed once.  Lines with the right number of fields are loaded, the others go
to a quarantine, and every file gets an account of both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.labels import render_fields
from tallyline.functions.parsing import parse_int_or_default
from tallyline.session import new_state_dir
from tallyline.sources.schemas import EXTRACT_FIELDS
from tallyline.sources.tables import read_table
from tallyline.sources.text import drop_final_cr, path_part, split_quoted
from tallyline.sources.writers import write_report, write_table

REPORTS = ("names", "classes", "incidents")


def parse_extracts(lines: DataFrame) -> DataFrame:
    """Lines of name, product and incident files with their ``kind``, whether they are ``data``, and their ``fields``.

    ``loaded`` marks data lines that have as many fields as their kind needs.
    The header and empty lines are no data.
    """
    name = F.element_at(F.split("path", "/", -1), -1)
    text = drop_final_cr(F.col("line"))
    kinds = "|".join(EXTRACT_FIELDS)
    needed = F.coalesce(*[F.when(F.col("kind") == kind, len(fields)) for kind, fields in EXTRACT_FIELDS.items()])
    return (
        lines.withColumn("kind", F.regexp_extract(name, f"^({kinds})_", 1))
        .where("kind != ''")
        .withColumns({"data": (F.col("line_number") > 1) & (text != ""), "fields": split_quoted(text, ",")})
        .withColumn("loaded", F.col("data") & (F.size("fields") == needed))
    )


def account_for_files(parsed: DataFrame) -> DataFrame:
    """One row for each file: its data lines, and how many of them were loaded and rejected."""
    return parsed.groupBy("path", "kind").agg(
        F.count_if("data").alias("data_lines"), F.count_if("loaded").alias("loaded"), F.count_if(F.col("data") & ~F.col("loaded")).alias("rejected")
    ).select("path", path_part(F.col("path"), 1).alias("area"), "kind", "data_lines", "loaded", "rejected")


def load_landed_extracts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load landed files into ``names``, ``products`` and ``incidents`` tables and return the account of every file.

    The tables lie in ``out_dir``, with the header's column names, all text
    unchanged, beside ``path`` and ``line_number``.  Rejected lines lie in
    ``rejects`` as they came, and the account in ``files``.  A rerun replaces
    all of them.  Without ``out_dir`` a new state folder is used.
    """
    out_dir = out_dir or new_state_dir(spark, "landed_extracts")
    # Parsed once and kept, since five outputs are written from it.
    parsed_dir = new_state_dir(spark, "parsed_extracts")
    parse_extracts(read_table(spark, tables_dir, "landed_lines")).write.partitionBy("kind").parquet(parsed_dir)
    parsed = spark.read.parquet(parsed_dir)
    for kind, names in EXTRACT_FIELDS.items():
        rows = parsed.where((F.col("kind") == kind) & F.col("loaded"))
        write_table(rows.select("path", "line_number", *[F.get("fields", k).alias(n) for k, n in enumerate(names)]), f"{out_dir}/{kind}")
    write_table(parsed.where(F.col("data") & ~F.col("loaded")).select("path", "line_number", "line"), f"{out_dir}/rejects")
    write_table(account_for_files(parsed), f"{out_dir}/files")
    return spark.read.parquet(f"{out_dir}/files")


def landed_file_reports(
    spark: SparkSession,
    tables_dir: str,
    ethnicity: str = "HISPANIC",
    family: str = "Live animals",
    births_ethnicity: str = "WHITE NON HISPANIC",
) -> DataFrame:
    """``[report, key, value]``: three reports from one pass over the landed files.

    ``names`` counts lines per first name of ``ethnicity``, ``classes`` lines
    per class of ``family``.  ``incidents`` puts the sum of positive anti-white
    counts of a year beside ``births_ethnicity``; a side without lines is
    ``null``.  Each line becomes at most two small entries that are summed per
    report and key before they are shuffled.
    """
    field = {kind: {n: F.get("fields", k) for k, n in enumerate(names)} for kind, names in EXTRACT_FIELDS.items()}
    names, products, incidents = field["names"], field["products"], field["incidents"]
    against = parse_int_or_default(incidents["anti_white"], 0)
    one, none = F.lit(1).cast("bigint"), F.lit(None).cast("bigint")

    def entry(kind, wanted, report, key, lines, total):
        made = F.struct(F.lit(report).alias("report"), key.alias("key"), lines.alias("lines"), total.alias("total"))
        return F.when((F.col("kind") == kind) & wanted, made)

    entries = F.array(
        entry("names", names["ethnicity"] == ethnicity, "names", names["first_name"], one, none),
        entry("names", names["ethnicity"] == births_ethnicity, "incidents", names["year"], one, none),
        entry("products", products["family"] == family, "classes", products["class_name"], one, none),
        entry("incidents", against > 0, "incidents", incidents["year"], none, against.cast("bigint")),
    )
    loaded = parse_extracts(read_table(spark, tables_dir, "landed_lines")).where("loaded")
    summed = loaded.select(F.inline(F.array_compact(entries))).groupBy("report", "key").agg(F.sum("lines").alias("lines"), F.sum("total").alias("total"))
    beside = render_fields(["total", F.when(F.col("lines").isNotNull(), F.lit(births_ethnicity))])
    return summed.select("report", "key", F.when(F.col("report") == "incidents", beside).otherwise(F.col("lines").cast("string")).alias("value"))


def write_landed_file_reports(spark: SparkSession, tables_dir: str, out_dir: str, **params: str) -> None:
    """Write each report as sorted ``key<TAB>value`` lines into a folder of its own; existing ones are refused."""
    path = new_state_dir(spark, "landed_file_reports")
    landed_file_reports(spark, tables_dir, **params).write.parquet(path)
    for report in REPORTS:
        write_report(spark.read.parquet(path).where(F.col("report") == report), ["key"], "value", f"{out_dir}/{report}")
