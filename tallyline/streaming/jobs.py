"""Structured Streaming versions of the counting and merging jobs.

Every job reads its table as a stream of appended files, keeps progress in a
checkpoint folder under ``state_dir`` and stores what each micro-batch changed
as plain Parquet under ``batch_id=<id>``.  Restarting with the same
``state_dir`` resumes where the last committed batch ended: Spark replays an
uncommitted batch, which replaces its folder, so rows are neither lost nor
counted twice.  The functions run the stream until all available input is
processed (``availableNow``) and return the current rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.parsing import is_year4, parse_int32
from tallyline.plans.common import is_valid_name_row, latest_valid_names, name_order, name_rule
from tallyline.session import new_state_dir
from tallyline.sources.schemas import NAME_KEY
from tallyline.streaming.sources import read_table_stream
from tallyline.streaming.tables import read_current, write_batch


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _store_changes(changes: DataFrame, keys: list[str], state_dir: str, mode: str = "update") -> DataFrame:
    """Run an aggregating stream, store the rows each batch changed, and return the current row of each key."""
    result = f"{state_dir}/result"
    _run(changes.writeStream.outputMode(mode).foreachBatch(lambda batch, batch_id: write_batch(batch, result, batch_id)), f"{state_dir}/checkpoint")
    return read_current(changes.sparkSession, result, changes.schema, keys)


def stream_name_frequency(
    spark: SparkSession,
    tables_dir: str,
    ethnicity: str = "HISPANIC",
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """``[first_name, n]`` maintained while name rows stream in; equals the batch count.

    The running counts live in the streaming state; each batch stores those
    that it changed.
    """
    state_dir = state_dir or new_state_dir(spark, "stream_name_frequency")
    rows = read_table_stream(spark, tables_dir, "name_counts", max_files_per_trigger)
    counts = rows.where(F.col("ethnicity") == F.lit(ethnicity)).groupBy("first_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    return _store_changes(counts, ["first_name"], state_dir)


def stream_latest_name_counts(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Latest valid row per natural key while name rows stream in.

    Each batch adds its latest rows to the target and its invalid ones to a
    quarantine.  Late corrections never replace a later-published row, because
    reading keeps the largest (published_at, births, rank) whatever the
    arrival order.
    """
    state_dir = state_dir or new_state_dir(spark, "stream_latest_name_counts")
    target = f"{state_dir}/target"
    quarantine = f"{state_dir}/quarantine"
    rows = read_table_stream(spark, tables_dir, "name_counts", max_files_per_trigger)
    schema = latest_valid_names(rows).schema

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds two outputs; keep it instead of reading its files twice.
        batch = batch.persist()
        try:
            write_batch(latest_valid_names(batch), target, batch_id)
            bad = batch.where(~F.coalesce(is_valid_name_row(), F.lit(False))).withColumn("reason", name_rule())
            write_batch(bad, quarantine, batch_id)
        finally:
            batch.unpersist()

    _run(rows.writeStream.foreachBatch(apply), f"{state_dir}/checkpoint")
    return read_current(spark, target, schema, NAME_KEY, name_order())


def stream_incident_totals(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """``[area, year, reports, incidents]`` maintained while reports stream in.

    No watermark is set: reports arriving years late still count in their
    own year.  State is one row per area and year.
    """
    state_dir = state_dir or new_state_dir(spark, "stream_incident_totals")
    rows = read_table_stream(spark, tables_dir, "incident_counts", max_files_per_trigger)
    totals = (
        rows.where(is_year4("year"))
        .groupBy("area", F.col("year").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("reports"), F.sum(parse_int32("total").cast("bigint")).alias("incidents"))
    )
    return _store_changes(totals, ["area", "year"], state_dir)


def stream_weekly_incident_reports(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    lateness: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Reports per seven-day window of ``reported_at`` and agency type.

    Windows start at 1970-01-01 00:00:00 and are closed at the start, open
    at the end.  Without ``lateness`` every report counts however late it is,
    so no window is ever final and updated windows replace earlier ones.

    With ``lateness`` (for example ``'30 days'``) a window is published once,
    when it ended longer ago than that before the latest report seen; reports
    for it that arrive later are dropped.  Younger windows follow in a later
    run.  This needs a session in UTC, since event times carry no zone.
    """
    if lateness and spark.conf.get("spark.sql.session.timeZone") not in ("UTC", "Etc/UTC", "Z"):
        raise ValueError("lateness needs spark.sql.session.timeZone to be UTC")
    state_dir = state_dir or new_state_dir(spark, "stream_weekly_incident_reports")
    rows = read_table_stream(spark, tables_dir, "incident_counts", max_files_per_trigger)
    if lateness:
        rows = rows.withColumn("reported_at", F.col("reported_at").cast("timestamp")).withWatermark("reported_at", lateness)
    weekly = rows.groupBy(F.window("reported_at", "7 days").alias("w"), "agency_type").agg(
        F.count(F.lit(1)).alias("reports")
    )
    shaped = weekly.select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "agency_type",
        "reports",
    )
    return _store_changes(shaped, ["window_start", "agency_type"], state_dir, "append" if lateness else "update")


def stream_catalog_new_entries(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each commodity code once, appended in the batch where it first appears.

    Codes already emitted are remembered in the streaming state (the
    checkpoint), so repeats in later batches or after a restart are dropped.
    The Parquet sink's commit log makes the appends exactly-once.
    """
    state_dir = state_dir or new_state_dir(spark, "stream_catalog_new_entries")
    rows = read_table_stream(spark, tables_dir, "catalog_entries", max_files_per_trigger)
    out = f"{state_dir}/entries"
    _run(
        rows.dropDuplicates(["commodity_code"]).writeStream.outputMode("append").format("parquet").option("path", out),
        f"{state_dir}/checkpoint",
    )
    return spark.read.parquet(out)


# ---------------------------------------------------------------- SQL of the final results

STREAM_INCIDENT_TOTALS_SQL = """
SELECT area, CAST(year AS INTEGER) AS year, count(*) AS reports,
       sum(CASE WHEN regexp_full_match(total, '[+-]?[0-9]+') THEN try_cast(total AS INTEGER) END)::BIGINT AS incidents
FROM incident_counts WHERE regexp_full_match(year, '[0-9]{4}') GROUP BY 1, 2
"""

STREAM_WEEKLY_INCIDENT_REPORTS_SQL = """
WITH w AS (
  SELECT CAST(TIMESTAMP '1970-01-01 00:00:00'
              + INTERVAL 1 DAY * (7 * CAST(floor(epoch(reported_at) / 604800.0) AS BIGINT)) AS TIMESTAMP)
         AS window_start, agency_type
  FROM incident_counts)
SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, agency_type, count(*) AS reports
FROM w GROUP BY ALL
"""
