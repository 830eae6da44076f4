"""Batch jobs that run repeatedly and process only what is new.

``incremental_name_frequency`` keeps per-name counts in a store folder with
one partition per high-water mark (``mark=<timestamp>``).  Each run reads
rows published after the stored mark and up to its cut-off, adds their
counts to the stored ones and writes the complete new counts as the
partition of the new mark.  The partition is the single atomic unit: it
appears only when the write commits, so a failed run leaves the previous
mark and counts as they were, and a rerun with the same cut-off changes
nothing.

A store belongs to one ethnicity; runs with another one are refused.

``apply_name_count_batches`` adds batches of name rows to a stored target,
whose current rows are the latest per natural key, and records applied batches
in a ledger, so a stopped run resumes with the next batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.plans.common import latest_valid_names, name_order
from tallyline.plans.reports import name_frequency
from tallyline.session import ensure_checkpoint_dir, new_state_dir
from tallyline.sources.schemas import NAME_COUNTS, NAME_KEY
from tallyline.sources.tables import read_table
from tallyline.streaming.tables import read_current, read_if_exists, write_batch


def ts(v: dt.datetime) -> F.Column:
    """A timestamp literal without time zone, independent of the session time zone."""
    return F.lit(v.isoformat(sep=" ")).cast("timestamp_ntz")


# The store: counts per name, partitioned by the high-water mark they include.
STORE_SCHEMA = "first_name string, n bigint, ethnicity string, mark timestamp_ntz"


def _read_store(spark: SparkSession, store_dir: str) -> DataFrame | None:
    if read_if_exists(spark, store_dir) is None:
        return None
    return spark.read.schema(STORE_SCHEMA).parquet(store_dir)


def stored_mark(spark: SparkSession, store_dir: str) -> dt.datetime | None:
    """The latest committed high-water mark of a store, or None before the first run."""
    stored = _read_store(spark, store_dir)
    if stored is None:
        return None
    row = stored.select(F.max("mark").alias("m")).first()
    return None if row is None else row["m"]


def run_name_frequency_increment(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str,
    cutoff: dt.datetime | None = None,
    ethnicity: str = "HISPANIC",
) -> dt.datetime | None:
    """Add rows published in (stored mark, cutoff] to the stored counts; return the new mark.

    ``cutoff=None`` takes everything published so far (the mark becomes the
    latest ``published_at``).  Raises ``ValueError`` if the store counts
    another ethnicity.
    """
    stored = _read_store(spark, store_dir)
    other = None if stored is None else stored.select("ethnicity").where(F.col("ethnicity") != ethnicity).first()
    if other:
        raise ValueError(f"{store_dir} counts names of {other[0]}, not of {ethnicity}")
    ensure_checkpoint_dir(spark)
    names = read_table(spark, tables_dir, "name_counts", ["ethnicity", "first_name", "published_at"])
    if cutoff is None:
        cutoff = names.select(F.max("published_at").alias("m")).first()["m"]
        if cutoff is None:
            return stored_mark(spark, store_dir)
    mark = stored_mark(spark, store_dir)
    if mark is not None and cutoff <= mark:
        return mark
    new_rows = names.where(F.col("published_at") <= ts(cutoff))
    if mark is not None:
        new_rows = new_rows.where(F.col("published_at") > ts(mark))
    delta = name_frequency(new_rows, ethnicity)
    if mark is not None:
        previous = (
            _read_store(spark, store_dir)
            .where(F.col("mark") == ts(mark))
            .select("first_name", "n")
        )
        delta = previous.unionByName(delta).groupBy("first_name").agg(F.sum("n").alias("n"))
    counts = delta.withColumns({"ethnicity": F.lit(ethnicity), "mark": ts(cutoff)}).checkpoint()
    (
        counts.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("mark")
        .parquet(store_dir)
    )
    return cutoff


def read_name_frequency_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """``[first_name, n]`` as of the latest committed mark."""
    stored = _read_store(spark, store_dir)
    if stored is None:
        return spark.createDataFrame([], "first_name string, n bigint")
    latest = stored.select(F.max("mark")).scalar()
    return stored.where(F.col("mark") == latest).select("first_name", "n")


def incremental_name_frequency(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    cutoffs: Iterable[dt.datetime | None] = (dt.datetime(2013, 1, 1), dt.datetime(2017, 1, 1), None),
    ethnicity: str = "HISPANIC",
) -> DataFrame:
    """Run the incremental count once per cut-off, in order, and return the stored result.

    With the default cut-offs the runs together cover all publication
    times, so the result equals the full name frequency count.
    """
    store_dir = store_dir or new_state_dir(spark, "incremental_name_frequency") + "/store"
    for cutoff in cutoffs:
        run_name_frequency_increment(spark, tables_dir, store_dir, cutoff, ethnicity)
    return read_name_frequency_store(spark, store_dir)


def _applied_batches(spark: SparkSession, ledger: str) -> set[str]:
    done = read_if_exists(spark, ledger)
    if done is None:
        return set()
    return {r["batch"] for r in done.select("batch").distinct().collect()}


def apply_name_count_batches(
    spark: SparkSession,
    batches: Iterable[tuple[str, DataFrame]],
    target: str,
    ledger: str,
) -> DataFrame:
    """Add named batches of raw name rows to ``target``, skipping recorded ones; return the latest row per natural key.

    A batch's latest valid rows are stored under its name; then the name is
    appended to ``ledger``.  A batch stored but not yet recorded (a stop in
    between) is simply stored again on resume, which changes nothing.  The
    ledger holds one row per batch, so reading it back is small.
    """
    done = _applied_batches(spark, ledger)
    schema = None
    for name, rows in batches:
        latest = latest_valid_names(rows)
        schema = latest.schema
        if name not in done:
            write_batch(latest, target, name)
            spark.createDataFrame([(name,)], "batch string").write.mode("append").parquet(ledger)
            done.add(name)
    schema = schema or latest_valid_names(spark.createDataFrame([], NAME_COUNTS)).schema
    return read_current(spark, target, schema, NAME_KEY, name_order())
