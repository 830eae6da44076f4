"""Sinks: sorted tab-separated reports and replaceable typed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def report_lines(df: DataFrame, keys: Sequence[str], value: Column | str) -> DataFrame:
    """``key<TAB>...<TAB>value`` lines, sorted by the keys in byte order.

    A null key is written as empty text so the tab is kept.
    """
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]
    return df.orderBy(*keys).select(F.concat_ws("\t", *parts, _col(value)).alias("value"))


def write_report(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    path: str,
    single_file: bool = False,
) -> None:
    """Write a sorted text report; refuses a path that already exists.

    Part files are written in key order (a range-partitioned sort), so
    reading them by name gives the sorted report.  ``single_file`` gathers
    the lines into one file and is meant for small reports only.
    """
    lines = report_lines(df, keys, value)
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("errorifexists").text(path)


def _is_replaceable(df: DataFrame, path: str) -> bool:
    """True when ``path`` is absent, empty, or a finished Spark output (has ``_SUCCESS``)."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return True
    if not fs.getFileStatus(p).isDirectory():
        return False
    if len(fs.listStatus(p)) == 0:
        return True
    return fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    fmt: str = "parquet",
) -> None:
    """Write a typed table, replacing a previous output of this writer at ``path``.

    A rerun replaces the table instead of appending to it.  A folder that
    holds anything other than a finished Spark output is refused, so a
    mistaken path never wipes unrelated files.
    """
    if not _is_replaceable(df, path):
        raise FileExistsError(f"{path} exists and is not a table written by a previous run")
    if partition_by:
        # Range-partition on the partition columns and a row hash first, so
        # each task holds (nearly) one partition value and writes one file,
        # instead of every task writing a small file into every folder.
        row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
        df = df.repartitionByRange(*[F.col(c) for c in partition_by], row_hash)
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
