"""Streaming readers for the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.sources import schemas


def stream_path(tables_dir: str, name: str) -> str:
    """A path the file stream source accepts for ``<tables_dir>/<name>.parquet``.

    The stream source needs a folder or a glob; the one-character class
    ``[t]`` turns the table path into a glob that matches only that table,
    whether it is a single file or a folder of part files.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_table_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows of a raw table as a stream of appended files, with the declared schema."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(tables_dir, name))
