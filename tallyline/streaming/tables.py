"""Stored results as plain Parquet, one ``batch_id=<id>`` folder for each batch.

A batch writes only its own folder, and writing it again replaces it.  So a
batch that was stopped or is replayed never counts twice, and earlier batches
are never rewritten.  What is current is derived on reading: for each key, the
row that ranks highest among all batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyline.operators.latest import latest_per_key

BATCH = "batch_id"


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        # A folder that is not there, or that holds no table file yet.
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int | str) -> None:
    """Store the rows of one batch; a replay replaces them."""
    _write(df.withColumn(BATCH, F.lit(batch_id)), path)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All stored rows with their ``batch_id`` as text; none before the first batch."""
    whole = StructType([*schema.fields, StructField(BATCH, StringType())])
    if read_if_exists(spark, path) is None:
        return spark.createDataFrame([], whole)
    return spark.read.schema(whole).parquet(path)


def read_current(
    spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], order: Sequence[Column] | None = None
) -> DataFrame:
    """The stored row of each key that has the largest ``order``; without one, that of the latest numbered batch."""
    order = order or [F.col(BATCH).cast("bigint")]
    payload = [c for c in schema.names if c not in keys]
    return latest_per_key(read_batches(spark, path, schema), keys, order, payload).select(*schema.names)
