"""Reading documents and small helpers that several operators share."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def default_tokenizer() -> str:
    """Path of the word-level tokenizer file in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def rows_in(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, one slice of a batch in memory at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            yield from zip(*(column.to_pylist() for column in part.columns))
    free_memory()


def free_memory() -> None:
    """Give unused memory back to the system.

    Spark keeps Python workers for later tasks, so what one stage leaves
    behind would otherwise add up over a long job.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


@contextmanager
def small_batches(spark: SparkSession, limit: str = "8m") -> Iterator[None]:
    """Send rows to Python in batches of about ``limit`` bytes, for jobs that run meanwhile and whose rows are large."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, limit)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def batches_of(rows: Iterable[tuple], schema: pa.Schema, size: int = 4096,
               weight: Callable[[tuple], int] | None = None, limit: int = 32 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most ``size`` rows; with ``weight``, also of about ``limit`` bytes."""
    held: list[tuple] = []
    total = 0
    for row in rows:
        held.append(row)
        total += weight(row) if weight else 0
        if len(held) >= size or total >= limit:
            yield _batch(held, schema)
            held, total = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
