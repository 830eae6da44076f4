"""Readers for the raw tables, always with a declared schema.

``read_table`` reads ``<tables_dir>/<name>.parquet`` (a file or a folder of
part files).  Passing ``columns`` declares only those columns, so the Parquet
reader fetches nothing else; filters applied afterwards are pushed into the
scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    columns: list[str] | tuple[str, ...] | None = None,
) -> DataFrame:
    """Read a raw table with its declared (all-text) schema."""
    schema = schemas.subset(schemas.TABLES[name], columns)
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_source(
    spark: SparkSession,
    path: str,
    schema,
    fmt: str = "parquet",
    sep: str = ",",
    header: bool = True,
) -> DataFrame:
    """Read any input with a declared schema: Parquet, ORC, JSON or delimited text.

    Delimited text is read with quoting honoured and doubled quotes as one
    quote, empty cells as null, and no trimming.
    """
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.csv(
            path, sep=sep, header=header, quote='"', escape='"',
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
            mode="PERMISSIVE", multiLine=False,
        )
    return reader.format(fmt).load(path)


def scan_csv(spark: SparkSession, path: str, schema, sep: str = ",", header: bool = True) -> DataFrame:
    """A delimited file read properly: quotes, doubled quotes, CRLF, empty cells as null."""
    return read_source(spark, path, schema, fmt="csv", sep=sep, header=header)


def scan_sources(
    spark: SparkSession,
    sources: dict,
) -> dict[str, DataFrame]:
    """Read several differently shaped inputs for one job.

    ``sources`` maps a name to ``(path, schema, options, transform)``, where
    ``options`` holds ``read_source`` keywords and ``transform`` (or None)
    gives each input its own filter and projection.
    """
    out = {}
    for name, (path, schema, options, transform) in sources.items():
        df = read_source(spark, path, schema, **(options or {}))
        out[name] = df.transform(transform) if transform else df
    return out
