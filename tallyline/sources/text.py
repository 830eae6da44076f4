"""Line-oriented text sources: raw lines, positional splitting and landed files.

``scan_lines`` reads files as one row per line; ``split_fields`` reproduces a
plain positional split (every separator counts, quotes are not special, empty
fields are kept); ``split_quoted`` honours double quotes the way the landed
CSV files use them.  All of it is built from Spark string and array
functions, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ON_SHORT = ("fail", "drop", "keep")


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file, folder or glob, in column ``value``."""
    return spark.read.text(path)


def split_plain(c: Column, sep: str) -> Column:
    """Split on every literal ``sep``, keeping empty fields, including trailing ones."""
    return F.split(c, re.escape(sep), -1)


def split_fields(
    df: DataFrame,
    line_col: str = "value",
    sep: str = ",",
    min_fields: int = 1,
    on_short: str = "fail",
) -> DataFrame:
    """Add ``fields`` (array) and ``n_fields`` from a positional split of ``line_col``.

    Lines with fewer than ``min_fields`` fields make the job fail
    (``on_short='fail'``), are left out (``'drop'``) or kept as they are
    (``'keep'``).  An empty line gives one empty field.
    """
    if on_short not in ON_SHORT:
        raise ValueError(f"on_short must be one of {ON_SHORT}, not {on_short!r}")
    out = df.withColumn("fields", split_plain(F.col(line_col), sep)).withColumn(
        "n_fields", F.size("fields")
    )
    short = F.col("n_fields") < F.lit(min_fields)
    if on_short == "drop":
        return out.where(~short)
    if on_short == "fail":
        msg = F.format_string(
            f"line with fewer than {min_fields} fields: %s", F.col(line_col)
        )
        return out.where(F.when(short, F.raise_error(msg)).otherwise(F.lit(True)))
    return out


def project_fields(df: DataFrame, positions: dict[str, int], fields_col: str = "fields") -> DataFrame:
    """Pick named columns by zero-based position; an absent position gives null."""
    return df.select(*[F.get(F.col(fields_col), i).alias(name) for name, i in positions.items()])


def split_quoted(c: Column, sep: str) -> Column:
    """Split a delimited line, honouring double quotes.

    A separator inside a quoted field does not split; enclosing quotes are
    removed and a doubled quote inside stands for one quote.  Empty fields
    stay empty text.
    """
    # Each field follows a separator, one put in front included.  Quantifiers never back up, so time is linear.
    s = re.escape(sep)
    field = s + r'("[^"]*+(?:""[^"]*+)*+"(?=' + s + r'|\z)|[^' + s + r']*+)'
    raw = F.regexp_extract_all(F.concat(F.lit(sep), c), F.lit(field), F.lit(1))
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(r'^".*"\z'),
            F.regexp_replace(F.regexp_replace(f, r'^"|"\z', ""), '""', '"'),
        ).otherwise(f),
    )


def drop_final_cr(c: Column) -> Column:
    """Remove one final carriage return."""
    return F.regexp_replace(c, "\r\\z", "")


def path_part(path: Column, index: int) -> Column:
    """The ``index``-th ``/``-separated part of a path (``landing/<area>/<file>`` gives area at 1)."""
    return F.get(F.split(path, "/", -1), index)


def scan_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    min_fields: int = 1,
    on_short: str = "fail",
) -> DataFrame:
    """Lines of ``path`` split on every ``sep`` into ``fields`` (see ``split_fields``)."""
    return split_fields(scan_lines(spark, path), "value", sep, min_fields, on_short)
