"""Jobs over raw lines of landed series and indicator files (``source_lines``, resent ones in ``landed_lines``).

The landing area holds per-jurisdiction series files (``year,observed,goal``)
and indicator files in two dialects: comma separated with quoted fields and
CRLF line ends, and semicolon separated.  Lines are parsed with Spark string
and array functions; a file is never read whole into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.labels import token_at
from tallyline.functions.parsing import empty_as_null
from tallyline.operators.relational import union_sources
from tallyline.sources.schemas import INDICATOR_FILE_FIELDS, SERIES_FILE_FIELDS
from tallyline.sources.tables import read_table
from tallyline.sources.text import drop_final_cr, path_part, split_fields, split_plain, split_quoted

# Landed series file names and the series each holds.
SERIES_FILES = {
    "violent_crimes.csv": "Violent crimes",
    "non_violent_crimes.csv": "Non violent crimes",
    "poverty.csv": "Poverty",
}

# Landed indicator file names and their dialect and separator.
INDICATOR_FILES = {
    "indicators.csv": ("comma", ","),
    "indicators_semicolon.csv": ("semicolon", ";"),
}


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "source_lines")


def _file_name(path_col: str = "path") -> F.Column:
    return F.element_at(F.split(F.col(path_col), "/", -1), -1)


def split_source_lines(
    spark: SparkSession,
    tables_dir: str,
    separator: str = ",",
    min_fields: int = 2,
    on_short: str = "drop",
) -> DataFrame:
    """``[path, line_number, n_fields, fields]``: a plain positional split of every line.

    Quotes are not special and a carriage return stays in the last field.
    Lines shorter than ``min_fields`` are dropped, kept, or fail the job.
    """
    lines = _lines(spark, tables_dir)
    out = split_fields(lines, "line", separator, min_fields, on_short)
    return out.select("path", "line_number", "n_fields", "fields")


def raw_indicator_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[area, line_number, year, token_6]``: the naive comma split of indicator files.

    Token 6 is taken by position after splitting on every comma, so quoted
    numbers with thousands separators shift it away from the unemployment
    column.  This reproduces that positional read for comparison.
    """
    lines = _lines(spark, tables_dir).where(F.col("path").endswith("/indicators.csv"))
    tokens = lines.withColumn("_t", split_plain(F.col("line"), ","))
    first = F.get(F.col("_t"), 0)
    return tokens.where(first.contains("Calendar") & ~first.contains("Fiscal")).select(
        path_part(F.col("path"), 1).alias("area"),
        "line_number",
        token_at(first, "-", 1).alias("year"),
        F.get(F.col("_t"), 6).alias("token_6"),
    )


def _all_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of first and resent files with the table they come from as ``source``."""
    tables = {name: read_table(spark, tables_dir, name) for name in ("source_lines", "landed_lines")}
    return union_sources({name: df.withColumn("line_number", F.col("line_number").cast("bigint")) for name, df in tables.items()})


def _series_lines(lines: DataFrame) -> DataFrame:
    name = _file_name()
    series = F.lit(None).cast("string")
    for f, s in SERIES_FILES.items():
        series = F.when(name == f, F.lit(s)).otherwise(series)
    return (
        lines.where(name.isin(*SERIES_FILES))
        .where((F.col("line_number") > 1) & (F.col("line") != ""))
        .withColumns({
            "area": path_part(F.col("path"), 1),
            "series": series,
            "_f": split_plain(F.col("line"), ","),
        })
    )


def load_yearly_series_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[area, series, line_number, year, value, target]`` parsed from landed series files.

    The header line and empty lines are skipped; missing trailing fields and
    empty fields are null; text is otherwise unchanged.  Lines with more than
    three fields are left to ``series_file_rejects``.
    """
    parsed = _series_lines(_lines(spark, tables_dir))
    return _series_fields(parsed.where(F.size("_f") <= len(SERIES_FILE_FIELDS)))


def all_series_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``load_yearly_series_files``, with the first three fields of longer lines, too."""
    return _series_fields(_series_lines(_lines(spark, tables_dir)))


def _series_fields(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "area",
        "series",
        "line_number",
        *[empty_as_null(F.get(F.col("_f"), i)).alias(n) for i, n in enumerate(SERIES_FILE_FIELDS)],
    )


def series_file_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of first and resent series files with more than three fields, unchanged, with their table and place."""
    parsed = _series_lines(_all_lines(spark, tables_dir))
    return _rejects(parsed.where(F.size("_f") > len(SERIES_FILE_FIELDS)))


def _rejects(parsed: DataFrame) -> DataFrame:
    return parsed.select("source", "path", "line_number", F.size("_f").alias("n_fields"), "line")


def _indicator_lines(lines: DataFrame) -> DataFrame:
    name = _file_name()
    parts = []
    for f, (dialect, sep) in INDICATOR_FILES.items():
        rows = lines.where(name == f).withColumn("_line", drop_final_cr(F.col("line")))
        rows = rows.where((F.col("line_number") > 1) & (F.col("_line") != ""))
        parts.append(
            rows.withColumns({
                "area": path_part(F.col("path"), 1),
                "dialect": F.lit(dialect),
                "_f": split_quoted(F.col("_line"), sep),
            })
        )
    return parts[0].unionByName(parts[1])


def load_indicator_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator files of both dialects parsed into one table.

    Quotes hide separators, a doubled quote stands for one quote, one final
    carriage return is removed, empty fields are null.  Lines that do not
    give exactly eight fields are left to ``indicator_file_rejects``.
    """
    parsed = _indicator_lines(_lines(spark, tables_dir)).where(F.size("_f") == len(INDICATOR_FILE_FIELDS))
    return parsed.select(
        "area",
        "dialect",
        "line_number",
        *[empty_as_null(F.get(F.col("_f"), i)).alias(n) for i, n in enumerate(INDICATOR_FILE_FIELDS)],
    )


def indicator_file_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of first and resent indicator files that do not give exactly eight fields, unchanged, with their table and place."""
    parsed = _indicator_lines(_all_lines(spark, tables_dir))
    return _rejects(parsed.where(F.size("_f") != len(INDICATOR_FILE_FIELDS)))


def write_landed_files(
    spark: SparkSession, tables_dir: str, series_dir: str, indicators_dir: str, rejects_dir: str
) -> None:
    """Write the parsed series and indicator tables and the rejected lines; reruns replace them."""
    from tallyline.sources.writers import write_table

    write_table(load_yearly_series_files(spark, tables_dir), series_dir)
    write_table(load_indicator_files(spark, tables_dir), indicators_dir)
    rejects = series_file_rejects(spark, tables_dir).unionByName(indicator_file_rejects(spark, tables_dir))
    write_table(rejects, rejects_dir)


def indicator_dialect_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells where an area's comma and semicolon indicator files disagree.

    Rows pair by line number.  A field differs when the values are not
    equal, null differing from any text; a line present in one file only
    lists every field with the other side null.  An empty result means the
    dialects agree.
    """
    parsed = load_indicator_files(spark, tables_dir)
    comma = parsed.where(F.col("dialect") == "comma").drop("dialect")
    semi = parsed.where(F.col("dialect") == "semicolon").drop("dialect")
    c = comma.select("area", "line_number", F.lit(True).alias("_c"), *[F.col(f).alias(f"c_{f}") for f in INDICATOR_FILE_FIELDS])
    s = semi.select("area", "line_number", F.lit(True).alias("_s"), *[F.col(f).alias(f"s_{f}") for f in INDICATOR_FILE_FIELDS])
    both = c.join(s, ["area", "line_number"], "full")
    cells = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"c_{f}").alias("comma_value"),
                F.col(f"s_{f}").alias("semicolon_value"),
            )
            for f in INDICATOR_FILE_FIELDS
        ]
    )
    one_sided = F.col("_c").isNull() | F.col("_s").isNull()
    exploded = both.select("area", "line_number", one_sided.alias("_one"), F.explode(cells).alias("cell"))
    return exploded.where(
        F.col("_one") | ~F.col("cell.comma_value").eqNullSafe(F.col("cell.semicolon_value"))
    ).select("area", "line_number", "cell.field", "cell.comma_value", "cell.semicolon_value")


# ---------------------------------------------------------------- SQL of the same results

SPLIT_SOURCE_LINES_SQL = """
WITH s AS (SELECT path, line_number, string_split(line, ',') AS fields FROM source_lines)
SELECT path, line_number, CAST(len(fields) AS INTEGER) AS n_fields, fields FROM s WHERE len(fields) >= 2
"""

RAW_INDICATOR_TOKENS_SQL = """
WITH t AS (SELECT path, line_number, string_split(line, ',') AS tok FROM source_lines
           WHERE suffix(path, '/indicators.csv'))
SELECT string_split(path, '/')[2] AS area, line_number, string_split(tok[1], '-')[2] AS year,
       tok[7] AS token_6
FROM t WHERE contains(tok[1], 'Calendar') AND NOT contains(tok[1], 'Fiscal')
"""

LOAD_YEARLY_SERIES_FILES_SQL = """
WITH l AS (
  SELECT string_split(path, '/')[2] AS area,
         CASE string_split(path, '/')[-1] WHEN 'violent_crimes.csv' THEN 'Violent crimes'
              WHEN 'non_violent_crimes.csv' THEN 'Non violent crimes' ELSE 'Poverty' END AS series,
         line_number, string_split(line, ',') AS f
  FROM source_lines
  WHERE string_split(path, '/')[-1] IN ('violent_crimes.csv', 'non_violent_crimes.csv', 'poverty.csv')
    AND line_number > 1 AND line <> '')
SELECT area, series, line_number, nullif(f[1], '') AS year, nullif(f[2], '') AS value,
       nullif(f[3], '') AS target
FROM l
"""
