"""The report jobs over delimited files given by path.

Inputs are CSV files with a header line, read with declared all-text
schemas: quotes hide commas, empty cells are null, and nothing is trimmed.
Files carry no jurisdiction, so results are keyed by year alone (or by the
counted field) and reports have the form ``key<TAB>value``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyline.functions.labels import render_fields
from tallyline.plans import reports
from tallyline.operators.joins import join_many
from tallyline.plans.common import (
    NON_VIOLENT,
    POVERTY,
    VIOLENT,
    YEARS_2009_2013,
    YEARS_2011_2013,
    series_side,
    unemployment_side,
)
from tallyline.sources.schemas import INDICATOR_FILE_FIELDS, SERIES_FILE_FIELDS
from tallyline.sources.tables import read_source
from tallyline.sources.writers import write_report


def _text_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


# Positional layouts of the delimited inputs: unused positions are placeholders.
NAMES_FILE = _text_schema(["year", "c1", "ethnicity", "first_name"])
PRODUCTS_FILE = _text_schema(["c0", "c1", "c2", "family", "c4", "class_name"])
INCIDENTS_FILE = _text_schema(["c0", "year", "c2", "c3", "c4", "c5", "c6", "c7", "anti_white"])
SERIES_FILE = _text_schema(SERIES_FILE_FIELDS)
INDICATORS_FILE = _text_schema(INDICATOR_FILE_FIELDS)


def read_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """A delimited file with a header line, columns taken by position."""
    return read_source(spark, path, schema, fmt="csv", sep=sep, header=True)


def read_series_file(spark: SparkSession, path: str, series: str) -> DataFrame:
    """A ``year,value,target`` file as yearly-series rows of one series."""
    return read_csv(spark, path, SERIES_FILE).withColumn("series", F.lit(series)).withColumn("area", F.lit(""))


def read_indicators_file(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """An indicators file (either dialect) as indicator rows."""
    return read_csv(spark, path, INDICATORS_FILE, sep).withColumn("area", F.lit(""))


def name_frequency_from_file(spark: SparkSession, names_path: str, ethnicity: str = "HISPANIC") -> DataFrame:
    """``[first_name, n]`` from a names file."""
    return reports.name_frequency(read_csv(spark, names_path, NAMES_FILE), ethnicity)


def class_counts_from_file(spark: SparkSession, products_path: str, family: str = "Live animals") -> DataFrame:
    """``[class_name, n]`` from a products file."""
    return reports.class_counts(read_csv(spark, products_path, PRODUCTS_FILE), family)


def violent_unemployment_from_files(
    spark: SparkSession,
    violent_path: str,
    indicators_path: str,
    years: Sequence[str] = YEARS_2011_2013,
    strict: str = "fail",
    indicators_sep: str = ",",
) -> DataFrame:
    """``[year, violent_rate, unemployment_rate]``; by default a key without one row per side raises."""
    series = read_series_file(spark, violent_path, VIOLENT)
    indicators = read_indicators_file(spark, indicators_path, indicators_sep)
    sources = {
        "violent": series_side(series, VIOLENT, years, "violent_rate"),
        "unemployment": unemployment_side(indicators, years),
    }
    return join_many(sources, ["area", "year"], strict=strict).drop("area")


def crime_unemployment_from_files(
    spark: SparkSession,
    violent_path: str,
    non_violent_path: str,
    indicators_path: str,
    years: Sequence[str] = YEARS_2011_2013,
    strict: str = "fail",
    indicators_sep: str = ",",
) -> DataFrame:
    """``[year, unemployment_rate, non_violent_rate, violent_rate]`` from three files."""
    series = read_series_file(spark, violent_path, VIOLENT).unionByName(
        read_series_file(spark, non_violent_path, NON_VIOLENT)
    )
    indicators = read_indicators_file(spark, indicators_path, indicators_sep)
    return reports.crime_unemployment(series, indicators, years, strict).drop("area")


def crime_poverty_from_files(
    spark: SparkSession, crime_path: str, poverty_path: str, years: Sequence[str] = YEARS_2009_2013
) -> DataFrame:
    """``[year, crime_rate, poverty_rate]``, keeping years that only one file has."""
    series = read_series_file(spark, crime_path, VIOLENT).unionByName(
        read_series_file(spark, poverty_path, POVERTY)
    )
    return reports.crime_poverty(series, years).drop("area")


def incidents_births_from_files(
    spark: SparkSession, incidents_path: str, names_path: str, ethnicity: str = "WHITE NON HISPANIC"
) -> DataFrame:
    """``[year, incidents, ethnicity, name_rows]`` from an incidents file and a names file."""
    incidents = read_csv(spark, incidents_path, INCIDENTS_FILE)
    names = read_csv(spark, names_path, NAMES_FILE)
    return reports.incidents_births(incidents, names, ["year"], ethnicity)


def write_year_report(df: DataFrame, value: F.Column, out_dir: str, single_file: bool = False) -> None:
    """Write ``year<TAB>value`` lines sorted by year."""
    write_report(df, ["year"], value, out_dir, single_file)


# Text forms of the file reports, keyed by the first column.
FILE_REPORT_TEXT = {
    "violent_unemployment": reports.violent_unemployment_text,
    "crime_unemployment": reports.crime_unemployment_text,
    "crime_poverty": lambda: render_fields(["crime_rate", "poverty_rate"]),
    "incidents_births": lambda: render_fields(["incidents", "ethnicity"]),
}
