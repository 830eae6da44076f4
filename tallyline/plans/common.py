"""Derived inputs shared by several jobs: series sides, calendar indicators, valid names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.labels import is_calendar_period, token_at
from tallyline.functions.parsing import (
    empty_as_null,
    is_ascii_digits,
    is_year4,
    parse_births,
    parse_int32,
    parse_small_int,
)
from tallyline.operators.latest import latest_per_key
from tallyline.sources.schemas import NAME_KEY

VIOLENT = "Violent crimes"
NON_VIOLENT = "Non violent crimes"
POVERTY = "Poverty"

# Default year lists of the report jobs, matched as exact text.
YEARS_2011_2013 = ("2011", "2012", "2013")
YEARS_2009_2013 = ("2009", "2010", "2011", "2012", "2013")
YEARS_2009_2016 = ("2009", "2010", "2011", "2012", "2013", "2014", "2015", "2016")


def series_side(
    series: DataFrame, name: str, years: Sequence[str] | None, value_name: str
) -> DataFrame:
    """``[area, year, <value_name>]`` rows of one series, optionally for listed years.

    The value text is unchanged except that empty text becomes null.
    """
    rows = series.where(F.col("series") == F.lit(name))
    if years is not None:
        rows = rows.where(F.col("year").isin(list(years)))
    return rows.select("area", "year", empty_as_null("value").alias(value_name))


def calendar_indicators(indicators: DataFrame, years: Sequence[str] | None = None) -> DataFrame:
    """Calendar-year indicator rows with ``year`` taken from the period label.

    The year is the second hyphen-separated token (``'Calendar Year-2012-revised'``
    gives ``'2012'``); fiscal rows and labels without ``Calendar`` are dropped.
    """
    rows = indicators.where(is_calendar_period("period")).withColumn(
        "year", token_at("period", "-", 1)
    )
    if years is not None:
        rows = rows.where(F.col("year").isin(list(years)))
    return rows


def unemployment_side(indicators: DataFrame, years: Sequence[str] | None) -> DataFrame:
    """``[area, year, unemployment_rate]`` from calendar rows, empty text as null."""
    return calendar_indicators(indicators, years).select(
        "area", "year", empty_as_null("unemployment_rate").alias("unemployment_rate")
    )


def name_rule() -> F.Column:
    """The first validation rule a name count row fails, or null when valid."""
    blank_name = F.col("first_name").isNull() | F.col("first_name").rlike(r"^\s*\z")
    return (
        F.when(~is_year4("year") | F.col("year").isNull(), F.lit("bad_year"))
        .when(blank_name, F.lit("bad_name"))
        .when(~is_ascii_digits("births") | F.col("births").isNull(), F.lit("bad_births"))
    )


def is_valid_name_row() -> F.Column:
    """Valid: four-digit year, non-blank first name, births of ASCII digits only."""
    return (
        is_year4("year")
        & F.col("first_name").isNotNull()
        & ~F.col("first_name").rlike(r"^\s*\z")
        & is_ascii_digits("births")
    )


def typed_name_rows(names: DataFrame) -> DataFrame:
    """Valid rows typed: year int, births bigint, rank int (1-9 digits) or null."""
    return names.where(is_valid_name_row()).select(
        F.col("year").cast("int").alias("year"),
        "gender",
        "ethnicity",
        "first_name",
        parse_births("births").alias("births"),
        parse_small_int("rank").alias("rank"),
        "area",
        "published_at",
    )


NAME_COLUMNS = ("year", "gender", "ethnicity", "first_name", "births", "rank", "area", "published_at")


def name_order() -> list[F.Column]:
    """Which of a natural key's rows is the latest: the largest of these, compared one after the other."""
    return [F.col("published_at"), F.col("births"), F.coalesce(F.col("rank"), F.lit(-1))]


def latest_valid_names(names: DataFrame) -> DataFrame:
    """The latest valid row per natural key (area, year, gender, ethnicity, first_name).

    Latest is the largest ``published_at``; ties go to the largest births,
    then the largest rank with null lowest.  Null key parts equal each other.
    """
    typed = typed_name_rows(names)
    latest = latest_per_key(typed, NAME_KEY, name_order(), ["births", "rank", "published_at"])
    return latest.select(*NAME_COLUMNS)


def incident_total(col: str = "total") -> F.Column:
    """An incident count column read as 32-bit integer text, else null."""
    return parse_int32(col)
