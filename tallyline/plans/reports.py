"""The tab-separated report jobs: filtered counts and year-aligned series.

Each job is a function ``(spark, tables_dir, **params) -> DataFrame`` that
returns the typed result, plus a ``write_*`` function that renders it to a
sorted text report and refuses an output folder that already exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.labels import label_value, render_fields
from tallyline.functions.parsing import parse_int_or_default
from tallyline.operators.joins import audit_join_keys, join_many, join_outer
from tallyline.operators.relational import count_by, filter_equals
from tallyline.plans.common import (
    NON_VIOLENT,
    POVERTY,
    VIOLENT,
    YEARS_2009_2013,
    YEARS_2009_2016,
    YEARS_2011_2013,
    series_side,
    unemployment_side,
)
from tallyline.sources.tables import read_table
from tallyline.sources.writers import write_report

# SQL of the same results, for checking the jobs against another engine.
NAME_FREQUENCY_SQL = """
SELECT first_name, count(*) AS n
FROM name_counts WHERE ethnicity = 'HISPANIC'
GROUP BY first_name
"""

CLASS_COUNT_SQL = """
SELECT class_name, count(*) AS n
FROM catalog_entries WHERE family = 'Live animals'
GROUP BY class_name
"""

VIOLENT_UNEMPLOYMENT_SQL = """
WITH v AS (
  SELECT area, year, nullif(value, '') AS violent_rate FROM yearly_series
  WHERE series = 'Violent crimes' AND year IN ('2011', '2012', '2013')),
u AS (
  SELECT area, split_part(period, '-', 2) AS year,
         nullif(unemployment_rate, '') AS unemployment_rate
  FROM indicators
  WHERE contains(period, 'Calendar') AND NOT contains(period, 'Fiscal')
    AND split_part(period, '-', 2) IN ('2011', '2012', '2013')),
vc AS (SELECT area, year, count(*) AS c, max(violent_rate) AS violent_rate FROM v GROUP BY 1, 2),
uc AS (SELECT area, year, count(*) AS c, max(unemployment_rate) AS unemployment_rate FROM u GROUP BY 1, 2)
SELECT vc.area, vc.year, vc.violent_rate, uc.unemployment_rate
FROM vc JOIN uc ON vc.area = uc.area AND vc.year = uc.year
WHERE vc.c = 1 AND uc.c = 1
"""

CRIME_POVERTY_SQL = """
WITH c AS (
  SELECT area, year, nullif(value, '') AS crime_rate FROM yearly_series
  WHERE series = 'Violent crimes' AND year IN ('2009', '2010', '2011', '2012', '2013')),
p AS (
  SELECT area, year, nullif(value, '') AS poverty_rate FROM yearly_series
  WHERE series = 'Poverty' AND year IN ('2009', '2010', '2011', '2012', '2013'))
SELECT coalesce(c.area, p.area) AS area, coalesce(c.year, p.year) AS year,
       c.crime_rate, p.poverty_rate
FROM c FULL OUTER JOIN p ON c.area = p.area AND c.year = p.year
"""

POVERTY_UNEMPLOYMENT_SQL = """
WITH p AS (
  SELECT area, year, nullif(value, '') AS poverty_rate FROM yearly_series
  WHERE series = 'Poverty'
    AND year IN ('2009', '2010', '2011', '2012', '2013', '2014', '2015', '2016')),
u AS (
  SELECT area, split_part(period, '-', 2) AS year,
         nullif(unemployment_rate, '') AS unemployment_rate
  FROM indicators
  WHERE contains(period, 'Calendar') AND NOT contains(period, 'Fiscal')
    AND split_part(period, '-', 2)
        IN ('2009', '2010', '2011', '2012', '2013', '2014', '2015', '2016'))
SELECT coalesce(p.area, u.area) AS area, coalesce(p.year, u.year) AS year,
       p.poverty_rate, u.unemployment_rate
FROM p FULL OUTER JOIN u ON p.area = u.area AND p.year = u.year
"""

INCIDENTS_BIRTHS_SQL = """
WITH i AS (
  SELECT year, sum(v) AS incidents FROM (
    SELECT year, CASE WHEN regexp_full_match(anti_white, '[+-]?[0-9]+')
                      THEN coalesce(try_cast(anti_white AS INTEGER), 0) ELSE 0 END AS v
    FROM incident_counts) WHERE v > 0 GROUP BY year),
n AS (
  SELECT year, count(*) AS name_rows FROM name_counts
  WHERE ethnicity = 'WHITE NON HISPANIC' GROUP BY year)
SELECT coalesce(i.year, n.year) AS year, CAST(i.incidents AS BIGINT) AS incidents,
       CASE WHEN n.year IS NOT NULL THEN 'WHITE NON HISPANIC' END AS ethnicity,
       n.name_rows
FROM i FULL OUTER JOIN n ON i.year = n.year
"""

INCIDENTS_BIRTHS_BY_AREA_SQL = """
WITH i AS (
  SELECT area, year, sum(v) AS incidents FROM (
    SELECT area, year, CASE WHEN regexp_full_match(anti_white, '[+-]?[0-9]+')
                      THEN coalesce(try_cast(anti_white AS INTEGER), 0) ELSE 0 END AS v
    FROM incident_counts) WHERE v > 0 GROUP BY area, year),
n AS (
  SELECT area, year, count(*) AS name_rows FROM name_counts
  WHERE ethnicity = 'WHITE NON HISPANIC' GROUP BY area, year)
SELECT coalesce(i.area, n.area) AS area, coalesce(i.year, n.year) AS year,
       CAST(i.incidents AS BIGINT) AS incidents,
       CASE WHEN n.year IS NOT NULL THEN 'WHITE NON HISPANIC' END AS ethnicity,
       n.name_rows
FROM i FULL OUTER JOIN n ON i.area = n.area AND i.year = n.year
"""


# ---------------------------------------------------------------- filtered counts


def name_frequency(names: DataFrame, ethnicity: str = "HISPANIC") -> DataFrame:
    """Rows (not births) per first name among rows of one exact ethnicity label."""
    kept = filter_equals(names.select("ethnicity", "first_name"), "ethnicity", ethnicity)
    return count_by(kept, "first_name", "n")


def name_frequency_report(
    spark: SparkSession, tables_dir: str, ethnicity: str = "HISPANIC"
) -> DataFrame:
    """``[first_name, n]``: name_counts rows per first name for one ethnicity.

    Names are grouped byte for byte (``INES`` and ``Ines`` stay apart); null
    forms one group.  Every repeated or corrected row counts.
    """
    names = read_table(spark, tables_dir, "name_counts", ["ethnicity", "first_name"])
    return name_frequency(names, ethnicity)


def write_name_frequency_report(
    spark: SparkSession, tables_dir: str, out_dir: str, ethnicity: str = "HISPANIC"
) -> None:
    """Write ``first_name<TAB>n`` lines in byte order of the name."""
    df = name_frequency_report(spark, tables_dir, ethnicity)
    write_report(df, ["first_name"], F.col("n").cast("string"), out_dir)


def class_counts(catalog: DataFrame, family: str = "Live animals") -> DataFrame:
    """Rows per class name among catalog rows of one exact family label."""
    kept = filter_equals(catalog.select("family", "class_name"), "family", family)
    return count_by(kept, "class_name", "n")


def class_count_report(
    spark: SparkSession, tables_dir: str, family: str = "Live animals"
) -> DataFrame:
    """``[class_name, n]``: catalog rows per class within one product family."""
    catalog = read_table(spark, tables_dir, "catalog_entries", ["family", "class_name"])
    return class_counts(catalog, family)


def write_class_count_report(
    spark: SparkSession, tables_dir: str, out_dir: str, family: str = "Live animals"
) -> None:
    """Write ``class_name<TAB>n`` lines in byte order of the class."""
    df = class_count_report(spark, tables_dir, family)
    write_report(df, ["class_name"], F.col("n").cast("string"), out_dir)


# ---------------------------------------------------------------- aligned series


def violent_unemployment(
    series: DataFrame, indicators: DataFrame, years: Sequence[str] = YEARS_2011_2013
) -> DataFrame:
    """Violent crime rate beside unemployment for keys with exactly one row per side."""
    sources = {
        "violent": series_side(series, VIOLENT, years, "violent_rate"),
        "unemployment": unemployment_side(indicators, years),
    }
    return join_many(sources, ["area", "year"], strict="drop")


def violent_unemployment_keys(
    series: DataFrame, indicators: DataFrame, years: Sequence[str] = YEARS_2011_2013
) -> DataFrame:
    """Keys failing the one-row-per-source check of ``violent_unemployment``."""
    sources = {
        "violent": series_side(series, VIOLENT, years, "violent_rate"),
        "unemployment": unemployment_side(indicators, years),
    }
    return audit_join_keys(sources, ["area", "year"]).where(F.col("status") != "ok")


def crime_unemployment(
    series: DataFrame,
    indicators: DataFrame,
    years: Sequence[str] = YEARS_2011_2013,
    strict: str = "drop",
) -> DataFrame:
    """Unemployment beside the non-violent and violent crime rates, one row per source.

    The three sources meet in a single aggregate (one shuffle); ``strict``
    is ``'drop'`` (leave out keys without exactly one row per source) or
    ``'fail'`` (raise on the first such key).
    """
    sources = {
        "unemployment": unemployment_side(indicators, years),
        "non_violent": series_side(series, NON_VIOLENT, years, "non_violent_rate"),
        "violent": series_side(series, VIOLENT, years, "violent_rate"),
    }
    return join_many(sources, ["area", "year"], strict=strict)


def crime_unemployment_keys(
    series: DataFrame, indicators: DataFrame, years: Sequence[str] = YEARS_2011_2013
) -> DataFrame:
    """Keys failing the one-row-per-source check of ``crime_unemployment``."""
    sources = {
        "unemployment": unemployment_side(indicators, years),
        "non_violent": series_side(series, NON_VIOLENT, years, "non_violent_rate"),
        "violent": series_side(series, VIOLENT, years, "violent_rate"),
    }
    return audit_join_keys(sources, ["area", "year"]).where(F.col("status") != "ok")


def crime_poverty(series: DataFrame, years: Sequence[str] = YEARS_2009_2013) -> DataFrame:
    """Full outer pairing of violent crime and poverty rows per area and year."""
    crime = series_side(series, VIOLENT, years, "crime_rate")
    poverty = series_side(series, POVERTY, years, "poverty_rate")
    return join_outer(crime, poverty, ["area", "year"]).select("area", "year", "crime_rate", "poverty_rate")


def poverty_unemployment(
    series: DataFrame, indicators: DataFrame, years: Sequence[str] = YEARS_2009_2016
) -> DataFrame:
    """Full outer pairing of poverty and calendar unemployment rows per area and year."""
    poverty = series_side(series, POVERTY, years, "poverty_rate")
    unemployment = unemployment_side(indicators, years)
    return join_outer(poverty, unemployment, ["area", "year"]).select(
        "area", "year", "poverty_rate", "unemployment_rate"
    )


def violent_unemployment_text() -> F.Column:
    """Report text: ``Violent crimes rate: {violent_rate}% Unemployment rate: {unemployment_rate}``."""
    return F.concat(
        label_value(F.coalesce("violent_rate", F.lit("null")), "Violent crimes rate: ", "%"),
        label_value(F.coalesce("unemployment_rate", F.lit("null")), " Unemployment rate: "),
    )


def crime_unemployment_text() -> F.Column:
    """Report text: unemployment, then non-violent and violent crime rates with ``%``."""
    return F.concat(
        label_value(F.coalesce("unemployment_rate", F.lit("null")), "Unemployment rate: "),
        label_value(F.coalesce("non_violent_rate", F.lit("null")), " Non violent crimes rate: ", "%"),
        label_value(F.coalesce("violent_rate", F.lit("null")), " Violent crimes rate: ", "%"),
    )


def _series_and_indicators(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    series = read_table(spark, tables_dir, "yearly_series", ["year", "value", "series", "area"])
    indicators = read_table(spark, tables_dir, "indicators", ["period", "unemployment_rate", "area"])
    return series, indicators


def violent_unemployment_report(
    spark: SparkSession, tables_dir: str, years: Sequence[str] = YEARS_2011_2013
) -> DataFrame:
    """``[area, year, violent_rate, unemployment_rate]`` for keys with one row per side.

    Keys with zero or several rows on a side give no row; they are listed by
    ``violent_unemployment_audit``.  Rates are the published text.
    """
    return violent_unemployment(*_series_and_indicators(spark, tables_dir), years)


def violent_unemployment_audit(
    spark: SparkSession, tables_dir: str, years: Sequence[str] = YEARS_2011_2013
) -> DataFrame:
    """Keys failing the one-row-per-source check: source, row count and status."""
    return violent_unemployment_keys(*_series_and_indicators(spark, tables_dir), years)


def write_violent_unemployment_report(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    audit_dir: str,
    years: Sequence[str] = YEARS_2011_2013,
) -> None:
    """Write the report lines and, separately, the keys that failed the check."""
    df = violent_unemployment_report(spark, tables_dir, years)
    write_report(df, ["area", "year"], violent_unemployment_text(), out_dir)
    audit = violent_unemployment_audit(spark, tables_dir, years)
    audit.orderBy("area", "year", "source").write.mode("errorifexists").parquet(audit_dir)


def crime_unemployment_report(
    spark: SparkSession, tables_dir: str, years: Sequence[str] = YEARS_2011_2013
) -> DataFrame:
    """``[area, year, unemployment_rate, non_violent_rate, violent_rate]``, one row per source."""
    return crime_unemployment(*_series_and_indicators(spark, tables_dir), years)


def crime_unemployment_audit(
    spark: SparkSession, tables_dir: str, years: Sequence[str] = YEARS_2011_2013
) -> DataFrame:
    """Keys the three-way alignment leaves out: source, row count, missing or duplicate."""
    return crime_unemployment_keys(*_series_and_indicators(spark, tables_dir), years)


def write_crime_unemployment_report(
    spark: SparkSession, tables_dir: str, out_dir: str, years: Sequence[str] = YEARS_2011_2013
) -> None:
    """Write ``area<TAB>year<TAB>Unemployment rate: .. Non violent crimes rate: ..% ..`` lines."""
    df = crime_unemployment_report(spark, tables_dir, years)
    write_report(df, ["area", "year"], crime_unemployment_text(), out_dir)


def crime_poverty_report(
    spark: SparkSession, tables_dir: str, years: Sequence[str] = YEARS_2009_2013
) -> DataFrame:
    """``[area, year, crime_rate, poverty_rate]``: full outer pairing per area and year.

    Every crime row meets every poverty row of its key; a row without a
    partner keeps null on the other side.
    """
    series = read_table(spark, tables_dir, "yearly_series", ["year", "value", "series", "area"])
    return crime_poverty(series, years)


def write_crime_poverty_report(
    spark: SparkSession, tables_dir: str, out_dir: str, years: Sequence[str] = YEARS_2009_2013
) -> None:
    """Write ``area<TAB>year<TAB>{crime_rate} {poverty_rate}`` lines."""
    df = crime_poverty_report(spark, tables_dir, years)
    write_report(df, ["area", "year"], render_fields(["crime_rate", "poverty_rate"]), out_dir)


def poverty_unemployment_report(
    spark: SparkSession, tables_dir: str, years: Sequence[str] = YEARS_2009_2016
) -> DataFrame:
    """``[area, year, poverty_rate, unemployment_rate]``: full outer pairing per key."""
    return poverty_unemployment(*_series_and_indicators(spark, tables_dir), years)


def write_poverty_unemployment_report(
    spark: SparkSession, tables_dir: str, out_dir: str, years: Sequence[str] = YEARS_2009_2016
) -> None:
    """Write ``area<TAB>year<TAB>{poverty_rate} {unemployment_rate}`` lines."""
    df = poverty_unemployment_report(spark, tables_dir, years)
    write_report(df, ["area", "year"], render_fields(["poverty_rate", "unemployment_rate"]), out_dir)


# ---------------------------------------------------------------- incidents beside births


def incidents_births(
    incidents: DataFrame,
    names: DataFrame,
    keys: Sequence[str] = ("year",),
    ethnicity: str = "WHITE NON HISPANIC",
) -> DataFrame:
    """Positive anti-white incident totals beside name rows of one label, per key.

    Both sides are aggregated before the full outer join, so the skewed
    year key is never joined on raw rows.
    """
    keys = list(keys)
    value = parse_int_or_default("anti_white", 0)
    inc = (
        incidents.select(*keys, value.alias("v"))
        .where(F.col("v") > 0)
        .groupBy(*keys)
        .agg(F.sum(F.col("v").cast("bigint")).alias("incidents"))
    )
    kept = filter_equals(names.select(*keys, "ethnicity"), "ethnicity", ethnicity)
    births = count_by(kept, keys, "name_rows").withColumn("_has_names", F.lit(True))
    return join_outer(inc, births, keys).select(
        *keys,
        "incidents",
        F.when(F.col("_has_names"), F.lit(ethnicity)).alias("ethnicity"),
        "name_rows",
    )


def incidents_births_report(
    spark: SparkSession, tables_dir: str, ethnicity: str = "WHITE NON HISPANIC"
) -> DataFrame:
    """``[year, incidents, ethnicity, name_rows]`` per year text present on either side.

    Incidents sum the positive anti-white counts (unparseable text counts 0);
    name_rows counts name rows of the exact ethnicity label.  Both sides are
    aggregated before the join, so the year key is never joined raw.
    """
    incidents = read_table(spark, tables_dir, "incident_counts", ["year", "anti_white"])
    names = read_table(spark, tables_dir, "name_counts", ["year", "ethnicity"])
    return incidents_births(incidents, names, ["year"], ethnicity)


def write_incidents_births_report(
    spark: SparkSession, tables_dir: str, out_dir: str, ethnicity: str = "WHITE NON HISPANIC"
) -> None:
    """Write ``year<TAB>{incidents} {ethnicity}`` lines sorted by year."""
    df = incidents_births_report(spark, tables_dir, ethnicity)
    write_report(df, ["year"], render_fields(["incidents", "ethnicity"]), out_dir)


def incidents_births_by_area(
    spark: SparkSession, tables_dir: str, ethnicity: str = "WHITE NON HISPANIC"
) -> DataFrame:
    """``incidents_births_report`` keyed by area and year."""
    incidents = read_table(spark, tables_dir, "incident_counts", ["area", "year", "anti_white"])
    names = read_table(spark, tables_dir, "name_counts", ["area", "year", "ethnicity"])
    return incidents_births(incidents, names, ["area", "year"], ethnicity)

CRIME_UNEMPLOYMENT_SQL = """
WITH s AS (
  SELECT area, year, 'violent' AS src, nullif(value, '') AS v FROM yearly_series
  WHERE series = 'Violent crimes' AND year IN ('2011', '2012', '2013')
  UNION ALL
  SELECT area, year, 'non_violent', nullif(value, '') FROM yearly_series
  WHERE series = 'Non violent crimes' AND year IN ('2011', '2012', '2013')
  UNION ALL
  SELECT area, split_part(period, '-', 2), 'unemployment', nullif(unemployment_rate, '') FROM indicators
  WHERE contains(period, 'Calendar') AND NOT contains(period, 'Fiscal')
    AND split_part(period, '-', 2) IN ('2011', '2012', '2013'))
SELECT area, year, max(v) FILTER (WHERE src = 'unemployment') AS unemployment_rate,
       max(v) FILTER (WHERE src = 'non_violent') AS non_violent_rate,
       max(v) FILTER (WHERE src = 'violent') AS violent_rate
FROM s GROUP BY area, year
HAVING count(*) FILTER (WHERE src = 'violent') = 1 AND count(*) FILTER (WHERE src = 'non_violent') = 1
   AND count(*) FILTER (WHERE src = 'unemployment') = 1
"""

VIOLENT_UNEMPLOYMENT_AUDIT_SQL = """
WITH s AS (
  SELECT area, year, 'violent' AS source FROM yearly_series
  WHERE series = 'Violent crimes' AND year IN ('2011', '2012', '2013')
  UNION ALL
  SELECT area, split_part(period, '-', 2), 'unemployment' FROM indicators
  WHERE contains(period, 'Calendar') AND NOT contains(period, 'Fiscal')
    AND split_part(period, '-', 2) IN ('2011', '2012', '2013')),
k AS (SELECT DISTINCT area, year FROM s),
c AS (SELECT k.area, k.year, src.source,
             (SELECT count(*) FROM s WHERE s.area = k.area AND s.year = k.year AND s.source = src.source) AS n_rows
      FROM k, (SELECT unnest(['violent', 'unemployment']) AS source) src)
SELECT area, year, source, n_rows, CASE WHEN n_rows = 0 THEN 'missing' ELSE 'duplicate' END AS status
FROM c WHERE n_rows <> 1
"""

CRIME_UNEMPLOYMENT_AUDIT_SQL = """
WITH s AS (
  SELECT area, year, 'violent' AS source FROM yearly_series
  WHERE series = 'Violent crimes' AND year IN ('2011', '2012', '2013')
  UNION ALL
  SELECT area, year, 'non_violent' FROM yearly_series
  WHERE series = 'Non violent crimes' AND year IN ('2011', '2012', '2013')
  UNION ALL
  SELECT area, split_part(period, '-', 2), 'unemployment' FROM indicators
  WHERE contains(period, 'Calendar') AND NOT contains(period, 'Fiscal')
    AND split_part(period, '-', 2) IN ('2011', '2012', '2013')),
k AS (SELECT DISTINCT area, year FROM s),
c AS (SELECT k.area, k.year, src.source,
             (SELECT count(*) FROM s WHERE s.area = k.area AND s.year = k.year AND s.source = src.source) AS n_rows
      FROM k, (SELECT unnest(['unemployment', 'non_violent', 'violent']) AS source) src)
SELECT area, year, source, n_rows, CASE WHEN n_rows = 0 THEN 'missing' ELSE 'duplicate' END AS status
FROM c WHERE n_rows <> 1
"""
