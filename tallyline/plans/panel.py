"""One wide row per jurisdiction and year, combining every source, and its totals per region.

Raw rows of all sources are put below each other with a column for each
measure, and one aggregate per area and year brings them together.  Only the
two sources with repeated or corrected rows are reduced first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.parsing import parse_int32, parse_percent, parse_rate
from tallyline.operators.latest import drop_copies
from tallyline.plans.common import NON_VIOLENT, POVERTY, VIOLENT, calendar_indicators, latest_valid_names
from tallyline.sources.tables import read_table

FIRST_YEAR = 2009
LAST_YEAR = 2017
RATES = {"violent": VIOLENT, "non_violent": NON_VIOLENT, "poverty": POVERTY, "unemployment": "unemployment"}


def _measures(spark: SparkSession, tables_dir: str, first_year: int, last_year: int) -> DataFrame:
    """All measures of every area in ``areas`` and year, with the area's ``region`` and ``population``."""
    years = [str(y) for y in range(first_year, last_year + 1)]
    in_years = F.col("year").isin(years)
    areas = read_table(spark, tables_dir, "areas", ["area", "region", "population"])
    series = read_table(spark, tables_dir, "yearly_series", ["area", "series", "year", "value"])
    indicators = read_table(spark, tables_dir, "indicators", ["period", "unemployment_rate", "area"])
    incidents = drop_copies(read_table(spark, tables_dir, "incident_counts").where(in_years))
    names = latest_valid_names(read_table(spark, tables_dir, "name_counts").where(in_years))
    sources = [
        areas.select("area", F.explode(F.lit(years)).alias("year"), "region", "population", F.lit(True).alias("listed")),
        series.where(in_years).select("area", "year", F.col("series").alias("rate"), parse_rate("value").alias("value")),
        calendar_indicators(indicators, years).select("area", "year", F.lit("unemployment").alias("rate"), parse_percent("unemployment_rate").alias("value")),
        incidents.select("area", "year", parse_int32("total").cast("bigint").alias("incidents")),
        names.select("area", F.col("year").cast("string").alias("year"), F.lit(1).alias("name_rows"), "births"),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
    # A rate counts if the key has exactly one row for it.
    single = [F.when(F.count_if(F.col("rate") == tag) == 1, F.max(F.when(F.col("rate") == tag, F.col("value")))).alias(name) for name, tag in RATES.items()]
    return rows.groupBy("area", "year").agg(
        F.max("listed").alias("listed"), F.max("region").alias("region"), F.max("population").alias("population"), *single,
        *[F.sum(c).alias(c) for c in ("incidents", "name_rows", "births")],
    ).where("listed").withColumn("year", F.col("year").cast("int"))


def area_year_panel(
    spark: SparkSession, tables_dir: str, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """``[area, year, violent, non_violent, poverty, unemployment, incidents, name_rows, births]``."""
    return _measures(spark, tables_dir, first_year, last_year).select("area", "year", *RATES, "incidents", "name_rows", "births")


def regional_yearbook(
    spark: SparkSession, tables_dir: str, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Yearly statistics per region (level ``region``) and for all areas together (level ``all``).

    Counts are sums over the areas.  Rates are means over the areas that have
    one, weighted by population.  Areas without a region form one of their own.
    """
    panel = _measures(spark, tables_dir, first_year, last_year)
    people = F.col("population").cast("decimal(18,0)")
    # Exact sums, so that the order of rows doesn't matter, and then one division.
    total = lambda c: F.sum(c).cast("double")
    means = [F.try_divide(total(F.col(r) * people), total(F.when(F.col(r).isNotNull(), people))).alias(r) for r in RATES]
    return panel.groupingSets([["year", "region"], ["year"]], "year", "region").agg(
        F.grouping("region").alias("together"), F.count("*").alias("areas"),
        *[F.sum(c).alias(c) for c in ("population", "incidents", "births")], *means,
    ).select(
        F.when(F.col("together") == 1, "all").otherwise("region").alias("level"), "region", "year", "areas", "population", "incidents",
        F.try_divide(F.col("incidents") * F.lit(100000.0), F.col("population").cast("double")).alias("per_100k"), "births", *RATES,
    )


_RATE = r"CASE WHEN regexp_full_match({x}, '-?[0-9]+(\.[0-9]{{1,2}})?%?') THEN TRY_CAST(replace({x}, '%', '') AS DECIMAL(9,2)) END"
_PCT = r"CASE WHEN regexp_full_match({x}, '-?[0-9]+(\.[0-9]{{1,2}})?%') THEN TRY_CAST(replace({x}, '%', '') AS DECIMAL(9,2)) END"

AREA_YEAR_PANEL_SQL = rf"""
WITH spine AS (SELECT area, y AS year, CAST(y AS VARCHAR) AS ys FROM areas, range(2009, 2018) t(y)),
s AS (SELECT area, year, series, count(*) AS n, max({_RATE.format(x='value')}) AS v FROM yearly_series GROUP BY ALL),
u AS (SELECT area, string_split(period, '-')[2] AS year, count(*) AS n,
             max({_PCT.format(x='unemployment_rate')}) AS v
      FROM indicators WHERE contains(period, 'Calendar') AND NOT contains(period, 'Fiscal') GROUP BY ALL),
i AS (SELECT area, year,
             sum(CASE WHEN regexp_full_match(total, '[+-]?[0-9]+') THEN try_cast(total AS INTEGER) END)::BIGINT AS incidents
      FROM (SELECT DISTINCT * FROM incident_counts) GROUP BY ALL),
valid AS (
  SELECT CAST(year AS INTEGER) AS year, gender, ethnicity, first_name, TRY_CAST(births AS BIGINT) AS births,
         CASE WHEN regexp_full_match(rank, '[0-9]{{1,9}}') THEN CAST(rank AS INTEGER) END AS rank, area, published_at
  FROM name_counts
  WHERE regexp_full_match(year, '[0-9]{{4}}') AND first_name IS NOT NULL
    AND NOT regexp_full_match(first_name, '\s*') AND regexp_full_match(births, '[0-9]+')),
latest AS (SELECT * FROM valid QUALIFY row_number() OVER (
    PARTITION BY area, year, gender, ethnicity, first_name
    ORDER BY published_at DESC, births DESC, rank DESC NULLS LAST) = 1),
n AS (SELECT area, CAST(year AS VARCHAR) AS year, count(*) AS name_rows, sum(births)::BIGINT AS births
      FROM latest GROUP BY ALL)
SELECT sp.area, sp.year,
       (SELECT v FROM s WHERE s.area = sp.area AND s.year = sp.ys AND s.series = 'Violent crimes' AND n = 1) AS violent,
       (SELECT v FROM s WHERE s.area = sp.area AND s.year = sp.ys AND s.series = 'Non violent crimes' AND n = 1) AS non_violent,
       (SELECT v FROM s WHERE s.area = sp.area AND s.year = sp.ys AND s.series = 'Poverty' AND n = 1) AS poverty,
       (SELECT v FROM u WHERE u.area = sp.area AND u.year = sp.ys AND n = 1) AS unemployment,
       i.incidents, n.name_rows, n.births
FROM spine sp
LEFT JOIN i ON i.area = sp.area AND i.year = sp.ys
LEFT JOIN n ON n.area = sp.area AND n.year = sp.ys
"""

REGIONAL_YEARBOOK_SQL = f"""
WITH panel AS ({AREA_YEAR_PANEL_SQL}),
p AS (SELECT panel.*, a.region, a.population FROM panel JOIN areas a USING (area))
SELECT CASE WHEN grouping(region) = 1 THEN 'all' ELSE 'region' END AS level, region, year, count(*) AS areas,
       sum(population)::BIGINT AS population, sum(incidents)::BIGINT AS incidents,
       sum(incidents) * 100000.0::DOUBLE / nullif(sum(population), 0)::DOUBLE AS per_100k, sum(births)::BIGINT AS births,
       sum(violent::DOUBLE * population) / nullif(sum(population) FILTER (WHERE violent IS NOT NULL), 0) AS violent,
       sum(non_violent::DOUBLE * population) / nullif(sum(population) FILTER (WHERE non_violent IS NOT NULL), 0) AS non_violent,
       sum(poverty::DOUBLE * population) / nullif(sum(population) FILTER (WHERE poverty IS NOT NULL), 0) AS poverty,
       sum(unemployment::DOUBLE * population) / nullif(sum(population) FILTER (WHERE unemployment IS NOT NULL), 0) AS unemployment
FROM p GROUP BY GROUPING SETS ((year, region), (year))
"""
