"""Jobs over yearly series (crime, poverty) and economic indicators.

Series values are published text: crime rates bare (``'4.6'``), poverty with
``%`` (``'16.2%'``).  Typed views read them as decimals without dividing by
100; reports keep the text.  Indicator years come from period labels
(``'Calendar Year-2012'``), and only calendar rows carry the unemployment
rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.labels import classify_by_content, token_at
from tallyline.functions.parsing import (
    empty_as_null,
    is_year4,
    parse_grouped_bigint,
    parse_money,
    parse_percent,
    parse_rate,
    trimmed,
)
from tallyline.operators.joins import audit_join_keys, join_many
from tallyline.operators.relational import collect_by, pivot_by_source, union_sources
from tallyline.plans.common import NON_VIOLENT, POVERTY, VIOLENT, calendar_indicators, series_side, unemployment_side
from tallyline.plans.landing import all_series_lines
from tallyline.sources.tables import read_table

PLAIN_RATE = r"^-?[0-9]+(\.[0-9]{1,2})?\z"


def _series(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    return read_table(spark, tables_dir, "yearly_series", columns)


def _indicators(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    return read_table(spark, tables_dir, "indicators", columns)


def _trimmed_year() -> F.Column:
    """Year text with surrounding spaces removed, as int when four ASCII digits."""
    t = trimmed("year")
    return F.when(is_year4(t), t.cast("int"))


# ---------------------------------------------------------------- typed views


def yearly_series_typed_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[area, series, year, value, is_percent, target]`` with numbers as decimal(9,2)."""
    df = _series(spark, tables_dir)
    value = parse_rate("value")
    is_percent = (
        F.when(F.col("value").isNull(), F.lit(None).cast("boolean"))
        .when(F.col("value").endswith("%"), F.lit(True))
        .when(value.isNotNull(), F.lit(False))
    )
    return df.select(
        "area",
        "series",
        _trimmed_year().alias("year"),
        value.alias("value"),
        is_percent.alias("is_percent"),
        parse_rate("target").alias("target"),
    )


def indicators_typed_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator text as numbers with a derived year and a calendar/fiscal kind."""
    df = _indicators(spark, tables_dir)
    token = token_at("period", "-", 1)
    kind = (
        F.when(F.col("period").contains("Calendar"), F.lit("calendar"))
        .when(F.col("period").contains("Fiscal"), F.lit("fiscal"))
    )
    return df.select(
        "area",
        "period",
        F.when(is_year4(token), token.cast("int")).alias("year"),
        kind.alias("kind"),
        parse_grouped_bigint("population").alias("population"),
        parse_money("income").alias("income"),
        parse_percent("unemployment_rate").alias("unemployment_rate"),
        parse_percent("workforce_share").alias("workforce_share"),
        parse_grouped_bigint("enrollment").alias("enrollment"),
        parse_money("tax").alias("tax"),
        parse_money("debt").alias("debt"),
    )


# ---------------------------------------------------------------- per-series summaries


def series_target_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last observed value against the published target per area and series."""
    df = _series(spark, tables_dir).select(
        "area", "series", _trimmed_year().alias("y"),
        parse_rate("value").alias("v"), parse_rate("target").alias("t"),
    ).where(F.col("y").isNotNull())
    last = F.max(F.when(F.col("v").isNotNull(), F.struct(F.col("y"), F.col("v")))).alias("_last")
    tgt = F.max(F.when(F.col("t").isNotNull(), F.struct(F.col("y"), F.col("t")))).alias("_tgt")
    return (
        df.groupBy("area", "series")
        .agg(last, tgt)
        .where(F.col("_last").isNotNull() | F.col("_tgt").isNotNull())
        .select(
            "area",
            "series",
            F.col("_last.y").alias("last_year"),
            F.col("_last.v").alias("last_value"),
            F.col("_tgt.t").alias("target"),
            (F.col("_tgt.t") - F.col("_last.v")).cast("decimal(10,2)").alias("gap"),
        )
    )


def series_year_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last valued year, valued rows, missing and repeated years per series."""
    df = _series(spark, tables_dir, ["area", "series", "year", "value"]).select(
        "area", "series", _trimmed_year().alias("y"),
        (F.col("value").isNotNull() & (F.col("value") != "")).alias("valued"),
    ).where(F.col("y").isNotNull())
    per_year = df.groupBy("area", "series", "y").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("valued").alias("valued")
    )
    per_series = per_year.groupBy("area", "series").agg(
        F.min(F.when(F.col("valued") > 0, F.col("y"))).alias("first_year"),
        F.max(F.when(F.col("valued") > 0, F.col("y"))).alias("last_year"),
        F.sum("valued").alias("n_values"),
        F.collect_list(F.when(F.col("valued") > 0, F.col("y"))).alias("_valued_years"),
        F.array_sort(F.collect_list(F.when(F.col("rows") > 1, F.col("y")))).alias("repeated"),
    )
    return per_series.where(F.col("n_values") > 0).select(
        "area",
        "series",
        "first_year",
        "last_year",
        F.col("n_values").cast("bigint").alias("n_values"),
        F.array_except(F.sequence("first_year", "last_year"), F.col("_valued_years")).alias("missing"),
        "repeated",
    )


def indicator_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year growth of population and income from single calendar rows."""
    cal = calendar_indicators(_indicators(spark, tables_dir, ["period", "population", "income", "area"]))
    cal = cal.where(is_year4("year"))
    per = (
        cal.groupBy("area", F.col("year").cast("int").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.max(parse_grouped_bigint("population")).alias("population"),
            F.max(parse_money("income")).alias("income"),
        )
        .where(F.col("_n") == 1)
        .drop("_n")
    )
    prev = per.select(
        "area",
        (F.col("year") + 1).alias("year"),
        F.col("population").alias("prev_population"),
        F.col("income").alias("_prev_income"),
    )

    def growth(cur: str, old: str) -> F.Column:
        return F.try_divide(F.col(cur).cast("double"), F.col(old).cast("double")) - 1

    return per.join(prev, ["area", "year"]).select(
        "area",
        "year",
        "population",
        "prev_population",
        F.when(F.col("prev_population") != 0, growth("population", "prev_population")).alias("population_growth"),
        F.when(F.col("_prev_income") != 0, growth("income", "_prev_income")).alias("income_growth"),
    )


def crime_unemployment_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation over years of violent crime and unemployment, per area.

    Both rates have at most two decimals, so they are scaled to integers and
    every sum is exact; only the final ratio is a floating step.  The result
    does not depend on the order rows arrive in, and zero variance (a
    constant series) is recognised exactly.
    """
    series = _series(spark, tables_dir, ["area", "series", "year", "value"])
    cents = "decimal(38,0)"
    violent = (
        series.where((F.col("series") == VIOLENT) & is_year4("year") & F.col("value").rlike(PLAIN_RATE))
        .groupBy("area", "year")
        .agg(F.count(F.lit(1)).alias("_n"), F.max(F.col("value").try_cast("decimal(11,2)")).alias("x"))
        .where((F.col("_n") == 1) & F.col("x").isNotNull())
        .drop("_n")
    )
    cal = calendar_indicators(_indicators(spark, tables_dir, ["period", "unemployment_rate", "area"]))
    unemployment = (
        cal.withColumn("_u", parse_percent("unemployment_rate"))
        .where(F.col("_u").isNotNull())
        .groupBy("area", "year")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("_u").alias("y"))
        .where(F.col("_n") == 1)
        .drop("_n")
    )
    paired = violent.join(unemployment, ["area", "year"]).select(
        "area", (F.col("x") * 100).cast(cents).alias("x"), (F.col("y") * 100).cast(cents).alias("y")
    )
    stats = paired.groupBy("area").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("y") * F.col("y")).alias("syy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
    )
    n = F.col("n_years").cast(cents)
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    r = cov.cast("double") / F.sqrt(vx.cast("double") * vy.cast("double"))
    ok = (F.col("n_years") >= 3) & (vx > 0) & (vy > 0)
    return stats.select("area", "n_years", F.when(ok, r).alias("correlation"))


def series_linear_forecast(
    spark: SparkSession, tables_dir: str, year_to_forecast: int = 2017
) -> DataFrame:
    """Least-squares line per area and series, its value at ``year_to_forecast``, and the target."""
    df = _series(spark, tables_dir).select(
        "area", "series", _trimmed_year().alias("y"),
        parse_rate("value").alias("v"), parse_rate("target").alias("t"),
    ).where(F.col("y").isNotNull())
    per_year = df.groupBy("area", "series", "y").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max("v").alias("v"),
        F.count_if(F.col("t").isNotNull()).alias("_nt"),
        F.max("t").alias("t"),
    )
    points = per_year.where((F.col("_rows") == 1) & F.col("v").isNotNull())
    cents = "decimal(38,0)"
    pts = points.select(
        "area", "series", F.col("y").cast(cents).alias("y"), (F.col("v") * 100).cast(cents).alias("v")
    )
    fit = pts.groupBy("area", "series").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_distinct("y").alias("_years"),
        F.sum("y").alias("sy"), F.sum("v").alias("sv"),
        F.sum(F.col("y") * F.col("y")).alias("syy"), F.sum(F.col("y") * F.col("v")).alias("syv"),
    ).where((F.col("n_points") >= 3) & (F.col("_years") >= 2))
    # Least squares from exact sums (values scaled by 100 to integers); the
    # floating steps come last, so the fit does not depend on row order.
    n = F.col("n_points").cast(cents)
    num = n * F.col("syv") - F.col("sy") * F.col("sv")
    den = n * F.col("syy") - F.col("sy") * F.col("sy")
    fit = fit.withColumn("slope", num.cast("double") / den.cast("double") / F.lit(100.0)).withColumn(
        "_b", (F.col("sv").cast("double") / F.lit(100.0) - F.col("slope") * F.col("sy").cast("double"))
        / F.col("n_points").cast("double"),
    )
    target = per_year.where((F.col("y") == year_to_forecast) & (F.col("_nt") == 1)).select(
        "area", "series", F.col("t").alias("target")
    )
    return fit.join(target, ["area", "series"], "left").select(
        "area",
        "series",
        "n_points",
        "slope",
        (F.col("_b") + F.col("slope") * F.lit(float(year_to_forecast))).alias("forecast"),
        "target",
    )


# ---------------------------------------------------------------- reshaping


def pivot_series_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three series side by side per area and year, with row counts per series."""
    df = _series(spark, tables_dir).withColumn("value", empty_as_null("value"))
    wide = pivot_by_source(
        df,
        ["area", "year"],
        "series",
        "value",
        {VIOLENT: "violent", NON_VIOLENT: "non_violent", POVERTY: "poverty"},
        count_prefix="n_",
    )
    return wide.select(
        "area", "year", "violent", "non_violent", "poverty",
        F.col("n_violent").cast("bigint"), F.col("n_non_violent").cast("bigint"),
        F.col("n_poverty").cast("bigint"),
    )


def collect_series_values(
    spark: SparkSession, tables_dir: str, max_values: int | None = None
) -> DataFrame:
    """All value texts per area and year, sorted by bytes, duplicates kept.

    With ``max_values`` the job fails, naming a key, when any group is larger.
    """
    df = _series(spark, tables_dir, ["area", "year", "value"]).where(
        F.col("value").isNotNull() & (F.col("value") != "")
    )
    return collect_by(df, ["area", "year"], "value", max_values)


DEFAULT_TAG_RULES = (("%", "percent"),)


def classify_series_values(
    spark: SparkSession,
    tables_dir: str,
    rules: Sequence[tuple[str, str]] = DEFAULT_TAG_RULES,
    default: str = "rate",
) -> DataFrame:
    """Each non-null value tagged by the first rule whose needle it contains."""
    df = _series(spark, tables_dir, ["area", "series", "year", "value"]).where(F.col("value").isNotNull())
    return df.withColumn("tag", classify_by_content("value", rules, default))


def union_series_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the series table and of the landed series files, tagged, duplicates kept."""
    table = _series(spark, tables_dir).select(
        "area", "series", "year", empty_as_null("value").alias("value"),
        empty_as_null("target").alias("target"),
    )
    files = all_series_lines(spark, tables_dir).drop("line_number")
    return union_sources({"table": table, "files": files}).select(
        "source", "area", "series", "year", "value", "target"
    )


def audit_series_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area, year and source: rows and ``ok`` / ``missing`` / ``duplicate``."""
    series = _series(spark, tables_dir, ["area", "series", "year"])
    cal = calendar_indicators(_indicators(spark, tables_dir, ["period", "area"]))
    sources = {
        "violent": series.where(F.col("series") == VIOLENT),
        "non_violent": series.where(F.col("series") == NON_VIOLENT),
        "poverty": series.where(F.col("series") == POVERTY),
        "unemployment": cal,
    }
    return audit_join_keys(sources, ["area", "year"])


def strict_series_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[area, year, violent_rate, non_violent_rate, poverty_rate, unemployment_rate]`` where each source has exactly one row.

    Rates are text as published, empty text as null.
    """
    series = _series(spark, tables_dir, ["area", "series", "year", "value"])
    sides = {name: series_side(series, tag, None, f"{name}_rate") for name, tag in (("violent", VIOLENT), ("non_violent", NON_VIOLENT), ("poverty", POVERTY))}
    sides["unemployment"] = unemployment_side(_indicators(spark, tables_dir, ["period", "unemployment_rate", "area"]), None)
    return join_many(sides, ["area", "year"], strict="drop")


# ---------------------------------------------------------------- SQL of the same results

_RATE = r"CASE WHEN regexp_full_match({x}, '-?[0-9]+(\.[0-9]{{1,2}})?%?') THEN TRY_CAST(replace({x}, '%', '') AS DECIMAL(9,2)) END"
_TYEAR = r"CASE WHEN regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[0-9]{4}') THEN CAST(regexp_replace(year, '^\s+|\s+$', '', 'g') AS INTEGER) END"
_CAL = "contains(period, 'Calendar') AND NOT contains(period, 'Fiscal')"
_TOKEN_YEAR = "string_split(period, '-')[2]"

YEARLY_SERIES_TYPED_VIEW_SQL = f"""
SELECT area, series, {_TYEAR} AS year, {_RATE.format(x='value')} AS value,
       CASE WHEN value IS NULL THEN NULL WHEN suffix(value, '%') THEN true
            WHEN {_RATE.format(x='value')} IS NOT NULL THEN false END AS is_percent,
       {_RATE.format(x='target')} AS target
FROM yearly_series
"""

_MONEY = r"CASE WHEN regexp_full_match({x}, '\$([0-9]+|[0-9]{{1,3}}(,[0-9]{{3}})+)(\.[0-9]{{0,2}})? *') THEN TRY_CAST(regexp_replace(regexp_replace({x}, '[$, ]', '', 'g'), '\.$', '') AS DECIMAL(18,2)) END"
_GROUPED = "CASE WHEN regexp_full_match({x}, '([0-9]+|[0-9]{{1,3}}(,[0-9]{{3}})+)') THEN TRY_CAST(replace({x}, ',', '') AS BIGINT) END"
_PCT = r"CASE WHEN regexp_full_match({x}, '-?[0-9]+(\.[0-9]{{1,2}})?%') THEN TRY_CAST(replace({x}, '%', '') AS DECIMAL(9,2)) END"

INDICATORS_TYPED_VIEW_SQL = f"""
SELECT area, period,
       CASE WHEN regexp_full_match({_TOKEN_YEAR}, '[0-9]{{4}}') THEN CAST({_TOKEN_YEAR} AS INTEGER) END AS year,
       CASE WHEN contains(period, 'Calendar') THEN 'calendar' WHEN contains(period, 'Fiscal') THEN 'fiscal' END AS kind,
       {_GROUPED.format(x='population')} AS population, {_MONEY.format(x='income')} AS income,
       {_PCT.format(x='unemployment_rate')} AS unemployment_rate, {_PCT.format(x='workforce_share')} AS workforce_share,
       {_GROUPED.format(x='enrollment')} AS enrollment, {_MONEY.format(x='tax')} AS tax, {_MONEY.format(x='debt')} AS debt
FROM indicators
"""

SERIES_TARGET_GAP_SQL = f"""
WITH p AS (SELECT area, series, {_TYEAR} AS y, {_RATE.format(x='value')} AS v, {_RATE.format(x='target')} AS t
           FROM yearly_series),
p2 AS (SELECT * FROM p WHERE y IS NOT NULL),
l AS (SELECT area, series, arg_max(y, (y, v)) AS last_year, arg_max(v, (y, v)) AS last_value
      FROM p2 WHERE v IS NOT NULL GROUP BY 1, 2),
t AS (SELECT area, series, arg_max(t, (y, t)) AS target FROM p2 WHERE t IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(l.area, t.area) AS area, coalesce(l.series, t.series) AS series, l.last_year, l.last_value,
       t.target, CAST(t.target - l.last_value AS DECIMAL(10,2)) AS gap
FROM l FULL OUTER JOIN t ON l.area = t.area AND l.series = t.series
"""

SERIES_YEAR_COVERAGE_SQL = f"""
WITH p AS (SELECT area, series, {_TYEAR} AS y, value IS NOT NULL AND value <> '' AS valued FROM yearly_series),
py AS (SELECT area, series, y, count(*) AS rows, count(*) FILTER (WHERE valued) AS valued
       FROM p WHERE y IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT area, series, min(y) FILTER (WHERE valued > 0) AS first_year,
             max(y) FILTER (WHERE valued > 0) AS last_year, sum(valued)::BIGINT AS n_values,
             list(y) FILTER (WHERE valued > 0) AS vy,
             list_sort(coalesce(list(y) FILTER (WHERE rows > 1), [])) AS repeated
      FROM py GROUP BY 1, 2)
SELECT area, series, first_year, last_year, n_values,
       list_filter(range(first_year, last_year + 1), lambda x: NOT list_contains(vy, x)) AS missing,
       repeated
FROM s WHERE n_values > 0
"""

INDICATOR_GROWTH_SQL = f"""
WITH c AS (SELECT area, CAST({_TOKEN_YEAR} AS INTEGER) AS year, {_GROUPED.format(x='population')} AS population,
                  {_MONEY.format(x='income')} AS income
           FROM indicators WHERE {_CAL} AND regexp_full_match({_TOKEN_YEAR}, '[0-9]{{4}}')),
one AS (SELECT area, year, max(population) AS population, max(income) AS income FROM c
        GROUP BY 1, 2 HAVING count(*) = 1)
SELECT a.area, a.year, a.population, b.population AS prev_population,
       CASE WHEN b.population <> 0 THEN a.population::DOUBLE / b.population::DOUBLE - 1 END AS population_growth,
       CASE WHEN b.income <> 0 THEN a.income::DOUBLE / b.income::DOUBLE - 1 END AS income_growth
FROM one a JOIN one b ON a.area = b.area AND b.year = a.year - 1
"""

CRIME_UNEMPLOYMENT_CORRELATION_SQL = f"""
WITH v AS (SELECT area, year, max(TRY_CAST(value AS DECIMAL(11,2))) AS x FROM yearly_series
           WHERE series = 'Violent crimes' AND regexp_full_match(year, '[0-9]{{4}}')
             AND regexp_full_match(value, '-?[0-9]+(\\.[0-9]{{1,2}})?')
           GROUP BY 1, 2 HAVING count(*) = 1),
u AS (SELECT area, {_TOKEN_YEAR} AS year, max({_PCT.format(x='unemployment_rate')}) AS y
      FROM indicators WHERE {_CAL} AND {_PCT.format(x='unemployment_rate')} IS NOT NULL
      GROUP BY 1, 2 HAVING count(*) = 1),
p AS (SELECT v.area, CAST(x * 100 AS HUGEINT) AS x, CAST(y * 100 AS HUGEINT) AS y
      FROM v JOIN u ON v.area = u.area AND v.year = u.year),
s AS (SELECT area, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(y * y) AS syy,
             sum(x * y) AS sxy FROM p GROUP BY area)
SELECT area, n AS n_years,
       CASE WHEN n >= 3 AND n * sxx - sx * sx > 0 AND n * syy - sy * sy > 0
            THEN (n * sxy - sx * sy)::DOUBLE / sqrt((n * sxx - sx * sx)::DOUBLE * (n * syy - sy * sy)::DOUBLE)
       END AS correlation
FROM s
"""

SERIES_LINEAR_FORECAST_SQL = f"""
WITH p AS (SELECT area, series, {_TYEAR} AS y, {_RATE.format(x='value')} AS v, {_RATE.format(x='target')} AS t
           FROM yearly_series),
py AS (SELECT area, series, y, count(*) AS rows, max(v) AS v, count(t) AS nt, max(t) AS t
       FROM p WHERE y IS NOT NULL GROUP BY 1, 2, 3),
pts AS (SELECT area, series, CAST(y AS HUGEINT) AS y, CAST(v * 100 AS HUGEINT) AS v
        FROM py WHERE rows = 1 AND v IS NOT NULL),
f AS (SELECT area, series, count(*) AS n_points, sum(y) AS sy, sum(v) AS sv, sum(y * y) AS syy,
             sum(y * v) AS syv
      FROM pts GROUP BY 1, 2 HAVING count(*) >= 3 AND count(DISTINCT y) >= 2),
g AS (SELECT *, (n_points * syv - sy * sv)::DOUBLE / (n_points * syy - sy * sy)::DOUBLE / 100.0 AS slope FROM f),
tg AS (SELECT area, series, t AS target FROM py WHERE y = 2017 AND nt = 1)
SELECT g.area, g.series, g.n_points, g.slope,
       (g.sv::DOUBLE / 100.0 - g.slope * g.sy::DOUBLE) / g.n_points::DOUBLE + g.slope * 2017.0 AS forecast,
       tg.target
FROM g LEFT JOIN tg ON g.area = tg.area AND g.series = tg.series
"""

PIVOT_SERIES_WIDE_SQL = """
SELECT area, year,
       max(nullif(value, '')) FILTER (WHERE series = 'Violent crimes') AS violent,
       max(nullif(value, '')) FILTER (WHERE series = 'Non violent crimes') AS non_violent,
       max(nullif(value, '')) FILTER (WHERE series = 'Poverty') AS poverty,
       count(*) FILTER (WHERE series = 'Violent crimes') AS n_violent,
       count(*) FILTER (WHERE series = 'Non violent crimes') AS n_non_violent,
       count(*) FILTER (WHERE series = 'Poverty') AS n_poverty
FROM yearly_series GROUP BY area, year
"""

COLLECT_SERIES_VALUES_SQL = """
SELECT area, year, count(*) AS n_values, list_sort(list(value)) AS values
FROM yearly_series WHERE value IS NOT NULL AND value <> '' GROUP BY area, year
"""

CLASSIFY_SERIES_VALUES_SQL = """
SELECT area, series, year, value, CASE WHEN contains(value, '%') THEN 'percent' ELSE 'rate' END AS tag
FROM yearly_series WHERE value IS NOT NULL
"""

AUDIT_SERIES_KEYS_SQL = f"""
WITH s AS (
  SELECT area, year, 'violent' AS source FROM yearly_series WHERE series = 'Violent crimes'
  UNION ALL SELECT area, year, 'non_violent' FROM yearly_series WHERE series = 'Non violent crimes'
  UNION ALL SELECT area, year, 'poverty' FROM yearly_series WHERE series = 'Poverty'
  UNION ALL SELECT area, {_TOKEN_YEAR}, 'unemployment' FROM indicators WHERE {_CAL}),
k AS (SELECT DISTINCT area, year FROM s),
src AS (SELECT unnest(['violent', 'non_violent', 'poverty', 'unemployment']) AS source),
c AS (SELECT k.area, k.year, src.source,
             (SELECT count(*) FROM s WHERE s.area = k.area AND s.year IS NOT DISTINCT FROM k.year
                                       AND s.source = src.source) AS n_rows
      FROM k, src)
SELECT area, year, source, n_rows,
       CASE WHEN n_rows = 0 THEN 'missing' WHEN n_rows = 1 THEN 'ok' ELSE 'duplicate' END AS status
FROM c
"""

UNION_SERIES_SOURCES_SQL = """
SELECT 'table' AS source, area, series, year, nullif(value, '') AS value, nullif(target, '') AS target
FROM yearly_series
UNION ALL
SELECT 'files', string_split(path, '/')[2],
       CASE string_split(path, '/')[-1] WHEN 'violent_crimes.csv' THEN 'Violent crimes'
            WHEN 'non_violent_crimes.csv' THEN 'Non violent crimes' ELSE 'Poverty' END,
       nullif(string_split(line, ',')[1], ''), nullif(string_split(line, ',')[2], ''),
       nullif(string_split(line, ',')[3], '')
FROM source_lines
WHERE string_split(path, '/')[-1] IN ('violent_crimes.csv', 'non_violent_crimes.csv', 'poverty.csv')
  AND line_number > 1 AND line <> ''
"""

_ONE_SERIES = "SELECT area, year, max(nullif(value, '')) AS v FROM yearly_series WHERE series = '{}' GROUP BY 1, 2 HAVING count(*) = 1"

STRICT_SERIES_JOIN_SQL = f"""
WITH v AS ({_ONE_SERIES.format(VIOLENT)}), n AS ({_ONE_SERIES.format(NON_VIOLENT)}), p AS ({_ONE_SERIES.format(POVERTY)}),
u AS (SELECT area, {_TOKEN_YEAR} AS year, max(nullif(unemployment_rate, '')) AS v FROM indicators WHERE {_CAL}
      GROUP BY 1, 2 HAVING count(*) = 1)
SELECT area, year, v.v AS violent_rate, n.v AS non_violent_rate, p.v AS poverty_rate, u.v AS unemployment_rate
FROM v JOIN n USING (area, year) JOIN p USING (area, year) JOIN u USING (area, year)
"""
