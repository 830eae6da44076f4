"""Jobs over agency reports of bias-motivated incidents (``incident_counts``).

Counts are published as text with many quirks (``' 5'``, ``'007'``,
``'n/a'``, overflowing values); they are read with the strict 32-bit parser.
Years must be exactly four ASCII digits (``'20l3'`` and ``'2012 '`` are not
years).  Agencies repeat across quarters and years, so nothing is unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.parsing import (
    is_year4,
    parse_grouped_bigint,
    parse_int32,
    parse_int_or_default,
)
from tallyline.operators.latest import drop_copies
from tallyline.sources.schemas import BIAS_COLUMNS, INCIDENT_COUNT_COLUMNS
from tallyline.sources.tables import read_table

QUARTERS = ("Q1", "Q2", "Q3", "Q4")


def _incidents(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    return read_table(spark, tables_dir, "incident_counts", columns)


def _counted(df: DataFrame) -> DataFrame:
    return df.where(is_year4("year"))


def incidents_per_capita(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[area, year, incidents, reports, per_100k]`` per jurisdiction and year.

    Exact repeated reports count once.  Totals that do not parse are
    ignored; ``incidents`` is 0 when none parse.  Only jurisdictions present
    in ``areas`` appear.
    """
    reports = drop_copies(_counted(_incidents(spark, tables_dir)))
    per = reports.groupBy("area", F.col("year").cast("int").alias("year")).agg(
        F.coalesce(F.sum(parse_int32("total").cast("bigint")), F.lit(0).cast("bigint")).alias("incidents"),
        F.count(F.lit(1)).alias("reports"),
    )
    areas = read_table(spark, tables_dir, "areas", ["area", "population"])
    return per.join(areas, "area").select(
        "area",
        "year",
        "incidents",
        "reports",
        F.try_divide(F.col("incidents") * F.lit(100000.0), F.col("population").cast("double")).alias("per_100k"),
    )


def project_incident_totals(spark: SparkSession, tables_dir: str, last_year: int = 2017) -> DataFrame:
    """``[year, age, known, projected]``: final totals of years whose reports are still coming in.

    ``known`` is what was reported by the end of ``last_year``, when a year's
    ``age`` is the number of years since.  Earlier years show by how much
    totals grow from each age to the next, and a younger year is expected to
    grow by the same factors.  The oldest year stays as it is known.
    """
    reports = drop_copies(_counted(_incidents(spark, tables_dir))).select(
        F.col("year").cast("int").alias("year"), F.year("reported_at").alias("reported"), parse_int32("total").cast("bigint").alias("total")
    ).where((F.col("year") <= last_year) & (F.col("reported") <= last_year))
    # From here on there is one row for each year and age at most.
    by_age = reports.groupBy("year", F.greatest(F.col("reported") - F.col("year"), F.lit(0)).alias("age")).agg(F.coalesce(F.sum("total"), F.lit(0)).alias("total"))
    ages = by_age.select("year").distinct().withColumn("age", F.explode(F.sequence(F.lit(0), last_year - F.col("year"))))
    grown = Window.partitionBy("year").orderBy("age")
    known = ages.join(by_age, ["year", "age"], "left").withColumn("known", F.coalesce(F.sum("total").over(grown), F.lit(0))).withColumn("next", F.lead("known").over(grown))
    growth = known.groupBy("age").agg(F.coalesce(F.try_divide(F.sum("next").cast("double"), F.sum(F.when(F.col("next").isNotNull(), F.col("known"))).cast("double")), F.lit(1.0)).alias("growth"))
    onwards = Window.partitionBy(F.lit(0)).orderBy(F.desc("age"))
    factors = growth.select("age", F.product("growth").over(onwards).alias("factor"))
    return known.where(F.col("age") == last_year - F.col("year")).join(factors, "age").select("year", "age", "known", (F.col("known") * F.col("factor")).alias("projected"))


def incident_bias_totals_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[year, bias, incidents, reports]``: the four bias columns turned into rows."""
    df = _counted(_incidents(spark, tables_dir, ["year", *BIAS_COLUMNS]))
    stack = ", ".join(f"'{c}', {c}" for c in BIAS_COLUMNS)
    long = df.select(
        F.col("year").cast("int").alias("year"),
        F.expr(f"stack({len(BIAS_COLUMNS)}, {stack}) as (bias, raw)"),
    ).withColumn("v", parse_int32("raw"))
    return (
        long.where(F.col("v").isNotNull())
        .groupBy("year", "bias")
        .agg(F.sum(F.col("v").cast("bigint")).alias("incidents"), F.count(F.lit(1)).alias("reports"))
    )


def incidents_by_agency_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[agency_type, year, incidents, reports, agencies]`` per agency type and year."""
    df = _counted(_incidents(spark, tables_dir, ["area", "year", "agency", "agency_type", "total"]))
    return df.groupBy("agency_type", F.col("year").cast("int").alias("year")).agg(
        F.sum(parse_int32("total").cast("bigint")).alias("incidents"),
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("area", "agency").alias("agencies"),
    )


def incidents_missing_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agencies (area and agency) that reported some but not all quarters of a year."""
    df = _counted(_incidents(spark, tables_dir, ["area", "agency", "year", "quarter"]))
    valid_q = F.when(F.col("quarter").isin(*QUARTERS), F.col("quarter"))
    all_q = F.array(*[F.lit(q) for q in QUARTERS])
    return (
        df.groupBy("area", "agency", F.col("year").cast("int").alias("year"))
        .agg(F.array_sort(F.collect_set(valid_q)).alias("present"))
        .where(F.size("present") < len(QUARTERS))
        .withColumn("missing", F.array_except(all_q, F.col("present")))
    )


def _quarterly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reports for a quarter of a four-digit year with a readable total, as ``t``."""
    reports = _incidents(spark, tables_dir).where(is_year4("year") & F.col("quarter").isin(*QUARTERS))
    return (
        drop_copies(reports)
        .withColumn("t", parse_int32("total"))
        .where(F.col("t").isNotNull())
    )


def estimate_missing_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[area, year, reported, estimated, reported_quarters, missing_quarters]``: totals as if no agency had left a gap.

    A quarter without a report between an agency's first and last ones is
    filled with the agency's mean, raised or lowered as other agencies of its
    type were in that quarter.
    """
    agency = ["area", "agency", "agency_type"]
    quarter = F.col("year").cast("int") * 4 + F.substring("quarter", 2, 1).cast("int") - 1
    values = _quarterly(spark, tables_dir).groupBy(*agency, quarter.alias("at")).agg(F.sum(F.col("t").cast("bigint")).alias("value"))
    own = Window.partitionBy(*agency)
    seen = values.withColumns({"mean": F.avg("value").over(own), "next": F.lead("at").over(own.orderBy("at"))})
    index = seen.groupBy("agency_type", "at").agg(F.try_divide(F.sum("value").cast("double"), F.sum("mean")).alias("index"))
    gaps = seen.where(F.col("next") > F.col("at") + 1).select("area", "agency_type", "mean", F.explode(F.sequence(F.col("at") + 1, F.col("next") - 1)).alias("at"))
    filled = gaps.join(index, ["agency_type", "at"], "left").select("area", "at", (F.col("mean") * F.coalesce("index", F.lit(1.0))).alias("estimate"))
    both = seen.select("area", "at", "value").unionByName(filled, allowMissingColumns=True)
    return both.groupBy("area", F.floor(F.col("at") / 4).cast("int").alias("year")).agg(
        F.coalesce(F.sum("value"), F.lit(0)).alias("reported"), F.coalesce(F.sum("estimate"), F.lit(0.0)).alias("estimated"),
        F.count("value").alias("reported_quarters"), F.count("estimate").alias("missing_quarters"),
    )


def incident_spike_flags(spark: SparkSession, tables_dir: str, min_quarters: int = 8) -> DataFrame:
    """Agency quarters whose total exceeds the agency's mean by three standard deviations.

    Exact repeats count once and rows whose total does not parse are
    skipped.  The per-agency statistics use a window over the agency's
    year-quarters, which are few per agency, so no raw rows are windowed.
    """
    df = _quarterly(spark, tables_dir)
    per_q = df.groupBy("area", "agency", F.col("year").cast("int").alias("year"), "quarter").agg(
        F.sum(F.col("t").cast("bigint")).alias("value")
    )
    w = Window.partitionBy("area", "agency")
    exact = "decimal(38,0)"
    v = F.col("value").cast(exact)
    stats = (
        per_q.withColumn("_n", F.count(F.lit(1)).over(w).cast(exact))
        .withColumn("_s", F.sum(v).over(w))
        .withColumn("_q", F.sum(v * v).over(w))
    )
    # Mean and population deviation from the exact sums, so they do not
    # depend on the order in which a window sees its rows.
    spread_sum = F.col("_n") * F.col("_q") - F.col("_s") * F.col("_s")
    stats = stats.withColumn("mean", F.col("_s").cast("double") / F.col("_n").cast("double")).withColumn(
        "sd", F.sqrt(spread_sum.cast("double")) / F.col("_n").cast("double")
    )
    # value > mean + 3 sd, decided in exact integers so rounding of the
    # floating mean and deviation can never flip a borderline quarter:
    # with d = n*value - sum, the test is d > 0 and d^2 > 9 (n*sumsq - sum^2).
    d = F.col("_n") * v - F.col("_s")
    spread = F.col("_n") * F.col("_q") - F.col("_s") * F.col("_s")
    return stats.where(
        (F.col("_n") >= min_quarters) & (d > 0) & (d * d > F.lit(9) * spread)
    ).select("area", "agency", "year", "quarter", "value", "mean", "sd")


def parse_incident_counts(spark: SparkSession, tables_dir: str, column: str = "anti_white") -> DataFrame:
    """Rows whose count column parses above zero (default-to-zero rule), repeats included."""
    if column not in INCIDENT_COUNT_COLUMNS:
        raise ValueError(f"column must be one of {INCIDENT_COUNT_COLUMNS}")
    df = _incidents(spark, tables_dir, ["area", "year", column])
    value = parse_int_or_default(column, 0)
    return (
        df.select("area", "year", F.col(column).alias("raw"), value.alias("value"))
        .where(F.col("value") > 0)
        .withColumn("value_text", F.col("value").cast("string"))
    )


INCIDENT_TYPED_COLUMNS = (
    "area", "year", "agency", "agency_type", "quarter", "population",
    *INCIDENT_COUNT_COLUMNS, "reported_at",
)


def load_incident_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reports with a four-digit year, typed: counts int, population bigint."""
    df = drop_copies(_counted(_incidents(spark, tables_dir)))
    return df.select(
        "area",
        F.col("year").cast("int").alias("year"),
        "agency",
        "agency_type",
        "quarter",
        parse_grouped_bigint("population").alias("population"),
        *[parse_int32(c).alias(c) for c in INCIDENT_COUNT_COLUMNS],
        "reported_at",
    )


def incident_counts_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports without a usable year, with raw values and ``reason`` ``bad_year``."""
    df = _incidents(spark, tables_dir)
    return df.where(~is_year4("year") | F.col("year").isNull()).withColumn("reason", F.lit("bad_year"))


def write_incident_counts(spark: SparkSession, tables_dir: str, out_dir: str, quarantine_dir: str) -> None:
    """Write typed reports partitioned by year and the quarantine; reruns replace both."""
    from tallyline.sources.writers import write_table

    write_table(load_incident_counts(spark, tables_dir), out_dir, partition_by=["year"])
    write_table(incident_counts_quarantine(spark, tables_dir), quarantine_dir)


# ---------------------------------------------------------------- SQL of the same results

_INT32 = "CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN try_cast({x} AS INTEGER) END"
_YEAR4 = "regexp_full_match(year, '[0-9]{4}')"

INCIDENTS_PER_CAPITA_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM incident_counts WHERE {_YEAR4}),
p AS (SELECT area, CAST(year AS INTEGER) AS year,
             coalesce(sum({_INT32.format(x='total')}), 0)::BIGINT AS incidents, count(*) AS reports
      FROM d GROUP BY 1, 2)
SELECT p.area, p.year, p.incidents, p.reports, p.incidents * 100000.0 / a.population AS per_100k
FROM p JOIN areas a ON p.area = a.area
"""

INCIDENT_BIAS_TOTALS_BY_YEAR_SQL = f"""
WITH l AS (
  SELECT CAST(year AS INTEGER) AS year, bias, {_INT32.format(x='raw')} AS v
  FROM (UNPIVOT (SELECT year, anti_black, anti_white, anti_hispanic, anti_asian FROM incident_counts
                 WHERE {_YEAR4})
        ON anti_black, anti_white, anti_hispanic, anti_asian INTO NAME bias VALUE raw))
SELECT year, bias, sum(v)::BIGINT AS incidents, count(*) AS reports FROM l WHERE v IS NOT NULL
GROUP BY year, bias
"""

INCIDENTS_BY_AGENCY_TYPE_SQL = f"""
SELECT agency_type, CAST(year AS INTEGER) AS year, sum({_INT32.format(x='total')})::BIGINT AS incidents,
       count(*) AS reports, count(DISTINCT (area, agency)) AS agencies
FROM incident_counts WHERE {_YEAR4} GROUP BY 1, 2
"""

INCIDENTS_MISSING_QUARTERS_SQL = f"""
WITH g AS (
  SELECT area, agency, CAST(year AS INTEGER) AS year,
         list_sort(list_distinct(list(quarter) FILTER (WHERE quarter IN ('Q1', 'Q2', 'Q3', 'Q4')))) AS present
  FROM incident_counts WHERE {_YEAR4} GROUP BY 1, 2, 3)
SELECT area, agency, year, coalesce(present, []) AS present,
       list_filter(['Q1', 'Q2', 'Q3', 'Q4'], lambda q: NOT list_contains(coalesce(present, []), q)) AS missing
FROM g WHERE len(coalesce(present, [])) < 4
"""

INCIDENT_SPIKE_FLAGS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM incident_counts WHERE {_YEAR4} AND quarter IN ('Q1', 'Q2', 'Q3', 'Q4')),
t AS (SELECT area, agency, CAST(year AS INTEGER) AS year, quarter, {_INT32.format(x='total')} AS v FROM d),
q AS (SELECT area, agency, year, quarter, sum(v)::BIGINT AS value FROM t WHERE v IS NOT NULL GROUP BY ALL),
s AS (SELECT *, count(*) OVER w AS n,
             sum(value::HUGEINT) OVER w AS s1, sum(value::HUGEINT * value) OVER w AS s2
      FROM q WINDOW w AS (PARTITION BY area, agency))
SELECT area, agency, year, quarter, value, s1::DOUBLE / n::DOUBLE AS mean,
       sqrt((n * s2 - s1 * s1)::DOUBLE) / n::DOUBLE AS sd FROM s
WHERE n >= 8 AND n * value - s1 > 0 AND (n * value - s1) * (n * value - s1) > 9 * (n * s2 - s1 * s1)
"""

PARSE_INCIDENT_COUNTS_SQL = f"""
WITH p AS (SELECT area, year, anti_white AS raw,
                  coalesce({_INT32.format(x='anti_white')}, 0) AS value FROM incident_counts)
SELECT area, year, raw, value, CAST(value AS VARCHAR) AS value_text FROM p WHERE value > 0
"""

LOAD_INCIDENT_COUNTS_SQL = f"""
SELECT area, CAST(year AS INTEGER) AS year, agency, agency_type, quarter,
       CASE WHEN regexp_full_match(population, '([0-9]+|[0-9]{{1,3}}(,[0-9]{{3}})+)')
            THEN try_cast(replace(population, ',', '') AS BIGINT) END AS population,
       {_INT32.format(x='total')} AS total, {_INT32.format(x='anti_black')} AS anti_black,
       {_INT32.format(x='anti_white')} AS anti_white, {_INT32.format(x='anti_hispanic')} AS anti_hispanic,
       {_INT32.format(x='anti_asian')} AS anti_asian, reported_at
FROM (SELECT DISTINCT * FROM incident_counts WHERE {_YEAR4})
"""

INCIDENT_COUNTS_QUARANTINE_SQL = f"""
SELECT *, 'bad_year' AS reason FROM incident_counts WHERE year IS NULL OR NOT {_YEAR4}
"""
