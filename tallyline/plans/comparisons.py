"""Comparing jurisdictions: what moves with crime, and which places are alike."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.parsing import parse_grouped_bigint, parse_money, parse_percent, parse_rate
from tallyline.operators.joins import join_many
from tallyline.operators.nearest import nearest_rows
from tallyline.plans.common import POVERTY, VIOLENT, calendar_indicators
from tallyline.sources.tables import read_table

MEASURES = ("poverty", "population", "income", "unemployment")


def crime_drivers_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[term, coefficient, std_error, n_rows, n_areas]``: violent crime explained by poverty and unemployment.

    Least squares with a level of its own for each area, so that only changes
    within areas count.  Those levels drop out when every value is taken less
    its area's mean; what is left needs nothing but sums per area.  Rates are
    whole hundredths, so the sums don't depend on the order of rows.

    A year of an area counts if each of the three sources has exactly one row
    with a number for it; areas need two such years.  Coefficients are null if
    several fit equally well, errors also if no degree of freedom is left.
    """
    series = read_table(spark, tables_dir, "yearly_series", ["area", "series", "year", "value"])
    calendar = calendar_indicators(read_table(spark, tables_dir, "indicators", ["period", "unemployment_rate", "area"]))
    hundredths = lambda c: (parse_rate(c) * 100).cast("decimal(12,0)")
    side = lambda name, to: series.where(F.col("series") == name).select("area", "year", hundredths("value").alias(to))
    years = join_many(
        {"violent": side(VIOLENT, "v"), "poverty": side(POVERTY, "x"), "unemployment": calendar.select("area", "year", hundredths("unemployment_rate").alias("y"))},
        ["area", "year"], strict="drop",
    ).dropna(subset=["v", "x", "y"])
    pairs = ("xx", "yy", "xy", "xv", "yv", "vv")
    per_area = years.groupBy("area").agg(
        F.count("*").alias("n"), *[F.sum(c).alias(c) for c in "vxy"], *[F.sum(F.col(a) * F.col(b)).alias(a + b) for a, b in pairs]
    ).where("n > 1")
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    within = lambda a, b: ((exact("n") * exact(a + b) - exact(a) * exact(b)).cast("decimal(27,0)") / F.col("n").cast("decimal(9,0)"))
    total = per_area.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"), F.count("*").alias("n_areas"), *[F.sum(within(a, b)).cast("double").alias(a + b) for a, b in pairs]
    )
    # Rounding leaves a trace of a determinant even where poverty and unemployment move together exactly.
    spread = F.col("xx") * F.col("yy")
    fitted = total.withColumn("d", spread - F.col("xy") * F.col("xy")).withColumn("d", F.when(F.col("d") > spread * 1e-12, F.col("d")))
    fitted = fitted.withColumns({"b1": F.expr("(yy * xv - xy * yv) / d"), "b2": F.expr("(xx * yv - xy * xv) / d"), "free": F.expr("n_rows - n_areas - 2")})
    variance = F.when(F.col("free") > 0, F.greatest(F.expr("vv - b1 * xv - b2 * yv"), F.lit(0.0)) / F.col("free"))
    return fitted.withColumn("s", variance).selectExpr(
        "stack(2, 'poverty', b1, sqrt(s * yy / d), 'unemployment', b2, sqrt(s * xx / d)) as (term, coefficient, std_error)", "n_rows", "n_areas"
    )


def _measured_areas(spark: SparkSession, tables_dir: str, year: int) -> DataFrame:
    """Areas with exactly one poverty and one calendar row for ``year`` and numbers for all measures."""
    wanted = F.col("year") == str(year)
    series = read_table(spark, tables_dir, "yearly_series", ["area", "series", "year", "value"]).where(wanted & (F.col("series") == POVERTY))
    indicators = read_table(spark, tables_dir, "indicators", ["period", "population", "income", "unemployment_rate", "area"])
    return join_many({
        "poverty": series.select("area", "year", parse_rate("value").alias("poverty")),
        "indicators": calendar_indicators(indicators).where(wanted).select(
            "area", "year", parse_grouped_bigint("population").alias("population"), parse_money("income").alias("income"), parse_percent("unemployment_rate").alias("unemployment")
        ),
    }, ["area", "year"], strict="drop").dropna(subset=list(MEASURES)).select("area", *MEASURES)


def _deviations(areas: DataFrame) -> dict[str, float]:
    """Population standard deviation of each measure; infinite for one that doesn't vary, so that it has no weight."""
    whole = lambda m: (F.col(m) * 100).cast("decimal(18,0)")
    found = areas.agg(F.count("*").alias("n"), *[
        f(whole(m)).alias(f"{m}_{name}") for m in MEASURES for name, f in (("sum", F.sum), ("squares", lambda c: F.sum(c * c)))
    ]).first()
    n, deviation = found["n"], dict.fromkeys(MEASURES, math.inf)
    for m in MEASURES if n else ():
        varied = n * int(found[f"{m}_squares"]) - int(found[f"{m}_sum"]) ** 2
        if varied:
            deviation[m] = math.sqrt(varied) / n / 100
    return deviation


def similar_jurisdictions(spark: SparkSession, tables_dir: str, year: int = 2012, k: int = 10) -> DataFrame:
    """``[area, rank, peer, distance]``: the ``k`` areas most like each area in size, income, poverty and unemployment.

    Measures are divided by their standard deviation.  The result is exact.
    """
    areas = _measured_areas(spark, tables_dir, year)
    values = areas.select("area", *[F.col(m).cast("double").alias(m) for m in MEASURES])
    return nearest_rows(values, "area", _deviations(areas), k)
