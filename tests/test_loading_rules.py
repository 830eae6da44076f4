"""Loading rules on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyline.cli import _params
from tallyline.operators.graph import connected_components
from tallyline.plans import landing, names
from tallyline.sources.text import split_quoted

NAME_SCHEMA = "year string, gender string, ethnicity string, first_name string, births string, rank string, area string, published_at timestamp_ntz"


def _name(births: str, name: str = "Quill"):
    return "2012", "F", "HISPANIC", name, births, "1", "J1", dt.datetime(2013, 5, 1)


def test_only_repeats_of_raw_rows_go(spark, tmp_path):
    spark.createDataFrame([_name("7"), _name("7"), _name("007")], NAME_SCHEMA).write.parquet(f"{tmp_path}/name_counts.parquet")
    assert [r.births for r in names.load_name_counts(spark, str(tmp_path)).collect()] == [7, 7]


def test_rows_that_land_later_are_merged(spark, tmp_path):
    table, target = f"{tmp_path}/name_counts.parquet", f"{tmp_path}/target"
    spark.createDataFrame([_name("7")], NAME_SCHEMA).write.parquet(table)
    assert names.upsert_name_counts(spark, str(tmp_path), target).count() == 1
    spark.createDataFrame([_name("5", "Wren")], NAME_SCHEMA).write.mode("append").parquet(table)
    assert names.upsert_name_counts(spark, str(tmp_path), target).count() == 2


def test_long_series_lines_are_only_rejected(spark, tmp_path):
    lines = [("landing/J1/poverty.csv", k, x) for k, x in enumerate(["year,observed,goal", "2011,9.5%,", "2012,9.6%,,extra", "2013"], 1)]
    spark.createDataFrame(lines, "path string, line_number int, line string").write.parquet(f"{tmp_path}/source_lines.parquet")
    spark.createDataFrame([], "path string, line_number long, line string").write.parquet(f"{tmp_path}/landed_lines.parquet")
    assert sorted(r.line_number for r in landing.load_yearly_series_files(spark, str(tmp_path)).collect()) == [2, 4]
    assert [(r.line_number, r.n_fields) for r in landing.series_file_rejects(spark, str(tmp_path)).collect()] == [(3, 4)]


def test_quoted_fields(spark):
    lines = ['a,"b,c","d ""e""",', '"x"', "", ",".join(['"1,2"'] * 20000)]
    rows = spark.createDataFrame([(k, x) for k, x in enumerate(lines)], "k int, line string").select("k", split_quoted(F.col("line"), ",").alias("f"))
    found = dict(rows.collect())
    assert found[0] == ["a", "b,c", 'd "e"', ""] and found[1] == ["x"] and found[2] == [""]
    assert found[3] == ["1,2"] * 20000


def test_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(300, 1, -1)] + [(2, 1)], "src long, dst long")
    assert {r.component for r in connected_components(spark, chain).collect()} == {1}


def test_parameters_have_types():
    given = _params(["separator=,", "years=2012", "as_of=2015-01-01", "k=5"])
    assert given == {"separator": ",", "years": ("2012",), "as_of": dt.datetime(2015, 1, 1), "k": 5}
