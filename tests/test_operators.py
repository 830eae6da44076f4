"""Operators on small made-up rows, including nulls and repeats, and their laws."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyline.functions.labels import token_at
from tallyline.operators import (
    audit_join_keys,
    collect_by,
    count_by,
    count_copies,
    drop_copies,
    filter_contains_any,
    filter_equals,
    filter_in,
    filter_not_contains,
    filter_positive,
    join_derived_key,
    join_many,
    join_outer,
    join_pair,
    pivot_by_source,
    project_constant,
    sort_by_key,
    top_k_per_group,
    union_sources,
)

KEYS = st.sampled_from(["a", "b", "B", "a ", "", None])
VALUES = st.one_of(st.none(), st.text(alphabet="xy%1", max_size=3))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(KEYS, VALUES), max_size=25), st.integers(1, 5))
def test_counts_sum_to_rows_and_ignore_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, v string")
    a = sorted(count_by(df, "k").collect(), key=str)
    shuffled = list(rows)
    random.Random(1).shuffle(shuffled)
    b = sorted(count_by(spark.createDataFrame(shuffled, "k string, v string").repartition(parts), "k").collect(), key=str)
    assert a == b
    assert sum(r["n"] for r in a) == len(rows)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["2011", "2012", "2013"]), st.sampled_from(["1", "2"])), max_size=8),
       st.lists(st.tuples(st.sampled_from(["2011", "2012", "2013"]), st.sampled_from(["3", "4"])), max_size=8))
def test_strict_join_fails_exactly_when_audit_reports_a_bad_key(spark, left_rows, right_rows):
    left = spark.createDataFrame(left_rows, "year string, l string")
    right = spark.createDataFrame(right_rows, "year string, r string")
    audit = audit_join_keys({"left": left, "right": right}, "year").collect()
    bad = any(r["status"] != "ok" for r in audit)
    if bad:
        with pytest.raises(Exception, match="exactly one row"):
            join_pair(left, right, "year", strict="fail").collect()
    else:
        got = sorted(tuple(r) for r in join_pair(left, right, "year", strict="fail").collect())
        assert got == sorted(tuple(r) for r in left.join(right, "year").collect())
    dropped = join_pair(left, right, "year", strict="drop")
    ok_keys = {r["year"] for r in audit} - {r["year"] for r in audit if r["status"] != "ok"}
    assert {r["year"] for r in dropped.collect()} == ok_keys


def test_filters(spark):
    df = spark.createDataFrame(
        [("HISPANIC", "2011", 3), ("hispanic", "2012", -1), (None, " 2011", 0), ("WHITE NON HISPANIC", "2013", 5)],
        "e string, y string, n int",
    )
    assert filter_equals(df, "e", "HISPANIC").count() == 1
    assert filter_in(df, "y", ["2011", "2013"]).count() == 2
    assert filter_contains_any(df, "e", ["HISP", "WHITE"]).count() == 2
    assert filter_not_contains(df, "e", "WHITE").count() == 2
    assert filter_positive(df, "n").count() == 2
    assert project_constant(df, "w", 1).select(F.sum("w")).first()[0] == 4


def test_joins_on_plain_and_derived_keys(spark):
    crime = spark.createDataFrame([("2011", "4.6"), ("2012", "4.8"), ("2012", "4.9")], "year string, rate string")
    ind = spark.createDataFrame(
        [("Calendar Year-2011", "6.20%"), ("Fiscal Year-2011", None), ("Calendar Year-2014-revised", "5.0%")],
        "period string, u string",
    )
    joined = join_derived_key(crime, ind, "year", token_at("period", "-", 1))
    assert sorted(((r["year"], r["rate"], r["u"]) for r in joined.collect()), key=str) == sorted(
        [("2011", "4.6", "6.20%"), ("2011", "4.6", None)], key=str)
    outer = join_outer(crime, ind.withColumn("year", token_at("period", "-", 1)).drop("period"), "year")
    assert outer.count() == 5
    many = join_many(
        {"c": crime, "u": ind.withColumn("year", token_at("period", "-", 1)).where(F.col("period").contains("Calendar"))},
        "year", values={"c": ["rate"], "u": ["u"]}, strict="drop",
    )
    assert [tuple(r) for r in many.collect()] == [("2011", "4.6", "6.20%")]


def test_pivot_ignores_arrival_order_and_counts_repeats(spark):
    rows = [("k", "Violent crimes", "4.6"), ("k", "Poverty", "16.2%"), ("k", "Violent crimes", "4.9"), ("k", "Other", "x")]
    for order in (rows, rows[::-1]):
        df = spark.createDataFrame(order, "k string, s string, v string").repartition(3)
        got = pivot_by_source(df, "k", "s", "v", {"Violent crimes": "violent", "Poverty": "poverty"}, count_prefix="n_").first()
        assert (got["violent"], got["poverty"], got["n_violent"], got["n_poverty"]) == ("4.9", "16.2%", 2, 1)


def test_union_collect_sort_and_top_k(spark):
    a = spark.createDataFrame([("2011", "x")], "year string, v string")
    b = spark.createDataFrame([("2011", "x"), ("2012", None)], "year string, v string")
    u = union_sources({"a": a, "b": b})
    assert u.count() == 3 and set(u.columns) == {"source", "year", "v"}
    c = collect_by(u.where(F.col("v").isNotNull()), "year", "v")
    assert [tuple(r) for r in c.collect()] == [("2011", 2, ["x", "x"])]
    with pytest.raises(ValueError):
        collect_by(u, "year", "v", max_values=1)
    keys = [r["year"] for r in sort_by_key(spark.createDataFrame([("b",), ("B",), (None,), ("a",)], "year string"), "year").collect()]
    assert keys == [None, "B", "a", "b"]
    items = spark.createDataFrame([("g", f"n{i}", i % 7) for i in range(200)] + [("h", "z", 1)], "g string, name string, v int")
    top = top_k_per_group(items, ["g"], [F.col("v").desc(), F.col("name").asc()], 5)
    got = [(r["g"], r["rank_no"], r["name"]) for r in top.orderBy("g", "rank_no").collect()]
    expected_g = sorted(((i % 7, f"n{i}") for i in range(200)), key=lambda t: (-t[0], t[1]))[:5]
    assert got == [("g", i + 1, n) for i, (_, n) in enumerate(expected_g)] + [("h", 1, "z")]


def test_cluster_settings_scale_with_input():
    from tallyline.session import cluster_settings

    small = cluster_settings(10 << 30, 64)
    big = cluster_settings(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 128
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)


def test_strict_join_keeps_value_types_and_rejects_null_keys(spark):
    left = spark.createDataFrame([("2011", 1), (None, 2)], "year string, a int")
    right = spark.createDataFrame([("2011", 1.5), (None, 2.5)], "year string, b double")
    got = join_pair(left, right, "year", strict="drop")
    assert dict(got.dtypes) == {"year": "string", "a": "int", "b": "double"}
    assert [tuple(r) for r in got.collect()] == [("2011", 1, 1.5)]
    with pytest.raises(Exception, match="exactly one row"):
        join_pair(left, right, "year", strict="fail").collect()


@pytest.mark.parametrize("group", [count_copies, drop_copies])
def test_whole_rows_are_grouped_in_more_tasks_as_tables_grow(spark, group):
    rows = spark.range(2000).selectExpr("cast(id % 1500 as string) as a", "if(id % 3 = 0, null, 'x') as b")
    grouped = group(rows, rows_per_task=100)
    assert grouped.rdd.getNumPartitions() == 20
    sizes = grouped.rdd.glom().map(len).collect()
    assert sum(sizes) == 1500 and max(sizes) < 150
    assert sorted(map(str, group(rows).collect())) == sorted(map(str, grouped.collect()))
