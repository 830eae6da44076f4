"""Plan shape: no Cartesian products, Python only where names are folded, pushdown and pruning."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tallyline.jobs import JOBS
from tallyline.plans import names, reports

# Jobs that normalise Unicode names in an Arrow-batched Python helper.
FOLDING_JOBS = {
    "name_frequency_case_folded",
    "name_year_trend",
    "unisex_names",
    "new_names_by_year",
    "name_variant_clusters",
    "distinctive_names_by_area",
}
# Jobs that run eagerly (their plans are built while they run).
EAGER_JOBS = {"name_variant_clusters", "load_landed_extracts"}


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(set(JOBS) - EAGER_JOBS))
def test_plan_has_no_cartesian_product_and_python_only_for_folding(spark, small_dir, name):
    plan = plan_of(JOBS[name](spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    has_python = "ArrowEvalPython" in plan or "BatchEvalPython" in plan
    assert has_python == (name in FOLDING_JOBS)


def test_filtered_count_pushes_filter_prunes_columns_and_aggregates_partially(spark, small_dir):
    plan = plan_of(reports.name_frequency_report(spark, small_dir))
    assert "EqualTo(ethnicity,HISPANIC)" in plan
    assert "ReadSchema: struct<ethnicity:string,first_name:string>" in plan
    assert len(re.findall(r"^\(\d+\) HashAggregate", plan, re.M)) == 2
    plan = plan_of(reports.class_count_report(spark, small_dir))
    assert "EqualTo(family,Live animals)" in plan
    assert "ReadSchema: struct<family:string,class_name:string>" in plan


def test_as_of_filter_reaches_the_scan(spark, small_dir):
    plan = plan_of(names.name_counts_as_of(spark, small_dir))
    assert "LessThanOrEqual(published_at" in plan


def test_strict_alignment_takes_one_exchange(spark, small_dir):
    plan = plan_of(reports.crime_unemployment_report(spark, small_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1


@pytest.mark.parametrize("job", [names.name_year_trend, names.unisex_names, names.new_names_by_year, names.name_frequency_case_folded])
def test_folded_name_jobs_scan_their_table_once(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


@pytest.mark.parametrize("job", [names.name_year_trend, names.unisex_names, names.new_names_by_year, names.distinctive_names_by_area])
def test_names_are_folded_once(spark, small_dir, job):
    steps = plan_of(job(spark, small_dir)).split("\n\n")[0]
    assert steps.count("ArrowEvalPython") == steps.count("Scan parquet")
