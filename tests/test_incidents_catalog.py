"""Incident and catalog jobs against SQL of the same results."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from tallyline.plans import catalog as c
from tallyline.plans import incidents as i

CASES = [
    (i.incidents_per_capita, i.INCIDENTS_PER_CAPITA_SQL),
    (i.incident_bias_totals_by_year, i.INCIDENT_BIAS_TOTALS_BY_YEAR_SQL),
    (i.incidents_by_agency_type, i.INCIDENTS_BY_AGENCY_TYPE_SQL),
    (i.incidents_missing_quarters, i.INCIDENTS_MISSING_QUARTERS_SQL),
    (i.incident_spike_flags, i.INCIDENT_SPIKE_FLAGS_SQL),
    (i.parse_incident_counts, i.PARSE_INCIDENT_COUNTS_SQL),
    (i.load_incident_counts, i.LOAD_INCIDENT_COUNTS_SQL),
    (c.load_catalog_entries, c.LOAD_CATALOG_ENTRIES_SQL),
    (c.catalog_family_variants, c.CATALOG_FAMILY_VARIANTS_SQL),
    (c.catalog_classes_per_family, c.CATALOG_CLASSES_PER_FAMILY_SQL),
    (c.class_counts_all_families, c.CLASS_COUNTS_ALL_FAMILIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), sql, tables_dir, tol=1e-9)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_loads_account_for_every_input_row(spark, request, which):
    from pyspark.sql import functions as F

    from tallyline.plans import names
    from tallyline.plans.common import is_valid_name_row
    from tallyline.sources.tables import read_table

    tables_dir = request.getfixturevalue(which)
    raw = read_table(spark, tables_dir, "name_counts")
    valid_raw = raw.where(F.coalesce(is_valid_name_row(), F.lit(False)))
    repeats = valid_raw.count() - valid_raw.distinct().count()
    kept = names.load_name_counts(spark, tables_dir).count()
    bad = names.name_counts_quarantine(spark, tables_dir).count()
    assert kept + bad + repeats == raw.count()
    rules = {r["rule"]: r["rows"] for r in names.name_counts_rule_violations(spark, tables_dir).collect()}
    reasons = {r["reason"]: r["count"] for r in names.name_counts_quarantine(spark, tables_dir).groupBy("reason").count().collect()}
    assert rules == reasons

    inc = read_table(spark, tables_dir, "incident_counts")
    valid_inc = inc.where(F.col("year").rlike(r"^[0-9]{4}\z"))
    inc_repeats = valid_inc.count() - valid_inc.distinct().count()
    assert (
        i.load_incident_counts(spark, tables_dir).count()
        + i.incident_counts_quarantine(spark, tables_dir).count()
        + inc_repeats
        == inc.count()
    )
