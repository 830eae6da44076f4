"""Report jobs against SQL of the same results, on the small and the odd tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from tallyline.plans import reports as r

CASES = [
    (r.name_frequency_report, r.NAME_FREQUENCY_SQL),
    (r.class_count_report, r.CLASS_COUNT_SQL),
    (r.violent_unemployment_report, r.VIOLENT_UNEMPLOYMENT_SQL),
    (r.crime_poverty_report, r.CRIME_POVERTY_SQL),
    (r.poverty_unemployment_report, r.POVERTY_UNEMPLOYMENT_SQL),
    (r.incidents_births_report, r.INCIDENTS_BIRTHS_SQL),
    (r.incidents_births_by_area, r.INCIDENTS_BIRTHS_BY_AREA_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), sql, tables_dir)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_three_way_alignment_matches_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(r.crime_unemployment_report(spark, tables_dir), r.CRIME_UNEMPLOYMENT_SQL, tables_dir)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_audit_and_quarantines_match_sql(spark, request, which):
    from tallyline.plans import incidents, names, series

    tables_dir = request.getfixturevalue(which)
    assert_same_rows(r.violent_unemployment_audit(spark, tables_dir), r.VIOLENT_UNEMPLOYMENT_AUDIT_SQL, tables_dir)
    assert_same_rows(names.name_counts_quarantine(spark, tables_dir), names.NAME_COUNTS_QUARANTINE_SQL, tables_dir)
    assert_same_rows(
        incidents.incident_counts_quarantine(spark, tables_dir), incidents.INCIDENT_COUNTS_QUARANTINE_SQL, tables_dir
    )
    assert_same_rows(series.union_series_sources(spark, tables_dir), series.UNION_SERIES_SOURCES_SQL, tables_dir)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_three_way_audit_matches_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(r.crime_unemployment_audit(spark, tables_dir), r.CRIME_UNEMPLOYMENT_AUDIT_SQL, tables_dir)
