"""Series, indicator, landed-file and panel jobs against SQL or a plain-Python parse."""

from __future__ import annotations

import csv

import duckdb
import pytest

from conftest import assert_same_rows
from tallyline.plans import landing as l
from tallyline.plans import panel as p
from tallyline.plans import series as s

CASES = [
    (s.yearly_series_typed_view, s.YEARLY_SERIES_TYPED_VIEW_SQL),
    (s.indicators_typed_view, s.INDICATORS_TYPED_VIEW_SQL),
    (s.series_target_gap, s.SERIES_TARGET_GAP_SQL),
    (s.series_year_coverage, s.SERIES_YEAR_COVERAGE_SQL),
    (s.indicator_growth, s.INDICATOR_GROWTH_SQL),
    (s.crime_unemployment_correlation, s.CRIME_UNEMPLOYMENT_CORRELATION_SQL),
    (s.series_linear_forecast, s.SERIES_LINEAR_FORECAST_SQL),
    (s.pivot_series_wide, s.PIVOT_SERIES_WIDE_SQL),
    (s.collect_series_values, s.COLLECT_SERIES_VALUES_SQL),
    (s.classify_series_values, s.CLASSIFY_SERIES_VALUES_SQL),
    (s.audit_series_keys, s.AUDIT_SERIES_KEYS_SQL),
    (l.split_source_lines, l.SPLIT_SOURCE_LINES_SQL),
    (l.raw_indicator_tokens, l.RAW_INDICATOR_TOKENS_SQL),
    (l.load_yearly_series_files, l.LOAD_YEARLY_SERIES_FILES_SQL),
    (s.strict_series_join, s.STRICT_SERIES_JOIN_SQL),
    (p.area_year_panel, p.AREA_YEAR_PANEL_SQL),
    (p.regional_yearbook, p.REGIONAL_YEARBOOK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), sql, tables_dir, tol=1e-9)


def _source_lines(tables_dir):
    con = duckdb.connect()
    return con.execute(
        f"SELECT path, line_number, line FROM read_parquet('{tables_dir}/source_lines.parquet')"
    ).fetchall()


def _python_indicator_rows(tables_dir):
    out = []
    for path, num, line in _source_lines(tables_dir):
        name = path.rsplit("/", 1)[-1]
        if name not in ("indicators.csv", "indicators_semicolon.csv") or num == 1:
            continue
        if line.endswith("\r"):
            line = line[:-1]
        if line == "":
            continue
        fields = next(csv.reader([line], delimiter="," if name == "indicators.csv" else ";", quotechar='"'))
        if len(fields) != 8:
            continue
        dialect = "comma" if name == "indicators.csv" else "semicolon"
        out.append((path.split("/")[1], dialect, num, *[f if f != "" else None for f in fields]))
    return sorted(out, key=lambda r: (r[0], r[1], r[2]))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_indicator_files_match_python_csv(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = sorted(
        (tuple(r) for r in l.load_indicator_files(spark, tables_dir).collect()),
        key=lambda r: (r[0], r[1], r[2]),
    )
    assert got == _python_indicator_rows(tables_dir)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_dialects_agree(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert l.indicator_dialect_diff(spark, tables_dir).count() == 0


def test_union_series_sources_counts(spark, small_dir):
    df = s.union_series_sources(spark, small_dir)
    con = duckdb.connect()
    n_table = con.execute(f"SELECT count(*) FROM read_parquet('{small_dir}/yearly_series.parquet')").fetchone()[0]
    n_files = l.load_yearly_series_files(spark, small_dir).count()
    assert df.count() == n_table + n_files
    assert {r[0] for r in df.select("source").distinct().collect()} == {"table", "files"}


def test_collect_series_values_guard(spark, odd_dir):
    with pytest.raises(ValueError):
        s.collect_series_values(spark, odd_dir, max_values=1)
    big = s.collect_series_values(spark, odd_dir, max_values=1000)
    total = sum(r[0] for r in big.select("n_values").collect())
    con = duckdb.connect()
    want = con.execute(
        f"SELECT count(*) FROM read_parquet('{odd_dir}/yearly_series.parquet') WHERE value <> ''"
    ).fetchone()[0]
    assert total == want
