"""Name-count jobs against SQL of the same results, and bounds for the estimates."""

from __future__ import annotations

import duckdb
import pytest

from conftest import TABLES, assert_same_rows, rows_of
from tallyline.plans import names as n

CASES = [
    (n.name_frequency_all_ethnicities, n.NAME_FREQUENCY_ALL_ETHNICITIES_SQL),
    (n.name_frequency_by_area, n.NAME_FREQUENCY_BY_AREA_SQL),
    (n.name_frequency_case_folded, n.NAME_FREQUENCY_CASE_FOLDED_SQL),
    (n.births_by_name, n.BIRTHS_BY_NAME_SQL),
    (n.ethnicity_label_counts, n.ETHNICITY_LABEL_COUNTS_SQL),
    (n.ethnicity_harmonized_counts, n.ETHNICITY_HARMONIZED_COUNTS_SQL),
    (n.duplicate_row_counts, n.DUPLICATE_ROW_COUNTS_SQL),
    (n.rows_per_area, n.ROWS_PER_AREA_SQL),
    (n.late_name_rows, n.LATE_NAME_ROWS_SQL),
    (n.load_name_counts, n.LOAD_NAME_COUNTS_SQL),
    (n.name_counts_rule_violations, n.NAME_COUNTS_RULE_VIOLATIONS_SQL),
    (n.upsert_name_counts, n.UPSERT_NAME_COUNTS_SQL),
    (n.name_counts_as_of, n.NAME_COUNTS_AS_OF_SQL),
    (n.name_correction_history, n.NAME_CORRECTION_HISTORY_SQL),
    (n.births_by_year_ethnicity, n.BIRTHS_BY_YEAR_ETHNICITY_SQL),
    (n.top_names_by_year_ethnicity, n.TOP_NAMES_BY_YEAR_ETHNICITY_SQL),
    (n.name_year_trend, n.NAME_YEAR_TREND_SQL),
    (n.unisex_names, n.UNISEX_NAMES_SQL),
    (n.new_names_by_year, n.NEW_NAMES_BY_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_name_job_matches_sql(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), sql, tables_dir, tol=1e-9)


def _duck(tables_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_distinct_name_estimates_within_five_percent(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    exact = dict(_duck(tables_dir, """
        SELECT CAST(year AS INTEGER), count(DISTINCT first_name) FROM name_counts
        WHERE regexp_full_match(year, '[0-9]{4}') AND first_name IS NOT NULL GROUP BY 1"""))
    got = dict(rows_of(n.approx_distinct_names_by_year(spark, tables_dir)))
    assert set(got) == set(exact)
    for year, est in got.items():
        assert abs(est - exact[year]) <= 0.05 * exact[year]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_births_quantiles_within_rank_error(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    values = {}
    for e, b in _duck(tables_dir, r"""
        SELECT upper(regexp_replace(ethnicity, '^\s+|\s+$', '', 'g')), CAST(births AS BIGINT)
        FROM name_counts WHERE ethnicity IS NOT NULL AND regexp_full_match(births, '[0-9]+')"""):
        values.setdefault(e, []).append(b)
    got = rows_of(n.approx_births_quantiles(spark, tables_dir))
    assert {r[0] for r in got} == set(values)
    for eth, cnt, *qs in got:
        vals = sorted(values[eth])
        assert cnt == len(vals)
        for q, v in zip((0.5, 0.9, 0.99), qs):
            lo, hi = int((q - 0.01) * cnt) // 1, -(-((q + 0.01) * cnt) // 1)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and any(max(lo, 1) <= p <= max(hi, 1) for p in positions), (eth, q, v)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_heavy_hitters_meet_thresholds(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    counts = dict(_duck(tables_dir, "SELECT first_name, count(*) FROM name_counts WHERE first_name IS NOT NULL GROUP BY 1"))
    total = sum(counts.values())
    got = dict(rows_of(n.approx_heavy_hitter_names(spark, tables_dir)))
    for name, c in counts.items():
        if c >= 0.01 * total:
            assert name in got
        if c < 0.009 * total:
            assert name not in got
    for name, est in got.items():
        assert abs(est - counts[name]) <= 0.001 * total
