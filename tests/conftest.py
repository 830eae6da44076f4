"""Shared fixtures: one local session and the test-table folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import pytest

from tallyline.session import build_session

TABLES = (
    "name_counts", "incident_counts", "catalog_entries", "yearly_series",
    "indicators", "source_lines", "landed_lines", "areas",
)


@pytest.fixture(scope="session")
def spark():
    s = build_session(
        "tallyline-tests",
        master="local[4]",
        **{"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8"},
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(_data_root(), "odd")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(_data_root(), "sf0.01")


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(sql: str, tables_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    out = con.execute(sql).fetchall()
    con.close()
    return sorted((tuple(_norm(v) for v in r) for r in out), key=_key)


def assert_same_rows(df, sql: str, tables_dir: str, tol: float = 0.0):
    got = rows_of(df)
    want = duck_rows(sql, tables_dir)
    assert len(got) == len(want), (len(got), len(want))
    if tol == 0.0:
        assert got == want
        return
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=tol, abs_tol=tol), (g, w)
            else:
                assert a == b, (g, w)
