"""Streaming and incremental jobs: final results equal the batch jobs, across restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from conftest import rows_of
from tallyline.plans import catalog, names, reports
from tallyline.sources.tables import read_table
from tallyline.streaming import incremental, jobs, tables


def _split_tables(spark, src_dir, table, parts, seed=7):
    """Copy one table into a fresh folder as ``parts`` files in shuffled row order."""
    d = tempfile.mkdtemp(prefix="stream-tables-")
    df = read_table(spark, src_dir, table)
    df.orderBy(F.rand(seed)).repartition(parts).write.parquet(f"{d}/{table}.parquet")
    return d


def test_name_frequency_stream_survives_restart(spark, odd_dir):
    d = _split_tables(spark, odd_dir, "name_counts", 3)
    state = tempfile.mkdtemp(prefix="stream-state-")
    first = jobs.stream_name_frequency(spark, d, state_dir=state, max_files_per_trigger=1)
    assert first.count() > 0
    # More rows land after the first run: the restarted stream reads only them.
    extra = read_table(spark, odd_dir, "name_counts").where(F.col("ethnicity") == "HISPANIC").limit(50)
    extra.write.mode("append").parquet(f"{d}/name_counts.parquet")
    again = jobs.stream_name_frequency(spark, d, state_dir=state, max_files_per_trigger=1)
    assert rows_of(again) == rows_of(reports.name_frequency_report(spark, d))


def test_latest_name_counts_stream_equals_upsert(spark, odd_dir):
    d = _split_tables(spark, odd_dir, "name_counts", 4)
    got = jobs.stream_latest_name_counts(spark, d, max_files_per_trigger=1)
    assert rows_of(got) == rows_of(names.latest_name_counts(spark, odd_dir))


def test_incident_totals_stream(spark, odd_dir):
    d = _split_tables(spark, odd_dir, "incident_counts", 3)
    got = jobs.stream_incident_totals(spark, d, max_files_per_trigger=1)
    inc = read_table(spark, odd_dir, "incident_counts").where(F.col("year").rlike(r"^[0-9]{4}\z"))
    want = inc.groupBy("area", F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.sum(F.when(F.col("total").rlike(r"^[+-]?[0-9]+\z"), F.col("total").try_cast("int")).cast("bigint")).alias("incidents"),
    )
    assert rows_of(got) == rows_of(want)


def test_weekly_incident_reports_stream(spark, small_dir):
    d = _split_tables(spark, small_dir, "incident_counts", 3)
    got = jobs.stream_weekly_incident_reports(spark, d, max_files_per_trigger=1)
    inc = read_table(spark, small_dir, "incident_counts")
    epoch = dt.datetime(1970, 1, 1)
    rows = {}
    for r in inc.select("reported_at", "agency_type").collect():
        weeks = (r[0] - epoch).days // 7
        start = epoch + dt.timedelta(days=7 * weeks)
        key = (start, start + dt.timedelta(days=7), r[1])
        rows[key] = rows.get(key, 0) + 1
    want = sorted((k[0], k[1], k[2], v) for k, v in rows.items())
    assert sorted(tuple(r) for r in got.select("window_start", "window_end", "agency_type", "reports").collect()) == want


def test_catalog_new_entries_stream(spark, odd_dir):
    d = _split_tables(spark, odd_dir, "catalog_entries", 3)
    state = tempfile.mkdtemp(prefix="stream-state-")
    got = jobs.stream_catalog_new_entries(spark, d, state_dir=state, max_files_per_trigger=1)
    assert got.count() == got.select("commodity_code").distinct().count()
    assert rows_of(got) == rows_of(catalog.load_catalog_entries(spark, odd_dir))
    # Repeats landing after a restart are not emitted again.
    read_table(spark, odd_dir, "catalog_entries").limit(20).write.mode("append").parquet(f"{d}/catalog_entries.parquet")
    again = jobs.stream_catalog_new_entries(spark, d, state_dir=state, max_files_per_trigger=1)
    assert again.count() == got.count()


def test_incremental_name_frequency(spark, odd_dir):
    store = tempfile.mkdtemp(prefix="incr-") + "/store"
    out = incremental.incremental_name_frequency(
        spark, odd_dir, store, cutoffs=(dt.datetime(2012, 6, 1), dt.datetime(2016, 1, 1))
    )
    before = rows_of(out)
    # Rerunning with a cut-off at or below the mark changes nothing.
    incremental.run_name_frequency_increment(spark, odd_dir, store, dt.datetime(2016, 1, 1))
    assert rows_of(incremental.read_name_frequency_store(spark, store)) == before
    incremental.run_name_frequency_increment(spark, odd_dir, store, None)
    final = incremental.read_name_frequency_store(spark, store)
    assert rows_of(final) == rows_of(reports.name_frequency_report(spark, odd_dir))


def test_batch_merges_in_any_order_equal_upsert(spark, odd_dir):
    raw = read_table(spark, odd_dir, "name_counts").withColumn("_b", F.abs(F.xxhash64("first_name", "births")) % 3)
    state = tempfile.mkdtemp(prefix="merge-")
    batches = [(f"b{i}", raw.where(F.col("_b") == i).drop("_b")) for i in (2, 0, 1)]
    got = incremental.apply_name_count_batches(spark, batches, f"{state}/target", f"{state}/ledger")
    want = rows_of(names.latest_name_counts(spark, odd_dir))
    assert rows_of(got) == want
    # Reapplying recorded batches is skipped; reapplying under a new name changes nothing.
    again = incremental.apply_name_count_batches(
        spark, batches + [("b0-again", batches[1][1])], f"{state}/target", f"{state}/ledger"
    )
    assert rows_of(again) == want


def test_upsert_rerun_leaves_target_unchanged(spark, small_dir):
    state = tempfile.mkdtemp(prefix="upsert-")
    first = rows_of(names.upsert_name_counts(spark, small_dir, f"{state}/t", f"{state}/l"))
    assert first == rows_of(names.latest_name_counts(spark, small_dir))
    assert rows_of(names.upsert_name_counts(spark, small_dir, f"{state}/t", f"{state}/l")) == first
    for _ in range(2):  # a named batch is applied once
        assert rows_of(names.upsert_name_counts(spark, small_dir, f"{state}/t", f"{state}/l", batch="first")) == first
    assert spark.read.parquet(f"{state}/l").where("batch = 'first'").count() == 1


def test_cutoffs_do_not_depend_on_session_time_zone(spark, odd_dir):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        shifted = rows_of(names.name_counts_as_of(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == rows_of(names.name_counts_as_of(spark, odd_dir))


def test_incremental_marks_do_not_depend_on_session_time_zone(spark, small_dir):
    store = tempfile.mkdtemp(prefix="incr-tz-") + "/store"
    before = spark.conf.get("spark.sql.session.timeZone")
    incremental.run_name_frequency_increment(spark, small_dir, store, dt.datetime(2014, 1, 1))
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert incremental.stored_mark(spark, store) == dt.datetime(2014, 1, 1)
        incremental.run_name_frequency_increment(spark, small_dir, store, None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    got = incremental.read_name_frequency_store(spark, store)
    assert rows_of(got) == rows_of(reports.name_frequency_report(spark, small_dir))


def _weekly(spark, d, state):
    return jobs.stream_weekly_incident_reports(spark, d, state, max_files_per_trigger=1)


def _latest(spark, d, state):
    return jobs.stream_latest_name_counts(spark, d, state, max_files_per_trigger=1)


def _upsert(spark, d, state):
    rows = read_table(spark, d, "name_counts")
    batches = [(str(k), rows.where(F.abs(F.xxhash64("first_name", "births")) % 2 == k)) for k in (0, 1)]
    return incremental.apply_name_count_batches(spark, batches, f"{state}/t", f"{state}/l")


@pytest.mark.parametrize("job, table, result", [(_weekly, "incident_counts", "result"), (_latest, "name_counts", "target"), (_upsert, "name_counts", "t")])
@pytest.mark.parametrize("written", [0, 3])
def test_stop_during_second_batch_loses_nothing(spark, odd_dir, monkeypatch, job, table, result, written):
    d = _split_tables(spark, odd_dir, table, 2)
    state = tempfile.mkdtemp(prefix="stopped-")
    whole, calls = tables._write, []

    def stopping(df, path):
        if not path.endswith(result):
            return whole(df, path)
        calls.append(path)
        if len(calls) == 2:
            if written:  # some rows are written before the stop
                whole(df.limit(written), path)
            raise RuntimeError("stopped")
        whole(df, path)

    monkeypatch.setattr(tables, "_write", stopping)
    with pytest.raises((RuntimeError, StreamingQueryException)):
        job(spark, d, state)
    monkeypatch.undo()
    want = job(spark, d, tempfile.mkdtemp(prefix="unstopped-"))
    assert spark.read.parquet(f"{state}/{result}").count() > 0
    assert rows_of(job(spark, d, state)) == rows_of(want)


def test_a_store_counts_one_ethnicity(spark, small_dir):
    store = tempfile.mkdtemp(prefix="incr-eth-") + "/store"
    incremental.run_name_frequency_increment(spark, small_dir, store, dt.datetime(2014, 1, 1))
    before = rows_of(incremental.read_name_frequency_store(spark, store))
    with pytest.raises(ValueError, match="HISPANIC"):
        incremental.run_name_frequency_increment(spark, small_dir, store, None, "WHITE NON HISPANIC")
    assert rows_of(incremental.read_name_frequency_store(spark, store)) == before


def test_lateness_publishes_closed_windows_only(spark, odd_dir):
    d = _split_tables(spark, odd_dir, "incident_counts", 1)
    latest = read_table(spark, d, "incident_counts").select(F.max("reported_at")).first()[0]
    everything = set(map(tuple, jobs.stream_weekly_incident_reports(spark, d).collect()))
    closed = set(map(tuple, jobs.stream_weekly_incident_reports(spark, d, lateness="30 days").collect()))
    assert closed == {r for r in everything if r[1] <= latest - dt.timedelta(days=30)} != set()
