"""Relations that must hold between jobs, on the odd tables (nulls, repeats, repeated keys)."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import rows_of
from tallyline.plans import catalog, names, reports
from tallyline.sources.tables import read_table


def test_catalog_load_keeps_one_row_per_code(spark, odd_dir):
    loaded = catalog.load_catalog_entries(spark, odd_dir)
    raw = read_table(spark, odd_dir, "catalog_entries")
    assert loaded.count() == raw.select("commodity_code").distinct().count()
    assert raw.subtract(loaded).count() == 0


def test_every_label_count_contains_the_single_label_report(spark, odd_dir):
    every = names.name_frequency_all_ethnicities(spark, odd_dir)
    hispanic = every.where(F.col("ethnicity") == "HISPANIC").drop("ethnicity")
    assert rows_of(hispanic) == rows_of(reports.name_frequency_report(spark, odd_dir))
    assert every.agg(F.sum("n")).first()[0] == read_table(spark, odd_dir, "name_counts").count()


def test_every_family_count_contains_the_single_family_report(spark, odd_dir):
    every = catalog.class_counts_all_families(spark, odd_dir)
    live = every.where(F.col("family") == "Live animals").drop("family")
    assert rows_of(live) == rows_of(reports.class_count_report(spark, odd_dir))


def test_area_counts_sum_to_the_overall_counts(spark, odd_dir):
    by_area = names.name_frequency_by_area(spark, odd_dir).groupBy("first_name").agg(F.sum("n").alias("n"))
    assert rows_of(by_area) == rows_of(reports.name_frequency_report(spark, odd_dir))
    inc_area = (
        reports.incidents_births_by_area(spark, odd_dir)
        .where(F.col("incidents").isNotNull())
        .groupBy("year")
        .agg(F.sum("incidents").alias("incidents"))
    )
    overall = reports.incidents_births_report(spark, odd_dir).where(F.col("incidents").isNotNull())
    assert rows_of(inc_area) == rows_of(overall.select("year", "incidents"))


def test_case_folded_counts_cover_each_spelling(spark, odd_dir):
    from tallyline.functions.folding import fold_value

    folded = dict(rows_of(names.name_frequency_case_folded(spark, odd_dir)))
    for name, n in rows_of(reports.name_frequency_report(spark, odd_dir)):
        if name is not None and fold_value(name):
            assert folded[fold_value(name)] >= n


def test_as_of_after_last_publication_equals_upsert(spark, odd_dir):
    import datetime as dt

    later = names.name_counts_as_of(spark, odd_dir, dt.datetime(2100, 1, 1))
    assert rows_of(later) == rows_of(names.latest_name_counts(spark, odd_dir))


def test_totals_cover_the_table(spark, odd_dir):
    from tallyline.functions.folding import fold_value

    n_rows = read_table(spark, odd_dir, "name_counts").count()
    assert names.ethnicity_label_counts(spark, odd_dir).agg(F.sum("rows")).first()[0] == n_rows
    assert abs(names.rows_per_area(spark, odd_dir).agg(F.sum("name_share")).first()[0] - 1.0) < 1e-9
    n_catalog = read_table(spark, odd_dir, "catalog_entries").count()
    assert catalog.catalog_classes_per_family(spark, odd_dir).agg(F.sum("rows")).first()[0] == n_catalog
    raw = read_table(spark, odd_dir, "name_counts").where(
        F.col("year").rlike(r"^[0-9]{4}\z") & F.col("first_name").isNotNull()
    )
    distinct_folded = {fold_value(r[0]) for r in raw.select("first_name").distinct().collect()} - {""}
    assert names.new_names_by_year(spark, odd_dir).agg(F.sum("new_names")).first()[0] == len(distinct_folded)


def test_strict_join_succeeds_exactly_for_all_ok_keys(spark, odd_dir):
    from tallyline.plans import series

    audit = series.audit_series_keys(spark, odd_dir)
    bad = {(r["area"], r["year"]) for r in audit.where(F.col("status") != "ok").collect()}
    every = {(r["area"], r["year"]) for r in audit.collect()}
    joined = {(r["area"], r["year"]) for r in series.strict_series_join(spark, odd_dir).collect()}
    assert joined == {k for k in every - bad if k[1] is not None}
