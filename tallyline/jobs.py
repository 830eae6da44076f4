"""Names of the batch jobs, for the command line.

Every job is a function ``(spark, tables_dir, **params) -> DataFrame``.
"""

from __future__ import annotations

from collections.abc import Callable

from tallyline.plans import catalog, comparisons, extracts, incidents, landing, name_clusters, names, panel, reports, series

JOBS: dict[str, Callable] = {
    f.__name__: f
    for f in (
        reports.name_frequency_report,
        reports.class_count_report,
        reports.violent_unemployment_report,
        reports.violent_unemployment_audit,
        reports.crime_unemployment_report,
        reports.crime_unemployment_audit,
        reports.crime_poverty_report,
        reports.poverty_unemployment_report,
        reports.incidents_births_report,
        reports.incidents_births_by_area,
        names.name_frequency_all_ethnicities,
        names.name_frequency_by_area,
        names.name_frequency_case_folded,
        names.births_by_name,
        names.ethnicity_label_counts,
        names.ethnicity_harmonized_counts,
        names.duplicate_row_counts,
        names.rows_per_area,
        names.late_name_rows,
        names.load_name_counts,
        names.name_counts_quarantine,
        names.name_counts_rule_violations,
        names.upsert_name_counts,
        names.latest_name_counts,
        names.name_counts_as_of,
        names.name_correction_history,
        names.births_by_year_ethnicity,
        names.top_names_by_year_ethnicity,
        names.name_year_trend,
        names.unisex_names,
        names.new_names_by_year,
        names.approx_distinct_names_by_year,
        names.approx_births_quantiles,
        names.approx_heavy_hitter_names,
        name_clusters.name_variant_clusters,
        incidents.incidents_per_capita,
        incidents.incident_bias_totals_by_year,
        incidents.incidents_by_agency_type,
        incidents.incidents_missing_quarters,
        incidents.incident_spike_flags,
        incidents.parse_incident_counts,
        incidents.load_incident_counts,
        incidents.incident_counts_quarantine,
        catalog.load_catalog_entries,
        catalog.catalog_family_variants,
        catalog.catalog_classes_per_family,
        catalog.class_counts_all_families,
        series.yearly_series_typed_view,
        series.indicators_typed_view,
        series.series_target_gap,
        series.series_year_coverage,
        series.indicator_growth,
        series.crime_unemployment_correlation,
        series.series_linear_forecast,
        series.pivot_series_wide,
        series.collect_series_values,
        series.classify_series_values,
        series.union_series_sources,
        series.audit_series_keys,
        series.strict_series_join,
        landing.split_source_lines,
        landing.raw_indicator_tokens,
        landing.load_yearly_series_files,
        landing.series_file_rejects,
        landing.load_indicator_files,
        landing.indicator_file_rejects,
        landing.indicator_dialect_diff,
        extracts.load_landed_extracts,
        extracts.landed_file_reports,
        incidents.project_incident_totals,
        incidents.estimate_missing_reports,
        catalog.catalog_tree,
        names.distinctive_names_by_area,
        comparisons.crime_drivers_regression,
        comparisons.similar_jurisdictions,
        panel.area_year_panel,
        panel.regional_yearbook,
    )
}
