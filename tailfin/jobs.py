"""Job registry, grouped by area. Each job takes a SparkSession and a data directory, and returns a DataFrame."""

from tailfin.analytics import (
    dashboard,
    features,
    quality,
    reports,
    rule_usage,
    sketches,
    views,
)
from tailfin.catalogue import (
    cache,
    classification,
    inventory,
    lookup,
    names,
    patches,
    resolution,
    responses,
)
from tailfin.fleet import cleaning, enrichment, loading, sheets
from tailfin.ml import profiles, segmentation
from tailfin.plans import runs
from tailfin.streaming import entities, intake, modernity, segments

JOBS = {
    "Whole runs": (
        runs.preparation_run,
        runs.analysis_run,
        runs.full_refresh_run,
        runs.dashboard_run,
    ),
    "Cleaning and enrichment": (
        cleaning.fleet_clean,
        cleaning.fleet_dropped_rows,
        cleaning.country_inventory,
        sheets.sheet_column_mapping,
        sheets.sheet_schema_check,
        sheets.fleet_sheets_ingest,
        sheets.fleet_workbook_ingest,
        enrichment.fleet_enrich,
        enrichment.unmapped_countries,
        enrichment.country_mapping_repeats,
        loading.fleet_table_load,
    ),
    "Names and years of aircraft types": (
        inventory.type_inventory,
        inventory.types_to_resolve,
        names.type_names_from_json,
        names.type_names_from_lines,
        names.type_names_from_web_tables,
        names.type_names_from_pages,
        names.type_names_resolved,
        cache.year_cache_probe,
        responses.entity_claim_years,
        responses.summary_lead_years,
        lookup.model_search_candidates,
        lookup.model_entity_match,
        lookup.model_year_lookup,
        resolution.type_metadata_resolve,
        resolution.year_cache_upsert,
        resolution.resolve_run_summary,
    ),
    "Repairing the catalogue": (
        inventory.models_missing_name,
        classification.type_classification,
        classification.type_category_guess,
        classification.classification_summary,
        classification.unnamed_types_top,
        patches.patch_autogen,
        patches.patch_merge,
        patches.patch_apply,
        patches.patch_conflicts,
        patches.types_still_unnamed,
        patches.patch_cycle_run,
    ),
    "Views and reports": (
        views.view_suite_publish,
        views.fleet_base,
        views.fleet_base_estimated,
        views.modernity_by_airline,
        views.modernity_by_region,
        views.modernity_by_category,
        views.modernity_by_oem,
        views.modernity_score_by_airline,
        views.top_scored_airlines,
        rule_usage.view_rule_usage,
        reports.report_extracts,
        reports.report_chart_series,
        reports.report_score_scatter,
    ),
    "Data quality": (
        quality.quality_report,
        quality.year_coverage_by_type,
        quality.year_coverage_by_airline,
        quality.top_airlines_by_volume,
        quality.region_row_counts,
        sketches.approx_airline_diversity,
        sketches.approx_distinct_counts,
        sketches.approx_frequent_types,
    ),
    "Features and segments": (
        features.airline_features,
        features.airline_scores,
        features.feature_filter_counts,
        segmentation.airline_segmentation,
        profiles.feature_standardise,
        profiles.kmeans_segments,
        profiles.kmeans_elbow,
        profiles.pca_projection,
        profiles.stratified_split,
        profiles.nearest_airlines,
        profiles.approx_nearest_airlines,
        profiles.knn_holdout_predictions,
        profiles.knn_confusion_matrix,
        profiles.segment_new_airlines,
    ),
    "Dashboard": (
        dashboard.dashboard_kpis,
        dashboard.dashboard_kpi_grid,
        dashboard.dashboard_region_ranking,
        dashboard.dashboard_airline_list,
        dashboard.dashboard_cluster_map,
        dashboard.cluster_profiles,
    ),
    "Streams": (
        intake.stream_fleet_clean,
        intake.stream_fleet_enrich,
        intake.stream_intake_by_day,
        modernity.stream_modernity_by_region,
        modernity.stream_airline_scores,
        entities.stream_entity_years,
        segments.stream_segment_scoring,
    ),
}
