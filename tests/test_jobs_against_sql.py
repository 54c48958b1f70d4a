"""Compare each SQL-expressible job with its reference query on typical, edge-case and empty tables."""

import pytest

from tailfin.analytics import check_sql as analytics_sql
from tailfin.analytics import dashboard, features, quality, reports, rule_usage, views
from tailfin.catalogue import check_sql as catalogue_sql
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
from tailfin.fleet import check_sql as fleet_sql
from tailfin.fleet import cleaning, enrichment
from tailfin.ml import check_sql as ml_sql
from tailfin.ml import profiles
from tailfin.plans import check_sql as plans_sql
from tailfin.plans import runs
from tailfin.streaming import check_sql as streaming_sql
from tailfin.streaming import entities, intake, modernity
from tests.support import assert_matches_sql, job_name

JOBS = [
    (cleaning.fleet_clean, fleet_sql.FLEET_CLEAN),
    (cleaning.fleet_dropped_rows, fleet_sql.FLEET_DROPPED_ROWS),
    (cleaning.country_inventory, fleet_sql.COUNTRY_INVENTORY),
    (enrichment.fleet_enrich, fleet_sql.FLEET_ENRICH),
    (enrichment.unmapped_countries, fleet_sql.UNMAPPED_COUNTRIES),
    (enrichment.country_mapping_repeats, fleet_sql.COUNTRY_MAPPING_REPEATS),
    (cache.year_cache_probe, catalogue_sql.YEAR_CACHE_PROBE),
    (classification.type_classification, catalogue_sql.TYPE_CLASSIFICATION),
    (classification.type_category_guess, catalogue_sql.TYPE_CATEGORY_GUESS),
    (classification.classification_summary, catalogue_sql.CLASSIFICATION_SUMMARY),
    (classification.unnamed_types_top, catalogue_sql.UNNAMED_TYPES_TOP),
    (inventory.type_inventory, catalogue_sql.TYPE_INVENTORY),
    (inventory.types_to_resolve, catalogue_sql.TYPES_TO_RESOLVE),
    (inventory.models_missing_name, catalogue_sql.MODELS_MISSING_NAME),
    (lookup.model_search_candidates, catalogue_sql.MODEL_SEARCH_CANDIDATES),
    (lookup.model_entity_match, catalogue_sql.MODEL_ENTITY_MATCH),
    (lookup.model_year_lookup, catalogue_sql.MODEL_YEAR_LOOKUP),
    (names.type_names_from_json, catalogue_sql.TYPE_NAMES_FROM_JSON),
    (names.type_names_from_lines, catalogue_sql.TYPE_NAMES_FROM_LINES),
    (names.type_names_from_web_tables, catalogue_sql.TYPE_NAMES_FROM_WEB_TABLES),
    (names.type_names_resolved, catalogue_sql.TYPE_NAMES_RESOLVED),
    (patches.patch_autogen, catalogue_sql.PATCH_AUTOGEN),
    (patches.patch_merge, catalogue_sql.PATCH_MERGE),
    (patches.patch_apply, catalogue_sql.PATCH_APPLY),
    (patches.types_still_unnamed, catalogue_sql.TYPES_STILL_UNNAMED),
    (patches.patch_conflicts, catalogue_sql.PATCH_CONFLICTS),
    (patches.patch_cycle_run, catalogue_sql.PATCH_CYCLE_RUN),
    (resolution.type_metadata_resolve, catalogue_sql.TYPE_METADATA_RESOLVE),
    (resolution.year_cache_upsert, catalogue_sql.YEAR_CACHE_UPSERT),
    (resolution.resolve_run_summary, catalogue_sql.RESOLVE_RUN_SUMMARY),
    (responses.entity_claim_years, catalogue_sql.ENTITY_CLAIM_YEARS),
    (responses.summary_lead_years, catalogue_sql.SUMMARY_LEAD_YEARS),
    (dashboard.dashboard_kpis, analytics_sql.DASHBOARD_KPIS),
    (dashboard.dashboard_kpi_grid, analytics_sql.DASHBOARD_KPI_GRID),
    (dashboard.dashboard_region_ranking, analytics_sql.DASHBOARD_REGION_RANKING),
    (dashboard.dashboard_airline_list, analytics_sql.DASHBOARD_AIRLINE_LIST),
    (dashboard.cluster_profiles, analytics_sql.CLUSTER_PROFILES),
    (features.airline_features, analytics_sql.AIRLINE_FEATURES),
    (features.airline_scores, analytics_sql.AIRLINE_SCORES),
    (features.feature_filter_counts, analytics_sql.FEATURE_FILTER_COUNTS),
    (quality.quality_report, analytics_sql.QUALITY_REPORT),
    (quality.year_coverage_by_type, analytics_sql.YEAR_COVERAGE_BY_TYPE),
    (quality.year_coverage_by_airline, analytics_sql.YEAR_COVERAGE_BY_AIRLINE),
    (quality.top_airlines_by_volume, analytics_sql.TOP_AIRLINES_BY_VOLUME),
    (quality.region_row_counts, analytics_sql.REGION_ROW_COUNTS),
    (reports.report_extracts, analytics_sql.REPORT_EXTRACTS),
    (reports.report_chart_series, analytics_sql.REPORT_CHART_SERIES),
    (reports.report_score_scatter, analytics_sql.REPORT_SCORE_SCATTER),
    (views.fleet_base, analytics_sql.FLEET_BASE),
    (views.fleet_base_estimated, analytics_sql.FLEET_BASE_ESTIMATED),
    (views.modernity_by_airline, analytics_sql.MODERNITY_BY_AIRLINE),
    (views.modernity_by_region, analytics_sql.MODERNITY_BY_REGION),
    (views.modernity_by_category, analytics_sql.MODERNITY_BY_CATEGORY),
    (views.modernity_by_oem, analytics_sql.MODERNITY_BY_OEM),
    (views.modernity_score_by_airline, analytics_sql.MODERNITY_SCORE_BY_AIRLINE),
    (views.top_scored_airlines, analytics_sql.TOP_SCORED_AIRLINES),
    (views.view_suite_publish, analytics_sql.VIEW_SUITE_PUBLISH),
    (rule_usage.view_rule_usage, analytics_sql.VIEW_RULE_USAGE),
    (profiles.feature_standardise, ml_sql.FEATURE_STANDARDISE),
    (runs.preparation_run, plans_sql.PREPARED_FLEET),
    (entities.stream_entity_years, streaming_sql.LIVE_ENTITY_YEARS),
    (intake.stream_fleet_clean, fleet_sql.FLEET_CLEAN),
    (intake.stream_fleet_enrich, streaming_sql.ENRICHED_FEED),
    (intake.stream_intake_by_day, streaming_sql.INTAKE_BY_DAY),
    (modernity.stream_modernity_by_region, analytics_sql.MODERNITY_BY_REGION),
    (modernity.stream_airline_scores, streaming_sql.LIVE_AIRLINE_SCORES),
]


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=job_name)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)
