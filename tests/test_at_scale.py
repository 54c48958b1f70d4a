"""Tests for cluster-scale behaviour: query plans for large inputs, data skew and task retries."""

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tailfin.analytics import features, views
from tailfin.catalogue import check_sql as catalogue_sql
from tailfin.catalogue import patches, resolution, responses
from tailfin.fleet import check_sql as fleet_sql
from tailfin.fleet import cleaning, enrichment
from tailfin.session import checkpoint, session_conf
from tailfin.sources.stored import VersionedTable
from tailfin.sources.tables import read_table
from tailfin.sources.workspace import Workspace
from tests.support import (
    LARGE_CLUSTER_CONF,
    assert_matches_sql,
    job_name,
    plan_of,
    read_report,
)

JOBS_WITH_LOOKUPS = [
    (cleaning.fleet_dropped_rows, fleet_sql.FLEET_DROPPED_ROWS),
    (enrichment.fleet_enrich, fleet_sql.FLEET_ENRICH),
    (patches.patch_apply, catalogue_sql.PATCH_APPLY),
    (resolution.type_metadata_resolve, catalogue_sql.TYPE_METADATA_RESOLVE),
]


@pytest.mark.parametrize(("job", "sql"), JOBS_WITH_LOOKUPS, ids=job_name)
def test_results_match_without_broadcast_joins(spark, odd_dir, job, sql):
    with session_conf(spark, LARGE_CLUSTER_CONF):
        assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_enrichment_partitions_stay_balanced_with_skewed_join_key(spark):
    type_code = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 4000).cast("string")
    )
    fleet = spark.range(90_000).withColumns(
        {"aircraft_type": type_code, "country": F.lit("Elan")}
    )
    models = spark.range(4000).select(F.col("id").cast("string").alias("aircraft_type"))
    regions = spark.sql("SELECT 'Elan' AS country, 'North' AS region")
    with session_conf(spark, LARGE_CLUSTER_CONF):
        enriched = checkpoint(enrichment.enrich_fleet(fleet, models, regions))
    partition_sizes = [
        size for _, size in enriched.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 2.5 * sum(
        partition_sizes
    ) / len(partition_sizes)


def test_views_support_column_pruning_and_predicate_pushdown(spark, tiny_dir):
    with session_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        by_region_plan = plan_of(views.modernity_by_region(spark, tiny_dir))
        filtered_plan = plan_of(
            views.fleet_base_estimated(spark, tiny_dir).filter("region = 'North'")
        )
    assert "GreaterThanOrEqual(entry_year,1900)" in by_region_plan
    assert (
        "ReadSchema: struct<id:bigint,region:string,entry_year:smallint>"
        in by_region_plan
    )
    assert "EqualTo(region,North)" in filtered_plan


@pytest.mark.parametrize(
    "view",
    [views.modernity_by_airline, views.modernity_by_category, views.modernity_by_oem],
)
def test_views_aggregate_before_applying_text_rules(spark, tiny_dir, view):
    before_first_shuffle = plan_of(view(spark, tiny_dir)).rpartition("Exchange")[2]
    assert (
        "HashAggregate" in before_first_shuffle and "lower(" not in before_first_shuffle
    )


def test_feature_aggregation_does_not_sort_before_shuffle(spark, tiny_dir):
    plan = plan_of(
        features.aggregate_by_airline(read_table(spark, tiny_dir, "fleet_records"))
    )
    before_first_shuffle = plan.rpartition("Exchange")[2]
    assert (
        "HashAggregate" in before_first_shuffle and "Sort" not in before_first_shuffle
    )


def test_cleaning_and_response_parsing_use_one_shuffle_and_no_python_udfs(
    spark, tiny_dir
):
    fleet = cleaning.clean_fleet(read_table(spark, tiny_dir, "fleet_raw"))
    for plan in map(plan_of, [fleet, responses.entity_claim_years(spark, tiny_dir)]):
        after_shuffle, before_shuffle = plan.split("Exchange")
        assert "partial_m" in before_shuffle and "response_text" not in after_shuffle
        assert "Python" not in plan and "remarks" not in plan


def test_task_retries_do_not_change_output_or_metrics(
    spark, odd_dir, tmp_path, monkeypatch
):
    @F.arrow_udf("boolean")
    def fail_first_attempt(ids: pa.Array) -> pa.Array:
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        return ids.is_valid()

    def inject_task_failures(df):
        return df.filter(fail_first_attempt.asNondeterministic()("row_id"))

    baseline_dir = str(tmp_path / "steady")
    retry_dir = str(tmp_path / "shaky")
    cleaning.fleet_clean(spark, odd_dir, baseline_dir)
    # Every task fails once, both before and after the shuffle.
    original_replace = VersionedTable.replace
    monkeypatch.setattr(
        VersionedTable,
        "replace",
        lambda table, df: original_replace(table, inject_task_failures(df)),
    )
    raw_fleet = cleaning.standardize_columns(
        inject_task_failures(read_table(spark, odd_dir, "fleet_raw"))
    )
    fleet = cleaning.clean_and_store(raw_fleet, Workspace(spark, retry_dir))
    assert_matches_sql(fleet.drop("cleaned_at"), fleet_sql.FLEET_CLEAN, odd_dir)
    assert read_report(retry_dir, "fleet_clean") == read_report(
        baseline_dir, "fleet_clean"
    )
