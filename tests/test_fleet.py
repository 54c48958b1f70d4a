"""Tests for the outputs, reports and validation of fleet cleaning, enrichment and loading."""

import re

import pytest

from tailfin.errors import MissingColumnsError, MissingInputError
from tailfin.fleet import check_sql, cleaning, enrichment, loading
from tailfin.sources.workspace import Workspace
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_export,
    read_report,
    run_sql,
    to_sorted_tuples,
)

TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ"


def test_cleaning_reconciles_row_counts_and_exports_fleet(spark, odd_dir, out_dir):
    fleet = cleaning.fleet_clean(spark, odd_dir, out_dir)
    clean_rows = to_sorted_tuples(fleet)
    dropped_rows = to_sorted_tuples(cleaning.fleet_dropped_rows(spark, odd_dir))
    assert sorted(row[:1] for row in clean_rows + dropped_rows) == to_sorted_tuples(
        run_sql("SELECT row_id FROM fleet_raw", odd_dir)
    )
    assert read_report(out_dir, "fleet_clean") == {
        "rows_read": len(clean_rows) + len(dropped_rows),
        "dropped_unusable": sum(
            reason.startswith("no_") for _, reason, _ in dropped_rows
        ),
        "dropped_repeats": sum(
            reason.startswith("repeated_") for _, reason, _ in dropped_rows
        ),
        "rows_kept": len(clean_rows),
    }
    header, rows = read_export(out_dir, "fleet_clean")
    assert header == [*fleet.columns, "cleaned_at"]
    assert sorted((int(row[0]), row[1]) for row in rows) == [
        row[:2] for row in clean_rows
    ]
    [cleaned_at] = {row[-1] for row in rows}
    assert re.fullmatch(TIMESTAMP_PATTERN, cleaned_at)


def test_cleaning_is_idempotent(spark, odd_dir):
    fleet = cleaning.fleet_clean(spark, odd_dir)
    assert_same_rows(cleaning.clean_fleet(fleet), fleet)


def test_registered_and_unregistered_rows_are_deduplicated_separately(spark):
    rows = [
        (4, "A", "B738", "B738"),
        (3, "A", "A320", "B738"),
        (2, "A", "B738", None),
        (1, " A", "B738", "nan"),
    ]
    fleet = cleaning.clean_fleet(
        spark.createDataFrame(rows, ["row_id", "Operator", "Model", "Tail-Number"])
    )
    assert to_sorted_tuples(fleet.select("row_id", "country")) == [(1, None), (3, None)]


def test_unrecognised_headers_require_column_overrides(spark):
    raw_fleet = spark.createDataFrame(
        [(1, "Holding", "Air One", "B738")], ["row_id", "company", "op.name", "kind"]
    )
    with pytest.raises(MissingColumnsError, match="aircraft_type.*kind"):
        cleaning.clean_fleet(raw_fleet)
    fleet = cleaning.clean_fleet(
        raw_fleet, {"op.name": "airline_name", "kind": "aircraft_type"}
    )
    assert to_sorted_tuples(fleet.select("airline_name", "aircraft_type")) == [
        ("Air One", "B738")
    ]


@pytest.mark.parametrize(
    "job", [cleaning.fleet_clean, enrichment.fleet_enrich, loading.fleet_table_load]
)
def test_job_raises_on_missing_input(spark, tmp_path, job):
    with pytest.raises(MissingInputError, match="fleet_raw"):
        job(spark, str(tmp_path))


def test_country_inventory_export_is_sorted(spark, odd_dir, out_dir):
    countries = cleaning.country_inventory(spark, odd_dir, out_dir)
    assert read_export(out_dir, "countries") == (
        ["country"],
        [[name] for name, _ in to_sorted_tuples(countries)],
    )
    with pytest.raises(MissingColumnsError):
        cleaning.list_countries(spark.range(1))


@pytest.mark.parametrize("heading", enrichment.COUNTRY_HEADERS)
def test_enrichment_accepts_country_column_aliases(spark, heading):
    fleet = spark.sql(f"SELECT 'B738' AS aircraft_type, 'Nord–Sud' AS {heading}")
    models = spark.sql("SELECT 'B738' AS aircraft_type, 1998 AS entry_year")
    regions = spark.sql("SELECT 'Nord-Sud ' AS country, 'North' AS region")
    enriched = enrichment.enrich_fleet(fleet, models, regions)
    assert enriched.columns[1] == "country"
    assert enriched.collect() == [("B738", "Nord-Sud", None, None, 1998, "North")]
    with pytest.raises(MissingColumnsError, match="country"):
        enrichment.enrich_fleet(fleet.drop(heading), models, regions)
    with pytest.raises(MissingColumnsError, match="region"):
        enrichment.enrich_fleet(fleet, models, regions.drop("region"))


@pytest.mark.parametrize(
    "job", [enrichment.fleet_enrich, enrichment.unmapped_countries]
)
def test_unmapped_countries_are_exported_by_descending_row_count(
    spark, data_dir, out_dir, job
):
    job(spark, data_dir, out_dir)
    expected_counts = sorted(
        to_sorted_tuples(run_sql(check_sql.UNMAPPED_COUNTRIES, data_dir)),
        key=lambda row: -row[1],
    )
    expected_rows = [[country, str(count)] for country, count in expected_counts]
    assert read_export(out_dir, "unmapped_countries") == (
        ["country", "n_rows"],
        expected_rows,
    )


def test_reloading_keeps_valid_rows_without_duplicates(spark, data_dir, out_dir):
    loading.fleet_table_load(spark, data_dir, out_dir)
    loaded = loading.fleet_table_load(spark, data_dir, out_dir)
    assert dict(loaded.dtypes) == loading.COLUMN_TYPES
    values = spark.table(loading.FLEET_TABLE).drop("id", "cleaned_at")
    assert_matches_sql(values, check_sql.FLEET_TABLE_VALUES, data_dir)
    rows = to_sorted_tuples(loaded.select("id", "cleaned_at"))
    assert len({row_id for row_id, _ in rows if row_id > 0}) == len(rows)
    assert all(
        cleaned_at == rows[0][1] and re.fullmatch(TIMESTAMP_PATTERN, cleaned_at)
        for _, cleaned_at in rows
    )
    rejected = Workspace(spark, out_dir).table("fleet_refused").read()
    assert len(rows) + rejected.count() == len(
        run_sql(check_sql.FLEET_ENRICH, data_dir)
    )


def test_rejected_rows_keep_original_values_and_include_reason(spark, odd_dir, out_dir):
    loading.fleet_table_load(spark, odd_dir, out_dir)
    rejected_rows = Workspace(spark, out_dir).table("fleet_refused").read().collect()
    assert any(
        row.reason == "entry_year exceeds 16 bits" and row.entry_year == 40000
        for row in rejected_rows
    )
    assert all(
        ("airline_name is longer" in row.reason) == (len(row.airline_name) > 255)
        for row in rejected_rows
    )


def test_loading_does_not_drop_a_managed_table(spark, tiny_dir, out_dir):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="precious"):
        loading.fleet_table_load(spark, tiny_dir, out_dir, table="precious")
    assert spark.table("precious").count() == 3
