"""Tests for multi-stage pipeline runs: outputs, failures and resuming."""

import json
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pytest

from tailfin.catalogue.patches import patch_apply
from tailfin.errors import MissingInputError, StageError
from tailfin.fleet.loading import fleet_table_load
from tailfin.ml.classifier import CLUSTER_MODEL, SegmentClassifier
from tailfin.ml.points import FEATURES
from tailfin.plans import check_sql, runs
from tailfin.plans.progress import run_stages
from tailfin.plans.stages import PipelineStages
from tailfin.sources.workspace import Workspace
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_export,
    read_report,
    to_sorted_tuples,
    write_tables,
)


def to_standardised_points(airlines_pdf) -> np.ndarray:
    features_pdf = airlines_pdf[
        ["fleet_size", "diversity_score", "modernity_index", "modernity_index"]
    ]
    return brute_force.standardise(features_pdf.to_numpy(dtype=float))


def test_analysis(spark, data_dir, out_dir):
    result_df = runs.analysis_run(spark, data_dir, out_dir)
    assert_matches_sql(
        result_df.drop("cluster", "pca_1", "pca_2"),
        check_sql.ANALYSED_AIRLINES,
        data_dir,
    )
    airlines_pdf = result_df.toArrow().to_pandas()
    brute_force.assert_good_clustering(
        to_standardised_points(airlines_pdf), airlines_pdf.cluster.to_numpy()
    )
    assert np.allclose(
        airlines_pdf[["pca_1", "pca_2"]],
        brute_force.project_onto_principal_components(
            to_standardised_points(airlines_pdf)
        ),
    )
    assert len(read_report(out_dir, "elbow")["inertia"]) == 9
    predictions_df = SegmentClassifier.load(
        Workspace(spark, out_dir), CLUSTER_MODEL
    ).predict(result_df, "airline_name")
    assert predictions_df.count() == len(airlines_pdf)


def test_full_refresh(spark, data_dir, out_dir):
    result_df = runs.full_refresh_run(spark, data_dir, out_dir)
    assert_matches_sql(
        result_df.drop("cluster"), check_sql.REFRESHED_AIRLINES, data_dir
    )
    airlines_pdf = result_df.toArrow().to_pandas()
    brute_force.assert_good_clustering(
        to_standardised_points(airlines_pdf), airlines_pdf.cluster.to_numpy()
    )
    assert {path.name for path in Path(out_dir, "tables").iterdir()} == {
        "fleet_clean",
        "type_inventory",
        "aircraft_models",
        "year_cache",
        "fleet_enriched",
        "unmapped_countries",
        "airline_features",
        "airline_scores",
        "airline_clusters",
    }
    assert [path.name for path in Path(out_dir, "models").iterdir()] == [CLUSTER_MODEL]


def test_multi_region_airline_gets_alphabetically_first_region_after_trimming(
    spark, tmp_path, out_dir
):
    rows = [(1, "Air", "Both", region, 2000) for region in (" West", "East")]
    enriched_df = spark.createDataFrame(
        rows, ["row_id", "airline_name", "country", "region", "entry_year"]
    )
    workspace = Workspace(spark, out_dir)
    workspace.table("fleet_enriched").replace(enriched_df)
    runs.run_stage(
        spark, str(tmp_path), out_dir, "full_refresh", "features_of_enriched"
    )
    assert workspace.table("airline_features").read().first().region == "East"


def test_dashboard_uses_latest_analysis_results(spark, sample_dir, out_dir, tmp_path):
    profiles_pdf = (
        runs.dashboard_run(spark, sample_dir, out_dir)
        .toArrow()
        .sort_by("cluster_label")
        .to_pandas()
    )
    airlines_pdf = (
        Workspace(spark, out_dir).table("airline_clusters").read().toArrow().to_pandas()
    )
    assert (
        profiles_pdf.n_airlines.tolist()
        == airlines_pdf.groupby("cluster").size().tolist()
    )
    assert np.allclose(
        profiles_pdf.iloc[:, 2:], airlines_pdf.groupby("cluster")[list(FEATURES)].mean()
    )

    # Changing the filters needs only the persisted airlines: this data directory has no input tables.
    region = airlines_pdf.region.mode()[0]
    runs.dashboard_run(spark, str(tmp_path), out_dir, regions=[region], min_fleet=10)
    filtered_pdf = airlines_pdf[
        (airlines_pdf.region == region) & (airlines_pdf.fleet_size >= 10)
    ]
    names = filtered_pdf.sort_values(
        ["modernity_index", "airline_name"], ascending=[False, True]
    ).airline_name.tolist()
    assert [
        row[1] for row in read_export(out_dir, "dashboard_airline_list")[1]
    ] == names
    assert sorted(
        row[0] for row in read_export(out_dir, "dashboard_cluster_map")[1]
    ) == sorted(names)
    [(count, _, _, most_modern, _)] = read_export(out_dir, "dashboard_kpis")[1]
    assert (int(count), most_modern) == (len(names), names[0])
    assert [row[0] for row in read_export(out_dir, "dashboard_region_ranking")[1]] == [
        region
    ]
    assert [region, "10", count] in [
        row[:3] for row in read_export(out_dir, "dashboard_kpi_grid")[1]
    ]


def test_failed_refresh_resumes_without_repeating_lookups(
    spark, tiny_dir, out_dir, monkeypatch
):
    def fail_stage(_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(
        StageError, match="Stage enrich .* stopped"
    ):
        patched.setattr(PipelineStages, "enrich", fail_stage)
        runs.full_refresh_run(spark, tiny_dir, out_dir)
    assert not Path(out_dir, "tables", "airline_features").exists()
    with monkeypatch.context() as patched:
        for completed_stage in ("clean", "inventory", "resolve"):
            patched.setattr(PipelineStages, completed_stage, fail_stage)
        resumed_df = runs.full_refresh_run(spark, tiny_dir, out_dir)
    assert_same_rows(resumed_df, runs.full_refresh_run(spark, tiny_dir))


def test_failed_run_restarts_if_parameters_inputs_or_pipeline_change(
    spark, tmp_path, out_dir, monkeypatch
):
    data_dir = write_tables(tmp_path, fleet_records=[{"id": 1}])
    stage_calls = []
    monkeypatch.setattr(
        PipelineStages, "features_of_records", lambda stages: stage_calls.append(stages)
    )

    def run_restarts(run=runs.analysis_run, **parameters) -> bool:
        stage_calls.clear()
        with pytest.raises(StageError):
            run(spark, data_dir, out_dir, **parameters)
        return bool(stage_calls)

    assert [
        run_restarts(),
        run_restarts(),
        run_restarts(seed=1),
        run_restarts(seed=1),
    ] == [True, False] * 2
    write_tables(tmp_path, fleet_records=[{"id": 2}])
    assert run_restarts(seed=1)
    run_restarts(runs.full_refresh_run, seed=1)
    assert run_restarts(seed=1)


def test_newly_resolved_year_propagates_from_sheet_ingestion_to_reports(
    spark, tmp_path, out_dir
):
    # Synthetic tables. The type's entry year is 1990 in the existing catalogue and 2017 in the knowledge base.
    claims = {"P606": [{"mainsnak": {"datavalue": {"value": {"time": "+2017-01-01"}}}}]}
    responses = [
        ("search", "Jet", {"search": [{"id": "E"}]}),
        ("entity", "E", {"entities": {"E": {"claims": claims}}}),
    ]
    fetch_metadata = {
        "http_status": 200,
        "fetched_at": datetime(2026, 3, 1, tzinfo=UTC),
    }
    data_dir = write_tables(
        tmp_path,
        fleet_sheets=[
            {
                "sheet_id": 1,
                "csv_text": "Operator,Country,Model\nAir,Elan,ZZ01\nSky,Elan,ZZ02\n",
            }
        ],
        aircraft_models=[{"aircraft_type": "ZZ01", "entry_year": 1990}],
        country_regions=[{"country": "Elan", "region": "North"}],
        type_patches=[
            {"line_no": 1, "aircraft_type": "ZZ01", "model_name_manual": "Jet"}
        ],
        lookup_responses=[
            {
                "response_id": n,
                "lookup_kind": kind,
                "request_key": key,
                "response_text": json.dumps(body),
                **fetch_metadata,
            }
            for n, (kind, key, body) in enumerate(responses)
        ],
    )
    runs.report_run(spark, data_dir, out_dir, source="fleet_sheets")
    assert [row[:3] for row in read_export(out_dir, "v_modernity_by_region")[1]] == [
        ["North", "1", "2017.0"]
    ]
    loaded_df = fleet_table_load(spark, out_dir)
    assert to_sorted_tuples(loaded_df.select("airline_name", "entry_year")) == [
        ("Air", 2017),
        ("Sky", None),
    ]
    runs.run_stage(spark, data_dir, out_dir, "full_refresh", "features_of_enriched")
    assert (
        Workspace(spark, out_dir)
        .table("airline_features")
        .read()
        .first()
        .avg_entry_year
        == 2017
    )
    write_tables(
        tmp_path,
        type_patches=[
            {"line_no": 1, "aircraft_type": "ZZ02", "model_name_manual": "Prop"}
        ],
    )
    assert to_sorted_tuples(
        patch_apply(spark, f"{out_dir},{data_dir}").select("id", "model_name")
    ) == [(1, "Jet"), (2, "Prop")]


def test_stages_can_run_individually(spark, tiny_dir, out_dir):
    with pytest.raises(StageError) as exc_info:
        runs.run_stage(spark, tiny_dir, out_dir, "preparation", "inventory")
    assert isinstance(exc_info.value.__cause__, MissingInputError)
    for stage in ("clean", "inventory", "resolve", "enrich"):
        runs.run_stage(spark, tiny_dir, out_dir, "preparation", stage)
    enriched_df = Workspace(spark, out_dir).table("fleet_enriched").read()
    assert_matches_sql(
        enriched_df.drop("cleaned_at", "manufacturer"),
        check_sql.PREPARED_FLEET,
        tiny_dir,
    )


def test_only_incomplete_runs_are_resumed(spark, out_dir):
    workspace = Workspace(spark, out_dir)

    def run_pipeline(fails: bool = False, resume: bool = True) -> str:
        events = []
        stages = {
            "a": lambda: events.append("a"),
            "b": lambda: events.append("b" * (1 // (not fails))),
        }
        try:
            run_stages("letters", stages, workspace, resume)
        except StageError:
            events.append("!")
        return "".join(events)

    assert [
        run_pipeline(),
        run_pipeline(),
        run_pipeline(fails=True),
        run_pipeline(),
    ] == ["ab", "ab", "a!", "b"]
    assert [run_pipeline(fails=True), run_pipeline(resume=False)] == ["a!", "ab"]
