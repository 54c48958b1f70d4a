"""Tests for feature scaling, k-means, PCA, the train/test split and end-to-end segmentation."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tailfin.analytics.dashboard import dashboard_cluster_map
from tailfin.errors import MissingColumnsError
from tailfin.ml import kmeans, profiles
from tailfin.ml.classifier import CLUSTER_MODEL, SegmentClassifier
from tailfin.ml.kmeans import fit_kmeans
from tailfin.ml.points import Scaler, distinct_points
from tailfin.ml.segmentation import airline_segmentation, segment_airlines
from tailfin.ml.split import allocate_test_quotas, split_by_label
from tailfin.ml.starts import Summary
from tailfin.sources.workspace import Workspace
from tests import brute_force
from tests.clouds import SHAPES, points_to_df, make_point_cloud
from tests.support import (
    assert_same_rows,
    read_export,
    read_json_export,
    read_report,
    run_sql,
    to_sorted_tuples,
    write_tables,
)


def to_pandas_sorted_by_id(df):
    return df.toArrow().sort_by(df.columns[0]).to_pandas()


def assert_inertias_near_reference(points: np.ndarray, inertias: list[float]) -> None:
    n_varying_features = np.count_nonzero(np.any(points != 0, axis=0))
    assert inertias[0] == pytest.approx(len(points) * n_varying_features)
    assert inertias == sorted(inertias, reverse=True)
    for k, inertia in enumerate(inertias, start=1):
        reference_inertia = brute_force.compute_best_inertia(points, k)
        assert 0.8 * reference_inertia <= inertia <= 1.05 * reference_inertia


def test_kmeans_segments_are_converged_and_near_optimal(spark, data_dir):
    ids, points = brute_force.load_scored_points(data_dir)
    segments_pdf = to_pandas_sorted_by_id(profiles.kmeans_segments(spark, data_dir))
    assert segments_pdf.profile_id.tolist() == ids.tolist()
    distances = brute_force.assert_good_clustering(
        points, segments_pdf.cluster.to_numpy()
    )
    assert np.allclose(segments_pdf.centre_distance, distances, rtol=1e-9, atol=1e-9)


@pytest.mark.parametrize("shape", SHAPES)
def test_full_data_iterations_compensate_for_coarse_summary(spark, shape):
    points = brute_force.standardise(make_point_cloud(shape, 3000))
    df = points_to_df(spark, points)
    model = fit_kmeans(df, [4], max_cells=200)[4]
    assignments_pdf = to_pandas_sorted_by_id(model.transform(df))
    distances = brute_force.assert_good_clustering(
        points, assignments_pdf.cluster.to_numpy()
    )
    assert np.allclose(assignments_pdf.centre_distance, distances)
    assert model.inertia == pytest.approx((distances**2).sum())


def test_summary_is_bounded_and_subdivides_dense_cluster_despite_outlier(spark):
    points = brute_force.standardise(
        np.vstack([make_point_cloud("normal", 3000), [[1e7] * 4]])
    )
    summary = Summary.of(distinct_points(points_to_df(spark, points)), max_cells=256)
    assert 16 <= len(summary.weights) <= 256
    assert summary.weights.sum() == len(points)
    assert np.allclose(summary.centres[-1], points[-1])


def test_ten_initialisations_per_k_run_on_full_data_even_for_small_input(
    spark, monkeypatch
):
    passes = []
    original_lloyd_pass = kmeans._lloyd_pass
    monkeypatch.setattr(
        kmeans,
        "_lloyd_pass",
        lambda rows, steps: passes.append(steps) or original_lloyd_pass(rows, steps),
    )
    models = fit_kmeans(points_to_df(spark, make_point_cloud("line", 50)), [2, 3])
    assert Counter(len(step.centres) for step in passes[0]) == {2: 10, 3: 10}
    assert all(model.converged for model in models.values())


def test_non_convergence_is_flagged_and_logged(spark, monkeypatch, caplog):
    monkeypatch.setattr(kmeans, "_MAX_PASSES", 1)
    monkeypatch.setattr(
        Summary, "starts", lambda *_: [np.array([[1.5, 0, 0, 0], [2.5, 0, 0, 0]])]
    )
    assert not fit_kmeans(points_to_df(spark, make_point_cloud("line", 500)), [2])[
        2
    ].converged
    assert "not converged" in caplog.text


def test_elbow_curve(spark, data_dir, out_dir):
    ks, inertias = map(
        list, zip(*to_sorted_tuples(profiles.kmeans_elbow(spark, data_dir, out_dir)))
    )
    assert read_report(out_dir, "elbow") == {
        "k": list(range(1, 10)),
        "inertia": inertias,
    }
    assert ks == list(range(1, 10))
    assert_inertias_near_reference(
        brute_force.load_scored_points(data_dir)[1], inertias
    )


def test_inertia_decreases_with_k_despite_poor_initialisation(spark, monkeypatch):
    points = np.array(
        [[x + offset, 0, 0, 0] for x in (0.0, 10.0, 21.0) for offset in (-0.1, 0, 0.1)]
    )
    initial_centres = {
        3: points[[1, 4, 7]],
        4: np.vstack([points[:3], [15.5, 0, 0, 0]]),
    }
    monkeypatch.setattr(
        Summary, "starts", lambda self, k, count, seed: [initial_centres[k]]
    )
    models = fit_kmeans(points_to_df(spark, points), [3, 4])
    assert models[4].inertia < models[3].inertia


def test_few_distinct_points_and_constant_features(spark, tmp_path, out_dir):
    rows = [
        {"profile_id": key, "fleet_size": [5, 8, 13][key % 3], "new_gen_share": 0.1}
        for key in range(30)
    ]
    data_dir = write_tables(tmp_path, airline_profiles=rows)
    inertias = [
        inertia
        for _, inertia in to_sorted_tuples(profiles.kmeans_elbow(spark, data_dir))
    ]
    assert (
        inertias[0] == pytest.approx(30)
        and inertias[1] > 0
        and inertias[2:] == [0.0] * 7
    )
    assert to_sorted_tuples(profiles.kmeans_segments(spark, data_dir)) == [
        (key, key % 3, 0.0) for key in range(30)
    ]
    assert {
        row[2:]
        for row in to_sorted_tuples(
            profiles.feature_standardise(spark, data_dir, out_dir)
        )
    } == {(0, 0, 0)}
    assert Scaler.load(Workspace(spark, out_dir)).means == pytest.approx(
        [26 / 3, 0, 0, 0.1]
    )
    assert {
        row[2] for row in to_sorted_tuples(profiles.pca_projection(spark, data_dir))
    } == {0.0}


@pytest.mark.parametrize("size", [1e308, -1e200, 1e-200])
def test_standardisation_handles_extreme_magnitudes(spark, tmp_path, size):
    rows = [
        {"profile_id": key, "fleet_size": 5, "new_gen_share": size * (key % 2)}
        for key in range(4)
    ]
    scaled = to_sorted_tuples(
        profiles.feature_standardise(
            spark, write_tables(tmp_path, airline_profiles=rows)
        )
    )
    assert [row[-1] * np.sign(size) for row in scaled] == pytest.approx([-1, 1, -1, 1])


def test_principal_components(spark, data_dir):
    projected = to_pandas_sorted_by_id(profiles.pca_projection(spark, data_dir))[
        ["pca_1", "pca_2"]
    ].to_numpy()
    expected = brute_force.project_onto_principal_components(
        brute_force.load_scored_points(data_dir)[1]
    )
    assert np.allclose(projected, expected, rtol=0, atol=1e-9)


def test_dashboard_filters_do_not_change_pca_coordinates(spark, odd_dir):
    cluster_map_df = dashboard_cluster_map(
        spark, odd_dir, regions=["North"], min_fleet=20
    )
    filter_sql = """SELECT profile_id, airline_name, fleet_size, cluster_label FROM airline_profiles
        WHERE region = 'North' AND fleet_size >= 20 AND cluster_label >= 0"""
    full_projection = profiles.pca_projection(spark, odd_dir).toArrow()
    assert_same_rows(
        cluster_map_df, run_sql(filter_sql, odd_dir).join(full_projection, "profile_id")
    )


@settings(database=None, derandomize=True, deadline=None, max_examples=10)
@given(st.dictionaries(st.integers(0, 30), st.integers(1, 60)))
def test_quota_allocation_uses_largest_remainder_method(spark, label_counts):
    columns = {
        "label": pa.array([*label_counts], "int32"),
        "size": pa.array(label_counts.values(), "int64"),
    }
    df = spark.createDataFrame(pa.table(columns))
    quotas_df = allocate_test_quotas(df, "label", sum(label_counts.values())).filter(
        "quota > 0"
    )
    assert dict(quotas_df.collect()) == brute_force.compute_label_quotas(
        Counter(label_counts).elements()
    )


def test_split_handles_high_cardinality_labels(spark):
    df = spark.range(70_007).withColumn("label", F.col("id") % 10_001)
    test_counts = dict(
        split_by_label(df, "id", "label")
        .filter("split = 'test'")
        .groupBy("label")
        .count()
        .collect()
    )
    assert test_counts == {
        label: 2 if label < 14_002 - 10_001 else 1 for label in range(10_001)
    }


def test_stratified_split_matches_label_quotas(spark, data_dir):
    rows = to_sorted_tuples(profiles.stratified_split(spark, data_dir))
    labelled_sql = "SELECT profile_id, cluster_label FROM airline_profiles WHERE fleet_size >= 5 AND cluster_label >= 0"
    assert [row[:2] for row in rows] == to_sorted_tuples(
        run_sql(labelled_sql, data_dir)
    )
    test_counts = Counter(label for _, label, split in rows if split == "test")
    assert test_counts == brute_force.compute_label_quotas(row[1] for row in rows)


def test_split_is_exact_randomised_and_independent_of_partitioning(spark):
    labelled_df = spark.range(400_003).withColumn(
        "label", (F.col("id") % 10 == 0).cast("int")
    )

    def get_test_split(df, seed):
        return to_pandas_sorted_by_id(
            split_by_label(df, "id", "label", seed).filter("split = 'test'")
        )

    baseline_pdf = get_test_split(labelled_df, 42)
    assert Counter(baseline_pdf.label) == {0: 72_001, 1: 8_000}
    assert abs(baseline_pdf.id.mean() - 200_000) < 2_000
    assert baseline_pdf.equals(get_test_split(labelled_df.repartition(17), 42))
    assert not baseline_pdf.equals(get_test_split(labelled_df, 43))


def test_segmentation(spark, data_dir, out_dir):
    ids, points = brute_force.load_scored_points(data_dir)
    result_pdf = to_pandas_sorted_by_id(airline_segmentation(spark, data_dir, out_dir))
    clusters = result_pdf.cluster.to_numpy()
    is_test = (result_pdf.split == "test").to_numpy()
    assert result_pdf.profile_id.tolist() == ids.tolist()
    brute_force.assert_good_clustering(points, clusters)
    assert np.allclose(
        result_pdf[["pca_1", "pca_2"]],
        brute_force.project_onto_principal_components(points),
        atol=1e-9,
    )
    assert Counter(clusters[is_test]) == brute_force.compute_label_quotas(clusters)
    assert result_pdf.predicted[~is_test].isna().all()
    expected_predictions = [
        brute_force.predict_by_majority_vote(
            points[~is_test], clusters[~is_test], point
        )[0]
        for point in points[is_test]
    ]
    assert result_pdf.predicted[is_test].tolist() == expected_predictions

    metrics = read_report(out_dir, "classifier_metrics")
    assert sum(
        cell["n_airlines"] for cell in read_json_export(out_dir, "confusion_matrix")
    ) == len(expected_predictions)
    if expected_predictions:
        assert (
            metrics["accuracy"]
            == np.mean(clusters[is_test] == expected_predictions)
            > 0.9
        )
    assert_inertias_near_reference(points, read_report(out_dir, "elbow")["inertia"])
    header, exported = read_export(out_dir, "airline_clusters")
    assert header[-3:] == ["cluster", "pca_1", "pca_2"] and len(exported) == len(ids)
    assert SegmentClassifier.load(
        Workspace(spark, out_dir), CLUSTER_MODEL
    ).examples.count() == np.sum(~is_test)


def test_segmentation_is_independent_of_input_partitioning(spark, odd_dir, tmp_path):
    profiles_df = spark.read.parquet(f"{odd_dir}/airline_profiles.parquet")
    profiles_df.repartition(7).write.parquet(str(tmp_path / "airline_profiles.parquet"))
    assert_same_rows(
        airline_segmentation(spark, odd_dir), airline_segmentation(spark, str(tmp_path))
    )


def test_segmentation_raises_on_missing_feature_column(spark, out_dir):
    airlines_df = spark.sql("SELECT 1 AS id, 9 AS fleet_size, 0.5D AS modernity_index")
    with pytest.raises(MissingColumnsError, match="diversity_score"):
        segment_airlines(airlines_df, "id", Workspace(spark, out_dir))
