"""Test the nearest-neighbour join and k-NN classifier against brute-force implementations."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from tailfin.errors import MissingInputError
from tailfin.ml import cell_search, profiles
from tailfin.ml.cell_search import nearest_points
from tailfin.ml.cells import PartitionLimits
from tailfin.ml.classifier import evaluate
from tailfin.ml.kdtree import KdTree
from tailfin.ml.neighbours import NeighbourIndex, nearest_peers
from tailfin.ml.points import FEATURES
from tailfin.sources.workspace import Workspace
from tests import brute_force
from tests.clouds import SHAPES, points_to_df, make_point_cloud, make_near_tie_points
from tests.support import (
    assert_same_rows,
    read_json_export,
    read_report,
    run_sql,
    to_sorted_tuples,
    write_tables,
)


def compute_expected_peers(ids: np.ndarray, points: np.ndarray) -> list[tuple]:
    rows = []
    for index, point in enumerate(points):
        order, distances = (
            part[:6] for part in brute_force.rank_neighbours(points, point)
        )
        peers = list(zip(ids[order[order != index]], distances[order != index]))[:5]
        rows += [(ids[index], rank, *peer) for rank, peer in enumerate(peers, start=1)]
    return rows


def assert_exact_peers(actual, ids: np.ndarray, points: np.ndarray) -> None:
    actual, expected = to_sorted_tuples(actual), compute_expected_peers(ids, points)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert np.allclose(
        [row[3] for row in actual], [row[3] for row in expected], rtol=1e-12, atol=1e-12
    )


def assert_approximate_peers(actual, ids: np.ndarray, points: np.ndarray) -> None:
    actual, expected, points_by_id = (
        to_sorted_tuples(actual),
        compute_expected_peers(ids, points),
        dict(zip(ids, points)),
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {
            (query_id, peer_id)
            for query_id, _, peer_id, _ in actual
            if query_id != peer_id
        }
    ) == len(actual)
    true_distances = [
        np.linalg.norm(points_by_id[query_id] - points_by_id[peer_id])
        for query_id, _, peer_id, _ in actual
    ]
    assert np.allclose([row[3] for row in actual], true_distances)
    kth_distances = {query_id: distance for query_id, _, _, distance in expected}
    assert sum(
        distance <= kth_distances[query_id] + 1e-9
        for query_id, _, _, distance in actual
    ) >= 0.95 * len(actual)


coordinates = st.sampled_from([0.0, 1.0, 1.0 + 2**-52, 2.0, -1e6]) | st.integers(
    -40, 40
).map(lambda x: x / 8)
matrices = arrays(
    float, st.tuples(st.integers(1, 120), st.just(4)), elements=coordinates
)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(matrices, matrices, st.integers(1, 7))
def test_search_within_a_cell_is_exact(points, queries, k):
    query_indices, point_indices, _ = nearest_points(
        points, queries, k, np.full(len(queries), np.inf)
    )
    for index in range(len(queries)):
        assert (
            point_indices[query_indices == index].tolist()
            == brute_force.rank_neighbours(points, queries[index])[0][:k].tolist()
        )


@pytest.mark.parametrize("shape", ["normal", "long tails"])
def test_kdtree_leaf_sizes_are_bounded(shape):
    points = make_point_cloud(shape, 20_000)
    leaf_sizes = np.unique(
        KdTree.build(points, 1000, min_size=5).leaf_of(points), return_counts=True
    )[1]
    assert 5 <= leaf_sizes.min() and leaf_sizes.max() <= 1000


@pytest.mark.parametrize("shape", SHAPES)
def test_join_is_exact_across_many_cells(spark, shape):
    points = make_point_cloud(shape, 1500)
    assert_exact_peers(
        nearest_peers(points_to_df(spark, points), "id", 5, limits=PartitionLimits(60)),
        np.arange(1500),
        points,
    )


@pytest.mark.parametrize("max_leaves", [1, 4])
def test_join_is_exact_when_cells_are_sharded(spark, max_leaves):
    points = make_point_cloud("one hot point", 600)
    peers_df = nearest_peers(
        points_to_df(spark, points), "id", 5, limits=PartitionLimits(30, max_leaves)
    )
    assert_exact_peers(peers_df, np.arange(600), points)


@pytest.mark.parametrize("width", [1e-13, 1e-8])
def test_join_is_exact_with_near_ties(spark, width):
    points = make_near_tie_points(1500, width)
    peers_df = nearest_peers(
        points_to_df(spark, points), "id", 5, limits=PartitionLimits(30)
    )
    assert_exact_peers(peers_df, np.arange(len(points)), points)


@pytest.mark.parametrize("width", [1e-13, 1e-8])
def test_near_tie_comparisons_scale_roughly_linearly(monkeypatch, width):
    def count_comparisons(n_points: int) -> int:
        batch_sizes = []
        points = make_near_tie_points(n_points, width)
        monkeypatch.setattr(
            cell_search,
            "_measured",
            lambda *args: batch_sizes.append(len(args[1])) or original_measured(*args),
        )
        nearest_points(points, points, 5, np.full(len(points), np.inf))
        return sum(batch_sizes)

    original_measured = cell_search._measured
    assert count_comparisons(12_000) < 2.5 * count_comparisons(6_000)


def test_near_tie_search_prunes_most_cells(spark):
    points = make_near_tie_points(8000, 1e-13)
    cells = NeighbourIndex(
        points_to_df(spark, points), "id", 5, limits=PartitionLimits(20)
    )._cells
    cells_per_query = np.bincount(
        cells.within(points, np.full(len(points), 100.0), 5)[0]
    )
    assert cells.count > 250 and cells_per_query.max() <= 60


def test_approximate_search_uses_single_pass_when_cells_are_sharded(spark):
    points = make_point_cloud("normal", 2000)
    assert NeighbourIndex(
        points_to_df(spark, points),
        "id",
        5,
        exact=False,
        limits=PartitionLimits(200, 4),
    )._cells.overlapping
    assert_approximate_peers(
        nearest_peers(
            points_to_df(spark, points), "id", 5, False, PartitionLimits(200, 4)
        ),
        np.arange(2000),
        points,
    )


def test_duplicate_queries_do_not_skew_partitions(spark):
    index = NeighbourIndex(
        points_to_df(spark, make_point_cloud("normal", 400)),
        "id",
        5,
        exact=False,
        limits=PartitionLimits(100),
    )
    neighbours_df = index.search(
        points_to_df(spark, make_point_cloud("one hot point", 3000))
    )
    partition_sizes = [
        size
        for _, size in neighbours_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 400


def test_search_is_exact_for_queries_far_from_indexed_points(spark):
    indexed_points = make_point_cloud("long tails", 800)
    queries = make_point_cloud("normal", 50) * 1000
    neighbours_df = NeighbourIndex(
        points_to_df(spark, indexed_points), "id", 3, limits=PartitionLimits(50)
    ).search(points_to_df(spark, queries))
    expected = {
        index: brute_force.rank_neighbours(indexed_points, query)[0][:3].tolist()
        for index, query in enumerate(queries)
    }
    assert (
        dict(neighbours_df.select("id", "neighbours.neighbour_id").collect())
        == expected
    )


@pytest.mark.parametrize("count", [1, 2, 5])
@pytest.mark.parametrize("exact", [True, False])
def test_fewer_points_than_neighbours(spark, count, exact):
    points = make_point_cloud("lattice", count)
    assert_exact_peers(
        nearest_peers(points_to_df(spark, points), "id", 5, exact),
        np.arange(count),
        points,
    )


@pytest.mark.parametrize("shape", SHAPES)
def test_approximate_search_has_high_recall(spark, shape):
    points = make_point_cloud(shape, 4000)
    peers_df = nearest_peers(
        points_to_df(spark, points), "id", 5, exact=False, limits=PartitionLimits(400)
    )
    assert_approximate_peers(peers_df, np.arange(4000), points)


def test_nearest_airlines(spark, data_dir):
    assert_exact_peers(
        profiles.nearest_airlines(spark, data_dir),
        *brute_force.load_scored_points(data_dir),
    )


def test_approx_nearest_airlines(spark, data_dir):
    assert_approximate_peers(
        profiles.approx_nearest_airlines(spark, data_dir),
        *brute_force.load_scored_points(data_dir),
    )


def test_holdout_predictions_and_confusion_matrix(spark, data_dir, out_dir):
    points_by_id = dict(zip(*brute_force.load_scored_points(data_dir)))
    rows = to_sorted_tuples(profiles.knn_holdout_predictions(spark, data_dir))
    assert [row[:3] for row in rows] == to_sorted_tuples(
        profiles.stratified_split(spark, data_dir)
    )
    train, test = (
        [row for row in rows if row[2] == split] for split in ("train", "test")
    )
    train_points = np.array([points_by_id[row[0]] for row in train])
    labels = np.array([row[1] for row in train])
    assert all(row[3] is None for row in train)
    assert [row[3] for row in test] == [
        brute_force.predict_by_majority_vote(
            train_points, labels, points_by_id[row[0]]
        )[0]
        for row in test
    ]

    classes = sorted({row[1] for row in rows})
    confusion_counts = Counter((row[1], row[3]) for row in test)
    class_totals = Counter(row[1] for row in test)
    accuracy = sum(row[1] == row[3] for row in test) / len(test) if test else None
    assert to_sorted_tuples(
        profiles.knn_confusion_matrix(spark, data_dir, out_dir)
    ) == [
        (
            actual,
            predicted,
            confusion_counts[actual, predicted],
            class_totals[actual],
            accuracy,
        )
        for actual in classes
        for predicted in classes
    ]
    assert read_report(out_dir, "classifier_metrics") == {
        "accuracy": accuracy,
        "tested": len(test),
    }
    exported = read_json_export(out_dir, "confusion_matrix")
    assert {
        (cell["actual"], cell["predicted"]): cell["n_airlines"] for cell in exported
    } == confusion_counts


def test_accuracy_is_fraction_of_correct_test_predictions(spark, out_dir):
    matrix = np.array([[137, 0, 0, 0], [1, 13, 0, 0], [1, 0, 27, 0], [0, 0, 1, 1]])
    rows = [
        (*cell, "test") for cell, count in np.ndenumerate(matrix) for _ in range(count)
    ]
    predictions_df = spark.createDataFrame(
        rows, "label int, predicted int, split string"
    )
    assert (
        evaluate(predictions_df, "label", Workspace(spark, out_dir)).first().accuracy
        == 178 / 181
    )


def test_classifier_beats_majority_class_baseline(spark, sample_dir):
    cells = profiles.knn_confusion_matrix(spark, sample_dir).collect()
    baseline_accuracy = max(cell.actual_total for cell in cells) / sum(
        cell.n_airlines for cell in cells
    )
    assert cells[0].accuracy > baseline_accuracy + 0.1


def test_single_labelled_airline_is_held_out_with_null_prediction(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        airline_profiles=[{"profile_id": 1, "fleet_size": 9, "cluster_label": 2}],
    )
    assert to_sorted_tuples(profiles.knn_holdout_predictions(spark, data_dir)) == [
        (1, 2, "test", None)
    ]
    assert to_sorted_tuples(profiles.knn_confusion_matrix(spark, data_dir)) == [
        (2, 2, 0, 1, 0.0)
    ]


def test_new_airlines_are_classified_by_majority_vote(spark, data_dir):
    profiles_pdf = run_sql(
        "FROM airline_profiles ORDER BY profile_id", data_dir
    ).to_pandas()
    profiles_pdf["modernity_index"] = profiles_pdf["modernity_index"].clip(0, 1)
    features = np.nan_to_num(
        profiles_pdf[list(FEATURES)].to_numpy(dtype=float), posinf=0, neginf=0
    )
    is_train = (profiles_pdf.fleet_size >= 5) & (profiles_pdf.cluster_label >= 0)
    is_new = profiles_pdf.cluster_label.isna()
    points = brute_force.standardise(features, features[is_train])
    labels = profiles_pdf.cluster_label[is_train].to_numpy(dtype=int)
    assert to_sorted_tuples(profiles.segment_new_airlines(spark, data_dir)) == [
        (
            profile_id,
            *brute_force.predict_by_majority_vote(points[is_train], labels, point),
        )
        for profile_id, point in zip(profiles_pdf.profile_id[is_new], points[is_new])
    ]


def test_prediction_is_null_without_training_data(spark, tmp_path):
    data_dir = write_tables(tmp_path, airline_profiles=[{"profile_id": 1}])
    assert to_sorted_tuples(profiles.segment_new_airlines(spark, data_dir)) == [
        (1, None, 0)
    ]


def test_saved_model_scores_other_data_without_refitting(
    spark, odd_dir, out_dir, tmp_path
):
    with pytest.raises(MissingInputError, match="scaler"):
        profiles.segment_new_airlines(spark, odd_dir, out_dir, train=False)
    all_predictions_df = profiles.segment_new_airlines(spark, odd_dir, out_dir)
    subset_rows = run_sql(
        "FROM airline_profiles WHERE cluster_label IS NULL AND fleet_size = 7", odd_dir
    ).to_pylist()
    subset_predictions_df = profiles.segment_new_airlines(
        spark,
        write_tables(tmp_path, airline_profiles=subset_rows),
        out_dir,
        train=False,
    )
    assert subset_rows
    assert_same_rows(
        subset_predictions_df,
        all_predictions_df.filter(
            F.col("profile_id").isin([row["profile_id"] for row in subset_rows])
        ),
    )
