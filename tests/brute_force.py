"""Brute-force reference implementations of the ML steps, for small inputs."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np

from tailfin.analytics.check_sql import FEATURE_MATRIX
from tailfin.ml.points import FEATURES
from tests.support import run_sql


def standardise(values: np.ndarray, fit_values: np.ndarray | None = None) -> np.ndarray:
    fit_values = values if fit_values is None else fit_values
    if len(fit_values) == 0:
        return values
    is_constant = np.ptp(fit_values, axis=0) == 0
    means = np.where(is_constant, fit_values[0], fit_values.mean(axis=0))
    return (values - means) / np.where(is_constant, 1, fit_values.std(axis=0))


def load_scored_points(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids, in ascending order, and standardised feature vectors of the scored profiles in ``data_dir``."""
    features_pdf = run_sql(
        f"{FEATURE_MATRIX} ORDER BY profile_id", data_dir
    ).to_pandas()
    return features_pdf["profile_id"].to_numpy(), standardise(
        features_pdf[list(FEATURES)].to_numpy(dtype=float)
    )


def rank_neighbours(
    train_points: np.ndarray, query: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of all training points, sorted by distance (to nine decimals), then index."""
    distances = np.linalg.norm(train_points - query, axis=1)
    order = np.argsort(np.round(distances, 9), kind="stable")
    return order, distances[order]


def predict_by_majority_vote(
    train_points: np.ndarray, labels: np.ndarray, query: np.ndarray
) -> tuple[int | None, int]:
    votes = Counter(labels[rank_neighbours(train_points, query)[0][:5]].tolist())
    return min(votes.items(), key=lambda item: (-item[1], item[0]), default=(None, 0))


def compute_label_quotas(labels) -> dict[int, int]:
    label_counts = Counter(labels)
    sample_size = math.ceil(Fraction(label_counts.total(), 5))
    exact_quotas = {
        label: Fraction(count * sample_size, label_counts.total())
        for label, count in label_counts.items()
    }
    quotas = {label: math.floor(quota) for label, quota in exact_quotas.items()}
    while sum(quotas.values()) < sample_size:
        quotas[
            max(
                sorted(exact_quotas),
                key=lambda label: exact_quotas[label] - quotas[label],
            )
        ] += 1
    return {label: count for label, count in quotas.items() if count}


def project_onto_principal_components(points: np.ndarray) -> np.ndarray:
    if len(points) == 0:
        return np.zeros((0, 2))
    components = np.linalg.svd(points.T @ points)[2][:2]
    for component in components:
        component *= np.sign(component[np.argmax(np.round(np.abs(component), 9))])
    return points @ components.T


def compute_best_inertia(points: np.ndarray, k: int, seed: int = 0) -> float:
    """Return the lowest inertia of ten k-means++ runs, each iterated to convergence."""
    if len(np.unique(points, axis=0)) <= k:
        return 0.0
    rng = np.random.default_rng(seed)
    best_inertia = math.inf
    for _ in range(10):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            min_sq_distances = compute_squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(
                            len(points), p=min_sq_distances / min_sq_distances.sum()
                        )
                    ],
                ]
            )
        labels = None
        while not np.array_equal(
            labels,
            labels := compute_squared_distances(points, centroids).argmin(axis=1),
        ):
            for label in np.unique(labels):
                centroids[label] = points[labels == label].mean(axis=0)
        best_inertia = min(best_inertia, ((points - centroids[labels]) ** 2).sum())
    return best_inertia


def compute_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def assert_good_clustering(
    points: np.ndarray, labels: np.ndarray, k: int = 4
) -> np.ndarray:
    """Assert that a k-means result is converged and near-optimal; return each point's distance to its centroid."""
    n_distinct = len(np.unique(points, axis=0))
    assert sorted(set(labels)) == list(range(min(k, n_distinct)))
    if n_distinct == 0:
        return np.zeros(0)
    assert len(np.unique(np.column_stack([points, labels]), axis=0)) == n_distinct
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in sorted(set(labels))]
    )
    sq_distances = compute_squared_distances(points, centroids)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12) >= 0.99
    assert assigned_sq_distances.sum() <= 1.05 * compute_best_inertia(points, k) + 1e-12
    return np.sqrt(assigned_sq_distances)
