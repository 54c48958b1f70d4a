"""Batched k-means over multiple values of k and multiple initialisations.

An elbow curve with nine values of k and ten initialisations each needs ninety runs, which Spark's KMeans
would fit sequentially. Here a single pass over the points performs one Lloyd iteration for every
run that has not yet converged, and each task emits only a few partial sums per centre.
"""

import logging
import operator
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailfin.ml.points import (
    FEATURES,
    POINT_COLUMN,
    WEIGHT_COLUMN,
    as_matrix,
    coordinates,
    distinct_points,
)
from tailfin.ml.starts import MAX_CELLS, Summary
from tailfin.session import checkpoint
from tailfin.settings import SEED

log = logging.getLogger(__name__)

STARTS = 10
# A run has converged when another iteration would reassign at most this fraction of the points.
_TOLERANCE = 0.005
_MAX_PASSES = 300
# Centre shifts smaller than this are treated as zero.
_EPSILON = 1e-12

# Per-centre sums computed in each pass: assigned points, reassigned points, squared
# distances to the centre, and offsets from the centre along each axis.
_SUM_COLUMNS = ("size", "moved", "squares", *(f"offset_{name}" for name in FEATURES))


@dataclass(frozen=True)
class Clustering:
    """A k-means result. Points are assigned to the nearest of ``centres``; the other fields describe those clusters.

    ``moved_share`` is the fraction of points reassigned since the previous iteration.
    ``converged`` is false if the run reached the iteration limit before converging.
    """

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    inertia: float = 0.0
    moved_share: float = 0.0
    converged: bool = True

    @classmethod
    def of_sums(cls, centres: np.ndarray, sums: np.ndarray) -> "Clustering":
        """Build a clustering from the sums of one pass, given as one row per centre."""
        sizes, reassigned, sum_squares = sums[:, :3].T
        shifts = sums[:, 3:] / np.maximum(sizes, 1)[:, None]
        # Sum of squares about the mean = sum of squares about the centre - cluster size * squared shift.
        inertia = float(sum_squares.sum() - sizes @ (shifts**2).sum(axis=1))
        return cls(
            centres,
            centres + shifts,
            sizes,
            max(0.0, inertia),
            reassigned.sum() / sizes.sum(),
        )

    def transform(self, points: DataFrame) -> DataFrame:
        """Add ``cluster`` and ``centre_distance``, the distance to the cluster's mean.

        Clusters are numbered in lexicographic order of their means, so cluster 0 has the smallest fleets.
        """
        cluster_ids = np.argsort(np.lexsort(self.means.T[::-1])).tolist()
        sq_distances = F.array(*map(_squared_distance, self.centres))
        nearest = (
            F.array_position("_to_centres", F.array_min("_to_centres")).cast("int") - 1
        )
        columns = {
            "cluster": F.get(F.lit(cluster_ids), nearest),
            "centre_distance": F.sqrt(
                F.get(F.array(*map(_squared_distance, self.means)), nearest)
            ),
        }
        return (
            points.withColumn("_to_centres", sq_distances)
            .withColumns(columns)
            .drop("_to_centres")
        )


class _LloydStep(NamedTuple):
    """The centres for the current iteration and, if available, the previous one."""

    centres: np.ndarray
    earlier: np.ndarray | None = None


def fit_kmeans(
    points: DataFrame,
    k_values: Iterable[int],
    n_init: int = STARTS,
    seed: int = SEED,
    max_cells: int = MAX_CELLS,
) -> dict[int, Clustering]:
    """Fit k-means on all points and return the lowest-inertia clustering of ``n_init`` runs for each k."""
    k_values = sorted(k_values)
    weighted = checkpoint(distinct_points(points))
    summary = Summary.of(weighted, max_cells)
    if len(summary.weights) == 0:
        origin = np.zeros((1, len(FEATURES)))
        return dict.fromkeys(k_values, Clustering(origin, origin, np.zeros(1)))

    runs = [
        (k, centres) for k in k_values for centres in summary.starts(k, n_init, seed)
    ]
    results = _run_until_converged(weighted, [centres for _, centres in runs])
    best = {}
    for k in k_values:
        candidates = [result for (run_k, _), result in zip(runs, results) if run_k == k]
        previous_best = best.get(k - 1)
        if previous_best and all(
            candidate.inertia > previous_best.inertia for candidate in candidates
        ):
            # Every run hit a poor local minimum. Adding a centre to the best k - 1 result cannot increase its inertia.
            candidates = _run_until_converged(
                weighted, [summary.extend(previous_best.means)]
            )
        best[k] = min(
            candidates,
            key=lambda result: (-np.count_nonzero(result.sizes), result.inertia),
        )
    return best


def _run_until_converged(
    weighted: DataFrame, inits: list[np.ndarray]
) -> list[Clustering]:
    """Run Lloyd iterations over all points from each initialisation until convergence or the iteration limit."""
    results = _lloyd_pass(weighted, [_LloydStep(centres) for centres in inits])
    active = [
        run
        for run, result in enumerate(results)
        if np.abs(result.means - result.centres).max() > _EPSILON
    ]
    for _ in range(_MAX_PASSES):
        if not active:
            break
        next_results = _lloyd_pass(
            weighted,
            [_LloydStep(results[run].means, results[run].centres) for run in active],
        )
        unconverged = {
            run: result
            for run, result in zip(active, next_results)
            if result.moved_share > _TOLERANCE
        }
        results = [unconverged.get(run, result) for run, result in enumerate(results)]
        active = list(unconverged)
    if active:
        log.warning(
            "%d of %d k-means runs have not converged in %d passes",
            len(active),
            len(inits),
            _MAX_PASSES,
        )
    return [
        replace(result, converged=run not in active)
        for run, result in enumerate(results)
    ]


def _lloyd_pass(weighted: DataFrame, steps: list[_LloydStep]) -> list[Clustering]:
    """Compute the clustering for every step in a single Spark job over the points."""
    end_offsets = np.cumsum([len(step.centres) for step in steps])
    n_centres = end_offsets[-1]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(_SUM_COLUMNS), n_centres))
        for batch in batches:
            coords = np.ascontiguousarray(as_matrix(batch[POINT_COLUMN]).T)
            weights = batch[WEIGHT_COLUMN].to_numpy().astype(float)
            sums += np.hstack(
                [_sums_per_centre(coords, weights, step) for step in steps]
            )
        yield pa.record_batch(
            [np.arange(n_centres), *sums], names=["centre", *_SUM_COLUMNS]
        )

    partials = weighted.mapInArrow(
        sum_partition,
        "centre long, " + ", ".join(f"{name} double" for name in _SUM_COLUMNS),
    )
    sums = np.array(sorted(partials.groupBy("centre").sum(*_SUM_COLUMNS).collect()))[
        :, 1:
    ]
    return [
        Clustering.of_sums(step.centres, part)
        for step, part in zip(steps, np.split(sums, end_offsets[:-1]))
    ]


def _sums_per_centre(
    coords: np.ndarray, weights: np.ndarray, step: _LloydStep
) -> np.ndarray:
    labels, sq_distances = _nearest_centre(coords, step.centres)
    reassigned = (
        0
        if step.earlier is None
        else labels != _nearest_centre(coords, step.earlier)[0]
    )
    offsets = [
        values - origins[labels] for values, origins in zip(coords, step.centres.T)
    ]
    terms = (1, reassigned, sq_distances, *offsets)
    return np.array(
        [np.bincount(labels, weights * term, len(step.centres)) for term in terms]
    )


def _nearest_centre(
    coords: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's cluster and squared distance, using the same arithmetic as :func:`_squared_distance`."""
    labels = np.zeros(coords.shape[1], dtype=np.intp)
    min_sq_distances = np.full(coords.shape[1], np.inf)
    for label, centre in enumerate(centres):
        sq_distances = np.square(coords - centre[:, None]).sum(axis=0)
        np.putmask(labels, sq_distances < min_sq_distances, label)
        np.minimum(min_sq_distances, sq_distances, out=min_sq_distances)
    return labels, min_sq_distances


def _squared_distance(centre: np.ndarray) -> Column:
    offsets = [value - origin for value, origin in zip(coordinates(), centre.tolist())]
    return reduce(operator.add, [offset * offset for offset in offsets])
