"""K-means centroid initialisation from a bounded-size summary of all points.

Spark aggregates the points into the weighted centroids of a few thousand grid cells. Unlike a
sample, the grid preserves every outlier, which matters because a very large airline often warrants
its own segment. The summary is only used for initialisation: every run then iterates to convergence
on the full dataset, regardless of its size.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailfin.ml.points import FEATURES, WEIGHT_COLUMN, coordinates
from tailfin.operators.columns import nested_literal

MAX_CELLS = 4096
# Candidate seedings per initialisation, and Lloyd iterations to run on the summary before comparing them.
_SEEDINGS_PER_START = 2
_TRIAL_STEPS = 15
# Each grid has 2**exponent cells per standard deviation; finer grids would exceed double precision.
_RESOLUTION_EXPONENTS = range(-8, 53)
# Safety factor, because approx_count_distinct may underestimate the number of cells.
_COUNT_MARGIN = 1.2


@dataclass(frozen=True)
class Summary:
    """The centroid and point count of each non-empty grid cell."""

    centres: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, weighted_df: DataFrame, max_cells: int = MAX_CELLS) -> "Summary":
        """Summarise distinct points on the finest grid with at most ``max_cells`` non-empty cells.

        Cell counts for all candidate resolutions are estimated in a single pass.
        """
        # asinh widens cells further from the mean, so long tails occupy few cells.
        asinh_df = weighted_df.withColumns(
            {name: F.asinh(value) for name, value in zip(FEATURES, coordinates())}
        )
        resolutions = nested_literal(
            [2.0**exponent for exponent in _RESOLUTION_EXPONENTS], "array<double>"
        )
        grids = asinh_df.withColumn("resolution", F.explode(resolutions))
        sizes = grids.groupBy("resolution").agg(
            F.approx_count_distinct(F.xxhash64(*_grid_cell(F.col("resolution"))))
        )
        eligible = [
            resolution
            for resolution, size in sizes.collect()
            if size * _COUNT_MARGIN <= max_cells
        ]
        # Clamp each mean to its points' range, so rounding cannot shift the centroid of a single-point cell.
        centre = [
            F.least(
                F.greatest(
                    F.sum(value * F.col(WEIGHT_COLUMN)) / F.sum(WEIGHT_COLUMN),
                    F.min(value),
                ),
                F.max(value),
            )
            for value in coordinates()
        ]
        rows = (
            asinh_df.groupBy(*_grid_cell(max(eligible, default=0.0)))
            .agg(F.sum(WEIGHT_COLUMN), *centre)
            .collect()
        )
        cells = np.array(
            [row[len(FEATURES) :] for row in sorted(rows)], dtype=float
        ).reshape(-1, len(FEATURES) + 1)
        return cls(cells[:, 1:], cells[:, 0])

    def starts(self, k: int, num_starts: int, seed: int) -> list[np.ndarray]:
        """Return ``num_starts`` sets of ``k`` initial centroids (capped at the cell count), lowest inertia first."""
        rng = np.random.default_rng([seed, k])
        trials = [
            self._try(self._seed(k, rng))
            for _ in range(num_starts * _SEEDINGS_PER_START)
        ]
        return [
            centres
            for _, centres in sorted(trials, key=lambda trial: trial[0])[:num_starts]
        ]

    def extend(self, centres: np.ndarray) -> np.ndarray:
        """Return ``centres`` plus a new centroid at the cell that contributes most to the inertia."""
        max_cost_idx = np.argmax(
            self.weights * self._squared_distances(centres).min(axis=0)
        )
        return np.vstack([centres, self.centres[max_cost_idx]])

    def _squared_distances(self, centres: np.ndarray) -> np.ndarray:
        return sum(
            (values - centres[:, [axis]]) ** 2
            for axis, values in enumerate(self.centres.T)
        )

    def _seed(self, k: int, rng: np.random.Generator) -> np.ndarray:
        """Choose initial centroids with greedy k-means++ (Arthur and Vassilvitskii, 2007).

        Each new centroid is the best of a few candidates sampled by weighted squared distance.
        """
        selected = [rng.choice(len(self.weights), p=self.weights / self.weights.sum())]
        min_sq_dist = self._squared_distances(self.centres[selected])[0]
        while len(selected) < k and (inertia := min_sq_dist @ self.weights) > 0:
            candidates = rng.choice(
                len(min_sq_dist),
                size=2 + int(math.log(k)),
                p=min_sq_dist * self.weights / inertia,
            )
            candidate_sq_dist = np.minimum(
                min_sq_dist, self._squared_distances(self.centres[candidates])
            )
            best_idx = np.argmin(candidate_sq_dist @ self.weights)
            selected.append(candidates[best_idx])
            min_sq_dist = candidate_sq_dist[best_idx]
        return self.centres[selected]

    def _try(self, centres: np.ndarray) -> tuple[float, np.ndarray]:
        """Run a few weighted Lloyd iterations on the summary and return the inertia and centroids."""
        previous_labels = None
        for _ in range(_TRIAL_STEPS):
            labels = np.argmax(
                self.centres @ centres.T - (centres**2).sum(axis=1) / 2, axis=1
            )
            if np.array_equal(labels, previous_labels):
                break
            cluster_weights = np.bincount(labels, self.weights, len(centres))[:, None]
            weighted_residuals = (self.centres - centres[labels]).T * self.weights
            shifts = np.column_stack(
                [
                    np.bincount(labels, residual, len(centres))
                    for residual in weighted_residuals
                ]
            )
            centres = centres + shifts / np.maximum(cluster_weights, 1)
            previous_labels = labels
        return self._squared_distances(centres).min(axis=0) @ self.weights, centres


def _grid_cell(resolution: Column | float) -> list[Column]:
    return [F.floor(F.col(name) * resolution) for name in FEATURES]
