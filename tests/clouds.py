"""Synthetic point clouds with distributions that stress spatial partitioning."""

import numpy as np
import pyarrow as pa

from tailfin.ml.points import POINT_COLUMN

SHAPES = ["normal", "lattice", "long tails", "one hot point", "line"]


def make_point_cloud(shape: str, n_points: int) -> np.ndarray:
    rng = np.random.default_rng(7)
    points = rng.normal(size=(n_points, 4))
    if shape == "lattice":
        return np.round(points * 1.5)
    if shape == "long tails":
        return np.column_stack(
            [np.round(np.exp(2 * points[:, :2])), np.maximum(0, points[:, 2:])]
        )
    if shape == "one hot point":
        points[: n_points // 3] = 0.25
    if shape == "line":
        points[:, 1:] = 0
    return points


def make_near_tie_points(n_points: int, width: float) -> np.ndarray:
    """Generate distinct points within about ``width`` of each other, mimicking data scaled with an extreme outlier."""
    return np.vstack(
        [
            make_point_cloud("line", n_points) * width,
            [[50, 0, 0, 0]],
            make_point_cloud("normal", n_points // 50),
        ]
    )


def points_to_df(spark, points: np.ndarray):
    return spark.createDataFrame(
        pa.table({"id": range(len(points)), POINT_COLUMN: points.tolist()})
    )
