"""Principal component analysis (PCA) for plotting four-dimensional points in two dimensions."""

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailfin.ml.points import Moments, coordinates

# Variances and weight differences below these tolerances are treated as rounding error.
_VARIANCE_TOLERANCE = 1e-12
_WEIGHT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Projection:
    """The principal components, one per row, and the variance explained by each."""

    directions: np.ndarray
    variances: np.ndarray

    @classmethod
    def fit(cls, moments: Moments, n_components: int = 2) -> "Projection":
        """Compute the components from the covariance matrix, avoiding another pass over the data.

        Each component's sign is chosen so that its largest-magnitude weight (the first on ties) is positive.
        Zero-variance components are set to zero.
        """
        variances, eigenvectors = np.linalg.eigh(moments.covariance)
        variances = variances[::-1][:n_components]
        components = eigenvectors.T[::-1][:n_components]
        magnitudes = np.abs(components)
        largest_idx = np.argmax(
            magnitudes >= magnitudes.max(axis=1, keepdims=True) - _WEIGHT_TOLERANCE,
            axis=1,
        )
        has_variance = variances > _VARIANCE_TOLERANCE
        signs = np.sign(components[np.arange(n_components), largest_idx]) * has_variance
        return cls(components * signs[:, None], np.where(has_variance, variances, 0.0))

    def transform(self, points: DataFrame) -> DataFrame:
        """Add each point's projected coordinates as ``pca_1``, ``pca_2`` and so on."""
        projections = [
            reduce(
                operator.add,
                [value * weight for value, weight in zip(coordinates(), weights)],
                F.lit(0.0),
            )
            for weights in self.directions.tolist()
        ]
        return points.withColumns(
            {
                f"pca_{number}": value
                for number, value in enumerate(projections, start=1)
            }
        )
