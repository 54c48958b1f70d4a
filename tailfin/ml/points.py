"""Airline feature vectors (points): four features, standardised to mean 0 and population standard deviation 1."""

from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tailfin.functions.numbers import clamp_to_unit, finite_or_null, fill_zero
from tailfin.operators.columns import lenient_cast, require_columns, with_defaults
from tailfin.sources.workspace import Workspace

FEATURES = ("fleet_size", "diversity_score", "modernity_index", "new_gen_share")

# The array column that holds an airline's standardised features.
POINT_COLUMN = "point"
# The column that holds the number of airlines sharing a point.
WEIGHT_COLUMN = "weight"

_SCALER_FILE = "models/scaler"
# Sums of squares do not overflow or underflow a double for magnitudes between this value and its reciprocal.
_SAFE_MAGNITUDE = 1e100
_EMPTY_ARRAY = np.zeros(0, dtype=np.int64)


def with_all_features(airlines: DataFrame) -> DataFrame:
    """Require the first three feature columns and default a missing ``new_gen_share`` to ``modernity_index``."""
    require_columns(airlines, FEATURES[:3], "The airline table")
    return with_defaults(airlines, {"new_gen_share": F.col("modernity_index")})


def feature_values(airlines: DataFrame) -> list[Column]:
    """Return :data:`FEATURES` as finite doubles, clamping the modernity index to 0..1 and filling nulls with 0."""
    require_columns(airlines, FEATURES[:3], "The airline table")
    doubles = {
        name: lenient_cast(airlines, name, DoubleType())
        for name in FEATURES
        if name in airlines.columns
    }
    modernity = clamp_to_unit(doubles.pop("modernity_index"))
    return [
        (
            fill_zero(finite_or_null(doubles[name])) if name in doubles else modernity
        ).alias(name)
        for name in FEATURES
    ]


def coordinates() -> list[Column]:
    """Return one column expression per element of :data:`POINT_COLUMN`."""
    return [F.col(POINT_COLUMN)[axis] for axis in range(len(FEATURES))]


def distinct_points(points: DataFrame) -> DataFrame:
    """Deduplicate points, with counts in :data:`WEIGHT_COLUMN`. Small fleets often match, so far fewer rows remain."""
    counts = points.groupBy(
        *[value.alias(name) for value, name in zip(coordinates(), FEATURES)]
    ).count()
    return counts.select(
        F.array(*FEATURES).alias(POINT_COLUMN), F.col("count").alias(WEIGHT_COLUMN)
    )


def as_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of points to a matrix with one row per point."""
    points = points.combine_chunks() if isinstance(points, pa.ChunkedArray) else points
    return points.flatten().to_numpy().reshape(len(points), len(FEATURES))


def as_list_array(
    length: int,
    row_idx: np.ndarray = _EMPTY_ARRAY,
    values: np.ndarray | pa.Array = _EMPTY_ARRAY,
) -> pa.Array:
    """Group ``values``, which must be sorted by ``row_idx``, into an Arrow list array with ``length`` rows."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx, np.arange(length + 1)).astype(np.int32), values
    )


@dataclass(frozen=True)
class Scaler:
    """The mean and population standard deviation of each feature; constant features use a deviation of 1."""

    means: list[float]
    deviations: list[float]

    def transform(self, airlines: DataFrame) -> DataFrame:
        """Add the standardised feature vector as :data:`POINT_COLUMN`."""
        features = zip(feature_values(airlines), self.means, self.deviations)
        return airlines.withColumn(
            POINT_COLUMN,
            F.array(*[(value - mean) / stddev for value, mean, stddev in features]),
        )

    def save(self, workspace: Workspace) -> None:
        """Save the scaler as JSON in the workspace's models directory."""
        workspace.write_json(_SCALER_FILE, {"features": FEATURES, **asdict(self)})

    @classmethod
    def load(cls, workspace: Workspace) -> "Scaler":
        """Load the saved scaler. Raise an error if there is none."""
        saved = workspace.read_json(_SCALER_FILE)
        return cls(saved["means"], saved["deviations"])


@dataclass(frozen=True)
class Moments:
    """The scaler fitted to a set of airlines, and the covariance matrix of their standardised features."""

    scaler: Scaler
    covariance: np.ndarray


def fit_moments(airlines: DataFrame) -> Moments:
    """Compute means and covariances in one aggregation; extreme magnitudes need a second pass after rescaling."""
    features = airlines.select(*feature_values(airlines))
    stats = _compute_feature_stats(features)
    magnitudes = np.maximum(-stats.least, stats.greatest)
    is_extreme = (magnitudes > _SAFE_MAGNITUDE) | (
        (0 < magnitudes) & (magnitudes < 1 / _SAFE_MAGNITUDE)
    )
    scales = np.where(is_extreme, magnitudes, 1.0)
    if is_extreme.any():
        stats = _compute_feature_stats(
            features.withColumns(
                {name: F.col(name) / scale for name, scale in zip(FEATURES, scales)}
            )
        )

    # Floating-point sums are inexact even for identical values, so detect constant features by their range.
    variances = stats.covariance.diagonal()
    has_variance = (stats.least < stats.greatest) & (variances > 0)
    stddevs = np.sqrt(np.where(has_variance, variances, 1.0))
    scaler = Scaler(
        means=(np.where(has_variance, stats.means, stats.least) * scales).tolist(),
        deviations=np.where(has_variance, stddevs * scales, 1.0).tolist(),
    )
    return Moments(
        scaler,
        stats.covariance * np.outer(has_variance / stddevs, has_variance / stddevs),
    )


class _FeatureStats(NamedTuple):
    least: np.ndarray
    greatest: np.ndarray
    means: np.ndarray
    covariance: np.ndarray


def _compute_feature_stats(features: DataFrame) -> _FeatureStats:
    """Compute the min, max, mean and covariance of the feature columns; all are 0 for an empty DataFrame."""
    per_feature = [
        F.array(*map(aggregate, FEATURES)) for aggregate in (F.min, F.max, F.avg)
    ]
    per_pair = F.array(
        *[F.covar_pop(*pair) for pair in combinations_with_replacement(FEATURES, 2)]
    )
    row = features.agg(*per_feature, per_pair).first()
    mins, maxs, means, upper_triangle = (
        np.array([value or 0.0 for value in field]) for field in row
    )
    covariance = np.zeros((len(FEATURES), len(FEATURES)))
    rows, columns = np.triu_indices(len(FEATURES))
    covariance[rows, columns] = covariance[columns, rows] = upper_triangle
    return _FeatureStats(mins, maxs, means, covariance)
