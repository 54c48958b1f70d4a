"""Spatial partitioning into cells with roughly equal point counts, used as Spark shuffle keys.

Cell boundaries come from a k-d tree built on a bounded sample. The sample only affects load
balance; every point is still assigned to a cell and searched.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailfin.ml.cell_search import CROWDING_FACTOR, Bounds, find_candidate_leaves
from tailfin.ml.kdtree import KdTree
from tailfin.ml.points import as_list_array, as_matrix, coordinates

# Cells are not split below this size just to increase parallelism.
_SMALLEST_CELL = 1_000
_SAMPLE_PER_CELL = 256
_MAX_SAMPLE = 1_048_576
# Overlap between adjacent cells, as a fraction of the typical neighbourhood width.
_OVERLAP = 0.4


@dataclass(frozen=True)
class PartitionLimits:
    """Limits on the indexed points and queries per task, and on the leaf count of the tree sent to every task."""

    cell_rows: int = 100_000
    max_leaves: int = 32_768


@dataclass(frozen=True)
class Extent:
    """The row count and bounding box of a set of points."""

    count: int
    low: list[float]
    high: list[float]

    @staticmethod
    def aggregates() -> list[Column]:
        """Return the aggregate expressions that compute these fields from a DataFrame of points."""
        low = F.array(*map(F.min, coordinates()))
        high = F.array(*map(F.max, coordinates()))
        return [F.count("*").alias("count"), low.alias("low"), high.alias("high")]


@dataclass(frozen=True)
class Cells:
    """Spatial partitions numbered from 0. Each leaf is one cell, or ``shards`` cells beyond the leaf limit.

    ``firsts`` holds the points referenced by the tree's ``least`` indices.
    """

    tree: KdTree
    shards: int
    overlapping: bool
    firsts: np.ndarray

    @classmethod
    def cut(
        cls,
        points: DataFrame,
        extent: Extent,
        k: int,
        limits: PartitionLimits,
        overlapping: bool,
    ) -> "Cells":
        """Partition a DataFrame of (point, key) rows into cells of at least ``k`` points."""
        cores = points.sparkSession.sparkContext.defaultParallelism
        target_cells = max(
            1,
            math.ceil(extent.count / limits.cell_rows),
            min(cores, extent.count // _SMALLEST_CELL),
        )
        shards = math.ceil(target_cells / limits.max_leaves)
        n_leaves = math.ceil(target_cells / shards)
        low = np.array(extent.low, dtype=float)
        high = np.array(extent.high, dtype=float)
        sample = np.zeros((1, len(low)))
        if n_leaves > 1:
            fraction = min(
                1.0, min(n_leaves * _SAMPLE_PER_CELL, _MAX_SAMPLE) / extent.count
            )
            sample = as_matrix(
                points.select(points.columns[0]).sample(fraction, seed=0).toArrow()[0]
            )

        def overlap(n_sampled: int) -> int:
            estimated_rows = n_sampled * extent.count / len(sample)
            return (
                math.ceil(n_sampled * _OVERLAP * (k / estimated_rows) ** (1 / len(low)))
                if overlapping
                else 0
            )

        # Splitting stops between 0.7 and 1.4 times the target leaf size.
        tree = KdTree.build(sample, 1.4 * len(sample) / n_leaves, min_size=k)
        cells = cls(
            tree.as_cells(sample, low, high, overlap), shards, overlapping, sample[:0]
        )
        # With few leaves no query can exceed the candidate leaf threshold, so leaf statistics are not needed.
        return (
            cells
            if overlapping or cells.count // shards <= CROWDING_FACTOR * k
            else cells._measured(points)
        )

    @property
    def count(self) -> int:
        """The number of cells."""
        return int(np.count_nonzero(self.tree.axis < 0)) * self.shards

    def home(self, point_col: str, row_hash: Column) -> Column:
        """Return each row's cell ID: its point determines the leaf and its hash determines the shard."""

        @F.arrow_udf("bigint")
        def first_cell(points: pa.Array) -> pa.Array:
            return pa.array(self._first_cell(self.tree.leaf_of(as_matrix(points))))

        shard = F.pmod(row_hash, self.shards)
        return shard if self.count == self.shards else first_cell(point_col) + shard

    def covering(self, point_col: str) -> Column:
        """Return an array with the first cell ID of every leaf that contains the row's point."""

        @F.arrow_udf("array<bigint>")
        def first_cells(points: pa.Array) -> pa.Array:
            matrix = as_matrix(points)
            index, leaf = self.tree.descend(
                len(points),
                lambda index, node: self.tree.gaps(matrix[index], node) == 0,
            )
            return as_list_array(len(points), index, self._first_cell(leaf))

        return first_cells(point_col)

    def within(
        self, points: np.ndarray, radius: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, cell ID) pairs for cells that may contain a top-``k`` neighbour, sorted by point."""
        index, leaf = find_candidate_leaves(
            self.tree, self.firsts, points, k, Bounds.of(radius)
        )
        return (
            np.repeat(index, self.shards),
            (self._first_cell(leaf)[:, None] + np.arange(self.shards)).ravel(),
        )

    def _measured(self, points: DataFrame) -> "Cells":
        """Return a copy with each leaf's exact bounding box and minimum-key point, used to prune tied leaves."""
        point_col, key = points.columns
        axes = [F.col(point_col)[axis] for axis in range(self.firsts.shape[1])]
        low = F.array(*map(F.min, axes))
        high = F.array(*map(F.max, axes))
        leaf_stats = points.groupBy(self.home(point_col, F.lit(0))).agg(
            low, high, F.min(key), F.min_by(point_col, key)
        )
        _, lows, highs, min_keys, min_key_points = zip(*sorted(leaf_stats.collect()))
        key_order = sorted(range(len(min_keys)), key=min_keys.__getitem__)
        tree = self.tree.with_leaves(
            np.array(lows), np.array(highs), np.argsort(key_order)
        )
        return replace(self, tree=tree, firsts=np.array(min_key_points)[key_order])

    def _first_cell(self, leaf: np.ndarray) -> np.ndarray:
        return (np.cumsum(self.tree.axis < 0)[leaf] - 1) * self.shards
