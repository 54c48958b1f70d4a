"""An array-backed k-d tree, used to partition space into cells for shuffling and to index the points in a cell."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """Parallel arrays indexed by node. Node 0 is the root, and a node's right child is at ``left + 1``.

    A node contains the points ``order[start:start + size]``. Its bounding box spans ``low`` to
    ``high``, and ``least`` is its minimum point index. Points above ``threshold`` on ``axis`` go right.
    Leaves have a negative axis.
    """

    axis: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    start: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray
    least: np.ndarray
    order: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: float, min_size: int = 1) -> "KdTree":
        """Build level by level, splitting nodes larger than ``leaf_size`` into children of at least ``min_size``."""
        ranked_axes = [np.unique(values, return_inverse=True) for values in points.T]
        order = np.arange(len(points))
        start, size = np.array([0]), np.array([len(points)])
        levels, n_nodes = [], 1
        while len(start):
            node, positions = expand_ranges(start, size)
            rows = order[positions]

            # Split each node at this level along its best axis, or make it a leaf.
            by_axis = [
                _median_cuts(values, ranks[rows], node, size, min_size)
                for values, ranks in ranked_axes
            ]
            splits = _Cuts(*map(np.column_stack, zip(*by_axis)))
            is_split = (size > leaf_size) & (splits.merit.max(axis=1) > 0)
            axis = np.where(is_split, splits.merit.argmax(axis=1), -1)
            threshold = splits.threshold[np.arange(len(axis)), axis]
            left = n_nodes + 2 * (np.cumsum(is_split) - 1)
            levels.append(
                (
                    axis,
                    threshold,
                    left,
                    start,
                    size,
                    splits.low,
                    splits.high,
                    order[start],
                )
            )
            n_nodes += 2 * is_split.sum()

            # The children form the next level; each child's point indices stay contiguous and in ascending order.
            goes_right = points[rows, axis[node]] > threshold[node]
            order[positions] = rows[np.argsort(2 * node + goes_right, kind="stable")]
            n_left = np.bincount(node[~goes_right], minlength=len(size))
            start = np.column_stack([start, start + n_left])[is_split].ravel()
            size = np.column_stack([n_left, size - n_left])[is_split].ravel()
        return cls(*map(np.concatenate, zip(*levels)), order)

    def as_cells(
        self,
        points: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        overlap: Callable[[int], int],
    ) -> "KdTree":
        """Expand the bounding boxes of a tree built on a sample to cover all space from ``low`` to ``high``.

        Each child of a node with ``size`` sample points also covers ``overlap(size)`` of its sibling's points.
        """
        lows = np.tile(low, (len(self.axis), 1))
        highs = np.tile(high, (len(self.axis), 1))
        for node in np.flatnonzero(self.axis >= 0):
            axis = self.axis[node]
            threshold = self.threshold[node]
            left, right = self.left[node], self.left[node] + 1
            lows[[left, right]] = lows[node]
            highs[[left, right]] = highs[node]
            highs[left, axis] = lows[right, axis] = threshold
            if n_overlap := overlap(self.size[node]):
                rows = self.order[self.start[node] : self.start[node] + self.size[node]]
                first_outside = [
                    self.size[left] - 1 - n_overlap,
                    self.size[left] + n_overlap,
                ]
                bounds = np.sort(points[rows, axis]).take(first_outside, mode="clip")
                lows[right, axis], highs[left, axis] = np.nextafter(bounds, threshold)
        return replace(
            self,
            low=lows,
            high=highs,
            least=np.zeros_like(self.least),
            order=np.zeros(0, dtype=np.int64),
        )

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf node that each point belongs to."""
        node = np.zeros(len(points), dtype=np.int64)
        active = np.arange(len(points))
        while len(active := active[self.axis[node[active]] >= 0]):
            parent = node[active]
            node[active] = self.left[parent] + (
                points[active, self.axis[parent]] > self.threshold[parent]
            )
        return node

    def descend(
        self,
        n_queries: int,
        should_visit: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the reachable (query, leaf) pairs, sorted by query. ``should_visit`` filters each level's pairs."""
        query = np.arange(n_queries)
        node = np.zeros(n_queries, dtype=np.int64)
        matches = [(query[:0], node[:0])]
        while len(query):
            visit_mask = should_visit(query, node)
            query, node = query[visit_mask], node[visit_mask]
            is_leaf = self.axis[node] < 0
            matches.append((query[is_leaf], node[is_leaf]))
            query = np.repeat(query[~is_leaf], 2)
            node = (self.left[node[~is_leaf], None] + [0, 1]).ravel()
        query, leaf = map(np.concatenate, zip(*matches))
        query_order = np.argsort(query, kind="stable")
        return query[query_order], leaf[query_order]

    def gaps(self, points: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Return the distance from each point to the bounding box of the corresponding node."""
        return np.sqrt(
            squared_lengths(
                points - np.minimum(np.maximum(points, self.low[node]), self.high[node])
            )
        )

    def with_leaves(
        self, low: np.ndarray, high: np.ndarray, min_indices: np.ndarray
    ) -> "KdTree":
        """Return a copy with the given leaf bounding boxes and minimum indices, propagated up to the root."""
        tree = replace(
            self, low=self.low.copy(), high=self.high.copy(), least=self.least.copy()
        )
        tree.low[self.axis < 0], tree.high[self.axis < 0], tree.least[self.axis < 0] = (
            low,
            high,
            min_indices,
        )
        for node in np.flatnonzero(self.axis >= 0)[::-1]:
            children = slice(self.left[node], self.left[node] + 2)
            tree.low[node], tree.high[node] = tree.low[children].min(axis=0), tree.high[
                children
            ].max(axis=0)
            tree.least[node] = tree.least[children].min()
        return tree


def expand_ranges(start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of (range index, position)."""
    range_idx = np.repeat(np.arange(len(size)), size)
    return (
        range_idx,
        np.arange(len(range_idx)) + (start - np.cumsum(size) + size)[range_idx],
    )


def squared_lengths(vectors: np.ndarray) -> np.ndarray:
    """Sum the squares along the last axis in a fixed order, so that distance bounds hold exactly."""
    return sum(np.square(vectors[..., axis]) for axis in range(vectors.shape[-1]))


class _Cuts(NamedTuple):
    """The split score, split threshold, and minimum and maximum value for each node."""

    merit: np.ndarray
    threshold: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _median_cuts(
    values: np.ndarray,
    ranks: np.ndarray,
    node: np.ndarray,
    size: np.ndarray,
    min_size: int,
) -> _Cuts:
    """Find each node's best split along one axis, where the point coordinates are ``values[ranks]``.

    Count-based features have many duplicates, so the split falls between the two distinct values nearest
    to the median. Its score increases with the separation and balance of the two halves.
    """
    keys = np.sort(node * len(values) + ranks)
    end = np.cumsum(size)
    start = end - size

    def value_at(position: np.ndarray) -> np.ndarray:
        return values[keys.take(position, mode="clip") % len(values)]

    median = keys[end - (size + 1) // 2]
    median_start = np.searchsorted(keys, median, "left")
    median_end = np.searchsorted(keys, median, "right")
    split_idx = np.where(
        median_start - start >= end - median_end, median_start, median_end
    )
    smaller_size = np.minimum(split_idx - start, end - split_idx)
    separation = value_at((split_idx + end) // 2) - value_at((start + split_idx) // 2)
    below = value_at(split_idx - 1)
    above = value_at(split_idx)
    return _Cuts(
        merit=np.where(smaller_size >= min_size, separation * smaller_size, 0),
        threshold=np.minimum((below + above) / 2, np.nextafter(above, below)),
        low=value_at(start),
        high=value_at(end - 1),
    )
