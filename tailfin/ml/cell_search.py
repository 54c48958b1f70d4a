"""Exact k-nearest-neighbour search within a single cell, run inside each task of the neighbour join."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tailfin.ml.kdtree import KdTree, expand_ranges, squared_lengths

# Distances are compared to nine decimal places.
_ROUNDING_SCALE = 1e9
# A query's bound is tightened once its search frontier exceeds CROWDING_FACTOR * k nodes.
CROWDING_FACTOR = 2

_LEAF_SIZE = 24
# These batch sizes limit memory usage and do not affect the result.
_QUERY_BATCH_SIZE = 2048
_PAIR_BATCH_SIZE = 1_000_000


class Matches(NamedTuple):
    """Pairs of (query index, point index) and their distances."""

    query: np.ndarray
    point: np.ndarray
    distance: np.ndarray


class Bounds(NamedTuple):
    """Per-query upper bounds on the (distance rank, point index) sort key of the k-th nearest neighbour."""

    rank: np.ndarray
    point: np.ndarray

    @classmethod
    def of(cls, radius: np.ndarray) -> "Bounds":
        return cls(distance_rank(radius), np.full(len(radius), np.iinfo(np.int64).max))

    def admit(self, matches: Matches) -> np.ndarray:
        """Return a boolean mask of the matches that do not exceed their query's bound."""
        rank = distance_rank(matches.distance)
        max_rank = self.rank[matches.query]
        return (rank < max_rank) | (rank == max_rank) & (
            matches.point <= self.point[matches.query]
        )

    def tighten(self, matches: Matches, k: int) -> None:
        """Lower each query's bound to its k-th best match, if at least ``k`` matches are within the current bound."""
        kth = _select_by_rank(_take(matches, self.admit(matches)), range(k - 1, k))
        self.rank[kth.query], self.point[kth.query] = (
            distance_rank(kth.distance),
            kth.point,
        )


def distance_rank(distance: np.ndarray) -> np.ndarray:
    """Return the neighbour sort key: distance quantised to nine decimals so floating-point error does not break ties."""
    return np.floor(distance * _ROUNDING_SCALE + 0.5)


def nearest_points(
    points: np.ndarray, queries: np.ndarray, k: int, radius: np.ndarray
) -> Matches:
    """Find the ``k`` nearest points to each query within its radius.

    Matches are sorted by query, then by :func:`distance_rank`, then by point index.
    """
    if len(points) == 0 or len(queries) == 0:
        return Matches(
            np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)
        )
    tree = KdTree.build(points, _LEAF_SIZE)
    ordered_points = points[tree.order]
    results = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries[start : start + _QUERY_BATCH_SIZE]
        batch_radius = radius[start : start + _QUERY_BATCH_SIZE]
        bounds = Bounds.of(
            np.minimum(batch_radius, _knn_radius_bound(tree, ordered_points, batch, k))
        )
        for query, position in _iter_candidate_batches(
            tree, *find_candidate_leaves(tree, points, batch, k, bounds)
        ):
            matches = _measured(batch, query, points, tree.order[position])
            top_k = _select_by_rank(_take(matches, bounds.admit(matches)), range(k))
            results.append(top_k._replace(query=top_k.query + start))
    return Matches(*map(np.concatenate, zip(*results)))


def find_candidate_leaves(
    tree: KdTree, points: np.ndarray, queries: np.ndarray, k: int, bounds: Bounds
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query index, leaf) pairs for leaves that may contain one of a query's ``k`` neighbours, sorted by query.

    A node's bounding box gives a lower bound on its points' distances, and ``least`` on their indices. When a query
    reaches many nodes, as in a cluster of tied points, their lowest-index points tighten its bound and prune most of them.
    """

    def is_candidate(query: np.ndarray, node: np.ndarray) -> np.ndarray:
        has_large_frontier = np.bincount(query)[query] > CROWDING_FACTOR * k
        bounds.tighten(
            _measured(
                queries,
                query[has_large_frontier],
                points,
                tree.least[node[has_large_frontier]],
            ),
            k,
        )
        return bounds.admit(
            Matches(query, tree.least[node], tree.gaps(queries[query], node))
        )

    return tree.descend(len(queries), is_candidate)


def _knn_radius_bound(
    tree: KdTree, ordered_points: np.ndarray, queries: np.ndarray, k: int
) -> np.ndarray:
    """Return an upper bound on each query's k-NN radius: the k-th smallest distance to points in and around its leaf."""
    if len(ordered_points) < k:
        return np.full(len(queries), np.inf)
    leaf = tree.leaf_of(queries)
    window_size = min(len(ordered_points), _LEAF_SIZE + 2 * k)
    start = np.clip(
        tree.start[leaf] + (tree.size[leaf] - window_size) // 2,
        0,
        len(ordered_points) - window_size,
    )
    squared_distances = squared_lengths(
        ordered_points[start[:, None] + np.arange(window_size)] - queries[:, None]
    )
    return np.sqrt(np.partition(squared_distances, k - 1, axis=1)[:, k - 1])


def _iter_candidate_batches(
    tree: KdTree, query: np.ndarray, leaf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand leaves into (query index, position in ``tree.order``) pairs, in batches that never split a query."""
    batch_ids = (np.cumsum(tree.size[leaf]) // _PAIR_BATCH_SIZE)[
        np.searchsorted(query, query)
    ]
    for batch_indices in np.split(
        np.arange(len(query)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        range_index, position = expand_ranges(
            tree.start[leaf[batch_indices]], tree.size[leaf[batch_indices]]
        )
        yield query[batch_indices][range_index], position


def _measured(
    queries: np.ndarray, query: np.ndarray, points: np.ndarray, point: np.ndarray
) -> Matches:
    return Matches(
        query, point, np.sqrt(squared_lengths(queries[query] - points[point]))
    )


def _select_by_rank(matches: Matches, places: range) -> Matches:
    """Select each query's matches whose rank (0 is nearest) is in ``places``. ``matches`` must be sorted by query."""
    sort_order = np.lexsort(
        (matches.point, distance_rank(matches.distance), matches.query)
    )
    rank_in_query = np.arange(len(matches.query)) - np.searchsorted(
        matches.query, matches.query
    )
    return _take(
        matches,
        sort_order[(places.start <= rank_in_query) & (rank_in_query < places.stop)],
    )


def _take(matches: Matches, indexer: np.ndarray) -> Matches:
    return Matches(*(values[indexer] for values in matches))
