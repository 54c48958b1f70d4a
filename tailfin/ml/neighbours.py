"""A spatially partitioned k-nearest-neighbour join that compares each point only with nearby points.

The first shuffle sends each query to the cell that contains it. The candidates found there give
a search radius that must contain its true neighbours. The second shuffle sends only the queries whose radius
crosses a cell boundary to the other cells in range.

The approximate search uses overlapping cells instead (a spill tree; Liu et al., 2004) and stops
after the first shuffle. Its distances are exact, but it may miss a few true neighbours.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Observation, Window
from pyspark.sql import functions as F

from tailfin.ml.cell_search import distance_rank, nearest_points
from tailfin.ml.cells import Cells, Extent, PartitionLimits
from tailfin.ml.points import POINT_COLUMN, as_list_array, as_matrix, coordinates
from tailfin.operators.joins import SALT_COLUMN, salt_hot_keys
from tailfin.operators.sizes import estimate_size_in_bytes
from tailfin.session import checkpoint

# A cell is salted across several tasks once its query count exceeds the target by this factor.
_SKEW_FACTOR = 2


class NeighbourIndex:
    """A spatial index for finding the ``k`` nearest neighbours of any number of queries.

    ``points`` has a unique ``key``, the point column, and any payload columns to return with each neighbour.
    """

    def __init__(
        self,
        points: DataFrame,
        key: str,
        k: int,
        exact: bool = True,
        limits: PartitionLimits = PartitionLimits(),
    ):
        self._k = k
        self._limits = limits
        self._details = [
            "neighbour_id",
            *(name for name in points.columns if name not in (key, POINT_COLUMN)),
        ]
        # Among duplicate points, only the k with the smallest keys can be neighbours. Spark also applies
        # this limit before the shuffle, so heavily duplicated points do not cause skew.
        row_number = F.row_number().over(
            Window.partitionBy(F.xxhash64(POINT_COLUMN), *coordinates()).orderBy(key)
        )
        extent = Observation()
        self._known = checkpoint(
            points.withColumn("_copy_no", row_number)
            .filter(F.col("_copy_no") <= k)
            .observe(extent, *Extent.aggregates())
            .withColumnsRenamed({key: "neighbour_id", POINT_COLUMN: "known_point"})
            .select("known_point", *self._details)
        )
        keyed_points = self._known.select("known_point", "neighbour_id")
        self._cells = Cells.cut(
            keyed_points, Extent(**extent.get), k, limits, not exact
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Replace each query's point column with a ``neighbours`` array. Queries must have a unique key.

        Each element contains ``neighbour_id``, ``distance`` and the payload columns. Elements are sorted
        by distance, with ties broken by the smaller key.
        """
        cells = self._cells
        query_cols = [name for name in queries.columns if name != POINT_COLUMN]
        # Every query takes at least one byte, so a small DataFrame can skip skew detection.
        check_skew = (
            estimate_size_in_bytes(queries) > _SKEW_FACTOR * self._limits.cell_rows
        )
        probes = queries.withColumns(
            {
                "cell": cells.home(POINT_COLUMN, F.xxhash64(*query_cols)),
                "radius": F.lit(math.inf),
            }
        )
        if cells.overlapping and cells.shards > 1:
            first_shard = F.col("cell") - F.col("cell") % cells.shards
            all_shards = F.sequence(first_shard, first_shard + cells.shards - 1)
            shard_probes = probes.withColumn("cell", F.explode(all_shards))
            return self._merge(self._search_cells(shard_probes, check_skew), query_cols)
        if cells.overlapping or cells.count == 1:
            return self._search_cells(probes, check_skew).select(
                *query_cols, "neighbours"
            )

        first_pass = checkpoint(
            self._search_cells(probes, check_skew, look_beyond=True)
        )
        is_complete = F.array_size("other_cells") == 0
        boundary_probes = first_pass.select(
            *queries.columns, F.explode("other_cells").alias("cell"), "radius"
        )
        candidates = first_pass.filter(~is_complete).unionByName(
            self._search_cells(boundary_probes, check_skew)
        )
        return (
            first_pass.filter(is_complete)
            .select(*query_cols, "neighbours")
            .union(self._merge(candidates, query_cols))
        )

    def _merge(self, candidates: DataFrame, query_cols: list[str]) -> DataFrame:
        """Merge the per-cell top-k candidates into each query's overall top k, sorted by rank and then by key."""
        top_k = F.slice(
            F.sort_array(F.flatten(F.collect_list("neighbours"))), 1, self._k
        )
        return candidates.groupBy(*query_cols).agg(top_k.alias("neighbours"))

    def _search_cells(
        self, probes: DataFrame, check_skew: bool, look_beyond: bool = False
    ) -> DataFrame:
        """Search each probe's ``cell`` within its ``radius``, then shrink the radius to the k-th neighbour's distance.

        With ``look_beyond``, ``other_cells`` lists the other cells within the updated radius.
        """
        k = self._k
        cells = self._cells
        payload_cols = self._details
        probe_cols = [name for name in probes.columns if name not in ("cell", "radius")]

        def search_cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            neighbours, radius = _search_cell(queries, candidates, payload_cols, k)
            other_cells = (
                _other_cells(queries, radius, cells, k)
                if look_beyond
                else as_list_array(len(queries))
            )
            results = {
                "radius": radius,
                "neighbours": neighbours,
                "other_cells": other_cells,
            }
            return pa.table({**{name: queries[name] for name in probe_cols}, **results})

        neighbour = f"struct<rank double, {_schema_ddl(self._known, payload_cols)}, distance double>"
        schema = f"{_schema_ddl(probes, probe_cols)}, radius double, neighbours array<{neighbour}>, other_cells array<bigint>"
        probe_groups, index_groups = self._group_by_cell(
            probes, self._lanes_of_busy_cells(probes) if check_skew else {}
        )
        return probe_groups.cogroup(index_groups).applyInArrow(search_cell, schema)

    def _lanes_of_busy_cells(self, probes: DataFrame) -> dict[int, int]:
        """Return the number of salt buckets needed for each skewed cell."""
        cell_rows = self._limits.cell_rows
        skewed_cells = (
            probes.groupBy("cell")
            .count()
            .filter(F.col("count") > _SKEW_FACTOR * cell_rows)
        )
        return {
            cell: math.ceil(count / cell_rows) for cell, count in skewed_cells.collect()
        }

    def _group_by_cell(
        self, probes: DataFrame, salt_buckets: dict[int, int]
    ) -> list[GroupedData]:
        """Co-partition probes and indexed points by cell. Skewed cells are salted and their points replicated."""
        cells = self._cells
        if cells.overlapping:
            indexed = self._known.withColumn(
                "cell", F.explode_outer(cells.covering("known_point"))
            )
            indexed = indexed.withColumn(
                "cell", F.col("cell") + F.pmod(F.xxhash64("neighbour_id"), cells.shards)
            )
        else:
            indexed = self._known.withColumn(
                "cell", cells.home("known_point", F.xxhash64("neighbour_id"))
            )
        n_tasks = cells.count + sum(salt_buckets.values()) - len(salt_buckets)
        task_id = F.pmod(
            F.col("cell") * (n_tasks // cells.count) + F.col(SALT_COLUMN), n_tasks
        ).cast("int")
        return [
            side.withColumn("_task", task_id)
            .repartitionById(n_tasks, "_task")
            .groupBy("_task", "cell", SALT_COLUMN)
            for side in salt_hot_keys(probes, indexed, F.col("cell"), salt_buckets)
        ]


def nearest_peers(
    points: DataFrame,
    key: str,
    k: int,
    exact: bool = True,
    limits: PartitionLimits = PartitionLimits(),
) -> DataFrame:
    """Return a row for each of a point's ``k`` nearest neighbours, excluding itself, ranked by ``neighbour_no``."""
    points = points.select(key, POINT_COLUMN)
    with_neighbours = NeighbourIndex(points, key, k + 1, exact, limits).search(points)
    peers = F.slice(
        F.filter(
            "neighbours", lambda neighbour: neighbour["neighbour_id"] != F.col(key)
        ),
        1,
        k,
    )
    return with_neighbours.select(
        key, F.posexplode(peers).alias("index", "neighbour")
    ).select(
        key,
        (F.col("index") + 1).alias("neighbour_no"),
        "neighbour.neighbour_id",
        "neighbour.distance",
    )


def _search_cell(
    queries: pa.Table, candidates: pa.Table, payload_cols: list[str], k: int
) -> tuple[pa.Array, np.ndarray]:
    """Return each query's neighbours within one cell and its updated radius. Duplicate queries are searched once."""
    candidates = candidates.sort_by("neighbour_id")
    spheres = np.column_stack(
        [as_matrix(queries[POINT_COLUMN]), queries["radius"].to_numpy()]
    )
    spheres, inverse_idx = np.unique(spheres, axis=0, return_inverse=True)
    centres = spheres[:, :-1].copy()
    radius = spheres[:, -1].copy()
    sphere_idx, row_idx, distance = nearest_points(
        as_matrix(candidates["known_point"]), centres, k, radius
    )

    n_found = np.bincount(sphere_idx, minlength=len(spheres))
    radius[n_found == k] = distance[np.cumsum(n_found)[n_found == k] - 1]
    payload = [candidates[name].take(row_idx).combine_chunks() for name in payload_cols]
    rows = pa.StructArray.from_arrays(
        [distance_rank(distance), *payload, distance],
        ["rank", *payload_cols, "distance"],
    )
    return (
        as_list_array(len(spheres), sphere_idx, rows).take(inverse_idx),
        radius[inverse_idx],
    )


def _other_cells(
    queries: pa.Table, radius: np.ndarray, cells: Cells, k: int
) -> pa.Array:
    query_idx, cell = cells.within(as_matrix(queries[POINT_COLUMN]), radius, k)
    is_other = cell != queries["cell"].to_numpy()[query_idx]
    return as_list_array(len(queries), query_idx[is_other], cell[is_other])


def _schema_ddl(df: DataFrame, columns: list[str]) -> str:
    return ", ".join(
        f"`{name}` {df.schema[name].dataType.simpleString()}" for name in columns
    )
