"""Prefilter that selects which token runs to count across all shards of a host, using a few bits per run.

Each run is mapped to a cell by its anchor hash, so identical runs share a cell, as do most adjacent runs. Each shard
reports its occupied cells and their page counts. A cell's total is an upper bound for every run in it, so collisions
can only cause false positives. Cells are aggregated in buckets of at most :data:`BUCKET_CELLS`.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from tailfin.llm import golomb
from tailfin.llm.suffix_array import run_anchors

# Cells per byte of a host's HTML. Even plain prose gives a load factor of only 2%, so collisions are rare.
CELLS_PER_BYTE = 4
BUCKET_CELLS = CELLS_PER_BYTE * (32 << 20)
# For parallelism, a host gets at least this many buckets (or one per shard), even if its cells would fit in fewer.
_MIN_BUCKETS = 16

REPORTS_SCHEMA = (
    "host string, shard long, bucket long, n_pages long, cells binary, marks binary"
)
ANSWERS_SCHEMA = "host string, shard long, bucket long, least_grade long, grades binary"

# A cell's mark is a bit field: two flags in the low bits, and the number of counted pages in the remaining bits.
_ASKED, _SHARED, _PAGE = 1, 2, 4
# A cell's grade is 0 if only one of the host's pages maps to it.
_RECURRING, _WANTED = 1, 2


class ShardInfo(NamedTuple):
    """A shard's host and index, the number of shards being compared, and the number of cells their runs hash into."""

    host: str
    shard: int
    n_shards: int
    n_cells: int

    @property
    def n_buckets(self) -> int:
        """Number of buckets that the host's cells, and later its runs, are partitioned into for aggregation."""
        return max(-(-self.n_cells // BUCKET_CELLS), min(self.n_shards, _MIN_BUCKETS))


def mark_cells(
    streams: Sequence[np.ndarray],
    length: int,
    is_counted: np.ndarray,
    n_cells: int,
    needs_exact_count: Callable[[int, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cells occupied by runs of ``length`` tokens, in ascending order, and their marks.

    ``needs_exact_count`` receives a stream's index and a mask of its runs that share a cell with another input stream.
    It selects the runs for which that stream needs an exact count, however small.
    """
    lengths = np.array([len(stream) for stream in streams])
    stream_ids = np.repeat(np.arange(len(streams)), lengths)
    starts = np.flatnonzero(
        np.arange(len(stream_ids)) + length <= np.cumsum(lengths)[stream_ids]
    )
    cells, cell_indices = np.unique(
        run_anchors(np.concatenate(streams), length)[starts] % n_cells,
        return_inverse=True,
    )
    pairs = np.sort(cell_indices * len(streams) + stream_ids[starts])
    cell, stream = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(streams))
    is_shared = np.bincount(cell) > 1
    marks = (
        _PAGE * np.bincount(cell[is_counted[stream]], minlength=len(cells))
        + _SHARED * is_shared
    )
    for stream_id, stream_cells in enumerate(
        np.split(cell_indices, np.cumsum(np.maximum(lengths - length + 1, 0))[:-1])
    ):
        if len(stream_cells):
            marks[
                stream_cells[needs_exact_count(stream_id, is_shared[stream_cells])]
            ] |= _ASKED
    return cells, marks


def report(
    shard_info: ShardInfo, n_pages: int, cells: np.ndarray, marks: np.ndarray
) -> pa.Table:
    """Build one row per bucket for a shard, including empty buckets so that each can total the host's page count."""
    bucket_size = -(-shard_info.n_cells // shard_info.n_buckets)
    split_points = np.searchsorted(
        cells, np.arange(1, shard_info.n_buckets) * bucket_size
    )
    buckets = zip(
        np.split(cells % bucket_size, split_points),
        np.split(marks.astype(np.uint32), split_points),
    )
    keys = {"host": shard_info.host, "shard": shard_info.shard, "n_pages": n_pages}
    return pa.Table.from_pylist(
        [
            {
                **keys,
                "bucket": bucket,
                "cells": golomb.encode(bucket_cells) if len(bucket_cells) else b"",
                "marks": _pack(bucket_marks),
            }
            for bucket, (bucket_cells, bucket_marks) in enumerate(buckets)
        ]
    )


def grade_cells(reports: pa.Table, threshold_fn: Callable[[int], float]) -> pa.Table:
    """Grade each shard's cells in one bucket. A recurring cell is ``_WANTED`` if it is requested or common.

    ``threshold_fn`` maps a host's distinct page count to the total above which a cell is common. Each shard chooses
    its requests assuming that common cells are also shared among its own pages. If that fails for any shard, all
    shards fall back to counting the runs in every recurring cell.
    """
    shard_marks = [
        _unpack(packed, np.uint32) for packed in reports["marks"].to_pylist()
    ]
    marks = np.concatenate(shard_marks)
    cells = [
        golomb.decode(encoded) if encoded else np.empty(0, np.int64)
        for encoded in reports["cells"].to_pylist()
    ]
    _, cell_indices = np.unique(np.concatenate(cells), return_inverse=True)
    totals = np.bincount(cell_indices, marks // _PAGE)
    n_requests = np.bincount(cell_indices, marks & _ASKED)
    is_common = totals > threshold_fn(sum(reports["n_pages"].to_pylist()))
    grades = np.select(
        [totals < 2, is_common | (n_requests > 0)], [0, _WANTED], _RECURRING
    ).astype(np.uint8)
    min_grade = (
        _WANTED if np.all(marks[is_common[cell_indices]] & _SHARED) else _RECURRING
    )
    packed = [
        _pack(part)
        for part in np.split(
            grades[cell_indices], np.cumsum([len(part) for part in shard_marks])[:-1]
        )
    ]
    keys = {name: reports[name] for name in ("host", "shard", "bucket")}
    return pa.table(
        {**keys, "least_grade": [min_grade] * len(packed), "grades": packed}
    )


def passes_sieve(cells: np.ndarray, bucket_grades: pa.Table) -> np.ndarray:
    """Return a mask of the shard's runs to count, given each run's cell and the grades from all buckets."""
    grades = [
        _unpack(packed, np.uint8)
        for packed in bucket_grades.sort_by("bucket")["grades"].to_pylist()
    ]
    _, cell_indices = np.unique(cells, return_inverse=True)
    return np.concatenate(grades)[cell_indices] >= min(
        bucket_grades["least_grade"].to_pylist()
    )


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes())


def _unpack(packed: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), dtype)
