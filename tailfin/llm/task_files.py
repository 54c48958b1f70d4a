"""Helpers for accessing shared storage from executor tasks, where Spark's own readers are unavailable."""

import re

import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a filesystem (local, HDFS, S3 or GCS) and a path within it."""
    return FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))


def read_rows(uri: str) -> list[dict]:
    """Read all rows from a small Parquet directory, or return an empty list if it does not exist."""
    filesystem, directory = resolve_uri(uri)
    rows = []
    for file_info in filesystem.get_file_info(
        FileSelector(directory, allow_not_found=True)
    ):
        if file_info.extension == "parquet":
            with filesystem.open_input_file(file_info.path) as source:
                rows += pq.ParquetFile(source).read(use_threads=False).to_pylist()
    return rows
