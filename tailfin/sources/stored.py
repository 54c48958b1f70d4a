"""Versioned Parquet tables that cannot be corrupted by an interrupted write."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailfin.errors import MissingInputError
from tailfin.operators.dedupe import keep_last
from tailfin.sources.files import SharedPath

Merge = Callable[[DataFrame], DataFrame]

_VERSION = "_version"
_FOLDER_NAME = re.compile(r"(\d+)-(changes|full)")
_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def make_upsert_merge(keys: Sequence[str]) -> Merge:
    """Build an upsert merge function that keeps the most recently written row for each key."""
    return lambda rows: keep_last(rows, keys, [F.coalesce(_VERSION, F.lit(-1))])


class VersionedTable:
    """A table stored as versioned Parquet directories, each either a full snapshot or a change set.

    A version is committed once Spark writes its ``_SUCCESS`` marker. Earlier versions are never
    modified, so readers see either the previous state or the new one. ``merge`` combines the latest
    snapshot and subsequent changes into the current rows; without it, changes are appended.
    """

    def __init__(
        self, path: SharedPath, merge: Merge | None = None, compact_after: int = 16
    ):
        self.path = path
        self.merge = merge
        self.compact_after = compact_after

    def exists(self) -> bool:
        """Return True if the table has a committed version."""
        return bool(self.current_folders())

    def read(self) -> DataFrame:
        """Read the current rows, raising ``MissingInputError`` if no version has been committed."""
        version_dirs = self.current_folders()
        if not version_dirs:
            raise MissingInputError(f"Nothing complete is stored in {self.path}")
        spark = self.path.spark
        rows = spark.read.parquet(version_dirs[-1])
        if len(version_dirs) > 1:
            rows = spark.read.schema(rows.schema).parquet(*version_dirs)
            rows = self.merge(rows) if self.merge else rows
        return rows.drop(_VERSION)

    def replace(self, rows: DataFrame, **options: int | str) -> DataFrame:
        """Write ``rows`` as a new snapshot with the given writer options, and return the snapshot read from storage."""
        version_dir = self._write(rows, self._next_version(), "full", **options)
        return self.path.spark.read.schema(rows.schema).parquet(version_dir)

    def add(self, changes: DataFrame, version: int | None = None) -> None:
        """Write a pre-merged change set, at an amortized cost that depends only on its size.

        Rewriting a ``version``, as a restarted stream does when it replays its last batch, is idempotent.
        """
        version = self._next_version() if version is None else version
        self._write(
            changes.withColumn(_VERSION, F.lit(version).cast("long")),
            version,
            "changes",
        )
        # Compact less often as the table grows to keep the amortized cost per change roughly constant.
        if self.merge and len(self.current_folders()) > max(
            self.compact_after, version // 4
        ):
            self._write(self.read(), version, "full")

    def current_folders(self) -> list[str]:
        """Return the paths of the latest committed snapshot and the change sets committed after it, oldest first."""
        version_dirs = []
        for version, kind in reversed(self._versions()):
            version_dir = self._folder(version, kind)
            if (version_dir / "_SUCCESS").exists():
                version_dirs.append(str(version_dir))
                if kind == "full":
                    break
        return version_dirs[::-1]

    def _versions(self) -> list[tuple[int, str]]:
        matches = map(_FOLDER_NAME.fullmatch, self.path.child_names())
        return sorted((int(match[1]), match[2]) for match in matches if match)

    def _next_version(self) -> int:
        return max((version + 1 for version, _ in self._versions()), default=0)

    def _folder(self, version: int, kind: str) -> SharedPath:
        return self.path / f"{version:08d}-{kind}"

    def _write(
        self, rows: DataFrame, version: int, kind: str, **options: int | str
    ) -> str:
        version_dir = str(self._folder(version, kind))
        rows.write.options(**options).option(_MARKER_OPTION, "true").parquet(
            version_dir, mode="overwrite"
        )
        return version_dir
