"""Manage a job's output directory: versioned tables, human-readable exports and small JSON documents."""

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from tailfin.errors import MissingInputError
from tailfin.session import checkpoint, get_checkpoint_dir
from tailfin.sources.files import SharedPath
from tailfin.sources.stored import Merge, VersionedTable

log = logging.getLogger(__name__)

# Plain RFC 4180 CSV. By default Spark would escape with backslashes and trim the values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Workspace:
    """An output directory containing ``tables/``, ``exports/``, ``reports/`` and ``models/``.

    If ``out_dir`` is omitted, a new directory under ``spark.checkpoint.dir`` is used.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.root = SharedPath(
            spark, out_dir or f"{get_checkpoint_dir(spark)}/tailfin-{uuid.uuid4().hex}"
        )
        log.info("Workspace: %s", self.root)

    def table(self, name: str, merge: Merge | None = None) -> VersionedTable:
        """Return a versioned Parquet table for downstream stages and later runs."""
        return VersionedTable(self.root / "tables" / name, merge)

    def model(self, name: str) -> VersionedTable:
        """Return a versioned table for a model that is too large for a JSON document."""
        return VersionedTable(self.root / "models" / name)

    def publish(
        self, name: str, df: DataFrame, order_by: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Checkpoint ``df``, export it as CSV and return the checkpointed DataFrame for reuse."""
        df = checkpoint(df)
        self.export_csv(name, df, order_by)
        return df

    def export_csv(
        self, name: str, df: DataFrame, order_by: Sequence[Column | str] = ()
    ) -> None:
        """Overwrite the CSV export ``name``, sorted by ``order_by``. The header is written even if ``df`` is empty."""
        df = df.orderBy(*order_by) if order_by else df
        df.write.csv(self.export_path(f"{name}.csv"), mode="overwrite", **_CSV_OPTIONS)

    def export_lines(self, name: str, df: DataFrame) -> None:
        """Overwrite the text export ``name`` with a single-column DataFrame, one value per line, preserving order."""
        df.write.mode("overwrite").text(self.export_path(f"{name}.txt"))

    def export_json(self, name: str, df: DataFrame) -> None:
        """Overwrite the export ``name`` in JSON Lines format."""
        df.write.json(self.export_path(f"{name}.json"), mode="overwrite")

    def export_path(self, file_name: str) -> str:
        """Return the directory that contains an export's part files."""
        return str(self.root / "exports" / file_name)

    def report(self, name: str, metrics: Mapping[str, Any]) -> None:
        """Log summary metrics and write them to ``reports/<name>.json``."""
        log.info("%s: %s", name, metrics)
        self.write_json(f"reports/{name}", metrics)

    def write_json(self, name: str, document: Mapping[str, Any]) -> None:
        """Write a small document to ``<name>.json``, overwriting any existing file."""
        (self.root / f"{name}.json").write_text(
            json.dumps(document, ensure_ascii=False, indent=2) + "\n"
        )

    def read_json(self, name: str) -> dict[str, Any]:
        """Read ``<name>.json``, raising ``MissingInputError`` if it does not exist."""
        path = self.root / f"{name}.json"
        if not path.exists():
            raise MissingInputError(f"{path} has not been saved")
        return json.loads(path.read_text())
