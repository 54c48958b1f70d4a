"""Stream an input table's files and write each micro-batch exactly once to a versioned table."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from tailfin.errors import ChangedInputError
from tailfin.operators.columns import cast_to_schema, require_columns
from tailfin.schemas import ORDER_COLUMNS, SCHEMAS
from tailfin.session import session_conf
from tailfin.sources.stored import Merge
from tailfin.sources.tables import (
    CSV_OPTIONS,
    empty_table,
    compute_input_fingerprint,
    is_csv,
    read_table,
    require_table,
    normalize_nulls,
)
from tailfin.sources.workspace import Workspace

# Process a backlog in about this many micro-batches (more if they would exceed the file limit),
# so that an interruption loses only part of the work.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

# Keep state that grows with the data on disk in RocksDB, and upload only the changelog for each batch.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Every state partition is committed in every batch, and aggregates by day or region need only a few.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}

_MIN_SLICE_SIZE = 20_000

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Feed:
    """A streaming query from a file source to the workspace table ``name``, with a checkpoint of the same name."""

    workspace: Workspace
    name: str

    def arrivals(
        self, data_dir: str, table_name: str, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Read an input table as a stream with its declared schema, optionally limited to ``columns``.

        A directory of Parquet or CSV files is streamed in place. Raises if the existing files are
        missing a column, which the stream would otherwise silently read as null.

        A single file cannot be streamed directly, nor can files that need row numbers. These inputs are
        staged once as multiple files in the workspace; later runs raise ``ChangedInputError`` if they change.
        """
        spark = self.workspace.spark
        schema = StructType(
            [
                field
                for field in SCHEMAS[table_name]
                if columns is None or field.name in columns
            ]
        )
        path = require_table(spark, data_dir, table_name)
        if path.is_file():
            return self._watch(
                self._sliced(data_dir, table_name, schema), schema, format="parquet"
            )
        options = (
            {"format": "csv", **CSV_OPTIONS} if is_csv(path) else {"format": "parquet"}
        )
        file_schema = StructType(
            [StructField(name, StringType()) for name in SCHEMAS[table_name].names]
        )
        if spark.read.load(str(path), schema=file_schema, **options).inputFiles():
            existing_df = spark.read.load(str(path), **options)
            if set(schema.names) - set(existing_df.columns) == {
                ORDER_COLUMNS.get(table_name)
            }:
                return self._watch(
                    self._sliced(data_dir, table_name, schema), schema, format="parquet"
                )
            file_schema = require_columns(existing_df, schema.names, table_name).schema
        if is_csv(path):
            return cast_to_schema(
                normalize_nulls(
                    self._watch(str(path), file_schema, **options).select(schema.names)
                ),
                schema,
            )
        return self._watch(str(path), schema, **options)

    def store_changes(
        self,
        stream: DataFrame,
        per_batch: Transform,
        merge: Merge | None = None,
        conf: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Apply ``per_batch`` to each available micro-batch, write the result and return the table.

        Batches are merged into the table with ``merge``, or appended if it is omitted. Each is versioned by
        its batch ID, so replays after a restart are idempotent. ``conf`` applies only to this query.
        """
        table = self.workspace.table(self.name, merge)
        self._work_off(
            stream,
            "update",
            lambda batch, batch_id: table.add(per_batch(batch), batch_id),
            conf or {},
        )
        return (
            table.read()
            if table.exists()
            else per_batch(empty_table(self.workspace.spark, stream.schema))
        )

    def store_totals(
        self, totals: DataFrame, finish: Transform = lambda df: df
    ) -> DataFrame:
        """Apply ``finish`` to a low-cardinality aggregate, overwrite the table on each micro-batch and return it."""
        table = self.workspace.table(self.name)
        self._work_off(
            totals,
            "complete",
            lambda batch, _: table.replace(finish(batch)),
            _SMALL_STATE_CONF,
        )
        return (
            table.read()
            if table.exists()
            else finish(empty_table(self.workspace.spark, totals.schema))
        )

    def _watch(
        self, source_dir: str, schema: StructType, **options: str | bool
    ) -> DataFrame:
        spark = self.workspace.spark
        n_files = len(
            spark.read.load(source_dir, schema=schema, **options).inputFiles()
        )
        files_per_batch = min(
            max(1, math.ceil(n_files / BACKLOG_BATCHES)), MAX_FILES_PER_BATCH
        )
        return spark.readStream.load(
            source_dir, schema=schema, maxFilesPerTrigger=files_per_batch, **options
        )

    def _sliced(self, data_dir: str, table_name: str, schema: StructType) -> str:
        """Stage the table and return its path, splitting it so each batch uses all cores while avoiding small files."""
        spark = self.workspace.spark
        staging = self.workspace.table(f"{self.name}_inbox")
        fingerprint = compute_input_fingerprint(spark, data_dir, [table_name])
        fingerprint_path = staging.path / "origin"
        if staging.exists() and fingerprint_path.read_text() != fingerprint:
            raise ChangedInputError(
                f"{table_name} has changed since the stream {self.name} read it. Deliver further rows, with their ids, as"
                " new files in a folder, or start again with a new output folder."
            )
        if not staging.exists():
            fingerprint_path.write_text(fingerprint)
            df = require_columns(
                read_table(spark, data_dir, table_name), schema.names, table_name
            ).select(schema.names)
            rows_per_batch = math.ceil(df.count() / BACKLOG_BATCHES)
            files_per_batch = min(
                spark.sparkContext.defaultParallelism,
                1 + rows_per_batch // _MIN_SLICE_SIZE,
            )
            staging.replace(
                df, maxRecordsPerFile=math.ceil(rows_per_batch / files_per_batch)
            )
        [staging_dir] = staging.current_folders()
        return staging_dir

    def _work_off(
        self,
        stream: DataFrame,
        mode: str,
        write_batch: Callable[[DataFrame, int], object],
        conf: Mapping[str, str],
    ) -> None:
        writer = (
            stream.writeStream.outputMode(mode)
            .trigger(availableNow=True)
            .foreachBatch(write_batch)
        )
        with session_conf(self.workspace.spark, conf):
            query = writer.start(
                checkpointLocation=str(self.workspace.root / "streams" / self.name)
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
