"""Read input tables from ``<name>.parquet`` or ``<name>.csv`` (a file or a directory) in a data directory.

Tables with one whole file per row can also be read from a ``<name>`` directory of raw files.

A data directory may also be the output directory of an upstream job, which exposes that job's stored tables. Multiple
directories can be passed as a comma-separated list; each table is read from the first one that contains it.
"""

from collections.abc import Iterable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailfin.errors import MissingInputError
from tailfin.functions.text import null_if_in
from tailfin.operators.columns import cast_to_schema, named
from tailfin.operators.ranking import with_global_row_number
from tailfin.schemas import ORDER_COLUMNS, SCHEMAS
from tailfin.session import run_concurrently
from tailfin.sources.files import SharedPath
from tailfin.sources.stored import VersionedTable
from tailfin.sources.whole_files import (
    read_name_files,
    read_sheet_files,
    read_workbook_files,
)

# Null markers written by spreadsheets and databases.
NULL_VALUES = ("NA", "N/A", "n/a", "#N/A", "NULL", "null")
# Null markers written by DataFrame libraries.
NAN_VALUES = ("nan", "NaN", "None", "<NA>")

# Fail on files with mismatched headers; by default Spark would silently misalign their columns.
CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "enforceSchema": False}

_FOLDER_READERS = {
    "fleet_sheets": read_sheet_files,
    "fleet_workbooks": read_workbook_files,
    "type_name_files": read_name_files,
}


def find_table(spark: SparkSession, data_dir: str, name: str) -> SharedPath | None:
    """Return the table's path, preferring Parquet over CSV, or None if it is not found."""
    candidates = (
        path
        for base_dir in data_dir.split(",")
        for path in _iter_candidate_paths(SharedPath(spark, base_dir), name)
    )
    return next((path for path in candidates if path.exists()), None)


def compute_input_fingerprint(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> str:
    """Hash the paths, sizes and modification times of the tables' files without reading their contents."""
    paths = [str(path) for name in names if (path := find_table(spark, data_dir, name))]
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    n_files, digest = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{n_files} files, {digest or 0:x}"


def require_table(spark: SparkSession, data_dir: str, name: str) -> SharedPath:
    """Return the table's path, raising ``MissingInputError`` if it is not found."""
    path = find_table(spark, data_dir, name)
    if path is None:
        raise MissingInputError(
            f"There is neither {name}.parquet nor {name}.csv in {data_dir}"
        )
    return path


def is_csv(path: SharedPath) -> bool:
    """Return True if the path has a ``.csv`` extension."""
    return str(path).endswith(".csv")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and cast it to its declared schema, raising ``MissingInputError`` if it is not found.

    Missing columns are not added, so each job can validate its own required columns.
    """
    path = require_table(spark, data_dir, name)
    if is_csv(path):
        df = read_csv(spark, str(path))
    elif str(path).endswith(f"/{name}"):
        df = _FOLDER_READERS[name](spark, str(path))
    else:
        df = spark.read.parquet(str(path))
    if name in ORDER_COLUMNS and ORDER_COLUMNS[name] not in df.columns:
        df = add_file_order_column(df, ORDER_COLUMNS[name])
    return cast_to_schema(df, SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables, listing their files concurrently."""
    return run_concurrently(
        spark, *[partial(read_table, spark, data_dir, name) for name in names]
    )


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but return an empty DataFrame if the table is missing."""
    try:
        return read_table(spark, data_dir, name)
    except MissingInputError:
        return empty_table(spark, SCHEMAS[name])


def read_optional_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    """Read multiple optional tables, listing their files concurrently."""
    return run_concurrently(
        spark, *[partial(read_optional_table, spark, data_dir, name) for name in names]
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with headers into string columns, converting common null markers to null."""
    return normalize_nulls(spark.read.csv(path, **CSV_OPTIONS))


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Replace common null markers with null in a DataFrame of string columns."""
    return df.select(
        *[
            null_if_in(named(name), NULL_VALUES + NAN_VALUES).alias(name)
            for name in df.columns
        ]
    )


def add_file_order_column(df: DataFrame, name: str) -> DataFrame:
    """Add a 1-based row number ordered by file path and position. ``df`` must come directly from a file scan."""
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return with_global_row_number(
        df.withColumn("_position", position), ["_position"], name
    ).drop("_position")


def _iter_candidate_paths(base_dir: SharedPath, name: str) -> Iterator[SharedPath]:
    yield from (base_dir / f"{name}{suffix}" for suffix in (".parquet", ".csv"))
    if name in _FOLDER_READERS:
        yield base_dir / name
    # A table with uncompacted changes can only be merged by the job that owns it.
    if (
        len(
            version_dirs := VersionedTable(base_dir / "tables" / name).current_folders()
        )
        == 1
    ):
        yield SharedPath(base_dir.spark, version_dirs[0])
