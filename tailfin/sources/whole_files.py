"""Read directories of non-splittable input files as one row per file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailfin.errors import MissingInputError
from tailfin.operators.ranking import with_global_row_number
from tailfin.sources.files import SharedPath


def read_numbered_files(
    spark: SparkSession, folder: str, id_column: str, pattern: str = "*"
) -> DataFrame:
    """Read the ``path`` and binary ``content`` of files matching the glob ``pattern``, numbered from 1 by path."""
    if not SharedPath(spark, folder).exists():
        raise MissingInputError(f"There is no folder {folder}")
    files = spark.read.load(folder, format="binaryFile", pathGlobFilter=pattern)
    file_ids = with_global_row_number(files.select("path"), ["path"], id_column)
    return files.join(file_ids, "path", "left").select(id_column, "path", "content")


def read_sheet_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of CSV fleet lists as the ``fleet_sheets`` table."""
    return read_numbered_files(spark, folder, "sheet_id", "*.csv").select(
        "sheet_id", _decode_content().alias("csv_text"), "path"
    )


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of Excel workbooks as the ``fleet_workbooks`` table."""
    return read_numbered_files(spark, folder, "sheet_id", "*.xlsx")


def read_name_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of type-name lists as ``type_name_files``, tagging all but .json files as line-delimited."""
    file_kind = F.when(F.lower("path").endswith(".json"), "json").otherwise("lines")
    files = read_numbered_files(spark, folder, "file_id")
    return files.select(
        "file_id",
        file_kind.alias("file_kind"),
        _decode_content().alias("file_text"),
        "path",
    )


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of saved web pages into ``page_id`` and ``html`` columns."""
    return read_numbered_files(spark, folder, "page_id", "*.{html,htm}").select(
        "page_id", _decode_content().alias("html")
    )


def _decode_content() -> Column:
    return F.make_valid_utf8(F.col("content").cast("string"))
