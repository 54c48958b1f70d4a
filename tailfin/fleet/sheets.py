"""Validate fleet sheets with differing headers and merge them into one clean fleet table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailfin.fleet.cleaning import CLEAN_FLEET_TABLE, clean_and_store
from tailfin.fleet.headings import (
    REQUIRED_COLUMNS,
    EXPECTED_COLUMNS,
    STANDARD_COLUMNS,
    ColumnOverrides,
    column_positions,
    match_header_aliases,
    normalize_header,
)
from tailfin.functions.text import null_if_in
from tailfin.operators.columns import (
    evaluate_once,
    require_columns,
    select_existing_columns,
)
from tailfin.session import checkpoint, run_concurrently
from tailfin.sources.delimited import (
    split_csv_fields,
    split_csv_records,
    extract_first_csv_record,
    unquote,
)
from tailfin.sources.tables import NULL_VALUES, read_table
from tailfin.sources.workbooks import parse_first_worksheet
from tailfin.sources.workspace import Workspace

# Records from sheets above these sizes are repartitioned so that they are not all cleaned in a single task.
GIANT_CSV_BYTES = 8 << 20
LARGE_WORKSHEET_ROWS = 100_000


def map_headers(sheets: DataFrame, forced: ColumnOverrides = None) -> DataFrame:
    """Return one row per header of each CSV file, with the standard column it maps to as ``target``."""
    headers = _with_csv_layout(sheets, forced).select(
        "sheet_id",
        "positions",
        F.posexplode_outer("headings").alias("index", "heading"),
    )
    column_no = F.col("index") + 1
    target = F.get(
        F.lit(list(STANDARD_COLUMNS)),
        F.array_position("positions", column_no).cast("int") - 1,
    )
    return headers.dropna(subset="index").select(
        "sheet_id",
        column_no.alias("column_no"),
        "heading",
        normalize_header("heading").alias("normal_name"),
        target.alias("target"),
    )


def validate_sheets(sheets: DataFrame, forced: ColumnOverrides = None) -> DataFrame:
    """Report each CSV file's missing and available columns, whether it is usable, and its record count."""
    missing = [
        F.when(_position(column).isNull(), column) for column in EXPECTED_COLUMNS
    ]
    named_positions = F.arrays_zip(
        "positions", F.lit(list(STANDARD_COLUMNS)).alias("name")
    )
    available = F.sort_array(
        F.filter(named_positions, lambda column: column["positions"].isNotNull())
    )["name"]
    airline_pos, aircraft_type_pos = map(_position, REQUIRED_COLUMNS)
    return _with_csv_layout(sheets, forced).select(
        "sheet_id",
        F.concat_ws(",", *missing).alias("missing_columns"),
        F.concat_ws(",", available).alias("available_columns"),
        (airline_pos.isNotNull() & aircraft_type_pos.isNotNull()).alias("is_usable"),
        F.greatest(F.array_size(split_csv_records("csv_text")) - 1, F.lit(0))
        .cast("long")
        .alias("n_records"),
    )


def ingest_sheets(
    sheets: DataFrame, workspace: Workspace, forced: ColumnOverrides = None
) -> DataFrame:
    """Clean and merge CSV files (``sheet_id``, ``csv_text``), keeping the first record for each aircraft."""
    layouts = _with_csv_layout(sheets, forced)
    records = _explode_data_records(
        layouts,
        split_csv_records("csv_text"),
        is_giant=F.octet_length("csv_text") > GIANT_CSV_BYTES,
    )
    return _ingest(
        layouts,
        _extract_standard_columns(
            records.withColumn("record", split_csv_fields("record")), unquote
        ),
        workspace,
    )


def ingest_workbooks(
    workbooks: DataFrame, workspace: Workspace, forced: ColumnOverrides = None
) -> DataFrame:
    """Clean and merge the first worksheet of each .xlsx file (``sheet_id``, binary ``content``).

    Readable rows of a corrupt workbook are still ingested, and the workbook is reported with its error.
    """
    parsed = workbooks.withColumn("worksheet", parse_first_worksheet("content"))
    sheets = checkpoint(parsed.select("*", "worksheet.*").drop("content", "worksheet"))
    damaged = select_existing_columns(
        sheets.dropna(subset="damage"), ["sheet_id", "path", "damage"]
    )
    workspace.export_csv("workbooks_damaged", damaged)
    layouts = _with_column_positions(
        sheets.withColumn("headings", F.get("rows", 0)), forced
    )
    records = _explode_data_records(
        layouts, F.col("rows"), is_giant=F.array_size("rows") > LARGE_WORKSHEET_ROWS
    )
    return _ingest(layouts, _extract_standard_columns(records), workspace)


def _ingest(layouts: DataFrame, records: DataFrame, workspace: Workspace) -> DataFrame:
    unrecognised = select_existing_columns(
        layouts.filter(F.array_max("positions").isNull()), ["sheet_id", "path"]
    )
    fleet, _ = run_concurrently(
        workspace.spark,
        lambda: clean_and_store(records, workspace, order=["sheet_id", "record_no"]),
        lambda: workspace.export_csv("sheets_unrecognised", unrecognised),
    )
    workspace.export_csv(CLEAN_FLEET_TABLE, fleet)
    return fleet.drop("cleaned_at")


def _with_csv_layout(sheets: DataFrame, forced: ColumnOverrides) -> DataFrame:
    require_columns(sheets, ["sheet_id", "csv_text"], "The table of sheets")
    headers = F.when(
        F.col("first_record") != "",
        F.transform(split_csv_fields("first_record"), unquote),
    )
    sheets = sheets.withColumn("first_record", extract_first_csv_record("csv_text"))
    return _with_column_positions(sheets.withColumn("headings", headers), forced)


def _with_column_positions(rows: DataFrame, forced: ColumnOverrides) -> DataFrame:
    rows = evaluate_once(rows, "meanings", match_header_aliases("headings", forced))
    return rows.withColumn(
        "positions", column_positions("headings", "meanings", forced)
    )


def _position(column: str) -> Column:
    return F.col("positions")[STANDARD_COLUMNS.index(column)]


def _explode_data_records(
    layouts: DataFrame, all_records: Column, is_giant: Column
) -> DataFrame:
    """Return one row per ``record``, skipping the header. Only records from large sheets are shuffled."""

    def explode_records(sheets: DataFrame) -> DataFrame:
        records = sheets.select(
            "sheet_id",
            "positions",
            F.posexplode(all_records).alias("record_no", "record"),
        )
        return records.filter(F.col("record_no") > 0)

    repartitioned = explode_records(layouts.filter(is_giant)).repartition(
        "sheet_id", "record_no"
    )
    return explode_records(layouts.filter(~is_giant)).union(repartitioned)


def _extract_standard_columns(
    records: DataFrame, decode: Callable[[Column], Column] = lambda field: field
) -> DataFrame:
    def extract_column(column: str) -> Column:
        return null_if_in(
            decode(F.get("record", _position(column) - 1)), NULL_VALUES
        ).alias(column)

    return records.select(
        "sheet_id",
        F.col("record_no").cast("long"),
        *map(extract_column, STANDARD_COLUMNS),
    )


def sheet_column_mapping(
    spark: SparkSession, data_dir: str, forced: ColumnOverrides = None
) -> DataFrame:
    """Show how each input file's headers map to the standard columns."""
    return map_headers(read_table(spark, data_dir, "fleet_sheets"), forced)


def sheet_schema_check(
    spark: SparkSession, data_dir: str, forced: ColumnOverrides = None
) -> DataFrame:
    """Check each input file for the expected columns before it is loaded."""
    return validate_sheets(read_table(spark, data_dir, "fleet_sheets"), forced)


def fleet_sheets_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forced: ColumnOverrides = None,
) -> DataFrame:
    """Merge the input CSV files into one clean fleet table; export it and a list of unrecognised files."""
    return ingest_sheets(
        read_table(spark, data_dir, "fleet_sheets"), Workspace(spark, out_dir), forced
    )


def fleet_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forced: ColumnOverrides = None,
) -> DataFrame:
    """Merge the first worksheet of each .xlsx file in ``fleet_workbooks/`` into one clean fleet table."""
    return ingest_workbooks(
        read_table(spark, data_dir, "fleet_workbooks"),
        Workspace(spark, out_dir),
        forced,
    )
