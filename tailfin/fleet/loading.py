"""Load the enriched fleet into the typed catalog table that backs the analysis views."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailfin.fleet.enrichment import ENRICHED_FLEET_TABLE, read_enriched_fleet
from tailfin.functions.formats import utc_timestamp_literal
from tailfin.operators.columns import (
    cast_to_schema,
    with_defaults,
    with_missing_columns,
)
from tailfin.operators.ranking import with_global_row_number
from tailfin.schemas import SCHEMAS
from tailfin.session import checkpoint, run_concurrently
from tailfin.sources.tables import find_table
from tailfin.sources.workspace import Workspace

FLEET_TABLE = "fleet_enriched"

# Fleet table schema: column name -> Spark SQL type.
COLUMN_TYPES = {
    "id": "bigint",
    "airline_name": "string",
    "country": "string",
    "region": "string",
    "aircraft_type": "string",
    "registration": "string",
    "total_fleet_size": "int",
    "cleaned_at": "string",
    "model_key": "string",
    "manufacturer": "string",
    "entry_year": "smallint",
}
# Maximum length of each string column, in characters.
MAX_LENGTHS = {
    "airline_name": 255,
    "country": 120,
    "region": 40,
    "aircraft_type": 32,
    "registration": 32,
    "model_key": 255,
    "manufacturer": 120,
}
# Bit width of each integer column, including the sign bit.
INTEGER_BIT_WIDTHS = {"total_fleet_size": 32, "entry_year": 16}


def get_sort_columns(enriched: DataFrame) -> list[str]:
    """Return an enriched fleet's sort columns: source position, then region to break ties from duplicate mappings."""
    return [
        name
        for name in ("row_id", "sheet_id", "record_no", "region")
        if name in enriched.columns
    ]


def to_fleet_records(enriched: DataFrame) -> DataFrame:
    """Convert to the ``fleet_records`` schema, with ids in source order and ``model_key`` defaulting to the type."""
    schema = SCHEMAS["fleet_records"]
    keyed = with_defaults(enriched, {"model_key": F.col("aircraft_type")})
    numbered = with_global_row_number(keyed, get_sort_columns(enriched), "id")
    return cast_to_schema(with_missing_columns(numbered, schema), schema).select(
        schema.names
    )


def rejection_reason() -> Column:
    """Return a column listing each row's length and range violations, or an empty string if there are none."""
    length_errors = [
        F.when(F.length(name) > limit, f"{name} is longer than {limit} characters")
        for name, limit in MAX_LENGTHS.items()
    ]
    range_errors = [
        F.when(
            ~F.col(name).between(-(2 ** (bits - 1)), 2 ** (bits - 1) - 1),
            f"{name} exceeds {bits} bits",
        )
        for name, bits in INTEGER_BIT_WIDTHS.items()
    ]
    return F.concat_ws("; ", *length_errors, *range_errors)


def load_fleet_table(
    enriched: DataFrame, workspace: Workspace, table: str = FLEET_TABLE
) -> DataFrame:
    """Overwrite the catalog table with the rows that pass validation, and return its new contents.

    Values are never truncated: rejected rows are written to the ``fleet_refused`` table with their
    ``reason``. The table location is updated only after the new files are fully written.
    """
    spark = workspace.spark
    rows = with_defaults(enriched, {"model_key": F.lit(None).cast("string")})
    rows = rows.withColumns(
        {
            "total_fleet_size": F.round("total_fleet_size"),
            "cleaned_at": utc_timestamp_literal(),
        }
    )
    rows = checkpoint(rows.withColumn("reason", rejection_reason()))
    valid_rows = (
        rows.filter(F.col("reason") == "")
        .withColumn("id", F.monotonically_increasing_id() + 1)
        .select(
            *[F.col(name).cast(data_type) for name, data_type in COLUMN_TYPES.items()]
        )
    )
    versioned_table = workspace.table("fleet_table")
    run_concurrently(
        spark,
        lambda: versioned_table.replace(valid_rows),
        lambda: workspace.table("fleet_refused").replace(
            rows.filter(F.col("reason") != "")
        ),
    )
    _register_external_table(spark, table, versioned_table.current_folders()[0])
    return spark.table(table)


def _register_external_table(spark: SparkSession, table: str, location: str) -> None:
    if spark.catalog.tableExists(table):
        # Dropping an external table preserves its files; dropping any other table type would lose data.
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} exists and is not an external table; choose another name"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": table})
    schema_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items()
    )
    spark.catalog.createTable(
        table, location, "parquet", StructType.fromDDL(schema_ddl)
    )


def fleet_table_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = FLEET_TABLE,
) -> DataFrame:
    """Clean and enrich the raw fleet and load it into a typed table, quarantining rows that fail validation.

    If ``data_dir`` is the output of a previous run, load that run's enriched fleet instead.
    """
    enriched_path = find_table(spark, data_dir, ENRICHED_FLEET_TABLE)
    enriched = (
        spark.read.parquet(str(enriched_path))
        if enriched_path
        else read_enriched_fleet(spark, data_dir)
    )
    return load_fleet_table(enriched, Workspace(spark, out_dir), table)
