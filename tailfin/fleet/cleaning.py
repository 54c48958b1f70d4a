"""Standardize, validate and deduplicate a scraped aircraft list to one row per aircraft."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tailfin.errors import MissingColumnsError
from tailfin.fleet.headings import (
    REQUIRED_COLUMNS,
    STANDARD_COLUMNS,
    ColumnOverrides,
    resolve_columns,
)
from tailfin.functions.formats import utc_timestamp_literal
from tailfin.functions.numbers import try_parse_double, fill_zero, sum_if
from tailfin.functions.text import has_value, missing_as_null, collapse_whitespace
from tailfin.operators.columns import named, require_columns
from tailfin.operators.dedupe import keep_first
from tailfin.operators.joins import lookup_join
from tailfin.operators.ranking import with_global_row_number
from tailfin.session import checkpoint
from tailfin.sources.tables import read_table
from tailfin.sources.workspace import Workspace

CLEAN_FLEET_TABLE = "fleet_clean"

# Deduplicate normalized rows on airline and registration, or on airline and type if the registration is null.
_DEDUP_KEYS = ("airline_name", "registration", "_unregistered_type")


def standardize_columns(
    raw_fleet: DataFrame, forced: ColumnOverrides = None
) -> DataFrame:
    """Select ``row_id`` and the standard columns, matched by header and cast to string; missing columns are null."""
    require_columns(raw_fleet, ["row_id"], "The aircraft list")
    mapping = resolve_columns(raw_fleet.columns, forced)
    if missing := [column for column in REQUIRED_COLUMNS if column not in mapping]:
        raise MissingColumnsError(
            f"No heading of the aircraft list means {missing}; it has {raw_fleet.columns}"
        )
    exprs = {
        column: named(mapping[column]) if column in mapping else F.lit(None)
        for column in STANDARD_COLUMNS
    }
    return raw_fleet.select(
        "row_id", *[expr.cast("string").alias(column) for column, expr in exprs.items()]
    )


def normalize_values(rows: DataFrame) -> DataFrame:
    """Normalize whitespace and missing values in the standard text columns, and parse the fleet size as a double."""
    text_columns = [
        column for column in STANDARD_COLUMNS if column != "total_fleet_size"
    ]
    return (
        rows.withColumns(
            {column: collapse_whitespace(column) for column in text_columns}
        )
        .withColumns({column: missing_as_null(column) for column in text_columns})
        .withColumn("total_fleet_size", try_parse_double("total_fleet_size"))
    )


def get_valid_rows(raw_fleet: DataFrame, forced: ColumnOverrides = None) -> DataFrame:
    """Return the normalized rows that have both an airline and an aircraft type, including duplicates."""
    rows = standardize_columns(raw_fleet, forced)
    return normalize_values(
        rows.filter(has_value("airline_name") & has_value("aircraft_type"))
    )


def drop_repeats(rows: DataFrame) -> DataFrame:
    """Deduplicate valid rows, keeping the lowest ``row_id`` for each aircraft."""
    return keep_first(_with_unregistered_type(rows), _DEDUP_KEYS, ["row_id"]).select(
        rows.columns
    )


def clean_fleet(raw_fleet: DataFrame, forced: ColumnOverrides = None) -> DataFrame:
    """Normalize the raw fleet and drop invalid and duplicate rows."""
    return drop_repeats(get_valid_rows(raw_fleet, forced))


def get_clean_fleet_countries(raw_fleet: DataFrame) -> DataFrame:
    """Return the ``country`` of each aircraft in the clean fleet, without cleaning or shuffling unused columns."""
    return drop_repeats(
        get_valid_rows(raw_fleet).drop("total_fleet_size", "msn")
    ).select("country")


def clean_and_store(
    rows: DataFrame, workspace: Workspace, order: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Clean standardized rows, write them to :data:`CLEAN_FLEET_TABLE` and report dropped row counts.

    Counts are aggregated in the deduplication shuffle, so they need no second scan and stay
    exact when tasks are retried. Adds a ``cleaned_at`` timestamp to the output.
    """
    keyed = _with_unregistered_type(normalize_values(rows)).withColumn(
        "_is_usable", _is_valid_row()
    )
    deduped = keep_first(
        keyed, [*_DEDUP_KEYS, "_is_usable"], order, _copies=F.count("*")
    )
    is_valid = F.col("_is_usable")
    group_size = F.col("_copies")
    metrics = Observation()
    deduped = deduped.observe(
        metrics,
        fill_zero(F.sum(group_size)).alias("rows_read"),
        sum_if(~is_valid, group_size).alias("dropped_unusable"),
        sum_if(is_valid, group_size - 1).alias("dropped_repeats"),
        F.count_if(is_valid).alias("rows_kept"),
    )
    fleet = (
        deduped.filter(is_valid)
        .select(rows.columns)
        .withColumn("cleaned_at", utc_timestamp_literal())
    )
    stored_fleet = workspace.table(CLEAN_FLEET_TABLE).replace(fleet)
    workspace.report(CLEAN_FLEET_TABLE, metrics.get)
    return stored_fleet


def get_dropped_rows(raw_fleet: DataFrame, forced: ColumnOverrides = None) -> DataFrame:
    """Return each row dropped by cleaning, with its ``reason`` and, for duplicates, the ``kept_row_id``."""
    reason = (
        F.when(F.col("airline_name").isNull(), "no_airline")
        .when(F.col("aircraft_type").isNull(), "no_type")
        .when(F.col("registration").isNull(), "repeated_type")
        .otherwise("repeated_registration")
    )
    normalized = _with_unregistered_type(
        normalize_values(standardize_columns(raw_fleet, forced))
    )
    # Normalized strings are never empty and contain no tabs, so the concatenated key cannot collide.
    dedup_key = F.when(
        _is_valid_row(), F.array_join(F.array(*_DEDUP_KEYS), "\t", null_replacement="")
    )
    rows = checkpoint(
        normalized.select("row_id", dedup_key.alias("aircraft"), reason.alias("reason"))
    )
    duplicate_keys = (
        rows.groupBy("aircraft")
        .agg(F.min("row_id").alias("kept_row_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .drop("copies")
    )
    return (
        lookup_join(rows, duplicate_keys, "aircraft", key_profile=rows)
        .filter(F.col("aircraft").isNull() | (F.col("row_id") > F.col("kept_row_id")))
        .drop("aircraft")
    )


def list_countries(fleet: DataFrame) -> DataFrame:
    """Return the fleet's distinct countries, numbered in ascending order in ``line_no``."""
    require_columns(fleet, ["country"], "The clean fleet")
    return with_global_row_number(
        fleet.select("country").dropna().distinct(), ["country"], "line_no"
    )


def _is_valid_row() -> Column:
    return F.col("airline_name").isNotNull() & F.col("aircraft_type").isNotNull()


def _with_unregistered_type(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "_unregistered_type",
        F.when(F.col("registration").isNull(), F.col("aircraft_type")),
    )


def fleet_clean(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forced: ColumnOverrides = None,
) -> DataFrame:
    """Clean the raw fleet, store and export the result, and report dropped row counts by reason."""
    workspace = Workspace(spark, out_dir)
    fleet = clean_and_store(
        standardize_columns(read_table(spark, data_dir, "fleet_raw"), forced), workspace
    )
    workspace.export_csv(CLEAN_FLEET_TABLE, fleet)
    return fleet.drop("cleaned_at")


def fleet_dropped_rows(
    spark: SparkSession, data_dir: str, forced: ColumnOverrides = None
) -> DataFrame:
    """List every raw row dropped during cleaning, with the reason."""
    return get_dropped_rows(read_table(spark, data_dir, "fleet_raw"), forced)


def country_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List and export the countries in the clean fleet, which the region map must cover."""
    countries = list_countries(
        get_clean_fleet_countries(read_table(spark, data_dir, "fleet_raw"))
    )
    Workspace(spark, out_dir).export_csv("countries", countries.select("country"))
    return countries
