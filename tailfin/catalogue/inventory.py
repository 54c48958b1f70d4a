"""Build the inventory of a fleet's aircraft types and identify those that need resolving."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tailfin.errors import MissingInputError
from tailfin.functions.numbers import fill_zero
from tailfin.functions.text import has_text, strip
from tailfin.operators.columns import first_existing_column, named, require_columns
from tailfin.operators.ranking import (
    order_by_count_desc,
    with_global_row_number,
    value_counts,
)
from tailfin.session import checkpoint, run_concurrently
from tailfin.sources.tables import find_table, read_optional_table, read_table
from tailfin.sources.workspace import Workspace


def count_types(fleet: DataFrame) -> DataFrame:
    """Build the type inventory: the row count (``n_rows``) per trimmed, non-blank ``aircraft_type``."""
    require_columns(fleet, ["aircraft_type"], "The fleet")
    return value_counts(
        fleet.filter(has_text("aircraft_type")),
        strip("aircraft_type").alias("aircraft_type"),
    )


def read_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored type inventory, or derive it from the fleet. Raise ``MissingInputError`` if neither exists."""
    if find_table(spark, data_dir, "type_inventory"):
        inventory = read_table(spark, data_dir, "type_inventory")
        require_columns(inventory, ["aircraft_type"], "The type inventory")
        count_column = first_existing_column(inventory, ["n_rows", "count", "rows"])
        n_rows = F.col(count_column).try_cast("long") if count_column else F.lit(0)
        grouped = inventory.filter(has_text("aircraft_type")).groupBy(
            strip("aircraft_type").alias("aircraft_type")
        )
        return grouped.agg(fill_zero(F.sum(n_rows)).alias("n_rows"))
    if find_table(spark, data_dir, "fleet_records"):
        return count_types(read_table(spark, data_dir, "fleet_records"))
    raise MissingInputError(
        f"{data_dir} holds neither type_inventory nor fleet_records"
    )


def flag_excluded(inventory: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Add ``is_excluded`` by case-insensitive match on the exclusions' ``aircraft_type`` (first column if absent)."""
    exclusion_column = named(
        first_existing_column(exclusions, ["aircraft_type"]) or exclusions.columns[0]
    )
    excluded_codes = exclusions.select(
        F.upper(strip(exclusion_column)).alias("excluded_code")
    ).distinct()
    joined = inventory.join(
        excluded_codes, F.upper("aircraft_type") == F.col("excluded_code"), "left"
    )
    return joined.withColumn("is_excluded", F.col("excluded_code").isNotNull()).drop(
        "excluded_code"
    )


def drop_excluded(inventory: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Filter out the types flagged by :func:`flag_excluded`."""
    return (
        flag_excluded(inventory, exclusions)
        .filter(~F.col("is_excluded"))
        .drop("is_excluded")
    )


def list_unnamed_models(models: DataFrame) -> DataFrame:
    """Return the catalogue's types with a blank model name, with ``line_no`` assigned in ascending type order."""
    require_columns(models, ["aircraft_type", "model_name"], "The model table")
    return with_global_row_number(
        models.filter(~has_text("model_name")).select("aircraft_type"),
        ["aircraft_type"],
        "line_no",
    )


def type_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the fleet's rows per aircraft type and export the list, most frequent type first."""
    inventory = count_types(read_table(spark, data_dir, "fleet_records"))
    return Workspace(spark, out_dir).publish(
        "type_inventory", inventory, order_by_count_desc("aircraft_type")
    )


def types_to_resolve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the fleet's non-excluded types, ranked in ``work_order`` by descending row count."""
    inventory = count_types(read_table(spark, data_dir, "fleet_records"))
    flagged = flag_excluded(
        inventory, read_optional_table(spark, data_dir, "type_exclusions")
    )
    observation = Observation()
    flagged = flagged.observe(
        observation,
        F.count("*").alias("types"),
        F.count_if("is_excluded").alias("removed"),
    )
    included = checkpoint(flagged.filter(~F.col("is_excluded")).drop("is_excluded"))
    Workspace(spark, out_dir).report("types_to_resolve", observation.get)
    return with_global_row_number(
        included, order_by_count_desc("aircraft_type"), "work_order"
    )


def models_missing_name(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the catalogue's types without a model name, and export them as CSV and as plain text."""
    unnamed = list_unnamed_models(read_table(spark, data_dir, "aircraft_models"))
    codes = unnamed.select("aircraft_type")
    workspace = Workspace(spark, out_dir)
    run_concurrently(
        spark,
        lambda: workspace.export_csv("models_missing_name", codes),
        lambda: workspace.export_lines("models_missing_name", codes),
    )
    return unnamed
