"""Query and publish the analysis views of fleet modernity by airline, region, category and OEM."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailfin.analytics.view_definitions import VIEWS, Year, query_dataframe
from tailfin.functions.numbers import fill_zero
from tailfin.operators.columns import (
    first_existing_column,
    require_columns,
    with_missing_columns,
)
from tailfin.operators.ranking import top_rows
from tailfin.schemas import SCHEMAS
from tailfin.settings import REPORTING_YEAR
from tailfin.sources.tables import read_table

FLEET_VIEW = "v_fleet_records"


def evaluate_view(
    fleet_df: DataFrame, view_name: str, current_year: Year = REPORTING_YEAR
) -> DataFrame:
    """Run the named view's query against a fleet DataFrame."""
    return query_dataframe(
        _add_missing_columns(fleet_df),
        partial(VIEWS[view_name], current_year=current_year),
    )


def publish_views(
    spark: SparkSession,
    table_name: str,
    current_year: Year = REPORTING_YEAR,
    temporary: bool = True,
) -> None:
    """Create or replace all views over the named fleet table; they reflect its current rows.

    If ``temporary`` is false, the views are persisted in the catalog and require a catalog table.
    """
    view_type = "TEMPORARY VIEW" if temporary else "VIEW"
    for view_name, build_query in VIEWS.items():
        spark.sql(
            f"CREATE OR REPLACE {view_type} {view_name} AS {build_query(table_name, current_year)}"
        )


def publish_fleet(fleet_df: DataFrame, current_year: Year = REPORTING_YEAR) -> None:
    """Register a fleet DataFrame as the temporary view :data:`FLEET_VIEW` and publish the analysis views over it."""
    _add_missing_columns(fleet_df).createOrReplaceTempView(FLEET_VIEW)
    publish_views(fleet_df.sparkSession, FLEET_VIEW, current_year)


def describe_views(spark: SparkSession) -> DataFrame:
    """Read each published view by name and return its row count and total aircraft count."""

    def summarize_view(view_name: str) -> DataFrame:
        view_df = spark.table(view_name)
        aircraft_count = first_existing_column(
            view_df, ["aircraft_count_total", "aircraft_count"]
        ) or F.lit(1)
        return view_df.agg(
            F.lit(view_name).alias("view_name"),
            F.count("*").alias("n_rows"),
            fill_zero(F.sum(aircraft_count)).alias("n_aircraft"),
        )

    return reduce(DataFrame.union, map(summarize_view, VIEWS))


def _add_missing_columns(fleet_df: DataFrame) -> DataFrame:
    require_columns(
        fleet_df, ["id", "airline_name", "country", "region", "entry_year"], "The fleet"
    )
    return with_missing_columns(fleet_df, SCHEMAS["fleet_records"])


def _read_view(
    spark: SparkSession, data_dir: str, view_name: str, current_year: Year
) -> DataFrame:
    return evaluate_view(
        read_table(spark, data_dir, "fleet_records"), view_name, current_year
    )


def fleet_base(
    spark: SparkSession, data_dir: str, current_year: Year = REPORTING_YEAR
) -> DataFrame:
    """Return every aircraft, with entry years before 1900 or after the current year set to null."""
    return _read_view(spark, data_dir, "v_fleet_base", current_year)


def fleet_base_estimated(
    spark: SparkSession, data_dir: str, current_year: Year = REPORTING_YEAR
) -> DataFrame:
    """Return each aircraft's actual entry year, its model family estimate, and the first non-null of the two."""
    return _read_view(spark, data_dir, "v_fleet_base_estimated", current_year)


def modernity_by_airline(
    spark: SparkSession, data_dir: str, current_year: Year = REPORTING_YEAR
) -> DataFrame:
    """Compare fleet modernity by airline, region and country, ignoring case and accents (valid years only)."""
    return _read_view(spark, data_dir, "v_modernity_by_airline", current_year)


def modernity_by_region(
    spark: SparkSession, data_dir: str, current_year: Year = REPORTING_YEAR
) -> DataFrame:
    """Compare regions by fleet size, mean entry year and share of modern aircraft."""
    return _read_view(spark, data_dir, "v_modernity_by_region", current_year)


def modernity_by_category(
    spark: SparkSession, data_dir: str, current_year: Year = REPORTING_YEAR
) -> DataFrame:
    """Compare helicopters, military aircraft, jets, turboprops and general aviation by modernity."""
    return _read_view(spark, data_dir, "v_modernity_by_aircraft_category", current_year)


def modernity_by_oem(
    spark: SparkSession, data_dir: str, current_year: Year = REPORTING_YEAR
) -> DataFrame:
    """Compare the five major commercial OEMs, using estimated entry years where actual ones are missing."""
    return _read_view(spark, data_dir, "v_modernity_by_oem_commercial", current_year)


def modernity_score_by_airline(
    spark: SparkSession, data_dir: str, current_year: Year = REPORTING_YEAR
) -> DataFrame:
    """Compute a modernity score (0 to 150) for each airline fleet of at least ten aircraft with a valid entry year."""
    return _read_view(spark, data_dir, "v_modernity_score_by_airline", current_year)


def top_scored_airlines(
    spark: SparkSession, data_dir: str, n: int = 20, current_year: Year = REPORTING_YEAR
) -> DataFrame:
    """Return the top ``n`` airline fleets by modernity score."""
    sort_order = [
        F.desc("modernity_score"),
        *map(F.asc_nulls_last, ["airline_name", "region", "country"]),
    ]
    return top_rows(
        modernity_score_by_airline(spark, data_dir, current_year), sort_order, n
    )


def view_suite_publish(
    spark: SparkSession, data_dir: str, current_year: Year = REPORTING_YEAR
) -> DataFrame:
    """Publish the seven views for analysts to query by name, and return their row and aircraft counts."""
    publish_fleet(read_table(spark, data_dir, "fleet_records"), current_year)
    return describe_views(spark)


def query_views(
    spark: SparkSession, data_dir: str, sql: str, current_year: Year = REPORTING_YEAR
) -> DataFrame:
    """Publish the seven views over the fleet in ``data_dir`` and run a SQL query against them."""
    publish_fleet(read_table(spark, data_dir, "fleet_records"), current_year)
    return spark.sql(sql)
