"""Data quality checks for missing years, airlines and regions in the consolidated fleet.

Values are compared without normalization so that misspellings remain visible.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailfin.functions.numbers import fill_zero, sum_if
from tailfin.operators.columns import require_columns
from tailfin.operators.ranking import order_by_count_desc, top_rows, value_counts
from tailfin.session import checkpoint, run_concurrently
from tailfin.settings import MIN_FLEET_SIZE, REPORTING_YEAR, UNKNOWN
from tailfin.sources.tables import read_table
from tailfin.sources.workspace import Workspace

PLAUSIBLE_YEAR_RANGE = (1950, REPORTING_YEAR)
# Year coverage is not meaningful for airlines with fewer rows than this.
MIN_AIRLINE_ROWS = 50
LARGEST_LISTED, WORST_LISTED = 10, 20

_DIMENSIONS = ("airline_name", "aircraft_type", "region")


def has_plausible_year() -> Column:
    """Return whether ``entry_year`` is within :data:`PLAUSIBLE_YEAR_RANGE`. A null year yields false, not null."""
    return F.col("entry_year").isNotNull() & F.col("entry_year").between(
        *PLAUSIBLE_YEAR_RANGE
    )


def fill_unknown(col_name: str) -> Column:
    """Replace nulls with ``Unknown``, preserving the column name."""
    return F.coalesce(col_name, F.lit(UNKNOWN)).alias(col_name)


def year_coverage(fleet: DataFrame, group_col: str) -> DataFrame:
    """Count all rows (``n_rows``) and rows with a plausible year (``with_year``) by ``group_col``."""
    return (
        require_columns(fleet, [group_col, "entry_year"], "The fleet")
        .groupBy(group_col)
        .agg(*_coverage_counts())
    )


def rank_lowest_coverage(
    coverage: DataFrame, group_col: str, min_rows: int = 1, n: int = WORST_LISTED
) -> DataFrame:
    """Return the ``n`` :func:`year_coverage` groups with the lowest coverage, larger groups first on ties."""
    coverage_ratios = coverage.filter(
        F.col(group_col).isNotNull() & (F.col("n_rows") >= min_rows)
    ).select(
        group_col,
        "n_rows",
        "with_year",
        (F.col("with_year") / F.col("n_rows")).alias("share_with_year"),
    )
    return top_rows(
        coverage_ratios, ["share_with_year", *order_by_count_desc(group_col)], n
    )


def run_quality_checks(fleet: DataFrame, workspace: Workspace) -> DataFrame:
    """Export the four detail reports and return the one-row overview, all from a single scan of the fleet."""
    require_columns(fleet, [*_DIMENSIONS, "entry_year"], "The fleet")
    plausible_year = F.when(has_plausible_year(), F.col("entry_year").cast("int"))
    aggregates = checkpoint(
        fleet.groupingSets(
            [[dimension] for dimension in _DIMENSIONS], *_DIMENSIONS
        ).agg(
            *[
                (F.grouping(dimension) == 0).alias(f"is_by_{dimension}")
                for dimension in _DIMENSIONS
            ],
            *_coverage_counts(),
            F.count("entry_year").alias("year_numeric"),
            F.min(plausible_year).alias("year_min"),
            F.max(plausible_year).alias("year_max"),
        )
    )
    by_airline, by_type, by_region = (
        aggregates.filter(f"is_by_{dimension}") for dimension in _DIMENSIONS
    )
    airline_counts = by_airline.groupBy(fill_unknown("airline_name")).agg(
        F.sum("n_rows").alias("n_rows")
    )
    region_counts = by_region.groupBy(fill_unknown("region")).agg(
        F.sum("n_rows").alias("n_rows")
    )
    rankings = {
        "top_airlines_by_volume": top_rows(
            airline_counts, order_by_count_desc("airline_name"), LARGEST_LISTED
        ),
        "year_coverage_by_type": rank_lowest_coverage(by_type, "aircraft_type"),
        "year_coverage_by_airline": rank_lowest_coverage(
            by_airline, "airline_name", MIN_AIRLINE_ROWS
        ),
    }
    run_concurrently(
        workspace.spark,
        partial(
            workspace.export_csv,
            "region_row_counts",
            region_counts,
            order_by_count_desc("region"),
        ),
        *[
            partial(workspace.export_csv, name, df, ["place"])
            for name, df in rankings.items()
        ],
    )
    return _build_overview(airline_counts, by_type, by_region)


def _coverage_counts() -> list[Column]:
    return [
        F.count("*").alias("n_rows"),
        F.count_if(has_plausible_year()).alias("with_year"),
    ]


def _build_overview(
    airline_counts: DataFrame, by_type: DataFrame, by_region: DataFrame
) -> DataFrame:
    """Union the three inputs and aggregate to one row. Each input's columns are null in rows from the others."""
    combined = (
        by_region.drop("aircraft_type")
        .unionByName(
            airline_counts.select(F.col("n_rows").alias("airline_rows")),
            allowMissingColumns=True,
        )
        .unionByName(
            by_type.select(
                "aircraft_type",
                (F.col("with_year") < F.col("n_rows")).alias("lacks_year"),
            ),
            allowMissingColumns=True,
        )
    )
    n_rows, n_numeric, n_plausible = (
        fill_zero(F.sum(name)) for name in ("n_rows", "year_numeric", "with_year")
    )
    return combined.agg(
        n_rows.alias("n_rows"),
        (n_rows - n_numeric).alias("year_null"),
        n_numeric.alias("year_numeric"),
        n_plausible.alias("year_plausible"),
        F.min("year_min").alias("year_min"),
        F.max("year_max").alias("year_max"),
        F.count("airline_rows").alias("n_airlines"),
        F.count_if(F.col("airline_rows") >= MIN_FLEET_SIZE).alias(
            "n_airlines_min_fleet"
        ),
        F.count("aircraft_type").alias("n_types"),
        F.count(F.when(F.col("lacks_year"), F.col("aircraft_type"))).alias(
            "n_types_lacking_year"
        ),
        F.try_divide(n_rows - n_numeric, n_rows).alias("share_year_null"),
        F.try_divide(n_plausible, n_rows).alias("share_year_plausible"),
        F.try_divide(sum_if(fill_unknown("region") == UNKNOWN, "n_rows"), n_rows).alias(
            "share_unknown_region"
        ),
    )


def quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check the completeness of the fleet's years, airlines, regions and types, and export the detail reports."""
    return run_quality_checks(
        read_table(spark, data_dir, "fleet_records"), Workspace(spark, out_dir)
    )


def year_coverage_by_type(
    spark: SparkSession, data_dir: str, n: int = WORST_LISTED
) -> DataFrame:
    """Rank the aircraft types with the lowest entry year coverage."""
    coverage = year_coverage(
        read_table(spark, data_dir, "fleet_records"), "aircraft_type"
    )
    return rank_lowest_coverage(coverage, "aircraft_type", n=n)


def year_coverage_by_airline(
    spark: SparkSession,
    data_dir: str,
    n: int = WORST_LISTED,
    min_rows: int = MIN_AIRLINE_ROWS,
) -> DataFrame:
    """Rank the airlines with the lowest entry year coverage among those with at least ``min_rows`` rows."""
    coverage = year_coverage(
        read_table(spark, data_dir, "fleet_records"), "airline_name"
    )
    return rank_lowest_coverage(coverage, "airline_name", min_rows, n)


def top_airlines_by_volume(
    spark: SparkSession, data_dir: str, n: int = LARGEST_LISTED
) -> DataFrame:
    """Rank the airlines with the most rows in the fleet."""
    counts = value_counts(
        read_table(spark, data_dir, "fleet_records"), fill_unknown("airline_name")
    )
    return top_rows(counts, order_by_count_desc("airline_name"), n)


def region_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fleet rows per region to expose missing and misspelt regions."""
    return value_counts(
        read_table(spark, data_dir, "fleet_records"), fill_unknown("region")
    )
