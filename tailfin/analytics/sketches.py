"""Approximate aggregations for fleets where exact distinct counts are too expensive.

Each task builds a bounded-size sketch per group, and only the sketches are shuffled. Theta
sketches are exact for small groups and are unaffected by row order or duplicate rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailfin.analytics.features import KEPT, assign_filter_stages
from tailfin.analytics.quality import has_plausible_year, fill_unknown
from tailfin.functions.numbers import fill_zero
from tailfin.functions.text import has_text, strip
from tailfin.sources.tables import read_table

# A sketch of size n retains 2**n hashes and is exact up to that cardinality. Above it, the standard
# error is 0.8% for regions and 1.6% for airlines, which are far more numerous.
_REGION_SKETCH_SIZE = 14
_AIRLINE_SKETCH_SIZE = 12
# With this many counters, the frequent-items sketch's error is below 0.1% of the total row count.
_MAX_TRACKED_ITEMS = 8192
# Minimum estimated share to report a type: safely includes all types above 1% and none below 0.5%.
_MIN_REPORTED_SHARE = 0.0075
# Low-cardinality grouping keys are salted into this many buckets and aggregated in two stages, so
# that no single task receives a sketch from every input partition.
_NUM_SALT_BUCKETS = 512

_DISTINCT_ESTIMATE_COLUMNS = {
    "airlines_estimate": "airline_name",
    "types_estimate": "aircraft_type",
    "registrations_estimate": "registration",
}


def estimate_diversity(fleet_df: DataFrame) -> DataFrame:
    """Return each airline's fleet size and approximate distinct type count, after applying the feature filters."""
    diversity = F.theta_sketch_estimate(_distinct_sketch("kind", _AIRLINE_SKETCH_SIZE))
    return (
        assign_filter_stages(fleet_df, order=())
        .filter(F.col("stage_no") == KEPT)
        .groupBy("airline_name")
        .agg(F.count("*").alias("fleet_size"), diversity.alias("diversity_estimate"))
    )


def estimate_distinct_counts(fleet_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct airlines, types and registrations per region and overall, in one scan."""
    sketches = [
        _distinct_sketch(column, _REGION_SKETCH_SIZE).alias(name)
        for name, column in _DISTINCT_ESTIMATE_COLUMNS.items()
    ]
    salted_groups = fleet_df.withColumn("lane", _salt_bucket()).groupBy(
        fill_unknown("region"), "lane"
    )
    partial_df = salted_groups.agg(F.count("*").alias("n_rows"), *sketches)
    final_aggs = [
        fill_zero(F.sum("n_rows")).alias("n_rows"),
        *[
            F.theta_sketch_estimate(F.theta_union_agg(name, _REGION_SKETCH_SIZE)).alias(
                name
            )
            for name in _DISTINCT_ESTIMATE_COLUMNS
        ],
    ]
    regional_df = partial_df.groupBy(F.lit("region").alias("scope"), "region").agg(
        *final_aggs
    )
    overall_df = partial_df.agg(
        F.lit("all").alias("scope"),
        F.lit(None).cast("string").alias("region"),
        *final_aggs,
    )
    return regional_df.union(overall_df)


def estimate_top_types_missing_year(fleet_df: DataFrame) -> DataFrame:
    """Estimate row counts for types that account for about 1% or more of the rows without a plausible year."""
    sketch = F.expr(f"approx_top_k_accumulate(aircraft_type, {_MAX_TRACKED_ITEMS})")
    frequent_items = F.expr(
        f"approx_top_k_estimate(sketch, {int(2 / _MIN_REPORTED_SHARE)})"
    )
    return (
        fleet_df.filter(~has_plausible_year() & has_text("aircraft_type"))
        .select(
            strip("aircraft_type").alias("aircraft_type"), _salt_bucket().alias("lane")
        )
        .groupBy("lane")
        .agg(F.count("*").alias("n_rows"), sketch.alias("sketch"))
        # Group by a constant so that empty input yields no rows; Spark cannot combine zero sketches.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("n_rows").alias("total"),
            F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_ITEMS})").alias(
                "sketch"
            ),
        )
        .select(
            "total", F.inline(frequent_items).alias("aircraft_type", "rows_estimate")
        )
        .filter(F.col("rows_estimate") >= _MIN_REPORTED_SHARE * F.col("total"))
        .drop("total")
    )


def _distinct_sketch(column: str, lg_nom_entries: int) -> Column:
    """Aggregate a column's distinct non-null values into a mergeable theta sketch."""
    # Sketches ignore empty strings, so hash the values first to make sure they are counted.
    return F.theta_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), lg_nom_entries
    )


def _salt_bucket() -> Column:
    return F.spark_partition_id() % _NUM_SALT_BUCKETS


def approx_airline_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each airline's number of distinct aircraft types."""
    return estimate_diversity(read_table(spark, data_dir, "fleet_records"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct airlines, types and registrations per region and overall."""
    return estimate_distinct_counts(read_table(spark, data_dir, "fleet_records"))


def approx_frequent_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the aircraft types with the most missing entry years, without an exact count per type."""
    return estimate_top_types_missing_year(read_table(spark, data_dir, "fleet_records"))
