"""Datasets for the airline dashboard, filtered by region and minimum fleet size."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailfin.analytics.features import score_airlines
from tailfin.functions.numbers import clamp_to_unit, fill_zero
from tailfin.ml.pca import Projection
from tailfin.ml.points import FEATURES, feature_values, fit_moments
from tailfin.operators.columns import select_existing_columns
from tailfin.operators.ranking import with_global_row_number
from tailfin.session import checkpoint, run_concurrently
from tailfin.settings import MIN_FLEET_SIZE
from tailfin.sources.tables import read_table
from tailfin.sources.workspace import Workspace

# Inclusive bounds of the minimum fleet size slider.
MIN_FLEET_SLIDER_RANGE = (MIN_FLEET_SIZE, 200)

# Region filter; None selects all regions.
Regions = Sequence[str] | None

_AIRLINE_LIST_COLUMNS = (
    "airline_name",
    "region",
    "fleet_size",
    "modernity_index",
    "new_gen_share",
    "cluster_label",
)
_SUM_COLUMNS = ("n_airlines", "index_sum", "size_sum")


def filter_airlines(
    profiles: DataFrame, regions: Regions = None, min_fleet: int = MIN_FLEET_SIZE
) -> DataFrame:
    """Return the scored airlines that match the region and minimum fleet size filters."""
    region_filter = (
        F.col("region").isNotNull()
        if regions is None
        else F.col("region").isin(list(regions))
    )
    return score_airlines(profiles, min_fleet).filter(region_filter)


def compute_kpis(airlines: DataFrame) -> DataFrame:
    """Return one row with the airline count, mean modernity index, mean fleet size and most modern airline."""
    return airlines.agg(*_kpi_aggregates()).select(*_kpi_columns())


def compute_kpi_grid(profiles: DataFrame) -> DataFrame:
    """Return the :func:`compute_kpis` metrics for every region and minimum fleet size threshold on the slider.

    Each airline is aggregated once, in the bucket of the highest threshold it meets. Running totals
    over each region's fixed number of thresholds then give the metrics for all lower thresholds.
    """
    slider_min, slider_max = MIN_FLEET_SLIDER_RANGE
    size_bucket = F.least(
        F.greatest("fleet_size", F.lit(slider_min - 1)), F.lit(slider_max)
    ).cast("int")
    bucket_totals = (
        profiles.dropna(subset="region")
        .withColumn("modernity_index", clamp_to_unit("modernity_index"))
        .groupBy("region", size_bucket.alias("min_fleet"))
        .agg(*_kpi_aggregates())
    )
    thresholds = F.explode(F.sequence(F.lit(slider_min), F.lit(slider_max))).alias(
        "min_fleet"
    )
    grid = (
        bucket_totals.groupBy("region")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("min_fleet", F.struct(*_SUM_COLUMNS, "top")))
            ).alias("steps")
        )
        .select("region", "steps", thresholds)
        .select(
            "region", "min_fleet", F.try_element_at("steps", "min_fleet").alias("step")
        )
    )
    cumulative_window = Window.partitionBy("region").orderBy(F.desc("min_fleet"))
    running_sums = [
        F.sum(f"step.{name}").over(cumulative_window).alias(name)
        for name in _SUM_COLUMNS
    ]
    totals = grid.select(
        "region",
        "min_fleet",
        *running_sums,
        F.min("step.top").over(cumulative_window).alias("top"),
    )
    return totals.select("region", "min_fleet", *_kpi_columns())


def rank_regions(airlines: DataFrame) -> DataFrame:
    """Rank regions by ascending mean modernity index, with the rank in ``place``."""
    mean_index = F.avg("modernity_index").alias("mean_index")
    region_stats = airlines.groupBy("region").agg(
        F.count("*").alias("n_airlines"), mean_index
    )
    # Round so that floating-point summation order does not affect how equal means are ranked.
    ranked = with_global_row_number(
        region_stats, [F.round("mean_index", 9), "region"], "place"
    )
    return ranked.select(
        "region", F.col("place").cast("int"), "n_airlines", "mean_index"
    )


def list_airlines(airlines: DataFrame) -> DataFrame:
    """Rank airlines by descending modernity index, with the rank in ``place``."""
    projected = select_existing_columns(
        airlines, ["profile_id", *_AIRLINE_LIST_COLUMNS]
    )
    ranked = with_global_row_number(
        projected, [F.desc("modernity_index"), "profile_id"], "place"
    )
    return select_existing_columns(
        ranked, ["profile_id", "place", *_AIRLINE_LIST_COLUMNS]
    )


def describe_segments(scored: DataFrame) -> DataFrame:
    """Return each cluster's size and feature means, ignoring unassigned and excluded airlines."""
    means = [
        F.avg(value).alias(f"mean_{name}")
        for name, value in zip(FEATURES, feature_values(scored))
    ]
    clustered = scored.filter(F.col("cluster_label") >= 0)
    return clustered.groupBy("cluster_label").agg(
        F.count("*").alias("n_airlines"), *means
    )


def select_pca_points(projected: DataFrame) -> DataFrame:
    """Select the cluster map points (``pca_1``, ``pca_2``), ignoring unassigned and excluded airlines."""
    clustered = projected.filter(F.col("cluster_label") >= 0)
    return clustered.select(
        "profile_id", "airline_name", "fleet_size", "cluster_label", "pca_1", "pca_2"
    )


def export_dashboard(
    clustered: DataFrame,
    workspace: Workspace,
    regions: Regions = None,
    min_fleet: int = MIN_FLEET_SIZE,
) -> DataFrame:
    """Export all dashboard tables for a pipeline run's clustered airlines and return the cluster profiles."""
    # Airline names are unique within a run, so the name serves as the tie-breaking id.
    profiles = clustered.withColumns(
        {"profile_id": F.col("airline_name"), "cluster_label": F.col("cluster")}
    )
    filtered = filter_airlines(profiles, regions, min_fleet)
    cluster_stats = checkpoint(describe_segments(profiles))
    exports = {
        "dashboard_kpis": (compute_kpis(filtered), []),
        "dashboard_kpi_grid": (compute_kpi_grid(profiles), ["region", "min_fleet"]),
        "dashboard_region_ranking": (rank_regions(filtered), ["place"]),
        "dashboard_airline_list": (
            list_airlines(filtered).drop("profile_id"),
            ["place"],
        ),
        "dashboard_cluster_map": (select_pca_points(filtered).drop("profile_id"), []),
        "cluster_profiles": (cluster_stats, ["cluster_label"]),
    }
    run_concurrently(
        workspace.spark,
        *[
            partial(workspace.export_csv, name, *export_args)
            for name, export_args in exports.items()
        ],
    )
    return cluster_stats


def _kpi_aggregates() -> list[Column]:
    sums = [F.count("*"), F.sum("modernity_index"), F.sum("fleet_size")]
    sort_key = (-F.col("modernity_index")).alias("rank")
    most_modern = F.min(
        F.struct(sort_key, "profile_id", "airline_name", "modernity_index")
    )
    return [
        *[total.alias(name) for total, name in zip(sums, _SUM_COLUMNS)],
        most_modern.alias("top"),
    ]


def _kpi_columns() -> list[Column]:
    return [
        fill_zero("n_airlines").alias("n_airlines"),
        F.try_divide("index_sum", "n_airlines").alias("mean_index"),
        fill_zero(F.floor(F.try_divide("size_sum", "n_airlines"))).alias(
            "mean_fleet_size"
        ),
        F.col("top.airline_name").alias("top_airline"),
        F.col("top.modernity_index").alias("top_index"),
    ]


def _read_filtered_airlines(
    spark: SparkSession, data_dir: str, regions: Regions, min_fleet: int
) -> DataFrame:
    return filter_airlines(
        read_table(spark, data_dir, "airline_profiles"), regions, min_fleet
    )


def dashboard_kpis(
    spark: SparkSession,
    data_dir: str,
    regions: Regions = None,
    min_fleet: int = MIN_FLEET_SIZE,
) -> DataFrame:
    """Compute the KPIs for the selected airlines."""
    return compute_kpis(_read_filtered_airlines(spark, data_dir, regions, min_fleet))


def dashboard_kpi_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the KPIs for every region and every value of the minimum fleet size slider."""
    return compute_kpi_grid(read_table(spark, data_dir, "airline_profiles"))


def dashboard_region_ranking(
    spark: SparkSession,
    data_dir: str,
    regions: Regions = None,
    min_fleet: int = MIN_FLEET_SIZE,
) -> DataFrame:
    """Rank regions by the mean modernity index of their selected airlines."""
    return rank_regions(_read_filtered_airlines(spark, data_dir, regions, min_fleet))


def dashboard_airline_list(
    spark: SparkSession,
    data_dir: str,
    regions: Regions = None,
    min_fleet: int = MIN_FLEET_SIZE,
) -> DataFrame:
    """List all selected airlines, ranked by descending modernity index."""
    return list_airlines(_read_filtered_airlines(spark, data_dir, regions, min_fleet))


def dashboard_cluster_map(
    spark: SparkSession,
    data_dir: str,
    regions: Regions = None,
    min_fleet: int = MIN_FLEET_SIZE,
) -> DataFrame:
    """Project the selected, clustered airlines onto the first two principal components.

    PCA is fitted on all scored airlines, so the coordinates do not change with the filters.
    """
    scored = score_airlines(read_table(spark, data_dir, "airline_profiles"))
    moments = fit_moments(scored)
    scaled = moments.scaler.transform(filter_airlines(scored, regions, min_fleet))
    return select_pca_points(Projection.fit(moments).transform(scaled))


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means of the four features for each airline cluster."""
    return describe_segments(
        score_airlines(read_table(spark, data_dir, "airline_profiles"))
    )
