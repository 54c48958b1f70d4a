"""Per-airline features (size, age, diversity, modernity) and the score table derived from them."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tailfin.functions.numbers import clamp_to_unit, fill_zero, sum_if
from tailfin.functions.text import has_text, strip
from tailfin.operators.columns import as_number, first_existing_column, require_columns
from tailfin.session import Store, checkpoint
from tailfin.settings import MIN_FLEET_SIZE, MODERN_YEAR_THRESHOLDS
from tailfin.sources.tables import read_table
from tailfin.sources.workspace import Workspace

# Filters from the fleet to the score table, in order; each applies to the output of the previous one.
FILTER_STAGES = ("all", "has_year", "has_geography", "has_airline", "min_fleet")
_READ, _DATED, _PLACED, KEPT = 1, 2, 3, 4

_SUM_COLUMNS = (
    "fleet_size",
    "year_sum",
    *(f"modern_count_{year}" for year in MODERN_YEAR_THRESHOLDS),
)


def assign_filter_stages(fleet: DataFrame, order: Sequence[str] = ("id",)) -> DataFrame:
    """Select each aircraft's feature inputs and set ``stage_no`` to the last of :data:`FILTER_STAGES` it passes.

    ``airline_name`` and ``kind`` (used to measure diversity) are null unless the stage is :data:`KEPT`.
    ``home`` is a struct of the ``order`` columns, country and region, so its minimum comes from the first row.
    """
    require_columns(
        fleet, ["airline_name", "country", "region", "entry_year", *order], "The fleet"
    )
    fleet = fleet.withColumn("entry_year", as_number(fleet, "entry_year"))
    type_col = first_existing_column(fleet, ["aircraft_type", "model_key"])
    is_valid = F.col("stage_no") == KEPT
    sort_keys = [
        F.col(name).alias(f"order_{index}") for index, name in enumerate(order)
    ]
    return fleet.withColumn("stage_no", _last_passed_stage()).select(
        "stage_no",
        F.when(is_valid, strip("airline_name")).alias("airline_name"),
        F.when(is_valid, F.col(type_col) if type_col else None)
        .cast("string")
        .alias("kind"),
        F.struct(*sort_keys, "country", "region").alias("home"),
        "entry_year",
    )


def fleet_aggregates() -> list[Column]:
    """Return the aggregates over :func:`assign_filter_stages` output for all features except ``diversity_score``."""
    return [F.min("home").alias("home"), *_year_aggregates()]


def derive_features(aggregates: DataFrame) -> DataFrame:
    """Derive features from one row of :func:`fleet_aggregates` and ``diversity_score`` per airline."""
    fleet_size = F.col("fleet_size")
    modern_counts = {
        year: F.col(f"modern_count_{year}") for year in MODERN_YEAR_THRESHOLDS
    }
    return aggregates.select(
        "airline_name",
        strip("home.country").alias("country"),
        strip("home.region").alias("region"),
        (F.col("year_sum") / fleet_size).alias("avg_entry_year"),
        *modern_counts.values(),
        "diversity_score",
        fleet_size,
        *[
            (100 * count / fleet_size).alias(f"pct_modern_{year}")
            for year, count in modern_counts.items()
        ],
        (modern_counts[max(modern_counts)] / fleet_size).alias("modernity_index"),
    )


def aggregate_by_airline(fleet: DataFrame, order: Sequence[str] = ("id",)) -> DataFrame:
    """Compute the fleet aggregates, ``diversity_score`` and ``n_rows`` per airline, and per stage for dropped rows.

    Rows are pre-aggregated by airline, type and location. This mitigates skew from very large airlines and leaves
    only numeric aggregates, so Spark uses hash aggregation instead of sorting the fleet.
    """
    staged = assign_filter_stages(fleet, order).select("*", "home.*")
    first_sort_key, *other_fields = staged.schema["home"].dataType.names
    pre_aggregated = staged.groupBy(
        "airline_name", "kind", "stage_no", *other_fields
    ).agg(
        F.min(first_sort_key).alias(first_sort_key),
        *_year_aggregates(),
        F.count("*").alias("n_rows"),
    )
    return pre_aggregated.groupBy("airline_name", "stage_no").agg(
        F.min(F.struct(first_sort_key, *other_fields)).alias("home"),
        *[F.sum(name).alias(name) for name in (*_SUM_COLUMNS, "n_rows")],
        F.count_distinct("kind").alias("diversity_score"),
    )


def build_features(
    fleet: DataFrame,
    workspace: Workspace,
    order: Sequence[str] = ("id",),
    store: Store = checkpoint,
) -> DataFrame:
    """Materialize one feature row per airline with ``store`` and report dropped aircraft counts by reason."""
    metric_names = {
        _READ: "dropped_no_year",
        _DATED: "dropped_no_geography",
        _PLACED: "dropped_no_airline",
        KEPT: "rows_kept",
    }
    stage_no = F.col("stage_no")
    observation = Observation()
    per_airline = aggregate_by_airline(fleet, order).observe(
        observation,
        *[
            sum_if(stage_no == stage, "n_rows").alias(name)
            for stage, name in metric_names.items()
        ],
    )
    features = store(derive_features(per_airline.filter(stage_no == KEPT)))
    workspace.report("airline_features", observation.get)
    return features


def score_airlines(features: DataFrame, min_fleet: int = MIN_FLEET_SIZE) -> DataFrame:
    """Keep airlines with at least ``min_fleet`` aircraft and clamp their modernity index to [0, 1]."""
    require_columns(features, ["fleet_size", "modernity_index"], "The feature table")
    clamped_index = clamp_to_unit(as_number(features, "modernity_index"))
    return features.filter(as_number(features, "fleet_size") >= min_fleet).withColumn(
        "modernity_index", clamped_index
    )


def build_scores(
    features: DataFrame,
    workspace: Workspace,
    min_fleet: int = MIN_FLEET_SIZE,
    store: Store = checkpoint,
) -> DataFrame:
    """Materialize the score table with ``store`` and report row counts before and after the fleet size filter."""
    input_metrics = Observation()
    output_metrics = Observation()
    scores = score_airlines(
        features.observe(input_metrics, F.count("*").alias("rows_before")), min_fleet
    )
    scores = store(scores.observe(output_metrics, F.count("*").alias("rows_after")))
    workspace.report(
        "airline_scores",
        {"min_fleet": min_fleet, **input_metrics.get, **output_metrics.get},
    )
    return scores


def count_remaining_by_stage(
    fleet: DataFrame, min_fleet: int = MIN_FLEET_SIZE
) -> DataFrame:
    """Count the aircraft and airlines remaining after each of :data:`FILTER_STAGES`, one row per stage."""
    require_columns(
        fleet, ["airline_name", "country", "region", "entry_year"], "The fleet"
    )
    airline = F.when(has_text("airline_name"), strip("airline_name")).alias("airline")
    remaining_counts = [
        F.count_if(F.col("stage_no") >= stage)
        for stage in (_READ, _DATED, _PLACED, KEPT)
    ]
    remaining_counts.append(
        F.when(remaining_counts[-1] >= min_fleet, remaining_counts[-1]).otherwise(0)
    )
    per_airline = (
        fleet.select(airline, _last_passed_stage().alias("stage_no"))
        .groupBy("airline")
        .agg(
            *[
                count.alias(stage)
                for count, stage in zip(remaining_counts, FILTER_STAGES)
            ]
        )
    )
    stage_structs = [
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            fill_zero(F.sum(stage)).alias("n_rows"),
            F.count(F.when(F.col(stage) > 0, F.col("airline"))).alias("n_airlines"),
        )
        for stage_no, stage in enumerate(FILTER_STAGES, start=1)
    ]
    return per_airline.agg(F.array(*stage_structs).alias("stages")).select(
        F.inline("stages")
    )


def _year_aggregates() -> list[Column]:
    year = F.col("entry_year")
    sums = [
        F.count(year),
        F.sum(year),
        *[F.count_if(year >= min_year) for min_year in MODERN_YEAR_THRESHOLDS],
    ]
    return [total.alias(name) for total, name in zip(sums, _SUM_COLUMNS)]


def _last_passed_stage() -> Column:
    return (
        F.when(F.col("entry_year").isNull(), _READ)
        .when(~(has_text("country") & has_text("region")), _DATED)
        .when(~has_text("airline_name"), _PLACED)
        .otherwise(KEPT)
    )


def airline_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and export one row of size, age, diversity and modernity features per airline."""
    fleet = read_table(spark, data_dir, "fleet_records")
    workspace = Workspace(spark, out_dir)
    return build_features(
        fleet, workspace, store=partial(workspace.publish, "airline_features")
    )


def airline_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_fleet: int = MIN_FLEET_SIZE,
) -> DataFrame:
    """Build and export the score table from airline profiles, dropping small fleets and clamping the index."""
    profiles = read_table(spark, data_dir, "airline_profiles").drop("cluster_label")
    workspace = Workspace(spark, out_dir)
    return build_scores(
        profiles,
        workspace,
        min_fleet,
        store=partial(workspace.publish, "airline_scores"),
    )


def feature_filter_counts(
    spark: SparkSession, data_dir: str, min_fleet: int = MIN_FLEET_SIZE
) -> DataFrame:
    """Count the aircraft and airlines remaining after each filter used to build the score table."""
    return count_remaining_by_stage(
        read_table(spark, data_dir, "fleet_records"), min_fleet
    )
