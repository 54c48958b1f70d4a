"""Streaming jobs over fleet records: regional metrics and airline scores, updated from running aggregates."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailfin.analytics.features import (
    KEPT,
    derive_features,
    fleet_aggregates,
    score_airlines,
    assign_filter_stages,
)
from tailfin.analytics.view_definitions import (
    Year,
    region_figures,
    query_dataframe,
    aggregate_by_raw_label_sql,
)
from tailfin.settings import REPORTING_YEAR
from tailfin.sources.stored import make_upsert_merge
from tailfin.sources.workspace import Workspace
from tailfin.streaming.feeds import LARGE_STATE_CONF, Feed


def compute_running_airline_counts(fleet_df: DataFrame) -> DataFrame:
    """Return a stream of running aggregates for the airlines updated in each micro-batch.

    Diversity is an exact distinct count that needs no per-airline set in state: the first occurrence of each
    (airline, aircraft type) pair is unioned into the stream as an extra row, and those rows are counted.
    """
    aircraft_df = assign_filter_stages(fleet_df).filter(F.col("stage_no") == KEPT)
    pairs_df = aircraft_df.select("airline_name", "kind").dropna()
    distinct_pairs_df = pairs_df.mapInArrow(
        _deduplicate_within_batches, pairs_df.schema
    ).dropDuplicates()
    return (
        aircraft_df.drop("kind")
        .unionByName(distinct_pairs_df, allowMissingColumns=True)
        .groupBy("airline_name")
        .agg(*fleet_aggregates(), F.count("kind").alias("diversity_score"))
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle, since streaming ``dropDuplicates`` has no map-side step."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def stream_modernity_by_region(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    current_year: Year = REPORTING_YEAR,
) -> DataFrame:
    """Incrementally update the regional modernity metrics as fleet records are loaded."""
    feed = Feed(Workspace(spark, out_dir), "live_modernity_by_region")
    fleet_df = feed.arrivals(data_dir, "fleet_records", ["id", "region", "entry_year"])
    aggregates_df = query_dataframe(
        fleet_df,
        lambda table: aggregate_by_raw_label_sql(table, ["region"], current_year),
    )
    return feed.store_totals(
        aggregates_df,
        finish=lambda totals_df: query_dataframe(totals_df, region_figures),
    )


def stream_airline_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the airline score table, upserting only the airlines that changed in each micro-batch."""
    feed = Feed(Workspace(spark, out_dir), "live_airline_scores")
    columns = ["id", "airline_name", "country", "region", "aircraft_type", "entry_year"]
    return feed.store_changes(
        compute_running_airline_counts(
            feed.arrivals(data_dir, "fleet_records", columns)
        ),
        per_batch=lambda batch_df: score_airlines(derive_features(batch_df)),
        merge=make_upsert_merge(["airline_name"]),
        conf=LARGE_STATE_CONF,
    )
