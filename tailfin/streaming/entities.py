"""Streaming ingestion of knowledge-base responses."""

from pyspark.sql import DataFrame, SparkSession

from tailfin.catalogue.responses import LOG_ORDER, parse_entities
from tailfin.operators.dedupe import keep_last
from tailfin.sources.workspace import Workspace
from tailfin.streaming.feeds import Feed


def _get_latest_entities(entities: DataFrame) -> DataFrame:
    return keep_last(entities, ["entity_id"], LOG_ORDER)


def stream_entity_years(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert entry years from entity documents, keeping the latest fetch per entity regardless of arrival order."""
    feed = Feed(Workspace(spark, out_dir), "live_entity_years")
    entities = parse_entities(feed.arrivals(data_dir, "lookup_responses"))
    return feed.store_changes(
        entities, per_batch=_get_latest_entities, merge=_get_latest_entities
    ).drop("fetched_at")
