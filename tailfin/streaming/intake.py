"""Streaming jobs over raw scraped rows: fleet cleaning, enrichment and daily data quality metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailfin.fleet.cleaning import drop_repeats, get_valid_rows
from tailfin.fleet.enrichment import Enricher
from tailfin.functions.text import has_value
from tailfin.sources.tables import read_tables
from tailfin.sources.workspace import Workspace
from tailfin.streaming.feeds import Feed

# Columns of the raw fleet table read by the cleaning step and the daily monitor, respectively.
_CLEANING_COLUMNS = (
    "row_id",
    "carrier",
    "country_name",
    "aircraft_model",
    "tail_number",
    "serial_number",
    "nb_aircraft",
)
_MONITORED_COLUMNS = (
    "carrier",
    "country_name",
    "aircraft_model",
    "tail_number",
    "scraped_at",
)


def count_intake(raw_df: DataFrame) -> DataFrame:
    """Count total, invalid, and valid but incomplete rows per UTC day of ``scraped_at``."""
    # Derive the date from epoch seconds so it does not depend on the session time zone.
    epoch_seconds = F.unix_seconds("scraped_at")
    utc_date = F.date_from_unix_date(F.floor(epoch_seconds / 86_400).cast("int"))
    is_valid = has_value("carrier") & has_value("aircraft_model")
    return raw_df.groupBy(utc_date.alias("scrape_day")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(~is_valid).alias("n_unusable"),
        F.count_if(is_valid & ~has_value("tail_number")).alias("n_no_registration"),
        F.count_if(is_valid & ~has_value("country_name")).alias("n_no_country"),
    )


def stream_fleet_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the clean fleet table; a late row replaces a duplicate that has a higher ``row_id``."""
    feed = Feed(Workspace(spark, out_dir), "live_fleet_clean")
    valid_df = get_valid_rows(feed.arrivals(data_dir, "fleet_raw", _CLEANING_COLUMNS))
    return feed.store_changes(valid_df, per_batch=drop_repeats, merge=drop_repeats)


def stream_fleet_enrich(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean each valid incoming row, add its model and region, and append it to the enriched table."""
    feed = Feed(Workspace(spark, out_dir), "live_fleet_enriched")
    models_df, regions_df = read_tables(
        spark, data_dir, "aircraft_models", "country_regions"
    )
    valid_df = get_valid_rows(feed.arrivals(data_dir, "fleet_raw", _CLEANING_COLUMNS))
    return feed.store_changes(valid_df, per_batch=Enricher(models_df, regions_df))


def stream_intake_by_day(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain counts of total, invalid and incomplete rows per scrape day."""
    feed = Feed(Workspace(spark, out_dir), "live_intake_by_day")
    return feed.store_totals(
        count_intake(feed.arrivals(data_dir, "fleet_raw", _MONITORED_COLUMNS))
    )
