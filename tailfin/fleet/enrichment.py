"""Enrich aircraft with model metadata and a region, and find missing or duplicate region mappings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailfin.fleet.cleaning import (
    get_clean_fleet_countries,
    drop_repeats,
    get_valid_rows,
)
from tailfin.functions.numbers import fill_zero
from tailfin.functions.text import normalize_label
from tailfin.operators.columns import (
    first_existing_column,
    named,
    require_columns,
    with_missing_columns,
)
from tailfin.operators.joins import LookupTable
from tailfin.operators.ranking import order_by_count_desc, value_counts
from tailfin.schemas import SCHEMAS
from tailfin.session import run_concurrently
from tailfin.sources.tables import read_tables
from tailfin.sources.workspace import Workspace

ENRICHED_FLEET_TABLE = "fleet_enriched"

# Accepted names for the country column, in priority order.
COUNTRY_HEADERS = ("country", "pays", "Country", "COUNTRY")
MODEL_COLUMNS = ("model_name", "manufacturer", "entry_year")


class Enricher:
    """Joins fleets to the model and region lookup tables, prepared once for reuse across fleets or micro-batches."""

    def __init__(self, models: DataFrame, regions: DataFrame):
        require_columns(models, ["aircraft_type"], "The model table")
        models = with_missing_columns(models, SCHEMAS["aircraft_models"]).select(
            "aircraft_type", *MODEL_COLUMNS
        )
        self._models = LookupTable(models, "aircraft_type")
        self._regions = LookupTable(normalize_region_map(regions), "country")

    def __call__(
        self, fleet: DataFrame, key_profile: DataFrame | None = None
    ) -> DataFrame:
        require_columns(fleet, ["aircraft_type"], "The clean fleet")
        fleet = _normalize_country(fleet).drop(*MODEL_COLUMNS, "region")
        key_profile = fleet if key_profile is None else _normalize_country(key_profile)
        enriched = self._models.join(
            self._regions.join(fleet, key_profile), key_profile
        )
        return enriched.select(*map(named, fleet.columns), *MODEL_COLUMNS, "region")


def enrich_fleet(
    fleet: DataFrame,
    models: DataFrame,
    regions: DataFrame,
    key_profile: DataFrame | None = None,
) -> DataFrame:
    """Normalize the ``country`` column, then join ``region`` on country and :data:`MODEL_COLUMNS` on exact type.

    Unmatched rows are preserved; duplicate country mappings produce duplicate rows. ``key_profile``
    is a cheaper DataFrame with a similar join key distribution, used to detect hot keys.
    """
    return Enricher(models, regions)(fleet, key_profile)


def normalize_region_map(regions: DataFrame) -> DataFrame:
    """Drop region mappings with a null country and normalize the remaining country names."""
    require_columns(regions, ["country", "region"], "The region map")
    return regions.dropna(subset="country").select(
        normalize_label("country").alias("country"), "region"
    )


def count_missing_regions_by_country(enriched: DataFrame) -> DataFrame:
    """Count the enriched rows with a null region for each non-null country."""
    return value_counts(
        enriched.filter(F.col("region").isNull() & F.col("country").isNotNull()),
        "country",
    )


def find_unmapped_countries(fleet: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute :func:`count_missing_regions_by_country` from pre-aggregated counts, without enriching the fleet."""
    joined = _count_aircraft_by_country(fleet).join(
        normalize_region_map(regions), "country", "left"
    )
    return (
        joined.filter(F.col("region").isNull())
        .groupBy("country")
        .agg(F.sum("n_aircraft").alias("n_rows"))
    )


def find_duplicate_mappings(fleet: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the countries with multiple mappings and the ``extra_rows`` each adds through join fan-out."""
    duplicates = (
        normalize_region_map(regions)
        .groupBy("country")
        .agg(
            F.count("*").alias("n_mappings"),
            F.count_distinct("region").alias("n_regions"),
        )
        .filter(F.col("n_mappings") > 1)
    )
    return (
        duplicates.join(_count_aircraft_by_country(fleet), "country", "left")
        .withColumn("n_aircraft", fill_zero("n_aircraft"))
        .withColumn("extra_rows", F.col("n_aircraft") * (F.col("n_mappings") - 1))
    )


def read_enriched_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw fleet, model table and region map from ``data_dir`` and return the cleaned, enriched fleet."""
    raw_fleet, models, regions = read_tables(
        spark, data_dir, "fleet_raw", "aircraft_models", "country_regions"
    )
    valid_rows = get_valid_rows(raw_fleet)
    return enrich_fleet(
        drop_repeats(valid_rows), models, regions, key_profile=valid_rows
    )


def _normalize_country(fleet: DataFrame) -> DataFrame:
    fleet = fleet.withColumnRenamed(
        first_existing_column(fleet, COUNTRY_HEADERS) or "country", "country"
    )
    require_columns(fleet, ["country"], "The clean fleet")
    return fleet.withColumn("country", normalize_label("country"))


def _count_aircraft_by_country(fleet: DataFrame) -> DataFrame:
    countries = _normalize_country(fleet).dropna(subset="country")
    return countries.groupBy("country").agg(F.count("*").alias("n_aircraft"))


def fleet_enrich(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and enrich the raw fleet, store the result, and export it along with the unmapped countries."""
    workspace = Workspace(spark, out_dir)
    enriched = workspace.table(ENRICHED_FLEET_TABLE).replace(
        read_enriched_fleet(spark, data_dir)
    )
    unmapped = count_missing_regions_by_country(enriched)
    run_concurrently(
        spark,
        lambda: workspace.export_csv(ENRICHED_FLEET_TABLE, enriched),
        lambda: workspace.export_csv(
            "unmapped_countries", unmapped, order_by_count_desc("country")
        ),
    )
    return enriched


def unmapped_countries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report and export the countries with no mapped region, with the number of aircraft affected."""
    raw_fleet, regions = read_tables(spark, data_dir, "fleet_raw", "country_regions")
    unmapped = find_unmapped_countries(get_clean_fleet_countries(raw_fleet), regions)
    return Workspace(spark, out_dir).publish(
        "unmapped_countries", unmapped, order_by_count_desc("country")
    )


def country_mapping_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate countries in the region map, which cause join fan-out during enrichment."""
    raw_fleet, regions = read_tables(spark, data_dir, "fleet_raw", "country_regions")
    return find_duplicate_mappings(get_clean_fleet_countries(raw_fleet), regions)
