"""Entry year cache, keyed by normalized model name, that avoids repeat lookups for resolved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailfin.functions.model_names import normalize_model_name
from tailfin.operators.columns import require_columns
from tailfin.operators.dedupe import keep_last
from tailfin.operators.joins import lookup_join
from tailfin.sources.tables import read_optional_table, read_table

CACHE_COLUMNS = ("model_name_norm", "entry_year", "source")


def probe_cache(models_df: DataFrame, cache_df: DataFrame) -> DataFrame:
    """Add ``model_name_norm``, ``cache_state`` (no_model, hit or miss) and, for hits, ``entry_year`` and ``source``."""
    valid_cache_df = (
        require_columns(cache_df, CACHE_COLUMNS, "The year cache")
        .select(*CACHE_COLUMNS)
        .dropna(subset="entry_year")
    )
    normalized_df = models_df.withColumn(
        "model_name_norm", F.nullif(normalize_model_name("model_name"), F.lit(""))
    )
    cache_state = F.when(F.col("model_name_norm").isNull(), "no_model").when(
        F.col("entry_year").isNull(), "miss"
    )
    return lookup_join(normalized_df, valid_cache_df, "model_name_norm").select(
        *models_df.columns,
        "model_name_norm",
        cache_state.otherwise("hit").alias("cache_state"),
        "entry_year",
        "source"
    )


def upsert_cache(cache_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert ``updates_df`` into the cache, returning one row per normalized name; updates replace cached rows."""
    existing_df = cache_df.select(*CACHE_COLUMNS, F.lit(False).alias("is_new"))
    incoming_df = updates_df.select(*CACHE_COLUMNS, F.lit(True).alias("is_new"))
    return keep_last(
        existing_df.union(incoming_df),
        ["model_name_norm"],
        ["is_new", "entry_year", "source"],
    ).drop("is_new")


def add_change_kind(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Add ``change_kind`` (inserted, updated or kept) by comparing each cache row with ``previous_df``."""
    previous_values_df = previous_df.select(
        "model_name_norm", F.struct("entry_year", "source").alias("earlier")
    )
    change_kind = (
        F.when(F.col("earlier").isNull(), "inserted")
        .when(F.col("earlier") == F.struct("entry_year", "source"), "kept")
        .otherwise("updated")
    )
    return current_df.join(previous_values_df, "model_name_norm", "left").select(
        *CACHE_COLUMNS, change_kind.alias("change_kind")
    )


def year_cache_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which catalogue types have a cached entry year and which need a lookup."""
    models_df = read_table(spark, data_dir, "aircraft_models")
    require_columns(models_df, ["aircraft_type", "model_name"], "The model table")
    cache_df = read_optional_table(spark, data_dir, "year_cache")
    return probe_cache(models_df.select("aircraft_type", "model_name"), cache_df).drop(
        "model_name"
    )
