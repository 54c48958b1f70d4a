"""Look up a model's entry year by name: match an entity, read its claims, and fall back to its article.

Each step is a join with the response log, so a failed lookup affects only its own rows. The
functions take distinct rows with ``model_name`` and ``model_name_norm`` and preserve other columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailfin.catalogue.responses import (
    extract_entity_years,
    extract_lead_years,
    parse_search_results,
)
from tailfin.functions.model_names import (
    normalize_model_name,
    search_candidates,
    title_key,
)
from tailfin.functions.text import has_text, strip
from tailfin.operators.columns import require_columns
from tailfin.operators.joins import lookup_join
from tailfin.sources.tables import read_table

# Provenance labels for entry years. The claim prefix is followed by the claim's property ID.
CLAIM_SOURCE_PREFIX = "wikidata:"
LEAD_SOURCE = "wikipedia:lead"


def get_distinct_model_names(models: DataFrame) -> DataFrame:
    """Return the distinct trimmed, non-blank model names with their normalized forms."""
    require_columns(models, ["model_name"], "The model table")
    names = (
        models.filter(has_text("model_name"))
        .select(strip("model_name").alias("model_name"))
        .distinct()
    )
    return names.withColumn("model_name_norm", normalize_model_name("model_name"))


def explode_search_candidates(names: DataFrame) -> DataFrame:
    """Return one row per name and search query (``candidate``), to be tried in ``candidate_no`` order."""
    candidates = search_candidates(F.col("model_name"), F.col("model_name_norm"))
    exploded = names.select(
        "*", F.posexplode(candidates).alias("candidate_no", "candidate")
    )
    return exploded.withColumn("candidate_no", F.col("candidate_no") + 1)


def match_entities(names: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``outcome``, ``entity_id`` and ``query_used`` from the first candidate that has a hit or fails."""
    search_results = lookup_join(
        explode_search_candidates(names), parse_search_results(responses), "candidate"
    )
    is_hit_or_error = F.col("entity_id").isNotNull() | ~F.col("is_readable")
    first_hit_or_error = F.min(
        F.when(is_hit_or_error, F.struct("candidate_no", "candidate", "entity_id"))
    )
    is_matched = F.col("decision.entity_id").isNotNull()
    outcome = (
        F.when(is_matched, "matched")
        .when(F.col("decision").isNull(), "no_entity")
        .otherwise("error")
    )
    return (
        search_results.groupBy(*names.columns)
        .agg(first_hit_or_error.alias("decision"))
        .select(
            *names.columns,
            outcome.alias("outcome"),
            "decision.entity_id",
            F.when(is_matched, F.col("decision.candidate")).alias("query_used"),
        )
    )


def add_claim_years(matches: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``entry_year`` and ``source`` from the matched entities' claims, and update ``outcome``.

    Where the claims have no year, ``title_key`` identifies the fallback article.
    """
    has_year = F.col("entry_year").isNotNull()
    outcome = (
        F.when(F.col("outcome") != "matched", F.col("outcome"))
        .when(has_year, "found_claim")
        .when(F.col("is_readable"), "no_year")
        .otherwise("error")
    )
    claims = lookup_join(
        matches, extract_entity_years(responses), "entity_id"
    ).withColumns(
        {
            "outcome": outcome,
            "source": F.concat(F.lit(CLAIM_SOURCE_PREFIX), "claim_property"),
            "title_key": F.when(~has_year & (F.col("title") != ""), title_key("title")),
        }
    )
    return claims.drop("is_readable", "claim_property", "title")


def add_lead_years(claims: DataFrame, responses: DataFrame) -> DataFrame:
    """Fill missing entry years from article lead sections, joined on ``title_key``."""
    lead_years = extract_lead_years(responses).select(
        "title_key", F.col("entry_year").alias("lead_year")
    )

    def override_if_year_found(value: Column | str, column: str) -> Column:
        return F.when(F.col("lead_year").isNotNull(), value).otherwise(F.col(column))

    updates = {
        "entry_year": F.col("lead_year"),
        "source": LEAD_SOURCE,
        "outcome": "found_lead",
    }
    return (
        lookup_join(claims, lead_years, "title_key")
        .withColumns(
            {
                column: override_if_year_found(value, column)
                for column, value in updates.items()
            }
        )
        .drop("title_key", "lead_year")
    )


def model_search_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ordered search queries for each model name in the catalogue."""
    names = get_distinct_model_names(read_table(spark, data_dir, "aircraft_models"))
    return explode_search_candidates(names).select(
        "model_name", "candidate_no", "candidate", "model_name_norm"
    )


def model_entity_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each model name in the catalogue to a knowledge-base entity."""
    names = get_distinct_model_names(read_table(spark, data_dir, "aircraft_models"))
    return match_entities(names, read_table(spark, data_dir, "lookup_responses")).drop(
        "model_name_norm"
    )


def model_year_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the entry year for each model name in the catalogue and record its source."""
    names = get_distinct_model_names(read_table(spark, data_dir, "aircraft_models"))
    responses = read_table(spark, data_dir, "lookup_responses")
    years = add_lead_years(
        add_claim_years(match_entities(names, responses), responses), responses
    )
    return years.select("model_name", "entity_id", "entry_year", "source", "outcome")
