"""Parse the knowledge-base response log: search results, entity documents and article summaries.

Only the latest response to each request is used, even if it failed. The required fields are
extracted before deduplication to avoid shuffling the response bodies.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailfin.functions.json_values import (
    is_json_object,
    json_member,
    json_string,
    with_json,
)
from tailfin.functions.rules import first_match
from tailfin.functions.text import strip
from tailfin.functions.years import extract_year_after_phrase, extract_standalone_year
from tailfin.operators.columns import require_columns
from tailfin.operators.dedupe import keep_last
from tailfin.schemas import SCHEMAS
from tailfin.sources.tables import read_table

# Claim properties that supply the entry year, in priority order: first flight, service entry, inception.
YEAR_CLAIMS = ("P606", "P729", "P571")

LOG_ORDER = ("fetched_at", "response_id")


def parse_search_results(responses: DataFrame) -> DataFrame:
    """Return the parse status (``is_readable``) and top hit's ``entity_id`` per search term (``candidate``)."""
    results = _parse_response_json(responses, "search").select(
        F.col("request_key").alias("candidate"),
        is_json_object("json").alias("is_readable"),
        F.nullif(json_string("json", "search", 0, "id"), F.lit("")).alias("entity_id"),
        *LOG_ORDER,
    )
    return _get_latest_per_key(results, "candidate")


def parse_entities(responses: DataFrame) -> DataFrame:
    """Parse every entity response, including superseded ones, and retain the log ordering columns."""
    entities = (
        _parse_response_json(responses, "entity")
        .withColumn(
            "entity", json_member("json", "entities", name=F.col("request_key"))
        )
        .withColumns({claim: _extract_claim_year(claim) for claim in YEAR_CLAIMS})
    )
    is_readable = is_json_object("json", "entities")
    title = F.coalesce(
        strip(json_string("entity", "sitelinks", "enwiki", "title")), F.lit("")
    )
    return entities.select(
        F.col("request_key").alias("entity_id"),
        *LOG_ORDER,
        is_readable.alias("is_readable"),
        F.coalesce(*YEAR_CLAIMS).alias("entry_year"),
        first_match((F.col(claim).isNotNull(), claim) for claim in YEAR_CLAIMS).alias(
            "claim_property"
        ),
        F.when(is_readable, title).alias("title"),
    )


def extract_entity_years(responses: DataFrame) -> DataFrame:
    """Return the first non-null year among :data:`YEAR_CLAIMS` and the article title for each ``entity_id``."""
    return _get_latest_per_key(parse_entities(responses), "entity_id")


def extract_lead_years(responses: DataFrame) -> DataFrame:
    """Extract a year from the article lead per ``title_key``: a phrase match if any, else the first year mentioned."""
    leads = (
        _parse_response_json(responses, "summary")
        .withColumn("lead", json_string("json", "extract"))
        .withColumn("announced", extract_year_after_phrase("lead"))
        .withColumn(
            "entry_year", F.coalesce("announced", extract_standalone_year("lead"))
        )
    )
    found_by = F.when(F.col("announced").isNotNull(), "phrase").when(
        F.col("entry_year").isNotNull(), "any_year"
    )
    years = leads.select(
        F.col("request_key").alias("title_key"),
        "entry_year",
        found_by.alias("found_by"),
        *LOG_ORDER,
    )
    return _get_latest_per_key(years, "title_key")


def _parse_response_json(responses: DataFrame, lookup_kind: str) -> DataFrame:
    require_columns(responses, SCHEMAS["lookup_responses"].names, "The response log")
    body = F.when(F.col("http_status") == 200, F.col("response_text"))
    return with_json(
        responses.filter(F.col("lookup_kind") == lookup_kind), "json", body
    )


def _extract_claim_year(claim: str) -> Column:
    return extract_standalone_year(
        json_string(
            "entity", "claims", claim, 0, "mainsnak", "datavalue", "value", "time"
        )
    )


def _get_latest_per_key(df: DataFrame, key: str) -> DataFrame:
    return keep_last(df, [key], LOG_ORDER).drop(*LOG_ORDER)


def entity_claim_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the entry year, its source claim and the article title from each fetched entity."""
    return extract_entity_years(read_table(spark, data_dir, "lookup_responses"))


def summary_lead_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the entry year from the lead section of each fetched article."""
    return extract_lead_years(read_table(spark, data_dir, "lookup_responses"))
