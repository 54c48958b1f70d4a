"""DuckDB reference queries for the final output of streaming jobs that have no batch equivalent."""

from tailfin.analytics.check_sql import AIRLINE_FEATURES
from tailfin.catalogue.check_sql import ENTITY_CLAIM_YEARS
from tailfin.fleet.check_sql import VALID_ROWS, enrich_fleet_sql
from tailfin.functions.check_sql import trim_sql


def _is_missing(expr: str) -> str:
    return f"(coalesce({trim_sql(expr)}, '') IN ('', 'nan', 'NaN', 'None'))"


ENRICHED_FEED = enrich_fleet_sql(VALID_ROWS)

INTAKE_BY_DAY = f"""
SELECT make_timestamp(epoch_us(scraped_at))::DATE AS scrape_day, count(*) AS n_rows,
    count(*) FILTER (is_unusable) AS n_unusable,
    count(*) FILTER (NOT is_unusable AND {_is_missing("tail_number")}) AS n_no_registration,
    count(*) FILTER (NOT is_unusable AND {_is_missing("country_name")}) AS n_no_country
FROM (SELECT *, {_is_missing("carrier")} OR {_is_missing("aircraft_model")} AS is_unusable FROM fleet_raw)
GROUP BY 1"""

LIVE_AIRLINE_SCORES = f"SELECT * FROM ({AIRLINE_FEATURES}) WHERE fleet_size >= 5"

LIVE_ENTITY_YEARS = f"""
SELECT entity_id, response_id, is_readable, entry_year, claim_property, title
FROM ({ENTITY_CLAIM_YEARS})
JOIN (
    SELECT request_key AS entity_id, last(response_id ORDER BY fetched_at, response_id) AS response_id
    FROM lookup_responses WHERE lookup_kind = 'entity' GROUP BY 1
) USING (entity_id)"""
