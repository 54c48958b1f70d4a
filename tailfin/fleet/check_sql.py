"""DuckDB reference queries for the fleet jobs' expected output, over views named after the input tables."""

from tailfin.functions.check_sql import (
    normalize_label_sql,
    collapse_whitespace_sql,
    trim_sql,
)


def _clean_text_sql(expr: str) -> str:
    return f"CASE WHEN {collapse_whitespace_sql(expr)} NOT IN ('', 'nan', 'NaN', 'None') THEN {collapse_whitespace_sql(expr)} END"


_NORMALIZED_ROWS = rf"""
SELECT row_id, {_clean_text_sql("carrier")} AS airline_name, {_clean_text_sql("country_name")} AS country,
    {_clean_text_sql("aircraft_model")} AS aircraft_type, {_clean_text_sql("tail_number")} AS registration,
    CASE WHEN regexp_full_match(size, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(size AS DOUBLE))
        THEN try_cast(size AS DOUBLE) END AS total_fleet_size,
    {_clean_text_sql("serial_number")} AS msn
FROM (SELECT *, {trim_sql("nb_aircraft")} AS size FROM fleet_raw)"""

VALID_ROWS = f"SELECT * FROM ({_NORMALIZED_ROWS}) WHERE airline_name IS NOT NULL AND aircraft_type IS NOT NULL"

_DEDUP_PARTITION = "PARTITION BY airline_name, registration, CASE WHEN registration IS NULL THEN aircraft_type END"

FLEET_CLEAN = f"SELECT * FROM ({VALID_ROWS}) QUALIFY row_number() OVER ({_DEDUP_PARTITION} ORDER BY row_id) = 1"

FLEET_DROPPED_ROWS = f"""
SELECT row_id, if(airline_name IS NULL, 'no_airline', 'no_type') AS reason, NULL::BIGINT AS kept_row_id
FROM ({_NORMALIZED_ROWS})
WHERE airline_name IS NULL OR aircraft_type IS NULL
UNION ALL
SELECT row_id, if(registration IS NULL, 'repeated_type', 'repeated_registration'),
    min(row_id) OVER ({_DEDUP_PARTITION}) AS kept
FROM ({VALID_ROWS})
QUALIFY row_id > kept"""

COUNTRY_INVENTORY = f"""
SELECT country, row_number() OVER (ORDER BY country) AS line_no
FROM (SELECT DISTINCT country FROM ({FLEET_CLEAN}) WHERE country IS NOT NULL)"""

_REGION_MAP = (
    f"SELECT {normalize_label_sql('country')} AS country, region FROM country_regions"
)


def enrich_fleet_sql(fleet_sql: str, models_sql: str = "FROM aircraft_models") -> str:
    """Build a query that left-joins ``fleet_sql`` to the model metadata in ``models_sql`` and the region map."""
    return f"""
WITH m AS ({models_sql}), r AS ({_REGION_MAP})
SELECT f.*, m.model_name, m.manufacturer, m.entry_year, r.region
FROM (SELECT * REPLACE ({normalize_label_sql("country")} AS country) FROM ({fleet_sql})) f
LEFT JOIN m ON m.aircraft_type = f.aircraft_type
LEFT JOIN r ON r.country = f.country"""


FLEET_ENRICH = enrich_fleet_sql(FLEET_CLEAN)

UNMAPPED_COUNTRIES = f"""
SELECT country, count(*) AS n_rows FROM ({FLEET_ENRICH})
WHERE region IS NULL AND country IS NOT NULL GROUP BY country"""

COUNTRY_MAPPING_REPEATS = f"""
WITH mapped AS (
    SELECT country, count(*) AS n_mappings, count(DISTINCT region) AS n_regions
    FROM ({_REGION_MAP}) WHERE country IS NOT NULL GROUP BY country HAVING count(*) > 1
), aircraft AS (SELECT {normalize_label_sql("country")} AS country, row_id FROM ({FLEET_CLEAN}))
SELECT country, n_mappings, n_regions, count(row_id) AS n_aircraft, count(row_id) * (n_mappings - 1) AS extra_rows
FROM mapped LEFT JOIN aircraft USING (country)
GROUP BY country, n_mappings, n_regions"""

# Expected contents of the loaded table, excluding the non-deterministic columns id and cleaned_at.
FLEET_TABLE_VALUES = f"""
SELECT airline_name, country, region, aircraft_type, registration, round(total_fleet_size)::INT AS total_fleet_size,
    NULL::VARCHAR AS model_key, manufacturer, entry_year::SMALLINT AS entry_year
FROM ({FLEET_ENRICH})
WHERE (length(airline_name) > 255 OR length(country) > 120 OR length(manufacturer) > 120 OR length(region) > 40
    OR length(aircraft_type) > 32 OR length(registration) > 32 OR entry_year NOT BETWEEN -32768 AND 32767
    OR round(total_fleet_size) NOT BETWEEN -2147483648 AND 2147483647) IS NOT TRUE"""
