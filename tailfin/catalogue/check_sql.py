"""DuckDB reference queries for the catalogue jobs' expected output, run over views named after the input tables."""

from tailfin.functions.check_sql import is_blank_sql, collapse_whitespace_sql, trim_sql

_TRIMMED_TYPE = trim_sql("aircraft_type")
_ORDER_BY_FREQUENCY = "ORDER BY n_rows DESC, aircraft_type"


def _type_inventory_sql(fleet_sql: str) -> str:
    return f"""
SELECT {_TRIMMED_TYPE} AS aircraft_type, count(*) AS n_rows FROM ({fleet_sql}) WHERE NOT {is_blank_sql("aircraft_type")} GROUP BY 1"""


def _types_to_resolve_sql(fleet_sql: str) -> str:
    return f"""
SELECT *, row_number() OVER ({_ORDER_BY_FREQUENCY}) AS work_order
FROM ({_type_inventory_sql(fleet_sql)}) t
WHERE NOT EXISTS (FROM type_exclusions x WHERE upper({trim_sql("x.aircraft_type")}) = upper(t.aircraft_type))"""


def _json_string_sql(document: str, path: str) -> str:
    return f"CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN json_extract_string({document}, '{path}') END"


def _extract_year_sql(
    text: str, pattern: str = r"(?:^|[^\pL0-9_])(19\d\d|20\d\d)(?:$|[^\pL0-9_])"
) -> str:
    return f"try_cast(regexp_extract({text}, '{pattern}', 1) AS INT)"


def _normalize_name_sql(column: str) -> str:
    return collapse_whitespace_sql(rf"regexp_replace({column}, '\([^)]*\)', ' ', 'g')")


TYPE_INVENTORY = _type_inventory_sql("FROM fleet_records")

TYPES_TO_RESOLVE = _types_to_resolve_sql("FROM fleet_records")

MODELS_MISSING_NAME = f"""
SELECT aircraft_type, row_number() OVER (ORDER BY aircraft_type) AS line_no
FROM aircraft_models WHERE {is_blank_sql("model_name")}"""

_PATCH_LINES = f"""
SELECT line_no, {_TRIMMED_TYPE} AS aircraft_type, {trim_sql("model_name_manual")} AS name
FROM type_patches WHERE NOT {is_blank_sql("aircraft_type")} AND NOT {is_blank_sql("model_name_manual")}"""

_UNNAMED_TYPE_INVENTORY = _type_inventory_sql(
    f"FROM fleet_records WHERE {is_blank_sql('model_name')}"
)

PATCH_AUTOGEN = f"""
SELECT * FROM (
    SELECT code AS aircraft_type, CASE
        WHEN code ^@ 'P28' THEN 'Piper PA-28'
        WHEN code ^@ 'PA3' OR code ^@ 'P31' THEN 'Piper PA-31 Navajo'
        WHEN code ^@ 'C4' THEN 'Cessna 400 series'
        WHEN code ^@ 'BE' THEN 'Beechcraft aircraft'
        WHEN code ^@ 'UH' THEN 'Bell helicopter'
        WHEN code = 'MA60' THEN 'Xian MA60' END AS model_name_manual
    FROM (SELECT DISTINCT upper({_TRIMMED_TYPE}) AS code FROM fleet_records)
) WHERE model_name_manual IS NOT NULL"""

PATCH_MERGE = f"""
SELECT aircraft_type, coalesce(name, model_name_manual) AS model_name_manual,
    if(name IS NULL, 'autogen', 'manual') AS origin
FROM (SELECT aircraft_type, arg_max(name, line_no) AS name FROM ({_PATCH_LINES}) GROUP BY 1)
FULL JOIN ({PATCH_AUTOGEN}) USING (aircraft_type)"""

PATCH_APPLY = f"""
SELECT id, f.aircraft_type, if(is_nameless, coalesce(name, model_name), model_name) AS model_name,
    is_nameless AND name IS NOT NULL AS was_filled
FROM (SELECT *, {is_blank_sql("model_name")} AS is_nameless, {_TRIMMED_TYPE} AS code FROM fleet_records) f
LEFT JOIN (SELECT aircraft_type AS code, arg_min(name, line_no) AS name FROM ({_PATCH_LINES}) GROUP BY 1)
    USING (code)"""

PATCH_CYCLE_RUN = f"""
SELECT aircraft_type, n_rows, missing_before, if(origin IS NULL, 0, missing_before) AS n_filled,
    if(origin IS NULL, missing_before, 0) AS missing_after, model_name_manual, origin
FROM ({TYPE_INVENTORY})
JOIN (SELECT aircraft_type, n_rows AS missing_before FROM ({_UNNAMED_TYPE_INVENTORY})) USING (aircraft_type)
LEFT JOIN ({PATCH_MERGE}) USING (aircraft_type)"""

TYPES_STILL_UNNAMED = f"SELECT * FROM ({_UNNAMED_TYPE_INVENTORY}) ANTI JOIN ({_PATCH_LINES}) USING (aircraft_type)"

PATCH_CONFLICTS = f"""
SELECT aircraft_type, count(*) AS n_lines, count(DISTINCT name) AS n_names, arg_min(name, line_no) AS first_name,
    arg_max(name, line_no) AS last_name, coalesce(any_value(n_rows), 0) AS rows_affected
FROM ({_PATCH_LINES}) LEFT JOIN ({_UNNAMED_TYPE_INVENTORY}) USING (aircraft_type)
GROUP BY aircraft_type HAVING n_names > 1"""

TYPE_NAMES_FROM_JSON = f"""
WITH files AS (
    SELECT file_id, json_extract(if(json_valid(file_text), file_text, NULL), '$[*]') AS elements
    FROM type_name_files WHERE file_kind = 'json'
), elements AS (SELECT file_id, unnest(elements) AS element, generate_subscripts(elements, 1) AS place FROM files)
SELECT upper({trim_sql(_json_string_sql("element", "$.icaoCode"))}) AS aircraft_type,
    {trim_sql(_json_string_sql("element", "$.description"))} AS model_name, file_id
FROM elements
WHERE regexp_full_match(aircraft_type, '[A-Z0-9]{{3,4}}') AND model_name <> ''
QUALIFY row_number() OVER (PARTITION BY aircraft_type ORDER BY file_id, place) = 1"""

TYPE_NAMES_FROM_LINES = rf"""
WITH files AS (
    SELECT file_id, regexp_split_to_array(file_text, '\r\n|\r|\n') AS lines
    FROM type_name_files WHERE file_kind = 'lines'
), lines AS (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM files
), split AS (
    SELECT file_id, place, string_split(array_to_string(
        [if(i % 2 = 1, replace(part, ',', chr(1)), part) FOR part, i IN string_split(line, '"')], ''), chr(1)) AS fields
    FROM lines
)
SELECT {trim_sql("fields[3]")} AS aircraft_type, {trim_sql("fields[1]")} AS model_name,
    {trim_sql("fields[2]")} AS iata_code, file_id
FROM split WHERE aircraft_type <> ''
QUALIFY row_number() OVER (PARTITION BY aircraft_type ORDER BY file_id, place) = 1"""

TYPE_NAMES_FROM_WEB_TABLES = f"""
WITH coded AS (
    SELECT *, list_position([regexp_matches(lower(h), 'icao|designator') FOR h IN headings], true) AS code_at
    FROM type_web_tables
), named AS (
    SELECT *, list_position(
        [regexp_matches(lower(h), 'aircraft|model|type|name') AND i <> code_at FOR h, i IN headings], true) AS name_at
    FROM coded
), usable AS (
    SELECT page_id, table_id, place, {trim_sql("line[code_at]")} AS aircraft_type,
        {trim_sql("line[name_at]")} AS model_name
    FROM (SELECT *, unnest(cells) AS line, generate_subscripts(cells, 1) AS place FROM named)
    WHERE regexp_full_match(aircraft_type, '[A-Z0-9]{{3,4}}') AND model_name IS NOT NULL
), chosen AS (
    SELECT table_id FROM usable GROUP BY page_id, table_id
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY count(DISTINCT aircraft_type) DESC, table_id) = 1
)
SELECT aircraft_type, model_name, table_id FROM usable JOIN chosen USING (table_id)
QUALIFY row_number() OVER (PARTITION BY aircraft_type ORDER BY page_id, place) = 1"""


def _resolve_type_names_sql(fleet_sql: str) -> str:
    return f"""
WITH p AS (SELECT aircraft_type, arg_min(name, line_no) AS name FROM ({_PATCH_LINES}) GROUP BY 1),
    j AS ({TYPE_NAMES_FROM_JSON}), l AS ({TYPE_NAMES_FROM_LINES}), w AS ({TYPE_NAMES_FROM_WEB_TABLES})
SELECT aircraft_type, work_order, coalesce(p.name, j.model_name, l.model_name, w.model_name) AS model_name,
    CASE WHEN p.name IS NOT NULL THEN 'manual' WHEN j.model_name IS NOT NULL THEN 'json'
        WHEN l.model_name IS NOT NULL THEN 'lines' WHEN w.model_name IS NOT NULL THEN 'web' END AS name_source
FROM ({_types_to_resolve_sql(fleet_sql)})
LEFT JOIN p USING (aircraft_type) LEFT JOIN j USING (aircraft_type)
LEFT JOIN l USING (aircraft_type) LEFT JOIN w USING (aircraft_type)"""


TYPE_NAMES_RESOLVED = f"SELECT aircraft_type, model_name, name_source FROM ({_resolve_type_names_sql('FROM fleet_records')})"


def _latest_responses_sql(lookup_kind: str) -> str:
    return f"""
SELECT request_key, if(http_status = 200 AND json_valid(response_text), response_text, NULL) AS body
FROM lookup_responses WHERE lookup_kind = '{lookup_kind}'
QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, response_id DESC) = 1"""


def _claim_year_sql(property_id: str) -> str:
    return _extract_year_sql(
        _json_string_sql(
            "entity", f"$.claims.{property_id}[0].mainsnak.datavalue.value.time"
        )
    )


ENTITY_CLAIM_YEARS = f"""
WITH documents AS (
    SELECT request_key AS entity_id, coalesce(json_type(body, '$.entities') = 'OBJECT', false) AS is_readable,
        json_extract(body, '/entities/' || replace(replace(request_key, '~', '~0'), '/', '~1')) AS entity
    FROM ({_latest_responses_sql("entity")})
), years AS (
    SELECT *, {_claim_year_sql("P606")} AS flight, {_claim_year_sql("P729")} AS service, {_claim_year_sql("P571")} AS inception FROM documents
)
SELECT entity_id, is_readable, coalesce(flight, service, inception) AS entry_year,
    CASE WHEN flight > 0 THEN 'P606' WHEN service > 0 THEN 'P729' WHEN inception > 0 THEN 'P571' END AS claim_property,
    if(is_readable, coalesce({trim_sql(_json_string_sql("entity", "$.sitelinks.enwiki.title"))}, ''), NULL) AS title
FROM years"""

_YEAR_PHRASES = (
    "entered service in",
    "introduced in",
    "first flight(?: was)? in",
    "first flew in",
    "maiden flight(?: was)? in",
)
_PHRASE_YEAR_EXPRS = ", ".join(
    _extract_year_sql("opening", rf"(?i){phrase} (19\d\d|20\d\d)")
    for phrase in _YEAR_PHRASES
)

SUMMARY_LEAD_YEARS = f"""
SELECT title_key, coalesce(announced, mentioned) AS entry_year,
    CASE WHEN announced > 0 THEN 'phrase' WHEN mentioned > 0 THEN 'any_year' END AS found_by
FROM (
    SELECT title_key, coalesce({_PHRASE_YEAR_EXPRS}) AS announced, {_extract_year_sql("opening")} AS mentioned
    FROM (SELECT request_key AS title_key, {_json_string_sql("body", "$.extract")} AS opening FROM ({_latest_responses_sql("summary")}))
)"""


def _search_candidates_sql(models_sql: str) -> str:
    return f"""
WITH names AS (
    SELECT DISTINCT {trim_sql("model_name")} AS name, {_normalize_name_sql("model_name")} AS normal
    FROM ({models_sql}) WHERE NOT {is_blank_sql("model_name")}
), texts AS (
    SELECT name, normal, unnest([1, 2, 3, 4]) AS place, unnest([
        name,
        normal,
        if(normal LIKE '%Airbus%' AND normal LIKE '%A330-900%', 'Airbus A330neo', NULL),
        if(normal LIKE '%Boeing%' AND normal LIKE '%-%', trim(replace(replace(normal, '-', ' '), '  ', ' ')), NULL)
    ]) AS candidate
    FROM names
)
SELECT name AS model_name, (row_number() OVER (PARTITION BY name ORDER BY min(place)))::INT AS candidate_no,
    candidate, normal AS model_name_norm
FROM texts WHERE candidate <> '' GROUP BY name, normal, candidate"""


def _entity_matches_sql(models_sql: str) -> str:
    return f"""
WITH answers AS (
    SELECT request_key AS candidate, {_json_string_sql("body", "$.search[0].id")} AS hit,
        CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'error' WHEN hit <> '' THEN 'matched' END AS verdict
    FROM ({_latest_responses_sql("search")})
)
SELECT model_name, coalesce(verdict, 'no_entity') AS outcome, if(verdict = 'matched', hit, NULL) AS entity_id,
    if(verdict = 'matched', candidate, NULL) AS query_used
FROM ({_search_candidates_sql(models_sql)}) LEFT JOIN answers USING (candidate)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY verdict IS NULL, candidate_no) = 1"""


def _year_lookup_sql(models_sql: str) -> str:
    return f"""
SELECT model_name, entity_id, coalesce(e.entry_year, s.entry_year) AS entry_year,
    CASE WHEN e.entry_year > 0 THEN 'wikidata:' || claim_property
        WHEN s.entry_year > 0 THEN 'wikipedia:lead' END AS source,
    CASE WHEN m.outcome <> 'matched' THEN m.outcome WHEN is_readable IS NOT TRUE THEN 'error'
        WHEN e.entry_year > 0 THEN 'found_claim' WHEN s.entry_year > 0 THEN 'found_lead' ELSE 'no_year' END AS outcome
FROM ({_entity_matches_sql(models_sql)}) m
LEFT JOIN ({ENTITY_CLAIM_YEARS}) e USING (entity_id)
LEFT JOIN ({SUMMARY_LEAD_YEARS}) s ON s.title_key = replace(nullif(e.title, ''), ' ', '_')"""


MODEL_SEARCH_CANDIDATES = _search_candidates_sql("FROM aircraft_models")

MODEL_ENTITY_MATCH = _entity_matches_sql("FROM aircraft_models")

MODEL_YEAR_LOOKUP = _year_lookup_sql("FROM aircraft_models")

YEAR_CACHE_PROBE = f"""
SELECT aircraft_type, model_name_norm,
    CASE WHEN model_name_norm IS NULL THEN 'no_model' WHEN entry_year IS NULL THEN 'miss' ELSE 'hit' END AS cache_state,
    entry_year, if(entry_year IS NULL, NULL, source) AS source
FROM (SELECT aircraft_type, nullif({_normalize_name_sql("model_name")}, '') AS model_name_norm FROM aircraft_models)
LEFT JOIN year_cache USING (model_name_norm)"""


def resolve_models_sql(fleet_sql: str) -> str:
    """Build SQL for the model table covering the aircraft types returned by ``fleet_sql``."""
    return f"""
WITH types AS MATERIALIZED (SELECT *, nullif({_normalize_name_sql("model_name")}, '') AS norm FROM ({_resolve_type_names_sql(fleet_sql)})
), looked_up AS (
    SELECT t.*, y.entry_year, y.source, y.outcome,
        if(c.entry_year IS NOT NULL, (c.entry_year, c.source),
            arg_min((y.entry_year, y.source), work_order) FILTER (y.entry_year IS NOT NULL) OVER earlier) AS cached
    FROM types t
    LEFT JOIN year_cache c ON c.model_name_norm = t.norm
    LEFT JOIN ({_year_lookup_sql("FROM types WHERE norm IS NOT NULL")}) y USING (model_name)
    WINDOW earlier AS (PARTITION BY norm ORDER BY work_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT aircraft_type, if(norm IS NULL, NULL, model_name) AS model_name, NULL::VARCHAR AS manufacturer,
    coalesce(cached[1], entry_year) AS entry_year, if(cached[1] IS NULL, source, cached[2]) AS source,
    CASE WHEN norm IS NULL THEN 'no_model' WHEN cached[1] IS NULL THEN outcome ELSE 'cache_hit' END AS outcome
FROM looked_up"""


TYPE_METADATA_RESOLVE = resolve_models_sql("FROM fleet_records")

YEAR_CACHE_UPSERT = f"""
SELECT model_name_norm, coalesce(f.entry_year, c.entry_year) AS entry_year, coalesce(f.source, c.source) AS source,
    CASE WHEN f.entry_year IS NULL THEN 'kept'
        WHEN c.model_name_norm IS NULL THEN 'inserted' ELSE 'updated' END AS change_kind
FROM year_cache c
FULL JOIN (
    SELECT {_normalize_name_sql("model_name")} AS model_name_norm, entry_year, source
    FROM ({TYPE_METADATA_RESOLVE}) WHERE outcome LIKE 'found%'
) f USING (model_name_norm)"""

RESOLVE_RUN_SUMMARY = f"""
SELECT count(*) AS n_types, (SELECT count(*) FROM ({TYPE_INVENTORY})) - count(*) AS n_excluded,
    count(*) FILTER (outcome LIKE 'found%') AS n_found, count(*) FILTER (outcome = 'cache_hit') AS n_cache_hits,
    count(*) FILTER (outcome = 'no_model') AS n_no_model, count(*) FILTER (outcome = 'no_entity') AS n_no_entity,
    count(*) FILTER (outcome IN ('no_year', 'found_lead')) AS n_no_claim_year,
    count(*) FILTER (outcome = 'found_lead') AS n_lead_hits, count(*) FILTER (outcome = 'error') AS n_errors,
    coalesce(avg((entry_year IS NOT NULL)::INT), 0) AS year_coverage
FROM ({TYPE_METADATA_RESOLVE})"""

TYPE_CLASSIFICATION = rf"""
WITH types AS (
    SELECT *, coalesce(model_name <> '', false) AS has_model_name, entry_year IS NOT NULL AS has_entry_year,
        n_rows / sum(n_rows) OVER () AS share_rows, lower({trim_sql("model_name")}) AS name, upper(aircraft_type) AS code
    FROM ({TYPE_INVENTORY}) LEFT JOIN aircraft_models USING (aircraft_type)
), guessed AS (
    SELECT * EXCLUDE (name, code), CASE
        WHEN regexp_matches(name, 'airbus a3|boeing 7|embraer e|atr |dash 8|bombardier|comac|sukhoi') THEN 'airliner'
        WHEN regexp_matches(name, 'cessna|piper|beech|cirrus|diamond|gulfstream|learjet|citation')
            THEN 'general_aviation'
        WHEN regexp_matches(name, 'helicopt|eurocopter|bell |robinson') THEN 'helicopter'
        WHEN regexp_matches(name, 'military|air force|navy|army|lockheed|northrop|grumman') THEN 'military'
        WHEN regexp_matches(code, '^(R44|R66|(EC|AS|H)\d\d|(UH|MI)\d)') THEN 'helicopter'
        WHEN regexp_matches(code, '^(C[1-9]\d\d|P28|(PA|BE|SR|DA)\d\d)') THEN 'general_aviation'
        WHEN regexp_full_match(code, 'A319|A32[01]|A33[239]|A35[9K]|A2[01]N|B38M|B7[3-8]\w') THEN 'airliner'
        WHEN regexp_matches(code, '^(E\d\d\d|AT\d\d|CRJ\d|(DH8|SF3|SU9)\w)') THEN 'airliner_or_regional'
        WHEN regexp_matches(code, '^(C17|C5|KC\d\d|P3C|E3\w|TEX2|F\d\d)') THEN 'military_or_special'
        ELSE 'unknown' END AS guess_category
    FROM types
)
SELECT *, CASE
    WHEN NOT has_model_name AND n_rows >= 1000 THEN 'PRIORITY: find model_name (manual mapping or alt source)'
    WHEN NOT has_entry_year AND n_rows >= 1000 THEN 'PRIORITY: fix entry_year lookup for this model_name'
    WHEN NOT has_model_name AND guess_category IN ('helicopter', 'general_aviation', 'military_or_special')
        THEN 'LOW/MED: optional (non-core) — can ignore or map later'
    WHEN NOT has_model_name THEN 'MED: need model_name to scrape entry_year'
    WHEN NOT has_entry_year THEN 'MED: improve scraping (try other queries / props / sources)'
    ELSE 'OK' END AS suggested_action
FROM guessed"""

TYPE_CATEGORY_GUESS = (
    f"SELECT aircraft_type, guess_category FROM ({TYPE_CLASSIFICATION})"
)

UNNAMED_TYPES_TOP = f"""
SELECT (row_number() OVER ({_ORDER_BY_FREQUENCY}))::INT AS place, aircraft_type, n_rows, share_rows, guess_category,
    suggested_action, '' AS model_name_suggested, '' AS notes
FROM ({TYPE_CLASSIFICATION}) WHERE NOT has_model_name QUALIFY place <= 60"""

CLASSIFICATION_SUMMARY = f"""
SELECT count(*) AS n_types, count(*) FILTER (has_model_name) AS types_with_name,
    count(*) FILTER (has_entry_year) AS types_with_year, avg(has_model_name::INT) AS share_types_with_name,
    avg(has_entry_year::INT) AS share_types_with_year, coalesce(sum(n_rows), 0)::BIGINT AS total_rows,
    sum(if(has_model_name, n_rows, 0)) / sum(n_rows) AS share_rows_with_name,
    sum(if(has_model_name, 0, n_rows)) / sum(n_rows) AS share_rows_without_name
FROM ({TYPE_CLASSIFICATION})"""
