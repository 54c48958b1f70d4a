"""DuckDB reference queries for the analytics jobs' expected output, run on views named after the input tables."""

from tailfin.analytics.view_rules import CATEGORY_PATTERNS, OEMS
from tailfin.functions.check_sql import (
    fold_case_and_accents_sql,
    rounded_ratio_sql,
    is_blank_sql,
    trim_sql,
)

_AIRCRAFT_COLUMNS = "id, airline_name, country, region, aircraft_type, registration, total_fleet_size, manufacturer, model_key"

FLEET_BASE = f"""
SELECT {_AIRCRAFT_COLUMNS}, if(entry_year BETWEEN 1900 AND 2026, entry_year, NULL)::INT AS entry_year FROM fleet_records"""

# Maps normalized model key prefixes to the aircraft family's entry year.
_FAMILY_ENTRY_YEARS = {
    "a21n|a20n": 2016,
    "airbus a32|a319": 1988,
    "a332|airbus a33": 1994,
    "airbus a359": 2015,
    "a343|a346": 1993,
    "airbus a400": 2009,
    "airbus a310": 1983,
    "airbus a318": 2003,
    "b78": 2011,
    "b748": 2012,
    "b77": 1995,
    "b76": 1982,
    "b75": 1983,
    "b739": 2000,
    "b73": 1998,
    "crj": 1992,
    "embraer e17|embraer e19": 2004,
    "atr 72": 1989,
    "md11": 1990,
    "md8": 1980,
    "learjet 45": 1997,
    "learjet 60": 1993,
    "learjet 75": 2013,
}
_ESTIMATED_YEAR_CASES = " ".join(
    f"WHEN regexp_matches(family, '^({pattern})') THEN {year}"
    for pattern, year in _FAMILY_ENTRY_YEARS.items()
)

FLEET_BASE_ESTIMATED = f"""
SELECT {_AIRCRAFT_COLUMNS}, entry_year AS entry_year_real, CASE {_ESTIMATED_YEAR_CASES} END AS entry_year_est,
    coalesce(entry_year, entry_year_est) AS entry_year_used
FROM (SELECT *, {fold_case_and_accents_sql("model_key")} AS family FROM ({FLEET_BASE}))"""

_FLEET_WITH_YEAR = f"({FLEET_BASE}) WHERE entry_year IS NOT NULL"
_COUNT_AND_AVG_YEAR = f"count(*) AS aircraft_count, {rounded_ratio_sql('sum(entry_year)', 'count(*)', 4)} AS avg_entry_year"


def _pct_modern_sql(min_year: int, year_col: str = "entry_year") -> str:
    return f"{rounded_ratio_sql(f'100 * count(*) FILTER ({year_col} >= {min_year})', f'count({year_col})', 2)} AS pct_modern_{min_year}"


MODERNITY_BY_AIRLINE = f"""
SELECT arg_min(airline_name, id) AS airline_name, arg_min(region, id) AS region, arg_min(country, id) AS country,
    {_COUNT_AND_AVG_YEAR}, count(*) FILTER (entry_year >= 2015) AS modern_count_2015, {_pct_modern_sql(2015)},
    count(*) FILTER (entry_year >= 2010) AS modern_count_2010, {_pct_modern_sql(2010)}
FROM {_FLEET_WITH_YEAR} GROUP BY {fold_case_and_accents_sql("airline_name")}, {fold_case_and_accents_sql("region")}, {fold_case_and_accents_sql("country")}"""

MODERNITY_BY_REGION = f"""
SELECT arg_min(region, id) AS region, {_COUNT_AND_AVG_YEAR}, {_pct_modern_sql(2015)}, {_pct_modern_sql(2010)}
FROM {_FLEET_WITH_YEAR} GROUP BY {fold_case_and_accents_sql("region")}"""

MODERNITY_BY_CATEGORY = f"""
SELECT CASE
    WHEN regexp_matches(code, '^(EC|AS|AW|UH|MI|KA|SA|H[0-9])') OR {fold_case_and_accents_sql("manufacturer")} LIKE '%helicopter%'
        THEN 'Helicopter'
    WHEN code IN ('U2', 'HAWK', 'DC10') OR regexp_matches(code, '^(F|C[0-9][0-9]|B[0-9])') THEN 'Military / State'
    WHEN regexp_matches(code, '^(A(19|[23][0-9])|E(17|18|19|90|95))') THEN 'Commercial Jet'
    WHEN regexp_matches(code, '^(AT|DH|Q4|SF)') THEN 'Commercial Turboprop'
    WHEN regexp_matches(code, '^([CPZ][0-9]|PA|PC|TB|SR|DA|BE|CL|LJ|GL|MU|TOBA|CRUZ)') THEN 'General Aviation'
    ELSE 'Other' END AS aircraft_category, {_COUNT_AND_AVG_YEAR}, {_pct_modern_sql(2015)}, {_pct_modern_sql(2010)}
FROM (SELECT *, upper(model_key) AS code FROM {_FLEET_WITH_YEAR}) GROUP BY 1"""

MODERNITY_BY_OEM = f"""
SELECT oem, count(*) AS aircraft_count_total, count(entry_year_used) AS aircraft_with_year,
    {_pct_modern_sql(2015, "entry_year_used")}, {_pct_modern_sql(2010, "entry_year_used")}
FROM (
    SELECT entry_year_used, [
        name FOR name IN ['Airbus', 'Boeing', 'Embraer', 'Bombardier', 'ATR'] IF {fold_case_and_accents_sql("manufacturer")} ^@ lower(name)
    ][1] AS oem
    FROM ({FLEET_BASE_ESTIMATED})
) WHERE oem IS NOT NULL GROUP BY oem"""

MODERNITY_SCORE_BY_AIRLINE = f"""
SELECT * EXCLUDE (modern_count_2015, modern_count_2010),
    {rounded_ratio_sql("2 * round(100 * pct_modern_2015) + round(100 * pct_modern_2010)", "200", 2)} AS modernity_score
FROM ({MODERNITY_BY_AIRLINE}) WHERE aircraft_count >= 10"""


def _top_n_sql(query: str, order_by: str, n: int) -> str:
    return f"SELECT (row_number() OVER (ORDER BY {order_by}))::INT AS place, * FROM ({query}) QUALIFY place <= {n}"


TOP_SCORED_AIRLINES = _top_n_sql(
    MODERNITY_SCORE_BY_AIRLINE,
    "modernity_score DESC, airline_name, region, country",
    20,
)

VIEW_SUITE_PUBLISH = " UNION ALL ".join(
    f"SELECT '{name}' AS view_name, count(*) AS n_rows, "
    f"coalesce(sum({aircraft_count_expr}), 0)::BIGINT AS n_aircraft FROM ({query})"
    for name, query, aircraft_count_expr in (
        ("v_fleet_base", FLEET_BASE, "1"),
        ("v_fleet_base_estimated", FLEET_BASE_ESTIMATED, "1"),
        ("v_modernity_by_airline", MODERNITY_BY_AIRLINE, "aircraft_count"),
        ("v_modernity_by_region", MODERNITY_BY_REGION, "aircraft_count"),
        ("v_modernity_by_aircraft_category", MODERNITY_BY_CATEGORY, "aircraft_count"),
        ("v_modernity_by_oem_commercial", MODERNITY_BY_OEM, "aircraft_count_total"),
        ("v_modernity_score_by_airline", MODERNITY_SCORE_BY_AIRLINE, "aircraft_count"),
    )
)

_FAMILY_ROWS = ", ".join(
    f"({rule_no}, '{prefix}', '{year}')"
    for rule_no, (prefix, year) in enumerate(
        (
            (prefix, year)
            for prefixes, year in _FAMILY_ENTRY_YEARS.items()
            for prefix in prefixes.split("|")
        ),
        start=1,
    )
)
_CATEGORY_ROWS = ", ".join(
    f"({rule_no}, '{pattern}', '{name}')"
    for rule_no, (name, pattern) in enumerate(CATEGORY_PATTERNS.items(), start=2)
)
_OEM_ROWS = ", ".join(
    f"({rule_no}, '{name.lower()}', '{name}')"
    for rule_no, name in enumerate(OEMS, start=1)
)

VIEW_RULE_USAGE = f"""
WITH rules (rule_list, tested, rule_no, pattern, outcome) AS (
    SELECT 'family_year', 'key start', * FROM (VALUES {_FAMILY_ROWS})
    UNION ALL SELECT 'category', 'maker part', 1, 'helicopter', 'Helicopter'
    UNION ALL SELECT 'category', 'key pattern', * FROM (VALUES {_CATEGORY_ROWS})
    UNION ALL SELECT 'oem', 'maker start', * FROM (VALUES {_OEM_ROWS})
), fits AS (
    SELECT rule_list, rule_no, min(rule_no) OVER (PARTITION BY id, rule_list) AS first_no
    FROM (SELECT id, model_key, {fold_case_and_accents_sql("model_key")} AS family, {fold_case_and_accents_sql("manufacturer")} AS maker FROM fleet_records)
    JOIN rules ON CASE tested
        WHEN 'key start' THEN family ^@ pattern
        WHEN 'key pattern' THEN regexp_matches(upper(model_key), '^(' || pattern || ')')
        WHEN 'maker start' THEN maker ^@ pattern
        ELSE contains(maker, pattern) END
)
SELECT rule_list, rule_no, pattern, outcome, count(first_no) AS n_matched,
    count(*) FILTER (first_no = rule_no) AS n_decided
FROM rules LEFT JOIN fits USING (rule_list, rule_no) GROUP BY ALL"""

_YEAR_COVERAGE_PCT = rounded_ratio_sql(
    "100 * aircraft_with_year", "aircraft_count_total", 2
)

REPORT_EXTRACTS = f"""
SELECT report, label, region, country, aircraft_count, aircraft_with_year, avg_entry_year, pct_modern_2015,
    pct_modern_2010, modernity_score, coverage_pct
FROM (
    SELECT 'region' AS report, region AS label, * EXCLUDE (region)
    FROM ({MODERNITY_BY_REGION}) WHERE NOT {is_blank_sql("region")}
    UNION ALL BY NAME
    SELECT 'category' AS report, aircraft_category AS label, * FROM ({MODERNITY_BY_CATEGORY})
    UNION ALL BY NAME
    SELECT 'oem' AS report, oem AS label, aircraft_count_total AS aircraft_count, {_YEAR_COVERAGE_PCT} AS coverage_pct, *
    FROM ({MODERNITY_BY_OEM})
    UNION ALL BY NAME
    SELECT 'airline' AS report, airline_name AS label, * FROM ({MODERNITY_SCORE_BY_AIRLINE})
)"""

REPORT_CHART_SERIES = f"""
WITH bars (chart, label, bar_value, bar_text) AS (
    SELECT 'region_pct_modern_2015', region, pct_modern_2015, printf('%.2f%%', pct_modern_2015)
    FROM ({MODERNITY_BY_REGION})
    UNION ALL
    SELECT 'category_counts', aircraft_category, aircraft_count, replace(format('{{:,}}', aircraft_count), ',', ' ')
    FROM ({MODERNITY_BY_CATEGORY})
    UNION ALL
    SELECT 'oem_total_count', oem, aircraft_count_total, CASE
        WHEN aircraft_count_total >= 1000000 THEN printf('%.1fM', {rounded_ratio_sql("aircraft_count_total", "1000000", 1)})
        WHEN aircraft_count_total >= 1000 THEN printf('%.1fk', {rounded_ratio_sql("aircraft_count_total", "1000", 1)})
        ELSE aircraft_count_total::VARCHAR END
    FROM ({MODERNITY_BY_OEM})
    UNION ALL
    SELECT 'oem_coverage_pct', oem, {_YEAR_COVERAGE_PCT}, printf('%.2f%%', {_YEAR_COVERAGE_PCT}) FROM ({MODERNITY_BY_OEM})
)
SELECT chart, (row_number() OVER (PARTITION BY chart ORDER BY bar_value DESC, label))::INT AS bar_no,
    label, bar_value, bar_text
FROM bars WHERE NOT {is_blank_sql("label")} QUALIFY max(bar_value) OVER (PARTITION BY chart) > 0"""

REPORT_SCORE_SCATTER = f"""
SELECT airline_name, region, country, aircraft_count, log10(aircraft_count) AS log10_aircraft_count, modernity_score
FROM ({MODERNITY_SCORE_BY_AIRLINE})"""


def airline_features_sql(fleet_query: str, order_by: str) -> str:
    """Build the airline features query. Country and region come from each airline's first row by ``order_by``."""
    return f"""
SELECT {trim_sql("f.airline_name")} AS airline_name, first({trim_sql("f.country")} ORDER BY {order_by}) AS country,
    first({trim_sql("f.region")} ORDER BY {order_by}) AS region, sum(entry_year) / count(*) AS avg_entry_year,
    count(*) FILTER (entry_year >= 2015) AS modern_count_2015,
    count(*) FILTER (entry_year >= 2010) AS modern_count_2010,
    count(DISTINCT aircraft_type) AS diversity_score, count(*) AS fleet_size,
    100 * modern_count_2015 / fleet_size AS pct_modern_2015, 100 * modern_count_2010 / fleet_size AS pct_modern_2010,
    modern_count_2015 / fleet_size AS modernity_index
FROM ({fleet_query}) f
WHERE entry_year IS NOT NULL AND NOT ({is_blank_sql("f.airline_name")} OR {is_blank_sql("f.country")} OR {is_blank_sql("f.region")})
GROUP BY 1"""


AIRLINE_FEATURES = airline_features_sql("FROM fleet_records", "id")

_CLAMPED_INDEX = "if(modernity_index IS NULL OR isnan(modernity_index), 0, greatest(0, least(1, modernity_index)))"
_PROFILES = (
    f"SELECT * REPLACE ({_CLAMPED_INDEX} AS modernity_index) FROM airline_profiles"
)

AIRLINE_SCORES = (
    f"SELECT * EXCLUDE (cluster_label) FROM ({_PROFILES}) WHERE fleet_size >= 5"
)

FEATURE_FILTER_COUNTS = f"""
WITH s1 AS (SELECT *, nullif({trim_sql("airline_name")}, '') AS airline FROM fleet_records),
    s2 AS (FROM s1 WHERE entry_year IS NOT NULL),
    s3 AS (FROM s2 WHERE NOT {is_blank_sql("country")} AND NOT {is_blank_sql("region")}),
    s4 AS (FROM s3 WHERE airline IS NOT NULL),
    s5 AS (FROM s4 QUALIFY count(*) OVER (PARTITION BY airline) >= 5)
SELECT 1 AS stage_no, 'all' AS stage, count(*) AS n_rows, count(DISTINCT airline) AS n_airlines FROM s1
UNION ALL SELECT 2, 'has_year', count(*), count(DISTINCT airline) FROM s2
UNION ALL SELECT 3, 'has_geography', count(*), count(DISTINCT airline) FROM s3
UNION ALL SELECT 4, 'has_airline', count(*), count(DISTINCT airline) FROM s4
UNION ALL SELECT 5, 'min_fleet', count(*), count(DISTINCT airline) FROM s5"""

_HAS_PLAUSIBLE_YEAR = "coalesce(entry_year BETWEEN 1950 AND 2026, false)"
_AIRLINE_ROW_COUNTS = """
SELECT coalesce(airline_name, 'Unknown') AS airline_name, count(*) AS n_rows FROM fleet_records GROUP BY 1"""

QUALITY_REPORT = f"""
SELECT count(*) AS n_rows, count(*) - count(entry_year) AS year_null, count(entry_year) AS year_numeric,
    count(*) FILTER ({_HAS_PLAUSIBLE_YEAR}) AS year_plausible, (min(entry_year) FILTER ({_HAS_PLAUSIBLE_YEAR}))::INT AS year_min,
    (max(entry_year) FILTER ({_HAS_PLAUSIBLE_YEAR}))::INT AS year_max, (SELECT count(*) FROM ({_AIRLINE_ROW_COUNTS})) AS n_airlines,
    (SELECT count(*) FROM ({_AIRLINE_ROW_COUNTS}) a WHERE a.n_rows >= 5) AS n_airlines_min_fleet,
    count(DISTINCT aircraft_type) AS n_types,
    count(DISTINCT aircraft_type) FILTER (NOT {_HAS_PLAUSIBLE_YEAR}) AS n_types_lacking_year,
    avg((entry_year IS NULL)::INT) AS share_year_null, avg({_HAS_PLAUSIBLE_YEAR}::INT) AS share_year_plausible,
    avg((coalesce(region, 'Unknown') = 'Unknown')::INT) AS share_unknown_region
FROM fleet_records"""


def _lowest_coverage_sql(group_col: str, min_rows: int) -> str:
    coverage_query = f"""
SELECT {group_col}, count(*) AS n_rows, count(*) FILTER ({_HAS_PLAUSIBLE_YEAR}) AS with_year, with_year / n_rows AS share_with_year
FROM fleet_records WHERE {group_col} IS NOT NULL GROUP BY 1 HAVING n_rows >= {min_rows}"""
    return _top_n_sql(coverage_query, f"share_with_year, n_rows DESC, {group_col}", 20)


YEAR_COVERAGE_BY_TYPE = _lowest_coverage_sql("aircraft_type", 1)

YEAR_COVERAGE_BY_AIRLINE = _lowest_coverage_sql("airline_name", 50)

TOP_AIRLINES_BY_VOLUME = _top_n_sql(
    _AIRLINE_ROW_COUNTS, "n_rows DESC, airline_name", 10
)

REGION_ROW_COUNTS = "SELECT coalesce(region, 'Unknown') AS region, count(*) AS n_rows FROM fleet_records GROUP BY 1"

_FILTERED_PROFILES = f"({_PROFILES}) WHERE region IS NOT NULL AND fleet_size >= 5"
_KPI_AGGREGATES = """count(profile_id) AS n_airlines, avg(modernity_index) AS mean_index,
    coalesce(sum(fleet_size) // nullif(count(profile_id), 0), 0)::BIGINT AS mean_fleet_size,
    first(airline_name ORDER BY modernity_index DESC, profile_id) AS top_airline, max(modernity_index) AS top_index"""

DASHBOARD_KPIS = f"SELECT {_KPI_AGGREGATES} FROM {_FILTERED_PROFILES}"

DASHBOARD_KPI_GRID = f"""
WITH grid AS (
    SELECT region, unnest(range(5, 201))::INT AS min_fleet
    FROM (SELECT DISTINCT region FROM airline_profiles WHERE region IS NOT NULL)
)
SELECT grid.region, min_fleet, {_KPI_AGGREGATES}
FROM grid LEFT JOIN ({_PROFILES}) p ON p.region = grid.region AND p.fleet_size >= min_fleet
GROUP BY 1, 2"""

DASHBOARD_REGION_RANKING = f"""
SELECT region, (row_number() OVER (ORDER BY round(avg(modernity_index), 9), region))::INT AS place,
    count(*) AS n_airlines, avg(modernity_index) AS mean_index
FROM {_FILTERED_PROFILES} GROUP BY region"""

DASHBOARD_AIRLINE_LIST = f"""
SELECT profile_id, row_number() OVER (ORDER BY modernity_index DESC, profile_id) AS place, airline_name, region,
    fleet_size, modernity_index, new_gen_share, cluster_label
FROM {_FILTERED_PROFILES}"""

FEATURE_MATRIX = f"""
SELECT profile_id, cluster_label, fleet_size, coalesce(diversity_score, 0) AS diversity_score, modernity_index,
    if(isfinite(new_gen_share), new_gen_share, 0) AS new_gen_share
FROM ({_PROFILES}) WHERE fleet_size >= 5"""

CLUSTER_PROFILES = f"""
SELECT cluster_label, count(*) AS n_airlines, avg(fleet_size) AS mean_fleet_size,
    avg(diversity_score) AS mean_diversity_score, avg(modernity_index) AS mean_modernity_index,
    avg(new_gen_share) AS mean_new_gen_share
FROM ({FEATURE_MATRIX}) WHERE cluster_label >= 0 GROUP BY cluster_label"""
