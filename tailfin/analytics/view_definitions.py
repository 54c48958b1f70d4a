"""Spark SQL definitions of the seven analysis views over a fleet table.

Views are defined as SQL strings so that a published view reflects its table's current rows. The same
SQL runs against any DataFrame through :func:`query_dataframe`, so each view is defined only once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tailfin.analytics.view_rules import RULE_INPUTS, first_matching_rule_sql
from tailfin.functions.sql_text import fold_case_and_accents, percentage, rounded_ratio
from tailfin.settings import MODERN_YEAR_THRESHOLDS, REPORTING_YEAR

EARLIEST_YEAR = 1900
# Minimum number of aircraft with a valid entry year for an airline to get a modernity score.
MIN_SCORED_FLEET = 10

# The latest valid entry year; None means the current calendar year at query time.
Year = int | None

_AIRCRAFT_COLUMNS = "id, airline_name, country, region, aircraft_type, registration, total_fleet_size, manufacturer, model_key"
_METRIC_COLUMNS = "aircraft_count, avg_entry_year, " + ", ".join(
    f"pct_modern_{year}" for year in MODERN_YEAR_THRESHOLDS
)
_PARTIAL_AGGREGATES = "count(*) AS n_dated, sum(entry_year) AS year_sum, " + ", ".join(
    f"count_if(entry_year >= {year}) AS n_since_{year}"
    for year in MODERN_YEAR_THRESHOLDS
)


def query_dataframe(df: DataFrame, build_query: Callable[[str], str]) -> DataFrame:
    """Run a SQL query against ``df``; ``build_query`` takes a table name and returns the query."""
    placeholder = "\0"
    template = (
        build_query(placeholder)
        .replace("{", "{{")
        .replace("}", "}}")
        .replace(placeholder, "{frame}")
    )
    return df.sparkSession.sql(template, frame=df)


def base(fleet: str, current_year: Year = REPORTING_YEAR) -> str:
    """Build SQL that selects every aircraft, with out-of-range entry years set to null."""
    return f"""
        SELECT {_AIRCRAFT_COLUMNS}, if({_has_valid_year_sql(current_year)}, CAST(entry_year AS INT), NULL) AS entry_year
        FROM {fleet}"""


def base_estimated(fleet: str, current_year: Year = REPORTING_YEAR) -> str:
    """Build SQL for each aircraft's actual entry year, its model family estimate, and the first non-null of the two."""
    return f"""
        SELECT *, coalesce(entry_year_real, entry_year_est) AS entry_year_used
        FROM (
            SELECT {_AIRCRAFT_COLUMNS}, entry_year AS entry_year_real, {first_matching_rule_sql("family_year")} AS entry_year_est
            FROM (SELECT *, {RULE_INPUTS} FROM ({base(fleet, current_year)}))
        )"""


def by_airline(fleet: str, current_year: Year = REPORTING_YEAR) -> str:
    """Build SQL for fleet size, mean entry year and modern share by airline, region and country (valid years only)."""
    label_columns = ["airline_name", "region", "country"]
    return metrics_by_label_sql(
        f"({aggregate_by_raw_label_sql(fleet, label_columns, current_year)})",
        label_columns,
    )


def by_region(fleet: str, current_year: Year = REPORTING_YEAR) -> str:
    """Build SQL for fleet size, mean entry year and modern share by region (valid years only)."""
    return region_figures(
        f"({aggregate_by_raw_label_sql(fleet, ['region'], current_year)})"
    )


def by_category(fleet: str, current_year: Year = REPORTING_YEAR) -> str:
    """Build SQL for fleet size, mean entry year and modern share by aircraft category (valid years only)."""
    partial_agg_sql = aggregate_by_raw_label_sql(
        fleet, ["model_key", "manufacturer"], current_year
    )
    return f"""
        SELECT aircraft_category, {_METRIC_COLUMNS}
        FROM (
            SELECT aircraft_category, {_metrics_sql()}
            FROM (
                SELECT *, {first_matching_rule_sql("category", default="Other")} AS aircraft_category
                FROM (SELECT *, {RULE_INPUTS} FROM ({partial_agg_sql}))
            )
            GROUP BY aircraft_category
        )"""


def by_oem(fleet: str, current_year: Year = REPORTING_YEAR) -> str:
    """Build SQL for fleet size and modern share by major commercial OEM, falling back to estimated years.

    Other manufacturers are filtered out with a predicate on an aggregate. Spark would push a plain null
    check down to the scan and evaluate the rules per aircraft rather than per pre-aggregated group.
    """
    count_with_year_sql = "sum(if(year_used IS NULL, 0, n_aircraft))"
    modern_shares_sql = ", ".join(
        f"{percentage(f'sum(if(year_used >= {year}, n_aircraft, 0))', count_with_year_sql)} AS pct_modern_{year}"
        for year in MODERN_YEAR_THRESHOLDS
    )
    model_counts_sql = f"SELECT model_key, manufacturer, entry_year, count(*) AS n_aircraft FROM ({base(fleet, current_year)})"
    return f"""
        SELECT oem, sum(n_aircraft) AS aircraft_count_total, {count_with_year_sql} AS aircraft_with_year, {modern_shares_sql}
        FROM (
            SELECT n_aircraft, {first_matching_rule_sql("oem")} AS oem,
                coalesce(entry_year, {first_matching_rule_sql("family_year")}) AS year_used
            FROM (SELECT *, {RULE_INPUTS} FROM ({model_counts_sql} GROUP BY ALL))
        )
        GROUP BY oem
        HAVING count(oem) > 0"""


def score_by_airline(fleet: str, current_year: Year = REPORTING_YEAR) -> str:
    """Build SQL that scores fleets meeting the minimum size: the strict modern share plus half the lenient one."""
    strict_pct, lenient_pct = (
        f"CAST(pct_modern_{year} AS DECIMAL(5, 2))" for year in MODERN_YEAR_THRESHOLDS
    )
    return f"""
        SELECT airline_name, region, country, {_METRIC_COLUMNS},
            CAST(round({strict_pct} + 0.5 * {lenient_pct}, 2) AS DOUBLE) AS modernity_score
        FROM ({by_airline(fleet, current_year)})
        WHERE aircraft_count >= {MIN_SCORED_FLEET}"""


def aggregate_by_raw_label_sql(
    fleet: str, label_columns: Sequence[str], current_year: Year = REPORTING_YEAR
) -> str:
    """Build SQL for additive partial aggregates by raw label value, over aircraft with a valid entry year.

    Expensive string rules then run on these rows rather than on every aircraft.
    """
    return f"""
        SELECT {", ".join(label_columns)}, min(id) AS first_id, {_PARTIAL_AGGREGATES}
        FROM {fleet}
        WHERE {_has_valid_year_sql(current_year)}
        GROUP BY {", ".join(label_columns)}"""


def metrics_by_label_sql(tallies: str, label_columns: Sequence[str]) -> str:
    """Build SQL that merges partial aggregates by label, ignoring case and accents and keeping the lowest id's label."""
    return f"""
        SELECT {", ".join(f"min_by({column}, first_id) AS {column}" for column in label_columns)}, {_metrics_sql()}
        FROM (SELECT *, {", ".join(f"{fold_case_and_accents(column)} AS {column}_key" for column in label_columns)} FROM {tallies})
        GROUP BY {", ".join(f"{column}_key" for column in label_columns)}"""


def region_figures(tallies: str) -> str:
    """Build SQL for the regional view from partial aggregates by region."""
    return f"SELECT region, {_METRIC_COLUMNS} FROM ({metrics_by_label_sql(tallies, ['region'])})"


def _has_valid_year_sql(current_year: Year) -> str:
    max_year = "year(current_date())" if current_year is None else int(current_year)
    return f"entry_year BETWEEN {EARLIEST_YEAR} AND {max_year}"


def _metrics_sql() -> str:
    count_sql = "sum(n_dated)"
    modern_metrics_sql = ", ".join(
        f"sum(n_since_{year}) AS modern_count_{year}, {percentage(f'sum(n_since_{year})', count_sql)} AS pct_modern_{year}"
        for year in MODERN_YEAR_THRESHOLDS
    )
    return f"{count_sql} AS aircraft_count, {rounded_ratio('sum(year_sum)', count_sql, 4)} AS avg_entry_year, {modern_metrics_sql}"


VIEWS = {
    "v_fleet_base": base,
    "v_fleet_base_estimated": base_estimated,
    "v_modernity_by_airline": by_airline,
    "v_modernity_by_region": by_region,
    "v_modernity_by_aircraft_category": by_category,
    "v_modernity_by_oem_commercial": by_oem,
    "v_modernity_score_by_airline": score_by_airline,
}
