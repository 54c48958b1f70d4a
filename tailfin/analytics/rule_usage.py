"""Match counts for the analysis view rules. Rules are ordered, so an earlier rule can shadow a later one."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailfin.analytics.view_definitions import query_dataframe
from tailfin.analytics.view_rules import RULE_INPUTS, RULE_LISTS, Rule
from tailfin.functions.numbers import sum_if
from tailfin.operators.columns import require_columns
from tailfin.sources.tables import read_table


def count_rule_usage(fleet_df: DataFrame) -> DataFrame:
    """Count the aircraft each rule matches (``n_matched``) and those it is the first to match (``n_decided``).

    Rules are evaluated once per distinct model key and manufacturer rather than per aircraft.
    """
    require_columns(fleet_df, ["model_key", "manufacturer"], "The fleet")
    model_counts_df = fleet_df.groupBy("model_key", "manufacturer").agg(
        F.count("*").alias("n_rows")
    )
    inputs_df = query_dataframe(
        model_counts_df, lambda table: f"SELECT n_rows, {RULE_INPUTS} FROM {table}"
    )
    matches_df = inputs_df.withColumns(
        {
            name: F.array(*[F.expr(rule.condition) for rule in rules])
            for name, rules in RULE_LISTS.items()
        }
    )
    usage_structs = [
        _rule_usage_struct(name, index, rule)
        for name, rules in RULE_LISTS.items()
        for index, rule in enumerate(rules)
    ]
    return matches_df.agg(F.array(*usage_structs).alias("usages")).select(
        F.inline("usages")
    )


def _rule_usage_struct(rule_list_name: str, index: int, rule: Rule) -> Column:
    match_flags = F.col(rule_list_name)
    return F.struct(
        F.lit(rule_list_name).alias("rule_list"),
        F.lit(index + 1).alias("rule_no"),
        F.lit(rule.pattern).alias("pattern"),
        F.lit(str(rule.value)).alias("outcome"),
        sum_if(match_flags[index], "n_rows").alias("n_matched"),
        sum_if(F.array_position(match_flags, True) == index + 1, "n_rows").alias(
            "n_decided"
        ),
    )


def view_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and first matches for each year, category and OEM rule to find unused and shadowed rules."""
    return count_rule_usage(read_table(spark, data_dir, "fleet_records"))
