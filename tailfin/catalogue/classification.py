"""Classify aircraft types by frequency, metadata completeness and remediation priority."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailfin.catalogue.inventory import count_types
from tailfin.functions.numbers import fill_zero, sum_if
from tailfin.functions.rules import contains_any, first_match
from tailfin.functions.text import strip
from tailfin.operators.columns import with_missing_columns
from tailfin.operators.ranking import order_by_count_desc, top_rows
from tailfin.schemas import SCHEMAS
from tailfin.session import checkpoint, run_concurrently
from tailfin.sources.tables import read_optional_table, read_table
from tailfin.sources.workspace import Workspace

# Keywords per category, matched against the lower-cased model name. The first match wins.
NAME_KEYWORDS = {
    "airliner": (
        "airbus a3",
        "boeing 7",
        "embraer e",
        "atr ",
        "dash 8",
        "bombardier",
        "comac",
        "sukhoi",
    ),
    "general_aviation": (
        "cessna",
        "piper",
        "beech",
        "cirrus",
        "diamond",
        "gulfstream",
        "learjet",
        "citation",
    ),
    "helicopter": ("helicopt", "eurocopter", "bell ", "robinson"),
    "military": (
        "military",
        "air force",
        "navy",
        "army",
        "lockheed",
        "northrop",
        "grumman",
    ),
}
# Fallback when no name keyword matches: regexes anchored at the start of the upper-cased type code.
CODE_PATTERNS = {
    "helicopter": r"R44|R66|(EC|AS|H)\d\d|(UH|MI)\d",
    "general_aviation": r"C[1-9]\d\d|P28|(PA|BE|SR|DA)\d\d",
    "airliner": r"(A319|A32[01]|A33[239]|A35[9K]|A2[01]N|B38M|B7[3-8]\w)$",
    "airliner_or_regional": r"E\d{3}|AT\d\d|CRJ\d|(DH8|SF3|SU9)\w",
    "military_or_special": r"C17|C5|KC\d\d|P3C|E3\w|TEX2|F\d\d",
}
NON_CORE_CATEGORIES = ("helicopter", "general_aviation", "military_or_special")
# Types with at least this many aircraft are fixed first.
PRIORITY_ROW_THRESHOLD = 1000
# Number of unnamed types in the manual review template.
REVIEW_TEMPLATE_ROWS = 60


def guess_category(aircraft_type: Column | str, model_name: Column | str) -> Column:
    """Infer a type's category from its model name, falling back to its type code."""
    name = F.lower(strip(model_name))
    code = F.upper(aircraft_type)
    name_rules = [
        (contains_any(name, keywords), category)
        for category, keywords in NAME_KEYWORDS.items()
    ]
    code_rules = [
        (code.rlike(f"^(?:{pattern})"), category)
        for category, pattern in CODE_PATTERNS.items()
    ]
    return first_match(name_rules + code_rules, "unknown")


def suggested_action() -> Column:
    """Return the suggested remediation for a classified type."""
    is_common = F.col("n_rows") >= PRIORITY_ROW_THRESHOLD
    is_non_core = F.col("guess_category").isin(*NON_CORE_CATEGORIES)
    is_name_missing = ~F.col("has_model_name")
    is_year_missing = ~F.col("has_entry_year")
    action_rules = (
        (
            is_name_missing & is_common,
            "PRIORITY: find model_name (manual mapping or alt source)",
        ),
        (
            is_year_missing & is_common,
            "PRIORITY: fix entry_year lookup for this model_name",
        ),
        (
            is_name_missing & is_non_core,
            "LOW/MED: optional (non-core) — can ignore or map later",
        ),
        (is_name_missing, "MED: need model_name to scrape entry_year"),
        (
            is_year_missing,
            "MED: improve scraping (try other queries / props / sources)",
        ),
    )
    return first_match(action_rules, "OK")


def classify_types(inventory: DataFrame, models: DataFrame) -> DataFrame:
    """Enrich each type with its catalogue entry, fleet share, inferred category and suggested action."""
    schema = SCHEMAS["aircraft_models"]
    total_rows = inventory.agg(F.sum("n_rows")).scalar()
    return (
        inventory.join(
            with_missing_columns(models, schema).select(schema.names),
            "aircraft_type",
            "left",
        )
        .withColumns(
            {
                "has_model_name": F.coalesce(F.col("model_name") != "", F.lit(False)),
                "has_entry_year": F.col("entry_year").isNotNull(),
                "share_rows": fill_zero(F.try_divide("n_rows", total_rows)),
                "guess_category": guess_category("aircraft_type", "model_name"),
            }
        )
        .withColumn("suggested_action", suggested_action())
    )


def summarise_coverage(classified: DataFrame) -> DataFrame:
    """Return a single-row summary of model name coverage (by type and aircraft) and entry year coverage (by type)."""
    has_name = F.col("has_model_name")
    n_types = F.count("*")
    n_rows = fill_zero(F.sum("n_rows"))
    n_with_name = F.count_if(has_name)
    n_with_year = F.count_if("has_entry_year")
    return classified.agg(
        n_types.alias("n_types"),
        n_with_name.alias("types_with_name"),
        n_with_year.alias("types_with_year"),
        F.try_divide(n_with_name, n_types).alias("share_types_with_name"),
        F.try_divide(n_with_year, n_types).alias("share_types_with_year"),
        n_rows.alias("total_rows"),
        F.try_divide(sum_if(has_name, "n_rows"), n_rows).alias("share_rows_with_name"),
        F.try_divide(sum_if(~has_name, "n_rows"), n_rows).alias(
            "share_rows_without_name"
        ),
    )


def _filter_unnamed(classified: DataFrame) -> DataFrame:
    return classified.filter(~F.col("has_model_name"))


def _to_review_template(types: DataFrame, *columns: str) -> DataFrame:
    return types.select(
        *columns, F.lit("").alias("model_name_suggested"), F.lit("").alias("notes")
    )


def _read_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    inventory = count_types(read_table(spark, data_dir, "fleet_records"))
    return classify_types(
        inventory, read_optional_table(spark, data_dir, "aircraft_models")
    )


def type_classification(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify every type and export the classification, the unnamed types and a mapping template."""
    classified = checkpoint(_read_classified(spark, data_dir))
    workspace = Workspace(spark, out_dir)
    unnamed = _filter_unnamed(classified)
    sort_order = order_by_count_desc("aircraft_type")
    template = _to_review_template(unnamed, "aircraft_type", "n_rows", "guess_category")
    run_concurrently(
        spark,
        lambda: workspace.export_csv("type_classification", classified, sort_order),
        lambda: workspace.export_csv("types_unnamed", unnamed, sort_order),
        lambda: workspace.export_csv(
            "types_unnamed_top",
            top_rows(unnamed, sort_order, REVIEW_TEMPLATE_ROWS),
            ["place"],
        ),
        lambda: workspace.export_csv("type_mapping_template", template, sort_order),
        lambda: workspace.report(
            "type_classification", summarise_coverage(classified).first().asDict()
        ),
    )
    return classified


def type_category_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the category of each aircraft type in the fleet."""
    return _read_classified(spark, data_dir).select("aircraft_type", "guess_category")


def classification_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the fleet the model catalogue covers."""
    return summarise_coverage(_read_classified(spark, data_dir))


def unnamed_types_top(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n: int = REVIEW_TEMPLATE_ROWS,
) -> DataFrame:
    """Export the ``n`` most common types without a model name as a manual review template."""
    top_unnamed = top_rows(
        _filter_unnamed(_read_classified(spark, data_dir)),
        order_by_count_desc("aircraft_type"),
        n,
    )
    template = _to_review_template(
        top_unnamed,
        "place",
        "aircraft_type",
        "n_rows",
        "share_rows",
        "guess_category",
        "suggested_action",
    )
    return Workspace(spark, out_dir).publish("unnamed_types_form", template, ["place"])
