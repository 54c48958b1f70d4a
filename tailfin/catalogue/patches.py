"""Fill a fleet's missing model names from manual patches and patches generated from type codes."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tailfin.catalogue.inventory import count_types
from tailfin.functions.numbers import fill_zero
from tailfin.functions.rules import first_match
from tailfin.functions.text import has_text, strip
from tailfin.operators.columns import require_columns, with_defaults
from tailfin.operators.dedupe import keep_first, keep_last
from tailfin.operators.joins import anti_join_aggregated, lookup_join
from tailfin.operators.ranking import order_by_count_desc
from tailfin.session import checkpoint, run_concurrently
from tailfin.sources.tables import read_table, read_tables
from tailfin.sources.workspace import Workspace

# (LIKE pattern, proposed model name) pairs for well-known type codes.
NAME_PROPOSAL_RULES = (
    ("P28%", "Piper PA-28"),
    ("PA3%", "Piper PA-31 Navajo"),
    ("P31%", "Piper PA-31 Navajo"),
    ("C4%", "Cessna 400 series"),
    ("BE%", "Beechcraft aircraft"),
    ("UH%", "Bell helicopter"),
    ("MA60", "Xian MA60"),
)
PATCH_COLUMNS = ("aircraft_type", "model_name_manual")


def clean_patch_lines(patch: DataFrame) -> DataFrame:
    """Drop patch lines with a blank type or name, and trim both columns."""
    require_columns(patch, PATCH_COLUMNS, "The patch")
    valid_lines = patch.filter(
        has_text("aircraft_type") & has_text("model_name_manual")
    )
    return valid_lines.withColumns({column: strip(column) for column in PATCH_COLUMNS})


def get_first_name_per_type(patch: DataFrame) -> DataFrame:
    """Deduplicate a patch by type, keeping the name from the first valid line."""
    return keep_first(clean_patch_lines(patch), ["aircraft_type"], ["line_no"]).select(
        *PATCH_COLUMNS
    )


def propose_names(types: DataFrame) -> DataFrame:
    """Generate a patch for the upper-cased type codes that match :data:`NAME_PROPOSAL_RULES`."""
    require_columns(types, ["aircraft_type"], "The list of types")
    codes = (
        types.select("aircraft_type")
        .distinct()
        .select(F.upper(strip("aircraft_type")).alias("aircraft_type"))
    )
    proposed_name = first_match(
        (F.col("aircraft_type").like(pattern), name)
        for pattern, name in NAME_PROPOSAL_RULES
    )
    return (
        codes.groupBy("aircraft_type")
        .agg(F.min(proposed_name).alias("model_name_manual"))
        .dropna(subset="model_name_manual")
    )


def merge_patches(manual_patch: DataFrame, proposed_patch: DataFrame) -> DataFrame:
    """Return one name per type with its ``origin``, preferring the last manual line over the proposed name."""
    manual_lines = clean_patch_lines(manual_patch).select(
        *PATCH_COLUMNS, F.lit("manual").alias("origin"), "line_no"
    )
    proposed_lines = clean_patch_lines(proposed_patch).select(
        *PATCH_COLUMNS, F.lit("autogen").alias("origin")
    )
    lines = manual_lines.unionByName(proposed_lines, allowMissingColumns=True)
    return keep_last(
        lines, ["aircraft_type"], [F.col("origin") == "manual", "line_no"]
    ).drop("line_no")


def fill_names(fleet: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Fill blank model names from a patch with one name per type, flagging updated rows in ``was_filled``."""
    keyed_fleet = _ensure_model_name_column(fleet).withColumn(
        "_type", F.when(~has_text("model_name"), strip("aircraft_type"))
    )
    name_lookup = name_lookup.select(
        F.col("aircraft_type").alias("_type"), F.col("model_name_manual").alias("_name")
    )
    return (
        lookup_join(keyed_fleet, name_lookup, "_type", key_profile=keyed_fleet)
        .withColumns(
            {
                "model_name": F.coalesce("_name", "model_name"),
                "was_filled": F.col("_name").isNotNull(),
            }
        )
        .drop("_type", "_name")
    )


def count_unnamed(fleet: DataFrame) -> DataFrame:
    """Count the rows with a blank model name per aircraft type."""
    return count_types(_ensure_model_name_column(fleet).filter(~has_text("model_name")))


def find_conflicts(patch: DataFrame, fleet: DataFrame) -> DataFrame:
    """Return the types that a patch maps to multiple names, with the number of unnamed aircraft affected."""
    name_stats = (
        clean_patch_lines(patch)
        .groupBy(*PATCH_COLUMNS)
        .agg(
            F.count("*").alias("n_lines"),
            F.min("line_no").alias("first"),
            F.max("line_no").alias("last"),
        )
    )
    type_stats = name_stats.groupBy("aircraft_type").agg(
        F.sum("n_lines").alias("n_lines"),
        F.count("*").alias("n_names"),
        F.min_by("model_name_manual", "first").alias("first_name"),
        F.max_by("model_name_manual", "last").alias("last_name"),
    )
    conflicts = type_stats.filter(F.col("n_names") > 1).join(
        count_unnamed(fleet), "aircraft_type", "left"
    )
    return conflicts.withColumn("rows_affected", fill_zero("n_rows")).drop("n_rows")


def _ensure_model_name_column(fleet: DataFrame) -> DataFrame:
    require_columns(fleet, ["aircraft_type"], "The fleet")
    return with_defaults(fleet, {"model_name": F.lit(None).cast("string")})


def _count_missing_names(fleet: DataFrame) -> DataFrame:
    return (
        _ensure_model_name_column(fleet)
        .filter(has_text("aircraft_type"))
        .groupBy(strip("aircraft_type").alias("aircraft_type"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~has_text("model_name")).alias("missing_before"),
        )
    )


def _compute_patch_impact(type_counts: DataFrame, merged_patch: DataFrame) -> DataFrame:
    """Count filled and remaining rows for each type with missing names. A patch fills all or none per type."""
    n_filled = F.when(F.col("origin").isNotNull(), F.col("missing_before")).otherwise(0)
    return (
        type_counts.filter(F.col("missing_before") > 0)
        .join(merged_patch, "aircraft_type", "left")
        .withColumns(
            {"n_filled": n_filled, "missing_after": F.col("missing_before") - n_filled}
        )
        .select(
            *type_counts.columns,
            "n_filled",
            "missing_after",
            "model_name_manual",
            "origin"
        )
    )


def _store_patched(
    fleet: DataFrame, name_lookup: DataFrame, workspace: Workspace
) -> DataFrame:
    n_filled = F.count_if("was_filled")
    n_missing = F.count_if(~has_text("model_name"))
    observation = Observation()
    patched = fill_names(fleet, name_lookup).observe(
        observation,
        (n_filled + n_missing).alias("missing_before"),
        n_filled.alias("fillable"),
        n_missing.alias("missing_after"),
    )
    stored = workspace.table("fleet_patched").replace(patched)
    workspace.report("patch_apply", observation.get)
    return stored


def patch_autogen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Propose and export model names for the fleet's types from well-known code prefixes."""
    proposed_patch = propose_names(read_table(spark, data_dir, "fleet_records"))
    return Workspace(spark, out_dir).publish("patch_autogen", proposed_patch)


def patch_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the manual and proposed patches and export the result. Manual entries take precedence."""
    fleet, manual_patch = read_tables(spark, data_dir, "fleet_records", "type_patches")
    return Workspace(spark, out_dir).publish(
        "patch_merged", merge_patches(manual_patch, propose_names(fleet))
    )


def patch_apply(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fill the fleet's missing model names from the manual patch.

    Stores the patched fleet as a new version, reports fill counts and exports the types left unnamed.
    """
    fleet, patch = read_tables(spark, data_dir, "fleet_records", "type_patches")
    workspace = Workspace(spark, out_dir)
    patched = _store_patched(fleet, get_first_name_per_type(patch), workspace)
    workspace.export_csv(
        "types_still_unnamed",
        count_unnamed(patched),
        order_by_count_desc("aircraft_type"),
    )
    return patched.select("id", "aircraft_type", "model_name", "was_filled")


def types_still_unnamed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List and export the types that would still have missing names after applying the manual patch."""
    fleet, patch = read_tables(spark, data_dir, "fleet_records", "type_patches")
    still_unnamed = anti_join_aggregated(
        count_unnamed(fleet), clean_patch_lines(patch), ["aircraft_type"]
    )
    return Workspace(spark, out_dir).publish(
        "types_still_unnamed", still_unnamed, order_by_count_desc("aircraft_type")
    )


def patch_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find types with conflicting patch lines. Applying a patch uses the first line, while merging uses the last."""
    return find_conflicts(
        *read_tables(spark, data_dir, "type_patches", "fleet_records")
    )


def patch_cycle_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Generate a patch, merge it with the manual patch, apply the result and return the impact per type.

    The exported list of types that remain unnamed can be used as the exclusion list for type resolution.
    """
    fleet, manual_patch = read_tables(spark, data_dir, "fleet_records", "type_patches")
    workspace = Workspace(spark, out_dir)
    type_counts = checkpoint(_count_missing_names(fleet))
    proposed_patch = propose_names(type_counts)
    merged_patch = checkpoint(merge_patches(manual_patch, proposed_patch))
    impact = _compute_patch_impact(type_counts, merged_patch)
    still_unnamed = impact.filter(F.col("missing_after") > 0).select(
        "aircraft_type", F.col("missing_after").alias("n_rows")
    )
    run_concurrently(
        spark,
        lambda: _store_patched(fleet, merged_patch, workspace),
        lambda: workspace.export_csv("patch_autogen", proposed_patch),
        lambda: workspace.export_csv("patch_merged", merged_patch),
        lambda: workspace.export_csv(
            "types_still_unnamed", still_unnamed, order_by_count_desc("aircraft_type")
        ),
    )
    return impact
