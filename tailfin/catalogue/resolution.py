"""Resolve the model name and entry year for every aircraft type in use."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailfin.catalogue.cache import (
    CACHE_COLUMNS,
    add_change_kind,
    probe_cache,
    upsert_cache,
)
from tailfin.catalogue.crawl import ResponseLog, crawl, fetch_type_lists
from tailfin.catalogue.inventory import drop_excluded, flag_excluded, read_inventory
from tailfin.catalogue.lookup import add_claim_years, add_lead_years, match_entities
from tailfin.catalogue.names import NameSources, resolve_type_names
from tailfin.functions.numbers import fill_zero
from tailfin.operators.dedupe import keep_first
from tailfin.operators.joins import lookup_join
from tailfin.session import checkpoint, run_concurrently
from tailfin.sources.stored import VersionedTable, make_upsert_merge
from tailfin.sources.tables import read_optional_table, read_table
from tailfin.sources.web import Fetch
from tailfin.sources.workspace import Workspace

CACHE_TABLE = "year_cache"

# Saves newly resolved years, one per normalized model name, so they survive an interrupted run.
SaveCallback = Callable[[DataFrame], object]

# Run summary metric -> the outcomes it counts.
_SUMMARY_COUNTS = {
    "n_excluded": ("excluded",),
    "n_found": ("found_claim", "found_lead"),
    "n_cache_hits": ("cache_hit",),
    "n_no_model": ("no_model",),
    "n_no_entity": ("no_entity",),
    "n_no_claim_year": ("no_year", "found_lead"),
    "n_lead_hits": ("found_lead",),
    "n_errors": ("error",),
}


@dataclass(frozen=True)
class ResolutionInputs:
    """Inputs for type resolution. If ``fetch`` is set, crawled responses replace the recorded ones."""

    names: NameSources
    exclusions: DataFrame
    cache: DataFrame
    responses: DataFrame
    fetch: Fetch | None = None

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, fetch: Fetch | None = None
    ) -> "ResolutionInputs":
        """Read the inputs from ``data_dir``. All are optional, except the responses when ``fetch`` is not set."""
        read_responses = read_optional_table if fetch else read_table
        tables = run_concurrently(
            spark,
            lambda: NameSources.read(spark, data_dir),
            lambda: read_optional_table(spark, data_dir, "type_exclusions"),
            lambda: read_optional_table(spark, data_dir, "year_cache"),
            lambda: read_responses(spark, data_dir, "lookup_responses"),
        )
        return cls(*tables, fetch)


@dataclass(frozen=True)
class Resolution:
    """Resolution outcomes for every type in an inventory, including excluded types."""

    outcomes: DataFrame

    def models(self) -> DataFrame:
        """Return the model table, with one row per non-excluded type."""
        return self.outcomes.filter(F.col("outcome") != "excluded").select(
            "aircraft_type",
            F.when(F.col("outcome") != "no_model", F.col("model_name")).alias(
                "model_name"
            ),
            F.lit(None).cast("string").alias("manufacturer"),
            "entry_year",
            "source",
            "outcome",
        )

    def summary(self) -> DataFrame:
        """Return a single row with type counts by outcome and the fraction of types with an entry year."""
        outcome = F.col("outcome")
        n_types = F.count_if(outcome != "excluded")
        return self.outcomes.agg(
            n_types.alias("n_types"),
            *[
                F.count_if(outcome.isin(*outcomes)).alias(name)
                for name, outcomes in _SUMMARY_COUNTS.items()
            ],
            fill_zero(F.try_divide(F.count("entry_year"), n_types)).alias(
                "year_coverage"
            ),
        )


def resolve_types(
    inventory: DataFrame,
    inputs: ResolutionInputs,
    save: SaveCallback = lambda new_years: None,
) -> Resolution:
    """Resolve each type's model name and entry year, looking up the year on a cache miss.

    Types are prioritized by descending frequency. The first type to resolve a year for a normalized
    name makes it a cache hit for all later types. All lookups run together and priority is applied
    afterwards. ``save`` is called with the finalized years twice: after parsing the entities and
    again after parsing the articles.
    """
    types = checkpoint(
        probe_cache(_name_and_prioritize_types(inventory, inputs), inputs.cache)
    )
    is_miss = F.col("cache_state") == "miss"
    lookup_results = _look_up(types.filter(is_miss), inputs.responses, save)
    new_years = _get_first_result_per_name(lookup_results.dropna(subset="entry_year"))

    skipped_outcome = (
        F.when(F.col("is_excluded"), "excluded")
        .when(F.col("cache_state") == "hit", "cache_hit")
        .otherwise("no_model")
    )
    skipped = types.filter(~is_miss).withColumn("outcome", skipped_outcome)
    columns = ["aircraft_type", "model_name", "entry_year", "source", "outcome"]
    outcomes = skipped.select(columns).union(
        _propagate_lookup_results(lookup_results, new_years).select(columns)
    )
    _, outcomes = run_concurrently(
        inventory.sparkSession, lambda: save(new_years), lambda: checkpoint(outcomes)
    )
    return Resolution(outcomes)


def get_cache_table(workspace: Workspace) -> VersionedTable:
    """Return the workspace's year cache. Upserts are appended as deltas, so cost scales with the rows changed."""
    return workspace.table(CACHE_TABLE, make_upsert_merge(["model_name_norm"]))


def resolve_and_save(
    inventory: DataFrame, inputs: ResolutionInputs, workspace: Workspace
) -> Resolution:
    """Resolve types against the workspace's cache table, upsert new years and report the outcomes.

    The cache table is seeded from ``inputs.cache``, which is never modified. Years saved by
    an earlier or interrupted run are cache hits and are not looked up again.
    """
    cache_table = get_cache_table(workspace)
    if cache_table.exists():
        existing_cache = cache_table.read()
        inputs = replace(
            inputs,
            cache=upsert_cache(
                inputs.cache, existing_cache.dropna(subset="entry_year")
            ),
        )
        cache_table.add(inputs.cache.subtract(existing_cache))
    else:
        cache_table.add(upsert_cache(inputs.cache, inputs.cache.limit(0)))
    if inputs.fetch:
        inventory = checkpoint(inventory)
        inputs = _crawl_and_refresh_inputs(
            inventory, inputs, ResponseLog(workspace, inputs.fetch)
        )
    resolution = resolve_types(
        inventory,
        inputs,
        lambda new_years: cache_table.add(new_years.select(*CACHE_COLUMNS)),
    )
    workspace.report("type_resolution", resolution.summary().first().asDict())
    return resolution


def _crawl_and_refresh_inputs(
    inventory: DataFrame, inputs: ResolutionInputs, log: ResponseLog
) -> ResolutionInputs:
    fetch_type_lists(log)
    names = inputs.names.with_downloads(log.rows)
    crawl(
        resolve_type_names(drop_excluded(inventory, inputs.exclusions), names),
        inputs.cache,
        log,
    )
    return replace(inputs, names=names, responses=log.rows)


def _name_and_prioritize_types(
    inventory: DataFrame, inputs: ResolutionInputs
) -> DataFrame:
    """Return each type with its model name (null if excluded) and the sort key ``turn`` (most frequent first)."""
    return resolve_type_names(
        flag_excluded(inventory, inputs.exclusions), inputs.names
    ).select(
        "aircraft_type",
        "is_excluded",
        F.when(~F.col("is_excluded"), F.col("model_name")).alias("model_name"),
        F.struct((-F.col("n_rows")).alias("rarity"), "aircraft_type").alias("turn"),
    )


def _look_up(
    cache_misses: DataFrame, responses: DataFrame, save: SaveCallback
) -> DataFrame:
    """Look up each type independently, saving the claim years while the articles are parsed."""
    names = cache_misses.select(
        "aircraft_type", "turn", "model_name", "model_name_norm"
    )
    claims = checkpoint(add_claim_years(match_entities(names, responses), responses))
    # A claim year is not final if a higher-priority type with the same name may still get a year from its article.
    candidates = claims.filter(
        F.col("entry_year").isNotNull() | F.col("title_key").isNotNull()
    )
    _, lookup_results = run_concurrently(
        cache_misses.sparkSession,
        lambda: save(
            _get_first_result_per_name(candidates).dropna(subset="entry_year")
        ),
        lambda: checkpoint(add_lead_years(claims, responses)),
    )
    return lookup_results


def _get_first_result_per_name(lookup_results: DataFrame) -> DataFrame:
    years = lookup_results.select("model_name_norm", "turn", "entry_year", "source")
    return keep_first(years, ["model_name_norm"], ["turn"])


def _propagate_lookup_results(
    lookup_results: DataFrame, new_years: DataFrame
) -> DataFrame:
    """Copy each name's first resolved year and source to its lower-priority types and mark them as cache hits."""
    first_results = new_years.select(
        "model_name_norm", F.struct("turn", "entry_year", "source").alias("first")
    )
    is_lower_priority = F.col("turn") > F.col("first.turn")
    updates = {
        "entry_year": F.col("first.entry_year"),
        "source": F.col("first.source"),
        "outcome": "cache_hit",
    }
    return lookup_join(lookup_results, first_results, "model_name_norm").withColumns(
        {
            column: F.when(is_lower_priority, value).otherwise(F.col(column))
            for column, value in updates.items()
        }
    )


def type_metadata_resolve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fetch: Fetch | None = None,
) -> DataFrame:
    """Resolve the model name and entry year for every type in use, and export the model table.

    Lookups use ``fetch`` if given, otherwise the recorded responses in ``data_dir``. Rerunning an
    interrupted job with the same ``out_dir`` reuses all previously saved years and responses.
    """
    inventory = read_inventory(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    models = resolve_and_save(
        inventory, ResolutionInputs.read(spark, data_dir, fetch), workspace
    ).models()
    workspace.export_csv("aircraft_models", models.drop("outcome"))
    return models


def year_cache_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve the types and return the stored cache, each row marked as inserted, updated or kept."""
    inputs = ResolutionInputs.read(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    resolve_and_save(read_inventory(spark, data_dir), inputs, workspace)
    return add_change_kind(get_cache_table(workspace).read(), inputs.cache)


def resolve_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the type resolution outcomes without saving any results."""
    return resolve_types(
        read_inventory(spark, data_dir), ResolutionInputs.read(spark, data_dir)
    ).summary()
