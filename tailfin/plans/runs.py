"""Pipeline entry points: preparation, analysis, full refresh, reports and dashboard.

An interrupted run resumes after its last completed stage when given the same ``out_dir``, inputs and
parameters. ``source`` selects the preparation input: scraped rows, CSV sheets or workbooks. If
``fetch`` is provided, aircraft types are looked up live instead of in the recorded responses.
"""

from pyspark.sql import DataFrame, SparkSession

from tailfin.analytics.dashboard import Regions, export_dashboard
from tailfin.fleet.enrichment import ENRICHED_FLEET_TABLE
from tailfin.ml.points import FEATURES
from tailfin.ml.segmentation import CLUSTERS_TABLE
from tailfin.plans.progress import run_stages
from tailfin.plans.stages import RECORDS, SCRAPED, PipelineStages
from tailfin.settings import MIN_FLEET_SIZE, SEED
from tailfin.sources.web import Fetch
from tailfin.sources.workspace import Workspace

_PREPARATION_STAGES = ("clean", "inventory", "resolve", "enrich")

# Ordered stages of each run, given as PipelineStages method names.
RUN_STAGES = {
    "preparation": _PREPARATION_STAGES,
    "report": (*_PREPARATION_STAGES, "records", "reports"),
    "analysis": ("features_of_records", "scores", "segments"),
    "full_refresh": (
        *_PREPARATION_STAGES,
        "features_of_enriched",
        "scores",
        "segments",
    ),
}


def _execute_run(
    run: str, stages: PipelineStages, resume: bool = True, only: str | None = None
) -> None:
    stages_by_name = {name: getattr(stages, name) for name in RUN_STAGES[run]}
    run_stages(run, stages_by_name, stages.workspace, resume, only, stages.identity())


def run_stage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    run: str,
    stage: str,
    seed: int = SEED,
    fetch: Fetch | None = None,
    source: str = SCRAPED,
) -> None:
    """Run a single stage against the stored output of its upstream stages."""
    _execute_run(
        run,
        PipelineStages(data_dir, Workspace(spark, out_dir), seed, fetch, source),
        only=stage,
    )


def preparation_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    resume: bool = True,
    fetch: Fetch | None = None,
    source: str = SCRAPED,
) -> DataFrame:
    """Clean the aircraft lists, re-resolve their types, and enrich them with models and regions."""
    stages = PipelineStages(
        data_dir, Workspace(spark, out_dir), fetch=fetch, source=source
    )
    _execute_run("preparation", stages, resume)
    return stages.stored(ENRICHED_FLEET_TABLE).drop("cleaned_at", "manufacturer")


def report_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    resume: bool = True,
    fetch: Fetch | None = None,
    source: str = SCRAPED,
) -> DataFrame:
    """Prepare the fleet, export its report files, and return it in the consolidated fleet schema.

    Afterwards ``out_dir`` can be used as the data directory for the views, patches and quality reports.
    """
    stages = PipelineStages(
        data_dir, Workspace(spark, out_dir), fetch=fetch, source=source
    )
    _execute_run("report", stages, resume)
    return stages.stored(RECORDS)


def analysis_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    resume: bool = True,
    seed: int = SEED,
) -> DataFrame:
    """Compute features, scores and segments from the consolidated fleet, and save the models."""
    stages = PipelineStages(data_dir, Workspace(spark, out_dir), seed)
    _execute_run("analysis", stages, resume)
    return stages.stored(CLUSTERS_TABLE).select(
        "airline_name", "region", *FEATURES, "cluster", "pca_1", "pca_2"
    )


def full_refresh_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    resume: bool = True,
    seed: int = SEED,
    fetch: Fetch | None = None,
    source: str = SCRAPED,
) -> DataFrame:
    """Run the full pipeline, from aircraft lists to scored and segmented airlines."""
    stages = PipelineStages(data_dir, Workspace(spark, out_dir), seed, fetch, source)
    _execute_run("full_refresh", stages, resume)
    return stages.stored(CLUSTERS_TABLE).drop("new_gen_share", "pca_1", "pca_2")


def dashboard_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    regions: Regions = None,
    min_fleet: int = MIN_FLEET_SIZE,
) -> DataFrame:
    """Export the dashboard tables for the latest analysis or refresh, and return a summary of its segments.

    If ``out_dir`` contains no segmented airlines yet, the analysis is run first.
    """
    workspace = Workspace(spark, out_dir)
    clusters_table = workspace.table(CLUSTERS_TABLE)
    if not clusters_table.exists():
        _execute_run("analysis", PipelineStages(data_dir, workspace))
    return export_dashboard(clusters_table.read(), workspace, regions, min_fleet)
