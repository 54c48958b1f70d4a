"""Pipeline stages. Each reads the stored output of its upstream stages, so it can also run on its own."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tailfin.analytics.features import build_features, build_scores
from tailfin.analytics.reports import report_extracts
from tailfin.catalogue.inventory import count_types
from tailfin.catalogue.resolution import ResolutionInputs, resolve_and_save
from tailfin.fleet.cleaning import (
    CLEAN_FLEET_TABLE,
    clean_and_store,
    standardize_columns,
)
from tailfin.fleet.enrichment import (
    ENRICHED_FLEET_TABLE,
    count_missing_regions_by_country,
    enrich_fleet,
)
from tailfin.fleet.loading import to_fleet_records, get_sort_columns
from tailfin.fleet.sheets import fleet_sheets_ingest, fleet_workbook_ingest
from tailfin.functions.text import strip
from tailfin.ml.segmentation import segment_airlines
from tailfin.schemas import SCHEMAS
from tailfin.settings import SEED
from tailfin.sources.tables import compute_input_fingerprint, read_table
from tailfin.sources.web import Fetch
from tailfin.sources.workspace import Workspace

TYPE_INVENTORY = "type_inventory"
MODELS = "aircraft_models"
UNMAPPED_COUNTRIES = "unmapped_countries"
FEATURES = "airline_features"
SCORES = "airline_scores"
RECORDS = "fleet_records"

# Source formats for aircraft lists: scraped rows, CSV files and workbooks.
SOURCE_TABLES = SCRAPED, SHEETS, WORKBOOKS = (
    "fleet_raw",
    "fleet_sheets",
    "fleet_workbooks",
)


@dataclass(frozen=True)
class PipelineStages:
    """Pipeline stages bound to an input directory and a workspace."""

    data_dir: str
    workspace: Workspace
    seed: int = SEED
    fetch: Fetch | None = None
    source: str = SCRAPED

    def identity(self) -> dict[str, object]:
        """Return the input fingerprint and parameters that determine the output; a run resumes only if they match."""
        fingerprint = compute_input_fingerprint(
            self.workspace.spark, self.data_dir, SCHEMAS
        )
        return {
            "inputs": fingerprint,
            "source": self.source,
            "seed": self.seed,
            "is_live": self.fetch is not None,
        }

    def clean(self) -> None:
        """Clean the source aircraft lists and deduplicate them to one row per aircraft."""
        if self.source == SCRAPED:
            clean_and_store(standardize_columns(self._input(SCRAPED)), self.workspace)
        else:
            ingest = {SHEETS: fleet_sheets_ingest, WORKBOOKS: fleet_workbook_ingest}[
                self.source
            ]
            ingest(self.workspace.spark, self.data_dir, str(self.workspace.root))

    def inventory(self) -> None:
        """Count the aircraft of each type in the cleaned fleet."""
        self.workspace.table(TYPE_INVENTORY).replace(
            count_types(self.stored(CLEAN_FLEET_TABLE))
        )

    def resolve(self) -> None:
        """Resolve each aircraft type to a model name and entry year, and update the year cache."""
        inputs = ResolutionInputs.read(self.workspace.spark, self.data_dir, self.fetch)
        resolution = resolve_and_save(
            self.stored(TYPE_INVENTORY), inputs, self.workspace
        )
        self.workspace.table(MODELS).replace(resolution.models())

    def enrich(self) -> None:
        """Enrich the cleaned fleet with models and regions, and record countries with no region mapping."""
        enriched_df = enrich_fleet(
            self.stored(CLEAN_FLEET_TABLE),
            self.stored(MODELS),
            self._input("country_regions"),
        )
        enriched_df = self.workspace.table(ENRICHED_FLEET_TABLE).replace(enriched_df)
        self.workspace.table(UNMAPPED_COUNTRIES).replace(
            count_missing_regions_by_country(enriched_df)
        )

    def records(self) -> None:
        """Write the enriched fleet as ``fleet_records``, so any job can use this workspace as its data directory."""
        self.workspace.table(RECORDS).replace(
            to_fleet_records(self.stored(ENRICHED_FLEET_TABLE))
        )

    def reports(self) -> None:
        """Export the report files for the fleet prepared in this workspace."""
        report_extracts(
            self.workspace.spark, str(self.workspace.root), str(self.workspace.root)
        )

    def features_of_records(self) -> None:
        """Build features from the consolidated fleet records of previous loads."""
        self._features(self._input(RECORDS), ["id"])

    def features_of_enriched(self) -> None:
        """Build features from this workspace's enriched fleet, in which a row can appear in two regions."""
        fleet_df = self.stored(ENRICHED_FLEET_TABLE).withColumn(
            "region", strip("region")
        )
        self._features(fleet_df, get_sort_columns(fleet_df))

    def scores(self) -> None:
        """Score the airlines that meet the minimum fleet size."""
        build_scores(
            self.stored(FEATURES),
            self.workspace,
            store=self.workspace.table(SCORES).replace,
        )

    def segments(self) -> None:
        """Assign segments and PCA coordinates to the scored airlines, and save the models and their metrics."""
        segment_airlines(
            self.stored(SCORES), "airline_name", self.workspace, seed=self.seed
        )

    def stored(self, table_name: str) -> DataFrame:
        """Read a table written by an upstream stage. Raises if that stage has never completed."""
        return self.workspace.table(table_name).read()

    def _input(self, table_name: str) -> DataFrame:
        return read_table(self.workspace.spark, self.data_dir, table_name)

    def _features(self, fleet_df: DataFrame, order_by: Sequence[str]) -> None:
        build_features(
            fleet_df, self.workspace, order_by, self.workspace.table(FEATURES).replace
        )
