"""Crawl and log the responses needed to look up entry years for uncached models."""

import math
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tailfin.catalogue.cache import probe_cache
from tailfin.catalogue.lookup import (
    add_claim_years,
    get_distinct_model_names,
    match_entities,
    explode_search_candidates,
)
from tailfin.functions.model_names import MAX_CANDIDATES
from tailfin.functions.numbers import fill_zero
from tailfin.operators.joins import anti_join_aggregated
from tailfin.schemas import SCHEMAS
from tailfin.session import checkpoint
from tailfin.sources.tables import empty_table, read_optional_table, read_table
from tailfin.sources.web import REQUEST_KEY_COLUMNS, TRANSIENT_STATUSES, Fetch
from tailfin.sources.workspace import Workspace

# Public lists of type codes and model names, as (document kind, URL) pairs.
TYPE_LIST_SOURCES = (
    (
        "lines",
        "https://raw.githubusercontent.com/jpatokal/openflights/master/data/planes.dat",
    ),
    ("page", "https://en.wikipedia.org/wiki/List_of_ICAO_aircraft_type_designators"),
)
# Approximate number of responses saved per batch: 15 minutes at the default rate limit.
CHECKPOINT_INTERVAL = 5_000


class ResponseLog:
    """Append-only log of crawl responses in the workspace. An interruption loses at most one batch."""

    def __init__(
        self, workspace: Workspace, fetch: Fetch, save_every: int = CHECKPOINT_INTERVAL
    ):
        # Batches are append-only; the identity merge function is only there to enable compaction.
        self._table = workspace.table("lookup_responses", merge=lambda df: df)
        self._backlogs = workspace.root / "backlogs"
        self._fetch = fetch
        self._save_every = save_every
        self.rows = empty_table(workspace.spark, SCHEMAS["lookup_responses"])
        self._last_id = 0
        if self._table.exists():
            self.rows = self._table.read()
            self._last_id = self.rows.agg(fill_zero(F.max("response_id"))).first()[0]
        self._last_id_of_earlier_crawls = self._last_id

    def request(self, requests: DataFrame) -> None:
        """Fetch and log the (kind, key) pairs that have no terminal response and were not attempted in this crawl."""
        is_terminal = ~F.col("http_status").isin(*TRANSIENT_STATUSES)
        is_current_crawl = F.col("response_id") > self._last_id_of_earlier_crawls
        pending = anti_join_aggregated(
            requests.toDF(*REQUEST_KEY_COLUMNS).distinct(),
            self.rows.filter(is_terminal | is_current_crawl),
            REQUEST_KEY_COLUMNS,
        )
        for batch in self._portions(pending):
            self._append(self._fetch(batch))
        self.rows = self._table.read()

    def _portions(self, pending: DataFrame) -> Iterator[DataFrame]:
        """Yield request batches. A multi-batch backlog is staged once so each batch reads only its own partition."""
        pending = checkpoint(pending)
        n_batches = math.ceil(pending.count() / self._save_every)
        if n_batches <= 1:
            yield pending
            return
        backlog_dir = self._backlogs / uuid.uuid4().hex
        partitioned = pending.withColumn(
            "portion", F.pmod(F.xxhash64(*REQUEST_KEY_COLUMNS), n_batches)
        ).repartition("portion")
        partitioned.write.parquet(str(backlog_dir), partitionBy="portion")
        for name in backlog_dir.child_names():
            if name.startswith("portion="):
                yield pending.sparkSession.read.schema(pending.schema).parquet(
                    str(backlog_dir / name)
                )

    def _append(self, responses: DataFrame) -> None:
        responses_with_ids = responses.select(
            (F.monotonically_increasing_id() + self._last_id + 1).alias("response_id"),
            "*",
        )
        observation = Observation()
        self._table.add(
            responses_with_ids.observe(
                observation, F.max("response_id").alias("last_id")
            )
        )
        self._last_id = observation.get["last_id"] or self._last_id


def fetch_type_lists(response_log: ResponseLog) -> None:
    """Fetch :data:`TYPE_LIST_SOURCES` into the response log."""
    response_log.request(
        response_log.rows.sparkSession.createDataFrame(
            TYPE_LIST_SOURCES, REQUEST_KEY_COLUMNS
        )
    )


def crawl(models: DataFrame, cache: DataFrame, response_log: ResponseLog) -> None:
    """Fetch and log only the responses needed to look up the entry year of each cache miss.

    A search query is requested only if earlier candidates found nothing, an entity only if it was
    matched, and an article only if its entity has no year.
    """
    cache_results = probe_cache(
        get_distinct_model_names(models).select("model_name"), cache
    )
    cache_misses = checkpoint(
        cache_results.filter(F.col("cache_state") == "miss").select(
            "model_name", "model_name_norm"
        )
    )
    unresolved = cache_misses
    for candidate_no in range(1, MAX_CANDIDATES + 1):
        candidates = explode_search_candidates(unresolved).filter(
            F.col("candidate_no") == candidate_no
        )
        response_log.request(candidates.select(F.lit("search"), "candidate"))
        matches = checkpoint(match_entities(cache_misses, response_log.rows))
        unresolved = matches.filter(F.col("outcome") == "no_entity").select(
            cache_misses.columns
        )
        if (
            explode_search_candidates(unresolved)
            .filter(F.col("candidate_no") > candidate_no)
            .isEmpty()
        ):
            break
    response_log.request(matches.select(F.lit("entity"), "entity_id").dropna())
    response_log.request(
        add_claim_years(matches, response_log.rows)
        .select(F.lit("summary"), "title_key")
        .dropna()
    )


def metadata_live_fetch(
    spark: SparkSession, data_dir: str, fetch: Fetch, out_dir: str | None = None
) -> DataFrame:
    """Fetch the type lists and the entry year lookups for uncached models, and return the response log.

    ``fetch``, such as an ``HttpFetcher``, sends the requests to the public services.
    """
    response_log = ResponseLog(Workspace(spark, out_dir), fetch)
    fetch_type_lists(response_log)
    crawl(
        read_table(spark, data_dir, "aircraft_models"),
        read_optional_table(spark, data_dir, "year_cache"),
        response_log,
    )
    return response_log.rows
