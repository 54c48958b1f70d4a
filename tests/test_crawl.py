"""Tests for the crawler and its HTTP fetcher. All responses are stubbed or replayed, so no network is used."""

import io
import json
import urllib.error
import urllib.request

import pytest
from pyspark.sql import functions as F

from tailfin.catalogue import crawl, lookup
from tailfin.catalogue.cache import probe_cache
from tailfin.catalogue.check_sql import TYPE_METADATA_RESOLVE
from tailfin.catalogue.resolution import type_metadata_resolve
from tailfin.operators.dedupe import keep_last
from tailfin.sources.tables import read_table
from tailfin.sources.web import (
    REQUEST_KEY_COLUMNS,
    TRANSIENT_STATUSES,
    Fetch,
    HttpFetcher,
    http_get,
)
from tailfin.sources.workspace import Workspace
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_sorted_tuples,
    write_tables,
)


def make_replay_fetcher(spark, data_dir: str) -> Fetch:
    """Return a stub fetcher that replays the latest recorded response for each request, if there is one."""
    latest = keep_last(
        read_table(spark, data_dir, "lookup_responses"),
        REQUEST_KEY_COLUMNS,
        ["fetched_at", "response_id"],
    )
    responses = latest.select(
        *REQUEST_KEY_COLUMNS, "http_status", "fetched_at", "response_text"
    )
    return lambda requests: responses.join(requests, REQUEST_KEY_COLUMNS)


def test_crawl_fetches_only_responses_needed_for_uncached_models(spark, data_dir):
    log = crawl.metadata_live_fetch(
        spark, data_dir, make_replay_fetcher(spark, data_dir)
    )
    names = lookup.get_distinct_model_names(
        read_table(spark, data_dir, "aircraft_models")
    )
    cache_lookups = probe_cache(
        names.select("model_name"), read_table(spark, data_dir, "year_cache")
    )
    uncached = cache_lookups.filter("cache_state = 'miss'").select(names.columns)

    def resolve_years(responses):
        matches = lookup.match_entities(uncached, responses)
        return lookup.add_lead_years(
            lookup.add_claim_years(matches, responses), responses
        )

    assert_same_rows(
        resolve_years(log),
        resolve_years(read_table(spark, data_dir, "lookup_responses")),
    )
    rows = log.collect()
    assert (
        len({row.response_id for row in rows})
        == len({row[1:3] for row in rows})
        == len(rows)
    )
    candidates = {
        row.candidate for row in lookup.explode_search_candidates(uncached).collect()
    }
    assert {
        row.request_key for row in rows if row.lookup_kind == "search"
    } <= candidates


def test_second_crawl_retries_only_transient_failures(spark, sample_dir, out_dir):
    first_run = crawl.metadata_live_fetch(
        spark, sample_dir, make_replay_fetcher(spark, sample_dir), out_dir
    )
    new_responses = crawl.metadata_live_fetch(
        spark, sample_dir, make_replay_fetcher(spark, sample_dir), out_dir
    ).exceptAll(first_run)
    retryable = first_run.filter(
        F.col("http_status").isNull() | F.col("http_status").isin(*TRANSIENT_STATUSES)
    )
    assert not new_responses.isEmpty()
    assert_same_rows(
        new_responses.select(REQUEST_KEY_COLUMNS), retryable.select(REQUEST_KEY_COLUMNS)
    )


def test_interrupted_crawl_keeps_committed_batches(spark, out_dir):
    requests = spark.range(40).select(F.lit("page"), F.col("id").cast("string"))
    batch_sizes = []

    def fetch(batch):
        batch_sizes.append(batch.count())
        if len(batch_sizes) == 3:
            raise RuntimeError("stopped")
        response_columns = {
            "http_status": F.lit(200),
            "fetched_at": F.current_timestamp(),
            "response_text": F.lit(""),
        }
        return batch.withColumns(response_columns)

    with pytest.raises(RuntimeError, match="stopped"):
        crawl.ResponseLog(Workspace(spark, out_dir), fetch, save_every=10).request(
            requests
        )
    log = crawl.ResponseLog(Workspace(spark, out_dir), fetch, save_every=10)
    assert log.rows.count() == sum(batch_sizes[:2]) > 0
    log.request(requests)
    assert sum(batch_sizes) - batch_sizes[2] == 40
    assert log.rows.count() == log.rows.select("response_id").distinct().count() == 40


def test_each_batch_reads_only_its_own_backlog_file(spark, out_dir):
    input_files = []

    def fetch(batch):
        input_files.append(batch.inputFiles())
        return batch.withColumns(
            {
                "http_status": F.lit(200),
                "fetched_at": F.now(),
                "response_text": F.lit(""),
            }
        )

    log = crawl.ResponseLog(Workspace(spark, out_dir), fetch, save_every=20)
    log.request(spark.range(360).select(F.lit("page"), F.col("id").cast("string")))
    assert len(input_files) == len({file for [file] in input_files}) == 18
    assert (
        log.rows.count() == 360
        and len(Workspace(spark, out_dir).table("lookup_responses").current_folders())
        == 2
    )


def test_live_resolution_matches_offline_resolution(spark, odd_dir):
    fetch = make_replay_fetcher(spark, odd_dir)
    assert_matches_sql(
        type_metadata_resolve(spark, odd_dir, fetch=fetch),
        TYPE_METADATA_RESOLVE,
        odd_dir,
    )


def test_live_resolution_uses_names_from_downloaded_type_lists(spark, tmp_path):
    (_, csv_url), (_, page_url) = crawl.TYPE_LIST_SOURCES
    claims = {"P606": [{"mainsnak": {"datavalue": {"value": {"time": "+1997-07-31"}}}}]}
    bodies_by_url = {
        csv_url: '"Jet","738","B738"',
        page_url: "<table><tr><th>ICAO<th>Model<tr><td>B738<td>Other<tr><td>AT72<td>Prop</table>",
        "search:Jet": '{"search": [{"id": "E1"}]}',
        "entity:E1": json.dumps({"entities": {"E1": {"claims": claims}}}),
    }
    services = {kind: kind + ":{}" for kind in ("search", "entity", "summary")}
    fetch = HttpFetcher(
        "tests",
        1000,
        services=services,
        get=lambda url, *_: (200, bodies_by_url.get(url, "{}")),
    )
    data_dir = write_tables(
        tmp_path,
        type_inventory=[{"aircraft_type": code} for code in ("AT72", "B738", "ZZZZ")],
    )
    assert to_sorted_tuples(
        type_metadata_resolve(spark, data_dir, fetch=fetch).drop(
            "manufacturer", "source"
        )
    ) == [
        ("AT72", "Prop", None, "no_entity"),
        ("B738", "Jet", 1997, "found_claim"),
        ("ZZZZ", None, None, "no_model"),
    ]


def test_fetcher_encodes_keys_retries_and_logs_failures(spark):
    attempts = {}

    def fake_get(url, user_agent, timeout):
        attempts[url] = attempts.get(url, 0) + 1
        if "silent" in url:
            return None, None
        status = (
            404
            if "gone" in url
            else 429 if "busy" in url and attempts[url] < 3 else 200
        )
        return status, f"{url} {user_agent} {timeout} {attempts[url]}"

    fetch = HttpFetcher(
        "tests", 1000, timeout=7, services={"search": "test:?q={}"}, get=fake_get
    )
    keys = [
        ("search", "A/B é&"),
        ("search", "busy"),
        ("search", "gone"),
        ("search", "silent"),
        ("page", "test:list"),
    ]
    assert to_sorted_tuples(
        fetch(spark.createDataFrame(keys, REQUEST_KEY_COLUMNS)).drop("fetched_at")
    ) == [
        ("page", "test:list", 200, "test:list tests 7 1"),
        ("search", "A/B é&", 200, "test:?q=A%2FB%20%C3%A9%26 tests 7 1"),
        ("search", "busy", 200, "test:?q=busy tests 7 3"),
        ("search", "gone", 404, "test:?q=gone tests 7 1"),
        ("search", "silent", None, None),
    ]


def test_rate_limit_is_enforced_across_tasks(spark):
    fetch = HttpFetcher(
        "tests", requests_per_second=20, connections=4, get=lambda *_: (200, "")
    )
    requests = (
        spark.range(44)
        .select(F.lit("page"), F.col("id").cast("string"))
        .toDF(*REQUEST_KEY_COLUMNS)
    )
    timestamps = [
        fetched_at
        for [fetched_at] in to_sorted_tuples(fetch(requests).select("fetched_at"))
    ]
    assert (
        len(timestamps) == 44 and (timestamps[-1] - timestamps[0]).total_seconds() >= 2
    )


@pytest.mark.parametrize(
    ("failure", "answer"),
    [
        (None, (200, "é")),
        (
            urllib.error.HTTPError("https://example.invalid", 503, "busy", None, None),
            (503, None),
        ),
        (TimeoutError(), (None, None)),
        (urllib.error.URLError("no route"), (None, None)),
    ],
)
def test_http_get_returns_status_and_body_instead_of_raising(
    monkeypatch, failure, answer
):
    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(request, timeout):
        assert (request.get_header("User-agent"), timeout) == ("tests", 3)
        if failure:
            raise failure
        return FakeResponse("é".encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_get("https://example.invalid", "tests", 3) == answer
