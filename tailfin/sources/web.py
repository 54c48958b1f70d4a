"""Fetch documents from public web services in parallel, under a cluster-wide rate limit."""

import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import DataFrame

REQUEST_KEY_COLUMNS = ["lookup_kind", "request_key"]

# Takes distinct requests and returns them with http_status, fetched_at and response_text.
Fetch = Callable[[DataFrame], DataFrame]

# URL template for each lookup kind. For any other kind, the request key is used as the URL.
PUBLIC_SERVICES = {
    "search": "https://www.wikidata.org/w/api.php?action=wbsearchentities&format=json&language=en&limit=1&search={}",
    "entity": "https://www.wikidata.org/wiki/Special:EntityData/{}.json",
    "summary": "https://en.wikipedia.org/api/rest_v1/page/summary/{}",
}

# HTTP status codes that indicate a temporary, retryable failure.
TRANSIENT_STATUSES = (429, 500, 502, 503, 504)

_RESPONSE_SCHEMA = "lookup_kind string, request_key string, http_status int, fetched_at timestamp, response_text string"


def http_get(
    url: str, user_agent: str, timeout: float
) -> tuple[int | None, str | None]:
    """GET a URL and return its status code and body, or ``(None, None)`` on a timeout or connection error."""
    request = urllib.request.Request(url, headers={"User-Agent": user_agent})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class HttpFetcher:
    """HTTP implementation of :data:`Fetch`. Failures are recorded in the response log and never fail the job.

    The ``requests_per_second`` limit is shared across ``connections`` tasks. The services ask for a
    ``user_agent`` that includes contact details for the crawl's operator.
    """

    user_agent: str
    requests_per_second: float = 5.0
    connections: int = 4
    timeout: float = 30.0
    retries: int = 2
    services: Mapping[str, str] = field(default_factory=PUBLIC_SERVICES.copy)
    get: Callable[[str, str, float], tuple[int | None, str | None]] = http_get

    def __call__(self, requests: DataFrame) -> DataFrame:
        partitioned_requests = requests.select(REQUEST_KEY_COLUMNS).repartition(
            self.connections, *REQUEST_KEY_COLUMNS
        )
        return partitioned_requests.mapInPandas(self._fetch_all, _RESPONSE_SCHEMA)

    def _fetch_all(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for kind, key in batch.itertuples(index=False):
                template = self.services.get(kind)
                status, body = self._fetch(
                    template.format(urllib.parse.quote(key, safe=""))
                    if template
                    else key
                )
                yield pd.DataFrame([(kind, key, status, datetime.now(UTC), body)])

    def _fetch(self, url: str) -> tuple[int | None, str | None]:
        for attempt in range(self.retries + 1):
            next_request_at = (
                time.monotonic()
                + 2**attempt * self.connections / self.requests_per_second
            )
            status, body = self.get(url, self.user_agent, self.timeout)
            time.sleep(max(0.0, next_request_at - time.monotonic()))
            if status is not None and status not in TRANSIENT_STATUSES:
                break
        return status, body
