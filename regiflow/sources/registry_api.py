"""Keyed requests to the registry API: a key table in, a response table out.

Each key becomes one request URL built with Spark string functions (OData
``$filter``, ``$skip`` and ``$top``). The key table is spread over
``concurrency`` partitions; each task walks its keys with a caller-supplied
``fetch(url) -> (status, body)``, follows pages until one comes back short
(or empty, for a service that caps its pages), and retries failures with a growing pause. The number of partitions therefore
bounds how many requests hit the service at once. While a request that failed once waits for its next try, the
task goes on with other keys; a request that fails again, or status 429, pauses the whole task, as the service is then
down or asks for fewer requests. Responses are returned as
rows, to be landed before any parsing. They leave a task as they arrive, so it
never holds more than a page beyond ``_HELD_CHARS``. A service that ignores
``$skip`` sends the same page for ever; the key then ends with status ``REPEATED_PAGE``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import heapq
import itertools
import json
import time
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE_SCHEMA = (
    "request_key string, api_url string, page int, raw_json string, http_status int, attempts int, crawled_at timestamp"
)
RETRY_STATUSES = frozenset({429, 500, 502, 503, 504})
# Statuses of our own: no answer at all, and a page that equals the one before.
NO_ANSWER, REPEATED_PAGE = -1, -2
_HELD_CHARS = 1_000_000
# Requests of one task that wait for their next try while it goes on with other keys.
_MAX_WAITING = 64
_COLUMNS = ["request_key", "api_url", "page", "raw_json", "http_status", "attempts", "crawled_at"]

Fetch = Callable[[str], tuple[int, str]]


def request_urls(keys: DataFrame, endpoint: str, key_col: str = "party_id", filter_field: str = "Business_Accounting_NO") -> DataFrame:
    """``request_key`` and the first page's URL: ``endpoint?$format=json&$filter=<field> eq <key>``."""
    flt = F.url_encode(F.format_string(f"{filter_field} eq %s", F.col(key_col)))
    return keys.select(
        F.col(key_col).alias("request_key"),
        F.concat(F.lit(endpoint), F.lit("?$format=json&$filter="), flt).alias("api_url"),
    )


def _page_url(base: str, skip: int, top: int) -> str:
    return f"{base}&$skip={skip}&$top={top}"


def _records(body: str | None) -> int | None:
    """Number of records of a JSON-array page, or None for any other body."""
    try:
        parsed = json.loads(body) if body else None
    except ValueError:
        return None
    return len(parsed) if isinstance(parsed, list) else None


class _Request(NamedTuple):
    """One page of a key to ask for. ``before`` is the digest of the page before it, ``attempts`` counts the tries so far."""

    key: str
    base: str
    page: int = 0
    skip: int = 0
    before: bytes | None = None
    attempts: int = 0


def _fetch_partition(
    rows: Iterator[pd.DataFrame], fetch: Fetch, top: int, retries: int, pause: float, interval: float, until_empty: bool
) -> Iterator[pd.DataFrame]:
    fresh = (_Request(key, base) for batch in rows for key, base in zip(batch["request_key"], batch["api_url"]))
    # Requests to try again, by the time from which they may; no request starts before ``free``.
    waiting, numbers, free = [], itertools.count(), 0.0
    out, held, request = [], 0, None
    while True:
        due = 0.0
        if request is None:
            start = max(free, time.monotonic())
            if len(waiting) < _MAX_WAITING and not (waiting and waiting[0][0] <= start):
                request = next(fresh, None)
            if request is None and waiting:
                due, _, request = heapq.heappop(waiting)
            if request is None:
                break
        wait = max(due, free) - time.monotonic()
        if wait > 0:
            time.sleep(wait)
        free = time.monotonic() + interval
        url, attempts = _page_url(request.base, request.skip, top), request.attempts + 1
        try:
            status, body = fetch(url)
        except OSError as err:
            status, body = NO_ANSWER, f"{type(err).__name__}: {err}"
        if (status in RETRY_STATUSES or status == NO_ANSWER) and attempts <= retries:
            again = time.monotonic() + pause * attempts
            if status == 429 or attempts > 1:
                free = max(free, again)
            heapq.heappush(waiting, (again, next(numbers), request._replace(attempts=attempts)))
            request = None
            continue
        count = _records(body) if status == 200 else None
        digest = hashlib.sha256(body.encode("utf-8", "surrogatepass")).digest() if count else None
        if count and digest == request.before:
            status, count = REPEATED_PAGE, None
        out.append((request.key, url, request.page, body, status, attempts, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
        held += len(body or "")
        if held >= _HELD_CHARS:
            yield pd.DataFrame(out, columns=_COLUMNS)
            out, held = [], 0
        more = count and (count >= top or until_empty)
        request = _Request(request.key, request.base, request.page + 1, request.skip + count, digest) if more else None
    if out:
        yield pd.DataFrame(out, columns=_COLUMNS)


def keyed_fetch(
    keys: DataFrame,
    endpoint: str,
    fetch: Fetch,
    *,
    key_col: str = "party_id",
    filter_field: str = "Business_Accounting_NO",
    top: int = 1000,
    retries: int = 3,
    pause: float = 0.8,
    concurrency: int = 8,
    interval: float = 0.0,
    until_empty: bool = False,
) -> DataFrame:
    """One row per requested page of every distinct key; failed requests keep their last status and body.

    ``fetch`` must be picklable (it runs on the executors). Statuses 429 and
    5xx, and ``OSError`` from ``fetch``, are retried up to ``retries`` times.
    Each task waits at least ``interval`` seconds between requests, so the
    service sees at most ``concurrency / interval`` requests per second.
    ``until_empty`` goes on after a short page, for a service that may return fewer
    than the ``top`` records asked for. Each task asks for its keys in ascending order.
    """
    urls = request_urls(keys.select(key_col).distinct().where(F.col(key_col).isNotNull()), endpoint, key_col, filter_field)
    spread = urls.repartition(concurrency, "request_key").sortWithinPartitions("request_key")
    return spread.mapInPandas(
        lambda it: _fetch_partition(it, fetch, top, retries, pause, interval, until_empty), RESPONSE_SCHEMA
    )
