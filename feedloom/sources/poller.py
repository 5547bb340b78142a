"""Poll job boards over HTTP on the executors.

Sources are polled in parallel. Requests to a single source are sequential to respect its minimum
request interval, and each attempt is emitted as a fetch log row as soon as it completes. Responses
are not validated here; the extract stage interprets them.
"""

from __future__ import annotations

import json
import random
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from functools import reduce
from http.client import HTTPException
from itertools import groupby
from operator import getitem, itemgetter
from urllib import error, parse, request

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedloom import __version__
from feedloom.functions.http import (
    MAX_WAIT_SECONDS,
    SERVER_ERRORS,
    TRANSIENT_CLIENT_ERRORS,
)
from feedloom.model import RUN_ORDER
from feedloom.sources.schemas import INPUT_TABLES
from feedloom.sources.task_files import ensure_package_shipped

MAX_ATTEMPTS = 3
FIRST_BACKOFF_SECONDS = 2
TIMEOUT_SECONDS = 90
PAGE_SIZE = 20
CURSOR_SHAPE = {
    "records": ["jobs"],
    "next_cursor": ["nextCursor"],
    "published_field": "pubDate",
}
RETRYABLE_STATUSES = {None, 429, *TRANSIENT_CLIENT_ERRORS, *SERVER_ERRORS}

# Status code, raw headers and body.
Response = tuple[int, list[tuple[str, str]], bytes]


def http_get(url: str, headers: Mapping[str, str]) -> Response:
    """Send a GET request and return the response for any status. Invalid URLs, connection errors and timeouts raise."""
    if parse.urlsplit(url).scheme not in ("http", "https"):
        raise ValueError(f"not a web address: {url}")
    http_request = request.Request(
        url, headers={"User-Agent": f"feedloom/{__version__}", **headers}
    )
    try:
        response = request.urlopen(http_request, timeout=TIMEOUT_SECONDS)
    except error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, list(response.headers.items()), response.read()


@dataclass(frozen=True)
class Network:
    """Injectable HTTP client and clock. Override these to use a proxy or in tests."""

    get: Callable[[str, Mapping[str, str]], Response] = http_get
    now: Callable[[], float] = time.time
    sleep: Callable[[float], None] = time.sleep


def _parse_retry_after(headers: list[tuple[str, str]], now: float) -> float:
    value = (
        {name.lower(): text for name, text in headers}.get("retry-after", "").strip()
    )
    if value.isascii() and value.isdigit():
        return float(value)
    try:
        retry_at = parsedate_to_datetime(value)
    except ValueError:
        return 0
    return retry_at.replace(tzinfo=retry_at.tzinfo or UTC).timestamp() - now


def _get_next_cursor(body: bytes, shape: dict, cutoff: int) -> str | None:
    """Return the next cursor, or None if the page is malformed, is the last, or has a record older than `cutoff`."""
    try:
        page = json.loads(body)
        timestamps = [
            job.get(shape["published_field"])
            for job in reduce(getitem, shape["records"], page)
        ]
        cursor = reduce(getitem, shape["next_cursor"], page)
    except (ValueError, TypeError, KeyError, AttributeError, RecursionError):
        return None
    reached_cutoff = any(
        type(published_at) in (int, float) and published_at < cutoff
        for published_at in timestamps
    )
    return cursor if isinstance(cursor, str) and not reached_cutoff else None


class _SourcePoller:
    """Polls a single source, handling rate limiting, retries and pagination."""

    def __init__(self, network: Network) -> None:
        self.network = network
        self.quiet_until = 0.0

    def _attempt(self, plan: dict, url: str) -> dict:
        self.network.sleep(max(0.0, self.quiet_until - self.network.now()))
        started_at = self.network.now()
        self.quiet_until = started_at + plan["min_interval_ms"] / 1000
        log_entry = {"url": url, "fetched_at": datetime.fromtimestamp(started_at, UTC)}
        cache_headers = {
            "If-Modified-Since": plan["if_modified_since"],
            "If-None-Match": plan["if_none_match"],
        }
        try:
            status, headers, body = self.network.get(
                url, {name: text for name, text in cache_headers.items() if text}
            )
        except (OSError, HTTPException, ValueError) as exc:
            return {**log_entry, "status": None, "error_name": type(exc).__name__}
        elapsed_ms = int((self.network.now() - started_at) * 1000)
        return {
            **log_entry,
            "status": status,
            "headers": headers,
            "body": body,
            "elapsed_ms": elapsed_ms,
        }

    def _attempts(self, plan: dict, url: str) -> Iterator[dict]:
        for attempt_number in range(1, MAX_ATTEMPTS + 1):
            log_entry = self._attempt(plan, url)
            yield {**log_entry, "attempt": plan["earlier_attempts"] + attempt_number}
            now = self.network.now()
            retry_after = (
                _parse_retry_after(log_entry["headers"], now)
                if log_entry["status"] == 429
                else 0
            )
            if (
                log_entry["status"] not in RETRYABLE_STATUSES
                or retry_after > MAX_WAIT_SECONDS
            ):
                return
            backoff = (
                FIRST_BACKOFF_SECONDS
                * 2 ** (attempt_number - 1)
                * random.uniform(0.5, 1)
            )
            self.quiet_until = max(self.quiet_until, now + max(retry_after, backoff))

    def poll(self, plans: Iterator[dict]) -> Iterator[dict]:
        """Yield the attempts of one run, stopping at the first request that returns no new content."""
        seq = 0
        for plan in plans:
            is_paginated = plan["kind"] == "cursor"
            cursor = plan["page_cursor"]
            pages_left = max(plan["max_pages"], 1) if is_paginated else 1
            while pages_left:
                seq += 1
                query = parse.urlencode(
                    {"limit": PAGE_SIZE, **({"cursor": cursor} if cursor else {})}
                )
                url = (
                    f"{plan['url']}{'&' if '?' in plan['url'] else '?'}{query}"
                    if is_paginated
                    else plan["url"]
                )
                for attempt in self._attempts(plan, url):
                    yield {
                        **plan,
                        **attempt,
                        "seq": seq,
                        "page_cursor": cursor,
                        "feed": plan["feed"] or None,
                    }
                if attempt["status"] == 400 and cursor and seq == 1:
                    # The saved cursor has expired, so restart pagination from the first page.
                    cursor = None
                elif attempt["status"] == 200:
                    shape = plan["shape"] or CURSOR_SHAPE
                    cursor = (
                        _get_next_cursor(attempt["body"], shape, plan["stop_below"])
                        if is_paginated
                        else None
                    )
                    pages_left = pages_left - 1 if cursor else 0
                else:
                    return


def poll_boards(requests_df: DataFrame, network: Network) -> DataFrame:
    """Execute the planned first requests, following pagination, and return fetch log rows.

    Each request must include its source's settings, `run_after`, and `earlier_attempts`, the offset for attempt
    numbers. Every evaluation of the result resends the requests, so write it once and read it back.
    """
    log_schema = StructType.fromDDL(INPUT_TABLES["fetch_log"])
    arrow_schema = to_arrow_schema(log_schema)

    def poll_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans = (plan for batch in batches for plan in batch.to_pylist())
        for _, source_plans in groupby(plans, itemgetter("source")):
            poller = _SourcePoller(network)
            for _, run_plans in groupby(source_plans, itemgetter("run_id")):
                for attempt in poller.poll(run_plans):
                    yield pa.RecordBatch.from_pylist([attempt], arrow_schema)

    # An explicit count stops AQE from coalescing these small partitions, each of which can spend hours waiting.
    num_partitions = requests_df.sparkSession.sparkContext.defaultParallelism
    sorted_df = requests_df.repartition(num_partitions, "source").sortWithinPartitions(
        "source", *RUN_ORDER, "feed"
    )
    return ensure_package_shipped(sorted_df).mapInArrow(poll_partition, log_schema)
