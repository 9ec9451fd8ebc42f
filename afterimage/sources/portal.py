"""A Spark data source that reads recently updated records from a live portal in parallel.

The portal keeps changing during a read. Offset pagination would skip and duplicate records, and
timestamp pagination would let an updated record move from one reader's range into another's.
Readers therefore partition and paginate by the portal's immutable row id (keyset pagination). Every
record that matches throughout the read is returned exactly once, in the version it had when its page
was served, and a bulk timestamp update does not skew the partitions.
"""

import http.client
import json
import math
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from typing import Protocol, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

Answer = TypeVar("Answer")

# Retry only timeouts, throttling and server errors; any other status would fail again.
_PASSING_STATUSES = (408, 429, 500, 502, 503, 504)


class PortalUnavailableError(Exception):
    """A transient request failure. `retry_after` is the delay, in seconds, requested by the portal."""

    def __init__(self, reason: str, retry_after: float = 0.0):
        super().__init__(reason)
        self.retry_after = retry_after


@dataclass(frozen=True)
class RecordFilter:
    """Matches records updated at or after `since` whose row id is in the range (`after`, `through`]."""

    since: datetime
    after: str | None = None
    through: str | None = None


class Portal(Protocol):
    """A portal client. It is pickled for the executors and raises `PortalUnavailableError` to trigger a retry."""

    def count(self, record_filter: RecordFilter) -> int:
        """Return the number of matching records."""

    def page(
        self, record_filter: RecordFilter, limit: int, offset: int = 0
    ) -> list[tuple[str, str]]:
        """Return the row id and JSON payload of up to `limit` matching records, ordered by row id."""


@dataclass(frozen=True)
class HttpPortal:
    """Client for an open-data JSON endpoint that supports `$select`, `$where`, `$order`, `$limit` and `$offset`.

    Attributes:
        url: The endpoint of one dataset. It must respond with a JSON array.
        headers: Headers sent with every request, such as an access token.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    version_field: str = "updated_on"
    row_id_field: str = ":id"
    timeout_seconds: float = 60.0

    def count(self, record_filter: RecordFilter) -> int:
        """Return the number of matching records."""
        return int(
            self._get(
                {
                    "$select": "count(*) AS records",
                    "$where": self._condition(record_filter),
                }
            )[0]["records"]
        )

    def page(
        self, record_filter: RecordFilter, limit: int, offset: int = 0
    ) -> list[tuple[str, str]]:
        """Return the row id and JSON payload of up to `limit` matching records, ordered by row id."""
        records = self._get(
            {
                "$select": f"*, {self.row_id_field}",
                "$where": self._condition(record_filter),
                "$order": self.row_id_field,
                "$limit": limit,
                "$offset": offset,
            }
        )
        return [
            (str(record.pop(self.row_id_field)), json.dumps(record))
            for record in records
        ]

    def _condition(self, record_filter: RecordFilter) -> str:
        bounds = {
            f"{self.version_field} >=": record_filter.since.isoformat(
                timespec="milliseconds"
            ),
            f"{self.row_id_field} >": record_filter.after,
            f"{self.row_id_field} <=": record_filter.through,
        }
        escaped = {
            comparison: value.replace("'", "''")
            for comparison, value in bounds.items()
            if value is not None
        }
        return " AND ".join(
            f"{comparison} '{value}'" for comparison, value in escaped.items()
        )

    def _get(self, params: Mapping[str, object]) -> list[dict]:
        request = urllib.request.Request(
            f"{self.url}?{urllib.parse.urlencode(params)}", headers=dict(self.headers)
        )
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                body = json.load(response)
        except urllib.error.HTTPError as error:
            if error.code not in _PASSING_STATUSES:
                raise
            delay = error.headers.get("Retry-After", "")
            raise PortalUnavailableError(
                f"status {error.code}", float(delay) if delay.isdigit() else 0.0
            ) from error
        except (OSError, http.client.HTTPException, ValueError) as error:
            raise PortalUnavailableError(f"no complete answer: {error}") from error
        if not isinstance(body, list):
            raise PortalUnavailableError("the answer is no JSON array")
        return body


@dataclass(frozen=True)
class Paging:
    """Parallelism, page size, rate limit and retry settings for a portal read.

    Attributes:
        readers: Maximum number of parallel read tasks.
        requests_per_second: Rate limit across all readers, including retries.
        attempts: Maximum attempts per request before its task fails.
        first_pause_seconds: Initial backoff delay; it doubles with each further failure.
    """

    readers: int = 8
    page_rows: int = 5_000
    requests_per_second: float = 10.0
    attempts: int = 8
    first_pause_seconds: float = 1.0


def read_portal(
    spark: SparkSession, portal: Portal, since: datetime, paging: Paging = Paging()
) -> DataFrame:
    """Read the `row_id` and JSON `payload` of records updated at or after `since`, filtering server-side.

    Every action re-reads the portal and may see different records, so materialize the result before using it.
    """
    source_name = f"portal_{uuid.uuid4().hex}"

    class PortalSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> str:
            return "row_id string, payload string"

        def reader(self, schema: object) -> DataSourceReader:
            return PortalReader(portal, since, paging)

    spark.dataSource.register(PortalSource)
    return spark.read.format(source_name).load()


class PortalReader(DataSourceReader):
    """Partitions the matching records into row id ranges and pages through one range per task."""

    def __init__(self, portal: Portal, since: datetime, paging: Paging):
        self._portal = portal
        self._since = since
        self._paging = paging

    def partitions(self) -> list[InputPartition]:
        """Return ranges of roughly equal size. The first and last are open-ended to cover rows added later."""
        client = _RateLimitedClient(self._paging, share=1)
        record_count = client(self._portal.count, RecordFilter(self._since))
        partition_size = max(
            math.ceil(record_count / self._paging.readers), self._paging.page_rows
        )
        bounds: list[str | None] = [None]
        while len(bounds) * partition_size < record_count:
            boundary_page = client(
                self._portal.page,
                RecordFilter(self._since, bounds[-1]),
                1,
                partition_size - 1,
            )
            if not boundary_page:
                break
            bounds.append(boundary_page[0][0])
        ranges = [
            RecordFilter(self._since, lower, upper)
            for lower, upper in pairwise([*bounds, None])
        ]
        return [
            InputPartition((record_filter, 1 / len(ranges))) for record_filter in ranges
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        """Yield the pages of one range. Stop only on an empty page, since a portal may cap the page size."""
        remaining, share = partition.value
        client = _RateLimitedClient(self._paging, share)
        while page := client(self._portal.page, remaining, self._paging.page_rows):
            yield pa.record_batch(
                [pa.array(column) for column in zip(*page)], names=["row_id", "payload"]
            )
            remaining = RecordFilter(remaining.since, page[-1][0], remaining.through)


class _RateLimitedClient:
    """Throttles requests to a share of the rate limit and retries transient failures with exponential backoff."""

    def __init__(self, paging: Paging, share: float):
        self._paging = paging
        self._spacing = 1 / (paging.requests_per_second * share)
        self._not_before = time.monotonic()

    def __call__(self, request: Callable[..., Answer], *args: object) -> Answer:
        for attempt in range(self._paging.attempts - 1):
            try:
                return self._in_turn(request, *args)
            except PortalUnavailableError as error:
                delay = max(
                    error.retry_after, self._paging.first_pause_seconds * 2**attempt
                )
                self._not_before = max(self._not_before, time.monotonic() + delay)
        return self._in_turn(request, *args)

    def _in_turn(self, request: Callable[..., Answer], *args: object) -> Answer:
        time.sleep(max(self._not_before - time.monotonic(), 0))
        self._not_before = time.monotonic() + self._spacing
        return request(*args)
