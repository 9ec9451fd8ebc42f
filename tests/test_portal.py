"""Tests for reading from a live portal. All requests are mocked, and the URL and token are fake."""

import io
import json
import urllib.error
import urllib.parse
from unittest import mock

import pytest

from afterimage.plans import landing
from afterimage.sources import portal
from afterimage.sources.portal import (
    HttpPortal,
    Paging,
    PortalReader,
    PortalUnavailableError,
    RecordFilter,
)
from tests.fake_portal import RECENT, FakePortal
from tests.support import ts, sorted_tuples

FAST_PAGING = Paging(
    readers=4, page_rows=10, requests_per_second=10_000, first_pause_seconds=0.001
)
ENDPOINT = HttpPortal(
    "https://portal.invalid/incidents.json", {"X-App-Token": "made-up"}
)


@pytest.fixture
def pauses():
    """Record the reader's sleep durations using a fake clock that advances only on sleep."""
    sleep_durations = []
    with mock.patch.object(
        portal,
        "time",
        mock.Mock(monotonic=lambda: sum(sleep_durations), sleep=sleep_durations.append),
    ):
        yield sleep_durations


def mock_http_response(body_or_error):
    """Patch ``urlopen`` so every request returns the given body or raises the given exception."""
    side_effect = (
        body_or_error
        if isinstance(body_or_error, Exception)
        else lambda *_, **__: io.BytesIO(body_or_error.encode())
    )
    return mock.patch("urllib.request.urlopen", side_effect=side_effect)


def make_http_error(status_code: int, **headers: str) -> urllib.error.HTTPError:
    return urllib.error.HTTPError(ENDPOINT.url, status_code, "", headers, None)


def test_pull_from_changing_portal_ingests_each_stable_record_once(spark, tmp_path):
    table = landing.landing_table(spark, str(tmp_path / "landing"))
    first_pull = landing.pull(
        FakePortal(200), table, ts("2024-06-30 21:00"), paging=FAST_PAGING
    )
    ids = [
        int(json.loads(payload)["id"])
        for (payload,) in sorted_tuples(first_pull.rows, "payload")
    ]
    assert (
        len(ids) == len(set(ids))
        and len(first_pull.rows.inputFiles()) == FAST_PAGING.readers
    )
    assert {key for key in ids if key % 10} == {
        key for key in range(200) if key % 10 not in (0, 9)
    }

    assert (
        landing.pull(
            FakePortal(200), table, ts("2024-06-30 21:00"), paging=FAST_PAGING
        ).count
        == 0
    )
    next_pull = landing.pull(
        FakePortal(200),
        table,
        ts("2024-07-01 21:00"),
        lookback_days=1,
        paging=FAST_PAGING,
    )
    assert {
        json.loads(payload)["id"][-1]
        for (payload,) in sorted_tuples(next_pull.rows, "payload")
    } == {"1"}
    assert (
        sorted_tuples(next_pull.rows, "record_no")[0]
        > sorted_tuples(first_pull.rows, "record_no")[-1]
    )


def test_empty_portal_returns_no_rows(pauses):
    reader = PortalReader(FakePortal(0), RECENT, FAST_PAGING)
    assert [list(reader.read(partition)) for partition in reader.partitions()] == [[]]


def test_readers_share_rate_limit(pauses):
    reader = PortalReader(
        FakePortal(200, fail_every=999),
        RECENT,
        Paging(readers=4, page_rows=10, requests_per_second=2),
    )
    partitions = reader.partitions()
    assert pauses == [0, 0.5, 0.5, 0.5]
    pauses.clear()
    list(reader.read(partitions[1]))
    assert set(pauses[1:]) == {2.0}


def test_retries_with_exponential_backoff_then_raises(pauses):
    paging = Paging(attempts=5, first_pause_seconds=0.001, requests_per_second=1e6)
    with pytest.raises(PortalUnavailableError):
        PortalReader(FakePortal(9, fail_every=1), RECENT, paging).partitions()
    # The portal's Retry-After of 0.003 seconds applies until the exponential backoff exceeds it.
    assert pauses == pytest.approx([0, 0.003, 0.003, 0.004, 0.008])


def test_filters_are_pushed_down_to_portal():
    with mock_http_response('[{":id": "row-b", "id": "1", "block": "É"}]') as urlopen:
        page = ENDPOINT.page(RecordFilter(RECENT, "row-'a", "row-z"), 50)
    assert page == [("row-b", '{"id": "1", "block": "\\u00c9"}')]
    request = urlopen.call_args.args[0]
    assert dict(
        urllib.parse.parse_qsl(urllib.parse.urlsplit(request.full_url).query)
    ) == {
        "$select": "*, :id",
        "$where": "updated_on >= '2024-06-22T00:00:00.000' AND :id > 'row-''a' AND :id <= 'row-z'",
        "$order": ":id",
        "$limit": "50",
        "$offset": "0",
    }
    assert request.get_header("X-app-token") == "made-up" and "made-up" not in repr(
        ENDPOINT
    )
    with mock_http_response('[{"records": "12"}]'):
        assert ENDPOINT.count(RecordFilter(RECENT)) == 12


@pytest.mark.parametrize(
    ("answer", "retry_after"),
    [
        (make_http_error(429, **{"Retry-After": "7"}), 7),
        (make_http_error(503), 0),
        (TimeoutError(), 0),
        ('[{"id": "1', 0),
        ('{"error": 1}', 0),
    ],
    ids=["throttled", "down", "timeout", "cut off", "no array"],
)
def test_transient_failures_raise_retryable_error(answer, retry_after):
    with mock_http_response(answer), pytest.raises(PortalUnavailableError) as exc_info:
        ENDPOINT.page(RecordFilter(RECENT), 1)
    assert exc_info.value.retry_after == retry_after


def test_forbidden_response_is_not_retried():
    with mock_http_response(make_http_error(403)) as urlopen, pytest.raises(
        urllib.error.HTTPError
    ):
        PortalReader(ENDPOINT, RECENT, FAST_PAGING).partitions()
    assert urlopen.call_count == 1
