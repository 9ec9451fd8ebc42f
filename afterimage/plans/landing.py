"""Landing layer: persist raw portal records unchanged before any downstream job processes them."""

import logging
from collections.abc import Callable
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterimage.functions.times import timestamp_ntz_lit
from afterimage.functions.wire import parse_scalar
from afterimage.plans.intake import PAGES
from afterimage.schemas import BUSINESS_COLUMNS, PULLS, TIME
from afterimage.sources.pages import (
    find_failed_pages,
    extract_page_objects,
    extract_page_records,
)
from afterimage.sources.portal import Paging, Portal, read_portal
from afterimage.sources.quarantine import Quarantine
from afterimage.sources.tables import Table, WriteResult
from afterimage.storage import materialize

LOOKBACK_DAYS = 8
LOST_PAGES = "lost_pages"

# Bit layout of record_no: 33 bits for Spark's per-task row index, 11 for up to 2,048 readers, the rest for the pull.
_PULL_SHIFT = 44
_MAX_READERS = 2 ** (_PULL_SHIFT - 33)
_PAGE_SLOTS = 2**24

log = logging.getLogger(__name__)


def landing_table(spark: SparkSession, path: str) -> Table:
    """Return the append-only landing table, with one commit per pull. It supports batch and streaming reads."""
    return Table(spark, path, PULLS)


def pull(
    portal: Portal,
    landing: Table,
    pulled_at: datetime,
    lookback_days: int = LOOKBACK_DAYS,
    paging: Paging = Paging(),
) -> WriteResult:
    """Land the portal records updated within the lookback window, unless this pull has already landed.

    Each reader writes its own range, so a failed task retries only that range, and the pull is
    committed atomically. Record numbers increase monotonically across pulls.
    """
    if paging.readers > _MAX_READERS:
        raise ValueError(f"a pull can have at most {_MAX_READERS} readers")
    return _land(
        lambda since: read_portal(landing.spark, portal, since, paging),
        landing,
        pulled_at,
        lookback_days,
    )


def pull_from_download(
    download: DataFrame,
    landing: Table,
    pulled_at: datetime,
    lookback_days: int = LOOKBACK_DAYS,
) -> WriteResult:
    """Land a pull from a bulk download, for portals where pagination is unavailable or too slow."""

    def fetch_recent_records(since: datetime) -> DataFrame:
        # Raw timestamps sort lexicographically, so this filter is pushed down to the scan and skips old row groups.
        recent_df = download.filter(F.col("updated_on") >= since.isoformat())
        parseable_df = recent_df.filter(
            parse_scalar(F.col("updated_on"), TIME).isNotNull()
        )
        return parseable_df.select(
            F.to_json(F.struct(*BUSINESS_COLUMNS)).alias("payload")
        ).coalesce(_MAX_READERS)

    return _land(fetch_recent_records, landing, pulled_at, lookback_days)


def scan_responses(
    responses: DataFrame,
    quarantine: Quarantine,
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Extract the recently updated raw records from stored paginated responses.

    Pages with no successful response are quarantined so they can be retried.
    """
    _quarantine_failed_pages(responses, quarantine)
    return extract_page_records(responses, run_date, lookback_days)


def land_responses(
    responses: DataFrame, quarantine: Quarantine, pulled_at: datetime
) -> DataFrame:
    """Convert stored responses to the landed records of one pull, numbered by page and position.

    Pages with no successful response are quarantined.
    """
    _quarantine_failed_pages(responses, quarantine)
    record_index = F.try_add(F.try_multiply("page_no", F.lit(_PAGE_SLOTS)), "position")
    overflow_error = F.raise_error(
        F.format_string("the records of page %s cannot be numbered", "page_no")
    )
    record_no = F.coalesce(
        F.when(F.col("position") < _PAGE_SLOTS, record_index), overflow_error
    ).alias("record_no")
    landed_df = materialize(
        extract_page_objects(responses).select(record_no, "payload")
    )
    return landed_df.withColumns(
        {"pulled_at": timestamp_ntz_lit(pulled_at), "source": F.lit(PAGES)}
    )


def _land(
    fetch: Callable[[datetime], DataFrame],
    landing: Table,
    pulled_at: datetime,
    lookback_days: int,
) -> WriteResult:
    pull_key = f"pull {pulled_at.isoformat()}"
    if pull_key in landing.notes:
        return WriteResult(landing.read().limit(0), 0)
    since = datetime.combine(pulled_at.date() - timedelta(days=lookback_days), time())
    record_no = F.monotonically_increasing_id() + (landing.version << _PULL_SHIFT)
    records_df = fetch(since).withColumns(
        {"record_no": record_no, "pulled_at": timestamp_ntz_lit(pulled_at)}
    )
    result = landing.append(records_df, {pull_key: True})
    log.info(
        "landed %d records stamped since %s in %s", result.count, since, landing.path
    )
    return result


def _quarantine_failed_pages(responses: DataFrame, quarantine: Quarantine) -> None:
    if failed_count := quarantine.add(LOST_PAGES, find_failed_pages(responses)):
        log.warning("%d pages have no good response", failed_count)
