"""Ingestion steps shared by all loads: find a table's unprocessed records, decode them and quarantine invalid ones.

Landed records have a `record_no` and a `pulled_at` timestamp. The data is either in a JSON `payload`
or, for downloads, in wire-format columns. Downloads and stored pages number their records
independently, so the record key includes `source`.
"""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from afterimage.functions.times import lookback_start, timestamp_ntz_lit
from afterimage.operators.decode import (
    ERRORS_COLUMN,
    decode,
    decode_json,
    is_valid,
    spread,
)
from afterimage.operators.joins import lookup
from afterimage.operators.normalize import encode_json
from afterimage.schemas import (
    BUSINESS_COLUMNS,
    INCIDENTS,
    PULLS,
    JSON_STRING_FIELDS,
    TEXT,
)
from afterimage.sources.quarantine import Quarantine
from afterimage.sources.tables import CommitMetadata, Table
from afterimage.storage import cached

REJECTED_RECORDS = "rejected_records"

PULL = "pull"
DOWNLOAD = "download"
PAGES = "pages"
SALVAGE = "salvage"
RECORD_KEY = ["source", "pulled_at", "record_no"]

DUPLICATE_ID_ERROR = "id: repeated"


@dataclass(frozen=True)
class Pull:
    """A landed batch with one source and timestamp. A table commits `note` after processing exactly these records."""

    pulled_at: datetime
    source: str
    records: int
    note: CommitMetadata


class InvalidPullError(ValueError):
    """Raised when a strict load finds malformed records or duplicate ids. Nothing is committed."""

    def __init__(self, record_no: int, errors: str, malformed: int, surplus: int):
        counts = f"{malformed} malformed, {surplus} surplus"
        super().__init__(
            f"record {record_no} is faulty ({errors}); {counts} in its pull"
        )
        self.record_no = record_no
        self.malformed = malformed
        self.surplus = surplus


def land_download(download_df: DataFrame, downloaded_at: datetime) -> DataFrame:
    """Convert a full portal download to the landed records of a single pull."""
    landed_df = download_df.withColumnRenamed("line_no", "record_no")
    return landed_df.withColumns(
        {"pulled_at": timestamp_ntz_lit(downloaded_at), "source": F.lit(DOWNLOAD)}
    )


def pending_pulls(
    landed_df: DataFrame, table: Table, lookback_days: int | None = None
) -> list[Pull]:
    """Return the landed pulls, oldest first, skipping those unchanged since the table last processed them.

    This only avoids reparsing. Use `exclude_existing` to find the new records in the remaining pulls.
    """
    notes = table.notes
    checksum = F.bit_xor(F.xxhash64("record_no"))
    pull_stats = (
        _with_default_source(landed_df)
        .groupBy("pulled_at", "source")
        .agg(F.count("*"), checksum)
        .collect()
    )
    pulls = [
        Pull(
            pulled_at,
            source,
            count,
            {
                f"{source} {pulled_at.isoformat()}": [
                    count,
                    pull_checksum,
                    lookback_days,
                ]
            },
        )
        for pulled_at, source, count, pull_checksum in sorted(pull_stats)
    ]
    return [
        pull
        for pull in pulls
        if any(notes.get(name) != value for name, value in pull.note.items())
    ]


def select_pull_records(landed_df: DataFrame, pulls: Sequence[Pull]) -> DataFrame:
    """Return the landed records that belong to the given pulls."""
    predicate = F.lit(False)
    for source in sorted({pull.source for pull in pulls}):
        timestamps = [
            timestamp_ntz_lit(pull.pulled_at) for pull in pulls if pull.source == source
        ]
        predicate |= (F.col("source") == source) & F.col("pulled_at").isin(timestamps)
    return _with_default_source(landed_df).filter(predicate)


def build_pull_notes(pulls: Sequence[Pull]) -> CommitMetadata:
    """Build the commit metadata that marks the given pulls as processed."""
    return {name: value for pull in pulls for name, value in pull.note.items()}


def exclude_existing(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Anti-join against `existing_df` on the record key, skipping the join in the common case where it is empty."""
    return (
        df
        if existing_df.isEmpty()
        else df.join(existing_df.select(*RECORD_KEY), RECORD_KEY, "left_anti")
    )


def decode_landed(
    landed_df: DataFrame, schema: StructType, required: Collection[str] = ()
) -> DataFrame:
    """Decode landed records to the typed columns of `schema`, along with their `faults` and raw `payload`."""
    landed_df = spread(_with_default_source(landed_df), "record_no")
    if "payload" in landed_df.columns:
        return decode_json(landed_df, "payload", schema, required, JSON_STRING_FIELDS)
    raw_df = landed_df.withColumn("_wire", F.struct(*BUSINESS_COLUMNS))
    if "location" in schema.names and schema["location"].dataType == TEXT:
        raw_df = encode_json(raw_df, "location")
    return (
        decode(raw_df, schema, required)
        .withColumn("payload", F.to_json("_wire"))
        .drop("_wire")
    )


def quarantine_invalid(decoded_df: DataFrame, quarantine: Quarantine) -> int:
    """Quarantine each invalid record once, in raw form, so that a correction can land under a new record number."""
    invalid_df = (
        _with_default_source(decoded_df)
        .filter(~is_valid())
        .select(*PULLS.names, ERRORS_COLUMN, "source")
    )
    return quarantine.add(REJECTED_RECORDS, invalid_df, identity=RECORD_KEY)


def decode_incoming(
    landed_df: DataFrame,
    schema: StructType,
    required: Collection[str],
    lookback_days: int | None,
) -> DataFrame:
    """Decode records, dropping valid ones outside their pull's lookback window. Only invalid ones keep their payload."""
    decoded_df = decode_landed(landed_df, schema, required)
    if lookback_days is not None:
        is_recent = F.col(INCIDENTS.version) >= lookback_start(
            F.col("pulled_at"), lookback_days
        )
        decoded_df = decoded_df.filter(is_recent | ~is_valid())
    return decoded_df.withColumn("payload", F.when(~is_valid(), F.col("payload")))


def find_strict_violations(offered: DataFrame) -> DataFrame:
    """Return the record key and `faults` of malformed records and duplicates (all but the latest per id and pull)."""
    group_cols = ["source", "pulled_at", *INCIDENTS.key]
    sort_key = F.struct(INCIDENTS.version, "record_no")
    valid_df = offered.filter(is_valid()).select(
        *group_cols, "record_no", sort_key.alias("place")
    )
    duplicates_df = lookup(
        valid_df,
        valid_df.groupBy(*group_cols).agg(F.max("place").alias("last")),
        group_cols,
    ).filter("place < last")
    return (
        offered.filter(~is_valid())
        .select(*RECORD_KEY, ERRORS_COLUMN)
        .union(duplicates_df.select(*RECORD_KEY, F.lit(DUPLICATE_ID_ERROR)))
    )


def build_pull_errors(violations_df: DataFrame) -> dict[datetime, InvalidPullError]:
    """Build an `InvalidPullError` for each pull timestamp in the output of `find_strict_violations`."""
    is_duplicate = F.col(ERRORS_COLUMN) == DUPLICATE_ID_ERROR
    summary_df = violations_df.groupBy("pulled_at").agg(
        F.min(F.struct("record_no", ERRORS_COLUMN)),
        F.count_if(~is_duplicate),
        F.count_if(is_duplicate),
    )
    return {
        pulled_at: InvalidPullError(*first_error, malformed, duplicates)
        for pulled_at, first_error, malformed, duplicates in summary_df.collect()
    }


@contextmanager
def accepted_records(
    offered: DataFrame, quarantine: Quarantine, strict: bool = False
) -> Iterator[DataFrame]:
    """Yield the valid records and quarantine the rest, caching the input so that it is parsed only once.

    A `strict` load instead raises `InvalidPullError` if `find_strict_violations` returns any rows.
    """
    with cached(offered) as cached_df:
        if not strict:
            quarantine_invalid(cached_df, quarantine)
        elif pull_errors := build_pull_errors(find_strict_violations(cached_df)):
            raise pull_errors[min(pull_errors)]
        yield cached_df.filter(is_valid()).drop("payload", ERRORS_COLUMN)


def _with_default_source(landed_df: DataFrame) -> DataFrame:
    return (
        landed_df
        if "source" in landed_df.columns
        else landed_df.withColumn("source", F.lit(PULL))
    )
