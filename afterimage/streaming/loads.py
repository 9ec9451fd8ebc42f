"""Streaming versions of the batch load jobs, applying the same steps as pulls or lake rows arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from afterimage.plans import warehouse
from afterimage.plans.flag_history import (
    NIGHTLY_LOOKBACK_DAYS,
    decode_for_history,
    commit_per_pull,
)
from afterimage.plans.intake import accepted_records
from afterimage.plans.lake import LOOKBACK_DAYS, ingest
from afterimage.sources.quarantine import Quarantine
from afterimage.sources.tables import Table
from afterimage.streaming.batches import MicroBatch, Schedule


def refresh_flag_history(
    pulls: DataFrame,
    history: Table,
    quarantine: Quarantine,
    schedule: Schedule,
    lookback_days: int = NIGHTLY_LOOKBACK_DAYS,
) -> StreamingQuery:
    """Commit the flag history after each pull, so that it records the version seen each night.

    A backlog of pulls is applied one at a time, oldest first. Replays are idempotent because a
    replayed pull contains nothing newer than the history.
    """

    def process_batch(batch: MicroBatch) -> None:
        with accepted_records(
            decode_for_history(history, batch.rows, lookback_days), quarantine
        ) as records:
            commit_per_pull(records, history)
        history.compact_if_due()

    return schedule.start(pulls, process_batch)


def ingest_lake(
    pulls: DataFrame,
    lake: Table,
    quarantine: Quarantine,
    schedule: Schedule,
    lookback_days: int = LOOKBACK_DAYS,
) -> StreamingQuery:
    """Append each accepted record to the lake exactly once, regardless of arrival order or batch boundaries.

    This runs the batch job on each micro-batch, so batch and streaming runs can alternate on the same lake.
    """
    return schedule.start(
        pulls, lambda batch: ingest(batch.rows, lake, quarantine, lookback_days)
    )


def upsert_current(
    lake: DataFrame, current: Table, quarantine: Quarantine, schedule: Schedule
) -> StreamingQuery:
    """Upsert new lake rows into the current table, keeping the first row to arrive for duplicate versions."""

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_in(current):
            warehouse.merge_into_current(
                batch.rows, [F.asc("db_updated")], current, quarantine, batch.note
            )
            current.compact_if_due()

    return schedule.start(lake, process_batch)


def load_warehouse(
    pulls: DataFrame,
    lake: Table,
    current: Table,
    history: Table,
    quarantine: Quarantine,
    schedule: Schedule,
    lookback_days: int = LOOKBACK_DAYS,
) -> StreamingQuery:
    """Load each pull into the lake, current and history tables before processing the next pull."""

    def process_batch(batch: MicroBatch) -> None:
        warehouse.load_per_pull(
            batch.rows, lake, current, history, quarantine, lookback_days
        )
        current.compact_if_due()
        history.compact_if_due()

    return schedule.start(pulls, process_batch)
