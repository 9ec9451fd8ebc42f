"""Warehouse loads: from the lake to the current table (SCD1), and from there to the interval history (SCD2).

Each table checkpoints its position in the upstream table in the same commit as its rows. A load
therefore reads only new data and rewrites only the incidents that changed, and a run interrupted
at any point can be completed by rerunning it. A table that has never been loaded, or that was
repaired since its last load, gets a full merge.
"""

import logging
from collections.abc import Sequence
from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterimage.functions.times import timestamp_ntz_lit
from afterimage.operators.changes import (
    filter_versioned,
    latest_per_key,
    new_keys,
    select_batch_changes,
    select_increasing_versions,
    filter_unversioned,
)
from afterimage.operators.merges import (
    SUPERSEDED_BY,
    Expire,
    expand_to_steps,
    merge_interval_history,
    require_unique_keys,
    revise_in_steps,
    revise_interval_history,
    upsert,
    with_successors,
)
from afterimage.plans import intake
from afterimage.plans.lake import (
    LOOKBACK_DAYS,
    to_lake_rows,
    ingest,
    new_records,
    read_with_archives,
)
from afterimage.plans.withdrawals import close_ranges_at_withdrawal, exclude_withdrawn
from afterimage.schemas import INCIDENTS, LINEAGE
from afterimage.sources.quarantine import Quarantine
from afterimage.sources.tables import CommitMetadata, Table, WriteResult
from afterimage.storage import materialized, materialized_by

CHUNK_ROWS = 5_000

UNVERSIONED_LAKE_ROWS = "undated_lake_rows"
UNVERSIONED_CURRENT_ROWS = "undated_current_rows"

# Commit metadata key marking a current table known to have exactly one row per id, each with a version timestamp.
_CLEAN_NOTE = "tidy"

log = logging.getLogger(__name__)


class MissingVersionError(ValueError):
    """Raised when a strict load finds a lake row without a version timestamp. Nothing is committed."""


def load(
    lake: Table,
    current: Table,
    history: Table,
    quarantine: Quarantine,
    expire: Expire = Expire.ACTIVE,
    strict: bool = False,
) -> None:
    """Upsert the lake into the current table, then update the history from the current table.

    Intermediate versions between two loads are not recorded. A `strict` load raises `MissingVersionError`
    if a new lake row has no version timestamp, or `DuplicateKeyError` if new rows share an id.
    """
    if strict and (increment := lake.increment_for(current)):
        if row := filter_unversioned(increment.rows, INCIDENTS).first():
            raise MissingVersionError(
                f"the row of id {row.id} that was loaded at {row.db_updated} has no stamp"
            )
        require_unique_keys(increment.rows, INCIDENTS)
    upsert_current(lake, current, quarantine)
    update_history(current, history, quarantine, expire)


def load_pulls(
    landed: DataFrame,
    lake: Table,
    current: Table,
    history: Table,
    quarantine: Quarantine,
    lookback_days: int | None = LOOKBACK_DAYS,
    expire: Expire = Expire.ACTIVE,
    strict: bool = False,
) -> None:
    """Load landed records into the lake, the current table and the history. `strict` applies only to `ingest`."""
    ingest(landed, lake, quarantine, lookback_days, strict)
    load(lake, current, history, quarantine, expire)


def load_per_pull(
    landed: DataFrame,
    lake: Table,
    current: Table,
    history: Table,
    quarantine: Quarantine,
    lookback_days: int,
) -> None:
    """Commit to all three tables after each new pull, so that the history captures every nightly version.

    Changes are computed once for all pulls. Each pull's commits then read and copy only that pull's rows.
    """
    if not lake.version and (current.version or history.version):
        lake.append(lake.read_or_empty())
    if lake.version:
        # First finish any interrupted pull that reached only the lake, so that it still gets a separate load.
        load(lake, current, history, quarantine)
    pulls = intake.pending_pulls(landed, lake, lookback_days)
    with ExitStack() as stack:

        def materialize_by_pull(df: DataFrame) -> DataFrame:
            context = (
                materialized_by(df, "pulled_at") if len(pulls) > 1 else materialized(df)
            )
            return stack.enter_context(context)

        lake_rows = to_lake_rows(
            stack.enter_context(
                new_records(landed, pulls, lake, quarantine, lookback_days)
            )
        )
        candidates = select_increasing_versions(
            exclude_withdrawn(lake_rows, current),
            INCIDENTS,
            "pulled_at",
            [F.desc("record_no")],
        )
        # Versions are increasing, so if one is new or changed, its successor is too.
        changes = _select_changes(
            with_successors(candidates, INCIDENTS, "pulled_at"),
            current.rows_of(lake_rows),
        )
        lake_only_columns = set(lake_rows.columns) - {
            *current.schema.names,
            *history.schema.names,
            "pulled_at",
        }
        versions = materialize_by_pull(
            expand_to_steps(changes.drop(*lake_only_columns), "pulled_at")
        )
        upserts = versions.filter(F.isnull(SUPERSEDED_BY))
        revision = revise_in_steps(
            history.rows_of(upserts), versions, INCIDENTS, "pulled_at"
        )
        # With no existing history there is no join to recompute per commit, so skip materializing.
        history_updates = (
            materialize_by_pull(revision.rows) if history.version else revision.rows
        )
        for pull in pulls:
            in_pull = F.col("pulled_at") == timestamp_ntz_lit(pull.pulled_at)
            lake.append(intake.select_pull_records(lake_rows, [pull]), pull.note)
            current.patch(upserts.filter(in_pull), {**lake.mark, _CLEAN_NOTE: True})
            history.patch(history_updates.filter(in_pull), current.mark, revision.scope)


def initial_load(
    download: DataFrame,
    downloaded_at: datetime,
    lake: Table,
    current: Table,
    history: Table,
    quarantine: Quarantine,
) -> None:
    """Create all three tables from a full portal download, with no lookback limit."""
    load_pulls(
        intake.land_download(download, downloaded_at),
        lake,
        current,
        history,
        quarantine,
        lookback_days=None,
    )


def upsert_current(lake: Table, current: Table, quarantine: Quarantine) -> None:
    """Upsert each incident's latest lake row. On ties, prefer valid over salvaged rows, then the last to land."""
    if increment := lake.increment_for(current):
        tie_breakers = [
            F.col("source").eqNullSafe(intake.SALVAGE),
            F.desc_nulls_last("record_no"),
            F.desc("db_updated"),
        ]
        # On a full reload, e.g. after a rollback, the table may be missing versions that have since been archived.
        incoming = read_with_archives(lake) if increment.is_whole else increment.rows
        merge_into_current(incoming, tie_breakers, current, quarantine, increment.note)


def merge_into_current(
    incoming: DataFrame,
    tie_breakers: Sequence[Column],
    current: Table,
    quarantine: Quarantine,
    metadata: CommitMetadata,
) -> None:
    """Upsert new ids and strictly newer rows into the current table, committing `metadata` with them.

    The output uses the current table's columns. Rows without a version timestamp, on either side,
    are quarantined. Rows of withdrawn incidents are excluded.
    """
    quarantine.add_undated(
        UNVERSIONED_LAKE_ROWS, incoming.drop(*LINEAGE.names, "load_date"), INCIDENTS
    )
    candidates = exclude_withdrawn(filter_versioned(incoming, INCIDENTS), current)
    metadata = {**metadata, _CLEAN_NOTE: True}
    if _is_clean(current):
        result = current.patch(
            _select_changes(
                latest_per_key(candidates, INCIDENTS, tie_breakers),
                current.rows_of(incoming),
            ),
            metadata,
        )
    else:
        existing = current.read()
        quarantine.add_undated(UNVERSIONED_CURRENT_ROWS, existing, INCIDENTS)
        valid_existing = exclude_withdrawn(
            filter_versioned(existing, INCIDENTS), current
        )
        result = current.replace(
            upsert(valid_existing, candidates, INCIDENTS, tie_breakers), metadata
        )
    log.info("wrote %d rows to %s", result.count, current.path)


def update_history(
    current: Table,
    history: Table,
    quarantine: Quarantine,
    expire: Expire = Expire.ACTIVE,
) -> None:
    """Expire superseded history rows and insert the current versions in one commit. `current` is not modified."""
    increment = current.increment_for(history)
    if increment is None:
        return
    incoming = increment.rows
    if not _is_clean(current):
        quarantine.add_undated(UNVERSIONED_CURRENT_ROWS, incoming, INCIDENTS)
        incoming = latest_per_key(filter_versioned(incoming, INCIDENTS), INCIDENTS)
    if increment.is_whole:
        merged = merge_interval_history(
            history.read_or_empty(), incoming, INCIDENTS, expire
        )
        result = history.replace(
            close_ranges_at_withdrawal(merged, history), increment.note
        )
    else:
        revision = revise_interval_history(
            history.rows_of(incoming), incoming, INCIDENTS, expire
        )
        result = history.patch(
            close_ranges_at_withdrawal(revision.rows, history),
            increment.note,
            revision.scope,
        )
    log.info("wrote %d rows to %s", result.count, history.path)


def append_new_ids(
    lake: DataFrame, current: Table, chunk_rows: int = CHUNK_ROWS
) -> WriteResult:
    """Append the latest lake row for each id not in the current table, leaving existing rows unchanged.

    Rows are written in chunks of at most `chunk_rows`. If any row violates the table's
    schema, nothing is appended.
    """
    latest = latest_per_key(
        exclude_withdrawn(lake, current), INCIDENTS, [F.desc("db_updated")]
    )
    inserts = new_keys(latest, current.read_or_empty(), INCIDENTS)
    # An id may have no version timestamp in any of its rows, so the next merge must scan the full table.
    metadata = {_CLEAN_NOTE: False} if current.notes.get(_CLEAN_NOTE) else None
    result = current.append(inserts, metadata, rows_per_file=chunk_rows)
    log.info("appended %d rows to %s", result.count, current.path)
    return result


def rebuild_current(history: Table, current: Table) -> WriteResult:
    """Overwrite the current table with the history's active rows. Expects one active row per id."""
    return current.replace(
        history.read().filter(F.col(INCIDENTS.active)), {_CLEAN_NOTE: True}
    )


def _select_changes(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    return select_batch_changes(
        candidates, existing.select(*INCIDENTS.version_key), INCIDENTS
    ).select(*candidates.columns)


def _is_clean(current: Table) -> bool:
    return not current.version or bool(current.notes.get(_CLEAN_NOTE))
