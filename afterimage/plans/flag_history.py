"""Jobs for the flag history, which stores every observed version with an active flag and the date an arrest appeared."""

import logging
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date, datetime, time
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterimage.functions.flags import is_true, transition_date
from afterimage.functions.times import EPOCH, timestamp_ntz_lit
from afterimage.operators.changes import (
    CHANGE_CLASS,
    CHANGED,
    active_snapshot,
    latest_per_key,
    select_increasing_versions,
)
from afterimage.operators.decode import ERRORS_COLUMN, decode, required_paths
from afterimage.operators.intervals import chain_versions, version_timeline
from afterimage.operators.merges import (
    deactivate_keys,
    build_flag_versions,
    revise_flag_history,
)
from afterimage.operators.normalize import nan_to_null
from afterimage.operators.timeline import next_row, previous_row
from afterimage.plans import intake
from afterimage.plans.lake import with_lake_defaults
from afterimage.plans.withdrawals import MAX_WITHDRAWN_SHARE, find_withdrawn_ids
from afterimage.schemas import INCIDENT, INCIDENTS, LONG, record_schema, subset
from afterimage.sources.quarantine import Quarantine
from afterimage.sources.tables import CommitMetadata, Table, WriteResult
from afterimage.storage import materialized, materialized_by

NIGHTLY_LOOKBACK_DAYS = 2
CATCH_UP_LOOKBACK_DAYS = 8

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshReport:
    """Counts for one refresh: records pulled, previously active rows, incidents deactivated and rows inserted."""

    pulled: int
    active: int
    deactivated: int
    inserted: int


def refresh(
    landed_df: DataFrame,
    history: Table,
    quarantine: Quarantine,
    lookback_days: int = NIGHTLY_LOOKBACK_DAYS,
    strict: bool = False,
) -> RefreshReport:
    """Merge the latest pulled version of each incident that is new or newer than its active row.

    Deactivations and inserts are committed atomically, so an interrupted run changes nothing. The commit
    metadata records the pulls so that later runs skip them. A `strict` refresh raises `InvalidPullError`
    instead of quarantining records or deduplicating ids within a pull.
    """
    pulls = intake.pending_pulls(landed_df, history, lookback_days)
    incoming_df = decode_for_history(
        history, intake.select_pull_records(landed_df, pulls), lookback_days
    )
    with intake.accepted_records(incoming_df, quarantine, strict) as valid_df:
        return _refresh(
            valid_df,
            sum(pull.records for pull in pulls),
            history,
            intake.build_pull_notes(pulls),
        )


def catch_up(
    download_df: DataFrame,
    history: Table,
    quarantine: Quarantine,
    run_date: date,
    lookback_days: int = CATCH_UP_LOOKBACK_DAYS,
) -> RefreshReport:
    """Backfill from a portal download, using a lookback window long enough to cover an outage."""
    landed_df = intake.land_download(download_df, datetime.combine(run_date, time()))
    with intake.accepted_records(
        decode_for_history(history, landed_df, lookback_days), quarantine
    ) as valid_df:
        return _refresh(valid_df, download_df.count(), history, notes={})


def decode_for_history(
    history: Table, landed_df: DataFrame, lookback_days: int
) -> DataFrame:
    """Decode landed records using the flag history schema, which has no default for a missing id."""
    schema = record_schema(history.schema)
    return intake.decode_incoming(
        landed_df,
        schema,
        {*INCIDENTS.version_key, *required_paths(schema)},
        lookback_days,
    )


def select_updatable_rows(history: Table, incoming_df: DataFrame) -> DataFrame:
    """Return the history rows that match an incoming id and are not marked inactive."""
    return history.rows_of(incoming_df.select(*INCIDENTS.key).distinct()).filter(
        f"{INCIDENTS.active} IS NOT FALSE"
    )


def commit_per_pull(
    valid_df: DataFrame,
    history: Table,
    pulls: Sequence[intake.Pull] = (),
    existing_df: DataFrame | None = None,
) -> dict[datetime, int]:
    """Merge valid records with one commit per pull, so that the history retains every nightly version.

    Any `pulls` are marked as processed in their commits. Pass the result of `select_updatable_rows` as
    `existing_df` to avoid rereading the history. Returns insert counts for the pulls that added rows.
    """
    nightly_df = select_increasing_versions(
        valid_df, INCIDENTS, "pulled_at", [F.desc("record_no")]
    )
    notes = {
        pulled_at: intake.build_pull_notes(list(group))
        for pulled_at, group in groupby(pulls, attrgetter("pulled_at"))
    }
    existing_df = history.rows_of(valid_df) if existing_df is None else existing_df
    counts = _record(
        nightly_df.withColumn("step", F.col("pulled_at")), existing_df, history, notes
    )
    return {pulled_at: inserted for pulled_at, (_, inserted) in counts.items()}


def retire_withdrawn(
    download_df: DataFrame, history: Table, max_share: float = MAX_WITHDRAWN_SHARE
) -> WriteResult:
    """Deactivate incidents missing from a full download, unless they exceed `max_share` of the total.

    The result marks deactivated rows as `retired`.
    """
    history_df = history.read()
    withdrawn_df = find_withdrawn_ids(
        history_df.filter(f"{INCIDENTS.active} IS NOT FALSE"), download_df, max_share
    )
    updated_df = deactivate_keys(
        history_df.withColumn("was_active", is_true("is_active")),
        withdrawn_df,
        INCIDENTS,
    )
    is_retired = F.col("was_active") & ~is_true("is_active")
    return history.replace(
        updated_df.withColumn("retired", is_retired),
        history.notes,
        annotations=["retired"],
    )


def repair(history: Table) -> WriteResult:
    """Deduplicate each incident's versions and recompute all active flags and arrest dates.

    The result marks rows where either value changed as `repaired`.
    """
    timeline, versions_df = version_timeline(history.read(), INCIDENTS)
    windowed_df = timeline.scan(
        versions_df, before=previous_row("arrest"), after=next_row("updated_on")
    )
    is_active = F.isnull("after")
    arrest_date = transition_date("arrest", "before.arrest", "updated_on")
    is_unchanged = is_active.eqNullSafe(F.col("is_active")) & arrest_date.eqNullSafe(
        F.col("arrest_date")
    )
    return history.replace(
        windowed_df.withColumns(
            {
                "is_active": is_active,
                "arrest_date": arrest_date,
                "repaired": ~is_unchanged,
            }
        ),
        history.notes,
        annotations=["repaired"],
    )


def migrate_to_intervals(
    flag_history_df: DataFrame, interval_history: Table
) -> WriteResult:
    """Migrate a flag history to the warehouse schema: whole-foot coordinates, a typed location and validity ranges.

    These rows cannot be pulled again, so the stored location string is parsed permissively:
    unparseable values become null.
    """
    intervals_df = chain_versions(flag_history_df.drop("arrest_date"), INCIDENTS)
    cast_df = intervals_df.withColumns(
        {name: _cast_to_whole_feet(name) for name in ("x_coordinate", "y_coordinate")}
    )
    decoded_df = decode(cast_df, subset(INCIDENT, "location")).drop(ERRORS_COLUMN)
    return interval_history.replace(with_lake_defaults(decoded_df))


def _refresh(
    valid_df: DataFrame, pulled_count: int, history: Table, notes: CommitMetadata
) -> RefreshReport:
    # This scans only the id column of the active partition.
    active_count = active_snapshot(history.read_or_empty(), INCIDENTS).count()
    latest_df = latest_per_key(valid_df, INCIDENTS, [F.desc("record_no")]).withColumn(
        "step", timestamp_ntz_lit(EPOCH)
    )
    counts = _record(latest_df, history.rows_of(valid_df), history, {EPOCH: notes})
    report = RefreshReport(pulled_count, active_count, *counts.get(EPOCH, (0, 0)))
    log.info("refreshed %s: %s", history.path, report)
    return report


def _record(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    history: Table,
    notes: Mapping[datetime, CommitMetadata],
) -> dict[datetime, tuple[int, int]]:
    """Merge incoming versions with their ids' existing rows; return (ids deactivated, rows inserted) per step.

    Commits once for each timestamp in the `step` column, in ascending order. Each commit reads and writes only
    the rows that its step inserts or deactivates. Additional steps do not cause additional history reads.
    """
    with materialized(
        build_flag_versions(nan_to_null(incoming_df), existing_df, INCIDENTS, "step")
    ) as versions_df:
        counts_df = versions_df.groupBy("step").agg(
            F.count_if(F.col(CHANGE_CLASS) == CHANGED), F.count("*")
        )
        counts = {
            step: (deactivated, inserted)
            for step, deactivated, inserted in counts_df.collect()
        }
        revision = revise_flag_history(existing_df, versions_df, INCIDENTS, "step")
        with (
            materialized_by(revision.rows, "step")
            if len(counts) > 1
            else nullcontext(revision.rows)
        ) as changes_df:
            for step in sorted(counts.keys() | notes.keys()):
                step_df = (
                    changes_df.filter(F.col("step") == timestamp_ntz_lit(step))
                    if step in counts
                    else changes_df.limit(0)
                )
                history.patch(step_df, notes.get(step), revision.scope)
    if not history.version:
        history.append(existing_df)
    return counts


def _cast_to_whole_feet(col_name: str) -> Column:
    # Spark casts exactly 2**63 to the maximum long instead of treating it as an overflow.
    return F.when(F.col(col_name) < 2.0**63, F.col(col_name).try_cast(LONG))
