"""Jobs that rebuild or repair the interval history. Each writes its result in a single commit."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from afterimage.functions.times import timestamp_ntz_lit
from afterimage.incidents import filter_valid_ids
from afterimage.operators.bitemporal import build_bitemporal_history
from afterimage.operators.changes import select_increasing_versions
from afterimage.operators.intervals import (
    chain_versions,
    collapse_unchanged,
    validity_columns,
    version_timeline,
)
from afterimage.operators.timeline import next_row, overall_sum
from afterimage.plans import withdrawals
from afterimage.plans.warehouse import UNVERSIONED_LAKE_ROWS, rebuild_current
from afterimage.plans.withdrawals import (
    MAX_WITHDRAWN_SHARE,
    close_ranges_at_withdrawal,
    find_withdrawn_ids,
)
from afterimage.schemas import INCIDENTS, LINEAGE
from afterimage.sources.quarantine import Quarantine
from afterimage.sources.tables import Table, WriteResult

UNVERSIONED_HISTORY_ROWS = "undated_history_rows"


def repair_ranges(history: Table, quarantine: Quarantine) -> WriteResult:
    """Recompute validity ranges so that each incident has one active row and no duplicates, gaps or overlaps.

    The result marks rows whose active flag or expiry changed as `repaired`.
    """
    history_df = history.read()
    quarantine.add_undated(UNVERSIONED_HISTORY_ROWS, history_df, INCIDENTS)
    validity = F.struct(INCIDENTS.active, INCIDENTS.expiry)
    intervals_df = close_ranges_at_withdrawal(
        chain_versions(history_df.withColumn("stored", validity), INCIDENTS), history
    )
    return history.replace(
        intervals_df.withColumn("repaired", validity != F.col("stored")),
        annotations=["repaired"],
    )


def merge_late_versions(
    lake_df: DataFrame, history: Table, quarantine: Quarantine
) -> WriteResult:
    """Merge all lake versions missing from the history, marking them as `added` in the result.

    Validity ranges are recomputed only for incidents that gain a version; existing versions keep their content.
    """
    history_df = history.read()
    lake_df = lake_df.drop(*LINEAGE.names, "load_date")
    quarantine.add_undated(UNVERSIONED_HISTORY_ROWS, history_df, INCIDENTS)
    quarantine.add_undated(UNVERSIONED_LAKE_ROWS, lake_df, INCIDENTS)
    candidates_df = history_df.withColumn("added", F.lit(False)).unionByName(
        lake_df.withColumn("added", F.lit(True)), allowMissingColumns=True
    )
    timeline, versions_df = version_timeline(
        candidates_df, INCIDENTS, [F.asc("added"), F.desc("db_updated")]
    )
    windowed_df = timeline.scan(
        versions_df,
        after=next_row("updated_on"),
        gained=overall_sum(F.col("added").cast("long")),
    )
    range_cols = {
        name: F.when(F.col("gained") > 0, value).otherwise(F.col(name))
        for name, value in validity_columns(
            F.col("after.updated_on"), INCIDENTS
        ).items()
    }
    return history.replace(
        close_ranges_at_withdrawal(windowed_df.withColumns(range_cols), history),
        annotations=["added"],
    )


def collapse_unchanged_versions(history: Table) -> WriteResult:
    """Collapse consecutive unchanged versions; `versions` in the result counts those merged into each row."""
    # A version that follows a withdrawal reopens the incident, so it counts as a change even with identical content.
    collapsed_df = collapse_unchanged(
        withdrawals.with_next_withdrawal(history.read(), history), INCIDENTS
    )
    return history.replace(
        close_ranges_at_withdrawal(collapsed_df, history), annotations=["versions"]
    )


def close_withdrawn(
    download_df: DataFrame,
    downloaded_at: datetime,
    history: Table,
    current: Table,
    max_share: float = MAX_WITHDRAWN_SHARE,
) -> WriteResult:
    """Expire incidents missing from a full download and delete them from the current table.

    Otherwise a withdrawn incident stays valid indefinitely and inflates every later count. Its active
    rows expire at the download time and are marked `withdrawn` in the result. Rows updated after the
    download or carrying the placeholder id are no evidence of a withdrawal and are kept. Later loads
    and repairs honour the withdrawal until a version with a later timestamp arrives.

    A download missing more than `max_share` of the incidents, such as an empty one, is rejected.
    """
    history_df = history.read()
    current_df = current.read()
    version_key_dfs = [
        df.select(*INCIDENTS.version_key)
        for df in (history_df.filter(F.col(INCIDENTS.active)), current_df)
    ]
    expected_df = filter_valid_ids(DataFrame.union(*version_key_dfs)).filter(
        F.col(INCIDENTS.version) <= timestamp_ntz_lit(downloaded_at)
    )
    withdrawn_df = find_withdrawn_ids(expected_df, download_df, max_share)
    for table in (current, history):
        withdrawals.record_withdrawals(withdrawn_df, downloaded_at, table)
    current.rewrite(withdrawals.exclude_withdrawn(current_df, current))
    return history.replace(
        close_ranges_at_withdrawal(history_df, history),
        history.notes,
        annotations=["withdrawn"],
    )


def roll_back(history: Table, current: Table, restore_point: datetime) -> WriteResult:
    """Roll both tables back to the versions at or before `restore_point`, reopening the latest one per id.

    Later withdrawals are also reverted. The lake is not modified, and the next load merges all of it again.
    """
    for table in (current, history):
        withdrawals.delete_withdrawals_after(restore_point, table)
    retained_df = history.read().filter(
        F.col("updated_on") <= timestamp_ntz_lit(restore_point)
    )
    result = history.replace(
        close_ranges_at_withdrawal(chain_versions(retained_df, INCIDENTS), history)
    )
    rebuild_current(history, current)
    return result


def build_bitemporal(lake_df: DataFrame, table: Table) -> WriteResult:
    """Write a bitemporal history over version time and load date, so that past reports can be reproduced."""
    return table.replace(
        build_bitemporal_history(
            lake_df.drop(*LINEAGE.names, "load_date"), INCIDENTS, "db_updated"
        )
    )


def replay(lake_df: DataFrame, history: Table, current: Table) -> WriteResult:
    """Rebuild both tables in a single pass, with the same outcome as running every nightly load in order.

    The result includes the `load_date` on which each version was recorded.
    """
    loads_df = lake_df.withColumn("load_date", F.to_date("db_updated"))
    versions_df = select_increasing_versions(
        loads_df, INCIDENTS, "load_date", [F.desc("db_updated")]
    )
    # Each id has at most one version per load date, so the number of dates bounds the window partition size.
    next_updated_on = F.lead("updated_on").over(
        Window.partitionBy("id").orderBy("load_date")
    )
    intervals_df = versions_df.withColumns(validity_columns(next_updated_on, INCIDENTS))
    result = history.replace(
        close_ranges_at_withdrawal(intervals_df, history), annotations=["load_date"]
    )
    rebuild_current(history, current)
    return result
