"""Tombstones for incidents withdrawn from the portal.

Withdrawals never reach the lake, so a later load or repair would reinsert a withdrawn incident.
To prevent this, the current table and the history each have a small withdrawals table of ids and
timestamps. A withdrawal invalidates all versions up to and including its timestamp; a later
version reopens the incident. A table with no withdrawals table is unaffected.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterimage.functions.flags import is_true
from afterimage.functions.times import timestamp_ntz_lit
from afterimage.functions.wire import parse_scalar
from afterimage.operators.joins import lookup
from afterimage.schemas import INCIDENTS, LONG, TIME
from afterimage.sources.catalog import withdrawals_table
from afterimage.sources.tables import Table
from afterimage.storage import observe_counts, materialize

MAX_WITHDRAWN_SHARE = 0.5


class IncompleteDownloadError(ValueError):
    """Raised when a download is missing so many incidents that it is probably incomplete."""


def find_withdrawn_ids(
    existing: DataFrame, download: DataFrame, max_share: float
) -> DataFrame:
    """Return the existing ids missing from a full download.

    Raises `IncompleteDownloadError` if more than `max_share` of the existing ids are missing.
    The result is materialized so that Spark knows it is small and can join it without shuffling the history.
    """
    published = download.select(
        parse_scalar(F.col("id"), LONG).alias("id"), F.lit(True).alias("published")
    )
    all_ids = published.union(existing.select("id", F.lit(False)))
    ids = all_ids.groupBy("id").agg(
        F.bool_or("published").alias("published"), F.bool_and("published").alias("new")
    )
    ids, observation = observe_counts(
        ids.filter(~F.col("new")), stored=F.lit(True), lacking=~F.col("published")
    )
    withdrawn = materialize(ids.filter(~F.col("published")).select("id"))
    if observation.get["lacking"] > max_share * observation.get["stored"]:
        raise IncompleteDownloadError(
            "the download lacks {lacking} of {stored} incidents".format(
                **observation.get
            )
        )
    return withdrawn


def record_withdrawals(ids: DataFrame, withdrawn_at: datetime, table: Table) -> None:
    """Append ids to the withdrawals table for `table`. Duplicate entries are harmless."""
    withdrawals_table(table).append(
        ids.select("id", timestamp_ntz_lit(withdrawn_at).alias("withdrawn_at"))
    )


def delete_withdrawals_after(restore_point: datetime, table: Table) -> None:
    """Delete the table's withdrawals that are later than `restore_point`."""
    if (withdrawals := withdrawals_table(table)).version:
        withdrawals.replace(
            withdrawals.read().filter(
                F.col("withdrawn_at") <= timestamp_ntz_lit(restore_point)
            )
        )


def with_next_withdrawal(df: DataFrame, table: Table) -> DataFrame:
    """Add `withdrawn_at`: the earliest withdrawal of each row's id at or after its version timestamp."""
    withdrawals = withdrawals_table(table)
    if not withdrawals.version:
        return df.withColumn("withdrawn_at", F.lit(None).cast(TIME))
    # An id is withdrawn at most once per download, so the array size is bounded by the number of downloads.
    times_by_id = (
        withdrawals.read()
        .groupBy("id")
        .agg(F.collect_set("withdrawn_at").alias("_times"))
    )
    later_times = F.filter("_times", lambda ts: ~is_true(ts < F.col(INCIDENTS.version)))
    return (
        lookup(df, times_by_id, ["id"], "left")
        .withColumn("withdrawn_at", F.array_min(later_times))
        .drop("_times")
    )


def exclude_withdrawn(df: DataFrame, table: Table) -> DataFrame:
    """Filter out rows invalidated by any of the table's withdrawals."""
    return (
        with_next_withdrawal(df, table)
        .filter(F.isnull("withdrawn_at"))
        .select(*df.columns)
    )


def close_ranges_at_withdrawal(df: DataFrame, history: Table) -> DataFrame:
    """End each validity range at the first withdrawal within it; `withdrawn` flags active rows closed this way."""
    active = F.col(INCIDENTS.active)
    expiry = F.col(INCIDENTS.expiry)
    withdrawn_at = F.col("withdrawn_at")
    is_withdrawn = is_true(active & (F.col(INCIDENTS.version) <= withdrawn_at))
    reopened_later = withdrawn_at.between(F.col(INCIDENTS.version), expiry) & (
        expiry < timestamp_ntz_lit(INCIDENTS.open_end)
    )
    column_updates = {
        "withdrawn": is_withdrawn,
        INCIDENTS.active: F.when(is_withdrawn, False).otherwise(active),
        INCIDENTS.expiry: F.when(is_withdrawn | reopened_later, withdrawn_at).otherwise(
            expiry
        ),
    }
    return (
        with_next_withdrawal(df, history)
        .withColumns(column_updates)
        .drop("withdrawn_at")
    )
