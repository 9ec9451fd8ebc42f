"""Merge operators that compute the next state of a current table, interval history or flag history."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from afterimage.functions.compare import fingerprint
from afterimage.functions.flags import is_true, transition_date
from afterimage.functions.times import timestamp_ntz_lit
from afterimage.operators.changes import (
    CHANGE_CLASS,
    CHANGED,
    NEW,
    STORED,
    active_snapshot,
    latest_per_key,
    missing_versions,
    new_keys,
    select_batch_changes,
)
from afterimage.operators.conform import project
from afterimage.operators.joins import lookup
from afterimage.spec import HistorySpec

SUPERSEDED_BY = "_superseded_by"


class Expire(StrEnum):
    """Controls which interval history rows are expired by a newer version."""

    ACTIVE = "active"
    """Expire only the active row, so that validity ranges are consecutive."""

    ALL_OLDER = "all_older"
    """Expire every older row, even if already closed. Ranges overlap once a key has three or more versions."""


@dataclass(frozen=True)
class Revision:
    """A partial history update: `rows` replace stored rows with the same keys that match the SQL predicate `scope`."""

    rows: DataFrame
    scope: str


class DuplicateKeyError(ValueError):
    """Raised when a batch expected to have unique keys contains duplicates."""


def require_unique_keys(df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Validate that keys are unique and return `df`, for feeds where a duplicate is an error."""
    duplicate = (
        df.groupBy(*spec.key)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > 1)
        .first()
    )
    if duplicate is not None:
        raise DuplicateKeyError(
            f"key {tuple(duplicate)[:-1]} occurs {duplicate['_rows']} times"
        )
    return df


def require_versions(df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Fail on a null key or version. Such a row never matches, so every merge would insert it again."""
    return df.withColumns(
        {
            name: F.coalesce(name, F.raise_error(F.lit(f"cannot merge a null {name}")))
            for name in spec.version_key
        }
    )


def upsert(
    current: DataFrame,
    incoming: DataFrame,
    spec: HistorySpec,
    tie_breakers: Sequence[Column] = (),
) -> DataFrame:
    """Return the latest row per key across both inputs, including its nulls, with the columns of `current`.

    On equal versions the current row is kept. `tie_breakers` orders incoming rows with the same version
    and may use columns that `current` lacks; by default a content hash makes the choice deterministic.
    Both inputs share a single shuffle, with each task emitting one row per key.
    """
    content_schema = project(incoming, current.columns).schema
    candidates = current.withColumn("_incoming", F.lit(False)).unionByName(
        incoming.withColumn("_incoming", F.lit(True)), allowMissingColumns=True
    )
    order_by = [F.asc("_incoming"), *(tie_breakers or [fingerprint(content_schema)])]
    return latest_per_key(require_versions(candidates, spec), spec, order_by).select(
        *current.columns
    )


def open_versions(df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Mark rows as the active, open-ended versions of an interval history."""
    return require_versions(df, spec).withColumns(
        {spec.active: F.lit(True), spec.expiry: timestamp_ntz_lit(spec.open_end)}
    )


def close_superseded(
    history: DataFrame, current: DataFrame, spec: HistorySpec, policy: Expire
) -> DataFrame:
    """Expire history rows strictly older than their key's current version, just before that version starts.

    `current` must have one row per key, both here and in the merges that call this function.
    """

    def expire(df: DataFrame) -> DataFrame:
        return _expire_rows(
            _join_current_version(df, current, spec, "left"), spec, policy
        ).select(*history.columns)

    if Expire(policy) is Expire.ALL_OLDER:
        return expire(history)
    # Closed rows cannot change under this policy, so they bypass the join and its shuffle.
    return expire(history.filter(F.col(spec.active))).unionByName(
        history.filter(~is_true(spec.active))
    )


def expire_and_add_keys(
    history: DataFrame,
    current: DataFrame,
    spec: HistorySpec,
    policy: Expire = Expire.ACTIVE,
) -> DataFrame:
    """Run the first phase of a history load: expire superseded rows and insert open versions for new keys."""
    return _append_open_versions(
        close_superseded(history, current, spec, policy),
        new_keys(current, history, spec),
        spec,
    )


def insert_missing_versions(
    history: DataFrame, current: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Run the second phase of a history load: insert missing current versions as open rows."""
    return _append_open_versions(
        history, missing_versions(current, history, spec), spec
    )


def merge_interval_history(
    history: DataFrame,
    current: DataFrame,
    spec: HistorySpec,
    policy: Expire = Expire.ACTIVE,
) -> DataFrame:
    """Run both phases of a history load in a single query plan."""
    updated = close_superseded(history, current, spec, policy)
    return _append_open_versions(
        updated, missing_versions(current, history, spec), spec
    )


def revise_interval_history(
    history: DataFrame,
    current: DataFrame,
    spec: HistorySpec,
    policy: Expire = Expire.ACTIVE,
) -> Revision:
    """Return a revision equivalent to `merge_interval_history` for the keys in `current`."""
    scope = f"`{spec.active}`" if Expire(policy) is Expire.ACTIVE else "true"
    updated = _expire_rows(
        _join_current_version(history.filter(scope), current, spec, "inner"),
        spec,
        policy,
    ).drop("_current")
    existing = lookup(
        history, current.select(*spec.version_key), spec.version_key, "left_semi"
    )
    return Revision(
        _append_open_versions(updated, new_keys(current, existing, spec), spec), scope
    )


def with_successors(versions: DataFrame, spec: HistorySpec, step_col: str) -> DataFrame:
    """Add each row's next step and version to `select_increasing_versions` output, reusing its sort order."""
    window = Window.partitionBy(*spec.key).orderBy(step_col)
    lead_cols = {
        "_superseded_in": F.lead(step_col).over(window),
        "_successor": F.lead(spec.version).over(window),
    }
    return versions.withColumns(lead_cols)


def expand_to_steps(versions: DataFrame, step_col: str) -> DataFrame:
    """Emit each `with_successors` row in its own step and again, with `SUPERSEDED_BY` set, in its successor's."""
    exploded = versions.withColumn("_again", F.explode(F.lit([False, True])))
    is_copy = F.col("_again")
    updates = {
        step_col: F.when(is_copy, F.col("_superseded_in")).otherwise(F.col(step_col)),
        SUPERSEDED_BY: F.when(is_copy, F.col("_successor")),
    }
    filtered = exploded.filter(~is_copy | F.isnotnull("_successor"))
    return filtered.withColumns(updates).drop("_again", "_superseded_in", "_successor")


def revise_in_steps(
    history: DataFrame, versions: DataFrame, spec: HistorySpec, step_col: str
) -> Revision:
    """Build per-step revisions from `select_increasing_versions` output ordered by `step_col`.

    Only active rows are expired. For its keys, each step rewrites the rows active at the start of the
    step and the row it opens. A row stays active until a step adds a newer version. Join fan-out per
    key is bounded by the number of steps. Versions already processed by `expand_to_steps` are not
    shuffled again to find their successors.
    """
    scope = f"`{spec.active}`"
    if SUPERSEDED_BY not in versions.columns:
        versions = expand_to_steps(with_successors(versions, spec, step_col), step_col)
    inserts = open_versions(
        missing_versions(versions, history, spec), spec
    ).withColumnRenamed(SUPERSEDED_BY, "_current")
    prev_version = F.lag(spec.version).over(
        Window.partitionBy(*spec.key).orderBy(step_col)
    )
    incoming = versions.filter(F.isnull(SUPERSEDED_BY))
    steps = incoming.select(
        *spec.key,
        step_col,
        F.col(spec.version).alias("_current"),
        prev_version.alias("_before"),
    )
    stored = lookup(history.filter(scope), steps, spec.key).filter(
        ~is_true(F.col(spec.version) < F.col("_before"))
    )
    combined = stored.unionByName(
        project(inserts, [*history.columns, step_col, "_current"]),
        allowMissingColumns=True,
    )
    return Revision(
        _expire_rows(combined, spec, Expire.ACTIVE).select(*history.columns, step_col),
        scope,
    )


def deactivate_keys(
    history: DataFrame, keys: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Set the active flag to false on every row whose key appears in `keys`."""
    key_flags = keys.select(*spec.key).distinct().withColumn("_listed", F.lit(True))
    return _deactivate_where(
        lookup(history, key_flags, spec.key, "left"), F.col("_listed"), spec
    ).select(*history.columns)


def build_flag_versions(
    incoming: DataFrame, history: DataFrame, spec: HistorySpec, step_col: str
) -> DataFrame:
    """Build the new flag history rows, each with its `change_class`, as input to `revise_flag_history`.

    `incoming` is the output of `select_increasing_versions` for batches ordered by `step_col`; for a
    single batch, that is one row per key. `history` must be filtered to the incoming keys.
    """
    changes = select_batch_changes(incoming, active_snapshot(history, spec), spec)
    window = Window.partitionBy(*spec.key).orderBy(step_col)
    stored_flag = F.when(F.isnotnull(STORED), F.struct(f"{STORED}.{spec.flag}"))
    # Stored rows are deactivated by a key's first version, or by its second if none of them was active.
    deactivation_rank = F.when(F.isnull(STORED), 2).otherwise(1)
    windowed = changes.withColumns(
        {
            "_predecessor": F.coalesce(
                F.lag(F.struct(spec.flag)).over(window), stored_flag
            ),
            "_superseded_in": F.lead(step_col).over(window),
            "_meets_stored": F.row_number().over(window) <= deactivation_rank,
        }
    )
    derived_cols = {
        CHANGE_CLASS: F.when(F.isnull("_predecessor"), NEW).otherwise(CHANGED),
        spec.flag_date: transition_date(
            spec.flag, F.col("_predecessor")[spec.flag], spec.version
        ),
        spec.active: F.lit(True),
    }
    return require_versions(
        windowed.withColumns(derived_cols).drop(STORED, "_predecessor"), spec
    )


def revise_flag_history(
    history: DataFrame, versions: DataFrame, spec: HistorySpec, step_col: str
) -> Revision:
    """Build one revision per `step_col` value from the output of `build_flag_versions`.

    A version is inserted in its own step and deactivated in its successor's step. Inactive rows
    never change again, so they are not rewritten.
    """
    scope = f"`{spec.active}` IS NOT FALSE"
    superseded = versions.withColumns(
        {step_col: F.col("_superseded_in"), spec.active: F.lit(False)}
    ).dropna(subset=step_col)
    key_steps = versions.filter("_meets_stored").select(
        *spec.key, step_col, CHANGE_CLASS
    )
    stored = _deactivate_where(
        lookup(history.filter(scope), key_steps, spec.key),
        F.col(CHANGE_CLASS) == CHANGED,
        spec,
    )
    dfs = [
        project(df, [*history.columns, step_col])
        for df in (versions, superseded, stored)
    ]
    return Revision(reduce(DataFrame.union, dfs), scope)


def _join_current_version(
    history: DataFrame, current: DataFrame, spec: HistorySpec, how: str
) -> DataFrame:
    return lookup(
        history,
        current.select(*spec.key, F.col(spec.version).alias("_current")),
        spec.key,
        how,
    )


def _expire_rows(df: DataFrame, spec: HistorySpec, policy: Expire) -> DataFrame:
    is_superseded = F.col(spec.version) < F.col("_current")
    if Expire(policy) is Expire.ACTIVE:
        is_superseded &= F.col(spec.active)
    expiry = F.when(is_superseded, F.col("_current") - F.lit(spec.gap)).otherwise(
        F.col(spec.expiry)
    )
    return _deactivate_where(df.withColumn(spec.expiry, expiry), is_superseded, spec)


def _deactivate_where(df: DataFrame, condition: Column, spec: HistorySpec) -> DataFrame:
    return df.withColumn(
        spec.active, F.when(condition, False).otherwise(F.col(spec.active))
    )


def _append_open_versions(
    history: DataFrame, new_versions: DataFrame, spec: HistorySpec
) -> DataFrame:
    return history.unionByName(
        project(open_versions(new_versions, spec), history.columns)
    )
