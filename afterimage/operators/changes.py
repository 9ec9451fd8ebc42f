"""Change detection between incoming and stored records.

Only version timestamps are compared, not contents: an equal one is never a change and a newer one always is.
The stored side is deduplicated on the join key before each join to prevent fan-out.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from afterimage.functions.times import lookback_start
from afterimage.operators.joins import lookup
from afterimage.operators.matching import build_key_filter
from afterimage.spec import HistorySpec

CHANGE_CLASS = "change_class"
STORED = "stored"
NEW = "new"
CHANGED = "changed"
IGNORED = "ignored"


def filter_versioned(df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return rows with a non-null version."""
    return df.filter(F.isnotnull(spec.version))


def filter_unversioned(df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return rows with a null version, which cannot be ordered."""
    return df.filter(F.isnull(spec.version))


def filter_within_lookback(
    df: DataFrame, spec: HistorySpec, as_of: Column | date, days: int
) -> DataFrame:
    """Return rows whose version is at or after the start of the day `days` days before `as_of`, with no upper bound."""
    return df.filter(F.col(spec.version) >= lookback_start(as_of, days))


def active_snapshot(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the history's active rows with only the columns needed for a refresh."""
    return history.filter(F.col(spec.active)).select(
        *spec.key, spec.flag, spec.version, spec.active
    )


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group in the given order, with all its columns.

    Spark plans this as a partial group limit before the shuffle: each task emits one row per
    group, so even a heavily skewed group sends only a few rows to its reducer.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def latest_per_key(
    df: DataFrame, spec: HistorySpec, tie_breakers: Sequence[Column] = ()
) -> DataFrame:
    """Return the latest row per key, treating null versions as oldest. `tie_breakers` orders rows of equal version."""
    return first_per_group(
        df, spec.key, [F.desc_nulls_last(spec.version), *tie_breakers]
    )


def deduplicate_versions(
    df: DataFrame, spec: HistorySpec, tie_breakers: Sequence[Column] = ()
) -> DataFrame:
    """Keep one row per key and version: the first by `tie_breakers`, which can be omitted for exact duplicates."""
    return first_per_group(
        filter_versioned(df, spec),
        spec.version_key,
        tie_breakers or [F.col(spec.version)],
    )


def select_increasing_versions(
    df: DataFrame, spec: HistorySpec, load_col: str, tie_breakers: Sequence[Column] = ()
) -> DataFrame:
    """Return what sequential loads would record: each load's latest row per key, if newer than all earlier ones.

    `load_col` orders the loads. Each key is first deduplicated to one row per load, so the number
    of loads bounds the window size regardless of how many rows the key has.
    """
    latest_per_load = first_per_group(
        filter_versioned(df, spec),
        [*spec.key, load_col],
        [F.desc(spec.version), *tie_breakers],
    )
    prior_loads_window = (
        Window.partitionBy(*spec.key)
        .orderBy(load_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prior_max = latest_per_load.withColumn(
        "_best", F.max(spec.version).over(prior_loads_window)
    )
    return with_prior_max.filter(
        F.isnull("_best") | (F.col(spec.version) > F.col("_best"))
    ).drop("_best")


def max_version_per_key(df: DataFrame, spec: HistorySpec, output_col: str) -> DataFrame:
    """Return each key with its maximum version in `output_col`."""
    return (
        filter_versioned(df, spec)
        .groupBy(*spec.key)
        .agg(F.max(spec.version).alias(output_col))
    )


def latest_stored_per_key(stored: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return each key with the non-key columns of its latest row in a `stored` struct."""
    value_cols = [name for name in stored.columns if name not in spec.key]
    return latest_per_key(stored, spec).select(
        *spec.key, F.struct(*value_cols).alias(STORED)
    )


def change_class(spec: HistorySpec) -> Column:
    """Classify a row joined to `latest_stored_per_key`: `new` if unmatched, `changed` if strictly newer, else `ignored`."""
    is_newer = F.col(spec.version) > F.col(STORED)[spec.version]
    return F.when(F.isnull(STORED), NEW).when(is_newer, CHANGED).otherwise(IGNORED)


def classify_changes(
    incoming: DataFrame, stored: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Classify each incoming row independently against the latest stored row for its key.

    Adds `change_class` and the matched row as a `stored` struct. Only stored rows that match an incoming
    key are shuffled. Pass only the stored columns needed downstream.
    """
    latest_stored = latest_stored_per_key(rows_of_keys(stored, incoming, spec), spec)
    return lookup(incoming, latest_stored, spec.key, "left").withColumn(
        CHANGE_CLASS, change_class(spec)
    )


def select_new_or_changed(
    incoming: DataFrame, stored: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return incoming rows classified as new or changed, including duplicates."""
    return classify_changes(incoming, stored, spec).filter(
        F.col(CHANGE_CLASS) != IGNORED
    )


def select_batch_changes(
    incoming: DataFrame, stored: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Select the same rows as `select_new_or_changed`, shuffling each side once.

    Expects only a few incoming rows per key, and `stored` already filtered to those keys.
    """
    return incoming.join(
        latest_stored_per_key(stored, spec), list(spec.key), "left"
    ).filter(change_class(spec) != IGNORED)


def changed_keys(
    incoming: DataFrame, stored: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return incoming rows whose key exists in `stored`, but only with older versions."""
    matched = lookup(incoming, max_version_per_key(stored, spec, "_newest"), spec.key)
    return matched.filter(F.col(spec.version) > F.col("_newest")).select(
        *incoming.columns
    )


def new_keys(incoming: DataFrame, stored: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return incoming rows whose key is not in `stored`."""
    return lookup(incoming, stored.select(*spec.key).distinct(), spec.key, "left_anti")


def missing_versions(
    incoming: DataFrame, stored: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return incoming rows whose (key, version) pair is not in `stored`."""
    return lookup(
        incoming,
        stored.select(*spec.version_key).distinct(),
        spec.version_key,
        "left_anti",
    )


def rows_of_keys(stored: DataFrame, keys: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return stored rows whose key is in `keys`, without shuffling unmatched rows. Eagerly counts the keys."""
    return build_key_filter(keys, spec.key)(stored)
