"""Build validity ranges and run point-in-time lookups on an interval (SCD Type 2) history.

A version is valid from its timestamp to its expiry, inclusive; a null expiry is open-ended. Stored
ranges may overlap, leave gaps or end before they start. When several cover the same timestamp, the
latest version takes precedence.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterimage.functions.times import epoch_micros, timestamp_ntz_lit
from afterimage.operators.changes import filter_versioned, latest_per_key
from afterimage.operators.joins import lookup
from afterimage.operators.timeline import Timeline, preceding_max, next_row
from afterimage.spec import HistorySpec
from afterimage.storage import materialize

# 2**59 microseconds span every timestamp from the year 1 to the year 9999.
_BLOCK_LEVELS = 59
_TICK = timedelta(microseconds=1)

# Tie-break order for events with the same timestamp.
_RESUMES, _STARTS, _ASKS = range(3)


def version_timeline(
    df: DataFrame, spec: HistorySpec, tie_breakers: Sequence[Column] = ()
) -> tuple[Timeline, DataFrame]:
    """Return the timeline ordering each key's versions, and the first row per version by `tie_breakers`."""
    df = filter_versioned(df, spec)
    timeline = Timeline.fit(df, spec.key, spec.version)
    return timeline, timeline.distinct(df, tie_breakers)


def validity_columns(next_start: Column, spec: HistorySpec) -> dict[str, Column]:
    """Derive a version's active flag and expiry from `next_start`, which is null if it has no successor."""
    return {
        spec.active: next_start.isNull(),
        spec.expiry: F.coalesce(
            next_start - F.lit(spec.gap), timestamp_ntz_lit(spec.open_end)
        ),
    }


def chain_versions(df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Deduplicate versions and expire each just before the next, leaving each key's latest open and active."""
    timeline, versions = version_timeline(df, spec)
    with_next = timeline.scan(versions, _next=next_row(spec.version))
    return with_next.withColumns(
        validity_columns(F.col("_next")[spec.version], spec)
    ).drop("_next")


def collapse_unchanged(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Merge consecutive versions that differ only in timestamp; `versions` holds the number merged."""
    non_content_cols = {*spec.version_key, spec.active, spec.expiry}
    content = F.struct(
        *[name for name in history.columns if name not in non_content_cols]
    )
    timeline, versions = version_timeline(history, spec)
    runs = timeline.runs(versions, content).withColumnRenamed("run_length", "versions")
    return runs.withColumns(validity_columns(F.col("next_start"), spec)).drop(
        "next_start"
    )


def as_of(history: DataFrame, spec: HistorySpec, timestamp: datetime) -> DataFrame:
    """Return the version of each key that was valid at `timestamp`."""
    ts = timestamp_ntz_lit(timestamp)
    candidates = history.filter(
        (F.col(spec.version) <= ts)
        & (F.isnull(spec.expiry) | (F.col(spec.expiry) >= ts))
    )
    return latest_per_key(candidates, spec).drop(spec.active, spec.expiry)


def as_of_join(
    df: DataFrame,
    ts_col: str,
    history: DataFrame,
    spec: HistorySpec,
    columns: Sequence[str],
) -> DataFrame:
    """Add a `valid` struct with the timestamp and `columns` of the version valid at `ts_col`, or null if none."""
    matches = versions_at(
        df.select(*spec.key, ts_col).dropna(), ts_col, history, spec, columns
    )
    return lookup(df, matches, [*spec.key, ts_col], "left").select(*df.columns, "valid")


def versions_at(
    df: DataFrame,
    ts_col: str,
    history: DataFrame,
    spec: HistorySpec,
    columns: Sequence[str],
) -> DataFrame:
    """Run an as-of join returning one row per key and timestamp; rows that share both must be duplicates.

    Input rows are sorted together with the versions. Each takes the most recently started version or,
    if that has expired, the most recently resumed older one. This avoids joining a row to every
    version of its key.
    """
    end = F.coalesce(spec.expiry, timestamp_ntz_lit(datetime.max))
    version = F.struct(
        F.struct(spec.version, *columns).alias("valid"), end.alias("end")
    )
    ranges = history.filter(end >= F.col(spec.version)).select(
        *spec.key,
        F.col(spec.version).alias(ts_col),
        version.alias("_version"),
        F.lit(_STARTS).alias("_kind"),
    )
    events = df.withColumn("_kind", F.lit(_ASKS)).unionByName(
        ranges, allowMissingColumns=True
    )
    timeline = Timeline.fit(events, spec.key, ts_col, ties=["_kind"])
    events = events.unionByName(
        _find_resumption_times(ranges, timeline), allowMissingColumns=True
    )

    kinds = {"_started": _STARTS, "_resumed": _RESUMES}
    latest = {
        name: preceding_max(
            F.when(F.col("_kind") == kind, F.struct(ts_col, "_version"))
        )
        for name, kind in kinds.items()
    }
    queries = timeline.scan(timeline.distinct(events), **latest).filter(
        F.col("_kind") == _ASKS
    )
    unexpired = [
        F.when(
            F.col(f"{name}._version.end") >= F.col(ts_col),
            F.col(f"{name}._version.valid"),
        )
        for name in kinds
    ]
    return queries.select(*df.columns, F.coalesce(*unexpired).alias("valid"))


def _find_resumption_times(ranges: DataFrame, timeline: Timeline) -> DataFrame:
    """Find the timestamps at which a version has just expired and an older, still valid one can apply again."""
    key_cols = list(timeline.key)
    ts_col = timeline.time
    end = F.col("_version.end")
    with_next = timeline.scan(
        timeline.distinct(ranges),
        _next=next_row(ts_col, end.alias("end")),
        _reach=preceding_max(end),
    )
    ends_after_next = end > F.col("_next.end")
    # An expiry matters only if an older version is still valid and the successor does not mask it.
    exposes_older = (F.col("_reach") > end) & (
        F.isnull("_next") | (end < F.col("_next")[ts_col]) | ends_after_next
    )
    overlapping = materialize(with_next.filter(exposes_older | ends_after_next))

    resume_times = (
        overlapping.filter(exposes_older)
        .select(*key_cols, (end + F.lit(_TICK)).alias(ts_col))
        .distinct()
    )
    # A version can only resume after its immediate successor has expired.
    resumable = overlapping.filter(ends_after_next).select(
        *key_cols, "_version", F.col("_next.end").alias("_after"), end.alias("_through")
    )
    return materialize(
        _latest_covering_version(resume_times, ts_col, resumable, key_cols).withColumn(
            "_kind", F.lit(_RESUMES)
        )
    )


def _latest_covering_version(
    timestamps: DataFrame, ts_col: str, ranges: DataFrame, key_cols: list[str]
) -> DataFrame:
    """For each key and timestamp, return the maximum `_version` whose range (`_after`, `_through`] covers it.

    Each range is decomposed into dyadic intervals: at most two aligned blocks per power-of-two length.
    Each block keeps only its maximum version. A timestamp falls in one block of each length, which
    turns the range join into an equi-join that is linear in both inputs.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(_BLOCK_LEVELS)))

    def get_block_id(micros_col: str) -> Column:
        return F.call_function("shiftright", F.col(micros_col), F.col("_level"))

    exclusive_bounds = {
        "_below": epoch_micros(F.col("_after")),
        "_above": epoch_micros(F.col("_through")) + 1,
    }
    first_block = get_block_id("_below") + 1
    last_block = get_block_id("_above") - 1
    blocks = (
        ranges.withColumns(exclusive_bounds)
        .withColumn("_level", levels)
        .filter(first_block <= last_block)
        .withColumn("_block", F.explode(F.array(first_block, last_block)))
        .groupBy(*key_cols, "_level", "_block")
        .agg(F.max("_version").alias("_version"))
    )
    # Spark's size estimates ignore the rows added by exploding the levels, so neither side is safe to broadcast.
    return (
        timestamps.withColumn("_micros", epoch_micros(F.col(ts_col)))
        .withColumn("_level", levels)
        .withColumn("_block", get_block_id("_micros"))
        .transform(lookup, blocks.hint("merge"), [*key_cols, "_level", "_block"])
        .groupBy(*key_cols, ts_col)
        .agg(F.max("_version").alias("_version"))
    )
