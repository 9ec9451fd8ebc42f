"""Streaming lake monitors: version feed, arrest alerts, update volume, totals, sessions and load health.

Each monitor stores its output and state tables in one directory. Order-sensitive monitors require
lake rows to arrive in load order. Results never depend on micro-batch boundaries.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from afterimage.functions.flags import is_true
from afterimage.functions.times import lookback_start, month_start
from afterimage.incidents import get_latest_incidents, filter_usable_rows
from afterimage.operators.changes import filter_versioned, deduplicate_versions
from afterimage.operators.joins import lookup
from afterimage.operators.timeline import Timeline, preceding_max
from afterimage.plans.summary import Summary
from afterimage.schemas import (
    BOOLEAN,
    DATE,
    INCIDENTS,
    MISSING_ID,
    LAKE,
    LONG,
    TEXT,
    TIME,
    VERSION_KEY,
    struct,
    subset,
)
from afterimage.sources.tables import Increment, Table
from afterimage.storage import materialized
from afterimage.streaming.batches import MicroBatch, Schedule

# Partition seen versions by update month, so that a stale row adds only one partition to a batch's scan.
_UPDATE_MONTH_PARTITIONING = {"stamp_month": "trunc(to_date(updated_on), 'month')"}


class VersionFeed:
    """Deduplicates overlapping loads into the `feed` table, keeping the first-loaded row of each version."""

    def __init__(self, spark: SparkSession, path: str):
        self.feed = Table(
            spark, f"{path}/feed", LAKE, partitions=_UPDATE_MONTH_PARTITIONING
        )

    def start(self, lake: DataFrame, config: Schedule) -> StreamingQuery:
        """Start the streaming query over lake rows."""
        return config.start(
            filter_versioned(lake, INCIDENTS),
            lambda batch: _append_new_versions(batch, batch.rows, self.feed),
        )

    def read(self) -> DataFrame:
        """Return the feed with the lake schema."""
        return self.feed.read().drop(*_UPDATE_MONTH_PARTITIONING)


class ArrestAlerts:
    """Appends to the `alerts` table whenever an incident's arrest flag is set or cleared.

    Only a row newer than all earlier rows for its id can trigger an alert; replays and stale rows are ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        alert_schema = struct(
            id=LONG,
            updated_on=TIME,
            alert=TEXT,
            db_updated=TIME,
            case_number=TEXT,
            district=TEXT,
        )
        self.alerts = Table(spark, f"{path}/alerts", alert_schema)
        state_schema = struct(id=LONG, standing=struct(updated_on=TIME, arrest=BOOLEAN))
        self._standings = Table(spark, f"{path}/standings", state_schema, INCIDENTS.key)

    def start(self, lake: DataFrame, config: Schedule) -> StreamingQuery:
        """Start the streaming query over lake rows."""
        columns = [
            "id",
            "updated_on",
            "db_updated",
            "case_number",
            "district",
            is_true("arrest").alias("arrest"),
        ]
        return config.start(filter_usable_rows(lake).select(*columns), self._process)

    def _process(self, batch: MicroBatch) -> None:
        if batch.is_in(self._standings):
            return
        state = F.struct("updated_on", "arrest")
        incoming = deduplicate_versions(batch.rows, INCIDENTS, [F.asc("db_updated")])
        is_newer = F.isnull("standing") | (
            F.col("updated_on") > F.col("standing.updated_on")
        )
        stored_states = self._standings.rows_of(batch.rows)
        with materialized(
            lookup(incoming, stored_states, ["id"], "left").filter(is_newer)
        ) as updates:
            # Commit the state table last, so that a replay before that commit finds the same updates.
            if not batch.is_in(self.alerts):
                timeline = Timeline.fit(
                    updates, INCIDENTS.key, "db_updated", ties=["updated_on"]
                )
                scanned = timeline.scan(updates, in_batch=preceding_max(state))
                previous_state = F.greatest("in_batch", "standing")
                is_accepted = previous_state.isNull() | (
                    F.col("updated_on") > previous_state["updated_on"]
                )
                transitions = scanned.filter(
                    is_accepted & (F.col("arrest") != is_true(previous_state["arrest"]))
                )
                alert = F.when(F.col("arrest"), "arrest").otherwise("reversal")
                self.alerts.append(transitions.withColumn("alert", alert), batch.note)
            self._standings.patch(
                updates.groupBy("id").agg(F.max(state).alias("standing")), batch.note
            )
        self._standings.compact_if_due()


class UpdateWindows:
    """Counts versions per district over sliding `updated_on` windows, in the `counts` table.

    A row is late if its `updated_on` precedes the lookback window of its own load. Late rows go to
    `late_rows` instead, with the id and load time needed to locate them in the lake. Unlike with a
    watermark, a single future timestamp cannot make other rows late.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: str = "24 hours",
        slide: str = "6 hours",
        grace_days: int = 3,
    ):
        self._length = length
        self._slide = slide
        self._grace_days = grace_days
        schema = struct(
            window_start=TIME, district=TEXT, versions=LONG, with_arrest=LONG
        )
        self.counts = Table(spark, f"{path}/counts", schema, key=["window_start"])
        self._watched = subset(
            LAKE, "id", "updated_on", "db_updated", "district", "arrest"
        )
        self.late_rows = Table(spark, f"{path}/late_rows", self._watched)
        self._versions = Table(
            spark,
            f"{path}/versions",
            self._watched,
            partitions=_UPDATE_MONTH_PARTITIONING,
        )

    def start(self, lake: DataFrame, config: Schedule) -> StreamingQuery:
        """Start the streaming query over lake rows."""
        return config.start(
            filter_usable_rows(lake).select(*self._watched.names), self._process
        )

    def _process(self, batch: MicroBatch) -> None:
        is_late = F.col("updated_on") < lookback_start(
            F.col("db_updated"), self._grace_days
        )
        if not batch.is_in(self.late_rows):
            self.late_rows.append(batch.rows.filter(is_late), batch.note)
        _append_new_versions(batch, batch.rows.filter(~is_late), self._versions)
        if increment := self._versions.increment_for(self.counts):
            window = F.window("updated_on", self._length, self._slide)
            new_counts = increment.rows.groupBy(
                window["start"].alias("window_start"), "district"
            ).agg(
                F.count("*").alias("versions"),
                F.count_if("arrest").alias("with_arrest"),
            )
            previous_counts = _read_previous_results(self.counts, increment, new_counts)
            sums = [F.sum(name).alias(name) for name in ("versions", "with_arrest")]
            self.counts.patch(
                previous_counts.unionByName(new_counts)
                .groupBy("window_start", "district")
                .agg(*sums),
                increment.note,
            )
            self.counts.compact_if_due()


class DistrictTotals:
    """Maintains incident and arrest counts per district and offence code. Rows may arrive in any order."""

    def __init__(self, spark: SparkSession, path: str):
        group_columns = {"district": F.col("district"), "iucr": F.col("iucr")}
        self._summary = Summary(
            spark, path, group_columns, rank=["updated_on", "db_updated"]
        )

    def start(self, lake: DataFrame, config: Schedule) -> StreamingQuery:
        """Start the streaming query over lake rows."""
        rows = lake.select(
            "id", "updated_on", "db_updated", "district", "iucr", "arrest"
        )
        # A replayed row never ranks above its stored copy, so these tables need not track processed batches.
        return config.start(
            rows, lambda batch: self._summary.absorb(get_latest_incidents(batch.rows))
        )

    def read(self) -> DataFrame:
        """Return the totals for groups that currently have at least one incident."""
        totals = self._summary.totals.read()
        return totals.filter(F.col("incidents") > 0).select(
            "district", "iucr", "incidents", "arrests"
        )


class RevisionSessions:
    """Sessionizes each incident's revisions into the `sessions` table.

    Inactivity longer than `gap` ends a session. A late-arriving version can merge two sessions.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = timedelta(hours=24)
    ):
        self._gap = gap
        schema = struct(id=LONG, session_start=TIME, session_end=TIME, versions=LONG)
        self.sessions = Table(spark, f"{path}/sessions", schema, INCIDENTS.key)
        self._versions = Table(
            spark,
            f"{path}/versions",
            VERSION_KEY,
            partitions=_UPDATE_MONTH_PARTITIONING,
        )

    def start(self, lake: DataFrame, config: Schedule) -> StreamingQuery:
        """Start the streaming query over lake rows."""
        return config.start(
            filter_usable_rows(lake).select("id", "updated_on", "db_updated"),
            self._process,
        )

    def _process(self, batch: MicroBatch) -> None:
        _append_new_versions(batch, batch.rows, self._versions)
        if increment := self._versions.increment_for(self.sessions):
            updated_on = F.col("updated_on")
            new_sessions = increment.rows.select(
                "id",
                updated_on.alias("session_start"),
                updated_on.alias("session_end"),
                F.lit(1).alias("versions"),
            )
            intervals = _read_previous_results(
                self.sessions, increment, new_sessions
            ).unionByName(new_sessions)
            sessionized = Timeline.fit(
                intervals, INCIDENTS.key, "session_start"
            ).bursts(intervals, self._gap, "session_end")
            merged = sessionized.groupBy(
                "id", F.col("burst_start").alias("session_start")
            ).agg(
                F.max("session_end").alias("session_end"),
                F.sum("versions").alias("versions"),
            )
            self.sessions.patch(merged, increment.note)
            self.sessions.compact_if_due()


class LoadHealth:
    """Tracks each nightly load's row count, unusable row counts and latest `updated_on` in the `nights` table.

    This exposes a low-volume or stale load while it is still in progress. Totals are aggregated in Spark's
    state store. With only one state row per night, no watermark is needed and late rows are always counted.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = struct(
            load_date=DATE,
            lake_rows=LONG,
            keyless_rows=LONG,
            undated_rows=LONG,
            newest_stamp=TIME,
        )
        self.nights = Table(spark, f"{path}/nights", schema, key=["load_date"])

    def start(self, lake: DataFrame, config: Schedule) -> StreamingQuery:
        """Start the streaming query over lake rows."""
        nightly_metrics = lake.groupBy(F.to_date("db_updated").alias("load_date")).agg(
            F.count("*").alias("lake_rows"),
            F.count_if(F.col("id") == MISSING_ID).alias("keyless_rows"),
            F.count_if(F.isnull("updated_on")).alias("undated_rows"),
            F.max("updated_on").alias("newest_stamp"),
        )
        return config.start(nightly_metrics, self._process)

    def _process(self, batch: MicroBatch) -> None:
        # Each batch contains the full totals for the affected load dates, so replays are idempotent.
        self.nights.patch(batch.rows)
        self.nights.compact_if_due()


def _read_previous_results(
    results: Table, increment: Increment, new_results: DataFrame
) -> DataFrame:
    """Return the stored results for the keys in `new_results`, or no rows if the increment is a full refresh."""
    return (
        results.read_or_empty().limit(0)
        if increment.is_whole
        else results.rows_of(new_results)
    )


def _append_new_versions(batch: MicroBatch, rows: DataFrame, versions: Table) -> None:
    """Append the first-loaded row of each version that is not already in the table."""
    if batch.is_in(versions):
        return
    incoming = deduplicate_versions(rows, INCIDENTS, [F.asc("db_updated")])
    if versions.version:
        months = [
            month
            for (month,) in rows.select(month_start("updated_on")).distinct().collect()
        ]
        existing = versions.rows_of(rows, INCIDENTS.version_key).filter(
            F.col("stamp_month").isin(months)
        )
        incoming = incoming.join(existing, INCIDENTS.version_key, "left_anti")
    versions.append(incoming, batch.note)
