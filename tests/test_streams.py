"""Test streaming queries with multiple micro-batches and simulated crashes between writes."""

import os
from collections.abc import Callable
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from afterimage.plans import sql as jobs_sql
from afterimage.schemas import INCIDENT, LAKE, LINEAGE, PULLS
from afterimage.sources.catalog import Sandbox
from afterimage.streaming import loads, monitors, sql
from afterimage.streaming.batches import Schedule, read_file_stream
from tests.support import (
    assert_same_rows,
    ts,
    make_df,
    run_sql,
    stopping_before_commit_to,
    sorted_tuples,
)

StreamStarter = Callable[[DataFrame, Schedule], StreamingQuery]


@pytest.fixture
def run_with_stops(spark, tmp_path):
    """Process the first batch, then the rest, crashing and restarting once before a commit to each named table."""
    input_dir = tmp_path / "arrivals"

    def run(
        start: StreamStarter,
        schema,
        batches: list[list[dict]],
        stop_before: list[str],
        after: int = 0,
    ) -> None:
        def process_available() -> None:
            stream_df = read_file_stream(
                spark, str(input_dir), schema, files_per_batch=1
            )
            start(stream_df, Schedule(str(tmp_path / "progress"))).awaitTermination()

        write_input_batches(input_dir, schema, batches[:1])
        process_available()
        write_input_batches(input_dir, schema, batches[1:])
        for table in stop_before:
            expect_crash = pytest.raises(
                StreamingQueryException, match="stopped before"
            )
            with stopping_before_commit_to(table, after), expect_crash:
                process_available()
        process_available()

    return run


@pytest.fixture(scope="module")
def loads_in_order(awkward) -> list[list[dict]]:
    rows = sorted(awkward["incident_lake"], key=lambda row: row["db_updated"])
    return [rows[:170], rows[170:780], rows[780:]]


@pytest.fixture(scope="module")
def pulls_in_order(awkward) -> list[list[dict]]:
    """Return three batches: the first pull, the second pull, and all remaining pulls."""
    rows = sorted(awkward["portal_pulls"], key=lambda row: row["pulled_at"])
    first, second, *remaining = [
        list(pull) for _, pull in groupby(rows, lambda row: row["pulled_at"])
    ]
    return [first, second, [row for pull in remaining for row in pull]]


def write_input_batches(input_dir: Path, schema, batches: list[list[dict]]) -> None:
    input_dir.mkdir(exist_ok=True)
    for batch_index, rows in enumerate(batches, len(os.listdir(input_dir))):
        temp_path = input_dir / "_being_written"
        pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), temp_path)
        os.utime(temp_path, (1_700_000_000 + batch_index,) * 2)
        temp_path.rename(input_dir / f"{batch_index}.parquet")


def test_flag_history_records_every_nightly_pull(
    spark, awkward_dir, pulls_in_order, run_with_stops
):
    sandbox = Sandbox(spark, awkward_dir)

    def start(pulls_df, config):
        return loads.refresh_flag_history(
            pulls_df, sandbox.flag_history, sandbox.quarantine, config
        )

    # Allow two commits so that the crash occurs between two pulls in the same micro-batch.
    run_with_stops(
        start, PULLS, [*pulls_in_order, pulls_in_order[0]], ["flag_history"], after=2
    )
    expected = run_sql(sql.STREAM_FLAG_HISTORY_REFRESH, awkward_dir)
    assert_same_rows(
        sandbox.flag_history.read().select(*expected.schema.names), expected
    )


def test_lake_ingest_is_exactly_once_when_committed_batch_is_replayed(
    spark, tmp_path, awkward, awkward_dir, run_with_stops
):
    sandbox = Sandbox(spark, awkward_dir, start_empty=True)

    def start(pulls_df, config):
        return loads.ingest_lake(pulls_df, sandbox.lake, sandbox.quarantine, config)

    run_with_stops(
        start,
        PULLS,
        [awkward["portal_pulls"][::2], awkward["portal_pulls"][1::2]],
        ["lake"],
    )
    # Simulate a crash after the lake commit but before the checkpoint commit.
    for name in ("1", ".1.crc"):
        (tmp_path / "progress" / "commits" / name).unlink(missing_ok=True)
    replay = start(
        read_file_stream(spark, str(tmp_path / "arrivals"), PULLS),
        Schedule(str(tmp_path / "progress")),
    )
    replay.awaitTermination()
    assert [progress.batchId for progress in replay.recentProgress] == [1]
    assert_same_rows(
        sandbox.lake.read().drop("source", "load_date"),
        run_sql(sql.STREAM_LAKE_INGEST, awkward_dir),
    )


def test_lake_rows_are_upserted_into_current_table(
    spark, awkward_dir, loads_in_order, run_with_stops
):
    sandbox = Sandbox(spark, awkward_dir)

    def start(lake_df, config):
        return loads.upsert_current(
            lake_df, sandbox.current, sandbox.quarantine, config
        )

    run_with_stops(start, LAKE, loads_in_order, ["current"])
    assert_same_rows(
        sandbox.current.read(), run_sql(sql.STREAM_CURRENT_UPSERT, awkward_dir)
    )


def test_warehouse_is_loaded_after_every_pull(
    spark, awkward_dir, pulls_in_order, run_with_stops
):
    sandbox = Sandbox(spark, awkward_dir, start_empty=True)

    def start(pulls_df, config):
        return loads.load_warehouse(
            pulls_df,
            sandbox.lake,
            sandbox.current,
            sandbox.history,
            sandbox.quarantine,
            config,
        )

    run_with_stops(
        start, PULLS, [*pulls_in_order, pulls_in_order[0]], ["current", "history"]
    )
    assert_same_rows(
        sandbox.history.read(), run_sql(sql.STREAM_WAREHOUSE_HISTORY, awkward_dir)
    )
    assert_same_rows(
        sandbox.current.read(),
        sandbox.history.read().where("is_active").select(*INCIDENT.names),
    )
    assert_same_rows(
        sandbox.lake.read().drop(*LINEAGE.names),
        run_sql(jobs_sql.LAKE_INGEST, awkward_dir),
    )


@pytest.mark.parametrize(
    ("kind", "output", "stop_before", "statement"),
    [
        (monitors.VersionFeed, "feed", ["feed"], sql.STREAM_VERSION_DEDUP),
        (monitors.ArrestAlerts, "alerts", ["standings"], sql.STREAM_ARREST_ALERTS),
        (
            monitors.UpdateWindows,
            "counts",
            ["versions", "counts"],
            sql.STREAM_UPDATE_WINDOWS,
        ),
        (
            monitors.RevisionSessions,
            "sessions",
            ["sessions"],
            sql.STREAM_REVISION_SESSIONS,
        ),
        (monitors.LoadHealth, "nights", ["nights"], sql.STREAM_LOAD_HEALTH),
    ],
    ids=["feed", "alerts", "windows", "sessions", "health"],
)
def test_monitor_output_is_unaffected_by_batch_boundaries_and_crashes(
    spark,
    tmp_path,
    awkward_dir,
    loads_in_order,
    run_with_stops,
    kind,
    output,
    stop_before,
    statement,
):
    monitor = kind(spark, str(tmp_path / "monitor"))
    run_with_stops(monitor.start, LAKE, loads_in_order, stop_before)
    assert_same_rows(
        getattr(monitor, output).read().drop("stamp_month"),
        run_sql(statement, awkward_dir),
    )


def test_district_totals_are_independent_of_arrival_order(
    spark, tmp_path, awkward, awkward_dir, run_with_stops
):
    totals = monitors.DistrictTotals(spark, str(tmp_path / "monitor"))
    run_with_stops(
        totals.start,
        LAKE,
        [awkward["incident_lake"][offset::3] for offset in range(3)],
        ["totals"],
    )
    assert_same_rows(totals.read(), run_sql(sql.STREAM_DISTRICT_TOTALS, awkward_dir))


def test_late_version_in_lake_stream_merges_sessions_but_is_excluded_from_windows(
    spark, tmp_path
):
    lake = Sandbox(spark, str(tmp_path), start_empty=True).lake
    sessions = monitors.RevisionSessions(spark, str(tmp_path / "sessions"))
    windows = monitors.UpdateWindows(spark, str(tmp_path / "windows"))

    def load_and_sessionize(loaded_at: str, *timestamps: str) -> list[tuple]:
        rows = [
            {"id": 1, "updated_on": ts(timestamp), "db_updated": ts(loaded_at)}
            for timestamp in timestamps
        ]
        lake.append(make_df(spark, LAKE, rows).withColumn("record_no", F.lit(0)))
        sessions.start(
            read_file_stream(spark, lake.path, LAKE),
            Schedule(str(tmp_path / "progress")),
        ).awaitTermination()
        return sorted_tuples(
            sessions.sessions.read(), "session_start", "session_end", "versions"
        )

    assert len(load_and_sessionize("2024-01-04", "2024-01-01", "2024-01-03")) == 2
    assert load_and_sessionize("2024-03-01", "2024-01-02") == [
        (ts("2024-01-01"), ts("2024-01-03"), 3)
    ]
    windows.start(
        read_file_stream(spark, lake.path, LAKE), Schedule(str(tmp_path / "other"))
    ).awaitTermination()
    assert sorted_tuples(windows.late_rows.read(), "updated_on") == [
        (ts("2024-01-02"),)
    ]
    assert sorted_tuples(windows.counts.read(), "versions") == [(1,)] * 8


def test_running_stream_counts_loads_regardless_of_lateness(spark, tmp_path):
    def make_batches(*load_times: str) -> list[list[dict]]:
        return [[{"id": 1, "db_updated": ts(loaded_at)} for loaded_at in load_times]]

    input_dir = tmp_path / "arrivals"
    monitor = monitors.LoadHealth(spark, str(tmp_path / "monitor"))
    write_input_batches(input_dir, LAKE, make_batches("2024-01-01", "2024-03-01"))
    query = monitor.start(
        read_file_stream(spark, str(input_dir), LAKE),
        Schedule(str(tmp_path / "progress"), "1 second"),
    )
    try:
        query.processAllAvailable()
        write_input_batches(
            input_dir, LAKE, make_batches("2024-03-01 23:59:59", "2024-03-02")
        )
        query.processAllAvailable()
        write_input_batches(input_dir, LAKE, make_batches("2023-01-01", "2024-01-01"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert [
        count
        for _, count in sorted_tuples(monitor.nights.read(), "load_date", "lake_rows")
    ] == [1, 2, 2, 1]
