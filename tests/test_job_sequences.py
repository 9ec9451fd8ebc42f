"""Invariants that must hold when jobs run in sequence on the same tables."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from afterimage.plans import history, intake, lake, retention, sql, warehouse
from afterimage.plans.withdrawals import IncompleteDownloadError
from afterimage.queries import discover_queries
from afterimage.schemas import (
    INCIDENT,
    INTERVAL_HISTORY,
    LAKE,
    LINEAGE,
    PULLS,
    SNAPSHOT,
)
from afterimage.sources import catalog
from afterimage.sources.catalog import Sandbox, dataset_path, read_dataset
from afterimage.sources.tables import Table
from afterimage.streaming import loads, monitors
from afterimage.streaming import queries as streams
from afterimage.streaming import sql as streams_sql
from afterimage.streaming.batches import Schedule, read_file_stream
from tests.awkward_data import PULL_TIMES, write_data_folder
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    ts,
    make_df,
    pulled,
    run_sql,
    run_concurrently,
    stopping_before_commit_to,
    sorted_tuples,
)

OPEN = ts("2099-12-31")
DOWNLOADED_AT = ts("2020-09-10")
RUN_DATE = date(2024, 6, 30)


@pytest.fixture
def fresh(spark, data_dir) -> Sandbox:
    return Sandbox(spark, data_dir, start_empty=True)


def load_download_of_the_last_night(box: Sandbox, data_dir: str) -> None:
    tables = (box.lake, box.current, box.history, box.quarantine)
    warehouse.initial_load(box.read("portal_snapshot"), ts("2024-06-30 21:00"), *tables)


def ingest_odd_numbers(box: Sandbox, data_dir: str) -> None:
    lake.ingest(
        box.read("portal_pulls").filter("record_no % 2 = 1"), box.lake, box.quarantine
    )


def ingest_with_a_short_lookback(box: Sandbox, data_dir: str) -> None:
    lake.ingest(box.read("portal_pulls"), box.lake, box.quarantine, lookback_days=1)


def ingest_without_naming_the_source(box: Sandbox, data_dir: str) -> None:
    result = lake.ingest(
        box.read("portal_pulls"),
        catalog.lake_table(box.lake.spark, box.path("other")),
        box.quarantine,
    )
    Table(box.lake.spark, box.lake.path, partitions=catalog.BY_LOAD_DATE).append(
        result.rows.drop("source", "load_date")
    )


def stream_all(box: Sandbox, data_dir: str) -> None:
    pulls_df = read_file_stream(
        box.lake.spark, dataset_path(data_dir, "portal_pulls"), PULLS
    )
    loads.ingest_lake(
        pulls_df, box.lake, box.quarantine, Schedule(box.path("progress"))
    ).awaitTermination()


@pytest.mark.parametrize(
    "earlier",
    [
        load_download_of_the_last_night,
        ingest_odd_numbers,
        ingest_with_a_short_lookback,
        ingest_without_naming_the_source,
        stream_all,
    ],
)
def test_accepted_records_are_ingested_exactly_once_regardless_of_prior_loads(
    fresh, data_dir, earlier
):
    earlier(fresh, data_dir)
    lake.ingest(fresh.read("portal_pulls"), fresh.lake, fresh.quarantine)
    ingest_odd_numbers(fresh, data_dir)
    ingested_df = (
        fresh.lake.read()
        .filter(~F.col("source").eqNullSafe(intake.DOWNLOAD))
        .drop(*LINEAGE.names)
    )
    assert_same_rows(ingested_df, run_sql(sql.LAKE_INGEST, data_dir))


def test_streams_read_adopted_appended_and_compacted_tables_like_plain_parquet(
    spark, tmp_path, awkward
):
    plain_dir = tmp_path / "plain"
    maintained_dir = tmp_path / "maintained"
    for path in (plain_dir, maintained_dir):
        path.mkdir()
        write_data_folder(str(path), awkward)
    split_predicates = {
        "incident_lake": f"db_updated < '{PULL_TIMES[0].year}'",
        "portal_pulls": f"pulled_at = '{PULL_TIMES[0]}'",
    }
    for name, is_early in split_predicates.items():
        df = read_dataset(spark, str(plain_dir), name)
        early_path = str(tmp_path / f"early_{name}")
        df.filter(is_early).write.parquet(early_path)
        table = Table(spark, str(maintained_dir / name)).adopt(early_path)
        table.append(df.filter(f"not {is_early}"))
        table.compact()
    queries = discover_queries(streams)
    results = run_concurrently(
        lambda query: query(spark, str(maintained_dir)).toArrow(), queries.values()
    )
    for name, result in zip(queries, results):
        assert_same_rows(
            result, run_sql(getattr(streams_sql, name.upper()), str(plain_dir))
        )


def test_valid_record_takes_precedence_over_malformed_duplicate(spark, fresh):
    # Records that include a year have an intentionally malformed value.
    def run_nightly_load(day: int, *records: dict) -> None:
        raw_records = pulled(
            f"2020-09-0{day} 21:00",
            10 * day,
            *[{"updated_on": "2020-09-01", **fields} for fields in records],
        )
        lake.ingest(make_df(spark, PULLS, raw_records), fresh.lake, fresh.quarantine)
        lake.salvage(fresh.quarantine, fresh.lake, date(2020, 9, day))
        warehouse.load(fresh.lake, fresh.current, fresh.history, fresh.quarantine)

    malformed_records = [
        {"id": key, "year": "2x20", "ward": "damaged"} for key in "123"
    ]
    run_nightly_load(1, {"id": "1", "ward": "sound"}, *malformed_records)
    run_nightly_load(4, {"id": "2", "ward": "sound"}, *malformed_records)
    for _ in range(2):
        run_nightly_load(5)
    assert sorted_tuples(fresh.current.read(), "id", "ward") == [
        (1, "sound"),
        (2, "sound"),
        (3, "damaged"),
    ]
    assert sorted_tuples(fresh.lake.read(), "id", "source") == [
        (1, "pull"),
        (2, "pull"),
        (3, "salvage"),
    ]


@pytest.fixture
def closed(spark, tmp_path) -> Sandbox:
    """Return adopted tables with three incidents, the third withdrawn. The lake is ahead of the warehouse."""
    first_versions = [{"id": key, "updated_on": ts("2020-09-01")} for key in (1, 2, 3)]
    second_versions = [
        {**row, "updated_on": ts("2020-09-02")} for row in first_versions
    ]
    tables = {
        "incident_lake": [
            {**row, "db_updated": row["updated_on"]}
            for row in first_versions + second_versions
        ],
        "incident_current": first_versions,
        "incident_history": [
            {**row, "is_active": True, "record_expr_date": OPEN}
            for row in first_versions
        ],
    }
    write_data_folder(str(tmp_path), tables)
    box = Sandbox(spark, str(tmp_path))
    snapshot_df = make_df(
        spark, SNAPSHOT, [{"line_no": key, "id": str(key)} for key in (1, 2)]
    )
    history.close_withdrawn(snapshot_df, DOWNLOADED_AT, box.history, box.current)
    return box


def load(box: Sandbox) -> None:
    warehouse.load(box.lake, box.current, box.history, box.quarantine)


def get_intervals_for_id_3(box: Sandbox) -> list[tuple]:
    return sorted_tuples(
        box.history.read().filter("id = 3"),
        "updated_on",
        "is_active",
        "record_expr_date",
    )


LATER_JOBS = {
    "load": load,
    "append": lambda box: warehouse.append_new_ids(box.lake.read(), box.current),
    "repair": lambda box: history.repair_ranges(box.history, box.quarantine),
    "late versions": lambda box: history.merge_late_versions(
        box.lake.read(), box.history, box.quarantine
    ),
    "collapse": lambda box: history.collapse_unchanged_versions(box.history),
    "replay": lambda box: history.replay(box.lake.read(), box.history, box.current),
    "rollback": lambda box: history.roll_back(
        box.history, box.current, ts("2020-09-11")
    ),
}


@pytest.mark.parametrize("job", LATER_JOBS)
def test_subsequent_jobs_preserve_withdrawal(closed, job):
    for step in (LATER_JOBS[job], load):
        step(closed)
        assert sorted_tuples(closed.current.read(), "id") == [(1,), (2,)]
        assert get_intervals_for_id_3(closed)[-1][1:] == (False, DOWNLOADED_AT)


def test_newer_version_reopens_withdrawn_incident_and_preserves_gap(spark, closed):
    closed.lake.append(
        make_df(
            spark,
            LAKE,
            [{"id": 3, "updated_on": ts("2020-09-20"), "db_updated": ts("2020-09-20")}],
        )
    )
    for job in ("load", "repair", "collapse"):
        LATER_JOBS[job](closed)
        assert get_intervals_for_id_3(closed) == [
            (ts("2020-09-01"), False, DOWNLOADED_AT),
            (ts("2020-09-20"), True, OPEN),
        ]
    assert sorted_tuples(closed.current.read(), "id") == [(1,), (2,), (3,)]


def test_rollback_to_before_withdrawal_restores_incident(closed):
    history.roll_back(closed.history, closed.current, ts("2020-09-09"))
    load(closed)
    assert get_intervals_for_id_3(closed)[-1] == (ts("2020-09-02"), True, OPEN)


def test_close_withdrawn_rejects_empty_snapshot(spark, closed):
    versions_before = (closed.current.version, closed.history.version)
    with pytest.raises(IncompleteDownloadError, match="lacks 2 of 2 incidents"):
        history.close_withdrawn(
            make_df(spark, SNAPSHOT, []),
            ts("2020-09-12"),
            closed.history,
            closed.current,
        )
    assert (closed.current.version, closed.history.version) == versions_before
    load(closed)
    assert sorted_tuples(closed.current.read(), "id") == [(1,), (2,)]


def test_archived_rows_are_not_reingested_and_restore_warehouse_after_rollback(
    spark, fresh
):
    raw_records = pulled(
        "2020-09-01 21:00",
        1,
        *[{"id": key, "updated_on": "2020-09-01"} for key in "12"],
    )
    warehouse.load_pulls(
        make_df(spark, PULLS, raw_records[:1]),
        fresh.lake,
        fresh.current,
        fresh.history,
        fresh.quarantine,
    )
    archive = retention.archive_table(spark, fresh.path("archive"))
    retention.archive_absorbed(
        fresh.lake, fresh.current.read(), fresh.history.read(), archive, RUN_DATE
    )
    lake.ingest(make_df(spark, PULLS, raw_records), fresh.lake, fresh.quarantine)
    assert [sorted_tuples(table.read(), "id") for table in (archive, fresh.lake)] == [
        [(1,)],
        [(2,)],
    ]
    history.roll_back(fresh.history, fresh.current, ts("2020-01-01"))
    load(fresh)
    assert sorted_tuples(fresh.history.read(), "id") == [(1,), (2,)]


def test_archiving_recovers_from_crash_without_affecting_downstream_consumers(
    spark, awkward_dir
):
    box = Sandbox(spark, awkward_dir)
    archive = retention.archive_table(spark, box.path("archive"))
    health_monitor = monitors.LoadHealth(spark, box.path("h"))
    downstream_table = catalog.current_table(spark, box.path("follower"))

    def run_consumers() -> None:
        health_monitor.start(
            read_file_stream(spark, box.lake.path, LAKE), Schedule(box.path("progress"))
        ).awaitTermination()
        warehouse.upsert_current(box.lake, downstream_table, box.quarantine)

    run_consumers()
    warehouse_dfs = (box.read("incident_current"), box.read("incident_history"))
    with stopping_before_commit_to("lake"), pytest.raises(SimulatedCrash):
        retention.archive_absorbed(box.lake, *warehouse_dfs, archive, RUN_DATE)
    # The rerun completes the interrupted archival even if the warehouse has been emptied since the crash.
    for input_dfs in [
        (make_df(spark, INCIDENT, []), make_df(spark, INTERVAL_HISTORY, [])),
        warehouse_dfs,
    ]:
        counts_df = retention.archive_absorbed(box.lake, *input_dfs, archive, RUN_DATE)
        assert_same_rows(counts_df, run_sql(sql.LAKE_RETENTION_ARCHIVE, awkward_dir))
    assert (archive.version, box.lake.version) == (
        1,
        2,
    ) and "/load_date=" in archive.read().inputFiles()[0]
    assert_same_rows(
        box.lake.read().union(archive.read()).select(*LAKE.names),
        box.read("incident_lake"),
    )
    run_consumers()
    assert downstream_table.version == 1
    assert_same_rows(
        health_monitor.nights.read(),
        run_sql(streams_sql.STREAM_LOAD_HEALTH, awkward_dir),
    )
