"""Operational behavior of the batch jobs: quarantining, reporting, idempotency and crash recovery."""

import json
from datetime import date
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from afterimage.audits.pulls import validate
from afterimage.audits.warehouse import check_history_integrity, reconcile_history
from afterimage.incidents import get_latest_incidents
from afterimage.operators.conform import SchemaMismatchError
from afterimage.operators.merges import Expire
from afterimage.plans import (
    flag_history,
    history,
    lake,
    landing,
    queries,
    sql,
    summary,
    warehouse,
)
from afterimage.plans.intake import REJECTED_RECORDS
from afterimage.reports.queries import case_renumbering_chains
from afterimage.reports.sql import CASE_RENUMBERING_CHAINS
from afterimage.schemas import INCIDENT, LAKE, LINEAGE, PAGES, PULLS, SNAPSHOT
from afterimage.sources import tables
from afterimage.sources.catalog import Sandbox
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    ts,
    make_df,
    losing_executor_state,
    pulled,
    run_sql,
    stopping_before_commit_to,
    sorted_tuples,
)

# Synthetic pulls. The last two payloads in FIRST_PULL are intentionally malformed.
FIRST_PULL = pulled(
    "2020-09-01 21:00",
    1,
    {"id": "1", "updated_on": "2020-09-01 10:00", "arrest": False},
    {"id": "2", "updated_on": "2020-09-01 10:00", "arrest": True},
    {"id": "3", "updated_on": "2020-08-01 10:00"},
    {"id": "4.5", "updated_on": "2020-09-01 10:00"},
    '{"id": "5',
)
SECOND_PULL = pulled(
    "2020-09-02 21:00",
    11,
    {"id": "1", "updated_on": "2020-09-02 10:00", "arrest": True},
    {"id": "2", "updated_on": "2020-09-01 10:00", "arrest": False},
    {"id": "6", "updated_on": "2020-09-02 10:00"},
)


@pytest.fixture
def fresh(spark, tmp_path) -> Sandbox:
    return Sandbox(spark, str(tmp_path), start_empty=True)


@pytest.fixture
def box(spark, awkward_dir) -> Sandbox:
    return Sandbox(spark, awkward_dir)


def test_refresh_reports_counts_quarantines_rejects_and_is_idempotent(spark, fresh):
    def refresh(raw_records):
        return flag_history.refresh(
            make_df(spark, PULLS, raw_records), fresh.flag_history, fresh.quarantine
        )

    assert refresh(FIRST_PULL) == flag_history.RefreshReport(
        pulled=5, active=0, deactivated=0, inserted=2
    )
    with stopping_before_commit_to("flag_history"), pytest.raises(SimulatedCrash):
        refresh(SECOND_PULL)
    assert sorted_tuples(fresh.flag_history.read(), "id", "is_active") == [
        (1, True),
        (2, True),
    ]

    assert refresh(SECOND_PULL) == flag_history.RefreshReport(
        pulled=3, active=2, deactivated=1, inserted=2
    )
    assert (
        refresh(FIRST_PULL + SECOND_PULL).inserted == 0
        and fresh.flag_history.version == 2
    )
    assert sorted_tuples(
        fresh.quarantine.table(REJECTED_RECORDS).read(),
        "record_no",
        "payload",
        "faults",
    ) == [
        (4, FIRST_PULL[3]["payload"], "id: unreadable"),
        (5, '{"id": "5', "payload: not_object"),
    ]


def test_catch_up_from_empty_snapshot_is_noop(spark, box):
    report = flag_history.catch_up(
        make_df(spark, SNAPSHOT, []),
        box.flag_history,
        box.quarantine,
        date(2024, 6, 30),
    )
    assert (report.pulled, report.inserted, box.flag_history.version) == (0, 0, 1)


def test_load_recovers_from_crash_at_each_stage(box, awkward_dir):
    def load():
        pulls_df = box.read("portal_pulls")
        warehouse.load_pulls(
            pulls_df,
            box.lake,
            box.current,
            box.history,
            box.quarantine,
            expire=Expire.ALL_OLDER,
        )

    for name in ("lake", "current", "history"):
        assert getattr(box, name).version == 1
        with stopping_before_commit_to(name), pytest.raises(SimulatedCrash):
            load()
    load()
    load()
    assert [table.version for table in (box.lake, box.current, box.history)] == [
        2,
        2,
        2,
    ]
    assert_same_rows(box.history.read(), run_sql(sql.PORTAL_TO_WAREHOUSE, awkward_dir))
    appended_df = box.lake.read().filter("record_no is not null").drop(*LINEAGE.names)
    assert_same_rows(appended_df, run_sql(sql.LAKE_INGEST, awkward_dir))
    sources = {
        warehouse.UNVERSIONED_LAKE_ROWS: "incident_lake",
        warehouse.UNVERSIONED_CURRENT_ROWS: "incident_current",
    }
    for kind, name in sources.items():
        assert_same_rows(
            box.quarantine.table(kind).read(),
            box.read(name).filter("updated_on is null"),
        )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.flag_history_refresh, sql.FLAG_HISTORY_REFRESH),
        (case_renumbering_chains, CASE_RENUMBERING_CHAINS),
    ],
    ids=["cached records", "repeated passes"],
)
def test_executor_state_loss_does_not_change_results(
    spark, awkward_dir, query, statement
):
    with losing_executor_state(spark):
        assert_same_rows(query(spark, awkward_dir), run_sql(statement, awkward_dir))


def test_ingests_late_arriving_records_of_already_loaded_pull(spark, fresh):
    batches = [SECOND_PULL[:1], FIRST_PULL + SECOND_PULL, SECOND_PULL]
    counts = [
        lake.ingest(make_df(spark, PULLS, batch), fresh.lake, fresh.quarantine).count
        for batch in batches
    ]
    assert counts == [1, 4, 0] and sorted_tuples(fresh.lake.read(), "record_no") == [
        (1,),
        (2,),
        (11,),
        (12,),
        (13,),
    ]


def test_incremental_load_processes_only_changed_rows(spark, fresh):
    for batch in (FIRST_PULL, FIRST_PULL + SECOND_PULL):
        warehouse.load_pulls(
            make_df(spark, PULLS, batch),
            fresh.lake,
            fresh.current,
            fresh.history,
            fresh.quarantine,
        )

    def read_second_commit_ids(table):
        return sorted_tuples(spark.read.parquet(f"{table.path}/commit=00000002"), "id")

    assert read_second_commit_ids(fresh.lake) == [(1,), (2,), (6,)]
    assert read_second_commit_ids(fresh.current) == [(1,), (6,)]
    assert read_second_commit_ids(fresh.history) == [(1,), (1,), (6,)]
    assert sorted_tuples(fresh.history.read(), "id", "arrest", "record_expr_date") == [
        (1, False, ts("2020-09-02 09:59:59")),
        (1, True, ts("2099-12-31")),
        (2, True, ts("2099-12-31")),
        (6, None, ts("2099-12-31")),
    ]


@pytest.mark.parametrize(
    ("expire", "rewritten"), [(Expire.ACTIVE, 2), (Expire.ALL_OLDER, 3)]
)
def test_closed_rows_are_rewritten_only_if_they_change(spark, fresh, expire, rewritten):
    for day in (1, 2, 3):
        fresh.current.patch(
            make_df(spark, INCIDENT, [{"id": 1, "updated_on": ts(f"2020-01-0{day}")}])
        )
        warehouse.update_history(fresh.current, fresh.history, fresh.quarantine, expire)
    assert (
        spark.read.parquet(f"{fresh.history.path}/commit=00000003").count() == rewritten
    )
    first_expiry = ts(
        "2020-01-01 23:59:59" if expire is Expire.ACTIVE else "2020-01-02 23:59:59"
    )
    expected_expiries = [first_expiry, ts("2020-01-02 23:59:59"), ts("2099-12-31")]
    assert [
        expiry
        for _, expiry in sorted_tuples(
            fresh.history.read(), "updated_on", "record_expr_date"
        )
    ] == expected_expiries


def test_initial_load_is_restartable_and_quarantines_rejects_as_json(spark, fresh):
    timestamp = "2001-01-01T00:00:00.000"
    snapshot_df = make_df(
        spark,
        SNAPSHOT,
        [
            {"line_no": 1, "updated_on": timestamp},
            {"line_no": 2, "id": "7", "ward": "04"},
        ],
    )

    def load():
        warehouse.initial_load(
            snapshot_df,
            ts("2024-06-30 21:00"),
            fresh.lake,
            fresh.current,
            fresh.history,
            fresh.quarantine,
        )

    with stopping_before_commit_to("current"), pytest.raises(SimulatedCrash):
        load()
    load()
    assert [
        sorted_tuples(table.read(), "id")
        for table in (fresh.lake, fresh.current, fresh.history)
    ] == [[(0,)]] * 3
    [(payload, faults)] = sorted_tuples(
        fresh.quarantine.table(REJECTED_RECORDS).read(), "payload", "faults"
    )
    assert (json.loads(payload), faults) == (
        {"id": "7", "ward": "04"},
        "updated_on: missing",
    )


def test_validated_append_is_atomic(spark, fresh):
    lake_df = make_df(
        spark,
        LAKE,
        [{"id": key, "db_updated": ts("2020-01-01")} for key in (1, 2, 3, None)],
    )
    with pytest.raises(SchemaMismatchError, match="ward"):
        warehouse.append_new_ids(lake_df.drop("ward"), fresh.current)
    with pytest.raises(PySparkException, match="required field id is null"):
        warehouse.append_new_ids(lake_df, fresh.current, chunk_rows=1)
    assert fresh.current.version == 0
    assert (
        len(
            warehouse.append_new_ids(
                lake_df.dropna(subset="id"), fresh.current, chunk_rows=1
            ).rows.inputFiles()
        )
        == 3
    )
    assert (
        warehouse.append_new_ids(lake_df.dropna(subset="id"), fresh.current).count == 0
    )


def test_upsert_quarantines_appended_rows_with_null_version(spark, fresh):
    for key in (1, 2):
        timestamps_by_id = {key: ts("2020-01-01"), 9: None}
        rows = [
            {"id": key, "updated_on": timestamp, "db_updated": ts("2020-01-02")}
            for key, timestamp in timestamps_by_id.items()
        ]
        fresh.lake.append(
            make_df(spark, LAKE, rows).withColumn("record_no", F.col("id"))
        )
        warehouse.upsert_current(fresh.lake, fresh.current, fresh.quarantine)
        assert (9,) not in sorted_tuples(fresh.current.read(), "id")
        assert warehouse.append_new_ids(fresh.lake.read(), fresh.current).count == 1


def test_history_repair_passes_integrity_check_and_is_idempotent(box):
    history.repair_ranges(box.history, box.quarantine)
    assert check_history_integrity(box.history.read()).isEmpty()
    assert (
        history.repair_ranges(box.history, box.quarantine)
        .rows.filter("repaired")
        .isEmpty()
    )
    unversioned_df = box.read("incident_history").filter("updated_on is null")
    assert_same_rows(
        box.quarantine.table(history.UNVERSIONED_HISTORY_ROWS).read(), unversioned_df
    )


def test_late_versions_are_merged_once(box):
    added_dfs = [
        history.merge_late_versions(
            box.lake.read(), box.history, box.quarantine
        ).rows.filter("added")
        for _ in range(2)
    ]
    assert [df.isEmpty() for df in added_dfs] == [False, True]


def test_current_table_matches_active_history_after_rollback_and_replay(box):
    history.roll_back(box.history, box.current, ts("2023-12-31 21:00"))
    assert reconcile_history(box.current.read(), box.history.read()).isEmpty()
    history.replay(box.lake.read(), box.history, box.current)
    assert_same_rows(
        box.current.read(),
        box.history.read().filter("is_active").select(*INCIDENT.names),
    )


def test_withdrawn_incident_is_excluded_from_subsequent_loads(spark, fresh):
    def load(raw_records):
        warehouse.load_pulls(
            make_df(spark, PULLS, raw_records),
            fresh.lake,
            fresh.current,
            fresh.history,
            fresh.quarantine,
        )

    load(FIRST_PULL)
    snapshot_df = make_df(spark, SNAPSHOT, [{"line_no": 1, "id": "1"}])
    history.close_withdrawn(snapshot_df, ts("2020-09-02"), fresh.history, fresh.current)
    load(SECOND_PULL[:1])
    assert sorted_tuples(fresh.current.read(), "id", "arrest") == [(1, True)]
    assert sorted_tuples(
        fresh.history.read().filter("id = 2"), "is_active", "record_expr_date"
    ) == [(False, ts("2020-09-02"))]


def test_malformed_record_rejected_by_multiple_jobs_is_salvaged_once(spark, fresh):
    malformed_record = {
        "id": "7",
        "updated_on": "2020-09-01 10:00",
        "year": "2x20",
        "x_coordinate": "1.5",
        "ward": "4",
    }
    pulls_df = make_df(
        spark, PULLS, FIRST_PULL + pulled("2020-09-01 21:00", 6, malformed_record)
    )
    lake.ingest(pulls_df, fresh.lake, fresh.quarantine)
    salvaged = lake.salvage(fresh.quarantine, fresh.lake, date(2020, 9, 5))
    assert sorted_tuples(salvaged.rows, "id", "year", "x_coordinate", "ward") == [
        (7, None, 0, "4")
    ]
    flag_history.refresh(pulls_df, fresh.flag_history, fresh.quarantine)
    assert lake.salvage(fresh.quarantine, fresh.lake, date(2020, 9, 5)).count == 0


def test_flag_history_maintenance_preserves_all_columns(box):
    flag_history.repair(box.flag_history)
    flag_history.retire_withdrawn(box.read("portal_snapshot"), box.flag_history)
    assert box.flag_history.read().columns == box.read("flag_history").columns
    assert_same_rows(
        box.flag_history.read().select(*INCIDENT.names),
        box.read("flag_history").select(*INCIDENT.names).distinct(),
    )


def test_compaction_is_not_committed_on_row_count_mismatch(spark, tmp_path):
    lake_df = make_df(spark, LAKE, [{"id": 1, "db_updated": ts("2020-01-01")}] * 2)
    compacted_table = lake.compacted_lake_table(spark, str(tmp_path / "compacted"))
    with mock.patch.object(lake_df, "count", return_value=3), pytest.raises(
        lake.RowLossError
    ):
        lake.compact(lake_df, compacted_table)
    assert compacted_table.version == 0
    assert (
        "/load_date=2020-01-01/"
        in lake.compact(lake_df, compacted_table).rows.inputFiles()[0]
    )


@pytest.mark.parametrize("patches_before_compaction", [16, 1])
def test_summary_counts_changes_exactly_once_after_crash(
    spark, box, awkward_dir, patches_before_compaction
):
    monthly_summary = summary.monthly_summary(spark, box.path("summary"))
    with mock.patch.object(tables, "MAX_PATCHES", patches_before_compaction):
        with stopping_before_commit_to("totals", after=1), pytest.raises(
            SimulatedCrash
        ):
            summary.update_summary(box.lake, box.current.read(), monthly_summary)
        for _ in range(2):
            summary.update_summary(box.lake, box.current.read(), monthly_summary)
    expected = run_sql(sql.SUMMARY_INCREMENTAL_UPDATE, awkward_dir)
    assert_same_rows(monthly_summary.totals.read(), expected)

    monthly_summary.absorb(get_latest_incidents(box.lake.read()))
    delta_columns = ["incidents_delta", "arrests_delta"]
    assert_same_rows(
        monthly_summary.totals.read().drop(*delta_columns),
        expected.drop_columns(delta_columns),
    )


def test_validation_quarantines_raw_payloads(spark, quarantine):
    errors_df = validate(make_df(spark, PULLS, FIRST_PULL), INCIDENT, quarantine)
    assert sorted_tuples(errors_df, "record_no", "field", "problem") == [
        (4, "id", "unreadable"),
        (5, "payload", "not_object"),
    ]
    expected_df = make_df(spark, PULLS, FIRST_PULL[3:]).withColumn(
        "source", F.lit("pull")
    )
    assert_same_rows(
        quarantine.table(REJECTED_RECORDS).read().drop("faults"), expected_df
    )


def test_pages_without_valid_response_are_reported(spark, quarantine):
    attempts = [
        (1, 200, "[]"),
        (1, 503, "busy"),
        (2, 200, '[{"id": "1"}'),
        (2, 429, "[]"),
        (3, None, None),
    ]
    responses = [
        (response_no, page_no, ts("2024-06-30"), status, body)
        for response_no, (page_no, status, body) in enumerate(attempts)
    ]
    landing.scan_responses(
        make_df(spark, PAGES, responses), quarantine, date(2024, 6, 30)
    )
    failed_pages_df = quarantine.table(landing.LOST_PAGES).read()
    assert sorted_tuples(failed_pages_df, "page_no", "tries", "last_status") == [
        (2, 2, 429),
        (3, 1, None),
    ]
