"""Tests for the read volume and commit contents of loads that commit once per pull in a backlog.

The malformed payloads and values are synthetic.
"""

import pytest
from pyspark.sql import DataFrame

from afterimage.operators.merges import revise_in_steps
from afterimage.plans import attempts, warehouse
from afterimage.plans.intake import REJECTED_RECORDS
from afterimage.schemas import FLAG_HISTORY, INCIDENTS, PULLS
from afterimage.sources.catalog import Sandbox
from afterimage.spec import HistorySpec
from tests.support import ts, make_df, pulled, task_metrics, sorted_tuples

NIGHTS, IDS = 6, 200
NUM_RECORDS = NIGHTS * IDS
OPEN_END = INCIDENTS.open_end

# The second pull's timestamp has fractional seconds and falls in a DST gap in the session time zone.
EDGE_CASE_PULLS = [
    pulled(
        "2024-03-09 21:00",
        1,
        {"id": "1", "updated_on": "2024-03-09"},
        {"id": "2", "updated_on": "2024-03-09"},
    ),
    pulled(
        "2024-03-10 02:30:00.000001",
        11,
        {"id": "1", "updated_on": "2024-03-10", "ward": "first"},
        {"id": "1", "updated_on": "2024-03-10", "ward": "last"},
        {"id": "2", "updated_on": "2024-03-08"},
        {"updated_on": "2024-03-10"},
    ),
    pulled("2024-03-10 21:00", 21, None, "", "{}"),
    pulled(
        "2024-03-11 21:00",
        31,
        {"id": "1", "updated_on": "2024-03-11"},
        {"id": "2", "updated_on": "2024-03-11"},
    ),
]


@pytest.fixture
def box(spark, tmp_path) -> Sandbox:
    return Sandbox(spark, str(tmp_path), start_empty=True)


def make_nightly_revisions(spark) -> DataFrame:
    timestamps = [f"2024-01-{2 + night:02d} 21:00" for night in range(NIGHTS)]
    pulls = [
        pulled(
            timestamp,
            night * IDS,
            *[{"id": str(key), "updated_on": timestamp} for key in range(1, IDS + 1)],
        )
        for night, timestamp in enumerate(timestamps)
    ]
    return make_df(spark, PULLS, sum(pulls, []))


def count_rows_read(tasks: list[dict]) -> int:
    return sum(task["Input Metrics"]["Records Read"] for task in tasks)


def test_warehouse_commit_reads_only_changes_from_its_pull(spark, tmp_path, box):
    with task_metrics(spark, tmp_path) as tasks:
        warehouse.load_per_pull(
            make_nightly_revisions(spark),
            box.lake,
            box.current,
            box.history,
            box.quarantine,
            3,
        )
    # Each version produces an insert row and an expiry row; both are read once for each of the two tables.
    assert (
        box.history.read().count() == NUM_RECORDS
        and count_rows_read(tasks) < 5 * NUM_RECORDS
    )


@pytest.mark.parametrize("loaded_before", [0, 1])
def test_warehouse_is_correct_after_each_commit_of_edge_case_pulls(
    spark, box, loaded_before
):
    for pulls in (
        EDGE_CASE_PULLS[:loaded_before],
        [*EDGE_CASE_PULLS, EDGE_CASE_PULLS[-1]],
    ):
        landed_df = make_df(spark, PULLS, sum(pulls, []))
        warehouse.load_per_pull(
            landed_df, box.lake, box.current, box.history, box.quarantine, 3
        )
    day1, day2, day3 = (ts(f"2024-03-{day}") for day in ("09", "10", "11"))
    columns = ("id", "updated_on", "ward", "is_active", "record_expr_date")
    unchanged_rows = [
        (0, day2, None, True, OPEN_END),
        (1, day1, None, False, day2 - INCIDENTS.gap),
    ]
    for version in (2, 3):
        active_rows = [
            (1, day2, "last", True, OPEN_END),
            (2, day1, None, True, OPEN_END),
        ]
        assert (
            sorted_tuples(box.history.read(version), *columns)
            == unchanged_rows + active_rows
        )
    assert sorted_tuples(box.history.read(), *columns) == unchanged_rows + [
        (1, day2, "last", False, day3 - INCIDENTS.gap),
        (1, day3, None, True, OPEN_END),
        (2, day1, None, False, day3 - INCIDENTS.gap),
        (2, day3, None, True, OPEN_END),
    ]
    for version in range(1, 5):
        active_df = box.history.read(version).filter("is_active")
        assert sorted_tuples(box.current.read(version), *columns[:3]) == sorted_tuples(
            active_df, *columns[:3]
        )
    assert sorted_tuples(
        box.quarantine.table(REJECTED_RECORDS).read(), "record_no"
    ) == [(21,), (22,), (23,)]


def test_pulls_without_valid_records_still_create_warehouse_commits(spark, box):
    landed_df = make_df(
        spark, PULLS, pulled("2024-03-09 21:00", 1, None) + EDGE_CASE_PULLS[2]
    )
    warehouse.load_per_pull(
        landed_df, box.lake, box.current, box.history, box.quarantine, 3
    )
    assert [
        (table.version, table.read().count())
        for table in (box.lake, box.current, box.history)
    ] == [(2, 0)] * 3


def test_revise_in_steps_preserves_null_versions_and_inserts_no_duplicates(spark):
    spec, (day1, day2, day3) = HistorySpec(key=("key",), version="stamp"), (
        ts(f"2024-01-0{day}") for day in (1, 2, 3)
    )
    schema = (
        "key int, stamp timestamp_ntz, is_active boolean, valid_until timestamp_ntz"
    )
    history_df = make_df(
        spark,
        schema,
        [
            (7, None, True, OPEN_END),
            (7, day2, True, OPEN_END),
            (8, day1, True, OPEN_END),
        ],
    )
    versions_df = make_df(
        spark,
        "key int, stamp timestamp_ntz, step int",
        [(7, day1, 1), (7, day2, 2), (7, day3, 3)],
    )
    assert sorted_tuples(
        revise_in_steps(history_df, versions_df, spec, "step").rows,
        "step",
        "stamp",
        "valid_until",
    ) == [
        (1, None, OPEN_END),
        (1, day1, OPEN_END),
        (1, day2, OPEN_END),
        (2, None, OPEN_END),
        (2, day1, day2 - spec.gap),
        (2, day2, OPEN_END),
        (3, None, OPEN_END),
        (3, day2, day3 - spec.gap),
        (3, day3, OPEN_END),
    ]


def run_strict_load(landed_df: DataFrame, sandbox: Sandbox) -> DataFrame:
    log_table = attempts.attempt_log(landed_df.sparkSession, sandbox.path("log"))
    attempts.load_strictly(
        landed_df, sandbox.flag_history, sandbox.quarantine, log_table
    )
    return log_table.read()


def test_strict_load_reads_history_and_per_pull_changes_once(spark, tmp_path, box):
    stored_rows = [
        {"id": key, "updated_on": ts("2024-01-01"), "is_active": True}
        for key in range(10 * NUM_RECORDS)
    ]
    box.flag_history.append(make_df(spark, FLAG_HISTORY, stored_rows))
    with task_metrics(spark, tmp_path) as tasks:
        log_df = run_strict_load(make_nightly_revisions(spark), box)
    assert sorted_tuples(log_df, "history_rows")[-1] == (
        len(stored_rows) + NUM_RECORDS,
    )
    # Allow for an extra scan of the history to get the row count for the attempt log.
    assert count_rows_read(tasks) < 2 * len(stored_rows) + 8 * NUM_RECORDS


def test_flag_history_is_correct_after_each_strict_commit_of_edge_case_pulls(
    spark, box
):
    duplicate_record_no_pulls = [
        pulled("2024-03-11 21:00", 33, payload)
        for payload in ("[]", {"id": "3", "updated_on": "2024-03-11"})
    ]
    assert run_strict_load(make_df(spark, PULLS, []), box).isEmpty()
    box.flag_history.append(
        make_df(spark, FLAG_HISTORY, [{"id": 1, "updated_on": ts("2024-03-01")}] * 2)
    )
    log_df = run_strict_load(
        make_df(
            spark,
            PULLS,
            sum(
                [*EDGE_CASE_PULLS, EDGE_CASE_PULLS[-1], *duplicate_record_no_pulls], []
            ),
        ),
        box,
    )
    assert [attempt[1:] for attempt in sorted_tuples(log_df)] == [
        (1, True, 2, 0, 0, None, 4),
        (1, False, 4, 1, 1, 11, 4),
        (2, True, 2, 0, 0, None, 5),
        (1, False, 3, 3, 0, 21, 5),
        (2, True, 0, 0, 0, None, 5),
        (1, False, 6, 1, 0, 33, 5),
        (2, True, 5, 0, 0, None, 7),
    ]

    def read_snapshot(version: int) -> list[tuple]:
        rows = sorted_tuples(
            box.flag_history.read(version), "id", "updated_on", "is_active"
        )
        return [(key, updated_on.day, is_active) for key, updated_on, is_active in rows]

    assert read_snapshot(3) == [(1, 1, None), (1, 1, None), (1, 9, True), (2, 9, True)]
    inactive_rows = [(1, 1, False), (1, 1, False), (1, 9, False)]
    assert (
        read_snapshot(4)
        == read_snapshot(5)
        == [*inactive_rows, (1, 10, True), (2, 9, True)]
    )
    assert read_snapshot(6) == [
        *inactive_rows,
        (1, 10, False),
        (1, 11, True),
        (2, 9, False),
        (2, 11, True),
    ]
