"""Tests for the nightly run, strict loads, declared schemas, schema evolution and bitemporal history.

The malformed payloads and values are synthetic.
"""

import json
import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from afterimage.operators.bitemporal import as_known_on, build_bitemporal_history
from afterimage.operators.merges import DuplicateKeyError
from afterimage.operators.timeline import HOT_KEY_ROWS_SETTING
from afterimage.plans import attempts, flag_history, lake, staging, warehouse
from afterimage.plans.intake import REJECTED_RECORDS, InvalidPullError
from afterimage.plans.landing import LOST_PAGES
from afterimage.plans.nightly import NightlyRun
from afterimage.schemas import LAKE, PAGES, PULLS
from afterimage.sources.catalog import Sandbox
from afterimage.sources.tables import Table
from afterimage.spec import HistorySpec
from afterimage.storage import materialize
from tests.support import (
    SimulatedCrash,
    ts,
    make_df,
    get_physical_plan,
    pulled,
    settings,
    stopping_before_commit_to,
    sorted_tuples,
)

NIGHT = "2020-09-05 21:00"
NEXT_NIGHT = "2020-09-06 21:00"
INVALID_PULL = pulled(
    NIGHT,
    1,
    {"id": "1", "updated_on": "2020-09-05"},
    {"id": "2", "updated_on": "2020-09-05"},
    {"id": "2", "updated_on": "2020-09-04"},
    {"id": "3", "updated_on": "2020-09-05", "year": "x"},
    {"id": "1", "updated_on": "2019-01-01"},
)
VALID_PULL = pulled(
    NEXT_NIGHT,
    11,
    {"id": "1", "updated_on": "2020-09-06"},
    {"id": "2", "updated_on": "2020-09-05"},
)


@pytest.fixture
def box(spark, tmp_path) -> Sandbox:
    return Sandbox(spark, str(tmp_path), start_empty=True)


def test_nightly_run_is_restartable_and_ingests_late_arriving_page(spark, box):
    def make_response(
        response_no: int, page_no: int, status: int, *versions: tuple[str, int]
    ) -> tuple:
        records = [
            {"id": key, "updated_on": f"2020-09-0{day}T00:00:00.000", "ward": page_no}
            for key, day in versions
        ]
        return response_no, page_no, ts(NIGHT), status, json.dumps(records)

    def run_nightly(*responses: tuple) -> None:
        nightly = NightlyRun(
            date(2020, 9, 5), box.lake, box.flag_history, box.quarantine
        )
        nightly.from_responses(make_df(spark, PAGES, list(responses)))

    initial_responses = [
        make_response(1, 3, 200, ("1", 4)),
        make_response(2, 2, 200, ("1", 4), ("2", 2), ("3", 1), ("x", 4)),
        make_response(3, 1, 503),
    ]
    for table_name in ("lake", "flag_history"):
        with stopping_before_commit_to(table_name), pytest.raises(SimulatedCrash):
            run_nightly(*initial_responses)
    run_nightly(*initial_responses)
    assert sorted_tuples(box.quarantine.table(LOST_PAGES).read(), "page_no") == [(1,)]
    run_nightly(*initial_responses, make_response(4, 1, 200, ("4", 5)))
    assert sorted_tuples(box.lake.read(), "id") == [(1,), (1,), (2,), (4,)]
    assert sorted_tuples(box.flag_history.read(), "id", "ward") == [(1, "3"), (4, "1")]
    assert sorted_tuples(box.quarantine.table(REJECTED_RECORDS).read(), "faults") == [
        ("id: unreadable",)
    ]


STRICT_LOADS = {
    "refresh": lambda pulls_df, box: flag_history.refresh(
        pulls_df, box.flag_history, box.quarantine, strict=True
    ),
    "ingest": lambda pulls_df, box: lake.ingest(
        pulls_df, box.lake, box.quarantine, strict=True
    ),
    "load": lambda pulls_df, box: warehouse.load_pulls(
        pulls_df, box.lake, box.current, box.history, box.quarantine, strict=True
    ),
}


@pytest.mark.parametrize("job", STRICT_LOADS)
def test_strict_load_reports_invalid_record_and_commits_nothing(spark, box, job):
    tables = (
        box.flag_history,
        box.lake,
        box.current,
        box.history,
        box.quarantine.table(REJECTED_RECORDS),
    )
    with pytest.raises(
        InvalidPullError,
        match=r"record 3 is faulty \(id: repeated\); 1 malformed, 1 surplus",
    ):
        STRICT_LOADS[job](make_df(spark, PULLS, INVALID_PULL + VALID_PULL), box)
    assert not any(table.version for table in tables)
    STRICT_LOADS[job](make_df(spark, PULLS, INVALID_PULL[:2] + VALID_PULL), box)
    assert any(table.version for table in tables)


@pytest.mark.parametrize(
    ("stamp", "error"),
    [(None, warehouse.MissingVersionError), (ts(NIGHT), DuplicateKeyError)],
)
def test_strict_warehouse_load_rejects_null_versions_and_duplicate_ids(
    spark, box, stamp, error
):
    rows = [
        {"id": 7, "updated_on": updated_on, "db_updated": ts(NIGHT)}
        for updated_on in (stamp, ts(NIGHT))
    ]
    box.lake.append(make_df(spark, LAKE, rows))
    with pytest.raises(error, match="7"):
        warehouse.load(box.lake, box.current, box.history, box.quarantine, strict=True)
    assert (box.current.version, box.history.version) == (0, 0)


def test_rejected_pull_is_retried_without_invalid_records_and_attempts_are_logged(
    spark, box
):
    attempt_log = attempts.attempt_log(spark, box.path("log"))
    for _ in range(2):
        attempts.load_strictly(
            make_df(spark, PULLS, INVALID_PULL + VALID_PULL),
            box.flag_history,
            box.quarantine,
            attempt_log,
        )
    assert sorted_tuples(attempt_log.read()) == [
        (ts(NIGHT), 1, False, 5, 1, 1, 3, 0),
        (ts(NIGHT), 2, True, 3, 0, 0, None, 2),
        (ts(NEXT_NIGHT), 1, True, 2, 0, 0, None, 3),
    ]
    assert sorted_tuples(box.flag_history.read(), "id", "is_active") == [
        (1, False),
        (1, True),
        (2, True),
    ]
    assert sorted_tuples(
        box.quarantine.table(REJECTED_RECORDS).read(), "record_no", "payload", "faults"
    ) == [
        (3, INVALID_PULL[2]["payload"], "id: repeated"),
        (4, INVALID_PULL[3]["payload"], "year: unreadable"),
    ]


def test_declared_schema_load_enforces_schema_file_and_is_idempotent(
    spark, tmp_path, quarantine
):
    schema_path = tmp_path / "schema.json"
    table_path = str(tmp_path / "declared")
    size_field = {
        "name": "size",
        "type": "RECORD",
        "fields": [{"name": "feet", "type": "NUMERIC", "mode": "REQUIRED"}],
    }
    schema_path.write_text(
        json.dumps([{"name": "name", "type": "STRING", "mode": "REQUIRED"}, size_field])
    )
    payloads = [
        '{"name": "a", "size": {"feet": 12.50}}',
        '{"name": "b", "other": 1}',
        '{"Name": "c"}',
    ]
    payloads += [
        f'{{"name": "d", "size": {size_json}}}'
        for size_json in ("{}", '{"feet": 0.0000000001}', '{"feet": NaN}')
    ]
    raw_records = pulled(NIGHT, 1, *payloads)

    def load(rows: list[dict]) -> int:
        return staging.load_with_declared_schema(
            make_df(spark, PULLS, rows), table_path, str(schema_path), quarantine
        ).count

    with stopping_before_commit_to("declared"), pytest.raises(SimulatedCrash):
        load(raw_records)
    assert [load(raw_records[1:]), load(raw_records), load(raw_records)] == [1, 1, 0]
    assert sorted_tuples(Table(spark, table_path).read()) == [
        ("a", (Decimal("12.5"),)),
        ("b", None),
    ]
    assert quarantine.table(REJECTED_RECORDS).read().count() == 4


def test_schema_evolution_accepts_any_json_key_and_preserves_raw_values(
    spark, tmp_path, quarantine
):
    first_pull = pulled(NIGHT, 1, '{"id": "1", "old": "", "soon": null}', "[]")
    edge_case_payload = '{"id": 1, "id": 2.50, "ID": true, "a.b`": "{}", "record_no": {"n": [1.0, "2"]}, "": "x", "soon": "y"}'
    second_pull = pulled(
        NEXT_NIGHT, 3, edge_case_payload, '{"soon": "z", "soon": null}'
    )
    table = staging.evolving_table(spark, str(tmp_path / "wide"))
    for batch in (first_pull + second_pull[:1], first_pull + second_pull, second_pull):
        staging.append_with_schema_evolution(
            make_df(spark, PULLS, batch), table, quarantine
        )
    assert sorted_tuples(table.read(), "record_no", "old", "soon") == [
        (1, "", None),
        (3, None, "y"),
        (4, None, None),
    ]
    assert staging.key_to_column_name("ID") not in table.read(version=1).columns
    assert sorted_tuples(
        staging.unpivot_non_null_cells(table).filter("record_no = 3"),
        "field",
        "added_at",
        "value",
        "nested",
    ) == [
        ("", ts(NEXT_NIGHT), "x", None),
        ("ID", ts(NEXT_NIGHT), "true", None),
        ("a.b`", ts(NEXT_NIGHT), "{}", None),
        ("id", ts(NIGHT), "2.50", None),
        ("record_no", ts(NEXT_NIGHT), None, '{"n":[1.0,"2"]}'),
        ("soon", ts(NIGHT), "y", None),
    ]
    assert sorted_tuples(
        quarantine.table(REJECTED_RECORDS).read(), "record_no", "payload"
    ) == [(2, "[]")]


def test_wide_table_extraction_looks_up_each_key_once_and_stays_under_jit_limit(
    spark, capsys
):
    schema = "source string, pulled_at timestamp_ntz, record_no long, keys array<string>, values array<string>"
    keys = [f"key{index}" for index in range(40)]
    wide_df = staging._extract_columns(
        materialize(make_df(spark, schema, [("pull", ts(NIGHT), 1, keys, keys)])), keys
    )
    wide_df.explain("codegen")
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
    assert get_physical_plan(wide_df).count("array_position") == len(keys) + 1


def test_last_value_of_duplicate_json_key_determines_whether_field_is_nested(
    spark, tmp_path, quarantine
):
    duplicate_keys_payload = (
        '{"a": [], "a": "[]", "b": 1, "b": {}, "c": [1], "c": [2], "d": {}, "d": null}'
    )
    raw_records = (
        pulled(NIGHT, 1, None, "", "{}")
        + pulled(NEXT_NIGHT, 4, duplicate_keys_payload) * 2
    )
    table = staging.evolving_table(spark, str(tmp_path / "wide"))
    staging.append_with_schema_evolution(
        make_df(spark, PULLS, raw_records), table, quarantine
    )
    assert sorted_tuples(table.read(), "record_no", "nested_keys", *"abcd") == [
        (3, [], None, None, None, None),
        *[(4, ["c", "b"], "[]", "{}", "[2]", None)] * 2,
    ]
    assert sorted_tuples(
        quarantine.table(REJECTED_RECORDS).read(), "record_no", "payload"
    ) == [(1, None), (2, "")]


@pytest.mark.parametrize("hot_key_rows", ["10", "1000"])
def test_point_in_time_query_reflects_only_records_loaded_by_that_date(
    spark, hot_key_rows
):
    spec = HistorySpec(key=("key",), version="stamp")
    rng = random.Random(5)
    start = datetime(2024, 1, 1)
    records = [
        (
            rng.choice("aaab"),
            start + timedelta(hours=rng.randrange(60)),
            start + timedelta(rng.randrange(21)),
        )
        for _ in range(90)
    ]
    with settings(spark, {HOT_KEY_ROWS_SETTING: hot_key_rows}):
        df = make_df(
            spark, "key string, stamp timestamp_ntz, loaded timestamp_ntz", records
        )
        history_df = materialize(build_bitemporal_history(df, spec, "loaded"))
    for hours, days in [(0, 0), (7, 1), (30, 3), (31, 8), (45, 15), (59, 16), (99, 30)]:
        valid_at, known_on = start + timedelta(hours=hours), start + timedelta(days)
        known_versions = [
            (key, version)
            for key, version, loaded_at in sorted(records)
            if version <= valid_at and loaded_at <= known_on
        ]
        assert sorted_tuples(
            as_known_on(history_df, spec, valid_at, known_on.date())
        ) == list(dict(known_versions).items())
