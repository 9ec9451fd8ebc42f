"""Test the CLI end to end, from landed pulls to a point-in-time snapshot."""

import inspect
import json
from unittest import mock

import pytest

from afterimage import cli
from afterimage.plans.intake import InvalidPullError
from afterimage.queries import named_queries
from afterimage.schemas import INCIDENT, PULLS
from afterimage.sources.catalog import dataset_path, read_path
from afterimage.sources.declarations import parse_declaration
from tests.fake_portal import FakePortal
from tests.support import make_df, pulled, sorted_tuples


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that sets each option named in `path_options` to `tmp_path / name`."""

    def run_command(command: str, *path_options: str, **kwargs: object) -> None:
        options = {**{name: tmp_path / name for name in path_options}, **kwargs}
        cli.main(
            [
                command,
                *[
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ],
            ]
        )

    return run_command


def test_nightly_loads_support_point_in_time_snapshot(spark, tmp_path, run):
    for day, ward in enumerate(["4", "5"], start=1):
        landing_rows = pulled(
            f"2024-01-0{day} 21:00",
            day,
            {"id": 1, "updated_on": f"2023-12-2{day}", "ward": ward},
        )
        make_df(spark, PULLS, landing_rows).write.parquet(
            str(tmp_path / "pulls"), mode="append"
        )
        run(
            "load-pulls",
            "pulls",
            "lake",
            "current",
            "history",
            "quarantine",
            lookback_days=11,
            expire="all_older",
        )
    run("snapshot", "history", "output", at="2023-12-21T12:00")
    assert sorted_tuples(read_path(spark, str(tmp_path / "current")), "ward") == [
        ("5",)
    ]
    assert sorted_tuples(read_path(spark, str(tmp_path / "output")), "ward") == [("4",)]


def test_nightly_command_pulls_and_loads_idempotently(spark, tmp_path, run):
    # The URL is a placeholder; the portal is an in-memory fake.
    options = {
        "url": "https://portal.invalid",
        "run_date": "2024-06-24",
        "readers": 2,
        "requests_per_second": 10_000,
    }
    with mock.patch.object(
        cli, "HttpPortal", return_value=FakePortal(20, fail_every=1000)
    ):
        for _ in range(2):
            run("nightly", "landing", "lake", "flag_history", "quarantine", **options)
    landing_df, lake_df, history_df = (
        read_path(spark, str(tmp_path / name))
        for name in ("landing", "lake", "flag_history")
    )
    assert landing_df.count() == lake_df.count() >= 16 and sorted_tuples(
        lake_df, "id"
    ) == sorted_tuples(history_df, "id")


def test_strict_ingest_fails_on_duplicate_id(spark, tmp_path):
    landing_rows = pulled(
        "2024-01-01 21:00", 1, *[{"id": 1, "updated_on": "2024-01-01"}] * 2
    )
    make_df(spark, PULLS, landing_rows).write.parquet(str(tmp_path / "pulls"))
    command = [
        "ingest-lake",
        *[f"--{name}={tmp_path / name}" for name in ("pulls", "lake", "quarantine")],
    ]
    with pytest.raises(InvalidPullError, match="record 1"):
        cli.main([*command, "--strict"])
    cli.main(command)
    assert read_path(spark, str(tmp_path / "lake")).count() == 2


def test_load_creates_tables_with_declared_schema(spark, tmp_path, run):
    fields = {"id": "NUMERIC", "updated_on": "DATETIME", "floor": "INTEGER"}
    (tmp_path / "declaration").write_text(
        json.dumps([{"name": name, "type": dtype} for name, dtype in fields.items()])
    )
    for day in (1, 2):
        timestamp = f"2024-01-0{day} 21:00"
        landing_rows = pulled(
            timestamp, day, {"id": 1.5, "updated_on": timestamp, "floor": day}
        )
        make_df(spark, PULLS, landing_rows).write.parquet(
            str(tmp_path / "pulls"), mode="append"
        )
        run(
            "load-pulls",
            "pulls",
            "lake",
            "current",
            "history",
            "quarantine",
            *["declaration"] * (day == 1),
        )
    history_df = read_path(spark, str(tmp_path / "history"))
    assert history_df.columns == [
        "id",
        "is_active",
        "updated_on",
        "floor",
        "record_expr_date",
    ]
    assert sorted_tuples(history_df, "id", "floor", "is_active") == [
        (1.5, 1, False),
        (1.5, 2, True),
    ]

    run("declare", output=tmp_path / "incident.json")
    assert parse_declaration((tmp_path / "incident.json").read_text()) == INCIDENT


def test_adopted_history_table_can_be_repaired(spark, tmp_path, awkward_dir, run):
    run(
        "adopt",
        kind="history",
        dataset=dataset_path(awkward_dir, "incident_history"),
        output=tmp_path / "history",
    )
    run("repair-history", "history", "quarantine")
    run("query", "output", name="history_range_repair", data_dir=awkward_dir)
    columns = ["id", "updated_on", "record_expr_date"]
    repaired, expected = (
        sorted_tuples(read_path(spark, str(tmp_path / name)), *columns)
        for name in ("history", "output")
    )
    assert repaired == expected


def test_named_queries_read_pipeline_tables_without_modifying_them(
    spark, tmp_path, run
):
    landing_rows = pulled(
        "2024-01-01 21:00",
        1,
        *[{"id": key, "updated_on": "2024-01-01"} for key in (1, 2)],
    )
    make_df(spark, PULLS, landing_rows).write.parquet(str(tmp_path / "pulls"))
    make_df(spark, INCIDENT, []).write.parquet(
        dataset_path(str(tmp_path), "incident_current")
    )
    run("ingest-lake", "pulls", "quarantine", lake=tmp_path / "incident_lake")
    for name in (
        "lake_latest_versions",
        "warehouse_current_upsert",
        "stream_version_dedup",
    ):
        assert sorted_tuples(named_queries()[name](spark, str(tmp_path)), "id") == [
            (1,),
            (2,),
        ]
    assert [entry.name for entry in (tmp_path / "incident_lake").iterdir()] == [
        "commit=00000001"
    ]

    run("update-sketches", "summaries", lake=tmp_path / "incident_lake")
    run("screen-pulls", "pulls", "summaries", "output")
    assert sorted_tuples(
        read_path(spark, str(tmp_path / "output")), "id", "maybe_seen"
    ) == [(1, True), (2, True)]


def test_score_command_uses_model_saved_by_train_command(
    spark, tmp_path, awkward_dir, run
):
    dataset = dataset_path(awkward_dir, "flag_history")
    run("adopt", kind="flag_history", dataset=dataset, output=tmp_path / "flag_history")
    run("train-model", "flag_history", "model", outcome="arrest", at="2023-03-01")
    run("score-incidents", "flag_history", "model", "output", at="2023-03-01")
    scores = sorted_tuples(read_path(spark, str(tmp_path / "output")), "probability")
    assert scores and all(0 < probability < 1 for (probability,) in scores)


def test_missing_source_table_fails_before_any_write(tmp_path, run):
    with pytest.raises(FileNotFoundError, match="no table at"):
        run("replay-history", "lake", "history", "current")
    assert not list(tmp_path.iterdir())


def test_reads_app_token_from_environment(run):
    # The URL and token are placeholders.
    with mock.patch.dict("os.environ", PORTAL_TOKEN="made-up"), mock.patch.object(
        cli.pulling, "pull"
    ) as mock_pull:
        run(
            "pull",
            "landing",
            url="https://portal.invalid",
            at="2024-01-01T21:00",
            token_variable="PORTAL_TOKEN",
            readers=3,
        )
    portal, _, _, lookback_days, paging = mock_pull.call_args.args
    assert (portal.headers, lookback_days, paging.readers) == (
        {"X-App-Token": "made-up"},
        8,
        3,
    )


def test_help_describes_every_command_and_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    cli.main(["list-queries"])
    stdout = capsys.readouterr().out
    assert "stream-warehouse" in stdout
    assert all(
        inspect.getdoc(query) and f"{name}: " in stdout
        for name, query in named_queries().items()
    )
