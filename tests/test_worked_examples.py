"""Test every exact audit and report query on small inputs against hand-computed results."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime
from typing import NamedTuple

import pytest

from afterimage.audits import queries as audits
from afterimage.queries import discover_queries
from afterimage.reports import queries as reports
from tests.awkward_data import write_data_folder
from tests.support import ts, pulled, sorted_tuples
from tests.test_named_queries import APPROXIMATE_QUERIES

QUERIES = discover_queries(audits) | discover_queries(reports)
OPEN_END = ts("2099-12-31")


class Example(NamedTuple):
    """Input tables and expected sorted rows, after filtering by `where` and selecting `columns` (all by default)."""

    tables: dict[str, list[dict]]
    expected: list[tuple]
    columns: str = ""
    where: str = "true"


def jan(day: int, time_of_day: str = "00:00") -> datetime:
    return ts(f"2023-01-{day:02d} {time_of_day}")


def day(day_num: int) -> date:
    return jan(day_num).date()


def make_row(key: int, updated_on: datetime | None, **values: object) -> dict:
    return {"id": key, "updated_on": updated_on, **values}


def lake(*rows: dict) -> dict[str, list[dict]]:
    """Build the lake input table, defaulting each row's `db_updated` to its `updated_on`."""
    return {"incident_lake": [{"db_updated": row["updated_on"], **row} for row in rows]}


def history(*rows: dict) -> dict[str, list[dict]]:
    return {"incident_history": list(rows)}


def make_flag_history(*rows: dict) -> dict[str, list[dict]]:
    return {"flag_history": list(rows)}


def current(*rows: dict) -> dict[str, list[dict]]:
    return {"incident_current": list(rows)}


def make_portal_snapshot(*versions: tuple[str, str]) -> dict[str, list[dict]]:
    records = [
        {"id": key, "updated_on": f"{update_date}T00:00:00.000"}
        for key, update_date in versions
    ]
    return {
        "portal_snapshot": [
            {"line_no": line_no, **record} for line_no, record in enumerate(records)
        ]
    }


# Two synthetic pulls; the malformed payload and invalid values are intentional.
NIGHT = jan(10, "21:00")
NEXT_NIGHT = jan(11, "21:00")
PULLS = {
    "portal_pulls": pulled(
        "2023-01-10 21:00",
        1,
        {"id": "1", "updated_on": "2023-01-09", "ward": None},
        {"id": "2", "updated_on": "2023-01-08", "ward": "4"},
        {"id": "3", "updated_on": "2023-01-07 23:59:59"},
        {"id": "4", "updated_on": "2023-01-10"},
        '{"id": "5',
    )
    + pulled(
        "2023-01-11 21:00",
        6,
        {"id": "1", "updated_on": "2023-01-09"},
        {"id": "4", "updated_on": "2023-01-11"},
        {"updated_on": "2023-01-11", "location": {"latitude": "n/a"}},
    )
}
EXISTING_FLAG_HISTORY = make_flag_history(
    make_row(1, jan(1), is_active=True),
    make_row(2, jan(8), is_active=True),
    make_row(4, jan(1), is_active=False),
)

EXAMPLES = {
    "pull_key_profile": Example(
        PULLS,
        [(NIGHT, "ward", 4, 2, 1, True), (NEXT_NIGHT, "ward", 3, 0, 0, True)],
        where="field = 'ward'",
    ),
    "pull_validation": Example(
        PULLS,
        [
            (5, NIGHT, "payload", "not_object"),
            (8, NEXT_NIGHT, "id", "missing"),
            (8, NEXT_NIGHT, "location.latitude", "unreadable"),
        ],
    ),
    "pull_change_classes": Example(
        PULLS | EXISTING_FLAG_HISTORY,
        list(
            enumerate(
                [
                    "changed",
                    "ignored",
                    "outside",
                    "new",
                    "rejected",
                    "changed",
                    "new",
                    "rejected",
                ],
                1,
            )
        ),
        "record_no change_class",
    ),
    "refresh_counts": Example(
        PULLS | EXISTING_FLAG_HISTORY,
        [(NIGHT, 5, 3, 2, 1, 2), (NEXT_NIGHT, 3, 2, 3, 1, 1)],
    ),
    "pull_outage_gaps": Example(
        PULLS
        | lake(make_row(9, jan(1, "21:00")))
        | make_portal_snapshot(("7", "2023-01-03"), ("8", "2023-01-08")),
        [(jan(1, "21:00"), jan(7), 9, 1, 1)],
    ),
    "lake_latest_versions": Example(
        lake(
            make_row(1, jan(2), ward="a"),
            make_row(1, jan(2), ward="b", db_updated=jan(3)),
            make_row(1, jan(1), ward="late", db_updated=jan(9)),
            make_row(2, None, db_updated=jan(1)),
        ),
        [(1, "b", 2, 3), (2, None, 0, 1)],
        "id ward versions lake_rows",
    ),
    "lake_version_conflicts": Example(
        lake(
            *[make_row(1, jan(1), ward="a", beat="1")] * 2,
            make_row(1, jan(1), ward="A", db_updated=jan(2)),
            *[
                make_row(2, jan(1), latitude=float("nan"), db_updated=jan(load_day))
                for load_day in (1, 2)
            ],
        ),
        [(1, jan(1), 2, 3, ["beat", "ward"], jan(1), jan(2))],
    ),
    "lake_load_audit": Example(
        lake(
            *[make_row(1, jan(2))] * 2,
            make_row(0, jan(2)),
            make_row(1, jan(1), db_updated=jan(4)),
            make_row(1, jan(2), db_updated=jan(4, "01:00")),
        ),
        [
            (day(2), 3, 1, 1, 1, 1, 0),
            (day(3), 0, 0, 0, 0, 0, 0),
            (day(4), 2, 0, 0, 1, 1, 1),
        ],
    ),
    "lake_column_profile": Example(
        lake(
            make_row(1, jan(1), ward="  ", year=0),
            make_row(2, jan(1), ward="4", year=0),
            make_row(3, jan(1), ward="\t"),
        ),
        [(day(1), "ward", 3, 0, 1, 3), (day(1), "year", 3, 1, 2, 1)],
        where="column_name in ('ward', 'year')",
    ),
    "lookback_coverage": Example(
        lake(
            make_row(1, jan(1)),
            make_row(1, jan(1), db_updated=jan(2)),
            make_row(1, jan(3, "23:00"), db_updated=jan(5)),
        ),
        [(0, 1, 1, 1, 1), (1, 2, 1, 1, 1), (2, 3, 2, 0, 0)],
        where="lookback_days <= 2",
    ),
    "daily_revision_activity": Example(
        lake(
            make_row(1, jan(1)),
            make_row(1, jan(2)),
            make_row(1, jan(2, "05:00"), ward="4"),
            make_row(2, jan(2, "05:00")),
        ),
        [(day(1), 1, 0, 0, 1, jan(1), 1), (day(2), 1, 1, 1, 2, jan(2, "05:00"), 2)],
    ),
    "warehouse_change_feed": Example(
        lake(
            make_row(1, jan(2), ward="4"),
            make_row(2, jan(2)),
            make_row(3, jan(1), ward="4"),
            make_row(4, jan(1)),
        )
        | current(*[make_row(key, jan(1)) for key in (1, 2, 3)]),
        [
            (1, "update", jan(1), jan(2), ["ward"]),
            (2, "update", jan(1), jan(2), []),
            (4, "insert", None, jan(1), None),
        ],
    ),
    "lake_unrecorded_versions": Example(
        lake(
            *[make_row(1, jan(update_day)) for update_day in (1, 2, 3)],
            make_row(2, jan(1)),
        )
        | history(make_row(1, jan(2)), make_row(2, None)),
        [
            (1, jan(1), jan(1), "skipped"),
            (1, jan(3), jan(3), "pending"),
            (2, jan(1), jan(1), "unknown_id"),
        ],
    ),
    "history_integrity_audit": Example(
        history(
            make_row(1, jan(1), is_active=False, record_expr_date=jan(1, "23:59:59")),
            make_row(1, jan(2), is_active=True, record_expr_date=OPEN_END),
            *[make_row(2, jan(1), is_active=True, record_expr_date=jan(2))] * 2,
            make_row(2, jan(2), is_active=False, record_expr_date=jan(1)),
            make_row(2, jan(3), is_active=True),
            make_row(2, None),
        ),
        [(2, 3, 2, 1, 1, 2, 1, 1)],
    ),
    "warehouse_reconciliation": Example(
        current(*[make_row(key, jan(2)) for key in (1, 2, 3, 4, 5)])
        | history(
            *[
                make_row(key, jan(update_day), is_active=True)
                for key, update_day in [(1, 2), (2, 1), (3, 3), (6, 1)]
            ],
            make_row(4, jan(2), is_active=True, ward=""),
            make_row(5, jan(2), is_active=False),
        ),
        list(
            enumerate(
                [
                    "history_behind",
                    "history_ahead",
                    "content_differs",
                    "current_only",
                    "history_only",
                ],
                2,
            )
        ),
        "id status",
    ),
    "portal_reconciliation": Example(
        make_portal_snapshot(
            ("1", "2023-01-02"),
            ("2", "2024-06-27"),
            ("3", "2023-01-01"),
            ("5", "2024-06-26"),
        )
        | lake(*[make_row(key, jan(2)) for key in (1, 2, 3, 4)]),
        [
            (2, "outdated", True),
            (3, "ahead", False),
            (4, "withdrawn", False),
            (5, "missing", False),
        ],
        "id status recoverable",
    ),
    "histories_cross_check": Example(
        make_flag_history(
            make_row(1, jan(1), ward="a", latitude=1.0),
            make_row(2, jan(2)),
            make_row(2, jan(9)),
        )
        | history(make_row(1, jan(1), ward="b", latitude=2.0), make_row(3, jan(3))),
        [
            (1, jan(1), "content_differs", ["ward"]),
            (2, jan(2), "flag_only", None),
            (3, jan(3), "interval_only", None),
        ],
    ),
    "history_as_of_snapshot": Example(
        history(
            make_row(1, jan(1), record_expr_date=OPEN_END),
            make_row(1, jan(2), record_expr_date=ts("2023-12-31 21:00")),
            make_row(2, jan(1)),
            make_row(2, jan(2), record_expr_date=ts("2023-12-31 20:59:59")),
            make_row(3, ts("2023-12-31 21:00:01")),
        ),
        [(1, jan(2)), (2, jan(1))],
        "id updated_on",
    ),
    "history_as_of_join": Example(
        lake(*[make_row(1, jan(load_day)) for load_day in (1, 2, 4, 6, 9)])
        | history(
            make_row(1, jan(2), record_expr_date=jan(8)),
            make_row(1, jan(3), record_expr_date=jan(4)),
        ),
        [
            (jan(1), None),
            (jan(2), jan(2)),
            (jan(4), jan(3)),
            (jan(6), jan(2)),
            (jan(9), None),
        ],
        "db_updated valid_updated_on",
    ),
    "history_field_changes": Example(
        history(
            make_row(1, jan(1), arrest=False),
            *[
                make_row(1, jan(n), arrest=True, date=jan(1), latitude=n)
                for n in (2, 3)
            ],
        ),
        [
            (1, jan(2), "arrest", jan(1), "false", "true"),
            (1, jan(2), "date", jan(1), None, "2023-01-01 00:00:00"),
        ],
    ),
    "history_snapshot_diff": Example(
        history(
            *[make_row(key, jan(1), ward="a") for key in (1, 2)],
            *[make_row(key, ts("2023-11-01"), ward="b") for key in (1, 2, 3)],
            make_row(2, ts("2023-12-01"), ward="a"),
        ),
        [
            (1, "revised", jan(1), ts("2023-11-01"), ["ward"]),
            (3, "added", None, ts("2023-11-01"), None),
        ],
    ),
    "monthly_count_restatement": Example(
        history(
            make_row(1, jan(5), date=jan(1)),
            make_row(1, ts("2023-02-01"), date=ts("2022-12-31"), arrest=True),
        ),
        [
            (date(2023, 2, 1), day(1), 1, 0, None, None),
            (date(2023, 3, 1), date(2022, 12, 1), 1, 1, None, None),
            (date(2023, 3, 1), day(1), 0, 0, -1, 0),
        ],
        where="report_date < '2023-04-01'",
    ),
    "reclassification_matrix": Example(
        history(
            *[make_row(key, jan(1), primary_type=" theft") for key in (1, 2, 3, 4)],
            *[make_row(key, jan(2), primary_type="FRAUD") for key in (1, 2)],
            make_row(2, jan(3), primary_type="THEFT "),
        ),
        [("THEFT", "FRAUD", 1, 0.25), ("THEFT", "THEFT", 3, 0.75)],
    ),
    "reporting_delay_triangle": Example(
        history(
            *[
                make_row(key, jan(update_day), date=jan(2, "23:00"))
                for key, update_day in enumerate([1, 8, 9, 15, 30], 1)
            ]
        ),
        [(day(1), 0, 1, 1, 0.25), (day(1), 1, 2, 3, 0.75), (day(1), 4, 1, 4, 1.0)],
    ),
    "daily_new_arrests": Example(
        make_flag_history(
            make_row(1, jan(1), arrest=True, arrest_date=day(1)),
            *[make_row(key, jan(3), arrest=True, arrest_date=day(3)) for key in (1, 2)],
            make_row(2, jan(4), arrest=False),
        ),
        [(day(1), None, 1, 1, 1), (day(3), None, 2, 1, 1)],
    ),
    "arrest_spells": Example(
        lake(
            *[
                make_row(1, jan(n), arrest=arrest)
                for n, arrest in enumerate([False, True, True, None, True], 1)
            ]
        ),
        [(1, 1, jan(2), jan(4), 2), (1, 2, jan(5), None, 1)],
    ),
    "time_to_arrest": Example(
        make_flag_history(
            *[
                make_row(
                    n,
                    jan(20),
                    date=jan(2, "23:00"),
                    arrest_date=day(n),
                    primary_type="a",
                )
                for n in (1, 2, 3, 4, 11)
            ]
        ),
        [("A", 5, 4, 3.0, 1, 9)],
    ),
    "arrest_survival_curve": Example(
        make_flag_history(
            make_row(1, jan(9), date=jan(1), arrest_date=day(2)),
            make_row(2, jan(9), date=ts("2024-06-17")),
            make_row(3, jan(9), date=jan(1), arrest_date=day(4)),
            make_row(4, jan(9), date=jan(1), arrest_date=date(2024, 6, 20)),
        ),
        [(None, 1, 4, 1, 0.75), (None, 3, 2, 1, 0.375)],
    ),
    "open_case_backlog": Example(
        history(
            make_row(1, jan(2, "23:59"), district="a"),
            make_row(1, jan(3), district="b", arrest=True),
        ),
        [
            (day(2), "a", 1, 1),
            (day(2), "b", 0, 0),
            (day(3), "a", 0, 0),
            (day(3), "b", 1, 0),
        ],
        where="day between '2023-01-02' and '2023-01-03'",
    ),
    "arrest_rate_rollup": Example(
        current(
            make_row(1, jan(1), year=2023, primary_type="a", domestic=True),
            make_row(2, jan(1), year=2000),
            make_row(2, jan(2), year=2023, primary_type="A ", arrest=True),
        ),
        [
            (0, None, None, None, 2, 1, 1, 0.5),
            (1, 2023, None, None, 2, 1, 1, 0.5),
            (2, 2023, None, None, 2, 1, 1, 0.5),
            (3, 2023, None, "A", 2, 1, 1, 0.5),
        ],
    ),
    "district_daily_trend": Example(
        lake(
            *[
                make_row(key, jan(9), district="a", date=ts(occurred_at))
                for key, occurred_at in enumerate(
                    ["2022-01-03", "2022-12-26", "2023-01-01 23:00"], 1
                )
            ]
        ),
        [("a", day(1), 1, 2, 2, 0), ("a", day(2), 0, 1, 2, 1)],
        where="day <= '2023-01-02'",
    ),
    "top_blocks_per_district": Example(
        lake(
            *[
                make_row(n, jan(1), year=1, district="d", block=block, arrest=n == 1)
                for n, block in enumerate("ccaB", 1)
            ]
        ),
        [
            (1, "d", 1, "c", 2, 1, 0.5),
            (1, "d", 2, "B", 1, 0, 0.25),
            (1, "d", 3, "a", 1, 0, 0.25),
        ],
    ),
    "block_repeat_incidents": Example(
        lake(
            *[
                make_row(key, jan(30), block="b", date=jan(incident_day))
                for key, incident_day in enumerate([1, 8, 8, 16], 1)
            ]
        ),
        [(1, 0, 0, None), (2, 1, 1, jan(1)), (3, 1, 1, jan(1)), (4, 0, 3, jan(8))],
        "id prior_7_days prior_30_days previous_date",
    ),
    "geocode_moves": Example(
        lake(
            make_row(1, jan(1), x_coordinate=10, y_coordinate=10, district="a"),
            make_row(1, jan(2), x_coordinate=0, y_coordinate=0),
            *[
                make_row(
                    1, jan(update_day), x_coordinate=13, y_coordinate=14, district="b"
                )
                for update_day in (3, 4)
            ],
        ),
        [(1, jan(3), jan(1), 5.0, "a", "b")],
    ),
    "hotspot_clusters": Example(
        lake(
            *[
                make_row(
                    key,
                    jan(1),
                    x_coordinate=1000 * cell + 999,
                    y_coordinate=1000 * cell,
                )
                for key, cell in enumerate([1, 2, 9] * 4 + [3, 4, 5, 6, 7, 8], 1)
            ]
        ),
        [(1, 1, 4, 1, 1, 2, 8), (2, 2, 4, 1, 1, 2, 8), (9, 9, 4, 9, 9, 1, 4)],
    ),
    "linked_case_groups": Example(
        lake(
            *[
                make_row(key, jan(1), case_number=case)
                for key, case in enumerate(["x", "x", "y", "", ""], 1)
            ],
            make_row(2, None, case_number="y", db_updated=jan(2)),
        ),
        [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (4, 4, 1, 0), (5, 5, 1, 0)],
    ),
    "case_renumbering_chains": Example(
        lake(
            *[
                make_row(key, jan(update_day), case_number=case)
                for key, cases in enumerate(["ab", "bc", "xyx"], 1)
                for update_day, case in enumerate(cases, 1)
            ]
        ),
        [
            ("a", "b", "c", 2),
            ("b", "c", "c", 1),
            ("x", "y", None, None),
            ("y", "x", None, None),
        ],
    ),
    "duplicate_report_groups": Example(
        lake(
            *[
                make_row(
                    key,
                    jan(2),
                    block="b",
                    iucr="1",
                    date=jan(1, time_of_day),
                    case_number="xy"[key % 2],
                )
                for key, time_of_day in enumerate(
                    ["00:00", "00:30", "01:00", "01:30:01"], 1
                )
            ]
        ),
        [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2)],
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected examples concurrently and yield their futures, keyed by query name."""

    def run_example(name: str, data_dir: str) -> list[tuple]:
        example = EXAMPLES[name]
        write_data_folder(data_dir, example.tables)
        return sorted_tuples(
            QUERIES[name](spark, data_dir).filter(example.where),
            *example.columns.split(),
        )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(run_example, name, str(tmp_path_factory.mktemp(name)))
            for name in names
        }


def test_every_exact_audit_and_report_has_an_example():
    assert EXAMPLES.keys() == QUERIES.keys() - APPROXIMATE_QUERIES


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_result(outcomes, name):
    actual = [
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in outcomes[name].result()
    ]
    assert actual == EXAMPLES[name].expected
