"""Generate a small test dataset with a high density of edge cases.

All records, including the deliberately corrupted ones, are synthetic. Values come from small pools
so that ties, boundary values, duplicates and nulls occur in every combination. Only the table
invariants hold: keys and load times are non-null, and rows of the same version or load are exact duplicates.
"""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from afterimage.sources.catalog import DATASETS, dataset_path

NAN = float("nan")
HOT_ID = 2**40
SECOND = timedelta(seconds=1)
MICROSECOND = timedelta(microseconds=1)

# Query cutoff timestamps, plus two that fall in New York's daylight saving gaps.
_BOUNDARY_TIMES = [
    datetime(2022, 12, 31),
    datetime(2023, 2, 1),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 9, 30, 21),
    datetime(2023, 12, 31, 21),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 31, 21),
    datetime(2024, 4, 1),
]
_RECENT_BOUNDARY_TIMES = [datetime(2024, 6, day) for day in (17, 18, 19, 20, 22, 27)]
_TIME_OFFSETS = [
    timedelta(),
    SECOND,
    -SECOND,
    timedelta(minutes=30),
    timedelta(days=1),
    timedelta(days=7),
    timedelta(days=30),
]
PULL_TIMES = [datetime(2024, 6, day, 21) for day in (20, 21, 22, 30)]

_ADDRESS = {"address": "1 É ST", "city": "", "state": None, "zip": "00001"}
_NULL_ADDRESS = dict.fromkeys(_ADDRESS)
_VALUE_POOLS = {
    "case_number": [None, "", " ", "é", *[f"C{number}" for number in range(90)]],
    "block": [None, "A", "a", "É", "B", "\U0001d538", "ｚ"],
    "iucr": [None, "0110", "110"],
    "primary_type": [None, "", "THEFT", "theft", " THEFT ", "THEFT\t", "FRAUD"],
    "description": [None, "", "  ", 'say "hi",\nthen go', "NaN"],
    "location_description": [None, "", "ROAD"],
    "arrest": [None, True, True, False],
    "domestic": [None, True, False],
    "beat": [None, "1"],
    "district": [None, "1", "001", ""],
    "ward": [None, "1"],
    "community_area": [None, "7", "8"],
    "fbi_code": [None, "06"],
    "x_coordinate": [
        None,
        0,
        -5,
        500_000,
        500_999,
        500_999,
        501_000,
        501_000,
        503_000,
        590_000,
        2**62,
    ],
    "y_coordinate": [
        None,
        0,
        2_400_000,
        2_400_000,
        2_400_000,
        2_401_000,
        2_401_000,
        2_525_000,
    ],
    "year": [None, 0, 2023, 2024],
    "latitude": [None, 0.0, -0.0, NAN, 33.25],
    "longitude": [None, NAN, -41.5],
    "location": [
        None,
        {"latitude": None, "longitude": None, "human_address": None},
        {"latitude": None, "longitude": None, "human_address": _NULL_ADDRESS},
        {"latitude": NAN, "longitude": 1.5, "human_address": _ADDRESS},
    ],
}
_RAW_LOCATIONS = [
    None,
    {},
    {"latitude": "NaN", "longitude": "-1.5"},
    {"latitude": "1", "longitude": "2.25", "human_address": json.dumps(_ADDRESS)},
    {"latitude": "1", "longitude": "2", "human_address": "{}"},
]
_BAD_LOCATIONS = [
    {"latitude": "n/a"},
    {"longitude": ""},
    {"human_address": '{"zip": "0'},
    {"human_address": "[]"},
]
_BAD_INTEGERS = ["", "12.5", " 7", "+7", "7\n", "1e3", "9223372036854775808", "٣"]
_BAD_TIMES = [
    "2024-02-30T00:00:00.000",
    "2024-06-25",
    "2024-06-25T24:00:00.000",
    "2024-06-25 10:00:00.000",
    "now",
]
_BAD_RAW_VALUES = {
    "id": _BAD_INTEGERS,
    "year": _BAD_INTEGERS,
    "x_coordinate": _BAD_INTEGERS,
    "date": _BAD_TIMES,
    "updated_on": _BAD_TIMES,
    "arrest": ["unknown", "TRUE", "1", "yes", ""],
    "latitude": ["33,2417", "nan", "Infinity", "1d", ""],
    "location": _BAD_LOCATIONS,
}
_BAD_PAYLOADS = [
    None,
    "",
    "null",
    "7",
    "[]",
    '[{"id": "1"}]',
    "<html>",
    '{"id": "1"',
    '{"id": "1"} x',
    "{'id': '1'}",
    "{}{}",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    return _EdgeCaseGenerator(seed).tables()


def write_data_folder(data_dir: str, tables: dict[str, list[dict]]) -> None:
    """Write every dataset to `data_dir` as Parquet. Datasets missing from `tables` are written empty."""
    for name, schema in DATASETS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, dataset_path(data_dir, name))


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice
        self._contents: dict[int, dict] = {}

    def tables(self) -> dict[str, list[dict]]:
        lake = self._stored(900, "db_updated", self._lake_row)
        current = self._stored(90, "updated_on", self._record)
        history = self._stored(
            400, "updated_on", lambda: self._history_row(self._borrowed(current))
        )
        return {
            "incident_lake": lake,
            "incident_current": current,
            "incident_history": history,
            "flag_history": self._stored(
                300, "updated_on", lambda: self._flag_row(self._borrowed(history))
            ),
            "portal_pulls": [
                self._pulled(record_no)
                for record_no in self._random.sample(range(10_000), 700)
            ],
            "portal_snapshot": [
                {**self._wire_record(), "line_no": line_no} for line_no in range(130)
            ],
            "portal_pages": [self._response(response_no) for response_no in range(60)],
        }

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _stored(self, num_rows: int, time_column: str, make_row) -> list[dict]:
        """Generate rows such that those sharing an id and `time_column` value are exact duplicates."""
        first_by_key: dict[tuple, dict] = {}
        rows = [make_row() for _ in range(num_rows)]
        return [
            first_by_key.setdefault((row["id"], row[time_column]), row)
            for row in rows + rows[::9]
        ]

    def _borrowed(self, rows: list[dict]) -> dict:
        return self._pick(rows) if self._chance(0.3) else self._record()

    def _id(self) -> int:
        return HOT_ID if self._chance(0.3) else self._random.randrange(-2, 70)

    def _moment(self, boundaries: list[datetime]) -> datetime:
        return self._pick(boundaries) + self._pick(_TIME_OFFSETS)

    def _record(self) -> dict:
        """Generate the next version of a random incident, either unchanged or with one or two columns resampled."""
        incident_id = self._id()
        attributes = self._contents.setdefault(incident_id, {})
        changed_columns = (
            self._random.sample([*_VALUE_POOLS, "date"], self._pick([0, 0, 1, 2]))
            if attributes
            else [*_VALUE_POOLS, "date"]
        )
        for name in changed_columns:
            attributes[name] = self._pick(
                _VALUE_POOLS.get(name)
                or [None, *[self._moment(_BOUNDARY_TIMES[1:4])] * 9]
            )
        updated_on = (
            None
            if self._chance(0.06)
            else self._moment(_BOUNDARY_TIMES + _RECENT_BOUNDARY_TIMES[:3])
        )
        return {**attributes, "id": incident_id, "updated_on": updated_on}

    def _lake_row(self) -> dict:
        row = self._record()
        delay = timedelta(days=self._pick([-1, 0, 0, 1, 3, 4, 9, 40]))
        delay += self._pick([-MICROSECOND, timedelta(), MICROSECOND])
        return {
            **row,
            "db_updated": (row["updated_on"] or self._moment(_BOUNDARY_TIMES)) + delay,
        }

    def _history_row(self, record: dict) -> dict:
        expiry = self._pick(
            [None, datetime(2099, 12, 31), *[self._moment(_BOUNDARY_TIMES)] * 12]
        )
        return {
            **record,
            "is_active": self._pick([None, True, True, False]),
            "record_expr_date": expiry,
        }

    def _flag_row(self, record: dict) -> dict:
        updated_on = record["updated_on"] or self._moment(_BOUNDARY_TIMES)
        coordinates = [
            None,
            NAN,
            0.0,
            12.9,
            -12.9,
            2.0**63,
            -(2.0**63),
            1e30,
            float("inf"),
        ]
        locations = [
            None,
            "NaN",
            "{",
            "[1]",
            *map(json.dumps, _RAW_LOCATIONS + _BAD_LOCATIONS),
        ]
        return {
            **record,
            "updated_on": updated_on,
            "x_coordinate": self._pick(coordinates),
            "y_coordinate": self._pick(coordinates),
            "location": self._pick(locations),
            "arrest_date": self._pick([None, None, updated_on.date()]),
            "is_active": self._pick([None, True, False, False]),
        }

    def _wire_record(self) -> dict:
        record = {
            name: _to_raw_text(value)
            for name, value in self._record().items()
            if name != "location"
        }
        record["updated_on"] = _to_raw_text(self._moment(_RECENT_BOUNDARY_TIMES))
        record["location"] = self._pick(_RAW_LOCATIONS)
        for name, values in _BAD_RAW_VALUES.items():
            if self._chance(0.04):
                record[name] = self._pick([None, None, *values])
        return record

    def _wire_object(self) -> dict:
        """Generate a raw record with shuffled keys that may have missing keys, unquoted scalars or unknown keys."""
        record = self._wire_record()
        for name in ("id", "arrest", "year", "longitude"):
            if record[name] in ("true", "false", "7", "2023", "-41.5") and self._chance(
                0.5
            ):
                record[name] = json.loads(record[name])
        if self._chance(0.03):
            record["location"] = self._pick([5, [1], True])
        if self._chance(0.05):
            record[self._pick(["ID", "extra"])] = self._pick([None, {"a": 1}, "9"])
        entries = [
            entry
            for entry in record.items()
            if entry[1] is not None or self._chance(0.3)
        ]
        return dict(self._random.sample(entries, len(entries)))

    def _pulled(self, record_no: int) -> dict:
        if self._chance(0.06):
            # The last pull time listed here gets only malformed payloads.
            pulled_at = self._pick([*PULL_TIMES, datetime(2024, 6, 25, 21)])
            return {
                "record_no": record_no,
                "pulled_at": pulled_at,
                "payload": self._pick(_BAD_PAYLOADS),
            }
        payload = json.dumps(self._wire_object(), ensure_ascii=self._chance(0.5))
        return {
            "record_no": record_no,
            "pulled_at": self._pick(PULL_TIMES),
            "payload": self._pick(["", " \n"]) + payload,
        }

    def _response(self, response_no: int) -> dict:
        items = [
            self._pick([None, 5, []]) if self._chance(0.1) else self._wire_object()
            for _ in range(6)
        ]
        body = json.dumps(items)
        return {
            "response_no": response_no,
            "page_no": self._random.randrange(30),
            "fetched_at": PULL_TIMES[-1],
            "http_status": self._pick([200, 200, 200, 503, None]),
            "body": self._pick(
                [body] * 6
                + [body[:-1], body + "]", "[]", "", None, json.dumps(items[0])]
            ),
        }


def _to_raw_text(value: object) -> str | None:
    if isinstance(value, datetime):
        return value.isoformat(timespec="milliseconds")
    return value if value is None or isinstance(value, str) else json.dumps(value)
