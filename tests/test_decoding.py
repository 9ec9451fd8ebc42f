"""Test wire format parsing, schema declarations, defaults and schema enforcement. Malformed values are synthetic."""

import json
import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from afterimage.functions.compare import differing_fields, fingerprint
from afterimage.functions.times import (
    epoch_micros,
    lookback_start,
    text_to_the_second,
    truncate_to_second,
)
from afterimage.functions.wire import parse_scalar
from afterimage.operators import normalize
from afterimage.operators.conform import SchemaMismatchError, conform, project
from afterimage.operators.decode import (
    decode_json,
    explode_errors,
    fail_on_errors,
    is_valid,
    required_paths,
)
from afterimage.schemas import (
    BOOLEAN,
    DOUBLE,
    FLAG_RECORD,
    INCIDENT,
    LONG,
    PAGES,
    JSON_STRING_FIELDS,
    TEXT,
    TIME,
    struct,
)
from afterimage.sources.declarations import parse_declaration
from afterimage.sources.pages import extract_page_records
from tests.support import ts, make_df, get_physical_plan, settings, sorted_tuples

SCHEMA_JSON = json.dumps(
    [
        {"name": "key", "type": "NUMERIC", "mode": "REQUIRED"},
        {"name": "seen", "type": "DATETIME"},
        {
            "name": "place",
            "type": "RECORD",
            "fields": [{"name": "height", "type": "FLOAT", "mode": "REQUIRED"}],
        },
    ]
)


def make_payloads(spark, *payloads):
    return make_df(spark, "no int, payload string", list(enumerate(payloads)))


def parse_page(spark, body):
    return extract_page_records(
        make_df(spark, PAGES, [(1, 1, ts("2024-06-30"), 200, body)]),
        date(2024, 6, 30),
        1,
    )


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            DecimalType(5, 2),
            {"12.5000": Decimal("12.5"), "-0": 0, "1e2": 100},
            ["0.001", "1.005", "1000", "NaN"],
        ),
        (
            LONG,
            {"-7": -7, "007": 7, str(2**63 - 1): 2**63 - 1},
            ["", "1.5", "+1", " 1", "1\n", "1e3", str(2**63)],
        ),
        (
            DOUBLE,
            {"-41.5": -41.5, "3": 3.0, "1.0E-5": 1e-5},
            ["", "33,24", "nan", "Infinity", "1f", "west"],
        ),
        (
            BOOLEAN,
            {"true": True, "false": False},
            ["", "TRUE", "yes", "1", "truefalse"],
        ),
        (
            TIME,
            {"2024-02-29T02:30:00.250": ts("2024-02-29 02:30:00.250")},
            [
                "2024",
                "2023-02-29T00:00:00.000",
                "2024-01-01 00:00:00.000",
                "2024-01-01T00:00:00.000Z",
            ],
        ),
    ],
    ids=lambda value: value.simpleString() if hasattr(value, "simpleString") else "",
)
def test_parse_scalar_accepts_only_wire_format(spark, kind, readable, unreadable):
    payloads_df = make_payloads(spark, *readable, *unreadable)
    actual = dict(
        payloads_df.select("payload", parse_scalar(F.col("payload"), kind)).collect()
    )
    assert actual == {**readable, **dict.fromkeys(unreadable)}


def test_malformed_or_non_object_payload_reports_single_error(spark):
    invalid = [
        None,
        "",
        "null",
        "1",
        "[{}]",
        '{"id": "1"',
        '{"id": "1"}]',
        '{"id": "1"},{}',
        "{} {}",
        "{'id': '1'}",
    ]
    invalid += [
        '{"id": "1"},null] junk',
        '{"id": "1"},{"id": 2}] junk',
        '{"id": 01}',
        '{"id": "1", 2: 3}',
    ]
    decoded_df = decode_json(
        make_payloads(spark, *invalid), "payload", INCIDENT, ["id"]
    )
    assert sorted_tuples(decoded_df.select("no", explode_errors())) == [
        (i, "payload", "not_object") for i in range(len(invalid))
    ]


def test_accepts_quoted_and_unquoted_scalars(spark):
    payloads = [
        '{"id": 7, "arrest": false, "latitude": NaN, "ward": 4}',
        '{"id": "7", "arrest": "false", "latitude": "NaN"}',
    ]
    unquoted, quoted = (
        decode_json(make_payloads(spark, *payloads), "payload", INCIDENT)
        .orderBy("no")
        .collect()
    )
    for row in (unquoted, quoted):
        assert (row.id, row.arrest, row.faults) == (7, False, "") and math.isnan(
            row.latitude
        )
    assert (unquoted.ward, quoted.ward) == ("4", None)


@pytest.mark.parametrize(
    "token",
    ["-87.60", "1e3", "0.00012", "1.50", "NaN", "-0", "123456789012345678901234567890"],
)
def test_preserves_unquoted_numbers_verbatim(spark, token):
    note = 'a "quoted": 1.0, and [2.0] \\'
    payload = (
        f'{{"description": {json.dumps(note * 2000)}, "ward" : {token} , "location": {{"latitude":{token}}}, '
        '"updated_on": "2024-06-30T00:00:00.000"}'
    )
    row = decode_json(make_payloads(spark, payload), "payload", FLAG_RECORD).first()
    assert (row.description, row.ward, row.location) == (
        note * 2000,
        token,
        f'{{"latitude":{token}}}',
    )
    assert sorted_tuples(
        parse_page(spark, f"[{payload}]"), "ward", "location.latitude"
    ) == [(token, token)]


def test_page_parsing_skips_non_object_elements(spark):
    record = {
        "id": "1",
        "updated_on": "2024-06-30T00:00:00.000",
        "block": "[1]",
        "ward": '{"a": 1}',
    }
    body = json.dumps([json.dumps(record), 1.5, [record], record])
    assert sorted_tuples(parse_page(spark, body), "position", "block", "ward") == [
        (3, "[1]", '{"a": 1}')
    ]


def test_nested_records_must_match_wire_format(spark):
    locations = [{"human_address": "{}"}, "{}", {"human_address": {}}]
    payloads = [
        *[json.dumps({"location": location}) for location in locations],
        r'{"location": "\u007b}"}',
    ]
    decoded_df = decode_json(
        make_payloads(spark, *payloads),
        "payload",
        INCIDENT,
        sent_as_text=JSON_STRING_FIELDS,
    )
    expected_errors = [
        "",
        "location: unreadable",
        "location.human_address: unreadable",
        "location: unreadable",
    ]
    assert sorted_tuples(decoded_df, "no", "faults") == list(enumerate(expected_errors))


def test_decode_errors_depend_on_target_schema(spark):
    location = {"latitude": "n/a", "human_address": "{bad", "floor": None}
    df = make_payloads(
        spark,
        json.dumps(
            {"x_coordinate": "12.5", "year": "x", "location": location, "extra": []}
        ),
    )
    assert {
        row.field
        for row in decode_json(df, "payload", INCIDENT, ["id"])
        .select(explode_errors())
        .collect()
    } == {
        "id",
        "x_coordinate",
        "year",
        "location.latitude",
        "location.human_address",
    }
    flag_record = decode_json(df, "payload", FLAG_RECORD).first()
    assert (flag_record.x_coordinate, flag_record.faults) == (12.5, "year: unreadable")
    assert json.loads(flag_record.location) == location


def test_schema_declaration_defines_types_and_required_fields(spark):
    schema = parse_declaration(SCHEMA_JSON)
    assert schema["key"].dataType == DecimalType(38, 9)
    assert parse_declaration(SCHEMA_JSON, numeric=LONG)["key"].dataType == LONG
    payloads_df = make_payloads(
        spark, '{"key": "1.25"}', '{"place": {}}', '{"key": "1", "place": 3}'
    )
    decoded_df = decode_json(
        payloads_df, "payload", schema, set(required_paths(schema))
    )
    assert sorted_tuples(decoded_df, "no", "key", "faults") == [
        (0, Decimal("1.25"), ""),
        (1, None, "key: missing, place.height: missing"),
        (2, Decimal(1), "place: unreadable"),
    ]


@pytest.mark.parametrize(
    "field",
    [
        {"name": "a", "type": "BLOB"},
        {"name": "a", "type": "STRING", "mode": "SOMETIMES"},
    ],
)
def test_rejects_unknown_types_and_modes(field):
    with pytest.raises(ValueError, match="field a has the unknown"):
        parse_declaration(json.dumps([field]))


def test_fail_on_errors_raises_for_invalid_records(spark):
    assert (
        fail_on_errors(
            decode_json(make_payloads(spark, '{"id": "1"}'), "payload", INCIDENT)
        ).count()
        == 1
    )
    with pytest.raises(SparkRuntimeException, match="id: unreadable"):
        fail_on_errors(
            decode_json(make_payloads(spark, '{"id": "1.5"}'), "payload", INCIDENT)
        ).count()


def test_filters_do_not_reparse_json(spark):
    decoded_df = decode_json(
        spark.range(3).select(F.col("id").cast("string").alias("payload")),
        "payload",
        INCIDENT,
    )
    nesting_levels = 3
    assert (
        get_physical_plan(decoded_df.filter(is_valid() & (F.col("id") > 0))).count(
            "from_json("
        )
        == nesting_levels
    )


def test_defaults_fill_only_null_values(spark):
    df = make_df(
        spark,
        "no int, height double, place struct<name: string>",
        [(0, None, None), (1, math.nan, {"name": "a"})],
    )
    filled, unchanged = normalize.default_struct(
        normalize.fill_defaults(df, {"height": 0.0}), "place"
    ).collect()
    assert (filled.height, filled.place) == (0.0, (None,))
    assert math.isnan(unchanged.height) and unchanged.place == ("a",)
    assert sorted_tuples(normalize.encode_json(normalize.nan_to_null(df), "place")) == [
        (0, None, None),
        (1, None, '{"name":"a"}'),
    ]


def test_load_timestamp_is_constant_across_partitions_and_actions(spark):
    df = normalize.stamp_load_time(spark.range(100, numPartitions=4), "loaded")
    assert len(set(sorted_tuples(df, "loaded") + sorted_tuples(df, "loaded"))) == 1


def test_conform_matches_nested_fields_by_name(spark):
    source_df = make_df(
        spark,
        "extra int, place struct<b: string, a: int>, key string",
        [(0, {"b": "x", "a": 1}, "5"), (0, None, "6")],
    )
    target_schema = struct(("key",), key=LONG, place=struct(a=DOUBLE, b=TEXT))
    assert sorted_tuples(conform(source_df, target_schema)) == [
        (5, (1.0, "x")),
        (6, None),
    ]
    with pytest.raises(SchemaMismatchError, match=r"lacks place\.c"):
        conform(source_df, struct(place=struct(c=LONG)))
    with pytest.raises(SchemaMismatchError, match="lacks other"):
        project(source_df, ["key", "other"])


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("kind", "value"), [("long", None), ("string", "x"), ("double", 1.5)]
)
def test_conform_fails_on_schema_violation(spark, ansi, kind, value):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        SparkRuntimeException, match="key"
    ):
        conform(
            make_df(spark, f"key {kind}", [(value,)]), struct(("key",), key=LONG)
        ).collect()


def test_time_functions_ignore_dst_and_handle_pre_epoch_timestamps(spark):
    df = make_df(
        spark,
        "t timestamp_ntz",
        [(ts("1969-12-31 23:59:59.25"),), (ts("2024-03-10 02:30:01.5"),)],
    )
    ts_col = F.col("t")
    assert sorted_tuples(
        df.select(
            epoch_micros(ts_col),
            text_to_the_second(ts_col),
            truncate_to_second(ts_col),
            lookback_start(ts_col, 2),
        )
    ) == [
        (-750_000, "1969-12-31 23:59:59", ts("1969-12-31 23:59:59"), ts("1969-12-29")),
        (
            1_710_037_801_500_000,
            "2024-03-10 02:30:01",
            ts("2024-03-10 02:30:01"),
            ts("2024-03-08"),
        ),
    ]
    with pytest.raises(ValueError, match="negative"):
        lookback_start(date(2024, 1, 1), -1)


def test_comparisons_distinguish_nulls_and_treat_nans_as_equal(spark):
    struct_values = [None, {"c": None}, {"c": "x"}]
    df = make_df(
        spark,
        "a string, b string, s struct<c: string>",
        [
            (a, b, s)
            for a in (None, "x", "")
            for b in (None, "x")
            for s in struct_values
        ],
    )
    assert df.select(fingerprint(df.schema)).distinct().count() == 18
    struct_type = "struct<z: double, n: string, a: string>"
    pair_df = make_df(
        spark,
        f"l {struct_type}, r {struct_type}",
        [({"z": math.nan, "a": "x"}, {"z": math.nan, "n": "", "a": "X"})],
    )
    assert pair_df.select(differing_fields("l", "r", "zna")).first()[0] == ["a", "n"]
