"""Shared fragments of the DuckDB reference SQL that defines each named query's expected result.

The statements live next to their queries, in each package's `sql` module. They are written for
clarity rather than scale, and the tests compare every query with its reference statement.
"""

from collections.abc import Iterable, Mapping

from afterimage.schemas import BUSINESS_COLUMNS, CONTENT_COLUMNS

BUSINESS_COLUMNS_SQL = ", ".join(BUSINESS_COLUMNS)
CONTENT_COLUMNS_SQL = ", ".join(CONTENT_COLUMNS)
HISTORY_COLUMNS_SQL = (
    f"id, is_active, {', '.join(BUSINESS_COLUMNS[1:])}, record_expr_date"
)
SCALAR_COLUMNS = BUSINESS_COLUMNS[:-1]
OPEN_END = "TIMESTAMP '2099-12-31 00:00:00'"
OFFENCE_CLASS = "upper(trim(primary_type, ' '))"

LAKE_TYPES = {
    "id": "BIGINT",
    "date": "TIMESTAMP",
    "arrest": "BOOLEAN",
    "domestic": "BOOLEAN",
    "x_coordinate": "BIGINT",
    "y_coordinate": "BIGINT",
    "year": "BIGINT",
    "updated_on": "TIMESTAMP",
    "latitude": "DOUBLE",
    "longitude": "DOUBLE",
}
FLAG_TYPES = {**LAKE_TYPES, "x_coordinate": "DOUBLE", "y_coordinate": "DOUBLE"}

DECIMAL = "DECIMAL(38, 9)"

_TYPE_PATTERNS = {
    DECIMAL: r"-?([0-9]+(\.[0-9]{0,9}0*)?|\.[0-9]{1,9}0*)([eE]\+?[0-9]+)?",
    "BIGINT": "-?[0-9]+",
    "DOUBLE": r"NaN|-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?",
    "BOOLEAN": "true|false",
    "TIMESTAMP": r"[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}",
}
_ADDRESS_TYPE = "STRUCT(address VARCHAR, city VARCHAR, state VARCHAR, zip VARCHAR)"
EMPTY_LOCATION = f"{{'latitude': NULL::DOUBLE, 'longitude': NULL::DOUBLE, 'human_address': NULL::{_ADDRESS_TYPE}}}"


def try_parse_as(text: str, sql_type: str) -> str:
    """Build SQL that parses a raw string as `sql_type`, or yields null if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, '{_TYPE_PATTERNS[sql_type]}') THEN try_cast({text} AS {sql_type}) END"


def json_or_null(text: str, json_type: str = "OBJECT") -> str:
    """Build SQL that yields the text if it is a single JSON value of `json_type`, otherwise null."""
    return f"CASE WHEN json_type(CASE WHEN json_valid({text}) THEN {text} END) = '{json_type}' THEN {text} END"


def json_field(json: str, name: str) -> str:
    """Build SQL that extracts one field of a JSON object as a string."""
    return f"json_extract_string({json}, '$.{name}')"


def json_fields_struct(text: str, names: Iterable[str]) -> str:
    """Build SQL for a struct of the named fields as strings, or null if the text is not a JSON object."""
    fields = ", ".join(
        f"'{name}': {json_field(json_or_null(text), name)}" for name in names
    )
    return f"CASE WHEN {json_or_null(text)} IS NOT NULL THEN {{{fields}}} END"


def parse_raw_location(text: str) -> str:
    """Build SQL that parses location JSON into a struct of strings."""
    return json_fields_struct(text, ["latitude", "longitude", "human_address"])


def parse_address(text: str) -> str:
    """Build SQL that parses address JSON into a struct."""
    return json_fields_struct(text, ["address", "city", "state", "zip"])


def cast_location(raw_location: str) -> str:
    """Build SQL that casts the fields of a raw location; unparseable fields become null."""
    return f"""CASE WHEN {raw_location} IS NOT NULL THEN {{
        'latitude': {try_parse_as(f"{raw_location}.latitude", "DOUBLE")},
        'longitude': {try_parse_as(f"{raw_location}.longitude", "DOUBLE")},
        'human_address': {parse_address(f"{raw_location}.human_address")}}} END"""


def extract_raw_columns(json: str) -> str:
    """Build a select list that extracts the business columns from a JSON object without casting them."""
    scalars = ", ".join(
        f"{json_field(json, name)} AS {name}" for name in SCALAR_COLUMNS
    )
    return f"{scalars}, {parse_raw_location(json_field(json, 'location'))} AS location"


def is_unparseable(text: str, sql_type: str) -> str:
    """Build a predicate that matches non-null values that cannot be parsed as `sql_type`."""
    return f"({text} IS NOT NULL AND {try_parse_as(text, sql_type)} IS NULL)"


def differing_columns(left: str, right: str, names: Iterable[str]) -> str:
    """Build SQL for the sorted names of the columns in which two rows differ."""
    cases = ", ".join(
        f"CASE WHEN {left}.{name} IS DISTINCT FROM {right}.{name} THEN '{name}' END"
        for name in names
    )
    return f"list_sort(list_distinct([{cases}]))"


def with_validity_intervals(versions: str) -> str:
    """Build a subquery that adds the active flag and expiry to distinct versions, based on their order."""
    return f"""(
        SELECT *, lead(updated_on) OVER w IS NULL AS is_active,
               coalesce(lead(updated_on) OVER w - INTERVAL 1 SECOND, {OPEN_END}) AS record_expr_date
        FROM {versions} WINDOW w AS (PARTITION BY id ORDER BY updated_on))"""


def within_lookback(days: int) -> str:
    """Build a predicate that matches landed records within their pull's lookback window."""
    return f"updated_on >= pulled_at::DATE - {days}"


def unpack_payloads(pulls: str) -> str:
    """Build a subquery that unpacks the JSON payloads of landed records into raw columns."""
    return f"""(
    SELECT record_no, pulled_at, doc IS NOT NULL AS is_object, {extract_raw_columns("doc")},
           json_extract_string(doc, '$.location') AS location_text
    FROM (SELECT *, {json_or_null("payload")} AS doc FROM {pulls}))"""


PULL_RECORDS = unpack_payloads("portal_pulls")

SNAPSHOT_RECORDS = f"""(
    SELECT line_no AS record_no, TIMESTAMP '2024-06-30 21:00:00' AS pulled_at, true AS is_object, {BUSINESS_COLUMNS_SQL},
           CASE WHEN location IS NOT NULL THEN json_merge_patch('{{}}', to_json(location))::VARCHAR END AS location_text
    FROM portal_snapshot)"""

LAKE_PARSE_ERRORS = {
    **{
        name: is_unparseable(f"wire.{name}", sql_type)
        for name, sql_type in LAKE_TYPES.items()
    },
    "location": "(wire.location_text IS NOT NULL AND wire.location IS NULL)",
    "location.latitude": is_unparseable("wire.location.latitude", "DOUBLE"),
    "location.longitude": is_unparseable("wire.location.longitude", "DOUBLE"),
    "location.human_address": (
        f"(wire.location.human_address IS NOT NULL AND {json_or_null('wire.location.human_address')} IS NULL)"
    ),
}
HAS_PARSE_ERROR = f"({' OR '.join(LAKE_PARSE_ERRORS.values())})"
IS_VALID_RECORD = f"is_object AND NOT {HAS_PARSE_ERROR}"


def typed_records(
    source: str, condition: str = IS_VALID_RECORD, types: Mapping[str, str] = LAKE_TYPES
) -> str:
    """Build a subquery that filters raw records (aliased `wire`) and casts them, by default to the lake's types."""
    casts = ", ".join(
        f"{try_parse_as(f'wire.{name}', sql_type)} AS {name}"
        for name, sql_type in types.items()
    )
    return f"""(
        SELECT * EXCLUDE (is_object, location_text) REPLACE ({casts}, {cast_location("wire.location")} AS location)
        FROM {source} wire WHERE {condition})"""


def lake_records(source: str, condition: str = IS_VALID_RECORD) -> str:
    """Build a subquery of typed records with nulls filled by the lake's defaults."""
    return f"""(
        SELECT * REPLACE (coalesce(id, 0) AS id, coalesce(x_coordinate, 0) AS x_coordinate,
                          coalesce(y_coordinate, 0) AS y_coordinate, coalesce(latitude, 0) AS latitude,
                          coalesce(longitude, 0) AS longitude, coalesce(location, {EMPTY_LOCATION}) AS location)
        FROM {typed_records(source, condition)})"""


def flag_records(source: str) -> str:
    """Build a subquery of the raw records that are valid for the flag history, cast to its types."""
    values = {
        name: try_parse_as(f"nullif(wire.{name}, 'NaN')", sql_type)
        for name, sql_type in FLAG_TYPES.items()
    }
    casts = ", ".join(f"{value} AS {name}" for name, value in values.items())
    has_parse_error = " OR ".join(
        is_unparseable(f"wire.{name}", sql_type)
        for name, sql_type in FLAG_TYPES.items()
    )
    return f"""(
        SELECT * EXCLUDE (is_object, location_text) REPLACE ({casts}, location_text AS location)
        FROM {source} wire WHERE wire.id IS NOT NULL AND wire.updated_on IS NOT NULL AND NOT ({has_parse_error}))"""


LATEST_INCIDENTS = """(
    SELECT DISTINCT ON (id) * FROM incident_lake WHERE id <> 0 AND updated_on IS NOT NULL
    ORDER BY id, updated_on DESC, db_updated DESC)"""

LAKE_VERSIONS = """(
    SELECT DISTINCT ON (id, updated_on) * FROM incident_lake WHERE id <> 0 AND updated_on IS NOT NULL
    ORDER BY id, updated_on, db_updated DESC)"""

CURRENT_ROWS = """(
    SELECT DISTINCT ON (id) * FROM incident_current WHERE updated_on IS NOT NULL ORDER BY id, updated_on DESC)"""

HISTORY_VERSIONS = (
    "(SELECT DISTINCT * FROM incident_history WHERE updated_on IS NOT NULL)"
)

ACTIVE_FLAG_ROWS = "(SELECT DISTINCT ON (id) * FROM flag_history WHERE is_active ORDER BY id, updated_on DESC)"
