"""DuckDB reference SQL for the expected output of each load step."""

from afterimage.plans.sql import LAKE_INGEST, SAME_VERSION, loaded_history, opened_rows
from afterimage.schemas import LAKE_DEFAULTS
from afterimage.sql import (
    ACTIVE_FLAG_ROWS,
    BUSINESS_COLUMNS_SQL,
    CURRENT_ROWS,
    SNAPSHOT_RECORDS,
    FLAG_TYPES,
    HISTORY_VERSIONS,
    LAKE_TYPES,
    OPEN_END,
    PULL_RECORDS,
    parse_address,
    json_or_null,
    try_parse_as,
    typed_records,
    is_unparseable,
)

_DOWNLOAD = f"""(
    SELECT record_no AS line_no, {BUSINESS_COLUMNS_SQL} FROM {typed_records(SNAPSHOT_RECORDS)}
    WHERE id IS NOT NULL AND updated_on IS NOT NULL)"""

_CLASSIFIED = f"""(
    SELECT d.*, CASE WHEN a.id IS NULL THEN 'new' WHEN d.updated_on > a.updated_on THEN 'changed'
                     ELSE 'ignored' END AS change_class
    FROM {_DOWNLOAD} d LEFT JOIN {ACTIVE_FLAG_ROWS} a ON a.id = d.id)"""

SOURCE_INCREMENTAL_SCAN = f"""
SELECT {BUSINESS_COLUMNS_SQL} FROM portal_snapshot WHERE {try_parse_as("updated_on", "TIMESTAMP")} >= TIMESTAMP '2024-06-22'"""

SOURCE_JSON_RECORDS = (
    f"SELECT record_no, {BUSINESS_COLUMNS_SQL} FROM {PULL_RECORDS} WHERE is_object"
)

SOURCE_TABLE_SCAN = "SELECT *, db_updated::DATE AS load_date FROM incident_lake"

CONFORM_SCHEMA = f"""
SELECT * REPLACE (x_coordinate::DECIMAL(38, 9) AS x_coordinate, y_coordinate::DECIMAL(38, 9) AS y_coordinate,
                  year::DECIMAL(38, 9) AS year)
FROM (SELECT {BUSINESS_COLUMNS_SQL} FROM incident_history)"""

SINK_LAKE_APPEND = f"{SOURCE_TABLE_SCAN} UNION ALL {LAKE_INGEST}"

SINK_CHECKED_APPEND = f"SELECT DISTINCT ON (id) {BUSINESS_COLUMNS_SQL} FROM {_DOWNLOAD} ORDER BY id, updated_on DESC, line_no DESC"

FILTER_LOOKBACK = (
    f"SELECT * FROM {_DOWNLOAD} WHERE updated_on >= TIMESTAMP '2024-06-22'"
)

ACTIVE_SNAPSHOT = (
    "SELECT id, arrest, updated_on, is_active FROM flag_history WHERE is_active"
)

CAST_COLUMNS = f"""
SELECT line_no, {", ".join(f"{try_parse_as(f'wire.{name}', sql_type)} AS {name}" for name, sql_type in FLAG_TYPES.items())},
       NOT ({" OR ".join(is_unparseable(f"wire.{name}", sql_type) for name, sql_type in FLAG_TYPES.items())}) AS readable
FROM portal_snapshot wire"""

CAST_WITH_DEFAULTS = f"""
SELECT line_no, {", ".join(f"coalesce({try_parse_as(name, LAKE_TYPES[name])}, 0) AS {name}" for name in LAKE_DEFAULTS)}
FROM portal_snapshot wire
WHERE NOT ({" OR ".join(is_unparseable(f"wire.{name}", LAKE_TYPES[name]) for name in LAKE_DEFAULTS)})"""

PROJECT_COLUMNS = f"SELECT {BUSINESS_COLUMNS_SQL} FROM flag_history"

ALIGN_TO_TARGET = f"SELECT {BUSINESS_COLUMNS_SQL} FROM incident_lake"

OPEN_VERSION = (
    f"SELECT *, true AS is_active, {OPEN_END} AS record_expr_date FROM {CURRENT_ROWS}"
)

CLASSIFY_CHANGES = f"SELECT line_no, id, updated_on, change_class FROM {_CLASSIFIED}"

INSERT_SET = f"SELECT * FROM {_CLASSIFIED} WHERE change_class <> 'ignored'"

CHANGED_KEYS = f"SELECT l.* FROM incident_lake l JOIN {CURRENT_ROWS} c ON c.id = l.id AND l.updated_on > c.updated_on"

NEW_KEYS = (
    "SELECT * FROM incident_lake WHERE id NOT IN (SELECT id FROM incident_current)"
)

MISSING_VERSIONS = (
    f"SELECT * FROM {CURRENT_ROWS} c ANTI JOIN incident_history USING (id, updated_on)"
)

DEACTIVATE_KEYS = f"""
SELECT * REPLACE (CASE WHEN id IN (SELECT id FROM {_CLASSIFIED} WHERE change_class = 'changed') THEN false
                       ELSE is_active END AS is_active)
FROM flag_history"""

SCD1_UPSERT = f"""
SELECT DISTINCT ON (id) {BUSINESS_COLUMNS_SQL} FROM (SELECT * FROM {CURRENT_ROWS} UNION ALL BY NAME SELECT * FROM {_DOWNLOAD})
ORDER BY id, updated_on DESC, line_no DESC NULLS FIRST"""

SCD2_EXPIRE = loaded_history(CURRENT_ROWS, closable="is_active", known="h.id = c.id")

SCD2_EXPIRE_ALL_OLDER = loaded_history(
    CURRENT_ROWS, closable="true", known="h.id = c.id"
)

SCD2_INSERT_VERSIONS = f"SELECT * FROM incident_history UNION ALL {opened_rows(CURRENT_ROWS, SAME_VERSION)}"

TRANSITION_DATE = f"""
SELECT id, updated_on, arrest,
       CASE WHEN arrest AND (lag(arrest) OVER w) IS NOT TRUE THEN updated_on::DATE END AS arrest_date
FROM {HISTORY_VERSIONS} WINDOW w AS (PARTITION BY id ORDER BY updated_on)"""

LATEST_PER_KEY = (
    "SELECT DISTINCT ON (id) * FROM flag_history ORDER BY id, updated_on DESC"
)

JSON_ENCODE_STRUCT = (
    f"SELECT record_no AS line_no, location_text AS location FROM {SNAPSHOT_RECORDS}"
)

JSON_PARSE_NESTED = f"""
SELECT line_no,
       CASE WHEN s.location IS NOT NULL THEN {{'latitude': s.location.latitude, 'longitude': s.location.longitude,
                                             'human_address': {parse_address("s.location.human_address")}}} END AS location,
       s.location.human_address IS NULL OR {json_or_null("s.location.human_address")} IS NOT NULL AS readable
FROM portal_snapshot s"""

DEFAULT_STRUCT = """
SELECT line_no, {'latitude': s.location.latitude, 'longitude': s.location.longitude,
                 'human_address': s.location.human_address} AS location
FROM portal_snapshot s"""

# Compare as strings because DuckDB evaluates isnan() from Parquet statistics, which exclude NaN.
NAN_TO_NULL = """
SELECT * REPLACE (CASE WHEN latitude::VARCHAR <> 'nan' THEN latitude END AS latitude,
                  CASE WHEN longitude::VARCHAR <> 'nan' THEN longitude END AS longitude)
FROM incident_current"""

STAMP_LOAD_TIME = (
    f"SELECT *, TIMESTAMP '2024-06-30 21:00:00' AS db_updated FROM {_DOWNLOAD}"
)
