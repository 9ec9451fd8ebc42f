"""DuckDB reference queries for the expected output of each batch job."""

from afterimage.sql import (
    ACTIVE_FLAG_ROWS,
    BUSINESS_COLUMNS_SQL,
    CONTENT_COLUMNS_SQL,
    CURRENT_ROWS,
    DECIMAL,
    SNAPSHOT_RECORDS,
    EMPTY_LOCATION,
    HAS_PARSE_ERROR,
    HISTORY_COLUMNS_SQL,
    HISTORY_VERSIONS,
    LAKE_PARSE_ERRORS,
    LAKE_TYPES,
    OPEN_END,
    PULL_RECORDS,
    with_validity_intervals,
    flag_records,
    json_or_null,
    lake_records,
    json_field,
    try_parse_as,
    within_lookback,
    cast_location,
    typed_records,
    unpack_payloads,
    is_unparseable,
    extract_raw_columns,
    parse_raw_location,
)


def _refreshed_flag_history(landed_records: str, lookback_days: int) -> str:
    return f"""
WITH pulled AS (
    SELECT DISTINCT ON (id) {BUSINESS_COLUMNS_SQL} FROM {flag_records(landed_records)} WHERE {within_lookback(lookback_days)}
    ORDER BY id, updated_on DESC, record_no DESC),
added AS (
    SELECT p.*, a.id IS NOT NULL AS supersedes,
           CASE WHEN p.arrest AND a.arrest IS NOT TRUE THEN p.updated_on::DATE END AS arrest_date
    FROM pulled p LEFT JOIN {ACTIVE_FLAG_ROWS} a ON a.id = p.id
    WHERE a.id IS NULL OR p.updated_on > a.updated_on)
SELECT * REPLACE (CASE WHEN id IN (SELECT id FROM added WHERE supersedes) THEN false ELSE is_active END AS is_active)
FROM flag_history
UNION ALL SELECT {BUSINESS_COLUMNS_SQL}, arrest_date, true FROM added"""


def _latest_per_id(*sources: str) -> str:
    """Build SQL for the latest row per id, breaking ties by source order, then by the highest `tie` value."""
    candidates_sql = " UNION ALL ".join(
        f"SELECT {BUSINESS_COLUMNS_SQL}, {rank} AS rank, {source}"
        for rank, source in enumerate(sources)
    )
    return f"""(
    SELECT DISTINCT ON (id) {BUSINESS_COLUMNS_SQL} FROM ({candidates_sql}) WHERE updated_on IS NOT NULL
    ORDER BY id, updated_on DESC, rank, tie DESC)"""


_STORED = "0 AS tie FROM incident_current"
_LOADED = "epoch_us(db_updated) AS tie FROM incident_lake"


def expired_history(current: str, closable: str) -> str:
    """Build SQL for the stored history, expiring rows that match `closable` and are superseded by `current`."""
    return f"""
SELECT h.* REPLACE (CASE WHEN c.id IS NULL THEN h.is_active ELSE false END AS is_active,
                    coalesce(c.updated_on - INTERVAL 1 SECOND, h.record_expr_date) AS record_expr_date)
FROM (SELECT *, CASE WHEN {closable} THEN id END AS closable_id FROM incident_history) h
LEFT JOIN {current} c ON c.id = h.closable_id AND c.updated_on > h.updated_on"""


def opened_rows(current: str, known: str) -> str:
    """Build SQL for new active versions: rows `c` of `current` that match no history row `h` on the `known` predicate."""
    return f"""
SELECT {HISTORY_COLUMNS_SQL} FROM (SELECT *, true AS is_active, {OPEN_END} AS record_expr_date FROM {current}) c
WHERE NOT EXISTS (SELECT 1 FROM incident_history h WHERE {known})"""


SAME_VERSION = "h.id = c.id AND h.updated_on = c.updated_on"


def loaded_history(current: str, closable: str, known: str = SAME_VERSION) -> str:
    """Build SQL for the stored history after expiring superseded rows and inserting new versions."""
    return f"""
WITH latest AS MATERIALIZED {current}
SELECT {HISTORY_COLUMNS_SQL} FROM ({expired_history("latest", closable)}) UNION ALL {opened_rows("latest", known)}"""


_PAGE_ITEMS = f"""(
    SELECT page_no, (generate_subscripts(items, 1) - 1)::INT AS position, unnest(items) AS item
    FROM (
        SELECT page_no, arg_max(body, response_no)::JSON::JSON[] AS items FROM portal_pages
        WHERE http_status = 200 AND {json_or_null("body", "ARRAY")} IS NOT NULL GROUP BY page_no))"""

PORTAL_PAGED_SCAN = f"""
SELECT page_no, position, {extract_raw_columns("item")} FROM {_PAGE_ITEMS}
WHERE {try_parse_as(json_field("item", "updated_on"), "TIMESTAMP")} >= TIMESTAMP '2024-06-22'"""

FLAG_HISTORY_REFRESH = _refreshed_flag_history(PULL_RECORDS, lookback_days=2)

FLAG_HISTORY_CATCH_UP = _refreshed_flag_history(SNAPSHOT_RECORDS, lookback_days=8)

FLAG_HISTORY_RETIRE_WITHDRAWN = f"""
SELECT h.id, updated_on, arrest_date, CASE WHEN p.id IS NULL THEN false ELSE h.is_active END AS is_active,
       p.id IS NULL AND h.is_active IS TRUE AS retired
FROM flag_history h LEFT JOIN (SELECT DISTINCT {try_parse_as("id", "BIGINT")} AS id FROM portal_snapshot) p ON p.id = h.id"""

FLAG_HISTORY_REPAIR = """
SELECT id, updated_on, arrest, turned AS arrest_date, newest AS is_active,
       turned IS DISTINCT FROM v.arrest_date OR newest IS DISTINCT FROM v.is_active AS repaired
FROM (
    SELECT *, lead(updated_on) OVER w IS NULL AS newest,
           CASE WHEN arrest AND (lag(arrest) OVER w) IS NOT TRUE THEN updated_on::DATE END AS turned
    FROM (SELECT DISTINCT * FROM flag_history) WINDOW w AS (PARTITION BY id ORDER BY updated_on)) v"""

FLAG_TO_INTERVAL_MIGRATION = f"""
WITH parsed AS (SELECT DISTINCT {BUSINESS_COLUMNS_SQL}, {parse_raw_location("location")} AS place FROM flag_history),
typed AS (
    SELECT * REPLACE (coalesce(try_cast(trunc(x_coordinate) AS BIGINT), 0) AS x_coordinate,
                      coalesce(try_cast(trunc(y_coordinate) AS BIGINT), 0) AS y_coordinate,
                      coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude,
                      coalesce({cast_location("place")}, {EMPTY_LOCATION}) AS location)
    FROM parsed)
SELECT {HISTORY_COLUMNS_SQL} FROM {with_validity_intervals("typed")}"""

LAKE_INGEST = f"""
SELECT {BUSINESS_COLUMNS_SQL}, pulled_at AS db_updated, pulled_at::DATE AS load_date FROM {lake_records(PULL_RECORDS)}
WHERE {within_lookback(3)}"""

QUARANTINE_SALVAGE = f"""
SELECT DISTINCT ON (id, updated_on) record_no, {BUSINESS_COLUMNS_SQL}, pulled_at AS db_updated
FROM {lake_records(PULL_RECORDS, f"{HAS_PARSE_ERROR} AND {try_parse_as('wire.id', 'BIGINT')} IS NOT NULL")}
ANTI JOIN incident_lake USING (id, updated_on) ANTI JOIN ({LAKE_INGEST}) USING (id, updated_on)
WHERE {within_lookback(3)} AND updated_on < DATE '2024-06-27' ORDER BY id, updated_on, record_no DESC"""

_FETCHED = unpack_payloads(f"""(
    SELECT row_number() OVER (ORDER BY page_no, position) AS record_no, TIMESTAMP '2024-06-30 21:00:00' AS pulled_at,
           item::VARCHAR AS payload
    FROM {_PAGE_ITEMS})""")

NIGHTLY_FETCH_AND_LOAD = f"""
SELECT 'flag_history' AS target, id, updated_on, location_description, arrest, arrest_date, is_active
FROM ({_refreshed_flag_history(_FETCHED, lookback_days=2)})
UNION ALL SELECT 'incident_lake', id, updated_on, location_description, arrest, NULL, NULL FROM incident_lake
UNION ALL SELECT 'incident_lake', id, updated_on, location_description, arrest, NULL, NULL
FROM {lake_records(_FETCHED)} WHERE {within_lookback(3)}"""

STRICT_PULL_LOAD = f"""
WITH sound AS MATERIALIZED {flag_records(PULL_RECORDS)},
candidates AS (
    SELECT *, row_number() OVER (PARTITION BY pulled_at, id ORDER BY updated_on DESC, record_no DESC) > 1 AS is_surplus
    FROM sound WHERE {within_lookback(2)}),
appended AS (
    SELECT pulled_at FROM candidates c WHERE NOT is_surplus
    AND NOT EXISTS (FROM flag_history h WHERE h.id = c.id AND h.is_active AND h.updated_on >= c.updated_on)
    AND NOT EXISTS (
        FROM candidates e WHERE e.id = c.id AND e.pulled_at < c.pulled_at AND e.updated_on >= c.updated_on)),
pulls AS (
    SELECT p.pulled_at, count(*) AS offered, count(*) - count(s.record_no) AS malformed,
           count(*) FILTER (is_surplus) AS surplus,
           min(p.record_no) FILTER (s.record_no IS NULL OR is_surplus) AS first_fault,
           (SELECT count(*) FROM flag_history) AS stored
    FROM portal_pulls p LEFT JOIN sound s USING (record_no) LEFT JOIN candidates USING (record_no) GROUP BY p.pulled_at)
SELECT pulled_at, 1 AS attempt, false AS committed, offered, malformed, surplus, first_fault,
       stored + (SELECT count(*) FROM appended a WHERE a.pulled_at < p.pulled_at) AS history_rows
FROM pulls p WHERE first_fault IS NOT NULL
UNION ALL SELECT pulled_at, CASE WHEN first_fault IS NULL THEN 1 ELSE 2 END, true, offered - malformed - surplus, 0, 0,
       NULL, stored + (SELECT count(*) FROM appended a WHERE a.pulled_at <= p.pulled_at)
FROM pulls p"""

_DECLARED_TYPES = {
    name: DECIMAL if sql_type == "BIGINT" else sql_type
    for name, sql_type in LAKE_TYPES.items()
}
_DECLARED_FAULTS = {
    **LAKE_PARSE_ERRORS,
    **{
        name: is_unparseable(f"wire.{name}", sql_type)
        for name, sql_type in _DECLARED_TYPES.items()
    },
}
_FITS_DECLARATION = (
    f"wire.id IS NOT NULL AND NOT ({' OR '.join(_DECLARED_FAULTS.values())})"
)

DECLARED_TABLE_LOAD = f"SELECT {BUSINESS_COLUMNS_SQL} FROM {typed_records(PULL_RECORDS, _FITS_DECLARATION, _DECLARED_TYPES)}"

PULL_SCHEMA_EVOLUTION = f"""
SELECT record_no, key AS field, min(pulled_at) OVER (PARTITION BY key) AS added_at,
       CASE WHEN type NOT IN ('OBJECT', 'ARRAY') THEN member.value ->> '$' END AS value,
       CASE WHEN type IN ('OBJECT', 'ARRAY') THEN member.value::VARCHAR END AS nested
FROM (SELECT *, {json_or_null("payload")} AS doc FROM portal_pulls), json_each(doc) member
QUALIFY type <> 'NULL'"""

LAKE_RETENTION_ARCHIVE = """
SELECT db_updated::DATE AS load_date, count(*) FILTER (old AND absorbed) AS archived_rows,
       count(*) FILTER (old AND NOT absorbed) AS held_rows, count(*) FILTER (NOT old) AS recent_rows
FROM (
    SELECT db_updated, db_updated < DATE '2024-04-01' AS old,
           EXISTS (FROM incident_history h WHERE h.id = l.id AND h.updated_on = l.updated_on)
           AND EXISTS (FROM incident_current c WHERE c.id = l.id AND c.updated_on >= l.updated_on) AS absorbed
    FROM incident_lake l)
GROUP BY ALL"""

BITEMPORAL_HISTORY = f"""
WITH versions AS MATERIALIZED (
    SELECT DISTINCT ON (id, updated_on) {BUSINESS_COLUMNS_SQL}, db_updated::DATE AS known FROM incident_lake
    WHERE updated_on IS NOT NULL ORDER BY id, updated_on, db_updated),
beliefs AS (
    SELECT id, updated_on, day,
           coalesce(lead(updated_on) OVER w - INTERVAL 1 SECOND, {OPEN_END}) AS record_expr_date
    FROM versions JOIN (SELECT DISTINCT id, known AS day FROM versions) USING (id) WHERE known <= day
    WINDOW w AS (PARTITION BY id, day ORDER BY updated_on)),
ends AS (SELECT id, updated_on, record_expr_date, min(day) AS known_from FROM beliefs GROUP BY ALL)
SELECT {BUSINESS_COLUMNS_SQL}, record_expr_date, known_from,
       coalesce(lead(known_from) OVER w - 1, DATE '2099-12-31') AS known_to
FROM versions JOIN ends USING (id, updated_on) WINDOW w AS (PARTITION BY id, updated_on ORDER BY known_from)"""

LAKE_COMPACTION = f"""
SELECT {BUSINESS_COLUMNS_SQL}, min(db_updated) AS first_loaded, max(db_updated) AS last_loaded, count(*) AS lake_rows
FROM incident_lake GROUP BY ALL"""

WAREHOUSE_CURRENT_UPSERT = f"SELECT * FROM {_latest_per_id(_STORED, _LOADED)}"

WAREHOUSE_LOAD = loaded_history(_latest_per_id(_STORED, _LOADED), closable="true")

WAREHOUSE_HISTORY_RESUME = loaded_history(CURRENT_ROWS, closable="is_active")

PORTAL_TO_WAREHOUSE = loaded_history(
    _latest_per_id(
        _STORED,
        f"record_no AS tie FROM {lake_records(PULL_RECORDS)} WHERE {within_lookback(3)}",
        _LOADED,
    ),
    closable="true",
)

WAREHOUSE_INITIAL_LOAD = f"""
SELECT DISTINCT ON (id) {HISTORY_COLUMNS_SQL}
FROM (SELECT *, true AS is_active, {OPEN_END} AS record_expr_date FROM {lake_records(SNAPSHOT_RECORDS)})
WHERE updated_on IS NOT NULL ORDER BY id, updated_on DESC, record_no DESC"""

CHECKED_APPEND_NEW_IDS = f"""
SELECT * FROM incident_current
UNION ALL (
    SELECT DISTINCT ON (id) {BUSINESS_COLUMNS_SQL} FROM incident_lake WHERE id NOT IN (SELECT id FROM incident_current)
    ORDER BY id, updated_on DESC NULLS LAST, db_updated DESC)"""

WAREHOUSE_HISTORY_REPLAY = f"""
WITH offers AS (
    SELECT DISTINCT ON (id, load_date) *, db_updated::DATE AS load_date FROM incident_lake WHERE updated_on IS NOT NULL
    ORDER BY id, load_date, updated_on DESC, db_updated DESC),
recorded AS (
    SELECT * FROM offers o WHERE NOT EXISTS (
        SELECT 1 FROM offers e WHERE e.id = o.id AND e.load_date < o.load_date AND e.updated_on >= o.updated_on))
SELECT {HISTORY_COLUMNS_SQL}, load_date FROM {with_validity_intervals("recorded")}"""

_WITH_STORED_RANGE = f"""
(SELECT * RENAME (is_active AS was_active, record_expr_date AS was_until) FROM {HISTORY_VERSIONS})"""

HISTORY_RANGE_REPAIR = f"""
SELECT {HISTORY_COLUMNS_SQL}, is_active IS DISTINCT FROM was_active OR record_expr_date IS DISTINCT FROM was_until AS repaired
FROM {with_validity_intervals(_WITH_STORED_RANGE)}"""

HISTORY_LATE_VERSION_MERGE = f"""
WITH late AS (
    SELECT DISTINCT ON (id, updated_on) {BUSINESS_COLUMNS_SQL} FROM incident_lake ANTI JOIN incident_history USING (id, updated_on)
    WHERE updated_on IS NOT NULL ORDER BY id, updated_on, db_updated DESC),
versions AS (SELECT *, false AS added FROM {_WITH_STORED_RANGE} UNION ALL BY NAME SELECT *, true AS added FROM late)
SELECT {HISTORY_COLUMNS_SQL}, added FROM {with_validity_intervals("versions")} WHERE id IN (SELECT id FROM late)
UNION ALL SELECT {HISTORY_COLUMNS_SQL}, false FROM {HISTORY_VERSIONS} WHERE id NOT IN (SELECT id FROM late)"""

HISTORY_COLLAPSE_UNCHANGED = f"""
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_on)
              - row_number() OVER (PARTITION BY id, {CONTENT_COLUMNS_SQL}, location ORDER BY updated_on) AS island
    FROM {HISTORY_VERSIONS}),
runs AS (SELECT id, {CONTENT_COLUMNS_SQL}, location, island, min(updated_on) AS updated_on, count(*) AS versions FROM islands
    GROUP BY ALL)
SELECT {HISTORY_COLUMNS_SQL}, versions FROM {with_validity_intervals("runs")}"""

WAREHOUSE_CLOSE_WITHDRAWN = f"""
WITH published AS (SELECT DISTINCT {try_parse_as("id", "BIGINT")} AS id FROM portal_snapshot),
marked AS (
    SELECT h.*, TIMESTAMP '2024-06-30 21:00:00' AS downloaded_at,
           (p.id IS NULL AND h.id <> 0 AND is_active AND updated_on <= downloaded_at) IS TRUE AS withdrawn
    FROM incident_history h LEFT JOIN published p ON p.id = h.id)
SELECT id, updated_on, is_active AND NOT withdrawn AS is_active,
       CASE WHEN withdrawn THEN downloaded_at ELSE record_expr_date END AS record_expr_date, withdrawn
FROM marked"""

WAREHOUSE_ROLLBACK = f"""
WITH kept AS (SELECT {BUSINESS_COLUMNS_SQL} FROM {HISTORY_VERSIONS} WHERE updated_on <= TIMESTAMP '2023-12-31 21:00:00')
SELECT {HISTORY_COLUMNS_SQL} FROM {with_validity_intervals("kept")}"""

SUMMARY_INCREMENTAL_UPDATE = f"""
WITH states AS (SELECT *, -1 AS sign FROM {CURRENT_ROWS} UNION ALL SELECT *, 1 FROM {_latest_per_id(_STORED, _LOADED)})
SELECT date_trunc('month', date)::DATE AS month, district, primary_type,
       count(*) FILTER (sign = 1) AS incidents, count(*) FILTER (sign = 1 AND arrest) AS arrests,
       sum(sign)::BIGINT AS incidents_delta, sum(CASE WHEN arrest THEN sign ELSE 0 END)::BIGINT AS arrests_delta
FROM states WHERE id <> 0 GROUP BY ALL"""
