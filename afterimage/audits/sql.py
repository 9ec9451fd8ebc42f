"""DuckDB reference queries that define the expected result of each exact audit."""

from afterimage.schemas import BUSINESS_COLUMNS, CONTENT_COLUMNS, COORDINATE_COLUMNS
from afterimage.sql import (
    ACTIVE_FLAG_ROWS,
    CONTENT_COLUMNS_SQL,
    CURRENT_ROWS,
    HISTORY_VERSIONS,
    LAKE_PARSE_ERRORS,
    LAKE_TYPES,
    LAKE_VERSIONS,
    PULL_RECORDS,
    SCALAR_COLUMNS,
    differing_columns,
    json_or_null,
    try_parse_as,
    within_lookback,
)

PULLED_VERSIONS = f"""(
    SELECT record_no, pulled_at, {try_parse_as("id", "BIGINT")} AS id, {try_parse_as("updated_on", "TIMESTAMP")} AS updated_on
    FROM {PULL_RECORDS})"""

_USABLE_LAKE = "(SELECT * FROM incident_lake WHERE id <> 0 AND updated_on IS NOT NULL)"

PULL_KEY_PROFILE = f"""
WITH docs AS (SELECT pulled_at, {json_or_null("payload")} AS doc FROM portal_pulls),
entries AS (SELECT pulled_at, doc, unnest(list_distinct(json_keys(doc))) AS field FROM docs),
tallies AS (
    SELECT pulled_at, field, count(*) AS present, count(json_extract_string(doc, '/' || field)) AS filled
    FROM entries GROUP BY ALL),
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT field) FROM tallies)) AS field
    FROM (SELECT pulled_at, count(doc) AS records FROM docs GROUP BY ALL))
SELECT pulled_at, field, records, coalesce(present, 0) AS present, coalesce(filled, 0) AS filled,
       field IN {BUSINESS_COLUMNS} AS declared
FROM grid LEFT JOIN tallies USING (pulled_at, field)"""

PULL_VALIDATION = f"""
WITH wire AS MATERIALIZED {PULL_RECORDS}
SELECT record_no, pulled_at, 'payload' AS field, 'not_object' AS problem FROM wire WHERE NOT is_object
UNION ALL SELECT record_no, pulled_at, 'id', 'missing' FROM wire WHERE is_object AND id IS NULL
""" + "\n".join(
    f"UNION ALL SELECT record_no, pulled_at, '{field}', 'unreadable' FROM wire WHERE {error_condition}"
    for field, error_condition in LAKE_PARSE_ERRORS.items()
)

PULL_CHANGE_CLASSES = f"""
SELECT record_no, p.id, p.updated_on, a.updated_on AS active_updated_on,
       CASE WHEN p.id IS NULL OR p.updated_on IS NULL THEN 'rejected'
            WHEN p.updated_on < pulled_at::DATE - 2 THEN 'outside'
            WHEN a.id IS NULL THEN 'new'
            WHEN p.updated_on > a.updated_on THEN 'changed'
            ELSE 'ignored' END AS change_class
FROM {PULLED_VERSIONS} p LEFT JOIN {ACTIVE_FLAG_ROWS} a ON a.id = p.id"""

REFRESH_COUNTS = f"""
WITH offers AS (
    SELECT pulled_at, id, max(updated_on) AS updated_on, count(*) AS records FROM {PULLED_VERSIONS}
    WHERE id IS NOT NULL AND {within_lookback(2)} GROUP BY ALL),
known AS (
    SELECT pulled_at, id, updated_on FROM offers
    UNION ALL SELECT TIMESTAMP '-infinity', id, updated_on FROM flag_history WHERE is_active),
compared AS (
    SELECT *, (SELECT max(k.updated_on) FROM known k WHERE k.id = o.id AND k.pulled_at < o.pulled_at) AS held
    FROM offers o)
SELECT p.pulled_at, p.pulled, coalesce(sum(records), 0)::BIGINT AS usable,
       (SELECT count(DISTINCT k.id) FROM known k WHERE k.pulled_at < p.pulled_at) AS active_before,
       count(id) FILTER (updated_on > held) AS deactivated,
       count(id) FILTER (updated_on > held OR held IS NULL) AS inserted
FROM (SELECT pulled_at, count(*) AS pulled FROM portal_pulls GROUP BY ALL) p
LEFT JOIN compared j ON j.pulled_at = p.pulled_at GROUP BY p.pulled_at, p.pulled"""

PULL_OUTAGE_GAPS = f"""
WITH looks AS (SELECT db_updated AS look FROM incident_lake UNION SELECT pulled_at FROM portal_pulls),
gaps AS (
    SELECT look AS gap_start, (next_night - 3)::TIMESTAMP AS gap_end, (next_night - look::DATE)::INT AS lookback_needed
    FROM (SELECT look, lead(look::DATE) OVER (ORDER BY look) AS next_night FROM looks) WHERE gap_start < gap_end),
published AS (
    SELECT DISTINCT {try_parse_as("id", "BIGINT")} AS id, {try_parse_as("updated_on", "TIMESTAMP")} AS updated_on
    FROM portal_snapshot),
held AS (SELECT id, updated_on FROM incident_lake UNION SELECT id, updated_on FROM {PULLED_VERSIONS})
SELECT gaps.*, count(p.id) AS portal_versions, count(p.id) FILTER (h.id IS NULL) AS missed_versions
FROM gaps LEFT JOIN published p ON p.updated_on > gap_start AND p.updated_on < gap_end
LEFT JOIN held h ON h.id = p.id AND h.updated_on = p.updated_on GROUP BY ALL"""

LAKE_LATEST_VERSIONS = """
SELECT * FROM (SELECT DISTINCT ON (id) * FROM incident_lake ORDER BY id, updated_on DESC NULLS LAST, db_updated DESC)
JOIN (SELECT id, count(DISTINCT updated_on) AS versions, count(*) AS lake_rows FROM incident_lake
    GROUP BY id) USING (id)"""

_VARYING = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in CONTENT_COLUMNS
)

LAKE_VERSION_CONFLICTS = f"""
SELECT id, updated_on, count(DISTINCT row({CONTENT_COLUMNS_SQL})) AS variants, count(*) AS lake_rows,
       list_sort(list_distinct([{_VARYING}])) AS differing_columns,
       min(db_updated) AS first_loaded, max(db_updated) AS last_loaded
FROM {_USABLE_LAKE} GROUP BY id, updated_on HAVING variants > 1"""

LAKE_LOAD_AUDIT = """
WITH loads AS (SELECT id, updated_on, db_updated::DATE AS load_date, id <> 0 AND updated_on IS NOT NULL AS ok
    FROM incident_lake),
marked AS (
    SELECT *, load_date = min(load_date) OVER (PARTITION BY ok, id) AS id_is_new,
           load_date = min(load_date) OVER (PARTITION BY id, updated_on) AS version_is_new,
           updated_on < max(updated_on) OVER (
               PARTITION BY id ORDER BY load_date
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS stale
    FROM loads),
nights AS (SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date FROM loads)
SELECT load_date, count(id) AS lake_rows, count(id) FILTER (NOT ok) AS unusable_rows,
       count(DISTINCT id) FILTER (ok AND id_is_new) AS new_ids,
       count(DISTINCT row(id, updated_on)) FILTER (ok AND version_is_new) AS new_versions,
       lake_rows - unusable_rows - new_versions AS repeat_rows, count(id) FILTER (ok AND stale) AS stale_rows
FROM nights LEFT JOIN marked USING (load_date) GROUP BY load_date"""

_PLACEHOLDERS = {
    "BIGINT": "{0} = 0",
    "DOUBLE": "{0} = 0 OR isnan({0})",
    "VARCHAR": "trim({0}, ' ') = ''",
}

LAKE_COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT date_trunc('month', db_updated)::DATE AS load_month, '{name}' AS column_name, count(*) AS lake_rows,
       count(*) - count({name}) AS null_rows,
       count(*) FILTER ({_PLACEHOLDERS.get(LAKE_TYPES.get(name, "VARCHAR"), "false").format(name)}) AS placeholder_rows,
       count(DISTINCT {name}) AS distinct_values
FROM incident_lake GROUP BY load_month"""
    for name in SCALAR_COLUMNS
)

LOOKBACK_COVERAGE = f"""
WITH trials AS (
    SELECT id, updated_on, db_updated::DATE - updated_on::DATE AS age, unnest(range(9)) AS days FROM {_USABLE_LAKE}),
versions AS (
    SELECT days, id, count(*) FILTER (age <= days) AS loaded,
           updated_on = max(updated_on) OVER (PARTITION BY id) AS newest
    FROM trials GROUP BY days, id, updated_on)
SELECT days::INT AS lookback_days, coalesce(sum(loaded), 0)::BIGINT AS rows_loaded,
       count(*) FILTER (loaded > 0) AS versions_caught, count(*) FILTER (loaded = 0) AS versions_missed,
       count(*) FILTER (loaded = 0 AND newest) AS ids_outdated
FROM range(9) lookbacks(days) LEFT JOIN versions USING (days) GROUP BY days"""

DAILY_REVISION_ACTIVITY = f"""
WITH versions AS (
    SELECT id, updated_on, updated_on::DATE AS day, row_number() OVER w = 1 AS is_first,
           row({CONTENT_COLUMNS_SQL}) IS NOT DISTINCT FROM lag(row({CONTENT_COLUMNS_SQL})) OVER w AS same
    FROM {LAKE_VERSIONS} WINDOW w AS (PARTITION BY id ORDER BY updated_on)),
busiest AS (
    SELECT DISTINCT ON (day) day, updated_on AS busiest_stamp, count(*) AS busiest_stamp_ids FROM versions
    GROUP BY day, updated_on ORDER BY day, busiest_stamp_ids DESC, busiest_stamp)
SELECT day, count(*) FILTER (is_first) AS first_versions, count(*) FILTER (same) AS restamps,
       count(*) FILTER (NOT is_first AND NOT same) AS real_changes, count(DISTINCT id) AS ids,
       busiest_stamp, busiest_stamp_ids
FROM versions JOIN busiest USING (day) GROUP BY ALL"""

WAREHOUSE_CHANGE_FEED = f"""
SELECT n.id, CASE WHEN o.id IS NULL THEN 'insert' ELSE 'update' END AS change,
       o.updated_on AS old_updated_on, n.updated_on AS new_updated_on,
       CASE WHEN o.id IS NOT NULL THEN {differing_columns("o", "n", CONTENT_COLUMNS)} END AS changed_columns
FROM (SELECT DISTINCT ON (id) * FROM incident_lake WHERE updated_on IS NOT NULL
      ORDER BY id, updated_on DESC, db_updated DESC) n
LEFT JOIN {CURRENT_ROWS} o ON o.id = n.id WHERE o.id IS NULL OR n.updated_on > o.updated_on"""

LAKE_UNRECORDED_VERSIONS = """
SELECT id, updated_on, min(db_updated) AS first_loaded,
       CASE WHEN newest IS NULL THEN 'unknown_id' WHEN updated_on > newest THEN 'pending' ELSE 'skipped' END AS status
FROM incident_lake ANTI JOIN incident_history USING (id, updated_on)
LEFT JOIN (SELECT id, max(updated_on) AS newest FROM incident_history GROUP BY id) USING (id)
WHERE updated_on IS NOT NULL GROUP BY ALL"""

HISTORY_INTEGRITY_AUDIT = """
WITH versions AS (
    SELECT id, updated_on, is_active, record_expr_date AS expiry, count(*) AS copies,
           lead(updated_on) OVER (PARTITION BY id ORDER BY updated_on NULLS LAST) AS successor
    FROM incident_history GROUP BY id, updated_on, is_active, record_expr_date)
SELECT id, count(updated_on) AS versions, count(updated_on) FILTER (is_active) AS active_versions,
       coalesce(sum(copies) FILTER (updated_on IS NULL), 0)::BIGINT AS undated_rows,
       coalesce(sum(copies - 1) FILTER (updated_on IS NOT NULL), 0)::BIGINT AS extra_copies,
       count(updated_on) FILTER (expiry IS NULL OR expiry < updated_on) AS bad_ranges,
       count(updated_on) FILTER (expiry >= successor) AS overlap_count,
       count(updated_on) FILTER (expiry < successor - INTERVAL 1 SECOND) AS gap_count
FROM versions GROUP BY id
HAVING active_versions <> 1 OR undated_rows + extra_copies + bad_ranges + overlap_count + gap_count > 0"""

WAREHOUSE_RECONCILIATION = f"""
SELECT coalesce(c.id, h.id) AS id,
       CASE WHEN h.id IS NULL THEN 'current_only' WHEN c.id IS NULL THEN 'history_only'
            WHEN h.updated_on < c.updated_on THEN 'history_behind' WHEN h.updated_on > c.updated_on THEN 'history_ahead'
            WHEN len({differing_columns("c", "h", BUSINESS_COLUMNS)}) > 0 THEN 'content_differs' END AS status,
       c.updated_on AS current_updated_on, h.updated_on AS history_updated_on
FROM {CURRENT_ROWS} c
FULL JOIN (SELECT DISTINCT ON (id) * FROM {HISTORY_VERSIONS} WHERE is_active
    ORDER BY id, updated_on DESC) h ON h.id = c.id
WHERE status IS NOT NULL"""

PORTAL_RECONCILIATION = f"""
WITH portal AS (
    SELECT {try_parse_as("s.id", "BIGINT")} AS id, max({try_parse_as("updated_on", "TIMESTAMP")}) AS portal_updated_on
    FROM portal_snapshot s GROUP BY 1),
lake AS (SELECT id, max(updated_on) AS lake_updated_on FROM incident_lake GROUP BY id)
SELECT id, CASE WHEN lake_updated_on IS NULL THEN 'missing' WHEN portal_updated_on IS NULL THEN 'withdrawn'
                WHEN portal_updated_on > lake_updated_on THEN 'outdated' ELSE 'ahead' END AS status,
       portal_updated_on, lake_updated_on,
       status IN ('missing', 'outdated') AND portal_updated_on >= TIMESTAMP '2024-06-27' AS recoverable
FROM portal FULL JOIN lake USING (id) WHERE id <> 0 AND portal_updated_on IS DISTINCT FROM lake_updated_on"""

HISTORIES_CROSS_CHECK = f"""
WITH f AS (SELECT DISTINCT * FROM flag_history WHERE id <> 0), i AS (SELECT * FROM {HISTORY_VERSIONS} WHERE id <> 0),
pairs AS (
    SELECT id, updated_on, CASE WHEN i.id IS NULL THEN 'flag_only' WHEN f.id IS NULL THEN 'interval_only'
                                ELSE 'content_differs' END AS status,
           CASE WHEN f.id = i.id
                THEN {differing_columns("f", "i", [name for name in CONTENT_COLUMNS if name not in COORDINATE_COLUMNS])}
                END AS differing_columns
    FROM f FULL JOIN i USING (id, updated_on))
SELECT * FROM pairs WHERE coalesce(len(differing_columns), 1) > 0
  AND updated_on <= (SELECT max(updated_on) FROM f) AND updated_on <= (SELECT max(updated_on) FROM i)"""
