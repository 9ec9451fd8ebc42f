"""DuckDB reference queries for each stream's expected output after all input has been processed."""

from afterimage.sql import (
    ACTIVE_FLAG_ROWS,
    BUSINESS_COLUMNS_SQL,
    HISTORY_COLUMNS_SQL,
    LAKE_VERSIONS,
    LATEST_INCIDENTS,
    PULL_RECORDS,
    with_validity_intervals,
    flag_records,
    lake_records,
    within_lookback,
)


def _new_versions_per_pull(records: str, lookback_days: int) -> str:
    """Build SQL selecting the latest record per pull and id, if it is newer than those in all earlier pulls."""
    return f"""(
    SELECT * FROM (SELECT DISTINCT ON (id, pulled_at) * FROM {records} WHERE {within_lookback(lookback_days)}
                   ORDER BY id, pulled_at, updated_on DESC, record_no DESC)
    QUALIFY updated_on > coalesce(max(updated_on) OVER (
        PARTITION BY id ORDER BY pulled_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '-infinity'))"""


STREAM_FLAG_HISTORY_REFRESH = f"""
WITH added AS (
    SELECT n.*, a.id IS NOT NULL OR row_number() OVER w > 1 AS supersedes, lead(n.id) OVER w IS NULL AS newest,
           CASE WHEN row_number() OVER w = 1 THEN a.arrest ELSE lag(n.arrest) OVER w END AS had_arrest
    FROM {_new_versions_per_pull(flag_records(PULL_RECORDS), 2)} n LEFT JOIN {ACTIVE_FLAG_ROWS} a ON a.id = n.id
    WHERE a.id IS NULL OR n.updated_on > a.updated_on WINDOW w AS (PARTITION BY n.id ORDER BY pulled_at))
SELECT id, updated_on, case_number, primary_type, district, arrest, arrest_date,
       CASE WHEN id IN (SELECT id FROM added WHERE supersedes) THEN false ELSE h.is_active END AS is_active
FROM flag_history h
UNION ALL
SELECT id, updated_on, case_number, primary_type, district, arrest,
       CASE WHEN arrest AND had_arrest IS NOT TRUE THEN updated_on::DATE END, newest
FROM added"""

STREAM_LAKE_INGEST = f"""
SELECT record_no, {BUSINESS_COLUMNS_SQL}, pulled_at AS db_updated FROM {lake_records(PULL_RECORDS)} WHERE {within_lookback(3)}"""

STREAM_CURRENT_UPSERT = f"""
SELECT DISTINCT ON (id) {BUSINESS_COLUMNS_SQL} FROM (SELECT * FROM incident_current UNION ALL BY NAME SELECT * FROM incident_lake)
WHERE updated_on IS NOT NULL ORDER BY id, updated_on DESC, db_updated NULLS FIRST"""

STREAM_WAREHOUSE_HISTORY = f"SELECT {HISTORY_COLUMNS_SQL} FROM {with_validity_intervals(_new_versions_per_pull(lake_records(PULL_RECORDS), 3))}"

STREAM_VERSION_DEDUP = """
SELECT DISTINCT ON (id, updated_on) * FROM incident_lake WHERE updated_on IS NOT NULL
ORDER BY id, updated_on, db_updated"""

STREAM_ARREST_ALERTS = """
WITH accepted AS (
    SELECT * FROM (SELECT DISTINCT * FROM incident_lake WHERE id <> 0 AND updated_on IS NOT NULL)
    QUALIFY updated_on > coalesce(max(updated_on) OVER (
        PARTITION BY id ORDER BY db_updated ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '-infinity'))
SELECT id, updated_on, CASE WHEN arrest THEN 'arrest' ELSE 'reversal' END AS alert, db_updated, case_number, district
FROM accepted QUALIFY (arrest IS TRUE) <> ((lag(arrest) OVER (PARTITION BY id ORDER BY db_updated)) IS TRUE)"""

STREAM_UPDATE_WINDOWS = """
WITH counted AS (
    SELECT DISTINCT ON (id, updated_on) * FROM incident_lake WHERE id <> 0 AND updated_on >= db_updated::DATE - 3
    ORDER BY id, updated_on, db_updated)
SELECT time_bucket(INTERVAL 6 HOUR, updated_on) - to_hours(back) AS window_start, district,
       count(*) AS versions, count(*) FILTER (arrest) AS with_arrest
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM counted) GROUP BY ALL"""

STREAM_DISTRICT_TOTALS = f"""
SELECT district, iucr, count(*) AS incidents, count(*) FILTER (arrest) AS arrests FROM {LATEST_INCIDENTS}
GROUP BY ALL"""

STREAM_REVISION_SESSIONS = f"""
WITH gaps AS (
    SELECT id, updated_on,
           updated_on > lag(updated_on) OVER (PARTITION BY id ORDER BY updated_on) + INTERVAL 24 HOUR AS opens
    FROM {LAKE_VERSIONS})
SELECT id, min(updated_on) AS session_start, max(updated_on) AS session_end, count(*) AS versions
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY updated_on) AS session_no FROM gaps)
GROUP BY id, session_no"""

STREAM_LOAD_HEALTH = """
SELECT db_updated::DATE AS load_date, count(*) AS lake_rows, count(*) FILTER (id = 0) AS keyless_rows,
       count(*) - count(updated_on) AS undated_rows, max(updated_on) AS newest_stamp
FROM incident_lake GROUP BY load_date"""
