"""DuckDB reference queries that define the expected output of each report."""

from afterimage.schemas import CONTENT_COLUMNS
from afterimage.sql import (
    BUSINESS_COLUMNS_SQL,
    CURRENT_ROWS,
    HISTORY_VERSIONS,
    LAKE_VERSIONS,
    LATEST_INCIDENTS,
    OFFENCE_CLASS,
    differing_columns,
)

_VERSIONS = f"(SELECT * FROM {HISTORY_VERSIONS} WHERE id <> 0)"

_SPANS = f"""(
    SELECT *, coalesce(lead(updated_on) OVER (PARTITION BY id ORDER BY updated_on), 'infinity') AS successor
    FROM {_VERSIONS})"""

_CASES = """(
    SELECT DISTINCT ON (id) *, min(arrest_date) OVER (PARTITION BY id) AS first_arrest FROM flag_history
    ORDER BY id, updated_on DESC)"""


def _date_series(first: str, last: str, step: str = "DAY") -> str:
    return f"unnest(generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 {step}))::DATE"


def _cast_to_text(column: str) -> str:
    return (
        f"strftime({column}, '%Y-%m-%d %H:%M:%S')"
        if column.endswith(".date")
        else f"{column}::VARCHAR"
    )


HISTORY_AS_OF_SNAPSHOT = f"""
SELECT DISTINCT ON (id) {BUSINESS_COLUMNS_SQL} FROM incident_history
WHERE TIMESTAMP '2023-12-31 21:00:00' BETWEEN updated_on AND coalesce(record_expr_date, 'infinity')
ORDER BY id, updated_on DESC"""

HISTORY_AS_OF_JOIN = """
SELECT DISTINCT ON (l.id, l.db_updated) l.id, l.db_updated, l.updated_on, h.updated_on AS valid_updated_on,
       h.primary_type AS valid_primary_type, h.arrest AS valid_arrest
FROM incident_lake l LEFT JOIN incident_history h
  ON h.id = l.id AND l.db_updated BETWEEN h.updated_on AND coalesce(h.record_expr_date, 'infinity')
ORDER BY l.id, l.db_updated, h.updated_on DESC"""

HISTORY_FIELD_CHANGES = f"WITH spans AS MATERIALIZED {_SPANS}\n" + "\nUNION ALL\n".join(
    f"""SELECT n.id, n.updated_on, '{name}' AS field, o.updated_on AS previous_updated_on,
       {_cast_to_text(f"o.{name}")} AS old_value, {_cast_to_text(f"n.{name}")} AS new_value
FROM spans o JOIN spans n ON n.id = o.id AND n.updated_on = o.successor WHERE o.{name} IS DISTINCT FROM n.{name}"""
    for name in CONTENT_COLUMNS
    if name not in ("latitude", "longitude")
)

HISTORY_SNAPSHOT_DIFF = f"""
WITH o AS (SELECT DISTINCT ON (id) * FROM {_VERSIONS} WHERE updated_on <= '2023-09-30 21:00:00'
    ORDER BY id, updated_on DESC),
n AS (SELECT DISTINCT ON (id) * FROM {_VERSIONS} WHERE updated_on <= '2024-03-31 21:00:00' ORDER BY id, updated_on DESC)
SELECT n.id, CASE WHEN o.id IS NULL THEN 'added' ELSE 'revised' END AS change,
       o.updated_on AS old_updated_on, n.updated_on AS new_updated_on,
       CASE WHEN o.id IS NOT NULL THEN {differing_columns("o", "n", CONTENT_COLUMNS)} END AS changed_columns
FROM n LEFT JOIN o ON o.id = n.id WHERE o.id IS NULL OR len(changed_columns) > 0"""

MONTHLY_COUNT_RESTATEMENT = f"""
WITH published AS (
    SELECT report_date, date_trunc('month', date)::DATE AS month, count(*) AS n, count(*) FILTER (arrest) AS a
    FROM (SELECT *, {_date_series("2023-02-01", "2024-04-01", "MONTH")} AS report_date FROM {_SPANS})
    WHERE updated_on < report_date AND successor >= report_date AND date IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT month, min(published.report_date) AS since, {_date_series("2023-02-01", "2024-04-01", "MONTH")} AS report_date
    FROM published GROUP BY month),
counts AS (
    SELECT report_date, month, coalesce(n, 0) AS incidents, coalesce(a, 0) AS arrests
    FROM grid LEFT JOIN published USING (report_date, month) WHERE report_date >= since)
SELECT *, incidents - lag(incidents) OVER w AS incidents_change, arrests - lag(arrests) OVER w AS arrests_change
FROM counts WINDOW w AS (PARTITION BY month ORDER BY report_date)"""

RECLASSIFICATION_MATRIX = f"""
SELECT first_type, last_type, count(*) AS incidents, count(*) / sum(count(*)) OVER (PARTITION BY first_type) AS share
FROM (SELECT first({OFFENCE_CLASS} ORDER BY updated_on) AS first_type,
       last({OFFENCE_CLASS} ORDER BY updated_on) AS last_type
      FROM {_VERSIONS} GROUP BY id)
GROUP BY first_type, last_type"""

REPORTING_DELAY_TRIANGLE = f"""
WITH delays AS (
    SELECT date_trunc('month', date)::DATE AS month, ((updated_on::DATE - date::DATE) // 7)::INT AS delay_weeks,
           count(*) AS incidents
    FROM (SELECT DISTINCT ON (id) * FROM {_VERSIONS} ORDER BY id, updated_on) WHERE date <= updated_on GROUP BY ALL)
SELECT *, (sum(incidents) OVER (PARTITION BY month ORDER BY delay_weeks))::BIGINT AS cumulative,
       cumulative / sum(incidents) OVER (PARTITION BY month) AS completeness
FROM delays"""

DAILY_NEW_ARRESTS = f"""
SELECT h.arrest_date, h.district, count(DISTINCT id) AS incidents,
       count(DISTINCT id) FILTER (h.arrest_date = first_arrest) AS first_arrests,
       count(DISTINCT id) FILTER (c.arrest) AS still_standing
FROM flag_history h JOIN {_CASES} c USING (id) WHERE h.arrest_date IS NOT NULL GROUP BY ALL"""

ARREST_SPELLS = f"""
WITH versions AS (
    SELECT *, min(updated_on) FILTER (arrest IS NOT TRUE) OVER (PARTITION BY id ORDER BY updated_on DESC) AS ended_on
    FROM {LAKE_VERSIONS})
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY min(updated_on)))::INT AS spell_no,
       min(updated_on) AS started_on, ended_on, count(*) AS versions
FROM versions WHERE arrest GROUP BY id, ended_on"""

TIME_TO_ARREST = f"""
WITH classes AS (
    SELECT {OFFENCE_CLASS} AS class, count(*) AS incidents, count(wait) AS arrested, avg(wait) AS mean_days,
           list(wait ORDER BY wait NULLS LAST) AS waits
    FROM (SELECT *, CASE WHEN first_arrest >= date::DATE THEN (first_arrest - date::DATE)::INT END AS wait
        FROM {_CASES})
    GROUP BY class)
SELECT class AS primary_type, incidents, arrested, mean_days, waits[(arrested + 1) // 2] AS median_days,
       waits[(9 * arrested + 9) // 10] AS p90_days
FROM classes"""

ARREST_SURVIVAL_CURVE = f"""
WITH cases AS (
    SELECT district, first_arrest <= DATE '2024-06-19' AS arrested,
           (CASE WHEN arrested THEN first_arrest ELSE DATE '2024-06-19' END - date::DATE)::INT AS days
    FROM {_CASES}),
steps AS (
    SELECT district, days, (sum(count(*)) OVER (PARTITION BY district ORDER BY days DESC))::BIGINT AS at_risk,
           count(*) FILTER (arrested) AS arrests
    FROM cases WHERE days >= 0 GROUP BY district, days)
SELECT *, product(1 - arrests / at_risk) OVER (PARTITION BY district ORDER BY days) AS survival
FROM steps WHERE arrests > 0"""

OPEN_CASE_BACKLOG = f"""
WITH grid AS (
    SELECT {_date_series("2023-01-01", "2024-03-31")} AS day, district FROM (SELECT DISTINCT district FROM {_VERSIONS}))
SELECT day, g.district, count(id) AS known_incidents, count(id) FILTER (arrest IS NOT TRUE) AS open_incidents
FROM grid g LEFT JOIN {_SPANS} v
  ON v.district IS NOT DISTINCT FROM g.district AND v.updated_on < day + 1 AND v.successor >= day + 1
GROUP BY ALL"""

ARREST_RATE_ROLLUP = f"""
SELECT (3 - grouping(year) - grouping(district) - grouping(class))::INT AS level, year, district, class AS primary_type,
       count(*) AS incidents, count(*) FILTER (arrest) AS arrests, count(*) FILTER (domestic) AS domestic_cases,
       arrests / nullif(incidents, 0) AS arrest_rate
FROM (SELECT *, {OFFENCE_CLASS} AS class FROM {CURRENT_ROWS} WHERE id <> 0) GROUP BY ROLLUP (year, district, class)"""

DISTRICT_DAILY_TREND = f"""
WITH events AS (SELECT district, date::DATE AS happened FROM {LATEST_INCIDENTS} WHERE date IS NOT NULL),
grid AS (SELECT district, {_date_series("2023-01-01", "2024-06-19")} AS day FROM (SELECT DISTINCT district FROM events))
SELECT district, day, count(*) FILTER (happened = day) AS incidents,
       count(*) FILTER (day - happened BETWEEN 0 AND 6) AS last_7_days,
       count(*) FILTER (day - happened BETWEEN 0 AND 27) AS last_28_days,
       count(*) FILTER (day - happened BETWEEN 364 AND 391) AS year_ago_28_days
FROM grid JOIN events USING (district) GROUP BY ALL"""

TOP_BLOCKS_PER_DISTRICT = f"""
SELECT year, district, (row_number() OVER (PARTITION BY year, district ORDER BY count(*) DESC, block))::INT AS place,
       block, count(*) AS incidents, count(*) FILTER (arrest) AS arrests,
       count(*) / sum(count(*)) OVER (PARTITION BY year, district) AS share
FROM {LATEST_INCIDENTS} WHERE year IS NOT NULL AND district IS NOT NULL AND block IS NOT NULL
GROUP BY year, district, block QUALIFY place <= 10"""

BLOCK_REPEAT_INCIDENTS = f"""
SELECT id, block, date,
       count(*) OVER (w RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS prior_7_days,
       count(*) OVER (w RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS prior_30_days,
       max(date) OVER (w RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS previous_date
FROM {LATEST_INCIDENTS} WHERE block IS NOT NULL AND date IS NOT NULL WINDOW w AS (PARTITION BY block ORDER BY date)"""

GEOCODE_MOVES = f"""
SELECT id, updated_on, lag(updated_on) OVER w AS previous_updated_on,
       sqrt((x_coordinate::HUGEINT - lag(x_coordinate) OVER w) ** 2
              + (y_coordinate::HUGEINT - lag(y_coordinate) OVER w) ** 2)
           AS distance_feet,
       lag(district) OVER w AS old_district, district AS new_district
FROM {LAKE_VERSIONS} WHERE x_coordinate <> 0 AND y_coordinate <> 0
WINDOW w AS (PARTITION BY id ORDER BY updated_on) QUALIFY distance_feet > 0"""

HOTSPOT_CLUSTERS = f"""
WITH RECURSIVE cells AS (
    SELECT x_coordinate // 1000 AS cell_x, y_coordinate // 1000 AS cell_y, count(*) AS incidents
    FROM {LATEST_INCIDENTS} WHERE x_coordinate > 0 AND y_coordinate > 0 GROUP BY 1, 2),
dense AS MATERIALIZED (SELECT * FROM cells WHERE incidents >= 2 * (SELECT avg(incidents) FROM cells)),
reach AS (
    SELECT cell_x, cell_y, incidents, cell_x AS x, cell_y AS y, incidents AS there FROM dense
    UNION
    SELECT r.cell_x, r.cell_y, r.incidents, d.cell_x, d.cell_y, d.incidents
    FROM reach r JOIN dense d ON d.cell_x BETWEEN r.x - 1 AND r.x + 1 AND d.cell_y BETWEEN r.y - 1 AND r.y + 1)
SELECT cell_x, cell_y, incidents, min(x) AS hotspot_x, min([x, y])[2] AS hotspot_y, count(*) AS hotspot_cells,
       sum(there)::BIGINT AS hotspot_incidents
FROM reach GROUP BY cell_x, cell_y, incidents"""

LINKED_CASE_GROUPS = """
WITH RECURSIVE filings AS MATERIALIZED (
    SELECT DISTINCT id, nullif(case_number, '') AS case_number FROM incident_lake WHERE id <> 0),
reach AS (
    SELECT id, id AS other FROM filings
    UNION
    SELECT r.id, b.id FROM reach r JOIN filings a ON a.id = r.other JOIN filings b ON b.case_number = a.case_number)
SELECT r.id, min(other) AS group_id, count(DISTINCT other) AS group_size, count(DISTINCT case_number) AS case_numbers
FROM reach r JOIN filings f ON f.id = r.other GROUP BY r.id"""

CASE_RENUMBERING_CHAINS = f"""
WITH RECURSIVE pointers AS MATERIALIZED (
    SELECT DISTINCT ON (old) old, case_number AS new
    FROM (SELECT *, lag(case_number) OVER (PARTITION BY id ORDER BY updated_on) AS old
          FROM {LAKE_VERSIONS} WHERE case_number <> '')
    WHERE old <> case_number ORDER BY old, updated_on DESC, case_number),
walks AS (
    SELECT old AS origin, new AS reached, [old] AS passed FROM pointers
    UNION ALL
    SELECT origin, new, list_append(passed, old) FROM walks JOIN pointers ON old = reached
    WHERE NOT list_contains(passed, old))
SELECT old AS case_number, new AS next_case_number, reached AS final_case_number, len(passed)::INT AS hops
FROM pointers LEFT JOIN (SELECT * FROM walks WHERE reached NOT IN (SELECT old FROM pointers)) ON origin = old"""

DUPLICATE_REPORT_GROUPS = f"""
WITH gaps AS (
    SELECT *, date > lag(date) OVER (PARTITION BY block, iucr ORDER BY date) + INTERVAL 30 MINUTE AS opens
    FROM {LATEST_INCIDENTS} WHERE block IS NOT NULL AND iucr IS NOT NULL AND date IS NOT NULL),
events AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY block, iucr ORDER BY date) AS event FROM gaps)
SELECT id, min(id) OVER w AS group_id, count(*) OVER w AS group_size, count(DISTINCT case_number) OVER w AS case_numbers
FROM events WINDOW w AS (PARTITION BY block, iucr, event) QUALIFY group_size > 1"""
