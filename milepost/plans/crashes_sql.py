"""DuckDB SQL equivalents of the queries in :mod:`milepost.plans.crashes`."""

from milepost.plans.inputs_sql import (
    CAPTURES,
    CRASHES,
    STATES,
    haversine_miles,
    new_york_timestamp,
    has_valid_coordinates,
)
from milepost.schemas.crashes import CRASH_COLUMNS

# CTEs: ``accidents`` holds the first accident observation per uuid, and ``matches`` joins
# those to the current crashes.
MATCHES = f"""{CRASHES}, {CAPTURES},
accidents AS (
    SELECT *, {new_york_timestamp("pub_millis")} AS clock FROM good WHERE alert_type = 1
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY pub_millis, file_path, line_no) = 1
        AND uuid IS NOT NULL AND {has_valid_coordinates()}),
matches AS (
    SELECT c.year, c.st_case, a.uuid, {haversine_miles("a", "c")} AS miles,
        epoch_ms(a.clock) - epoch_ms(c.clock) AS lag_millis
    FROM cases c JOIN accidents a
        ON a.clock BETWEEN c.clock - INTERVAL 1 HOUR AND c.clock + INTERVAL 1 HOUR
    WHERE {has_valid_coordinates("c.lon", "c.lat")} AND miles <= 0.5)"""

# The ``placed`` CTE assigns a grid cell and month to each alert's latest observation and to
# each current crash.
GRID_POINTS = f"""{CRASHES}, {CAPTURES},
placed AS (
    SELECT floor(16 * lat)::INT AS lat_cell, floor(16 * lon)::INT AS lon_cell, * FROM (
        SELECT lon, lat, year({new_york_timestamp("pub_millis")})::INT AS year,
            month({new_york_timestamp("pub_millis")})::INT AS month, alert_type, NULL AS deaths
        FROM good WHERE uuid IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY uuid ORDER BY pub_millis DESC, file_path DESC, line_no DESC) = 1
        UNION ALL SELECT lon, lat, year, month, NULL, fatals FROM cases)
    WHERE {has_valid_coordinates()})"""

CRASH_LOAD = f"""WITH {CRASHES}
SELECT * EXCLUDE (release_no, clock),
    CASE WHEN year BETWEEN 1 AND 2015 THEN clock END AS crash_datetime
FROM crashes"""

CRASH_LOAD_REJECTS = f"""WITH {CRASHES}
SELECT file_path, line_no, fault[1] AS reason, fault[2] AS field_name, line
FROM crash_records WHERE fault IS NOT NULL"""

STATE_CODE_LOAD = f"WITH {STATES} SELECT * FROM states"

CRASH_RELEASE_UPSERT = f"""WITH {CRASHES}
SELECT year, st_case, release_no, state, fatals, drunk_dr, first_release_no, versions
FROM cases JOIN (
    SELECT year, st_case, min(release_no) AS first_release_no, count(*) AS versions
    FROM crashes GROUP BY ALL) USING (year, st_case)"""

CRASH_TIME_AUDIT = f"""WITH {CRASHES}
SELECT year,
    CASE WHEN year NOT BETWEEN 1 AND 2015 THEN 'year_out_of_range'
        WHEN month > 12 OR day > 31 OR hour > 24 OR minute > 60 THEN 'unknown_code'
        WHEN clock IS NULL THEN 'impossible' ELSE 'ok' END AS status,
    count(*) AS records, sum(fatals)::BIGINT AS fatals
FROM crashes GROUP BY ALL"""

CRASH_STATE_SUMMARY = f"""WITH {CRASHES}, {STATES}
SELECT state, year,
    (SELECT statename FROM states WHERE code = state
        ORDER BY file_path DESC, line_no DESC LIMIT 1) AS statename,
    count(*) AS crashes, sum(fatals)::BIGINT AS fatals,
    100 * avg((rur_urb = 1)::INT) AS rural_pct, 100 * avg((drunk_dr > 0)::INT) AS drunk_pct
FROM cases GROUP BY state, year"""

CRASH_RESPONSE_TIMES = f"""WITH {CRASHES},
responses AS (
    SELECT state, CASE rur_urb WHEN 1 THEN 'rural' WHEN 2 THEN 'urban' ELSE 'other' END AS area,
        arr_hour * 60 + arr_min - not_hour * 60 - not_min AS difference,
        CASE WHEN not_hour < 24 AND arr_hour < 24 AND not_min < 60 AND arr_min < 60
            THEN difference + if(difference < 0, 1440, 0) END AS taken
    FROM cases)
SELECT state, area, count(*) AS crashes, count(taken) AS timed, avg(taken) AS mean_minutes,
    quantile_cont(taken, 0.5) AS median_minutes, quantile_cont(taken, 0.9) AS p90_minutes
FROM responses GROUP BY ALL"""

CRASH_ALERT_MATCHES = f"WITH {MATCHES} SELECT * FROM matches"

CRASH_ALERT_COVERAGE = f"""WITH {MATCHES}
SELECT state, year, rur_urb, count(*) AS crashes, count(clock) FILTER ({has_valid_coordinates()}) AS matchable,
    count(seen) AS "matched", 100 * "matched" / nullif(matchable, 0) AS matched_pct
FROM cases
    LEFT JOIN (SELECT DISTINCT year, st_case, true AS seen FROM matches) USING (year, st_case)
GROUP BY state, year, rur_urb"""

CRASH_ALERT_GRID = f"""WITH {GRID_POINTS}
SELECT lat_cell, lon_cell, year, month,
    count(*) FILTER (alert_type = 1) AS accident_alerts,
    count(*) FILTER (alert_type = 2) AS jam_alerts,
    count(*) FILTER (alert_type IN (3, 4)) AS hazard_alerts,
    count(*) FILTER (alert_type NOT BETWEEN 1 AND 4) AS other_alerts,
    count(deaths) AS crashes, coalesce(sum(deaths), 0)::BIGINT AS fatals
FROM placed WHERE month BETWEEN 1 AND 12 GROUP BY ALL"""

_FIELDS = ", ".join(f'"{name}"' for name in CRASH_COLUMNS)
_CHANGED_FIELDS = ", ".join(
    f"if(now.{name} <> was.{name}, '{name}', NULL)" for name in CRASH_COLUMNS
)

CRASH_VERSION_CHANGES = f"""WITH {CRASHES},
statements AS (
    SELECT release_no, year, st_case, struct_pack({_FIELDS}) AS now FROM crashes
    QUALIFY row_number() OVER (
        PARTITION BY release_no, year, st_case ORDER BY file_path DESC, line_no DESC) = 1)
SELECT release_no, year, st_case, if(was IS NULL, 'added', 'restated') AS change,
    list_filter([{_CHANGED_FIELDS}], lambda name: name IS NOT NULL) AS changed_fields,
    now.state AS state, now.fatals AS fatals, was.fatals AS previous_fatals
FROM (
    SELECT *, lag(now) OVER (PARTITION BY year, st_case ORDER BY release_no) AS was FROM statements)
WHERE now IS DISTINCT FROM was"""

CRASH_TABLE_HISTORY = f"""WITH {CRASHES},
firsts AS (SELECT min(release_no) AS release_no, st_case FROM crashes GROUP BY year, st_case)
SELECT (row_number() OVER in_order)::INT AS version, release_no,
    (sum(count(st_case)) OVER in_order)::BIGINT AS cases,
    lead(release_no) OVER in_order IS NULL AS is_current
FROM (SELECT DISTINCT release_no FROM crash_lines) LEFT JOIN firsts USING (release_no)
GROUP BY release_no WINDOW in_order AS (ORDER BY release_no)"""
