"""DuckDB SQL queries that produce the same final results as :mod:`milepost.plans.streams`."""

from milepost.plans.inputs_sql import (
    CAPTURES,
    CROSSES_EDGE,
    FEED,
    REGION_EDGES,
    code,
    utc_timestamp,
)

_HAS_VALID_PUB_TIME = "pub_millis BETWEEN 0 AND 9999999999999"

STREAM_SNAPSHOT_ARCHIVE = f"""WITH {FEED}
SELECT snapshot_id, archive_key, region_code, capture_date, observations FROM snapshots"""

STREAM_DISTINCT_ALERTS = f"""WITH {FEED}
SELECT DISTINCT uuid, pub_millis, type, subtype FROM observations
WHERE uuid IS NOT NULL AND {_HAS_VALID_PUB_TIME}"""

STREAM_HOURLY_ALERT_COUNTS = f"""WITH {FEED}
SELECT region_code, date_trunc('hour', {utc_timestamp("pub_millis")}) AS hour_start,
    {code("type")} AS alert_type, count(*) AS observations, avg(reliability) AS mean_reliability
FROM observations WHERE {_HAS_VALID_PUB_TIME} GROUP BY ALL"""

STREAM_ALERT_EPISODES = f"""WITH {FEED},
steps AS (
    SELECT *, captured_at > lag(captured_at) OVER (PARTITION BY uuid ORDER BY captured_at)
        + INTERVAL 15 MINUTE AS resumes
    FROM observations WHERE uuid IS NOT NULL),
episodes AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY uuid ORDER BY captured_at) AS episode
    FROM steps)
SELECT uuid, min(captured_at) AS first_seen, max(captured_at) AS last_seen,
    count(*) AS observations, max(reliability) AS max_reliability
FROM episodes GROUP BY uuid, episode"""

STREAM_ACCIDENT_JAM_PAIRS = f"""WITH {FEED},
reports AS (
    SELECT DISTINCT city, street, uuid, upper(type) AS type, pub_millis FROM observations
    WHERE city <> '' AND street <> '' AND {_HAS_VALID_PUB_TIME})
SELECT city, street, a.uuid AS accident_uuid, a.pub_millis AS accident_pub_millis,
    j.uuid AS jam_uuid, j.pub_millis AS jam_pub_millis
FROM reports a JOIN reports j USING (city, street)
WHERE a.type = 'ACCIDENT' AND j.type = 'JAM' AND a.uuid <> j.uuid
    AND j.pub_millis - a.pub_millis BETWEEN 0 AND 1800000"""

STREAM_CAPTURE_DECODE = f"""WITH {CAPTURES}
SELECT file_path, count(jam) AS line_count, count(*) FILTER (jam) AS jams_skipped,
    count(*) FILTER (NOT jam AND reason IS NULL) AS decoded,
    count(*) FILTER (NOT jam AND reason IS NOT NULL) AS rejected
FROM (SELECT DISTINCT file_path FROM alert_lines) LEFT JOIN parsed USING (file_path)
GROUP BY file_path"""

STREAM_REGION_COUNTS = f"""WITH {CAPTURES}, {REGION_EDGES},
inside AS (
    SELECT file_path, line_no, ring_code AS region_code
    FROM good JOIN edges ON {CROSSES_EDGE} GROUP BY ALL HAVING count(*) & 1 = 1)
SELECT region_code, report_time_utc::DATE AS report_date, count(*) AS observations,
    count(*) FILTER (alert_type = 1) AS accidents
FROM good LEFT JOIN inside USING (file_path, line_no) GROUP BY ALL"""
