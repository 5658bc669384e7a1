"""DuckDB SQL queries that produce the same results as :mod:`milepost.plans.feed`."""

from milepost.plans.inputs_sql import (
    CROSSES_EDGE,
    FEED,
    REGION_EDGES,
    ROAD_LABEL,
    connected_components,
    summary_stats,
    haversine_miles,
    new_york_timestamp,
    has_valid_coordinates,
)

_FLAT_COLUMNS = """snapshot_id, alert_pos, uuid, city, street, type, subtype, report_rating, confidence,
    reliability, road_type, magvar, pub_millis, report_description, lon, lat,
    start_time, end_time, start_time_millis, end_time_millis"""

_JULY_OBSERVATIONS = f"""{FEED},
july AS (
    SELECT *, {new_york_timestamp("pub_millis")} AS local_time FROM observations
    WHERE pub_millis > epoch_ms(TIMESTAMPTZ '2017-07-01 00:00:00-04')
        AND pub_millis < epoch_ms(TIMESTAMPTZ '2017-07-29 00:00:00-04'))"""

_ARCHIVE = f"""{FEED},
archive AS (
    SELECT * FROM snapshots QUALIFY row_number() OVER (
        PARTITION BY archive_key ORDER BY landed_at DESC, snapshot_id DESC) = 1)"""

FLATTEN_SNAPSHOTS = (
    f"WITH {FEED} SELECT {_FLAT_COLUMNS}, region_code, captured_at FROM observations"
)

SNAPSHOT_EXPLORATION_EXPORT = f"""WITH {_JULY_OBSERVATIONS}
SELECT {_FLAT_COLUMNS}, local_time,
    hour(local_time) + minute(local_time) / 60 + second(local_time) / 3600 AS local_hour,
    (isodow(local_time) - 1)::INT AS weekday, local_time::DATE AS local_date,
    {ROAD_LABEL} AS road_label
FROM july"""

SNAPSHOT_EXPLORATION_STATS = f"WITH {_JULY_OBSERVATIONS}" + " UNION ALL ".join(
    f"""
SELECT '{field}' AS group_field, {field} AS group_value, '{measure}' AS measure,
    {summary_stats(measure)}
FROM july WHERE {field} IS NOT NULL GROUP BY {field}"""
    for field in ("type", "subtype")
    for measure in ("report_rating", "reliability", "confidence")
)

SCORE_MEANS = f"""WITH {_JULY_OBSERVATIONS}
SELECT count(*) AS observations, avg(report_rating) AS mean_report_rating,
    avg(reliability) AS mean_reliability
FROM july"""

CITY_DAILY_ALERTS = f"""WITH {_JULY_OBSERVATIONS}
SELECT local_time::DATE AS local_date, type, count(*) AS observations,
    count(DISTINCT uuid) AS alerts, avg(reliability) AS mean_reliability
FROM july WHERE city = 'Port Alderwick, MA' GROUP BY ALL"""

WEEKDAY_HOUR_ROAD_PROFILE = f"""WITH {FEED},
counts AS (
    SELECT {ROAD_LABEL} AS road_label, (isodow({new_york_timestamp("pub_millis")}) - 1)::INT AS weekday,
        hour({new_york_timestamp("pub_millis")})::INT AS local_hour, count(*) AS alerts
    FROM latest WHERE pub_millis BETWEEN 0 AND 9999999999999 GROUP BY ALL)
SELECT *, alerts / sum(alerts) OVER (PARTITION BY road_label) AS share FROM counts"""

TOP_ACCIDENT_STREETS = f"""WITH {FEED},
counts AS (
    SELECT city, street, count(DISTINCT uuid) AS accidents FROM observations
    WHERE upper(type) = 'ACCIDENT' AND uuid IS NOT NULL AND city <> '' AND street <> ''
    GROUP BY ALL)
SELECT city,
    (row_number() OVER (PARTITION BY city ORDER BY accidents DESC, street))::INT AS street_rank,
    street, accidents
FROM counts QUALIFY street_rank <= 10"""

SNAPSHOT_ARCHIVE_WRITE = f"""WITH {_ARCHIVE}
SELECT archive_key, region_code, capture_date, snapshot_id, observations FROM archive"""

ARCHIVE_PREFIX_SCAN = f"""WITH {_ARCHIVE}
SELECT archive_key, capture_date, snapshot_id, start_time_millis, end_time_millis, observations
FROM archive WHERE starts_with(archive_key, 'MA/')"""

ARCHIVE_DAILY_COMPACTION = f"""WITH {FEED}
SELECT region_code, capture_date, count(*) AS snapshots, sum(observations)::BIGINT AS observations,
    (SELECT count(DISTINCT uuid) FROM observations o
        WHERE o.region_code = s.region_code AND o.capture_date = s.capture_date) AS alerts,
    min(captured_at) AS first_captured_at, max(captured_at) AS last_captured_at
FROM snapshots s GROUP BY region_code, capture_date"""

CURRENT_ALERTS_UPSERT = f"""WITH {FEED},
spans AS (
    SELECT uuid, min(captured_at) AS first_captured_at, max(captured_at) AS last_captured_at,
        count(*) AS observations
    FROM observations GROUP BY uuid)
SELECT uuid, snapshot_id, region_code, type, subtype, confidence, reliability, pub_millis, lon, lat,
    first_captured_at, last_captured_at, observations
FROM latest JOIN spans USING (uuid)"""

SNAPSHOT_CHANGES = f"""WITH {FEED},
polls AS (
    SELECT *, coalesce(list_distinct(list_transform(alerts, lambda a: a.uuid)), []) AS now
    FROM snapshots QUALIFY row_number() OVER (
        PARTITION BY region_code, captured_at ORDER BY landed_at DESC, snapshot_id DESC) = 1),
steps AS (
    SELECT *, lag(captured_at) OVER w AS previous_captured_at, lag(now, 1, []) OVER w AS earlier
    FROM polls WINDOW w AS (PARTITION BY region_code ORDER BY captured_at))
SELECT region_code, captured_at, previous_captured_at,
    len(list_filter(now, lambda u: NOT list_contains(earlier, u))) AS appeared,
    len(list_filter(now, lambda u: list_contains(earlier, u))) AS stayed,
    len(list_filter(earlier, lambda u: NOT list_contains(now, u))) AS cleared
FROM steps"""

FEED_GAP_REPORT = f"""WITH {FEED}
SELECT region_code,
    lag(captured_at) OVER (PARTITION BY region_code ORDER BY captured_at) AS gap_start,
    captured_at AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM snapshots QUALIFY epoch_us(gap_end) - epoch_us(gap_start) > 450000000"""

REGION_OVERLAP_DUPLICATES = f"""WITH {FEED},
members AS (
    SELECT *, count(*) OVER (PARTITION BY region_code) AS size
    FROM (SELECT DISTINCT region_code, uuid FROM observations WHERE uuid IS NOT NULL))
SELECT a.region_code AS region_a, b.region_code AS region_b, count(*) AS shared_alerts,
    a.size AS alerts_a, b.size AS alerts_b
FROM members a JOIN members b ON a.uuid = b.uuid AND a.region_code < b.region_code GROUP BY ALL"""

REGION_COVERAGE_AUDIT = f"""WITH {FEED}, {REGION_EDGES},
inside AS (
    SELECT snapshot_id, alert_pos, bool_or(ring_code = region_code) AS own
    FROM (
        SELECT snapshot_id, alert_pos, region_code, ring_code
        FROM observations JOIN edges ON {CROSSES_EDGE} GROUP BY ALL HAVING count(*) & 1 = 1)
    GROUP BY ALL)
SELECT region_code, count(alert_pos) AS observations,
    count(alert_pos) FILTER ({has_valid_coordinates()} IS NOT TRUE) AS no_position,
    count(*) FILTER ({has_valid_coordinates()} AND own) AS in_own,
    count(*) FILTER ({has_valid_coordinates()} AND NOT own) AS in_other,
    count(*) FILTER ({has_valid_coordinates()} AND own IS NULL) AS in_none
FROM feed_regions LEFT JOIN observations USING (region_code)
    LEFT JOIN inside USING (snapshot_id, alert_pos)
GROUP BY region_code"""

_SAME_INCIDENT = f"""
    SELECT a.uuid, b.uuid FROM accidents a JOIN accidents b
        ON b.pub_millis BETWEEN a.pub_millis - 1800000 AND a.pub_millis + 1800000
    WHERE {haversine_miles("a", "b")} <= 0.5"""

INCIDENT_CLUSTERS = f"""WITH RECURSIVE {FEED},
accidents AS (
    SELECT * FROM latest
    WHERE upper(type) = 'ACCIDENT' AND {has_valid_coordinates()} AND pub_millis BETWEEN 0 AND 9999999999999),
{connected_components("SELECT uuid FROM accidents", _SAME_INCIDENT)}
SELECT uuid, root AS incident_id, count(*) OVER w AS incident_alerts,
    min(pub_millis) OVER w AS first_pub_millis
FROM accidents JOIN components ON node = uuid WINDOW w AS (PARTITION BY root)"""

_ADJACENT_CELLS = """
    SELECT a.cell, b.cell FROM hot a JOIN hot b
        ON b.cell[1] BETWEEN a.cell[1] - 1 AND a.cell[1] + 1 AND abs(a.cell[2] - b.cell[2]) <= 1"""

ACCIDENT_HOTSPOT_ZONES = f"""WITH RECURSIVE {FEED},
hot AS (
    SELECT [floor(64 * lat)::INT, floor(64 * lon)::INT] AS cell, count(DISTINCT uuid) AS accidents
    FROM observations WHERE upper(type) = 'ACCIDENT' AND {has_valid_coordinates()}
    GROUP BY ALL HAVING accidents >= 3),
{connected_components("SELECT cell FROM hot", _ADJACENT_CELLS)}
SELECT cell[1] AS lat_cell, cell[2] AS lon_cell, accidents,
    root[1] AS zone_lat_cell, root[2] AS zone_lon_cell,
    count(*) OVER w AS zone_cells, (sum(accidents) OVER w)::BIGINT AS zone_accidents
FROM hot JOIN components ON node = cell WINDOW w AS (PARTITION BY root)"""
