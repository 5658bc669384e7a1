"""DuckDB SQL equivalents of the queries in :mod:`milepost.plans.captures`."""

from milepost.plans.inputs_sql import (
    WHITESPACE,
    CAPTURES,
    CROSSES_EDGE,
    REGION_EDGES,
    summary_stats,
    haversine_miles,
    new_york_timestamp,
    utc_timestamp,
)
from milepost.schemas.alerts import ALERT_COLUMNS

_DECODED_COLUMNS = ", ".join(ALERT_COLUMNS)
_IN_2016 = "(NOT jam AND stamp >= 1451606400000 AND stamp < 1483228799000)"
_IN_AUGUST = "(NOT jam AND stamp >= 1501545600000 AND stamp < 1504223999000)"
_SAFETY_DAY_FILTER = (
    "alert_subtype IN (1, 2, 13) AND report_time_utc::DATE = DATE '2017-06-08'"
)
_SAFETY_SUBTYPE_PATTERN = (
    "'ACCIDENT_MINOR|ACCIDENT_MAJOR|HAZARD_ON_SHOULDER_CAR_STOPPED'"
)

ALERT_STUDY_EXPORT = (
    f"WITH {CAPTURES} SELECT {_DECODED_COLUMNS} FROM good WHERE {_IN_2016}"
)

ACCIDENT_FILE_STUDY_EXPORT = f"""WITH {CAPTURES}
SELECT {_DECODED_COLUMNS} FROM good WHERE {_IN_AUGUST} AND file_path IN (
    SELECT file_path FROM parsed WHERE {_IN_AUGUST} AND contains(line, 'ACCIDENT'))"""

CAPTURE_INGEST_COUNTERS = f"""WITH {CAPTURES}
SELECT (SELECT count(DISTINCT file_path) FROM alert_lines) AS files_examined,
    count(DISTINCT file_path) AS files_matched, count(*) AS total_lines,
    count(*) FILTER (jam) AS jams_skipped,
    count(*) FILTER (NOT jam AND {_IN_2016} IS NOT TRUE) AS filtered_out,
    count(*) FILTER ({_IN_2016} AND reason IS NOT NULL) AS rejected,
    count(*) FILTER ({_IN_2016} AND reason IS NULL) AS decoded,
    count(DISTINCT [uuid]) FILTER ({_IN_2016} AND reason IS NULL) AS study_size
FROM parsed WHERE file_path IN (SELECT file_path FROM parsed WHERE {_IN_2016})"""

CAPTURE_CORPUS_COUNTS = """
WITH files AS (SELECT file_path, count(line) AS lines FROM alert_lines GROUP BY file_path)
SELECT left(file_path, i) AS folder, count(*) AS files, count(*) FILTER (lines = 0) AS empty_files,
    sum(lines)::BIGINT AS line_count
FROM (SELECT *, unnest(generate_series(0, length(file_path))) AS i FROM files)
WHERE i = 0 OR file_path[i] = '/' GROUP BY folder"""

DISTINCT_CAPTURE_LINES = """
SELECT line, count(*) AS copies, count(DISTINCT file_path) AS files,
    min(file_path) AS first_file_path
FROM alert_lines WHERE NOT contains(line, 'jams') GROUP BY line"""

ALERT_DUPLICATE_REPORT = """
SELECT line, file_path, count(*) - 1 AS extra_copies
FROM alert_lines WHERE NOT contains(line, 'jams') GROUP BY ALL HAVING count(*) > 1"""

SUBTYPE_FILE_SELECTION = f"""WITH {CAPTURES},
tested AS (
    SELECT *, regexp_matches(line, {_SAFETY_SUBTYPE_PATTERN}) AS named,
        pub_millis >= 1496880000000 AND pub_millis < 1496966399000 AS published
    FROM parsed WHERE NOT jam)
SELECT file_path,
    count(*) FILTER (published AND regexp_full_match(subtype, {_SAFETY_SUBTYPE_PATTERN})) > 0 AS by_fields,
    count(*) FILTER (published AND named) > 0 AS by_text_and_time,
    count(*) FILTER (named AND stamp >= 1496880000000 AND stamp < 1496966399000) > 0 AS by_text
FROM tested GROUP BY file_path HAVING by_fields OR by_text_and_time OR by_text"""

CAPTURE_SUBSET_WRITE = f"""WITH {CAPTURES}
SELECT file_path, line_no, line FROM parsed
WHERE file_path IN (SELECT file_path FROM good WHERE {_SAFETY_DAY_FILTER})"""

DECODE_ALERTS = (
    f"WITH {CAPTURES} SELECT file_path, line_no, {_DECODED_COLUMNS} FROM good"
)

SUBTYPE_DAY_EXTRACT = f"{DECODE_ALERTS} WHERE {_SAFETY_DAY_FILTER}"

ALERT_LINE_QUARANTINE = f"""WITH {CAPTURES}
SELECT file_path, line_no, reason, line FROM parsed WHERE NOT jam AND reason IS NOT NULL"""

ALERT_TABLE_LOAD = f"""WITH {CAPTURES}
SELECT uuid, nullif(city, '') AS city, report_rating::SMALLINT AS report_rating,
    confidence::SMALLINT AS confidence, reliability::SMALLINT AS reliability,
    alert_type::SMALLINT AS alert_type, alert_subtype::SMALLINT AS alert_subtype,
    road_type::SMALLINT AS road_type, magvar::SMALLINT AS magvar, nullif(street, '') AS street,
    pub_millis, {utc_timestamp("(pub_millis + 500) // 1000 * 1000")} AS report_time_utc,
    lat::VARCHAR::DECIMAL(9, 6) AS latitude, lon::VARCHAR::DECIMAL(9, 6) AS longitude
FROM good
WHERE uuid <> '' AND length(coalesce(city, '')) <= 64 AND length(coalesce(street, '')) <= 128
    AND least(report_rating, confidence, reliability, road_type, magvar) >= -32768
    AND greatest(report_rating, confidence, reliability, road_type, magvar) <= 32767
    AND greatest(abs(lat), abs(lon)) < 999.9999995"""

ALERT_STORE_INCREMENTAL_LOAD = f"""WITH {CAPTURES}
SELECT report_time_utc::DATE AS report_date, count(*) AS observations,
    count(DISTINCT uuid) AS alerts, count(DISTINCT file_path) AS files
FROM good GROUP BY ALL"""

ALERT_OBSERVATION_HISTORY = f"""WITH {CAPTURES}
SELECT file_path, line_no, uuid,
    row_number() OVER (PARTITION BY uuid ORDER BY pub_millis, file_path, line_no) AS observation_no,
    count(*) OVER (PARTITION BY uuid) AS observations,
    pub_millis, alert_subtype, confidence, reliability
FROM good"""

COLLAPSE_ALERTS = f"""WITH {CAPTURES}
SELECT {_DECODED_COLUMNS}, min(report_time_utc) OVER (PARTITION BY uuid) AS first_report_time_utc,
    count(*) OVER (PARTITION BY uuid) AS observations
FROM good WHERE uuid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY uuid ORDER BY pub_millis DESC, file_path DESC, line_no DESC) = 1"""

ALERT_COUNTS = f"""WITH {CAPTURES}
SELECT CASE grouping(local_hour, road_type, alert_type, alert_subtype)
        WHEN 7 THEN 'hour' WHEN 11 THEN 'road_type' WHEN 13 THEN 'type' WHEN 14 THEN 'subtype'
        ELSE 'type_subtype' END AS breakdown,
    local_hour, road_type, alert_type, alert_subtype, count(*) AS observations
FROM (SELECT *, hour({new_york_timestamp("pub_millis")})::INT AS local_hour FROM good)
GROUP BY GROUPING SETS (
    local_hour, road_type, alert_type, alert_subtype, (alert_type, alert_subtype))"""

WEEKLY_SUBTYPE_RATINGS = f"""WITH {CAPTURES}
SELECT date_trunc('week', report_time_utc)::DATE AS week_start, alert_subtype,
    count(*) AS observations, {summary_stats("report_rating")}
FROM good WHERE alert_subtype IN (1, 2, 13) GROUP BY ALL"""

UNKNOWN_ALERT_CODES = f"""WITH {CAPTURES}
SELECT field_name, name, count(*) AS observations, count(DISTINCT uuid) AS alerts,
    min(pub_millis) AS first_pub_millis, max(pub_millis) AS last_pub_millis
FROM (
    SELECT 'type' AS field_name, upper(type) AS name, * FROM good WHERE alert_type = 0
    UNION ALL SELECT 'subtype', upper(subtype), * FROM good WHERE alert_subtype = 0)
WHERE name <> '' GROUP BY ALL"""

ALERT_KEY_INVENTORY = f"""WITH {CAPTURES}
SELECT entry.key AS json_key,
    CASE WHEN entry.type = 'VARCHAR' THEN 'string'
        WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(entry.type) END AS json_type,
    count(*) AS observations, count(DISTINCT file_path) AS files,
    min(pub_millis) AS first_pub_millis, max(pub_millis) AS last_pub_millis
FROM good, LATERAL json_each(doc) AS entry GROUP BY ALL"""

TEXT_FILTER_LOSSES = f"""WITH {CAPTURES}
SELECT date_trunc('month', {utc_timestamp("pub_millis")})::DATE AS month_start,
    count(*) AS observations, count(*) FILTER (jam) AS lost_to_jams,
    count(*) FILTER (NOT jam AND stamp IS NULL) AS no_stamp,
    count(*) FILTER (NOT jam AND stamp <> pub_millis) AS wrong_stamp,
    count(*) FILTER (NOT jam AND stamp = pub_millis) AS kept
FROM parsed WHERE reason IS NULL GROUP BY ALL"""

ASSIGN_REGIONS = f"""WITH {CAPTURES}, {REGION_EDGES}
SELECT file_path, line_no, ring_code AS region_code, uuid
FROM good JOIN edges ON {CROSSES_EDGE} GROUP BY ALL HAVING count(*) & 1 = 1"""

NAMED_GROUP_STUDY = f"""WITH {CAPTURES},
selectors AS (
    SELECT file_path, min(line_no) AS selected_by_line_no, 'ACCIDENT' AS selected_type,
        arg_min(stamp, line_no) AS selected_millis
    FROM parsed
    WHERE {_IN_2016} AND regexp_matches(trim(line, {WHITESPACE}), 'ACCIDENT.*[0-9]{{13}}[}}]$')
    GROUP BY file_path)
SELECT file_path, line_no, hits.stamp AS match_millis, selected_by_line_no, selected_type,
    selected_millis, good.line IS NOT NULL AS decoded, uuid, alert_type, pub_millis
FROM (SELECT file_path, line_no, stamp FROM parsed WHERE {_IN_2016}) hits
    JOIN selectors USING (file_path) LEFT JOIN good USING (file_path, line_no)"""

ALERT_TABLE_REJECTS = f"""WITH {CAPTURES},
judged AS (
    SELECT * REPLACE (nullif(uuid, '') AS uuid, nullif(city, '') AS city,
        nullif(street, '') AS street), CASE
        WHEN coalesce(uuid, '') = '' THEN 'uuid'
        WHEN length(city) > 64 THEN 'city'
        WHEN report_rating NOT BETWEEN -32768 AND 32767 THEN 'report_rating'
        WHEN confidence NOT BETWEEN -32768 AND 32767 THEN 'confidence'
        WHEN reliability NOT BETWEEN -32768 AND 32767 THEN 'reliability'
        WHEN road_type NOT BETWEEN -32768 AND 32767 THEN 'road_type'
        WHEN magvar NOT BETWEEN -32768 AND 32767 THEN 'magvar'
        WHEN length(street) > 128 THEN 'street'
        WHEN abs(latitude) >= 999.9999995 THEN 'latitude'
        WHEN abs(longitude) >= 999.9999995 THEN 'longitude' END AS field_name
    FROM good)
SELECT {_DECODED_COLUMNS}, CASE WHEN field_name = 'uuid' THEN 'empty'
    WHEN field_name IN ('city', 'street') THEN 'too_long' ELSE 'bad_value' END AS reason, field_name
FROM judged WHERE field_name IS NOT NULL"""


def _json_number(
    json_expr: str, key: str, sql_type: str, *extra_json_types: str
) -> str:
    is_number = f"json_type({json_expr}, '$.{key}') IN {['BIGINT', 'UBIGINT', *extra_json_types]}"
    return f"CASE WHEN {is_number} THEN try_cast({json_expr} ->> '$.{key}' AS {sql_type}) END"


JAM_RECORD_DECODE = f"""WITH {CAPTURES},
listed AS (
    SELECT file_path, line_no, {_json_number("doc", "endTimeMillis", "BIGINT")} AS millis,
        unnest(jams) AS jam, generate_subscripts(jams, 1) AS place
    FROM (SELECT *, json_extract(doc, '$.jams[*]') AS jams FROM documents)),
tracked AS (
    SELECT *, [{{lon: {_json_number("p", "x", "DOUBLE", "DOUBLE")},
        lat: {_json_number("p", "y", "DOUBLE", "DOUBLE")}}} FOR p IN listed_points] AS track,
        list_bool_and([(abs(p.lon) <= 180 AND abs(p.lat) <= 90) IS TRUE FOR p IN track]) AS whole
    FROM (SELECT *, json_extract(jam, '$.line[*]') AS listed_points FROM listed)
    WHERE json_type(jam) = 'OBJECT')
SELECT file_path, line_no, place::INT AS jam_pos, {_json_number("jam", "level", "INT")} AS level,
    if(millis BETWEEN 0 AND 9999999999999, millis, NULL) AS end_time_millis,
    len(track)::INT AS points,
    if(whole, track[1].lon, NULL) AS start_lon, if(whole, track[1].lat, NULL) AS start_lat,
    if(whole, list_sum([0] || [{haversine_miles("track[i]", "track[i + 1]")}
        FOR i IN range(1, len(track))]), NULL) AS miles
FROM tracked"""

CAPTURE_CONTENT_INDEX = f"""WITH {CAPTURES},
published AS (
    SELECT file_path, count(*) AS good_lines, min(pub_millis) AS low, max(pub_millis) AS high,
        list(DISTINCT alert_subtype::INT ORDER BY alert_subtype::INT) AS codes,
        bool_or({_SAFETY_DAY_FILTER}) AS has_hit
    FROM good GROUP BY file_path),
stamped AS (
    SELECT file_path, min(stamp) AS min_stamp, max(stamp) AS max_stamp
    FROM parsed WHERE NOT jam GROUP BY file_path)
SELECT file_path, coalesce(good_lines, 0) AS good_lines, low AS min_pub_millis,
    high AS max_pub_millis, coalesce(codes, []) AS subtypes, min_stamp, max_stamp,
    (list_has_any(codes, [1, 2, 13]) AND high >= 1496880000000 AND low < 1496966400000) IS TRUE
        AS candidate,
    has_hit IS TRUE AS selected
FROM (SELECT DISTINCT file_path FROM alert_lines)
    LEFT JOIN published USING (file_path) LEFT JOIN stamped USING (file_path)"""

# The standard searches in DuckDB's regex dialect, which lacks backreferences and lookbehind.
# Each entry is (required prefix, match pattern, pattern that extracts the value from the match).
_EQUAL_SCORES = "|".join(f'{digit},"confidence":{digit},' for digit in range(10))
_SEARCH_PATTERNS = (
    ("", r'"location":\{"x"', None),
    ("", r"\d{0,13}\}$", None),
    ("", f'"reportRating":(?:{_EQUAL_SCORES})', r"(\d)"),
    ("", r'(?i:"subtype":"accident_)\w+', r"(\w+)$"),
    ("", r"^[\]\[]+$", "(.+)"),
    (",", r'"\w+":true', r"(\w+)"),
)


def _search(
    pattern_no: int, prefix: str, match_pattern: str, value_pattern: str | None
) -> str:
    pattern = f"'^((?s:.*?){prefix})({match_pattern})'"
    value_expr = (
        f"regexp_extract(matched, '{value_pattern}', 1)"
        if value_pattern
        else "NULL::VARCHAR"
    )
    return f"""
SELECT {pattern_no} AS pattern_no, file_path, line_no,
    length(regexp_extract(body, {pattern}, 1))::INT + 1 AS match_start,
    regexp_extract(body, {pattern}, 2) AS matched, {value_expr} AS value
FROM stripped WHERE NOT contains(line, 'jams') AND regexp_matches(body, {pattern})
"""


CAPTURE_PATTERN_SEARCH = f"WITH {CAPTURES}" + "UNION ALL".join(
    _search(pattern_no, *search)
    for pattern_no, search in enumerate(_SEARCH_PATTERNS, start=1)
)

# Java formats very large and very small doubles in scientific notation.
_JAVA_DOUBLE_STRING = r"""if(abs(value::DOUBLE) >= 1e7 OR abs(nullif(value::DOUBLE, 0)) < 1e-3,
    regexp_replace(printf('%.14E', value::DOUBLE), '(\.\d+?)0*E\+?(-?)0?', '\1E\2'),
    value ->> '$')"""

ALERT_ALL_KEYS_EXPORT = f"""WITH RECURSIVE {CAPTURES},
members(file_path, line_no, name, value) AS (
    SELECT file_path, line_no, NULL::VARCHAR, doc FROM good
    UNION ALL
    SELECT file_path, line_no, concat_ws('.', name, member.key), arg_max(member.value, member.id)
    FROM (FROM members WHERE json_type(value) = 'OBJECT') AS parent, json_each(parent.value) member
    GROUP BY ALL),
leaves AS (
    SELECT file_path, line_no, name, json_type(value) AS kind,
        if(kind = 'DOUBLE', {_JAVA_DOUBLE_STRING}, value ->> '$') AS text,
        kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number
    FROM members WHERE kind NOT IN ('OBJECT', 'NULL')),
types AS (
    SELECT name, CASE
        WHEN bool_and(kind LIKE '%INT' AND try_cast(text AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN bool_or(is_number)
            AND bool_and(is_number OR regexp_full_match(text, '[+-]?[0-9]+([.][0-9]+)?'))
            THEN 'double'
        WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean' ELSE 'string' END AS type
    FROM leaves GROUP BY name)
SELECT file_path, line_no, list({{
        'name': name, 'type': type,
        'number': if(type IN ('bigint', 'double'), try_cast(text AS DOUBLE), NULL),
        'text': if(type IN ('bigint', 'double'), NULL, text)}} ORDER BY name) AS cells
FROM leaves JOIN types USING (name) GROUP BY ALL"""
