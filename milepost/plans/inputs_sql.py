"""DuckDB common table expressions for the decoded inputs, shared by the ``*_sql`` modules."""

from itertools import accumulate

from milepost.functions.codes import ALERT_SUBTYPES, ALERT_TYPES, ROAD_LABELS
from milepost.schemas.crashes import CRASH_FIELDS
from milepost.schemas.waybills import CARRIER_COLUMNS, WAYBILL_FIELDS

WHITESPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_INTEGER = "'[+-]?[0-9]+'"
_DECIMAL = "'[+-]?[0-9]+([.][0-9]+)?'"


def utc_timestamp(millis: str) -> str:
    return f"make_timestamp({millis} * 1000)"


def new_york_timestamp(millis: str) -> str:
    return f"timezone('America/New_York', timezone('UTC', {utc_timestamp(millis)}))"


def code(column: str, vocabulary: tuple[str, ...] = ALERT_TYPES) -> str:
    return f"coalesce(list_position({list(vocabulary)}, upper({column})), 0)"


def has_valid_coordinates(lon: str = "lon", lat: str = "lat") -> str:
    return f"(abs({lon}) <= 180 AND abs({lat}) <= 90)"


def haversine_miles(a: str, b: str) -> str:
    return f"""(2 * 3440.2769 * 1.15078 * asin(least(1, sqrt(
        pow(sin(radians({a}.lat - {b}.lat) / 2), 2) + cos(radians({a}.lat))
        * cos(radians({b}.lat)) * pow(sin(radians({a}.lon - {b}.lon) / 2), 2)))))"""


def summary_stats(column: str) -> str:
    return f"""count({column}) AS n, avg({column}) AS mean, stddev_samp({column}) AS std,
        min({column})::DOUBLE AS min_value, quantile_cont({column}, 0.25) AS q25,
        quantile_cont({column}, 0.5) AS q50, quantile_cont({column}, 0.75) AS q75,
        max({column})::DOUBLE AS max_value"""


def _json_integer(key: str, sql_type: str) -> str:
    is_integer = f"json_type(doc, '$.{key}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(doc ->> '$.{key}' AS {sql_type}) END"


def _json_numeric(key: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR regexp_full_match(doc ->> '$.{key}', {_DECIMAL}) THEN (doc ->> '$.{key}')::DOUBLE END"""


ROAD_LABEL = "CASE WHEN road_type IS NULL THEN 'N/A' {} END".format(
    " ".join(
        f"WHEN road_type = {road_type} THEN '{label}'"
        for road_type, label in ROAD_LABELS.items()
    )
)

# ``parsed`` holds every capture line with its rejection reason; ``good`` holds the decoded alerts.
CAPTURES = f"""
stripped AS (SELECT *, trim(line, {WHITESPACE}) AS body FROM alert_lines WHERE line IS NOT NULL),
documents AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM stripped),
keyed AS (
    SELECT file_path, line_no, line, doc, contains(line, 'jams') AS jam,
        try_cast(regexp_extract(body, '([0-9]{{13}})[}}]$', 1) AS BIGINT) AS stamp,
        doc ->> '$.uuid' AS uuid, doc ->> '$.city' AS city, doc ->> '$.street' AS street,
        doc ->> '$.type' AS type, doc ->> '$.subtype' AS subtype,
        {_json_integer("reportRating", "INT")} AS report_rating,
        {_json_integer("roadType", "INT")} AS road_type,
        {_json_integer("magvar", "INT")} AS magvar,
        {_json_integer("pubMillis", "BIGINT")} AS pub_millis,
        coalesce(try_cast(trunc({_json_numeric("confidence")}) AS INT), 0) AS confidence,
        coalesce(try_cast(trunc({_json_numeric("reliability")}) AS INT), 0) AS reliability,
        {_json_numeric("location.y")} AS latitude, {_json_numeric("location.x")} AS longitude
    FROM documents),
parsed AS (
    SELECT *, CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json_object'
        WHEN pub_millis IS NULL OR pub_millis NOT BETWEEN 0 AND 9999999999999 THEN 'bad_time'
        WHEN latitude IS NULL OR longitude IS NULL THEN 'bad_location' END AS reason
    FROM keyed),
good AS (
    SELECT *, {code("type")} AS alert_type, {code("subtype", ALERT_SUBTYPES)} AS alert_subtype,
        {utc_timestamp("pub_millis")} AS report_time_utc, longitude AS lon, latitude AS lat
    FROM parsed WHERE reason IS NULL AND NOT jam)"""

# CTEs: ``snapshots`` with archive keys, their ``observations``, and the ``latest`` one per uuid.
FEED = """
snapshots AS (
    SELECT *, captured_at::DATE AS capture_date,
        region_code || strftime(captured_at, '/%Y-%m-%d/') || region_code
            || strftime(captured_at, '_%Y-%m-%d_%H-%M-%S.json') AS archive_key,
        coalesce(list_count(alerts), 0) AS observations
    FROM (SELECT * REPLACE (timezone('UTC', captured_at) AS captured_at) FROM feed_snapshots)),
observations AS (
    SELECT * EXCLUDE (alert), alert.*, alert.location.x AS lon, alert.location.y AS lat
    FROM (
        SELECT * EXCLUDE (alerts, observations), unnest(alerts) AS alert,
            generate_subscripts(alerts, 1)::INT AS alert_pos
        FROM snapshots)
    WHERE alert IS NOT NULL),
latest AS (
    SELECT * FROM observations WHERE uuid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY uuid ORDER BY captured_at DESC, snapshot_id DESC, alert_pos DESC) = 1)"""

# The ``edges`` of valid region rings, and the ray-casting predicate for point-in-polygon tests.
REGION_EDGES = """
rings AS (
    SELECT region_code, list_transform(string_split(polygon, ';'),
        lambda corner: try_cast(string_split(corner, ',') AS DOUBLE[])) AS ring
    FROM feed_regions),
edges AS (
    SELECT region_code AS ring_code, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings
    WHERE ring[1] = ring[-1] AND list_bool_and(
        list_transform(ring, lambda corner: len(corner) = 2 AND list_count(corner) = 2)))"""
CROSSES_EDGE = """(a[2] > lat) <> (b[2] > lat)
    AND lon < a[1] + (lat - a[2]) * (b[1] - a[1]) / (b[2] - a[2])"""


def _is_of_type(value: str, type_name: str, sql_type: str) -> str:
    can_cast = f"try_cast({value} AS {'UTINYINT' if type_name == 'byte' else sql_type}) IS NOT NULL"
    pattern = {"bit": "'[01]'", "degrees": _DECIMAL, "double": _DECIMAL}.get(
        type_name, _INTEGER
    )
    return (
        "true"
        if type_name == "text"
        else f"(regexp_full_match({value}, {pattern}) AND {can_cast})"
    )


def _field_error_cases(value: str, field, forbid_tabs: bool) -> str:
    checks = {}
    if field.required:
        checks["empty"] = f"{value} = ''"
    if forbid_tabs:
        checks["tab"] = f"contains({value}, chr(9))"
    if field.max_length:
        checks["too_long"] = f"length({value}) > {field.max_length}"
    matches_type = _is_of_type(value, field.type.name, field.type.sql_type)
    checks["bad_value"] = f"{value} <> '' AND NOT {matches_type}"
    return " ".join(
        f"WHEN {check} THEN ['{reason}', '{field.name}']"
        for reason, check in checks.items()
    )


def _cast_field(value: str, field) -> str:
    return (
        f"""try_cast(nullif({value}, '') AS {field.type.sql_type}) AS "{field.name}" """
    )


_CRASH_VALUES = {
    f"v[{index}]": field for index, field in enumerate(CRASH_FIELDS, start=1)
}

# CTEs: ``crash_records`` with validation errors, valid ``crashes``, and ``cases``, which holds
# the latest record per case.
CRASHES = f"""
crash_records AS (
    SELECT *, CASE WHEN len(v) <> 52 THEN ['field_count', NULL]
        {" ".join(_field_error_cases(value, field, False) for value, field in _CRASH_VALUES.items())}
        END AS fault
    FROM (SELECT *, string_split(line, ',') AS v FROM crash_lines WHERE line_no > 1)),
crashes AS (
    SELECT *, CASE WHEN hour < 24 AND minute < 60
        THEN try(make_timestamp(year, month, day, hour, minute, 0)) END AS clock
    FROM (
        SELECT file_path, line_no, release_no,
            {", ".join(_cast_field(value, field) for value, field in _CRASH_VALUES.items())}
        FROM crash_records WHERE fault IS NULL)),
cases AS (
    SELECT *, longitud::DOUBLE AS lon, latitude::DOUBLE AS lat FROM crashes
    QUALIFY row_number() OVER (
        PARTITION BY year, st_case ORDER BY release_no DESC, file_path DESC, line_no DESC) = 1)"""

STATES = f"""
states AS (
    SELECT file_path, line_no, try_cast(v[1] AS INT) AS code, v[2] AS statename
    FROM (SELECT *, string_split(line, ',') AS v FROM state_lines)
    WHERE len(v) = 2 AND {_is_of_type("v[1]", "int", "INT")} AND length(v[2]) BETWEEN 1 AND 20)"""

_FIELD_OFFSETS = list(accumulate((field.width for field in WAYBILL_FIELDS), initial=0))


def waybills(key_fields_only: bool = False) -> str:
    """Build the CTEs that parse and validate the fixed-width waybills.

    ``waybill_records`` holds the trimmed values ``v`` and validation errors; ``filed`` holds the
    valid records.
    """
    values = {
        f"v[{index}]": field
        for index, field in enumerate(WAYBILL_FIELDS, start=1)
        if field.key or not key_fields_only
    }
    return f"""
cut AS MATERIALIZED (
    SELECT *, list_transform(range(1, 239), lambda i: trim(
        decode(encode(line)[{_FIELD_OFFSETS}[i] + 1 : {_FIELD_OFFSETS}[i + 1]]), {WHITESPACE})) AS v
    FROM waybill_lines),
waybill_records AS MATERIALIZED (
    SELECT *, CASE WHEN strlen(line) < 900 THEN ['short_record', NULL]
        {" ".join(_field_error_cases(value, field, True) for value, field in values.items())}
        END AS fault
    FROM cut),
filed AS (
    SELECT file_path, line_no, {", ".join(_cast_field(value, field) for value, field in values.items())}
    FROM waybill_records WHERE fault IS NULL)"""


_CLEAN_CARRIERS = ", ".join(
    f"CASE {c} WHEN 'CPUS' THEN 'CPRS' WHEN 'CNUS' THEN 'CN' WHEN 'KCSM' THEN 'KCS' ELSE {c} END"
    f" AS {c}"
    for c in CARRIER_COLUMNS
)

# CTEs: ``cleaned`` waybills with normalized carrier codes, and their ``movements``.
MOVEMENTS = f"""{waybills()},
cleaned AS (SELECT * REPLACE ({_CLEAN_CARRIERS}) FROM filed),
routes AS (
    SELECT *, list_value(*COLUMNS('intrchng_._rule_260')) AS via,
        list_value(*COLUMNS('intrchng_rr_._alpha')) AS bridges,
        list_value(*COLUMNS('^rr_dist_')) AS distances,
        list_position(list_transform(via || [NULL], lambda stop: stop IS NULL), true) AS last_no
    FROM cleaned),
movements AS (
    SELECT file_path, line_no, i::INT AS movement_no,
        CASE i WHEN 1 THEN orig_rr_alpha WHEN last_no THEN term_rr_alpha
            ELSE bridges[i - 1] END AS railroad,
        CASE i WHEN 1 THEN orig_splc ELSE via[i - 1] END AS orig_splc_or_rule260,
        CASE i WHEN last_no THEN dest_splc ELSE via[i] END AS dest_splc_or_rule260,
        CASE WHEN i > 1 AND i = last_no THEN term_rr_dist ELSE distances[i] END AS miles,
        expanded_carloads, expanded_tons, tofc_service_code
    FROM (SELECT *, unnest(generate_series(1, last_no)) AS i FROM routes))"""


def connected_components(nodes_sql: str, edges_sql: str) -> str:
    """Build the ``components(node, root)`` CTE. Edges must be listed in both directions."""
    return f"""
links(a, b) AS MATERIALIZED ({edges_sql}),
reached(node, root) AS (
    SELECT node, node FROM ({nodes_sql}) AS listed(node)
    UNION SELECT b, root FROM reached JOIN links ON a = node WHERE root < b),
components AS (SELECT node, min(root) AS root FROM reached GROUP BY node)"""
