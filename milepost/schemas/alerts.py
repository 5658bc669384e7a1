"""Schema and validation rules for the decoded alerts table."""

from dataclasses import replace

from milepost.schemas.fields import (
    BIGINT,
    DEGREES,
    INSTANT,
    SMALLINT,
    TEXT,
    Field,
    fields,
)

# Extracts format coordinates as doubles, so very small values use scientific notation.
_DEGREES_WITH_EXPONENT = replace(
    DEGREES, pattern=DEGREES.pattern + "(?:[eE][+-]?[0-9]+)?"
)

ALERT_FIELDS = (
    Field("uuid", TEXT),
    Field("city", TEXT, required=False, max_length=64),
    *fields("report_rating confidence reliability", SMALLINT, required=False),
    *fields("alert_type alert_subtype", SMALLINT),
    *fields("road_type magvar", SMALLINT, required=False),
    Field("street", TEXT, required=False, max_length=128),
    Field("pub_millis", BIGINT),
    Field("report_time_utc", INSTANT),
    *fields("latitude longitude", _DEGREES_WITH_EXPONENT),
)

ALERT_COLUMNS = tuple(field.name for field in ALERT_FIELDS)

# Schema of decoded alerts in the alert store, keyed by source file and line number.
DECODED_SCHEMA = (
    "file_path string, line_no bigint, uuid string, city string, report_rating int, "
    "confidence int, reliability int, alert_type int, alert_subtype int, road_type int, "
    "magvar int, street string, pub_millis bigint, report_time_utc timestamp, "
    "latitude double, longitude double"
)
