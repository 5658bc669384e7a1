"""Flatten, enrich and filter feed snapshots. An *observation* is one alert in one snapshot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.codes import road_label
from milepost.functions.times import (
    DEFAULT_ZONE,
    Period,
    fractional_hour,
    local_clock,
    utc_clock,
)
from milepost.operators.ordering import last_per_key
from milepost.schemas.snapshots import FEED_ALERT_SCHEMA, WINDOW_COLUMNS

OBSERVATION_ORDER = ("captured_at", "snapshot_id", "alert_pos")

# Maps each flattened observation column to its field path in the alert struct.
_FIELDS = {
    **{name: name for name in FEED_ALERT_SCHEMA.names if name != "location"},
    "lon": "location.x",
    "lat": "location.y",
}


def flatten(snapshots: DataFrame) -> DataFrame:
    """Return one row per observation, with all alert and snapshot fields.

    ``alert_pos`` is the 1-based position in the alerts array. Observations are not filtered or
    deduplicated.
    """
    exploded = snapshots.select("*", F.posexplode("alerts").alias("index", "alert"))
    return exploded.where("alert IS NOT NULL").selectExpr(
        "snapshot_id",
        "index + 1 AS alert_pos",
        *[f"alert.{field_path} AS {name}" for name, field_path in _FIELDS.items()],
        *WINDOW_COLUMNS,
        "region_code",
        "captured_at",
    )


def explode_observations(
    snapshots: DataFrame, required_field: str, *other_fields: str
) -> DataFrame:
    """Return the selected fields of each observation where ``required_field`` is not null.

    Spark reads every field of an exploded struct. Selecting fields before the explode lets the
    scan prune the rest, which account for most of a snapshot's size.
    """
    field_names = (required_field, *other_fields)
    arrays_sql = ", ".join(f"alerts.{_FIELDS[name]}" for name in field_names)
    exploded = snapshots.select("*", F.posexplode(F.expr(f"arrays_zip({arrays_sql})")))
    snapshot_columns = ("snapshot_id", "region_code", "captured_at")
    flattened = exploded.selectExpr(*snapshot_columns, "pos + 1", "col.*").toDF(
        *snapshot_columns, "alert_pos", *field_names
    )
    return flattened.where(F.col(required_field).isNotNull())


def last_observations(snapshots: DataFrame, *fields: str) -> DataFrame:
    """Return the given fields of the latest observation for each uuid.

    Observations are ordered by capture time, snapshot ID and array position.
    """
    return last_per_key(
        explode_observations(snapshots, "uuid", *fields), ["uuid"], OBSERVATION_ORDER
    )


def observation_count(alerts: Column) -> Column:
    """Count the non-null alerts in a snapshot, returning 0 for a null or empty array."""
    return F.zeroifnull(F.array_size(F.array_compact(alerts))).cast("bigint")


def filter_period(observations: DataFrame, period: Period) -> DataFrame:
    return observations.where(period.holds(F.col("pub_millis")))


def filter_city(observations: DataFrame, city: str) -> DataFrame:
    """Filter observations by exact city name. An empty ``city`` disables the filter."""
    return observations.where(F.col("city") == city) if city else observations


def with_local_time(
    observations: DataFrame, time_zone: str = DEFAULT_ZONE
) -> DataFrame:
    return observations.withColumn(
        "local_time", local_clock(F.col("pub_millis"), time_zone)
    )


def with_calendar_features(observations: DataFrame) -> DataFrame:
    """Add the fractional hour, weekday (Monday is 0) and date derived from ``local_time``."""
    local_time = F.col("local_time")
    return observations.withColumns(
        {
            "local_hour": fractional_hour(local_time),
            "weekday": F.weekday(local_time),
            "local_date": local_time.cast("date"),
        }
    )


def label_road_types(observations: DataFrame) -> DataFrame:
    return observations.withColumn("road_label", road_label(F.col("road_type")))


def enrich(observations: DataFrame, time_zone: str = DEFAULT_ZONE) -> DataFrame:
    """Add local time, calendar features and road labels."""
    return label_road_types(
        with_calendar_features(with_local_time(observations, time_zone))
    )


def with_archive_key(snapshots: DataFrame) -> DataFrame:
    """Add ``capture_date`` and ``archive_key``, both based on the UTC capture time.

    The key format is ``R/YYYY-MM-DD/R_YYYY-MM-DD_HH-MM-SS.json``, where ``R`` is the region code.
    """
    captured_utc = utc_clock(F.unix_millis("captured_at"))
    capture_date = captured_utc.cast("date")
    archive_key = F.format_string(
        "%1$s/%2$s/%1$s_%2$s_%3$02d-%4$02d-%5$02d.json",
        "region_code",
        capture_date.cast("string"),
        F.hour(captured_utc),
        F.minute(captured_utc),
        F.second(captured_utc),
    )
    return snapshots.withColumns(
        {"archive_key": archive_key, "capture_date": capture_date}
    )
