"""Schema for feed snapshots: one delivered document with its time window and alerts."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct_fields(names: str, data_type: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name in names.split()]


FEED_ALERT_SCHEMA = StructType(
    _struct_fields("uuid city street type subtype", StringType())
    + _struct_fields(
        "report_rating confidence reliability road_type magvar", IntegerType()
    )
    + _struct_fields("location", StructType(_struct_fields("x y", DoubleType())))
    + _struct_fields("pub_millis", LongType())
    + _struct_fields("report_description", StringType())
)

SNAPSHOT_SCHEMA = StructType(
    _struct_fields("snapshot_id", LongType())
    + _struct_fields("region_code", StringType())
    + _struct_fields("captured_at landed_at", TimestampType())
    + _struct_fields("start_time end_time", StringType())
    + _struct_fields("start_time_millis end_time_millis", LongType())
    + _struct_fields("alerts", ArrayType(FEED_ALERT_SCHEMA))
)

WINDOW_COLUMNS = ("start_time", "end_time", "start_time_millis", "end_time_millis")

# When a poll is delivered more than once, deduplication keeps the latest by these columns.
DELIVERY_ORDER = ("landed_at", "snapshot_id")


def json_key(column: str) -> str:
    """Convert a column name to the feed's camelCase key, e.g. ``pub_millis`` to ``pubMillis``."""
    first, *rest = column.split("_")
    return first + "".join(word.title() for word in rest)


def with_json_keys(data_type: DataType) -> DataType:
    """Return ``data_type`` with all nested fields renamed to the feed's JSON keys."""
    if isinstance(data_type, ArrayType):
        return ArrayType(with_json_keys(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(json_key(field.name), with_json_keys(field.dataType))
                for field in data_type
            ]
        )
    return data_type
