"""Decode the jam records that are mixed in with captured alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.geo import great_circle_miles, is_valid_position
from milepost.functions.text import contains_any
from milepost.functions.times import is_valid_timestamp
from milepost.operators.decoding import with_json_object
from milepost.operators.evaluation import with_columns_evaluated_once
from milepost.sources.lines import LINE_KEY


def _variant_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def _get_number(variant: Column, key: str) -> Column:
    value = F.try_variant_get(variant, f"$.{key}", "variant")
    return F.when(
        _variant_type(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"), value.try_cast("double")
    )


def _parse_point(point: Column) -> Column:
    """Parse a point into ``x, y``; null unless both are JSON numbers and valid coordinates."""
    x = _get_number(point, "x")
    y = _get_number(point, "y")
    return F.when(is_valid_position(x, y), F.struct(x.alias("x"), y.alias("y")))


def _miles(points: Column) -> Column:
    def segment_miles(end: Column, index: Column) -> Column:
        start = F.get(points, index)
        return great_circle_miles(start["x"], start["y"], end["x"], end["y"])

    segment_lengths = F.transform(
        F.slice(points, 2, F.array_size(points)), segment_miles
    )
    return F.aggregate(segment_lengths, F.lit(0.0), lambda total, miles: total + miles)


def decode_jams(lines: DataFrame) -> DataFrame:
    """Return one row per object in each line's top-level ``jams`` array, with its 1-based position.

    ``points`` counts the elements of the jam's ``line``. The start coordinates and the length in
    ``miles`` are null if there are no points or if any point is invalid.
    """
    # Prefilter on the raw text: the key appears literally unless a letter is Unicode-escaped.
    candidates = lines.where(
        contains_any(F.col("line"), ['"jams"', r"\u006", r"\u007"])
    )
    records = with_json_object(
        candidates, "jams: variant, endTimeMillis: bigint", "record"
    )
    jams = F.try_variant_get("record.jams", "$", "array<variant>")
    jam = F.col("jam")
    end_time = F.col("endTimeMillis")
    track = F.col("track")
    exploded = records.select(
        *LINE_KEY,
        "record.endTimeMillis",
        F.posexplode_outer(jams).alias("place", "jam"),
    )
    exploded = with_columns_evaluated_once(
        exploded.where(_variant_type(jam).startswith("OBJECT")),
        track=F.transform(
            F.try_variant_get(jam, "$.line", "array<variant>"), _parse_point
        ),
    )
    level = F.try_variant_get(jam, "$.level", "variant")
    is_valid_track = (F.array_size(track) > 0) & F.forall(
        track, lambda point: point.isNotNull()
    )
    return exploded.select(
        *LINE_KEY,
        (F.col("place") + 1).alias("jam_pos"),
        F.when(_variant_type(level) == "BIGINT", level.try_cast("int")).alias("level"),
        F.when(is_valid_timestamp(end_time), end_time).alias("end_time_millis"),
        F.zeroifnull(F.array_size(track)).alias("points"),
        F.when(is_valid_track, F.get(track, 0)["x"]).alias("start_lon"),
        F.when(is_valid_track, F.get(track, 0)["y"]).alias("start_lat"),
        F.when(is_valid_track, _miles(track)).alias("miles"),
    )
