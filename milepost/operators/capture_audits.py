"""Audit schema drift, unknown names and timestamp errors that decoding and text filters ignore."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.text import contains_any, is_non_empty
from milepost.functions.times import Period, utc_date
from milepost.operators.captures import drop_jam_lines, is_jam, stamp, stripped
from milepost.operators.decoding import good_lines, parse_lines
from milepost.operators.statistics import count_by_case

# Maps variant types to JSON type names. All unlisted types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
    "VOID": "null",
}


def _json_type(value: Column) -> Column:
    type_map = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    variant_type = F.coalesce(
        F.substring_index(F.schema_of_variant(value), "<", 1), F.lit("VOID")
    )
    return F.coalesce(F.try_element_at(type_map, variant_type), F.lit("number"))


def _time_range_aggregates() -> list[Column]:
    return [
        F.min("pub_millis").alias("first_pub_millis"),
        F.max("pub_millis").alias("last_pub_millis"),
    ]


def key_inventory(lines: DataFrame) -> DataFrame:
    """Return counts and time ranges per top-level JSON key and value type in decodable lines."""
    entries = F.from_json(stripped(F.col("line")), "map<string, variant>")
    # Keep the last value of a duplicate key, consistent with decoding.
    has_duplicate_keys = F.size(F.array_distinct("keys")) < F.size("keys")
    is_overridden = F.expr(
        "has_repeats AND array_contains(slice(keys, pos + 2, size(keys)), key)"
    )
    return (
        good_lines(lines)
        .select("file_path", "pub_millis", entries.alias("entries"))
        .select("*", F.map_keys("entries").alias("keys"))
        .withColumn("has_repeats", has_duplicate_keys)
        .select("*", F.posexplode_outer("entries"))
        .where(~is_overridden)
        .withColumns(
            {"json_key": F.col("key"), "json_type": _json_type(F.col("value"))}
        )
        .groupBy("json_key", "json_type")
        .agg(
            F.count("*").alias("observations"),
            F.count_distinct("file_path").alias("files"),
            *_time_range_aggregates(),
        )
    )


def unknown_codes(lines: DataFrame) -> DataFrame:
    """Report the upper-cased type and subtype names that have no code and so decode to 0."""
    unmapped_names = [
        F.struct(
            F.lit(field).alias("field_name"),
            F.when(F.col(f"alert_{field}") == 0, F.upper(field)).alias("name"),
        )
        for field in ("type", "subtype")
    ]
    return (
        good_lines(lines)
        .select("uuid", "pub_millis", F.inline(F.array(*unmapped_names)))
        .where(is_non_empty(F.col("name")))
        .groupBy("field_name", "name")
        .agg(
            F.count("*").alias("observations"),
            F.count_distinct("uuid").alias("alerts"),
            *_time_range_aggregates(),
        )
    )


def text_filter_losses(lines: DataFrame) -> DataFrame:
    """Count valid alerts per UTC month by text filter outcome.

    An alert is kept, is dropped as a jam line, or has a missing or wrong trailing timestamp.
    """
    line, millis = F.col("line"), F.col("pub_millis")
    outcome = (
        F.when(is_jam(line), "lost_to_jams")
        .when(stamp(line) == millis, "kept")
        .when(stamp(line).isNull(), "no_stamp")
        .otherwise("wrong_stamp")
    )
    month = F.trunc(utc_date(millis), "month").alias("month_start")
    valid = parse_lines(lines).where("reason IS NULL")
    return count_by_case(
        valid, month, outcome, ("lost_to_jams", "no_stamp", "wrong_stamp", "kept")
    )


def compare_file_rules(
    lines: DataFrame, subtypes: Sequence[str], period: Period
) -> DataFrame:
    """Compare three rules for finding files with one of the exact ``subtypes`` in ``period``.

    ``by_fields`` uses only parsed JSON, and ``by_text`` only the raw text and its trailing
    timestamp. ``by_text_and_time`` matches the subtype in the text and the timestamp in the JSON.
    """
    line = F.col("line")
    in_period = period.holds(F.col("pub_millis")) & ~F.col("reason").eqNullSafe(
        "not_json_object"
    )
    has_subtype = contains_any(line, subtypes)
    rules = {
        "by_fields": in_period & F.col("subtype").isin(list(subtypes)),
        "by_text_and_time": in_period & has_subtype,
        "by_text": has_subtype & period.holds(stamp(line)),
    }
    candidates = drop_jam_lines(lines).where(
        line.contains(period.leading_digits()) & (has_subtype | line.contains("\\u"))
    )
    return (
        parse_lines(candidates)
        .groupBy("file_path")
        .agg(
            *[
                F.bool_or(rule.eqNullSafe(True)).alias(name)
                for name, rule in rules.items()
            ]
        )
        .where(" OR ".join(rules))
    )
