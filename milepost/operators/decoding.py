"""Decode captured JSON lines into flat, typed alerts with type and subtype codes.

A line is valid if it is not a jam line and contains exactly one JSON object with a valid integer
``pubMillis`` and numeric ``location.x`` and ``location.y``. All other fields are optional.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.codes import subtype_code, type_code
from milepost.functions.text import DECIMAL, contains_any, is_full_match
from milepost.functions.times import Period, is_valid_timestamp
from milepost.operators.captures import drop_jam_lines, is_jam, stripped
from milepost.operators.evaluation import with_columns_evaluated_once
from milepost.operators.validation import ValidationSplit
from milepost.schemas.alerts import ALERT_COLUMNS
from milepost.sources.lines import LINE_KEY

# Fields that may arrive as numbers or strings are read as variants to preserve their JSON type.
_ALERT_JSON_SCHEMA = """
    uuid: string, city: string, street: string, type: string, subtype: string,
    reportRating: int, confidence: variant, reliability: variant, roadType: int, magvar: int,
    location: struct<x: variant, y: variant>, pubMillis: bigint"""

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_double(value: Column) -> Column:
    """Cast a JSON number or decimal string to a double. Return null for anything else."""
    needs_format_check = F.schema_of_variant(value).isin("STRING", "BOOLEAN")
    is_valid = ~needs_format_check | is_full_match(value.cast("string"), DECIMAL)
    return F.when(is_valid, value.try_cast("double"))


def _parse_score(value: Column) -> Column:
    return F.zeroifnull(_parse_double(value).try_cast("int"))


def with_json_object(lines: DataFrame, schema: str, name: str) -> DataFrame:
    """Parse each line into the struct column ``name``; null unless it is a single JSON object."""
    # Spark's parser stops after the first value. Appending a sentinel element forces it to read to
    # the end and reject trailing text. The sentinel holds the line's hash, so no line can forge it.
    line_hash = F.xxhash64("line")
    sentinel = F.concat(F.lit(',{"closesLine":'), line_hash.cast("string"), F.lit("}]"))
    wrapped = F.concat(F.lit("["), stripped(F.col("line")), sentinel)
    elements = F.from_json(
        wrapped, f"array<struct<{schema}, closesLine: bigint>>", _STRICT_JSON_OPTIONS
    )
    is_single_object = (F.size("_json") == 2) & (
        F.get("_json", 1)["closesLine"] == line_hash
    )
    columns = {name: F.when(is_single_object, F.get("_json", 0))}
    return with_columns_evaluated_once(
        lines.withColumn("_json", elements), **columns
    ).drop("_json")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the decoded columns, the ``type`` and ``subtype`` names, and a rejection ``reason``.

    The reason is null for a valid line, otherwise the first that applies of ``not_json_object``,
    ``bad_time`` and ``bad_location``. Jam lines get no special treatment here.
    """
    parsed = with_columns_evaluated_once(
        with_json_object(lines, _ALERT_JSON_SCHEMA, "_alert"),
        latitude=_parse_double(F.col("_alert.location.y")),
        longitude=_parse_double(F.col("_alert.location.x")),
    )

    def get_field(name: str) -> Column:
        return F.col(f"_alert.{name}")

    millis = get_field("pubMillis")
    has_time = is_valid_timestamp(millis)
    reason = (
        F.when(F.isnull("_alert"), "not_json_object")
        .when(~has_time.eqNullSafe(True), "bad_time")
        .when(F.isnull("latitude") | F.isnull("longitude"), "bad_location")
    )
    columns = {
        "uuid": get_field("uuid"),
        "city": get_field("city"),
        "report_rating": get_field("reportRating"),
        "confidence": _parse_score(get_field("confidence")),
        "reliability": _parse_score(get_field("reliability")),
        "alert_type": type_code(get_field("type")),
        "alert_subtype": subtype_code(get_field("subtype")),
        "road_type": get_field("roadType"),
        "magvar": get_field("magvar"),
        "street": get_field("street"),
        "pub_millis": millis,
        "report_time_utc": F.timestamp_millis(F.when(has_time, millis)),
        "type": get_field("type"),
        "subtype": get_field("subtype"),
        "reason": reason,
    }
    return parsed.withColumns(columns).drop("_json", "_alert")


def good_lines(lines: DataFrame) -> DataFrame:
    """Return the valid alert lines, with the columns added by :func:`parse_lines`."""
    return parse_lines(drop_jam_lines(lines)).where("reason IS NULL")


def split_parsed(parsed: DataFrame) -> ValidationSplit:
    """Split parsed lines into decoded alerts and quarantine rows, both keyed by source line."""
    return ValidationSplit(
        parsed.where("reason IS NULL").select(*LINE_KEY, *ALERT_COLUMNS),
        parsed.where("reason IS NOT NULL").select(*LINE_KEY, "reason", "line"),
    )


def without_decoded_text(parsed: DataFrame) -> DataFrame:
    """Null out the raw text of valid lines to halve the data staged for :func:`split_parsed`."""
    rejected_line = F.when(F.col("reason").isNotNull(), F.col("line"))
    return parsed.withColumn("line", rejected_line).drop("type", "subtype")


def decode_alerts(lines: DataFrame) -> ValidationSplit:
    """Decode capture lines, skipping jam lines and rejecting other invalid lines."""
    return split_parsed(parse_lines(drop_jam_lines(lines)))


def _selection_predicates(
    types: Sequence[str] = (),
    subtypes: Sequence[str] = (),
    period: Period | None = None,
) -> tuple[Column, Column]:
    """Build a prefilter on the raw text and an exact predicate on the parsed fields.

    To pass the prefilter, a line must contain a requested name (or a Unicode escape that could
    encode it) and the leading digits of the period's timestamps.
    """
    line = F.col("line")
    prefilter = predicate = F.lit(True)
    if period:
        prefilter &= line.contains(period.leading_digits())
        predicate &= period.holds(F.col("pub_millis"))
    for column, requested in (("type", types), ("subtype", subtypes)):
        if requested:
            names = [name.upper() for name in requested]
            prefilter &= contains_any(F.upper(line), [*names, "\\U"])
            predicate &= F.upper(column).isin(names)
    return prefilter, predicate


def select_lines(lines: DataFrame, **selection) -> DataFrame:
    """Filter valid lines by ``types`` and ``subtypes`` (case-insensitive) and by ``period``.

    Matching uses the parsed fields. A prefilter on the raw text runs before the expensive parse.
    """
    prefilter, predicate = _selection_predicates(**selection)
    return good_lines(lines.where(prefilter)).where(predicate)


def flag_selected(lines: DataFrame, **selection) -> DataFrame:
    """Add a ``selected`` flag for :func:`select_lines` matches, parsing only candidate lines."""
    prefilter, predicate = _selection_predicates(**selection)
    line = F.col("line")
    masked = lines.withColumns(
        {"_line": line, "line": F.when(~is_jam(line) & prefilter, line)}
    )
    selected = (F.col("reason").isNull() & predicate).eqNullSafe(True).alias("selected")
    return (
        parse_lines(masked)
        .withColumn("line", F.col("_line"))
        .select(*lines.columns, selected)
    )


def select_alerts(lines: DataFrame, **selection) -> DataFrame:
    """Return the decoded alerts for the lines matched by :func:`select_lines`."""
    return split_parsed(select_lines(lines, **selection)).valid
