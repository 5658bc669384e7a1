"""Parse fixed-width records, whose fields are defined by byte position."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.text import is_full_match, strip
from milepost.operators.validation import (
    VALIDATION_COLUMNS,
    ValidatedRecords,
    fault,
    first_validation_error,
    literal_rows,
    cast_field_sql,
    with_validation_error,
)
from milepost.schemas.fields import BIGINT, DOUBLE, INT, TEXT, Field
from milepost.sources.lines import read_lines

# Maximum number of digits that cannot overflow each integer type.
_SAFE_DIGITS = {INT: 9, BIGINT: 18}

_PRINTABLE = "[ -~]"

_PositionedFields = Sequence[tuple[int, Field]]


def _get_field_positions(
    layout: Sequence[Field], columns: Collection[str] | None = None
) -> _PositionedFields:
    """Return the selected fields in layout order, each with its 1-based starting byte."""
    unknown = set(columns or ()) - {field.name for field in layout}
    if unknown:
        raise ValueError(f"The layout has no fields {sorted(unknown)}")
    starts = accumulate((field.width for field in layout), initial=1)
    return [
        (start, f)
        for start, f in zip(starts, layout)
        if columns is None or f.name in columns
    ]


def _repeat_pattern(char_class: str, count: int) -> str:
    return char_class * count if count < 2 else f"{char_class}{{{count}}}"


def _fast_path_field_pattern(field: Field) -> str:
    """Build a regex for common valid values: printable ASCII, or digits that fill the field."""
    width = field.width
    patterns = [] if field.required else [_repeat_pattern(" ", width)]
    if field.type == TEXT and (field.max_length or width) >= width:
        patterns.append("[!-~]" + _repeat_pattern(_PRINTABLE, width - 1))
    elif field.type == DOUBLE or width <= _SAFE_DIGITS.get(field.type, 0):
        patterns.append(_repeat_pattern("[0-9]", width))
    if field.type == DOUBLE:
        patterns += [
            rf"[0-9]{{{n}}}\.[0-9]{{{width - n - 1}}}" for n in range(1, width - 1)
        ]
    return patterns[0] if len(patterns) == 1 else f"(?>{'|'.join(patterns) or '(?!)'})"


def _fast_path_record_pattern(field_positions: _PositionedFields) -> str:
    pattern, position = r"\A", 1
    for start, field in field_positions:
        if start > position:
            pattern += _repeat_pattern(_PRINTABLE, start - position)
        pattern += _fast_path_field_pattern(field)
        position = start + field.width
    return pattern


def _map_fields(
    field_positions: _PositionedFields, convert: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of ``convert(trimmed text, width)`` for every field of the line.

    Invalid UTF-8 bytes, such as a character split at a field boundary, are replaced with ``?``.
    """
    spans = literal_rows(
        [{"start": start, "width": field.width} for start, field in field_positions],
        "start: int, width: int",
    )

    def extract_field(record: Column, span: Column) -> Column:
        text = F.substring(record, span["start"], span["width"]).cast("string")
        sanitized = F.translate(
            F.make_valid_utf8(text), "\N{REPLACEMENT CHARACTER}", "?"
        )
        return convert(
            strip(F.coalesce(F.try_validate_utf8(text), sanitized)), span["width"]
        )

    return F.zip_with(
        F.array_repeat(F.col("line").cast("binary"), len(field_positions)),
        spans,
        extract_field,
    )


def _first_field_error(field_positions: _PositionedFields) -> Column:
    values = _map_fields(field_positions, lambda text, width: text)
    return first_validation_error(
        values, [field for _, field in field_positions], forbid_tabs=True
    )


def _with_record(lines: DataFrame, layout: Sequence[Field]) -> DataFrame:
    """Add ``_record``: the line's bytes, with every field normalized to space-padded UTF-8.

    Printable ASCII lines are already in this form. Normalizing the few other lines here halves
    the cost of extracting a field from all the rest.
    """
    padded = _map_fields(
        _get_field_positions(layout),
        lambda text, width: F.rpad(text.cast("binary"), width, F.lit(b" ")),
    )
    line = F.col("line")
    normalized = F.array_join(padded.cast("array<string>"), "")
    record = F.when(is_full_match(line, _PRINTABLE + "*+"), line).otherwise(normalized)
    return lines.withColumn("_record", record.cast("binary"))


def _value_sql(start: int, field: Field) -> str:
    return f"trim(string(substr(_record, {start}, {field.width})))"


def _is_short(layout: Sequence[Field]) -> Column:
    return F.octet_length("line") < sum(field.width for field in layout)


def parse_fixed_width(
    lines: DataFrame, layout: Sequence[Field], columns: Collection[str] | None = None
) -> ValidatedRecords:
    """Extract, trim, validate and cast the fields of each line, or only ``columns`` if given.

    Blank fields become null and bytes past the layout are ignored. A line that is too short is
    rejected as ``short_record``. Rejected rows keep their ``line``.
    """
    field_positions = _get_field_positions(layout, columns)
    line = F.col("line")
    validation_error = (
        F.when(_is_short(layout), fault("short_record"))
        .when(line.rlike(_fast_path_record_pattern(field_positions)), None)
        .otherwise(_first_field_error(field_positions))
    )
    validated_df = with_validation_error(
        lines.where(line.isNotNull()), validation_error
    )
    typed_df = _with_record(validated_df, layout).selectExpr(
        *[name for name in lines.columns if name != "line"],
        *[
            cast_field_sql(_value_sql(start, field), field)
            for start, field in field_positions
        ],
        *VALIDATION_COLUMNS,
    )
    return ValidatedRecords(typed_df)


def scan_fixed_width(
    spark: SparkSession,
    path: str,
    layout: Sequence[Field],
    columns: Collection[str] | None = None,
) -> ValidatedRecords:
    """Parse the files at ``path`` with :func:`parse_fixed_width`."""
    return parse_fixed_width(read_lines(spark, path), layout, columns)


def to_tab_delimited(
    lines: DataFrame, layout: Sequence[Field], columns: Collection[str] | None = None
) -> ValidatedRecords:
    """Join each line's trimmed fields with tabs as ``tsv_line``, without casting or correction.

    Only lines that cannot be written as TSV are rejected: short lines, and those with a tab
    inside a field.
    """
    field_positions = _get_field_positions(
        [replace(field, type=TEXT, required=False) for field in layout], columns
    )
    validation_error = F.when(_is_short(layout), fault("short_record")).when(
        F.col("line").contains("\t"), _first_field_error(field_positions)
    )
    validated_df = with_validation_error(
        lines.where("line IS NOT NULL"), validation_error
    )
    values = ", ".join(_value_sql(start, field) for start, field in field_positions)
    tsv_df = _with_record(validated_df, layout).selectExpr(
        *[name for name in lines.columns if name != "line"],
        rf"concat_ws('\t', {values}) AS tsv_line",
        *VALIDATION_COLUMNS,
    )
    return ValidatedRecords(tsv_df)
