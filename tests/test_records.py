"""Tests for typed loading of delimited and fixed-width text. Malformed records are synthetic."""

import random
import re
from decimal import Decimal
from itertools import product

import pytest

from milepost.functions.text import DECIMAL, INTEGER, WHITE_SPACE
from milepost.operators.validation import enforce_schema
from milepost.schemas.fields import BIT, BYTE, DEGREES, DOUBLE, INT, TEXT, Field
from milepost.schemas.waybills import KEY_COLUMNS, WAYBILL_FIELDS
from milepost.sinks.text import write_csv
from milepost.sources.delimited import load_delimited, load_quoted
from milepost.sources.fixed_width import parse_fixed_width, scan_fixed_width
from tests.builders import column, lines_df, rows, waybill_line, write_files

FIELDS = (
    Field("count", BYTE),
    Field("flag", BIT),
    Field("name", TEXT, max_length=3),
    Field("place", DEGREES, required=False),
)

LAYOUT = (
    Field("number", INT, width=3),
    Field("code", TEXT, width=2),
    Field("miles", DOUBLE, required=False, width=3),
)


def test_enforce_schema_casts_valid_rows_and_reports_rejection_reasons(spark):
    raw_df = spark.createDataFrame(
        [
            (1, "200", "1", "été", "-0.0000005"),
            (2, "0", "0", " ", ""),
            (3, "256", "2", "a", "1"),
            (4, "1", "1", None, "1"),
            (5, "1", "1", "long", "1"),
            (6, "1", "1", "a", "1000"),
        ],
        "id int, count string, flag string, name string, place string",
    )
    valid, rejected = enforce_schema(raw_df, FIELDS)
    assert rows(valid) == [
        (1, 200, True, "été", Decimal("-0.000001")),
        (2, 0, False, " ", None),
    ]
    assert rows(rejected, "id", "reason", "field_name") == [
        (3, "bad_value", "count"),
        (4, "empty", "name"),
        (5, "too_long", "name"),
        (6, "bad_value", "place"),
    ]


@pytest.mark.parametrize("separator", ["\t", "|"])
def test_load_delimited_skips_headers_and_treats_quotes_as_literals(
    spark, tmp_path, separator
):
    lines = ["header", '7;1;"a";', '7;1;"a;b";1']
    files = dict.fromkeys("ab", [line.replace(";", separator) for line in lines])
    valid, rejected = load_delimited(
        spark, write_files(tmp_path, files), FIELDS, separator, 2
    )
    assert rows(valid) == [(name, 2, 7, True, '"a"', None) for name in "ab"]
    assert column(rejected, "reason") == ["field_count"] * 2


def test_quoted_csv_round_trip(spark, tmp_path):
    alphabet = 'ab |,"\\\r\n\t#é🚗\0'
    texts = [
        "".join(text)
        for length in (1, 2, 3, 4)
        for text in product(alphabet, repeat=length)
    ]
    input_df = spark.createDataFrame(
        [(text, text[::-1]) for text in texts], "a string, b string"
    )
    path = str(tmp_path)
    write_csv(input_df, path, "|")
    result = load_quoted(spark, path, [Field("a", TEXT), Field("b", TEXT)], "|")
    assert rows(result.or_fail()) == rows(input_df)


def reference_parse(line: str) -> tuple:
    """Parse a ``LAYOUT`` record into typed values, or return its first error as (reason, field)."""
    values, start = [], 0
    for field, pattern, convert in zip(
        LAYOUT, (INTEGER, "(?s).*", DECIMAL), (int, str, float)
    ):
        text = line[start : start + field.width].strip(WHITE_SPACE)
        start += field.width
        if not text and field.required:
            return "empty", field.name
        if "\t" in text or (text and not re.fullmatch(pattern, text)):
            return "tab" if "\t" in text else "bad_value", field.name
        values.append(convert(text) if text else None)
    return tuple(values)


def test_parse_fixed_width_matches_reference_parser(spark):
    rng = random.Random(0)
    lines = ["".join(rng.choices("0123456789    .-+\t\vx", k=9)) for _ in range(10_000)]
    valid, rejected = parse_fixed_width(lines_df(spark, lines), LAYOUT)
    actual = rows(valid.drop("file_path")) + rows(
        rejected, "line_no", "reason", "field_name"
    )
    assert [row[1:] for row in sorted(actual)] == [
        reference_parse(line) for line in lines
    ]


def test_fixed_width_counts_bytes_and_replaces_invalid_utf8(spark, tmp_path):
    records = [
        "001é2.5".encode(),
        "002aé12".encode(),
        "003aé2.5".encode("latin-1"),
        b"004ab2.",
    ]
    (tmp_path / "records.txt").write_bytes(b"\n".join(records))
    valid, rejected = scan_fixed_width(spark, str(tmp_path), LAYOUT)
    assert rows(valid, "number", "code", "miles") == [(1, "é", 2.5), (3, "a?", 2.5)]
    assert rows(rejected, "line_no", "reason") == [
        (2, "bad_value"),
        (4, "short_record"),
    ]


def test_waybill_layout_matches_published_spec():
    starts, position = {}, 1
    for field in WAYBILL_FIELDS:
        starts[field.name], position = position, position + field.width
    optional_count = sum(not field.required for field in WAYBILL_FIELDS)
    assert (len(starts), position - 1, len(KEY_COLUMNS), optional_count) == (
        238,
        900,
        37,
        61,
    )
    expected = {
        "term_rr": 214,
        "orig_splc": 299,
        "rr_dist_1": 495,
        "al_flag": 633,
        "blank": 806,
    }
    assert {name: starts[name] for name in expected} == expected


def test_all_waybill_fields_round_trip(spark):
    values = {}
    for index, field in enumerate(WAYBILL_FIELDS):
        digits = (str(index + 1) * field.width)[: field.width]
        values[field.name] = "0" + digits[1:] if field.type == TEXT else int(digits)
    result = parse_fixed_width(
        lines_df(spark, [waybill_line(**values) + "tail"]), WAYBILL_FIELDS
    )
    assert result.valid.drop("file_path", "line_no").first().asDict() == values


def test_unknown_column_raises_value_error(spark):
    with pytest.raises(ValueError, match="nonsense"):
        parse_fixed_width(lines_df(spark, ["x"]), LAYOUT, ["nonsense"])
