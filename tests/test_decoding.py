"""Tests for decoding and filtering capture lines. The malformed lines are synthetic."""

import pytest
from pyspark.sql import functions as F

from milepost.functions.codes import SAFETY_SUBTYPES
from milepost.functions.times import Period
from milepost.operators.capture_audits import compare_file_rules, key_inventory
from milepost.operators.captures import (
    LineRule,
    drop_jam_lines,
    filter_lines_regex,
    matching_files,
)
from milepost.operators.decoding import decode_alerts, select_alerts
from tests.builders import ABSENT, NOON_MILLIS, alert_line, column, lines_df, rows

DAY = Period.of_seconds(1496880000, 1496966400)


def test_line_decodes_into_fourteen_columns(spark):
    alerts_df = decode_alerts(lines_df(spark, [alert_line()])).valid
    alerts_df = alerts_df.withColumn(
        "report_time_utc", F.unix_millis("report_time_utc")
    )
    assert rows(alerts_df) == [
        (
            "a",
            1,
            "u1",
            "Eastwick",
            3,
            0,
            7,
            1,
            2,
            3,
            90,
            "I-69",
            NOON_MILLIS,
            NOON_MILLIS,
            40.2,
            -85.5,
        )
    ]


def test_scores_are_coerced_and_other_integers_are_strict(spark):
    values = [ABSENT, None, "5", 5.7, True, 4]
    input_df = lines_df(
        spark, [alert_line(confidence=value, magvar=value) for value in values]
    )
    actual = rows(decode_alerts(input_df).valid, "line_no", "confidence", "magvar")
    assert [row[1] for row in actual] == [0, 0, 5, 5, 0, 4]
    assert [row[2] for row in actual] == [None, None, None, None, None, 4]


def test_rejected_lines_report_first_validation_error(spark):
    expected_reasons = {
        alert_line()[:-1]: "not_json_object",
        alert_line() + "}": "not_json_object",
        alert_line()[:-1] + ",}": "not_json_object",
        alert_line(x=float("nan")): "not_json_object",
        alert_line(pubMillis=ABSENT, location=ABSENT): "bad_time",
        alert_line(location=ABSENT): "bad_location",
    }
    result = decode_alerts(lines_df(spark, list(expected_reasons)))
    assert dict(rows(result.rejected, "line", "reason")) == expected_reasons
    with pytest.raises(ValueError, match="Rejected record"):
        result.or_fail()


def test_jam_filter_matches_raw_text(spark):
    input_df = lines_df(
        spark, [alert_line(type="JAM"), alert_line(street="Logjams Rd")]
    )
    assert column(drop_jam_lines(input_df), "line_no") == [1]


def test_select_alerts_ignores_case_and_decodes_escapes(spark):
    lines = [
        alert_line(subtype="accident_minor"),
        alert_line().replace("MAJOR", "\\u004dAJOR"),
        alert_line(subtype="", street="ACCIDENT_MINOR"),
        alert_line(pubMillis=DAY.end),
    ]
    selected_df = select_alerts(
        lines_df(spark, lines), subtypes=SAFETY_SUBTYPES, period=DAY
    )
    assert column(selected_df, "line_no") == [1, 2]


def test_named_groups_become_columns(spark):
    input_df = lines_df(
        spark, [f" {alert_line()}\t", '{"pubMillis":1496923200500,"magvar":90}']
    )
    matched_df = filter_lines_regex(
        input_df, r"(?P<type>ACCIDENT).*(?P<pubMillis>\d{13})}$"
    )
    assert rows(matched_df, "line_no", "type", "pubMillis") == [
        (1, "ACCIDENT", str(NOON_MILLIS))
    ]


def test_timestamp_capture_group_overrides_trailing_timestamp(spark):
    input_df = lines_df(
        spark,
        {"last": [alert_line()], "first": [f'{{"pubMillis":{NOON_MILLIS},"n":1}}']},
    )
    assert column(matching_files(input_df, LineRule(DAY)), "file_path") == ["last"]
    unanchored_rule = LineRule(DAY, r'"pubMillis":(?P<pubMillis>\d+)')
    assert column(matching_files(input_df, unanchored_rule), "file_path") == [
        "first",
        "last",
    ]


def test_file_rules_agree_only_on_valid_matching_lines(spark):
    files = {
        "sound": [alert_line()],
        "mention": [alert_line(subtype="", street="ACCIDENT_MINOR")],
        "cut": [alert_line()[5:]],
        "other day": [alert_line(pubMillis=DAY.start - 1)],
    }
    assert rows(compare_file_rules(lines_df(spark, files), SAFETY_SUBTYPES, DAY)) == [
        ("cut", False, False, True),
        ("mention", False, True, True),
        ("sound", True, True, True),
    ]


def test_duplicate_json_key_keeps_last_value(spark):
    input_df = lines_df(spark, ['{"magvar":"x",' + alert_line()[1:]])
    assert column(decode_alerts(input_df).valid, "magvar") == [90]
    inventory_df = key_inventory(input_df).where("json_key = 'magvar'")
    assert rows(inventory_df, "json_type", "observations") == [("number", 1)]
