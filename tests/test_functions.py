import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from milepost.functions import codes, geo, times
from milepost.functions.patterns import Pattern
from tests.brute_force import vincenty_nm
from tests.builders import NOON_MILLIS


def apply(spark, column_fn, schema, values):
    input_rows = [value if isinstance(value, tuple) else (value,) for value in values]
    df = spark.createDataFrame(input_rows, schema)
    return [row[0] for row in df.select(column_fn(*map(F.col, df.columns))).collect()]


def test_codes_ignore_case_but_not_spaces(spark):
    names = ["accident", "ROAD_CLOSED", "POLICE", "JAM ", "", None]
    assert apply(spark, codes.type_code, "name string", names) == [1, 7, 0, 0, 0, 0]
    names = [
        *codes.SAFETY_SUBTYPES,
        "hazard_weather_freezing_rain",
        "ROAD_CLOSED_EVENT",
    ]
    assert apply(spark, codes.subtype_code, "name string", names) == [1, 2, 13, 25, 33]


def test_road_labels(spark):
    labels = apply(spark, codes.road_label, "code int", [8, 14, 21, 12, None])
    assert labels == ["4x4 Trails", "4x4 Trails", "Service Road", None, "N/A"]


def test_period_of_seconds_is_half_open(spark):
    in_period = times.Period.of_seconds(10, 20).holds
    actual = apply(spark, in_period, "millis long", [9_999, 10_000, 19_999, 20_000])
    assert actual == [False, True, True, False]


def test_period_between_local_midnights_excludes_both_bounds():
    period = times.Period.strictly_between("2017-07-01", "2017-11-06")
    assert (period.start, period.end) == (1498881600001, 1509944400000)


def test_leading_digits_returns_common_timestamp_prefix():
    assert times.Period(1496880000000, 1496966400000).leading_digits() == "1496"
    assert times.Period(1500, 1600).leading_digits() == "15"
    assert times.Period(1, 1000).leading_digits() == ""


def test_local_timestamp_handles_dst(spark):
    ambiguous_time_millis = [1509859800000, 1509863400000]
    assert apply(
        spark, times.local_clock, "millis long", [NOON_MILLIS, *ambiguous_time_millis]
    ) == [
        datetime(2017, 6, 8, 8, 0, 0, 500_000),
        datetime(2017, 11, 5, 1, 30),
        datetime(2017, 11, 5, 1, 30),
    ]


def test_utc_timestamp_round_trips_in_session_timezone_dst_gap(spark):
    dst_gap_millis = 1489285800123
    assert apply(spark, times.utc_clock, "millis long", [dst_gap_millis]) == [
        datetime(2017, 3, 12, 2, 30, 0, 123_000)
    ]
    round_tripped = apply(
        spark,
        lambda t: times.wall_clock_millis(times.utc_clock(t)),
        "t long",
        [dst_gap_millis],
    )
    assert round_tripped == [dst_gap_millis]


def test_utc_date_before_and_after_the_epoch(spark):
    dates = apply(spark, times.utc_date, "millis long", [-1, 0, NOON_MILLIS])
    assert dates == [date(1969, 12, 31), date(1970, 1, 1), date(2017, 6, 8)]


def test_great_circle_miles(spark):
    endpoints = [
        (0.0, 0.0, 1.0, 0.0),
        (0.0, 0.0, 180.0, 0.0),
        (5.0,) * 4,
        (None, 0.0, 0.0, 0.0),
    ]
    miles = apply(
        spark,
        geo.great_circle_miles,
        "a double, b double, c double, d double",
        endpoints,
    )
    assert miles == [
        pytest.approx(69.097617),
        pytest.approx(180 * 69.097617),
        0.0,
        None,
    ]


@pytest.mark.parametrize("nm, metres_off", [(3, 1e-5), (50, 1e-2), (500, 10)])
def test_geodesic_distance_is_within_documented_tolerance(spark, nm, metres_off):
    rng = random.Random(nm)
    max_offset = nm / 60 / 1.42
    origins = [(rng.uniform(-180, 180), rng.uniform(-80, 80)) for _ in range(300)]
    endpoints = [
        (*origin, *[coord + rng.uniform(-max_offset, max_offset) for coord in origin])
        for origin in origins
    ]
    actual = apply(
        spark, geo.geodesic_nm, "a double, b double, c double, d double", endpoints
    )
    expected = [vincenty_nm(*pair) for pair in endpoints]
    assert actual == pytest.approx(expected, abs=metres_off / geo.METRES_PER_NM)


@pytest.mark.parametrize(
    "pattern",
    [
        r"(.*)(?P<pub_millis>\d{3})}$",
        r"(?P<kind>AB)+(.*)(?P<pub_millis>\d{3})}$",
        r"(?P<pub_millis>\d)(?P=pub_millis)1",
        r".*x|(?P<pub_millis>12)",
    ],
)
def test_pattern_matches_python_regex_semantics(spark, pattern):
    lines = ["AB 123}", "123} AB", "221", "", "a b\r123}", "x"]
    matches = [re.search(pattern, line) for line in lines]
    actual = apply(
        spark, lambda line: Pattern(pattern).occurs(line), "line string", lines
    )
    assert actual == [bool(match) for match in matches]
    captured = apply(
        spark, lambda s: Pattern(pattern).group(s, "pub_millis"), "s string", lines
    )
    assert captured == [match and match["pub_millis"] for match in matches]
