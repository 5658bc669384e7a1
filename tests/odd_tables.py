"""Small input tables that cover edge cases. All rows are synthetic, and many are malformed."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    ABSENT,
    CRASH_HEADER,
    JULY_10_MILLIS,
    NOON_MILLIS,
    alert_line,
    crash_line,
    line_rows,
    line_table,
    listed,
    snapshot,
    snapshot_table,
    track_table,
    waybill_line,
)

_MINUTE = 60_000

# Default crash timestamp in the test data: 1 January 2015, 01:01 New York time.
_CRASH_MILLIS = 1420092060000

JAM_RECORDS = [
    '{"jams":[{"level":3,"line":[{"x":0,"y":0},{"x":1.0,"y":0},{"x":1,"y":1e0}]}],'
    '"endTimeMillis":5}',
    '{"endTimeMillis":-1,"jams":[7,{"level":"3","line":[{"x":2.5,"y":-3}]},null,{"level":3.0}]}',
    '{"jams":[{"level":4294967296,"line":[{"x":0,"y":0},{"x":"1","y":0}]},{"line":[null]}]}',
    '{"j\\u0061ms":[{"line":[{"x":0,"y":91}]},{"line":{"x":0,"y":0}}],"endTimeMillis":"5"}',
    '{"jams":{"level":1}}',
    '{"jams":[{"level":1}]} junk',
    '{"nested":{"jams":[{"level":1}]}}',
]


def _alert_lines() -> pa.Table:
    timestamps = [
        0,
        -1,
        1496923200,
        9999999999999,
        10**13,
        2**63 - 1,
        10**30,
        "1496923200500",
        1.5e12,
    ]
    bounds = [1451606400000, 1483228799000, 1501545600000, 1504223999000, 1496966399000]
    scores = [
        None,
        "5",
        "+4.9",
        5.7,
        -5.7,
        True,
        "x",
        " 5",
        "1e2",
        1e2,
        3e10,
        [1],
        2**31 - 1,
    ]
    integers = [None, "3", 3.0, 2**31, -(2**31), 40000, {"a": 1}]
    streets = [
        "",
        " a ",
        "a|b",
        '"q"',
        "a\nb\r\nc",
        "back\\slash",
        "#1",
        "Côte 🚗",
        "x" * 129,
    ]
    coords = [
        (0.0, 0.0),
        (4.0, 0.0),
        (1.0, 4.0),
        (3.0, 3.0),
        (1.0, 3.0),
        (1e-5, 5e-7),
        (1e9, -1e9),
    ]
    late_alert = alert_line(uuid="late", pubMillis=1460000000000)
    files = {
        "2017/06/times.json": [
            alert_line(pubMillis=t) for t in [*timestamps, None, ABSENT]
        ],
        "2017/06/bounds.json": [
            alert_line(pubMillis=t + d) for t in bounds for d in (-1, 0)
        ],
        "2017/scores.json": [alert_line(confidence=s, reliability=s) for s in scores],
        "2017/integers.json": [
            alert_line(reportRating=n, roadType=n, magvar=n) for n in integers
        ],
        "a b/+%20/text.json": [alert_line(uuid=s, street=s, city=s) for s in streets],
        "places.json": [alert_line(x, y, uuid=f"p{x},{y}") for x, y in coords]
        + [alert_line(x) for x in ("-85.5", "1e1", "", None, True)]
        + [
            alert_line(location=value)
            for value in (None, ABSENT, "here", [1, 2], {"x": 1})
        ],
        "names.json": [
            alert_line(type="accident", subtype="accident_minor", uuid=None),
            alert_line(type="JAM ", subtype="", uuid=ABSENT),
            alert_line(type="Police", subtype=None, street="ACCIDENT_MINOR"),
            alert_line(street="Logjams Rd"),
        ],
        "escaped.json": [alert_line(uuid="esc").replace("ACCIDENT", "\\u0041CCIDENT")],
        "broken.json": [
            *[
                "",
                " ",
                "[]",
                "null",
                "7",
                "<html>503</html>",
                '{"jams":[]}',
                f"[{late_alert}]",
            ],
            *[
                late_alert[:40],
                late_alert[20:],
                late_alert + " x",
                late_alert + late_alert,
                f"{late_alert},{late_alert}",
                late_alert + "]",
            ],
            late_alert + ',{"closesLine":true}] junk',
            *[
                late_alert.replace('"', "'"),
                f"\v {late_alert}\t\f",
                late_alert[:-1] + f',"updateMillis":{NOON_MILLIS}}}',
            ],
        ],
        "jams.json": JAM_RECORDS,
        "repeats.json": [
            late_alert,
            late_alert,
            late_alert,
            "",
            "",
            '{"jams":[]}',
            '{"jams":[]}',
        ],
        "august/hazard.json": [
            alert_line(type="HAZARD", subtype="", pubMillis=1502000000000)
        ],
        "near_crashes.json": [
            alert_line(
                uuid=f"c{lag}", y=40.2 + lag / 1e9, pubMillis=_CRASH_MILLIS + lag
            )
            for lag in (
                -60 * _MINUTE - 1,
                -60 * _MINUTE,
                0,
                60 * _MINUTE,
                60 * _MINUTE + 1,
            )
        ],
        "2016/empty.json": [],
    }
    return line_table(
        line_rows(files) + [("holes.json", 7, None), ("holes.json", 9, late_alert)]
    )


def _feed_snapshots() -> pa.Table:
    july_start = 1498881600000
    july_end = 1501300800000
    # Both map to 01:30 New York time, which occurs twice when daylight saving time ends.
    ambiguous_times = [1509859800000, 1509863400000]
    timestamps = [
        None,
        -1,
        2**63 - 1,
        july_start,
        july_start + 1,
        july_end,
        *ambiguous_times,
    ]
    city = "Port Alderwick, MA"
    chained_alerts = [
        listed(f"k{i}", y=30 + i * 0.007, pub_millis=JULY_10_MILLIS + i * 30 * _MINUTE)
        for i in range(12)
    ]
    jam_alerts = [
        listed(f"j{lag}", type="jam", pub_millis=JULY_10_MILLIS + lag)
        for lag in (-1, 0, 30 * _MINUTE, 30 * _MINUTE + 1)
    ]
    rated_alerts = [
        listed(f"r{n}", report_rating=n, subtype="", city=city)
        for n in (1, 2, 4, 9, None)
    ]
    grid_alerts = [
        listed(f"h{i}{j}", x=i / 64, y=-i / 64) for i in (0, 1, 2, 5) for j in range(3)
    ]
    return snapshot_table(
        [
            snapshot(
                1, [listed(), None, listed(), listed(None), {}, listed("", street="")]
            ),
            snapshot(2, [listed("u2")], delay=9000),
            snapshot(3, None, minute=0.001),
            snapshot(4, [], minute=7.501),
            snapshot(
                5, [listed(reliability=None), listed("u2", location=None)], minute=15
            ),
            snapshot(6, [listed(type="JAM"), listed("u3", x=200.0)], minute=30.001),
            snapshot(
                7, [listed(), listed("u2", 1.0, 1.0), listed("u4", 3.0, 3.0)], "MA2"
            ),
            snapshot(
                8,
                [listed(), listed("u5", 179.999, 0.0), listed("u6", -179.999, 0.0)],
                "01",
            ),
            snapshot(
                9,
                [listed(f"t{t}", pub_millis=t, road_type=12) for t in timestamps],
                "a/b=c %",
            ),
            snapshot(10, chained_alerts + jam_alerts, "", minute=720),
            snapshot(
                11,
                [*rated_alerts, listed("n", type=None, city=city, road_type=14)],
                minute=5000,
            ),
            snapshot(
                12,
                [*grid_alerts, listed("d", report_description='a,"b"\nc')],
                minute=-173_370,
            ),
        ]
    )


def _crash_lines() -> pa.Table:
    edge_values = {
        "state": [0, 200, 255, 256, -1, "+7", "007", " 7", "7.0", ""],
        "county": [32767, 32768, -32768],
        "latitude": [
            "999.9999994",
            "999.9999995",
            "-0.0000005",
            "1e1",
            ".5",
            "5.",
            "40",
        ],
        "sch_bus": [0, 2, "true"],
        "tway_id": ["é" * 30, "é" * 31, " ", '"A,B"'],
        "hour": [24, 25, 99],
        "minute": [60, 61],
        "day": [0, 32],
        "month": [13],
        "year": [2014, 2016],
        "arr_hour": [0, 88],
        "rur_urb": [2, 9],
    }
    cases = [{name: value} for name, values in edge_values.items() for value in values]
    # The second timestamp falls in the daylight saving gap but is still a valid naive datetime.
    cases += [{"month": 2, "day": 30}, {"month": 3, "day": 8, "hour": 2, "minute": 30}]
    lines = [crash_line(st_case=case_id, **case) for case_id, case in enumerate(cases)]
    files = {
        "release1/a.csv": [
            CRASH_HEADER,
            *lines,
            lines[0],
            "",
            CRASH_HEADER,
            lines[0] + ",",
        ],
        "release2/a.csv": [
            crash_line(st_case=900),
            crash_line(st_case=1, fatals=4, drunk_dr=0),
        ],
        "release2/b.csv": [CRASH_HEADER, crash_line(st_case=1, fatals=5)],
        "release9/a.csv": [
            CRASH_HEADER,
            crash_line(st_case=2, fatals="x"),
            crash_line(st_case=99),
        ],
    }
    table = line_table(line_rows(files))
    releases = [int(path[len("release")]) for path in table["file_path"].to_pylist()]
    return table.add_column(2, "release_no", pa.array(releases, pa.int32()))


def _waybill_lines() -> pa.Table:
    base_route = {
        "orig_splc": "000001",
        "dest_splc": "000002",
        "expanded_tons": 50,
        "rr_dist_1": 100,
    }
    longest_route = {f"intrchng_{i}_rule_260": "PTL" for i in range(1, 8)}
    longest_route |= {f"intrchng_rr_{i}_alpha": f"R{i}" for i in (1, 2, 4, 5, 6)}
    longest_route |= {f"rr_dist_{i}": i for i in range(2, 8)}
    rate_fields = {
        "freight_revenue": 1,
        "billed_weight_in_tons": 3,
        "total_distance": "0.5",
    }
    variants = [
        {
            "orig_rr_alpha": "CSXT",
            "term_rr_alpha": "CN",
            "al_flag": 1,
            "orig_state": "AL",
        },
        {
            "orig_rr_alpha": "CSXT",
            "rr_dist_1": "140.5",
            "other_state_flag": 1,
            "ar_flag": 2,
        },
        {"orig_rr_alpha": "CNUS", "term_rr_alpha": "CN", "intrchng_1_rule_260": "PTL"},
        {
            "orig_rr_alpha": "cnus",
            "term_rr_alpha": "KCSM",
            "intrchng_2_rule_260": "GAP",
        },
        {
            **longest_route,
            "junc_state_1": "SK",
            "junc_state_7": "SK",
            "tofc_service_code": "25",
        },
        *[
            {"waybill_date": text}
            for text in ("02292012", "02292014", "01010000", "1012014")
        ],
        *[
            {"serial_num": text}
            for text in ("  12", "+12", "-12", "1 2", "", "1.0", "\t12\v")
        ],
        *[{"total_distance": text} for text in ("-1.5", "1.", "1e3")],
        *[
            {"car_initials": text}
            for text in ("ÉÉ", " A", "A\tB", "A\t", "A\vB", '"#"', "")
        ],
        *[{"bridge_1_rr": text} for text in ("7", "x", "\f")],
        *[
            {**rate_fields, "freight_revenue": revenue}
            for revenue in (5, 5, 7, 999_999_999, "-5")
        ],
        {**rate_fields, "stcc_without_haz_codes": "0112345"},
    ]
    records = [waybill_line(**{**base_route, **variant}) for variant in variants]
    return line_table(
        line_rows({"q1.txt": [*records, "", records[0][:899], records[0] + "é\tx"]})
    )


def _table(names: str, *rows: tuple) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(names.split(), row)) for row in rows])


def _waybill_legs() -> pa.Table:
    distances = [(200, 0), (0, 0), (0, 50), (200, 215), (200, 216), (200, 231)]
    distances += [(None, 9), (9, None)]
    return _table(
        "railroad orig_splc_or_rule260 dest_splc_or_rule260 freq wb_median_miles flow_dist_miles",
        ("CSXT", "000001", "000002", 3, 100.5, 104.5),
        ("CSXT", "000001", "000002", 3, 100.5, 104.5),
        ("CSXT", "000002", "000001", None, 100.0, 0.0),
        ("CSXT", "000002", "000002", 0, -100.0, 0.0),
        ("CSXT", "000002", "É", 1, -100.0, -5.0),
        ("CN", "000001", "PTL", 0, 1.0, 0.0),
        *[("KCS", f"P{i}", f"P{i + 1}", i, *pair) for i, pair in enumerate(distances)],
        ("KCS", "P2", "P6", 2, 1.0, None),
        ("csxt", "A", None, 1, 1.0, 0.0),
        (None, None, None, None, None, None),
    )


def _rail_links() -> pa.Table:
    return track_table(
        ("000001", "mid", 50.25, "CSXT", None),
        ("000002", "mid", 50.0, "CN", [None, "CSXT", "CSXT"]),
        ("000002", "mid", 50.0, "csxt", []),
        ("PTL", "stub", 1.0, None, ["CN"]),
        ("PTL", "PTL", 1.0, "CN", None),
        ("PTL", "000001", 0.0, "CN", None),
        ("PTL", "000002", None, "CN", None),
        (None, "000002", 1.0, "A", None),
    )


def _airport_sites() -> pa.Table:
    sites = [
        *[
            ("list1", "A", 10.0, 10.0),
            ("list2", "a", 10.0, 10.0),
            ("list2", "A ", 10.0, 10.0),
        ],
        *[
            ("list2", "A", 10.0, 10.0),
            ("list3", "B", 10.04, 10.0),
            ("list1", None, 10.0, 10.0),
        ],
        *[
            ("list1", "E", 0.0, 179.99),
            ("list2", "W", 0.0, -179.99),
            ("list2", "D", 0.0, 180.0),
        ],
        *[
            ("list1", "N1", 89.99, 0.0),
            ("list2", "N3", 90.0, 45.0),
            ("list2", "N2", 90.0, -120.0),
        ],
        *[
            ("list1", "GONE", 10.0, 10.0),
            ("list1", "GONE", 91.0, 10.0),
            ("list2", "X", None, 1.0),
        ],
        *[("list1", f"C{i}", -40.0 + 0.045 * i, -70.0) for i in range(9)],
    ]
    return _table(
        "load_seq list_name apt_id lat lon", *[(n, *s) for n, s in enumerate(sites)]
    )


def write_tables(output_dir: Path, empty: bool = False) -> str:
    states = [
        "1,First",
        "1,Second",
        "",
        "x,y",
        "2,",
        "3,a,b",
        "+200," + "é" * 20,
        "7," + "a" * 21,
    ]
    tables = {
        "alert_lines": _alert_lines(),
        "feed_snapshots": _feed_snapshots(),
        "feed_regions": _table(
            "region_code polygon",
            ("MA", "0,0;4,0;4,2;2,2;2,4;0,4;0,0"),
            ("MA2", "-90,30;-90,45;3.5,45;3.5,2.5;-90,30"),
            ("OPEN", "-100,-50;100,-50;100,50;-100,50"),
            ("JUNK", "0,0;9,x;9,9;0,9;0,0"),
            ("NONE", ""),
        ),
        "crash_lines": _crash_lines(),
        "state_lines": line_table(line_rows({"states.csv": states})),
        "waybill_lines": _waybill_lines(),
        "waybill_legs": _waybill_legs(),
        "rail_roster": _table(
            "roster_position railroad freq",
            *[
                (1, "KCS", 5),
                (2, "CSXT", None),
                (3, "CN", 1),
                (4, "CSXT", 1),
                (5, "IDLE", 1),
            ],
        ),
        "rail_links": _rail_links(),
        "airport_sites": _airport_sites(),
    }
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if empty else table, output_dir / f"{name}.parquet"
        )
    return str(output_dir)
