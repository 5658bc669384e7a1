"""Test queries on small synthetic datasets against hand-calculated results."""

from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx

from milepost.plans.catalog import QUERIES
from tests.builders import (
    CRASH_HEADER,
    JULY_10,
    JULY_10_MILLIS,
    LEG_SCHEMA,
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
from tests.odd_tables import JAM_RECORDS

HOUR_MILLIS = 3_600_000

# One degree of a great circle, in miles.
MILES_PER_DEGREE = 69.0976


def lines(*texts: str, name: str = "f") -> pa.Table:
    return line_table(line_rows({name: list(texts)}))


def legs(*rows: tuple) -> pa.Table:
    column_names = [column.split()[0] for column in LEG_SCHEMA.split(", ")]
    return pa.Table.from_pylist([dict(zip(column_names, row)) for row in rows])


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables and sorts its rows, nulls first."""

    def run_query(name: str, **tables: pa.Table) -> list[tuple]:
        for table_name, table in tables.items():
            pq.write_table(table, tmp_path / f"{table_name}.parquet")
        result = QUERIES[name](spark, str(tmp_path)).toArrow()
        result_rows = [tuple(row.values()) for row in result.to_pylist()]
        return sorted(
            result_rows, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_query


def _waybill(miles: int, tons: int, **more) -> str:
    defaults = {
        "orig_splc": "01",
        "dest_splc": "02",
        "orig_rr_alpha": "UP",
        "term_rr_alpha": "UP",
    }
    defaults |= {"waybill_date": "03152014", "stcc_without_haz_codes": "0113210"}
    measures = {
        "expanded_tons": tons,
        "expanded_carloads": tons // 10,
        "expanded_total_revenue": 7,
    }
    return waybill_line(rr_dist_1=miles, **(defaults | measures | more))


WAYBILLS = lines(
    _waybill(0, 10, al_flag=1, orig_state="AL"),
    _waybill(100, 20, al_flag=1, ar_flag=2, tofc_service_code="25"),
    _waybill(131, 30, tofc_service_code="25", waybill_date="02302014"),
    _waybill(900, 40, term_rr_alpha="CNUS", stcc_without_haz_codes="2812345"),
    _waybill(
        5,
        50,
        **{
            "orig_rr_alpha": "CPUS",
            "intrchng_rr_1_alpha": "CPRS",
            "term_rr_alpha": "CNUS",
        },
        **{
            "intrchng_1_rule_260": "J1",
            "intrchng_2_rule_260": "J2",
            "intrchng_4_rule_260": "NO",
        },
        **{"rr_dist_2": 6, "rr_dist_3": 99, "term_rr_dist": 7},
    ),
    "too short",
)

WAYBILL_RESULTS = {
    "carrier_remap_audit": [
        ("orig_rr_alpha", "CPUS", "CPRS", 1),
        ("term_rr_alpha", "CNUS", "CN", 2),
    ],
    "waybill_movements": [
        ("f", 1, 1, "UP", "01", "02", 0.0, 1, 10),
        ("f", 2, 1, "UP", "01", "02", 100.0, 2, 20),
        ("f", 3, 1, "UP", "01", "02", 131.0, 3, 30),
        ("f", 4, 1, "UP", "01", "02", 900.0, 4, 40),
        ("f", 5, 1, "CPRS", "01", "J1", 5.0, 5, 50),
        ("f", 5, 2, "CPRS", "J1", "J2", 6.0, 5, 50),
        ("f", 5, 3, "CN", "J2", "02", 7.0, 5, 50),
    ],
    "leg_totals": [
        ("CN", "J2", "02", 1, 7.0, 50),
        ("CPRS", "01", "J1", 1, 5.0, 50),
        ("CPRS", "J1", "J2", 1, 6.0, 50),
        ("UP", "01", "02", 4, 115.5, 100),
    ],
    "intermodal_leg_totals": [("UP", "01", "02", 2, 115.5, 5)],
    "carrier_interchange_volumes": [("J2", "CPRS", "CN", 1, 5, 50)],
    "monthly_commodity_traffic": [
        (None, "01", 1, 3, 30, 7),
        (date(2014, 3, 1), "01", 3, 8, 80, 21),
        (date(2014, 3, 1), "28", 1, 4, 40, 7),
    ],
}


@pytest.mark.parametrize("name", WAYBILL_RESULTS)
def test_waybill_query(run, name):
    assert run(name, waybill_lines=WAYBILLS) == WAYBILL_RESULTS[name]


def test_state_through_tonnage(run):
    states = run("state_through_tonnage", waybill_lines=WAYBILLS)
    assert states[:2] == [("AL", 2, 30, 20), ("AR", 0, 0, 0)]
    assert len(states) == 52 and sum(state[1] for state in states) == 2


def test_waybill_flow_check(run):
    known_legs = legs(
        ("UP", "01", "02", 1, 1.0, 130.5),
        ("UP", "01", "02", 1, 1.0, 500.0),
        ("CPRS", "01", "J1", 1, 1.0, 20.25),
        ("CPRS", "J1", "J2", 1, 1.0, 0.0),
        ("CN", "02", "J2", 1, 1.0, 7.0),
    )
    assert run(
        "waybill_flow_check", waybill_lines=WAYBILLS, waybill_legs=known_legs
    ) == [
        ("CN", "new_leg", 1, 1, 50),
        ("CPRS", "mismatch", 1, 1, 50),
        ("CPRS", "no_flow", 1, 1, 50),
        ("UP", "ok", 1, 4, 100),
    ]


def test_rail_network_check(run):
    rail_links = track_table(
        ("01", "B", 1.0, "UP", None),
        ("B", "C", 1.0, "CN", None),
        ("C", "D", 1.0, "CN", ["UP"]),
        ("D", "E", 1.0, "CN", ["up"]),
        ("F", "G", 1.0, "UP", None),
        ("G", "H", 0.0, "UP", None),
    )
    waybills = lines(*[_waybill(1, 10, dest_splc=dest) for dest in ("01", *"BDDEFH")])
    assert run("rail_network_check", waybill_lines=waybills, rail_links=rail_links) == [
        ("UP", "01", "D", "missing_rights", 2, 20),
        ("UP", "01", "E", "no_access", 1, 10),
        ("UP", "01", "F", "track_gap", 1, 10),
        ("UP", "01", "H", "off_network", 1, 10),
    ]


LEGS = legs(
    ("A", "p", "q", 2, 100.0, 200.0),
    ("A", "r", "q", 1, 200.0, 200.0),
    ("A", "y", "z", 1, 300.0, 1100.0),
    ("A", "q", "y", 9, 50.0, 0.0),
    ("B", "p", "q", 9, 50.0, None),
    ("B", "q", "s", 1, 50.0, 65.0),
)

LEG_RESULTS = {
    "worst_legs": [
        ("mismatch", 1, "A", "y", "z", 1, 300.0, 1100.0, 800.0),
        ("mismatch", 2, "A", "p", "q", 2, 100.0, 200.0, 200.0),
        ("no_flow", 1, "A", "q", "y", 9, 50.0, 0.0, 9.0),
        ("no_flow", 2, "B", "p", "q", 9, 50.0, None, 9.0),
    ],
    "leg_distance_fit": [
        ("A", 3, 1, approx(4.5), approx(-400.0), approx(0.75)),
        ("B", 1, 0, None, None, None),
    ],
    "rail_network_islands": [
        *[("A", node, "p", 3, True) for node in "pqr"],
        *[("A", node, "y", 2, False) for node in "yz"],
        ("B", "p", "p", 1, False),
        *[("B", node, "q", 2, True) for node in "qs"],
    ],
}


@pytest.mark.parametrize("name", LEG_RESULTS)
def test_leg_query(run, name):
    assert run(name, waybill_legs=LEGS) == LEG_RESULTS[name]


# Default time of the crashes below: 1 January 2015, 01:01 New York time.
CRASH_MILLIS = 1420092060000

CRASH_TABLES = {
    "crash_lines": lines(
        CRASH_HEADER,
        crash_line(st_case=1, fatals=9),
        crash_line(st_case=1, fatals=2, not_hour=23, not_min=55, arr_hour=0, arr_min=5),
        crash_line(st_case=2, drunk_dr=0, latitude="41.0", arr_min=31),
        crash_line(st_case=3, drunk_dr=0, hour=99, arr_hour=99, rur_urb=2),
        crash_line(st_case=4, drunk_dr=0, hour=24, arr_min=99, rur_urb=2),
        crash_line(st_case=5, year=2016, state=7, rur_urb=9, latitude="777.7777"),
    ),
    "state_lines": lines("1,Old", "1,Northia", "7,"),
    "alert_lines": lines(
        alert_line(uuid="near", y=40.205, pubMillis=CRASH_MILLIS + HOUR_MILLIS),
        alert_line(uuid="late", pubMillis=CRASH_MILLIS + HOUR_MILLIS + 1),
        alert_line(uuid="far", y=40.21, pubMillis=CRASH_MILLIS),
        alert_line(uuid="jam", type="JAM", pubMillis=CRASH_MILLIS - 2 * HOUR_MILLIS),
    ),
}

CRASH_RESULTS = {
    "crash_time_audit": [
        (2015, "impossible", 1, 1),
        (2015, "ok", 3, 12),
        (2015, "unknown_code", 1, 1),
        (2016, "year_out_of_range", 1, 1),
    ],
    "crash_state_summary": [
        (1, 2015, "Northia", 4, 5, 50.0, 25.0),
        (7, 2016, None, 1, 1, 0.0, 100.0),
    ],
    "crash_response_times": [
        (1, "rural", 2, 2, 20.0, 20.0, approx(28.0)),
        (1, "urban", 2, 0, None, None, None),
        (7, "other", 1, 1, 0.0, 0.0, 0.0),
    ],
    "crash_alert_matches": [
        (2015, 1, "near", approx(0.005 * MILES_PER_DEGREE, rel=1e-5), HOUR_MILLIS)
    ],
    "crash_alert_coverage": [
        (1, 2015, 1, 2, 2, 1, 50.0),
        (1, 2015, 2, 2, 0, 0, None),
        (7, 2016, 9, 1, 0, 0, None),
    ],
    "crash_alert_grid": [
        (643, -1368, 2014, 12, 0, 1, 0, 0, 0, 0),
        (643, -1368, 2015, 1, 3, 0, 0, 0, 3, 4),
        (656, -1368, 2015, 1, 0, 0, 0, 0, 1, 1),
    ],
}


@pytest.mark.parametrize("name", CRASH_RESULTS)
def test_crash_query(run, name):
    assert run(name, **CRASH_TABLES) == CRASH_RESULTS[name]


PORT = "Port Alderwick, MA"
A = listed("a", 1.0, 1.0, city=PORT, street="Main", road_type=3)
B = listed("b", 1.0, 1.0, city=PORT, street="Elm", reliability=10, type="accident")
C = listed(
    "c", 3.0, 1.0, city=PORT, street="Main", pub_millis=JULY_10_MILLIS - 9 * HOUR_MILLIS
)
D = listed("d", 9.0, 9.0, type="JAM")

FEED_TABLES = {
    "feed_snapshots": snapshot_table(
        [
            snapshot(1, [A, B]),
            snapshot(2, [A], minute=5),
            snapshot(3, [B, C, None], minute=5, delay=60),
            snapshot(4, None, minute=13),
            snapshot(5, [A, D, listed(None, None, 1.0)], region="RI"),
        ]
    ),
    "feed_regions": pa.table(
        {
            "region_code": ["MA", "RI", "VT"],
            "polygon": [
                "0,0;3,0;3,2;0,2;0,0",
                "3,0;5,0;5,2;3,2;3,0",
                "7,0;8,0;8,1;7,0",
            ],
        }
    ),
}


def at(minute: int):
    return JULY_10 + timedelta(minutes=minute)


FEED_RESULTS = {
    "snapshot_changes": [
        ("MA", at(0), None, 2, 0, 0),
        ("MA", at(5), at(0), 1, 1, 1),
        ("MA", at(13), at(5), 0, 0, 2),
        ("RI", at(0), None, 2, 0, 0),
    ],
    "feed_gap_report": [("MA", at(5), at(13), 480)],
    "region_overlap_duplicates": [("MA", "RI", 1, 3, 2)],
    "region_coverage_audit": [
        ("MA", 5, 0, 4, 1, 0),
        ("RI", 3, 1, 0, 1, 1),
        ("VT", 0, 0, 0, 0, 0),
    ],
    "top_accident_streets": [(PORT, 1, "Main", 2), (PORT, 2, "Elm", 1)],
    "weekday_hour_road_profile": [
        ("Freeways", 0, 8, 1, 1.0),
        ("N/A", 0, 8, 2, approx(2 / 3)),
        ("N/A", 6, 23, 1, approx(1 / 3)),
    ],
    "city_daily_alerts": [
        (date(2017, 7, 9), "ACCIDENT", 1, 1, 7.0),
        (date(2017, 7, 10), "ACCIDENT", 3, 1, 7.0),
        (date(2017, 7, 10), "accident", 2, 1, 10.0),
    ],
}


@pytest.mark.parametrize("name", FEED_RESULTS)
def test_feed_query(run, name):
    assert run(name, **FEED_TABLES) == FEED_RESULTS[name]


def test_accident_hotspot_zones(run):
    # Diagonal grid cells: two adjacent hotspots, one below the threshold, then an isolated hotspot.
    counts = [3, 4, 2, 3]
    cells = [cell for cell, count in enumerate(counts) for _ in range(count)]
    alerts = [
        listed(str(index), cell / 64, cell / 64) for index, cell in enumerate(cells)
    ]
    snapshots = snapshot_table([snapshot(1, alerts * 2)])
    assert run("accident_hotspot_zones", feed_snapshots=snapshots) == [
        (0, 0, 3, 0, 0, 2, 7),
        (1, 1, 4, 0, 0, 2, 7),
        (3, 3, 3, 3, 3, 1, 3),
    ]


def test_unknown_alert_codes(run):
    alert_lines = lines(
        alert_line(type="Police", subtype=""),
        alert_line(type="POLICE", pubMillis=5),
        alert_line(type="jam", subtype="jam ", uuid=None),
    )
    assert run("unknown_alert_codes", alert_lines=alert_lines) == [
        ("subtype", "JAM ", 1, 0, NOON_MILLIS, NOON_MILLIS),
        ("type", "POLICE", 2, 1, 5, NOON_MILLIS),
    ]


def test_text_filter_losses(run):
    line = alert_line()
    suffixes = [',"magvar2":1}', f',"updateMillis":{NOON_MILLIS + 1}}}']
    extended_lines = [line[:-1] + suffix for suffix in suffixes]
    alert_lines = lines(
        line, f" {line}\t", alert_line(street="Logjams"), *extended_lines
    )
    assert run("text_filter_losses", alert_lines=alert_lines) == [
        (date(2017, 6, 1), 5, 1, 1, 1, 2)
    ]


def test_distinct_capture_lines(run):
    alert_lines = line_table(
        line_rows({"b": ["x", "x", "X", "jams"], "a": ["x", ""], "empty": []})
    )
    actual = run("distinct_capture_lines", alert_lines=alert_lines)
    assert actual == [("", 1, 1, "a"), ("X", 1, 1, "b"), ("x", 3, 2, "a")]


def test_jam_record_decode(run):
    assert run("jam_record_decode", alert_lines=lines(*JAM_RECORDS)) == [
        ("f", 1, 1, 3, 5, 3, 0.0, 0.0, approx(2 * MILES_PER_DEGREE, rel=1e-5)),
        ("f", 2, 2, None, None, 1, 2.5, -3.0, 0.0),
        ("f", 2, 4, None, None, 0, None, None, None),
        ("f", 3, 1, None, None, 2, None, None, None),
        ("f", 3, 2, None, None, 1, None, None, None),
        ("f", 4, 1, None, None, 1, None, None, None),
        ("f", 4, 2, None, None, 0, None, None, None),
    ]
