"""Tests for the waybill and rail flow jobs, using synthetic records."""

import pytest

from milepost.jobs import rail_flow, waybills
from milepost.operators.legs import flag_legs
from milepost.plans.legs import rail_network_check, rail_tonnage_flow
from milepost.schemas.waybills import KEY_COLUMNS, WAYBILL_FIELDS
from milepost.sinks.tables import replace_table
from milepost.sinks.text import write_lines
from milepost.sources.tables import scan_table
from tests.brute_force import shortest_distances
from tests.builders import (
    LEG_SCHEMA,
    append_parquet_file,
    column,
    read_part_files,
    rows,
    track_table,
    waybill_line,
    write_files,
)


def stored(spark, path, records, schema) -> str:
    replace_table(spark.createDataFrame(records, schema), str(path))
    return str(path)


def test_conversion_preserves_values_as_strings(spark, tmp_path):
    lines = [
        waybill_line(serial_num=12, car_initials='"A', orig_rr_alpha="CNUS"),
        "short",
    ]
    input_dir = write_files(tmp_path / "in", {"q1.txt": lines})
    export_dir = str(tmp_path / "export")
    quarantine_dir = str(tmp_path / "rejects")
    assert (
        waybills.convert_waybills(spark, input_dir, export_dir, quarantine_dir).count
        == 1
    )
    header, line = "".join(read_part_files(export_dir)).splitlines()
    record = dict(zip(header.split("\t"), line.split("\t"), strict=True))
    assert list(record) == [field.name for field in WAYBILL_FIELDS]
    values = [
        record[name]
        for name in ("serial_num", "car_initials", "orig_rr_alpha", "blank")
    ]
    assert values == ["000012", '"A', "CNUS", ""]
    assert rows(scan_table(spark, quarantine_dir), "line", "reason") == [
        ("short", "short_record")
    ]


def test_text_export_writes_header_to_every_part_file(spark, tmp_path):
    write_lines(
        spark.range(4, numPartitions=2).selectExpr("string(id)"),
        "id",
        str(tmp_path),
        "h",
    )
    assert read_part_files(tmp_path) == ["h\n0\n1\n", "h\n2\n3\n"]
    assert (
        write_lines(spark.range(0).selectExpr("string(id)"), "id", str(tmp_path), "h")
        == 0
    )
    assert read_part_files(tmp_path) == ["h\n"]


def test_key_field_load_selects_key_columns_and_normalizes_carriers(
    spark, tmp_path, caplog
):
    caplog.set_level("INFO", "milepost")
    line = waybill_line(term_rr_alpha="KCSM", billed_weight="not known")
    input_dir = write_files(tmp_path / "in", {"q1.txt": [line]})
    paths = str(tmp_path / "table"), str(tmp_path / "rejects")
    valid_df = waybills.load_waybills(
        spark, input_dir, *paths, key_fields_only=True
    ).valid
    assert tuple(valid_df.columns[2:]) == KEY_COLUMNS
    assert rows(valid_df, "term_rr_alpha", "intrchng_rr_1_alpha") == [("KCS", None)]
    assert "Changed KCSM to KCS in term_rr_alpha of 1 waybills" in caplog.text


def test_junction_correction_preserves_other_columns(spark, tmp_path):
    line = waybill_line(
        intrchng_1_rule_260="PTL", intrchng_2_rule_260="PTL", junc_state_2="SK"
    )
    table = str(tmp_path / "table")
    input_dir = write_files(tmp_path / "in", {"q1.txt": [line]})
    before = (
        waybills.load_waybills(spark, input_dir, table, f"{table}-rejects")
        .valid.first()
        .asDict()
    )
    for changed in (1, 0):
        assert column(
            waybills.correct_junctions(spark, table), "junctions_changed"
        ) == [changed]
    assert scan_table(spark, table).first().asDict() == {
        **before,
        "intrchng_2_rule_260": "NPTL",
    }


def test_flag_legs_supports_tolerance_in_miles_and_percent(spark):
    distances = [(200.0, 0.0), (0.0, 0.0), (0.0, 50.0), (200.0, 215.0), (200.0, 216.0)]
    leg_rows = [("R", "a", "b", index, *pair) for index, pair in enumerate(distances)]
    legs_df = spark.createDataFrame(leg_rows, LEG_SCHEMA)
    flagged = rows(flag_legs(legs_df), "freq", "status")
    assert flagged == [(0, "no_flow"), (1, "no_flow"), (4, "mismatch")]
    assert column(flag_legs(legs_df, unit="percent"), "freq") == [0, 1]
    with pytest.raises(ValueError, match="furlongs"):
        flag_legs(legs_df, unit="furlongs")


def test_flow_reports_are_filtered_and_ordered_by_roster(spark, tmp_path):
    leg_rows = [
        ("AA", "1", "2", 3, 10.0, 0.0),
        ("ZZ", "1", "2", 1, 10.0, 40.0),
        ("ZZ", "2", "3", 3, 10.0, 10.0),
        ("UNLISTED", "1", "2", 1, 10.0, 0.0),
    ]
    legs = stored(spark, tmp_path / "legs", leg_rows, LEG_SCHEMA)
    roster_rows = [(10, "IDLE"), (1, "ZZ"), (2, "AA")]
    roster = stored(
        spark, tmp_path / "roster", roster_rows, "roster_position long, railroad string"
    )

    rail_flow.report_flow_quality(spark, legs, roster, str(tmp_path))
    [overview] = read_part_files(tmp_path / "overview")
    first_header, second_header, *body = overview.splitlines()
    assert (
        first_header
        == "Statistics,Overall,,Did not flow,,,,Flow did not match Waybill,,,"
    )
    assert second_header.startswith("Railroad,Number of Legs,Total frequency,")
    assert body == [
        "ZZ,2,4,0,0.0,0,0.0,1,50.0,1,25.0",
        "AA,1,3,1,100.0,3,100.0,0,0.0,0,0.0",
        "IDLE,0,0,0,0.0,0,0.0,0,0.0,0,0.0",
    ]
    [flagged] = read_part_files(tmp_path / "flagged")
    assert flagged.splitlines()[1:] == ["ZZ,1,2,1,10.0,40.0", "AA,1,2,3,10.0,0.0"]

    report = rail_flow.report_flow_quality(
        spark, legs, roster, str(tmp_path), 30, railroads=["ZZ"]
    )
    assert rows(report.overview, "railroad", "mismatch_legs") == [("ZZ", 0)]


def test_routes_use_only_owned_or_trackage_rights_links(spark, tmp_path):
    track = track_table(
        ("X", "Y", 10.0, "A", None),
        ("Z", "Y", 10.0, "B", ["A"]),
        ("Y", "Z", 10.0, "A", None),
        ("X", "Z", 30.0, "A", None),
        ("X", "Z", 1.0, "B", ["a"]),
    )
    network = append_parquet_file(tmp_path / "network", track)
    trips = [("X", "Z", 5), ("Z", "Y", 2), ("X", "FAR", 9), ("X", "Z", 100)]
    lines = [
        waybill_line(orig_splc=a, dest_splc=b, expanded_carloads=n) for a, b, n in trips
    ]
    input_dir = write_files(tmp_path / "in", {"q1.txt": lines})
    flow = rail_flow.flow_waybills(
        spark,
        input_dir,
        network,
        str(tmp_path / "out"),
        "EXPANDED_CARLOADS",
        "expanded_carloads < 50",
    )
    assert rows(flow.routes, "flow_dist_miles", "stops") == [
        (0.0, None),
        (10.0, ["Z", "Y"]),
        (20.0, ["X", "Y", "Z"]),
    ]
    expected_traffic = [(1, 1, 5), (2, 2, 7), (3, 0, 0), (4, 0, 0), (5, 0, 0)]
    assert rows(flow.links, "link_id", "freq", "total_carloads") == expected_traffic


def test_map_book_lists_links_of_worst_routes(spark, tmp_path):
    links = [("Y", "X", 10.0), ("X", "Z", 25.0), ("Y", "Z", 15.0)]
    network = append_parquet_file(
        tmp_path / "network", track_table(*[(*link, "A", None) for link in links])
    )
    trips = [
        ("X", "Z", 10),
        ("X", "Z", 20),
        ("Z", "X", 24),
        ("X", "Y", 5),
        ("X", "FAR", 1),
    ]
    lines = [
        waybill_line(orig_splc=a, dest_splc=b, rr_dist_1=miles) for a, b, miles in trips
    ]
    input_dir = write_files(tmp_path / "in", {"q1.txt": lines})
    book = rail_flow.build_map_book(
        spark, input_dir, network, str(tmp_path / "book"), count=1
    )
    assert rows(
        book, "status", "score", "step_no", "link_id", "point_reached", "miles_so_far"
    ) == [
        ("mismatch", 20.0, 1, 1, "Y", 10.0),
        ("mismatch", 20.0, 2, 3, "Z", 25.0),
        ("no_flow", 1.0, 0, None, None, None),
    ]


def test_connectivity_optionally_includes_railroads_without_waybills(spark, tmp_path):
    track = track_table(
        ("X", "Y", 1.0, "A", ["IDLE", "IDLE", "A", None]),
        ("Y", "X", 2.0, None, ["A"]),
        ("P", "Q", 4.0, "A", None),
        ("Q", "X", 0.0, "A", None),
    )
    lines = [
        waybill_line(orig_splc="X", dest_splc="FAR", orig_rr_alpha=name)
        for name in "AB"
    ]
    paths = append_parquet_file(tmp_path / "network", track), write_files(
        tmp_path / "in", {"q1.txt": lines}
    )
    components = [
        ("A", "P", 2, 1, 4.0, 4.0, 0, True, True),
        ("A", "X", 2, 2, 3.0, 1.0, 1, False, True),
        ("B", None, 0, 0, 0.0, 0.0, 0, False, True),
        ("IDLE", "X", 2, 1, 1.0, 0.0, 0, True, False),
    ]
    for include_all, expected in ((False, components[:3]), (True, components)):
        actual_df = rail_flow.check_connectivity(
            spark, *paths, str(tmp_path / "out"), include_all
        )
        assert rows(actual_df) == expected


def test_tonnage_flow_uses_shortest_paths_and_conserves_ton_miles(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    flow = rail_tonnage_flow(spark, data_dir).collect()
    legs, links = (
        [row for row in flow if row.kind == kind] for kind in ("leg", "link")
    )
    track = spark.read.parquet(f"{data_dir}/rail_links.parquet")
    track = track.where("miles > 0 AND from_point <> to_point").collect()
    assert any(leg.miles for leg in legs)
    for leg in legs:
        edges = [
            t[1:4]
            for t in track
            if leg.railroad in [t.owner, *(t.trackage_rights or [])]
        ]
        assert leg.miles == shortest_distances(leg.from_point, edges).get(
            leg.to_point, 0
        )
    ton_miles = [
        sum(row.tons * row.miles for row in records) for records in (legs, links)
    ]
    assert ton_miles[0] == pytest.approx(ton_miles[1])
    unrouted = [
        leg[1:4] for leg in legs if not leg.miles and leg.from_point != leg.to_point
    ]
    assert [issue[:3] for issue in rows(rail_network_check(spark, data_dir))] == sorted(
        unrouted
    )
