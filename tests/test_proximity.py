"""Compare spatial operators with brute force on synthetic clusters at edge-case coordinates."""

import json
import random
from itertools import combinations, product

import pytest

from milepost.functions.geo import SPHERE
from milepost.jobs.airports import report_close_airports
from milepost.limits import (
    BROADCAST_BYTES,
    POINTS_PER_CUBE,
    POINTS_PER_TASK,
    WITNESSES_PER_CELL,
)
from milepost.operators.clustering import cluster_points
from milepost.operators.nearest import nearest_points
from milepost.operators.proximity import Reach, flag_close, proximity_join
from milepost.operators.regions import assign_regions
from milepost.sinks.tables import replace_table
from tests.brute_force import groups, groups_by_label, haversine_nm, vincenty_nm
from tests.builders import read_part_files, rows

SCHEMA = "id int, lon double, lat double, millis long"
INVALID_POINTS = [(-1, None, 0.0, 0), (-2, 0.0, 90.5, 0), (-3, 181.0, 0.0, 0)]

REACHES = {
    "ellipsoid": (Reach(3), vincenty_nm),
    "sphere and time": (Reach(3, SPHERE, inclusive=True, millis=2), haversine_nm),
}


def make_clustered_points(seed: int, size: int, degrees: float = 0.15) -> list[tuple]:
    """Generate points around the equator, antimeridian and North Pole, some of them coincident."""
    rng = random.Random(seed)
    coords = [(0.0, 0.0)] * 5
    for _ in range(size):
        lon_offset = rng.uniform(-degrees, degrees)
        lat_offset = rng.uniform(-degrees, degrees)
        coords.append((lon_offset, lat_offset))
        coords.append(
            (lon_offset - 180 if lon_offset > 0 else lon_offset + 180, 60 + lat_offset)
        )
        coords.append((rng.uniform(-180, 180), 90 - abs(lat_offset)))
    return [(n, *coord, rng.randint(-5, 5)) for n, coord in enumerate(coords)]


def are_close(a, b, reach, distance_fn) -> bool:
    in_time_window = reach.millis is None or abs(a[3] - b[3]) <= reach.millis
    return (
        in_time_window
        and abs(a[2] - b[2]) < 0.1
        and distance_fn(*a[1:3], *b[1:3]) < reach.nm
    )


@pytest.mark.parametrize("metric", REACHES)
def test_proximity_join_matches_brute_force_when_skewed_cubes_are_split(
    spark, set_limit, metric
):
    set_limit(POINTS_PER_TASK, 5)
    reach, distance_fn = REACHES[metric]
    left = make_clustered_points(1, 40)
    right = make_clustered_points(2, 25)
    dfs = [
        spark.createDataFrame(points + INVALID_POINTS, SCHEMA)
        for points in (left, right)
    ]
    expected_pairs = [
        (a, b) for a, b in product(left, right) if are_close(a, b, reach, distance_fn)
    ]

    pairs = rows(proximity_join(*dfs, reach), "left.id", "right.id", "nm")
    assert [pair[:2] for pair in pairs] == [(a[0], b[0]) for a, b in expected_pairs]
    expected_distances = [distance_fn(*a[1:3], *b[1:3]) for a, b in expected_pairs]
    assert [pair[2] for pair in pairs] == pytest.approx(expected_distances, abs=1e-8)

    matched_ids = {a[0] for a, _ in expected_pairs}
    flags = rows(flag_close(*dfs, reach, "near"), "id", "near")
    assert flags == [(point[0], point[0] in matched_ids) for point in left]


@pytest.mark.parametrize("metric", REACHES)
def test_clusters_match_brute_force_with_one_representative_per_cell(
    spark, set_limit, metric
):
    set_limit(WITNESSES_PER_CELL, 1)
    reach, distance_fn = REACHES[metric]
    points = make_clustered_points(
        3, 150, degrees=0.28 if reach.millis is None else 0.15
    )
    edges = [
        (a[0], b[0])
        for a, b in combinations(points, 2)
        if are_close(a, b, reach, distance_fn)
    ]
    clustered_df = cluster_points(
        spark.createDataFrame(points + INVALID_POINTS, SCHEMA), reach
    )
    actual = groups_by_label(clustered_df.select("id", "cluster").collect())
    assert actual == groups([point[0] for point in points], edges)


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_nearest_points_match_brute_force(spark, set_limit, broadcast_bytes):
    set_limit(POINTS_PER_CUBE, 16)
    set_limit(BROADCAST_BYTES, broadcast_bytes)
    rng = random.Random(4)
    remote = [
        (n, rng.uniform(-180, 180), rng.uniform(-90, 90), 0) for n in range(900, 960)
    ]
    points = make_clustered_points(5, 20, degrees=2) + remote
    candidates = make_clustered_points(6, 60, degrees=2)
    expected = []
    for point in points:
        others = [c for c in candidates if c[0] != point[0]]
        nm, nearest_id = min((haversine_nm(*point[1:3], *c[1:3]), c[0]) for c in others)
        expected.append((point[0], nearest_id, pytest.approx(nm, abs=1e-8)))
    dfs = [
        spark.createDataFrame(data + INVALID_POINTS, SCHEMA)
        for data in (points, candidates)
    ]
    assert rows(nearest_points(*dfs)) == expected


def test_nearest_points_excludes_self_match(spark):
    single_point_df = spark.createDataFrame([(1, 5.0, 5.0, 0)], SCHEMA)
    assert rows(nearest_points(single_point_df, single_point_df)) == [(1, None, None)]


def test_reach_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        Reach(0)


def test_concave_polygon_includes_west_and_south_edges_in_either_winding_order(spark):
    ring = "0,0;4,0;4,2;2,2;2,4;0,4;0,0"
    rings = [
        ("ccw", ring),
        ("cw", ";".join(reversed(ring.split(";")))),
        ("open", ring[:-4]),
    ]
    inside = [(0.0, 0.0), (0.0, 3.0), (1.0, 1.0), (1.0, 3.0), (3.0, 0.0)]
    outside = [(3.0, 3.0), (5.0, 1.0), (4.0, 1.0), (1.0, 4.0), (3.0, 2.0), (None, 1.0)]
    assigned_df = assign_regions(
        spark.createDataFrame(inside + outside, "lon double, lat double"),
        spark.createDataFrame(rings, "region_code string, polygon string"),
    )
    assert rows(assigned_df) == [
        (*point, code) for point in inside for code in ("ccw", "cw")
    ]


def test_airport_report_has_one_line_per_site_with_neighbors(spark, tmp_path):
    airports = [
        (1, "old", "E", 0.0, 0.0),
        (2, "new", "E", 0.0, 179.99),
        (3, "old", "W X", 0.0, -179.99),
        (4, "new", "LONE", 0.0, 0.0),
    ]
    schema = "load_seq long, list_name string, apt_id string, lat double, lon double"
    sites_path = str(tmp_path / "sites")
    report_path = str(tmp_path / "report")
    replace_table(spark.createDataFrame(airports, schema), sites_path)

    def read_report() -> dict:
        lines = [
            line.split(" -> ")
            for line in "".join(read_part_files(report_path)).splitlines()
        ]
        return {
            site: [tuple(neighbor.values()) for neighbor in json.loads(text)]
            for site, text in lines
        }

    report_close_airports(spark, sites_path, report_path)
    nm = pytest.approx(1.202154)
    assert read_report() == {"E": [("W X", nm)], "W X": [("E", nm)]}
    report_close_airports(spark, sites_path, report_path, 1, "old", "new")
    assert read_report() == {"E": [("LONE", 0.0)]}
