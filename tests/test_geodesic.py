"""Check ellipsoidal distances against published values, and Vincenty's formula where it converges."""

import math
import random

import pytest

from milepost.functions.geo import METRES_PER_NM
from milepost.functions.geodesic import range_nm
from milepost.plans.airports import (
    RANGE_BASES,
    airport_geodesic_ranges,
    latest_airport_sites,
)
from tests.brute_force import vincenty_nm
from tests.test_functions import apply

HALF_MERIDIAN = 20003931.4586

# (lon1, lat1, lon2, lat2, WGS-84 distance in metres). The first three are the examples from
# Karney's "Algorithms for geodesics", followed by well-known near-antipodal and antipodal cases.
PUBLISHED_GEODESICS = [
    (0, -30.12345, 0.00005, -30.12344, 4.944208),
    (0, -30, 179.8, 29.9, 19989832.827610),
    (0, 40, 137.84490004377, 41.79331020506, 10_000_000),
    (0, 0, 179.5, 0.5, 19936288.579),
    (0, 0, 179.7, 0.5, 19944127.421),
    (174.81, -41.32, -5.50, 40.96, 19959679.267),
    (0, 0, 180, 0, HALF_MERIDIAN),
    (100.6, -41.3, -79.4, 41.3, HALF_MERIDIAN),
    (12, -90, -77, 90, HALF_MERIDIAN),
    (0, -90, 123, 0, HALF_MERIDIAN / 2),
    (-90, 0, 89, 0, 6378137 * math.radians(179)),
    (-90, 1e-9, 89, -1e-12, 6378137 * math.radians(179)),
]


def _compute_distances_metres(spark, endpoints) -> list:
    endpoints = [tuple(map(float, pair)) for pair in endpoints]
    distances_nm = apply(
        spark, range_nm, "a double, b double, c double, d double", endpoints
    )
    return [nm and nm * METRES_PER_NM for nm in distances_nm]


def test_matches_published_geodesics_in_both_directions(spark):
    endpoints = [case[:4] for case in PUBLISHED_GEODESICS] + [
        case[2:4] + case[:2] for case in PUBLISHED_GEODESICS
    ]
    assert _compute_distances_metres(spark, endpoints) == pytest.approx(
        [case[4] for case in PUBLISHED_GEODESICS] * 2, abs=1e-3
    )


def test_random_geodesics_match_vincenty_across_distance_scales(spark):
    rng, endpoints = random.Random(10), []
    for _ in range(2000):
        lon = rng.uniform(-180, 180)
        lat = rng.uniform(-90, 90)
        delta_lon, delta_lat = (
            rng.uniform(-170, 170) / 10 ** rng.randrange(7) for _ in range(2)
        )
        endpoints.append(
            (
                lon,
                lat,
                (lon + delta_lon + 180) % 360 - 180,
                max(-90, min(90, lat + delta_lat)),
            )
        )
    expected = [vincenty_nm(*pair) * METRES_PER_NM for pair in endpoints]
    assert _compute_distances_metres(spark, endpoints) == pytest.approx(
        expected, abs=1e-3
    )


def test_distance_is_zero_for_coincident_points_and_null_for_invalid_latitude(spark):
    endpoints = [(5, 5, 5, 5), (-180, 7, 180, 7), (0, 90, 55, 90), (0, 91, 0, 0)]
    assert _compute_distances_metres(spark, endpoints) == [0, 0, 0, None]


def test_computes_range_from_every_base_to_every_valid_site(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    valid_sites_df = latest_airport_sites(spark, data_dir).where(
        "abs(lat) <= 90 AND abs(lon) <= 180"
    )
    ranges = airport_geodesic_ranges(spark, data_dir).collect()
    assert len({row[:2] for row in ranges}) == len(ranges) == 3 * valid_sites_df.count()
    for base_no, _, lat, lon, nm in ranges:
        assert 0 <= nm * METRES_PER_NM <= HALF_MERIDIAN + 1e-3
        if 0 < nm < 10_700:
            base_coords = map(float, RANGE_BASES[base_no - 1].split())
            assert nm == pytest.approx(
                vincenty_nm(*base_coords, lon, lat), abs=1e-3 / METRES_PER_NM
            )
