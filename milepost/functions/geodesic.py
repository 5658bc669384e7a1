"""Geodesic distance between any two points on an ellipsoid, as column expressions.

Vincenty's iteration fails for nearly antipodal points, so the points are first put in Karney's
canonical form (Algorithms for geodesics, J. Geodesy 87, 2013): the start is south of the equator
and at least as far from it as the end. The longitude at which a geodesic reaches the end latitude
then increases monotonically with its azimuth, so bisection always converges. Longitude and
distance along a geodesic are computed with Vincenty's series (Survey Review 23, 1975).
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.geo import WGS84, EarthModel, is_valid_position
from milepost.operators.evaluation import let

# The distance is corrected for the longitude residual, so its error is quadratic in the azimuth
# error: a few micrometres after this many bisection steps.
_BISECTION_STEPS = 26


def _named_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _reduced_latitude_terms(lat1: Column, lat2: Column, earth: EarthModel) -> Column:
    """Return trigonometric terms of both reduced latitudes, with the start reflected south."""

    def to_reduced_latitude(lat: Column) -> Column:
        return F.atan((1 - earth.flattening) * F.tan(F.radians(lat)))

    max_reduced_lat = to_reduced_latitude(F.greatest(F.abs(lat1), F.abs(lat2)))
    min_reduced_lat = to_reduced_latitude(F.least(F.abs(lat1), F.abs(lat2)))
    return _named_struct(
        depth=F.sin(max_reduced_lat),
        width=F.cos(max_reduced_lat),
        height=-F.signum(lat1) * F.signum(lat2) * F.sin(min_reduced_lat),
        widening=F.abs(
            F.sin(max_reduced_lat - min_reduced_lat)
            * F.sin(max_reduced_lat + min_reduced_lat)
        ),
    )


def _auxiliary_arc(lat_terms: Column, azimuth: Column) -> Column:
    """Map the geodesic with this initial azimuth to a great-circle arc on the auxiliary sphere."""

    def compute_arc_terms(heading: Column) -> Column:
        end_north = F.sqrt(heading.north * heading.north + lat_terms.widening)
        start_angle = F.atan2(lat_terms.depth, heading.north)
        end_angle = F.atan2(lat_terms.height, end_north)
        start_lon_offset = F.atan2(heading.east * lat_terms.depth, heading.north)
        return _named_struct(
            east=heading.east,
            tilt=1 - heading.east * heading.east,
            angle=start_angle + end_angle,
            middle=F.cos(end_angle - start_angle),
            turn=start_lon_offset + F.atan2(heading.east * lat_terms.height, end_north),
        )

    initial_heading = _named_struct(
        east=F.sin(azimuth) * lat_terms.width, north=F.cos(azimuth) * lat_terms.width
    )
    return let(initial_heading, compute_arc_terms)


def _longitude_difference(arc: Column, earth: EarthModel) -> Column:
    """Return the geodesic's eastward longitude difference on the ellipsoid, in radians."""
    f = earth.flattening
    c = f / 16 * arc.tilt * (4 + f * (4 - 3 * arc.tilt))
    periodic_term = F.sin(arc.angle) * (
        arc.middle + c * F.cos(arc.angle) * (2 * arc.middle**2 - 1)
    )
    return arc.turn - (1 - c) * f * arc.east * (arc.angle + c * periodic_term)


def _geodesic_length(arc: Column, earth: EarthModel) -> Column:
    axis_ratio = 1 - earth.flattening
    u_sq = arc.tilt * (1 / axis_ratio**2 - 1)
    a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    sin_sigma = F.sin(arc.angle)
    cos_2sigma_m = arc.middle
    higher_order_term = (
        b / 6 * cos_2sigma_m * (4 * sin_sigma**2 - 3) * (4 * cos_2sigma_m**2 - 3)
    )
    delta_sigma = (
        b
        * sin_sigma
        * (
            cos_2sigma_m
            + b / 4 * (F.cos(arc.angle) * (2 * cos_2sigma_m**2 - 1) - higher_order_term)
        )
    )
    return earth.equator_radius * axis_ratio * a * (arc.angle - delta_sigma)


def range_nm(
    lon1: Column, lat1: Column, lon2: Column, lat2: Column, earth: EarthModel = WGS84
) -> Column:
    """Return the distance in nautical miles, accurate to 1 mm, or null if either point is invalid."""
    abs_lon_diff = F.abs(lon1 - lon2)
    target_lon_diff = F.radians(F.least(abs_lon_diff, 360 - abs_lon_diff))
    steps = F.lit([math.pi / 2 ** (2 + i) for i in range(_BISECTION_STEPS)])

    def solve_distance(lat_terms: Column) -> Column:
        def bisect_azimuth(azimuth: Column, step: Column) -> Column:
            is_below_target = let(
                _auxiliary_arc(lat_terms, azimuth),
                lambda arc: _longitude_difference(arc, earth) < target_lon_diff,
            )
            return azimuth + F.when(is_below_target, step).otherwise(-step)

        def compute_corrected_length(arc: Column) -> Column:
            lon_residual = target_lon_diff - _longitude_difference(arc, earth)
            return F.abs(
                _geodesic_length(arc, earth)
                + earth.equator_radius * arc.east * lon_residual
            )

        final_arc = F.aggregate(
            steps,
            F.lit(math.pi / 2),
            bisect_azimuth,
            lambda azimuth: _auxiliary_arc(lat_terms, azimuth),
        )
        return let(final_arc, compute_corrected_length)

    is_same_point = (lat1 == lat2) & ((target_lon_diff == 0) | (F.abs(lat1) == 90))
    distance = F.when(is_same_point, 0.0).otherwise(
        let(_reduced_latitude_terms(lat1, lat2, earth), solve_distance)
    )
    return F.when(
        is_valid_position(lon1, lat1) & is_valid_position(lon2, lat2), distance
    )
