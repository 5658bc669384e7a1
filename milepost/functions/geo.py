"""Geographic coordinates and distances. Longitude always comes before latitude."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

METRES_PER_NM = 1852.0
MILES_PER_NM = 1.15078
AXES = ("x", "y", "z")


def is_valid_position(lon: Column, lat: Column) -> Column:
    return lat.between(-90, 90) & lon.between(-180, 180)


def grid_cell_index(degrees: Column, cells_per_degree: int) -> Column:
    """Return the grid cell index for a latitude or longitude."""
    return F.floor(degrees * cells_per_degree).cast("int")


def length(x: Column, y: Column, z: Column) -> Column:
    return F.sqrt(x**2 + y**2 + z**2)


def chord(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two ``x, y, z`` structs."""
    return length(*[a[axis] - b[axis] for axis in AXES])


def axis_gap(
    min_a: Column, max_a: Column, min_b: Column, max_b: Column, axis: str
) -> Column:
    """Return the gap between two bounding boxes along one axis, or 0 if they overlap on it."""
    return F.greatest(min_a[axis] - max_b[axis], min_b[axis] - max_a[axis], F.lit(0))


def min_box_distance(
    min_a: Column, max_a: Column, min_b: Column, max_b: Column
) -> Column:
    """Return the minimum Euclidean distance between two bounding boxes, given min/max corners."""
    return length(*[axis_gap(min_a, max_a, min_b, max_b, axis) for axis in AXES])


@dataclass(frozen=True)
class EarthModel:
    """A reference ellipsoid or sphere, measured in nautical miles."""

    equator_radius: float
    flattening: float = 0.0

    @property
    def mean_radius(self) -> float:
        return self.equator_radius * (1 - self.flattening / 3)

    def position(self, lon: Column, lat: Column) -> Column:
        """Convert to ECEF ``x, y, z``, which avoids special cases at the poles and antimeridian."""
        eccentricity_squared = self.flattening * (2 - self.flattening)
        sin_lat = F.sin(F.radians(lat))
        prime_vertical_radius = self.equator_radius / F.sqrt(
            1 - eccentricity_squared * sin_lat * sin_lat
        )
        parallel_radius = prime_vertical_radius * F.cos(F.radians(lat))
        return F.struct(
            (parallel_radius * F.cos(F.radians(lon))).alias("x"),
            (parallel_radius * F.sin(F.radians(lon))).alias("y"),
            (prime_vertical_radius * (1 - eccentricity_squared) * sin_lat).alias("z"),
        )

    def arc(self, chord_length: Column) -> Column:
        """Convert a chord length to an arc length along the surface."""
        diameter = 2 * self.mean_radius
        return diameter * F.asin(
            F.when(chord_length > diameter, 1.0).otherwise(chord_length / diameter)
        )

    def chord_under(self, arc_length: float) -> float:
        """Convert an arc length to a chord length; the inverse of :meth:`arc`."""
        diameter = 2 * self.mean_radius
        return diameter * math.sin(min(arc_length / diameter, math.pi / 2))


WGS84 = EarthModel(6378137.0 / METRES_PER_NM, 1 / 298.257223563)
SPHERE = EarthModel(3440.2769)


def geodesic_nm(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Approximate a short distance on the WGS-84 ellipsoid, in nautical miles.

    The closed form is within 0.01 mm of the true geodesic at 3 nautical miles, 1 cm at 50 and
    10 m at 500. For arbitrary distances, see :func:`milepost.functions.geodesic.range_nm`.
    """
    return WGS84.arc(chord(WGS84.position(lon1, lat1), WGS84.position(lon2, lat2)))


def great_circle_miles(
    lon1: Column, lat1: Column, lon2: Column, lat2: Column
) -> Column:
    """Return the great-circle distance between any two points, in statute miles."""
    chord_length = chord(SPHERE.position(lon1, lat1), SPHERE.position(lon2, lat2))
    return SPHERE.arc(chord_length) * MILES_PER_NM
