"""Spatial and spatiotemporal proximity joins.

Points need the columns ``lon`` and ``lat``, plus ``millis`` if there is a time threshold. They are
indexed in an Earth-centred grid of cubes, which turns the join into an equi-join on the cube id
followed by an exact distance check. Points with invalid positions never match.
"""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions import geo
from milepost.functions.times import MINUTE_MILLIS
from milepost.operators.skew import two_sided_salted_join, salted_join
from milepost.workspace import materialize

# Cube edge length as a multiple of the threshold. At 2 or more, a point's search range overlaps at
# most two cubes per axis; larger cubes mean fewer copies to shuffle but more candidates to check.
_CUBE_EDGE = 3


@dataclass(frozen=True)
class Reach:
    """Distance and optional time threshold for matching two points.

    The distance must be less than ``nm`` (or equal, if ``inclusive``), and the time difference
    at most ``millis``.
    """

    nm: float
    earth: geo.EarthModel = geo.WGS84
    inclusive: bool = False
    millis: int | None = None

    def __post_init__(self):
        if self.nm <= 0 or (self.millis is not None and self.millis <= 0):
            raise ValueError("A reach must be positive")

    @classmethod
    def at_most(cls, miles: float, minutes: int) -> "Reach":
        """Create an inclusive threshold from statute miles (on a spherical Earth) and minutes."""
        return cls(miles / geo.MILES_PER_NM, geo.SPHERE, True, minutes * MINUTE_MILLIS)

    @property
    def chord(self) -> float:
        return self.earth.chord_under(self.nm)

    @property
    def extents(self) -> dict[str, float]:
        """Maximum separation of a matching pair on each axis, padded for floating-point error."""
        spatial_extents = dict.fromkeys(geo.AXES, self.chord + 1e-9)
        return (
            spatial_extents
            if self.millis is None
            else {**spatial_extents, "t": self.millis}
        )

    def locate(self, points: DataFrame) -> DataFrame:
        """Drop invalid points and add the struct ``at`` with the coordinate on each axis."""
        lon, lat = F.col("lon"), F.col("lat")
        is_valid = geo.is_valid_position(lon, lat)
        position = self.earth.position(lon, lat)
        if self.millis is not None:
            is_valid = is_valid & F.col("millis").isNotNull()
            position = position.withField("t", F.col("millis"))
        return points.where(is_valid).withColumn("at", position)

    def links(self, a: Column, b: Column) -> Column:
        """Check whether two positions from :meth:`locate` are within the threshold."""
        chord_distance = geo.chord(a, b)
        is_close = (
            chord_distance <= self.chord
            if self.inclusive
            else chord_distance < self.chord
        )
        return (
            is_close
            if self.millis is None
            else (F.abs(a["t"] - b["t"]) <= self.millis) & is_close
        )

    def may_link(
        self, low_a: Column, high_a: Column, low_b: Column, high_b: Column
    ) -> Column:
        """Check whether two bounding boxes could contain a pair within the threshold."""
        corners = (low_a, high_a, low_b, high_b)
        is_close = geo.min_box_distance(*corners) <= self.extents["x"]
        if self.millis is not None:
            is_close &= geo.axis_gap(*corners, "t") <= self.millis
        return is_close


def _cube_index(threshold: Reach, axis: str, offset: int) -> Column:
    extent = threshold.extents[axis]
    return F.expr(f"floor((at.{axis} + {offset * extent}D) / {_CUBE_EDGE * extent}D)")


def assign_cube(points: DataFrame, threshold: Reach, struct_col: str) -> DataFrame:
    """Pack each point into ``struct_col`` and add the id of the ``cube`` containing it."""
    cube_id = F.xxhash64(
        *[_cube_index(threshold, axis, 0) for axis in threshold.extents]
    )
    return points.select(F.struct("*").alias(struct_col), cube_id.alias("cube"))


def explode_nearby_cubes(
    points: DataFrame, threshold: Reach, struct_col: str
) -> DataFrame:
    """Pack each point into ``struct_col``, with one row per ``cube`` its search range overlaps."""
    offsets = {"low": -1, "high": 1}
    indexes = [
        _cube_index(threshold, axis, offset).alias(f"{side}_{axis}")
        for axis in threshold.extents
        for side, offset in offsets.items()
    ]
    corners = product(
        *[[f"{side}_{axis}" for side in offsets] for axis in threshold.extents]
    )
    cube_ids = F.array_distinct(F.array(*[F.xxhash64(*corner) for corner in corners]))
    index_ranges = points.select(F.struct("*").alias(struct_col), *indexes)
    return index_ranges.select(struct_col, F.explode(cube_ids).alias("cube"))


def _join_on_cube(
    left: DataFrame, right: DataFrame, threshold: Reach, how: str
) -> DataFrame:
    is_close = threshold.links(F.col("left.at"), F.col("right.at"))
    join_inputs = assign_cube(left, threshold, "left"), explode_nearby_cubes(
        right, threshold, "right"
    )
    return two_sided_salted_join(*join_inputs, "cube", is_close, how)


def proximity_join(left: DataFrame, right: DataFrame, threshold: Reach) -> DataFrame:
    """Return pairs within the threshold as structs ``left`` and ``right``, with distance ``nm``.

    Right-side points are replicated in the shuffle, so pass the smaller DataFrame as ``right``.
    """
    left_points = materialize(threshold.locate(left))
    right_points = (
        left_points if right is left else materialize(threshold.locate(right))
    )
    pairs = _join_on_cube(left_points, right_points, threshold, "inner")
    distance_nm = threshold.earth.arc(geo.chord(F.col("left.at"), F.col("right.at")))
    return pairs.select("left", "right", distance_nm.alias("nm"))


def flag_close(
    points: DataFrame, candidates: DataFrame, threshold: Reach, flag_col: str
) -> DataFrame:
    """Return valid points, with ``flag_col`` true if any candidate is within the threshold.

    Uses a semi join, which stops at a point's first match and does not generate pairs.
    """
    valid_points = materialize(threshold.locate(points))
    candidate_positions = materialize(
        threshold.locate(candidates).select("at").distinct()
    )
    matches = _join_on_cube(
        valid_points.select("at").distinct(),
        candidate_positions,
        threshold,
        "left_semi",
    )
    matched_positions = (
        matches.select("left.at").distinct().withColumn(flag_col, F.lit(True))
    )
    flagged = salted_join(valid_points, matched_positions, ["at"], "left")
    return flagged.select(*points.columns, F.col(flag_col).isNotNull().alias(flag_col))
