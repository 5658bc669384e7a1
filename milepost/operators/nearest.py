"""Nearest-neighbor search on the sphere, with no distance limit.

Candidates are indexed in a hierarchical grid of cubes. Each branch-and-bound search starts from
the top-level cubes, prunes those farther away than its best candidate so far, and descends into
the remaining dense ones. Individual candidates are only scanned in sparse or deepest-level cubes,
so a dense cluster is no more expensive for a distant query point than for a nearby one.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions import geo
from milepost.limits import POINTS_PER_CUBE
from milepost.operators.ordering import top_per_key
from milepost.operators.skew import lookup_join, spread
from milepost.workspace import materialize

# Each level divides a cube's edge by 8. At the last level the edge is about a centimetre.
_DIVISIONS = 8
_MAX_LEVEL = 10

# Distances equal at a precision of 2 micrometres are ties. Pruning adds a margin to retain them.
_TIE_TOLERANCE_NM = 1e-9
_PRUNING_TOLERANCE = 10 * _TIE_TOLERANCE_NM


def _to_cartesian(points: DataFrame) -> DataFrame:
    lon, lat = F.col("lon"), F.col("lat")
    position = geo.SPHERE.position(F.when(F.abs(lat) < 90, lon).otherwise(0.0), lat)
    return points.where(geo.is_valid_position(lon, lat)).select(
        "id", position.alias("at")
    )


def _cube_id(position_col: str, level: int) -> Column:
    """Return the id of the cube containing a position. At level 0, one cube contains the Earth.

    Hash collisions are harmless: a search just visits both cubes.
    """
    half_extent = 1.001 * geo.SPHERE.equator_radius
    edge_length = 2 * half_extent / _DIVISIONS**level
    indexes = [
        f"floor(({position_col}.{axis} + {half_extent}D) / {edge_length}D)"
        for axis in geo.AXES
    ]
    return F.expr(f"xxhash64({level}, {', '.join(indexes)})")


def _summarize_cubes(candidates: DataFrame, level: int) -> DataFrame:
    """Return the parent ``cube``, size, bounding box and one member per non-empty cube ``part``."""
    bbox_corners = [
        F.struct(*[agg_fn(f"other_at.{axis}").alias(axis) for axis in geo.AXES]).alias(
            name
        )
        for name, agg_fn in (("low", F.min), ("high", F.max))
    ]
    representative = F.min(F.struct("other_id", "other_at")).alias("member")
    cube_ids = _cube_id("other_at", level - 1).alias("cube"), _cube_id(
        "other_at", level
    ).alias("part")
    return candidates.groupBy(*cube_ids).agg(
        F.count("*").alias("size"), representative, *bbox_corners
    )


def _refine_searches(searches: DataFrame, summaries: DataFrame) -> DataFrame:
    """Replace each search's cubes with the child cubes that may contain its nearest neighbor."""
    position = F.col("at")
    member_distance = geo.chord(position, F.col("member.other_at"))
    searches = spread(searches, "id")
    tighter_bounds = (
        lookup_join(searches, summaries, ["cube"])
        .where(
            (member_distance < F.col("bound"))
            & (F.col("member.other_id") != F.col("id"))
        )
        .groupBy("id")
        .agg(F.min(member_distance).alias("seen"))
    )
    bounded = searches.join(tighter_bounds, "id", "left").withColumn(
        "bound", F.least("bound", "seen")
    )
    return (
        lookup_join(bounded, summaries, ["cube"])
        .where(
            geo.min_box_distance(position, position, F.col("low"), F.col("high"))
            <= F.col("bound") + _PRUNING_TOLERANCE
        )
        .select("id", "at", "bound", F.col("part").alias("cube"), "size")
    )


def nearest_points(points: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find the nearest candidate to each valid point, returning ``id, nearest_id, nm``.

    Both inputs need ``lon``, ``lat`` and a unique ``id``. A candidate with the point's own id is
    excluded, and ties are broken by smallest id. If there is no candidate, ``nearest_id`` and
    ``nm`` are null.
    """
    points = materialize(_to_cartesian(points))
    # Only the two smallest ids per position are needed, since at most one is a self-match.
    eligible = top_per_key(_to_cartesian(candidates), ["at"], ["id"], 2, "rank")
    candidates = materialize(eligible.selectExpr("id AS other_id", "at AS other_at"))
    is_dense = F.col("size") > POINTS_PER_CUBE.of(points.sparkSession)

    searches = points.withColumns(
        {"bound": F.lit(float("inf")), "cube": _cube_id("at", 0)}
    )
    leaf_searches, to_subdivide = [], candidates
    for level in range(1, _MAX_LEVEL + 1):
        summaries = materialize(_summarize_cubes(to_subdivide, level))
        refined = materialize(_refine_searches(searches, summaries))
        leaf_searches.append(
            refined if level == _MAX_LEVEL else refined.where(~is_dense)
        )
        searches = refined.where(is_dense).drop("size")
        if searches.isEmpty():
            break
        indexed = candidates.withColumn("part", _cube_id("other_at", level))
        to_subdivide = lookup_join(
            indexed, summaries.where(is_dense).select("part"), ["part"], "semi"
        )

    cube_ids = F.array(
        *[_cube_id("other_at", level + 1) for level in range(len(leaf_searches))]
    )
    members = candidates.withColumn("cube", F.explode(cube_ids))
    chord_distance = geo.chord(F.col("at"), F.col("other_at"))
    quantized_distance = F.rint(F.col("nm") / _TIE_TOLERANCE_NM).alias("tie")
    nearest = (
        lookup_join(
            spread(reduce(DataFrame.union, leaf_searches), "id"), members, ["cube"]
        )
        .where(
            (chord_distance <= F.col("bound") + _PRUNING_TOLERANCE)
            & (F.col("id") != F.col("other_id"))
        )
        .withColumn("nm", geo.SPHERE.arc(chord_distance))
        .groupBy("id")
        .agg(
            F.min(
                F.struct(
                    quantized_distance, F.col("other_id").alias("nearest_id"), "nm"
                )
            ).alias("best")
        )
    )
    return points.join(nearest, "id", "left").select("id", "best.nearest_id", "best.nm")
