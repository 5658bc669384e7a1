"""Single-linkage clustering of points that avoids all-pairs comparison in dense areas.

Points are assigned to grid cells small enough that all points in a cell are neighbors. The graph
nodes are then cells rather than points, and one pair of neighbors is enough to link two cells.
A bounded sample of points per cell finds nearly all links. The remaining points matter only
where a dense cell still borders another cluster, and those borders are searched exactly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.limits import WITNESSES_PER_CELL
from milepost.operators.components import connected_components, relabel
from milepost.operators.ordering import top_per_key
from milepost.operators.proximity import Reach, assign_cube, explode_nearby_cubes
from milepost.operators.skew import lookup_join, two_sided_salted_join
from milepost.workspace import materialize


def _cell_sizes(reach: Reach) -> dict[str, float]:
    """Return the cell size along each axis.

    Spatial cells are cubes with a diagonal just under ``reach``; the time axis uses its full extent.
    """
    side = 0.999 * reach.chord / math.sqrt(3)
    return {
        axis: extent if axis == "t" else side for axis, extent in reach.extents.items()
    }


def _axis_struct(reach: Reach, template: str) -> Column:
    """Build a struct with one field per axis from SQL templated on ``{axis}`` and ``{edge}``."""
    cell_sizes = _cell_sizes(reach).items()
    return F.struct(
        *[F.expr(template.format(axis=a, edge=e)).alias(a) for a, e in cell_sizes]
    )


def cluster_points(points: DataFrame, reach: Reach) -> DataFrame:
    """Return valid points with an opaque ``cluster`` label. Isolated points are singletons."""
    cell = _axis_struct(reach, "floor(at.{axis} / {edge}D)")
    members = materialize(reach.locate(points).withColumn("cell", cell))
    coords = members.select("cell", "at").distinct()
    sample_size = WITNESSES_PER_CELL.of(points.sparkSession)

    initial_components = connected_components(
        _find_sampled_links(coords, reach, sample_size)
    )
    members = relabel(
        members.withColumn("cluster", F.col("cell")), "cluster", initial_components
    )

    if (
        not members.groupBy("cell")
        .count()
        .where(F.col("count") > sample_size)
        .isEmpty()
    ):
        coords = members.select("cell", "cluster", "at").distinct()
        cell_pairs = materialize(
            _find_unresolved_cell_pairs(coords, reach, sample_size)
        )
        if not cell_pairs.isEmpty():
            cluster_merges = connected_components(
                _find_remaining_links(coords, cell_pairs, reach)
            )
            members = relabel(members, "cluster", cluster_merges)
    return members.select(*points.columns, "cluster")


def _find_sampled_links(coords: DataFrame, reach: Reach, sample_size: int) -> DataFrame:
    """Find links between cells using a hash-based sample of up to ``sample_size`` points each."""
    sample = top_per_key(
        coords, ["cell"], [F.xxhash64("at"), "at"], sample_size, "rank"
    ).drop("rank")
    return (
        assign_cube(sample, reach, "a")
        .join(explode_nearby_cubes(sample, reach, "b"), "cube")
        .where(reach.links(F.col("a.at"), F.col("b.at")))
        .selectExpr("a.cell AS src", "b.cell AS dst")
    )


def _find_unresolved_cell_pairs(
    coords: DataFrame, reach: Reach, sample_size: int
) -> DataFrame:
    """Pair each dense cell ``a`` with cells ``b`` of other clusters that may be within reach."""
    cells = materialize(
        coords.groupBy("cell", "cluster").agg(
            F.count("*").alias("size"),
            _axis_struct(reach, "min(at.{axis})").alias("low"),
            _axis_struct(reach, "max(at.{axis})").alias("high"),
        )
    )
    dense_cells = cells.where(F.col("size") > sample_size).select(
        F.struct("*").alias("a")
    )
    for axis, cell_size in _cell_sizes(reach).items():
        steps = math.ceil(reach.extents[axis] / cell_size)
        dense_cells = dense_cells.selectExpr(
            "*", f"explode(sequence({-steps}, {steps})) AS step_{axis}"
        )
    return (
        dense_cells.select(
            "a", _axis_struct(reach, "a.cell.{axis} + step_{axis}").alias("cell")
        )
        .join(cells.select("cell", F.struct("*").alias("b")), "cell")
        .where("a.cluster <> b.cluster")
        .where(reach.may_link(*map(F.col, ["a.low", "a.high", "b.low", "b.high"])))
        .select("a", "b")
    )


def _find_remaining_links(
    coords: DataFrame, pairs: DataFrame, reach: Reach
) -> DataFrame:
    """Find the links between clusters that per-cell sampling missed."""

    def find_candidates(side: str, other: str) -> DataFrame:
        """Return points on one side of each pair within reach of the other side's bounding box."""
        pair_key = F.struct(F.col("a.cell").alias("a"), F.col("b.cell").alias("b"))
        lookup = pairs.select(
            f"{side}.cell", pair_key.alias("border"), F.col(other).alias("other")
        )
        position = F.col("at")
        in_reach = reach.may_link(
            position, position, F.col("other.low"), F.col("other.high")
        )
        return lookup_join(coords, lookup, ["cell"]).where(in_reach)

    left = find_candidates("a", "b").selectExpr(
        "border", "at", "cluster AS src", "other.cluster AS dst"
    )
    right = find_candidates("b", "a").selectExpr("border", "at AS far_at")
    is_neighbor = reach.links(F.col("at"), F.col("far_at"))
    return two_sided_salted_join(left, right, "border", is_neighbor, "left_semi")
