"""Build the rail network graph from routed legs and find its connected components and detours.

A leg with a routed distance is an undirected track link on which its railroad has running rights.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.components import connected_components, relabel
from milepost.operators.legs import DESTINATION, LEG_KEY, ORIGIN
from milepost.operators.routing import shortest_routes
from milepost.operators.skew import lookup_join, with_group_aggregates
from milepost.workspace import materialize


def _drop_null_keys(legs: DataFrame) -> DataFrame:
    return legs.where(" AND ".join(f"{name} IS NOT NULL" for name in LEG_KEY))


def track_links(legs: DataFrame) -> DataFrame:
    """Return the shortest link per railroad and node pair as ``network, src, dst, miles``."""
    return (
        _drop_null_keys(legs)
        .where("flow_dist_miles > 0")
        .groupBy(
            F.col("railroad").alias("network"),
            F.least(ORIGIN, DESTINATION).alias("src"),
            F.greatest(ORIGIN, DESTINATION).alias("dst"),
        )
        .agg(F.min("flow_dist_miles").alias("miles"))
    )


def network_components(legs: DataFrame) -> DataFrame:
    """Label each railroad's nodes with their connected component.

    ``island_id`` is the component's smallest point code. ``is_main`` marks each railroad's
    largest component.
    """

    def make_node(endpoint_col: str) -> Column:
        return F.struct("railroad", F.col(endpoint_col).alias("point_code"))

    edges = _drop_null_keys(legs).withColumns(
        {"src": make_node(ORIGIN), "dst": make_node(DESTINATION)}
    )
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("point")).distinct()
    components = connected_components(edges.where("flow_dist_miles > 0"))
    labeled_nodes = materialize(
        relabel(nodes.selectExpr("point.*", "point AS island"), "island", components)
    )
    component_stats = materialize(
        labeled_nodes.groupBy("railroad", "island").agg(
            F.min("point_code").alias("island_id"), F.count("*").alias("island_points")
        )
    )
    main_id = F.min(F.struct(-F.col("island_points"), "island_id"))["island_id"].alias(
        "main_id"
    )
    component_lookup = with_group_aggregates(component_stats, ["railroad"], main_id)
    return lookup_join(
        labeled_nodes, component_lookup, ["railroad", "island"]
    ).selectExpr(
        "railroad",
        "point_code",
        "island_id",
        "island_points",
        "island_id = main_id AS is_main",
    )


def no_flow_detours(legs: DataFrame) -> DataFrame:
    """Return each unrouted leg's shortest distance over routed legs, or null if no path exists."""
    unrouted_legs = (
        _drop_null_keys(legs)
        .where(F.zeroifnull("flow_dist_miles") == 0)
        .select(*LEG_KEY)
        .distinct()
    )
    trips = unrouted_legs.toDF("network", "origin", "destination")
    routes = shortest_routes(trips, track_links(legs), with_stops=False)
    return routes.toDF(*LEG_KEY, "detour_miles")
