"""Route legs over the physical track network, subject to each railroad's trackage rights.

The track table has columns ``link_id, from_point, to_point, miles, owner, trackage_rights``. A link
is valid if it has distinct endpoints and a positive length. Links are bidirectional and accessible
to their owner and to any railroad with trackage rights.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.operators.legs import DESTINATION, LEG_KEY, ORIGIN
from milepost.operators.ordering import first_per_key
from milepost.operators.routing import find_components, shortest_routes, with_component
from milepost.operators.skew import lookup_join
from milepost.workspace import materialize

_LEG_TO_TRIP_COLUMNS = {
    "railroad": "network",
    ORIGIN: "origin",
    DESTINATION: "destination",
}
_TRIP_TO_LEG_COLUMNS = {trip: leg for leg, trip in _LEG_TO_TRIP_COLUMNS.items()}
_SEGMENT_KEY = ["network", "src", "dst"]


def filter_valid_links(track: DataFrame) -> DataFrame:
    return track.where("from_point <> to_point AND miles > 0")


def _explode_railroads() -> Column:
    railroads = F.array_append(F.coalesce("trackage_rights", F.array()), F.col("owner"))
    return F.explode(F.array_distinct(F.array_compact(railroads)))


def _route_segments() -> Column:
    """Build an array of undirected ``(src, dst)`` segments from a route's consecutive ``stops``."""
    return F.expr("""transform(slice(stops, 2, size(stops)), (stop, i) ->
            struct(least(stops[i], stop) AS src, greatest(stops[i], stop) AS dst))""")


def select_routable_links(track: DataFrame) -> DataFrame:
    """Select one link per railroad and endpoint pair, as ``network, src, dst, miles, link_id``.

    Parallel links are deduplicated by keeping the shortest, with ties broken by lowest ID.
    """
    accessible_links = filter_valid_links(track).select(
        _explode_railroads().alias("network"),
        F.least("from_point", "to_point").alias("src"),
        F.greatest("from_point", "to_point").alias("dst"),
        "miles",
        "link_id",
    )
    return first_per_key(accessible_links, _SEGMENT_KEY, ["miles", "link_id"])


def route_legs(legs: DataFrame, track: DataFrame) -> DataFrame:
    """Add ``flow_dist_miles`` and ``stops`` to legs. Unroutable legs get 0 and null."""
    routes = shortest_routes(
        legs.withColumnsRenamed(_LEG_TO_TRIP_COLUMNS), select_routable_links(track)
    )
    return routes.fillna(0, ["miles"]).withColumnsRenamed(
        {**_TRIP_TO_LEG_COLUMNS, "miles": "flow_dist_miles"}
    )


def link_traffic(
    routes: DataFrame, track: DataFrame, total_column: str = "total_tons"
) -> DataFrame:
    """Sum movements and ``total_column`` for every valid link, over all routes and directions."""
    aggregates = F.sum("freq").alias("freq"), F.sum(total_column).alias(total_column)
    traffic = (
        routes.select(
            F.col("railroad").alias("network"),
            F.inline(_route_segments()),
            "freq",
            total_column,
        )
        .groupBy(*_SEGMENT_KEY)
        .agg(*aggregates)
        .join(select_routable_links(track), _SEGMENT_KEY)
        .groupBy("link_id")
        .agg(*aggregates)
    )
    links = filter_valid_links(track).select(
        "link_id", "from_point", "to_point", "miles", "owner"
    )
    return links.join(traffic, "link_id", "left").fillna(0, ["freq", total_column])


def route_steps(routes: DataFrame, track: DataFrame) -> DataFrame:
    """Explode routes into one row per link.

    Replaces ``stops`` with ``step_no`` (1-based), ``link_id``, ``point_reached`` and
    ``miles_so_far``. A leg that uses no links produces a single row with step 0.
    """
    steps = routes.select("*", F.posexplode_outer(_route_segments())).selectExpr(
        "*", "col.*", "railroad AS network", "zeroifnull(pos + 1) AS step_no"
    )
    cumulative_miles = F.sum("miles").over(
        Window.partitionBy(*LEG_KEY).orderBy("step_no")
    )
    return steps.join(select_routable_links(track), _SEGMENT_KEY, "left").select(
        *routes.drop("stops").columns,
        "step_no",
        "link_id",
        F.expr("get(stops, pos + 1) AS point_reached"),
        cumulative_miles.alias("miles_so_far"),
    )


def track_components(legs: DataFrame, track: DataFrame) -> DataFrame:
    """Summarize the connected components of accessible track for each railroad in either input.

    A component is identified by its lowest point ID and reports ``points, links, miles`` and
    ``owned_miles``. ``waybill_points`` counts the points where the railroad's legs start or end,
    and ``is_main`` flags its component with the most points. A railroad with no track gets one
    empty component. ``in_waybills`` indicates whether the railroad has any legs.
    """
    accessible_links = filter_valid_links(track).withColumn(
        "network", _explode_railroads()
    )
    accessible_links = accessible_links.withColumnsRenamed(
        {"from_point": "src", "to_point": "dst"}
    )
    point_components = find_components(accessible_links)
    endpoint = F.explode(F.array(ORIGIN, DESTINATION))
    leg_endpoints = legs.select("railroad", endpoint, F.lit(1)).toDF(
        "network", "point", "served"
    )
    leg_endpoints = materialize(leg_endpoints.distinct())
    owned_miles = F.when(F.col("owner") == F.col("network"), F.col("miles"))
    link_totals = (
        with_component(accessible_links, point_components, "src", "island")
        .groupBy("island")
        .agg(F.count("*"), F.sum("miles"), F.sum(owned_miles))
        .toDF("island", "links", "miles", "owned_miles")
    )
    components = materialize(
        point_components.join(leg_endpoints, ["network", "point"], "left")
        .groupBy("network", "island")
        .agg(F.min("point"), F.count("*"), F.count("served"))
        .toDF("network", "island", "piece_id", "points", "waybill_points")
        .join(link_totals, "island")
    )
    main_id = F.min(F.struct(-F.col("points"), "piece_id"))["piece_id"].alias("main_id")
    leg_railroads = leg_endpoints.drop("point").distinct()
    railroads = materialize(
        components.groupBy("network")
        .agg(main_id)
        .join(leg_railroads, "network", "full")
    )
    railroads_without_track = railroads.where("main_id IS NULL")
    metric_columns = ("points", "links", "miles", "owned_miles", "waybill_points")
    return (
        lookup_join(components, railroads, ["network"])
        .unionByName(railroads_without_track, allowMissingColumns=True)
        .select(
            F.col("network").alias("railroad"),
            "piece_id",
            *[F.zeroifnull(name).alias(name) for name in metric_columns],
            F.expr("(piece_id = main_id) IS TRUE AS is_main"),
            F.col("served").isNotNull().alias("in_waybills"),
        )
    )


def unroutable_legs(legs: DataFrame, track: DataFrame) -> DataFrame:
    """Return legs with distinct endpoints and no route, with the first applicable ``reason``.

    - ``off_network``: an endpoint is not on any link.
    - ``track_gap``: no track connects the endpoints, regardless of rights.
    - ``no_access``: an endpoint is not on any link accessible to the railroad.
    - ``missing_rights``: the railroad's accessible links do not connect the endpoints.
    """
    # Treat all track as one extra network. Railroad names are prefixed to avoid colliding with it.
    all_links = filter_valid_links(track).selectExpr("''", "from_point", "to_point")
    railroad_links = select_routable_links(track).selectExpr(
        "'*' || network AS network", "src", "dst"
    )
    point_components = find_components(railroad_links.union(all_links))

    labeled_legs = materialize(legs.where(F.col(ORIGIN) != F.col(DESTINATION)))
    for scope, network in (
        ("any", F.lit("")),
        ("own", F.concat(F.lit("*"), "railroad")),
    ):
        labeled_legs = with_component(
            labeled_legs.withColumn("network", network),
            point_components,
            ORIGIN,
            f"{scope}_start",
        )
        labeled_legs = with_component(
            labeled_legs, point_components, DESTINATION, f"{scope}_end"
        )
    reason = F.expr("""CASE WHEN any_start IS NULL OR any_end IS NULL THEN 'off_network'
            WHEN any_start <> any_end THEN 'track_gap'
            WHEN own_start IS NULL OR own_end IS NULL THEN 'no_access'
            WHEN own_start <> own_end THEN 'missing_rights' END""")
    non_key_columns = [name for name in legs.columns if name not in LEG_KEY]
    return labeled_legs.select(
        *LEG_KEY, reason.alias("reason"), *non_key_columns
    ).where("reason IS NOT NULL")
