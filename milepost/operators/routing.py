"""Exact shortest paths for origin-destination pairs across multiple independent networks.

Each network is first split into connected components (the ``island`` column), which identifies
trips with no route. A component whose link count fits in one task is replicated to at most one task
per core, and each task routes a shard of the trips with Dijkstra's algorithm. Larger components
stay distributed and use Bellman-Ford, with joins advancing all searches one hop at a time.

Both algorithms break ties the same way: among routes of equal length, they choose the one with the
smaller link id at the first difference from the trip's start. To do so, every trip is searched in
reverse, and each node keeps the smallest link id that continues a shortest path. Within a search,
``origin`` therefore refers to the trip's destination.
"""

from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.limits import EDGES_PER_TASK, SEARCHES_PER_TASK
from milepost.operators.components import connected_components
from milepost.operators.graph_tasks import MIN_GROWTH_FACTOR, route_trips
from milepost.operators.ordering import first_per_key
from milepost.operators.skew import lookup_join
from milepost.workspace import (
    IterationCheckpoint,
    materialize,
    new_temp_path,
    scratch_scope,
)

_SEARCH_KEY = ["island", "origin"]
_TRIP_KEY = [*_SEARCH_KEY, "destination"]
_STATE_COLUMNS = [*_TRIP_KEY, "miles", "link_id", "hops", "previous", "wanted"]
_ROUTE_SCHEMA = "island string, origin string, destination string, miles double, stops array<string>"

# Distance must increase even if a link's length is lost to rounding, or ties could form a cycle.
_NEXT_DISTANCE_SQL = f"greatest(miles + length, miles * {MIN_GROWTH_FACTOR!r}D)"


def find_components(links: DataFrame) -> DataFrame:
    """Return ``network, point, island`` for every node in the ``network, src, dst`` edge list."""
    endpoints = [
        F.struct("network", F.col(name).alias("point")).alias(name)
        for name in ("src", "dst")
    ]
    components = connected_components(links.select(*endpoints))
    return components.select("node.*", F.to_json("component").alias("island"))


def with_component(
    rows: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the connected component of ``node_col`` as ``output_col``, or null for unknown nodes."""
    lookup = components.select(
        "network", F.col("point").alias(node_col), F.col("island").alias(output_col)
    )
    return lookup_join(rows, lookup, ["network", node_col], "left")


def shortest_routes(
    trips: DataFrame, links: DataFrame, with_stops: bool = True
) -> DataFrame:
    """Add shortest-path ``miles`` and optionally ``stops`` to trips, or null if no route exists.

    ``trips`` has ``network, origin, destination`` and any other columns. ``links`` has
    ``network, src, dst``, positive ``miles`` and a ``link_id``, which is only required when
    ``with_stops`` is true. Links are undirected.
    """
    spark = trips.sparkSession
    with scratch_scope(spark) as persist_result:
        if not with_stops:
            links = links.withColumn("link_id", F.lit(0))
        original_cols = trips.columns
        swap_map = {"origin": "destination", "destination": "origin"}
        swapped_cols = [swap_map.get(name, name) for name in original_cols]
        trips, links = materialize(trips.toDF(*swapped_cols)), materialize(links)
        components = find_components(links)
        labeled_trips = with_component(trips, components, "origin", "island")
        labeled_trips = materialize(
            with_component(labeled_trips, components, "destination", "far_island")
        )
        routable_trips = labeled_trips.where(
            "origin <> destination AND island = far_island"
        )
        routable_trips = routable_trips.select(*_TRIP_KEY).distinct()
        links = with_component(links, components, "src", "island")
        links = links.select("island", "src", "dst", "miles", "link_id")

        search_counts = routable_trips.groupBy("island").agg(
            F.count_distinct("origin").alias("searches")
        )
        sizes = materialize(
            search_counts.join(links.groupBy("island").count(), "island")
        )
        fits_in_task = F.col("count") <= EDGES_PER_TASK.of(spark)
        routes = _route_with_dijkstra(
            routable_trips, links, sizes.where(fits_in_task), with_stops
        )
        large_components = sizes.where(~fits_in_task).select("island")
        if not large_components.isEmpty():
            large_inputs = [
                lookup_join(df, large_components, ["island"], "left_semi")
                for df in (routable_trips, links)
            ]
            routes = routes.unionByName(
                _route_with_bellman_ford(*large_inputs, with_stops)
            )

        is_same_node = F.col("origin") == F.col("destination")
        route_cols = [
            F.when(is_same_node, 0.0).otherwise(F.col("miles")).alias("miles")
        ]
        if with_stops:
            stops = F.when(is_same_node, F.array("origin")).otherwise(
                F.reverse("stops")
            )
            route_cols.append(stops.alias("stops"))
        restored_cols = [
            F.col(name).alias(original)
            for name, original in zip(swapped_cols, original_cols)
        ]
        return persist_result(
            labeled_trips.join(routes, _TRIP_KEY, "left").select(
                *restored_cols, *route_cols
            )
        )


def _route_with_dijkstra(
    trips: DataFrame, links: DataFrame, sizes: DataFrame, with_stops: bool
) -> DataFrame:
    spark = trips.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    num_shards = F.least(
        F.ceil(F.col("searches") / SEARCHES_PER_TASK.of(spark)), F.lit(parallelism)
    )
    shard_counts = sizes.select("island", num_shards.alias("shares"))

    def assign_shards(rows: DataFrame, shard_id: Column, is_trip: bool) -> DataFrame:
        sharded = lookup_join(rows, shard_counts, ["island"]).select(
            *rows.columns, shard_id.alias("share")
        )
        endpoints = {name: F.col(name).cast("string") for name in ("src", "dst")}
        return sharded.withColumns({**endpoints, "is_trip": F.lit(is_trip)})

    # Trips with the same origin share a search. Their count is at most the component's node count.
    origin_shard = F.pmod(F.hash("src"), "shares")
    all_shards = F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    trips = assign_shards(trips.toDF("island", "src", "dst"), origin_shard, True)
    links = assign_shards(
        links.withColumn("miles", F.col("miles").cast("double")), all_shards, False
    )
    # Use a fixed partition count because searches are CPU-heavy relative to their input size. Sort
    # instead of grouping to avoid holding all of a group's trips and routes in memory at once.
    return (
        links.unionByName(trips, allowMissingColumns=True)
        .repartition(2 * parallelism, "island", "share")
        .sortWithinPartitions("island", "share", "is_trip", "src")
        .mapInArrow(partial(route_trips, with_stops=with_stops), _ROUTE_SCHEMA)
    )


def _route_with_bellman_ford(
    trips: DataFrame, links: DataFrame, with_stops: bool
) -> DataFrame:
    """Run distributed Bellman-Ford from all origins at once.

    The state holds the best known distance and predecessor (``previous``) for each origin and
    visited node. Target nodes are flagged ``wanted`` and start at infinite distance. A search
    terminates and is removed from the state once no frontier node is closer than its farthest
    target.
    """
    spark = trips.sparkSession
    directed_edges = materialize(
        links.union(links.select("island", "dst", "src", "miles", "link_id")).toDF(
            "island", "destination", "onward", "length", "arc"
        )
    )
    origins = trips.select(*_SEARCH_KEY).distinct()
    state_checkpoint = IterationCheckpoint()
    search_checkpoint = IterationCheckpoint()
    results_path = new_temp_path(spark, "searches")
    state = state_checkpoint.replace(
        origins.selectExpr(
            *_SEARCH_KEY, "origin AS start", "0D", "0L", "0", "string(NULL)", "false"
        )
        .union(
            trips.selectExpr(*_TRIP_KEY, "double('inf')", "0L", "-1", "NULL", "true")
        )
        .toDF(*_STATE_COLUMNS)
    )
    hops = 0
    while True:
        max_target_miles = F.max(F.when(F.col("wanted"), F.col("miles")))
        min_frontier_miles = F.min(F.when(F.col("hops") == hops, F.col("miles")))
        is_active = (min_frontier_miles < max_target_miles).eqNullSafe(True)
        searches = state.groupBy(*_SEARCH_KEY).agg(
            max_target_miles.alias("horizon"), is_active.alias("going")
        )
        searches = search_checkpoint.replace(searches)
        state = lookup_join(state, searches, _SEARCH_KEY).where(
            "wanted OR miles < horizon"
        )
        completed = state.where(~F.col("going") & (F.col("wanted") | F.lit(with_stops)))
        completed.select(*_STATE_COLUMNS).write.parquet(results_path, mode="append")
        if searches.where("going").isEmpty():
            break
        frontier = state.where(F.col("going") & (F.col("hops") == hops))
        relaxations = (
            lookup_join(frontier, directed_edges, ["island", "destination"])
            .where(f"{_NEXT_DISTANCE_SQL} <= horizon")
            .selectExpr(
                *_SEARCH_KEY,
                "onward",
                _NEXT_DISTANCE_SQL,
                "arc",
                "hops + 1",
                "destination",
            )
            .withColumn("wanted", F.lit(False))
        )
        candidates = state.where("going").select(*_STATE_COLUMNS).union(relaxations)
        is_target = F.bool_or("wanted").alias("wanted")
        state = state_checkpoint.replace(
            first_per_key(
                candidates, _TRIP_KEY, ["miles", "link_id", "hops"], is_target
            )
        )
        hops += 1

    final_state = spark.read.parquet(results_path)
    routes = final_state.where("wanted").select(*_TRIP_KEY, "miles")
    if not with_stops:
        return routes.withColumn("stops", F.lit(None).cast("array<string>"))
    return routes.join(_reconstruct_paths(final_state), _TRIP_KEY)


def _reconstruct_paths(final_state: DataFrame) -> DataFrame:
    """Build the ``stops`` for each target node by following ``previous`` back to the origin."""
    spark = final_state.sparkSession
    predecessors = final_state.select(
        *_SEARCH_KEY, F.col("destination").alias("stop"), "previous"
    )
    steps_path = new_temp_path(spark, "steps")
    step = final_state.where("wanted").selectExpr(
        *_TRIP_KEY, "destination AS stop", "previous"
    )
    for step_index in count():
        step.write.parquet(f"{steps_path}/step={step_index}")
        pending = spark.read.parquet(f"{steps_path}/step={step_index}").where(
            "previous IS NOT NULL"
        )
        if pending.isEmpty():
            break
        step = lookup_join(
            pending.selectExpr(*_TRIP_KEY, "previous AS stop"),
            predecessors,
            [*_SEARCH_KEY, "stop"],
        )
    ordered_stops = F.sort_array(F.collect_list(F.struct("step", "stop")), asc=False)[
        "stop"
    ]
    return (
        spark.read.parquet(steps_path)
        .groupBy(*_TRIP_KEY)
        .agg(ordered_stops.alias("stops"))
    )
