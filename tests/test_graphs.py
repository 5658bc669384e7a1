import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.limits import BROADCAST_BYTES, EDGES_PER_TASK, SEARCHES_PER_TASK
from milepost.operators.components import connected_components
from milepost.operators.graph_tasks import elect_leaders, label_components, route_trips
from milepost.operators.routing import shortest_routes
from tests.brute_force import shortest_distances, groups, groups_by_label

LINK_SCHEMA = "network string, src string, dst string, miles double, link_id long"


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_labels_components_by_min_node_id(edges):
    src, dst = np.array(edges, dtype=np.int64).reshape(-1, 2).T
    expected = {
        node: min(component)
        for component in groups(range(20), edges)
        for node in component
    }
    assert dict(enumerate(label_components(src, dst, 20))) == expected


def test_components_of_path_star_and_random_graphs_across_tasks(spark):
    session = spark.newSession()
    session.conf.set(EDGES_PER_TASK.key, "200")
    session.conf.set(BROADCAST_BYTES.key, "20000")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(1500)] + [(2000, n) for n in range(2001, 2900)]
    edges += [
        (rng.randrange(3000, 3600), rng.randrange(3600, 3900)) for _ in range(400)
    ]
    components_df = connected_components(
        session.createDataFrame(edges + [(7, 7)], "src int, dst int")
    )
    assert groups_by_label(components_df.collect()) == groups(
        {n for edge in edges for n in edge}, edges
    )


def test_graph_with_only_self_loops_has_no_components(spark):
    assert connected_components(
        spark.createDataFrame([(1, 1)], "src int, dst int")
    ).isEmpty()


@pytest.mark.parametrize("edges_per_task", [1000, 10], ids=["in tasks", "by joins"])
def test_routes_are_valid_shortest_paths(spark, set_limit, edges_per_task):
    set_limit(EDGES_PER_TASK, edges_per_task)
    set_limit(SEARCHES_PER_TASK, 2)
    rng = random.Random(3)
    nodes = [f"p{n}" for n in range(14)]
    pairs = {tuple(sorted(rng.sample(nodes, 2))) for _ in range(30)} | {("far", "off")}
    networks = {
        "big": [(a, b, float(rng.randint(1, 20))) for a, b in sorted(pairs)],
        "small": [("p0", "p1", 0.5)],
        "bare": [],
    }
    links = [
        (name, *link, n)
        for name, network_links in networks.items()
        for n, link in enumerate(network_links)
    ]
    endpoints = [*nodes, "far", "unknown"]
    trips = [(name, a, b) for name in networks for a in endpoints for b in endpoints]
    routes = shortest_routes(
        spark.createDataFrame(
            trips, "network string, origin string, destination string"
        ),
        spark.createDataFrame(links, LINK_SCHEMA),
    ).collect()

    assert len(routes) == len(trips)
    for route in routes:
        network_links = networks[route.network]
        assert route.miles == shortest_distances(route.origin, network_links).get(
            route.destination
        )
        if route.miles is not None:
            miles_by_edge = {frozenset((a, b)): miles for a, b, miles in network_links}
            path_edges = map(frozenset, zip(route.stops, route.stops[1:]))
            assert sum(miles_by_edge[edge] for edge in path_edges) == route.miles
            assert (route.stops[0], route.stops[-1]) == (
                route.origin,
                route.destination,
            )


@pytest.mark.parametrize("edges_per_task", [1000, 6], ids=["in tasks", "by joins"])
def test_routing_breaks_ties_lexicographically_by_link_id(
    spark, set_limit, edges_per_task
):
    set_limit(EDGES_PER_TASK, edges_per_task)
    grid = "ab bc de ef gh hi ad dg be eh cf fi".split()
    links = [(*endpoints, 1.0) for endpoints in grid] + [
        ("a", "e", 2.0),
        ("e", "i", 2.0),
    ]
    random.Random(11).shuffle(links)

    def enumerate_paths(stops: str, miles: float, link_ids: tuple):
        yield miles, link_ids, stops
        for link_id, (a, b, length) in enumerate(links):
            if (next_node := {a: b, b: a}.get(stops[-1], stops[-1])) not in stops:
                yield from enumerate_paths(
                    stops + next_node, miles + length, (*link_ids, link_id)
                )

    expected = {}
    for *_, stops in sorted(
        path for start in "abcdefghi" for path in enumerate_paths(start, 0, ())
    ):
        expected.setdefault(("N", stops[0], stops[-1]), stops)
    routes_df = shortest_routes(
        spark.createDataFrame(list(expected), ["network", "origin", "destination"]),
        spark.createDataFrame(
            [("N", *link, n) for n, link in enumerate(links)], LINK_SCHEMA
        ),
    )
    assert {
        route[:3]: "".join(route.stops) for route in routes_df.collect()
    } == expected


def measure_rows_and_peak_bytes(batches) -> tuple[int, int]:
    """Consume a task's output batches and return the row count and peak bytes, excluding its input."""
    row_count = 0
    arrow_peak = 0
    arrow_baseline = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for batch in batches:
            row_count += batch.num_rows
            arrow_peak = max(arrow_peak, pa.total_allocated_bytes() - arrow_baseline)
        return row_count, tracemalloc.get_traced_memory()[1] + arrow_peak
    finally:
        tracemalloc.stop()


def ranked_edges(src: np.ndarray, dst: np.ndarray, rank: np.ndarray) -> pa.Table:
    nodes = pa.array([{"network": "N", "point": f"p{n:08}"} for n in range(len(rank))])
    columns = [nodes.take(src), nodes.take(dst), rank[src], rank[dst]]
    return pa.table(columns, names=["src", "dst", "src_rank", "dst_rank"])


def test_leader_election_peak_memory_is_below_input_size():
    rng = np.random.default_rng(5)
    src, dst = rng.integers(300_000, size=(2, 300_000))
    edges = ranked_edges(src, dst, rng.permutation(300_000))
    row_count, peak_bytes = measure_rows_and_peak_bytes(
        elect_leaders(iter(edges.to_batches(10_000)), len(edges))
    )
    assert row_count == len(set(src))
    assert peak_bytes < edges.nbytes


@pytest.mark.parametrize("ranks", [2**62, 1000], ids=["own ranks", "shared ranks"])
def test_leader_is_lowest_ranked_node_in_component(ranks):
    rng = np.random.default_rng(6)
    (src, dst), rank = rng.integers(120_000, size=(2, 45_000)), rng.choice(
        ranks, 120_000
    )
    batches = ranked_edges(src, dst, rank).to_batches(7_000)
    leader_rows = pa.Table.from_batches(
        elect_leaders(iter(batches), len(src))
    ).to_pylist()
    leaders = [
        [int(endpoint["point"][1:]) for endpoint in row.values()] for row in leader_rows
    ]
    component_by_node = {
        node: component
        for component in groups(range(120_000), zip(src, dst))
        for node in component
    }
    assert sorted(node for node, _ in leaders) == sorted(set(src))
    assert len({leader for _, leader in leaders}) == len(
        {component_by_node[node] for node in src}
    )
    for node, leader in leaders:
        assert leader in component_by_node[node]
        assert rank[leader] == min(rank[member] for member in component_by_node[node])


def test_routing_memory_does_not_scale_with_trip_count():
    def measure_peak_bytes(num_origins: int) -> int:
        links = [("I", 0, False, f"p{n}", f"p{n + 1}", 1.0, n) for n in range(400)]
        endpoints = [
            (f"p{a}", f"p{b}") for a in range(num_origins) for b in range(300, 400)
        ]
        trips = [("I", 0, True, *pair, None, None) for pair in endpoints]
        names = ["island", "share", "is_trip", "src", "dst", "miles", "link_id"]
        batches = pa.table(list(zip(*links, *trips)), names=names).to_batches(1000)
        row_count, peak_bytes = measure_rows_and_peak_bytes(
            route_trips(iter(batches), with_stops=True)
        )
        assert row_count == len(trips)
        return peak_bytes

    small_input_peak = measure_peak_bytes(5)
    large_input_peak = measure_peak_bytes(50)
    assert large_input_peak < 1.5 * small_input_peak


def test_routes_are_correct_when_components_and_searches_span_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    session.conf.set(SEARCHES_PER_TASK.key, "1")
    rng = random.Random(7)
    path_graphs = {f"N{n}": "".join(rng.sample("abcdef", 6)) for n in range(30)}
    links, expected = [], []
    for name, nodes in path_graphs.items():
        links += [(name, nodes[n], nodes[n + 1], 1.0, n) for n in range(5)]
        paths = [nodes[a : b + 1] for a in range(6) for b in range(a + 1, 6)]
        expected += [
            (name, path[0], path[-1], len(path) - 1.0, list(path)) for path in paths
        ]
    trips = [route[:3] for route in expected]
    routes_df = shortest_routes(
        session.createDataFrame(trips, ["network", "origin", "destination"]),
        session.createDataFrame(links, LINK_SCHEMA),
    )
    assert sorted(map(tuple, routes_df.collect())) == sorted(expected)
