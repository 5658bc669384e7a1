"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration assigns every node to a randomly ranked leader that it is connected to, and rewrites
the edges to connect leaders. The graph shrinks by a constant factor on average, so even a long
chain needs only O(log n) iterations. Each task also follows multi-hop paths through its local
edges, so two or three iterations are usually enough.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost.limits import EDGES_PER_TASK
from milepost.operators.graph_tasks import elect_leaders
from milepost.operators.skew import lookup_join
from milepost.workspace import IterationCheckpoint, materialize


def _find_local_components(edges: DataFrame, num_tasks: int, seed: int) -> DataFrame:
    node_type = edges.schema["src"].dataType
    schema = StructType().add("node", node_type).add("component", node_type)
    symmetric = edges.union(edges.select("dst", "src"))
    partitioned = (
        symmetric.coalesce(1)
        if num_tasks == 1
        else symmetric.hint("rebalance", num_tasks, "src")
    )
    ranks = {
        f"{endpoint}_rank": F.xxhash64(endpoint, F.lit(seed))
        for endpoint in ("src", "dst")
    }
    elect_fn = partial(elect_leaders, rows=EDGES_PER_TASK.of(edges.sparkSession))
    leaders = partitioned.withColumns(ranks).mapInArrow(elect_fn, schema)
    if num_tasks == 1:
        return leaders
    min_rank_leader = F.min_by("component", F.xxhash64("component", F.lit(seed)))
    return leaders.groupBy("node").agg(min_rank_leader.alias("component"))


def relabel(rows: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their component ids. Unmatched nodes are unchanged."""
    lookup = components.select(
        F.col("node").alias(column), F.col("component").alias("_component")
    )
    joined = lookup_join(rows, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("_component", column)).select(
        *rows.columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each non-isolated node of an undirected ``src, dst`` graph.

    Each component is identified by an arbitrary member node. Nodes may be of any primitive type
    or structs of primitive types, without nulls. Apply the result with :func:`relabel`.
    """
    leader_maps = []
    checkpoint = IterationCheckpoint()
    while True:
        endpoints = [
            F.least("src", "dst").alias("src"),
            F.greatest("src", "dst").alias("dst"),
        ]
        edges = checkpoint.replace(
            edges.where("src <> dst").select(*endpoints).distinct()
        )
        num_tasks = math.ceil(2 * edges.count() / EDGES_PER_TASK.of(edges.sparkSession))
        if not num_tasks:
            break
        leaders = materialize(
            _find_local_components(edges, num_tasks, seed=len(leader_maps))
        )
        leader_maps.append(leaders)
        if num_tasks == 1:
            # The remaining graph fits in one task, which contracts it completely.
            break
        edges = relabel(relabel(edges, "src", leaders), "dst", leaders)

    components = leader_maps.pop() if leader_maps else edges.toDF("node", "component")
    for leaders in reversed(leader_maps):
        components = materialize(relabel(leaders, "component", components))
    return components
