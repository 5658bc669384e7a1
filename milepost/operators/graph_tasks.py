"""Executor-side steps of the graph operators. Each runs on a subgraph of bounded size."""

import heapq
import sys
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Multiplying a positive distance by this factor yields a strictly larger double.
MIN_GROWTH_FACTOR = 1 + sys.float_info.epsilon

# Tasks work on integer IDs and decode only about this many nodes at a time.
_NODES_PER_BATCH = 2**15


def label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component. IDs start at 0."""
    labels = np.arange(num_nodes, dtype=src.dtype)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels


def _chunk_batches(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def _encode_by_first_appearance(nodes: pa.Array) -> np.ndarray:
    node_ids = np.zeros(len(nodes), dtype=np.int64)
    for field in nodes.flatten() if pa.types.is_struct(nodes.type) else [nodes]:
        codes = field.dictionary_encode().indices.to_numpy()
        node_ids = pd.factorize(node_ids * len(nodes) + codes)[0]
    return node_ids


def _split_into_batches(values: np.ndarray) -> list[np.ndarray]:
    return np.split(values, range(_NODES_PER_BATCH, len(values), _NODES_PER_BATCH))


def _take(nodes: pa.ChunkedArray, indices: np.ndarray) -> pa.Array:
    """Return the nodes at ``indices``. Arrow's ``take`` would first concatenate all chunks."""
    order = np.argsort(indices)
    starts = np.cumsum([0, *map(len, nodes.chunks[:-1])])
    by_chunk = np.split(indices[order], np.searchsorted(indices[order], starts[1:]))
    parts = [
        chunk.take(idx - start)
        for chunk, idx, start in zip(nodes.chunks, by_chunk, starts)
    ]
    return pa.concat_arrays(parts).take(np.argsort(order))


def _encode_by_rank(ranks: list[pa.Array]) -> np.ndarray:
    uniques = np.concatenate(ranks)
    uniques.sort()
    uniques = uniques[np.append(True, uniques[1:] != uniques[:-1])]
    return np.concatenate(
        [np.searchsorted(uniques, chunk).astype(np.int32) for chunk in ranks]
    )


def _representative_indices(node_ids: np.ndarray) -> np.ndarray:
    indices = np.empty(node_ids.max() + 1, dtype=np.int32)
    indices[node_ids] = np.arange(len(node_ids), dtype=np.int32)
    return indices


def _label_chunk_components(edges: pa.Table) -> Iterator[pa.RecordBatch]:
    num_edges = edges.num_rows
    endpoints = pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)
    node_ids = _encode_by_rank(edges["src_rank"].chunks + edges["dst_rank"].chunks)
    indices = _representative_indices(node_ids)
    for batch_index, batch_ids in enumerate(_split_into_batches(node_ids)):
        nodes = endpoints.slice(
            batch_index * _NODES_PER_BATCH, len(batch_ids)
        ).combine_chunks()
        if not nodes.equals(_take(endpoints, indices[batch_ids])):
            # Rank collision: re-encode by node value to keep the nodes distinct.
            by_rank = np.argsort(node_ids)
            node_ids[by_rank] = _encode_by_first_appearance(_take(endpoints, by_rank))
            indices = _representative_indices(node_ids)
            break
    labels = label_components(node_ids[:num_edges], node_ids[num_edges:], len(indices))
    is_source = np.zeros(len(indices), dtype=bool)
    is_source[node_ids[:num_edges]] = True
    for sources in _split_into_batches(np.flatnonzero(is_source)):
        columns = [
            _take(endpoints, indices[sources]),
            _take(endpoints, indices[labels[sources]]),
        ]
        yield pa.record_batch(columns, names=["node", "component"])


def elect_leaders(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Map each ``src`` to the lowest-ranked node connected to it within its chunk of edges."""
    # Avoid holding a reference to a chunk, so each is freed before the next is read.
    for label_batches in map(_label_chunk_components, _chunk_batches(batches, rows)):
        yield from label_batches


class _ComponentGraph:
    """An undirected graph in compressed sparse row form, with single-source Dijkstra search.

    Distance ties are broken by the ID of the link from the previous node.
    """

    def __init__(self, links: pa.Table):
        endpoints = pa.chunked_array(links["src"].chunks + links["dst"].chunks)
        self.names = pc.unique(endpoints).sort()
        node_ids = self.numbers(endpoints)
        num_nodes = len(self.names)
        arcs = np.argsort(node_ids, kind="stable").astype(np.int32)
        link_indices = arcs % links.num_rows
        link_ranks = (
            pc.rank(links["link_id"], tiebreaker="dense").to_numpy().astype(np.int32)
        )
        # Scalar indexing is much faster on memoryviews than on NumPy arrays.
        self._arcs = [
            memoryview(np.append(0, np.cumsum(np.bincount(node_ids)))),
            memoryview(np.roll(node_ids, links.num_rows)[arcs]),
            memoryview(links["miles"].to_numpy()[link_indices]),
            memoryview(link_ranks[link_indices]),
        ]
        self._miles = memoryview(np.empty(num_nodes))
        self._previous = memoryview(np.empty(num_nodes, dtype=np.int32))
        self._settled_in = memoryview(np.zeros(num_nodes, dtype=np.int32))
        self._search = 0
        self._origin = None
        self._queue = []

    def numbers(self, names: pa.ChunkedArray) -> np.ndarray:
        return pc.index_in(names, self.names).to_numpy()

    def miles(self, origin: int, destination: int) -> float:
        """Return the shortest distance, resuming the previous search if ``origin`` is unchanged."""
        if origin != self._origin:
            self._search += 1
            self._origin, self._queue = origin, [(0.0, 0, -1, origin)]
        offsets, neighbors, lengths, link_ranks = self._arcs
        search_id = self._search
        settled_in = self._settled_in
        queue = self._queue
        while settled_in[destination] != search_id:
            miles, _, previous, node = heapq.heappop(queue)
            if settled_in[node] == search_id:
                continue
            settled_in[node], self._miles[node], self._previous[node] = (
                search_id,
                miles,
                previous,
            )
            min_miles = miles * MIN_GROWTH_FACTOR
            for arc in range(offsets[node], offsets[node + 1]):
                if settled_in[neighbor := neighbors[arc]] != search_id:
                    candidate_miles = max(miles + lengths[arc], min_miles)
                    heapq.heappush(
                        queue, (candidate_miles, link_ranks[arc], node, neighbor)
                    )
        return self._miles[destination]

    def stops(self, node: int) -> list[int]:
        """Return the shortest path from the most recent origin to a settled node."""
        path = []
        while node >= 0:
            path.append(node)
            node = self._previous[node]
        return path[::-1]


def _iter_route_batches(
    graph: _ComponentGraph, trips: pa.RecordBatch, with_stops: bool
) -> Iterator[pa.RecordBatch]:
    node_ids = graph.numbers(pa.chunked_array([trips["src"], trips["dst"]]))
    miles, stops, offsets = [], [], [0]
    for num_routed, (origin, destination) in enumerate(
        zip(*node_ids.reshape(2, -1).tolist()), 1
    ):
        miles.append(graph.miles(origin, destination))
        if with_stops:
            stops += graph.stops(destination)
        offsets.append(len(stops))
        if len(stops) >= _NODES_PER_BATCH or num_routed == trips.num_rows:
            routed = trips[num_routed - len(miles) : num_routed]
            names = graph.names.take(pa.array(stops, pa.int32()))
            columns = {
                "island": routed["island"],
                "origin": routed["src"],
                "destination": routed["dst"],
                "miles": pa.array(miles, pa.float64(), from_pandas=True),
                "stops": pa.ListArray.from_arrays(offsets, names),
            }
            yield pa.RecordBatch.from_pydict(columns)
            miles, stops, offsets = [], [], [0]


def _split_on_key_change(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Split batches wherever the value of a key column changes."""
    for batch in filter(len, batches):
        changes = [
            np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1])) for key in keys
        ]
        boundaries = np.flatnonzero(np.any(changes, axis=0)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), batch.num_rows]):
            yield batch[start:end]


def route_trips(
    batches: Iterator[pa.RecordBatch], with_stops: bool
) -> Iterator[pa.RecordBatch]:
    """Compute each trip's ``miles`` and ``stops`` over the undirected links of its component.

    Each ``island, share`` group must list its links first, then its ``is_trip`` rows sorted by
    ``src``. Only one component's links are held in memory; trips and routes stream in batches.
    """
    keys = ["island", "share", "is_trip"]
    groups = groupby(
        _split_on_key_change(batches, keys),
        lambda batch: [batch[key][0].as_py() for key in keys],
    )
    for (*_, is_trip), group_batches in groups:
        if not is_trip:
            # Release the previous graph before loading the next one.
            graph = None
            graph = _ComponentGraph(pa.Table.from_batches(group_batches))
        else:
            for trips in group_batches:
                yield from _iter_route_batches(graph, trips, with_stops)
