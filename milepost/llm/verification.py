"""Exact Jaccard similarity checks for candidate texts, run on the executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from milepost.llm.measures import SimilarityMeasure
from milepost.llm.ragged import Ragged, group_by
from milepost.llm.text import SMALL_BLOCK, split_batches
from milepost.operators.graph_tasks import label_components

# The incidence matrix of a tile is multiplied in slices of this many elements.
_ELEMENTS_PER_SLICE = 2048


def verify_pairs(
    batches: Iterator[pa.RecordBatch], measure: SimilarityMeasure
) -> Iterator[pa.RecordBatch]:
    """Yield ``src, dst`` where ``src_text`` and ``dst_text`` meet the similarity threshold."""
    for block in split_batches(batches, SMALL_BLOCK, ["src_text", "dst_text"]):
        texts = pa.concat_arrays(
            [block["src_text"], block["dst_text"]]
        ).dictionary_encode()
        sets = list(measure.elements(texts.dictionary))
        is_similar = []
        for src, dst in texts.indices.to_numpy().reshape(2, -1).T.tolist():
            left, right = sets[src], sets[dst]
            overlap = np.count_nonzero(
                right.take(right.searchsorted(left), mode="clip") == left
            )
            is_similar.append(
                overlap / (len(left) + len(right) - overlap) >= measure.threshold
            )
        yield block.select(["src", "dst"]).filter(is_similar)


def list_elements(
    batches: Iterator[pa.RecordBatch], measure: SimilarityMeasure
) -> Iterator[pa.RecordBatch]:
    """Explode each ``text`` into one row per ``element``, with its ``node`` and set ``size``."""
    for block in split_batches(batches, SMALL_BLOCK):
        sets = measure.elements(block["text"])
        set_ids = sets.owners()
        columns = [
            sets.values.view(np.int64),
            block["node"].take(set_ids),
            sets.sizes()[set_ids],
        ]
        yield pa.record_batch(columns, names=["element", "node", "size"])


def _intersection_sizes(sets: Ragged, is_probe: np.ndarray) -> np.ndarray:
    """Return the intersection size of each probe set with every other set."""
    element_ids = pa.array(sets.values).dictionary_encode().indices.to_numpy()
    set_ids = sets.owners()
    doc_freq = np.bincount(element_ids)
    in_probe_set = (
        np.bincount(element_ids[is_probe[set_ids]], minlength=len(doc_freq)) > 0
    )
    is_relevant = in_probe_set & (doc_freq > 1)
    mask = is_relevant[element_ids]
    set_ids = set_ids[mask]
    column_ids = (np.cumsum(is_relevant) - 1)[element_ids[mask]]

    overlaps = np.zeros((np.count_nonzero(is_probe), len(sets)))
    for indices in group_by(column_ids // _ELEMENTS_PER_SLICE)[1]:
        slice_columns = column_ids[indices] % _ELEMENTS_PER_SLICE
        incidence = np.zeros((len(sets), slice_columns.max() + 1), dtype=np.float32)
        incidence[set_ids[indices], slice_columns] = 1
        overlaps += incidence[is_probe] @ incidence.T
    return overlaps


def link_similar_texts(tile: pa.Table, measure: SimilarityMeasure) -> pa.Table:
    """Compare a tile's ``probe`` texts with all its texts, and return a spanning forest.

    The result has fewer ``src, dst`` edges than texts, regardless of how many pairs are similar.
    """
    nodes = tile["node"].to_numpy()
    is_probe = tile["probe"].to_numpy()
    sets = measure.elements(tile["text"].combine_chunks())
    overlaps = _intersection_sizes(sets, is_probe)
    sizes = sets.sizes()
    is_similar = (
        overlaps / (sizes[is_probe, None] + sizes - overlaps) >= measure.threshold
    )
    probe_idx, match_idx = np.nonzero(is_similar)
    roots = nodes[
        label_components(np.flatnonzero(is_probe)[probe_idx], match_idx, len(nodes))
    ]
    return pa.table({"src": nodes[nodes != roots], "dst": roots[nodes != roots]})
