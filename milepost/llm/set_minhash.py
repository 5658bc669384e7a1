"""One-permutation MinHash for sets, with optimal densification (Shrivastava, ICML 2017).

Each hash is assigned to one bin of the signature, and each bin keeps its minimum. An empty bin
copies the first non-empty bin in its own random probe order. Two signatures then match in a bin
with probability equal to the sets' Jaccard similarity, using only one pass over the elements.
"""

import numpy as np

from milepost.llm.hashing import GOLDEN_GAMMA, mix
from milepost.llm.ragged import Ragged

_EMPTY = np.iinfo(np.uint64).max


def set_minhash(sets: Ragged, num_bins: int) -> np.ndarray:
    """Compute a signature of ``num_bins`` values per row of hashes. Rows may contain duplicates."""
    signatures = np.full(len(sets) * num_bins, _EMPTY, dtype=np.uint64)
    bins = ((sets.values & 0xFFFFFFFF) * num_bins >> 32).view(np.int64)
    bins += np.repeat(np.arange(len(sets)) * num_bins, sets.sizes())
    np.minimum.at(signatures, bins, sets.values)

    is_filled = signatures != _EMPTY
    empty_indices = np.flatnonzero(~is_filled)
    bins = empty_indices % num_bins
    probe_priorities = mix(
        np.arange(num_bins * num_bins, dtype=np.uint64) * GOLDEN_GAMMA
    ).reshape(num_bins, num_bins)
    for probe_offsets in np.argsort(probe_priorities, axis=0) - np.arange(num_bins):
        if not len(empty_indices):
            break
        source_indices = empty_indices + probe_offsets[bins]
        signatures[empty_indices] = signatures[source_indices]
        still_empty = np.flatnonzero(~is_filled[source_indices])
        empty_indices = empty_indices[still_empty]
        bins = bins[still_empty]
    return signatures.reshape(len(sets), num_bins)
