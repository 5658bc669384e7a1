"""Vectorized BPE merges over a batch of words stored as one flat symbol array."""

import numpy as np
import pandas as pd

from milepost.llm.ragged import Ragged

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules: ``left[rank]`` and ``right[rank]`` merge into ``merged[rank]``."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        ranks = np.arange(len(merged))
        creation_ranks = np.full(np.max([left, right, merged], initial=0) + 1, -1)
        creation_ranks[merged] = ranks
        if (np.maximum(creation_ranks[left], creation_ranks[right]) >= ranks).any():
            # Merging all occurrences of a pair at once matches sequential merging only in this order.
            raise ValueError(
                "Every merge must come after the merges that make its two parts."
            )
        keys = left.astype(np.int64) << 32 | right
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._merged = merged.astype(np.uint32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        codes, keys = pd.factorize(left.astype(np.int64) << 32 | right, size_hint=2**10)
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NO_MERGE)[
            codes
        ]

    def apply(self, words: Ragged) -> Ragged:
        """Repeatedly merge the lowest-ranked pair in each word until no merges apply."""
        symbols = words.values.astype(np.uint32)
        if not len(symbols):
            return words.with_values(symbols)
        is_removed = np.zeros(len(symbols), dtype=bool)
        sizes = words.sizes()
        sizes = sizes[sizes > 0]
        # For words still being merged, track each symbol's position and the rank of the pair it starts.
        positions = np.arange(len(symbols))
        ranks = np.append(self._rank(symbols[:-1], symbols[1:]), np.int32(_NO_MERGE))
        ranks[np.cumsum(sizes) - 1] = _NO_MERGE
        starts_word = np.zeros(len(symbols) + 1, dtype=bool)
        starts_word[words.offsets] = True

        while len(sizes):
            starts = np.cumsum(sizes) - sizes
            min_ranks = np.minimum.reduceat(ranks, starts)
            target_ranks = np.repeat(min_ranks, sizes)
            is_active = target_ranks != _NO_MERGE
            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero((ranks == target_ranks) & is_active)
            )
            symbols[positions[pair_starts]] = self._merged[ranks[pair_starts]]
            is_removed[positions[pair_starts + 1]] = True
            is_active[pair_starts + 1] = False
            ranks[pair_starts] = -1

            sizes = np.add.reduceat(is_active, starts, dtype=np.int64)[
                min_ranks != _NO_MERGE
            ]
            active_indices = np.flatnonzero(is_active)
            positions = positions[active_indices]
            ranks = ranks[active_indices]
            merged = np.flatnonzero(ranks < 0)
            ranks[merged] = _NO_MERGE
            stale_pairs = np.concatenate(
                [merged[merged > 0] - 1, merged[merged < len(positions) - 1]]
            )
            stale_pairs = stale_pairs[~starts_word[positions[stale_pairs + 1]]]
            ranks[stale_pairs] = self._rank(
                symbols[positions[stale_pairs]], symbols[positions[stale_pairs + 1]]
            )
        return words.with_values(symbols).where(~is_removed)


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of overlapping pairs (as in "aaaa")."""
    overlaps_previous = np.diff(pair_starts, prepend=-2) == 1
    if not overlaps_previous.any():
        return pair_starts
    run_starts = np.maximum.accumulate(np.where(overlaps_previous, 0, pair_starts))
    return pair_starts[(pair_starts - run_starts) % 2 == 0]
