"""BagMinHash (Ertl, KDD 2018): signatures whose match rate estimates weighted Jaccard similarity.

Each level of an element's discretized weight has a rate-1 Poisson process, whose points are
assigned to random signature components. Each component keeps its earliest point, so two bags
match on a component exactly when that point comes from a level present in both.

To avoid iterating over every level, one process covers a whole power-of-two range of levels. It
is split in half only if its first point is early enough to affect the signature.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from milepost.llm.hashing import GOLDEN_GAMMA, mix
from milepost.llm.ragged import Ragged

# Measure time in integer ticks so that summing waiting times is associative.
_TICKS_PER_TIME_UNIT = 2.0**40
_INFINITE_TIME = np.iinfo(np.int64).max


class _Processes(NamedTuple):
    """Poisson processes, each over an element's levels ``(low, high]``, next point at ``time``."""

    element: np.ndarray
    low: np.ndarray
    high: np.ndarray
    state: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*[field[indices] for field in self])


def _concat_processes(*parts: _Processes) -> _Processes:
    return _Processes(*map(np.concatenate, zip(*parts)))


def _sample_waiting_time(draws: np.ndarray, rate: np.ndarray | int) -> np.ndarray:
    uniform = ((draws >> 16).view(np.int64) + 0.5) / 2.0**48
    return (np.log(uniform) * (-_TICKS_PER_TIME_UNIT / rate)).astype(np.int64)


def _derive_seed(hashes: np.ndarray, level: np.ndarray) -> np.ndarray:
    return mix(hashes + level.view(np.uint64) * GOLDEN_GAMMA)


def _init_level_processes(hashes: np.ndarray, weights: np.ndarray) -> _Processes:
    """Create processes for the level ranges (0, 1], (1, 2], (2, 4], ... covering each weight."""
    level_ranges = Ragged.of_repeats(np.frexp(weights - 1)[1] + 1)
    high = 1 << level_ranges.positions()
    low = high >> 1
    state = _derive_seed(hashes[level_ranges.values], high)
    return _Processes(
        level_ranges.values,
        low,
        high,
        state,
        _sample_waiting_time(mix(state), high - low),
    )


def _split_processes(processes: _Processes, hashes: np.ndarray) -> _Processes:
    """Split each process in two: a random half keeps the next point; the other restarts from it."""
    element, low, high, state, time = processes
    width = (high - low) >> 1
    state = state + GOLDEN_GAMMA
    selected_low = low + width * (mix(state) >> 63).view(np.int64)
    sibling_low = 2 * low + width - selected_low
    seed = _derive_seed(hashes[element], low + width)
    return _concat_processes(
        _Processes(element, selected_low, selected_low + width, state, time),
        _Processes(
            element,
            sibling_low,
            sibling_low + width,
            seed,
            time + _sample_waiting_time(mix(seed), width),
        ),
    )


def _generate_points(
    hashes: np.ndarray, weights: np.ndarray, horizon: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (element, random draw, time) arrays covering all points up to each element's horizon."""
    pending = _init_level_processes(hashes, weights)
    leaves = []
    while len(pending.element):
        within_horizon = pending.time <= horizon[pending.element]
        pending = pending.where(
            within_horizon & (pending.low < weights[pending.element])
        )
        is_splittable = pending.high - pending.low > 1
        leaves.append(pending.where(~is_splittable))
        pending = _split_processes(pending.where(is_splittable), hashes)

    element, _, _, state, time = _concat_processes(*leaves)
    yield element, mix(state), time
    while len(element):
        # For each level, sample roughly the expected number of points left before the horizon.
        counts = ((horizon[element] - time) / _TICKS_PER_TIME_UNIT).astype(np.int64) + 1
        levels = Ragged.of_repeats(counts)
        draws = mix(
            state[levels.values]
            + (levels.positions() + 1).view(np.uint64) * GOLDEN_GAMMA
        )
        elapsed = np.cumsum(_sample_waiting_time(draws, 1))
        last_indices = levels.offsets[1:] - 1
        times = (
            elapsed + (time - np.append(0, elapsed[last_indices[:-1]]))[levels.values]
        )
        yield element[levels.values], draws, times
        is_active = times[last_indices] <= horizon[element]
        state = state + counts.view(np.uint64) * GOLDEN_GAMMA
        element = element[is_active]
        state = state[is_active]
        time = times[last_indices][is_active]


def bag_minhash(bags: Ragged, weights: np.ndarray, size: int) -> np.ndarray:
    """Compute a signature of ``size`` components for each row of distinct element hashes.

    ``weights`` are positive integers, one per element: either counts, or real weights divided by
    their discretization step. All empty bags have the same signature.
    """
    signatures = np.full((len(bags), size), _INFINITE_TIME)
    bag_indices = bags.owners()
    total_weights = bags.with_values(weights).sums()
    is_incomplete = total_weights > 0
    # Enough points to fill every component in 95% of signatures. The rest retry with more.
    num_points = size * (math.log(size) + 3)
    while is_incomplete.any():
        horizon = (
            num_points * _TICKS_PER_TIME_UNIT / np.maximum(total_weights, 1)
        ).astype(np.int64)
        is_active = is_incomplete[bag_indices]
        active_bags = bag_indices[is_active]
        for element, draws, times in _generate_points(
            bags.values[is_active], weights[is_active], horizon[active_bags]
        ):
            component = ((draws & 0xFFFF) * size >> 16).view(np.int64)
            np.minimum.at(
                signatures.ravel(), active_bags[element] * size + component, times
            )
        is_incomplete &= signatures.max(axis=1) > horizon
        num_points *= 2
    return signatures.view(np.uint64)
