"""Tests that key factorization, lookup and sharding are exact for uniform and skewed keys."""

import numpy as np
import pytest

from milepost.llm import tallies


@pytest.fixture(
    params=[(1, 63), (255, 63), (256, 63), (70_000, 63), (3000, 9), (3000, 20)]
)
def keys(request) -> np.ndarray:
    """Return random keys with duplicates. Narrow-range keys differ only in their low bits."""
    (count, bits), rng = request.param, np.random.default_rng(1)
    return rng.choice(np.append(rng.integers(0, 2**bits, count), [0, 2**63 - 1]), count)


def test_factorizes_and_sums_by_key_in_sorted_order(keys):
    distinct, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    assert all(map(np.array_equal, tallies.factorize_keys(keys), (distinct, inverse)))
    actual = tallies.sum_by_key(keys, [np.ones(len(keys), dtype=bool)])
    assert np.array_equal(actual.keys, distinct)
    assert np.array_equal(actual.columns, [counts])


@pytest.mark.parametrize(
    "chosen", [slice(None), slice(None, None, 7), slice(3), slice(-1, None)]
)
def test_lookup_matches_exactly_the_indexed_keys(keys, chosen):
    indexed_keys = np.unique(keys)[chosen]
    probe_keys = np.unique([keys, keys ^ 1])
    hits, indices = tallies.make_key_lookup(indexed_keys)(probe_keys)
    assert np.array_equal(probe_keys[hits], indexed_keys)
    assert np.array_equal(indices, np.arange(len(indexed_keys)))


@pytest.mark.parametrize("shards, span", [(1, 1), (7, 1), (7, 3)])
def test_sharding_routes_keys_and_preserves_counts_of_every_bit_width(
    keys, shards, span
):
    boundaries = [
        (shard << 63) // shards + offset for shard in range(shards) for offset in (0, 1)
    ]
    keys = np.union1d(keys, [*boundaries, 2**63 - 1])
    columns = [keys >> bits for bits in (0, *range(7, 64, 8))]
    partials = tallies.dealt(
        [(1, tallies.KeyedCounts(keys, columns))] * 2, shards, span
    )
    for shard, (shard_keys, _) in zip(
        partials["shard"].to_pylist(), tallies.opened(partials, 1)
    ):
        assert {(key * shards >> 63) // span * span for key in shard_keys.tolist()} == {
            shard
        }
    single, doubled = (
        tallies.merge_partial_counts(batch, 1)
        for batch in (partials[: len(partials) // 2], partials)
    )
    assert np.array_equal(single.keys, keys)
    assert np.array_equal(single.columns, columns)
    assert np.array_equal(doubled.columns[1:], np.multiply(columns[1:], 2))
