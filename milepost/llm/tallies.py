"""Aggregate counts by hashed key within a task and pack them into blocks for the shuffle.

Shuffling one row per n-gram would cost several times the key size. A block holds one task's whole
output for one shard, with delta-encoded keys and each column in the fewest bytes that fit its maximum.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PACKED_COUNTS_SCHEMA = "shard int, kind int, size int, columns array<binary>"
_PACKED_COUNTS_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "kind": pa.int32(),
        "size": pa.int32(),
        "columns": pa.list_(pa.binary()),
    }
)

# Enough slots to keep collisions in the lookup table rare.
_SLOTS_PER_KEY = 8

# Indexed by byte width: the narrowest dtype that fits and can be safely promoted to int64.
_WIDTH_DTYPES = [
    np.dtype(name)
    for name in ("u1", "u1", "<u2", "<u4", "<u4", "<i8", "<i8", "<i8", "<i8")
]


class KeyedCounts(NamedTuple):
    """Sorted, distinct, uniformly distributed 63-bit keys with columns of non-negative values."""

    keys: np.ndarray
    columns: Sequence[np.ndarray] = ()


def is_run_start(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(sorted_values), dtype=bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_start[1:])
    return is_start


def distinct(keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys)
    return sorted_keys.compress(is_run_start(sorted_keys))


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative keys in ascending order and return them with their original indices."""
    # Sorting the high bits with the index in the low bits is several times faster than argsort.
    index_mask = 2 ** len(keys).bit_length() - 1
    order = keys & ~index_mask
    order |= np.arange(len(keys))
    order.sort()
    order &= index_mask
    sorted_keys = keys.take(order)
    if np.any(sorted_keys[1:] < sorted_keys[:-1]):
        # Some keys differ only in their low bits. Merge sort is fast on this nearly sorted input.
        exact_order = np.argsort(sorted_keys, kind="stable")
        return sorted_keys[exact_order], order[exact_order]
    return sorted_keys, order


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each input key's index into them."""
    sorted_keys, order = _sort_with_indices(keys)
    is_start = is_run_start(sorted_keys)
    codes = np.empty(len(keys), dtype=np.min_scalar_type(len(keys)))
    codes[order] = np.cumsum(is_start, dtype=codes.dtype) - 1
    return sorted_keys.compress(is_start), codes


def make_key_lookup(
    wanted: np.ndarray,
) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Build a function that returns the indices of matching keys in its input and in ``wanted``.

    ``wanted`` must be distinct and sorted ascending. Keys are uniformly distributed, so most are
    located directly from their high bits and only the rest need a binary search.
    """
    min_key, max_key = wanted[0], wanted[-1]
    shift = (int(max_key - min_key) // (_SLOTS_PER_KEY * len(wanted))).bit_length()
    slot_table = np.full(
        ((max_key - min_key) >> shift) + 1,
        len(wanted) - 1,
        np.min_scalar_type(len(wanted)),
    )
    slots = (wanted - min_key) >> shift
    slot_starts = np.flatnonzero(is_run_start(slots))
    slot_table[slots[slot_starts]] = slot_starts

    def lookup(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = slot_table.take((keys - min_key) >> shift, mode="clip").astype(
            np.intp
        )
        candidates = wanted.take(indices)
        unresolved = np.flatnonzero(candidates < keys)
        indices[unresolved] = np.searchsorted(wanted[:-1], keys[unresolved])
        candidates[unresolved] = wanted[indices[unresolved]]
        hits = np.flatnonzero(candidates == keys)
        return hits, indices[hits]

    return lookup


def sum_by_key(
    keys: np.ndarray, columns: Sequence[np.ndarray], labels: int = 0
) -> KeyedCounts:
    """Sum columns by key. The first ``labels`` columns are constant per key and are kept as is."""
    sorted_keys, order = _sort_with_indices(keys)
    is_start = is_run_start(sorted_keys)
    first_rows = order.compress(is_start)
    duplicates = np.flatnonzero(~is_start)
    duplicate_rows = order.take(duplicates)
    group_ids = duplicates - np.arange(1, len(duplicates) + 1)
    totals = [
        column.take(first_rows).astype(np.int64, copy=False) for column in columns
    ]
    for total, column in zip(totals[labels:], columns[labels:]):
        np.add.at(
            total, group_ids, column.take(duplicate_rows).astype(np.int64, copy=False)
        )
    return KeyedCounts(sorted_keys.compress(is_start), totals)


def pack_integers(values: np.ndarray) -> bytes:
    """Encode integers as a byte-width header followed by zstd-compressed byte planes."""
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    dtype = _WIDTH_DTYPES[width]
    byte_matrix = (
        np.ascontiguousarray(values, dtype).view(np.uint8).reshape(-1, dtype.itemsize)
    )
    return bytes([width]) + pa.compress(
        byte_matrix[:, :width].T.copy(), "zstd", asbytes=True
    )


def unpack(
    packed: pa.Scalar, size: int, wanted: np.ndarray | None = None
) -> np.ndarray:
    """Decode all integers or those at the ``wanted`` indices. The dtype may be too narrow for sums."""
    buffer = packed.as_buffer()
    width = buffer[0]
    planes = np.frombuffer(pa.decompress(buffer[1:], width * size, "zstd"), np.uint8)
    planes = planes.reshape(width, size) if width else np.zeros((1, size), np.uint8)
    highest_plane, *lower_planes = (
        planes if wanted is None else planes.take(wanted, axis=1)
    )[::-1]
    values = highest_plane.astype(_WIDTH_DTYPES[width])
    for plane in lower_planes:
        values <<= 8
        values |= plane
    return values


def _pack_keys(keys: np.ndarray) -> list[bytes]:
    """Delta-encode the high 32 bits of sorted keys and store the incompressible low 32 bits raw."""
    low, high = np.ascontiguousarray(keys, "<i8").view("<u4").reshape(-1, 2).T
    return [
        pack_integers(high[1:] - high[:-1]),
        np.concatenate([high[:1], low]).tobytes(),
    ]


def _unpack_keys(deltas: pa.Scalar, raw: pa.Scalar) -> np.ndarray:
    first_high, low = np.split(np.frombuffer(raw.as_buffer(), "<u4"), [1])
    halves = np.empty((len(low), 2), "<u4")
    halves[:, 0] = low
    np.concatenate([first_high, unpack(deltas, len(low) - 1)]).cumsum(
        dtype="u4", out=halves[:, 1]
    )
    return halves.view("<i8").ravel()


def dealt(
    tallies: Iterable[tuple[int, KeyedCounts]], shards: int, span: int = 1
) -> pa.Table:
    """Range-partition each kind's counts into shards by key and pack them into blocks.

    Each block covers ``span`` consecutive shards and is tagged with the first shard's id.
    """
    blocks = []
    for kind, (keys, columns) in tallies:
        start = 0
        while start < len(keys):
            first_shard = (int(keys[start]) * shards >> 63) // span * span
            max_key = ((min(first_shard + span, shards) << 63) - 1) // shards
            end = int(keys.searchsorted(max_key, "right"))
            packed = [
                *_pack_keys(keys[start:end]),
                *(pack_integers(column[start:end]) for column in columns),
            ]
            blocks.append((first_shard, kind, end - start, packed))
            start = end
    return pa.Table.from_pylist(
        [dict(zip(_PACKED_COUNTS_ARROW_SCHEMA.names, row)) for row in blocks],
        _PACKED_COUNTS_ARROW_SCHEMA,
    )


def opened(blocks: pa.Table, kind: int) -> Iterator[tuple[np.ndarray, list[pa.Scalar]]]:
    """Yield the decoded keys and still-packed columns of each block of the given kind."""
    for row in np.flatnonzero(blocks["kind"].to_numpy() == kind).tolist():
        deltas, raw, *columns = blocks["columns"][row]
        yield _unpack_keys(deltas, raw), columns


def distinct_kinds(blocks: pa.Table) -> list[int]:
    return np.unique(blocks["kind"].to_numpy()).tolist()


def merge_partial_counts(blocks: pa.Table, kind: int) -> KeyedCounts:
    """Merge the blocks of one kind with :func:`sum_by_key`. Missing trailing columns default to 0.

    A kind of -n has n label columns.
    """
    keys, packed = zip(*opened(blocks, kind))
    columns = np.zeros((max(map(len, packed)), sum(map(len, keys))), dtype=np.int64)
    start = 0
    for block_keys, block_columns in zip(keys, packed):
        for column, packed_column in zip(columns, block_columns):
            column[start : start + len(block_keys)] = unpack(
                packed_column, len(block_keys)
            )
        start += len(block_keys)
    return sum_by_key(np.concatenate(keys), columns, labels=max(0, -kind))


def reshard_counts(blocks: pa.Table, shards: int, span: int = 1) -> pa.Table:
    """Merge the blocks and repartition them with :func:`dealt`."""
    return dealt(
        ((kind, merge_partial_counts(blocks, kind)) for kind in distinct_kinds(blocks)),
        shards,
        span,
    )
