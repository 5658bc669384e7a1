"""Vectorized 64-bit hashes, also used as random numbers that are reproducible across tasks."""

import numpy as np

from milepost.llm.ragged import Ragged

# The increment and multipliers of SplitMix64 (Steele, Lea and Flood, OOPSLA 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Mix the bits of uint64 values. ``mix(seed + i * GOLDEN_GAMMA)`` is a stream's i-th draw."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def hash_strings(strings: Ragged) -> np.ndarray:
    """Return one hash per byte string."""
    indexed_bytes = (strings.positions() + 1 << 8 | strings.values).view(np.uint64)
    return strings.with_values(mix(indexed_bytes * GOLDEN_GAMMA)).sums()


def sliding_uint64_view(buffer: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 starting at each byte offset."""
    return np.ndarray(max(len(buffer) - 7, 0), "<u8", buffer, strides=1)


def hash_spans(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span, eight bytes at a time. At least seven bytes must follow the last span."""
    words = sliding_uint64_view(buffer)
    sizes = ends - starts
    heads = words[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")
    hashes = mix(heads + sizes.view(np.uint64) * GOLDEN_GAMMA)
    long_spans = np.flatnonzero(sizes > 8)
    tail_span_ids = Ragged.of_repeats((sizes[long_spans] - 1) // 8)
    words_from_end = tail_span_ids.positions() + 1
    tails = words[ends[long_spans][tail_span_ids.values] - 8 * words_from_end]
    hashes[long_spans] += tail_span_ids.with_values(
        mix(tails - words_from_end.view(np.uint64) * GOLDEN_GAMMA)
    ).sums()
    return hashes


def hash_windows(rows: Ragged, window_size: int) -> Ragged:
    """Hash each sliding window in each row. Shorter rows are zero-padded to one window."""
    pad_sizes = np.maximum(window_size - rows.sizes(), 0)
    padded = np.insert(rows.values, np.repeat(rows.offsets[1:], pad_sizes), 0).astype(
        np.uint64
    )
    sizes = rows.sizes() + pad_sizes
    hashes = padded.copy()
    for shift in range(1, window_size):
        hashes *= GOLDEN_GAMMA
        hashes[:-shift] += padded[shift:]
    invalid_starts = np.cumsum(sizes)[:, None] - np.arange(1, window_size)
    return Ragged.of_sizes(
        mix(np.delete(hashes, invalid_starts.ravel())), sizes - window_size + 1
    )
