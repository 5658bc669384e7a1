"""Encode words as quality model symbols: a word hash with the word shape in its low bits.

Each distinct word has its own symbol, so the vocabulary grows with the corpus. Shape is only the
final back-off level, which penalizes unseen all-caps words and stray punctuation more than unseen
prose. Consecutive repeats of a word map to special symbols by repeat count, because a word-only
model assigns too much probability to "the the the".

Shapes are more expensive to compute than hashes, so n-grams are counted and looked up by word
*keys*, which distinguish the same words as symbols do but omit the shape.
"""

import math
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from milepost.llm.hashing import GOLDEN_GAMMA, hash_spans, mix
from milepost.llm.ragged import Ragged
from milepost.llm.tallies import factorize_keys, is_run_start
from milepost.llm.text import locate_words

_REPEATS = 8
_LENGTH_STEPS = [1, 5, 9]
_MOST_MARKS = 3

# Feature cardinalities: case, character class, length, surrounding punctuation count, final mark.
_SHAPES = (4, 3, len(_LENGTH_STEPS) + 1, _MOST_MARKS + 1, 3)

# Shape 0 is end of text and shape n is the n-th repeat. Word shapes start after those.
_FIRST_WORD_SHAPE = 1 + _REPEATS
SHAPE_COUNT = _FIRST_WORD_SHAPE + math.prod(_SHAPES)
SHAPE_BITS = SHAPE_COUNT.bit_length()
SHAPE_MASK = 2**SHAPE_BITS - 1


def _encode_symbols(hashes: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    return (mix(hashes + GOLDEN_GAMMA) >> 1).view(np.int64) & ~SHAPE_MASK | shapes


_SPECIAL = _encode_symbols(
    np.arange(SHAPE_COUNT + 1, dtype=np.uint64), np.arange(SHAPE_COUNT + 1)
)
START = int(_SPECIAL[SHAPE_COUNT])
END = int(_SPECIAL[0])


def _shapes(words: pa.Array) -> np.ndarray:
    def find_first_match(*conditions: pa.Array) -> np.ndarray:
        conditions = [
            condition.to_numpy(zero_copy_only=False) for condition in conditions
        ]
        return np.select(conditions, range(len(conditions)), len(conditions))

    trimmed = pc.ascii_trim(words, string.punctuation)
    length = pc.utf8_length(trimmed).to_numpy()
    features = (
        find_first_match(
            pc.utf8_is_lower(trimmed),
            pc.utf8_is_title(trimmed),
            pc.utf8_is_upper(trimmed),
        ),
        find_first_match(pc.utf8_is_alpha(trimmed), pc.utf8_is_numeric(trimmed)),
        np.digitize(length, _LENGTH_STEPS),
        np.minimum(pc.utf8_length(words).to_numpy() - length, _MOST_MARKS),
        find_first_match(pc.ends_with(words, "."), pc.ends_with(words, ",")),
    )
    return np.ravel_multi_index(features, _SHAPES)


def _keys(spans: Ragged, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's key and the indices of words that repeat the previous word."""
    hashes = hash_spans(spans.values, spans.offsets[:-1:2], spans.offsets[1::2])
    # Zero the low byte: word keys are shuffled with n-grams, where a zero last byte takes no space.
    keys = (hashes >> 9 << 8).view(np.int64)
    starts_run = np.append(is_run_start(keys), True)
    starts_run[offsets] = True
    repeat_indices = np.flatnonzero(~starts_run)
    runs = Ragged(
        repeat_indices, np.flatnonzero(np.append(starts_run[repeat_indices - 1], True))
    )
    keys[repeat_indices] = _SPECIAL[np.minimum(runs.positions() + 1, _REPEATS)]
    return keys, repeat_indices


def word_keys(texts: pa.Array) -> Ragged:
    """Return a non-negative key for each whitespace-delimited word."""
    spans, offsets = locate_words(texts)
    return Ragged(_keys(spans, offsets)[0], offsets)


def word_keys_and_symbols(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Compute :func:`word_keys` and :func:`word_symbols` in a single pass."""
    spans, offsets = locate_words(texts)
    keys, repeat_indices = _keys(spans, offsets)
    unique_keys, codes = factorize_keys(keys)
    sample_indices = np.empty(len(unique_keys), dtype=np.intp)
    sample_indices[codes] = np.arange(len(keys))
    # Sort the indices because fetching words in text order is faster.
    sample_indices.sort()
    words = spans.to_binary().take(2 * sample_indices).view(pa.large_string())
    unique_symbols = unique_keys & ~SHAPE_MASK
    unique_symbols[codes[sample_indices]] |= _FIRST_WORD_SHAPE + _shapes(words)
    symbols = unique_symbols.take(codes)
    symbols[repeat_indices] = keys[repeat_indices]
    return Ragged(keys, offsets), Ragged(symbols, offsets)


def word_symbols(texts: pa.Array) -> Ragged:
    """Return a non-negative symbol for each whitespace-delimited word."""
    return word_keys_and_symbols(texts)[1]
