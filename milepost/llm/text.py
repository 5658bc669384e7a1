"""Vectorized word tokenization and shingling within a task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from milepost.llm.hashing import sliding_uint64_view, hash_strings, hash_windows
from milepost.llm.ragged import Ragged

# Per-byte operations are fastest on blocks that fit in the CPU cache. Operations on distinct words
# are cheapest on large blocks, where most words repeat.
SMALL_BLOCK, LARGE_BLOCK = 2**18, 2**23

# Non-ASCII whitespace code points, keyed by UTF-8 length. Their lead bytes are C2 or E1 to E3.
_MULTIBYTE_WHITESPACE = {
    2: [0x85, 0xA0],
    3: [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000],
}


def split_batches(
    batches: Iterable[pa.RecordBatch],
    block_bytes: int,
    columns: Sequence[str] = ("text",),
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into blocks with about ``block_bytes`` bytes in ``columns``."""
    for batch in batches:
        lengths = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in columns
        )
        block_ids = (np.cumsum(lengths) - lengths) // block_bytes
        starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)
        # Workers are reused across tasks, and NumPy cannot use memory held by Arrow's pool.
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and return the flattened words and each text's offset into them."""
    word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    words = word_lists.values
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    is_empty = pc.binary_length(words).to_numpy() == 0
    return words.filter(~is_empty), offsets - np.searchsorted(
        np.flatnonzero(is_empty), offsets
    )


def _whitespace_mask(utf8_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that encode whitespace. The last seven bytes must be ASCII."""
    is_space = (utf8_bytes - 0x09 < 5) | (utf8_bytes - 0x1C < 5)
    lead_offsets = np.flatnonzero((utf8_bytes == 0xC2) | (utf8_bytes - 0xE1 < 3))
    windows = sliding_uint64_view(utf8_bytes)[lead_offsets].view(np.int64)
    for size, code_points in _MULTIBYTE_WHITESPACE.items():
        encoded = [
            int.from_bytes(chr(code_point).encode(), "little")
            for code_point in code_points
        ]
        is_space[
            lead_offsets[np.isin(windows & (256**size - 1), encoded), None]
            + np.arange(size)
        ] = True
    return is_space


def locate_words(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Split texts like :func:`split_words`, but without copying individual words.

    Even rows of the ragged byte array are words, and odd rows are the whitespace after each word.
    The last word of each text is followed by at least eight bytes of whitespace.
    """
    empty, padding = (pa.scalar(" " * size, texts.type) for size in (0, 8))
    padded = Ragged.of_binary(
        pc.binary_join_element_wise(texts.fill_null(""), empty, padding)
    )
    boundaries = np.flatnonzero(
        np.diff(_whitespace_mask(padded.values), prepend=True, append=False)
    )
    offsets = np.searchsorted(boundaries, padded.offsets) // 2
    return Ragged(padded.values[boundaries[0] :], boundaries - boundaries[0]), offsets


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the dictionary of distinct words and each text as indices into that dictionary."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    return encoded.dictionary, Ragged(encoded.indices.to_numpy(), offsets)


def word_shingles(texts: pa.Array, width: int) -> Ragged:
    """Hash every window of ``width`` consecutive words, ignoring case."""
    words, offsets = split_words(pc.utf8_lower(texts))
    return hash_windows(Ragged(hash_strings(Ragged.of_binary(words)), offsets), width)


def character_shingles(texts: pa.Array, width: int) -> Ragged:
    """Hash every window of ``width`` consecutive code points, ignoring case."""
    lowercased = pc.utf8_lower(texts)
    utf32_bytes = (
        Ragged.of_binary(lowercased).values.tobytes().decode().encode("utf-32-le")
    )
    # Reserve zero for padding short texts.
    characters = np.frombuffer(utf32_bytes, "<u4") + 1
    return hash_windows(
        Ragged.of_sizes(characters, pc.utf8_length(lowercased).to_numpy()), width
    )
