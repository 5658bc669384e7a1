"""A Bloom filter over a count table's keys, used to skip lookups of missing keys."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.limits import BLOOM_FILTER_WORDS
from milepost.llm import tallies

# Each key sets four bits in one 64-bit word. With this many keys per word, the false positive rate
# is about 1 in 200.
_BITS_PER_KEY, _KEYS_PER_WORD = 4, 4


def _get_bit_positions(
    keys: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bit mask. Keys are already uniformly distributed."""
    masks = np.zeros_like(keys)
    for i in range(_BITS_PER_KEY):
        masks |= 1 << (keys >> 6 * i & 63)
    return (keys >> 6 * _BITS_PER_KEY) % num_words, masks


@dataclass(frozen=True)
class BloomFilter:
    """A filter capped at ``BLOOM_FILTER_WORDS`` words. Excess keys only add false positives."""

    words: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        word_indices, masks = _get_bit_positions(keys, len(self.words))
        return self.words[word_indices] & masks == masks


def build_bloom_filter(count_chunks: DataFrame) -> BloomFilter:
    """Build a Bloom filter containing every key in the stored count chunks."""
    num_keys = count_chunks.agg(F.sum("size")).first()[0] or 1
    num_words = min(
        math.ceil(num_keys / _KEYS_PER_WORD),
        BLOOM_FILTER_WORDS.of(count_chunks.sparkSession),
    )

    def iter_bit_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind in tallies.distinct_kinds(batch):
                for keys, _ in tallies.opened(batch, kind):
                    yield pa.record_batch(
                        list(_get_bit_positions(keys, num_words)), ["word", "bits"]
                    )

    bit_positions = count_chunks.mapInArrow(iter_bit_positions, "word long, bits long")
    word_masks = (
        bit_positions.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros(num_words, dtype=np.int64)
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return BloomFilter(words)
