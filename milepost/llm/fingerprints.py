"""Document fingerprints using improved consistent weighted sampling (Ioffe, ICDM 2010).

Each text is represented as a vector of term counts. Each sample selects a term and a quantized
level of its count. The probability that two texts select the same pair equals their generalized
Jaccard similarity: the sum of the element-wise minimum counts divided by the sum of the maximums.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.hashing import GOLDEN_GAMMA, hash_strings, mix
from milepost.llm.ragged import Ragged
from milepost.llm.tables import with_computed_columns
from milepost.llm.text import LARGE_BLOCK, dictionary_encode_words

_SAMPLE_BYTES = 4
_TERMS_PER_BATCH = 2**14


def _compute_sample_priorities(
    term_hashes: np.ndarray, log_weights: np.ndarray, sample_index: int
) -> np.ndarray:
    """Pack each term's priority (high 32 bits, minimum is selected) and sample hash (low 32)."""
    seeds = (
        np.array([[2 * sample_index + 1], [2 * sample_index + 2]], dtype=np.uint64)
        * GOLDEN_GAMMA
    )
    draws_a, draws_b = mix(term_hashes + seeds)

    def to_uniform(draws: np.ndarray, word_index: int) -> np.ndarray:
        return (draws.view("<u2")[word_index::4] + np.float32(0.5)) * np.float32(2**-16)

    # The sum of two exponential variables follows a Gamma(2, 1) distribution.
    spacing = -np.log(to_uniform(draws_a, 0) * to_uniform(draws_a, 1))
    scale = -np.log(to_uniform(draws_a, 2) * to_uniform(draws_a, 3))
    offset = to_uniform(draws_b, 3)
    level = np.floor(log_weights / spacing + offset)
    priority = scale * np.exp(spacing * (offset - level - 1))
    sample_hash = draws_b.astype(np.uint32) + level.astype(np.int32).view(np.uint32)
    # Positive floats sort in the same order as their bit patterns.
    return priority.view(np.uint32).astype(np.uint64) << 32 | sample_hash


def compute_weighted_samples(
    term_hashes: np.ndarray, weights: np.ndarray, vectors: Ragged, samples: int
) -> np.ndarray:
    """Return ``samples`` 32-bit weighted MinHash values per vector, or zeros for an empty vector.

    ``weights`` must be positive. Each vector holds indices into ``term_hashes`` and ``weights``,
    so a (term, weight) pair shared by many vectors is sampled only once.
    """
    log_weights = np.log(weights).astype(np.float32)
    nonempty = np.flatnonzero(vectors.sizes())
    signatures = np.zeros((len(vectors), samples), dtype="<u4")
    priorities = np.empty(len(term_hashes), dtype=np.uint64)
    for sample_index in range(samples):
        for start in range(0, len(term_hashes), _TERMS_PER_BATCH):
            batch = slice(start, start + _TERMS_PER_BATCH)
            priorities[batch] = _compute_sample_priorities(
                term_hashes[batch], log_weights[batch], sample_index
            )
        min_priorities = np.minimum.reduceat(
            priorities.take(vectors.values), vectors.offsets[nonempty]
        )
        signatures[nonempty, sample_index] = min_priorities & 0xFFFFFFFF
    return signatures


def _fingerprint_columns(*columns: pa.Array, samples: int) -> list[pa.Array]:
    texts = pa.concat_arrays(columns).fill_null("").dictionary_encode()
    vocabulary, word_ids = dictionary_encode_words(pc.utf8_lower(texts.dictionary))
    distinct_ids, counts = word_ids.counted()
    indices, weighted_terms = pd.factorize(counts << 32 | distinct_ids.values)
    term_hashes = hash_strings(Ragged.of_binary(vocabulary))[
        weighted_terms & 0xFFFFFFFF
    ]
    signatures = compute_weighted_samples(
        term_hashes, weighted_terms >> 32, distinct_ids.with_values(indices), samples
    )
    fingerprints = Ragged(
        signatures.ravel(), np.arange(len(signatures) + 1) * samples
    ).to_binary()
    return [
        fingerprints.take(rows)
        for rows in np.split(texts.indices.to_numpy(), len(columns))
    ]


def with_fingerprints(
    docs: DataFrame, columns: Mapping[str, str] | None = None, samples: int = 64
) -> DataFrame:
    """Add a binary ``fingerprint`` of ``text``, or one per ``{output name: text column}`` entry.

    Terms are lowercased, whitespace-separated words weighted by their counts. A fingerprint has
    four bytes per sample and depends only on the text, whatever its length, so duplicate rows get
    identical fingerprints. Null, empty or blank text yields all zeros. Existing columns with an
    output name are overwritten and all others pass through. Empty input produces empty output.
    """
    columns = columns or {"fingerprint": "text"}
    output_schema = ", ".join(f"`{name}` binary" for name in columns)
    compute = partial(_fingerprint_columns, samples=samples)
    block_bytes = LARGE_BLOCK * (len(columns) + 1) // 2
    return with_computed_columns(
        docs, list(columns.values()), compute, output_schema, block_bytes
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate text similarity as the fraction of matching samples in two fingerprints."""
    starts = F.sequence(F.lit(1), F.octet_length(left), F.lit(_SAMPLE_BYTES))
    width = F.lit(_SAMPLE_BYTES)
    matches = F.filter(
        starts, lambda start: left.substr(start, width) == right.substr(start, width)
    )
    return F.array_size(matches) / F.array_size(starts)
