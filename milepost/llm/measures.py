"""Similarity measures for near-duplicate detection, with MinHash LSH candidate generation."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from milepost.llm.bag_minhash import bag_minhash
from milepost.llm.hashing import GOLDEN_GAMMA, mix
from milepost.llm.ragged import Ragged
from milepost.llm.set_minhash import set_minhash
from milepost.llm.text import character_shingles, word_shingles


@dataclass(frozen=True)
class SimilarityMeasure(ABC):
    """Jaccard similarity over shingles of ``width`` units. Texts match at ``threshold`` or above.

    Texts become candidates if their signatures agree on all ``band_size`` components of one of
    the ``bands``. A text shorter than ``width`` is a single shingle, and case is ignored.
    """

    width: int
    threshold: float
    bands: int
    band_size: int

    @abstractmethod
    def elements(self, texts: pa.Array) -> Ragged:
        """Return each text's sorted distinct hashes, used to compute exact Jaccard similarity."""

    @abstractmethod
    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Return a MinHash signature of ``bands * band_size`` components for each text."""

    def band_keys(self, texts: pa.Array) -> np.ndarray:
        """Return one hash per LSH band for each text."""
        banded = self.signatures(texts).reshape(len(texts), self.bands, self.band_size)
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for i in range(self.band_size):
            keys = keys * GOLDEN_GAMMA + banded[:, :, i]
        return mix(keys)

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity become a candidate pair."""
        return 1 - (1 - similarity**self.band_size) ** self.bands


@dataclass(frozen=True)
class WordBags(SimilarityMeasure):
    """Weighted Jaccard similarity of word shingle multisets. Recall is 99.995% at similarity 0.8."""

    width: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_size: int = 5

    def elements(self, texts: pa.Array) -> Ragged:
        # Numbering the occurrences of each shingle reduces multiset overlap to set overlap.
        shingles = word_shingles(texts, self.width)
        distinct, counts = shingles.counted()
        occurrences = Ragged.of_sizes(np.repeat(distinct.values, counts), counts)
        return shingles.with_values(
            occurrences.values + occurrences.positions().view(np.uint64)
        )

    def signatures(self, texts: pa.Array) -> np.ndarray:
        distinct, counts = word_shingles(texts, self.width).counted()
        return bag_minhash(distinct, counts, self.bands * self.band_size)


@dataclass(frozen=True)
class CharacterSets(SimilarityMeasure):
    """Jaccard similarity of character shingle sets. Recall is 99.7% at 0.8 and 99.99% at 0.85."""

    width: int = 7
    threshold: float = 0.8
    bands: int = 20
    band_size: int = 6

    def elements(self, texts: pa.Array) -> Ragged:
        return character_shingles(texts, self.width).counted()[0]

    def signatures(self, texts: pa.Array) -> np.ndarray:
        return set_minhash(
            character_shingles(texts, self.width), self.bands * self.band_size
        )
