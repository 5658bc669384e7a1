"""An interpolated modified Kneser-Ney model (Chen and Goodman, 1998) stored as a count table.

No n-grams are pruned. Only the discounts and the base distribution are copied to tasks. Unigrams
back off to the base distribution, which weights each word shape by its distinct word count with
add-one smoothing and assumes that every shape contains ``vocabulary_size + 1`` words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.alphabet import (
    END,
    SHAPE_COUNT,
    SHAPE_MASK,
    START,
    word_keys_and_symbols,
    word_keys,
    word_symbols,
)
from milepost.llm.count_table import Counts, CountTable, Keys
from milepost.llm.limits import LOOKUP_PASSES
from milepost.llm.ngram_counts import (
    Columns,
    NgramCountSpec,
    count_ngrams,
    ngram_keys_by_end_position,
)
from milepost.llm.ragged import Ragged
from milepost.llm.tables import text_or_empty
from milepost.llm.tallies import KeyedCounts, distinct
from milepost.llm.text import LARGE_BLOCK, split_batches
from milepost.settings import with_shuffle_cleanup
from milepost.workspace import materialize

# Fallback discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from how many n-grams occur 1 to 4 times."""
    count_of_counts = (n1, n2, n3, n4)
    if not all(count_of_counts):
        return _DEFAULT_DISCOUNTS
    base = n1 / (n1 + 2 * n2)
    estimates = tuple(
        n - (n + 1) * base * count_of_counts[n] / count_of_counts[n - 1]
        for n in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _DEFAULT_DISCOUNTS


def _to_context_counts(counts: Columns) -> Columns:
    """Return the columns to sum per context: the count, and indicators for counts of 1, 2 and 3+."""
    count = counts[0]
    return [count, count == 1, count == 2, count > 2]


@dataclass(frozen=True)
class _PerplexityScorer:
    """Computes the perplexity of texts from their n-gram counts.

    ``taken[n]`` holds the order-n discounts indexed by count, ``root`` the counts of the empty
    context, and ``guesses`` the base probability of a word of each shape.
    """

    taken: dict[int, np.ndarray]
    root: Columns
    guesses: np.ndarray
    outputs = "n_words long, perplexity double"

    @property
    def widths(self) -> dict[int, int]:
        return {n: 1 + len(self.root) * (n < len(self.taken)) for n in self.taken}

    def keys(self, texts: pa.Array) -> Keys:
        return ngram_keys_by_end_position(word_keys(texts), len(self.taken))[1]

    def read(self, texts: pa.Array) -> tuple[Ragged, Keys]:
        keys, symbols = word_keys_and_symbols(texts)
        return (
            symbols.framed([START], [END]),
            ngram_keys_by_end_position(keys, len(self.taken))[1],
        )

    def score(self, symbols: Ragged, counts: Counts) -> list[np.ndarray]:
        probs = self.guesses[symbols.values[1:] & SHAPE_MASK]
        context = self.root
        for n, discounts in self.taken.items():
            (total, *successor_counts), count = context, counts[n][0][1:]
            # An unseen context backs off entirely to the next lower order.
            backoff_mass = sum(map(np.multiply, discounts[1:], successor_counts)) + (
                total == 0
            )
            discounted_count = count - discounts.take(count, mode="clip")
            probs = (discounted_count + backoff_mass * probs) / np.maximum(total, 1)
            context = [column[:-1] for column in counts[n][1:]]
        neg_log_probs = np.append(0, -np.log(probs))
        neg_log_probs[symbols.offsets[:-1]] = 0
        num_predicted = symbols.sizes() - 1
        return [
            num_predicted - 1,
            np.exp(symbols.with_values(neg_log_probs).sums() / num_predicted),
        ]


@dataclass(frozen=True)
class LanguageModel:
    order: int
    vocabulary_size: int
    counts: CountTable
    scorer: _PerplexityScorer


def _count_of_counts(ngrams: KeyedCounts) -> np.ndarray:
    """Return the number of n-grams with a count of 1, 2, 3 and 4."""
    return np.bincount(np.minimum(ngrams.columns[0], 5), minlength=6)[1:5]


def _summarize_unigrams(words: KeyedCounts) -> np.ndarray:
    return np.concatenate(
        [_count_of_counts(words), np.sum(_to_context_counts(words.columns), axis=1)]
    )


def _iter_predicted_symbols(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in split_batches(batches, LARGE_BLOCK):
        symbols = np.append(word_symbols(block["text"]).values, END)
        yield pa.record_batch({"symbol": distinct(symbols)})


def _count_symbols_per_shape(texts: DataFrame) -> np.ndarray:
    """Count the distinct symbols of each shape, including the end-of-text symbol."""
    vocabulary = texts.mapInArrow(_iter_predicted_symbols, "symbol long").distinct()
    counts_df = vocabulary.groupBy(
        F.col("symbol").bitwiseAND(SHAPE_MASK).alias("shape")
    ).count()
    counts = dict(materialize(with_shuffle_cleanup(counts_df)).collect())
    return np.array([counts.get(shape, 0) for shape in range(SHAPE_MASK + 1)])


def train_language_model(docs: DataFrame, order: int = 3) -> LanguageModel:
    """Train a model on every word n-gram in the corpus. Duplicate rows are each counted."""
    if order < 2:
        raise ValueError("The order must be at least 2.")
    texts = docs.select(text_or_empty(), F.lit(0).alias("label"))
    shape_counts = _count_symbols_per_shape(texts)
    table = count_ngrams(texts, NgramCountSpec(order, word_keys, _to_context_counts))
    aggregators = {1: _summarize_unigrams} | dict.fromkeys(
        range(2, order + 1), _count_of_counts
    )
    totals = dict.fromkeys(aggregators, np.zeros(8)) | table.totals(aggregators)
    discounts = {
        n: np.array([0, *estimate_discounts(*stats[:4])]) for n, stats in totals.items()
    }
    root = totals[1][4:]
    vocab_size = shape_counts.sum()
    base_probs = (shape_counts + 1) / (vocab_size + SHAPE_COUNT) / (vocab_size + 1)
    return LanguageModel(
        order,
        int(vocab_size),
        table,
        _PerplexityScorer(discounts, list(root), base_probs),
    )


def compute_perplexities(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace the ``text`` of every row with its ``n_words`` and ``perplexity``.

    The end-of-text symbol is also scored, so perplexity is defined for null and empty texts.
    """
    num_passes = LOOKUP_PASSES.of(docs.sparkSession) * (model.order - 1)
    return model.counts.score(
        docs.withColumn("text", text_or_empty()), model.scorer, num_passes
    )
