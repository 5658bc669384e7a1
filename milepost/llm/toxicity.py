"""Score toxicity by comparing Kneser-Ney language models of toxic and non-toxic text.

Each class backs off from bigrams to word continuation counts, then to stem counts, and finally to
counts shared by both classes. Counts for all n-grams are stored in one sharded table, with no
minimum frequency.

Independently smoothed models would differ mostly in sampling noise and language mix. Each count is
therefore discounted by a constant plus the amount that is plausible given the other class, and the
discounted mass goes to the shared counts. An n-gram common to both classes is then equally likely
under both models, and a rare one favors a class only as far as its counts support.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.count_table import Counts, CountTable, Keys
from milepost.llm.hashing import GOLDEN_GAMMA, hash_strings, mix
from milepost.llm.key_filter import BloomFilter, build_bloom_filter
from milepost.llm.limits import LOOKUP_PASSES
from milepost.llm.ngram_counts import (
    FAMILY,
    Columns,
    NgramCountSpec,
    count_ngrams,
    ngram_keys_by_end_position,
)
from milepost.llm.ragged import Ragged
from milepost.llm.tables import document_key, text_or_empty, with_derived_columns
from milepost.llm.tallies import KeyedCounts
from milepost.llm.text import LARGE_BLOCK, split_batches, dictionary_encode_words
from milepost.operators.bloom import bloom_join
from milepost.settings import with_shuffle_cleanup
from milepost.workspace import IterationCheckpoint

STEM_LENGTH = 5
_STEM_MASK = 2**32 - 1

# Absolute discounts. There are so many bigrams that a good number repeat by chance.
WORD_DISCOUNT, PAIR_DISCOUNT = 0.75, 1.5

# An n-gram can be this many times as frequent in one class and still be treated as shared.
PLAUSIBLE_RATIO = 4

# Additive smoothing to avoid zero probabilities.
PSEUDO_COUNT = 0.5

# Added to the word count for length normalization, so one word cannot dominate a short text.
LENGTH_PRIOR = 100

# Few bigram counts survive discounting. Bigrams known to have no count share this lookup key.
_UNSEEN_BIGRAM = 0

# Bin width of the margin histogram used to calibrate the score.
_MARGIN_STEP = 0.001


def _hash_tokens(texts: pa.Array) -> Ragged:
    """Hash each lowercased alphanumeric token, storing its stem's hash in the low bits."""
    raw_tokens, raw_token_ids = dictionary_encode_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(raw_tokens), r"[^\pL\pM\pN]+", " "
    )
    words, word_ids = dictionary_encode_words(normalized)
    word_hashes, stem_hashes = (
        (mix(hash_strings(Ragged.of_binary(strings))) >> 1).view(np.int64)
        for strings in (words, pc.utf8_slice_codeunits(words, 0, STEM_LENGTH))
    )
    encoded = word_ids.spell(raw_token_ids)
    return encoded.with_values(
        (word_hashes & ~_STEM_MASK | stem_hashes & _STEM_MASK)[encoded.values]
    )


def _stem_keys(symbols: np.ndarray) -> np.ndarray:
    return (mix((symbols & _STEM_MASK).view(np.uint64) + GOLDEN_GAMMA) >> 1).view(
        np.int64
    )


def _discount_counts(
    counts: Columns, sizes: np.ndarray, discount: float = WORD_DISCOUNT
) -> np.ndarray:
    """Return the discounted non-toxic and toxic counts. ``sizes`` holds the class totals."""
    counts = np.array(counts[:2], dtype=float)
    sizes = np.maximum(sizes, 1)[:, None]
    plausible_counts = (counts[::-1] + PSEUDO_COUNT) * (
        PLAUSIBLE_RATIO * sizes / sizes[::-1]
    )
    return np.maximum(counts - discount - plausible_counts, 0)


def _discount_bigram_counts(counts: Columns, sizes: np.ndarray) -> Columns:
    return list(_discount_counts(counts, sizes, PAIR_DISCOUNT).astype(np.int64))


def _continuation_counts(counts: Columns, sizes: np.ndarray) -> Columns:
    return [*counts, *_discount_bigram_counts(counts, sizes)]


@dataclass(frozen=True)
class _MarginScorer:
    """Computes a text's per-word log-likelihood ratio of toxic to non-toxic.

    Each array has one value per class: total bigrams, distinct bigrams, and discounted continuation
    totals for words and stems. ``stored_pairs`` is a Bloom filter of all bigrams that have a count.
    """

    pairs: np.ndarray
    continuations: np.ndarray
    kept_words: np.ndarray
    kept_stems: np.ndarray
    stems: float
    stored_pairs: BloomFilter
    widths = {FAMILY: 2, 1: 6, 2: 2}
    outputs = "margin double"

    def keys(self, texts: pa.Array) -> Keys:
        return self.read(texts)[1]

    def read(self, texts: pa.Array) -> tuple[Ragged, Keys]:
        symbols, keys = ngram_keys_by_end_position(_hash_tokens(texts), 2)
        keys[2] = np.where(self.stored_pairs.may_hold(keys[2]), keys[2], _UNSEEN_BIGRAM)
        return symbols, {FAMILY: _stem_keys(symbols.values), **keys}

    def _word_chances(self, stem_counts: Columns, word_counts: Columns) -> np.ndarray:
        sizes = np.maximum(self.continuations, 1)[:, None]
        discounted_stem = _discount_counts(stem_counts, self.continuations)
        discounted_word = _discount_counts(word_counts, self.continuations)
        shared_total = (self.continuations - self.kept_stems).sum() + PSEUDO_COUNT * (
            self.stems + 1
        )
        stem_total = stem_counts[0] + stem_counts[1] + PSEUDO_COUNT
        shared_stem_prob = (stem_total - discounted_stem.sum(axis=0)) / shared_total
        shared_suffix_prob = (
            word_counts[0] + word_counts[1] + PSEUDO_COUNT - discounted_word.sum(axis=0)
        ) / stem_total
        stem_prob = (
            discounted_stem + (sizes - self.kept_stems[:, None]) * shared_stem_prob
        ) / sizes
        return (
            discounted_word
            + (sizes - self.kept_words[:, None]) * stem_prob * shared_suffix_prob
        ) / sizes

    def score(self, symbols: Ragged, counts: Counts) -> list[np.ndarray]:
        word_prob = self._word_chances(counts[FAMILY], counts[1])[:, 1:]
        context_counts, discounted_counts = np.split(np.array(counts[1][2:])[:, :-1], 2)
        # Class size is the strength parameter (Teh, 2006), so a bigram weighs no more than a word.
        total = context_counts + np.maximum(self.pairs, 1)[:, None]
        nontoxic_prob, toxic_prob = (
            np.array(counts[2])[:, 1:] + (total - discounted_counts) * word_prob
        ) / total
        log_ratios = np.append(0, np.log(toxic_prob / nontoxic_prob))
        log_ratios[symbols.offsets[:-1]] = 0
        return [
            symbols.with_values(log_ratios).sums()
            / (symbols.sizes() - 1 + LENGTH_PRIOR)
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """N-gram counts for both classes. ``slope`` and ``intercept`` convert a margin to log-odds."""

    counts: CountTable
    scorer: _MarginScorer
    slope: float = 0.0
    intercept: float = 0.0

    def margins(self, rows: DataFrame) -> DataFrame:
        """Replace each row's ``text`` with its ``margin``."""
        return self.counts.score(rows, self.scorer, LOOKUP_PASSES.of(rows.sparkSession))


def _count_bigrams_per_class(examples: DataFrame) -> np.ndarray:
    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, LARGE_BLOCK):
            num_bigrams = _hash_tokens(block["text"]).sizes() + 1
            yield pa.record_batch({"label": block["label"], "pairs": num_bigrams})

    totals_df = (
        examples.mapInArrow(count_bigrams, "label int, pairs long")
        .groupBy("label")
        .sum("pairs")
    )
    totals = dict(totals_df.collect())
    return np.array([totals.get(0, 0), totals.get(1, 0)])


def _fit_bigram_model(examples: DataFrame) -> ToxicityModel:
    bigram_totals = _count_bigrams_per_class(examples)
    context_fn = partial(_continuation_counts, sizes=bigram_totals)
    discount_fn = partial(_discount_bigram_counts, sizes=bigram_totals)
    table = count_ngrams(
        examples,
        NgramCountSpec(2, _hash_tokens, context_fn, discount_fn, 2, _stem_keys),
    )

    def summarize_stems(stem_counts: KeyedCounts) -> np.ndarray:
        return np.append(np.sum(stem_counts.columns, axis=1), len(stem_counts.keys))

    continuations, [num_stems] = np.split(
        table.totals({FAMILY: summarize_stems}).get(FAMILY, np.zeros(3)), [2]
    )
    aggregators = dict.fromkeys(
        (1, FAMILY),
        lambda counts: _discount_counts(counts.columns, continuations).sum(axis=1),
    )
    discounted = dict.fromkeys(aggregators, np.zeros(2)) | table.totals(aggregators)
    bigram_filter = build_bloom_filter(table.parcels(2))
    scorer = _MarginScorer(
        bigram_totals,
        continuations,
        discounted[1],
        discounted[FAMILY],
        num_stems,
        bigram_filter,
    )
    return ToxicityModel(table, scorer)


def _fit_logistic(
    margins: np.ndarray, is_toxic: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit the slope and intercept with Platt scaling. Its smoothed targets keep both finite."""
    positives = counts[is_toxic].sum()
    negatives = counts[~is_toxic].sum()
    if not positives:
        return np.array([0.0, -np.inf])
    targets = np.where(is_toxic, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    features = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(coefs: np.ndarray) -> float:
        log_odds = features @ coefs
        return counts @ (np.logaddexp(0, log_odds) - targets * log_odds)

    coefs = np.zeros(2)
    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -features @ coefs))
        hessian = features.T * (counts * probs * (1 - probs)) @ features
        newton_step = (
            np.linalg.pinv(hessian) @ features.T @ (counts * (targets - probs))
        )
        coefs = min(
            (coefs + newton_step / 2**halvings for halvings in range(10)), key=log_loss
        )
    return coefs


def train_toxicity_model(examples: DataFrame) -> ToxicityModel:
    """Train a model on ``text, toxic`` rows labeled 0 or 1, skipping null labels.

    Texts are not truncated, and nulls are treated as empty. Rows are deduplicated by text and
    label, so a text with both labels counts once per class. With no toxic examples, every text
    scores 0. With only toxic examples, every text scores high.
    """
    label = F.col("toxic").cast("boolean").cast("int").alias("label")
    checkpoint = IterationCheckpoint()
    training_df = examples.select(text_or_empty(), label).dropna().distinct()
    training_df = checkpoint.replace(with_shuffle_cleanup(training_df))
    model = _fit_bigram_model(training_df)
    binned_margin = F.rint(F.col("margin") / _MARGIN_STEP) * _MARGIN_STEP
    histogram = (
        checkpoint.replace(model.margins(training_df))
        .groupBy(binned_margin.alias("margin"), (F.col("label") == 1).alias("toxic"))
        .count()
        .toArrow()
        .sort_by([("margin", "ascending"), ("toxic", "ascending")])
    )
    coefs = _fit_logistic(*[column.to_numpy() for column in histogram.columns])
    return ToxicityModel(model.counts, model.scorer, *coefs.tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the estimated probability (0 to 1) that ``text`` as a whole is toxic.

    The score depends only on the full text, so identical texts score the same. Null text is scored
    as empty. Duplicate rows and other columns are preserved, except that an existing ``toxicity``
    column is replaced. Empty input produces empty output.
    """
    log_odds = model.slope * F.col("margin") + model.intercept
    join_key = document_key().alias("key")
    margins = model.margins(docs.select(join_key, text_or_empty()))
    scores = margins.select("key", (1 / (1 + F.exp(-log_odds))).alias("toxicity"))
    return with_derived_columns(
        docs, [join_key], lambda rows: bloom_join(rows, scores, "key"), ["toxicity"]
    )
