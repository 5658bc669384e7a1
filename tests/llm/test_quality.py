"""Tests that the sharded model matches reference Kneser-Ney and the filter rejects junk text."""

import math
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from milepost.llm import alphabet
from milepost.llm.alphabet import END, SHAPE_COUNT, SHAPE_MASK, word_symbols
from milepost.llm.count_table import estimate_text_bytes
from milepost.llm.language_model import (
    estimate_discounts,
    compute_perplexities,
    train_language_model,
)
from milepost.llm.limits import (
    BYTES_PER_LOOKUP,
    COUNTING_PASSES,
    LOOKUP_PASSES,
    NGRAMS_PER_SHARD,
    PARCELS_PER_TASK,
)
from milepost.llm.quality import QualityConfig, evaluate_quality, filter_by_quality
from milepost.llm.text import split_words
from tests.llm import corpus


class ReferenceKneserNey:
    def __init__(self, texts: list[list[int]], order: int):
        self.order = order
        self.shapes = Counter(symbol & SHAPE_MASK for symbol in {END}.union(*texts))
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.followers, self.taken = defaultdict(dict), {}
        for length in range(order, 0, -1):
            histogram = Counter(counts.values())
            self.taken[length] = (
                0,
                *estimate_discounts(
                    histogram[1], histogram[2], histogram[3], histogram[4]
                ),
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: list[int]) -> list[tuple]:
        padded = ["start"] * (self.order - 1) + text + [END]
        return [tuple(padded[i : i + self.order]) for i in range(len(text) + 1)]

    def guess(self, symbol: int) -> float:
        vocab_size = self.shapes.total()
        return (
            (self.shapes[symbol & SHAPE_MASK] + 1)
            / (vocab_size + SHAPE_COUNT)
            / (vocab_size + 1)
        )

    def probability(self, ngram: tuple) -> float:
        backoff_prob = (
            self.probability(ngram[1:]) if ngram[1:] else self.guess(ngram[0])
        )
        counts = self.followers.get(ngram[:-1])
        if not counts:
            return backoff_prob
        discounts = self.taken[len(ngram)]
        count = counts.get(ngram[-1], 0)
        total_discount = sum(discounts[min(n, 3)] for n in counts.values())
        return (count - discounts[min(count, 3)] + total_discount * backoff_prob) / sum(
            counts.values()
        )

    def perplexity(self, text: list[int]) -> float:
        log_probs = [math.log(self.probability(ngram)) for ngram in self.grams(text)]
        return math.exp(-sum(log_probs) / len(log_probs))


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts(3, 0, 0, 0)
        == estimate_discounts(10, 1, 50, 1)
        == (0.5, 1.0, 1.5)
    )


@pytest.mark.parametrize(
    "order, parcels, block_bytes",
    [
        (2, 1024, 200),
        (3, 1024, 200),
        (4, 1024, 200),
        pytest.param(2, 3, 10, id="relays and lanes"),
    ],
)
def test_perplexity_matches_reference_model(
    spark, set_limit, order, parcels, block_bytes
):
    set_limit(NGRAMS_PER_SHARD, 1500)
    set_limit(PARCELS_PER_TASK, parcels)
    set_limit(BYTES_PER_LOOKUP, block_bytes)
    set_limit(LOOKUP_PASSES, 1)
    set_limit(COUNTING_PASSES, 1)
    rng = random.Random(12)
    train_texts = [corpus.prose(rng, rng.randint(0, 150)) for _ in range(100)]
    texts = [corpus.prose(rng, n) for n in range(0, 60, 3)] + [
        train_texts[0],
        "NEW!! a a a a | 12",
    ]
    model = train_language_model(corpus.documents(spark, train_texts), order)

    def to_symbols(raw_texts: list[str]) -> list[list[int]]:
        return [row.tolist() for row in word_symbols(pa.array(raw_texts))]

    reference = ReferenceKneserNey(to_symbols(train_texts), order)
    actual = sorted(
        compute_perplexities(corpus.documents(spark, texts), model).collect()
    )
    assert [row.n_words for row in actual] == [len(text.split()) for text in texts]
    expected = [reference.perplexity(text) for text in to_symbols(texts)]
    assert [row.perplexity for row in actual] == pytest.approx(expected, rel=1e-9)


def _random_strings(rng: random.Random, count: int) -> list[str]:
    # Synthetic gibberish with the same word shape as ordinary words.
    return ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(count)]


def test_counts_each_word_separately_in_large_vocabulary(spark):
    words = _random_strings(random.Random(19), 40_000)
    model = train_language_model(corpus.documents(spark, [" ".join(words)]))
    assert model.vocabulary_size == len(set(words)) + 1
    unseen = _random_strings(random.Random(18), 1)
    scored = sorted(
        compute_perplexities(corpus.documents(spark, unseen + words), model).collect()
    )
    assert all(row.perplexity != scored[0].perplexity for row in scored[1:])


def test_word_shapes_are_computed_once_each_for_training_and_scoring(
    spark, set_limit, monkeypatch
):
    set_limit(BYTES_PER_LOOKUP, 200)
    set_limit(LOOKUP_PASSES, 1)
    shapes_computed = spark.sparkContext.accumulator(0)
    original_shapes = alphabet._shapes

    def shapes_spy(words: pa.Array) -> np.ndarray:
        shapes_computed.add(len(words))
        return original_shapes(words)

    monkeypatch.setattr(alphabet, "_shapes", shapes_spy)
    words = _random_strings(random.Random(25), 2000)
    docs = corpus.documents(spark, [" ".join(words[n::40]) for n in range(40)])
    model = train_language_model(docs, order=2)
    assert shapes_computed.value == len(words)
    assert compute_perplexities(docs, model).count() == 40
    assert shapes_computed.value == 2 * len(words)


def test_multi_pass_lookup_shares_scans_and_matches_single_pass(spark, set_limit):
    rng = random.Random(26)
    rows_read = spark.sparkContext.accumulator(0)
    docs = corpus.documents(spark, [corpus.prose(rng, 100) for _ in range(60)])
    model = train_language_model(docs, order=2)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = docs.mapInArrow(count_rows, docs.schema).selectExpr(
        "struct(doc_id, 1 AS n) AS key", "text"
    )
    expected = sorted(compute_perplexities(df, model).collect())
    single_pass_reads = rows_read.value
    set_limit(
        BYTES_PER_LOOKUP,
        estimate_text_bytes(docs) // 8 // spark.sparkContext.defaultParallelism,
    )
    set_limit(LOOKUP_PASSES, 8)
    rows_read.value = 0
    assert sorted(compute_perplexities(df, model).collect()) == expected
    assert rows_read.value == single_pass_reads + 3 * len(expected)


def test_splits_words_exactly_on_unicode_whitespace():
    characters = [
        chr(codepoint)
        for codepoint in range(0x110000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    texts = pa.array([f"{character}a{character}b" for character in characters])
    assert np.array_equal(alphabet.word_keys(texts).offsets, split_words(texts)[1])
    keys = alphabet.word_keys(pa.array(characters)).values.tolist()
    assert len({*keys, *alphabet._SPECIAL.tolist()}) == len(keys) + len(
        alphabet._SPECIAL
    )


def test_word_key_depends_on_every_byte_and_ignores_context():
    words = {
        "a" * n + char + "a" * m
        for n in range(27)
        for m in range(27)
        for char in "ab\0é"
    }
    words = sorted(words)
    standalone_keys = alphabet.word_keys(pa.array(words)).values.tolist()
    assert len(set(standalone_keys)) == len(words)
    joined_words = pa.array(["left out", "\u3000\n".join(words)], pa.large_string())[1:]
    assert alphabet.word_keys(joined_words).values.tolist() == standalone_keys


def test_keys_and_symbols_count_repeats_within_each_text():
    texts = pa.array(["a " * 11 + "b b a", "", None, " \n", "a a b"])
    expected = [0, 1, 2, 3, 4, 5, 6, 7, 8, 8, 8, 11, 1, 0, 0, 1, 11]
    for actual in (alphabet.word_keys(texts), *alphabet.word_keys_and_symbols(texts)):
        values = actual.values.tolist()
        assert actual.sizes().tolist() == [14, 0, 0, 0, 3]
        assert [values.index(value) for value in values] == expected
    assert word_symbols(texts[1:4]).sizes().tolist() == [0, 0, 0]
    assert len(word_symbols(texts[:0])) == 0


def test_rejects_random_lowercase_strings(spark):
    rng = random.Random(20)
    texts = [corpus.prose(rng, 200) for _ in range(101)] + [
        " ".join(_random_strings(rng, 500))
    ]
    docs = corpus.documents(spark, texts).selectExpr("*", "'en' AS lang")
    verdicts = evaluate_quality(docs, docs.where("doc_id < 100")).where("doc_id >= 100")
    assert [row.keep for row in sorted(verdicts.collect())] == [True, False]


def test_each_language_has_its_own_threshold(spark):
    rng = random.Random(13)
    rows = [(n, "tick tock " * 30, "clock") for n in range(5)]
    rows += [(n, "tick tock " * n, "clock") for n in range(40, 90)]
    rows += [(n, corpus.prose(rng, 100), "prose") for n in range(100, 200)]
    text = corpus.prose(rng, 100)
    rows += [(1000, text, "clock"), (1001, text, "prose"), (1002, text, "untrusted")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    verdicts = evaluate_quality(docs, docs.where("doc_id < 1000")).where(
        "doc_id >= 1000"
    )
    assert [row.keep for row in sorted(verdicts.collect())] == [False, True, True]


def test_thresholds_are_quantiles_of_held_out_trusted_perplexities(spark):
    rng = random.Random(24)
    config = QualityConfig(quantile=0.8, headroom=1.1)
    rows = [(n, corpus.prose(rng, 20 + n % 2 * 60), "ab"[n % 2]) for n in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = docs.where("doc_id < 250")
    held_out_ids = {
        row.doc_id for row in trusted.where("xxhash64(text) % 4 = 0").collect()
    }
    verdicts = evaluate_quality(docs, trusted, config).collect()
    for row in verdicts:
        perplexities = [
            v.perplexity
            for v in verdicts
            if v.doc_id in held_out_ids and v.lang == row.lang
        ]
        log_quantile = np.quantile(
            np.ceil(np.log(perplexities) * 100) / 100, config.quantile
        )
        assert row.threshold == pytest.approx(config.headroom * math.exp(log_quantile))
        assert row.keep == (row.perplexity <= row.threshold)


def test_language_without_trusted_texts_falls_back_to_other_languages(spark):
    rng = random.Random(21)
    rows = [(n, corpus.prose(rng, 100), "en") for n in range(100)]
    # Synthetic all-caps spam serves as the low-quality example.
    prose = corpus.prose(rng, 100)
    spam = "BUY!! NOW!! " * 50
    rows += [
        (100, prose, "new"),
        (101, spam, "new"),
        (102, prose, None),
        (103, spam, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    verdicts = evaluate_quality(docs, docs.where("doc_id < 100")).where("doc_id >= 100")
    assert [row.keep for row in sorted(verdicts.collect())] == [
        True,
        False,
        True,
        False,
    ]


def test_keeps_all_non_blank_rows_when_trusted_set_is_empty(spark):
    rows = corpus.edge_case_rows()
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    docs = docs.selectExpr("*", "if(doc_id = 5, 'en', NULL) AS lang")
    filtered_df = filter_by_quality(docs, docs.limit(0))
    assert filtered_df.columns == docs.columns
    expected = [row for row in rows if (row[1] or "").strip()]
    assert Counter((row.doc_id, row.text) for row in filtered_df.collect()) == Counter(
        expected
    )


def test_edge_case_rows_are_scored_independently_and_threshold_is_inclusive(spark):
    rng = random.Random(22)
    # Synthetic spam that shares its doc_id with two high-quality documents.
    edge_cases = [*corpus.edge_case_rows(), (5, "BUY!! NOW!! " * 20)]
    rows = edge_cases + [(n, corpus.prose(rng, 30)) for n in range(100, 400)]
    docs = corpus.documents(spark, rows).selectExpr("*", "'en' AS lang")
    trusted = docs.where("doc_id BETWEEN 100 AND 399")
    verdicts = evaluate_quality(docs, trusted).collect()
    assert len(verdicts) == len(rows)
    actual = Counter(
        (v.doc_id, v.n_words, v.keep) for v in verdicts if 0 <= (v.doc_id or 0) < 7
    )
    blank_rows = [(n, 0, False) for n in (1, 2, 3, None)]
    prose_rows = [(n, 30, True) for n in (4, 4, 5, 5, None)]
    assert actual == Counter(
        [*blank_rows, *prose_rows, (5, 40, False), (6, 120_000, True)]
    )

    [spam] = [v for v in verdicts if v.n_words == 40]
    boundary_config = QualityConfig(
        headroom=spam.perplexity / (spam.threshold / QualityConfig.headroom)
    )
    [rescored] = (
        evaluate_quality(docs, trusted, boundary_config).where("n_words = 40").collect()
    )
    assert rescored.threshold == pytest.approx(rescored.perplexity, rel=1e-12)
    assert rescored.keep == (rescored.perplexity <= rescored.threshold)


def test_handles_empty_input(spark):
    docs = corpus.documents(spark, []).selectExpr("*", "'en' AS lang")
    assert evaluate_quality(docs, docs).count() == 0
