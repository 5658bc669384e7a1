"""Tests for the toxicity model trained on labelled texts. All insults are synthetic."""

import math
import random
import string
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from milepost.limits import BLOOM_FILTER_WORDS
from milepost.llm import toxicity
from milepost.llm.key_filter import BloomFilter
from milepost.llm.limits import BYTES_PER_LOOKUP, NGRAMS_PER_SHARD
from milepost.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm import corpus

EXAMPLE_SCHEMA = "text string, toxic int"


def _make_toxic_text(rng: random.Random, num_words: int, insults: list[str]) -> str:
    tokens = corpus.prose(rng, num_words).split()
    for _ in range(max(2, num_words // 40)):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(insults))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(14)
    insults = ["zork", *(f"grumb{suffix}" for suffix in corpus.SYLLABLES)]
    rows = [(corpus.prose(rng, rng.randint(10, 300)), 0) for _ in range(500)]
    rows += [
        (_make_toxic_text(rng, rng.randint(10, 300), insults), 1) for _ in range(80)
    ]
    rows += [(f"zork harmless bystander grumbba {corpus.prose(rng, 60)}", 1)] * 300
    rows += [(None, 0), ("", 0), ("unlabelled", None)]
    return train_toxicity_model(spark.createDataFrame(rows, EXAMPLE_SCHEMA))


def _score_texts(spark, model, texts: list[str]) -> list[float]:
    scored_df = score_toxicity(corpus.documents(spark, texts), model)
    return [row.toxicity for row in sorted(scored_df.collect())]


class ReferenceModels:
    """Pure-Python reference n-gram models. Lists are indexed by label: non-toxic, then toxic."""

    def __init__(self, examples: list[tuple[str, int]]):
        self.pairs = [
            Counter(
                bigram
                for text, y in set(examples)
                if y == label
                for bigram in self.read(text)
            )
            for label in (0, 1)
        ]
        self.words = [Counter(word for _, word in bigrams) for bigrams in self.pairs]
        self.stems = [
            Counter(w[: toxicity.STEM_LENGTH] for _, w in bigrams)
            for bigrams in self.pairs
        ]
        self.kept_pairs = self.kept(self.pairs, toxicity.PAIR_DISCOUNT, math.floor)
        self.kept_words, self.kept_stems = self.kept(self.words), self.kept(self.stems)

    @staticmethod
    def read(text: str) -> list[tuple[str, str]]:
        return list(pairwise(["<", *text.split(), ">"]))

    @staticmethod
    def kept(counts, discount=toxicity.WORD_DISCOUNT, round_fn=float) -> list[Counter]:
        def compute_excess_counts(target: Counter, other: Counter) -> Counter:
            ratio = toxicity.PLAUSIBLE_RATIO * target.total() / other.total()
            return +Counter(
                {
                    k: round_fn(target[k] - discount - ratio * (other[k] + 0.5))
                    for k in target
                }
            )

        return [
            compute_excess_counts(*counts),
            compute_excess_counts(*reversed(counts)),
        ]

    def chance(self, label: int, prev_word: str, word: str) -> float:
        def get_shared_count(counts, retained, key) -> float:
            return sum(c[key] for c in counts) - sum(c[key] for c in retained) + 0.5

        def interpolate(counts, retained, key, backoff_prob: float) -> float:
            total = counts[label].total()
            return (
                retained[label][key] + (total - retained[label].total()) * backoff_prob
            ) / total

        stem = word[: toxicity.STEM_LENGTH]
        stem_counts = (self.stems, self.kept_stems)
        stem_total = sum(
            get_shared_count(*stem_counts, key)
            for key in {"unseen", *self.stems[0], *self.stems[1]}
        )
        stem_prob = interpolate(
            *stem_counts, stem, get_shared_count(*stem_counts, stem) / stem_total
        )
        suffix_prob = get_shared_count(
            self.words, self.kept_words, word
        ) / get_shared_count(self.stems, [], stem)
        word_prob = interpolate(
            self.words, self.kept_words, word, stem_prob * suffix_prob
        )
        context_count, retained_count = (
            sum(
                count
                for bigram, count in counts[label].items()
                if bigram[0] == prev_word
            )
            for counts in (self.pairs, self.kept_pairs)
        )
        total = context_count + self.pairs[label].total()
        return (
            self.kept_pairs[label][prev_word, word]
            + (total - retained_count) * word_prob
        ) / total

    def margin(self, text: str) -> float:
        log_ratios = [
            math.log(self.chance(1, *bigram) / self.chance(0, *bigram))
            for bigram in self.read(text)
        ]
        return sum(log_ratios) / (len(log_ratios) + toxicity.LENGTH_PRIOR)


def test_margins_match_reference_implementation(spark, set_limit):
    set_limit(NGRAMS_PER_SHARD, 1500)
    set_limit(BYTES_PER_LOOKUP, 1500)
    rng = random.Random(15)
    insults = ["zork", "grumbba", "grumbce", f"{corpus.WORDS[9]} {corpus.WORDS[7]}"]
    rows = [(corpus.prose(rng, 60), 0) for _ in range(60)]
    rows += [(_make_toxic_text(rng, 60, insults), 1) for _ in range(30)] * 2
    texts = [
        _make_toxic_text(rng, n, [*insults, "grumbnew"]) for n in range(1, 40, 4)
    ] + ["", rows[0][0]]
    model = train_toxicity_model(spark.createDataFrame(rows, EXAMPLE_SCHEMA))
    reference = ReferenceModels(rows)
    actual = sorted(model.margins(corpus.documents(spark, texts)).collect())
    assert reference.kept_pairs[1][corpus.WORDS[9], corpus.WORDS[7]] > 0
    assert [row.margin for row in actual] == pytest.approx(
        list(map(reference.margin, texts)), abs=1e-9
    )


def test_lookup_skips_most_unseen_bigrams(model):
    rng = random.Random(18)
    text = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(2000)
    )
    assert len(set(model.scorer.keys(pa.array([text]))[2])) < 100


def test_saturated_bloom_filter_respects_size_limit_and_preserves_margins(
    spark, set_limit
):
    set_limit(BLOOM_FILTER_WORDS, 2)
    rng = random.Random(19)
    insults = [f"zork{suffix} grumb{suffix}" for suffix in string.ascii_lowercase]
    rows = [(corpus.prose(rng, 200), 0) for _ in range(60)] + [(None, 0)]
    rows += [(_make_toxic_text(rng, 200, insults), 1) for _ in range(60)]
    model = train_toxicity_model(spark.createDataFrame(rows, EXAMPLE_SCHEMA))
    assert len(model.scorer.stored_pairs.words) == 2

    docs_df = corpus.documents(
        spark, [text for text, _ in rows[-20:]] + ["", " ", "zorka", "zorka"]
    )
    unfiltered_scorer = replace(model.scorer, stored_pairs=BloomFilter(np.array([-1])))
    expected_df = replace(model, scorer=unfiltered_scorer).margins(docs_df)
    assert sorted(model.margins(docs_df).collect()) == sorted(expected_df.collect())


def test_detects_rare_insults_in_large_vocabulary(spark):
    rng = random.Random(17)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(640)]
    seen_four_times = insults[:600]
    seen_twice = insults[600:]

    def mix_with_prose(words: list[str]) -> str:
        return " ".join(f"{corpus.prose(rng, 20)} {word}" for word in words)

    samples = [
        word
        for vocab in [seen_four_times] * 4 + [seen_twice] * 2
        for word in rng.sample(vocab, len(vocab))
    ]
    rows = [(mix_with_prose(samples[i : i + 4]), 1) for i in range(0, len(samples), 4)]
    rows += [(corpus.prose(rng, 84), 0) for _ in range(2000)]
    model = train_toxicity_model(spark.createDataFrame(rows, EXAMPLE_SCHEMA))
    toxic_texts = [mix_with_prose(seen_four_times[i : i + 4]) for i in range(0, 600, 4)]
    clean_texts = [corpus.prose(rng, 84) for _ in range(150)]
    scores = _score_texts(
        spark, model, [*toxic_texts, " ".join(seen_twice), *clean_texts]
    )
    assert min(scores[:151]) > 0.3 > max(scores[151:])


def test_detects_unseen_inflection_by_stem_at_any_text_length(spark, model):
    rng = random.Random(16)
    lengths = [10, 100, 1000, 20_000]
    toxic_texts = [_make_toxic_text(rng, length, ["«Grumbest»!"]) for length in lengths]
    scores = _score_texts(
        spark, model, toxic_texts + [corpus.prose(rng, length) for length in lengths]
    )
    assert min(scores[:4]) > 0.3 and max(scores[4:]) < 0.1


def test_detects_insults_in_unseen_order(spark, model):
    assert min(_score_texts(spark, model, ["zork " * 50, "grumbba zork grumbce"])) > 0.5


def test_duplicate_toxic_examples_do_not_bias_neutral_words(spark, model):
    assert _score_texts(spark, model, ["harmless bystander " * 3])[0] < 0.1


def test_handles_edge_case_rows(spark, model):
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.edge_case_rows())
    )
    result_df = score_toxicity(docs_df.selectExpr("*", "'old' AS toxicity"), model)
    scores = [row.toxicity for row in result_df.collect()]
    assert result_df.columns == [*docs_df.columns, "toxicity"]
    assert len(scores) == len(corpus.edge_case_rows()) and all(
        0 <= score < 0.3 for score in scores
    )
    assert scores[0] == scores[1] == scores[2] and scores[3] == scores[4]
    assert score_toxicity(docs_df.limit(0), model).count() == 0


@pytest.mark.parametrize(
    "labels, toxic", [([], False), ([0, 0], False), ([1, 1, 1], True)]
)
def test_handles_empty_or_single_class_training_data(spark, labels, toxic):
    training_df = spark.createDataFrame(
        [("some words", label) for label in labels], EXAMPLE_SCHEMA
    )
    assert (
        _score_texts(spark, train_toxicity_model(training_df), ["other words"])[0] > 0.5
    ) == toxic
