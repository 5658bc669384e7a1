"""Tests that signature and fingerprint collision rates match the similarity they estimate."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from milepost.llm.bag_minhash import bag_minhash
from milepost.llm.fingerprints import (
    fingerprint_similarity,
    compute_weighted_samples,
    with_fingerprints,
)
from milepost.llm.measures import CharacterSets, WordBags
from milepost.llm.ragged import Ragged
from milepost.llm.set_minhash import set_minhash
from tests.llm import corpus

WEIGHTS = [
    ([1], [2]),
    ([3], [4]),
    ([5, 1, 1], [7, 1, 0]),
    ([1000, 3, 0], [600, 40, 9]),
    ([1] * 400 + [0] * 50, [0] * 50 + [1] * 400),
]


def _make_trials(weights_a: list[int], weights_b: list[int], num_trials: int = 300):
    """Yield ``(rows, weights)`` for each weight vector, with new random elements per trial."""
    elements = np.random.default_rng(1).integers(
        0, 2**64, (num_trials, len(weights_a)), dtype=np.uint64
    )
    for weights in map(np.array, (weights_a, weights_b)):
        present = weights > 0
        rows = Ragged.of_sizes(
            elements[:, present].ravel(), np.full(num_trials, present.sum())
        )
        yield rows, np.tile(weights[present], num_trials)


def _weighted_jaccard(weights_a: list[int], weights_b: list[int]) -> float:
    return (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )


@pytest.mark.parametrize("one, other", WEIGHTS)
def test_bag_minhash_is_unbiased_with_independent_components(one, other):
    a, b = (
        bag_minhash(rows, weights, 125) for rows, weights in _make_trials(one, other)
    )
    estimates = (a == b).mean(axis=1)
    expected = _weighted_jaccard(one, other)
    assert estimates.mean() == pytest.approx(expected, abs=0.01)
    assert estimates.var() == pytest.approx(expected * (1 - expected) / 125, rel=0.3)


@pytest.mark.parametrize("one, other", WEIGHTS)
def test_weighted_sample_collision_rate_matches_weighted_jaccard(one, other):
    a, b = (
        compute_weighted_samples(
            rows.values, weights, rows.with_values(np.arange(len(weights))), 128
        )
        for rows, weights in _make_trials(one, other)
    )
    assert (a == b).mean() == pytest.approx(_weighted_jaccard(one, other), abs=0.01)


@pytest.mark.parametrize("size", [10, 50, 1000])
def test_set_minhash_is_unbiased_for_sets_of_any_size(size):
    weights = [1] * (size - size // 10) + [0] * (size // 10)
    a, b = (set_minhash(rows, 120) for rows, _ in _make_trials(weights, weights[::-1]))
    assert (a == b).mean() == pytest.approx(0.8, abs=0.01)


@pytest.mark.parametrize(
    "measure, shingles, words, changes",
    [
        (WordBags(), corpus.word_bag, 96, 2),
        (CharacterSets(), corpus.character_set, 16, 1),
    ],
)
def test_lsh_bands_find_pairs_just_above_threshold(measure, shingles, words, changes):
    rng = random.Random(2)
    texts = [corpus.prose(rng, words) for _ in range(1500)]
    pairs = [(text, corpus.mutate_text(rng, text, changes)) for text in texts]
    pairs = [
        pair for pair in pairs if 0.8 <= corpus.jaccard(*map(shingles, pair)) < 0.83
    ]
    a, b = (measure.band_keys(pa.array(side)) for side in zip(*pairs))
    assert len(pairs) > 300
    assert (a == b).any(axis=1).mean() >= measure.recall(0.8) - 0.005 > 0.99


@pytest.mark.parametrize("measure", [WordBags(), CharacterSets()])
def test_signature_is_independent_of_other_texts_in_batch(measure):
    texts = [text or "" for _, text in corpus.edge_case_rows()] + ["ha ha " * 500]
    unbatched = np.concatenate([measure.signatures(pa.array([text])) for text in texts])
    assert (measure.signatures(pa.array(texts)) == unbatched).all()
    assert measure.band_keys(pa.array([], pa.string())).shape == (0, measure.bands)


def test_fingerprint_similarity_approximates_weighted_jaccard(spark):
    rng = random.Random(3)
    texts = [corpus.prose(rng, 200) for _ in range(21)]
    pairs = [
        (text, corpus.mutate_text(rng, text, 10 * n).upper())
        for n, text in enumerate(texts)
    ]
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    fingerprints_df = with_fingerprints(
        pairs_df, {"a": "one", "b": "other"}, samples=512
    )
    similarity_df = fingerprints_df.select(
        "one", "other", fingerprint_similarity(F.col("a"), F.col("b"))
    )
    for text_a, text_b, actual in similarity_df.collect():
        expected = corpus.jaccard(
            Counter(text_a.split()), Counter(text_b.lower().split())
        )
        assert actual == pytest.approx(expected, abs=0.08)


def test_fingerprints_handle_edge_case_rows(spark):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.edge_case_rows())
    )
    docs = docs.withColumn("fingerprint", F.lit(7))
    result = with_fingerprints(docs)
    rows = result.collect()
    assert result.columns == docs.columns
    assert [(row.doc_id, row.text) for row in rows] == corpus.edge_case_rows()
    assert [bytes(row.fingerprint) for row in rows[:3]] == [bytes(256)] * 3
    assert rows[3].fingerprint == rows[4].fingerprint
    assert len({bytes(row.fingerprint) for row in rows}) == 8
    assert with_fingerprints(docs.limit(0)).count() == 0
