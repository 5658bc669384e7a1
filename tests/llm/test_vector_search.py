"""Tests that pruned vector search returns exactly the same results as brute-force search."""

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from milepost.llm import length_buckets
from milepost.llm.limits import COMPONENTS_PER_TASK
from milepost.llm.vector_search import quantize, top_inner_products

VECTOR_SCHEMA = "id long, vector array<long>"


def _make_vectors(kind: str, count: int = 3000) -> np.ndarray:
    rng = np.random.default_rng(11)
    noise = rng.normal(size=(count, 6))
    unit_vectors = noise / np.linalg.norm(noise, axis=1, keepdims=True)
    vectors_by_kind = {
        "spread lengths": unit_vectors * rng.lognormal(3, 1.5, (count, 1)),
        "equal lengths": unit_vectors * 1000,
        "many ties": noise,
        "opposed": np.abs(noise * 50) * np.where(np.arange(count) == 0, -1, 1)[:, None],
        "beyond doubles": unit_vectors * 2**30 + rng.integers(0, 2, (count, 6)),
    }
    return vectors_by_kind[kind].astype(np.int64)


def _brute_force_knn(vectors: np.ndarray, k: int) -> list[tuple]:
    results = []
    for query_id in range(0, len(vectors), 50):
        scores = vectors @ vectors[query_id]
        ranked_ids = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ]
        results += [
            (query_id, rank, n, scores[n])
            for rank, n in enumerate(ranked_ids[:k], start=1)
        ]
    return results


def _search_locally(vectors: np.ndarray) -> list[tuple]:
    ids = np.arange(len(vectors))
    min_scores = np.full(len(ids[::50]), length_buckets.NO_SCORE)
    results = length_buckets.top_k_inner_products(
        ids[::50], vectors[::50], min_scores, ids, vectors, 5
    )
    return list(zip(*results))


@pytest.mark.parametrize(
    "kind",
    ["spread lengths", "equal lengths", "many ties", "opposed", "beyond doubles"],
)
def test_single_task_search_matches_brute_force(kind):
    vectors = _make_vectors(kind)
    expected = [
        (query_id, match_id, score)
        for query_id, _, match_id, score in _brute_force_knn(vectors, 5)
    ]
    assert _search_locally(vectors) == expected


@pytest.mark.parametrize(
    "kind, pruning",
    [("spread lengths", "_by_length"), ("equal lengths", "_by_coordinates")],
)
def test_each_pruning_strategy_is_used_and_skips_most_inner_products(
    monkeypatch, kind, pruning
):
    vectors = _make_vectors(kind, 30_000)
    candidate_counts = []
    original_prune = getattr(length_buckets, pruning)

    def prune_and_count(queries, bounds, bucket):
        candidates = original_prune(queries, bounds, bucket)
        candidate_counts.append(
            len(queries) * len(bucket)
            if pruning == "_by_length"
            else len(candidates[0])
        )
        return candidates

    monkeypatch.setattr(length_buckets, pruning, prune_and_count)
    scores = [score for _, _, score in _search_locally(vectors)]
    score_matrix = vectors[::50] @ vectors.T
    score_matrix[np.arange(600), np.arange(0, 30_000, 50)] = length_buckets.NO_SCORE
    assert scores == np.sort(score_matrix)[:, :-6:-1].ravel().tolist()
    assert 0 < sum(candidate_counts) < score_matrix.size / 10


@pytest.mark.parametrize("kind", ["spread lengths", "many ties"])
def test_search_across_shards_and_query_blocks_matches_brute_force(
    spark, set_limit, kind
):
    set_limit(COMPONENTS_PER_TASK, 200)
    vectors = _make_vectors(kind)
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    result_df = top_inner_products(vectors_df.where("id % 50 = 0"), vectors_df, 5)
    assert sorted(map(tuple, result_df.collect())) == _brute_force_knn(vectors, 5)


def test_supports_large_norm_vectors_as_queries_and_candidates(spark):
    rows = [
        (0, [3, 1]),
        (1, [2**40, 2**40]),
        (2, [2**40 + 1, -(2**40)]),
        (3, [-(2**50), 0]),
    ]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    result_df = top_inner_products(vectors_df.where("id < 2"), vectors_df, 2)
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 1, 2**42),
        (0, 2, 2, 2**41 + 3),
        (1, 1, 0, 2**42),
        (1, 2, 2, 2**40),
    ]


def test_raises_when_top_score_overflows_int64(spark):
    vectors_df = spark.createDataFrame(
        [(0, [2**40]), (1, [2**40]), (2, [1])], VECTOR_SCHEMA
    )
    with pytest.raises(SparkRuntimeException, match="of 0 and 1 overflows"):
        top_inner_products(vectors_df.where("id = 0"), vectors_df, 1)


def test_keeps_rows_with_very_large_components(spark):
    rows = [(0, [0.0, 1.0]), (1, [1e17, 2.0]), (2, [1.0, 1.0]), (3, [-1e300, 0.5])]
    vectors_df = spark.createDataFrame(rows, "id long, embedding array<double>")
    vectors_df = vectors_df.withColumn("vector", quantize("embedding"))
    actual = top_inner_products(vectors_df.where("id = 0"), vectors_df, 5).collect()
    assert sorted(map(tuple, actual)) == [
        (0, 1, 1, 131072),
        (0, 2, 2, 65536),
        (0, 3, 3, 32768),
    ]


def test_handles_edge_case_rows(spark):
    rows = [(0, [1.0, -0.001]), (1, [2.0])] * 2 + [(2, []), (3, [-1.0, 0.0])]
    rows += [(4, None), (5, [1.0, None]), (6, [float("nan")]), (7, [float("inf")])]
    rows += [(None, [9.0])]
    vectors_df = spark.createDataFrame(rows, "id long, length array<float>")
    vectors_df = vectors_df.withColumn("vector", quantize("length"))
    result_df = top_inner_products(vectors_df.where("id IN (0, 4)"), vectors_df, 5)
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 1, 131072),
        (0, 2, 1, 131072),
        (0, 3, 2, 0),
        (0, 4, 3, -65536),
    ]
    assert top_inner_products(vectors_df, vectors_df.limit(0), 5).count() == 0
    assert top_inner_products(vectors_df.limit(0), vectors_df, 5).count() == 0
