"""Test near-deduplication of documents and lines against a brute-force all-pairs comparison."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from milepost.limits import BROADCAST_BYTES, ROWS_PER_TASK
from milepost.llm import similarity
from milepost.llm.limits import BAND_KEYS_PER_TASK, BYTES_PER_TILE, TILE_ROWS
from milepost.llm.line_dedup import drop_repeated_lines
from milepost.llm.measures import WordBags
from milepost.llm.near_dedup import drop_near_duplicates, find_near_duplicate_clusters
from milepost.llm.verification import link_similar_texts
from tests.llm import corpus


def _make_texts() -> list[str]:
    rng = random.Random(4)
    original, passage, chain = (corpus.prose(rng, 150) for _ in range(3))
    texts = [corpus.mutate_text(rng, original, rng.randint(0, 5)) for _ in range(70)]
    texts += [f"{passage} {corpus.prose(rng, rng.randint(8, 45))}" for _ in range(30)]
    texts += [chain := corpus.mutate_text(rng, chain, 2) for _ in range(20)]
    # These texts have the same set of shingles but different shingle counts.
    texts += [
        " ".join([corpus.prose(random.Random(5), 20)] * repeats)
        for repeats in (3, 9, 10)
    ]
    texts += [corpus.prose(rng, 40) for _ in range(20)] + [
        original.upper().replace(" ", "\n ")
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("crowded", [False, True])
def test_clusters_match_connected_components_of_similar_pairs(
    spark, set_limit, crowded
):
    if crowded:
        set_limit(BYTES_PER_TILE, 16_000)
        set_limit(TILE_ROWS, 1)
        set_limit(BAND_KEYS_PER_TASK, 500)
        set_limit(BROADCAST_BYTES, 0)
        set_limit(ROWS_PER_TASK, 20)
    texts = _make_texts()
    labels = corpus.find_cluster_representatives(
        [corpus.word_bag(text) for text in texts]
    )
    actual = find_near_duplicate_clusters(corpus.documents(spark, texts)).collect()
    assert 40 < len(set(labels)) < 100
    assert sorted(map(tuple, actual)) == [
        (n, c, labels.count(c)) for n, c in enumerate(labels)
    ]


def test_texts_sharing_only_a_passage_are_pruned_before_tiling(spark, set_limit):
    set_limit(TILE_ROWS, 0)
    rng = random.Random(17)
    passage = corpus.prose(rng, 100)
    texts = [f"{passage} {corpus.prose(rng, 40)}" for _ in range(200)]
    texts = corpus.documents(
        spark, [*texts, corpus.mutate_text(rng, texts[7], 1)]
    ).toDF("node", "text")
    members = texts.selectExpr(
        "node", "0 AS bucket", "1000 AS load", "node AS component"
    )
    unresolved = similarity._get_unresolved_members(members, texts, WordBags())
    assert sorted(row.node for row in unresolved.collect()) == [7, 200]


def test_similarity_threshold_is_inclusive_and_links_form_spanning_forest():
    words = corpus.WORDS[:14]
    texts = [" ".join(words[:count]) for count in (14, 12)] + [" ".join(words[3:])]
    tile = pa.table({"node": [1, 2, 3], "text": texts, "probe": [True] * 3})
    assert link_similar_texts(tile, WordBags()).to_pylist() == [{"src": 2, "dst": 1}]
    duplicates = pa.table(
        {"node": range(50), "text": texts[:1] * 50, "probe": [True] * 50}
    )
    assert link_similar_texts(duplicates, WordBags()).num_rows == 49


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, 0])
def test_keeps_one_document_per_cluster_for_edge_case_rows(
    spark, set_limit, broadcast_bytes
):
    set_limit(BROADCAST_BYTES, broadcast_bytes)
    rows = corpus.edge_case_rows()
    long_near_duplicate = (7, rows[-1][1] + " more")
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, [*rows, long_near_duplicate])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    extra_values = ("mine",) * len(corpus.CONFLICTING_COLUMNS)
    expected = [rows[index] + extra_values for index in (0, 3, 5, 6, 7, 9, 10, 11)]
    assert Counter(map(tuple, deduplicated.collect())) == Counter(expected)


def test_clusters_edge_case_rows(spark):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.edge_case_rows()[:9])
    )
    assert Counter(map(tuple, find_near_duplicate_clusters(docs).collect())) == Counter(
        [(n, 1, 4) for n in (1, 2, 3, None)]
        + [(4, 4, 2), (5, 5, 1)] * 2
        + [(None, None, 1)]
    )


def test_keeps_first_line_of_each_cluster(spark):
    rng = random.Random(6)
    base_lines = [corpus.prose(rng, num_words) for num_words in (1, 2, 30, 40, 60, 60)]

    def make_line() -> str:
        base = rng.choice(base_lines)
        mutated = corpus.mutate_text(
            rng, base, rng.choice([0, 1, base.count(" ") // 4])
        )
        return rng.choice(
            [mutated, f" {base.title()}\r", corpus.prose(rng, 12), "", " "]
        )

    pages = [[make_line() for _ in range(rng.randint(1, 9))] for _ in range(60)]
    non_blank = [
        (p, n)
        for p, page in enumerate(pages)
        for n, text in enumerate(page)
        if text.strip()
    ]
    labels = corpus.find_cluster_representatives(
        [corpus.character_set(pages[p][n].strip()) for p, n in non_blank]
    )
    removed = {
        position for index, position in enumerate(non_blank) if labels[index] != index
    }
    expected = []
    for p, page in enumerate(pages):
        retained = [text for n, text in enumerate(page) if (p, n) not in removed]
        expected.append((p, "\n".join(retained), len(page) - len(retained)))

    actual = drop_repeated_lines(
        corpus.documents(spark, ["\n".join(page) for page in pages])
    )
    assert len(removed) > 50
    assert sorted(map(tuple, actual.collect())) == expected


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, 0])
def test_deduplicates_lines_in_edge_case_rows(spark, set_limit, broadcast_bytes):
    set_limit(BROADCAST_BYTES, broadcast_bytes)
    rows = [*corpus.edge_case_rows(), (8, "again\n" * 50_000), (None, "again\nnew")]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    result = drop_repeated_lines(docs.selectExpr("*", "'old' AS lines_removed"))
    assert result.columns == [*docs.columns, "lines_removed"]
    expected = [row + (0,) for row in rows[:-2]] + [
        (8, "again\n", 49_999),
        (None, "new", 1),
    ]
    actual = result.select("doc_id", "text", "lines_removed").collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


@pytest.mark.parametrize("operator", [drop_near_duplicates, drop_repeated_lines])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(corpus.documents(spark, [])).collect() == []


def _case_variants_in_two_partitions(spark):
    text = corpus.prose(random.Random(18), 40)
    partitions = [[(0, text), (1, text.upper())], [(2, text.title())]]
    rows = spark.sparkContext.parallelize(partitions, 2).flatMap(iter)
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_clusters_near_duplicate_documents_across_partitions(spark):
    actual = find_near_duplicate_clusters(_case_variants_in_two_partitions(spark))
    assert sorted(map(tuple, actual.collect())) == [(n, 0, 3) for n in range(3)]


def test_removes_near_duplicate_lines_across_partitions(spark):
    actual = drop_repeated_lines(_case_variants_in_two_partitions(spark))
    assert [row.lines_removed for row in sorted(actual.collect())] == [0, 1, 1]
