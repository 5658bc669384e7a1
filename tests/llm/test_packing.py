"""Tests that sequence packing is lossless and its lower bounds never exceed the optimum."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm.best_fit import best_fit_decreasing, bin_count_lower_bound
from milepost.llm.limits import IDS_PER_PACKING, PIECES_PER_TASK
from milepost.llm.packing import pack_pieces
from milepost.llm.pieces import split_documents_into_pieces
from milepost.llm.token_matrices import (
    SequenceLayout,
    as_matrix,
    build_packed_sequences,
    write_token_matrices,
)
from tests.llm import corpus


def _reference_best_fit(sizes: list[int], capacity: int) -> list[int]:
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= capacity), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    return sorted(loads)


def _optimal_bin_count(sizes: list[int], capacity: int) -> int:
    packings = {()}
    for size in sizes:
        packings = {
            tuple(sorted((*loads[:index], load + size, *loads[index + 1 :])))
            for loads in packings
            for index, load in enumerate((*loads, 0))
            if load + size <= capacity
        }
    return min(map(len, packings))


@settings(max_examples=300, deadline=None, database=None)
@given(st.data(), st.integers(1, 33))
def test_optimum_is_between_lower_bound_and_best_fit(data, capacity):
    sizes = data.draw(st.lists(st.integers(1, capacity), max_size=9))
    packing = best_fit_decreasing(np.array(sizes, dtype=int), capacity)
    assert sorted(packing.fill) == _reference_best_fit(sizes, capacity)
    bound = bin_count_lower_bound(np.array(sizes, dtype=int), capacity)
    assert (
        sum(sizes) / capacity
        <= bound
        <= _optimal_bin_count(sizes, capacity)
        <= len(packing.fill)
    )


@pytest.mark.parametrize(
    "sizes, bins", [([34] * 10, 5), ([70] * 4 + [31] * 4, 6), ([51] * 7, 7)]
)
def test_lower_bound_is_tighter_than_total_size_bound(sizes, bins):
    assert (
        bin_count_lower_bound(np.array(sizes), 100) == bins > np.ceil(sum(sizes) / 100)
    )


def _count_sequences(packed: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_exchanges_between_suboptimal_partitions_reduce_sequence_count(
    spark, set_limit
):
    set_limit(PIECES_PER_TASK, 60)
    rng = random.Random(9)
    rows = [(number, rng.randint(20, 60)) for number in range(1500)]
    pieces = spark.createDataFrame(rows, "number long, length int")
    baseline, exchanged = (
        pack_pieces(pieces, 100, exchanges).collect() for exchanges in (0, 3)
    )
    assert sorted((piece.number, piece.length) for piece in exchanged) == rows
    assert min(piece.gap for piece in baseline) >= 0
    assert _count_sequences(exchanged, 100) < _count_sequences(baseline, 100)


def test_edge_case_rows_are_split_and_packed_losslessly(spark, word_bpe):
    vocabulary, reference_tokenizer = word_bpe
    rows = [*corpus.edge_case_rows(), (7, "a " * 63), (8, "a " * 64)]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    pieces = split_documents_into_pieces(docs, vocabulary, 64, end_id=0)
    packed = pack_pieces(
        pieces.selectExpr("*", "'old' AS offset", "'mine' AS fill"), 64
    ).collect()
    expected = Counter()
    for doc_id, text in rows:
        ids = (*reference_tokenizer.encode(text or "").ids, 0)
        expected.update(
            (doc_id, i // 64, i, ids[i : i + 64]) for i in range(0, len(ids), 64)
        )
    actual = [
        (p.doc_id, p.piece, p.start, tuple(np.frombuffer(p.ids, "<u4"))) for p in packed
    ]
    assert Counter(actual) == expected
    assert {piece.fill for piece in packed} == {"mine"}
    lengths = np.array([piece.length for piece in packed])
    assert (
        _count_sequences(packed, 64)
        == bin_count_lower_bound(lengths, 64) + packed[0].gap
    )
    assert pack_pieces(pieces.limit(0), 64).count() == 0


@pytest.mark.parametrize("pad_id, id_type", [(50256, "<u2"), (70_000, "<u4")])
def test_written_matrices_contain_all_token_ids(
    spark, byte_bpe, tmp_path, pad_id, id_type
):
    vocabulary, reference_tokenizer = byte_bpe
    rng = random.Random(10)
    rows = corpus.edge_case_rows() + [
        (n, corpus.prose(rng, rng.randint(1, 90))) for n in range(10, 300)
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    write_token_matrices(
        docs, vocabulary, str(tmp_path / "out"), SequenceLayout(256, 50256, pad_id)
    )

    actual = Counter()
    files = list((tmp_path / "out").glob("*.parquet"))
    for shard in map(pq.read_table, files):
        ids = as_matrix(shard)
        positions = as_matrix(shard, "position_ids")
        assert (ids.shape, ids.dtype) == ((shard.num_rows, 256), np.dtype(id_type))
        lengths = np.concatenate(
            [np.diff(offsets) for offsets in shard["cu_seqlens"].to_pylist()]
        )
        assert sorted(shard["n_tokens"].to_pylist()) == _reference_best_fit(
            lengths.tolist(), 256
        )
        for row in shard.to_pylist():
            assert (
                row["cu_seqlens"][0] == 0 and row["cu_seqlens"][-1] == row["n_tokens"]
            )
            assert (ids[row["row"], row["n_tokens"] :] == pad_id).all()
            segments = zip(
                pairwise(row["cu_seqlens"]), row["doc_ids"], row["doc_starts"]
            )
            for (start, end), doc_id, doc_start in segments:
                assert positions[row["row"], start:end].tolist() == list(
                    range(end - start)
                )
                actual[
                    doc_id, doc_start, tuple(ids[row["row"], start:end].tolist())
                ] += 1

    expected = Counter()
    for doc_id, text in rows:
        token_ids = (*reference_tokenizer.encode(text or "").ids, 50256)
        expected.update(
            (doc_id, i, token_ids[i : i + 256]) for i in range(0, len(token_ids), 256)
        )
    assert len(files) > 1
    assert actual == expected


def test_partial_sequences_carry_over_between_packing_batches(spark, byte_bpe):
    session = spark.newSession()
    session.conf.set(IDS_PER_PACKING.key, 10)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    docs = corpus.documents(session, ["a"] * 12).coalesce(1)
    sequences = build_packed_sequences(
        docs, byte_bpe[0], SequenceLayout(length=8)
    ).collect()
    assert [(row.row, row.n_tokens) for row in sequences] == list(enumerate([8, 8, 8]))


def test_empty_input_produces_no_sequences(spark, byte_bpe):
    assert build_packed_sequences(corpus.documents(spark, []), byte_bpe[0]).count() == 0
