"""Test that BPE encoding matches the tokenizers library and round-trips through decoding."""

import json
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm.bpe import Vocabulary, decode_documents, encode_documents
from milepost.llm.bpe_merges import MergeTable
from milepost.llm.ragged import Ragged
from tests.llm import corpus

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　​",
    *"aA'sS.!<|>=_1٣²éÉßİΣς雪̸́\U0001f600\x00",
    *["'ll", "the", "aaaa", "  ", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text()
)


def _assert_same_ids(tokenizer_pair, texts: list[str]) -> None:
    vocabulary, reference = tokenizer_pair
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        ids.tolist() for ids in vocabulary.encode(pa.array(texts, pa.string()))
    ] == expected


@settings(max_examples=300, deadline=None, database=None)
@given(texts=TEXTS)
def test_encoding_matches_reference_and_round_trips(byte_bpe, word_bpe, texts):
    _assert_same_ids(byte_bpe, texts)
    _assert_same_ids(word_bpe, texts)
    vocabulary = byte_bpe[0]
    assert (
        vocabulary.decode(vocabulary.encode(pa.array(texts, pa.string()))).to_pylist()
        == texts
    )


def test_encodes_long_words_repeated_characters_and_latin_letters(byte_bpe, word_bpe):
    rng = random.Random(7)
    texts = ["a" * 10_001, "ab" * 999, " " * 300 + "x", "=" * 777, "\n" * 9 + "x"]
    texts.append("".join(rng.choices(string.ascii_letters, k=20_000)))
    texts.append(" ".join(f"{chr(code)}a{chr(code)}" for code in range(0x250)))
    texts += ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(2000)]
    _assert_same_ids(byte_bpe, texts)
    _assert_same_ids(word_bpe, texts)


def test_decoding_partial_characters_and_unknown_ids_matches_reference(byte_bpe):
    vocabulary, reference = byte_bpe
    ids = Ragged.of_sizes(
        np.random.default_rng(8).integers(0, 300, 2000), np.full(200, 10)
    )
    ids.values[::7] *= 200
    expected = [
        reference.decode(row.tolist(), skip_special_tokens=False) for row in ids
    ]
    assert vocabulary.decode(ids).to_pylist() == expected


def test_end_of_word_markers_decode_as_spaces(word_bpe):
    vocabulary = word_bpe[0]
    ids = vocabulary.encode(pa.array(["Mileposts,  AHEAD"]))
    assert vocabulary.decode(ids).to_pylist() == ["mileposts , ahead "]


def test_rejects_unsupported_vocabularies(byte_bpe, tmp_path):
    spec = json.loads(byte_bpe[1].to_str())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="supported"):
        Vocabulary(tmp_path / "other.json")
    with pytest.raises(ValueError, match="come after"):
        MergeTable(
            left=np.array([2, 0]), right=np.array([0, 1]), merged=np.array([3, 2])
        )


def test_edge_case_rows_round_trip(spark, byte_bpe):
    vocabulary, reference = byte_bpe
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.edge_case_rows())
    )
    texts = [text or "" for _, text in corpus.edge_case_rows()]
    encoded = encode_documents(
        docs.selectExpr("*", "1 AS token_ids"), vocabulary, decoded=True
    )
    rows = encoded.collect()
    assert encoded.columns == [*docs.columns, "token_ids"]
    assert [row.text for row in rows] == texts
    for row, text in zip(rows, texts):
        assert (
            np.frombuffer(row.token_ids, "<u4").tolist() == reference.encode(text).ids
        )
    decoded = decode_documents(encoded.drop("text"), vocabulary)
    assert [row.text for row in decoded.collect()] == texts
    assert encode_documents(docs.limit(0), vocabulary).count() == 0
