"""Encode text to token IDs and decode it back with a byte-level BPE vocabulary.

Each batch of texts is split into chunks, mostly single words, at boundaries no token can span.
Each distinct chunk is encoded once, with merges vectorized across chunks.
"""

import json
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, pre_tokenizers

from milepost.llm.bpe_merges import MergeTable
from milepost.llm.ragged import Ragged
from milepost.llm.tables import with_computed_columns

# The two standard pre-tokenization patterns: one keeps whitespace and the other drops it.
_KEEP_SPACES_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_DROP_SPACES_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Latin-1 letters with an optional leading space form a single word under both patterns.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"

_WORDS_PER_BATCH = 2**15


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if printable, else one from U+0100 up."""
    placeholders = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(placeholders)
        for c in map(chr, range(256))
    ]


def _get_pretokenizer_pattern(spec: dict) -> str:
    """Return a tokenizer spec's pre-tokenization regex, or raise ValueError if unsupported."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    is_standard_bpe = (
        model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and byte_level.get("type") == "ByteLevel"
        and not byte_level["add_prefix_space"]
        and not any(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        and not any(" " in token["content"] for token in spec["added_tokens"])
    )
    if (
        is_standard_bpe
        and byte_level["use_regex"]
        and not splits
        and not spec["normalizer"]
    ):
        return _KEEP_SPACES_PATTERN
    drop_spaces_split = dict(
        type="Split",
        pattern={"Regex": _DROP_SPACES_PATTERN},
        behavior="Removed",
        invert=True,
    )
    is_uncased = (spec["normalizer"] or {}).get("normalizers") == _LOWERCASE_NORMALIZERS
    if (
        is_standard_bpe
        and not byte_level["use_regex"]
        and splits == [drop_spaces_split]
        and is_uncased
    ):
        return _DROP_SPACES_PATTERN
    raise ValueError(
        "Only byte-level BPE with one of the two standard word patterns is supported."
    )


class Vocabulary:
    """A BPE tokenizer that loads a ``tokenizers`` JSON file and matches that library's output.

    Special tokens are recognized in the text but never added. The library is used only for its
    Unicode rules, on chunks that are not plain words.
    """

    def __init__(self, path: str):
        content = Path(path).read_text(encoding="utf-8")
        spec = json.loads(content)
        self._splitter = pre_tokenizers.Split(
            Regex(_get_pretokenizer_pattern(spec)), "removed", invert=True
        )
        self._normalizer = Tokenizer.from_str(content).normalizer

        vocab = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        word_suffix = spec["model"]["end_of_word_suffix"] or ""
        self._byte_ids = np.array([vocab[c] for c in alphabet], dtype=np.uint32)
        self._last_byte_ids = np.array(
            [vocab[c + word_suffix] for c in alphabet], dtype=np.uint32
        )
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], dtype=np.int64
        )
        self._merges = MergeTable(*merges.reshape(-1, 3).T)

        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._special_leads = bytes(token.encode()[0] for token in longest_first)
        self._marks = string.punctuation.encode().translate(
            None, "".join(longest_first).encode()
        )

        self.size = max([*vocab.values(), *self.special_ids.values()]) + 1
        token_bytes = [b""] * self.size
        byte_decoder = {ord(c): b for b, c in enumerate(alphabet)}
        for token, token_id in vocab.items():
            stem = token.removesuffix(word_suffix)
            token_bytes[token_id] = stem.translate(byte_decoder).encode(
                "latin-1"
            ) + b" " * (stem != token)
        for token, token_id in self.special_ids.items():
            token_bytes[token_id] = token.encode()
        self._spellings = Ragged.of_binary(pa.array([*token_bytes, b""]))

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, Ragged]:
        """Split texts into chunks; return the distinct chunks and each text's indices into them.

        Splits occur between a letter and punctuation, before a space that ends a whitespace run,
        and on both sides of a newline that ends one.
        """
        raw = Ragged.of_binary(texts)
        data = raw.values.tobytes()

        def is_one_of(byte_set: bytes) -> np.ndarray:
            return np.frombuffer(
                data.translate(bytes(b in byte_set for b in range(256))), bool
            )

        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[raw.offsets] = True
        before_word = (
            ~is_one_of(_WHITESPACE_LEAD_BYTES + self._special_leads)[1:]
            & ~is_boundary[1:-1]
        )
        is_boundary[1:-1] |= (
            is_one_of(string.ascii_letters.encode())[:-1] & is_one_of(self._marks)[1:]
        )
        line_end = (raw.values[:-1] == ord("\n")) & before_word
        is_boundary[:-2] |= (raw.values[:-1] == ord(" ")) & before_word | line_end
        is_boundary[1:-1] |= line_end
        boundaries = np.flatnonzero(is_boundary)
        chunks = Ragged(raw.values, boundaries).to_binary().dictionary_encode()
        chunk_indices = Ragged(
            chunks.indices.to_numpy(), np.searchsorted(boundaries, raw.offsets)
        )
        return chunks.dictionary.view(pa.large_string()), chunk_indices

    def _merge(self, words: pa.Array) -> list[pa.Array]:
        """Apply BPE merges and return each word's token IDs, as one binary array per batch."""
        merged = []
        for start in range(0, len(words), _WORDS_PER_BATCH):
            raw = Ragged.of_binary(words.slice(start, _WORDS_PER_BATCH))
            symbols = self._byte_ids[raw.values]
            last_indices = raw.offsets[1:] - 1
            symbols[last_indices] = self._last_byte_ids[raw.values[last_indices]]
            merged.append(self._merges.apply(raw.with_values(symbols)).to_binary())
        return merged

    def _encode_mixed(self, chunks: list[str]) -> pa.Array:
        """Encode chunks that may contain special tokens and zero or more words."""
        special_indices = {token: index for index, token in enumerate(self.special_ids)}
        words, indices, offsets = {}, [], [0]
        for chunk in chunks:
            for part in self._special.split(chunk):
                if part in special_indices:
                    indices.append(special_indices[part])
                    continue
                if self._normalizer:
                    part = self._normalizer.normalize_str(part)
                for word, _ in self._splitter.pre_tokenize_str(part):
                    indices.append(
                        words.setdefault(word, len(special_indices) + len(words))
                    )
            offsets.append(len(indices))
        special_ids = [
            token_id.to_bytes(4, "little") for token_id in self.special_ids.values()
        ]
        parts = [
            pa.array(special_ids, pa.large_binary()),
            *self._merge(pa.array(list(words))),
        ]
        token_ids = Ragged.of_binary(pa.chunked_array(parts), "<u4")
        return token_ids.spell(
            Ragged(np.array(indices, dtype=np.int64), np.array(offsets))
        ).to_binary()

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as uint32 token IDs. Null texts produce no tokens."""
        chunks, chunk_indices = self._chunks(texts.fill_null(""))
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        words = chunks.filter(is_plain)
        if self._normalizer:
            words = pc.utf8_lower(pc.ascii_ltrim(words, " "))
        parts = [
            *self._merge(words),
            self._encode_mixed(chunks.filter(~is_plain).to_pylist()),
        ]
        row_indices = (
            np.where(is_plain, np.cumsum(is_plain), len(words) + np.cumsum(~is_plain))
            - 1
        )
        return (
            Ragged.of_binary(pa.chunked_array(parts), "<u4")
            .take(row_indices)
            .spell(chunk_indices)
        )

    def decode(self, token_ids: Ragged) -> pa.Array:
        """Decode each row of token IDs. Unknown IDs are skipped and invalid UTF-8 becomes U+FFFD.

        If the vocabulary has an end-of-word suffix, it is decoded as a space.
        """
        raw = self._spellings.spell(
            token_ids.with_values(np.minimum(token_ids.values, self.size))
        )
        return pa.array(
            [row.tobytes().decode(errors="replace") for row in raw], pa.string()
        )


def encode_documents(
    docs_df: DataFrame, vocabulary: Vocabulary, decoded: bool = False
) -> DataFrame:
    """Tokenize the full ``text`` into a ``token_ids`` column of little-endian uint32 values.

    If ``decoded`` is set, the same pass also replaces ``text`` with the decoded tokens, which is
    the text as a model will see it.

    Null and empty texts produce no tokens. Rows are encoded independently, including duplicates.
    Any existing ``token_ids`` is overwritten, other columns are kept, and empty input stays empty.
    """

    def encode(texts: pa.Array) -> list[pa.Array]:
        token_ids = vocabulary.encode(texts)
        return (
            [token_ids.to_binary(), vocabulary.decode(token_ids)]
            if decoded
            else [token_ids.to_binary()]
        )

    output_schema = "token_ids binary, text string" if decoded else "token_ids binary"
    return with_computed_columns(docs_df, ["text"], encode, output_schema)


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into the ``text`` column. Nulls decode to an empty string."""

    def decode(token_ids: pa.Array) -> list[pa.Array]:
        return [vocabulary.decode(Ragged.of_binary(token_ids.fill_null(b""), "<u4"))]

    return with_computed_columns(encoded_df, ["token_ids"], decode, "text string")
