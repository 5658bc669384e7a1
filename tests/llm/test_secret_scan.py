"""Tests that the keyword-based scanner matches the reference regexes and validates checksums.

All credentials in this file are fake test values.
"""

import hashlib
import re
import string
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm.secret_rules import PATTERN_RULES
from milepost.llm.secret_scan import SecretScanner, find_secrets, redact_secrets
from tests.llm import corpus

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    *[
        "password",
        "PassWD",
        "secre",
        "token",
        "api_key",
        "APIKEY",
        "toKen",
        "AKIA",
        "akia",
    ],
    *[
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "é",
        "\U0001f600",
        "abc",
        "0123456789ab",
        "ABCDEF01",
        "XYZ",
    ],
]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=60).map("".join))
def test_spans_match_reference_regexes(text):
    assert [
        span[:3] for span in SecretScanner(PATTERN_RULES).spans(text)
    ] == reference_spans(text)


def _encode_base_n(number: int, alphabet: str, width: int) -> str:
    base = len(alphabet)
    return "".join(
        alphabet[number // base**power % base] for power in reversed(range(width))
    )


def _make_fake_secrets() -> dict[str, str]:
    base62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
    body = "MadeUpForTheTest".ljust(30, "x")
    wallet = bytes.fromhex("0488ade4").ljust(78, b"\0")
    wallet += hashlib.sha256(hashlib.sha256(wallet).digest()).digest()[:4]
    return {
        "service_token": f"npm_{body}{_encode_base_n(zlib.crc32(body.encode()), base62, 6)}",
        "wallet_key": _encode_base_n(
            int.from_bytes(wallet, "big"), re.sub("[0OIl]", "", base62), 111
        ),
        "payment_card": "4111 1111 1111 1111",
    }


@pytest.mark.parametrize("kind, secret", _make_fake_secrets().items())
def test_detects_secret_only_when_checksum_is_valid(kind, secret):
    assert SecretScanner().spans(f"é {secret}.") == [(kind, 2, 2 + len(secret), 2)]
    assert (
        SecretScanner().spans(secret[:-1] + ("2" if secret[-1] != "2" else "3")) == []
    )


def test_redaction_keeps_labels_and_merges_overlaps(spark):
    pem_marker = "-----{} PRIVATE KEY-----"
    texts = [
        f'token = "{"ab12" * 8}" and AKIA{"X" * 16}, card 4111111111111111',
        f"{pem_marker.format('BEGIN')}\nbWFkZSB1cA==\n{pem_marker.format('END')} ok",
        "the secret: none",
        None,
    ]
    assert [
        row.text for row in redact_secrets(corpus.documents(spark, texts)).collect()
    ] == [
        'token = "<secret>" and <secret>, card <secret>',
        "<secret> ok",
        *texts[2:],
    ]


def test_handles_edge_case_rows(spark):
    long_text = corpus.edge_case_rows()[-1][1]
    rows = [
        *corpus.edge_case_rows(),
        (7, f"{long_text} passwd=madeup"),
        (8, "f" * 200_000),
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    result = find_secrets(docs.selectExpr("*", "1 AS secrets"))
    assert result.columns == [*docs.columns, "secrets"]
    actual = [[span[:3] for span in row.secrets] for row in result.collect()]
    assert actual == [reference_spans(text or "") for _, text in rows]
    assert all(actual[-2:])
    assert find_secrets(docs.limit(0)).count() == 0
