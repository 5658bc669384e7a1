"""Detect and redact credentials in text.

A single Aho-Corasick pass finds the keywords of all rules. A rule's regex runs only where one of
its keywords starts, and a match is reported only if it passes length or checksum validation.
"""

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from milepost.llm.secret_rules import RULES, SecretRule
from milepost.llm.tables import with_computed_columns

# Lowercase and map all hex digits to "0", so that one keyword can match any run of hex digits.
_NORMALIZATION_TABLE = (
    bytes(range(256))
    .translate(bytes.maketrans(string.hexdigits.encode(), b"0" * 22))
    .lower()
)


class Span(NamedTuple):
    """A match over code points ``[start, end)``. Text before ``secret_start`` is only a label."""

    kind: str
    start: int
    end: int
    secret_start: int


_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, secret_start: long>>"
)
_ARROW_SPAN = pa.struct(
    [("kind", pa.string()), *[(name, pa.int64()) for name in Span._fields[1:]]]
)


class SecretScanner:
    def __init__(self, rules: Sequence[SecretRule] = RULES):
        self._rules = [(rule, re.compile(rule.pattern)) for rule in rules]
        self._keywords = ahocorasick.Automaton()
        for rule_index, rule in enumerate(rules):
            for keyword in rule.keywords:
                normalized = keyword.encode().translate(_NORMALIZATION_TABLE).decode()
                entries = self._keywords.get(normalized, ())
                self._keywords.add_word(
                    normalized, (*entries, (len(normalized), rule_index))
                )
        self._keywords.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return each rule's leftmost non-overlapping matches, sorted by start and then by rule."""
        # Encode one byte per code point to preserve offsets.
        raw = text.encode("ascii", "replace")
        hits = self._keywords.iter(raw.translate(_NORMALIZATION_TABLE).decode())
        candidates = sorted(
            (last + 1 - length, rule_index)
            for last, entries in hits
            for length, rule_index in entries
        )
        if not candidates:
            return []
        spans = []
        ascii_text = raw.decode()
        resume_offsets = [0] * len(self._rules)
        for start, rule_index in candidates:
            rule, pattern = self._rules[rule_index]
            if start >= resume_offsets[rule_index] and (
                match := pattern.match(ascii_text, start)
            ):
                resume_offsets[rule_index] = match.end()
                secret_group = pattern.groupindex.get("secret", 0)
                if rule.valid(match[secret_group]):
                    spans.append(
                        Span(rule.kind, start, match.end(), match.start(secret_group))
                    )
        return spans


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a ``secrets`` column with the :class:`Span` of each secret in the full ``text``.

    Spans of different kinds may overlap; spans with the same start follow rule order. A null or
    empty text yields an empty list. Every row, including duplicates, is scanned independently. An
    existing ``secrets`` column is replaced and other columns pass through. Empty input produces
    empty output.
    """

    def scan(texts: pa.Array) -> list[pa.Array]:
        scanner = SecretScanner(rules)
        spans_per_text = [scanner.spans(text or "") for text in texts.to_pylist()]
        return [pa.array(spans_per_text, pa.list_(_ARROW_SPAN))]

    return with_computed_columns(docs, ["text"], scan, f"secrets {_SPANS_SCHEMA}")


def _redact_spans(text: str, spans: Sequence[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.secret_start, span.end) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, placeholder: str = "<secret>"
) -> DataFrame:
    """Replace each secret that :func:`find_secrets` detects in ``text`` with a placeholder.

    Labels such as ``password=`` are preserved, and overlapping secrets share one placeholder. Null
    texts, texts without secrets and all other columns are unchanged. Texts are scanned without
    truncation. Duplicate rows are kept and redacted identically. Empty input produces empty output.
    """

    def redact(texts: pa.Array) -> list[pa.Array]:
        scanner = SecretScanner(rules)
        redacted = [
            text and _redact_spans(text, scanner.spans(text), placeholder)
            for text in texts.to_pylist()
        ]
        return [pa.array(redacted, pa.string())]

    return with_computed_columns(docs, ["text"], redact, "text string")
