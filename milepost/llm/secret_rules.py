"""Secret detection rules: the keywords, regex and validator for each kind of secret."""

import hashlib
import re
import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass


@dataclass(frozen=True)
class SecretRule:
    """A rule for detecting one kind of secret.

    Every match of ``pattern`` that ``valid`` accepts must start with one of the ``keywords``.
    Keywords are case-insensitive, and a hex digit in a keyword matches any hex digit. ``valid``
    receives the ``secret`` capture group, or the whole match if there is no such group. Non-ASCII
    characters are replaced with question marks before matching.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    valid: Callable[[str], bool] = bool


def _decode_base_n(digits: str, alphabet: str) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value


_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = re.sub("[0OIl]", "", _BASE62)


def ends_in_its_crc32(token: str) -> bool:
    """Check that the last six characters are the base62-encoded CRC-32 of the preceding 30."""
    return _decode_base_n(token[-6:], _BASE62) == zlib.crc32(token[-36:-6].encode())


def passes_luhn(card: str) -> bool:
    digits = [int(c) for c in reversed(card) if c.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0


def passes_base58check(key: str) -> bool:
    """Check that the last four bytes equal the first four of the payload's double SHA-256."""
    number = _decode_base_n(key, _BASE58)
    raw = number.to_bytes((number.bit_length() + 7) // 8, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def _with_alnum_boundaries(pattern: str) -> str:
    return f"(?<![A-Za-z0-9]){pattern}(?![A-Za-z0-9])"


# Secrets detected by pattern and length alone.
PATTERN_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
        lambda value: len(value) >= 6,
    ),
    SecretRule("access", ("AKIA",), "AKIA[A-Z0-9]+", lambda key: len(key) >= 20),
    SecretRule("hex", ("0" * 24,), "[0-9a-f]+", lambda digits: len(digits) >= 24),
)

# Secrets with a checksum or delimiters that filter out false positives.
VALIDATED_RULES = (
    SecretRule(
        "service_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        _with_alnum_boundaries("(?:gh[pousr]|npm)_[A-Za-z0-9]{36}"),
        ends_in_its_crc32,
    ),
    SecretRule(
        "payment_card",
        ("0" * 15, "0000 0000 0000 000", "0000-0000-0000-000"),
        _with_alnum_boundaries(r"(?<!\d\.)[2-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{3,4}"),
        passes_luhn,
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv", "tprv"),
        _with_alnum_boundaries(f"[txyz]prv[{_BASE58}]{{107}}"),
        passes_base58check,
    ),
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY)-----[A-Za-z0-9+/=\s]+-----END \1-----",
    ),
)

RULES = PATTERN_RULES + VALIDATED_RULES
