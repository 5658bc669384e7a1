"""String predicates and conversions shared by the loaders."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
INTEGER = r"[+-]?[0-9]+"
DECIMAL = INTEGER + r"(?:\.[0-9]+)?"


def strip(text: Column) -> Column:
    """Remove leading and trailing ASCII whitespace. Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_non_empty(text: Column) -> Column:
    return text.isNotNull() & (text != "")


def is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    return reduce(
        operator.or_,
        [text.contains(substring) for substring in substrings],
        F.lit(False),
    )


def is_one_of(column_name: str, values: Sequence[str]) -> Column:
    """Like ``isin`` on the named column, but efficient for thousands of values.

    ``isin`` makes one JVM call per value. This sends all values in one SQL expression, hex-encoded
    to avoid escaping. They are constant-folded into a literal list that is pushed down to the scan.
    """
    if not values:
        return F.lit(False)
    in_list = ", ".join(
        f"CAST(X'{value.encode().hex()}' AS STRING)" for value in values
    )
    return F.expr(f"{column_name} IN ({in_list})")


def uri_decode(text: Column) -> Column:
    """Decode a percent-encoded file URI. Unlike form decoding, this preserves plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
