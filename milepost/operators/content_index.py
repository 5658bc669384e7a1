"""A data-skipping index of capture files: min/max timestamps and a subtype bitmap per file.

The index supports any period and any subtypes, so files can be pruned without being opened.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.codes import ALERT_SUBTYPES
from milepost.functions.times import Period
from milepost.operators.captures import is_jam, stamp
from milepost.operators.decoding import parse_lines
from milepost.sources.lines import account_for_files

SUMMARY_SCHEMA = """file_path string, status string, line_count bigint, error string,
    good_lines bigint, min_pub_millis bigint, max_pub_millis bigint, subtype_bits bigint,
    min_stamp bigint, max_stamp bigint"""


def summarize_files(scanned_lines: DataFrame) -> DataFrame:
    """Compute statistics for every scanned file in one pass. They are null for unreadable files.

    Publication times and subtypes come from decodable lines, and trailing timestamps from all
    non-jam lines. Bit n of ``subtype_bits`` represents code n, and bit 0 all unknown names.
    """
    line = F.col("line")
    is_valid = ~is_jam(line) & F.col("reason").isNull()
    pub_ts = F.when(is_valid, F.col("pub_millis"))
    trailing_ts = F.when(~is_jam(line), stamp(line))
    subtype_bit = F.when(is_valid, F.expr("shiftleft(1L, alert_subtype)"))
    return account_for_files(
        parse_lines(scanned_lines),
        F.count(pub_ts).alias("good_lines"),
        F.min(pub_ts).alias("min_pub_millis"),
        F.max(pub_ts).alias("max_pub_millis"),
        F.zeroifnull(F.bit_or(subtype_bit)).alias("subtype_bits"),
        F.min(trailing_ts).alias("min_stamp"),
        F.max(trailing_ts).alias("max_stamp"),
    )


def subtype_codes() -> Column:
    """Return the subtype codes set in a file's bitmap, in ascending order."""
    codes = F.sequence(F.lit(0), F.lit(len(ALERT_SUBTYPES)))
    return F.filter(codes, lambda code: F.bit_get("subtype_bits", code) == 1)


def _overlaps_period(span: str, period: Period) -> Column:
    overlaps = (F.col(f"max_{span}") >= period.start) & (
        F.col(f"min_{span}") < period.end
    )
    return overlaps.eqNullSafe(True)


def may_have_timestamp(period: Period) -> Column:
    return _overlaps_period("stamp", period)


def may_have_alert(period: Period, subtypes: Sequence[str]) -> Column:
    """Check whether a file may have an alert in ``period`` with one of ``subtypes`` (any if empty)."""
    codes = {name: code for code, name in enumerate(ALERT_SUBTYPES, start=1)}
    mask = sum({1 << codes.get(name.upper(), 0) for name in subtypes}) or -1
    return _overlaps_period("pub_millis", period) & (
        F.col("subtype_bits").bitwiseAND(mask) != 0
    )
