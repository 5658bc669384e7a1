"""Timestamp conversions and calendar features, all independent of the session time zone."""

import os
from dataclasses import dataclass
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "America/New_York"
MINUTE_MILLIS = 60_000
HOUR_MILLIS = 60 * MINUTE_MILLIS
DAY_MILLIS = 24 * HOUR_MILLIS
MAX_MILLIS = 9_999_999_999_999


@dataclass(frozen=True)
class Period:
    """A half-open interval ``[start, end)`` in epoch milliseconds."""

    start: int
    end: int

    @classmethod
    def of_seconds(cls, first_epoch: int, last_epoch: int) -> "Period":
        return cls(first_epoch * 1000, last_epoch * 1000)

    @classmethod
    def strictly_between(
        cls, after: str, before: str, zone: str = DEFAULT_ZONE
    ) -> "Period":
        """Create a period between two local ISO dates or datetimes, excluding both bounds."""

        def to_epoch_millis(text: str) -> int:
            local_dt = datetime.fromisoformat(text).replace(tzinfo=ZoneInfo(zone))
            return round(local_dt.timestamp() * 1000)

        return cls(to_epoch_millis(after) + 1, to_epoch_millis(before))

    def holds(self, millis: Column) -> Column:
        return (millis >= self.start) & (millis < self.end)

    def leading_digits(self) -> str:
        """Return the common prefix of the period's timestamps, a cheap prefilter for raw text."""
        first, last = str(self.start), str(self.end - 1)
        return os.path.commonprefix([first, last]) if len(first) == len(last) else ""


def is_valid_timestamp(millis: Column) -> Column:
    return millis.between(0, MAX_MILLIS)


def time_bucket(millis: Column, bucket_millis: int) -> Column:
    """Return the number of whole ``bucket_millis`` intervals since the epoch."""
    return F.call_function(
        "div", millis - F.pmod(millis, F.lit(bucket_millis)), F.lit(bucket_millis)
    )


def utc_date(millis: Column) -> Column:
    return F.date_from_unix_date(time_bucket(millis, DAY_MILLIS).cast("int"))


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def utc_clock(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC TIMESTAMP_NTZ. A cast would use the session time zone."""
    return F.timestamp_add("MILLISECOND", millis, _epoch())


def local_clock(millis: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Convert epoch milliseconds to a TIMESTAMP_NTZ in ``zone``, accounting for daylight saving."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_clock(millis))


def wall_clock_millis(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to milliseconds so that wall-clock times can be subtracted."""
    return ((timestamp - _epoch()).cast("decimal(18,3)") * 1000).cast("bigint")


def fractional_hour(timestamp: Column) -> Column:
    """Return the hour of day, with minutes and whole seconds as the fractional part."""
    return F.hour(timestamp) + F.minute(timestamp) / 60 + F.second(timestamp) / 3600


def round_to_second(timestamp: Column) -> Column:
    """Round a timestamp half up to the nearest second."""
    return F.timestamp_seconds(time_bucket(F.unix_millis(timestamp) + 500, 1000))
