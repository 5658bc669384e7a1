"""Summaries of decoded alerts.

The same alert (``uuid``) recurs across captures; each occurrence is called a sighting.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.times import DEFAULT_ZONE, local_clock, utc_date
from milepost.operators.ordering import first_per_key, last_per_key, row_number_per_key
from milepost.operators.statistics import describe
from milepost.schemas.alerts import ALERT_COLUMNS

SIGHTING_ORDER = ("pub_millis", "file_path", "line_no")

# Grouping columns for each count report.
BREAKDOWNS = {
    "hour": ("local_hour",),
    "road_type": ("road_type",),
    "type": ("alert_type",),
    "subtype": ("alert_subtype",),
    "type_subtype": ("alert_type", "alert_subtype"),
}


def _select_with_uuid(alerts: DataFrame, columns: Sequence[str]) -> DataFrame:
    return alerts.where("uuid IS NOT NULL").select("uuid", *SIGHTING_ORDER, *columns)


def first_sightings(alerts: DataFrame, *columns: str) -> DataFrame:
    """Return the timestamp and given columns of the earliest sighting per non-null uuid."""
    return first_per_key(_select_with_uuid(alerts, columns), ["uuid"], SIGHTING_ORDER)


def last_sightings(alerts: DataFrame, *columns: str) -> DataFrame:
    """Return the timestamp and given columns of the latest sighting per non-null uuid."""
    return last_per_key(_select_with_uuid(alerts, columns), ["uuid"], SIGHTING_ORDER)


def deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Return the latest row per uuid, with its first publication time and sighting count."""
    deduplicated = last_per_key(
        alerts.where("uuid IS NOT NULL"),
        ["uuid"],
        SIGHTING_ORDER,
        F.min("report_time_utc").alias("first_report_time_utc"),
        F.count("*").alias("observations"),
    )
    return deduplicated.select(*ALERT_COLUMNS, "first_report_time_utc", "observations")


def number_sightings(alerts: DataFrame) -> DataFrame:
    """Add a row number (``observation_no``) and row count (``observations``) per uuid.

    Null uuids form one group. Groups are not collected into arrays, because a long-running road
    closure has too many sightings to fit in one.
    """
    return row_number_per_key(
        alerts, "uuid", SIGHTING_ORDER, "observation_no", "observations"
    )


def alert_counts(alerts: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Count sightings for every breakdown in a single scan. Unused dimensions are null."""
    dimensions = list(
        dict.fromkeys(name for keys in BREAKDOWNS.values() for name in keys)
    )
    grouping_sets = [
        F.struct(
            F.lit(breakdown).alias("breakdown"),
            *[
                F.when(F.lit(name in keys), F.col(name)).alias(name)
                for name in dimensions
            ],
        )
        for breakdown, keys in BREAKDOWNS.items()
    ]
    return (
        alerts.withColumn("local_hour", F.hour(local_clock(F.col("pub_millis"), zone)))
        .groupBy(*dimensions)
        .count()
        .select(F.inline(F.array(*grouping_sets)), "count")
        .groupBy("breakdown", *dimensions)
        .agg(F.sum("count").alias("observations"))
    )


def weekly_ratings(alerts: DataFrame) -> DataFrame:
    """Compute ``report_rating`` statistics per subtype and UTC week, starting on Monday."""
    weekly = alerts.withColumn(
        "week_start", F.trunc(utc_date(F.col("pub_millis")), "week")
    )
    stats = describe(weekly, ["week_start", "alert_subtype"], "report_rating")
    return stats.withColumnRenamed("rows", "observations")
