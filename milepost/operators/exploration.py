"""Exploratory summaries of the feed: scores, days, hours, roads and streets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.codes import ACCIDENT, type_code
from milepost.functions.text import is_non_empty
from milepost.functions.times import DEFAULT_ZONE, is_valid_timestamp
from milepost.operators.ordering import top_per_key
from milepost.operators.snapshots import (
    enrich,
    last_observations,
    explode_observations,
    with_local_time,
)
from milepost.operators.statistics import describe_by

SCORES = ("report_rating", "reliability", "confidence")


def score_means(observations: DataFrame) -> DataFrame:
    """Compute the overall mean rating and reliability. Nulls are ignored, not treated as 0."""
    return observations.agg(
        F.count("*").alias("observations"),
        F.avg("report_rating").alias("mean_report_rating"),
        F.avg("reliability").alias("mean_reliability"),
    )


def score_statistics(observations: DataFrame) -> DataFrame:
    """Compute summary statistics for each score, by type and by subtype."""
    return describe_by(observations, ["type", "subtype"], SCORES)


def daily_alerts(observations: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Compute observation and distinct alert counts and mean reliability by local date and type."""
    return (
        with_local_time(observations, zone)
        .groupBy(F.col("local_time").cast("date").alias("local_date"), "type")
        .agg(
            F.count("*").alias("observations"),
            F.count_distinct("uuid").alias("alerts"),
            F.avg("reliability").alias("mean_reliability"),
        )
    )


def road_profile(snapshots: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Count alerts by road label, local weekday and hour, with the ``share`` of the label total."""
    alerts = last_observations(snapshots, "road_type", "pub_millis")
    counts = (
        enrich(alerts.where(is_valid_timestamp(F.col("pub_millis"))), zone)
        .groupBy("road_label", "weekday", F.hour("local_time").alias("local_hour"))
        .agg(F.count("*").alias("alerts"))
    )
    label_total = F.sum("alerts").over(Window.partitionBy("road_label"))
    return counts.withColumn("share", F.col("alerts") / label_total)


def filter_named_streets(observations: DataFrame) -> DataFrame:
    return observations.where(
        is_non_empty(F.col("city")) & is_non_empty(F.col("street"))
    )


def top_accident_streets(snapshots: DataFrame, limit: int = 10) -> DataFrame:
    """Return each city's top streets by distinct accident alerts, breaking ties by street name."""
    accidents = (
        filter_named_streets(
            explode_observations(snapshots, "uuid", "type", "city", "street")
        )
        .where(type_code(F.col("type")) == ACCIDENT)
        .groupBy("city", "street")
        .agg(F.count_distinct("uuid").alias("accidents"))
    )
    ranked = top_per_key(
        accidents, ["city"], [F.desc("accidents"), "street"], limit, "street_rank"
    )
    return ranked.select("city", "street_rank", "street", "accidents")
