"""Feed health metrics: missed polls, alert churn between polls and overlap between regions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.times import DAY_MILLIS, time_bucket
from milepost.operators.ordering import last_per_key, with_previous
from milepost.operators.snapshots import observation_count, explode_observations
from milepost.schemas.snapshots import DELIVERY_ORDER
from milepost.workspace import materialize

POLL_KEY = ("region_code", "captured_at")


def _with_previous_poll(polls: DataFrame, value: Column) -> DataFrame:
    day = time_bucket(F.unix_millis("captured_at"), DAY_MILLIS)
    return with_previous(polls, "region_code", "captured_at", day, value)


def poll_gaps(snapshots: DataFrame, max_gap_seconds: int = 450) -> DataFrame:
    """Find gaps longer than ``max_gap_seconds`` between a region's consecutive captures."""
    polls = _with_previous_poll(
        snapshots.select(*POLL_KEY).distinct(), F.col("captured_at")
    )
    gap_micros = F.unix_micros("captured_at") - F.unix_micros("previous")
    return polls.where(gap_micros > max_gap_seconds * 1_000_000).select(
        "region_code",
        F.col("previous").alias("gap_start"),
        F.col("captured_at").alias("gap_end"),
        F.floor(gap_micros / 1_000_000).alias("gap_seconds"),
    )


def poll_changes(snapshots: DataFrame) -> DataFrame:
    """Count, per poll, the alerts that appeared, stayed or cleared since the region's last poll."""
    uuids = F.coalesce(F.array_distinct(F.array_compact("alerts.uuid")), F.array())
    deliveries = snapshots.select(*POLL_KEY, *DELIVERY_ORDER, uuids.alias("uuids"))
    polls = materialize(
        last_per_key(deliveries, POLL_KEY, DELIVERY_ORDER).drop(*DELIVERY_ORDER)
    )
    previous_uuids = F.coalesce("previous.uuids", F.array())
    retained_count = F.size(F.array_intersect("uuids", previous_uuids)).cast("bigint")
    return _with_previous_poll(polls, F.struct("captured_at", "uuids")).select(
        *POLL_KEY,
        F.col("previous.captured_at").alias("previous_captured_at"),
        (F.size("uuids") - retained_count).alias("appeared"),
        retained_count.alias("stayed"),
        (F.size(previous_uuids) - retained_count).alias("cleared"),
    )


def region_overlaps(snapshots: DataFrame) -> DataFrame:
    """Count shared and per-region alerts for each pair of regions with alerts in common.

    Alerts are pre-aggregated by region combination, so pairs are generated once per combination
    instead of once per alert. Combination size is bounded by the number of polled regions.
    """
    combinations = materialize(
        explode_observations(snapshots, "uuid")
        .groupBy("uuid")
        .agg(F.sort_array(F.collect_set("region_code")).alias("regions"))
        .groupBy("regions")
        .count()
    )
    exploded = combinations.select(
        "*", F.posexplode("regions").alias("index", "region_a")
    )
    region_totals = exploded.groupBy("region_a").agg(F.sum("count").alias("alerts_a"))
    remaining_regions = F.slice("regions", F.col("index") + 2, F.size("regions"))
    return (
        exploded.select(
            "region_a", F.explode(remaining_regions).alias("region_b"), "count"
        )
        .groupBy("region_a", "region_b")
        .agg(F.sum("count").alias("shared_alerts"))
        .join(region_totals, "region_a")
        .join(region_totals.toDF("region_b", "alerts_b"), "region_b")
        .select("region_a", "region_b", "shared_alerts", "alerts_a", "alerts_b")
    )


def region_day_summary(archived: DataFrame) -> DataFrame:
    """Count archived snapshots, observations and distinct alerts per region and day."""
    exploded = archived.select(
        "region_code",
        "capture_date",
        "captured_at",
        observation_count(F.col("alerts")).alias("listed"),
        F.col("alerts.uuid").alias("uuids"),
    ).select("*", F.posexplode_outer("uuids").alias("index", "uuid"))
    is_first_in_snapshot = F.zeroifnull("index") == 0
    return exploded.groupBy("region_code", "capture_date").agg(
        F.count_if(is_first_in_snapshot).alias("snapshots"),
        F.sum(F.when(is_first_in_snapshot, F.col("listed"))).alias("observations"),
        F.count_distinct("uuid").alias("alerts"),
        F.min("captured_at").alias("first_captured_at"),
        F.max("captured_at").alias("last_captured_at"),
    )
