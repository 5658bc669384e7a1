"""Queries over the feed's snapshots and their archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.times import Period
from milepost.jobs import feed
from milepost.jobs.alert_store import CurrentAlerts
from milepost.operators import (
    exploration,
    feed_health,
    incidents,
    regions,
    sketches,
    snapshots,
)
from milepost.plans import inputs
from milepost.sinks.archive import SnapshotArchive
from milepost.workspace import new_temp_path

# The standard exploration period. Both bounds are at midnight local time.
FOUR_JULY_WEEKS = ("2017-07-01", "2017-07-29")
HOME_REGION = "MA"
HOME_CITY = "Port Alderwick, MA"


def _snapshots_path(data_dir: str) -> str:
    return inputs.path(data_dir, "feed_snapshots")


def _read_july_observations(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    observations = snapshots.explode_observations(
        inputs.snapshots(spark, data_dir), "pub_millis", *fields
    )
    return snapshots.filter_period(
        observations, Period.strictly_between(*FOUR_JULY_WEEKS)
    )


def _batch_by_landing_time(
    spark: SparkSession, data_dir: str, count: int
) -> list[DataFrame]:
    return inputs.split_into_batches(
        inputs.snapshots(spark, data_dir), F.unix_seconds("landed_at"), count
    )


def _archive_and_read(
    spark: SparkSession, data_dir: str, *region_codes: str
) -> DataFrame:
    archive_path = new_temp_path(spark, "archive")
    feed.archive_snapshots(spark, _snapshots_path(data_dir), archive_path)
    archived = feed.scan_archive(spark, archive_path, region_codes)
    return archived.withColumn(
        "observations", snapshots.observation_count(F.col("alerts"))
    )


def flatten_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all snapshots to one row per alert observation."""
    return snapshots.flatten(inputs.snapshots(spark, data_dir))


def snapshot_exploration_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export four weeks of July alerts with local time, calendar features and road labels."""
    export_path = new_temp_path(spark, "export")
    return feed.export_observations(
        spark, _snapshots_path(data_dir), export_path, *FOUR_JULY_WEEKS
    )


def snapshot_exploration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rating, reliability and confidence by type and by subtype over four weeks in July."""
    observations = _read_july_observations(
        spark, data_dir, "type", "subtype", *exploration.SCORES
    )
    return exploration.score_statistics(observations)


def score_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall mean rating and reliability over four weeks in July."""
    return exploration.score_means(
        _read_july_observations(spark, data_dir, "report_rating", "reliability")
    )


def city_daily_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate one city's alerts by local date and type over four weeks in July."""
    observations = _read_july_observations(
        spark, data_dir, "city", "type", "uuid", "reliability"
    )
    return exploration.daily_alerts(snapshots.filter_city(observations, HOME_CITY))


def weekday_hour_road_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts by road type, local weekday and hour."""
    return exploration.road_profile(inputs.snapshots(spark, data_dir))


def top_accident_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top ten streets by accident alert count."""
    return exploration.top_accident_streets(inputs.snapshots(spark, data_dir))


def snapshot_archive_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each poll by region, date and time key, and list the archived snapshots."""
    return _archive_and_read(spark, data_dir).select(
        "archive_key", "region_code", "capture_date", "snapshot_id", "observations"
    )


def archive_prefix_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all snapshots and read one region back."""
    window_cols = ("start_time_millis", "end_time_millis")
    return _archive_and_read(spark, data_dir, HOME_REGION).select(
        "archive_key", "capture_date", "snapshot_id", *window_cols, "observations"
    )


def archive_daily_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all delivered snapshots in batches, then compact and summarise the archive."""
    archive = SnapshotArchive(spark, new_temp_path(spark, "archive"))
    for batch in _batch_by_landing_time(spark, data_dir, 3):
        archive.append(batch)
    archive.compact()
    return feed_health.region_day_summary(archive.scan())


def current_alerts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the snapshots, in order of landing, into the table of current alerts."""
    current_alerts = CurrentAlerts(spark, new_temp_path(spark, "current"))
    for batch in _batch_by_landing_time(spark, data_dir, 3):
        current_alerts.merge(batch)
    return current_alerts.read()


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the alerts added, retained and cleared between consecutive polls."""
    return feed_health.poll_changes(inputs.snapshots(spark, data_dir))


def feed_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in each region's five-minute polls."""
    return feed_health.poll_gaps(inputs.snapshots(spark, data_dir))


def region_overlap_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts duplicated across each pair of regions."""
    return feed_health.region_overlaps(inputs.snapshots(spark, data_dir))


def region_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the alerts delivered for each region fall within its polygon."""
    polygons = inputs.table(spark, data_dir, "feed_regions")
    return regions.coverage_audit(flatten_snapshots(spark, data_dir), polygons)


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accident alerts into incidents."""
    return incidents.incident_clusters(inputs.snapshots(spark, data_dir))


def accident_hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous zones of grid cells with high accident alert counts."""
    return incidents.hotspot_zones(inputs.snapshots(spark, data_dir))


def approx_distinct_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct alert counts, by region and overall, from stored daily sketches."""
    daily_sketches = feed.store_alert_sketches(
        spark, _snapshots_path(data_dir), new_temp_path(spark, "sketches")
    )
    return sketches.monthly_distinct_alerts(daily_sketches)


def approx_alert_age_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of alert age at capture time, by alert type."""
    return sketches.alert_age_quartiles(inputs.snapshots(spark, data_dir))


def approx_frequent_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the streets that account for more than 0.1% of all observations."""
    return sketches.frequent_streets(inputs.snapshots(spark, data_dir))
