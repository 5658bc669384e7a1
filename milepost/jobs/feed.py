"""Feed snapshot jobs: exploratory analysis, archiving and persisted daily sketches."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from milepost.functions.times import DEFAULT_ZONE, Period
from milepost.operators.exploration import score_means, score_statistics
from milepost.operators.sketches import daily_alert_sketches
from milepost.operators.snapshots import enrich, filter_city, filter_period, flatten
from milepost.sinks.archive import SnapshotArchive
from milepost.sinks.incremental import RunLog
from milepost.sinks.quarantine import set_aside_documents
from milepost.sinks.tables import overwrite_parquet, replace_table
from milepost.sinks.text import write_csv
from milepost.sources.snapshots import read_snapshots, read_rejected_documents
from milepost.sources.tables import Table

log = logging.getLogger(__name__)


def _flatten_and_filter(
    snapshots: DataFrame, after: str, before: str, zone: str, city: str
) -> DataFrame:
    period = Period.strictly_between(after, before, zone)
    return filter_city(filter_period(flatten(snapshots), period), city)


def export_observations(
    spark: SparkSession,
    snapshots: str,
    export: str,
    after: str,
    before: str,
    zone: str = DEFAULT_ZONE,
    city: str = "",
) -> DataFrame:
    """Export alerts published strictly between two local dates to CSV, with local time features."""
    observations_df = _flatten_and_filter(
        read_snapshots(spark, snapshots), after, before, zone, city
    )
    enriched_df = enrich(observations_df.drop("region_code", "captured_at"), zone)
    write_csv(enriched_df, export)
    set_aside_documents(spark, snapshots, export)
    return enriched_df


def summarize_scores(
    spark: SparkSession,
    snapshots: str,
    reports: str,
    after: str,
    before: str,
    zone: str = DEFAULT_ZONE,
    city: str = "",
) -> None:
    """Report mean scores, and score statistics by type and subtype, between two local dates."""
    observations_df = _flatten_and_filter(
        read_snapshots(spark, snapshots), after, before, zone, city
    )
    write_csv(score_means(observations_df), f"{reports}/means")
    partition_cols = ["measure", "group_field"]
    write_csv(
        score_statistics(observations_df),
        f"{reports}/statistics",
        partition_by=partition_cols,
    )
    set_aside_documents(spark, snapshots, reports)


def quarantine_documents(
    spark: SparkSession, snapshots: str, quarantine: Table
) -> DataFrame:
    """Quarantine the feed documents that other jobs would reject, with their rejection reasons."""
    return replace_table(read_rejected_documents(spark, snapshots), quarantine)


def archive_snapshots(
    spark: SparkSession, snapshots: str, archive: str, keep_repeats: bool = False
) -> None:
    """Archive snapshots by region, date and time.

    Only the latest delivery of each snapshot is kept unless ``keep_repeats`` is set.
    """
    store = SnapshotArchive(spark, archive)
    write = store.append if keep_repeats else store.put
    write(read_snapshots(spark, snapshots))
    set_aside_documents(spark, snapshots, archive)


def scan_archive(
    spark: SparkSession,
    archive: str,
    regions: Sequence[str] = (),
    dates: Sequence[str] = (),
) -> DataFrame:
    """Read archived snapshots for the given regions and dates. An empty filter matches all."""
    return SnapshotArchive(spark, archive).scan(regions, dates)


def export_archive(
    spark: SparkSession,
    archive: str,
    table: Table,
    regions: Sequence[str] = (),
    dates: Sequence[str] = (),
) -> DataFrame:
    """Export archived snapshots for the given regions and dates to a separate table."""
    return replace_table(scan_archive(spark, archive, regions, dates), table)


def compact_archive(spark: SparkSession, archive: str) -> int:
    """Compact every region-day partition that has received new files."""
    partition_count = SnapshotArchive(spark, archive).compact()
    log.info("Compacted %d region-days", partition_count)
    return partition_count


def store_alert_sketches(spark: SparkSession, snapshots: str, store: str) -> DataFrame:
    """Append distinct-count sketches of alerts per region and day for new snapshots.

    Returns the sketches from all committed runs, which can be merged without rereading snapshots.
    """
    snapshots_df = read_snapshots(spark, snapshots)
    run_log = RunLog(spark, store)

    def write_batch(snapshot_ids_df: DataFrame, run_id: int) -> None:
        new_snapshots_df = snapshots_df.join(
            snapshot_ids_df, "snapshot_id", "left_semi"
        )
        overwrite_parquet(
            daily_alert_sketches(new_snapshots_df), run_log.run_path("sketches", run_id)
        )

    set_aside_documents(spark, snapshots, store)
    run_log.load(snapshots_df.select("snapshot_id"), write_batch)
    return run_log.committed("sketches")
