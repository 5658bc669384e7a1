"""Streaming queries, each run until all available input has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milepost.jobs.feed import scan_archive
from milepost.operators.snapshots import observation_count
from milepost.plans import inputs
from milepost.streaming import captures, feed
from milepost.workspace import new_temp_path


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    stream: Callable[..., StreamingQuery],
    *tables: str
) -> str:
    """Run a streaming query over the full input tables and return its output path."""
    output_path = new_temp_path(spark, "output")
    source_paths = [inputs.path(data_dir, name) for name in tables]
    stream(
        spark, *source_paths, output_path, new_temp_path(spark, "checkpoint")
    ).awaitTermination()
    return output_path


def stream_snapshot_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each landed snapshot to the archive exactly once and return the archive listing."""
    archive_path = _run_stream_to_completion(
        spark, data_dir, feed.archive_landed_snapshots, "feed_snapshots"
    )
    observations = observation_count(F.col("alerts")).alias("observations")
    return scan_archive(spark, archive_path).select(
        "snapshot_id", "archive_key", "region_code", "capture_date", observations
    )


def stream_distinct_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed to one row per alert version."""
    output_path = _run_stream_to_completion(
        spark, data_dir, feed.append_alert_versions, "feed_snapshots"
    )
    return spark.read.parquet(output_path)


def stream_hourly_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running observation counts per region, publication hour and alert type."""
    output_path = _run_stream_to_completion(
        spark, data_dir, feed.count_alerts_hourly, "feed_snapshots"
    )
    return feed.read_hourly_counts(spark, output_path)


def stream_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each alert's observations into episodes of continuous presence in the feed."""
    output_path = _run_stream_to_completion(
        spark, data_dir, feed.track_alert_presence, "feed_snapshots"
    )
    return feed.read_episodes(spark, output_path)


def stream_accident_jam_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join accidents to jams reported on the same street within the next 30 minutes."""
    output_path = _run_stream_to_completion(
        spark, data_dir, feed.pair_accidents_with_jams, "feed_snapshots"
    )
    return spark.read.parquet(output_path)


def stream_capture_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode incoming capture lines and count the decoded, rejected and skipped lines per file."""
    output_path = _run_stream_to_completion(
        spark, data_dir, captures.decode_arriving_captures, "alert_lines"
    )
    return captures.read_file_counts(spark, output_path)


def stream_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running daily counts of alerts and accidents per region polygon."""
    stream = captures.count_alerts_by_region
    output_path = _run_stream_to_completion(
        spark, data_dir, stream, "alert_lines", "feed_regions"
    )
    return captures.read_region_counts(spark, output_path)
