"""Streaming jobs for incoming feed snapshots. Each resumes from its checkpoint without losing or
duplicating rows, and produces the same result regardless of arrival order or batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.codes import ACCIDENT, JAM, type_code
from milepost.functions.times import (
    HOUR_MILLIS,
    MINUTE_MILLIS,
    is_valid_timestamp,
    time_bucket,
)
from milepost.limits import STREAM_JOIN_SHARES
from milepost.operators.exploration import filter_named_streets
from milepost.operators.snapshots import explode_observations
from milepost.sinks.archive import SnapshotArchive
from milepost.sinks.quarantine import quarantine_rejects
from milepost.sources.manifest import is_manifest
from milepost.sources.snapshots import (
    read_listed_documents,
    split_documents,
    with_hidden_documents,
)
from milepost.sources.tables import is_parquet
from milepost.streaming.runtime import (
    SkippedFileFinder,
    document_stream,
    file_stream,
    for_each_batch,
    snapshot_stream,
    start,
    with_join_defaults,
)
from milepost.streaming.thinning import deduplicate_stream
from milepost.streaming.totals import RunningTotals
from milepost.workspace import materialize

_PRESENCE_KEY = ("uuid", "slot")
_HOUR_KEY = ("region_code", "hour_start", "alert_type")

# Presence is stored in 15-minute buckets, which is also the maximum gap within an episode.
_EPISODE_GAP_MILLIS = 15 * MINUTE_MILLIS


def _start_append_stream(
    rows: DataFrame, table: str, checkpoint: str, every: str
) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").option("path", table)
    return start(writer, checkpoint, every)


def archive_landed_snapshots(
    spark: SparkSession,
    landing: str,
    archive: str,
    checkpoint: str,
    every: str = "",
    one_per_line: bool = False,
) -> StreamingQuery:
    """Archive each snapshot exactly once by region and date, however late it arrives.

    Rejected documents are written to the archive's quarantine in the same batch.
    """
    skipped_file_finder = SkippedFileFinder(landing)

    def archive_batch(batch_df: DataFrame, batch_id: int) -> None:
        documents_df = (
            read_listed_documents(batch_df, one_per_line)
            if is_manifest(landing)
            else batch_df
        )
        if not is_parquet(landing):
            documents_df = materialize(documents_df)
            rejected_df = split_documents(documents_df).rejected
            listing_df = (
                batch_df
                if is_manifest(landing)
                else skipped_file_finder.if_due(batch_df.sparkSession)
            )
            if listing_df is not None:
                rejected_df = with_hidden_documents(rejected_df, listing_df)
            quarantine_rejects(rejected_df, archive)
        SnapshotArchive(batch_df.sparkSession, archive).append(
            split_documents(documents_df).valid
        )

    if is_manifest(landing):
        return start(
            for_each_batch(file_stream(spark, landing), archive_batch),
            checkpoint,
            every,
        )
    documents_df = document_stream(spark, landing, one_per_line)
    return start(for_each_batch(documents_df, archive_batch), checkpoint, every)


def append_alert_versions(
    spark: SparkSession, landing: str, table: str, checkpoint: str, every: str = ""
) -> StreamingQuery:
    """Append each combination of uuid, publication time, type and subtype when first seen."""
    fields = ("uuid", "pub_millis", "type", "subtype")
    observations_df = explode_observations(snapshot_stream(spark, landing), *fields)
    versions_df = observations_df.where(is_valid_timestamp(F.col("pub_millis"))).select(
        *fields
    )
    return _start_append_stream(
        deduplicate_stream(versions_df), table, checkpoint, every
    )


def count_alerts_hourly(
    spark: SparkSession, landing: str, table: str, checkpoint: str, every: str = ""
) -> StreamingQuery:
    """Maintain observation counts and mean reliability by region, UTC publication hour and type."""
    pub_millis = F.col("pub_millis")
    hour_start = F.timestamp_millis(time_bucket(pub_millis, HOUR_MILLIS) * HOUR_MILLIS)
    totals_df = (
        explode_observations(
            snapshot_stream(spark, landing), "pub_millis", "type", "reliability"
        )
        .where(is_valid_timestamp(pub_millis))
        .withColumns({"hour_start": hour_start, "alert_type": type_code(F.col("type"))})
        .groupBy(*_HOUR_KEY)
        .agg(
            F.count("*").alias("observations"),
            F.avg("reliability").alias("mean_reliability"),
        )
    )
    return RunningTotals(spark, table, _HOUR_KEY).follow(totals_df, checkpoint, every)


def read_hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    return RunningTotals(spark, table, _HOUR_KEY).read()


def track_alert_presence(
    spark: SparkSession, landing: str, table: str, checkpoint: str, every: str = ""
) -> StreamingQuery:
    """Track when each alert was present in the feed, for use by :func:`read_episodes`.

    State is keyed by alert and 15-minute bucket. Unlike session windows, buckets are aggregated
    before the shuffle, and a late snapshot updates one row instead of retracting others.
    """
    totals_df = (
        explode_observations(snapshot_stream(spark, landing), "uuid", "reliability")
        .groupBy(
            "uuid",
            time_bucket(F.unix_millis("captured_at"), _EPISODE_GAP_MILLIS).alias(
                "slot"
            ),
        )
        .agg(
            F.min("captured_at").alias("first_seen"),
            F.max("captured_at").alias("last_seen"),
            F.count("*").alias("observations"),
            F.max("reliability").alias("max_reliability"),
        )
    )
    return RunningTotals(spark, table, _PRESENCE_KEY).follow(
        totals_df, checkpoint, every
    )


def read_episodes(spark: SparkSession, table: str) -> DataFrame:
    """Sessionize each alert's presence into episodes. A gap over 15 minutes starts a new one."""
    alert_window = Window.partitionBy("uuid").orderBy("slot")
    gap_micros = F.unix_micros("first_seen") - F.unix_micros(
        F.lag("last_seen").over(alert_window)
    )
    return (
        RunningTotals(spark, table, _PRESENCE_KEY)
        .read()
        .withColumn("resumes", gap_micros > 1000 * _EPISODE_GAP_MILLIS)
        .withColumn("episode", F.count_if("resumes").over(alert_window))
        .groupBy("uuid", "episode")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("observations").alias("observations"),
            F.max("max_reliability").alias("max_reliability"),
        )
        .drop("episode")
    )


def pair_accidents_with_jams(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    every: str = "",
    minutes: int = 30,
) -> StreamingQuery:
    """Append same-street accident-jam pairs where the jam was published up to ``minutes`` later."""
    window_millis = minutes * MINUTE_MILLIS
    num_salts = STREAM_JOIN_SHARES.of(spark)
    fields = ("uuid", "type", "city", "street", "pub_millis")
    observations_df = filter_named_streets(
        explode_observations(snapshot_stream(spark, landing), *fields)
    )
    observations_df = observations_df.where(is_valid_timestamp(F.col("pub_millis")))

    def get_distinct_alerts(code: int, prefix: str) -> DataFrame:
        filtered_df = observations_df.where(type_code(F.col("type")) == code)
        columns = (
            "city",
            "street",
            f"uuid AS {prefix}_uuid",
            f"pub_millis AS {prefix}_pub_millis",
        )
        return deduplicate_stream(filtered_df.selectExpr(*columns))

    # A matching jam is in the accident's time bucket or the next one, so the join never scans a
    # street's full history.
    bucket = time_bucket(F.col("accident_pub_millis"), window_millis)
    accidents_df = (
        get_distinct_alerts(ACCIDENT, "accident")
        .withColumn("slot", F.explode(F.array(bucket, bucket + 1)))
        .withColumn("share", F.explode(F.lit(list(range(num_salts)))))
    )
    jams_df = get_distinct_alerts(JAM, "jam").withColumns(
        {
            "slot": time_bucket(F.col("jam_pub_millis"), window_millis),
            "share": F.pmod(F.hash("jam_uuid", "jam_pub_millis"), F.lit(num_salts)),
        }
    )
    pairs_df = (
        accidents_df.join(jams_df, ["city", "street", "slot", "share"])
        .where(
            (F.col("jam_pub_millis") - F.col("accident_pub_millis")).between(
                0, window_millis
            )
        )
        .where("accident_uuid <> jam_uuid")
        .drop("slot", "share")
    )
    return _start_append_stream(with_join_defaults(pairs_df), table, checkpoint, every)
