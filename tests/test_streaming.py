"""Streaming results match batch results regardless of arrival order, restarts and replays."""

import json
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from milepost.jobs.feed import scan_archive
from milepost.limits import BATCHES_PER_BASELINE, BYTES_PER_BATCH
from milepost.operators.snapshots import observation_count
from milepost.plans import streams_sql as sql
from milepost.streaming import captures, feed
from milepost.streaming.runtime import read_batches
from tests.builders import (
    append_parquet_file,
    alert_line,
    listed,
    rows,
    snapshot,
    snapshot_table,
    write_files,
)
from tests.duck import assert_same_rows


def read_table(spark, table):
    return spark.read.parquet(table)


def read_archive(spark, archive):
    observations = observation_count(F.col("alerts")).alias("observations")
    keys = ("snapshot_id", "archive_key", "region_code", "capture_date")
    return scan_archive(spark, archive).select(*keys, observations)


STREAMS = [
    (feed.archive_landed_snapshots, read_archive, sql.STREAM_SNAPSHOT_ARCHIVE),
    (feed.append_alert_versions, read_table, sql.STREAM_DISTINCT_ALERTS),
    (feed.count_alerts_hourly, feed.read_hourly_counts, sql.STREAM_HOURLY_ALERT_COUNTS),
    (feed.track_alert_presence, feed.read_episodes, sql.STREAM_ALERT_EPISODES),
    (feed.pair_accidents_with_jams, read_table, sql.STREAM_ACCIDENT_JAM_PAIRS),
    (
        captures.decode_arriving_captures,
        captures.read_file_counts,
        sql.STREAM_CAPTURE_DECODE,
    ),
    (
        captures.count_alerts_by_region,
        captures.read_region_counts,
        sql.STREAM_REGION_COUNTS,
    ),
]


def delete_last_commit(checkpoint: Path) -> None:
    """Simulate a crash after the last micro-batch was written but before it was committed."""
    last_batch_id = max(
        int(file.name) for file in (checkpoint / "commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    "stream, read, statement", STREAMS, ids=[s[0].__name__ for s in STREAMS]
)
def test_out_of_order_stream_matches_batch_after_crash(
    spark, odd_dir, tmp_path, stream, read, statement
):
    source = "feed_snapshots" if stream.__module__ == feed.__name__ else "alert_lines"
    static_inputs = (
        [f"{odd_dir}/feed_regions.parquet"]
        if stream is captures.count_alerts_by_region
        else []
    )
    table = pq.read_table(f"{odd_dir}/{source}.parquet")
    arrival_order = random.Random(5).sample(range(table.num_rows), table.num_rows)
    output = str(tmp_path / "output")
    checkpoint = tmp_path / "checkpoint"

    landing_dir = append_parquet_file(
        tmp_path / "landing.parquet", table.take(arrival_order[::2])
    )
    stream(
        spark, landing_dir, *static_inputs, output, str(checkpoint)
    ).awaitTermination()
    delete_last_commit(checkpoint)
    append_parquet_file(tmp_path / "landing.parquet", table.take(arrival_order[1::2]))
    for _ in range(2):
        stream(
            spark, landing_dir, *static_inputs, output, str(checkpoint)
        ).awaitTermination()
    assert_same_rows(read(spark, output), statement, odd_dir)


def test_late_snapshot_merges_two_episodes(spark, tmp_path):
    table = str(tmp_path / "presence")
    checkpoint = str(tmp_path / "checkpoint")
    on_time = [snapshot(1, [listed()], minute=0), snapshot(2, [listed()], minute=30)]
    late = [snapshot(3, [listed(reliability=9)], minute=15, delay=9000)]
    for snapshots, expected in ((on_time, [(1, 7), (1, 7)]), (late, [(3, 9)])):
        landing_dir = append_parquet_file(
            tmp_path / "landing.parquet", snapshot_table(snapshots)
        )
        feed.track_alert_presence(
            spark, landing_dir, table, checkpoint
        ).awaitTermination()
        assert (
            rows(feed.read_episodes(spark, table), "observations", "max_reliability")
            == expected
        )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def run_stream_join(spark, base_dir: Path, alerts: list[dict]):
    """Ingest a snapshot and return the last batch's join state metrics and all pairs so far."""
    landing_dir = append_parquet_file(
        base_dir / "landing.parquet", snapshot_table([snapshot(1, alerts)])
    )
    table = str(base_dir / "pairs")
    checkpoint = str(base_dir / "checkpoint")
    query = feed.pair_accidents_with_jams(spark, landing_dir, table, checkpoint)
    query.awaitTermination()
    [join_metrics] = [
        op for op in query.lastProgress.stateOperators if "Join" in op.operatorName
    ]
    return join_metrics, rows(read_table(spark, table), "accident_uuid", "jam_uuid")


def test_stream_join_uses_one_state_store_per_partition(spark, tmp_path):
    jam = listed("j", type="jam")
    edge_cases = [
        None,
        listed(None),
        listed("b", street=None),
        listed("c", pub_millis=None),
        listed("j"),
    ]
    join_metrics, pairs = run_stream_join(
        spark, tmp_path, [listed("a"), listed("a"), jam, jam, *edge_cases]
    )
    assert pairs == [("a", "j")]
    assert join_metrics.numStateStoreInstances == join_metrics.numShufflePartitions


@pytest.mark.parametrize(
    "key, value",
    [
        ("join.stateFormatVersion", "2"),
        (
            "stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
        ),
    ],
)
def test_stream_join_resumes_from_different_state_format_or_provider(
    spark, tmp_path, key, value
):
    spark.conf.set(f"spark.sql.streaming.{key}", value)
    try:
        assert run_stream_join(spark, tmp_path, [listed("a")])[1] == []
    finally:
        spark.conf.unset(f"spark.sql.streaming.{key}")
    assert run_stream_join(spark, tmp_path, [listed("a"), listed("j", type="JAM")])[
        1
    ] == [("a", "j")]


def test_totals_are_preserved_across_baseline_and_replay(spark, tmp_path, set_limit):
    set_limit(BATCHES_PER_BASELINE, 2)
    set_limit(BYTES_PER_BATCH, 1)
    table = tmp_path / "counts"
    checkpoint = tmp_path / "checkpoint"

    def ingest_and_read_counts(*regions):
        for region in regions:
            batch = snapshot_table([snapshot(1, [listed()], region)])
            landing_dir = append_parquet_file(tmp_path / "landing.parquet", batch)
        feed.count_alerts_hourly(
            spark, landing_dir, str(table), str(checkpoint)
        ).awaitTermination()
        return rows(
            feed.read_hourly_counts(spark, str(table)), "region_code", "observations"
        )

    assert ingest_and_read_counts("MA", "RI") == [("MA", 1), ("RI", 1)]
    assert (table / "baselines/batch=1").exists()
    delete_last_commit(checkpoint)
    assert ingest_and_read_counts("MA") == [("MA", 2), ("RI", 1)]


def test_documents_are_archived_regardless_of_file_age(spark, tmp_path):
    archive = str(tmp_path / "archive")
    checkpoint = str(tmp_path / "checkpoint")
    document = [json.dumps({"alerts": [{"uuid": "a"}]})]
    landing_dir = write_files(
        tmp_path / "landing", {"MA_2017-07-10_12-00-00.json": document}
    )
    feed.archive_landed_snapshots(
        spark, landing_dir, archive, checkpoint
    ).awaitTermination()

    write_files(tmp_path / "landing", {"old/RI_2017-01-01_00-00-00.json": document})
    write_files(tmp_path / "landing", {".upload": document, "misnamed.json": document})
    os.utime(f"{landing_dir}/old/RI_2017-01-01_00-00-00.json", (1483228800, 1483228800))
    feed.archive_landed_snapshots(
        spark, landing_dir, archive, checkpoint
    ).awaitTermination()
    assert rows(read_archive(spark, archive), "archive_key", "observations") == [
        ("MA/2017-07-10/MA_2017-07-10_12-00-00.json", 1),
        ("RI/2017-01-01/RI_2017-01-01_00-00-00.json", 1),
    ]
    rejected_df = spark.read.parquet(f"{archive}/_quarantine/documents")
    assert rows(rejected_df, "reason") == [("hidden_name",), ("unknown_poll",)]


def test_running_stream_decodes_capture_files_as_they_arrive(spark, tmp_path):
    landing_dir = write_files(
        tmp_path / "landing", {"a.json": ['{"jams":[]}', alert_line(), "junk"]}
    )
    output = str(tmp_path / "output")
    checkpoint = str(tmp_path / "checkpoint")
    query = captures.decode_arriving_captures(
        spark, landing_dir, output, checkpoint, "0.2 seconds"
    )
    try:
        query.processAllAvailable()
        write_files(tmp_path / "upload", {"b.json": [alert_line()]})
        (tmp_path / "upload").rename(tmp_path / "landing" / "new")
        query.processAllAvailable()
    finally:
        query.stop()
    decoded_df = read_batches(spark, f"{output}/alerts")
    assert rows(decoded_df, "file_path", "line_no") == [
        ("a.json", 2),
        ("new/b.json", 1),
    ]
    rejected_df = read_batches(spark, f"{output}/quarantine")
    assert rows(rejected_df) == [("a.json", 3, "not_json_object", "junk")]


def test_empty_files_are_counted_and_hidden_or_corrupt_files_are_reported(
    spark, tmp_path
):
    output = str(tmp_path / "output")
    checkpoint = str(tmp_path / "checkpoint")
    # bad.gz is synthetic and intentionally not a valid gzip file.
    for files in (
        {"a": ["junk"], "empty": [], "_up": ["x"], "bad.gz": ["x"]},
        {"also_empty": []},
    ):
        landing_dir = write_files(tmp_path / "landing", files)
        captures.decode_arriving_captures(
            spark, landing_dir, output, checkpoint
        ).awaitTermination()
    expected_counts = [
        ("a", 1, 0, 0, 1),
        ("also_empty", 0, 0, 0, 0),
        ("empty", 0, 0, 0, 0),
    ]
    assert rows(captures.read_file_counts(spark, output)) == expected_counts
    assert rows(spark.read.parquet(f"{output}/waiting")) == [
        ("_up", None),
        ("bad.gz", 2),
    ]
