"""Tests for reading, exporting and profiling feed documents."""

import json
import random

import pandas as pd
import pytest

from milepost.jobs.alert_store import CurrentAlerts, merge_current_alerts
from milepost.jobs.all_keys import export_all_keys
from milepost.jobs.feed import (
    archive_snapshots,
    export_observations,
    quarantine_documents,
    summarize_scores,
)
from milepost.operators.snapshots import flatten, with_archive_key
from milepost.operators.statistics import describe_by
from milepost.sources.snapshots import read_snapshots
from tests.builders import (
    JULY_10_MILLIS,
    append_parquet_file,
    column,
    listed,
    records,
    rows,
    snapshot,
    snapshot_table,
    write_files,
)

FIRST_SNAPSHOT_PATH = "MA/2017-07-10/MA_2017-07-10_12-00-00.json"
SECOND_SNAPSHOT_PATH = "CA_N/2017-07-10/CA_N_2017-07-10_23-59-59.json"
EMPTY_SNAPSHOT_PATH = "MA/2017-07-11/MA_2017-07-11_00-00-00.json"
JULY = ("2017-07-01", "2017-07-29")


@pytest.fixture
def documents(tmp_path):
    full_alert = {
        "uuid": "a",
        "city": "Eastwick",
        "type": "JAM",
        "reportRating": 4,
        "roadType": 3,
        "reportDescription": 'slow, "very"\nslow',
        "location": {"y": 42.0, "x": -71.0},
        "pubMillis": JULY_10_MILLIS + 1_845_250,
        "unknownKey": [1],
    }
    payloads = {
        FIRST_SNAPSHOT_PATH: {
            "alerts": [None, full_alert],
            "startTime": "start",
            "endTimeMillis": 5,
        },
        SECOND_SNAPSHOT_PATH: {"alerts": [{"pubMillis": JULY_10_MILLIS, "uuid": "b"}]},
        EMPTY_SNAPSHOT_PATH: {"jams": []},
    }
    file_lines = {
        path: json.dumps(doc, indent=2).splitlines() for path, doc in payloads.items()
    }
    return write_files(tmp_path / "feed", file_lines)


def test_document_fields_are_resolved_by_name(spark, documents):
    flat_df = flatten(read_snapshots(spark, documents))
    fields = (
        "uuid",
        "alert_pos",
        "lon",
        "lat",
        "start_time",
        "end_time_millis",
        "region_code",
    )
    assert rows(flat_df, *fields) == [
        ("a", 2, -71.0, 42.0, "start", 5, "MA"),
        ("b", 1, None, None, None, None, "CA_N"),
    ]


def test_export_all_keys_discovers_keys_outside_schema(spark, documents, tmp_path):
    period = dict(zip(("after", "before"), JULY))
    alerts_df, _ = export_all_keys(
        spark, documents, str(tmp_path / "out"), snapshots=True, **period
    )
    assert rows(
        alerts_df, "uuid", "unknownKey", "endTimeMillis", "weekday", "road_label"
    ) == [
        ("a", "[1]", 5, 0, "Freeways"),
        ("b", None, None, 0, "N/A"),
    ]


def test_region_and_capture_time_are_parsed_from_file_name(spark, documents):
    keyed_df = with_archive_key(read_snapshots(spark, documents))
    assert column(keyed_df, "archive_key") == sorted(
        [FIRST_SNAPSHOT_PATH, SECOND_SNAPSHOT_PATH, EMPTY_SNAPSHOT_PATH]
    )
    assert len(set(column(keyed_df, "snapshot_id"))) == 3


def test_truncated_document_is_quarantined_and_mistyped_field_is_null(spark, tmp_path):
    # Both documents are intentionally malformed.
    truncated = '{"alerts":[{"uuid":"a"},{"uu'
    mistyped = '{"alerts":[{"magvar":"N","uuid":"b"}]}'
    feed_dir = write_files(
        tmp_path / "feed",
        {FIRST_SNAPSHOT_PATH: [truncated], SECOND_SNAPSHOT_PATH: [mistyped]},
    )
    snapshots_df = read_snapshots(spark, feed_dir)
    assert snapshots_df.count() == 1
    assert rows(flatten(snapshots_df), "uuid", "magvar") == [("b", None)]
    [(path, reason, text)] = rows(
        quarantine_documents(spark, feed_dir, str(tmp_path / "rejects"))
    )
    assert path.endswith(FIRST_SNAPSHOT_PATH) and (reason, text.strip()) == (
        "unreadable",
        truncated,
    )


def test_invalid_elements_are_skipped_and_misnamed_files_are_quarantined(
    spark, tmp_path
):
    # The non-object array elements and the last two file names are intentionally invalid.
    payload = '{"alerts":[{"uuid":"a"},5,"x",{"uuid":"b"}],"endTimeMillis":7}'
    file_names = [FIRST_SNAPSHOT_PATH, "notes.json", "_up.json"]
    feed_dir = write_files(tmp_path / "feed", dict.fromkeys(file_names, [payload]))
    actual = rows(
        flatten(read_snapshots(spark, feed_dir)), "uuid", "alert_pos", "end_time_millis"
    )
    assert actual == [("a", 1, 7), ("b", 4, 7)]
    for _ in range(2):
        archive_snapshots(spark, feed_dir, str(tmp_path / "archive"))
    rejected_df = spark.read.parquet(str(tmp_path / "archive/_quarantine/documents"))
    assert column(rejected_df, "reason") == ["hidden_name", "unknown_poll"]


def test_modified_file_with_same_name_is_a_new_snapshot(spark, tmp_path):
    table = str(tmp_path / "current")
    for alerts in ([{"uuid": "a"}], [{"uuid": "a"}, {"uuid": "b"}]):
        feed_dir = write_files(
            tmp_path / "feed", {FIRST_SNAPSHOT_PATH: [json.dumps({"alerts": alerts})]}
        )
        assert merge_current_alerts(spark, feed_dir, table)
    assert not merge_current_alerts(spark, f"{feed_dir}/MA", table)
    assert rows(CurrentAlerts(spark, table).read(), "uuid", "observations") == [
        ("a", 2),
        ("b", 1),
    ]


def test_read_snapshots_unions_directories_and_tables(spark, documents, tmp_path):
    table = append_parquet_file(
        tmp_path / "more.parquet", snapshot_table([snapshot(1, [listed("c")])])
    )
    combined_df = read_snapshots(spark, f"{documents}/MA", f"{documents}/CA_N", table)
    assert column(flatten(combined_df), "uuid") == ["a", "b", "c"]


def test_export_preserves_special_characters_and_adds_derived_columns(
    spark, documents, tmp_path
):
    export_observations(
        spark, documents, str(tmp_path / "out"), *JULY, "Asia/Tokyo", "Eastwick"
    )
    [record] = records(tmp_path / "out")
    assert record["report_description"] == 'slow, "very"\nslow'
    derived = [
        record[name] for name in ("local_time", "local_hour", "weekday", "road_label")
    ]
    assert derived == ["2017-07-10 21:30:45.250", "21.5125", "0", "Freeways"]


def test_score_reports_skip_missing_scores(spark, documents, tmp_path):
    summarize_scores(spark, documents, str(tmp_path / "out"), *JULY)
    assert records(tmp_path / "out/means") == [
        {"observations": "2", "mean_report_rating": "4.0", "mean_reliability": ""}
    ]
    [jam_stats] = records(
        tmp_path / "out/statistics/measure=report_rating/group_field=type"
    )
    assert (jam_stats["group_value"], jam_stats["n"], jam_stats["std"]) == (
        "JAM",
        "1",
        "",
    )


def test_describe_by_matches_pandas(spark):
    rng = random.Random(1)
    scores = [
        (rng.choice(["a", "A", "", None]), rng.randint(-5, 9)) for _ in range(300)
    ]
    scores += [
        ("a", None),
        ("one", 3),
        ("none", None),
        ("far", 10**9),
        ("far", 10**9 + 1),
    ]
    stats_df = describe_by(
        spark.createDataFrame(scores, "kind string, v int"), ["kind"], ["v"]
    )
    actual = stats_df.toPandas().set_index("group_value").sort_index().loc[:, "n":]
    expected = (
        pd.DataFrame(scores, columns=["kind", "v"]).groupby("kind")["v"].describe()
    )
    assert list(actual.index) == list(expected.index)
    assert actual.to_numpy() == pytest.approx(
        expected.to_numpy(), rel=1e-12, nan_ok=True
    )
