"""Tests for distributed file listing and manifest-based batch and stream reads (synthetic data)."""

import gzip
import json
import os
from unittest.mock import Mock

import pytest

from milepost import files
from milepost.jobs.alert_store import AlertStore, load_alert_store
from milepost.jobs.capture_files import refresh_manifest, report_manifest_history
from milepost.jobs.feed import scan_archive
from milepost.limits import BYTES_PER_BLOCK, CHANGES_PER_COMPACTION, FOLDERS_PER_TASK
from milepost.sources import direct
from milepost.sources.lines import account_for_files, read_lines, scan_lines
from milepost.sources.listing import list_tree
from milepost.sources.manifest import Manifest
from milepost.sources.snapshots import read_snapshots, read_rejected_documents
from milepost.streaming import captures, feed
from tests.builders import (
    JULY_10_MILLIS,
    alert_line,
    column,
    line_rows,
    rows,
    write_files,
)

FILE_TREE = {
    "a.json": ["one", "", "three é"],
    "empty": [],
    "deep/er/b c+%20#.json": ["two"],
    "deep/_tmp/x/c": ["hidden by its folder"],
    ".d": ["hidden by its name"],
}


@pytest.fixture
def tree(tmp_path):
    return tmp_path / "in put"


@pytest.fixture
def manifest(tmp_path):
    return str(tmp_path / "captures.manifest")


@pytest.mark.parametrize(
    "way", ["one task", "a level at a time", "head start", "by Hadoop"]
)
def test_list_tree_lists_files_recursively(spark, tree, set_limit, monkeypatch, way):
    set_limit(FOLDERS_PER_TASK, 1 if way == "a level at a time" else 1000)
    if way == "by Hadoop":
        monkeypatch.setattr(direct.FileSystemCache, "reaches", lambda *_: False)
    listing = list_tree(
        spark, write_files(tree, FILE_TREE), head_start=2 * (way == "head start")
    )
    stats = {name: (tree / name).stat() for name in sorted(FILE_TREE)}
    assert rows(
        listing.selectExpr("file_path", "size", "unix_millis(modified)", "hidden")
    ) == [
        (
            name,
            stat.st_size,
            stat.st_mtime_ns // 10**6,
            "hidden" in "".join(FILE_TREE[name]),
        )
        for name, stat in stats.items()
    ]


def test_empty_directory_returns_no_rows(spark, tmp_path, manifest):
    assert read_lines(spark, str(tmp_path)).isEmpty()
    assert refresh_manifest(spark, str(tmp_path), manifest).isEmpty()
    assert read_lines(spark, manifest).isEmpty()


def test_refresh_is_incremental_and_recovers_from_interruption(
    spark, tree, monkeypatch
):
    input_dir = write_files(tree, FILE_TREE)
    manifest = str(tree / "kept inside.manifest")
    assert set(column(refresh_manifest(spark, input_dir, manifest), "change")) == {
        "added"
    }
    write_files(tree, {"new/e": ["1"], "empty": ["22"]})
    os.utime(tree / ".d", (0, 0))
    (tree / "a.json").unlink()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "rename", Mock(side_effect=InterruptedError))
        refresh_manifest(spark, input_dir, manifest)
    assert column(Manifest(spark, manifest).read(), "file_path") == sorted(FILE_TREE)

    assert rows(
        refresh_manifest(spark, input_dir, manifest).where("change <> 'unchanged'")
    ) == [
        (".d", "changed", 19, 19),
        ("a.json", "removed", 14, None),
        ("empty", "changed", 0, 3),
        ("new/e", "added", None, 2),
    ]
    assert spark.read.parquet(f"{manifest}/00000002").count() == 4
    assert (
        column(refresh_manifest(spark, input_dir, manifest), "change")
        == ["unchanged"] * 5
    )
    assert sorted(os.listdir(manifest)) == ["00000001", "00000002"]


def test_old_versions_stay_readable_and_restored_file_is_streamed_once(
    spark, tree, manifest, tmp_path, set_limit
):
    set_limit(CHANGES_PER_COMPACTION, 2)
    refresh_manifest(
        spark, write_files(tree, {"log": ["1"], "blinks": ["22"]}), manifest
    )
    (tree / "blinks").unlink()
    refresh_manifest(spark, write_files(tree, {"log": ["1", "333"]}), manifest)
    refresh_manifest(spark, write_files(tree, {"blinks": ["22"], "late": []}), manifest)

    assert rows(
        report_manifest_history(spark, manifest, str(tmp_path / "history"))
    ) == [
        (1, 2, 0, 0, 0, 2, 5),
        (2, 0, 0, 1, 1, 1, 6),
        (3, 1, 1, 0, 0, 3, 9),
    ]
    assert rows(read_lines(spark, f"{manifest}@1")) == [
        ("blinks", 1, "22"),
        ("log", 1, "1"),
    ]
    assert rows(Manifest(spark, f"{manifest}@2").read(), "file_path", "size") == [
        ("log", 6)
    ]

    output = str(tmp_path / "arrived")
    checkpoint = str(tmp_path / "state")
    writer = Manifest(spark, manifest).arrivals().writeStream.trigger(availableNow=True)
    writer.start(output, checkpointLocation=checkpoint).awaitTermination()
    assert column(spark.read.parquet(output), "file_path") == ["blinks", "late", "log"]


def test_pinned_manifest_rejects_refresh_and_streaming(spark, tree, manifest):
    with pytest.raises(ValueError, match="pinned"):
        refresh_manifest(spark, str(tree), f"{manifest}@1")
    with pytest.raises(ValueError, match="pinned"):
        Manifest(spark, f"{manifest}@1").arrivals()


def test_block_reads_include_only_manifest_files(spark, tree, manifest, set_limit):
    set_limit(BYTES_PER_BLOCK, 7)
    valid_files = FILE_TREE | {
        "big": [str(i) * (i % 5) for i in range(200)],
        "gone": ["x"],
    }
    write_files(tree, valid_files, "\r\n")
    edge_cases = {
        "z.gz": gzip.compress(b"1\n2"),
        "bad.gz": b"no gzip",
        "_marked": b"\xef\xbb\xbfm",
    }
    for name, content in edge_cases.items():
        (tree / name).write_bytes(content)
    refresh_manifest(spark, str(tree), manifest)
    write_files(
        tree, {"later": ["x"], "a.json": [*FILE_TREE["a.json"], "appended"]}, "\r\n"
    )
    (tree / "gone").unlink()

    del valid_files["gone"]
    expected = valid_files | {"z.gz": ["1", "2"], "_marked": ["m"]}
    assert rows(read_lines(spark, manifest, skip_unreadable=True)) == sorted(
        line_rows(expected)
    )
    status_df = account_for_files(scan_lines(spark, manifest, skip_unreadable=True))
    assert column(status_df.where("status = 'unreadable'"), "file_path") == [
        "bad.gz",
        "gone",
    ]


def test_staged_upload_is_loaded_once(spark, tree, manifest, tmp_path, caplog):
    input_dir = write_files(
        tree, {"_temporary/0/a.json": [alert_line()], "a.json": [alert_line()]}
    )
    store = str(tmp_path / "store")
    refresh_manifest(spark, input_dir, manifest)
    assert [load_alert_store(spark, path, store) for path in (manifest, input_dir)] == [
        True,
        False,
    ]
    assert AlertStore(spark, store).alerts().count() == 1
    assert "1 files with hidden names are waiting" in caplog.text


def test_capture_stream_processes_manifest_updates(spark, tree, manifest, tmp_path):
    output = str(tmp_path / "output")
    checkpoint = str(tmp_path / "checkpoint")
    for new_files in (
        {"a": [alert_line(), "junk"], "_up": ["x"], "bad.gz": ["x"]},
        {"empty": []},
    ):
        refresh_manifest(spark, write_files(tree, new_files), manifest)
        captures.decode_arriving_captures(
            spark, manifest, output, checkpoint
        ).awaitTermination()
    expected_counts = [("a", 2, 0, 1, 1), ("empty", 0, 0, 0, 0)]
    assert rows(captures.read_file_counts(spark, output)) == expected_counts
    assert rows(spark.read.parquet(f"{output}/waiting")) == [
        ("_up", None),
        ("bad.gz", 2),
    ]


def test_directory_and_manifest_return_same_documents(spark, tree, manifest, tmp_path):
    document = json.dumps(
        {"alerts": [{"pubMillis": JULY_10_MILLIS}]}, indent=1
    ).splitlines()
    names = ["MA/MA_2017-07-10_12-00-00.json", "misnamed.json", ".upload"]
    contents = dict.fromkeys(names, document) | {
        "RI_2017-07-10_12-00-00.json": document[:2]
    }
    input_dir = write_files(tree, contents)
    refresh_manifest(spark, input_dir, manifest)
    assert rows(read_snapshots(spark, manifest)) == rows(
        read_snapshots(spark, input_dir)
    )
    rejected = rows(read_rejected_documents(spark, input_dir), "file_path", "reason")
    assert len(rejected) == 3

    archive = str(tmp_path / "archive")
    counts = str(tmp_path / "counts")
    feed.archive_landed_snapshots(
        spark, manifest, archive, f"{archive}-state"
    ).awaitTermination()
    assert column(scan_archive(spark, archive), "region_code") == ["MA"]
    quarantine_df = spark.read.parquet(f"{archive}/_quarantine/documents")
    assert rows(quarantine_df, "file_path", "reason") == rejected
    feed.count_alerts_hourly(
        spark, manifest, counts, f"{counts}-state"
    ).awaitTermination()
    assert column(feed.read_hourly_counts(spark, counts), "observations") == [1]
