from datetime import date

import pytest

from milepost.jobs.feed import archive_snapshots, compact_archive, export_archive
from milepost.schemas.snapshots import SNAPSHOT_SCHEMA
from milepost.sinks import partitioned
from milepost.sinks.archive import SnapshotArchive
from tests.builders import (
    append_parquet_file,
    column,
    listed,
    rows,
    snapshot,
    snapshot_table,
    snapshots_df,
)

MINUTES_PER_DAY = 24 * 60


def list_files_by_partition(root) -> dict[str, list[str]]:
    """Return the Parquet files in each (region, date) partition."""
    partitions = sorted(root.glob("region_code=*/*"))
    return {
        str(path.relative_to(root)): sorted(map(str, path.glob("*.parquet")))
        for path in partitions
    }


def test_put_upserts_latest_delivery_and_preserves_other_keys(spark, tmp_path):
    archive = SnapshotArchive(spark, str(tmp_path))
    first_batch = [
        snapshot(1, delay=5),
        snapshot(2, minute=5),
        snapshot(3, region="RI"),
    ]
    archive.put(snapshots_df(spark, *first_batch))
    second_batch = [
        snapshot(4, delay=2),
        snapshot(5, minute=5, delay=900),
        snapshot(6, minute=10),
    ]
    archive.put(snapshots_df(spark, *second_batch))
    assert column(archive.scan(), "snapshot_id") == [1, 3, 5, 6]

    files_before = list_files_by_partition(tmp_path)
    archive.put(snapshots_df(spark, *first_batch, *second_batch))
    assert list_files_by_partition(tmp_path) == files_before


def test_scan_prunes_partitions_by_region_and_date(spark, tmp_path):
    snapshots = [
        snapshot(1),
        snapshot(2, minute=MINUTES_PER_DAY),
        snapshot(3, region="MA2"),
    ]
    root = str(tmp_path / "archive")
    archive_snapshots(
        spark,
        append_parquet_file(tmp_path / "in.parquet", snapshot_table(snapshots)),
        root,
    )
    archive = SnapshotArchive(spark, root)
    assert all("region_code=MA/" in path for path in archive.scan(["MA"]).inputFiles())
    assert archive.scan(["XX"]).isEmpty()

    [pruned_file] = (tmp_path / "archive/region_code=MA").glob("*07-10/*.parquet")
    pruned_file.write_bytes(b"made up: damaged, so that reading it would fail")
    export_df = export_archive(
        spark, root, str(tmp_path / "export"), ["MA"], ["2017-07-11"]
    )
    assert rows(export_df, "archive_key", "capture_date") == [
        ("MA/2017-07-11/MA_2017-07-11_12-00-00.json", date(2017, 7, 11))
    ]


@pytest.fixture
def scattered(spark, tmp_path):
    """Return an archive with a two-file and a single-file partition, plus its expected rows."""
    snapshots = [
        snapshot(1, [listed(), None]),
        snapshot(2, None, "RI"),
        snapshot(3, []),
    ]
    archive = SnapshotArchive(spark, str(tmp_path))
    archive.append(snapshots_df(spark, *snapshots[:2]))
    archive.append(snapshots_df(spark, *snapshots))
    return archive, rows(snapshots_df(spark, *snapshots))


def test_compaction_rewrites_only_partitions_with_new_files(spark, tmp_path, scattered):
    archive, expected = scattered
    fragmented, unchanged = (
        f"region_code={code}/capture_date=2017-07-10" for code in ("MA", "RI")
    )
    before = list_files_by_partition(tmp_path)
    assert compact_archive(spark, str(tmp_path)) == 1
    after = list_files_by_partition(tmp_path)
    assert (len(before[fragmented]), len(after[fragmented]), after[unchanged]) == (
        2,
        1,
        before[unchanged],
    )
    assert rows(archive.scan(), *SNAPSHOT_SCHEMA.names) == expected

    assert archive.compact() == 0
    assert list_files_by_partition(tmp_path) == after


def test_interrupted_compaction_does_not_lose_data(
    spark, tmp_path, scattered, monkeypatch
):
    archive, expected = scattered

    def clear_partition_and_interrupt(*_):
        for file in tmp_path.glob("region_code=MA/*/*.parquet"):
            file.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(partitioned, "write_partitioned", clear_partition_and_interrupt)
        archive.compact()
    assert rows(archive.scan(), *SNAPSHOT_SCHEMA.names) == expected

    archive.compact()
    assert rows(archive.scan(), *SNAPSHOT_SCHEMA.names) == expected
    assert [len(files) for files in list_files_by_partition(tmp_path).values()] == [
        1,
        1,
    ]


def test_snapshots_are_not_shuffled_before_write(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(partitioned, "write_partitioned", lambda df, *_: df.explain())
    duplicates = snapshot_table([snapshot(1), snapshot(2, delay=5)])
    archive_snapshots(
        spark,
        append_parquet_file(tmp_path / "in.parquet", duplicates),
        str(tmp_path / "archive"),
    )
    plan = capsys.readouterr().out
    assert "alerts" in plan and plan.count("Exchange") == plan.count(
        "BroadcastExchange"
    )
