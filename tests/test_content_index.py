"""Tests that the content index prunes files without changing study results. All captures are synthetic."""

import os

import pytest

from milepost.functions.codes import SAFETY_SUBTYPES
from milepost.functions.times import Period
from milepost.jobs import alert_study
from milepost.jobs.capture_files import ContentIndex, index_captures, refresh_manifest
from milepost.operators.content_index import subtype_codes
from milepost.sources.lines import LineSource
from tests.builders import NOON_MILLIS, alert_line, column, rows, write_files

DAY_BOUNDS = (1496880000, 1496966400)
EARLY = NOON_MILLIS - 10**9
LATE = NOON_MILLIS + 10**9
CAPTURES = {
    "hit": [alert_line(), "junk"],
    "around": [alert_line(pubMillis=EARLY), alert_line(pubMillis=LATE)],
    "other_kind": [alert_line(subtype="NEW"), alert_line(street="Logjams Rd")],
    "other_day": [alert_line(pubMillis=LATE), f"cut {EARLY - 1}}}"],
    "old": [alert_line(pubMillis=EARLY)],
    "empty": [],
}


def _select_files(
    spark, captures_path: str, index_path: str, subtypes=SAFETY_SUBTYPES
) -> tuple:
    source = LineSource(spark, captures_path, skip_unreadable=True)
    result = alert_study.find_files_with_subtypes(
        source, subtypes, Period.of_seconds(*DAY_BOUNDS), index_path
    )
    counts = [
        result.counters[f"files_{name}"] for name in ("opened", "skipped", "unreadable")
    ]
    return column(result.files, "file_path"), *counts


def test_study_opens_only_candidate_files(spark, tmp_path):
    manifest_path = str(tmp_path / "in.manifest")
    index_path = str(tmp_path / "index")
    refresh_manifest(spark, write_files(tmp_path / "in", CAPTURES), manifest_path)
    index_captures(spark, manifest_path, index_path)
    columns = "file_path", "good_lines", "min_pub_millis", "min_stamp", subtype_codes()
    assert rows(ContentIndex(spark, index_path).read(), *columns) == [
        ("around", 2, EARLY, EARLY, [2]),
        ("empty", 0, None, None, []),
        ("hit", 1, NOON_MILLIS, NOON_MILLIS, [2]),
        ("old", 1, EARLY, EARLY, [2]),
        ("other_day", 1, LATE, EARLY - 1, [2]),
        ("other_kind", 1, NOON_MILLIS, NOON_MILLIS, [0]),
    ]
    # The manifest still lists this file, so any attempt to open it would count as a read failure.
    os.remove(tmp_path / "in" / "old")
    assert _select_files(spark, manifest_path, index_path) == (["hit"], 2, 4, 0)
    assert _select_files(spark, manifest_path, index_path, ["new"]) == (
        ["other_kind"],
        1,
        5,
        0,
    )

    output_paths = str(tmp_path / "subset"), str(tmp_path / "out")
    counters = alert_study.run_alert_study(
        spark, manifest_path, *output_paths, *DAY_BOUNDS, index=index_path
    ).counters
    columns = (
        "files_opened",
        "files_skipped",
        "files_unreadable",
        "files_matched",
        "decoded",
    )
    assert [counters[name] for name in columns] == [4, 2, 0, 2, 2]


def test_incremental_run_indexes_only_changed_files(spark, tmp_path, caplog):
    input_dir = write_files(tmp_path / "in", CAPTURES)
    index_path = str(tmp_path / "index")
    index_captures(spark, input_dir, index_path)
    write_files(
        tmp_path / "in",
        {"new": [alert_line()], "empty": [alert_line()], "bad.gz": ["x"]},
    )
    os.remove(tmp_path / "in" / "hit")
    assert _select_files(spark, input_dir, index_path) == (["empty", "new"], 4, 3, 1)

    caplog.clear()
    change_counts = {"added": 2, "changed": 1, "removed": 1, "unchanged": 4}
    read_counts = {"read": 2, "empty": 0, "unreadable": 1}
    expected = {
        f"files_{name}": count for name, count in (change_counts | read_counts).items()
    }
    assert index_captures(spark, input_dir, index_path) == expected
    assert "unreadable file bad.gz" in caplog.text
    assert "hit" not in column(ContentIndex(spark, index_path).read(), "file_path")


@pytest.mark.parametrize(
    "job", [alert_study.write_subtype_subset, alert_study.extract_subtypes]
)
def test_subtype_jobs_log_corrupt_file(spark, tmp_path, caplog, job):
    input_dir = write_files(
        tmp_path / "in", {"a": [alert_line()], "bad.gz": ["no gzip"]}
    )
    assert job(spark, input_dir, str(tmp_path / "out"), *DAY_BOUNDS).count() == 1
    assert (
        "unreadable file bad.gz" in caplog.text and "Unreadable files: 1" in caplog.text
    )
