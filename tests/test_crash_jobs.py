"""Tests for the crash jobs, using directories of synthetic crash files."""

from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException

from milepost import files
from milepost.jobs import crashes
from milepost.operators.crashes import diff_cases, get_latest_records, parse_crashes
from milepost.schemas.crashes import CRASH_COLUMNS
from milepost.sinks.tables import write_version
from milepost.sources.lines import read_lines
from milepost.sources.tables import scan_table
from milepost.versions import VersionedTable
from tests.builders import CRASH_HEADER, column, crash_line, rows, write_files


def test_load_sets_crash_datetime_only_when_valid(spark, tmp_path):
    cases = [
        {},
        {"hour": 24},
        {"hour": 99},
        {"minute": 60},
        {"month": 2, "day": 30},
        {"year": 0},
    ]
    lines = [
        CRASH_HEADER,
        *[crash_line(**case) for case in cases],
        crash_line(year=2016),
        "cut,",
    ]
    input_dir = write_files(tmp_path / "in", {"accident.csv": lines}, "\r\n")
    quarantine_path = str(tmp_path / "rejects")

    result = crashes.load_crashes(spark, input_dir, "crashes", quarantine_path)
    assert column(result.valid, "crash_datetime") == [None] * 6 + [
        datetime(2015, 1, 1, 1, 1)
    ]
    assert rows(result.rejected, "line_no", "reason", "line") == [
        (9, "field_count", "cut,")
    ]

    crashes.load_crashes(spark, input_dir, "crashes", quarantine_path, last_year=2016)
    assert rows(
        spark.table("crashes").selectExpr("count(*)", "count(crash_datetime)")
    ) == [(7, 2)]


def test_load_state_codes_reads_headerless_csv_and_fails_on_missing_file(
    spark, tmp_path
):
    input_dir = write_files(tmp_path / "in", {"states.csv": ["1,Northia", "2,"]})
    table_path = str(tmp_path / "states")
    quarantine_path = str(tmp_path / "rejects")
    valid_df, rejected_df = crashes.load_state_codes(
        spark, f"{input_dir}/states.csv", table_path, quarantine_path
    )
    assert rows(rejected_df, "reason", "field_name") == [("empty", "statename")]
    with pytest.raises(AnalysisException):
        crashes.load_state_codes(
            spark, f"{input_dir}/missing.csv", table_path, quarantine_path
        )
    assert rows(valid_df) == [("states.csv", 1, 1, "Northia")]


def test_release_merge_is_order_independent_and_idempotent(spark, tmp_path):
    table_path = str(tmp_path / "current")
    restated = [
        CRASH_HEADER,
        crash_line(st_case=1, fatals=3),
        crash_line(st_case=2, fatals="?"),
    ]
    input_dir = write_files(tmp_path / "in", {"release2/a.csv": restated})
    assert crashes.merge_crash_releases(spark, input_dir, table_path)

    original = [
        CRASH_HEADER,
        crash_line(st_case=1),
        crash_line(st_case=2),
        crash_line(st_case=2),
    ]
    write_files(tmp_path / "in", {"release1/a.csv": original})
    assert crashes.merge_crash_releases(spark, input_dir, table_path)
    assert not crashes.merge_crash_releases(spark, input_dir, table_path)

    current = crashes.CurrentCrashes(spark, table_path)
    columns = ("st_case", "fatals", "release_no", "first_release_no", "versions")
    assert rows(current.read(), *columns) == [(1, 3, 2, 1, 2), (2, 1, 1, 1, 2)]
    assert set(CRASH_COLUMNS) < set(current.read().columns)
    assert rows(current.quarantine(), "line_no", "field_name") == [(3, "fatals")]


@pytest.mark.parametrize("order", [(1, 2), (2, 1)])
def test_merges_individual_release_directories(spark, tmp_path, order):
    releases = {
        f"release{n}/accident.csv": [CRASH_HEADER, crash_line(fatals=n)] for n in order
    }
    input_dir = write_files(tmp_path / "in", releases)
    table_path = str(tmp_path / "current")
    for release_no in order:
        assert crashes.merge_crash_releases(
            spark, f"{input_dir}/release{release_no}", table_path
        )
    assert not crashes.merge_crash_releases(spark, input_dir, table_path)
    assert rows(
        crashes.CurrentCrashes(spark, table_path).read(), "fatals", "versions"
    ) == [(2, 2)]


def test_merge_rejects_file_without_release_number(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"accident.csv": [CRASH_HEADER, crash_line()]}
    )
    with pytest.raises(ValueError, match="release_no"):
        crashes.merge_crash_releases(spark, input_dir, str(tmp_path / "current"))
    assert crashes.merge_crash_releases(
        spark, input_dir, str(tmp_path / "current"), release_no=4
    )


def test_publishes_one_version_per_release_and_diffs_versions(
    spark, tmp_path, monkeypatch
):
    table_path = str(tmp_path / "crashes")
    report_path = str(tmp_path / "report")
    first_release = [CRASH_HEADER, crash_line(st_case=1), crash_line(st_case=2)]
    input_dir = write_files(tmp_path / "in", {"release1/a.csv": first_release})
    assert crashes.publish_crash_releases(spark, input_dir, table_path) == [1]

    reformatted = crash_line(st_case=2, fatals="01", latitude="40.2000001")
    later_releases = {
        "release2/a.csv": [
            CRASH_HEADER,
            crash_line(st_case=1, fatals=3, day=2),
            reformatted,
        ],
        "release4/a.csv": [
            CRASH_HEADER,
            crash_line(st_case=3),
            crash_line(st_case=2, day="?"),
        ],
    }
    write_files(tmp_path / "in", later_releases)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "rename", Mock(side_effect=InterruptedError))
        crashes.publish_crash_releases(spark, input_dir, table_path)
    assert rows(scan_table(spark, table_path), "st_case", "fatals") == [(1, 1), (2, 1)]

    assert crashes.publish_crash_releases(spark, input_dir, table_path) == [2, 4]
    assert rows(scan_table(spark, table_path), "st_case", "fatals") == [
        (1, 3),
        (2, 1),
        (3, 1),
    ]
    assert rows(
        crashes.compare_crash_versions(spark, table_path, 4, 1, report_path)
    ) == [
        (2015, 1, "restated", ["day", "fatals"], 1, 1, 3),
        (2015, 3, "removed", [], None, None, 1),
    ]
    with pytest.raises(ValueError, match="older"):
        crashes.publish_crash_releases(spark, input_dir, table_path, release_no=3)


def make_release_lines(case_ids, **overrides) -> list[str]:
    return [
        CRASH_HEADER,
        *[crash_line(st_case=case_id, **overrides) for case_id in case_ids],
    ]


def test_stored_versions_are_compared_without_a_shuffle(spark, tmp_path, capsys):
    releases = {
        "release1/a.csv": make_release_lines(range(40)),
        "release2/a.csv": make_release_lines([7], day=2),
    }
    table_path = str(tmp_path / "crashes")
    crashes.publish_crash_releases(
        spark, write_files(tmp_path / "in", releases), table_path
    )
    changes_df = diff_cases(*crashes.read_release_snapshots(spark, table_path).values())
    changes_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert rows(changes_df, "st_case", "changed_fields") == [(7, ["day"])]


def test_latest_records_are_parsed_after_the_shuffle(spark, capsys):
    # Synthetic input: one case with two identical restatements, plus malformed records.
    restated = (3, crash_line(fatals=2))
    malformed = enumerate(
        [None, "", "cut,", crash_line(st_case=""), crash_line(fatals="x")], 4
    )
    input_rows = [
        (1, "a.csv", *record)
        for record in [(2, crash_line()), restated, restated, *malformed]
    ]
    input_df = spark.createDataFrame(
        input_rows, ["release_no", "file_path", "line_no", "line"]
    )
    latest_df = get_latest_records(input_df)
    expected_df = parse_crashes(input_df).valid.where("line_no = 3")
    latest_df.explain()
    plan = capsys.readouterr().out.splitlines()
    [partial_agg] = [node for node in plan if "partial_max_by" in node]
    assert "_line" in partial_agg and "state" not in partial_agg
    assert latest_df.dtypes == expected_df.dtypes
    assert latest_df.collect() == expected_df.collect()[:1]


def test_publishes_releases_with_duplicate_or_no_valid_cases(spark, tmp_path):
    releases = {
        "release1/a.csv": [CRASH_HEADER, "", crash_line(st_case="")],
        "release2/a.csv": make_release_lines([1, 1, 2])
        + [crash_line(st_case=2, fatals=2)],
        "release3/a.csv": [],
        "release4/a.csv": make_release_lines([1], fatals=3)
        + [crash_line(st_case=2, year="")],
        "release4/b.csv": make_release_lines([1], fatals=4),
    }
    table_path = str(tmp_path / "crashes")
    crashes.publish_crash_releases(
        spark, write_files(tmp_path / "in", releases), table_path
    )
    snapshots = crashes.read_release_snapshots(spark, table_path)
    assert {
        release_no: rows(df, "st_case", "fatals")
        for release_no, df in snapshots.items()
    } == {
        1: [],
        2: [(1, 1), (2, 2)],
        3: [(1, 1), (2, 2)],
        4: [(1, 4), (2, 2)],
    }
    assert scan_table(spark, table_path, version=1).count() == 0


def test_publish_handles_versions_with_different_bucket_counts(spark, tmp_path):
    table_path = str(tmp_path / "crashes")
    conf_key = "spark.sql.shuffle.partitions"
    input_dir = write_files(
        tmp_path / "in", {"release1/a.csv": make_release_lines(range(60))}
    )
    table = VersionedTable(spark, table_path, keep=0)
    original_partitions = spark.conf.get(conf_key)
    write_version(parse_crashes(read_lines(spark, input_dir)).valid, table, label="1")
    try:
        for release_no, num_partitions in ((2, 3), (3, 5), (4, 2)):
            spark.conf.set(conf_key, num_partitions)
            restated = make_release_lines(range(10 * release_no, 70), fatals=release_no)
            write_files(tmp_path / "in", {f"release{release_no}/a.csv": restated})
            crashes.publish_crash_releases(spark, input_dir, table_path)
    finally:
        spark.conf.set(conf_key, original_partitions)
    assert [version.buckets for version in table.versions()] == [0, 3, 5, 5]
    assert len(scan_table(spark, table_path).inputFiles()) == 5
    expected = [(case_id, min(max(case_id // 10, 1), 4)) for case_id in range(70)]
    assert rows(scan_table(spark, table_path), "st_case", "fatals") == expected
    changes_df = crashes.compare_crash_versions(
        spark, table_path, 2, 4, str(tmp_path / "report")
    )
    assert rows(changes_df, "st_case", "fatals") == expected[30:]
