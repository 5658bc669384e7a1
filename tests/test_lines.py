import gzip

import pytest
from pyspark.errors import AnalysisException

from milepost.jobs.alert_reports import pack_lines
from milepost.limits import BROADCAST_BYTES, FILES_PER_FILTER, ROWS_PER_TASK
from milepost.operators.captures import corpus_counts
from milepost.sources.lines import (
    account_for_files,
    list_files,
    number_lines,
    filter_by_files,
    filter_readable_files,
    read_lines,
    scan_lines,
)
from tests.builders import column, line_rows, rows, write_files

FILES = {
    "a.json": ["one", "", "one", " é\r "],
    "deep/er/b c+%20.json": ["two"],
    "deep/empty.json": [],
}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_all_lines_with_file_path_and_line_number(spark, tmp_path, line_end):
    lines_df = read_lines(spark, write_files(tmp_path / "in put", FILES, line_end))
    assert rows(lines_df) == sorted(line_rows(FILES))


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    files = {
        "big.txt": [str(number) * (number & 3) for number in range(3000)],
        "small.txt": ["x"],
    }
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    input_dir = write_files(tmp_path, files)
    assert scan_lines(session, input_dir).select("block_start").distinct().count() > 10
    assert rows(read_lines(session, input_dir)) == sorted(line_rows(files))


def test_single_file_glob_and_non_recursive_scans(spark, tmp_path):
    input_dir = write_files(tmp_path, FILES)
    assert set(column(scan_lines(spark, f"{input_dir}/a.json"), "file_path")) == {
        "a.json"
    }
    assert set(column(scan_lines(spark, f"{input_dir}/d*/*.json"), "file_path")) == {
        "deep/empty.json"
    }
    assert set(column(scan_lines(spark, input_dir, recursive=False), "file_path")) == {
        "a.json"
    }


def test_missing_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_lines(spark, str(tmp_path / "nothing"), skip_unreadable=True)


def test_every_file_is_read_or_reported(spark, tmp_path, caplog):
    valid_files = {
        "_a.json": ["x", ""],
        "d/.b é": ["y"],
        "_d/deep/c": ["z"],
        "_none": [],
        "none": [],
    }
    valid_files |= {
        "_day=1/once": ["1"],
        "_metadata.json": ["2"],
        "_metadata/once": ["3"],
    }
    input_dir = write_files(tmp_path, valid_files, "\r\n")
    # Synthetic corrupt archives: two are not in gzip format and one is truncated.
    large_archive = gzip.compress("\n".join(map(str, range(200_000))).encode())
    corrupt_files = {
        "bad.gz": b"no gzip",
        "_bad.gz": b"no gzip",
        "cut.gz": large_archive[:200_000],
    }
    for name, content in {**corrupt_files, "good.gz": gzip.compress(b"kept\n")}.items():
        (tmp_path / name).write_bytes(content)
    valid_files["good.gz"] = ["kept"]

    scanned_df = scan_lines(spark, input_dir, skip_unreadable=True)
    file_status_df = (
        account_for_files(scanned_df).selectExpr("*", "error IS NOT NULL").drop("error")
    )
    assert rows(file_status_df) == sorted(
        [
            (name, "read" if lines else "empty", len(lines), False)
            for name, lines in valid_files.items()
        ]
        + [(name, "unreadable", None, True) for name in corrupt_files]
    )
    assert all(f"file {name}: " in caplog.text for name in corrupt_files)
    assert rows(number_lines(scanned_df)) == sorted(line_rows(valid_files))
    assert set(column(filter_readable_files(scanned_df), "file_path")) == set(
        valid_files
    )


@pytest.mark.parametrize("name", ["bad.json.gz", "_bad.json.gz"])
def test_unreadable_file_raises_by_default(spark, tmp_path, name):
    (tmp_path / name).write_bytes(b"made up: not gzip at all")
    with pytest.raises(Exception, match="FAILED_READ_FILE|Cannot read"):
        read_lines(spark, str(tmp_path))


def test_line_numbers_are_stable_when_split_size_changes(spark, tmp_path):
    files = {"big.txt": [str(number) for number in range(3000)]}
    session = spark.newSession()
    lines_df = read_lines(session, write_files(tmp_path, files))
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    assert rows(lines_df.where("line = '2999'")) == [("big.txt", 3000, "2999")]


def test_listing_and_filtering_do_not_open_unselected_files(spark, tmp_path):
    (tmp_path / "bad.json.gz").write_bytes(b"made up: reading this would fail")
    scanned_df = scan_lines(spark, write_files(tmp_path, FILES))
    assert column(list_files(scanned_df), "file_path") == sorted(
        [*FILES, "bad.json.gz"]
    )
    selected_files_df = list_files(scanned_df).where("file_path <> 'bad.json.gz'")
    assert rows(number_lines(filter_by_files(scanned_df, selected_files_df))) == sorted(
        line_rows(FILES)
    )


def test_filtering_files_with_salted_join_preserves_line_numbers(spark, tmp_path):
    session = spark.newSession()
    for limit, value in (
        (FILES_PER_FILTER, 0),
        (BROADCAST_BYTES, 0),
        (ROWS_PER_TASK, 10),
    ):
        session.conf.set(limit.key, value)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    large_file = {"big.txt": [str(number) for number in range(100)]}
    scanned_df = scan_lines(session, write_files(tmp_path, FILES | large_file))
    selected_files_df = list_files(scanned_df).where("file_path = 'big.txt'")
    assert rows(
        number_lines(filter_by_files(scanned_df, selected_files_df))
    ) == line_rows(large_file)


def test_packed_lines_round_trip_through_parquet(spark, tmp_path):
    parquet_path = str(tmp_path / "lines.parquet")
    pack_lines(spark, write_files(tmp_path / "in", FILES), parquet_path)
    assert rows(read_lines(spark, parquet_path)) == sorted(line_rows(FILES))


def test_corpus_counts_include_subdirectories_and_empty_files(spark, tmp_path):
    counts_df = corpus_counts(scan_lines(spark, write_files(tmp_path, FILES)))
    assert rows(counts_df) == [("", 3, 1, 5), ("deep/", 2, 1, 1), ("deep/er/", 1, 0, 1)]
