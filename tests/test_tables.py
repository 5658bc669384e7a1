import uuid
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from milepost import files
from milepost.jobs import crashes, waybills
from milepost.jobs.table_versions import report_table_history, restore_table
from milepost.schemas.crashes import STATE_FIELDS
from milepost.sinks import tables
from milepost.sinks.tables import (
    LoadRejectedError,
    replace_table,
    write_validated,
    update_table,
)
from milepost.sources import fixed_width
from milepost.sources.delimited import parse_delimited
from milepost.sources.lines import LINE_SCHEMA
from milepost.sources.tables import DatabaseTable, scan_table, get_table_versions
from tests.builders import crash_line, line_rows, lines_df, rows, waybill_line


def _table(spark, tmp_path, table_type: str) -> str:
    name = f"table_{uuid.uuid4().hex}"
    if table_type == "plain in the catalog":
        spark.range(0).write.saveAsTable(name)
    return {"path": f"{tmp_path}/a table", "plain path": f"{tmp_path}/t.parquet"}.get(
        table_type, name
    )


@pytest.fixture(params=["path", "catalog", "plain path"])
def table(request, spark, tmp_path):
    return _table(spark, tmp_path, request.param)


def _make_failing_df(spark):
    return spark.range(4, numPartitions=2).selectExpr(
        "if(id = 3, raise_error('broken'), id) AS id"
    )


def test_failed_write_preserves_existing_rows_and_rerun_succeeds(spark, table):
    replace_table(spark.range(2), table)
    with pytest.raises(Exception, match="broken"):
        replace_table(_make_failing_df(spark), table)
    assert rows(scan_table(spark, table)) == [(0,), (1,)]
    replace_table(scan_table(spark, table).where("id > 0"), table)
    assert rows(scan_table(spark, table)) == [(1,)]


def test_recent_versions_stay_readable_and_expired_versions_are_overwritten(
    spark, tmp_path
):
    table = str(tmp_path)
    version_dfs = [replace_table(spark.range(size), table) for size in range(1, 6)]
    assert [
        version.number for version in get_table_versions(spark, table).versions()
    ] == [4, 5]
    assert [version_dfs[3].count(), scan_table(spark, table, version=4).count()] == [
        4,
        4,
    ]
    assert len(list(tmp_path.glob("_versions/data*"))) == 3
    with pytest.raises(LookupError):
        scan_table(spark, table, version=3)


def _lines_with_read_counter(spark, lines: list[str]):
    """Return a DataFrame of lines and an accumulator that counts the rows read from it."""
    rows_read = spark.sparkContext.accumulator(0)
    rdd = spark.sparkContext.parallelize(line_rows({"a": lines}), 1)
    return (
        spark.createDataFrame(
            rdd.map(lambda row: rows_read.add(1) or row), LINE_SCHEMA
        ),
        rows_read,
    )


def test_table_and_quarantine_are_written_from_one_scan(spark, table, tmp_path):
    input_df, rows_read = _lines_with_read_counter(
        spark, ["1,Northia", "x,Southia", "3,Westia"]
    )
    quarantine = str(tmp_path / "rejects")
    write_validated(
        parse_delimited(input_df, STATE_FIELDS), table, quarantine, STATE_FIELDS
    )
    assert rows(scan_table(spark, table)) == [
        ("a", 1, 1, "Northia"),
        ("a", 3, 3, "Westia"),
    ]
    assert rows(scan_table(spark, quarantine)) == [
        ("a", 2, "x,Southia", "bad_value", "code")
    ]
    assert rows_read.value == 3


@pytest.mark.parametrize(
    "module, job, line",
    [
        (crashes, crashes.load_crashes, crash_line()),
        (fixed_width, waybills.load_waybills, waybill_line()),
        (waybills, waybills.convert_waybills, waybill_line()),
    ],
    ids=["crashes", "waybills", "conversion"],
)
def test_each_load_reads_its_input_once(
    spark, tmp_path, monkeypatch, caplog, module, job, line
):
    caplog.set_level("INFO", "milepost")
    input_df, rows_read = _lines_with_read_counter(spark, ["cut", "cut", line])
    monkeypatch.setattr(module, "read_lines", lambda *_: input_df)
    result = job(spark, "unused", str(tmp_path / "table"), str(tmp_path / "rejects"))
    assert (result[0].count(), rows_read.value) == (1, 3)


def test_table_and_quarantine_are_committed_atomically(spark, tmp_path, monkeypatch):
    output_paths = str(tmp_path / "table"), str(tmp_path / "rejects")
    original_publish = files.publish_text

    def load(*lines: str) -> list[int]:
        write_validated(
            parse_delimited(lines_df(spark, list(lines)), STATE_FIELDS),
            *output_paths,
            [],
        )
        return [scan_table(spark, path).count() for path in output_paths]

    def fail_on_table_commit(spark, path: str, text: str) -> None:
        if "/table/" in path:
            raise InterruptedError
        original_publish(spark, path, text)

    assert load("1,Northia") == [1, 0]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish_text", fail_on_table_commit)
        load("bad", "worse")
    assert [scan_table(spark, path).count() for path in output_paths] == [1, 0]
    assert load("bad") == [0, 1]


def test_load_exceeding_reject_threshold_leaves_tables_unchanged(
    spark, table, tmp_path
):
    quarantine = str(tmp_path / "rejects")

    def load(*lines: str) -> int:
        input_df, rows_read = _lines_with_read_counter(spark, list(lines))
        parsed = parse_delimited(input_df, STATE_FIELDS)
        write_validated(
            parsed, table, quarantine, STATE_FIELDS, most_rejected_percent=50
        )
        return rows_read.value

    assert load("1,Northia", "x,Southia") == 2
    with pytest.raises(
        LoadRejectedError, match="1 records are valid and 2 are rejected.*bad_value"
    ):
        load("2,Eastia", "y,Westia", "z,Westia")
    with pytest.raises(LoadRejectedError, match="0 records are valid"):
        load()
    assert rows(scan_table(spark, table, ["statename"])) == [("Northia",)]
    assert rows(scan_table(spark, quarantine, ["line"])) == [("x,Southia",)]


@pytest.mark.parametrize("table", ["path", "catalog"], indirect=True)
def test_restored_version_stays_readable_after_source_version_expires(
    spark, table, tmp_path
):
    replace_table(spark.range(1), table)
    replace_table(spark.range(2).toDF("renamed"), table)
    restore_table(spark, table, 1)
    assert rows(scan_table(spark, table, ["id"])) == [(0,)]
    history_df = report_table_history(spark, table, str(tmp_path / "history"))
    assert rows(
        history_df.where("committed_at <= now()").drop("label", "committed_at")
    ) == [
        (1, None, 1, False),
        (2, None, 2, False),
        (3, 1, 1, True),
    ]

    replace_table(spark.range(4), table)
    with pytest.raises(Exception, match="broken"):
        replace_table(_make_failing_df(spark), table)
    assert rows(scan_table(spark, table, version=3)) == [(0,)]
    with pytest.raises(LookupError):
        restore_table(spark, table, 2)


def test_table_and_quarantine_are_restored_atomically(spark, tmp_path, monkeypatch):
    table, quarantine = output_paths = str(tmp_path / "table"), str(
        tmp_path / "rejects"
    )
    for lines in (["1,Northia", "bad"], ["bad", "worse"]):
        write_validated(
            parse_delimited(lines_df(spark, lines), STATE_FIELDS), *output_paths, []
        )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "_commit", Mock(side_effect=InterruptedError))
        restore_table(spark, table, 1, quarantine)
    assert [scan_table(spark, path).count() for path in output_paths] == [0, 2]
    for version, expected_counts in [(1, [1, 1]), (2, [0, 2]), (3, [1, 1])]:
        restore_table(spark, table, version, quarantine)
        assert [
            scan_table(spark, path).count() for path in output_paths
        ] == expected_counts
    with pytest.raises(ValueError, match="plain table"):
        restore_table(spark, table, 1, f"{quarantine}.parquet")


def test_replace_drops_old_rows_only_when_allowed(spark, table):
    replace_table(spark.range(5), table, drop_existing=False)
    with pytest.raises(AnalysisException):
        replace_table(spark.range(1), table, drop_existing=False)
    replace_table(spark.range(3).withColumn("twice", 2 * F.col("id")), table)
    assert rows(scan_table(spark, table, ["twice"], "id > 0")) == [(2,), (4,)]


def test_update_stores_changes_but_not_added_columns(spark, table):
    replace_table(spark.range(2), table)
    updated_df = update_table(
        spark, table, lambda df: df.selectExpr("id + 1 AS id", "id AS was")
    )
    assert rows(updated_df) == [(1, 0), (2, 1)]
    assert rows(scan_table(spark, table)) == [(1,), (2,)]


@pytest.mark.parametrize("table", ["plain path", "plain in the catalog"], indirect=True)
@pytest.mark.parametrize("committed", [False, True])
def test_interrupted_update_leaves_table_consistent_and_rerun_succeeds(
    spark, table, monkeypatch, committed
):
    def clamp_ids(df):
        return df.selectExpr("greatest(id, 5) AS id")

    def truncate_and_fail(df, *_, **__):
        writer = df.limit(0).write.mode("overwrite")
        writer.parquet(table) if "/" in table else writer.saveAsTable(table)
        raise InterruptedError

    replace_table(spark.range(2), table)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        if committed:
            patch.setattr(tables, "_write_plain", truncate_and_fail)
        else:
            patch.setattr(files, "touch", Mock(side_effect=InterruptedError))
        update_table(spark, table, clamp_ids)
    assert rows(scan_table(spark, table)) == (
        [(5,), (5,)] if committed else [(0,), (1,)]
    )

    update_table(spark, table, clamp_ids)
    assert rows(spark.read.parquet(table) if "/" in table else spark.table(table)) == [
        (5,),
        (5,),
    ]


def test_database_table_is_declared_with_lengths_and_not_null(spark):
    states_df = spark.createDataFrame(
        [(1, "Northia", None)], "code int, statename string, note int"
    )
    prepared_df, options = tables.prepare_jdbc_write(states_df, STATE_FIELDS)
    assert options == {"createTableColumnTypes": "`statename` VARCHAR(20)"}
    assert [field.nullable for field in prepared_df.schema] == [False, False, True]
    assert rows(prepared_df) == rows(states_df)


def test_database_table_forwards_jdbc_options_and_hides_them_from_repr():
    # These are dummy credentials for this test.
    table = DatabaseTable(
        "jdbc:example:rail", "legs", {"password": "made-up", "fetchsize": "5"}
    )
    assert table.jdbc_options() == {
        "url": "jdbc:example:rail",
        "dbtable": "legs",
        "fetchsize": "5",
        "password": "made-up",
    }
    assert "made-up" not in repr(table)
