"""Tests for the alert jobs, run against directories of synthetic capture files."""

import json
from datetime import date
from itertools import groupby

import pytest

from milepost import files
from milepost.jobs import alert_reports, alert_study
from milepost.jobs.alert_store import AlertStore, CurrentAlerts, load_alert_store
from milepost.limits import BYTES_PER_BUCKET
from milepost.operators.decoding import decode_alerts
from milepost.schemas.alerts import ALERT_COLUMNS
from milepost.sinks import incremental
from milepost.sinks.reports import write_duplicate_report, write_study
from milepost.sources.tables import scan_table
from milepost.workspace import new_temp_path, scratch_scope
from tests.builders import (
    NOON_MILLIS,
    alert_line,
    column,
    lines_df,
    listed,
    read_part_files,
    records,
    rows,
    snapshot,
    snapshots_df,
    write_files,
)

DAY_BOUNDS = (1496880000, 1496966400)
HAZARD = alert_line(uuid="h", type="HAZARD", subtype="", street=None)


def stop_before_commit(monkeypatch, run_job):
    """Run a job and interrupt it after it writes all its data but before it commits."""

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "touch", interrupt)
        run_job()


def test_study_exports_all_alerts_from_files_with_an_accident(spark, tmp_path):
    accident = alert_line(street=' a|"b" ')
    captures = {
        "a.json": [
            accident,
            HAZARD,
            '{"jams":[]}',
            accident[9:],
            alert_line(pubMillis=1),
        ],
        "b.json": [HAZARD],
        "empty.json": [],
    }
    input_dir = write_files(tmp_path / "in", captures)
    (tmp_path / "in" / "broken.json.gz").write_bytes(b"made up: not gzip at all")
    subset_path = str(tmp_path / "subset")
    output_dir = tmp_path / "out"

    with scratch_scope(spark):
        alert_study.run_alert_study(
            spark, input_dir, subset_path, str(output_dir), *DAY_BOUNDS
        )
        assert (
            files.list_child_names(
                spark, new_temp_path(spark, "probe").rpartition("/")[0]
            )
            == []
        )
    assert set(column(scan_table(spark, subset_path), "file_path")) == {
        "a.json",
        "b.json",
    }

    patterns = (
        r"(?P<type>ACCIDENT).*(?P<pubMillis>\d{13})}$",
        r"(?P<pubMillis>\d{13})}$",
    )
    study = alert_study.run_alert_study(
        spark, input_dir, subset_path, str(output_dir), *DAY_BOUNDS, *patterns
    )
    assert rows(scan_table(spark, subset_path), "line_no", "line") == list(
        enumerate(captures["a.json"], 1)
    )
    assert "".join(read_part_files(output_dir / "extract")).splitlines() == [
        "|".join(ALERT_COLUMNS),
        f"h|Eastwick|3|0|7|4|0|3|90||{NOON_MILLIS}|2017-06-08 12:00:00.500+00:00|40.2|-85.5",
        f'u1|Eastwick|3|0|7|1|2|3|90|" a|""b"" "|{NOON_MILLIS}|2017-06-08 12:00:00.500+00:00|40.2|-85.5',
    ]
    assert rows(scan_table(spark, f"{output_dir}/quarantine"), "line_no", "reason") == [
        (4, "not_json_object")
    ]
    assert rows(study.trace()) == [
        (
            "a.json",
            1,
            NOON_MILLIS,
            1,
            "ACCIDENT",
            NOON_MILLIS,
            True,
            "u1",
            1,
            NOON_MILLIS,
        ),
        (
            "a.json",
            2,
            NOON_MILLIS,
            1,
            "ACCIDENT",
            NOON_MILLIS,
            True,
            "h",
            4,
            NOON_MILLIS,
        ),
        ("a.json", 4, NOON_MILLIS, 1, "ACCIDENT", NOON_MILLIS, False, None, None, None),
    ]
    assert study.counters == {
        "files_examined": 4,
        "files_matched": 1,
        "total_lines": 5,
        "jams_skipped": 1,
        "filtered_out": 1,
        "rejected": 1,
        "decoded": 2,
        "study_size": 2,
        "files_read": 2,
        "files_empty": 1,
        "files_unreadable": 1,
    }


def test_skewed_uuid_stays_contiguous_across_part_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = [
        alert_line(uuid="hot" if n & 1 else [None, "a", "z"][n // 400])
        for n in range(1200)
    ]
    write_study(decode_alerts(lines_df(session, lines)).valid, str(tmp_path))
    uuids = [record["uuid"] for record in records(tmp_path, "|")]
    assert [(uuid, len(list(group))) for uuid, group in groupby(uuids)] == [
        ("", 200),
        ("a", 200),
        ("hot", 600),
        ("z", 200),
    ]
    assert sum("hot|" in text for text in read_part_files(tmp_path)) > 2


def test_writes_subtype_subset_and_extract_from_directory(spark, tmp_path):
    captures = {"a": ["junk", alert_line(), alert_line()], "b": [HAZARD]}
    input_dir = write_files(tmp_path / "in", captures)
    subset_df = alert_study.write_subtype_subset(
        spark, input_dir, str(tmp_path / "subset"), *DAY_BOUNDS
    )
    assert rows(subset_df, "file_path", "line_no") == [("a", 1), ("a", 2), ("a", 3)]
    alert_study.extract_subtypes(
        spark, input_dir, str(tmp_path / "extract"), *DAY_BOUNDS
    )
    assert [
        record["alert_subtype"] for record in records(tmp_path / "extract", "|")
    ] == ["2", "2"]


def test_duplicate_report_lists_file_once_per_duplicate(spark, tmp_path):
    line = alert_line()
    captures = {
        "a": [line] * 3,
        "b": [line, "once"],
        "c": [line] * 2 + ['{"jams":[]}'] * 2,
    }
    report_path = tmp_path / "report"
    alert_reports.report_duplicates(
        spark, write_files(tmp_path / "in", captures), str(report_path)
    )
    assert records(report_path) == [{"line": line, "file_name": '["a","a","c"]'}]


def test_duplicate_report_writes_long_file_list_as_single_record(spark, tmp_path):
    counts = [("x", "b", 3), ("x", "a", 100_001)]
    duplicates_df = spark.createDataFrame(
        counts, "line string, file_path string, extra_copies long"
    )
    write_duplicate_report(duplicates_df, str(tmp_path))
    _, record = "".join(read_part_files(tmp_path)).splitlines()
    assert json.loads(record[3:-1].replace('""', '"')) == ["a"] * 100_001 + ["b"] * 3


def test_duplicate_report_escapes_lines_and_file_names(spark, tmp_path):
    file_names = ['q"', "a,b", "é\\\n"]
    counts = [(line, name, 2) for line in ("", ' "x", ', "a\rb") for name in file_names]
    duplicates_df = spark.createDataFrame(
        counts, "line string, file_path string, extra_copies long"
    )
    write_duplicate_report(duplicates_df, str(tmp_path))
    actual = {
        record["line"]: json.loads(record["file_name"]) for record in records(tmp_path)
    }
    assert actual == {line: sorted(file_names * 2) for line, *_ in counts}
    write_duplicate_report(duplicates_df.limit(0), str(tmp_path))
    assert read_part_files(tmp_path) == ["line,file_name\n"]


def test_writes_counts_and_collapsed_extract(spark, tmp_path):
    later_alert = alert_line(pubMillis=NOON_MILLIS + 1000, street=None)
    input_dir = write_files(tmp_path / "in", {"a": [later_alert, alert_line()]})
    alert_reports.report_alert_counts(spark, input_dir, str(tmp_path / "counts"))
    by_hour = records(tmp_path / "counts" / "breakdown=hour")
    assert [(record["local_hour"], record["observations"]) for record in by_hour] == [
        ("8", "2")
    ]
    assert len(list((tmp_path / "counts").glob("breakdown=*"))) == 5

    alert_reports.extract_collapsed_alerts(
        spark, input_dir, str(tmp_path / "collapsed")
    )
    [collapsed] = records(tmp_path / "collapsed", "|")
    assert (collapsed["street"], collapsed["observations"]) == ("", "2")
    assert collapsed["first_report_time_utc"] == "2017-06-08 12:00:00.500+00:00"


def test_table_load_quarantines_invalid_rows_and_is_idempotent(spark, tmp_path):
    lines = [
        alert_line(),
        alert_line(uuid=""),
        alert_line(city="c" * 65),
        alert_line(x=1000.0),
    ]
    extract_path, table_path, quarantine_path = (
        str(tmp_path / name) for name in ("extract", "table", "rejects")
    )
    alert_reports.extract_all_alerts(
        spark, write_files(tmp_path / "in", {"a": lines}), extract_path
    )
    for _ in range(2):
        valid_df, rejected_df = alert_reports.load_alert_table(
            spark, extract_path, table_path, quarantine_path
        )
        assert rows(valid_df.selectExpr("unix_millis(report_time_utc)")) == [
            (NOON_MILLIS + 500,)
        ]
    assert rows(rejected_df, "reason", "field_name") == [
        ("bad_value", "longitude"),
        ("empty", "uuid"),
        ("too_long", "city"),
    ]


def test_rejects_extract_records_with_wrong_field_count(spark, tmp_path):
    record = (
        f"u||3|0|7|1|2|3|90||{NOON_MILLIS}|2017-06-08 12:00:00.500+00:00|40.2|-85.5"
    )
    malformed = [record.rpartition("|")[0], record + "||"]
    lines = ["|".join(ALERT_COLUMNS), record, *malformed]
    extract_path = write_files(tmp_path / "in", {"x.psv": lines})
    table_paths = str(tmp_path / "table"), str(tmp_path / "rejects")
    valid_df, rejected_df = alert_reports.load_alert_table(
        spark, extract_path, *table_paths
    )
    assert (valid_df.count(), tuple(valid_df.columns)) == (1, ALERT_COLUMNS)
    actual = [
        (r.reason, r.record.strip(), r.file_path[-5:]) for r in rejected_df.collect()
    ]
    assert sorted(actual) == [("field_count", text, "x.psv") for text in malformed]


def test_store_identifies_files_by_full_path(spark, tmp_path):
    root = str(tmp_path / "store")
    store = AlertStore(spark, str(tmp_path / "store"))
    captures = {"d1/alerts.json": [alert_line()], "d2/alerts.json": [HAZARD]}
    input_dir = write_files(tmp_path / "in", captures)
    load_results = [
        load_alert_store(spark, f"{input_dir}/{subdir}", root)
        for subdir in ("d1", "d2", "")
    ]
    assert load_results == [True, True, False]

    partition_dir = tmp_path / "store/alerts/report_date=2017-06-08"
    assert len(list(partition_dir.glob("*.parquet"))) == 2
    assert store.compact() == 1
    assert len(list(partition_dir.glob("*.parquet"))) == 1
    assert column(store.alerts(), "uuid") == ["h", "u1"]


def test_store_loads_each_file_exactly_once_after_interruption(
    spark, tmp_path, monkeypatch
):
    root = str(tmp_path / "store")
    store = AlertStore(spark, root)
    input_dir = write_files(
        tmp_path / "in", {"a": [alert_line(), alert_line(), "junk"], "empty": []}
    )
    assert load_alert_store(spark, input_dir, root)

    write_files(tmp_path / "in", {"late": [alert_line(pubMillis=0), HAZARD]})
    stop_before_commit(monkeypatch, lambda: load_alert_store(spark, input_dir, root))
    assert rows(store.daily_summary()) == [(date(2017, 6, 8), 2, 1, 1)]

    assert load_alert_store(spark, input_dir, root)
    assert not load_alert_store(spark, input_dir, root)
    assert rows(store.daily_summary()) == [
        (date(1970, 1, 1), 1, 1, 1),
        (date(2017, 6, 8), 3, 2, 2),
    ]
    paths = [f"file:{input_dir}/{name}" for name in ("a", "empty", "late")]
    assert column(store.loaded_files(), "file_path") == paths
    assert rows(store.quarantine()) == [(paths[0], 3, "not_json_object", "junk")]


def test_merge_handles_out_of_order_replayed_and_interrupted_batches(
    spark, tmp_path, monkeypatch
):
    current_alerts = CurrentAlerts(spark, str(tmp_path))
    newer_snapshot = snapshot(
        1, [listed(reliability=5), listed(reliability=None)], minute=10
    )
    late_snapshot = snapshot(
        2, [listed(reliability=9), listed("u2")], minute=0, delay=5000
    )
    columns = ("uuid", "snapshot_id", "reliability", "observations")

    assert current_alerts.merge(snapshots_df(spark, newer_snapshot))
    stop_before_commit(
        monkeypatch, lambda: current_alerts.merge(snapshots_df(spark, late_snapshot))
    )
    assert rows(current_alerts.read(), *columns) == [("u1", 1, None, 2)]

    assert current_alerts.merge(snapshots_df(spark, newer_snapshot, late_snapshot))
    assert not current_alerts.merge(snapshots_df(spark, late_snapshot))
    assert rows(current_alerts.read(), *columns) == [
        ("u1", 1, None, 3),
        ("u2", 2, 7, 1),
    ]


def test_small_merge_does_not_rewrite_files_until_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "RUNS_PER_FOLD", 3)
    current_alerts = CurrentAlerts(spark, str(tmp_path))

    def merge(snapshot_id: int, *uuids: str) -> set:
        current_alerts.merge(
            snapshots_df(
                spark, snapshot(snapshot_id, map(listed, uuids), minute=snapshot_id)
            )
        )
        return set(tmp_path.glob("rows/*/*.parquet"))

    initial_files = merge(1, "a", "b", "c")
    [delta_file] = merge(2, "a") ^ initial_files
    assert spark.read.parquet(str(delta_file)).count() == 1
    stop_before_commit(monkeypatch, lambda: merge(3, "b"))
    assert column(current_alerts.read(), "observations") == [1, 1, 2]
    merge(3, "b")
    merge(4, "b")
    columns = ("uuid", "snapshot_id", "observations")
    assert rows(current_alerts.read(), *columns) == [
        ("a", 2, 2),
        ("b", 4, 3),
        ("c", 1, 1),
    ]


@pytest.mark.parametrize("broadcast", ["-1", "10m"])
def test_baseline_is_read_without_a_shuffle(
    spark, tmp_path, monkeypatch, capsys, broadcast
):
    monkeypatch.setattr(incremental, "RUNS_PER_FOLD", 2)
    spark = spark.newSession()
    spark.conf.set(BYTES_PER_BUCKET.key, 1000)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    current_alerts = CurrentAlerts(spark, str(tmp_path / "current alerts"))
    for snapshot_id in (1, 2, 3):
        alerts = [listed(str(n)) for n in range(0, 60, snapshot_id)]
        current_alerts.merge(
            snapshots_df(spark, snapshot(snapshot_id, alerts, minute=snapshot_id))
        )
    current_alerts.read().explain()
    ancestors, baseline_scans = {}, 0
    for node in capsys.readouterr().out.strip().splitlines():
        depth = len(node) - len(node.lstrip(" :+-"))
        ancestors = {
            level: ancestor for level, ancestor in ancestors.items() if level < depth
        } | {depth: node}
        if "FileScan parquet spark_catalog" in node:
            baseline_scans += 1
            assert not any("- Exchange" in ancestor for ancestor in ancestors.values())
    assert baseline_scans == 2
    expected = [(str(n), sum(n % step == 0 for step in (1, 2, 3))) for n in range(60)]
    assert rows(current_alerts.read(), "uuid", "observations") == sorted(expected)
    assert not [
        table for table in spark.catalog.listTables() if "milepost" in table.name
    ]
