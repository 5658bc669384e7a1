"""Schema drift tests: merge files with differing keys and types into one table. All alerts are synthetic."""

import json
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from milepost.jobs.all_keys import export_all_keys
from milepost.operators import drift
from tests.builders import alert_line, records, rows, write_files


def _flatten(value: dict, prefix: str = "") -> dict:
    flattened = {}
    for key, child in value.items():
        name = prefix + key
        flattened |= (
            _flatten(child, f"{name}.") if isinstance(child, dict) else {name: child}
        )
    return flattened


def _infer_reference_type(values: list) -> str:
    if all(type(value) is int and -(2**63) <= value < 2**63 for value in values):
        return "bigint"
    non_numeric = [value for value in values if type(value) not in (int, float)]
    if non_numeric != values and all(
        re.fullmatch(r"[+-]?\d+(\.\d+)?", str(item)) for item in non_numeric
    ):
        return "double"
    return "boolean" if all(type(value) is bool for value in values) else "string"


def test_inferred_types_and_values_match_python_reference(spark):
    rng = random.Random(4)
    choices = [
        None,
        5,
        -(2**63),
        2**63,
        1.0,
        2.5e-9,
        True,
        "7",
        "+1.50",
        "",
        "true",
        '{"a":1}',
        {},
    ]
    choices += [
        "'q\" \\ é😀\n",
        [1, 'x"', {"k": "'"}],
        {"x": 1, "deep": {"er": {"est": "{"}}},
    ]
    choices_by_key = {f"k{n}": rng.sample(choices, 1 + n % 3) for n in range(90)}
    objects = [
        {
            key: rng.choice(candidates)
            for key, candidates in choices_by_key.items()
            if rng.random() < 0.6
        }
        for _ in range(30)
    ]
    input_df = spark.createDataFrame(
        list(enumerate(map(json.dumps, objects))), ["n", "line"]
    )
    cells_df = input_df.withColumn(
        "cells",
        drift.flatten_entries(
            drift.object_entries(drift.mark_json_strings(F.col("line")))
        ),
    )
    types = drift.infer_column_types(cells_df)
    flattened = list(map(_flatten, objects))
    assert types == {
        name: _infer_reference_type(
            [record[name] for record in flattened if record.get(name) is not None]
        )
        for name in set().union(*flattened)
    }
    assert set(types.values()) == {"bigint", "double", "boolean", "string"}
    for row_index, *actual in cells_df.select(
        "n", *drift.typed_columns(types)
    ).collect():
        for (name, dtype), value in zip(types.items(), actual):
            expected = flattened[row_index].get(name)
            if expected is not None and dtype == "double":
                expected = float(expected)
            elif (
                expected is not None and dtype == "string" and type(expected) is not str
            ):
                value = json.loads(value)
            assert value == expected


def test_export_preserves_key_names_and_keeps_last_duplicate(spark, tmp_path, caplog):
    edge_case_prefix = '{"City":"X","a.b":1,"a":{"b":2,"c":0,"c":3},"o":{"x":1},"o":4,"line_no":"L","`":0,"":9,'
    captures = {
        "a": [edge_case_prefix + alert_line()[1:], "junk"],
        "b": [alert_line(x="-1.5")],
        "bad.gz": ["x"],
    }
    input_dir = write_files(tmp_path / "in", captures)
    export = export_all_keys(spark, input_dir, str(tmp_path / "out"))
    columns = "file_path _line_no line_no City city a.b a.c o location.x".split() + [""]
    output_rows = pq.read_table(tmp_path / "out").sort_by("file_path").to_pylist()
    assert [tuple(row[name] for name in columns) for row in output_rows] == [
        ("a", 1, "L", "X", "Eastwick", 2, 3, 4, -85.5, 9),
        ("b", 1, None, None, "Eastwick", None, None, None, -1.5, None),
    ]
    assert "o.x" not in export.types and "unreadable file bad.gz" in caplog.text
    [cells] = (
        export.rows.where("file_path = 'a'")
        .select(drift.non_null_cells(export.types))
        .first()
    )
    assert [cell.name for cell in cells[:3]] == ["", "City", "`"]
    assert cells[:2] == [("", "bigint", 9, None), ("City", "string", None, "X")]


def test_snapshot_alerts_inherit_document_time_window(spark, tmp_path, caplog):
    documents = {
        "a/1.json": {
            "alerts": [None, {"n": 1, "at": {"x": 2}}, "{}"],
            "startTime": "s",
            "more": 0,
        },
        "b/2.json": {"endTimeMillis": 5, "alerts": [{"n": "1.5", "new": [True]}]},
        "b/3.json": {"jams": []},
    }
    files = {
        name: json.dumps(document, indent=1).splitlines()
        for name, document in documents.items()
    }
    input_dir = write_files(tmp_path / "in", files | {"cut.json": ['{"alerts":[{"n":']})
    export = export_all_keys(
        spark, input_dir, str(tmp_path / "out"), snapshots=True, as_csv=True
    )
    columns = [
        "file_path",
        "alert_pos",
        "at.x",
        "endTimeMillis",
        "n",
        "new",
        "startTime",
    ]
    assert list(records(tmp_path / "out")[0]) == columns
    assert rows(export.rows) == [
        ("a/1.json", 2, 2, None, 1.0, None, "s"),
        ("b/2.json", 1, None, 5, 1.5, "[true]", None),
    ]
    assert "unreadable file cut.json" in caplog.text


def test_schema_inference_rejects_too_many_distinct_keys(spark, monkeypatch):
    monkeypatch.setattr(drift, "MOST_COLUMNS", 3)
    with pytest.raises(ValueError, match="too many"):
        drift.infer_column_types(
            spark.range(4).selectExpr("map(string(id), '1') AS cells")
        )
