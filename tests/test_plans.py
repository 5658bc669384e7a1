"""Tests for physical plan properties that affect performance on a large cluster."""

import pytest

from milepost.plans.catalog import QUERIES
from milepost.sources.lines import filter_by_files


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, f"{data_root}/sf0.001").explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["airport_list_match", "crash_alert_matches", "assign_regions"]
)
def test_spatial_joins_are_equi_joins_in_the_jvm(plan_of, name):
    plan = plan_of(name)
    assert not any(
        node in plan for node in ("NestedLoop", "Cartesian", "Python", "Arrow")
    )


@pytest.mark.parametrize(
    "name", ["decode_alerts", "weekly_subtype_ratings", "assign_regions"]
)
def test_each_line_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


def test_scan_prunes_unused_alert_fields(plan_of):
    [schema] = [
        line
        for line in plan_of("score_means").splitlines()
        if line.startswith("ReadSchema")
    ]
    assert (
        "reliability" in schema
        and "street" not in schema
        and "start_time" not in schema
    )


def test_filters_are_pushed_down(plan_of):
    assert "EqualTo(railroad,CSXT)" in plan_of("selected_railroad_legs")
    assert "StringContains(line,1496)" in plan_of("subtype_file_selection")


@pytest.mark.parametrize("name", ["worst_legs", "top_accident_streets"])
def test_top_n_applies_partial_limit_before_shuffle(plan_of, name):
    assert ", Partial" in plan_of(name)


def test_file_filter_is_pushed_down_as_in_predicate(spark, data_root, capsys):
    lines = spark.read.parquet(f"{data_root}/sf0.001/alert_lines.parquet")
    filter_by_files(
        lines, spark.createDataFrame([("a'",), ("b",)], ["file_path"])
    ).explain("formatted")
    assert "In(file_path, [a',b])" in capsys.readouterr().out
