"""Test that approximate queries stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from milepost.jobs.feed import store_alert_sketches
from milepost.operators.sketches import frequent_streets, monthly_distinct_alerts
from milepost.plans import feed
from milepost.plans.inputs_sql import FEED
from tests.builders import (
    append_parquet_file,
    listed,
    rows,
    snapshot,
    snapshot_table,
    snapshots_df,
)
from tests.duck import fetch


@pytest.fixture(params=["sample", "edge cases"])
def data_dir(request, data_root, odd_dir):
    return f"{data_root}/sf0.1" if request.param == "sample" else odd_dir


def test_approx_distinct_alerts_within_error_bounds(spark, data_dir):
    exact = fetch(
        f"""WITH {FEED}
        SELECT date_trunc('month', capture_date)::DATE AS month_start, region_code, count(*),
            count(DISTINCT uuid)
        FROM observations WHERE uuid IS NOT NULL GROUP BY month_start, ROLLUP (region_code)""",
        data_dir,
    )
    actual = {
        row[:3]: row[3]
        for row in feed.approx_distinct_alerts(spark, data_dir).collect()
    }
    assert actual == pytest.approx({row[:3]: row[3] for row in exact}, rel=0.03)


def test_sketches_merge_across_runs(spark, tmp_path):
    duplicate = snapshot(2, [listed("b")], "RI")
    runs = {
        "first": snapshot(1, [listed("a"), listed("b")]),
        "second": snapshot(3, [listed("a")]),
    }
    for name, new in runs.items():
        path = append_parquet_file(
            tmp_path / f"{name}.parquet", snapshot_table([new, duplicate])
        )
        sketches = store_alert_sketches(spark, path, str(tmp_path / "store"))
    monthly_df = monthly_distinct_alerts(sketches).drop("month_start")
    assert rows(monthly_df) == [(None, 4, 2), ("MA", 3, 2), ("RI", 1, 1)]


def test_approx_age_quartiles_within_rank_error_bounds(spark, data_dir):
    exact = fetch(
        f"""WITH {FEED}
        SELECT type, list_sort(list(epoch_ms(captured_at) - pub_millis)) FROM observations
        WHERE type IS NOT NULL AND pub_millis BETWEEN 0 AND 9999999999999 GROUP BY type""",
        data_dir,
    )
    actual = {
        row.type: row
        for row in feed.approx_alert_age_quartiles(spark, data_dir).collect()
    }
    assert actual.keys() == dict(exact).keys()
    for alert_type, ages in exact:
        _, count, min_age, *quartiles, max_age = actual[alert_type]
        assert (count, min_age, max_age) == (len(ages), ages[0], ages[-1])
        for q, age in zip((0.25, 0.5, 0.75), quartiles):
            min_rank = bisect_left(ages, age) + 1
            max_rank = bisect_right(ages, age)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * count <= max_rank + tolerance
            )


def assert_frequent(actual, exact: dict, support: float) -> None:
    total = sum(exact.values())
    estimates = {(row.city, row.street): row.approx_observations for row in actual}
    assert {row.total_observations for row in actual} == {total}
    assert {
        street for street, count in exact.items() if count > support * total
    } <= estimates.keys()
    for street, estimate in estimates.items():
        assert exact[street] >= support * total / 2
        assert abs(estimate - exact[street]) <= support * total / 4


def test_approx_frequent_streets_within_error_bounds(spark, data_dir):
    exact = fetch(
        f"""WITH {FEED} SELECT city, street, count(*) FROM observations
        WHERE city <> '' AND street <> '' GROUP BY ALL""",
        data_dir,
    )
    actual = feed.approx_frequent_streets(spark, data_dir).collect()
    assert_frequent(actual, {row[:2]: row[2] for row in exact}, 0.001)


def test_frequent_streets_when_cardinality_exceeds_sketch_capacity(spark):
    exact = {("Eastwick", f"s{n}"): 1 + 3000 // (n + 1) for n in range(20_000)}
    alerts = [
        listed(street=street)
        for (_, street), count in exact.items()
        for _ in range(count)
    ]
    snapshots = snapshots_df(spark, *[snapshot(n, alerts[n::16]) for n in range(16)])
    assert_frequent(
        frequent_streets(snapshots.repartition(8), 0.01).collect(), exact, 0.01
    )


def test_frequent_streets_returns_no_rows_for_empty_feed(spark):
    assert frequent_streets(snapshots_df(spark, snapshot(1))).collect() == []
