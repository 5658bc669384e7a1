"""Test that models beat simple baselines on held-out data and handle tiny or empty inputs."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from milepost.models import fatal_alerts
from milepost.models.revenue import estimate_revenue
from milepost.models.road_type import RoadTypeModel
from milepost.plans import estimates
from milepost.plans.catalog import QUERIES
from milepost.plans.crashes_sql import MATCHES, GRID_POINTS
from milepost.plans.inputs_sql import FEED, waybills
from tests.builders import column, rows
from tests.duck import assert_same_rows, fetch, get_reference_sql

ROAD_TYPE_TRAIN_FILTER = (
    "captured_at < TIMESTAMP '2017-10-01' AND road_type IS NOT NULL"
)
PRICEABLE_FILTER = "billed_weight_in_tons > 0 AND total_distance > 0"
REVENUE_TRAIN_FILTER = "freight_revenue > 0 AND regexp_matches(acct_period, '^0[1-9]')"


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.1"


def test_road_type_model_beats_street_mode_baseline(spark, data_dir):
    predictions_df = estimates.road_type_imputation(spark, data_dir)
    holdout_sql = f"WITH {FEED} SELECT uuid, road_type FROM latest WHERE NOT ({ROAD_TYPE_TRAIN_FILTER})"
    assert_same_rows(predictions_df.drop("predicted_road_type"), holdout_sql, data_dir)
    [(baseline,)] = fetch(
        f"""WITH {FEED}, training AS (FROM latest WHERE {ROAD_TYPE_TRAIN_FILTER})
        SELECT avg((road_type = coalesce(guess, (SELECT mode(road_type) FROM training)))::INT)
        FROM latest LEFT JOIN (SELECT street, mode(road_type) AS guess FROM training GROUP BY ALL)
            USING (street)
        WHERE NOT ({ROAD_TYPE_TRAIN_FILTER})""",
        data_dir,
    )
    accuracy = predictions_df.agg(
        F.expr("avg(int(road_type = predicted_road_type))")
    ).first()[0]
    assert accuracy > baseline


def test_unseen_streets_fall_back_to_suffix_road_type(spark):
    train_rows = [
        ("Elm St", 1),
        ("Elm St", 1),
        ("Route 9", 6),
        ("Oak St", 2),
        ("Oak St", None),
    ]
    model = RoadTypeModel.fit(
        spark.createDataFrame(train_rows, "street string, road_type int")
    )
    test_df = spark.createDataFrame(
        [("Oak St",), ("Route 128",), ("Quay",), (None,)], "street string"
    )
    assert rows(model.predict(test_df)) == [
        (None, 1),
        ("Oak St", 2),
        ("Quay", 1),
        ("Route 128", 6),
    ]


def test_fatal_scores_rank_matched_alerts_higher(spark, data_dir):
    scored_df = estimates.fatal_alert_scoring(spark, data_dir)
    holdout_sql = f"""WITH {MATCHES}
        SELECT uuid, uuid IN (SELECT uuid FROM matches) AS "matched" FROM accidents
        WHERE year(clock) = 2016"""
    assert_same_rows(scored_df.drop("score"), holdout_sql, data_dir)
    scored_pdf = scored_df.toPandas()
    positives = scored_pdf["matched"].sum()
    negatives = (~scored_pdf["matched"]).sum()
    rank_sum = scored_pdf["score"].rank()[scored_pdf["matched"]].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (positives * negatives) > 0.8
    assert scored_pdf["score"].between(0, 1).all()


def test_cell_estimates_beat_mean_baseline(spark, data_dir):
    estimates_df = estimates.cell_crash_estimate(spark, data_dir)
    cells_sql = f"""WITH {GRID_POINTS}
        SELECT lat_cell, lon_cell, count(alert_type) AS alerts, count(deaths) AS crashes
        FROM placed GROUP BY ALL HAVING alerts > 0 AND (lat_cell + lon_cell) & 1 = """
    assert_same_rows(estimates_df.drop("estimated_crashes"), cells_sql + "1", data_dir)
    train_mean = np.mean([row[3] for row in fetch(cells_sql + "0", data_dir)])
    estimates_pdf = estimates_df.toPandas()
    mse = ((estimates_pdf["estimated_crashes"] - estimates_pdf["crashes"]) ** 2).mean()
    assert mse < 0.3 * ((train_mean - estimates_pdf["crashes"]) ** 2).mean()


def test_revenue_estimates_beat_flat_ton_mile_rate(spark, data_dir):
    priced = fetch(
        f"""WITH {waybills()} SELECT {REVENUE_TRAIN_FILTER}, freight_revenue,
            billed_weight_in_tons * total_distance FROM filed WHERE {PRICEABLE_FILTER}""",
        data_dir,
    )
    priced = pd.DataFrame(priced, columns=["trains", "revenue", "ton_miles"])
    train_pdf = priced[priced["trains"]]
    holdout_pdf = priced[~priced["trains"]]
    rate = train_pdf["revenue"].sum() / train_pdf["ton_miles"].sum()

    def median_relative_error(estimate, revenue):
        return (abs(estimate - revenue) / revenue)[revenue > 0].median()

    pdf = estimates.waybill_revenue_estimate(spark, data_dir).toPandas()
    assert sorted(pdf["freight_revenue"]) == sorted(holdout_pdf["revenue"])
    baseline = median_relative_error(
        rate * holdout_pdf["ton_miles"], holdout_pdf["revenue"]
    )
    assert (
        median_relative_error(pdf["estimated_revenue"], pdf["freight_revenue"])
        < 0.3 * baseline
    )


def test_estimates_revenue_for_unseen_commodity_from_one_training_row(spark):
    schema = (
        "freight_revenue int, billed_weight_in_tons int, total_distance double, "
        "stcc_without_haz_codes string"
    )
    train_df = spark.createDataFrame([(500, 10, 100.0, "0112345")], schema)
    test_df = spark.createDataFrame([(0, 10, 100.0, "X")], schema)
    assert estimate_revenue(
        train_df, test_df
    ).first().estimated_revenue == pytest.approx(500)
    assert (
        estimate_revenue(train_df.limit(0), test_df).first().estimated_revenue is None
    )


def test_cell_estimates_are_finite_with_few_cells(spark, odd_dir):
    predictions = column(
        estimates.cell_crash_estimate(spark, odd_dir), "estimated_crashes"
    )
    assert predictions and all(0 <= value < math.inf for value in predictions)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_scores_alerts_in_session_with_observed_metrics(spark):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    features = [f"int(id % 6) AS {name}" for name in fatal_alerts.INPUT_COLUMNS]
    alerts_df = session.range(60).selectExpr(
        *features, "id AS millis", "id % 6 > 3 AS matched"
    )
    scored = fatal_alerts.score_alerts(alerts_df, alerts_df).collect()
    assert all((row.score > 0.5) == row.matched for row in scored)
    assert sum(row.score for row in scored) == pytest.approx(20, abs=0.1)
