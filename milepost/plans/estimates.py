"""Queries that fit a model on a training set and apply it to a holdout set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.times import utc_date
from milepost.models import cell_crashes, fatal_alerts, revenue
from milepost.models.road_type import RoadTypeModel
from milepost.operators import linkage
from milepost.operators.proximity import flag_close
from milepost.operators.snapshots import last_observations
from milepost.plans import inputs
from milepost.schemas.waybills import WAYBILL_FIELDS
from milepost.sources.fixed_width import scan_fixed_width
from milepost.sources.lines import LINE_KEY
from milepost.workspace import materialize


def road_type_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on alerts before October 2017 and predict road types for later or unlabelled alerts."""
    snapshots = inputs.snapshots(spark, data_dir)
    alerts = materialize(last_observations(snapshots, "street", "road_type"))
    is_train = F.expr(
        "captured_at < TIMESTAMP '2017-10-01 00:00:00Z' AND road_type IS NOT NULL"
    )
    predictions = RoadTypeModel.fit(alerts.where(is_train)).predict(
        alerts.where(~is_train)
    )
    return predictions.select("uuid", "road_type", "predicted_road_type")


def fatal_alert_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 2015 and predict the probability that each 2016 accident alert matches a fatal crash."""
    alerts = linkage.accident_points(
        inputs.accidents(spark, data_dir), *fatal_alerts.INPUT_COLUMNS
    )
    crashes = linkage.crash_points(inputs.crashes(spark, data_dir))
    year = F.year(utc_date(F.col("millis")))
    period_alerts = alerts.where(year.isin(2015, 2016))
    labelled = materialize(
        flag_close(period_alerts, crashes, linkage.CRASH_MATCH_THRESHOLD, "matched")
    )
    scored = fatal_alerts.score_alerts(
        labelled.where(year == 2015), labelled.where(year == 2016)
    )
    return scored.select("uuid", "matched", "score")


def cell_crash_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fatal crash counts for the holdout grid cells of a checkerboard train/test split."""
    crashes = inputs.crashes(spark, data_dir)
    alerts = inputs.alerts(spark, data_dir)
    cells = materialize(cell_crashes.build_cell_features(crashes, alerts))
    is_train = (F.col("lat_cell") + F.col("lon_cell")).bitwiseAND(1) == 0
    predictions = cell_crashes.estimate_crashes(
        cells.where(is_train), cells.where(~is_train)
    )
    return predictions.select(
        *linkage.CELL_KEY, "alerts", "crashes", "estimated_crashes"
    )


def waybill_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on months 1 to 9 and estimate revenue for Q4 waybills and those without revenue."""
    valid = scan_fixed_width(
        spark, inputs.path(data_dir, "waybill_lines"), WAYBILL_FIELDS
    ).valid
    projected = valid.select(
        *LINE_KEY, "freight_revenue", "acct_period", *revenue.INPUT_COLUMNS
    )
    waybills = revenue.filter_priceable(materialize(projected))
    is_train = (F.col("freight_revenue") > 0) & F.col("acct_period").rlike(r"\A0[1-9]")
    predictions = revenue.estimate_revenue(
        waybills.where(is_train), waybills.where(~is_train)
    )
    return predictions.select(*LINE_KEY, "freight_revenue", "estimated_revenue")
