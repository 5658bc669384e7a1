"""Estimate fatal crashes per grid cell from alert counts in the cell and its neighbors."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.codes import ACCIDENT
from milepost.operators.alerts import last_sightings
from milepost.operators.crashes import current_crashes
from milepost.operators.linkage import CELL_KEY, CELLS_PER_DEGREE, assign_grid_cells

_FEATURES = ["alerts", "accident_alerts", "alerts_around"]


def build_cell_features(
    crashes: DataFrame, alerts: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """For each cell with alerts, count its alerts, its eight neighbors' alerts and its crashes."""
    latest_alerts = last_sightings(alerts, "alert_type", "longitude", "latitude")
    alert_counts = (
        assign_grid_cells(latest_alerts, "longitude", "latitude", cells_per_degree)
        .groupBy(*CELL_KEY)
        .agg(
            F.count("*").alias("alerts"),
            F.count_if(F.col("alert_type") == ACCIDENT).alias("accident_alerts"),
        )
    )
    offset = F.explode(F.lit([-1, 0, 1]))
    is_center = F.expr("north = 0 AND east = 0")
    cells = (
        alert_counts.withColumn("north", offset)
        .withColumn("east", offset)
        .groupBy(
            F.expr("lat_cell + north AS lat_cell"),
            F.expr("lon_cell + east AS lon_cell"),
        )
        .agg(
            F.sum(F.when(is_center, F.col("alerts"))).alias("alerts"),
            F.sum(F.when(is_center, F.col("accident_alerts"))).alias("accident_alerts"),
            F.sum(F.when(~is_center, F.col("alerts"))).alias("alerts_around"),
        )
        .where("alerts IS NOT NULL")
    )
    latest_crashes = current_crashes(crashes, "longitud", "latitude")
    crash_counts = (
        assign_grid_cells(latest_crashes, "longitud", "latitude", cells_per_degree)
        .groupBy(*CELL_KEY)
        .agg(F.count("*").alias("crashes"))
    )
    return cells.join(crash_counts, list(CELL_KEY), "left").fillna(0)


def estimate_crashes(training: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``estimated_crashes`` using a weighted linear regression fitted on ``training``.

    Variance grows with the count, so each cell is weighted by the inverse of its alert count.
    Otherwise a few city centers would dominate the fit.
    """
    if training.isEmpty():
        return cells.withColumn("estimated_crashes", F.lit(0.0))
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    lr = LinearRegression(
        labelCol="crashes", weightCol="weight", solver="normal", regParam=0.01
    )
    model = Pipeline(stages=[assembler, lr]).fit(
        training.withColumn("weight", 1 / F.col("alerts"))
    )
    estimate = F.greatest("prediction", F.lit(0.0)).alias("estimated_crashes")
    return model.transform(cells).select(*cells.columns, estimate)
