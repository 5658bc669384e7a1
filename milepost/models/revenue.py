"""Estimate a waybill's freight revenue from its weight, distance and commodity.

Rates taper with weight and distance and vary by commodity, so the model is a log-log regression.
"""

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INPUT_COLUMNS = ("billed_weight_in_tons", "total_distance", "stcc_without_haz_codes")


def filter_priceable(waybills: DataFrame) -> DataFrame:
    """Return the waybills with a positive weight and distance."""
    return waybills.where("billed_weight_in_tons > 0 AND total_distance > 0")


def _with_features(waybills: DataFrame) -> DataFrame:
    return waybills.withColumns(
        {
            "log_tons": F.log("billed_weight_in_tons"),
            "log_miles": F.log("total_distance"),
            "commodity": F.substring("stcc_without_haz_codes", 1, 2),
        }
    )


def estimate_revenue(training: DataFrame, waybills: DataFrame) -> DataFrame:
    """Add ``estimated_revenue`` to priceable waybills, training on those with known revenue.

    Unseen commodity groups get a mid-range rate. The estimate is null if ``training`` is empty.
    """
    if training.isEmpty():
        return waybills.withColumn("estimated_revenue", F.lit(None).cast("double"))
    model = Pipeline(
        stages=[
            StringIndexer(
                inputCol="commodity", outputCol="group", handleInvalid="keep"
            ),
            OneHotEncoder(inputCol="group", outputCol="groups", dropLast=False),
            VectorAssembler(
                inputCols=["log_tons", "log_miles", "groups"], outputCol="features"
            ),
            LinearRegression(solver="normal", regParam=0.001),
        ]
    ).fit(_with_features(training).withColumn("label", F.log("freight_revenue")))
    estimate = F.exp("prediction").alias("estimated_revenue")
    return model.transform(_with_features(waybills)).select(*waybills.columns, estimate)
