"""Predict from a new accident alert's own fields how likely it is to match a fatal crash."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.codes import ALERT_SUBTYPES, ROAD_LABELS
from milepost.functions.times import HOUR_MILLIS, time_bucket

# The decoded columns that the model uses, besides the local time in ``millis``.
INPUT_COLUMNS = (
    "confidence",
    "reliability",
    "report_rating",
    "alert_subtype",
    "road_type",
)

# Each score's documented range. Out-of-range values are treated as missing.
_SCORE_RANGES = {"confidence": (0, 5), "reliability": (5, 10), "report_rating": (0, 5)}
_NIGHT_END_HOUR = 5


def _feature_columns() -> list[Column]:
    features = []
    for name, (low, high) in _SCORE_RANGES.items():
        shifted_score = F.when(F.col(name).between(low, high), F.col(name) - low)
        features += [shifted_score, shifted_score.isNull()]
    for subtype in ("ACCIDENT_MINOR", "ACCIDENT_MAJOR"):
        features.append(F.col("alert_subtype") == ALERT_SUBTYPES.index(subtype) + 1)
    features += [F.col("road_type") == code for code in ROAD_LABELS]
    features.append(
        F.pmod(time_bucket(F.col("millis"), HOUR_MILLIS), F.lit(24)) < _NIGHT_END_HOUR
    )
    return [F.zeroifnull(feature.cast("double")) for feature in features]


def score_alerts(training: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add ``score``, the probability of ``matched``, using logistic regression on ``training``.

    If either class is missing from the training data, every alert gets the smoothed match rate.
    """
    num_rows, num_matches = training.agg(F.count("*"), F.count_if("matched")).first()
    if not 0 < num_matches < num_rows:
        return alerts.withColumn("score", F.lit((num_matches + 1) / (num_rows + 2)))
    features = _feature_columns()
    vector = array_to_vector(F.array(*features)).alias("features")
    examples = training.select(vector, F.expr("int(matched) AS label"))
    model = LogisticRegression(regParam=0.02, maxIter=30, tol=1e-4).fit(examples)
    # Score with column expressions: model.transform serializes its session into the tasks, which
    # fails in Spark 4.1 once that session has observed a metric.
    terms = [
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    ]
    return alerts.withColumn(
        "score", 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    )
