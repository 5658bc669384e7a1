"""Predict an alert's road type from its street name.

A street seen in training gets its most common type. An unseen street falls back to the most common
type for its suffix, such as "Ave" or a route number, and then to the most common type overall.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators.skew import lookup_join
from milepost.workspace import materialize


def _with_street_suffix(alerts: DataFrame) -> DataFrame:
    last_word = F.substring_index(F.trim("street"), " ", -1)
    return alerts.withColumn(
        "ending", F.regexp_replace(F.lower(last_word), "[0-9]+", "0")
    )


def _most_common_road_type(
    counts: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Return the most frequent road type per group, breaking ties by the smallest code."""
    return (
        counts.groupBy(*keys, "road_type")
        .agg(F.sum("count").alias("votes"))
        .groupBy(*keys)
        .agg(
            F.min_by("road_type", F.struct(-F.col("votes"), "road_type")).alias(
                output_col
            )
        )
    )


@dataclass(frozen=True)
class RoadTypeModel:
    """Fitted road type lookups. Street and suffix lookups stay DataFrames due to their size."""

    by_street: DataFrame
    by_ending: DataFrame
    overall: int | None

    @classmethod
    def fit(cls, alerts: DataFrame) -> "RoadTypeModel":
        labeled = alerts.where("road_type IS NOT NULL")
        counts = materialize(
            _with_street_suffix(labeled.groupBy("street", "road_type").count())
        )
        return cls(
            materialize(_most_common_road_type(counts, ["street"], "street_guess")),
            materialize(_most_common_road_type(counts, ["ending"], "ending_guess")),
            _most_common_road_type(counts, [], "guess").first()["guess"],
        )

    def predict(self, alerts: DataFrame) -> DataFrame:
        """Add ``predicted_road_type``, which is null only if there was no labeled training data."""
        joined = lookup_join(
            _with_street_suffix(alerts), self.by_street, ["street"], "left"
        )
        joined = lookup_join(joined, self.by_ending, ["ending"], "left")
        prediction = F.coalesce("street_guess", "ending_guess", F.lit(self.overall))
        return joined.select(*alerts.columns, prediction.alias("predicted_road_type"))
