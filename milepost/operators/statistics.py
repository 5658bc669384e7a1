"""Exact descriptive statistics for low-cardinality measures, such as scores.

For a continuous measure, see :mod:`milepost.operators.quantiles`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null if ``whole`` is 0."""
    return F.try_divide(100.0 * part, whole)


def count_by_case(
    df: DataFrame, key: Column | str, category: Column, names: Sequence[str]
) -> DataFrame:
    """Count ``observations`` per key, with one count column per ``category`` value in ``names``."""
    counts = df.groupBy(key, category.alias("case")).count()
    return counts.groupBy(counts.columns[0]).agg(
        F.sum("count").alias("observations"),
        *[
            F.sum(F.when(F.col("case") == name, F.col("count")).otherwise(0)).alias(
                name
            )
            for name in names
        ],
    )


def describe(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    percentiles: Sequence[int] = (25, 50, 75),
) -> DataFrame:
    """Compute summary statistics of ``measure`` per group.

    ``rows`` counts all rows, while ``n, mean, std, min_value, q25, ..., max_value`` ignore nulls.
    ``std`` is the sample standard deviation, and quantiles use linear interpolation. Rows are
    pre-aggregated into a histogram, so a group's cost scales with its number of distinct values.
    """
    value = F.col("_value")
    weight = F.when(value.isNotNull(), F.col("count")).otherwise(0)
    window = Window.partitionBy(*keys)
    mean = F.try_divide(F.sum(value * weight).over(window), F.sum(weight).over(window))
    histogram = df.groupBy(*keys, F.col(measure).cast("double").alias("_value")).count()
    sum_of_squares = F.sum(weight * F.pow(value - F.col("_mean"), 2))
    return (
        histogram.withColumn("_mean", mean)
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("rows"),
            F.sum(weight).alias("n"),
            F.max("_mean").alias("mean"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum(weight) - 1)).alias("std"),
            F.min(value).alias("min_value"),
            *[
                F.percentile(value, p / 100, F.col("count")).alias(f"q{p}")
                for p in percentiles
            ],
            F.max(value).alias("max_value"),
        )
    )


def describe_by(
    df: DataFrame, group_fields: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Run :func:`describe` for every combination of group field and measure in a single scan.

    Null group values are excluded.
    """
    combinations = [
        F.struct(
            F.lit(field).alias("group_field"),
            F.col(field).cast("string").alias("group_value"),
            F.lit(measure).alias("measure"),
            F.col(measure).cast("double").alias("value"),
        )
        for field in group_fields
        for measure in measures
    ]
    unpivoted = df.select(F.inline(F.array(*combinations))).where(
        F.col("group_value").isNotNull()
    )
    return describe(unpivoted, ["group_field", "group_value", "measure"], "value").drop(
        "rows"
    )
