"""Exact quantiles of a continuous measure for groups of any size, using histogram refinement.

Each target rank starts with its group's full value range. Every iteration builds a histogram of
the range and narrows it to the bin containing the rank, until a single value remains. Tasks shuffle
only per-bin aggregates, and each iteration retains a few thousandths of the values. Ranges with few
values get one bin per value, so small groups finish in one iteration.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.limits import BINS_PER_RANGE
from milepost.operators.skew import lookup_join
from milepost.workspace import IterationCheckpoint, materialize, scratch_scope

_RANGE_KEY = ["group", "low", "high"]

# Less than the logarithm of any positive double.
_MIN_LOGARITHM = -745


def _signed_logarithm(value: Column) -> Column:
    return F.zeroifnull(F.signum(value) * (F.log(F.abs(value)) - _MIN_LOGARITHM))


def _bin_id(scale_fn, num_bins: int) -> Column:
    """Assign values to contiguous bins. Endpoints get their own bins so a range always narrows."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    fraction = F.try_divide(
        scale_fn(value) - scale_fn(low), scale_fn(high) - scale_fn(low)
    )
    has_own_bin = (F.col("size") <= num_bins) | (value == low) | (value == high)
    return F.struct(F.when(has_own_bin, value), F.rint(fraction * num_bins))


def _narrow_ranges(
    ranks: DataFrame, values_in_range: DataFrame, bin_id: Column
) -> DataFrame:
    """Narrow each rank's range to the histogram bin that contains it."""
    histogram = values_in_range.groupBy(*_RANGE_KEY, bin_id.alias("bin")).agg(
        F.min("value").alias("least"),
        F.max("value").alias("most"),
        F.count("*").alias("count"),
    )
    count_below = F.sum("count").over(
        Window.partitionBy(*_RANGE_KEY).orderBy("least")
    ) - F.col("count")
    return (
        ranks.join(histogram.withColumn("below", count_below), _RANGE_KEY)
        .where("rank >= below AND rank < below + count")
        .selectExpr(
            "group",
            "place",
            "rank - below rank",
            "least low",
            "most high",
            "count size",
        )
    )


def select_ranks(values: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return order statistics as ``group, place, value``, where ``place`` is the 0-based rank.

    ``values`` has ``group, value``. ``ranks`` has ``group, place`` and the group's ``low, high``
    and ``size``. Both should be materialized.
    """
    num_bins = BINS_PER_RANGE.of(values.sparkSession)
    checkpoint = IterationCheckpoint()
    results = []
    ranks = ranks.withColumn("rank", F.col("place"))
    # Alternate log-scale bins for long-tailed values with linear bins for tightly clustered ones.
    for scale_fn in cycle([_signed_logarithm, lambda value: value]):
        ranges = ranks.select(*_RANGE_KEY, "size").distinct()
        values_in_range = lookup_join(values, ranges, ["group"]).where(
            "value BETWEEN low AND high"
        )
        if results:
            values_in_range = checkpoint.replace(values_in_range)
            values = values_in_range.select("group", "value")
        narrowed = materialize(
            _narrow_ranges(ranks, values_in_range, _bin_id(scale_fn, num_bins))
        )
        results.append(
            narrowed.where("low = high").selectExpr("group", "place", "low AS value")
        )
        ranks = narrowed.where("low < high")
        if ranks.isEmpty():
            return reduce(DataFrame.union, results)


def describe_continuous(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    percentiles: Sequence[int] = (25, 50, 75),
) -> DataFrame:
    """Compute ``n, mean, std, min_value, q25, ..., max_value`` per group with at least one value.

    Null and NaN values are ignored, and null keys form their own group. ``std`` is the sample
    standard deviation. Quantiles are linearly interpolated between the two nearest ranks.
    """
    value = F.col(measure).cast("double")
    quantile_ranks = {
        f"q{percentile}": percentile / 100 * (F.col("n") - 1)
        for percentile in percentiles
    }
    adjacent_ranks = F.array(
        *[
            round_fn(rank)
            for rank in quantile_ranks.values()
            for round_fn in (F.floor, F.ceil)
        ]
    )

    def interpolate(rank: Column) -> Column:
        lower, upper = (
            F.element_at("sorted", round_fn(rank)) for round_fn in (F.floor, F.ceil)
        )
        return F.when(lower == upper, lower).otherwise(
            lower + rank % 1 * (upper - lower)
        )

    with scratch_scope(df.sparkSession) as persist_result:
        values = df.select(F.struct(*keys).alias("group"), value.alias("value"))
        values = materialize(values).dropna(subset="value")
        group_stats = materialize(
            values.groupBy("group").agg(
                F.count("*").alias("n"),
                F.avg("value").alias("mean"),
                F.stddev_samp("value").alias("std"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
            )
        )
        target_rank = F.explode(F.array_distinct(adjacent_ranks))
        ranks = group_stats.select("group", target_rank, "min_value", "max_value", "n")
        order_stats = select_ranks(
            values, ranks.toDF("group", "place", "low", "high", "size")
        )
        values_by_rank = F.map_from_entries(
            F.collect_list(F.struct("place", "value"))
        ).alias("sorted")
        quantiles = [
            interpolate(rank).alias(name) for name, rank in quantile_ranks.items()
        ]
        summary = group_stats.join(
            order_stats.groupBy("group").agg(values_by_rank), "group"
        )
        return persist_result(
            summary.select(
                "group.*", *group_stats.columns[1:-1], *quantiles, "max_value"
            )
        )
