"""Approximate feed statistics using fixed-size sketches, for datasets too large to count exactly."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.times import is_valid_timestamp, utc_date
from milepost.operators.exploration import filter_named_streets
from milepost.operators.snapshots import explode_observations

# 2^14 registers give a standard error of 0.8 percent in at most 16 kB.
_HLL_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# A frequent-items sketch with m counters over N items overcounts by at most factor * N / m.
_OVERCOUNT_FACTOR = 3.5

# Partial sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def daily_alert_sketches(snapshots: DataFrame) -> DataFrame:
    """Count observations with a uuid and build a HyperLogLog uuid sketch per region and UTC day."""
    # Prefix every uuid, because the sketch ignores empty strings.
    prefixed_uuid = F.concat(F.lit("#"), "uuid")
    return (
        explode_observations(snapshots, "uuid")
        .groupBy(
            "region_code", utc_date(F.unix_millis("captured_at")).alias("capture_date")
        )
        .agg(
            F.count("*").alias("observations"),
            F.hll_sketch_agg(prefixed_uuid, _HLL_BITS).alias("uuids"),
        )
    )


def monthly_distinct_alerts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct alerts per month and region by merging daily sketches.

    Rows with a null region hold the rollup across all regions.
    """
    monthly = sketches.withColumn("month_start", F.trunc("capture_date", "month"))
    grouping_sets = [["month_start", "region_code"], ["month_start"]]
    return monthly.groupingSets(grouping_sets, "month_start", "region_code").agg(
        F.sum("observations").alias("observations"),
        F.hll_sketch_estimate(F.hll_union_agg("uuids")).alias("approx_alerts"),
    )


def alert_age_quartiles(snapshots: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate quartiles of alert age per type.

    Age is the time from publication to capture.
    """
    age = F.unix_millis("captured_at") - F.col("pub_millis")
    quartiles = F.percentile_approx(age, [0.25, 0.5, 0.75], _QUANTILE_ACCURACY)
    return (
        explode_observations(snapshots, "type", "pub_millis")
        .where(is_valid_timestamp(F.col("pub_millis")))
        .groupBy("type")
        .agg(
            F.count("*").alias("n"),
            F.min(age).alias("min_millis"),
            *[quartiles[i].alias(f"q{25 * (i + 1)}_millis") for i in range(3)],
            F.max(age).alias("max_millis"),
        )
    )


def frequent_streets(snapshots: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find streets whose fraction of all observations exceeds ``min_support``, in a single pass.

    Counts are overestimated by at most ``min_support / 4`` of the total, so the result includes
    every street above the threshold and none below half of it.
    """
    num_counters = math.ceil(4 * _OVERCOUNT_FACTOR / min_support)
    street_key_sql = "to_json(struct(city, street))"
    merged = (
        filter_named_streets(explode_observations(snapshots, "city", "street"))
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)))
        .agg(
            F.expr(f"approx_top_k_accumulate({street_key_sql}, {num_counters})").alias(
                "sketch"
            ),
            F.count("*").alias("total"),
        )
        # Group by a constant so empty input yields no rows; combining zero sketches would fail.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("total").alias("total"),
        )
    )
    estimates = merged.selectExpr(
        "total", f"inline(approx_top_k_estimate(sketch, {num_counters}))"
    )
    heavy_hitters = estimates.where(
        F.col("count") >= 0.75 * min_support * F.col("total")
    )
    return heavy_hitters.withColumn(
        "item", F.from_json("item", "city string, street string")
    ).select(
        "item.*",
        F.col("count").alias("approx_observations"),
        F.col("total").alias("total_observations"),
    )
