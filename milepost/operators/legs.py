"""Compare routed and waybill distances. A *leg* is a (railroad, origin, destination) key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.ordering import top_per_key
from milepost.operators.skew import lookup_join
from milepost.operators.statistics import percent

ORIGIN = "orig_splc_or_rule260"
DESTINATION = "dest_splc_or_rule260"
LEG_KEY = ("railroad", ORIGIN, DESTINATION)
LEG_COLUMNS = (*LEG_KEY, "freq", "wb_median_miles", "flow_dist_miles")

TOLERANCE = 15.0


def select_railroads(rows: DataFrame, railroads: Sequence[str]) -> DataFrame:
    """Filter rows to the given railroads, or return all rows if none are given."""
    return rows.where(F.col("railroad").isin(list(railroads))) if railroads else rows


def leg_status(tolerance: float = TOLERANCE, unit: str = "miles") -> Column:
    """Classify a leg as ``no_flow`` (no routed distance), ``mismatch`` (over tolerance) or ``ok``.

    The tolerance is in ``miles`` or in ``percent`` of the waybill distance. A distance of 0 or
    null is treated as missing, and a leg with no waybill distance is never a mismatch.
    """
    median = F.zeroifnull("wb_median_miles")
    routed = F.zeroifnull("flow_dist_miles")
    if unit == "miles":
        exceeds_tolerance = ~routed.between(median - tolerance, median + tolerance)
    elif unit == "percent":
        exceeds_tolerance = 100 * F.abs(routed - median) > tolerance * F.abs(median)
    else:
        raise ValueError(f"The unit must be 'miles' or 'percent', not {unit!r}")
    return (
        F.when(routed == 0, "no_flow")
        .when((median != 0) & exceeds_tolerance, "mismatch")
        .otherwise("ok")
    )


def flag_legs(
    legs: DataFrame, tolerance: float = TOLERANCE, unit: str = "miles"
) -> DataFrame:
    """Add a ``status`` column and return the legs that are not ``ok``."""
    return legs.withColumn("status", leg_status(tolerance, unit)).where(
        "status <> 'ok'"
    )


def with_percent_difference(flagged_legs: DataFrame) -> DataFrame:
    """Add ``diff_pct``, the signed percent difference from the waybill distance, for mismatches."""
    median = F.col("wb_median_miles")
    diff_pct = percent(F.col("flow_dist_miles") - median, median)
    return flagged_legs.withColumn(
        "diff_pct", F.when(F.col("status") == "mismatch", diff_pct)
    )


def join_roster(legs: DataFrame, roster: DataFrame) -> DataFrame:
    """Join legs to the roster on railroad, returning one row per match with ``roster_position``."""
    joined = lookup_join(
        legs, roster.select("railroad", "roster_position"), ["railroad"]
    )
    return joined.select("roster_position", *legs.columns)


def flow_overview(
    legs: DataFrame,
    roster: DataFrame,
    tolerance: float = TOLERANCE,
    unit: str = "miles",
) -> DataFrame:
    """Aggregate leg count and frequency per roster row, overall and by flag, defaulting to 0."""
    metrics = {"legs": F.lit(1), "freq": F.col("freq")}
    aggregates = [F.sum(metric).alias(name) for name, metric in metrics.items()]
    output_cols = [F.zeroifnull(name).alias(name) for name in metrics]
    for status in ("no_flow", "mismatch"):
        for name, metric in metrics.items():
            subtotal_col = f"{status}_{name}"
            aggregates.append(
                F.sum(F.when(F.col("status") == status, metric)).alias(subtotal_col)
            )
            output_cols.append(F.zeroifnull(subtotal_col).alias(subtotal_col))
            output_cols.append(
                F.zeroifnull(percent(F.col(subtotal_col), F.col(name))).alias(
                    f"{subtotal_col}_pct"
                )
            )
    classified = legs.withColumn("status", leg_status(tolerance, unit))
    return (
        roster.select("roster_position", "railroad")
        .join(classified.groupBy("railroad").agg(*aggregates), "railroad", "left")
        .select("roster_position", "railroad", *output_cols)
    )


def worst_legs(flagged_legs: DataFrame, limit: int = 15, *extra_cols: str) -> DataFrame:
    """Return the top legs per status, scored by frequency (times absolute error for mismatches)."""
    abs_error_miles = F.abs(F.col("flow_dist_miles") - F.col("wb_median_miles"))
    score = F.zeroifnull("freq") * F.when(
        F.col("status") == "mismatch", abs_error_miles
    ).otherwise(1.0)
    order_by = [F.desc("score"), *map(F.asc_nulls_last, LEG_COLUMNS)]
    ranked = top_per_key(
        flagged_legs.withColumn("score", score), ["status"], order_by, limit, "leg_rank"
    )
    return ranked.select("status", "leg_rank", *LEG_COLUMNS, "score", *extra_cols)


def distance_fit(legs: DataFrame, outlier_miles: float = 750.0) -> DataFrame:
    """Fit a least-squares regression of routed on waybill miles and count outliers per railroad."""
    x = F.col("wb_median_miles")
    y = F.col("flow_dist_miles")
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    slope = F.when(x_varies, F.try_divide(F.covar_pop(x, y), F.var_pop(x)))
    r_squared = F.when(y_varies, slope * F.try_divide(F.covar_pop(x, y), F.var_pop(y)))
    return (
        legs.where(F.col("railroad").isNotNull() & (x > 0) & (y > 0))
        .groupBy("railroad")
        .agg(
            F.count("*").alias("legs"),
            F.count_if(F.abs(y - x) > outlier_miles).alias("outliers"),
            slope.alias("slope"),
            (F.avg(y) - slope * F.avg(x)).alias("intercept"),
            r_squared.alias("r_squared"),
        )
    )


def flow_check(
    leg_totals: DataFrame, routed_legs: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Aggregate legs, movements and tons by railroad and status, using a previous routing run.

    Legs missing from ``routed_legs`` get the status ``new_leg``. If a leg has multiple routed
    distances, the smallest positive one is used.
    """
    distance = F.col("flow_dist_miles")
    min_distances = routed_legs.groupBy(*LEG_KEY).agg(
        F.zeroifnull(F.min(F.when(distance > 0, distance))).alias("flow_dist_miles")
    )
    status = F.when(distance.isNull(), "new_leg").otherwise(leg_status(tolerance))
    return (
        leg_totals.join(min_distances, list(LEG_KEY), "left")
        .groupBy("railroad", status.alias("status"))
        .agg(
            F.count("*").alias("legs"),
            F.sum("freq").alias("freq"),
            F.sum("total_tons").alias("tons"),
        )
    )
