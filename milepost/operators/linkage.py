"""Link fatal crashes to traffic alerts by pairwise matching or aggregation on a spatial grid.

Crashes only have local wall-clock times, so alert times are converted to local time for comparison.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.codes import ACCIDENT, HAZARD, JAM, WEATHERHAZARD
from milepost.functions.geo import MILES_PER_NM, is_valid_position, grid_cell_index
from milepost.functions.times import DEFAULT_ZONE, wall_clock_millis, local_clock
from milepost.operators.alerts import first_sightings, last_sightings
from milepost.operators.crashes import CASE_KEY, crash_local_datetime, current_crashes
from milepost.operators.proximity import Reach, flag_close, proximity_join
from milepost.operators.statistics import percent
from milepost.workspace import materialize

CRASH_MATCH_THRESHOLD = Reach.at_most(miles=0.5, minutes=60)
CELLS_PER_DEGREE = 16
CELL_KEY = ("lat_cell", "lon_cell")


def crash_points(crashes: DataFrame, *extra_cols: str) -> DataFrame:
    """Return current crashes as ``lon, lat, millis``, with null for missing or invalid times."""
    current = current_crashes(
        crashes, "month", "day", "hour", "minute", "longitud", "latitude", *extra_cols
    )
    return current.select(
        *CASE_KEY,
        *extra_cols,
        F.col("longitud").cast("double").alias("lon"),
        F.col("latitude").cast("double").alias("lat"),
        wall_clock_millis(crash_local_datetime()).alias("millis"),
    )


def accident_points(
    alerts: DataFrame, *extra_cols: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the earliest accident record for each uuid as ``lon, lat, millis``."""
    accidents = alerts.where(F.col("alert_type") == ACCIDENT)
    return first_sightings(accidents, "longitude", "latitude", *extra_cols).select(
        "uuid",
        "pub_millis",
        *extra_cols,
        F.col("longitude").alias("lon"),
        F.col("latitude").alias("lat"),
        wall_clock_millis(local_clock(F.col("pub_millis"), zone)).alias("millis"),
    )


def match_crashes(
    crashes: DataFrame,
    alerts: DataFrame,
    threshold: Reach = CRASH_MATCH_THRESHOLD,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Return all (crash, accident alert) pairs within the threshold, with miles and alert lag."""
    pairs = proximity_join(
        accident_points(alerts, zone=zone), crash_points(crashes), threshold
    )
    return pairs.select(
        "right.year",
        "right.st_case",
        "left.uuid",
        (F.col("nm") * MILES_PER_NM).alias("miles"),
        (F.col("left.millis") - F.col("right.millis")).alias("lag_millis"),
    )


def alert_coverage(
    crashes: DataFrame,
    alerts: DataFrame,
    threshold: Reach = CRASH_MATCH_THRESHOLD,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Count total, matchable and alert-matched crashes by state, year and rural/urban area.

    A crash is matchable if it has a valid position and time.
    """
    group_keys = ["state", "year", "rur_urb"]
    points = materialize(crash_points(crashes, "state", "rur_urb"))
    match_counts = (
        flag_close(points, accident_points(alerts, zone=zone), threshold, "seen")
        .groupBy(*group_keys)
        .agg(F.count("*").alias("matchable"), F.count_if("seen").alias("matched"))
    )
    return (
        points.groupBy(*group_keys)
        .agg(F.count("*").alias("crashes"))
        .join(match_counts, group_keys, "left")
        .fillna(0, ["matchable", "matched"])
        .withColumn("matched_pct", percent(F.col("matched"), F.col("matchable")))
    )


def assign_grid_cells(
    rows: DataFrame, lon: str, lat: str, cells_per_degree: int
) -> DataFrame:
    """Drop rows with invalid positions and add ``lat_cell`` and ``lon_cell``."""
    return rows.where(is_valid_position(F.col(lon), F.col(lat))).withColumns(
        {
            "lat_cell": grid_cell_index(F.col(lat), cells_per_degree),
            "lon_cell": grid_cell_index(F.col(lon), cells_per_degree),
        }
    )


def monthly_grid(
    crashes: DataFrame,
    alerts: DataFrame,
    cells_per_degree: int = CELLS_PER_DEGREE,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Count distinct alerts by type, current crashes and deaths per grid cell and local month."""
    alert_type = F.col("alert_type")
    type_conditions = {
        "accident_alerts": alert_type == ACCIDENT,
        "jam_alerts": alert_type == JAM,
        "hazard_alerts": alert_type.isin(WEATHERHAZARD, HAZARD),
        "other_alerts": ~alert_type.isin(ACCIDENT, JAM, WEATHERHAZARD, HAZARD),
    }
    local_time = local_clock(F.col("pub_millis"), zone)
    latest_alerts = last_sightings(alerts, "alert_type", "longitude", "latitude")
    gridded_alerts = assign_grid_cells(
        latest_alerts, "longitude", "latitude", cells_per_degree
    ).select(
        *CELL_KEY,
        F.year(local_time).alias("year"),
        F.month(local_time).alias("month"),
        *[
            condition.cast("int").alias(name)
            for name, condition in type_conditions.items()
        ],
    )
    current = current_crashes(crashes, "month", "fatals", "longitud", "latitude")
    gridded_crashes = (
        assign_grid_cells(current, "longitud", "latitude", cells_per_degree)
        .where("month BETWEEN 1 AND 12")
        .select(*CELL_KEY, "year", "month", F.lit(1).alias("crashes"), "fatals")
    )
    return (
        gridded_alerts.unionByName(gridded_crashes, allowMissingColumns=True)
        .groupBy(*CELL_KEY, "year", "month")
        .agg(
            *[
                F.zeroifnull(F.sum(name)).alias(name)
                for name in (*type_conditions, "crashes", "fatals")
            ]
        )
    )
