"""Queries over the airport site lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.geo import MILES_PER_NM, SPHERE
from milepost.jobs.airports import (
    PROXIMITY_THRESHOLD_NM,
    measure_site_ranges,
    report_close_airports,
)
from milepost.operators import airports
from milepost.operators.proximity import Reach
from milepost.plans import inputs
from milepost.workspace import new_temp_path

# Longitude and latitude of the origin, a point antipodal to North America, and the South Pole.
RANGE_BASES = ("0 0", "100.6 -41.3", "0 -90")


def _load_site_lists(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    sites = inputs.table(spark, data_dir, "airport_sites")
    return [airports.get_latest_sites(sites, name) for name in ("list1", "list2")]


def latest_airport_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded record for each site."""
    return airports.get_latest_sites(inputs.table(spark, data_dir, "airport_sites"))


def close_airport_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's neighbors within 3 nautical miles."""
    sites_path = inputs.path(data_dir, "airport_sites")
    return report_close_airports(spark, sites_path, new_temp_path(spark, "report"))


def airport_list_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each site in the first list to all sites in the second within 3 nautical miles."""
    return airports.find_nearby_pairs(
        *_load_site_lists(spark, data_dir), Reach(PROXIMITY_THRESHOLD_NM)
    )


def airport_pairs_great_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find site pairs within 3 nautical miles (great-circle), with distances in statute miles."""
    sites = latest_airport_sites(spark, data_dir)
    pairs = airports.find_nearby_pairs(
        sites, sites, Reach(PROXIMITY_THRESHOLD_NM, SPHERE)
    )
    return pairs.withColumn("miles", F.col("nm") * MILES_PER_NM).drop("nm")


def nearest_airport_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each site in the first list, find the nearest in the second, with no distance limit."""
    return airports.find_nearest_sites(*_load_site_lists(spark, data_dir))


def airport_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites into connected components of the proximity graph."""
    return airports.cluster_sites(
        latest_airport_sites(spark, data_dir), Reach(PROXIMITY_THRESHOLD_NM)
    )


def airport_geodesic_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's ellipsoidal distance from three base points, up to antipodal range."""
    sites_path = inputs.path(data_dir, "airport_sites")
    return measure_site_ranges(
        spark, sites_path, new_temp_path(spark, "ranges"), RANGE_BASES
    )
