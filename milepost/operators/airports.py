"""Deduplication, neighbor search and clustering for airport sites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.geo import MILES_PER_NM, is_valid_position
from milepost.functions.geodesic import range_nm
from milepost.operators.clustering import cluster_points
from milepost.operators.nearest import nearest_points
from milepost.operators.ordering import last_per_key
from milepost.operators.proximity import Reach, proximity_join
from milepost.operators.skew import with_group_aggregates
from milepost.operators.validation import literal_rows


def get_latest_sites(sites: DataFrame, list_name: str = "") -> DataFrame:
    """Return the last loaded row and ``versions`` count per id, in one list or across all lists.

    The latest row is kept even if its coordinates are invalid.
    """
    if list_name:
        sites = sites.where(F.col("list_name") == list_name)
    keyed_sites = sites.where("apt_id IS NOT NULL")
    keyed_sites = keyed_sites.select("apt_id", *keyed_sites.drop("apt_id").columns)
    return last_per_key(
        keyed_sites, ["apt_id"], ["load_seq"], F.count("*").alias("versions")
    )


def find_nearby_pairs(sites: DataFrame, others: DataFrame, reach: Reach) -> DataFrame:
    """Return ``apt_id, other_apt_id, nm`` for pairs of different ids within ``reach``. Pass the
    same DataFrame twice for a self-join, which returns each pair in both directions.
    """
    pairs = proximity_join(sites, others, reach).where("left.apt_id <> right.apt_id")
    return pairs.select(
        "left.apt_id", F.col("right.apt_id").alias("other_apt_id"), "nm"
    )


def collect_neighbors(pairs: DataFrame) -> DataFrame:
    """Count each paired site's neighbors and collect their ids and distances, sorted by id."""
    neighbor = F.struct(F.col("other_apt_id").alias("apt_id"), "nm")
    return pairs.groupBy("apt_id").agg(
        F.count("*").alias("neighbor_count"),
        F.sort_array(F.collect_list(neighbor)).alias("neighbors"),
    )


def find_nearest_sites(sites: DataFrame, others: DataFrame) -> DataFrame:
    """Find each site's nearest neighbor in ``others`` with a different id.

    Distances are great-circle statute miles.
    """
    points, candidates = (
        df.selectExpr("apt_id AS id", "lon", "lat") for df in (sites, others)
    )
    return nearest_points(points, candidates).select(
        F.col("id").alias("apt_id"),
        F.col("nearest_id").alias("nearest_apt_id"),
        (F.col("nm") * MILES_PER_NM).alias("miles"),
    )


def compute_base_distances(
    sites: DataFrame, bases: Sequence[tuple[float, float]]
) -> DataFrame:
    """Compute the distance from each ``(lon, lat)`` base to each site with valid coordinates.

    Returns ``base_no, apt_id, lat, lon, nm``.
    """
    if not all(abs(lon) <= 180 and abs(lat) <= 90 for lon, lat in bases):
        raise ValueError(f"Not all of these are a longitude and a latitude: {bases}")
    base_rows = [
        {"base_no": n, "x": lon, "y": lat}
        for n, (lon, lat) in enumerate(bases, start=1)
    ]
    exploded_bases = F.inline(
        literal_rows(base_rows, "base_no: int, x: double, y: double")
    )
    valid_sites = sites.where(is_valid_position(F.col("lon"), F.col("lat")))
    nm = range_nm(*map(F.col, ("x", "y", "lon", "lat"))).alias("nm")
    site_cols = ("apt_id", "lat", "lon")
    return valid_sites.select(*site_cols, exploded_bases).select(
        "base_no", *site_cols, nm
    )


def cluster_sites(sites: DataFrame, reach: Reach) -> DataFrame:
    """Cluster transitively neighboring sites, labeling each cluster with its smallest id."""
    clustered = cluster_points(sites.select("apt_id", "lon", "lat"), reach)
    aggregates = [
        F.min("apt_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
    ]
    labeled = with_group_aggregates(clustered, ["cluster"], *aggregates)
    return labeled.select("apt_id", "cluster_id", "cluster_size")
