"""Cluster accident alerts into incidents and hotspot zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.codes import ACCIDENT, type_code
from milepost.functions.geo import is_valid_position, grid_cell_index
from milepost.functions.times import is_valid_timestamp
from milepost.operators.clustering import cluster_points
from milepost.operators.components import connected_components, relabel
from milepost.operators.proximity import Reach
from milepost.operators.skew import with_group_aggregates
from milepost.operators.snapshots import last_observations, explode_observations
from milepost.workspace import materialize

INCIDENT_MATCH_THRESHOLD = Reach.at_most(miles=0.5, minutes=30)

# Adjacency is symmetric, so only four of a cell's eight neighbors need to be checked.
_FORWARD_NEIGHBOR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def incident_clusters(
    snapshots: DataFrame, threshold: Reach = INCIDENT_MATCH_THRESHOLD
) -> DataFrame:
    """Assign each accident alert to an incident by transitive proximity in space and time."""
    accidents = (
        last_observations(snapshots, "type", "pub_millis", "lon", "lat")
        .where(
            (type_code(F.col("type")) == ACCIDENT)
            & is_valid_timestamp(F.col("pub_millis"))
        )
        .selectExpr("uuid", "lon", "lat", "pub_millis AS millis")
    )
    incidents = with_group_aggregates(
        cluster_points(accidents, threshold),
        ["cluster"],
        F.min("uuid").alias("incident_id"),
        F.count("*").alias("incident_alerts"),
        F.min("millis").alias("first_pub_millis"),
    )
    return incidents.select(
        "uuid", "incident_id", "incident_alerts", "first_pub_millis"
    )


def hotspot_zones(
    snapshots: DataFrame, cells_per_degree: int = 64, min_accidents: int = 3
) -> DataFrame:
    """Group adjacent grid cells with ``min_accidents`` or more distinct accidents into zones."""
    lon, lat = F.col("lon"), F.col("lat")
    cell = F.struct(
        grid_cell_index(lat, cells_per_degree).alias("lat_cell"),
        grid_cell_index(lon, cells_per_degree).alias("lon_cell"),
    )
    hotspots = materialize(
        explode_observations(snapshots, "uuid", "type", "lon", "lat")
        .where((type_code(F.col("type")) == ACCIDENT) & is_valid_position(lon, lat))
        .groupBy(cell.alias("cell"))
        .agg(F.count_distinct("uuid").alias("accidents"))
        .where(F.col("accidents") >= min_accidents)
    )
    neighbors = [
        F.expr(
            f"struct(cell.lat_cell + {north} AS lat_cell, cell.lon_cell + {east} AS lon_cell)"
        )
        for north, east in _FORWARD_NEIGHBOR_OFFSETS
    ]
    edges = hotspots.select(
        F.col("cell").alias("src"), F.explode(F.array(*neighbors)).alias("dst")
    )
    edges = edges.join(hotspots.selectExpr("cell AS dst"), "dst", "left_semi")
    zones = with_group_aggregates(
        relabel(
            hotspots.withColumn("zone", F.col("cell")),
            "zone",
            connected_components(edges),
        ),
        ["zone"],
        F.min("cell")["lat_cell"].alias("zone_lat_cell"),
        F.min("cell")["lon_cell"].alias("zone_lon_cell"),
        F.count("*").alias("zone_cells"),
        F.sum("accidents").alias("zone_accidents"),
    )
    return zones.select(
        "cell.*",
        "accidents",
        "zone_lat_cell",
        "zone_lon_cell",
        "zone_cells",
        "zone_accidents",
    )
