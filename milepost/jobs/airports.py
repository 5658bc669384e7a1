"""Airport site reports: nearby sites and distances from base locations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from milepost.operators.airports import (
    find_nearby_pairs,
    get_latest_sites,
    collect_neighbors,
    compute_base_distances,
)
from milepost.operators.proximity import Reach
from milepost.operators.skew import spread
from milepost.sinks.reports import write_neighbor_report
from milepost.sinks.tables import replace_table
from milepost.sources.tables import Table, scan_table
from milepost.workspace import materialize, scratch_scope

PROXIMITY_THRESHOLD_NM = 3.0


def report_close_airports(
    spark: SparkSession,
    sites: Table,
    report: str,
    max_nm: float = PROXIMITY_THRESHOLD_NM,
    list_name: str = "",
    other_list_name: str = "",
) -> DataFrame:
    """Report each site's neighbors at an ellipsoidal distance under ``max_nm`` nautical miles.

    All site lists are combined by default. Pass two list names to match one against the other.
    """
    sites_df = scan_table(spark, sites)
    left_df = get_latest_sites(sites_df, list_name)
    right_df = (
        left_df
        if other_list_name == list_name
        else get_latest_sites(sites_df, other_list_name)
    )
    neighbors_df = materialize(
        collect_neighbors(find_nearby_pairs(left_df, right_df, Reach(max_nm)))
    )
    write_neighbor_report(neighbors_df, report)
    return neighbors_df


def measure_site_ranges(
    spark: SparkSession,
    sites: Table,
    table: Table,
    bases: Sequence[str],
    list_name: str = "",
) -> DataFrame:
    """Write each site's ellipsoidal distance to every base in nautical miles, with no cutoff.

    Each base is a space-separated longitude and latitude, such as ``"-71.1 42.4"``.
    """
    base_coords = [tuple(map(float, base.split())) for base in bases]
    with scratch_scope(spark):
        latest_df = spread(
            materialize(get_latest_sites(scan_table(spark, sites), list_name))
        )
        return replace_table(compute_base_distances(latest_df, base_coords), table)
