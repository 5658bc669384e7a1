"""Queries over the routed legs and the rail network that they form."""

from pyspark.sql import DataFrame, SparkSession

from milepost.jobs import rail_flow
from milepost.operators import legs, rail_network
from milepost.plans import inputs
from milepost.workspace import new_temp_path

SELECTED_RAILROADS = ("CSXT",)


def _table(data_dir: str) -> str:
    return inputs.path(data_dir, "waybill_legs")


def _read_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return rail_flow.read_legs(spark, _table(data_dir))


def _build_flow_report(spark: SparkSession, data_dir: str) -> rail_flow.FlowReport:
    roster_path = inputs.path(data_dir, "rail_roster")
    reports_path = new_temp_path(spark, "reports")
    return rail_flow.report_flow_quality(
        spark, _table(data_dir), roster_path, reports_path
    )


def selected_railroad_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legs of the railroads in ``SELECTED_RAILROADS``."""
    return rail_flow.read_legs(spark, _table(data_dir), SELECTED_RAILROADS)


def flow_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unrouted and distance-mismatched legs and their traffic per railroad."""
    return _build_flow_report(spark, data_dir).overview


def flagged_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report roster railroads' legs that are unrouted or have a distance error over 15 miles."""
    return _build_flow_report(spark, data_dir).flagged


def flagged_legs_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all legs that are unrouted or have a distance error over 15 percent."""
    return legs.with_percent_difference(
        legs.flag_legs(_read_legs(spark, data_dir), unit="percent")
    )


def worst_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 worst unrouted and the 15 worst mismatched legs, weighted by frequency."""
    return legs.worst_legs(legs.flag_legs(_read_legs(spark, data_dir)))


def leg_distance_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of routed miles on waybill miles for each railroad."""
    return legs.distance_fit(_read_legs(spark, data_dir))


def rail_network_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each railroad's stations and junctions into connected components over routed legs."""
    return rail_network.network_components(_read_legs(spark, data_dir))


def no_flow_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path detour for each unrouted leg."""
    return rail_network.no_flow_detours(_read_legs(spark, data_dir))


def _waybill_and_track_paths(data_dir: str) -> tuple[str, str]:
    return inputs.path(data_dir, "waybill_lines"), inputs.path(data_dir, "rail_links")


def rail_network_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the waybill legs that cannot be routed over the track, with the reason for each."""
    output_path = new_temp_path(spark, "faults")
    unroutable_df = rail_flow.check_network(
        spark, *_waybill_and_track_paths(data_dir), output_path
    )
    return unroutable_df.toDF(
        "railroad", "from_point", "to_point", "reason", "freq", "tons"
    )


def rail_tonnage_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route all waybill legs over the track and union the per-leg and per-link results.

    Rows of kind ``leg`` have the routed miles, or 0 if unrouted. Rows of kind ``link`` have a
    used link's owner, length and id, with movements and tons summed across all railroads.
    """
    flow = rail_flow.flow_waybills(
        spark, *_waybill_and_track_paths(data_dir), new_temp_path(spark, "flow")
    )
    traffic_cols = ("freq", "total_tons")
    routes_df = flow.routes.selectExpr(
        "'leg'", *legs.LEG_KEY, "flow_dist_miles", *traffic_cols, "NULL"
    )
    link_cols = ("owner", "from_point", "to_point", "miles")
    used_links_df = flow.links.where("freq > 0")
    combined_df = routes_df.union(
        used_links_df.selectExpr("'link'", *link_cols, *traffic_cols, "link_id")
    )
    return combined_df.toDF(
        "kind", "railroad", *link_cols[1:], "freq", "tons", "link_id"
    )


def flow_mapbook_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 worst unrouted and 15 worst mismatched waybill legs with their route links."""
    map_book_df = rail_flow.build_map_book(
        spark, *_waybill_and_track_paths(data_dir), new_temp_path(spark, "book")
    )
    key_cols = ("status", "leg_rank", "step_no")
    renames = {legs.ORIGIN: "from_point", legs.DESTINATION: "to_point"}
    return map_book_df.select(
        *key_cols, *map_book_df.drop(*key_cols).columns
    ).withColumnsRenamed(renames)


def railroad_track_connectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of every railroad's track, whether or not it has waybills."""
    waybills_path, track_path = _waybill_and_track_paths(data_dir)
    output_path = new_temp_path(spark, "pieces")
    return rail_flow.check_connectivity(
        spark, track_path, waybills_path, output_path, all_railroads=True
    )
