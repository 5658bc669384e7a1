"""Build legs from waybills, route them over the rail network and report on routing quality."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from milepost.operators.legs import (
    LEG_COLUMNS,
    TOLERANCE,
    flag_legs,
    flow_overview,
    join_roster,
    select_railroads,
    worst_legs,
)
from milepost.operators.track import (
    link_traffic,
    route_legs,
    route_steps,
    track_components,
    unroutable_legs,
)
from milepost.operators.waybills import (
    leg_totals,
    explode_movements,
    remap_codes,
    total_column_name,
)
from milepost.schemas.waybills import WAYBILL_FIELDS
from milepost.sinks.reports import write_flagged_legs, write_flow_overview
from milepost.sinks.tables import replace_table
from milepost.sources.fixed_width import scan_fixed_width
from milepost.sources.tables import Table, scan_table
from milepost.workspace import scratch_scope


class FlowReport(NamedTuple):
    overview: DataFrame
    flagged: DataFrame


class Flow(NamedTuple):
    routes: DataFrame
    links: DataFrame


def read_legs(
    spark: SparkSession,
    table: Table,
    railroads: Sequence[str] = (),
    columns: Sequence[str] = LEG_COLUMNS,
) -> DataFrame:
    """Read the given leg columns for ``railroads``, or for all railroads if it is empty."""
    return select_railroads(scan_table(spark, table), railroads).select(*columns)


def read_waybills(spark: SparkSession, files: str) -> DataFrame:
    """Read the valid waybills from ``files`` and normalize carrier aliases."""
    return remap_codes(scan_fixed_width(spark, files, WAYBILL_FIELDS).valid)


def build_leg_totals(
    spark: SparkSession,
    files: str,
    table: Table,
    measure: str = "expanded_tons",
    where: str = "",
    railroads: Sequence[str] = (),
) -> DataFrame:
    """Overwrite ``table`` with each leg's frequency, median miles and total ``measure``."""
    return replace_table(
        leg_totals(read_waybills(spark, files), measure, where, railroads), table
    )


def flow_waybills(
    spark: SparkSession,
    files: str,
    network: Table,
    output: str,
    measure: str = "expanded_tons",
    where: str = "",
    railroads: Sequence[str] = (),
) -> Flow:
    """Route every waybill leg over the track in ``network`` and aggregate traffic per link.

    Writes the tables ``output/routes`` (the ``legs`` input to ``report_flow_quality``) and
    ``output/links``.
    """
    totals_df = leg_totals(read_waybills(spark, files), measure, where, railroads)
    track_df = scan_table(spark, network)
    routes_df = replace_table(route_legs(totals_df, track_df), f"{output}/routes")
    links_df = replace_table(
        link_traffic(routes_df, track_df, total_column_name(measure)), f"{output}/links"
    )
    return Flow(routes_df, links_df)


def build_map_book(
    spark: SparkSession,
    files: str,
    network: Table,
    table: Table,
    tolerance_percent: float = TOLERANCE,
    count: int = 15,
    where: str = "",
    railroads: Sequence[str] = (),
) -> DataFrame:
    """Route the waybill legs and write the worst ones with their link-level routes.

    Selects the ``count`` most frequent unrouted legs and the top ``count`` legs whose route exceeds
    the tolerance, ranked by frequency times deviation from the median waybill mileage.
    """
    totals_df = leg_totals(
        read_waybills(spark, files), where=where, railroads=railroads
    )
    track_df = scan_table(spark, network)
    with scratch_scope(spark):
        flagged_df = flag_legs(
            route_legs(totals_df, track_df), tolerance_percent, "percent"
        )
        return replace_table(
            route_steps(worst_legs(flagged_df, count, "stops"), track_df), table
        )


def check_connectivity(
    spark: SparkSession,
    network: Table,
    files: str,
    table: Table,
    all_railroads: bool = False,
) -> DataFrame:
    """Write the connected components of the track each railroad owns or has rights to use.

    Railroads with no waybills are included only if ``all_railroads`` is set.
    """
    legs_df = explode_movements(read_waybills(spark, files)).where(
        "railroad IS NOT NULL"
    )
    with scratch_scope(spark):
        components_df = track_components(legs_df, scan_table(spark, network))
        return replace_table(
            components_df if all_railroads else components_df.where("in_waybills"),
            table,
        )


def check_network(
    spark: SparkSession,
    files: str,
    network: Table,
    table: Table,
    railroads: Sequence[str] = (),
) -> DataFrame:
    """Write the unroutable legs with the cause: a missing station, track or trackage right."""
    totals_df = leg_totals(read_waybills(spark, files), railroads=railroads).drop(
        "wb_median_miles"
    )
    return replace_table(unroutable_legs(totals_df, scan_table(spark, network)), table)


def report_flow_quality(
    spark: SparkSession,
    legs: Table,
    roster: Table,
    reports: str,
    tolerance: float = TOLERANCE,
    unit: str = "miles",
    railroads: Sequence[str] = (),
) -> FlowReport:
    """Write ``reports/overview`` and ``reports/flagged`` for the roster's selected railroads."""
    legs_df = read_legs(spark, legs, railroads)
    roster_df = select_railroads(scan_table(spark, roster), railroads)
    report = FlowReport(
        flow_overview(legs_df, roster_df, tolerance, unit),
        join_roster(flag_legs(legs_df, tolerance, unit), roster_df),
    )
    write_flow_overview(report.overview, f"{reports}/overview")
    write_flagged_legs(report.flagged, f"{reports}/flagged")
    return report
