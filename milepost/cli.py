"""Command-line interface with one subcommand per job and one flag per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from milepost.jobs import (
    airports,
    alert_reports,
    alert_store,
    alert_study,
    all_keys,
    capture_files,
    crashes,
    feed,
    rail_flow,
    table_versions,
    waybills,
)
from milepost.plans.catalog import QUERIES
from milepost.sinks.tables import replace_table
from milepost.sources.tables import DatabaseTable, Table
from milepost.streaming import captures as capture_streams
from milepost.streaming import feed as feed_streams


def query(spark: SparkSession, name: str, data_dir: str, table: Table = "") -> None:
    """Run a named query on a folder of input tables; store its result, or show the first rows."""
    result_df = QUERIES[name](spark, data_dir)
    if table:
        replace_table(result_df, table)
    else:
        result_df.show()


JOBS: tuple[Callable, ...] = (
    alert_reports.pack_lines,
    capture_files.refresh_manifest,
    capture_files.report_manifest_history,
    capture_files.index_captures,
    alert_study.run_alert_study,
    alert_study.search_captures,
    alert_study.audit_capture_files,
    alert_study.write_subtype_subset,
    alert_study.extract_subtypes,
    alert_reports.extract_all_alerts,
    alert_reports.extract_collapsed_alerts,
    alert_reports.quarantine_alert_lines,
    alert_reports.report_duplicates,
    alert_reports.report_alert_counts,
    alert_reports.load_alert_table,
    alert_store.load_alert_store,
    alert_store.compact_alert_store,
    alert_store.merge_current_alerts,
    feed.export_observations,
    all_keys.export_all_keys,
    feed.summarize_scores,
    feed.quarantine_documents,
    feed.archive_snapshots,
    feed.export_archive,
    feed.compact_archive,
    feed.store_alert_sketches,
    crashes.load_crashes,
    crashes.load_state_codes,
    crashes.merge_crash_releases,
    crashes.publish_crash_releases,
    crashes.compare_crash_versions,
    crashes.build_crash_alert_grid,
    waybills.convert_waybills,
    waybills.load_waybills,
    waybills.correct_junctions,
    rail_flow.build_leg_totals,
    rail_flow.check_network,
    rail_flow.check_connectivity,
    rail_flow.flow_waybills,
    rail_flow.build_map_book,
    rail_flow.report_flow_quality,
    airports.report_close_airports,
    airports.measure_site_ranges,
    table_versions.report_table_history,
    table_versions.restore_table,
    feed_streams.archive_landed_snapshots,
    feed_streams.append_alert_versions,
    feed_streams.count_alerts_hourly,
    feed_streams.track_alert_presence,
    feed_streams.pair_accidents_with_jams,
    capture_streams.decode_arriving_captures,
    capture_streams.count_alerts_by_region,
    query,
)

_JDBC_CONF_PREFIX = "spark.milepost.jdbc."


def resolve_table(spark: SparkSession, table_spec: str) -> Table:
    """Resolve ``jdbc:URL#NAME`` to a database table with options from ``spark.milepost.jdbc.*``."""
    if not table_spec.startswith("jdbc:"):
        return table_spec
    url, separator, name = table_spec.rpartition("#")
    if not separator:
        raise ValueError("A database table is written jdbc:URL#NAME.")
    options = {
        key.removeprefix(_JDBC_CONF_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(_JDBC_CONF_PREFIX)
    }
    return DatabaseTable(url, name, options)


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    options = (
        {"type": parameter.annotation} if parameter.annotation in (int, float) else {}
    )
    if parameter.annotation == Sequence[str]:
        options["nargs"] = "*"
    if parameter.default is inspect.Parameter.empty:
        return {**options, "required": True}
    return {**options, "default": parameter.default, "help": "default: %(default)r"}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="milepost",
        description="Road, rail and airport data jobs. @FILE reads arguments, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            options = _get_argument_options(parameter)
            if job is query and parameter.name == "name":
                options |= {"choices": sorted(QUERIES), "metavar": "NAME"}
            subparser.add_argument("--" + parameter.name.replace("_", "-"), **options)
    subparsers.add_parser(
        "list-queries", help="Describe the named queries."
    ).set_defaults(job=None)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    if job is None:
        for name, named_query in QUERIES.items():
            print(f"{name:30} {inspect.getdoc(named_query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("milepost").setLevel(logging.INFO)
    owns_session = SparkSession.getActiveSession() is None
    spark = SparkSession.builder.appName(f"milepost {job.__name__}").getOrCreate()
    try:
        for name, parameter in inspect.signature(job).parameters.items():
            if parameter.annotation == Table:
                arguments[name] = resolve_table(spark, arguments[name])
        result = job(spark, **arguments)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
    finally:
        if owns_session:
            spark.stop()
