"""Queries over fatal crashes and their linkage to alerts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.jobs import crashes as jobs
from milepost.jobs.table_versions import get_table_history
from milepost.operators import crashes, linkage
from milepost.plans import inputs
from milepost.schemas.crashes import STATE_FIELDS
from milepost.sinks.tables import replace_table
from milepost.sources.delimited import load_delimited
from milepost.sources.lines import LINE_KEY
from milepost.sources.tables import get_table_versions
from milepost.workspace import new_temp_path


def crash_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the crash files into a typed table, with a timestamp for each crash."""
    table_path = new_temp_path(spark, "crashes")
    quarantine_path = new_temp_path(spark, "quarantine")
    return jobs.load_crashes(
        spark, inputs.path(data_dir, "crash_lines"), table_path, quarantine_path
    ).valid


def crash_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rejected crash lines, each with its first validation error."""
    rejected = crashes.parse_crashes(inputs.crash_lines(spark, data_dir)).rejected
    quarantined = replace_table(rejected, new_temp_path(spark, "quarantine"))
    return quarantined.select(*LINE_KEY, "reason", "field_name", "line")


def state_code_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the state codes into their lookup table."""
    source_path = inputs.path(data_dir, "state_lines")
    table_path = new_temp_path(spark, "states")
    quarantine_path = new_temp_path(spark, "quarantine")
    return jobs.load_state_codes(spark, source_path, table_path, quarantine_path).valid


def crash_release_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the crash releases sequentially into the current crashes table."""
    current_crashes = jobs.CurrentCrashes(spark, new_temp_path(spark, "current"))
    for batch in inputs.split_into_batches(
        inputs.crash_lines(spark, data_dir), F.col("release_no"), 4
    ):
        current_crashes.merge(batch)
    detail_cols = (
        "release_no",
        "state",
        "fatals",
        "drunk_dr",
        "first_release_no",
        "versions",
    )
    return current_crashes.read().select(*crashes.CASE_KEY, *detail_cols)


def crash_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one crash table version per release and list the cases changed in each version."""
    table_path = new_temp_path(spark, "versions")
    jobs.publish_crash_releases(spark, inputs.path(data_dir, "crash_lines"), table_path)
    empty_df = inputs.crashes(spark, data_dir).limit(0)
    snapshots = jobs.read_release_snapshots(spark, table_path) or {0: empty_df}
    changes = [
        crashes.diff_cases(old, new).select(F.lit(release_no).alias("release_no"), "*")
        for old, (release_no, new) in zip(
            [empty_df, *snapshots.values()], snapshots.items()
        )
    ]
    return reduce(DataFrame.union, changes)


def crash_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one crash table version per release and count the cases in each version."""
    table_path = new_temp_path(spark, "versions")
    jobs.publish_crash_releases(spark, inputs.path(data_dir, "crash_lines"), table_path)
    return get_table_history(get_table_versions(spark, table_path)).selectExpr(
        "version", "int(label) AS release_no", "row_count AS cases", "is_current"
    )


def crash_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes by year and timestamp validation status."""
    return crashes.time_audit(inputs.crashes(spark, data_dir))


def crash_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise crashes, fatalities, and rural and drunk-driving percentages by state and year."""
    states = load_delimited(
        spark, inputs.path(data_dir, "state_lines"), STATE_FIELDS
    ).valid
    return crashes.state_summary(inputs.crashes(spark, data_dir), states)


def crash_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise emergency response times for rural and urban crashes in each state."""
    return crashes.response_times(inputs.crashes(spark, data_dir))


def crash_alert_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each crash to the accident alerts within half a mile and one hour of it."""
    return linkage.match_crashes(
        inputs.crashes(spark, data_dir), inputs.accidents(spark, data_dir)
    )


def crash_alert_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the crash-to-alert match rate by state, year and area type."""
    accidents = inputs.accidents(spark, data_dir)
    return linkage.alert_coverage(inputs.crashes(spark, data_dir), accidents)


def crash_alert_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write alert and crash counts per grid cell and month."""
    source_paths = inputs.path(data_dir, "crash_lines"), inputs.path(
        data_dir, "alert_lines"
    )
    return jobs.build_crash_alert_grid(
        spark, *source_paths, new_temp_path(spark, "grid")
    )
