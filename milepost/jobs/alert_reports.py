"""Jobs that build extracts and reports from all capture files and load an extract into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.times import DEFAULT_ZONE, round_to_second
from milepost.operators.alerts import alert_counts, deduplicate_alerts
from milepost.operators.captures import duplicate_lines
from milepost.operators.decoding import decode_alerts, good_lines
from milepost.operators.validation import ValidationSplit, ValidatedRecords
from milepost.schemas.alerts import ALERT_FIELDS
from milepost.sinks.reports import (
    EXTRACT_SEPARATOR,
    write_duplicate_report,
    write_extract,
)
from milepost.sinks.tables import replace_table, write_validated
from milepost.sinks.text import write_csv
from milepost.sources.delimited import load_quoted
from milepost.sources.lines import filter_readable_files, read_lines, scan_lines
from milepost.sources.tables import Table
from milepost.workspace import materialize


def _scan_readable_lines(spark: SparkSession, captures: str) -> DataFrame:
    return filter_readable_files(scan_lines(spark, captures, skip_unreadable=True))


def pack_lines(
    spark: SparkSession, files: str, line_table: str, full_paths: bool = False
) -> DataFrame:
    """Consolidate text files into a ``.parquet`` line table that any job can read instead.

    Set ``full_paths`` for incremental loads, which identify files by the paths in the table.
    """
    return replace_table(read_lines(spark, files, full_paths=full_paths), line_table)


def extract_all_alerts(spark: SparkSession, captures: str, extract: str) -> None:
    """Export all decodable lines to a pipe-delimited extract."""
    write_extract(good_lines(_scan_readable_lines(spark, captures)), extract)


def extract_collapsed_alerts(
    spark: SparkSession, captures: str, extract: str
) -> DataFrame:
    """Export each alert's latest version with its first report time and observation count."""
    alerts_df = decode_alerts(read_lines(spark, captures, skip_unreadable=True)).valid
    deduplicated_df = materialize(deduplicate_alerts(alerts_df))
    write_extract(deduplicated_df, extract, "first_report_time_utc", "observations")
    return deduplicated_df


def quarantine_alert_lines(
    spark: SparkSession, captures: str, quarantine: Table
) -> DataFrame:
    """Quarantine capture lines that fail to decode, along with their rejection reasons."""
    lines_df = read_lines(spark, captures, skip_unreadable=True)
    return replace_table(decode_alerts(lines_df).rejected, quarantine)


def report_duplicates(spark: SparkSession, captures: str, report: str) -> DataFrame:
    """Report duplicate lines within each capture file."""
    duplicates_df = materialize(duplicate_lines(_scan_readable_lines(spark, captures)))
    write_duplicate_report(duplicates_df, report)
    return duplicates_df


def report_alert_counts(
    spark: SparkSession, captures: str, reports: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Count observations by hour, road type, type and subtype, writing one report per breakdown."""
    alerts_df = good_lines(_scan_readable_lines(spark, captures))
    counts_df = materialize(alert_counts(alerts_df, zone))
    write_csv(counts_df, reports, partition_by=["breakdown"])
    return counts_df


def load_alert_table(
    spark: SparkSession,
    extract: str,
    table: Table,
    quarantine: Table,
    most_rejected_percent: float = 100,
) -> ValidationSplit:
    """Overwrite the typed alert table from an extract, rounding timestamps to the nearest second.

    The load fails without making changes if the rejection rate exceeds ``most_rejected_percent``.
    """
    records_df = load_quoted(spark, extract, ALERT_FIELDS, EXTRACT_SEPARATOR).rows
    rounded_df = records_df.withColumn(
        "report_time_utc", round_to_second(F.col("report_time_utc"))
    )
    return write_validated(
        ValidatedRecords(rounded_df),
        table,
        quarantine,
        ALERT_FIELDS,
        (),
        most_rejected_percent,
    )
