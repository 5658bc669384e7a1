"""Alert study: filter capture files and records by pattern and time, then decode and export."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.codes import SAFETY_SUBTYPES
from milepost.functions.patterns import pattern
from milepost.functions.times import Period
from milepost.jobs.capture_files import ContentIndex
from milepost.operators.captures import (
    LineRule,
    file_aggregates,
    ingest_counters,
    search_lines,
    first_matching_lines,
)
from milepost.operators.content_index import may_have_alert, may_have_timestamp
from milepost.operators.decoding import (
    flag_selected,
    parse_lines,
    select_alerts,
    split_parsed,
    without_decoded_text,
)
from milepost.operators.skew import lookup_join
from milepost.schemas.alerts import ALERT_COLUMNS
from milepost.sinks.reports import write_extract, write_study
from milepost.sinks.tables import replace_table
from milepost.sources.lines import (
    LINE_KEY,
    LineSource,
    account_for_files,
    count_by_status,
    number_lines,
    read_lines,
    scan_lines,
)
from milepost.sources.tables import Table, is_parquet
from milepost.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)


class StudyResult(NamedTuple):
    """The output tables and counters of a completed study."""

    subset: DataFrame
    records: DataFrame
    file_rule: LineRule
    counters: dict[str, int]

    @property
    def alerts(self) -> DataFrame:
        """The decoded alerts written to the extract."""
        return split_parsed(self.records).valid.select(*ALERT_COLUMNS)

    def trace(self) -> DataFrame:
        """Return each matched record with its decode status and the line that selected its file."""
        first_matches_df = materialize(
            first_matching_lines(self.subset, self.file_rule)
        )
        is_decoded = F.col("reason").isNull()
        return lookup_join(self.records, first_matches_df, ["file_path"]).select(
            *LINE_KEY,
            "match_millis",
            *first_matches_df.columns[1:],
            is_decoded.alias("decoded"),
            *[
                F.when(is_decoded, F.col(c)).alias(c)
                for c in ("uuid", "alert_type", "pub_millis")
            ],
        )


class FileSelection(NamedTuple):
    """The ``file_path`` of each matching file, plus counters for the files scanned."""

    files: DataFrame
    counters: dict[str, int]


def _prune_files_by_index(
    source: LineSource, index: str, may_match: Column
) -> tuple[DataFrame, dict]:
    """Return the lines of the files left after index pruning, plus opened and skipped counts."""
    if not index:
        return source.lines, {}
    flagged_df = ContentIndex(source.spark, index).candidates(source, may_match)
    counts = dict(flagged_df.groupBy("candidate").count().collect())
    counters = {
        "files_opened": counts.get(True, 0),
        "files_skipped": counts.get(False, 0),
    }
    return source.only(flagged_df.where("candidate")), counters


def _replace_subset(
    source: LineSource, files_df: DataFrame, subset: Table
) -> DataFrame:
    return replace_table(
        number_lines(source.only(files_df)).where("line IS NOT NULL"), subset
    )


def find_files_with_subtypes(
    source: LineSource, subtypes: Sequence[str], period: Period, index: str = ""
) -> FileSelection:
    """Find files containing a valid line with one of ``subtypes`` within ``period``.

    The same pass records each opened file's status, so unreadable files are logged and counted.
    """
    lines_df, counters = _prune_files_by_index(
        source, index, may_have_alert(period, subtypes)
    )
    flagged_df = flag_selected(lines_df, subtypes=subtypes, period=period)
    file_stats_df = account_for_files(
        flagged_df, F.bool_or("selected").alias("selected")
    )
    counters |= count_by_status(file_stats_df)
    log.info("Capture files: %s", counters)
    return FileSelection(file_stats_df.where("selected").select("file_path"), counters)


def run_alert_study(
    spark: SparkSession,
    captures: str,
    subset: Table,
    output: str,
    first_epoch: int,
    last_epoch: int,
    file_pattern: str = "",
    record_pattern: str = "",
    index: str = "",
) -> StudyResult:
    """Export alerts within a period from the capture files that match a pattern.

    Files with a line matching ``file_pattern`` in ``[first_epoch, last_epoch)`` (epoch seconds)
    overwrite the working ``subset``. Subset lines matching ``record_pattern`` in that period are
    parsed into the ``output/records`` table, then written to ``output/extract``, or to
    ``output/quarantine`` if decoding fails. ``output/files`` records each file's status. Unreadable
    files are logged, counted and skipped. Invalid patterns are rejected before any work starts.

    Given an ``index`` from ``index_captures``, files with no timestamp in the period are pruned and
    only counted as skipped. Pruning does not apply if the file pattern has its own time group.
    """
    period = Period.of_seconds(first_epoch, last_epoch)
    file_rule = LineRule(period, file_pattern)
    record_rule = LineRule(period, record_pattern)
    with scratch_scope(spark):
        source = LineSource(spark, captures, skip_unreadable=True)
        may_match = may_have_timestamp(period) | (not file_rule.goes_by_stamp)
        lines_df, counters = _prune_files_by_index(source, index, may_match)
        file_stats_df = replace_table(
            account_for_files(lines_df, *file_aggregates(file_rule)), f"{output}/files"
        )
        subset_df = _replace_subset(source, file_stats_df.where("matched"), subset)

    matches_df = subset_df.where(record_rule.holds(F.col("line")))
    matches_df = matches_df.withColumn(
        "match_millis", record_rule.millis(F.col("line"))
    )
    records_df = replace_table(
        without_decoded_text(parse_lines(matches_df)), f"{output}/records"
    )
    alerts_df, rejected_df = split_parsed(records_df)
    replace_table(rejected_df, f"{output}/quarantine")
    write_study(alerts_df, f"{output}/extract")

    counters |= ingest_counters(
        file_stats_df, records_df
    ).first().asDict() | count_by_status(file_stats_df)
    log.info("Alert study: %s", counters)
    return StudyResult(subset_df, records_df, file_rule, counters)


def audit_capture_files(spark: SparkSession, captures: str, table: Table) -> DataFrame:
    """Write each capture file's status (read, empty or unreadable) and any read error."""
    with scratch_scope(spark):
        file_stats_df = account_for_files(
            scan_lines(spark, captures, skip_unreadable=True)
        )
        audit_df = replace_table(file_stats_df, table)
    log.info("Capture files: %s", count_by_status(audit_df))
    return audit_df


def search_captures(
    spark: SparkSession,
    captures: str,
    table: Table,
    patterns: Sequence[str],
    group: str = "value",
) -> DataFrame:
    """Write the first match position of each Python regex in every non-jam capture line.

    Invalid patterns are rejected before any I/O. Unreadable files are logged, counted and skipped.
    ``group`` names the regex group whose text is included in the output.
    """
    for pattern_no, regex in enumerate(patterns, start=1):
        if fallback_reason := pattern(regex).why_python:
            log.warning(
                "Pattern %d is slower than it might be, because %s",
                pattern_no,
                fallback_reason,
            )
    with scratch_scope(spark):
        lines_df = read_lines(spark, captures, skip_unreadable=True)
        return replace_table(search_lines(lines_df, patterns, group), table)


def write_subtype_subset(
    spark: SparkSession,
    captures: str,
    subset: Table,
    first_epoch: int,
    last_epoch: int,
    subtypes: Sequence[str] = SAFETY_SUBTYPES,
    index: str = "",
) -> DataFrame:
    """Overwrite the working subset with all lines of the files containing ``subtypes`` in a period.

    Given an ``index`` from ``index_captures``, only candidate files are opened.
    """
    with scratch_scope(spark):
        source = LineSource(spark, captures, skip_unreadable=True)
        period = Period.of_seconds(first_epoch, last_epoch)
        selection = find_files_with_subtypes(source, subtypes, period, index)
        return _replace_subset(source, selection.files, subset)


def extract_subtypes(
    spark: SparkSession,
    captures: str,
    extract: str,
    first_epoch: int,
    last_epoch: int,
    subtypes: Sequence[str] = SAFETY_SUBTYPES,
    index: str = "",
) -> DataFrame:
    """Export alerts of the given subtypes within a period, filtering on their parsed fields.

    Given an ``index`` from ``index_captures``, only candidate files are opened.
    """
    source = LineSource(spark, captures, skip_unreadable=True)
    period = Period.of_seconds(first_epoch, last_epoch)
    if is_parquet(captures) and not index:
        lines_df = source.lines
    else:
        selection = find_files_with_subtypes(source, subtypes, period, index)
        lines_df = number_lines(source.only(selection.files))
    alerts_df = materialize(select_alerts(lines_df, subtypes=subtypes, period=period))
    write_extract(alerts_df, extract)
    return alerts_df
