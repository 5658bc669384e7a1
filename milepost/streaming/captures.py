"""Streaming jobs for incoming capture files. Each resumes from its checkpoint without losing or
duplicating rows, and malformed lines never fail the query.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.codes import ACCIDENT
from milepost.functions.times import utc_date
from milepost.operators.captures import is_jam
from milepost.operators.decoding import (
    good_lines,
    parse_lines,
    split_parsed,
    without_decoded_text,
)
from milepost.operators.regions import with_regions
from milepost.operators.skew import spread
from milepost.sinks.tables import append_new_rows
from milepost.sources.lines import (
    LINE_KEY,
    LineSource,
    list_files,
    number_lines,
    scan_listed,
)
from milepost.sources.listing import can_read_listed
from milepost.sources.manifest import is_manifest
from milepost.sources.tables import Table, is_parquet, scan_table
from milepost.streaming.runtime import (
    SkippedFileFinder,
    file_stream,
    for_each_batch,
    line_stream,
    read_batches,
    start,
    write_batch,
)
from milepost.streaming.totals import RunningTotals
from milepost.workspace import materialize

log = logging.getLogger(__name__)

_FILE_COUNT_COLUMNS = ("line_count", "jams_skipped", "decoded", "rejected")
_REGION_DAY_KEY = ("region_code", "report_date")


def _read_new_files(new_files_df: DataFrame, landing: str, output: str) -> DataFrame:
    """Read a batch of raw files as numbered lines, plus one row for each empty file.

    Hidden and unreadable files are recorded in ``output/waiting``.
    """
    new_files_df = materialize(new_files_df)
    visible_df = new_files_df.where("NOT hidden")
    if is_manifest(landing) or can_read_listed(visible_df):
        scanned_df = scan_listed(visible_df, skip_unreadable=True)
    else:
        scanned_df = LineSource(
            new_files_df.sparkSession, landing, skip_unreadable=True
        ).only(visible_df)
    lines_df = number_lines(scanned_df)
    sizes_df = new_files_df.select(
        "file_path", F.when(~F.col("hidden"), F.col("size")).alias("size")
    )
    pending_df = materialize(
        sizes_df.join(list_files(lines_df), "file_path", "left_anti")
    )
    append_new_rows(pending_df, f"{output}/waiting")
    if count := pending_df.count():
        log.warning(
            "%d capture files have given no lines; see %s/waiting", count, output
        )
    return lines_df


def _exclude_counted_files(
    listing_df: DataFrame, batch_id: int, output: str
) -> DataFrame:
    if not batch_id:
        return listing_df
    counts_df = listing_df.sparkSession.read.parquet(f"{output}/file_counts")
    return listing_df.join(
        counts_df.where(F.col("batch") < batch_id), "file_path", "left_anti"
    )


def _decode_batch(lines_df: DataFrame, batch_id: int, output: str) -> None:
    flagged_df = lines_df.withColumn("jam", is_jam(F.col("line")))
    parsed_df = materialize(without_decoded_text(parse_lines(flagged_df)))
    alerts_df, rejected_df = split_parsed(parsed_df.where("NOT jam"))
    counts_df = parsed_df.groupBy("file_path").agg(
        F.count("jam").alias("line_count"),
        F.count_if("jam").alias("jams_skipped"),
        F.count_if(F.expr("NOT jam AND reason IS NULL")).alias("decoded"),
        F.count_if(F.expr("NOT jam AND reason IS NOT NULL")).alias("rejected"),
    )
    write_batch(alerts_df, f"{output}/alerts", batch_id)
    write_batch(rejected_df, f"{output}/quarantine", batch_id)
    write_batch(counts_df, f"{output}/file_counts", batch_id)


def decode_arriving_captures(
    spark: SparkSession, landing: str, output: str, checkpoint: str, every: str = ""
) -> StreamingQuery:
    """Decode lines into ``output/alerts`` or ``output/quarantine``, and count them per file."""
    skipped_file_finder = SkippedFileFinder(landing)

    def decode_lines(lines_df: DataFrame, batch_id: int) -> None:
        _decode_batch(spread(lines_df, *LINE_KEY), batch_id, output)

    def decode_files(new_files_df: DataFrame, batch_id: int) -> None:
        skipped_df = (
            None
            if is_manifest(landing)
            else skipped_file_finder.if_due(new_files_df.sparkSession)
        )
        if skipped_df is not None:
            new_files_df = new_files_df.unionByName(
                _exclude_counted_files(skipped_df, batch_id, output)
            )
        _decode_batch(_read_new_files(new_files_df, landing, output), batch_id, output)

    if is_parquet(landing):
        return start(
            for_each_batch(line_stream(spark, landing), decode_lines), checkpoint, every
        )
    return start(
        for_each_batch(file_stream(spark, landing), decode_files), checkpoint, every
    )


def read_file_counts(spark: SparkSession, output: str) -> DataFrame:
    """Return cumulative counts of total, jam, decoded and rejected lines per file."""
    return (
        read_batches(spark, f"{output}/file_counts")
        .groupBy("file_path")
        .agg(*[F.sum(name).alias(name) for name in _FILE_COUNT_COLUMNS])
    )


def count_alerts_by_region(
    spark: SparkSession,
    landing: str,
    regions: Table,
    table: str,
    checkpoint: str,
    every: str = "",
) -> StreamingQuery:
    """Maintain alert and accident counts per region and UTC day (null region if unmatched)."""
    alerts_df = good_lines(line_stream(spark, landing))
    totals_df = (
        with_regions(alerts_df, scan_table(spark, regions), "longitude", "latitude")
        .withColumn("region_code", F.explode_outer("regions"))
        .withColumn("report_date", utc_date(F.col("pub_millis")))
        .groupBy(*_REGION_DAY_KEY)
        .agg(
            F.count("*").alias("observations"),
            F.count_if(F.col("alert_type") == ACCIDENT).alias("accidents"),
        )
    )
    return RunningTotals(spark, table, _REGION_DAY_KEY).follow(
        totals_df, checkpoint, every
    )


def read_region_counts(spark: SparkSession, table: str) -> DataFrame:
    return RunningTotals(spark, table, _REGION_DAY_KEY).read()
