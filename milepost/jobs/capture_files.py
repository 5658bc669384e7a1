"""Maintain the file manifest and content index for a capture directory tree."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.changelog import ChangeLog
from milepost.operators.content_index import SUMMARY_SCHEMA, summarize_files
from milepost.sinks.tables import replace_table
from milepost.sources.lines import LineSource, count_by_status
from milepost.sources.manifest import Manifest
from milepost.sources.tables import Table
from milepost.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)


def _count_by_change(diff_df: DataFrame) -> dict[str, int]:
    counts = dict(diff_df.groupBy("change").count().collect())
    return {
        f"files_{c}": counts.get(c, 0)
        for c in ("added", "changed", "removed", "unchanged")
    }


def refresh_manifest(spark: SparkSession, folder: str, manifest: str) -> DataFrame:
    """Refresh the manifest of a directory tree without opening any of its files.

    Only changes are written. Returns each file's old and new size in bytes and its ``change``:
    ``added``, ``removed``, ``changed`` (size or modification time) or ``unchanged``.
    """
    diff_df = Manifest(spark, manifest).refresh(folder)
    if log.isEnabledFor(logging.INFO):
        log.info("Manifest of %s: %s", folder, _count_by_change(diff_df))
    return diff_df.selectExpr(
        "file_path", "change", "old.size old_bytes", "new.size new_bytes"
    )


def report_manifest_history(
    spark: SparkSession, manifest: str, report: Table
) -> DataFrame:
    """Write the changes found by each manifest refresh and the resulting size of the tree.

    To read the tree as of a refresh, pass a job the manifest path plus ``@`` and the refresh number.
    """
    return replace_table(Manifest(spark, manifest).history(), report)


class ContentIndex(ChangeLog):
    """Capture file summaries, each tagged with the file version (``edition``) it was built from."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, f"{SUMMARY_SCHEMA}, edition bigint")

    def update(self, source: LineSource) -> dict[str, int]:
        with scratch_scope(self.spark):
            diff_df = materialize(self.differences(source.editions()))
            changes_df = diff_df.select("file_path", "change", "new.edition")
            pending_df = changes_df.where("change IN ('added', 'changed')")
            summaries_df = summarize_files(source.only(pending_df))
            # Leave the edition null for unreadable files so that later runs retry them.
            edition = F.when(F.isnull("error"), F.col("edition"))
            entries_df = changes_df.where("change <> 'unchanged'").join(
                summaries_df, "file_path", "left"
            )
            self.apply(entries_df.withColumn("edition", edition))
            return _count_by_change(diff_df) | count_by_status(summaries_df)

    def candidates(self, source: LineSource, may_match: Column) -> DataFrame:
        """Return every source file with its summary and a ``candidate`` flag.

        A file whose current version is not indexed is always a candidate, so a stale index affects
        performance but not correctness.
        """
        files_df = source.editions().join(self.read(), ["file_path", "edition"], "left")
        return materialize(
            files_df.withColumn("candidate", F.isnull("status") | may_match)
        )


def index_captures(spark: SparkSession, captures: str, index: str) -> dict[str, int]:
    """Index the timestamps and subtypes in new or changed capture files.

    Deleted files are removed from the index, and unreadable files are logged. Returns file counts
    by change type and, for opened files, by read status.
    """
    counters = ContentIndex(spark, index).update(
        LineSource(spark, captures, skip_unreadable=True)
    )
    log.info("Index of %s: %s", captures, counters)
    return counters
