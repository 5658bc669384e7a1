"""Report a table's version history and roll back a bad load."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost import files
from milepost.sinks.tables import replace_table, restore_version
from milepost.sources.tables import Table, get_table_versions
from milepost.versions import Version, VersionedTable

log = logging.getLogger(__name__)

_HISTORY_SCHEMA = """version int, label string, restores int, row_count bigint, is_current boolean,
    committed_at timestamp"""


def get_table_history(versioned_table: VersionedTable) -> DataFrame:
    """Return one row per readable version; ``restores`` is the version it restored, if any."""
    spark = versioned_table.spark
    versions = versioned_table.versions()

    def summarize_version(version: Version) -> DataFrame:
        committed_at = F.timestamp_millis(
            F.lit(files.modified(spark, versioned_table.commit_path(version)))
        )
        metadata_cols = map(
            F.lit, (version.number, version.label or None, version.restores)
        )
        is_current = F.lit(version is versions[-1])
        return versioned_table.rows_of(version).agg(
            *metadata_cols, F.count("*"), is_current, committed_at
        )

    empty_df = spark.createDataFrame([], _HISTORY_SCHEMA).limit(0)
    return reduce(DataFrame.union, map(summarize_version, versions), empty_df)


def report_table_history(spark: SparkSession, table: str, report: Table) -> DataFrame:
    """Write a table's readable versions with their row counts and commit timestamps."""
    versioned_table = get_table_versions(spark, table)
    if not versioned_table.is_begun():
        raise LookupError(f"{table} is no versioned table.")
    return replace_table(get_table_history(versioned_table), report)


def restore_table(
    spark: SparkSession, table: str, version: int, quarantine: str = ""
) -> DataFrame:
    """Restore a table, along with its quarantine table, to an earlier version.

    No rows are copied, and the rolled-back version stays readable until the next load.
    """
    restored_df = restore_version(spark, table, version, quarantine)
    log.info("Version %d of %s is current again", version, table)
    return restored_df
