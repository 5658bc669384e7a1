"""Load fatal crashes and state codes, merge and compare releases, and build the analysis grid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.times import DEFAULT_ZONE
from milepost.operators.crashes import (
    CASE_KEY,
    LAST_DATED_YEAR,
    VERSION_ORDER,
    add_crash_datetime,
    diff_cases,
    get_latest_records,
    parse_crashes,
    upsert_cases,
    with_release,
)
from milepost.operators.decoding import decode_alerts
from milepost.operators.linkage import CELLS_PER_DEGREE, monthly_grid
from milepost.operators.ordering import last_per_key
from milepost.operators.skew import lookup_join
from milepost.operators.validation import ValidationSplit, ValidatedRecords
from milepost.schemas.crashes import CRASH_FIELDS, STATE_FIELDS
from milepost.sinks.incremental import MergedTable
from milepost.sinks.tables import (
    overwrite_parquet,
    replace_table,
    write_validated,
    write_version,
)
from milepost.sources.delimited import load_delimited
from milepost.sources.lines import LineSource, number_lines, read_lines
from milepost.sources.tables import Table
from milepost.versions import VersionedTable


def load_crashes(
    spark: SparkSession,
    files: str,
    table: Table,
    quarantine: Table,
    last_year: int = LAST_DATED_YEAR,
    most_rejected_percent: float = 100,
) -> ValidationSplit:
    """Overwrite the typed crash table, deriving datetimes for crashes up to ``last_year``.

    The load fails without making changes if the rejection rate exceeds ``most_rejected_percent``.
    """
    records_df = parse_crashes(read_lines(spark, files)).rows.drop("release_no")
    validated = ValidatedRecords(add_crash_datetime(records_df, last_year))
    return write_validated(
        validated, table, quarantine, CRASH_FIELDS, (), most_rejected_percent
    )


def load_state_codes(
    spark: SparkSession,
    files: str,
    table: Table,
    quarantine: Table,
    most_rejected_percent: float = 100,
) -> ValidationSplit:
    """Overwrite the state code lookup table from a headerless file.

    The load fails without making changes if the rejection rate exceeds ``most_rejected_percent``.
    """
    states = load_delimited(spark, files, STATE_FIELDS)
    return write_validated(
        states, table, quarantine, STATE_FIELDS, (), most_rejected_percent
    )


def _read_release_lines(spark: SparkSession, files: str, release_no: int) -> DataFrame:
    """Read lines with full paths, skipping in-progress files and adding ``release_no`` if given."""
    lines = number_lines(
        LineSource(spark, files, full_paths=True, skip_hidden=True).lines
    )
    return lines.withColumn("release_no", F.lit(release_no)) if release_no else lines


def _require_release_numbers(files: DataFrame) -> None:
    if invalid_row := files.where("release_no IS NULL").first():
        raise ValueError(
            f"Give release_no: {invalid_row.file_path} is in no folder releaseN."
        )


class CurrentCrashes:
    """The latest valid record for each case. Merges are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = MergedTable(spark, root, CASE_KEY, self._fold)

    def merge(self, lines: DataFrame) -> bool:
        """Merge new release files and return whether any were found."""
        lines = with_release(lines, otherwise=None)
        join_keys = ["release_no", "file_path"]

        def write_batch(files: DataFrame, run_id: int) -> None:
            _require_release_numbers(files)
            valid_df, rejected_df = parse_crashes(
                lookup_join(lines, files, join_keys, "left_semi")
            )
            overwrite_parquet(rejected_df, self.table.run_path("quarantine", run_id))
            history_cols = {
                "first_release_no": F.col("release_no"),
                "versions": F.lit(1),
            }
            self.table.write_merged(valid_df.withColumns(history_cols))

        return self.table.load(lines.select(*join_keys).distinct(), write_batch)

    def read(self) -> DataFrame:
        """Return all 52 fields plus the source line, ``first_release_no`` and ``versions``."""
        return self.table.read()

    def quarantine(self) -> DataFrame:
        return self.table.committed("quarantine")

    @staticmethod
    def _fold(records_df: DataFrame) -> DataFrame:
        return last_per_key(
            records_df,
            CASE_KEY,
            VERSION_ORDER,
            F.min("first_release_no").alias("first_release_no"),
            F.sum("versions").alias("versions"),
        )


def merge_crash_releases(
    spark: SparkSession, files: str, table: str, release_no: int = 0
) -> bool:
    """Upsert records from crash files into the current crashes table.

    If ``release_no`` is omitted, it is inferred from each file's ``releaseN`` directory. Files are
    identified by full path, regardless of which input directory is passed.
    """
    return CurrentCrashes(spark, table).merge(
        _read_release_lines(spark, files, release_no)
    )


def read_release_snapshots(spark: SparkSession, table: str) -> dict[int, DataFrame]:
    """Return a snapshot of the crash table as of each release, in release order."""
    versioned_table = VersionedTable(spark, table)
    return {
        int(v.label): versioned_table.keyed_rows_of(v)
        for v in versioned_table.versions()
        if v.label
    }


def publish_crash_releases(
    spark: SparkSession, files: str, table: str, release_no: int = 0
) -> list[int]:
    """Publish one crash table version per new release, keeping all earlier versions readable.

    Each version holds the latest valid record per case as of its release. After a failure, the last
    completed version stays current and a rerun resumes from it. Releases are numbered as in
    ``merge_crash_releases``, and published ones are skipped. Returns the new release numbers.

    Versions are bucketed by case key, so only the incoming release's records are shuffled.
    """
    lines = with_release(_read_release_lines(spark, files, release_no), otherwise=None)
    _require_release_numbers(lines)
    snapshots = read_release_snapshots(spark, table)
    versioned_table = VersionedTable(spark, table, keep=0)
    input_releases = {
        row.release_no for row in lines.select("release_no").distinct().collect()
    }
    new_releases = sorted(input_releases - snapshots.keys())
    if new_releases and snapshots and new_releases[0] < max(snapshots):
        raise ValueError(
            f"Release {new_releases[0]} is older than release {max(snapshots)} of {table}."
        )
    current_df = snapshots[max(snapshots)] if snapshots else None
    for release in new_releases:
        latest_df = get_latest_records(lines.where(F.col("release_no") == release))
        latest_df = (
            latest_df if current_df is None else upsert_cases(current_df, latest_df)
        )
        current_df = write_version(
            latest_df, versioned_table, label=str(release), keys=CASE_KEY
        )
    return new_releases


def compare_crash_versions(
    spark: SparkSession, table: str, old_release: int, new_release: int, report: Table
) -> DataFrame:
    """Write the cases and fields that differ between two published versions of the crash table."""
    snapshots = read_release_snapshots(spark, table)
    if missing_releases := {old_release, new_release} - snapshots.keys():
        raise LookupError(
            f"{table} has the releases {list(snapshots)}, but not {sorted(missing_releases)}."
        )
    return replace_table(
        diff_cases(snapshots[old_release], snapshots[new_release]), report
    )


def build_crash_alert_grid(
    spark: SparkSession,
    crash_files: str,
    captures: str,
    table: Table,
    cells_per_degree: int = CELLS_PER_DEGREE,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Overwrite the analysis table of alerts and fatal crashes per grid cell and month."""
    crashes_df = parse_crashes(read_lines(spark, crash_files)).valid
    alerts_df = decode_alerts(read_lines(spark, captures, skip_unreadable=True)).valid
    return replace_table(
        monthly_grid(crashes_df, alerts_df, cells_per_degree, zone), table
    )
