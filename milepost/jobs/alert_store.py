"""Persistent alert tables: all decoded observations by date, and each alert's latest version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost.functions.times import utc_date
from milepost.operators.captures import drop_jam_lines
from milepost.operators.decoding import parse_lines, split_parsed, without_decoded_text
from milepost.operators.ordering import last_per_key
from milepost.operators.snapshots import OBSERVATION_ORDER, explode_observations
from milepost.schemas.alerts import DECODED_SCHEMA
from milepost.sinks.incremental import RUNS_PER_FOLD, RunLog, MergedTable
from milepost.sinks.partitioned import PartitionedTable
from milepost.sinks.quarantine import set_aside_documents
from milepost.sinks.tables import overwrite_parquet
from milepost.sources.lines import LineSource, list_files, number_lines, filter_by_files
from milepost.sources.snapshots import read_snapshots
from milepost.workspace import materialize

_VERSION_FIELDS = (
    "type",
    "subtype",
    "confidence",
    "reliability",
    "pub_millis",
    "lon",
    "lat",
)


class AlertStore:
    """Decoded alerts partitioned by UTC report date. Each capture file is loaded exactly once.

    Rows are tagged with their run ID so that rows from uncommitted runs can be filtered out.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.ledger = RunLog(spark, root)
        schema = StructType.fromDDL(f"{DECODED_SCHEMA}, run int, report_date date")
        self._table = PartitionedTable(spark, f"{root}/alerts", schema, ["report_date"])

    def load(self, captures: DataFrame | LineSource) -> bool:
        """Load new capture files and return whether any were found."""
        is_line_source = isinstance(captures, LineSource)

        def write_batch(files_df: DataFrame, run_id: int) -> None:
            lines_df = (
                captures.only(files_df)
                if is_line_source
                else filter_by_files(captures, files_df)
            )
            parsed_df = parse_lines(drop_jam_lines(number_lines(lines_df)))
            alerts_df, rejected_df = split_parsed(
                materialize(without_decoded_text(parsed_df))
            )
            overwrite_parquet(rejected_df, self.ledger.run_path("quarantine", run_id))
            metadata_cols = {
                "run": F.lit(run_id),
                "report_date": utc_date(F.col("pub_millis")),
            }
            self._table.add(alerts_df.withColumns(metadata_cols))

        loaded = self.ledger.load(
            list_files(captures.lines if is_line_source else captures), write_batch
        )
        if loaded and len(self.ledger.runs()) % RUNS_PER_FOLD == 0:
            self.compact()
        return loaded

    def compact(self) -> int:
        """Compact date partitions written by multiple runs and return how many were compacted."""
        return self._table.compact(self._committed)

    def _committed(self, rows: DataFrame) -> DataFrame:
        return rows.where(self.ledger.is_committed(F.col("run")))

    def alerts(self) -> DataFrame:
        return self._committed(self._table.read()).drop("run")

    def quarantine(self) -> DataFrame:
        return self.ledger.committed("quarantine")

    def loaded_files(self) -> DataFrame:
        return self.ledger.inputs()

    def daily_summary(self) -> DataFrame:
        return (
            self.alerts()
            .groupBy("report_date")
            .agg(
                F.count("*").alias("observations"),
                F.count_distinct("uuid").alias("alerts"),
                F.count_distinct("file_path").alias("files"),
            )
        )


class CurrentAlerts:
    """The latest captured version of each alert. Merges are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = MergedTable(spark, root, ["uuid"], self._fold)

    def merge(self, snapshots: DataFrame) -> bool:
        """Merge new snapshots and return whether any were found."""

        def write_batch(snapshot_ids_df: DataFrame, run_id: int) -> None:
            new_snapshots_df = snapshots.join(
                snapshot_ids_df, "snapshot_id", "left_semi"
            )
            versions_df = explode_observations(
                new_snapshots_df, "uuid", *_VERSION_FIELDS
            ).withColumns(
                {"first_captured_at": F.col("captured_at"), "observations": F.lit(1)}
            )
            self.table.write_merged(versions_df)

        return self.table.load(snapshots.select("snapshot_id"), write_batch)

    def read(self) -> DataFrame:
        return self.table.read().select(
            "uuid",
            "snapshot_id",
            "region_code",
            *_VERSION_FIELDS,
            "first_captured_at",
            F.col("captured_at").alias("last_captured_at"),
            "observations",
        )

    @staticmethod
    def _fold(versions_df: DataFrame) -> DataFrame:
        return last_per_key(
            versions_df,
            ["uuid"],
            OBSERVATION_ORDER,
            F.min("first_captured_at").alias("first_captured_at"),
            F.sum("observations").alias("observations"),
        )


def load_alert_store(spark: SparkSession, captures: str, store: str) -> bool:
    """Incrementally load new capture files into the alert store.

    Files are identified by full path, regardless of which input directory is passed. An unreadable
    file fails the run, because skipping it would mark it as loaded. Hidden files are treated as
    in-progress uploads and ignored until they are renamed.
    """
    source = LineSource(spark, captures, full_paths=True, skip_hidden=True)
    return AlertStore(spark, store).load(source)


def compact_alert_store(spark: SparkSession, store: str) -> int:
    """Compact small files in the alert store. This also runs automatically on every 16th load."""
    return AlertStore(spark, store).compact()


def merge_current_alerts(spark: SparkSession, snapshots: str, table: str) -> bool:
    """Merge the snapshots not seen before into the table of current alerts."""
    set_aside_documents(spark, snapshots, table)
    return CurrentAlerts(spark, table).merge(read_snapshots(spark, snapshots))
