"""Parquet archive of complete snapshots, partitioned by region and UTC capture date."""

from collections.abc import Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from milepost import files
from milepost.operators.bloom import bloom_join
from milepost.operators.skew import lookup_join
from milepost.operators.snapshots import with_archive_key
from milepost.schemas.snapshots import DELIVERY_ORDER, SNAPSHOT_SCHEMA
from milepost.sinks.partitioned import PartitionedTable
from milepost.workspace import materialize, scratch_scope

PARTITION_COLUMNS = ("region_code", "capture_date")

_ARCHIVE_SCHEMA = (
    StructType([*SNAPSHOT_SCHEMA])
    .add("archive_key", StringType())
    .add("capture_date", DateType())
)


class SnapshotArchive(PartitionedTable):
    """A single-writer snapshot archive at ``root``. Interrupted writes are safe to retry.

    Use :meth:`append` to keep every delivery, or :meth:`put` to upsert one snapshot per key.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, _ARCHIVE_SCHEMA, PARTITION_COLUMNS)

    def scan(
        self, regions: Sequence[str] = (), dates: Sequence[date | str] = ()
    ) -> DataFrame:
        """Read the snapshots for the given regions and dates. An empty filter matches everything.

        Other regions are excluded from file listing, and other dates by partition pruning.
        """
        snapshots = self._with_pending(self._read(self._region_folders(regions)))
        if regions:
            snapshots = snapshots.where(F.col("region_code").isin(list(regions)))
        if dates:
            snapshots = snapshots.where(
                F.col("capture_date").isin([F.to_date(F.lit(d)) for d in dates])
            )
        return snapshots

    def append(self, snapshots: DataFrame) -> None:
        """Append deliveries whose ``snapshot_id`` is not already in the archive."""
        self._publish()
        incoming = with_archive_key(snapshots)
        existing = self._stored_on_dates_of(incoming)
        if existing is not None:
            incoming = bloom_join(
                incoming, existing.select("snapshot_id"), "snapshot_id", "left_anti"
            )
        self.add(incoming)

    def put(self, snapshots: DataFrame) -> None:
        """Upsert snapshots by archive key, keeping the latest delivery."""
        self._publish()
        with scratch_scope(self.spark):
            incoming = get_latest_deliveries(with_archive_key(snapshots))
            existing = self._stored_on_dates_of(incoming)
            if existing is None:
                self.add(incoming)
                return
            version = F.struct(*DELIVERY_ORDER)
            existing_versions = materialize(
                existing.groupBy("archive_key").agg(F.max(version).alias("held"))
            )
            incoming = bloom_join(incoming, existing_versions, "archive_key", "left")
            self.add(incoming.where("held IS NULL").drop("held"))
            updates = materialize(incoming.where(version > F.col("held")).drop("held"))
            if not updates.isEmpty():
                partition_rows = self._stored_in(self._partitions_of(updates))
                self._rewrite(
                    get_latest_deliveries(partition_rows.unionByName(updates))
                )

    def _as_written(self, rows: DataFrame) -> DataFrame:
        """Restore empty region codes, which partition paths turn into nulls. Codes are never null."""
        return rows.withColumn("region_code", F.coalesce("region_code", F.lit("")))

    def _region_folders(self, regions: Sequence[str] = ()) -> list[str]:
        name_parts = [
            name.partition("=")
            for name in files.list_child_names(self.spark, self.root)
        ]
        return [
            f"{self.root}/region_code={code}"
            for column, _, code in name_parts
            if column == "region_code"
            and (not regions or _decode_region_partition(code) in regions)
        ]

    def _stored_on_dates_of(self, rows: DataFrame) -> DataFrame | None:
        """Return archived snapshots for the capture dates in ``rows``, or None if there are none."""
        if not self._region_folders():
            return None
        dates = rows.agg(
            F.concat_ws(",", F.collect_set(F.col("capture_date").cast("string")))
        )
        glob = f"{self.root}/region_code=*/capture_date={{{dates.collect()[0][0]}}}"
        partition_paths = files.glob_paths(self.spark, glob)
        return self._read(partition_paths) if partition_paths else None

    def _stored_in(self, partitions: DataFrame) -> DataFrame:
        existing = self._stored_on_dates_of(partitions)
        return lookup_join(existing, partitions, PARTITION_COLUMNS, "left_semi")


def _decode_region_partition(escaped: str) -> str:
    return "" if escaped == "__HIVE_DEFAULT_PARTITION__" else unquote(escaped)


def get_latest_deliveries(rows: DataFrame) -> DataFrame:
    """Return the latest delivery per archive key, shuffling only key columns to find duplicates."""
    version = F.struct(*DELIVERY_ORDER)
    aggregates = F.max(version).alias("last"), F.count("*").alias("deliveries")
    latest_versions = materialize(
        rows.groupBy("archive_key").agg(*aggregates).where("deliveries > 1")
    )
    joined = bloom_join(rows, latest_versions, "archive_key", "left")
    return joined.where(F.isnull("last") | (version == F.col("last"))).select(
        *rows.columns
    )
