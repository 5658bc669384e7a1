"""A partitioned Parquet table that supports appends and in-place compaction."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost import files
from milepost.journal import Journal
from milepost.operators.skew import lookup_join
from milepost.sinks.tables import write_partitioned
from milepost.workspace import materialize

_FILE_COLUMNS = "path string, modificationTime timestamp, length bigint, content binary"


class PartitionedTable:
    """A single-writer partitioned table at ``root``. Interrupted rewrites are safe to retry."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str]
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self._journal = Journal(spark, f"{self.root}/_rewrites")

    def read(self) -> DataFrame:
        return self._with_pending(self._read([self.root]))

    def add(self, rows: DataFrame) -> None:
        self._publish()
        write_partitioned(rows, self.root, self.keys, "append")

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> int:
        """Compact partitions with files from multiple writes and return the number compacted.

        A single write produces well-sized files with the same write ID in their names, so file
        names alone identify the partitions that need compaction.
        """
        self._publish()
        if not any(
            "=" in name for name in files.list_child_names(self.spark, self.root)
        ):
            return 0
        partition_fields = [self.schema[key] for key in self.keys]
        listing_schema = StructType(
            [*StructType.fromDDL(_FILE_COLUMNS), *partition_fields]
        )
        listing = self._as_written(
            self.spark.read.load(self.root, "binaryFile", listing_schema)
        )
        write_id = F.regexp_extract("path", r"/part-\d+-([0-9a-f-]{36})[^/]*\z", 1)
        write_counts = listing.groupBy(*self.keys).agg(
            F.count_distinct(write_id).alias("writes")
        )
        fragmented_partitions = materialize(
            write_counts.where("writes > 1").drop("writes")
        )
        partition_count = fragmented_partitions.count()
        if partition_count:
            self._rewrite(transform(self._stored_in(fragmented_partitions)))
        return partition_count

    def _as_written(self, rows: DataFrame) -> DataFrame:
        """Hook for restoring partition values that do not round-trip through directory names."""
        return rows

    def _read(self, paths: Sequence[str]) -> DataFrame:
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.root)
            .parquet(*paths)
        )
        return self._as_written(df).select(*self.schema.names)

    def _partitions_of(self, rows: DataFrame) -> DataFrame:
        return materialize(rows.select(*self.keys).distinct())

    def _stored_in(self, partitions: DataFrame) -> DataFrame:
        return lookup_join(self._read([self.root]), partitions, self.keys, "left_semi")

    def _with_pending(self, df: DataFrame) -> DataFrame:
        """Substitute the journaled copy for partitions whose rewrite was interrupted."""
        for entry_path in self._journal.pending():
            pending = self.spark.read.schema(self.schema).parquet(entry_path)
            unaffected = lookup_join(
                df, self._partitions_of(pending), self.keys, "left_anti"
            )
            df = pending.unionByName(unaffected)
        return df

    def _rewrite(self, rows: DataFrame) -> None:
        """Overwrite the partitions in ``rows``, journaling the data first for crash recovery."""
        entry = self._journal.record(rows)
        self._publish()
        entry.remove()

    def _publish(self) -> None:
        for entry_path in self._journal.pending():
            pending = self.spark.read.schema(self.schema).parquet(entry_path)
            write_partitioned(pending, self.root, self.keys, "replace_partitions")
        self._journal.mark_published()
