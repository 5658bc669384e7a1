"""Persist a streaming aggregation as an incrementally updated table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milepost import files
from milepost.limits import BATCHES_PER_BASELINE
from milepost.operators.ordering import last_per_key
from milepost.streaming.runtime import start, write_batch


@dataclass(frozen=True)
class RunningTotals:
    """A table with one row per key, stored as a baseline plus the changes from each later batch.

    Most batches write only their updated rows. Changes are periodically compacted into a new
    baseline, so reads stay fast however long the stream has run.
    """

    spark: SparkSession
    table: str
    keys: Sequence[str]

    def follow(
        self, totals_df: DataFrame, checkpoint: str, every: str = ""
    ) -> StreamingQuery:
        writer = totals_df.writeStream.outputMode("update").foreachBatch(self._write)
        return start(writer, checkpoint, every)

    def read(self) -> DataFrame:
        batch_ids = self._batches_since_baseline()
        paths = [f"{self.table}/changes/batch={batch_id}" for batch_id in batch_ids]
        if batch_ids.start > 0:
            paths.append(f"{self.table}/baselines/batch={batch_ids.start - 1}")
        batch_id = F.regexp_extract(
            "_metadata.file_path", r"batch=(\d+)/[^/]*\z", 1
        ).cast("bigint")
        versions_df = self.spark.read.parquet(*paths).withColumn("batch", batch_id)
        return last_per_key(versions_df, self.keys, ["batch"]).drop("batch")

    def _write(self, updates_df: DataFrame, batch_id: int) -> None:
        write_batch(updates_df, f"{self.table}/changes", batch_id)
        if len(self._batches_since_baseline()) >= BATCHES_PER_BASELINE.of(self.spark):
            write_batch(self.read(), f"{self.table}/baselines", batch_id)
            files.touch(self.spark, f"{self.table}/complete/{batch_id}")

    def _baseline(self) -> int:
        """Return the batch ID of the latest complete baseline, or -1 if there is none."""
        return max(
            map(int, files.list_child_names(self.spark, f"{self.table}/complete")),
            default=-1,
        )

    def _batches_since_baseline(self) -> range:
        start_id = end_id = self._baseline() + 1
        while files.exists(self.spark, f"{self.table}/changes/batch={end_id}"):
            end_id += 1
        return range(start_id, end_id)
