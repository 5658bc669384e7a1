"""Incremental tables that load each input exactly once and tolerate interruption at any point.

Each run writes its data under its run number, then commits by creating a single marker file.
Readers see only committed runs, and the number of an interrupted run is never reused. Concurrent
writers to the same table are not supported.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost import files
from milepost.limits import BYTES_PER_BUCKET
from milepost.settings import NO_CHECKSUM_FILES
from milepost.sinks.bucketed import BucketedFolder
from milepost.sinks.tables import overwrite_parquet
from milepost.workspace import new_temp_path, scratch_scope

# Compaction interval, in runs. The layout of existing tables depends on this value.
RUNS_PER_FOLD = 16


class RunLog:
    """Commit log of the runs of the table at ``root`` and the inputs (e.g. files) they loaded."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def runs(self) -> list[int]:
        """Return the committed run numbers in ascending order."""
        return sorted(
            map(int, files.list_child_names(self.spark, f"{self.root}/commits"))
        )

    def run_path(self, subdir: str, run: int) -> str:
        return f"{self.root}/{subdir}/run={run}"

    def is_committed(self, run: Column) -> Column:
        committed_runs = self.runs()
        latest_run = max(committed_runs, default=0)
        return (run <= latest_run) & ~run.isin(
            sorted(set(range(1, latest_run)) - set(committed_runs))
        )

    def committed(self, subdir: str) -> DataFrame:
        """Read the rows that committed runs wrote to their :meth:`run_path` in ``subdir``."""
        df = self.spark.read.parquet(f"{self.root}/{subdir}")
        return df.where(self.is_committed(F.col("run"))).drop("run")

    def inputs(self) -> DataFrame:
        return self.committed("inputs")

    def load(self, inputs: DataFrame, write: Callable[[DataFrame, int], None]) -> bool:
        """Call ``write(new_inputs, run)`` with the inputs not yet loaded, then commit.

        ``inputs`` has one row per input. Returns whether a run was committed.
        """
        if self.runs():
            inputs = inputs.join(self.inputs(), inputs.columns, "left_anti")
            if inputs.isEmpty():
                return False
        started_runs = files.list_child_names(self.spark, f"{self.root}/inputs")
        run = 1 + max(
            (int(name.removeprefix("run=")) for name in started_runs), default=0
        )
        with scratch_scope(self.spark):
            write(overwrite_parquet(inputs, self.run_path("inputs", run)), run)
        files.touch(self.spark, f"{self.root}/commits/{run}")
        return True


class MergedTable(RunLog):
    """A keyed merge-on-read table, stored as a baseline plus the changes from each later run.

    ``fold`` reduces row versions, whether raw or already merged, to one row per key. Most runs
    write only the keys they change. Compaction alternates between two baseline directories, so the
    last committed baseline stays readable. Change directories are reused after each compaction.

    The baseline is bucketed and sorted by key, with a bucket count based on its size. Reads shuffle
    the changes to match those buckets, so the baseline is never shuffled. Keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        fold: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, root)
        self.keys = keys
        self.fold = fold

    def _folder(self, count: int) -> str:
        """Return the output directory for the ``count``-th commit."""
        generation, change_index = divmod(count, RUNS_PER_FOLD)
        return f"{self.root}/rows/" + (
            f"change{change_index}" if change_index else f"baseline{generation % 2}"
        )

    def _paths(self) -> list[str]:
        """Return the baseline path (initially the first run's output), then the change paths."""
        count = len(self.runs())
        return [
            self._folder(n)
            for n in range(max(1, count - count % RUNS_PER_FOLD), count + 1)
        ]

    def _bucketed(self, path: str, schema: StructType, buckets: int) -> BucketedFolder:
        return BucketedFolder(
            self.spark, path, schema, self.keys, buckets, NO_CHECKSUM_FILES
        )

    def read(self) -> DataFrame:
        return self._folded(*self._paths())

    def _folded(self, path: str, *later: str) -> DataFrame:
        schema, buckets = json.loads(files.read_text(self.spark, f"{path}/_layout"))
        baseline = self._bucketed(path, StructType.fromJson(schema), buckets).read()
        if not later:
            return baseline
        keys = list(self.keys)
        changes = self.fold(self.spark.read.parquet(*later))
        payload = F.struct(*baseline.drop(*keys).columns)
        joined = baseline.join(
            changes.select(*keys, payload.alias("_change")), keys, "left"
        )
        merged = self.fold(
            joined.select(*keys, F.inline(F.array_compact(F.array(payload, "_change"))))
        )
        inserts = changes.join(baseline, keys, "left_anti")
        return merged.unionByName(inserts).select(*baseline.columns)

    def write_merged(self, versions: DataFrame) -> None:
        """Write the current run's changes, compacting them into a new baseline when one is due."""
        count = len(self.runs()) + 1
        merged = self.fold(versions)
        path = self._folder(count)
        if count > 1 and count % RUNS_PER_FOLD:
            overwrite_parquet(merged, path)
            return
        with scratch_scope(self.spark):
            staging_path = new_temp_path(self.spark, "changes")
            merged, source_paths = overwrite_parquet(merged, staging_path), [
                *self._paths(),
                staging_path,
            ]
            total_bytes = sum(
                files.get_total_bytes(self.spark, source_path)
                for source_path in source_paths
            )
            parallelism = self.spark.sparkContext.defaultParallelism
            buckets = max(parallelism, total_bytes // BYTES_PER_BUCKET.of(self.spark))
            merged = self._folded(*source_paths) if count > 1 else merged
            self._bucketed(path, merged.schema, buckets).overwrite(merged)
        layout = json.dumps([merged.schema.jsonValue(), buckets])
        files.write_text(self.spark, f"{path}/_layout", layout)
