"""A table with one row per file, stored as an append-only log of each run's changes.

A run writes its changes to a hidden staging directory and commits them with a rename. As a result,
an interrupted run leaves the previous version readable, committed data is never rewritten, and the
table can be read as of any run. Only one writer per table is supported at a time.

Every 16th run also compacts the net changes of the last 16 runs, every 256th those of the last 256,
and so on. Compaction keeps the number of directories read, and of copies of each row, logarithmic
in the number of runs. A compaction missed by an interrupted run affects speed, not correctness.
"""

from bisect import bisect_left
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost import files
from milepost.limits import CHANGES_PER_COMPACTION
from milepost.operators.ordering import last_per_key
from milepost.settings import NO_CHECKSUM_FILES


def diff_by_file_path(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return ``file_path, change, old, new`` for each file in either table, with rows as structs.

    ``change`` is ``added``, ``removed``, ``changed`` or ``unchanged``. Only the columns of
    ``new_df`` are compared.
    """
    row_struct = F.struct(*new_df.drop("file_path").columns)
    change_type = F.expr(
        """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
            WHEN old = new THEN 'unchanged' ELSE 'changed' END"""
    )
    return (
        old_df.select("file_path", row_struct.alias("old"))
        .join(new_df.select("file_path", row_struct.alias("new")), "file_path", "full")
        .select("file_path", change_type.alias("change"), "old", "new")
    )


class ChangeLog:
    """A change log table at ``root``. ``columns`` is a DDL schema that includes ``file_path``."""

    def __init__(self, spark: SparkSession, root: str, columns: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = f"{columns}, change string, run int"

    def _folder(self, end_run: int, span: int = 1) -> str:
        """Return the directory for the net changes of the ``span`` runs ending at ``end_run``."""
        return (
            f"{self.root}/{end_run:08}"
            if span == 1
            else f"{self.root}/_folds/{span}/{end_run:08}"
        )

    def _has(self, end_run: int, span: int = 1) -> bool:
        return files.exists(self.spark, self._folder(end_run, span))

    def _fold_spans(self, end_run: int) -> list[int]:
        """Return the spans of the compactions ending at ``end_run``, in ascending order."""
        compaction_factor = max(CHANGES_PER_COMPACTION.of(self.spark), 2)
        return list(
            takewhile(
                lambda span: end_run % span == 0,
                (compaction_factor**n for n in count(1)),
            )
        )

    def _net_changes(self, after_run: int, end_run: int) -> DataFrame:
        """Return each file's latest change in a run range, using the largest compactions that fit."""
        paths = []
        while end_run > after_run:
            candidate_spans = [
                span
                for span in self._fold_spans(end_run)
                if end_run - span >= after_run
            ]
            span = max(
                (span for span in candidate_spans if self._has(end_run, span)),
                default=1,
            )
            paths.append(self._folder(end_run, span))
            end_run -= span
        if not paths:
            return self.changes().limit(0)
        changes_df = self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )
        return (
            last_per_key(changes_df, ["file_path"], ["run"])
            if len(paths) > 1
            else changes_df
        )

    def last_run(self) -> int:
        """Find the latest run by binary search. Runs are consecutive from 1, so no listing is needed."""
        upper_bound = next(2**n for n in count() if not self._has(2**n))
        return bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda run: not self._has(run),
        )

    def changes(self) -> DataFrame:
        """Return the full change history, including the ``change`` and ``run`` columns."""
        return self.spark.read.schema(self.schema).parquet(
            self.root, recursiveFileLookup=True
        )

    def read(self, run: int | None = None) -> DataFrame:
        """Read the table as of ``run`` (default: latest). Fails if it was never initialized."""
        latest_run = self.last_run()
        if run is not None and not 0 <= run <= latest_run:
            raise LookupError(f"{self.root} has changed {latest_run} times, not {run}.")
        net_changes_df = self._net_changes(0, latest_run if run is None else run)
        return net_changes_df.where("change <> 'removed'").drop("change", "run")

    def removed(self) -> DataFrame:
        """Return the ``file_path`` of each file whose latest change is a removal."""
        return (
            self._net_changes(0, self.last_run())
            .where("change = 'removed'")
            .select("file_path")
        )

    def differences(self, current_df: DataFrame) -> DataFrame:
        """Diff the table against ``current_df``, initializing the table if needed.

        ``current_df`` may have a subset of the table's columns. See :func:`diff_by_file_path`.
        """
        files.make_dirs(self.spark, self.root)
        return diff_by_file_path(self.read(), current_df)

    def apply(self, changes_df: DataFrame) -> None:
        """Commit rows with a ``change`` column, at most one per file. Empty input is a no-op."""
        if changes_df.isEmpty():
            return
        run = self.last_run() + 1
        self._publish(changes_df.withColumn("run", F.lit(run)), self._folder(run))
        for span in self._fold_spans(run):
            self._publish(self._net_changes(run - span, run), self._folder(run, span))

    def _publish(self, rows: DataFrame, target_dir: str) -> None:
        staging_dir = files.ManagedDirectory(self.spark, self.root, "_staged")
        try:
            rows.hint("rebalance").write.options(**NO_CHECKSUM_FILES).parquet(
                f"{staging_dir.path}/rows"
            )
            files.make_dirs(self.spark, target_dir.rpartition("/")[0])
            files.rename(self.spark, f"{staging_dir.path}/rows", target_dir)
        finally:
            staging_dir.remove()
