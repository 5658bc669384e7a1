"""File manifests: persisted directory listings for batch jobs and streams.

Any job or stream that accepts a directory also accepts a path ending in ``.manifest``. It then
skips file listing and sees the tree as of the last refresh. Refreshes that detect changes are
numbered from 1. Passing ``x.manifest@3`` *pins* a job to the third refresh: it reads the files
listed at that point, and reads uncompressed files only up to the size recorded then.
"""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost import files
from milepost.changelog import ChangeLog
from milepost.sources.direct import escaped
from milepost.sources.listing import LISTING_SCHEMA, list_tree
from milepost.workspace import scratch_scope

# Number of directories to list on the driver when there is no manifest. Spark's readers hold all
# file names on the driver in that case anyway.
_SMALL_TREE_FOLDERS = 64

_MANIFEST = re.compile(r"(.*\.manifest)(?:@([0-9]+))?/*", re.DOTALL)
_CHANGE_TYPES = ("added", "returned", "changed", "removed")


def is_manifest(path: str) -> bool:
    return _MANIFEST.fullmatch(path) is not None


class Manifest(ChangeLog):
    def __init__(self, spark: SparkSession, path: str):
        if not (match := _MANIFEST.fullmatch(path)):
            raise ValueError(
                "Jobs know a manifest by its path, which must end in .manifest."
            )
        super().__init__(spark, match[1], LISTING_SCHEMA)
        self.pinned = int(match[2]) if match[2] else None

    def _require_unpinned(self) -> None:
        if self.pinned is not None:
            raise ValueError(
                f"{self.root}@{self.pinned} is pinned, so it never changes."
            )

    def read(self, run: int | None = None) -> DataFrame:
        return super().read(self.pinned if run is None else run)

    def refresh(self, folder: str) -> DataFrame:
        """Record changes under ``folder`` and return ``file_path, change, old, new`` for all files.

        A file that reappears after being recorded as removed is stored as ``returned``.
        """
        self._require_unpinned()
        with scratch_scope(self.spark) as retain:
            # Exclude the manifest's own files, since it may be stored inside the tree it lists.
            is_manifest_file = F.col("uri").startswith(
                escaped(files.qualify_path(self.spark, self.root)) + "/"
            )
            diff_df = retain(
                self.differences(list_tree(self.spark, folder).where(~is_manifest_file))
            )
        removed_df = self.removed().withColumn("if_known", F.lit("returned"))
        changes_df = diff_df.where("change <> 'unchanged'").join(
            removed_df, "file_path", "left"
        )
        self.apply(
            changes_df.selectExpr(
                "file_path", "new.*", "coalesce(if_known, change) AS change"
            )
        )
        return diff_df

    def history(self) -> DataFrame:
        """Return file counts by change type and total ``files`` and ``bytes`` per ``refresh``."""
        size = F.zeroifnull("size")
        changes_df = self.changes()
        if self.pinned is not None:
            changes_df = changes_df.where(F.col("run") <= self.pinned)
        size_delta = size - F.lag(size, 1, 0).over(
            Window.partitionBy("file_path").orderBy("run")
        )
        counts = [
            F.count_if(F.col("change") == change).alias(f"files_{change}")
            for change in _CHANGE_TYPES
        ]
        file_count_delta = F.expr("files_added + files_returned - files_removed")
        cumulative_window = Window.orderBy("refresh")
        return (
            changes_df.withColumn("growth", size_delta)
            .groupBy(F.col("run").alias("refresh"))
            .agg(*counts, F.sum("growth").alias("growth"))
            .withColumns(
                {
                    "files": F.sum(file_count_delta).over(cumulative_window),
                    "bytes": F.sum("growth").over(cumulative_window),
                }
            )
            .drop("growth")
        )

    def arrivals(self) -> DataFrame:
        """Return a stream of the files added by refreshes.

        As in any file stream, each path is emitted once, even if it is modified or recreated.
        """
        self._require_unpinned()
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFileAge", "36500d"
        )
        changes_df = reader.parquet(self.root, recursiveFileLookup=True)
        return changes_df.where("change = 'added'").drop("change", "run")


def get_file_listing(
    spark: SparkSession, path: str, recursive: bool = True
) -> DataFrame:
    """Return the stored listing if ``path`` is a manifest; otherwise list its current files."""
    if is_manifest(path):
        return Manifest(spark, path).read()
    return list_tree(spark, path, recursive, _SMALL_TREE_FOLDERS)
