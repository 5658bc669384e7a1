"""A write-ahead journal that makes rewriting stored rows crash-safe.

New rows are first staged in full and marked complete. A crash before that leaves the old rows
untouched. After that, the staged copy is the source of truth until it is marked as published.
"""

from pyspark.sql import DataFrame, SparkSession

from milepost import files


class Journal:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def record(self, rows: DataFrame) -> files.ManagedDirectory:
        """Stage a full copy of ``rows`` and mark it complete, so :meth:`pending` lists it."""
        staging_dir = files.ManagedDirectory(self.spark, self.folder, "copy")
        rows.write.parquet(f"{staging_dir.path}/rows")
        files.touch(self.spark, f"{staging_dir.path}.complete")
        return staging_dir

    def pending(self) -> list[str]:
        """Return the Parquet paths of staged copies that are complete but not yet published."""
        names = set(files.list_child_names(self.spark, self.folder))
        return [
            f"{self.folder}/{name}/rows"
            for name in names
            if f"{name}.complete" in names and f"{name}.published" not in names
        ]

    def mark_published(self) -> None:
        for path in self.pending():
            files.touch(self.spark, path.removesuffix("/rows") + ".published")
