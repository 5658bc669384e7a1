"""Intermediate tables on the cluster's shared storage, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from milepost.files import ManagedDirectory
from milepost.settings import NO_CHECKSUM_FILES, is_local

_application_folders: dict[str, ManagedDirectory] = {}
_scope_folder: ContextVar[ManagedDirectory | None] = ContextVar(
    "scope_folder", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"file:{tempfile.gettempdir()}"


def _application_folder(spark: SparkSession) -> ManagedDirectory:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = ManagedDirectory(spark, shared_folder(spark), "milepost")
        folder.remove_at_exit()
        _application_folders[app_id] = folder
    return _application_folders[app_id]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the intermediate tables created inside the block on exit.

    Without a scope, they remain until the application exits. Yields a function that
    materializes a result outside the scope, so it stays readable after cleanup.
    """
    parent_path = _current_folder(spark).path
    folder = ManagedDirectory(spark, parent_path, "scope")
    token = _scope_folder.set(folder)
    try:
        yield lambda result: materialize(
            result, ManagedDirectory(spark, parent_path, "result")
        )
    finally:
        _scope_folder.reset(token)
        folder.remove()


def _current_folder(spark: SparkSession) -> ManagedDirectory:
    return _scope_folder.get() or _application_folder(spark)


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage for data that need not outlive the application."""
    return f"{_current_folder(spark).path}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, folder: ManagedDirectory | None = None) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back, so it is computed only once.

    Like ``checkpoint``, this truncates the lineage. It also preserves column pruning and gives
    the optimizer an accurate size, whereas estimates would grow with each loop iteration.
    """
    path = f"{folder.path}/rows" if folder else new_temp_path(df.sparkSession, "stage")
    df.write.options(**NO_CHECKSUM_FILES).parquet(path, compression="zstd")
    reader = df.sparkSession.read.option("parquet.page.verify-checksum.enabled", True)
    return reader.schema(df.schema).parquet(path)


class IterationCheckpoint:
    """A checkpoint that is replaced on each loop iteration. Only the latest one is retained."""

    def __init__(self):
        self._folder: ManagedDirectory | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, then delete the previous checkpoint, which ``df`` may read from."""
        folder = ManagedDirectory(
            df.sparkSession, _current_folder(df.sparkSession).path, "pass"
        )
        materialized_df = materialize(df, folder)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return materialized_df
