"""Helpers for reading streams, starting queries and writing their output.

Feed data can arrive days late and no row may be dropped, so no stream sets a watermark. State is
stored in RocksDB, on executor disks and in the checkpoint, so it can exceed executor memory.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from milepost import files
from milepost.limits import BATCHES_PER_LISTING, BYTES_PER_BATCH
from milepost.schemas.snapshots import SNAPSHOT_SCHEMA
from milepost.settings import is_local, with_defaults
from milepost.sources.lines import LINE_SCHEMA, read_listed_lines, with_line_metadata
from milepost.sources.listing import LISTING_SCHEMA, file_path, list_tree
from milepost.sources.manifest import Manifest, is_manifest
from milepost.sources.snapshots import (
    DOCUMENT_SCHEMA,
    document_options,
    validate_documents,
    read_listed_documents,
    split_documents,
)
from milepost.sources.tables import is_parquet
from milepost.workspace import scratch_scope

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_STATE_DEFAULTS = {
    _PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Store join state in one RocksDB instance per partition instead of four, without preallocating
# disk. Disable row counts in progress reports, since they require a lookup before every write.
_JOIN_STATE_DEFAULTS = {
    "spark.sql.streaming.join.stateFormatVersion": "3",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader with a batch size limit and effectively no file age limit.

    By default, Spark ignores files more than a week older than the newest file it has seen.
    """
    return spark.readStream.options(
        maxBytesPerTrigger=BYTES_PER_BATCH.of(spark), maxFileAge="36500d"
    )


def _as_glob(path: str) -> str:
    """Return a glob matching only ``path``, since file streams need one to read a single file."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def _with_state_defaults(stream_df: DataFrame) -> DataFrame:
    spark = stream_df.sparkSession
    settings = dict(_STATE_DEFAULTS)
    if is_local(spark):
        # Each partition has its own state stores, so the default of 200 is excessive in local mode.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return with_defaults(stream_df, settings)


def with_join_defaults(joined_df: DataFrame) -> DataFrame:
    """Reduce RocksDB overhead for a stream-stream join. Existing checkpoints keep their format."""
    provider = joined_df.sparkSession.conf.get(_PROVIDER)
    if provider != _STATE_DEFAULTS[_PROVIDER]:
        return joined_df
    return with_defaults(joined_df, _JOIN_STATE_DEFAULTS)


def file_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Stream a listing row for each new file in a directory or manifest, without opening it."""
    if is_manifest(landing):
        return _with_state_defaults(Manifest(spark, landing).arrivals())
    files_df = _create_stream_reader(spark).load(
        landing, "binaryFile", _FILE_SCHEMA, recursiveFileLookup=True
    )
    uri = F.col("_metadata.file_path")
    path_col = file_path(uri, files.get_base_dir(spark, landing))
    listing_df = files_df.select(
        path_col, uri, "length", "modificationTime", F.lit(False)
    )
    return _with_state_defaults(
        listing_df.toDF(*StructType.fromDDL(LISTING_SCHEMA).names)
    )


class SkippedFileFinder:
    """Finds the empty and hidden files in a directory, which Spark's file stream skips."""

    def __init__(self, folder: str):
        self._folder, self._batches = folder, count()

    def if_due(self, spark: SparkSession) -> DataFrame | None:
        """List the skipped files, or return None if no listing is due.

        To limit its cost, listing happens on a run's first batch and periodically afterwards.
        """
        if next(self._batches) % BATCHES_PER_LISTING.of(spark):
            return None
        return list_tree(spark, self._folder).where("hidden OR size = 0")


def document_stream(
    spark: SparkSession, landing: str, one_per_line: bool = False
) -> DataFrame:
    """Stream JSON documents with their validation results, or the rows of a ``.parquet`` table."""
    if is_parquet(landing):
        return _with_state_defaults(
            _create_stream_reader(spark)
            .schema(SNAPSHOT_SCHEMA)
            .parquet(_as_glob(landing))
        )
    if is_manifest(landing):
        return read_listed_documents(file_stream(spark, landing), one_per_line)
    reader = (
        _create_stream_reader(spark)
        .schema(DOCUMENT_SCHEMA)
        .options(**document_options(one_per_line))
    )
    return _with_state_defaults(validate_documents(reader.json(landing)))


def snapshot_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Stream valid snapshots, counting rejects in each batch's ``documents.rejected`` metric."""
    documents_df = document_stream(spark, landing)
    if not is_parquet(landing):
        documents_df = documents_df.observe(
            "documents", F.count("reason").alias("rejected")
        )
    return split_documents(documents_df).valid


def line_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Stream lines from incoming text files or from a Parquet table of lines."""
    if is_parquet(landing):
        return _with_state_defaults(
            _create_stream_reader(spark).schema(LINE_SCHEMA).parquet(_as_glob(landing))
        )
    if is_manifest(landing):
        return read_listed_lines(
            file_stream(spark, landing).where("NOT hidden"), skip_unreadable=False
        )
    text_df = _create_stream_reader(spark).text(
        landing, lineSep="\n", recursiveFileLookup=True
    )
    return _with_state_defaults(
        with_line_metadata(text_df, files.get_base_dir(spark, landing))
    )


def start(writer: DataStreamWriter, checkpoint: str, every: str = "") -> StreamingQuery:
    """Start a query with ``every`` as its trigger interval, such as "5 minutes".

    By default, process all available data and then stop.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def for_each_batch(
    stream_df: DataFrame, write_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``write_fn(rows, batch_id)``, then drops intermediate tables."""

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        with scratch_scope(rows.sparkSession):
            write_fn(rows, batch_id)

    return stream_df.writeStream.foreachBatch(process_batch)


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Write a batch to a table idempotently. A replayed batch overwrites its own partition."""
    rows.write.parquet(f"{table}/batch={batch_id}", mode="overwrite")


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).drop("batch")
