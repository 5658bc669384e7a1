"""List a directory tree into a DataFrame and read the listed files.

The tree is listed level by level. Each level's directories are distributed across tasks, each task
traverses a bounded number of subdirectories, and any left unvisited are redistributed. File names
are not collected on the driver, so listing scales to any number of files.
"""

import math
from collections.abc import Iterable
from functools import partial, reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost import files
from milepost.functions.text import uri_decode
from milepost.limits import BYTES_PER_BLOCK, FOLDERS_PER_TASK
from milepost.sources import direct
from milepost.sources.direct import ENTRY_SCHEMA, READ_SCHEMA, FileEntry
from milepost.workspace import materialize

LISTING_SCHEMA = (
    "file_path string, uri string, size bigint, modified timestamp, hidden boolean"
)

# Opening a file costs about as much as reading this many bytes.
_BYTES_PER_OPEN = 2**16


def file_path(uri: Column, folder: str | None) -> Column:
    """Return the path relative to ``folder``, or the normalized URI if ``folder`` is None."""
    if folder is None:
        return uri_decode(F.regexp_replace(uri, r"\A([^:/]+:)///", "$1/")).alias(
            "file_path"
        )
    absolute_path = uri_decode(F.regexp_replace(uri, r"\A[^:/]+:(?://[^/]*)?", ""))
    return F.substr(absolute_path, F.lit(len(folder.rstrip("/")) + 2)).alias(
        "file_path"
    )


def ends_with_any(uri: Column, suffixes) -> Column:
    return reduce(
        lambda acc, suffix: acc | uri.endswith(suffix), suffixes, F.lit(False)
    )


def _to_entries(statuses: list[files.FileStatus]) -> list[FileEntry]:
    return [FileEntry(direct.escaped(path), *metadata) for path, *metadata in statuses]


def _to_dataframe(spark: SparkSession, batches: Iterable[pa.RecordBatch]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_batches(batches).combine_chunks(), ENTRY_SCHEMA
    )


def _list_hadoop_children(spark: SparkSession, folder: str) -> list[FileEntry]:
    return _to_entries(files.children(spark, unquote(folder)))


def _list_levels(
    spark: SparkSession, folders: list[FileEntry], recursive: bool, head_start: float
) -> list[DataFrame]:
    """List the entries under ``folders``, returning one DataFrame per listing pass."""
    fs_cache = direct.FileSystemCache()
    list_children = fs_cache.children
    if not fs_cache.reaches(folders[0].uri):
        # This file system requires the Hadoop API, which Python can only call on the driver.
        list_children = partial(_list_hadoop_children, spark)
        head_start = math.inf
    driver_batches = direct.walk(
        folders, list_children, head_start if recursive else len(folders)
    )
    level_dfs = [_to_dataframe(spark, driver_batches)]

    folders_per_task = FOLDERS_PER_TASK.of(spark)
    parallelism = spark.sparkContext.defaultParallelism
    list_partition = partial(direct.list_folders, deeper=folders_per_task - 1)
    while recursive and not (pending_df := level_dfs[-1].where("is_folder")).isEmpty():
        count = pending_df.count()
        partitioned_df = pending_df.repartition(
            max(min(count, parallelism), math.ceil(count / folders_per_task)), "uri"
        )
        level_dfs.append(
            materialize(partitioned_df.mapInArrow(list_partition, ENTRY_SCHEMA))
        )
    return level_dfs


def list_tree(
    spark: SparkSession, path: str, recursive: bool = True, head_start: int = 0
) -> DataFrame:
    """List the files in a directory, file or glob as ``file_path, uri, size, modified, hidden``.

    No file is opened. A file is ``hidden`` if Spark's readers skip it because of its name or a
    parent directory's name. Raises ``AnalysisException`` if the path matches nothing. The first
    ``head_start`` directories are listed on the driver to avoid task overhead for small trees.
    """
    roots = _to_entries(files.glob_statuses(spark, path))
    if not roots:
        raise AnalysisException(f"Path does not exist: {path}")
    folders = [root for root in roots if root.is_folder]
    root_files = [
        root._replace(hidden=direct.is_hidden(root))
        for root in roots
        if not root.is_folder
    ]
    entry_dfs = _list_levels(spark, folders, recursive, head_start) if folders else []
    if root_files:
        entry_dfs.append(_to_dataframe(spark, [direct.to_record_batch(root_files)]))
    return (
        reduce(DataFrame.union, entry_dfs)
        .where("NOT is_folder")
        .withColumn("modified", F.timestamp_millis("modified"))
        .select(file_path(F.col("uri"), files.get_base_dir(spark, path)), "*")
        .drop("is_folder")
    )


def can_read_listed(listing_df: DataFrame) -> bool:
    """Check whether :func:`read_listed` supports a listing's file system and compression codecs."""
    first_row = listing_df.first()
    is_supported_fs = first_row is None or direct.FileSystemCache().reaches(
        first_row.uri
    )
    hadoop_codec_df = listing_df.where(
        ends_with_any(F.col("uri"), direct.HADOOP_CODEC_EXTENSIONS)
    )
    return is_supported_fs and hadoop_codec_df.isEmpty()


def read_listed(
    listing_df: DataFrame, skip_unreadable: bool, whole: bool = False
) -> DataFrame:
    """Read each line of the listed files as ``file_path, block_start, scan_order, value, error``.

    Uncompressed files are split into blocks for parallel reads. They are read only up to their
    listed size, so a growing file yields the same lines on every pass. If ``whole`` is set, each
    file is read as a single value.
    """
    spark = listing_df.sparkSession
    size = F.col("size")
    block_size = BYTES_PER_BLOCK.of(spark)
    num_partitions = spark.sparkContext.defaultParallelism
    if not listing_df.isStreaming:
        read_cost = listing_df.agg(F.sum(size + _BYTES_PER_OPEN)).first()[0] or 0
        num_partitions = max(
            1,
            min(num_partitions, read_cost // _BYTES_PER_OPEN),
            read_cost // max(block_size, _BYTES_PER_OPEN),
        )
    is_compressed = ends_with_any(
        F.col("uri"), [*direct.COMPRESSION_CODECS, *direct.HADOOP_CODEC_EXTENSIONS]
    )
    stride = F.when(is_compressed | F.lit(whole), size).otherwise(block_size)
    blocks_df = (
        listing_df.where(size > 0)
        .withColumn("block_start", F.explode(F.sequence(F.lit(0), size - 1, stride)))
        .withColumn(
            "block_end",
            F.when(~is_compressed, F.least(F.col("block_start") + stride, size)),
        )
        .select("file_path", "uri", "block_start", "block_end")
        .repartition(num_partitions, "uri", "block_start")
    )
    read_partition = partial(
        direct.read_blocks, skip_unreadable=skip_unreadable, whole=whole
    )
    return blocks_df.mapInArrow(read_partition, READ_SCHEMA)
