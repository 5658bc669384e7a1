"""Read text files as rows of ``file_path, line_no, line``.

Every job that reads text accepts three kinds of location: raw files (a file, a directory or a
glob), their stored *manifest*, or a *line table*, a ``.parquet`` path that holds files compacted
into these three columns. Paths are relative to the base directory and line numbers start at 1. An
empty file is represented by one row with ``line_no`` 0 and a null ``line``.

Numbering the lines of raw files requires an extra counting pass. Jobs that need no line numbers,
or need them for only a few files, therefore start from the unnumbered :func:`scan_lines`.
"""

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost import files
from milepost.functions.text import is_one_of
from milepost.limits import FILES_PER_FILTER
from milepost.operators.evaluation import with_fixed_plan
from milepost.operators.skew import lookup_join, spread
from milepost.sources.direct import (
    COMPRESSION_CODECS,
    HADOOP_CODEC_EXTENSIONS,
    FileSystemCache,
)
from milepost.sources.listing import ends_with_any, file_path, read_listed
from milepost.sources.manifest import is_manifest, get_file_listing
from milepost.sources.tables import is_parquet
from milepost.workspace import materialize

log = logging.getLogger(__name__)

LINE_KEY = ("file_path", "line_no")
LINE_SCHEMA = "file_path string, line_no bigint, line string"

# A compressed file that is larger than this has at least one line.
_EMPTY_COMPRESSED_FILE_BYTES = 512


def _line() -> Column:
    without_cr = F.expr("string(substr(binary(value), 1, octet_length(value) - 1))")
    value = F.col("value").cast("string")
    return F.when(value.endswith("\r"), without_cr).otherwise(value).alias("line")


def with_line_metadata(text_df: DataFrame, base_dir: str | None) -> DataFrame:
    """Return the lines of a text scan with their file path, block offset and size in bytes."""
    return text_df.select(
        file_path(F.col("_metadata.file_path"), base_dir),
        F.col("_metadata.file_block_start").alias("block_start"),
        _line(),
        (F.octet_length("value") + 1).cast("bigint").alias("bytes"),
        F.lit(None).cast("string").alias("error"),
        F.lit(False).alias("is_marker"),
    )


def read_listed_lines(listing: DataFrame, skip_unreadable: bool) -> DataFrame:
    """Read the lines of the listed files directly on executors. No other file is accessed."""
    raw_df = read_listed(listing, skip_unreadable)
    position_cols = ["file_path", "block_start", "scan_order"]
    return raw_df.select(
        *position_cols, _line(), "error", F.lit(False).alias("is_marker")
    )


def _with_file_markers(
    lines: DataFrame, listing: DataFrame, min_bytes: Column
) -> DataFrame:
    """Add a marker row per file, with ``bytes`` set to ``-min_bytes`` to detect truncated reads."""
    markers = listing.select(
        "file_path",
        F.lit(0).alias("block_start"),
        (-min_bytes).cast("bigint").alias("bytes"),
        F.lit(True).alias("is_marker"),
    )
    return lines.unionByName(markers, allowMissingColumns=True)


def scan_listed(listing: DataFrame, skip_unreadable: bool = False) -> DataFrame:
    """Scan the files in a listing, like :func:`scan_lines`."""
    return _with_file_markers(
        read_listed_lines(listing, skip_unreadable), listing, F.lit(0)
    )


@dataclass(frozen=True)
class LineSource:
    """The text files at a location, with the file listing cached across reads.

    Options are the same as for :func:`scan_lines`. With ``skip_hidden``, hidden files are treated
    as incomplete uploads: their count is logged and they are left for a later run.
    """

    spark: SparkSession
    path: str
    recursive: bool = True
    skip_unreadable: bool = False
    full_paths: bool = False
    skip_hidden: bool = False

    @cached_property
    def listing(self) -> DataFrame:
        """``file_path, uri, size, modified, hidden`` of the raw files."""
        listing = get_file_listing(self.spark, self.path, self.recursive)
        if is_manifest(self.path):
            listing = materialize(listing)
        if self.skip_hidden and (num_hidden := listing.where("hidden").count()):
            log.warning(
                "%d files with hidden names are waiting in %s", num_hidden, self.path
            )
            listing = listing.where("NOT hidden")
        path_expr = (
            file_path(F.col("uri"), None) if self.full_paths else F.col("file_path")
        )
        return listing.withColumn("file_path", path_expr)

    @cached_property
    def lines(self) -> DataFrame:
        if is_parquet(self.path):
            return spread(self.spark.read.parquet(self.path), *LINE_KEY)
        if is_manifest(self.path):
            return scan_listed(self.listing, self.skip_unreadable)
        return self._scan_folder()

    def only(self, paths_df: DataFrame) -> DataFrame:
        """Return the lines of the files in ``paths_df``, a materialized ``file_path`` table."""
        if not is_manifest(self.path):
            return filter_by_files(self.lines, paths_df)
        filtered_listing = self.listing.join(paths_df, "file_path", "left_semi")
        return scan_listed(materialize(filtered_listing), self.skip_unreadable)

    def editions(self) -> DataFrame:
        """Return ``file_path`` and ``edition``, a hash for change detection. No text is read."""
        if not is_parquet(self.path):
            return self.listing.select(
                "file_path", F.xxhash64("size", "modified").alias("edition")
            )
        row_hash = F.xxhash64(
            "_metadata.file_size", "_metadata.file_modification_time", "line_no"
        )
        hashes_df = self.spark.read.parquet(self.path).select(
            "file_path", row_hash.alias("part")
        )
        return hashes_df.groupBy("file_path").agg(F.bit_xor("part").alias("edition"))

    def _scan_folder(self) -> DataFrame:
        """Scan raw files, using Spark's reader where possible.

        Hidden files are read directly, as are compressed files whose corruption must be reported.
        """
        # Build our listing before Spark builds its own, so Spark sees every file that has a marker.
        listing, uri = self.listing, F.col("uri")
        text_df = self.spark.read.options(
            recursiveFileLookup=self.recursive,
            ignoreCorruptFiles=self.skip_unreadable,
            ignoreMissingFiles=self.skip_unreadable,
        ).text(self.path, lineSep="\n")
        is_direct = F.col("hidden") | ends_with_any(
            uri, COMPRESSION_CODECS if self.skip_unreadable else ()
        )
        sample_file = listing.where(is_direct).first()
        if (
            sample_file
            and self.skip_unreadable
            and FileSystemCache().reaches(sample_file.uri)
        ):
            text_df = text_df.where(
                ~ends_with_any(F.col("_metadata.file_path"), COMPRESSION_CODECS)
            )
        else:
            is_direct = F.col("hidden")

        base_dir = (
            None if self.full_paths else files.get_base_dir(self.spark, self.path)
        )
        lines = with_line_metadata(text_df, base_dir)
        if sample_file:
            direct_lines = read_listed_lines(
                listing.where(is_direct), self.skip_unreadable
            )
            direct_lines = direct_lines.withColumnRenamed(
                "scan_order", "place_in_block"
            )
            lines = lines.unionByName(direct_lines, allowMissingColumns=True)
        size = F.col("size")
        is_compressed = ends_with_any(
            uri, [*COMPRESSION_CODECS, *HADOOP_CODEC_EXTENSIONS]
        )
        # Allow three bytes for a byte order mark, which the reader drops.
        min_bytes = F.when(
            is_compressed, F.sign(size - _EMPTY_COMPRESSED_FILE_BYTES)
        ).otherwise(size - 3)
        return _with_file_markers(
            lines, listing, F.when(~is_direct & self.skip_unreadable, min_bytes)
        )


def scan_lines(
    spark: SparkSession,
    path: str,
    recursive: bool = True,
    skip_unreadable: bool = False,
    full_paths: bool = False,
) -> DataFrame:
    """Return ``file_path`` and ``line`` for every line, splitting large files across tasks.

    Raw files have no ``line_no`` yet, and each has a marker row with a null ``line`` so that
    empty files are included. With ``skip_unreadable``, a read failure silently truncates the file's
    rows: use :func:`account_for_files`, :func:`filter_readable_files` or :func:`number_lines` to
    detect it. With ``full_paths``, a raw file's path does not depend on the base directory. A
    missing ``path`` is always an error.
    """
    return LineSource(spark, path, recursive, skip_unreadable, full_paths).lines


def has_line_numbers(lines: DataFrame) -> bool:
    return "line_no" in lines.columns


def list_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``file_path`` of every file in a scan, without opening raw files."""
    markers = scan_df.where("is_marker") if "is_marker" in scan_df.columns else scan_df
    return markers.select("file_path").distinct()


def _file_error(error: Column, byte_balance: Column) -> Column:
    return F.coalesce(
        error, F.when(byte_balance < 0, "Reading stopped before the file's end.")
    )


def log_failures(stats_df: DataFrame) -> None:
    """Log each ``file_path`` that has an ``error``, followed by the failure count."""
    failures_df = (
        stats_df.where("error IS NOT NULL").select("file_path", "error").distinct()
    )
    count = 0
    for count, failure in enumerate(failures_df.toLocalIterator(), start=1):
        log.error("Passing over the unreadable file %s: %s", *failure)
    if count:
        log.warning("Unreadable files: %d", count)


def account_for_files(scan_df: DataFrame, *aggregations: Column) -> DataFrame:
    """Materialize ``status, line_count, error`` and any extra ``aggregations`` for each file.

    The status is ``read``, ``empty`` or ``unreadable``. An unreadable file is logged with its
    error, and its line count and aggregates are null, even if it was partially read.
    """
    is_raw = not has_line_numbers(scan_df)
    error = (
        _file_error(F.max("error"), F.sum("bytes"))
        if is_raw
        else F.lit(None).cast("string")
    )
    agg_df = scan_df.groupBy("file_path").agg(
        error.alias("error"), F.count("line").alias("line_count"), *aggregations
    )
    failed = F.col("error").isNotNull()
    status = (
        F.when(failed, "unreadable")
        .when(F.col("line_count") == 0, "empty")
        .otherwise("read")
    )
    line_count, *extra_cols = [
        F.when(~failed, F.col(name)).alias(name) for name in agg_df.columns[2:]
    ]
    stats_df = agg_df.select(
        "file_path", status.alias("status"), line_count, "error", *extra_cols
    )
    stats_df = materialize(stats_df)
    if is_raw:
        log_failures(stats_df)
    return stats_df


def count_by_status(stats_df: DataFrame) -> dict[str, int]:
    """Count the read, empty and unreadable files in the output of :func:`account_for_files`."""
    counts = dict(stats_df.groupBy("status").count().collect())
    return {
        f"files_{status}": counts.get(status, 0)
        for status in ("read", "empty", "unreadable")
    }


def filter_readable_files(scan_df: DataFrame) -> DataFrame:
    """Keep the rows of fully readable files, and log the unreadable files."""
    if has_line_numbers(scan_df):
        return scan_df
    unreadable_df = (
        account_for_files(scan_df).where("status = 'unreadable'").select("file_path")
    )
    return lookup_join(scan_df, unreadable_df, ["file_path"], "left_anti")


def filter_by_files(scan_df: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Keep the rows of the files listed in ``paths_df``, which should be materialized.

    A short list is pushed down as a scan filter, so that other files are not read at all.
    """
    paths_df = paths_df.select("file_path")
    limit = FILES_PER_FILTER.of(scan_df.sparkSession)
    paths = [row.file_path for row in paths_df.take(limit + 1)]
    if len(paths) <= limit:
        return scan_df.where(is_one_of("file_path", paths))
    return lookup_join(_with_scan_order(scan_df), paths_df, ["file_path"], "left_semi")


def _with_scan_order(scan_df: DataFrame) -> DataFrame:
    """Add ``scan_order`` to preserve raw line order across shuffles. It is consecutive per block.

    The scan's partitioning is fixed here, so every pass over it sees the same order.
    """
    if has_line_numbers(scan_df) or "scan_order" in scan_df.columns:
        return scan_df
    lines = with_fixed_plan(scan_df.where("NOT is_marker"))
    order_cols = ["place_in_block"] if "place_in_block" in lines.columns else []
    ordered_df = lines.withColumn(
        "scan_order", F.coalesce(*order_cols, F.monotonically_increasing_id())
    )
    return ordered_df.unionByName(scan_df.where("is_marker"), allowMissingColumns=True)


def number_lines(scan_df: DataFrame) -> DataFrame:
    """Add ``line_no`` to a scan, or to a subset of it that contains only complete files.

    A line's number is its position in its block plus the line count of the file's earlier blocks.
    A first pass materializes one count per block, so no text is copied and no file is forced
    through a single task. Unreadable files are logged and excluded.
    """
    if has_line_numbers(scan_df):
        return scan_df
    scan_df = _with_scan_order(scan_df)
    block_key = ["file_path", "block_start"]
    file_window = Window.partitionBy("file_path")
    preceding_lines = F.sum("lines").over(file_window.orderBy("block_start")) - F.col(
        "lines"
    )
    blocks_df = materialize(
        scan_df.groupBy(*block_key)
        .agg(
            F.count("line").alias("lines"),
            F.min("scan_order").alias("first"),
            F.max("error").alias("error"),
            F.sum("bytes").alias("bytes"),
        )
        .select(
            *block_key,
            (preceding_lines + 1 - F.col("first")).alias("shift"),
            F.sum("lines").over(file_window).alias("total"),
            _file_error(
                F.max("error").over(file_window), F.sum("bytes").over(file_window)
            ).alias("error"),
        )
    )
    log_failures(blocks_df)
    readable_df = blocks_df.where("error IS NULL")
    lines = lookup_join(
        scan_df.where("NOT is_marker"),
        readable_df.select(*block_key, "shift"),
        block_key,
    )
    numbered_df = lines.selectExpr("file_path", "scan_order + shift AS line_no", "line")
    return numbered_df.union(
        readable_df.where("total = 0").selectExpr("file_path", "0", "NULL")
    )


def read_lines(
    spark: SparkSession,
    path: str,
    recursive: bool = True,
    skip_unreadable: bool = False,
    full_paths: bool = False,
) -> DataFrame:
    """Read text files or a line table as rows of ``file_path, line_no, line``."""
    return number_lines(scan_lines(spark, path, recursive, skip_unreadable, full_paths))
