"""List and read files on executors, for cases that Spark's built-in readers cannot handle.

Spark's readers hold every file name on the driver, ignore names that start with ``_`` or ``.``, and
do not report the corrupt compressed files they skip. These functions access local directories,
HDFS, S3, GCS and Azure through PyArrow.
"""

import io
import re
import sys
from codecs import BOM_UTF8
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Extensions of the formats decompressed here, and of those that use Hadoop-specific framing.
COMPRESSION_CODECS = {".gz": "gzip", ".bz2": "bz2", ".zst": "zstd", ".zstd": "zstd"}
HADOOP_CODEC_EXTENSIONS = (".lz4", ".snappy", ".deflate")

ENTRY_SCHEMA = (
    "uri string, is_folder boolean, size bigint, modified bigint, hidden boolean"
)
READ_SCHEMA = "file_path string, block_start bigint, scan_order bigint, value binary, error string"

_ENTRY_TYPES = (pa.string(), pa.bool_(), pa.int64(), pa.int64(), pa.bool_())
_BYTES_PER_BATCH = 4 * 2**20
_URI = re.compile(r"([^:/]+):(?://([^/]*))?(.*)", re.DOTALL)
_ESCAPED_IN_URIS = re.compile(r'[\s\x00-\x1f\x7f-\x9f"#%<>?\[\\\]^`{|}]')


class FileEntry(NamedTuple):
    """A file or directory. ``modified`` is in epoch milliseconds, and ``hidden`` is inherited."""

    uri: str
    is_folder: bool
    size: int
    modified: int
    hidden: bool = False


def escaped(path: str) -> str:
    """Percent-encode a path the way Spark does in URIs."""
    return _ESCAPED_IN_URIS.sub(lambda match: quote(match[0]), path)


def is_hidden(entry: FileEntry) -> bool:
    """Apply Spark's hidden file rule, which exempts partition and table metadata directories."""
    name = entry.uri.rpartition("/")[2]
    is_metadata = entry.is_folder and name.startswith(("_metadata", "_common_metadata"))
    is_exempt = "=" in name or is_metadata
    return (
        name[0] == "."
        or name[0] == "_"
        and not is_exempt
        or name.endswith("._COPYING_")
    )


class FileSystemCache:
    """Caches one PyArrow file system per scheme and host."""

    def __init__(self):
        self._known: dict[str, tuple[fs.FileSystem, str]] = {}

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        scheme, host, path = _URI.fullmatch(uri).groups("")
        root = f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{host}/"
        if root not in self._known:
            self._known[root] = fs.FileSystem.from_uri(root)
        filesystem, prefix = self._known[root]
        return filesystem, prefix.rstrip("/") + unquote(path)

    def reaches(self, uri: str) -> bool:
        try:
            filesystem, path = self.locate(uri)
            return filesystem.get_file_info(path).type != fs.FileType.NotFound
        except (OSError, pa.ArrowException):
            return False

    def children(self, dir_uri: str) -> Iterator[FileEntry]:
        filesystem, path = self.locate(dir_uri)
        for child in filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        ):
            name = child.base_name
            is_folder = child.type == fs.FileType.Directory
            is_checksum = name.startswith(".") and name.endswith(".crc")
            if is_folder or child.is_file and not is_checksum:
                uri = f"{dir_uri.rstrip('/')}/{escaped(name)}"
                yield FileEntry(
                    uri, is_folder, child.size or 0, (child.mtime_ns or 0) // 10**6
                )

    @contextmanager
    def open(self, uri: str, offset: int = 0) -> Iterator[io.BufferedReader]:
        filesystem, path = self.locate(uri)
        if path.endswith(HADOOP_CODEC_EXTENSIONS):
            raise OSError("Only Spark's reader unpacks this kind of archive.")
        if offset:
            raw = filesystem.open_input_file(path)
            raw.seek(offset)
        else:
            raw = filesystem.open_input_stream(
                path, COMPRESSION_CODECS.get("." + path.rpartition(".")[2])
            )
        with io.BufferedReader(raw, 2**18) as reader:
            yield reader


def to_record_batch(entries: Iterable[FileEntry]) -> pa.RecordBatch:
    schema = pa.schema(zip(FileEntry._fields, _ENTRY_TYPES))
    return pa.RecordBatch.from_pylist([entry._asdict() for entry in entries], schema)


def walk(
    entries: Iterable[FileEntry],
    list_children: Callable[[str], Iterable[FileEntry]],
    max_folders: float,
) -> Iterator[pa.RecordBatch]:
    """Yield the files under ``entries`` breadth-first, followed by any unvisited directories."""
    queue = deque(entries)
    while queue and max_folders > 0:
        folder, max_folders = queue.popleft(), max_folders - 1
        children = [
            e._replace(hidden=folder.hidden or is_hidden(e))
            for e in list_children(folder.uri)
        ]
        queue.extend(entry for entry in children if entry.is_folder)
        yield to_record_batch(entry for entry in children if not entry.is_folder)
    yield to_record_batch(queue)


def list_folders(
    folders: Iterator[pa.RecordBatch], deeper: int
) -> Iterator[pa.RecordBatch]:
    """Run :func:`walk` on each batch of directories and up to ``deeper`` subdirectories."""
    fs_cache = FileSystemCache()
    for batch in folders:
        roots = [FileEntry(**row) for row in batch.to_pylist()]
        yield from walk(roots, fs_cache.children, len(roots) + deeper)


def _read_block_lines(
    fs_cache: FileSystemCache, uri: str, start: int, end: int | None
) -> Iterator[list]:
    """Yield batches of the lines that start in a byte range, reading to EOF if ``end`` is None."""
    with fs_cache.open(uri, max(start - 1, 0)) as reader:
        position = start and start - 1 + len(reader.readline())
        while end is None or position < end:
            chunk = reader.read(min(_BYTES_PER_BATCH, (end or sys.maxsize) - position))
            if not chunk:
                if end is not None:
                    raise OSError("The file is shorter than when it was listed.")
                return
            if not chunk.endswith(b"\n"):
                chunk += reader.readline()
            if text := chunk if position else chunk.removeprefix(BOM_UTF8):
                yield text.removesuffix(b"\n").split(b"\n")
            position += len(chunk)


def _read_block(
    fs_cache: FileSystemCache, block: dict, whole: bool
) -> Iterator[list[bytes]]:
    line_batches = _read_block_lines(
        fs_cache, block["uri"], block["block_start"], block["block_end"]
    )
    return (
        iter([[b"\n".join(line for batch in line_batches for line in batch)]])
        if whole
        else line_batches
    )


def read_blocks(
    blocks: Iterator[pa.RecordBatch], skip_unreadable: bool, whole: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each block's lines in order, or its full text as one value if ``whole`` is set.

    With ``skip_unreadable``, a read failure yields a row with an ``error`` instead of raising.
    """
    fs_cache = FileSystemCache()

    def build_batch(
        block: dict, start_index: int, values: list, error: str | None = None
    ) -> pa.RecordBatch:
        count = len(values)
        return pa.record_batch(
            {
                "file_path": pa.repeat(block["file_path"], count),
                "block_start": pa.repeat(block["block_start"], count),
                "scan_order": pa.array(range(start_index, start_index + count)),
                "value": pa.array(values, pa.binary()),
                "error": pa.repeat(pa.scalar(error, pa.string()), count),
            }
        )

    for block in (block for batch in blocks for block in batch.to_pylist()):
        rows_read = 0
        try:
            for values in _read_block(fs_cache, block, whole):
                yield build_batch(block, rows_read, values)
                rows_read += len(values)
        except (OSError, pa.ArrowException) as error:
            if not skip_unreadable:
                raise OSError(f"Cannot read {block['uri']}") from error
            yield build_batch(block, rows_read, [None], str(error))
