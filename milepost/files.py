"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any supported file system."""

import uuid
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, glob: str) -> list[str]:
    fs, hadoop_path = _get_fs_and_path(spark, glob)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def get_base_dir(spark: SparkSession, path: str) -> str:
    """Return the absolute base directory of ``path``, without scheme or host.

    This is the directory itself, a file's parent, or the directory before a glob's first wildcard.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    while not hadoop_path.isRoot() and not fs.isDirectory(hadoop_path):
        hadoop_path = hadoop_path.getParent()
    return hadoop_path.toUri().getPath()


class FileStatus(NamedTuple):
    path: str
    is_folder: bool
    size: int
    modified: int


def _to_file_statuses(hadoop_statuses) -> list[FileStatus]:
    return [
        FileStatus(
            status.getPath().toString(),
            status.isDirectory(),
            status.getLen(),
            status.getModificationTime(),
        )
        for status in hadoop_statuses or ()
    ]


def glob_statuses(spark: SparkSession, glob: str) -> list[FileStatus]:
    fs, hadoop_path = _get_fs_and_path(spark, glob)
    return _to_file_statuses(fs.globStatus(hadoop_path))


def children(spark: SparkSession, folder: str) -> list[FileStatus]:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return _to_file_statuses(fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def modified(spark: SparkSession, path: str) -> int:
    """Return the file's modification time in epoch milliseconds."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_dirs(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. Fails if ``new_path`` already exists."""
    (fs, source), (_, target) = _get_fs_and_path(spark, path), _get_fs_and_path(
        spark, new_path
    )
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Cannot rename {path} to {new_path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Like :func:`write_text`, but atomic: write a temporary file, then rename it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.part"
    write_text(spark, temp_path, text)
    rename(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


class ManagedDirectory:
    """A new, uniquely named directory. These are the only directories this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        self.path = f"{parent.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)
