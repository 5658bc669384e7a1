"""A versioned table stored as immutable directories with atomic commits.

Each version is written in full to a directory that no readable version uses, then committed by
renaming a small commit file into place. Readers therefore never see a partial version, a failed
write leaves the table unchanged, and running queries keep their files. Directories of expired
versions are reused by later versions. Only one writer per table is supported at a time.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from milepost import files
from milepost.limits import RETAINED_VERSIONS
from milepost.settings import NO_CHECKSUM_FILES
from milepost.sinks.bucketed import BucketedFolder


@dataclass(frozen=True)
class Version:
    """Commit metadata for a version stored in subdirectory ``part`` of data directory ``slot``.

    Committing it expires all versions before ``oldest``. If ``awaits`` names another table's
    commit file, the version is visible only once that file exists. If ``restores`` is set, it
    shares that earlier version's files. If ``buckets`` is nonzero, it is hash-bucketed by ``keys``.
    """

    number: int
    slot: int
    oldest: int
    token: str
    part: str = ""
    schema: str = ""
    label: str = ""
    awaits: str = ""
    restores: int | None = None
    keys: Sequence[str] = ()
    buckets: int = 0


class VersionedTable:
    """A table at ``root``. Each write retains the latest ``keep`` versions (0 retains all)."""

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.keep = RETAINED_VERSIONS.of(spark) if keep is None else keep

    def is_begun(self) -> bool:
        return files.exists(self.spark, f"{self.root}/_versions")

    def _commit_names(self) -> list[str]:
        names = files.list_child_names(self.spark, f"{self.root}/_versions")
        return [name for name in names if name.endswith(".json")]

    def _newest_first(self):
        oldest = None
        for name in reversed(self._commit_names()):
            text = files.read_text(self.spark, f"{self.root}/_versions/{name}")
            version = Version(**json.loads(text))
            if oldest is not None and version.number < oldest:
                return
            if not version.awaits or files.exists(self.spark, version.awaits):
                oldest = oldest or version.oldest
                yield version

    def versions(self) -> list[Version]:
        """Return the readable versions, oldest first."""
        return list(self._newest_first())[::-1]

    def current(self) -> Version | None:
        return next(self._newest_first(), None)

    def version(self, number: int | None = None) -> Version:
        """Return the readable version with the given number, or the current one by default."""
        for version in self._newest_first():
            if number in (None, version.number):
                return version
        raise LookupError(f"{self.root} has no readable version {number or 'yet'}.")

    def read(self, number: int | None = None) -> DataFrame:
        return self.rows_of(self.version(number))

    def companion(self, table: "VersionedTable", version: Version) -> Version:
        """Return the latest version committed together with ``table``, as of its ``version``."""
        commit = table.commit_path(version)
        for candidate in self._newest_first():
            if (
                candidate.awaits.startswith(f"{table.root}/_versions/")
                and candidate.awaits <= commit
            ):
                return candidate
        raise LookupError(
            f"{self.root} has nothing for version {version.number} of {table.root}."
        )

    def rows_of(self, version: Version, extra_columns: Sequence = ()) -> DataFrame:
        columns = [*StructType.fromJson(json.loads(version.schema)), *extra_columns]
        return self.spark.read.schema(StructType(columns)).parquet(
            self.folder_of(version)
        )

    def buckets_of(self, version: Version) -> BucketedFolder:
        path = self.folder_of(version)
        schema = StructType.fromJson(json.loads(version.schema))
        layout = schema, version.keys, version.buckets
        return BucketedFolder(
            self.spark, path, *layout, NO_CHECKSUM_FILES, ordered=False
        )

    def keyed_rows_of(self, version: Version) -> DataFrame:
        """Like :meth:`rows_of`, but a bucketed version can join on its keys without a shuffle."""
        return (
            self.buckets_of(version).read()
            if version.buckets
            else self.rows_of(version)
        )

    def folder_of(self, version: Version) -> str:
        return f"{self.root}/_versions/data{version.slot}/{version.part}".rstrip("/")

    def commit_path(self, version: Version) -> str:
        return f"{self.root}/_versions/{version.number:08}-{version.token}.json"

    def draft(self) -> Version:
        """Prepare the next version, hidden until committed. Its directory is safe to overwrite."""
        readable = self.versions()
        number = 1 + max(
            (int(name.partition("-")[0]) for name in self._commit_names()), default=0
        )
        slot = next(
            slot
            for slot in count()
            if all(slot != version.slot for version in readable)
        )
        retained = [*(version.number for version in readable), number][-self.keep :]
        return Version(number, slot, retained[0], uuid.uuid4().hex)

    def revival(self, source: Version, awaits: str = "") -> Version:
        """Prepare a version that reuses a readable version's files. Its commit expires nothing."""
        draft = self.draft()
        oldest = self.version().oldest
        overrides = {"number": draft.number, "token": draft.token, "oldest": oldest}
        return replace(source, **overrides, awaits=awaits, restores=source.number)

    def commit(self, version: Version) -> None:
        files.publish_text(
            self.spark, self.commit_path(version), json.dumps(asdict(version))
        )
