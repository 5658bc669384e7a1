"""Read tables from versioned or plain Parquet paths, the Spark catalog, or a database."""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from milepost.journal import Journal
from milepost.versions import VersionedTable


@dataclass(frozen=True)
class DatabaseTable:
    """A table accessed over JDBC.

    ``options`` are Spark's JDBC options, including credentials. Set ``partitionColumn``,
    ``lowerBound``, ``upperBound`` and ``numPartitions`` to read a large table in parallel.
    """

    url: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def jdbc_options(self) -> dict[str, str]:
        return {
            "url": self.url,
            "dbtable": self.name,
            "fetchsize": "10000",
            **self.options,
        }


# A string containing a slash is a path; any other string is a catalog table name.
Table = str | DatabaseTable


def is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def is_path(table: Table) -> bool:
    return isinstance(table, str) and "/" in table


def _warehouse_path(spark: SparkSession, table: Table, subdir: str) -> str:
    """Return a warehouse directory for the files associated with a catalog or JDBC table."""
    if isinstance(table, DatabaseTable):
        qualified_name = f"{table.url} {table.name}"
    else:
        qualified_name = (
            table if "." in table else f"{spark.catalog.currentDatabase()}.{table}"
        ).lower()
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse_dir}/{subdir}/{hashlib.sha256(qualified_name.encode()).hexdigest()}"


def get_update_journal(spark: SparkSession, table: Table) -> Journal:
    """Return an unversioned table's journal, stored next to its path or in the Spark warehouse."""
    if is_path(table):
        parent, _, name = table.rstrip("/").rpartition("/")
        return Journal(spark, f"{parent}/_journal/{name}")
    return Journal(spark, _warehouse_path(spark, table, "_journal"))


def get_table_versions(spark: SparkSession, table: str) -> VersionedTable:
    """Return the versioned table at a path, or in the Spark warehouse for a catalog name."""
    root = table if is_path(table) else _warehouse_path(spark, table, "_tables")
    return VersionedTable(spark, root)


def scan_table(
    spark: SparkSession,
    table: Table,
    columns: Sequence[str] = (),
    predicate: Column | str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Read a table with column pruning and predicate pushdown.

    Pass ``version`` to read an earlier version of a versioned table. If an overwrite of an
    unversioned table was interrupted, the complete copy in its journal is read instead.
    """
    if (
        version
        or is_path(table)
        and not is_parquet(table)
        and get_table_versions(spark, table).is_begun()
    ):
        df = get_table_versions(spark, table).read(version)
    elif pending_paths := get_update_journal(spark, table).pending():
        df = spark.read.parquet(*pending_paths).select("stored.*")
    elif isinstance(table, DatabaseTable):
        df = spark.read.format("jdbc").options(**table.jdbc_options()).load()
    elif "/" in table:
        df = spark.read.parquet(table)
    else:
        df = spark.table(table)
    if predicate is not None:
        df = df.where(predicate)
    return df.select(*columns) if columns else df
