"""Parquet tables bucketed by key, so that aggregations and joins on the key avoid a shuffle.

Spark supports bucketing only through its catalog. The directory is registered as an external table
while writing or planning a read, then dropped so that no catalog entry remains.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's limit on the number of buckets.
_MAX_BUCKETS = 100_000


def get_bucket_count(spark: SparkSession) -> int:
    """Return one bucket per shuffle partition, so rows grouped by key need no repartitioning."""
    num_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return min(
        int(num_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
        _MAX_BUCKETS,
    )


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class BucketedFolder:
    """A table at ``path``. Each file holds rows of one bucket, sorted by ``keys`` if ``ordered``."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    buckets: int
    options: Mapping[str, str] = field(default_factory=dict)
    ordered: bool = True

    @contextmanager
    def _in_catalog(self) -> Iterator[str]:
        table_name = f"milepost_{uuid.uuid4().hex}"
        keys_sql = ", ".join(f"`{key}`" for key in self.keys)
        options = {**self.options, "path": self.path}.items()
        sort_clause = f"SORTED BY ({keys_sql})" if self.ordered else ""
        self.spark.sql(
            f"""CREATE TABLE {table_name} ({self.schema.toNullable().toDDL()}) USING parquet
            OPTIONS ({", ".join(f"{_sql_literal(key)} {_sql_literal(value)}" for key, value in options)})
            CLUSTERED BY ({keys_sql}) {sort_clause} INTO {self.buckets} BUCKETS"""
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``. Partition by the keys first: each task writes a file per bucket it holds."""
        with self._in_catalog() as table_name:
            rows.select(*self.schema.names).write.insertInto(table_name)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the table, repartitioning to write one file per bucket."""
        with self._in_catalog() as table_name:
            repartitioned = rows.select(*self.schema.names).repartition(
                self.buckets, *self.keys
            )
            repartitioned.write.insertInto(table_name, overwrite=True)

    def overwrite_placed(self, rows: DataFrame) -> None:
        """Like :meth:`overwrite`, without the shuffle. Each bucket must already be in one partition."""
        with self._in_catalog() as table_name:
            rows.select(*self.schema.names).write.insertInto(table_name, overwrite=True)

    def read(self) -> DataFrame:
        with self._in_catalog() as table_name:
            return self.spark.table(table_name)
