"""Joins that handle data skew by salting or broadcasting."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.limits import (
    BROADCAST_BYTES,
    POINTS_PER_TASK,
    ROWS_PER_TASK,
    STREAM_JOIN_SHARES,
    Limit,
)
from milepost.workspace import materialize

# Skewed keys are tracked by hash bucket, so the list stays bounded however many there are. A key
# that collides with a skewed key is salted too, which does not affect the result.
_HASH_BUCKETS = 2**18


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition ``df`` only if it has too few partitions to keep the cluster busy."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, *columns)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed size of ``df`` is within the broadcast limit."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).collect()[0][0]
    return (size_bytes or 0) <= BROADCAST_BYTES.of(df.sparkSession)


def key_hash(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to common types so equal keys hash the same on both sides."""
    common_schema = left.select(*keys).union(right.select(*keys)).schema
    return F.xxhash64(
        *[F.col(key).cast(field.dataType) for key, field in zip(keys, common_schema)]
    )


def _slot(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    # Nulls also hash to a bucket, so skewed null keys are salted like any other key.
    return F.pmod(key_hash(left, right, keys), F.lit(_HASH_BUCKETS))


def _find_skewed_buckets(
    sides: Mapping[str, DataFrame], keys: list[str], bucket: Column, limit: Limit
) -> DataFrame | None:
    """Return the hash buckets of skewed keys with each side's salt count, or None if no skew.

    A key is skewed if it has more than ``limit`` rows on any side.
    """
    tagged = [
        df.select(*keys, F.lit(name).alias("_side")) for name, df in sides.items()
    ]
    spark = tagged[0].sparkSession
    salt_counts = [
        F.ceil(F.count_if(F.col("_side") == name) / limit.of(spark)) for name in sides
    ]
    skewed_buckets = (
        reduce(DataFrame.union, tagged)
        .groupBy(*keys)
        .agg(
            *[
                F.greatest(count, F.lit(1)).alias(name)
                for name, count in zip(sides, salt_counts)
            ]
        )
        .where(F.array_max(F.array(*sides)) > 1)
        .groupBy(bucket.alias("_slot"))
        .agg(*[F.max(name).alias(name) for name in sides])
    )
    bucket_rows = skewed_buckets.collect()
    return (
        spark.createDataFrame(bucket_rows, skewed_buckets.schema)
        if bucket_rows
        else None
    )


def _salt(
    df: DataFrame, skewed_buckets: DataFrame, bucket: Column, hashed_side: str | None
) -> DataFrame:
    """Add a salt column for each join side in ``skewed_buckets``.

    Each row gets one hashed salt for ``hashed_side`` and is replicated for every salt of the
    other sides.
    """
    sides = [name for name in skewed_buckets.columns if name != "_slot"]
    salted = (
        df.withColumn("_slot", bucket)
        .join(F.broadcast(skewed_buckets), "_slot", "left")
        .drop("_slot")
    )
    for side in sides:
        num_salts = F.coalesce(side, F.lit(1))
        row_salt = F.pmod(F.xxhash64(*df.columns), num_salts)
        all_salts = F.sequence(F.lit(0), num_salts - 1)
        salted = salted.withColumn(
            side, row_salt if side == hashed_side else F.explode(all_salts)
        )
    return salted


def salted_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, salting keys that are skewed in ``rows`` across several tasks.

    Rows of ``other`` with a skewed key are replicated once per salt, so ``how`` must be inner,
    left, left_semi or left_anti.
    """
    keys = list(on)
    bucket = _slot(rows, other, keys)
    skewed_buckets = _find_skewed_buckets({"_salt": rows}, keys, bucket, ROWS_PER_TASK)
    if skewed_buckets is None:
        return rows.join(other, keys, how)
    rows = _salt(rows, skewed_buckets, bucket, "_salt")
    other = _salt(other, skewed_buckets, bucket, None)
    return rows.join(other, [*keys, "_salt"], how).drop("_salt")


def two_sided_salted_join(
    left: DataFrame, right: DataFrame, key: str, condition: Column, how: str = "inner"
) -> DataFrame:
    """Join on ``key`` and ``condition`` when both sides may be skewed.

    Skewed keys are salted on both sides, and each pair of salts forms a separate join key. With
    ``left_semi``, a row may therefore appear once per salt of ``right``.
    """
    keys = [key]
    bucket = _slot(left, right, keys)
    skewed_buckets = _find_skewed_buckets(
        {"_left": left, "_right": right}, keys, bucket, POINTS_PER_TASK
    )
    if skewed_buckets is not None:
        left = _salt(left, skewed_buckets, bucket, "_left")
        right = _salt(right, skewed_buckets, bucket, "_right")
        keys = [key, "_left", "_right"]
    right_aliases = {name: f"_other{name}" for name in keys}
    key_conditions = [
        F.col(name) == F.col(alias) for name, alias in right_aliases.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_aliases), [*key_conditions, condition], how
    )
    return joined.drop(*keys[1:], *right_aliases.values())


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed rows to a lookup table, broadcasting it if it fits and salting otherwise.

    The lookup is read twice, so materialize it if it is expensive to compute.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    if rows.isStreaming:
        num_salts = STREAM_JOIN_SHARES.of(rows.sparkSession)
        rows = rows.withColumn(
            "_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(num_salts))
        )
        lookup = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        return rows.join(lookup, [*on, "_salt"], how).drop("_salt")
    return salted_join(rows, lookup, on, how)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Rows with a null key are dropped.

    Uses a join because a window function would process each group in a single task.
    """
    return lookup_join(rows, materialize(rows.groupBy(*keys).agg(*aggregates)), keys)
