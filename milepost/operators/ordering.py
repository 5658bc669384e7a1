"""Skew-tolerant first, last, top-N, row number and lag operations per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.operators.skew import lookup_join
from milepost.workspace import materialize

# Large groups are numbered in slices of at most 2^15 rows.
_SLICE_BITS = 15


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    payload = F.struct(*[name for name in df.columns if name not in keys])
    grouped = df.groupBy(*keys).agg(
        agg_fn(payload, F.struct(*order_by)).alias("_row"), *aggregates
    )
    grouped_cols = [name for name in grouped.columns if name != "_row"]
    output_cols = dict.fromkeys(df.columns + grouped_cols)
    return grouped.select(
        *[name if name in grouped_cols else f"_row.{name}" for name in output_cols]
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the maximum ``order_by`` for each key, plus any per-key aggregates.

    An aggregate replaces an input column of the same name. This uses aggregation instead of a
    window, so each task shuffles only one row per key.
    """
    return _select_row_per_key(df, keys, order_by, F.max_by, aggregates)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the minimum ``order_by`` for each key. See :func:`last_per_key`."""
    return _select_row_per_key(df, keys, order_by, F.min_by, aggregates)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows for each key, with a 1-based row number in ``rank_col``.

    For limits up to 1,000, Spark applies the limit in each task before the shuffle.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(F.col(rank_col) <= limit)


def row_number_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    row_number_col: str,
    group_size_col: str,
) -> DataFrame:
    """Add a 1-based row number and the group size for each key. Null keys form their own group.

    Rows are sorted and split into small slices, so a large group spans many tasks. Row numbers
    are computed per key and slice, then offset by the key's row count in earlier slices.
    """
    sorted_df = materialize(df).orderBy(key, *order_by)
    slice_id = F.shiftright(F.monotonically_increasing_id(), _SLICE_BITS)
    sliced = materialize(sorted_df.withColumn("_slice", slice_id))
    sliced = sliced.withColumn("_piece", F.struct(key, "_slice"))

    key_window = Window.partitionBy(f"_piece.{key}")
    offsets = materialize(
        sliced.groupBy("_piece")
        .count()
        .withColumn(
            "_before",
            F.sum("count").over(key_window.orderBy("_piece")) - F.col("count"),
        )
        .withColumn("_size", F.sum("count").over(key_window))
        .where("_size > count")
        .drop("count")
    )
    slice_window = Window.partitionBy(key, "_slice")
    return lookup_join(sliced, offsets, ["_piece"], "left").select(
        *df.columns,
        (
            F.row_number().over(slice_window.orderBy(*order_by))
            + F.zeroifnull("_before")
        ).alias(row_number_col),
        F.coalesce("_size", F.count("*").over(slice_window)).alias(group_size_col),
    )


def with_previous(
    df: DataFrame, key: str, order_by: str, span: Column, value: Column
) -> DataFrame:
    """Add ``previous``, the ``value`` of the preceding row with the same key, if there is one.

    ``value`` must be non-null. ``span`` splits each key's rows into consecutive buckets, such as
    days, that form separate window partitions. The first row of a bucket gets its previous value
    from a summary with one row per bucket.
    """
    bucketed = df.withColumns({"_span": span, "_value": value})
    boundary_values = (
        bucketed.groupBy(key, "_span")
        .agg(F.max_by("_value", order_by).alias("_last"))
        .withColumn(
            "_last", F.lag("_last").over(Window.partitionBy(key).orderBy("_span"))
        )
    )
    lag_in_bucket = F.lag("_value").over(
        Window.partitionBy(key, "_span").orderBy(order_by)
    )
    return (
        bucketed.withColumn("_inside", lag_in_bucket)
        .join(boundary_values, [key, "_span"])
        .select(*df.columns, F.coalesce("_inside", "_last").alias("previous"))
    )
