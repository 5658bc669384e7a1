"""DataFrame helpers shared by the text operators."""

import gc
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost.llm.text import LARGE_BLOCK, split_batches


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def document_key() -> Column:
    """Return a key that distinguishes documents with duplicate or null ids. Sorts by id, nulls last."""
    is_id_null = F.col("doc_id").isNull().alias("unnamed")
    return F.struct(is_id_null, doc_id(), F.xxhash64(text_or_empty()).alias("content"))


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    compute: Callable[..., Sequence[pa.Array]],
    output_ddl: str,
    block_bytes: int = LARGE_BLOCK,
) -> DataFrame:
    """Add columns by applying ``compute`` to blocks of the string or binary ``input_cols``.

    ``output_ddl`` declares the new columns, e.g. ``"a string, b int"``. As with ``withColumn``, a
    new column replaces an existing column of the same name.
    """
    added_schema = StructType.fromDDL(output_ddl)
    fields = {field.name.lower(): field for field in [*df.schema, *added_schema]}
    source_cols = df.columns
    result_cols = [field.name for field in fields.values()]

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        renamed_batches = (batch.rename_columns(source_cols) for batch in batches)
        for block in split_batches(renamed_batches, block_bytes, input_cols):
            columns = dict(zip(source_cols, block.columns))
            columns.update(
                zip(
                    added_schema.names, compute(*[columns[name] for name in input_cols])
                )
            )
            yield pa.record_batch(
                [columns[name] for name in result_cols], names=result_cols
            )

    # Use positional names because Python UDFs cannot accept column names that contain a dot.
    positional_df = df.toDF(*[f"column{i}" for i in range(len(source_cols))])
    return positional_df.mapInArrow(add_columns, StructType(list(fields.values())))


def with_derived_columns(
    df: DataFrame,
    input_cols: Sequence[Column | str],
    derive: Callable[[DataFrame], DataFrame],
    output_cols: Sequence[str],
) -> DataFrame:
    """Apply ``derive`` to ``input_cols`` and add its ``output_cols``, replacing any that exist.

    The original columns are nested in a ``_row`` struct to avoid name collisions inside ``derive``.
    """
    derived_df = derive(df.select(*input_cols, F.struct("*").alias("_row")))
    passthrough_cols = [
        F.col("_row")[name].alias(name)
        for name in df.columns
        if name.lower() not in output_cols
    ]
    return derived_df.select(*passthrough_cols, *output_cols)


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger cleanup of finished stages' shuffle files to free disk space for the next step.

    Spark deletes them when their plans are garbage-collected, which can otherwise take 30 minutes.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
