"""Deduplication for skewed streams in which a few rows have many duplicates."""

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, when it is first seen.

    Spark's streaming deduplication shuffles every row, so all duplicates of a long-running road
    closure would go to one task. To limit skew, each task first deduplicates each Arrow batch.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            distinct_table = table.group_by(
                table.column_names, use_threads=False
            ).aggregate([])
            yield from distinct_table.to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()
