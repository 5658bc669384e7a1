"""Bin-pack documents into training sequences and report the optimality gap.

Pieces are hash-partitioned, and each partition is packed with best-fit decreasing. A partition
whose sequence count meets its lower bound is optimal and final. Partially filled sequences from
the other partitions are reshuffled and repacked wherever that reduces the sequence count.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.best_fit import best_fit_decreasing, bin_count_lower_bound
from milepost.llm.limits import PIECES_PER_TASK
from milepost.workspace import IterationCheckpoint, materialize, scratch_scope


def _repack_partition(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition if that uses fewer sequences, and record its gap to the lower bound."""
    pieces = partition.sort_by("number")
    lengths = pieces["length"].to_numpy()
    packing = best_fit_decreasing(lengths, capacity)
    columns = dict(zip(pieces.column_names, pieces.columns))
    num_sequences = len(pieces["sequence_id"].unique())
    if len(packing.fill) < num_sequences:
        num_sequences = len(packing.fill)
        # Use the first piece's row id as the sequence id, which guarantees uniqueness.
        sequence_ids = np.empty(num_sequences, dtype=np.int64)
        is_first = packing.offset == 0
        sequence_ids[packing.bin[is_first]] = pieces["number"].to_numpy()[is_first]
        columns.update(
            sequence_id=sequence_ids[packing.bin],
            offset=packing.offset,
            fill=packing.fill[packing.bin],
        )
    columns["gap"] = np.full(
        len(lengths), num_sequences - bin_count_lower_bound(lengths, capacity)
    )
    return pa.table(columns)


def _shuffle_and_repack(
    pieces: DataFrame, num_pieces: int, capacity: int, seed: int
) -> DataFrame:
    """Hash-partition the pieces by sequence and repack each partition."""
    num_partitions = max(
        1, math.ceil(num_pieces / PIECES_PER_TASK.of(pieces.sparkSession))
    )
    partition_id = F.pmod(F.xxhash64("sequence_id", F.lit(seed)), F.lit(num_partitions))
    partitioned = pieces.withColumn("partition", partition_id)
    return partitioned.groupBy("partition").applyInArrow(
        lambda t: _repack_partition(t, capacity), partitioned.schema
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, max_repack_rounds: int = 3
) -> DataFrame:
    """Add ``sequence_id, offset, gap`` to rows that have a ``length`` from 1 to ``capacity``.

    The pieces of a sequence are contiguous from offset 0. ``gap`` is the sequence count minus the
    lower bound for the partition that last packed the piece; 0 proves that partition optimal.
    Repacking stops early when no gap remains or a round does not reduce the sequence count.

    Every row, including duplicates, is placed exactly once, and ties in length follow input order.
    Other columns pass through, nulls included, unless they share a name with one of the three new
    columns. They are shuffled in every round, so drop large ones first. Empty input produces empty
    output.
    """
    with scratch_scope(pieces.sparkSession) as keep:
        row_id = F.monotonically_increasing_id().alias("number")
        length = F.col("length").cast("long").alias("length")
        indexed = materialize(pieces.select(F.struct("*").alias("row"), length, row_id))
        zero = F.lit(0).cast("long")
        unpacked = indexed.withColumns(
            {
                "sequence_id": F.col("number"),
                "offset": zero,
                "fill": F.col("length"),
                "gap": zero,
            }
        )
        checkpoint = IterationCheckpoint()
        packed = checkpoint.replace(
            _shuffle_and_repack(unpacked, indexed.count(), capacity, seed=0)
        )

        is_movable = (F.col("gap") > 0) & (F.col("fill") < capacity)
        is_first, prev_num_sequences = F.col("offset") == 0, None
        for seed in range(1, max_repack_rounds + 1):
            num_sequences, num_movable = packed.agg(
                F.count_if(is_first), F.count_if(is_movable)
            ).first()
            if not num_movable or num_sequences == prev_num_sequences:
                break
            repacked = _shuffle_and_repack(
                packed.where(is_movable), num_movable, capacity, seed
            )
            packed, prev_num_sequences = (
                checkpoint.replace(packed.where(~is_movable).union(repacked)),
                num_sequences,
            )

        row = F.col("row")
        for name in ("sequence_id", "offset", "gap"):
            row = row.withField(name, F.col(name))
        return keep(packed.select(F.inline(F.array(row))))
