"""Write a corpus as packed token id matrices for training.

Each task tokenizes and packs its own documents, a few million tokens at a time, to avoid a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.best_fit import best_fit_decreasing
from milepost.llm.bpe import Vocabulary
from milepost.llm.limits import IDS_PER_PACKING
from milepost.llm.pieces import split_block_into_pieces
from milepost.llm.ragged import Ragged
from milepost.llm.tables import doc_id
from milepost.llm.text import LARGE_BLOCK, split_batches

_SEQUENCE_SCHEMA = (
    "row int, n_tokens int, id_type string, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_starts array<long>"
)


@dataclass(frozen=True)
class SequenceLayout:
    """Sequence ``length``, end-of-document token ``end_id`` and padding token ``pad_id``."""

    length: int = 2048
    end_id: int = 0
    pad_id: int = 0

    def id_type(self, vocabulary: Vocabulary) -> str:
        """Return the NumPy dtype: uint16 if it fits every token id and position, else uint32."""
        max_value = max(vocabulary.size - 1, self.length - 1, self.end_id, self.pad_id)
        return "<u2" if max_value < 2**16 else "<u4"


def _carryover_mask(lengths: np.ndarray, capacity: int, max_tokens: int) -> np.ndarray:
    """Mark the pieces in the least-filled incomplete sequences, up to ``max_tokens`` in total."""
    packing = best_fit_decreasing(lengths, capacity)
    bins_by_fill = np.argsort(packing.fill, kind="stable")
    fill = packing.fill[bins_by_fill]
    return np.isin(
        packing.bin, bins_by_fill[(fill < capacity) & (np.cumsum(fill) <= max_tokens)]
    )


def _iter_packing_buffers(
    pieces: Iterator[pa.RecordBatch], buffer_size: int, capacity: int
) -> Iterator[pa.Table]:
    """Buffer pieces and flush at ``buffer_size`` tokens, carrying over underfilled sequences."""
    pending, num_tokens = [], 0
    for batch in pieces:
        pending.append(batch)
        num_tokens += batch["length"].to_numpy().sum()
        if num_tokens >= buffer_size:
            buffer = pa.Table.from_batches(pending)
            lengths = buffer["length"].to_numpy()
            is_carryover = _carryover_mask(lengths, capacity, buffer_size // 2)
            yield buffer.filter(~is_carryover)
            pending = buffer.filter(is_carryover).to_batches()
            num_tokens = lengths[is_carryover].sum()
    if num_tokens:
        yield pa.Table.from_batches(pending)


def _build_sequence_batch(
    pieces: pa.Table, first_row: int, layout: SequenceLayout, id_type: str
) -> pa.RecordBatch:
    packing = best_fit_decreasing(pieces["length"].to_numpy(), layout.length)
    order = np.lexsort((packing.offset, packing.bin))
    pieces = pieces.take(order)
    num_rows = len(packing.fill)
    token_ids = Ragged.of_binary(pieces["ids"], id_type)
    token_mask = np.arange(layout.length) < packing.fill[:, None]

    def to_padded_rows(values: np.ndarray, pad_value: int) -> pa.Array:
        matrix = np.full(token_mask.shape, pad_value, dtype=id_type)
        matrix[token_mask] = values
        return Ragged(
            matrix.ravel(), np.arange(num_rows + 1) * layout.length
        ).to_binary()

    def group_by_row(values: pa.ChunkedArray) -> pa.Array:
        return pa.ListArray.from_arrays(
            ends_by_row.offsets.astype(np.int32), values.combine_chunks()
        )

    piece_ends = (packing.offset[order] + token_ids.sizes()).astype(np.int32)
    ends_by_row = Ragged.of_sizes(piece_ends, np.bincount(packing.bin))
    return pa.record_batch(
        {
            "row": np.arange(first_row, first_row + num_rows, dtype=np.int32),
            "n_tokens": packing.fill.astype(np.int32),
            "id_type": pa.repeat(id_type, num_rows),
            "input_ids": to_padded_rows(token_ids.values, layout.pad_id),
            "position_ids": to_padded_rows(token_ids.positions(), 0),
            "cu_seqlens": ends_by_row.framed([0], []).to_lists(),
            "doc_ids": group_by_row(pieces["doc_id"]),
            "doc_starts": group_by_row(pieces["start"]),
        }
    )


def build_packed_sequences(
    docs: DataFrame, vocabulary: Vocabulary, layout: SequenceLayout = SequenceLayout()
) -> DataFrame:
    """Return one row per training sequence. Each ``shard``, ordered by ``row``, forms one matrix.

    ``input_ids`` and ``position_ids`` hold ``layout.length`` values of NumPy dtype ``id_type``,
    padded after the first ``n_tokens``. Positions restart at 0 for each segment. ``cu_seqlens``
    holds cumulative segment lengths starting at 0, as variable-length attention expects.
    ``doc_ids`` and ``doc_starts`` identify each segment's source. No tokens are dropped: only
    documents longer than a sequence are split, and the pieces are packed by best-fit decreasing.

    Each partition of ``docs`` becomes a shard, so repartition input that is sorted by length. A
    null or empty text yields a segment with only the end token. Duplicate rows are all packed, null
    document ids stay null, and pieces of equal length are packed in input order. Other columns are
    ignored, and empty input produces empty output.
    """
    buffer_size = IDS_PER_PACKING.of(docs.sparkSession)
    id_type = layout.id_type(vocabulary)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            split_block_into_pieces(
                block, vocabulary, layout.length, layout.end_id, id_type
            )
            for block in split_batches(batches, LARGE_BLOCK)
        )
        row_offset = 0
        for buffer in _iter_packing_buffers(pieces, buffer_size, layout.length):
            sequences = _build_sequence_batch(buffer, row_offset, layout, id_type)
            row_offset += sequences.num_rows
            yield sequences

    sequences = docs.select(doc_id(), "text").mapInArrow(
        pack_partition, _SEQUENCE_SCHEMA
    )
    return sequences.select(F.spark_partition_id().alias("shard"), "*")


def write_token_matrices(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    layout: SequenceLayout = SequenceLayout(),
) -> None:
    """Write :func:`build_packed_sequences` output to a new directory, one Parquet file per shard."""
    build_packed_sequences(docs, vocabulary, layout).write.parquet(
        path, compression="zstd"
    )


def as_matrix(shard: pa.Table, column: str = "input_ids") -> np.ndarray:
    """Decode one shard file's token ids or position ids into a matrix with one row per sequence."""
    decoded = Ragged.of_binary(shard[column], shard["id_type"][0].as_py())
    return decoded.values.reshape(shard.num_rows, -1)
