"""Tokenize documents and split them into pieces that each fit in a training sequence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from milepost.llm.bpe import Vocabulary
from milepost.llm.ragged import Ragged
from milepost.llm.tables import doc_id
from milepost.llm.text import LARGE_BLOCK, split_batches


def split_block_into_pieces(
    docs: pa.RecordBatch,
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    id_dtype: str,
) -> pa.RecordBatch:
    """Per-block :func:`split_documents_into_pieces`, with ``ids`` of the given NumPy dtype."""
    token_ids = vocabulary.encode(docs["text"])
    token_ids = token_ids.with_values(
        token_ids.values.astype(id_dtype, copy=False)
    ).framed([], [end_id])
    pieces = Ragged.of_repeats(-(-token_ids.sizes() // capacity))
    start = pieces.positions() * capacity
    length = np.minimum(token_ids.sizes()[pieces.values] - start, capacity)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(pieces.values),
            "piece": pieces.positions().astype(np.int32),
            "start": start,
            "length": length,
            "ids": Ragged.of_sizes(token_ids.values, length).to_binary(),
        }
    )


def split_documents_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the token ids into pieces.

    Returns ``doc_id, piece, start, length, ids``. Only documents longer than ``capacity`` tokens
    are split, into full pieces followed by the remainder. ``start`` is the piece's token offset in
    the document, and ``ids`` holds little-endian unsigned 32-bit integers.

    A null or empty text yields one piece containing only ``end_id``. Every row is treated as a
    separate document, including duplicates and rows with a null id. Other columns are ignored.
    Empty input produces empty output.
    """

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, LARGE_BLOCK):
            yield split_block_into_pieces(block, vocabulary, capacity, end_id, "<u4")

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(doc_id(), "text").mapInArrow(split_partition, schema)
