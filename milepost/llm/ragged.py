"""Ragged arrays: variable-length rows in one flat array, for vectorizing over many texts."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each row's start offset, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, dtype=np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


class Ragged:
    """A ragged array. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``; rows cover all values."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values, self.offsets = values, offsets

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def of_repeats(cls, counts: np.ndarray) -> "Ragged":
        """Build an array whose row ``i`` contains ``i`` repeated ``counts[i]`` times."""
        return cls.of_sizes(np.repeat(np.arange(len(counts)), counts), counts)

    @classmethod
    def of_binary(cls, column: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> "Ragged":
        """View the bytes of a string or binary column as ``dtype``. It must not contain nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes())

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.sizes())

    def sums(self) -> np.ndarray:
        totals = np.zeros(len(self), dtype=self.values.dtype)
        nonempty_rows = np.flatnonzero(self.sizes())
        totals[nonempty_rows] = np.add.reduceat(
            self.values, self.offsets[nonempty_rows]
        )
        return totals

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, rows: np.ndarray) -> "Ragged":
        return Ragged.of_binary(self.to_binary().take(rows), self.values.dtype)

    def spell(self, row_indices: "Ragged") -> "Ragged":
        """Replace each index in ``row_indices`` with the values of that row."""
        gathered = self.take(row_indices.values)
        return Ragged(gathered.values, gathered.offsets[row_indices.offsets])

    def framed(self, prefix: list[int], suffix: list[int]) -> "Ragged":
        """Prepend ``prefix`` and append ``suffix`` to each row."""
        indices = np.column_stack(
            [self.offsets[:-1]] * len(prefix) + [self.offsets[1:]] * len(suffix)
        )
        values = np.insert(
            self.values, indices.ravel(), np.tile(prefix + suffix, len(self))
        )
        return Ragged.of_sizes(values, self.sizes() + len(prefix) + len(suffix))

    def runs(self) -> tuple["Ragged", np.ndarray]:
        """Run-length encode each row, returning the run values and run lengths."""
        is_run_start = np.ones(len(self.values) + 1, dtype=bool)
        is_run_start[1:-1] = self.values[1:] != self.values[:-1]
        is_run_start[self.offsets] = True
        return self.where(is_run_start[:-1]), np.diff(np.flatnonzero(is_run_start))

    def counted(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts in that row."""
        sorted_rows = self.with_values(self.values.copy())
        for row in sorted_rows:
            row.sort()
        return sorted_rows.runs()

    def to_binary(self) -> pa.LargeBinaryArray:
        byte_offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def group_by(labels: np.ndarray) -> tuple[np.ndarray, Ragged]:
    """Return the distinct labels and the ascending indices of each. Labels must be non-negative."""
    # Downcast so that NumPy can use radix sort, which it applies to narrow integers.
    order = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    distinct, sizes = Ragged(labels[order], np.array([0, len(order)])).runs()
    return distinct.values, Ragged.of_sizes(order, sizes)
