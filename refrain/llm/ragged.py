"""Ragged arrays backed by flat NumPy arrays, with conversions to and from Arrow."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

MIB = 2**20

# Bytes added to each row's size, so that a slice's byte limit also bounds its row count.
ROW_OVERHEAD = 256


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> "Ragged":
        """Return a zero-copy view of a string or binary column as ``dtype`` values."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.ListArray) -> "Ragged":
        return cls.of_lengths(
            column.flatten().to_numpy(), column.value_lengths().to_numpy()
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def row_numbers(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> "Ragged":
        lengths = self.lengths[indices]
        return Ragged.of_lengths(
            self.values[ranges(self.offsets[indices], lengths)], lengths
        )

    def joined(self, row_offsets: np.ndarray) -> "Ragged":
        """Concatenate each group of consecutive rows delimited by ``row_offsets``."""
        return Ragged(self.values, self.offsets[row_offsets])

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, dtype: DTypeLike = np.int64) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        non_empty = self.lengths > 0
        totals = np.zeros(len(non_empty), dtype)
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def to_binary(self) -> pa.BinaryArray:
        buffers = [
            self.offsets.astype(np.int64) * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        array = pa.Array.from_buffers(
            pa.large_binary(),
            len(self.offsets) - 1,
            [None, *map(pa.py_buffer, buffers)],
        )
        return array.cast(pa.binary())

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def distinct(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode a column, returning its distinct values and each row's index into them."""
    encoded = column.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into evenly sized slices that hold at most ``max_bytes`` of ``column``, plus one row."""
    for batch in filter(len, batches):
        offsets = lengths_to_offsets(_byte_sizes(batch[column]) + ROW_OVERHEAD)
        n_slices = -(-offsets[-1] // max_bytes)
        for start, end in pairwise(run_offsets(offsets[:-1] * n_slices // offsets[-1])):
            yield batch.slice(start, end - start)


def _byte_sizes(column: pa.Array) -> np.ndarray:
    """Return the size in bytes of each string, binary value or numeric list."""
    is_list = pa.types.is_list(column.type)
    lengths = (
        column.value_lengths() if is_list else pc.binary_length(column)
    ).fill_null(0)
    return lengths.to_numpy().astype(np.int64) * (
        column.type.value_type.byte_width if is_list else 1
    )
