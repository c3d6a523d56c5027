"""NumPy helpers for the list columns of the Arrow batches that tasks receive."""

import sys
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Rows are worked through in slices and their list elements in runs, so that temporary matrices stay small.
ROWS_PER_SLICE = 512
RUN_LENGTH = 1024


class Lists(NamedTuple):
    """The elements of ``n_rows`` lists laid end to end, each with the number of its row."""

    values: np.ndarray
    rows: np.ndarray
    n_rows: int


def slice_batches_by_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_SLICE):
            yield batch.slice(start, ROWS_PER_SLICE)


def unpack_lists(column: pa.ListArray) -> Lists:
    rows = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy())
    return Lists(column.flatten().to_numpy(), rows, len(column))


def to_matrix(column: pa.ListArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def reduce_rows(
    lists: Lists,
    vectors: Callable[[slice], np.ndarray],
    combine: np.ufunc,
    into: np.ndarray,
) -> None:
    """Combine one vector per list element into its row of ``into``. ``vectors`` gives them for a run."""
    for start in range(0, len(lists.rows), RUN_LENGTH):
        run = slice(start, start + RUN_LENGTH)
        rows, firsts = np.unique(lists.rows[run], return_index=True)
        into[rows] = combine(into[rows], combine.reduceat(vectors(run), firsts))


def sparse_matmul(columns: Lists, weights: np.ndarray, dense: np.ndarray) -> np.ndarray:
    """``X @ dense`` for the sparse matrix ``X`` that has ``weights`` in ``columns``."""
    product = np.zeros((columns.n_rows, dense.shape[1]))
    reduce_rows(
        columns,
        lambda run: dense[columns.values[run]] * weights[run, None],
        np.add,
        product,
    )
    return product


def sparse_transpose_matmul(
    columns: Lists, weights: np.ndarray, dense: np.ndarray, n_columns: int
) -> np.ndarray:
    """``X.T @ dense`` for the same kind of matrix."""
    sums = [
        np.bincount(columns.values, weights * factor[columns.rows], n_columns)
        for factor in dense.T
    ]
    return np.stack(sums, axis=1)


def fit_mixtures(
    columns: Lists,
    counts: np.ndarray,
    components: np.ndarray,
    background: np.ndarray,
    tolerance: float = 0.01,
) -> tuple[np.ndarray, np.ndarray]:
    """The shares of ``components`` that best explain each row's counts, given a fixed ``background``.

    Also returns the fitted probability of each count. A row is fitted until none of its shares moves by
    ``tolerance``, and a row without counts gets equal shares.
    """
    shares = np.full((columns.n_rows, components.shape[1]), 1 / components.shape[1])

    def probabilities(part: Lists) -> np.ndarray:
        fitted = background[part.values]
        for start in range(0, len(fitted), RUN_LENGTH):
            run = slice(start, start + RUN_LENGTH)
            fitted[run] += np.einsum(
                "ij,ij->i", shares[part.rows[run]], components[part.values[run]]
            )
        return fitted

    moving = np.ones(columns.n_rows, bool)
    while moving.any():
        chosen = moving[columns.rows]
        part = Lists(columns.values[chosen], columns.rows[chosen], columns.n_rows)
        expected = (
            shares
            * sparse_matmul(part, counts[chosen] / probabilities(part), components)
        )[moving] + 1e-3
        before, shares[moving] = shares[moving], expected / expected.sum(
            axis=1, keepdims=True
        )
        moving[moving] = np.abs(shares[moving] - before).max(axis=1) >= tolerance
    return shares, probabilities(columns)


def random_signs(keys: np.ndarray, width: int) -> np.ndarray:
    """For each 64-bit key a row of 1 and -1 that depends on the key alone."""
    # The increment and the first multiplier of SplitMix64.
    bits = (
        keys.view(np.uint64)[:, None] * width + np.arange(width, dtype=np.uint64)
    ) * 0x9E3779B97F4A7C15
    return np.where((bits ^ bits >> 30) * 0xBF58476D1CE4E5B9 >> 63, 1.0, -1.0)


class Block(NamedTuple):
    """Rows of sparse vectors. ``features`` point into ``words``, the different words of all rows, in order."""

    rows: pa.RecordBatch
    words: np.ndarray
    features: Lists

    @classmethod
    def of(cls, table: pa.Table) -> "Block":
        (rows,) = table.combine_chunks().to_batches()
        written = unpack_lists(rows["words"])
        words, features = np.unique(written.values, return_inverse=True)
        return cls(rows, words, written._replace(values=features))

    def entries(self, name: str) -> np.ndarray:
        return self.rows[name].flatten().to_numpy()

    def with_column(self, name: str, values: pa.Array) -> pa.Table:
        """A result for each row, beside its ``user_id`` and ``n_parts``."""
        return pa.table(
            self.rows.select(["user_id", "n_parts"]).append_column(name, values)
        )


def pack_messages(
    addresses: np.ndarray, words: np.ndarray, matrix: np.ndarray
) -> pa.Table:
    """One row per ``address``, with the ``words`` that go there and their rows of the matrix as ``values``."""
    order = np.argsort(addresses, kind="stable")
    distinct, starts = np.unique(addresses[order], return_index=True)
    parcels = np.split(order, starts)[1:]
    columns = [
        pa.chunked_array(
            [pa.array([array[parcel].tobytes()]) for parcel in parcels], pa.binary()
        )
        for array in (words, matrix)
    ]
    return pa.table(
        [distinct.astype(np.int32), *columns], ["address", "words", "values"]
    )


def unpack_and_sum_messages(
    parcels: pa.Table | pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The different words of the parcels in order, and for each the sum of its rows."""
    sent = [np.frombuffer(words.as_buffer(), np.int64) for words in parcels["words"]]
    words = np.unique(np.concatenate([np.empty(0, np.int64), *sent]))
    matrix = np.zeros((len(words), width))
    for some, values in zip(sent, parcels["values"]):
        matrix[np.searchsorted(words, some)] += np.frombuffer(
            values.as_buffer(), np.float64
        ).reshape(-1, width)
    return words, matrix


# These helpers travel with the tasks that use them, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
