"""Convert fixed-length ``array<double>`` columns between Arrow batches and NumPy matrices."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow list column to a matrix with one row per list, mapping null to NaN."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row, mapping NaN to null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, nullable(matrix.ravel()))


def nullable(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow array, mapping NaN to null."""
    return pa.array(values, from_pandas=True)


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Lazily group a stream of batches by an integer column. Input must be sorted by ``key``."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            boundaries = np.flatnonzero(np.diff(batch[key].to_numpy())) + 1
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield batch.slice(start, end - start)

    return groupby(iter_slices(), lambda batch: batch[key][0].as_py())
