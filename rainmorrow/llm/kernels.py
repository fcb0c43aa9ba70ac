"""NumPy helpers for hashing, grouping and ragged arrays."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# SplitMix64 multipliers and increment.
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mix function to 64-bit integers, returning unsigned hashes."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def top_bits(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Return the most significant bits of unsigned hashes as non-negative signed integers."""
    return (hashes >> (64 - num_bits)).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets in a flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flattened array with the given row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``. An oversized row gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


class Groups(NamedTuple):
    """An array grouped by value. After sorting by ``order``, key ``i`` starts at ``starts[i]``."""

    keys: np.ndarray
    order: np.ndarray
    starts: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.order))

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-element values into one value per key."""
        return ufunc.reduceat(values[self.order], self.starts)

    def numbers(self) -> np.ndarray:
        """Return the inverse indices: the position in ``keys`` of each element's key."""
        inverse = np.empty_like(self.order)
        inverse[self.order] = parent_indices(self.sizes())
        return inverse


def group_values(values: np.ndarray) -> Groups:
    order = np.argsort(values)
    sorted_values = values[order]
    starts = run_starts(sorted_values)
    return Groups(sorted_values[starts], order, starts)
