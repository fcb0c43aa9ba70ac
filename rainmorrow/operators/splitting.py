"""Stratified random train/validation/test split with exact per-class sizes.

Each row gets a pseudorandom 64-bit hash of its key. Within a class, the lowest hashes go to
``test`` and the next lowest to ``val``. The split boundaries are found by iteratively refining a
histogram of hash prefixes, which avoids sorting or shuffling the rows.
"""

import math
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, when

from rainmorrow.functions.values import random_bits

SPLITS = TRAIN, VAL, TEST = "train", "val", "test"
HELD_OUT_SHARE = Fraction(1, 5)

# Number of low-order hash bits ignored in each histogram pass.
_IGNORED_BITS = (56, 42, 28, 14, 0)

_Histogram = dict[Hashable, list[tuple[int, int]]]


class SplitSizes(NamedTuple):
    train: int
    val: int
    test: int


def allocate_class_quotas(
    class_sizes: Mapping[Hashable, int], fraction: Fraction
) -> dict[Hashable, int]:
    """Allocate ``fraction`` of all rows (rounded up) to classes by the largest remainder method.

    Ties between equal remainders go to the smaller label.
    """
    total = sum(class_sizes.values())
    sample_size = math.ceil(total * fraction)
    exact_quotas = {
        label: Fraction(size * sample_size, total or 1)
        for label, size in class_sizes.items()
    }
    quotas = {label: math.floor(quota) for label, quota in exact_quotas.items()}
    by_remainder = sorted(
        exact_quotas, key=lambda label: (quotas[label] - exact_quotas[label], label)
    )
    for label in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def compute_split_sizes(
    class_sizes: Mapping[Hashable, int], fraction: Fraction = HELD_OUT_SHARE
) -> dict[Hashable, SplitSizes]:
    """Return per-class sizes: ``fraction`` for test, then ``fraction`` of the rest for validation."""
    test = allocate_class_quotas(class_sizes, fraction)
    remaining = {label: size - test[label] for label, size in class_sizes.items()}
    val = allocate_class_quotas(remaining, fraction)
    return {
        label: SplitSizes(remaining[label] - val[label], val[label], test[label])
        for label in remaining
    }


def with_stratified_split(
    df: DataFrame,
    label_col: str,
    key_col: str,
    seed: int,
    fraction: Fraction = HELD_OUT_SHARE,
) -> DataFrame:
    """Add a ``split`` column with the sizes given by ``compute_split_sizes``.

    The assignment is independent of row order and partitioning. ``key_col`` must be a unique
    ``bigint``, and ``label_col`` must be low-cardinality and non-null.
    """
    row_hash = random_bits(seed, "split", key_col)
    boundaries = _find_split_boundaries(
        df.select(col(label_col).alias("label"), row_hash.alias("draw")), fraction
    )
    split = lit(TRAIN)
    for boundary in sorted(boundaries, key=lambda boundary: boundary.split == TEST):
        in_split = (col(label_col) == boundary.label) & (row_hash <= boundary.high)
        split = when(in_split, boundary.split).otherwise(split)
    return df.withColumn("split", split)


@dataclass(frozen=True)
class _Limit:
    """Split boundary for one class, after ``rank`` of the ``among`` hashes in ``[low, high]``."""

    label: Hashable
    split: str
    rank: int
    among: int
    low: int = -(2**63)
    high: int = 2**63 - 1

    def is_settled(self) -> bool:
        return self.rank == self.among

    def candidates(self) -> Column:
        return (col("label") == self.label) & col("draw").between(self.low, self.high)

    def narrowed(self, histogram: _Histogram, ignored_bits: int) -> "_Limit":
        if self.is_settled():
            return self
        rank = self.rank
        for bucket, count in histogram[self.label]:
            low = bucket << ignored_bits
            if self.low <= low <= self.high:
                if rank <= count:
                    high = low + 2**ignored_bits - 1
                    return _Limit(self.label, self.split, rank, count, low, high)
                rank -= count
        raise RuntimeError("the rows changed while they were being split")


def _find_split_boundaries(
    hashes_df: DataFrame, fraction: Fraction
) -> Sequence[_Limit]:
    initial_shift, *refinement_shifts = _IGNORED_BITS
    histogram = _histogram(hashes_df, initial_shift)
    class_sizes = {
        label: sum(count for _, count in bins) for label, bins in histogram.items()
    }
    boundaries = [
        _Limit(label, split, rank, class_sizes[label]).narrowed(
            histogram, initial_shift
        )
        for label, sizes in compute_split_sizes(class_sizes, fraction).items()
        for split, rank in ((TEST, sizes.test), (VAL, sizes.test + sizes.val))
        if rank > 0
    ]
    for ignored_bits in refinement_shifts:
        candidate_filters = [
            boundary.candidates()
            for boundary in boundaries
            if not boundary.is_settled()
        ]
        if candidate_filters:
            histogram = _histogram(
                hashes_df.filter(reduce(or_, candidate_filters)), ignored_bits
            )
            boundaries = [
                boundary.narrowed(histogram, ignored_bits) for boundary in boundaries
            ]
    if not all(boundary.is_settled() for boundary in boundaries):
        raise ValueError("exact split sizes need a key that is unique")
    return boundaries


def _histogram(hashes_df: DataFrame, ignored_bits: int) -> _Histogram:
    """Count rows by class and hash prefix, with at most 16,384 buckets per unresolved boundary."""
    counts = (
        hashes_df.groupBy("label", shiftright("draw", ignored_bits)).count().collect()
    )
    histogram: _Histogram = {}
    for label, bucket, count in sorted(counts):
        histogram.setdefault(label, []).append((bucket, count))
    return histogram
