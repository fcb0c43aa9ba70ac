"""TF-IDF weighted word shingles, consistent weighted sampling and weighted Jaccard similarity."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from rainmorrow.llm.kernels import (
    lengths_to_offsets,
    group_values,
    mix64,
    concat_ranges,
    top_bits,
)
from rainmorrow.llm.words import split_words, window_hashes

SHINGLE_BITS = 60
TABLE_BITS = 12
SHINGLE_BATCH_SIZE = 1024


class Shingles(NamedTuple):
    """Shingle counts per text, in compressed sparse row (CSR) layout.

    ``keys`` holds the sorted distinct shingle hashes of all texts. For text ``t``, the slice
    ``bounds[t]:bounds[t + 1]`` selects its key indices in ``numbers`` and its term frequencies in
    ``counts``.
    """

    keys: np.ndarray
    bounds: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray

    def per_text(self) -> list[slice]:
        return [slice(start, end) for start, end in pairwise(self.bounds.tolist())]

    def weights(self, doc_frequencies: np.ndarray, documents: int) -> np.ndarray:
        """Weight each count by the square root of its smoothed inverse document frequency.

        Near-duplicates inflate the document frequency of their shared shingles. Without the square
        root, their similarity would drop as their number grows, splitting the largest clusters.
        """
        return self.counts * np.sqrt(
            1 + np.log((1 + documents) / (1 + doc_frequencies))
        )


def extract_shingles(texts: Sequence[bytes], width: int) -> Shingles:
    """Extract ASCII-lowercased shingles of ``width`` words. A shorter text yields one shingle."""
    words = split_words(texts, fold_case=True)
    offsets = lengths_to_offsets(np.maximum(words.counts(), width))
    tokens = np.zeros(offsets[-1], dtype=np.uint64)
    tokens[concat_ranges(offsets[:-1], words.counts())] = words.hashes()
    text_indices, _, hashes = window_hashes(tokens, offsets, width)
    distinct = group_values(top_bits(hashes, SHINGLE_BITS))
    packed_pairs, counts = np.unique(
        text_indices << 32 | distinct.numbers(), return_counts=True
    )
    offsets = np.searchsorted(packed_pairs, np.arange(len(texts) + 1) << 32)
    return Shingles(distinct.keys, offsets, packed_pairs & 0xFFFFFFFF, counts)


def weighted_jaccard(
    keys: np.ndarray,
    weights: np.ndarray,
    other_keys: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Return the weighted Jaccard similarity, sum(min) / sum(max). Keys must be sorted."""
    indices = np.searchsorted(keys[:-1], other_keys)
    intersection = np.minimum(weights[indices], other_weights)[
        keys[indices] == other_keys
    ].sum()
    return intersection / (weights.sum() + other_weights.sum() - intersection)


class ConsistentSampler:
    """Improved consistent weighted sampling (Ioffe, 2010).

    The collision probability of two weighted sets equals their weighted Jaccard similarity. Each
    key needs three random values per sample, which are read from three precomputed tables indexed
    by separate bit ranges of the key.
    """

    def __init__(self, num_samples: int, seed: int):
        rng = np.random.default_rng(seed)
        shape = (2**TABLE_BITS, num_samples)
        self.rates = rng.standard_gamma(2, shape, dtype=np.float32)
        self.log_scales = np.log(rng.standard_gamma(2, shape, dtype=np.float32))
        self.shifts = rng.random(shape, dtype=np.float32)

    def sample(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: a hash of each sample's index, key and quantized weight."""
        columns = np.arange(self.rates.shape[1])
        minima = np.full(len(columns), np.inf)
        signature = np.zeros(len(columns), dtype=np.uint64)
        log_weights = np.log(weights).astype(np.float32)[:, None]
        for start in range(0, len(keys), SHINGLE_BATCH_SIZE):
            batch = slice(start, start + SHINGLE_BATCH_SIZE)
            rates, log_scales, shifts = (
                table.take(
                    keys[batch] >> (TABLE_BITS * i) & (2**TABLE_BITS - 1), axis=0
                )
                for i, table in enumerate((self.rates, self.log_scales, self.shifts))
            )
            steps = np.floor(log_weights[batch] / rates + shifts)
            values = log_scales - rates * (steps - shifts + 1)
            best = values.argmin(axis=0)
            hashes = mix64(keys[batch][best]) + steps[best, columns].astype(
                np.int64
            ).view(np.uint64)
            signature = np.where(values[best, columns] < minima, hashes, signature)
            minima = np.minimum(values[best, columns], minima)
        return mix64(mix64(signature) + columns.view(np.uint64))
