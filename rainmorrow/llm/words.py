"""Vectorized tokenization and hashing of text batches, without allocating an object per word."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rainmorrow.llm.kernels import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
)

WHITE_SPACE = b" \t\n\v\f\r"

_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64)


class Words(NamedTuple):
    """Tokenized texts, stored as offsets into a shared byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``text_starts[t]`` and
    spans the word indices ``bounds[t]:bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        sums = mix64(uint64_view[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)])
        long_idx = np.flatnonzero(lengths > 8)
        num_extra = (lengths[long_idx] - 1) // 8
        word_idx = long_idx[parent_indices(num_extra)]
        offset = 8 * concat_ranges(np.ones_like(num_extra), num_extra)
        chunks = uint64_view[self.starts[word_idx] + offset]
        chunks &= _LOW_BYTES[np.minimum(lengths[word_idx] - offset, 8)]
        chunks = mix64(mix64(chunks) + offset.view(np.uint64))
        sums[long_idx] += np.add.reduceat(chunks, lengths_to_offsets(num_extra)[:-1])
        return mix64(sums + lengths.view(np.uint64))

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return the words as an Arrow binary array."""
        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return gaps_and_words.take(np.arange(1, len(gaps_and_words), 2))

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return the words joined and surrounded by single spaces, and the spaces' offsets."""
        space_offsets = lengths_to_offsets(self.ends - self.starts + 1)
        boundaries = np.column_stack([self.starts, self.ends + 1]).ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=len(self.data))
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)
        keep_mask[0] = True
        normalized = np.frombuffer(self.data, np.uint8)[keep_mask]
        normalized[space_offsets] = ord(" ")
        return normalized.tobytes(), space_offsets


def split_words(
    texts: Sequence[bytes], separators: bytes = WHITE_SPACE, fold_case: bool = False
) -> Words:
    """Split on ``separators``, which must include a space. ``fold_case`` lowercases ASCII only."""
    data = b" ".join([b"", *texts, b" " * 8])
    if fold_case:
        data = data.lower()
    translation_table = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(data.translate(translation_table), dtype=bool)
    starts, ends = (
        (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, text_starts), text_starts)


def window_hashes(
    tokens: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start index and hash of each ``width``-token window within a text."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    starts = concat_ranges(bounds[:-1], counts)
    rolling_hashes = np.zeros(max(len(tokens) - width + 1, 0), dtype=np.uint64)
    for offset in range(width):
        rolling_hashes *= GOLDEN_RATIO
        rolling_hashes += tokens[offset : offset + len(rolling_hashes)]
    return parent_indices(counts), starts, mix64(rolling_hashes[starts])
