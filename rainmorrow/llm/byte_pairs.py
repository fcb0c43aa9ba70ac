"""Byte-level byte-pair encoding (BPE) and decoding with tiktoken-compatible token ids.

A regex pre-tokenizes each text into pieces. A batch's distinct pieces are bucketed by length into
padded matrices, one piece per row. Each iteration merges the leftmost lowest-ranked pair in every
row, compacts the row, and removes finished rows. Pairs are looked up in an array-backed hash table.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from rainmorrow.llm.kernels import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    concat_ranges,
    top_bits,
)
from rainmorrow.llm.texts import as_strings, broadcast, map_texts

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16, the version tiktoken uses. Treated as unassigned.
NEWER_CHARACTERS = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd"
    "\ua7e2\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1"
    "\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    "\U00016ebb-\U00016ed3\U00016ff2-\U00016ff3\U00016ff4-\U00016ff6\U000187f8-\U000187ff"
    "\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191"
    "\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24"
    "\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de"
    "\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)
UNASSIGNED_CHARACTER = "\uffff"

# Merging a matrix row of n bytes is O(n^2), so pieces longer than these widths use a heap.
MATRIX_WIDTHS = (4, 6, 8, 12, 16, 24, 32, 64, 128, 256, 512, 1024)
TEXT_BATCH_BYTES = 2 * 2**20
NO_RANK = np.iinfo(np.int32).max
EMPTY_SLOT = -1


class PairTable:
    """Open-addressing hash table that maps a pair of token ids to the merged token id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        pairs, merged = np.array(merges, dtype=np.int64).reshape(-1, 2).T.copy()
        self.bits = len(pairs).bit_length() + 2
        self.pairs = np.full(2**self.bits, EMPTY_SLOT, dtype=np.int64)
        self.merged = np.full(2**self.bits, NO_RANK, dtype=np.int32)
        slots = self._home_slots(pairs)
        while len(pairs):
            is_empty = self.pairs[slots] == EMPTY_SLOT
            self.pairs[slots[is_empty]] = pairs[is_empty]
            is_inserted = self.pairs[slots] == pairs
            self.merged[slots[is_inserted]] = merged[is_inserted]
            pairs = pairs[~is_inserted]
            merged = merged[~is_inserted]
            slots = (slots[~is_inserted] + 1) % len(self.pairs)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merged token id (also its rank), or ``NO_RANK`` if it has none."""
        pairs = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home_slots(pairs)
        slot_keys = self.pairs[slots]
        probing = np.flatnonzero((slot_keys != pairs) & (slot_keys != EMPTY_SLOT))
        while len(probing):
            slots[probing] = (slots[probing] + 1) % len(self.pairs)
            slot_keys = self.pairs[slots[probing]]
            probing = probing[(slot_keys != pairs[probing]) & (slot_keys != EMPTY_SLOT)]
        return self.merged[slots].reshape(left.shape)

    def _home_slots(self, pairs: np.ndarray) -> np.ndarray:
        return top_bits(pairs.view(np.uint64) * GOLDEN_RATIO, self.bits)


class Tokenizer:
    """BPE tokenizer defined by a ranked vocabulary and a split pattern. Ranks are token ids."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], dtype=np.int32
        )
        self.pairs = PairTable(ranks)
        self.pattern = regex.compile(pattern)

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token ids."""
        pieces, offsets = [], [0]
        newer_char_flags = pc.match_substring_regex(
            as_strings(texts), NEWER_CHARACTERS
        ).to_pylist()
        for text, has_newer_chars in zip(texts, newer_char_flags, strict=True):
            pieces += self._split(text.decode(errors="replace"), has_newer_chars)
            offsets.append(len(pieces))
        dict_array = pa.array(pieces, pa.large_string()).dictionary_encode()
        ids = self._encode_pieces(dict_array.dictionary.cast(pa.large_binary())).take(
            dict_array.indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes, or null if it contains a null or unknown id."""
        in_range = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, len(self.tokens))
        )
        tokens = self.tokens.cast(pa.binary()).take(
            pc.if_else(in_range, ids.values, None)
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens), b"")
        return pc.if_else(ids.is_valid(), joined, None)

    def _split(self, text: str, has_newer_chars: bool) -> list[str]:
        if not has_newer_chars:
            return self.pattern.findall(text, concurrent=False)
        masked = regex.sub(NEWER_CHARACTERS, UNASSIGNED_CHARACTER, text)
        return [
            text[match.start() : match.end()] for match in self.pattern.finditer(masked)
        ]

    def _encode_pieces(self, pieces: pa.LargeBinaryArray) -> pa.ListArray:
        """Encode each piece, overwriting the start of its per-byte ids with the merged ids."""
        lengths = pc.binary_length(pieces).to_numpy()
        starts = lengths_to_offsets(lengths)[:-1]
        ids = self.byte_ids[
            np.frombuffer(pieces.buffers()[2] or b"", np.uint8, lengths.sum())
        ]
        counts = np.minimum(lengths, 1)

        # A piece in the vocabulary becomes a single token, even if no merge sequence produces it.
        vocab_ids = pc.index_in(pieces, self.tokens).fill_null(EMPTY_SLOT).to_numpy()
        is_token = (vocab_ids != EMPTY_SLOT) & (lengths > 0)
        ids[starts[is_token]] = vocab_ids[is_token]

        pending = np.flatnonzero(~is_token & (lengths > 1))
        buckets = np.searchsorted(MATRIX_WIDTHS, lengths[pending])
        for bucket, width in enumerate(MATRIX_WIDTHS):
            piece_indices = pending[buckets == bucket]
            matrix = np.full((len(piece_indices), width + 1), NO_RANK, dtype=np.int32)
            token_mask = np.arange(width + 1) < lengths[piece_indices, None]
            matrix[token_mask] = ids[
                concat_ranges(starts[piece_indices], lengths[piece_indices])
            ]
            for rows, merged in self._merge_rows(matrix):
                finished = piece_indices[rows]
                token_mask = merged != NO_RANK
                counts[finished] = token_mask.sum(axis=1)
                ids[concat_ranges(starts[finished], counts[finished])] = merged[
                    token_mask
                ]

        if len(oversized := pending[buckets == len(MATRIX_WIDTHS)]):
            ranks = {token: rank for rank, token in enumerate(self.tokens.to_pylist())}
            for piece_idx in oversized:
                merged = _merge_with_heap(pieces[piece_idx].as_py(), ranks)
                counts[piece_idx] = len(merged)
                ids[starts[piece_idx] : starts[piece_idx] + len(merged)] = merged
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts), ids[concat_ranges(starts, counts)]
        )

    def _merge_rows(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and final ids as rows finish merging. Each row must end in padding."""
        row_indices = np.arange(len(ids))
        ranks = self.pairs.ranks(ids[:, :-1], ids[:, 1:])
        while len(ids):
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(ids)), merge_pos]
            if not (can_merge := merged != NO_RANK).all():
                yield row_indices[~can_merge], ids[~can_merge]
                row_indices = row_indices[can_merge]
                ids = ids[can_merge]
                ranks = ranks[can_merge]
                merge_pos = merge_pos[can_merge]
                merged = merged[can_merge]
            rows = np.arange(len(ids))
            prefix_mask = np.arange(ranks.shape[1]) < merge_pos[:, None]
            ids = np.where(prefix_mask, ids[:, :-1], ids[:, 1:])
            ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
            ids[rows, merge_pos] = merged
            for pos in (np.maximum(merge_pos - 1, 0), merge_pos):
                ranks[rows, pos] = self.pairs.ranks(ids[rows, pos], ids[rows, pos + 1])


def _merge_with_heap(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to one long piece using a min-heap. Tokens are indexed by start offset."""
    size = len(piece)
    token_ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap: list[tuple[int, int, int]] = []

    def push_candidate(start: int) -> None:
        if start >= 0 and token_ends[start] < size:
            end = token_ends[token_ends[start]]
            if piece[start:end] in ranks:
                heapq.heappush(heap, (ranks[piece[start:end]], start, end))

    for start in range(size):
        push_candidate(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = token_ends[start]
        if start < middle < end and token_ends[middle] == end:
            token_ends[start], token_ends[middle], prev_starts[end] = (
                end,
                EMPTY_SLOT,
                start,
            )
            push_candidate(prev_starts[start])
            push_candidate(start)
    return [
        ranks[piece[start:end]]
        for start, end in enumerate(token_ends)
        if end != EMPTY_SLOT
    ]


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    keep: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row, returning the ``keep`` columns, ``token_ids`` and ``n_tokens``.

    No special tokens are emitted. ``round_trip`` adds ``decoded``, the ids decoded back to bytes,
    in the same pass. Null and empty texts produce no tokens, and invalid UTF-8 is read as U+FFFD.
    Rows are processed independently, so duplicate rows and null ids are allowed. Output columns
    replace existing columns of the same name.
    """
    tokenizer_bc = broadcast(docs.sparkSession, tokenizer)

    def encode_batch(texts: list[bytes]) -> list[pa.Array]:
        ids = tokenizer_bc.value.encode(texts)
        return [
            ids,
            ids.value_lengths(),
            *([tokenizer_bc.value.decode(ids)] if round_trip else []),
        ]

    schema = "token_ids array<int>, n_tokens bigint" + (
        ", decoded binary" if round_trip else ""
    )
    return map_texts(docs, encode_batch, schema, keep, TEXT_BATCH_BYTES)


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace ``decoded``: ``token_ids`` as bytes, or null if any id is null or unknown."""
    tokenizer_bc = broadcast(df.sparkSession, tokenizer)

    @arrow_udf("binary")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return tokenizer_bc.value.decode(ids)

    return df.withColumn("decoded", decode_batch("token_ids"))
