"""Remove passages duplicated from earlier documents, using Aho-Corasick automata.

1. Generate candidates. A short fingerprint of each word window identifies its likely first
   occurrence. Consecutive windows that are also consecutive at the source form a passage.
2. Verify. Each distinct passage is compared with its source text by SHA-256 digest. On a
   fingerprint collision, the earliest document with that candidate counts as its first document.
3. Match. Automata are sharded like the documents: each block compiles the confirmed passages that
   can occur in it, then scans the full text of its documents to find every occurrence.

The cost is linear in corpus size, regardless of how many passages repeat or how often.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright, struct

from rainmorrow.llm.blocks import Blocks
from rainmorrow.llm.exchange import unpack
from rainmorrow.llm.kernels import (
    lengths_to_offsets,
    group_values,
    slices_by_size,
    top_bits,
)
from rainmorrow.llm.texts import (
    Output,
    arrow_schema,
    as_bytes,
    as_strings,
    rows_to_table,
)
from rainmorrow.llm.words import Words, split_words, window_hashes

# Shorter fingerprints reduce shuffle size but produce more false-positive candidates.
FINGERPRINT_BITS = 48
# Every copy of a passage is split at the same offsets, which bounds the matches ending at one word.
WINDOWS_PER_PASSAGE = 128
AUTOMATON_BYTES = 2**20
MATCHES_AT_ONCE = 2**18
# A start stores the word offset in this many low bits and the document part in the high bits.
START_BITS = 32

PASSAGE_KEY = ["source_id", "source_start", "n_words", "digest"]
PASSAGE_SCHEMA = "source_id bigint, source_start bigint, n_words bigint, digest binary"
CANDIDATE_SCHEMA = f"{PASSAGE_SCHEMA}, doc_id bigint, start bigint"
CONFIRMED_SCHEMA = f"{PASSAGE_SCHEMA}, first_id bigint"
COLUMNS = """
    text string, n_words bigint, n_removed bigint,
    removed_spans array<struct<first_word: bigint, n_words: bigint>>
"""


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Returns one row per input row: the ``keep`` columns, the remaining ``text``, ``n_words`` before
    removal, ``n_removed`` and ``removed_spans``. Words are split on ASCII whitespace and compared
    exactly. Windows are matched on the original input, and remaining text keeps its line breaks.

    Null text stays null and has zero words. Rows with the same id are not deduplicated against each
    other. Rows with a null id are excluded from matching. Output columns replace existing columns
    of the same name.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    output = Output.of(docs, keep, COLUMNS)
    blocks = Blocks.of(docs, output.carried())

    def deduplicate_block(rows: pa.Table, passages: pa.Table) -> pa.Table:
        block = _Block(rows, window)
        removal_mask = block.repeated_words(passages)
        return output.table(
            rows, _remove_words(block.words, removal_mask, rows["text"].is_null())
        )

    return output.flatten(
        blocks.apply(
            deduplicate_block, output.schema, _confirmed_passages(blocks, window)
        )
    )


def _confirmed_passages(blocks: Blocks, window: int) -> DataFrame:
    """Return one occurrence of each passage per block, with the id of its first document."""
    candidate_schema = arrow_schema(CANDIDATE_SCHEMA)
    confirmed_schema = arrow_schema(CONFIRMED_SCHEMA)

    def generate_candidates(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return rows_to_table(
            _Block(rows, window).proposals(*unpack(responses, 4)[1:]), candidate_schema
        )

    def verify_candidates(rows: pa.Table, passages: pa.Table) -> pa.Table:
        return rows_to_table(
            _Block(rows, window).confirmations(passages), confirmed_schema
        )

    def route_to_block(doc_id_col: str, start_col: str) -> Column:
        return blocks.target_of(doc_id_col, shiftright(start_col, START_BITS))

    earlier_occurrences = blocks.consult(
        lambda rows: _Block(rows, window).first_places(),
        _find_earliest_occurrences,
        FINGERPRINT_BITS,
    )
    # Each block emits a candidate once, which limits skew to one row per block for any key.
    candidates = blocks.apply(
        generate_candidates, CANDIDATE_SCHEMA, earlier_occurrences
    ).repartition(*PASSAGE_KEY)
    distinct = candidates.groupBy(*PASSAGE_KEY).agg(
        F.min(struct("doc_id", "start")).alias("first")
    )
    routed = distinct.select(
        *PASSAGE_KEY, "first.*", route_to_block("source_id", "source_start")
    )
    confirmed = blocks.apply(verify_candidates, CONFIRMED_SCHEMA, routed)
    return candidates.join(confirmed, PASSAGE_KEY, "left").select(
        "doc_id", "start", "n_words", "first_id", route_to_block("doc_id", "start")
    )


def _find_earliest_occurrences(
    keys: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> list[np.ndarray]:
    """Flag fingerprints seen earlier in another block, and return their first id and start."""
    fingerprints = group_values(keys)
    group_ids = fingerprints.numbers()
    first_ids = fingerprints.reduce(np.minimum, doc_ids)[group_ids]
    starts = np.where(doc_ids == first_ids, starts, np.iinfo(np.int64).max)
    first_starts = fingerprints.reduce(np.minimum, starts)[group_ids]
    return [starts != first_starts, first_ids, first_starts]


class _Block:
    """A tokenized block. A *position* is a word offset in the block, a *start* in a document."""

    def __init__(self, rows: pa.Table, window: int):
        self.words = split_words(as_bytes(rows["text"]))
        self.window = window
        self.ids = rows["doc_id"].drop_null().to_numpy()
        self.parts = rows["part"].to_numpy()

    def first_places(self) -> list[np.ndarray]:
        """Return each distinct fingerprint with the id and start of its first local window."""
        rows, positions, keys = self._windows()
        fingerprints = group_values(keys)
        first = np.minimum.reduceat(fingerprints.order, fingerprints.starts)
        return [
            fingerprints.keys,
            *self._documents_and_starts(rows[first], positions[first]),
        ]

    def proposals(
        self,
        remote_indices: np.ndarray,
        earlier_ids: np.ndarray,
        earlier_starts: np.ndarray,
    ) -> list[tuple]:
        """Return ``CANDIDATE_SCHEMA`` rows, given the fingerprints first seen in other blocks."""
        rows, positions, keys = self._windows()
        fingerprints = group_values(keys)
        first = np.minimum.reduceat(fingerprints.order, fingerprints.starts)
        sources = np.stack(self._documents_and_starts(rows[first], positions[first]))
        sources[:, remote_indices] = earlier_ids, earlier_starts
        group_ids = fingerprints.numbers()
        is_remote = np.zeros(len(first), dtype=bool)
        is_remote[remote_indices] = True
        duplicates = np.flatnonzero(
            is_remote[group_ids] | (sources[0][group_ids] < self.ids[rows])
        )
        rows = rows[duplicates]
        positions = positions[duplicates]
        source_ids, source_starts = sources[:, group_ids[duplicates]]

        is_start = source_starts % WINDOWS_PER_PASSAGE == 0
        deltas = np.diff([rows, source_ids, positions, source_starts])
        is_start[:1], is_start[1:] = True, is_start[1:] | (
            deltas != [[0], [0], [1], [1]]
        ).any(axis=0)
        sizes = (
            np.diff(np.flatnonzero(is_start), append=len(is_start)) + self.window - 1
        )
        location = self._documents_and_starts(rows[is_start], positions[is_start])
        passages = np.stack(
            [
                positions[is_start],
                source_ids[is_start],
                source_starts[is_start],
                sizes,
                *location,
            ]
        ).T

        text, candidates = _NormalizedText(self.words), {}
        for position, source_id, source_start, size, *location in passages.tolist():
            candidates.setdefault(
                (source_id, source_start, size, text.digest(position, size)), location
            )
        return [(*passage, *location) for passage, location in candidates.items()]

    def confirmations(self, passages: pa.Table) -> Iterator[tuple]:
        """Yield ``CONFIRMED_SCHEMA`` rows for the passages whose source is in this block."""
        rows, positions, keys = self._windows()
        text = _NormalizedText(self.words)
        window_doc_ids = self.ids[rows]
        source_ids = passages["source_id"].to_numpy()
        lower_bounds = np.searchsorted(
            positions, self._places(source_ids, passages["source_start"])
        )
        upper_bounds = np.searchsorted(window_doc_ids, source_ids, "right")
        row_ends = self.words.bounds[rows + 1]

        def matches_digest(window_index: int, size: int, digest: bytes) -> bool:
            position = positions[window_index]
            return (
                position + size <= row_ends[window_index]
                and text.digest(position, size) == digest
            )

        for passage, lower, upper in zip(
            passages.to_pylist(), lower_bounds, upper_bounds, strict=True
        ):
            size, digest = passage["n_words"], passage["digest"]
            # The passage may occur later in the document, after a fingerprint collision.
            confirmed = matches_digest(lower, size, digest) or any(
                matches_digest(lower + offset, size, digest)
                for offset in np.flatnonzero(keys[lower:upper] == keys[lower])
            )
            first_id = passage["source_id" if confirmed else "doc_id"]
            yield *(passage[name] for name in PASSAGE_KEY), first_id

    def repeated_words(self, passages: pa.Table) -> np.ndarray:
        """Return a mask of the words covered by a passage from an earlier document."""
        sizes = passages["n_words"].to_numpy()
        first_ids = passages["first_id"].to_numpy()
        positions = self._places(passages["doc_id"].to_numpy(), passages["start"])
        coverage_deltas = np.zeros(len(self.words.starts) + 1, dtype=np.int64)
        for passage_indices, end in _NormalizedText(self.words).occurrences(
            positions, sizes
        ):
            start = end - sizes[passage_indices]
            row = self.words.text_of(start)
            is_duplicate = (end <= self.words.bounds[row + 1]) & (row < len(self.ids))
            is_duplicate &= first_ids[passage_indices] < self.ids.take(row, mode="clip")
            np.add.at(coverage_deltas, start[is_duplicate], 1)
            np.add.at(coverage_deltas, end[is_duplicate], -1)
        return np.cumsum(coverage_deltas[:-1]) > 0

    def _windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bounds_with_id = self.words.bounds[: len(self.ids) + 1]
        rows, positions, hashes = window_hashes(
            self.words.hashes(), bounds_with_id, self.window
        )
        return rows, positions, top_bits(hashes, FINGERPRINT_BITS)

    def _places(self, doc_ids: np.ndarray, starts: Sequence[int] | int) -> np.ndarray:
        first_words = self.words.bounds[np.searchsorted(self.ids, doc_ids)]
        return first_words + np.asarray(starts) % 2**START_BITS

    def _documents_and_starts(
        self, rows: np.ndarray, positions: np.ndarray
    ) -> list[np.ndarray]:
        offsets = (self.parts[: len(self.ids)] << START_BITS) - self._places(
            self.ids, 0
        )
        return [self.ids[rows], positions + offsets[rows]]


class _NormalizedText:
    """A block's words joined by single spaces. Passages include a leading and trailing space."""

    def __init__(self, words: Words):
        self.data, self.spaces = words.single_spaced()

    def digest(self, position: int, size: int) -> bytes:
        return hashlib.sha256(
            self.data[self.spaces[position] : self.spaces[position + size]]
        ).digest()

    def occurrences(
        self, positions: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all passage matches in batches of (passage indices, exclusive end positions)."""
        text = self.data.decode("latin-1")
        starts = self.spaces[positions]
        ends = self.spaces[positions + sizes] + 1
        for shard in slices_by_size(ends - starts, AUTOMATON_BYTES):
            automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for index in range(shard.start, shard.stop):
                automaton.add_word(text[starts[index] : ends[index]], index)
            automaton.make_automaton()
            stream = chain.from_iterable(automaton.iter(text))
            while len(
                matches := np.fromiter(islice(stream, 2 * MATCHES_AT_ONCE), np.int64)
            ):
                yield matches[1::2], np.searchsorted(self.spaces, matches[0::2])


def _remove_words(
    words: Words, removal_mask: np.ndarray, null_mask: pa.ChunkedArray
) -> list:
    """Remove the masked words and return the arrays for ``COLUMNS``.

    Of the whitespace on either side of a removed span, the side with more line breaks is kept.
    """
    continues_span = np.concatenate(
        [[False], removal_mask[1:] & removal_mask[:-1], [False]]
    )
    continues_span[words.bounds] = False
    span_starts = np.flatnonzero(removal_mask & ~continues_span[: len(removal_mask)])
    span_ends = (
        np.flatnonzero(removal_mask & ~continues_span[1 : len(removal_mask) + 1]) + 1
    )
    span_bounds = np.searchsorted(span_starts, words.bounds)

    data, texts = words.data, []
    for row, is_null in enumerate(null_mask.to_pylist()):
        cursor = words.text_starts[row]
        stop = words.text_starts[row + 1] - 1
        chunks = []
        for span in range(span_bounds[row], span_bounds[row + 1]):
            start, end = span_starts[span], span_ends[span]
            if start > words.bounds[row]:
                chunks.append(data[cursor : words.ends[start - 1]])
                if end < words.bounds[row + 1]:
                    separators = (
                        data[words.ends[i - 1] : words.starts[i]] for i in (start, end)
                    )
                    chunks.append(max(separators, key=lambda sep: sep.count(b"\n")))
            cursor = words.starts[end] if end < words.bounds[row + 1] else stop
        texts.append(None if is_null else b"".join([*chunks, data[cursor:stop]]))

    fields = [
        span_starts - words.bounds[words.text_of(span_starts)],
        span_ends - span_starts,
    ]
    spans = pa.StructArray.from_arrays(fields, ["first_word", "n_words"])
    spans_per_text = pa.ListArray.from_arrays(span_bounds, spans)
    n_removed = np.diff(lengths_to_offsets(span_ends - span_starts)[span_bounds])
    return [as_strings(texts), words.counts(), n_removed, spans_per_text]
