"""Detect licence names and boilerplate in texts, even where the boilerplate was edited.

All templates are indexed in one suffix automaton, which computes matching statistics for each text.
Long matches that appear in the same order in the text and a template are chained into a span.
Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, so line
breaks, punctuation and comment markers are ignored.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rainmorrow.llm.licence_texts import FAMILY_NAMES, OTHER_NAMES, WORDINGS
from rainmorrow.llm.suffix_automaton import UNKNOWN, SuffixAutomaton
from rainmorrow.llm.texts import broadcast, map_texts
from rainmorrow.llm.words import Words, split_words

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
SCAN_BATCH_BYTES = 2**20
# Bounds memory use: every worker holds the automaton, which has up to two states per template word.
MAX_TEMPLATE_WORDS = 500_000

COLUMNS = """
    n_words bigint,
    spans array<struct<
        first_word: bigint, n_words: bigint, label: string, template: int, coverage: double>>,
    labels array<string>,
    score double
"""


class Span(NamedTuple):
    """A range of words matching a fraction ``coverage`` of the template at index ``template``."""

    first_word: int
    n_words: int
    label: str
    template: int
    coverage: float


class MatchChain(NamedTuple):
    """Chained matches of ``covered`` template words, spanning ``[start, end)`` in the text."""

    covered: int
    start: int
    end: int
    template_end: int


class LicenceScanner:
    """Match texts against ``(label, text)`` templates, indexed as ``names`` then ``wordings``.

    Names must match in full. Wordings are matched by chaining runs of at least ``min_match`` words,
    at most ``max_gap`` words apart, and are reported if their coverage reaches ``min_coverage``.
    """

    def __init__(
        self,
        names: Sequence[tuple[str, str]] = FAMILY_NAMES + OTHER_NAMES,
        wordings: Sequence[tuple[str, str]] = WORDINGS,
        min_match: int = 4,
        max_gap: int = 20,
        min_coverage: float = 0.5,
    ):
        templates = [*names, *wordings]
        words = _split([text.encode() for _, text in templates])
        if len(words.starts) > MAX_TEMPLATE_WORDS:
            raise ValueError(f"the templates have more than {MAX_TEMPLATE_WORDS} words")
        encoded = words.to_arrow().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.automaton = SuffixAutomaton(
            pa.ListArray.from_arrays(words.bounds, encoded.indices).to_pylist()
        )
        self.labels = [label for label, _ in templates]
        self.sizes = words.counts().tolist()
        self.name_count = len(names)
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        self.min_match = min_match
        self.names_ending = [
            [
                index
                for index in self.automaton.whole_suffixes(state)
                if index < len(names)
            ]
            for state in range(len(self.automaton.moves))
        ]
        self.ends_name = np.array([bool(name_ids) for name_ids in self.names_ending])

    def scan(self, texts: Sequence[bytes]) -> tuple[np.ndarray, list, list, np.ndarray]:
        """Compute the output columns of ``scan_licences`` for a batch of texts."""
        words = _split(texts)
        tokens = (
            pc.index_in(words.to_arrow(), self.vocabulary).fill_null(UNKNOWN).to_numpy()
        )
        lengths, states = self.automaton.matching_statistics(tokens, words.bounds)

        def select_matches(mask: np.ndarray) -> list[list[int]]:
            positions = np.flatnonzero(mask)
            text_ids = words.text_of(positions)
            ends = positions - words.bounds[text_ids] + 1
            return np.column_stack(
                [text_ids, ends, lengths[positions], states[positions]]
            ).tolist()

        spans: list[list[Span]] = [[] for _ in texts]
        for text_id, end, length, state in select_matches(self.ends_name[states]):
            for name_id in self.names_ending[state]:
                if length >= (size := self.sizes[name_id]):
                    spans[text_id].append(
                        Span(end - size, size, self.labels[name_id], name_id, 1.0)
                    )
        scores = np.array([float(bool(name_spans)) for name_spans in spans])

        matches: dict[int, dict[int, list[MatchChain]]] = defaultdict(
            lambda: defaultdict(list)
        )
        is_maximal = np.append(lengths[1:], 0)[: len(lengths)] <= lengths
        for text_id, end, length, state in select_matches(
            is_maximal & (lengths >= self.min_match)
        ):
            for template, template_end in self.automaton.ends[state]:
                if template >= self.name_count:
                    matches[text_id][template].append(
                        MatchChain(length, end - length, end, template_end)
                    )
        for text_id, matches_by_template in matches.items():
            candidates = self._covered_spans(matches_by_template)
            scores[text_id] = max(
                scores[text_id], *(span.coverage for span in candidates)
            )
            spans[text_id] += [
                span for span in candidates if span.coverage >= self.min_coverage
            ]

        labels = [sorted({span.label for span in text_spans}) for text_spans in spans]
        return (
            words.counts(),
            [sorted(text_spans) for text_spans in spans],
            labels,
            scores,
        )

    def _covered_spans(
        self, matches_by_template: dict[int, list[MatchChain]]
    ) -> list[Span]:
        """Return the best non-overlapping spans, since related licences share sentences."""
        chains = [
            (chain, template, chain.covered / self.sizes[template])
            for template, matches in matches_by_template.items()
            for chain in _chain_matches(matches, self.max_gap)
        ]
        occupied = np.zeros(max(chain.end for chain, _, _ in chains), dtype=bool)
        spans = []
        for chain, template, coverage in sorted(
            chains, key=lambda x: -x[0].covered * x[2]
        ):
            if not occupied[chain.start : chain.end].any():
                occupied[chain.start : chain.end] = True
                size = chain.end - chain.start
                spans.append(
                    Span(chain.start, size, self.labels[template], template, coverage)
                )
        return spans


def _split(texts: Sequence[bytes]) -> Words:
    return split_words(texts, SEPARATORS, fold_case=True)


def _chain_matches(matches: Iterable[MatchChain], max_gap: int) -> list[MatchChain]:
    """Return the best chain ending at each match, given one template's matches in text order."""
    chains: list[MatchChain] = []
    for match in matches:
        best = match
        for previous in reversed(chains):
            if match.start - previous.end > max_gap:
                break
            template_advance = match.template_end - previous.template_end
            gain = min(match.covered, template_advance, match.end - previous.end)
            if gain > 0 and template_advance - match.covered <= max_gap:
                extended = match._replace(
                    covered=previous.covered + gain, start=previous.start
                )
                best = max(best, extended)
        chains.append(best)
    return chains


def scan_licences(
    docs: DataFrame,
    scanner: LicenceScanner | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, ``n_words``, ``spans``, ``labels`` and ``score`` for each row.

    ``spans`` lists the matched names and wordings in text order, and ``labels`` their sorted,
    distinct labels. ``score`` is the highest template coverage, even if it is too low to produce a
    span. Null and empty texts have no words and score 0. Rows are processed independently, so
    duplicates and null ids are allowed. Output columns replace existing columns of the same name.
    """
    scanner_bc = broadcast(docs.sparkSession, scanner or LicenceScanner())
    return map_texts(
        docs,
        lambda texts: scanner_bc.value.scan(texts),
        COLUMNS,
        keep,
        SCAN_BATCH_BYTES,
    )
