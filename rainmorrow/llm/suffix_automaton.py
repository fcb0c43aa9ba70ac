"""A generalised suffix automaton that recognises every substring of multiple token sequences.

Uses the construction of Blumer et al. (1985), restarting at the root for each sequence.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

ROOT = 0
UNKNOWN = -1


class SuffixAutomaton:
    """Each state represents substrings with the same end positions. Token ids start at 0.

    ``ends[state]`` lists those positions (the endpos set) as (sequence index, prefix length).
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [UNKNOWN], [0]
        self._finishing: dict[int, list[int]] = {}
        prefixes = []
        for sequence_index, sequence in enumerate(sequences):
            state = ROOT
            for prefix_length, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, (sequence_index, prefix_length)))
            self._finishing.setdefault(state, []).append(sequence_index)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for state, end_position in prefixes:
            while state != ROOT:
                self.ends[state].append(end_position)
                state = self.links[state]
        root_transitions = self.moves[ROOT].items()
        bigrams = [
            first << 32 | second
            for first, state in root_transitions
            for second in self.moves[state]
        ]
        self.pairs = np.array([*sorted(bigrams), np.iinfo(np.int64).max])

    def whole_suffixes(self, state: int) -> Iterator[int]:
        """Yield the indices of sequences that are suffixes of the state's longest substring."""
        while state != ROOT:
            yield from self._finishing.get(state, ())
            state = self.links[state]

    def matching_statistics(
        self, tokens: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        """Return the longest match ending at each token, as a row of lengths and a row of states.

        ``tokens`` holds multiple concatenated texts. The automaton only advances on tokens that
        complete a known bigram. At any other position, the match is the token itself or empty.
        """
        root_transitions = np.zeros(
            max(self.moves[ROOT], default=0) + 2, dtype=np.int64
        )
        root_transitions[list(self.moves[ROOT])] = list(self.moves[ROOT].values())
        is_known = tokens != UNKNOWN
        statistics = np.stack([is_known, root_transitions[tokens]])

        ends_bigram = np.concatenate([[False], is_known[1:] & is_known[:-1], [False]])
        ends_bigram[text_starts] = False
        positions = np.flatnonzero(ends_bigram)
        bigrams = tokens[positions - 1].astype(np.int64) << 32 | tokens[positions]
        positions = positions[
            self.pairs[np.searchsorted(self.pairs, bigrams)] == bigrams
        ]

        steps = np.column_stack(
            [positions, tokens[positions], statistics[1, positions - 1]]
        ).tolist()
        matches, prev_position = [], UNKNOWN
        for position, token, prev_state in steps:
            if position != prev_position + 1:
                length, state = 1, prev_state
            while token not in self.moves[state]:
                state = self.links[state]
                length = self.lengths[state]
            length = length + 1
            state = self.moves[state][token]
            prev_position = position
            matches.append((length, state))
        statistics[:, positions] = np.array(matches).reshape(-1, 2).T
        return statistics

    def _extend(self, last_state: int, token: int) -> int:
        if token in self.moves[last_state]:
            return self._successor(last_state, token)
        new_state = self._add({}, ROOT, self.lengths[last_state] + 1)
        state = last_state
        while state != UNKNOWN and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state != UNKNOWN:
            self.links[new_state] = self._successor(state, token)
        return new_state

    def _successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``.

        Clones the transition's target if no such state exists yet.
        """
        target = self.moves[state][token]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add(dict(self.moves[target]), self.links[target], length)
        self.links[target] = clone
        while state != UNKNOWN and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add(self, transitions: dict[int, int], suffix_link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1
