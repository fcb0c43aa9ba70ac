"""Test the executor-side array kernels against pure Python reference implementations."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rainmorrow.llm.count_filter import build_filter, level_lower_bounds, read_levels
from rainmorrow.llm.exchange import ShuffleRouter, unpack
from rainmorrow.llm.kernels import slices_by_size
from rainmorrow.llm.suffix_automaton import SuffixAutomaton
from rainmorrow.llm.vector_search import hadamard_transform
from rainmorrow.llm.weighted_minhash import ConsistentSampler, weighted_jaccard
from rainmorrow.llm.words import split_words
from tests.llm.corpus import reference_tokenize

no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(st.lists(st.text("aaaabbbbÉ\x00 \n\x1c", max_size=60), max_size=5))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words([text.encode() for text in texts])
    expected = [word for text in texts for word in reference_tokenize(text)]
    assert words.to_arrow().to_pylist() == expected
    assert words.counts().tolist() == [len(reference_tokenize(text)) for text in texts]
    assert words.single_spaced()[0] == b" ".join([b"", *expected, b""])
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


@no_deadline
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(-(2**63), 2**63 - 1)), max_size=30
    )
)
def test_shuffle_payloads_round_trip(records):
    payloads = ShuffleRouter(4).post(
        0, np.array(records, dtype=np.int64).reshape(-1, 2).T
    )
    assert sorted(map(tuple, unpack(payloads, 2).T.tolist())) == sorted(records)


def test_slices_respect_size_limit_and_cover_all_items():
    actual = list(slices_by_size(np.array([4, 4, 3, 50, 0, 10]), 10))
    assert actual == [slice(0, 2), slice(2, 3), slice(3, 4), slice(4, 6)]


def test_count_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**62, 40_000)
    counts = rng.zipf(2, 40_000)
    counts[20_000:] = 0
    levels = np.searchsorted(level_lower_bounds(2), counts, "right") - 1
    assert levels.tolist() == [count.bit_length() for count in counts.tolist()]
    errors = read_levels(build_filter(keys, levels, 10), keys, 62) - levels
    assert (
        errors.min() == 0
        and np.mean(errors > 0) < 0.015
        and np.mean(errors > 1) < 0.001
    )


@no_deadline
@given(
    st.lists(st.text("012", max_size=12), max_size=4),
    st.lists(st.text("0123", max_size=20), min_size=1, max_size=3),
)
def test_matching_statistics_return_longest_matching_suffixes(templates, texts):
    automaton = SuffixAutomaton([list(map(int, template)) for template in templates])
    tokens = [
        int(token) if token in "".join(templates) else -1 for token in "".join(texts)
    ]
    starts = np.cumsum([0, *map(len, texts)])
    actual = iter(automaton.matching_statistics(np.array(tokens, dtype=int), starts).T)
    for text in texts:
        for end in range(1, len(text) + 1):
            matches = (
                text[i:end]
                for i in range(end)
                if any(text[i:end] in t for t in templates)
            )
            longest_match, (length, state) = next(matches, ""), next(actual)
            assert length == len(longest_match)
            assert automaton.ends[state] == [
                (template_id, stop)
                for template_id, template in enumerate(templates)
                for stop in range(len(template) + 1)
                if longest_match and template[:stop].endswith(longest_match)
            ]


@pytest.mark.parametrize("size", [3, 200, 3_000])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    keys, (weights_a, weights_b) = np.sort(
        rng.integers(0, 2**60, size)
    ), rng.lognormal(1, 1, (2, size))
    expected = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert weighted_jaccard(keys, weights_a, keys, weights_b) == pytest.approx(expected)
    sampler = ConsistentSampler(2_000, seed=0)
    collision_rate = np.mean(
        sampler.sample(keys, weights_a) == sampler.sample(keys, weights_b)
    )
    assert collision_rate == pytest.approx(expected, abs=0.035)


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    for _ in range(5):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]]) / np.sqrt(2)
    assert hadamard_transform(np.eye(32)) == pytest.approx(matrix)
