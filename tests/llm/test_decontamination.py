"""Test that benchmark items are detected at any offset and clean documents are not flagged."""

from collections import Counter

import numpy as np
import pytest

from rainmorrow.llm.decontamination import (
    PAIR_HASHES,
    MatchSettings,
    benchmark_matches,
    drop_contaminated,
)
from rainmorrow.llm.jobs import contamination_report
from rainmorrow.llm.simhash import window_fingerprints
from rainmorrow.sources.tables import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, edited, generate_words


def make_benchmark_df(spark, items):
    records = [
        {"item_id": item_id, "text": text, "words": "mine"} for item_id, text in items
    ]
    return create_small_df(spark, records, "item_id bigint, text string, words string")


def simhash(hashes: list[int]) -> int:
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum((2 * count > len(hashes)) << bit for bit, count in enumerate(bit_counts))


def pair_hashes(spark, texts: list[str]) -> list[list[int]]:
    words_df = create_small_df(
        spark, [{"words": text.split()} for text in texts], "words array<string>"
    )
    return [hashes for (hashes,) in words_df.selectExpr(PAIR_HASHES).collect()]


def similarity(left: list[str], right: list[str]) -> float:
    shingle_counts = [
        Counter(" ".join(w[i : i + 5]) for i in range(len(w) - 4))
        for w in (left, right)
    ]
    intersection = shingle_counts[0] & shingle_counts[1]
    union = shingle_counts[0] | shingle_counts[1]
    return sum(map(len, intersection.elements())) / sum(map(len, union.elements()))


def brute_force_matches(
    doc_words: list[str], items: dict[int, list[str]], threshold: float
) -> list:
    matches = []
    for item_id, item in sorted(items.items()):
        starts = range(1 - len(item), len(doc_words))
        windows = [
            (max(start, 0), doc_words[max(start, 0) : start + len(item)])
            for start in starts
        ]
        candidates = [
            (item_id, start, len(words), similarity(words, item))
            for start, words in windows
        ]
        best_match = max(
            candidates,
            key=lambda candidate: (candidate[3], -candidate[1], candidate[2]),
        )
        if best_match[3] >= threshold:
            matches.append(best_match)
    return matches


def test_fingerprints_match_reference_simhash(spark):
    hashes = (
        np.random.default_rng(1).integers(-(2**63), 2**63, 150).tolist()
        + [-1] * 60
        + [0] * 60
    )
    sizes_by_stride = {1: [1, 6], 2: [3], 4: [4, 5], 8: [3, 6]}
    hashes_df = create_small_df(
        spark, [{"hashes": hashes}, {"hashes": []}], "hashes array<bigint>"
    )
    actual = window_fingerprints(hashes_df, sizes_by_stride).collect()
    assert sorted(
        (start, width, bits % 2**64) for start, width, bits in actual
    ) == sorted(
        (start, size * stride, simhash(hashes[start : start + size * stride]))
        for stride, sizes in sizes_by_stride.items()
        for size in sizes
        for start in range(0, len(hashes) - size * stride + 1, stride)
    )


def test_detects_items_of_any_length_at_any_offset(spark, any_size):
    items = {
        n: [f"i{n}x{pos}" for pos in range(n)]
        for n in (2, 7, 8, 15, 16, 31, 32, 63, 150)
    }
    rows, expected = [], {}
    for item_id, item in items.items():
        for offset in range(9):
            doc_words = (
                generate_words(offset, offset)
                + item
                + generate_words(item_id, offset % 3 * 11)
            )
            expected[len(rows)] = [(item_id, offset, item_id, 1.0)]
            rows.append((len(rows), ",\n".join(doc_words).upper()))
    for text in [
        *EDGE_CASE_TEXTS,
        edited(generate_words(3, 500)),
        edited(items[63][:30] + generate_words(4, 50)),
    ]:
        expected[len(rows)] = []
        rows.append((len(rows), text))
    item_rows = [(item_id, edited(item)) for item_id, item in items.items()]
    benchmark_df = make_benchmark_df(
        spark, [*item_rows, item_rows[0], (200, None), (201, ""), (202, "One?!")]
    )
    actual = benchmark_matches(make_documents_df(spark, rows), benchmark_df).collect()
    assert sorted(actual) == [
        (doc_id, bool(matches), matches) for doc_id, matches in expected.items()
    ]


def test_detects_all_edited_items_meeting_threshold(spark, any_size):
    # Embed each synthetic item with one word substituted, inserted or deleted, or an end truncated.
    items, texts = {n: generate_words(n, n) for n in (15, 24, 33, 47, 59, 90)}, []
    for item in items.values():
        for pos in (0, 1, 2, 3, len(item) // 2, *range(len(item) - 4, len(item))):
            prefix = generate_words(1_000 + pos, pos % 9)
            suffix = generate_words(2_000 + pos, pos % 3 * 4)
            for edit in (["new"], ["new", item[pos]], []):
                texts.append(prefix + item[:pos] + edit + item[pos + 1 :] + suffix)
        texts += [item[2:], item[:-2], item[1:] + item[:-1]]
    expected = [brute_force_matches(text, items, 0.8) for text in texts]
    assert any(expected) and not all(expected)
    docs_df = make_documents_df(spark, enumerate(map(edited, texts)))
    benchmark_df = make_benchmark_df(
        spark, [(item_id, edited(item)) for item_id, item in items.items()]
    )
    assert [
        row.matches
        for row in sorted(benchmark_matches(docs_df, benchmark_df).collect())
    ] == expected
    clean_ids = sorted(
        row.doc_id for row in drop_contaminated(docs_df, benchmark_df).collect()
    )
    assert clean_ids == [
        doc_id for doc_id, matches in enumerate(expected) if not matches
    ]


@pytest.mark.parametrize("threshold", [0.2, 0.8, 1.0])
def test_shared_and_repeated_shingles_cause_no_false_negatives(spark, threshold):
    # The synthetic items share a prefix, then use a vocabulary so small that shingles repeat.
    items = {
        n: generate_words(0, 20) + generate_words(n, 6 * n, vocabulary=3)
        for n in range(6)
    }
    texts = [
        generate_words(pos, pos % 7, vocabulary=3)
        + edited(item, pos).split()
        + item[-6:]
        for item in items.values()
        for pos in range(0, len(item) + 9, 9)
    ]
    docs_df = make_documents_df(spark, enumerate(map(edited, texts)))
    benchmark_df = make_benchmark_df(
        spark, [(item_id, edited(item)) for item_id, item in items.items()]
    )
    actual = benchmark_matches(
        docs_df, benchmark_df, MatchSettings(threshold=threshold)
    ).collect()
    expected = [brute_force_matches(text, items, threshold) for text in texts]
    assert [row.matches for row in sorted(actual)] == expected and any(expected)


@pytest.mark.parametrize("radius", [7, 9])
def test_verifies_exactly_the_candidates_within_hamming_radius(spark, radius):
    # The item has a 48-bigram window at each of 8 offsets; a document this long has one window.
    item = [f"word{pos}" for pos in range(56)]
    texts = [
        edited(item, *range(n % 40, n % 40 + 1 + n % 3), mark=str(n)) for n in range(80)
    ]
    item_hashes, *doc_hashes = pair_hashes(spark, [edited(item), *texts])
    item_fingerprints = [simhash(item_hashes[offset:][:48]) for offset in range(8)]
    distances = [
        [(simhash(hashes[:48]) ^ fp).bit_count() for fp in item_fingerprints]
        for hashes in doc_hashes
    ]
    assert {radius, radius + 1} <= set(map(min, distances))
    settings = MatchSettings(radius=radius, threshold=0.1)
    docs_df = make_documents_df(spark, enumerate(texts))
    benchmark_df = make_benchmark_df(spark, [(1, edited(item))])
    for doc_id, _, matches in benchmark_matches(
        docs_df, benchmark_df, settings
    ).collect():
        assert bool(matches) == (min(distances[doc_id]) <= radius)
        if distances[doc_id][0] <= radius:
            assert matches[0].similarity == pytest.approx(
                similarity(texts[doc_id].split(), item)
            )


def test_verifies_fingerprint_collisions_with_shingle_multisets(spark):
    # Any permutation of the tokens between the repeated filler words yields the same bigrams.
    def build_words(token_ids) -> list[str]:
        return (
            ["ha"] * 20
            + [word for token_id in token_ids for word in (f"n{token_id}", "ha")]
            + ["ha"] * 12
        )

    item = build_words(range(12))
    reversed_item = build_words(reversed(range(12)))
    swapped_item = build_words([1, 0, *range(2, 12)])
    docs_df = make_documents_df(
        spark, [(1, edited(swapped_item)), (2, edited(reversed_item))]
    )
    benchmark_df = make_benchmark_df(spark, [(1, edited(item))])
    swapped_row, reversed_row = sorted(
        benchmark_matches(docs_df, benchmark_df, MatchSettings(0, 5, 0.5)).collect()
    )
    assert swapped_row.matches[0].similarity == pytest.approx(
        similarity(swapped_item, item)
    )
    assert not reversed_row.contaminated


def test_drops_contaminated_rows_by_text_regardless_of_id(spark):
    item = edited(generate_words(6, 40))
    docs_df = make_documents_df(
        spark, [(1, item), (1, item), (1, "clean"), (None, f"a {item}"), (None, None)]
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, [(None, item)]))
    assert clean_df.columns == docs_df.columns
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(
        [(1, "clean"), (None, None)]
    )


def test_handles_empty_inputs(spark):
    assert (
        benchmark_matches(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).count()
        == 0
    )
    matches_df = benchmark_matches(
        make_documents_df(spark, [(1, "a")]), make_benchmark_df(spark, [])
    )
    assert matches_df.collect() == [(1, False, [])]


def test_job_reports_items_contained_in_documents(spark, medium_data):
    docs, items = (
        spark.read.parquet(f"{medium_data}/{name}.parquet").collect()
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            doc.doc_id,
            ",".join(
                str(item.item_id) for item in sorted(items) if item.text in doc.text
            ),
        )
        for doc in docs
    ]
    actual = (
        contamination_report(spark, medium_data).select("doc_id", "items").collect()
    )
    assert sorted(actual) == sorted(expected) and any(items for _, items in expected)
