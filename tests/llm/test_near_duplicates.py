"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

from rainmorrow.llm.components import component_roots
from rainmorrow.llm.jobs import near_duplicate_classes
from rainmorrow.llm.near_duplicates import drop_near_duplicates, duplicate_classes
from rainmorrow.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    edited,
    reference_tokenize,
    generate_words,
)


def connected_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        roots = {
            node: min_root if root == max_root else root for node, root in roots.items()
        }
    return roots


def brute_force_clusters(texts: dict[int, str | None]) -> dict[int, int]:
    shingle_counts = {}
    for text in {text or "" for text in texts.values()}:
        words = reference_tokenize(text, fold_case=True)
        shingle_counts[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
    doc_freqs = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf_weights = {
        k: math.sqrt(1 + math.log((1 + len(shingle_counts)) / (1 + n)))
        for k, n in doc_freqs.items()
    }
    totals = {
        text: sum(n * idf_weights[key] for key, n in counts.items())
        for text, counts in shingle_counts.items()
    }

    def is_near_duplicate(left: str, right: str) -> bool:
        shared = shingle_counts[left].keys() & shingle_counts[right].keys()
        overlap = sum(
            min(shingle_counts[left][key], shingle_counts[right][key])
            * idf_weights[key]
            for key in shared
        )
        return overlap / (totals[left] + totals[right] - overlap) >= 0.8

    edges = [
        (a, b)
        for a, b in combinations(texts, 2)
        if is_near_duplicate(texts[a] or "", texts[b] or "")
    ]
    return connected_components(texts, edges)


def make_near_duplicate_texts() -> dict[int, str | None]:
    """Generate duplicates, a transitive chain with dissimilar ends, and near-threshold variants."""
    rng, (duplicate_base, chain_base, variant_base) = random.Random(2), (
        generate_words(seed, 200) for seed in range(3)
    )
    texts = [edited(duplicate_base)] * 40 + [
        edited(duplicate_base, pos) for pos in range(0, 200, 9)
    ]
    texts += [
        edited(duplicate_base).upper().replace(" ", "\n"),
        edited(duplicate_base[:120]),
        edited(duplicate_base * 2),
    ]
    texts += [edited(chain_base, *range(0, 14 * step, 7)) for step in range(12)]
    texts += [
        edited(variant_base, *rng.sample(range(5, 200, 16), 4)) for _ in range(60)
    ]
    texts += (
        [edited(generate_words(seed, 80)) for seed in range(10, 20)]
        + EDGE_CASE_TEXTS
        + ["one", "one two"]
    )
    return dict(zip(rng.sample(range(-100, 1_000), len(texts)), texts, strict=True))


def test_clusters_match_brute_force(spark, any_size):
    texts = make_near_duplicate_texts()
    clusters_df = duplicate_classes(make_documents_df(spark, texts.items())).select(
        "doc_id", "class_id"
    )
    assert sorted(clusters_df.collect()) == sorted(brute_force_clusters(texts).items())


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = edited(generate_words(1, 200))
    near_duplicate = edited(generate_words(1, 200), 50)
    rows = [
        (5, near_duplicate),
        (3, text),
        (3, text),
        (8, "b"),
        (8, "c"),
        (None, text),
        (9, None),
        (10, ""),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (*row, "mine") for row in [(3, text), (8, "c"), (None, text), (9, None)]
    ]
    assert Counter(row[:3] for row in deduplicated_df.collect()) == Counter(expected)


def test_treats_duplicate_rows_as_one_document(spark):
    text = edited(generate_words(1, 200))
    near_duplicate = edited(generate_words(1, 200), 50)
    rows = [(5, near_duplicate), (7, text), (8, None), (8, ""), *[(3, text)] * 300]
    actual = sorted(duplicate_classes(make_documents_df(spark, rows)).collect())
    assert actual == [(3, 3, 3, 300), (5, 3, 5, 1), (7, 3, 3, 1), (8, 8, 8, 2)]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_connected_components_on_path_star_and_random_graphs(spark, monkeypatch):
    monkeypatch.setattr("rainmorrow.llm.components.LINKS_PER_TASK", 60)
    rng = random.Random(3)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((150, leaf) for leaf in range(100, 200)),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)]
    edges_df = create_small_df(
        spark, [{"a": a, "b": b} for a, b in edges], "a bigint, b bigint"
    )
    roots = connected_components({node for edge in edges for node in edge}, edges)
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert sorted(component_roots(edges_df).collect()) == expected


def test_job_matches_brute_force(spark, small_data):
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet")
    expected = brute_force_clusters(dict(docs_df.select("doc_id", "text").collect()))
    actual = sorted(near_duplicate_classes(spark, small_data).collect())
    assert actual == [
        (doc_id, root, doc_id != root) for doc_id, root in sorted(expected.items())
    ]
