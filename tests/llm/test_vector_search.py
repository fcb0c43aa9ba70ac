"""Tests comparing LSH nearest-neighbour search with brute-force search."""

import math

import numpy as np
import pandas as pd
import pytest

from rainmorrow.llm.jobs import similar_embeddings
from rainmorrow.llm.vector_search import (
    CrossPolytopeHash,
    measure_recall,
    nearest_neighbours,
)
from rainmorrow.sources.tables import create_small_df
from tests.support import assert_same_rows


def make_embeddings_df(spark, rows):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    schema = "vec_id bigint, embedding array<double>, score int, length int, vector int"
    return create_small_df(spark, records, schema).repartition(3)


def brute_force_search(
    ids: np.ndarray, vectors: np.ndarray, query_stride: int
) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    results = []
    for query_idx in np.flatnonzero(ids % query_stride == 0):
        scores = (unit_vectors * unit_vectors[query_idx]).sum(axis=1)
        nearest = [idx for idx in np.lexsort((ids, -scores))[:6] if idx != query_idx][
            :5
        ]
        results += [
            (ids[query_idx].item(), rank, ids[idx].item(), scores[idx].item())
            for rank, idx in enumerate(nearest, 1)
        ]
    return results


def test_job_reaches_90_percent_recall_with_exact_cosine_scores(spark, medium_data):
    embeddings = pd.read_parquet(f"{medium_data}/embeddings.parquet")
    exact_neighbours = brute_force_search(
        embeddings.vec_id.to_numpy(), np.stack(embeddings.embedding).astype(float), 50
    )
    expected = {
        (query_id, vec_id): score for query_id, _, vec_id, score in exact_neighbours
    }
    actual = similar_embeddings(spark, medium_data).collect()
    hits = [row for row in actual if (row.query_id, row.vec_id) in expected]
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert all(
        row.score == pytest.approx(expected[row.query_id, row.vec_id], 1e-12)
        for row in hits
    )


def test_matches_brute_force_on_clustered_and_duplicate_vectors(spark, any_size):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(20, 24)).repeat(15, axis=0) + rng.normal(size=(300, 24)) / 10
    )
    vectors = rng.permutation(np.vstack([vectors, np.tile(vectors[0], (150, 1))]))
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    actual = nearest_neighbours(df, df.where("vec_id % 3 = 0")).collect()
    assert_same_rows(actual, brute_force_search(np.arange(450), vectors, 3))


def test_more_hashes_reduce_candidates_and_more_probes_improve_recall(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(2_000, 64))
    lsh = CrossPolytopeHash(tables=8, hashes_per_table=2, probes=8)
    candidate_sets = list(
        lsh.candidates(vectors, vectors[:100] + rng.normal(size=(100, 64)) / 3)
    )
    assert all(
        idx in candidates and len(candidates) < 40
        for idx, candidates in enumerate(candidate_sets)
    )
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    single_probe_recall, multi_probe_recall = (
        measure_recall(
            df, df.where("vec_id < 100"), hashing=CrossPolytopeHash(probes=probes)
        )
        for probes in (1, 4)
    )
    assert single_probe_recall < 0.9 < multi_probe_recall


def test_skips_invalid_vectors_and_deduplicates_ids(spark):
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [1e300, 1e300]),
        (2, [0, 1]),
        (3, [-1e-300, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 0, 0],
    ]
    df = make_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 0])]
    )
    actual = nearest_neighbours(df, df.where("vec_id NOT IN (2, 3)")).collect()
    assert_same_rows(actual, [(1, 1, 2, math.sqrt(0.5)), (1, 2, 3, -1.0)])
    assert nearest_neighbours(make_embeddings_df(spark, []), df).count() == 0
