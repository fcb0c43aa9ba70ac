"""Approximate nearest neighbour search by cosine similarity, using cross-polytope LSH.

Each hash rotates a vector with three rounds of random sign flips and fast Hadamard transforms, and
returns the nearest signed axis (Andoni et al., 2015). A query probes the buckets of its nearest
axes in every hash table, and the candidates are ranked by exact cosine similarity.

The hash tables are partitioned by row rather than by bucket: each task indexes one block of rows
and searches it for one block of queries. Skewed buckets therefore need no size cap.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from rainmorrow.arrays import to_matrix
from rainmorrow.llm.kernels import concat_ranges

COMPONENTS_PER_BLOCK = 2**19
QUERY_BATCH_SIZE = 256
ROTATION_ROUNDS = 3
# Pad short vectors to this size, since low dimensions allow few distinct pseudo-rotations.
MIN_AXES = 32
RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Multi-probe LSH with ``tables`` hash tables, each keyed by ``hashes_per_table`` axes.

    A query checks ``probes`` buckets per table. The defaults give 90% recall down to a cosine
    similarity of 0.25 in 64 dimensions. For much closer neighbours, two or three hashes per table
    produce far fewer candidates; use ``measure_recall`` to tune.
    """

    tables: int = 32
    hashes_per_table: int = 1
    probes: int = 4
    seed: int = 0

    def buckets(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the ``count`` nearest buckets, with shape (tables, vectors, buckets)."""
        num_axes = max(MIN_AXES, 1 << (vectors.shape[1] - 1).bit_length())
        padded = np.zeros((num_axes, len(vectors)), dtype=np.float32)
        padded[: vectors.shape[1]] = vectors.T / np.linalg.norm(vectors, axis=1)
        shape = (self.tables, self.hashes_per_table, ROTATION_ROUNDS, num_axes, 1)
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        return np.stack(
            [_nearest_buckets(padded, table_signs, count) for table_signs in signs]
        )

    def candidates(
        self, vectors: np.ndarray, queries: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the sorted indices of the vectors in each query's probed buckets."""
        table_ids = np.arange(self.tables)[:, None, None]
        keys = (self.buckets(vectors, 1) * self.tables + table_ids).ravel()
        order = np.argsort(keys)
        keys = keys[order]
        row_indices = order % len(vectors)
        for offset in range(0, len(queries), QUERY_BATCH_SIZE):
            probed = self.buckets(
                queries[offset : offset + QUERY_BATCH_SIZE], self.probes
            )
            for probe_keys in (probed * self.tables + table_ids).swapaxes(0, 1):
                starts = np.searchsorted(keys, probe_keys.ravel())
                sizes = np.searchsorted(keys, probe_keys.ravel(), "right") - starts
                is_candidate = np.zeros(len(vectors), dtype=bool)
                is_candidate[row_indices[concat_ranges(starts, sizes)]] = True
                yield np.flatnonzero(is_candidate)


DEFAULT_HASH = CrossPolytopeHash()


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Hadamard transform to each column (length must be a power of two)."""
    result = columns / math.sqrt(len(columns))
    buffer = np.empty_like(columns)
    half = len(columns) // 2
    for _ in range(half.bit_length()):
        np.add(result[0::2], result[1::2], out=buffer[:half])
        np.subtract(result[0::2], result[1::2], out=buffer[half:])
        result, buffer = buffer, result
    return result


def _nearest_buckets(columns: np.ndarray, signs: np.ndarray, count: int) -> np.ndarray:
    """Return the ``count`` highest-scoring buckets of one hash table for each vector.

    A bucket is one signed axis per hash, scored by the sum of the projections onto those axes.
    """
    n = columns.shape[1]
    buckets = np.zeros((n, 1), np.int64)
    scores = np.zeros((n, 1), np.float32)
    for hash_signs in signs:
        rotated = columns
        for round_signs in hash_signs:
            rotated = hadamard_transform(rotated * round_signs)
        axes, projections = _top_k(np.concatenate([rotated, -rotated]).T, count)
        combined = (buckets[:, :, None] * 2 * len(columns) + axes[:, None]).reshape(
            n, -1
        )
        sums = (scores[:, :, None] + projections[:, None]).reshape(n, -1)
        top_indices, scores = _top_k(sums, count)
        buckets = np.take_along_axis(combined, top_indices, axis=1)
    return buckets


def _top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the ``k`` largest entries in each row."""
    if k == 1:
        indices = values.argmax(axis=1, keepdims=True)
    else:
        indices = np.argsort(-values, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(values, indices, axis=1)


def nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 5,
    hashing: CrossPolytopeHash | None = DEFAULT_HASH,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. ``score`` is the
    cosine similarity in double precision, with ties broken by the smaller id. A query never matches
    its own id or a vector of a different dimension. If its buckets contain fewer than ``k`` rows of
    a block, it falls back to a brute-force search of that block. When ``hashing`` is None, every
    query uses brute force.

    Rows are dropped if the id is null, or the vector is null, zero or has a null or non-finite
    component. Duplicate ids are returned once, with their highest score.
    """
    corpus = _filter_valid_vectors(corpus)
    queries = _filter_valid_vectors(queries)
    num_row_blocks = _block_count(corpus)
    num_query_blocks = _block_count(queries)

    def group_by_block(
        df: DataFrame, block_col: str, count: int, other_col: str, other_count: int
    ):
        return df.select(
            "*",
            size("vector").alias("length"),
            pmod(xxhash64("vec_id"), lit(count)).cast("int").alias(block_col),
            explode(sequence(lit(0), lit(other_count - 1))).alias(other_col),
        ).groupBy("length", "row_block", "query_block")

    def search(row_block: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_block(row_block, query_block, k, hashing)

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        group_by_block(
            corpus, "row_block", num_row_blocks, "query_block", num_query_blocks
        )
        .cogroup(
            group_by_block(
                queries, "query_block", num_query_blocks, "row_block", num_row_blocks
            )
        )
        .applyInArrow(search, "query_id bigint, vec_id bigint, score double")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def measure_recall(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 5,
    hashing: CrossPolytopeHash = DEFAULT_HASH,
) -> float:
    """Return recall@k against an exact search, or 1 if there are no true neighbours."""
    join_keys = ["query_id", "vec_id"]
    approx = nearest_neighbours(corpus, queries, k, hashing).select(
        *join_keys, lit(1).alias("hit")
    )
    exact = nearest_neighbours(corpus, queries, k, hashing=None).join(
        approx, join_keys, "left"
    )
    return exact.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "bigint(vec_id) vec_id", "cast(embedding AS array<double>) vector"
    )
    is_finite = "forall(vector, x -> abs(x) < double('infinity'))"
    return typed_df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _block_count(df: DataFrame) -> int:
    num_components = df.selectExpr(f"sum(greatest(size(vector), {MIN_AXES}))").first()[
        0
    ]
    return math.ceil((num_components or 1) / COMPONENTS_PER_BLOCK)


def _extract_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, rescaled vectors and their norms.

    Scaling by a power of two is exact and keeps the squares within floating-point range.
    """
    vectors = to_matrix(table["vector"])
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return table["vec_id"].to_numpy(), vectors, np.sqrt(np.square(vectors).sum(axis=1))


def _search_block(
    row_block: pa.Table,
    query_block: pa.Table,
    k: int,
    hashing: CrossPolytopeHash | None,
) -> pa.Table:
    if not (len(row_block) and len(query_block)):
        return RESULT_SCHEMA.empty_table()
    ids, vectors, norms = _extract_vectors(row_block.sort_by("vec_id"))
    query_ids, queries, query_norms = _extract_vectors(query_block)
    all_indices = np.arange(len(ids))
    # This many candidates guarantee k distinct ids, even with duplicates.
    min_candidates = k + len(ids) - len(np.unique(ids))
    candidates = (
        hashing.candidates(vectors, queries)
        if hashing
        else [all_indices] * len(queries)
    )
    matches = []
    for query_id, query, norm, indices in zip(
        query_ids, queries, query_norms, candidates, strict=True
    ):
        indices = indices[ids[indices] != query_id]
        if len(indices) < min_candidates:
            indices = all_indices[ids != query_id]
        # Unlike matmul, einsum gives identical vectors identical scores regardless of position.
        scores = np.einsum("ij,j->i", vectors[indices], query) / (norms[indices] * norm)
        if len(indices) > min_candidates:
            meets_cutoff = (
                scores >= np.partition(scores, -min_candidates)[-min_candidates]
            )
            indices = indices[meets_cutoff]
            scores = scores[meets_cutoff]
        order = np.argsort(-scores, kind="stable")
        order = order[np.sort(np.unique(ids[indices[order]], return_index=True)[1])[:k]]
        matches.append(
            (np.full(len(order), query_id), ids[indices[order]], scores[order])
        )
    pairs = pa.table(
        [np.concatenate(column) for column in zip(*matches, strict=True)],
        schema=RESULT_SCHEMA,
    )
    deduped = pairs.group_by(["query_id", "vec_id"], use_threads=False).aggregate(
        [("score", "max")]
    )
    return deduped.rename_columns({"score_max": "score"})
