"""Cluster near-duplicate documents by the weighted Jaccard similarity of TF-IDF shingles.

1. Drop exact duplicates and compute each shingle's document frequency over the remaining texts.
2. Split each text's weighted MinHash signature into bands, which determine its LSH buckets. A text
   is skipped only if the weight of its unique shingles already rules out any match.
3. Verify bucket members by exact similarity, starting against the bucket's leader. Members left
   outside the leader's cluster are then compared with the other members in rounds, with 64 times
   as many pivots each round. Their texts are fetched only if an upper bound from a small histogram
   of their weights allows a match.

Texts already in the same cluster are never compared, so a large group of near duplicates needs
about one comparison per member. The resulting clusters are the same as those from an all-pairs
comparison within each bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    min_by,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from rainmorrow.llm.blocks import Blocks
from rainmorrow.llm.components import component_roots
from rainmorrow.llm.exchange import unpack
from rainmorrow.llm.hot_keys import salt_by, salted_join, with_salted_aggregates
from rainmorrow.llm.kernels import group_values, slices_by_size
from rainmorrow.llm.texts import (
    BATCH_BYTES,
    arrow_schema,
    as_bytes,
    rows_to_table,
    text_or_empty,
    text_size,
    row_struct,
)
from rainmorrow.llm.weighted_minhash import (
    SHINGLE_BITS,
    ConsistentSampler,
    extract_shingles,
    weighted_jaccard,
)
from rainmorrow.operators.lookup import Lookup
from rainmorrow.workspace import checkpoint

TURN_GROWTH = 64
MEMBERS_PER_SALT = 64
HISTOGRAM_BINS = 128
ROUNDING, SINGLE_ROUNDING = 1e-12, 1e-6

# ``shared`` is the part of the ``total`` weight from shingles that also occur in other texts, and
# ``histogram`` bins it by shingle hash. ``packed`` holds the text (``size`` bytes) followed by the
# document frequencies of its shingles, compressed together.
PROFILE_SCHEMA = """
    doc_id bigint, total double, shared double, histogram array<float>, buckets array<bigint>,
    content struct<size: bigint, packed: binary>
"""

# Two upper bounds on a pair's weighted overlap: a cheap one and a tight one.
_OVERLAP_BOUND = "least(pivot.shared, member.shared)"
_HISTOGRAM_OVERLAP_BOUND = """
    aggregate(zip_with(pivot_histogram, histogram, (a, b) -> least(a, b)), 0D, (sum, x) -> sum + x)
"""


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingling and LSH settings for near-duplicate detection.

    Texts match if their similarity on shingles of ``shingle_words`` words reaches ``threshold``.
    With 25 bands of 5 samples, the false negative rate is about 1 in 20,000 for pairs at similarity
    0.8, and 1 in two million at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    samples_per_band: int = 5
    seed: int = 0


DEFAULT_SETTINGS = SimilaritySettings()


def duplicate_classes(
    docs: DataFrame, settings: SimilaritySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per ``doc_id``, with ``class_id``, ``original_id`` and ``n_rows``.

    ``class_id`` is the smallest id in the document's connected component of matches, and
    ``original_id`` the smallest id with identical text. Similarity ignores ASCII case and
    whitespace. A text shorter than a shingle matches only texts with the same words, so null, empty
    and blank texts form one cluster.

    Rows with a null id are excluded. The ``n_rows`` rows sharing an id are treated as one document,
    using the text with the smallest digest. Other columns are ignored.
    """
    digests = checkpoint(_find_exact_duplicates(docs))
    count, size = (
        digests.filter("doc_id = original_id").agg(F.count("*"), F.sum("size")).first()
    )
    blocks = Blocks.of_unique_ids(_drop_exact_duplicates(docs, digests), size or 0)
    roots = _find_duplicate_components(
        checkpoint(_build_profiles(blocks, count, settings)), count, settings
    )
    clusters = salted_join(
        digests,
        roots.toDF("original_id", "root"),
        "original_id",
        salt_by(digests, "doc_id"),
        "left",
    )
    class_id = coalesce("root", "original_id").alias("class_id")
    return clusters.select("doc_id", class_id, "original_id", "n_rows")


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep one row for the smallest id in each cluster found by ``duplicate_classes``.

    All columns are preserved, and rows with a null id are always kept.
    """
    duplicates = duplicate_classes(docs, settings).filter(
        "doc_id != class_id OR n_rows > 1"
    )
    keep_flags = Lookup.store(
        duplicates.selectExpr("doc_id", "doc_id = class_id AS stays"), ["doc_id"]
    )
    rows = docs.select(col("doc_id").cast("bigint"), _text_digest(), row_struct(docs))
    deduplicated = keep_flags.join(rows, "left_anti").select("row")
    repeated_ids = Lookup.measure(keep_flags.table.filter("stays"), ["doc_id"])
    if not repeated_ids.is_empty():
        groups = repeated_ids.join(rows, "left_semi").groupBy("doc_id")
        deduplicated = deduplicated.union(
            groups.agg(min_by("row", "digest")).drop("doc_id")
        )
    return deduplicated.select("row.*")


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def _find_exact_duplicates(docs: DataFrame) -> DataFrame:
    fingerprint = struct(_text_digest(), text_size().alias("size"))
    digests = (
        docs.select(col("doc_id").cast("bigint"), fingerprint.alias("text"))
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), F.count("*").alias("n_rows"))
        .select("doc_id", "text.*", "n_rows")
    )
    return with_salted_aggregates(
        checkpoint(digests), "digest", "doc_id", original_id=(F.min, "doc_id")
    )


def _drop_exact_duplicates(docs: DataFrame, digests: DataFrame) -> DataFrame:
    """Keep one row per distinct text, with the smallest id.

    Repeated rows are deduplicated map-side, before any shuffle.
    """
    rows = docs.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).dropna()
    duplicates = digests.filter("doc_id != original_id OR n_rows > 1")
    unique_rows = Lookup.measure(duplicates.select("doc_id"), ["doc_id"]).join(
        rows, "left_anti"
    )
    join_keys = ["doc_id", "digest"]
    repeated_ids = Lookup.measure(
        duplicates.filter("doc_id = original_id").select(*join_keys), join_keys
    )
    if repeated_ids.is_empty():
        return unique_rows
    repeated_rows = repeated_ids.join(rows.select("*", _text_digest()), "left_semi")
    return unique_rows.union(repeated_rows.select("doc_id", "text").distinct())


def _build_profiles(
    blocks: Blocks, documents: int, settings: SimilaritySettings
) -> DataFrame:
    """Build a ``PROFILE_SCHEMA`` row for each text with enough shared weight to match another."""
    sampler = ConsistentSampler(
        settings.bands * settings.samples_per_band, settings.seed
    )
    schema = arrow_schema(PROFILE_SCHEMA)

    def count_in_block(rows: pa.Table) -> list[np.ndarray]:
        shingles = extract_shingles(as_bytes(rows["text"]), settings.shingle_words)
        return [shingles.keys, np.bincount(shingles.numbers)]

    def count_in_other_blocks(keys: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        groups = group_values(keys)
        remote_counts = groups.reduce(np.add, counts)[groups.numbers()] - counts
        return [remote_counts > 0, remote_counts]

    def profile_block(rows: pa.Table, responses: pa.Table) -> Iterator[tuple]:
        ids = rows["doc_id"].to_pylist()
        texts = as_bytes(rows["text"])
        shingles = extract_shingles(texts, settings.shingle_words)
        _, shingle_indices, remote_counts = unpack(responses, 3)
        frequencies = np.bincount(shingles.numbers)
        frequencies[shingle_indices] += remote_counts
        frequencies = frequencies[shingles.numbers]
        weights = shingles.weights(frequencies, documents)
        shared_weights = weights * (frequencies > 1)
        compress = zstandard.ZstdCompressor(1).compress
        for doc_id, text, doc_slice in zip(
            ids, texts, shingles.per_text(), strict=True
        ):
            total = weights[doc_slice].sum()
            shared = shared_weights[doc_slice].sum()
            if shared >= (settings.threshold - ROUNDING) * total:
                keys = shingles.keys[shingles.numbers[doc_slice]]
                bins = np.bincount(
                    keys % HISTOGRAM_BINS, shared_weights[doc_slice], HISTOGRAM_BINS
                )
                signature = sampler.sample(keys, weights[doc_slice])
                buckets = (
                    signature.reshape(settings.bands, -1).sum(axis=1).view(np.int64)
                )
                packed = compress(text + frequencies[doc_slice].tobytes())
                yield doc_id, total, shared, bins.astype(np.float32), buckets, (
                    len(text),
                    packed,
                )

    responses = blocks.consult(count_in_block, count_in_other_blocks, SHINGLE_BITS)
    return blocks.apply(
        lambda *tables: rows_to_table(profile_block(*tables), schema),
        PROFILE_SCHEMA,
        responses,
    )


def _find_duplicate_components(
    profiles: DataFrame, documents: int, settings: SimilaritySettings
) -> DataFrame:
    """Return the ``component_roots`` of the graph of verified matches within LSH buckets."""
    threshold = settings.threshold
    verify = partial(
        _verify_pairs, profiles=profiles, documents=documents, settings=settings
    )
    members = checkpoint(_bucket_members(profiles))
    leader_pairs = members.filter("turn > 0").selectExpr(
        "lead AS pivot", "member", "size"
    )
    roots = component_roots(
        verify(
            _deduplicate_pairs(
                leader_pairs.filter(_may_reach_threshold(threshold, _OVERLAP_BOUND))
            )
        )
    )
    histograms = profiles.select("doc_id", "histogram")
    for round_num in range(1, (members.agg(F.max("turn")).first()[0] or 0) + 1):
        members = checkpoint(
            _unresolved_bucket_members(members, roots).join(histograms, "doc_id")
        )
        is_candidate = _may_reach_threshold(
            threshold, _OVERLAP_BOUND
        ) & _may_reach_threshold(threshold, _HISTOGRAM_OVERLAP_BOUND)
        pairs = _deduplicate_pairs(
            _candidate_pairs_for_round(members, round_num).filter(is_candidate)
        )
        if pairs.count() and (edges := checkpoint(verify(pairs))).count():
            roots = component_roots(roots.union(edges))
    return roots


def _bucket_members(profiles: DataFrame) -> DataFrame:
    """Assign a comparison round (``turn``) to each member of a non-singleton bucket.

    The leader (round 0) has the highest fraction of shared weight, so is most likely the original.
    """
    member = expr("struct(shared / total AS typical, doc_id, total, shared) AS member")
    members = profiles.select("doc_id", member, explode("buckets").alias("bucket"))
    with_stats = with_salted_aggregates(
        members, "bucket", "doc_id", size=(F.sum, lit(1)), lead=(F.max, "member")
    )
    hash_rank = pmod(xxhash64("doc_id"), lit(2**32)) / 2**32 * col("size")
    round_num = floor(log(float(TURN_GROWTH), greatest(hash_rank, lit(1)))) + 1
    is_leader = col("doc_id") == col("lead.doc_id")
    return with_stats.filter("size > 1").withColumn(
        "turn", when(is_leader, 0).otherwise(round_num)
    )


def _unresolved_bucket_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets that still span multiple clusters.

    The ``astray`` column flags members outside the leader's cluster.
    """
    labelled = members.join(roots.toDF("doc_id", "root"), "doc_id", "left").selectExpr(
        "bucket",
        "doc_id",
        "member",
        "size",
        "turn",
        "coalesce(root, doc_id) AS class_id",
    )
    with_stats = with_salted_aggregates(
        labelled,
        "bucket",
        "doc_id",
        least=(F.min, "class_id"),
        greatest=(F.max, "class_id"),
        lead_class=(F.max, when(col("turn") == 0, col("class_id"))),
    )
    outside_leader_cluster = "class_id != lead_class AS astray"
    return with_stats.filter("least != greatest").selectExpr(
        *labelled.columns, outside_leader_cluster
    )


def _salt_count() -> Column:
    return ceil(col("size") / MEMBERS_PER_SALT)


def _candidate_pairs_for_round(members: DataFrame, round_num: int) -> DataFrame:
    """Pair this round's pivots with bucket members from other clusters.

    Pivots are members outside the leader's cluster. Pairs from earlier rounds are skipped.
    """
    pivots = members.filter(f"astray AND turn = {round_num}").select(
        "bucket",
        col("member").alias("pivot"),
        col("class_id").alias("pivot_class"),
        col("histogram").alias("pivot_histogram"),
        explode(sequence(lit(0), _salt_count() - 1)).alias("salt"),
    )
    candidates = members.filter(f"turn > 0 AND (turn >= {round_num} OR NOT astray)")
    return (
        candidates.withColumn("salt", pmod(F.hash("doc_id"), _salt_count()))
        .join(pivots, ["bucket", "salt"])
        .filter("class_id != pivot_class")
        .filter(f"NOT (astray AND turn = {round_num} AND doc_id < pivot.doc_id)")
    )


def _may_reach_threshold(threshold: float, overlap_bound: str) -> Column:
    """Check whether the upper bound on a pair's overlap allows it to reach ``threshold``.

    A similarity of ``t`` requires an overlap of ``t / (1 + t)`` times the pair's combined weight.
    """
    min_fraction = threshold / (1 + threshold) - SINGLE_ROUNDING
    return expr(overlap_bound) >= min_fraction * (
        col("pivot.total") + col("member.total")
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    id_cols = col("pivot.doc_id").alias("pivot_id"), col("member.doc_id").alias(
        "doc_id"
    )
    return checkpoint(pairs.groupBy(*id_cols).agg(F.max("size").alias("size")))


def _verify_pairs(
    pairs: DataFrame, profiles: DataFrame, documents: int, settings: SimilaritySettings
) -> DataFrame:
    """Return the pairs whose exact weighted Jaccard similarity reaches the threshold."""

    def compute_match_mask(batch: pa.RecordBatch) -> list[bool]:
        decompress = zstandard.ZstdDecompressor().decompress
        contents = batch["content"].to_pylist() + batch["pivot_content"].to_pylist()
        unpacked = [
            (decompress(content["packed"]), content["size"]) for content in contents
        ]
        shingles = extract_shingles(
            [data[:size] for data, size in unpacked], settings.shingle_words
        )
        frequencies = np.frombuffer(
            b"".join(data[size:] for data, size in unpacked), np.int64
        )
        weights = shingles.weights(frequencies, documents)
        vectors = [
            (shingles.numbers[doc_slice], weights[doc_slice])
            for doc_slice in shingles.per_text()
        ]
        return [
            weighted_jaccard(*left, *right) >= settings.threshold - ROUNDING
            for left, right in zip(
                vectors[: len(batch)], vectors[len(batch) :], strict=True
            )
        ]

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.add(
                batch["content"].field("size"), batch["pivot_content"].field("size")
            )
            for rows in slices_by_size(sizes, BATCH_BYTES):
                yield batch[rows].select(["pivot_id", "doc_id"]).filter(
                    compute_match_mask(batch[rows])
                )

    contents = profiles.select("doc_id", "content")
    pairs_with_content = salted_join(
        pairs.join(contents, "doc_id"),
        contents.toDF("pivot_id", "pivot_content"),
        "pivot_id",
        pmod(F.hash("doc_id"), _salt_count()),
    )
    return pairs_with_content.mapInArrow(
        verify_batches, "pivot_id bigint, doc_id bigint"
    )
