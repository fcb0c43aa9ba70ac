"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Texts are split on whitespace, ASCII-lowercased and terminated with an end token. N-grams are
identified by 59-bit hashes. Every n-gram in the corpus is counted and stored in bounded-size
shards, so the shard count grows with the corpus. Alongside its filter, each shard stores exact
unigram counts, which provide a baseline for evaluating the model.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, length, posexplode

from rainmorrow.llm.blocks import Blocks, block_count
from rainmorrow.llm.count_filter import build_filter, level_lower_bounds, read_levels
from rainmorrow.llm.exchange import (
    MESSAGE_COLUMNS,
    ShuffleRouter,
    apply_per_target,
    range_shard_ids,
    unpack,
)
from rainmorrow.llm.kernels import (
    lengths_to_offsets,
    group_values,
    concat_ranges,
    run_starts,
    top_bits,
)
from rainmorrow.llm.texts import (
    Output,
    as_bytes,
    prepare_for_python_worker,
    map_texts,
    split_batches,
    total_text_bytes,
)
from rainmorrow.llm.words import split_words, window_hashes
from rainmorrow.workspace import checkpoint

BROADCAST_LIMIT_BYTES = 256 * 2**20
# Scoring needs about 40x the text size in working memory, in addition to the model.
SCORING_BATCH_BYTES = 3 * 2**19

# A key is a hash followed by three bits that store the n-gram length minus one.
KEY_BITS, LENGTH_BITS = 62, 3
MAX_ORDER = 2**LENGTH_BITS
END_TOKEN = 1

SHARD_CONTENT = ("filter", "tokens", "token_counts")
SHARD_COLUMNS = """
    target int, filter binary, tokens binary, token_counts binary,
    distinct array<bigint>, occurrences array<bigint>
"""
SCORE_COLUMNS = "n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class ModelSettings:
    """``order`` is the maximum n-gram length. Counts within a factor of ``base`` may share a level.

    At 10 ``bits_per_entry``, the false positive rate is about 1%. Each order is interpolated with
    the next lower order: a context seen ``c`` times has the weight
    ``context_weight * c / (c + context_prior)``.
    """

    order: int = 2
    base: float = 2.0
    bits_per_entry: float = 10
    context_weight: float = 0.4
    context_prior: float = 10

    def __post_init__(self):
        if not (
            1 <= self.order <= MAX_ORDER
            and self.base > 1
            and 0 <= self.context_weight < 1
        ):
            raise ValueError(
                f"{self} needs an order up to {MAX_ORDER}, base > 1 and a weight < 1"
            )


DEFAULT_SETTINGS = ModelSettings()


@dataclass(frozen=True)
class Smoothing:
    """Converts levels to smoothed probabilities. ``means[n - 1, level]`` is the mean count of the
    n-grams at that level, so the quantised counts sum to the true total."""

    settings: ModelSettings
    means: np.ndarray
    train_tokens: int
    vocabulary_size: int

    def scores(
        self, texts: list[bytes], look_up: Callable[[np.ndarray], np.ndarray]
    ) -> list:
        """Compute ``SCORE_COLUMNS`` for each text.

        ``look_up`` takes sorted, distinct keys and returns their levels and exact counts.
        """
        offsets, ends, keys = _ngrams(texts, self.settings.order)
        groups = group_values(np.concatenate(keys))
        levels, exact_counts = look_up(groups.keys)
        key_indices = np.split(
            groups.numbers(), lengths_to_offsets([len(k) for k in keys])[1:-1]
        )
        denominator = self.train_tokens + self.vocabulary_size + 1

        counts = self.means[0, levels[key_indices[0]]]
        probs = (counts + 1) / denominator
        for means, end, indices in zip(
            self.means[1:], ends[1:], key_indices[1:], strict=True
        ):
            context = counts[end - 1]
            # Cap each count at its prefix and suffix counts, which removes many false positives.
            counts[end] = np.minimum(
                means[levels[indices]], np.minimum(context, counts[end])
            )
            weight = self.settings.context_weight / (
                context + self.settings.context_prior
            )
            probs[end] = weight * counts[end] + (1 - weight * context) * probs[end]

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            values[offsets[:-1]] = 0
            return np.add.reduceat(values, offsets[:-1])

        exact_counts = exact_counts[key_indices[0]]
        terms = [
            np.sign(exact_counts),
            np.log10((exact_counts + 1) / denominator),
            np.log10(probs),
        ]
        return [np.diff(offsets) - 1, *map(sum_per_text, terms)]


@dataclass(frozen=True)
class BloomLanguageModel:
    """A model partitioned into ``shard_count`` key ranges, one ``shards`` row per non-empty one."""

    shards: DataFrame
    shard_count: int
    size_in_bytes: int
    smoothing: Smoothing

    @classmethod
    def fit(cls, docs: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS):
        """Count the n-grams in all texts, including duplicate rows. Nulls count as empty texts."""
        num_shards = block_count(
            docs.sparkSession, total_text_bytes(docs) * settings.order // 4
        )
        router = ShuffleRouter(num_shards)

        def emit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                offsets, _, (unigrams, *higher_orders) = _ngrams(
                    as_bytes(batch["text"]), settings.order
                )
                ngram_keys = np.concatenate(
                    [np.delete(unigrams, offsets[:-1]), *higher_orders]
                )
                keys, counts = np.unique(ngram_keys, return_counts=True)
                records = [range_shard_ids(keys, KEY_BITS, num_shards), keys, counts]
                yield from router.post(
                    TaskContext.get().partitionId(), records
                ).to_batches()

        def build_from_messages(shard_id: int, messages: pa.Table) -> pa.Table:
            return _build_shard(shard_id, *unpack(messages)[1:], settings)

        partial_counts = router.deliver(
            prepare_for_python_worker(docs).mapInArrow(emit_counts, MESSAGE_COLUMNS)
        )
        shards = checkpoint(
            apply_per_target(
                num_shards, build_from_messages, SHARD_COLUMNS, partial_counts
            )
        )
        size_in_bytes = (
            shards.agg(F.sum(sum(map(length, SHARD_CONTENT)))).first()[0] or 0
        )
        return cls(shards, num_shards, size_in_bytes, _fit_smoothing(shards, settings))

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return ``keep``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the log10 probability of the full text under this model, and ``base_score``
        under an exact add-one unigram model. ``n_known`` counts the tokens seen in training. A null
        or empty text is a single end token. Rows are scored independently, so duplicates and null
        IDs are allowed. Output columns overwrite existing columns of the same name.

        A model of up to ``BROADCAST_LIMIT_BYTES`` is broadcast to avoid a shuffle. For a larger
        model, lookup keys are shuffled to the shards instead. Both give the same scores.
        """
        if self.size_in_bytes <= BROADCAST_LIMIT_BYTES:
            return self._score_by_broadcast(docs, keep)
        return self._score_at_shards(docs, keep)

    def _score_by_broadcast(self, docs: DataFrame, keep: Sequence[str]) -> DataFrame:
        smoothing = self.smoothing
        num_shards = self.shard_count
        max_level = self._highest_level()
        sc = docs.sparkSession.sparkContext
        broadcast_shards = {
            target: sc.broadcast(content)
            for target, *content in self.shards.select(
                "target", *SHARD_CONTENT
            ).toLocalIterator()
        }

        def look_up(keys: np.ndarray) -> np.ndarray:
            results = np.zeros((2, len(keys)), dtype=np.int64)
            shard_ids = range_shard_ids(keys, KEY_BITS, num_shards)
            for start, end in pairwise([*run_starts(shard_ids), len(keys)]):
                if shard := broadcast_shards.get(shard_ids[start]):
                    results[:, start:end] = _probe_shard(
                        keys[start:end], max_level, *shard.value
                    )
            return results

        score_texts = partial(smoothing.scores, look_up=look_up)
        return map_texts(docs, score_texts, SCORE_COLUMNS, keep, SCORING_BATCH_BYTES)

    def _score_at_shards(self, docs: DataFrame, keep: Sequence[str]) -> DataFrame:
        smoothing = self.smoothing
        max_level = self._highest_level()
        output = Output.of(docs, keep, SCORE_COLUMNS)

        def extract_keys(rows: pa.Table) -> list[np.ndarray]:
            keys = _ngrams(as_bytes(rows["text"]), smoothing.settings.order)[2]
            return [group_values(np.concatenate(keys)).keys]

        def query_shard(keys: np.ndarray, shard: pa.Table) -> list[np.ndarray]:
            content = (b"".join(shard[name].to_pylist()) for name in SHARD_CONTENT)
            levels, exact_counts = _probe_shard(keys, max_level, *content)
            return [levels > 0, levels, exact_counts]

        def score_block(rows: pa.Table, messages: pa.Table) -> pa.Table:
            def look_up(keys: np.ndarray) -> np.ndarray:
                results = np.zeros((2, len(keys)), dtype=np.int64)
                records = unpack(messages, 4)
                results[:, records[1]] = records[2:]
                return results

            return output.table(rows, smoothing.scores(as_bytes(rows["text"]), look_up))

        blocks = Blocks.of(docs, output.carried())
        responses = blocks.consult(
            extract_keys, query_shard, KEY_BITS, self.shard_count, self.shards
        )
        return output.flatten(blocks.apply(score_block, output.schema, responses))

    def _highest_level(self) -> int:
        return self.smoothing.means.shape[1] - 1


def _ngrams(texts: list[bytes], order: int) -> tuple[np.ndarray, list, list]:
    """Return the text offsets, and the n-gram end positions and keys for each order.

    Each text is also prefixed with the end token, which is its initial context and is never scored.
    """
    words = split_words(texts, fold_case=True)
    offsets = lengths_to_offsets(words.counts() + 2)
    tokens = np.full(offsets[-1], END_TOKEN, dtype=np.uint64)
    tokens[concat_ranges(offsets[:-1] + 1, words.counts())] = words.hashes()
    ends, keys = [], []
    for context_length in range(order):
        _, starts, hashes = window_hashes(tokens, offsets, context_length + 1)
        ends.append(starts + context_length)
        keys.append(
            top_bits(hashes, KEY_BITS - LENGTH_BITS) << LENGTH_BITS | context_length
        )
    return offsets, ends, keys


def _build_shard(
    shard_id: int, keys: np.ndarray, partial_counts: np.ndarray, settings: ModelSettings
) -> pa.Table:
    ngrams = group_values(keys)
    counts = ngrams.reduce(np.add, partial_counts)
    bounds = level_lower_bounds(settings.base)
    levels = np.searchsorted(bounds, counts, "right") - 1
    context_lengths = ngrams.keys % MAX_ORDER
    bins = context_lengths * len(bounds) + levels
    num_bins = settings.order * len(bounds)
    return pa.table(
        {
            "target": pa.array([shard_id], pa.int32()),
            "filter": [build_filter(ngrams.keys, levels, settings.bits_per_entry)],
            "tokens": [ngrams.keys[context_lengths == 0].tobytes()],
            "token_counts": [counts[context_lengths == 0].tobytes()],
            "distinct": [np.bincount(bins, minlength=num_bins)],
            "occurrences": [np.bincount(bins, counts, num_bins).astype(np.int64)],
        }
    )


def _fit_smoothing(shards: DataFrame, settings: ModelSettings) -> Smoothing:
    """Fit smoothing from the shard histograms, collecting one row per order and level."""
    bins = shards.select(posexplode(arrays_zip("distinct", "occurrences")))
    totals = (
        bins.groupBy("pos")
        .agg(F.sum("col.distinct"), F.sum("col.occurrences"))
        .collect()
    )
    bounds = level_lower_bounds(settings.base)
    distinct, occurrences = np.zeros((2, settings.order, len(bounds)), dtype=np.int64)
    for bin_index, *sums in totals:
        distinct.flat[bin_index], occurrences.flat[bin_index] = sums
    means = np.where(distinct > 0, occurrences / np.maximum(distinct, 1), bounds)
    return Smoothing(settings, means, int(occurrences[0].sum()), int(distinct[0].sum()))


def _probe_shard(
    keys: np.ndarray, max_level: int, bloom: bytes, tokens: bytes, token_counts: bytes
) -> list[np.ndarray]:
    """Return each key's level in a shard's Bloom filter, and its exact count if it is a unigram."""
    exact_counts = np.zeros(len(keys), dtype=np.int64)
    if len(vocab := np.frombuffer(tokens, np.int64)):
        unigram_idx = np.flatnonzero(keys % MAX_ORDER == 0)
        pos = np.searchsorted(vocab[:-1], keys[unigram_idx])
        exact_counts[unigram_idx] = np.frombuffer(token_counts, np.int64)[pos] * (
            vocab[pos] == keys[unigram_idx]
        )
    return [read_levels(bloom, keys, max_level), exact_counts]
