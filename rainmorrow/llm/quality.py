"""Classify text quality by comparing compressed sizes under two zstandard dictionaries.

One dictionary is trained on text labelled good and one on text labelled bad. The difference in
compressed size, normalised by text length, is converted to a probability by a logistic regression
fitted on held-out labelled rows. The regression also accounts for the two kinds of text that gain
little from any dictionary: very short texts and highly repetitive ones.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, tanh, xxhash64

from rainmorrow.llm.texts import map_texts, text_or_empty, row_struct
from rainmorrow.workspace import checkpoint

SIZE_COLUMNS = "n_bytes bigint, good_bytes bigint, bad_bytes bigint"

# Smoothing constant: at this length, a text's own evidence and the short-text prior weigh equally.
SHORT_TEXT_BYTES = 64
MIN_DICTIONARY_BYTES = 1024
MIN_TRAINING_CHUNKS = 8
NEWTON_STEPS = 50
RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class QualitySettings:
    """Training and scoring settings for the classifier.

    ``sample_rows`` caps the labelled rows used for fitting: half train the dictionaries and half
    calibrate the regression. Each dictionary is trained on at most ``sample_chunks`` chunks.
    Texts are compressed in chunks of about ``chunk_bytes``, because on longer input back-references
    into the text would outweigh the dictionary. Scores of ``threshold`` or more are predicted good.
    """

    sample_rows: int = 20_000
    sample_chunks: int = 8_000
    chunk_bytes: int = 1024
    dictionary_bytes: int = 112_640
    level: int = 3
    threshold: float = 0.3


DEFAULT_SETTINGS = QualitySettings()


@dataclass(frozen=True)
class CompressionClassifier:
    """A quality classifier using two size-limited dictionaries and a logistic regression."""

    good_dictionary: bytes
    bad_dictionary: bytes
    settings: QualitySettings
    coefficients: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: QualitySettings = DEFAULT_SETTINGS,
    ) -> "CompressionClassifier":
        """Fit a classifier on ``labels`` (``doc_id``, and ``quality`` 1 for good or 0 for bad).

        Invalid or null labels, labels without a document and documents with conflicting labels are
        ignored. For a duplicate id, only the text that sorts first is used, so the sample stays
        within its row limit. A class without text gets an empty dictionary. With no labels, all
        scores are 0.5.
        """
        sample = _labelled_sample(docs, labels, settings.sample_rows)
        chunks_by_class = [
            _sampled_chunks(
                sample.filter(f"NOT calibrates AND quality = {label}"), settings
            )
            for label in (1, 0)
        ]
        uncalibrated = cls(*_train_dictionaries(chunks_by_class, settings), settings)
        sizes = uncalibrated.compressed_sizes(
            sample.filter("calibrates"), keep=["quality"]
        )
        examples = np.array(
            sorted(sizes.select("quality", *_regression_features()).collect())
        ).reshape(-1, 5)
        return replace(
            uncalibrated,
            coefficients=_fit_logistic_regression(examples[:, 1:], examples[:, 0]),
        )

    def compressed_sizes(
        self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Compute each text's raw ``n_bytes`` and compressed ``good_bytes`` and ``bad_bytes``."""
        dictionaries = (self.good_dictionary, self.bad_dictionary)
        settings = self.settings

        def compute_sizes(texts: list[bytes]) -> list[list[int]]:
            chunked = [_split_evenly(text, settings.chunk_bytes) for text in texts]
            sizes = [[len(text) for text in texts]]
            for dictionary in dictionaries:
                compress = _make_compressor(dictionary, settings.level).compress
                sizes.append(
                    [sum(map(len, map(compress, chunks))) for chunks in chunked]
                )
            return sizes

        return map_texts(docs, compute_sizes, SIZE_COLUMNS, keep)

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``keep`` columns, sizes, ``score`` (0 to 1) and ``predicted`` for each row.

        Scores depend only on the text, so duplicate rows score the same and ids may be null. A null
        text is treated as empty, and scores like the shortest labelled texts. Output columns
        replace existing columns of the same name.
        """
        scored = self.compressed_sizes(docs, keep).withColumn(
            "score", self._probability()
        )
        is_good = col("score") >= self.settings.threshold
        return scored.withColumn("predicted", is_good.cast("int"))

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Return the rows that ``score`` predicts to be good, with all columns unchanged."""
        packed_rows = docs.select("text", row_struct(docs))
        return (
            self.score(packed_rows, keep=["row"])
            .filter("predicted = 1")
            .select("row.*")
        )

    def _probability(self) -> Column:
        terms = zip(self.coefficients, _regression_features(), strict=True)
        return (
            1 + tanh(sum(coefficient * feature for coefficient, feature in terms) / 2)
        ) / 2


def _regression_features() -> list[Column]:
    """Return the features: intercept, normalised bytes saved, shortness and compression ratio."""
    length = col("n_bytes") + SHORT_TEXT_BYTES
    bytes_saved = col("bad_bytes") - col("good_bytes")
    return [
        lit(1.0),
        bytes_saved / length,
        SHORT_TEXT_BYTES / length,
        col("good_bytes") / length,
    ]


def _labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, before reading any text."""
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter(col("quality").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    # Split by text hash so duplicates cannot leak from the training set into the calibration set,
    # which would make the regression overconfident.
    return checkpoint(deduplicated.withColumn("calibrates", xxhash64("text") % 2 == 0))


def _sampled_chunks(texts: DataFrame, settings: QualitySettings) -> list[bytes]:
    chunk_size = settings.chunk_bytes
    sample = (
        texts.filter("text != ''")
        .selectExpr("binary(text) AS bytes")
        .selectExpr(
            "bytes", f"explode(sequence(1, length(bytes), {chunk_size})) AS start"
        )
        .selectExpr(f"substring(bytes, start, {chunk_size}) AS chunk")
        .distinct()
        .orderBy(xxhash64("chunk"), "chunk")
        .limit(settings.sample_chunks)
    )
    return [bytes(row.chunk) for row in sample.collect()]


def _train_dictionaries(
    chunks_by_class: Sequence[list[bytes]], settings: QualitySettings
) -> Iterator[bytes]:
    """Train one compression dictionary per class.

    Both are capped at a size the minority class can fill; otherwise the larger dictionary would
    always compress better.
    """
    minority_bytes = min(sum(map(len, chunks)) for chunks in chunks_by_class)
    size = min(
        settings.dictionary_bytes, max(minority_bytes // 2, MIN_DICTIONARY_BYTES)
    )
    for chunks in chunks_by_class:
        if len(chunks) < MIN_TRAINING_CHUNKS or sum(map(len, chunks)) <= size:
            yield b"".join(chunks)[:size]
        else:
            training_params = {
                "k": 200,
                "d": 6,
                "split_point": 1.0,
                "level": settings.level,
            }
            yield zstandard.train_dictionary(size, chunks, **training_params).as_bytes()


def _make_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        level, zstd_dict, write_content_size=False, write_dict_id=False
    )


def _split_evenly(text: bytes, max_bytes: int) -> list[bytes]:
    count = -(-len(text) // max_bytes)
    return [
        text[len(text) * i // count : len(text) * (i + 1) // count]
        for i in range(count)
    ]


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression using Newton's method.

    The ridge penalty keeps the weights finite on linearly separable data.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + RIDGE_PENALTY * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (probs - labels) + RIDGE_PENALTY * weights
        )
        weights = min(
            (weights - step / 4**backtracks for backtracks in range(8)), key=loss
        )
    return tuple(weights.tolist())
