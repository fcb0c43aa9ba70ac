"""Jobs that run the corpus operators on a directory of tables and return compact reports."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, regexp_replace, sha2, trim

from rainmorrow.llm import byte_pairs
from rainmorrow.llm.decontamination import benchmark_matches
from rainmorrow.llm.language_model import BloomLanguageModel
from rainmorrow.llm.licence_texts import FAMILY_NAMES
from rainmorrow.llm.licences import scan_licences
from rainmorrow.llm.near_duplicates import duplicate_classes
from rainmorrow.llm.quality import CompressionClassifier
from rainmorrow.llm.repeated_passages import remove_repeated_passages
from rainmorrow.llm.sharding import assign_shards, rendezvous_shard
from rainmorrow.llm.texts import text_or_empty
from rainmorrow.llm.vector_search import nearest_neighbours
from rainmorrow.sources.tables import table_path

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
RECORD_HEADER_BYTES = 16


def read(spark: SparkSession, data: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data, table))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null IDs match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def load_tokenizer(directory: str | None = None) -> byte_pairs.Tokenizer:
    """Load the multilingual tokenizer from ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return byte_pairs.Tokenizer.from_file(
        Path(directory or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def fit_quality_classifier(docs: DataFrame, data: str) -> CompressionClassifier:
    """Train on the ``labels`` table in ``data``, holding out a fifth as a test set."""
    labels = read(docs.sparkSession, data, "labels")
    return CompressionClassifier.fit(docs, labels.filter(~in_fold(0, 5)))


def language_model_scores(spark: SparkSession, data: str) -> DataFrame:
    """Score each document with a language model trained on six sevenths of the corpus."""
    docs = read(spark, data, "documents").withColumn("held_out", in_fold(2, 7))
    model = BloomLanguageModel.fit(docs.filter("NOT held_out"))
    train_tokens = (
        lit(model.smoothing.train_tokens).cast("bigint").alias("train_tokens")
    )
    return model.score(docs, keep=["doc_id", "held_out"]).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def similar_embeddings(
    spark: SparkSession, data: str, every: int = 50, k: int = 5
) -> DataFrame:
    """Find the ``k`` nearest neighbours, excluding self, of each ID divisible by ``every``."""
    embeddings = read(spark, data, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % every == 0), k
    )


def quality_scores(spark: SparkSession, data: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    docs = read(spark, data, "documents")
    scored = fit_quality_classifier(docs, data).score(docs)
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def repeated_passage_report(spark: SparkSession, data: str) -> DataFrame:
    """Report each document's count of words removed as duplicates and a digest of the rest."""
    cleaned = remove_repeated_passages(read(spark, data, "documents"))
    single_spaced = trim(
        regexp_replace(text_or_empty(), r"[\t-\r][\t-\r ]*| [\t-\r ]+", " ")
    )
    digest = sha2(single_spaced, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def near_duplicate_classes(spark: SparkSession, data: str) -> DataFrame:
    """Report each document's near-duplicate class and whether it duplicates an earlier document."""
    classes = duplicate_classes(read(spark, data, "documents"))
    return classes.selectExpr(
        "doc_id", "class_id", "doc_id != class_id AS is_duplicate"
    )


def token_digests(
    spark: SparkSession, data: str, tokenizers: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token IDs and decoded bytes."""
    docs = read(spark, data, "documents")
    return byte_pairs.encode(
        docs, load_tokenizer(tokenizers), round_trip=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(concat_ws(',', cast(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def licence_report(spark: SparkSession, data: str) -> DataFrame:
    """Report the licences in each document. The base columns count only the four family names."""
    scanned = scan_licences(read(spark, data, "documents"))
    base_spans = F.filter("spans", lambda span: span["template"] < len(FAMILY_NAMES))
    return scanned.withColumn("base", base_spans).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def contamination_report(spark: SparkSession, data: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and maximum similarity."""
    matches = benchmark_matches(
        read(spark, data, "documents"), read(spark, data, "benchmark")
    )
    return matches.selectExpr(
        "doc_id",
        "contaminated",
        "size(matches) AS n_items",
        "array_join(cast(matches.item_id AS array<string>), ',') AS items",
        "coalesce(array_max(matches.similarity), 0D) AS similarity",
    )


def shard_manifest(spark: SparkSession, data: str, shards: int = 40) -> DataFrame:
    """Report each document's shard under ``shards`` and ``shards + 1`` equally weighted shards."""
    content = text_or_empty().cast("binary")
    records = read(spark, data, "documents").select(
        "doc_id",
        (length(content).cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    rebalanced_shard = rendezvous_shard(col("doc_id"), [1] * (shards + 1))
    return assign_shards(records, [1] * shards).withColumn(
        "grown_shard", rebalanced_shard
    )
