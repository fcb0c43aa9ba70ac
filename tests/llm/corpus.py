"""Synthetic text generators and edge-case inputs that every operator must handle."""

import hashlib
import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rainmorrow.sources.tables import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "One",
    "É é İ ſ \u00a0no\u00a0break\u2003wide\x85next\x1cline\x00nul 日本語 🙂",
    "x" * 30_000,
    "again " * 3_000,
]

# Names that collide with the operators' internal and output columns, plus some that need escaping.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "carried",
    "target",
    "body",
    "digest",
    "words",
    "text_key",
    "n_words",
    "n_tokens",
    "part",
    "SCORE",
    "shard",
    "key",
    "size",
    "_salt",
    "class_id",
    "wanted",
    "quality",
    "a.b",
    "`c`",
)


def generate_words(seed: int, length: int, vocabulary: int = 5_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{int(vocabulary ** rng.random()) * 7919:x}" for _ in range(length)]


def edited(words: list[str], *places: int, mark: str = "") -> str:
    """Join ``words`` with spaces, substituting a new word at each index in ``places``."""
    return " ".join(
        f"new{mark}{i}" if i in places else word for i, word in enumerate(words)
    )


def reference_tokenize(text: str | None, fold_case: bool = False) -> list[bytes]:
    data = (text or "").encode()
    return re.findall(rb"[^\x20\x09-\x0D]+", data.lower() if fold_case else data)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame of IDs and texts, plus a column per conflicting name."""
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    df = create_small_df(spark, records, "doc_id bigint, text string").repartition(3)
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
