"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the data directory, which also
contains the ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input
columns, regardless of their names. All stages accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, when

from rainmorrow.llm import byte_pairs
from rainmorrow.llm.decontamination import drop_contaminated
from rainmorrow.llm.jobs import fit_quality_classifier, load_tokenizer, read
from rainmorrow.llm.near_duplicates import drop_near_duplicates
from rainmorrow.llm.repeated_passages import remove_repeated_passages
from rainmorrow.llm.texts import text_or_empty, row_struct
from rainmorrow.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. It uses only text and treats null as empty."""
    return fit_quality_classifier(docs, sf_dir).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row of the first document in each cluster.

    Null and empty texts form a single cluster. Rows with a null id are retained.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents left with no words.

    ``n_chars`` is recomputed for modified texts. Input rows with no words or a null id pass
    through unchanged.
    """
    cleaned_df = remove_repeated_passages(
        docs.select("doc_id", "text", row_struct(docs)), keep=["row"]
    )
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    row = when(col("n_removed") > 0, updated_row).otherwise(col("row")).alias("row")
    return (
        cleaned_df.filter("n_removed = 0 OR n_removed < n_words")
        .select(row)
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize ``text``, replacing it with ``token_ids``, ``n_tokens`` and ``decodes_exactly``.

    ``decodes_exactly`` is true if the ids decode back to the original text. Null and empty texts
    produce no tokens.
    """
    input_df = docs.select(
        "text",
        row_struct(docs.drop("text")),
        sha2(text_or_empty(), 256).alias("digest"),
    )
    encoded_df = byte_pairs.encode(
        input_df, load_tokenizer(), keep=["row", "digest"], round_trip=True
    )
    row = col("row").withField("token_ids", col("token_ids"))
    row = row.withField("n_tokens", col("n_tokens"))
    row = row.withField("decodes_exactly", sha2("decoded", 256) == col("digest"))
    return encoded_df.select(row.alias("row")).select("row.*")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
