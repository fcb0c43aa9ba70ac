"""Test the Bloom filter language model against a Counter-based reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from statistics import fmean

import duckdb
import pyarrow as pa
import pytest

from rainmorrow import sql_definitions
from rainmorrow.llm.jobs import language_model_scores
from rainmorrow.llm.language_model import BloomLanguageModel, ModelSettings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_tokenize,
    generate_words,
)
from tests.support import assert_same_rows


def ngrams_ending_at_each_token(text: str | None, order: int) -> list[list[tuple]]:
    tokens = [None, *reference_tokenize(text, fold_case=True), None]
    ends = range(2, len(tokens) + 1)
    return [
        [tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)]
        for end in ends
    ]


def reference_scores(
    train_texts: list, texts: list, settings: ModelSettings
) -> list[tuple]:
    train_ngrams = [
        ngrams
        for text in train_texts
        for ngrams in ngrams_ending_at_each_token(text, settings.order)
    ]
    counts = Counter(ngram for ngrams in train_ngrams for ngram in ngrams)
    counts_by_level = defaultdict(list)
    for ngram, count in counts.items():
        counts_by_level[len(ngram), count.bit_length()].append(count)
    level_means = {level: fmean(values) for level, values in counts_by_level.items()}
    smoothed_total = len(train_ngrams) + len({ngrams[0] for ngrams in train_ngrams}) + 1

    def get_quantised_count(ngram: tuple) -> float:
        mean = level_means.get((len(ngram), counts[ngram].bit_length()), 0)
        return (
            mean
            if len(ngram) == 1
            else min(
                mean, get_quantised_count(ngram[1:]), get_quantised_count(ngram[:-1])
            )
        )

    def compute_probability(unigram: tuple, *higher_order_ngrams: tuple) -> float:
        probability = (get_quantised_count(unigram) + 1) / smoothed_total
        for ngram in higher_order_ngrams:
            if context_count := get_quantised_count(ngram[:-1]):
                weight = (
                    settings.context_weight
                    * context_count
                    / (context_count + settings.context_prior)
                )
                probability = (
                    weight * get_quantised_count(ngram) / context_count
                    + (1 - weight) * probability
                )
        return probability

    scores = []
    for text in texts:
        doc_ngrams = ngrams_ending_at_each_token(text, settings.order)
        base_score = sum(
            math.log10((counts[ngrams[0]] + 1) / smoothed_total)
            for ngrams in doc_ngrams
        )
        score = sum(math.log10(compute_probability(*ngrams)) for ngrams in doc_ngrams)
        scores.append(
            (
                len(doc_ngrams),
                sum(ngrams[0] in counts for ngrams in doc_ngrams),
                base_score,
                score,
            )
        )
    return scores


def test_scores_match_reference_without_false_positives(spark, any_size):
    train_texts = [
        " ".join(generate_words(seed % 20, 150, 40)) for seed in range(30)
    ] + EDGE_CASE_TEXTS
    texts = [
        *train_texts[::4],
        *EDGE_CASE_TEXTS,
        "ONE unseen É",
        " ".join(generate_words(99, 200, 60)),
    ]
    ids = [None, 7, 7, *range(-1, len(texts) - 4)]
    settings = ModelSettings(order=3, bits_per_entry=400)
    model = BloomLanguageModel.fit(
        make_documents_df(spark, enumerate(train_texts)), settings
    )
    scored_df = model.score(
        make_documents_df(spark, zip(ids, texts, strict=True)),
        ["doc_id", "SCORE", "a.b"],
    )
    expected = zip(ids, reference_scores(train_texts, texts, settings), strict=True)
    assert_same_rows(
        scored_df.collect(), [(doc_id, "mine", *row) for doc_id, row in expected]
    )


def test_held_out_text_scores_higher_than_reversed_text(spark):
    def generate_sentences(seed: int) -> list[str]:
        return [
            word
            for noun in generate_words(seed, 60, 30)
            for word in ("see", "the", noun, "run")
        ]

    train_df = make_documents_df(
        spark, [(seed, " ".join(generate_sentences(seed))) for seed in range(40)]
    )
    model = BloomLanguageModel.fit(train_df)
    held_out_words = generate_sentences(100)
    test_df = make_documents_df(
        spark, [(1, " ".join(held_out_words)), (2, " ".join(reversed(held_out_words)))]
    )
    original_row, reversed_row = sorted(model.score(test_df).collect())
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert original_row.score > original_row.base_score > reversed_row.score


def test_handles_empty_inputs(spark, any_size):
    model = BloomLanguageModel.fit(make_documents_df(spark, []))
    assert model.score(make_documents_df(spark, [])).count() == 0
    assert model.score(make_documents_df(spark, [(1, "a b")])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]


def test_job_matches_unigram_reference_sql(spark, small_data):
    scored_rows = language_model_scores(spark, small_data).collect()
    held_out = [zlib.crc32(str(row.doc_id).encode()) % 7 == 2 for row in scored_rows]
    conn = duckdb.connect()
    conn.read_parquet(f"{small_data}/documents.parquet").create_view("documents")
    folds = pa.table(
        {"doc_id": [row.doc_id for row in scored_rows], "held_out": held_out}
    )
    expected = conn.register("folds", folds).sql(
        sql_definitions.render_sql("unigram_scores")
    )
    assert_same_rows([row[:-1] for row in scored_rows], expected.fetchall())
    assert all(-math.inf < row.score < 0 for row in scored_rows)
