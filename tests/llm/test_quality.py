"""Tests for the compression-based quality classifier on held-out labels."""

import numpy as np
import pytest

from rainmorrow.llm.jobs import quality_scores
from rainmorrow.llm.quality import CompressionClassifier, QualitySettings
from rainmorrow.sources.tables import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_words
from tests.support import pairwise_auc


def make_synthetic_text(seed: int) -> str:
    """Return plain text for an odd seed and uppercase spam-like text for an even seed."""
    return (
        " ".join(generate_words(seed, 200))
        if seed % 2
        else "!! ".join(generate_words(seed, 200)).upper()
    )


def make_labels_df(spark, labels):
    records = [
        {"doc_id": doc_id, "quality": quality, "text": "mine"}
        for doc_id, quality in labels
    ]
    return create_small_df(spark, records, "doc_id bigint, quality int, text string")


def test_job_ranks_and_calibrates_held_out_labels(spark, medium_data):
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet")
    holdout = (
        quality_scores(spark, medium_data)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (holdout.predicted == (holdout.score >= 0.3)).all()
    assert pairwise_auc(holdout.quality.to_numpy(), holdout.score.to_numpy()) > 0.9
    assert np.mean(holdout.predicted == holdout.quality) > 0.93
    assert holdout.score.mean() == pytest.approx(holdout.quality.mean(), abs=0.06)


def test_fit_and_score_handle_edge_case_rows_and_labels(spark):
    rows = [(n, make_synthetic_text(n)) for n in range(80)]
    labels = [(n, n % 2) for n in range(60)]
    settings = QualitySettings(sample_rows=50)
    model = CompressionClassifier.fit(
        make_documents_df(spark, rows), make_labels_df(spark, labels), settings
    )

    rows += [
        *rows[:5],
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, make_synthetic_text(81)),
    ]
    labels += [*labels[:5], (70, None), (71, 7), (72, 0), (72, 1), (None, 0), (999, 1)]
    docs_df = make_documents_df(spark, reversed(rows))
    assert (
        CompressionClassifier.fit(docs_df, make_labels_df(spark, labels), settings)
        == model
    )

    scored_rows = model.score(docs_df, keep=["doc_id", "SCORE"]).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [round(scores[n]) for n in (*range(60, 80), None)] == [0, 1] * 10 + [1]
    assert scores[100] == scores[101]
    filtered_df = model.keep_good(docs_df)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == sum(
        row.predicted for row in scored_rows
    )


def test_model_fitted_without_labels_keeps_all_documents(spark):
    model = CompressionClassifier.fit(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert model.score(make_documents_df(spark, [(1, "text")])).first()[-2:] == (0.5, 1)
    assert model.score(make_documents_df(spark, [])).count() == 0


def test_fit_samples_one_text_per_doc_id(spark):
    ids_df = spark.range(20).toDF("doc_id")
    labels_df = ids_df.selectExpr("doc_id", "doc_id % 2 AS quality")
    docs_df = ids_df.selectExpr(
        "doc_id", "repeat(concat('a word ', doc_id, ' '), 9) AS text"
    )
    duplicate_id_df = spark.range(300).selectExpr(
        "0L AS doc_id", "concat('more of one id ', id) AS text"
    )
    model = CompressionClassifier.fit(docs_df.union(duplicate_id_df), labels_df)
    assert model == CompressionClassifier.fit(docs_df, labels_df)
