"""Test the output of each corpus pipeline stage on materialized tables and edge-case rows."""

import pandas as pd
import pytest

import corpus_pipeline
from rainmorrow.llm.byte_pairs import decode
from rainmorrow.llm.jobs import load_tokenizer
from rainmorrow.workspace import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, edited, generate_words


@pytest.fixture
def side_tables(tmp_path) -> str:
    """Write labels marking even IDs below 60 as low quality, and a one-item synthetic benchmark."""
    labels = pd.DataFrame({"doc_id": range(60), "quality": [0, 1] * 30})
    labels.to_parquet(tmp_path / "labels.parquet")
    benchmark = pd.DataFrame(
        {"item_id": [1], "text": [edited(generate_words(500, 40))]}
    )
    benchmark.to_parquet(tmp_path / "benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_documents(spark, side_tables):
    clean_docs = {
        doc_id: edited(generate_words(doc_id, 200)) for doc_id in range(1, 80, 2)
    }
    # Synthetic documents that the quality filter should drop.
    low_quality_docs = {
        doc_id: "!! ".join(generate_words(doc_id, 200)).upper()
        for doc_id in range(0, 80, 2)
    }
    injected_docs = {
        100: clean_docs[1],
        101: edited(generate_words(3, 200), 90),
        102: edited(generate_words(102, 150) + generate_words(5, 60)),
        103: edited(generate_words(7, 100) + generate_words(9, 100)),
        104: edited(
            generate_words(104, 90) + generate_words(500, 40) + generate_words(105, 90)
        ),
    }
    rows = [
        *clean_docs.items(),
        *low_quality_docs.items(),
        *injected_docs.items(),
        (1, clean_docs[1]),
        (None, clean_docs[11]),
    ]
    docs_df = make_documents_df(spark, [*rows, *enumerate(EDGE_CASE_TEXTS, 200)])
    docs_df = docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    expected_dtypes, remaining_ids, dropped_by_stage = (
        docs_df.dtypes,
        {*clean_docs, *low_quality_docs, *injected_docs, None},
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, side_tables))
        assert docs_df.dtypes == expected_dtypes
        dropped_by_stage.append(
            remaining_ids - {row.doc_id for row in docs_df.collect()}
        )
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [set(low_quality_docs), {100, 101}, {103}, {104}]

    decoded_df = decode(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, side_tables), load_tokenizer()
    )
    actual = [row for row in decoded_df.collect() if row.doc_id in remaining_ids]
    expected = clean_docs | {
        102: edited(generate_words(102, 150)),
        None: clean_docs[11],
    }
    assert {row.doc_id: row.decoded.decode() for row in actual} == expected
    assert len(actual) == len(expected)
    assert all(
        row.decodes_exactly and row.n_chars == len(row.decoded) for row in actual
    )


def test_handles_empty_corpus(spark, side_tables):
    make_documents_df(spark, []).write.parquet(f"{side_tables}/documents.parquet")
    assert corpus_pipeline.run(spark, side_tables).count() == 0
