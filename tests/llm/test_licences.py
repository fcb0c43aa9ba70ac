"""Test that licence names and modified licence texts are detected at the correct offsets."""

import pytest

from rainmorrow.llm.jobs import licence_report
from rainmorrow.llm.licence_texts import WORDINGS
from rainmorrow.llm.licences import LicenceScanner, scan_licences
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, edited, generate_words
from tests.support import assert_matches_definition, assert_same_rows

SCANNER = LicenceScanner()


def find_template_spans(text: str) -> list:
    _, (spans,), _, _ = SCANNER.scan([text.encode()])
    return [span for span in spans if span.template >= SCANNER.name_count]


@pytest.mark.parametrize(
    ("label", "wording"), WORDINGS, ids=[label for label, _ in WORDINGS]
)
def test_distinguishes_licence_in_comment_from_similar_licences(label, wording):
    comment = wording.upper().replace("\n", "\n# ")
    (span,) = find_template_spans(
        f"{edited(generate_words(1, 17))} {comment} {edited(generate_words(2, 9))}"
    )
    assert (span.label, span.first_word, span.coverage) == (label, 17, 1.0)


def test_matches_are_chained_across_edits_but_not_across_long_gaps():
    words = dict(WORDINGS)["mit"].split()
    modified_text = edited(
        words[:60] + ["quite", "freely"] + words[60:100] + words[104:], 20, 130
    )
    (span,) = find_template_spans(modified_text)
    assert span.label == "mit" and 0.9 < span.coverage < 1 and span.first_word == 0
    assert len(find_template_spans(f"{modified_text} {modified_text}")) == 2
    chunks = [edited(words[start : start + 55]) for start in (0, 55, 110)]
    assert find_template_spans(f" {edited(generate_words(3, 40))} ".join(chunks)) == []
    assert find_template_spans(" ".join(reversed(chunks))) == []


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "the MIT"),
        (1, "license cc_BY-NC"),
        (1, "cc bye"),
    ]
    result_df = scan_licences(make_documents_df(spark, rows), keep=["doc_id", "SCORE"])
    word_counts = [0, 0, 0, 1, 9, 1, 3_000, 2]
    expected = [
        (row[0], count, [], 0.0) for row, count in zip(rows, word_counts, strict=False)
    ]
    expected += [(1, 4, ["cc-by", "cc-by-nc"], 1.0), (1, 2, [], 0.0)]
    assert_same_rows(result_df.drop("spans").collect(), expected)
    assert scan_licences(make_documents_df(spark, [])).count() == 0


def test_job_matches_reference_sql_for_licence_name_positions(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(wording for _, wording in WORDINGS),
        "cc by cc by, MIT\nLicense; gnu GNU general-public license apache",
        "license émit license mit\u00a0license general public license",
    ]
    make_documents_df(spark, enumerate(texts)).select(
        "doc_id", "text"
    ).toPandas().to_parquet(tmp_path / "documents.parquet")
    report_df = licence_report(spark, str(tmp_path))
    assert_matches_definition(
        report_df.drop("labels", "score"), "licence_name_places", str(tmp_path)
    )
    for row in report_df.where("n_base > 0").collect():
        assert (
            set(row.base_labels.split(",")) <= set(row.labels.split(","))
            and row.score == 1
        )
