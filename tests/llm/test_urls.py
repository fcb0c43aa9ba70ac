"""Tests for URL rules and the blocklist, using synthetic URLs with hand-computed results."""

import pytest

from rainmorrow.llm.urls import ScreenedList, classify_urls
from rainmorrow.sources.tables import create_small_df
from tests.support import assert_same_rows, physical_plan

RULES = [
    ("allow", "org", "/"),
    ("block", "Example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "example.org", "/en/1"),
    ("block", "test", None),
    ("maybe", "net", "/"),
    ("block", None, "/"),
]
LISTED_URLS = [
    "https://www.bad.invalid/a/?y=2&x=1",
    "http://example.org/de",
    None,
    "no host",
] * 2
CASES = [
    (
        "https://A.Example.ORG/es/1?q#f",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
        False,
    ),
    (
        "https://example.org/en/12",
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
        False,
    ),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow", False),
    ("https://myexample.org/es/", "myexample.org", "/es/", "org/", "allow", False),
    ("https://example.org/de", "example.org", "/de", "org/", "allow", True),
    ("https://example.org?u=a://b/es/", "example.org", "", None, "allow", False),
    ("x://a.test", "a.test", "", "test", "block", False),
    ("https://É.example.net/\n", "É.example.net", "/\n", None, "allow", False),
    (
        "a://u@BAD.invalid.:80//a?x=1&utm_id&y=2#t",
        "u@bad.invalid.:80",
        "//a",
        None,
        "block",
        True,
    ),
    ("https://bad.invalid/a?x=1", "bad.invalid", "/a", None, "allow", False),
    (
        "http://" + "a." * 20_000 + "org/",
        "a." * 20_000 + "org",
        "/",
        "org/",
        "allow",
        False,
    ),
    ("no host", "", "", None, "allow", False),
    ("", "", "", None, "allow", False),
    (None, "", "", None, "allow", False),
]


def table(spark, rows, schema: str):
    columns = [field.split()[0] for field in schema.split(",")]
    return create_small_df(
        spark, [dict(zip(columns, row, strict=False)) for row in rows], schema
    )


def apply_url_rules(spark, pages, rules=RULES, blocklist=LISTED_URLS, **options):
    return classify_urls(
        table(
            spark,
            pages,
            "page_id bigint, url string, host string, key string, rule string",
        ),
        table(spark, rules, "verdict string, host string, path string, key string"),
        table(spark, [(url,) for url in blocklist], "url string, key string"),
        **options,
    ).collect()


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark, any_size):
    cases = [
        *enumerate(CASES),
        (0, CASES[0]),
        (0, CASES[2]),
        (None, CASES[8]),
        (None, CASES[9]),
    ]
    actual = apply_url_rules(spark, [(page_id, case[0]) for page_id, case in cases])
    assert_same_rows(actual, [(page_id, *case[1:]) for page_id, case in cases])


@pytest.mark.parametrize(
    ("bits_per_key", "least", "most"), [(16, 0, 100), (4, 2_000, 12_000)]
)
def test_exact_join_removes_bloom_filter_false_positives(
    spark, bits_per_key, least, most
):
    keys_df = spark.range(30_000).selectExpr("string(id) AS key")
    blocklist = ScreenedList.build(keys_df.filter("key LIKE '%7'"), bits_per_key)
    assert least <= blocklist.possible_hits(keys_df).count() - 3_000 <= most
    assert blocklist.hits(keys_df).count() == 3_000


def test_pages_are_not_shuffled_when_few_match_blocklist(spark):
    pages_df = spark.range(300).selectExpr("id AS page_id", "'a://b/' || id AS url")
    rules_df = table(spark, RULES, "verdict string, host string, path string")
    verdicts_df = classify_urls(pages_df, rules_df, pages_df.filter("page_id = 7"))
    assert [row.page_id for row in verdicts_df.collect() if row.verdict == "block"] == [
        7
    ]
    assert "Exchange hashpartitioning" not in physical_plan(verdicts_df)


def test_empty_tables(spark):
    assert apply_url_rules(spark, []) == []
    assert apply_url_rules(spark, [(1, "a://b/c")], [], []) == [
        (1, "b", "/c", None, "allow", False)
    ]
