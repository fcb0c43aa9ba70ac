"""Test order-dependent operators against plain Python, with a skewed group split into ranges."""

import random
from functools import partial
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, lit, pmod

from rainmorrow.operators.ordered import (
    Cuts,
    sort_with_row_numbers,
    with_next_row,
    with_running_total,
)
from tests.support import assert_same_rows

SCHEMA = "name string, day int, id bigint"


def nulls_last(row: tuple) -> list[tuple]:
    return [(value is None, value) for value in row]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    names = ["hot"] * 6 + ["a", "Z", "", "\U0001f327", "～", None, None]
    days = [7] * 6 + [-3, 1, 9, None, None]
    ids = rng.sample(range(-(2**62), 2**62 - 1), 600)
    return sorted(
        ((rng.choice(names), rng.choice(days), i) for i in ids), key=nulls_last
    )


@pytest.fixture(params=["whole groups", "ranges"])
def table(request, spark, rows):
    if request.param == "ranges":
        request.getfixturevalue("as_if_huge")
    return spark.createDataFrame(random.Random(2).sample(rows, len(rows)), SCHEMA)


def test_next_row_crosses_range_boundaries_but_not_groups(table, rows):
    expected = [
        (*row, next_row[2] if row[0] is not None and next_row[0] == row[0] else None)
        for row, next_row in zip(rows, [*rows[1:], (None, None, None)], strict=True)
    ]
    actual_df = with_next_row(table, ["name"], ["day", "id"], {"next_id": "id"})
    assert_same_rows(actual_df.collect(), expected)


def test_range_boundaries_are_reusable_for_subset_of_groups(table):
    cuts = Cuts.balancing(table, ["name"], ["day", "id"])
    with_next_id = partial(
        with_next_row, group=["name"], order=["day", "id"], taken={"next_id": "id"}
    )
    group_filter = col("name").isin("hot", "Z")
    actual_df = with_next_id(table.filter(group_filter), cuts=cuts)
    assert_same_rows(
        actual_df.collect(), with_next_id(table).filter(group_filter).collect()
    )


def test_running_total_treats_null_as_a_group(table, rows):
    expected = []
    for _, group in groupby(rows, lambda row: row[0]):
        group_rows = list(group)
        totals = list(accumulate(row[2] % 5 for row in group_rows))
        expected += [
            (*row, total, totals[-1])
            for row, total in zip(group_rows, totals, strict=True)
        ]
    actual_df = with_running_total(table, ["name"], ["day", "id"], pmod("id", lit(5)))
    assert_same_rows(actual_df.collect(), expected)


def test_rows_are_sorted_and_numbered(table, rows):
    actual = sort_with_row_numbers(table, ["name", "day", "id"], "row_no").collect()
    assert list(map(tuple, actual)) == [
        (*row, row_no) for row_no, row in enumerate(rows, 1)
    ]


def test_range_boundaries_split_single_hot_key_evenly(spark):
    df = spark.range(40_000).selectExpr("'hot' AS name", "7 AS day", "id")
    cuts = Cuts.sample(df, ["name", "day", "id"], 40_000, ranges=20)
    sizes = [
        row["count"] for row in cuts.place(df, "part").groupBy("part").count().collect()
    ]
    assert len(sizes) == 20 and max(sizes) < 2 * 40_000 / 20
    assert Cuts.sample(df, ["name", "day", "id"], 40_000, ranges=20) == cuts


def test_empty_input_returns_empty_output(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert with_next_row(empty_df, ["name"], ["id"], {"next_id": "id"}).isEmpty()
    assert with_running_total(empty_df, ["name"], ["id"], lit(1)).isEmpty()
    assert sort_with_row_numbers(empty_df, ["id"], "row_no").isEmpty()
