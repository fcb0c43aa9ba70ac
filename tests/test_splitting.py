"""Test split size allocation and exact stratified splitting."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count_if, desc, expr

from rainmorrow.operators.splitting import (
    SplitSizes,
    compute_split_sizes,
    with_stratified_split,
)


def get_split_assignments(df, seed: int = 42) -> dict[int, str]:
    return dict(
        with_stratified_split(df, "label", "id", seed).select("id", "split").collect()
    )


def test_split_sizes_use_largest_remainder_with_ties_to_smaller_label():
    assert compute_split_sizes({"No": 78, "Yes": 23}) == {
        "No": (50, 12, 16),
        "Yes": (14, 4, 5),
    }
    assert compute_split_sizes({"Yes": 2, "No": 2}) == {
        "No": (1, 0, 1),
        "Yes": (1, 1, 0),
    }


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 10**13), max_size=3))
def test_split_sizes_hold_out_exact_fifths(label_counts):
    split_sizes = compute_split_sizes(dict(enumerate(label_counts))).values()
    test_count = sum(sizes.test for sizes in split_sizes)
    assert [sum(sizes) for sizes in split_sizes] == label_counts and all(
        min(sizes) >= 0 for sizes in split_sizes
    )
    assert test_count == math.ceil(sum(label_counts) / 5)
    assert sum(sizes.val for sizes in split_sizes) == math.ceil(
        (sum(label_counts) - test_count) / 5
    )


@pytest.mark.parametrize("row_count", [0, 1, 3, 101, 50_000])
def test_stratified_split_matches_computed_sizes(spark, row_count):
    df = spark.range(row_count).withColumn("label", expr("if(id % 9 < 2, 'Yes', 'No')"))
    count_exprs = [count_if(col("split") == name) for name in SplitSizes._fields]
    split_counts = (
        with_stratified_split(df, "label", "id", 42)
        .groupBy("label")
        .agg(*count_exprs)
        .collect()
    )
    actual_sizes = {label: SplitSizes(*counts) for label, *counts in split_counts}
    assert actual_sizes == compute_split_sizes(
        dict(df.groupBy("label").count().collect())
    )


def test_split_depends_on_seed_but_not_on_partitioning_or_id_order(spark):
    df = spark.range(5_000).withColumn("label", expr("int(id % 4 = 0)"))
    assignments = get_split_assignments(df)
    assert assignments == get_split_assignments(
        df.repartition(3).sortWithinPartitions(desc("id"))
    )
    assert assignments != get_split_assignments(df, seed=43)
    assert 160 < sum(assignments[row_id] == "test" for row_id in range(1_000)) < 240


def test_duplicate_key_raises_error(spark):
    with pytest.raises(ValueError, match="unique"):
        get_split_assignments(spark.range(10).selectExpr("1L AS id", "0 AS label"))
