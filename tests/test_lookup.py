"""Tests that lookup joins behave the same whether or not the table is small enough to broadcast."""

import pytest
from pyspark.sql.functions import count_distinct, lpad, spark_partition_id

from rainmorrow.operators.lookup import Lookup
from tests.support import assert_same_rows, physical_plan, sql_settings


@pytest.fixture
def rows(spark):
    return spark.range(0, 900, 1, 8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN '1' WHEN 1 THEN string(id % 40) END AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(30).selectExpr("string(id) AS key", "array(id / 2) AS value")


def test_small_table_is_broadcast(rows, table):
    joined_df = Lookup.measure(table, ["key"]).join(rows)
    assert "Exchange hashpartitioning" not in physical_plan(joined_df)


def test_size_estimate_includes_long_strings(table):
    long_keys_df = table.withColumn("key", lpad("key", 10_000, "x"))
    assert Lookup.measure(long_keys_df, ["key"]).size_in_bytes > 30 * 10_000
    assert Lookup.measure(table.filter("false"), ["key"]).is_empty()


@pytest.mark.parametrize(
    "nested", ["struct(text)", "array(text)", "array(struct(array(text)))"]
)
def test_size_estimate_includes_strings_in_structs_and_arrays(table, nested):
    text_df = table.withColumn("text", lpad("key", 10_000, "x"))
    lookup = Lookup.measure(text_df.selectExpr("key", f"{nested} AS value"), ["key"])
    assert lookup.size_in_bytes == pytest.approx(30 * 10_000, rel=0.02)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_table_lookup_matches_plain_join(as_if_huge, rows, table, how):
    joined_df = Lookup.measure(table, ["key"]).join(rows, how)
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert_same_rows(joined_df.collect(), rows.join(table, "key", how).collect())


def test_hot_and_null_keys_are_split_across_tasks(as_if_huge, spark, rows, table):
    with sql_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = Lookup.measure(table, ["key"]).join(rows)
        joined_df = joined_df.withColumn("task", spark_partition_id())
        tasks_per_key = dict(
            joined_df.groupBy("key").agg(count_distinct("task")).collect()
        )
    assert (
        tasks_per_key["1"] > 3 and tasks_per_key[None] > 3 and tasks_per_key["2"] == 1
    )
