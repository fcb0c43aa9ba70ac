"""Tests for weighted shard assignment and rebalancing with minimal data movement."""

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from rainmorrow.llm.jobs import shard_manifest
from rainmorrow.llm.sharding import assign_shards, plan_rebalance, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support import sql_settings


def assert_contiguous_slots(rows) -> None:
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_shard_sizes_match_weights_regardless_of_partitioning(spark):
    keys_df = spark.range(20_000).toDF("doc_id")
    weights = [1, 0, 2, 5]
    rows = assign_shards(keys_df, weights).collect()
    shard_sizes = Counter(row.shard for row in rows)
    assert [shard_sizes[shard] / 2_500 for shard in range(4)] == pytest.approx(
        weights, rel=0.06
    )
    assert_contiguous_slots(rows)
    assert sorted(assign_shards(keys_df.repartition(5), weights).collect()) == sorted(
        rows
    )


def test_rebalance_only_moves_records_to_or_from_changed_shard(spark):
    keys_df = spark.range(20_000).toDF("doc_id")
    moves = plan_rebalance(keys_df, [1] * 9, [1] * 10).collect()
    assert {row.to_shard for row in moves} == {9} and len(moves) == pytest.approx(
        2_000, rel=0.1
    )
    assert {
        row.from_shard
        for row in plan_rebalance(keys_df, [1, 1, 1], [1, 0.5, 1]).collect()
    } == {1}


@pytest.mark.parametrize("text", ["'copy'", "string(id)"])
def test_hot_key_is_split_across_tasks_without_changing_slots(spark, monkeypatch, text):
    ids_df = spark.range(0, 6_000, 1, 12)
    skewed_df = ids_df.selectExpr(
        "if(id % 10 = 0, id, NULL) AS doc_id", f"{text} AS text"
    )
    unsplit_rows = assign_shards(skewed_df, [1, 2]).collect()
    monkeypatch.setattr("rainmorrow.llm.sharding.MIN_CROWDED_ROWS", 10)
    with sql_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        split_rows = (
            assign_shards(skewed_df, [1, 2])
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert_contiguous_slots(split_rows)
    assert Counter(row[:-1] for row in split_rows) == Counter(map(tuple, unsplit_rows))
    assert max(Counter(row.task for row in split_rows).values()) < 3_000


def test_sharding_handles_edge_case_inputs(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), *[(None, "a")] * 3, *[(1, "b")] * 30]
    )
    written_rows = write_shards(
        docs_df.drop("a.b", "`c`"), [1, 1, 1], str(tmp_path / "shards")
    ).collect()
    assert_contiguous_slots(written_rows)
    assert (
        len(written_rows) == 40
        and len({row.shard for row in written_rows if row.doc_id == 1}) == 1
    )
    assert assign_shards(make_documents_df(spark, []), [1]).count() == 0
    with pytest.raises(ValueError, match="one must be positive"):
        assign_shards(docs_df, [0, 0])


def test_manifest_has_size_and_checksum_for_every_document(spark, tmp_path):
    make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(shard_manifest(spark, str(tmp_path)).collect())
    contents = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    assert [row[1:4] for row in rows] == [
        (len(c) + 16, zlib.crc32(c), "key") for c in contents
    ]
    assert all(row.grown_shard in (row.shard, 40) for row in rows)
