"""Tests that commit-based tables handle retried and incomplete writes."""

import random

import pytest
from pyspark.sql.functions import assert_true, col

from rainmorrow.sources.commits import CommitLog, KeyedTable, CompactingTable
from rainmorrow.sources.tables import create_small_df


def test_retried_commit_overwrites_and_failed_commit_is_not_visible(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path), "id bigint")
    assert log.read().isEmpty()
    log.write(0, spark.range(5))
    log.write(0, spark.range(2))
    with pytest.raises(Exception, match="lost"):
        log.write(1, spark.range(9).filter(assert_true(col("id") < 8, "lost").isNull()))
    assert sorted(log.read().collect()) == [(0, 0), (1, 0)]


def test_compaction_preserves_rows_and_reduces_partitions_read(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("rainmorrow.sources.commits.ROLL_UP_EVERY", 2)
    table = CompactingTable(spark, str(tmp_path), "id bigint", cluster_by=["id"])
    commit_nos = [0, 1, 2, 2, 3, 5, 6, 8, 9]
    for commit_no in commit_nos:
        table.commit(commit_no, spark.range(commit_no, commit_no + 1, numPartitions=1))
    for before in (3, 7, 10):
        expected = [
            (commit_no, commit_no)
            for commit_no in sorted(set(commit_nos))
            if commit_no < before
        ]
        assert sorted(table.read(before).collect()) == expected
    assert table.added_in(8).collect() == [(8, 8)]
    partitions_read = {file.split("/")[-2] for file in table.read().inputFiles()}
    assert partitions_read == {"commit_no=0", "commit_no=8", "commit_no=9"}


def test_keyed_table_applies_upserts_and_deletes_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("rainmorrow.sources.commits.ROLL_UP_EVERY", 2)
    table = KeyedTable(spark, str(tmp_path), "key int, value int", ["key"])
    rng, snapshots = random.Random(4), [{}]
    for commit_no in range(6):
        changes = [
            {"key": key, "value": commit_no, "is_deleted": rng.random() < 0.3}
            for key in rng.sample(range(12), 6)
        ]
        table.commit(
            commit_no,
            create_small_df(spark, changes, "key int, value int, is_deleted boolean"),
        )
        deleted_keys = {change["key"] for change in changes if change["is_deleted"]}
        merged = snapshots[-1] | {change["key"]: commit_no for change in changes}
        snapshots.append(
            {key: value for key, value in merged.items() if key not in deleted_keys}
        )
    for commit_no, expected in enumerate(snapshots):
        assert sorted(table.read(before=commit_no).collect()) == sorted(
            expected.items()
        )
