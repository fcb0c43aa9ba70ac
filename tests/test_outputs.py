"""Test that rerunning a job replaces its output without data loss."""

import pytest
from pyspark.sql.functions import assert_true, col

from rainmorrow.sources.outputs import REPLACED_FOLDER
from rainmorrow.sources.tables import write_table


@pytest.mark.parametrize("partition_by", [[], ["half"]])
def test_rerun_replaces_and_backs_up_previous_output(spark, tmp_path, partition_by):
    path = str(tmp_path / "out")
    df = spark.range(6).selectExpr("id", "id % 2 AS half")
    first_df = write_table(df, path, partition_by)
    second_df = write_table(first_df.filter("id = 3"), path, partition_by)
    assert second_df.collect() == [(3, 1)]
    (backup_path,) = (tmp_path / REPLACED_FOLDER).iterdir()
    assert spark.read.parquet(str(backup_path)).count() == 6


def test_failed_rerun_preserves_previous_output(spark, tmp_path):
    path = str(tmp_path / "out")
    write_table(spark.range(6), path)
    with pytest.raises(Exception, match="lost"):
        write_table(
            spark.range(9).filter(assert_true(col("id") < 8, "lost").isNull()), path
        )
    assert spark.read.parquet(path).count() == 6


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_unrelated_files_are_not_overwritten(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="other than an earlier output"):
        write_table(spark.range(1), str(tmp_path / target))
    assert [file.read_text() for file in tmp_path.iterdir()] == ["mine"]
