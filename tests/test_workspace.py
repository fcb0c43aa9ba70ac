"""Test that intermediate results are stored in the shared folder so they survive executor loss."""

from pathlib import Path

import pytest

from rainmorrow import filesystem
from rainmorrow.workspace import checkpoint, materialize, shared_folder


@pytest.fixture
def unconfigured(spark, monkeypatch):
    """Return the Spark session patched to have no shared folder configured."""
    checkpoint_dirs = [None]
    monkeypatch.setattr(
        "rainmorrow.workspace.SHARED_FOLDER_SETTING", "a.setting.left.unset"
    )
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: checkpoint_dirs[-1]
    )
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    return spark


def test_checkpoints_and_scratch_tables_are_written_to_shared_folder(spark):
    shared_path = shared_folder(spark).removeprefix("file:")
    assert all(shared_path in file for file in materialize(spark.range(3)).inputFiles())
    checkpointed_df = checkpoint(spark.range(3))
    part_files = filesystem.glob(
        spark, f"{spark.sparkContext.getCheckpointDir()}/rdd-*/part-*"
    )
    assert (
        part_files
        and all(shared_path in file for file in part_files)
        and checkpointed_df.count() == 3
    )


def test_local_session_creates_and_reuses_default_shared_folder(unconfigured):
    folder = shared_folder(unconfigured)
    assert Path(folder).is_dir() and shared_folder(unconfigured) == folder


def test_cluster_without_shared_folder_raises_error(unconfigured, monkeypatch):
    monkeypatch.setattr(unconfigured.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="a folder that all executors share"):
        shared_folder(unconfigured)
