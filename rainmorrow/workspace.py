"""Manage intermediate results and default output paths on shared cluster storage.

Everything is stored under ``spark.checkpoint.dir``, so it survives executor loss.
"""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from rainmorrow import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

log = logging.getLogger(__name__)

Stored = TypeVar("Stored")

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "short_lived", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    # The config value cannot be changed after the session has started.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rainmorrow-"))
    return spark.sparkContext.getCheckpointDir()


def output_folder(spark: SparkSession, output_path: str | None, label: str) -> str:
    """Return ``output_path`` if given, otherwise a unique path in the shared directory."""
    path = output_path or f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    log.info("writing %s to %s", label, path)
    return path.rstrip("/")


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Track scratch tables and checkpoints created in this context and delete them on exit."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            filesystem.remove_temporary_folder(spark, path)


def store_and_release_scratch(
    spark: SparkSession,
    build: Callable[[], DataFrame],
    store: Callable[[DataFrame], Stored],
) -> Stored:
    """Pass the result of ``build`` to ``store``, then delete the scratch data ``build`` created."""
    outer_context = copy_context()
    with short_lived_scratch(spark):
        return outer_context.run(store, build())


def scratch_folder(spark: SparkSession) -> str:
    """Create a shared temp directory scoped to ``short_lived_scratch``, or else the application."""
    path = filesystem.make_temporary_folder(spark, shared_folder(spark), "scratch")
    if (scratch_paths := _scoped_scratch_paths.get()) is not None:
        scratch_paths.append(path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch Parquet table, so downstream reads can prune columns."""
    path = f"{scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, preserving partitioning."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    checkpointed_df = rows.checkpoint()
    if (scratch_paths := _scoped_scratch_paths.get()) is not None:
        scratch_paths.append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df
