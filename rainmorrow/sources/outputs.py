"""Safe overwrites that keep a backup of a job's previous output.

Spark's overwrite mode clears the target before writing, so a mistyped path or a failed run would
lose data. Here the previous output stays in place until the new one is fully written, and is then
moved to a sibling ``_replaced`` directory, which Spark's readers ignore.
"""

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rainmorrow import filesystem

REPLACED_FOLDER = "_replaced"

# Glob patterns for everything a completed or interrupted write leaves, except partition directories.
_OUTPUT_FILES = ("part-*", "_SUCCESS", "_COMMITTED", "_temporary", ".*.crc")

log = logging.getLogger(__name__)


def write_output(
    df: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    single_file: bool = False,
    **options: int | str,
) -> None:
    """Write ``df`` to the directory ``path``, backing up and replacing any previous output.

    With ``single_file``, the previous output may also be a single regular file.
    """
    spark = df.sparkSession
    writer = (
        df.write.format(file_format)
        .mode("append")
        .options(**options)
        .partitionBy(*partition_by)
    )
    if not require_replaceable(spark, path, partition_by, single_file):
        writer.save(path)
        return
    backup_path = _new_backup_path(spark, path)
    writer.save(f"{backup_path}.unfinished")
    filesystem.move(spark, path, backup_path)
    filesystem.move(spark, f"{backup_path}.unfinished", path)
    log.info("the earlier %s is kept as %s", path, backup_path)


def require_replaceable(
    spark: SparkSession,
    path: str,
    partition_by: Sequence[str] = (),
    single_file: bool = False,
) -> bool:
    """Return True if ``path`` holds a previous output, or False if it is missing or empty.

    Raises ``FileExistsError`` if it contains anything else.
    """
    if single_file and filesystem.is_file(spark, path):
        return True
    num_entries = filesystem.count_entries(spark, path)
    output_globs = ",".join([*_OUTPUT_FILES, *(f"{name}=*" for name in partition_by)])
    if num_entries and num_entries > filesystem.count_matches(
        spark, f"{path}/{{{output_globs}}}"
    ):
        raise FileExistsError(f"{path} holds something other than an earlier output")
    return num_entries > 0


def _new_backup_path(spark: SparkSession, path: str) -> str:
    parent, name = filesystem.parent_and_name(spark, path)
    filesystem.make_folder(spark, f"{parent}/{REPLACED_FOLDER}")
    return f"{parent}/{REPLACED_FOLDER}/{name}-{uuid.uuid4().hex}"
