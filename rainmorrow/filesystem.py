"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def first_data_file(spark: SparkSession, pattern: str) -> str | None:
    """Return a non-empty file that Spark would read for a path or glob pattern, if any."""
    fs, hadoop_path = _resolve_path(spark, pattern)

    def iter_files(statuses) -> Iterator[str]:
        for status in statuses:
            if status.isDirectory():
                children = fs.listStatus(status.getPath())
                yield from iter_files(
                    c for c in children if c.getPath().getName()[0] not in "_."
                )
            elif status.getLen():
                yield status.getPath().toString()

    return next(iter_files(fs.globStatus(hadoop_path) or ()), None)


def starts_with(spark: SparkSession, path: str, signature: bytes) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return all(stream.read() == byte for byte in signature)


def read_first_bytes(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read up to ``max_bytes`` from the start of a file, decompressing based on its extension."""
    fs, hadoop_path = _resolve_path(spark, path)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    )
    codec = codec_factory.getCodec(hadoop_path)
    raw_stream = fs.open(hadoop_path)
    with closing(
        raw_stream if codec is None else codec.createInputStream(raw_stream)
    ) as stream:
        return bytes(stream.readNBytes(max_bytes))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern without fetching each one into Python."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def count_entries(spark: SparkSession, path: str) -> int:
    """Count the entries in a directory. Return 1 for a regular file and 0 for a missing path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return len(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else 0


def parent_and_name(spark: SparkSession, path: str) -> tuple[str, str]:
    fs, hadoop_path = _resolve_path(spark, path)
    qualified_path = fs.makeQualified(hadoop_path)
    return qualified_path.getParent().toString().rstrip("/"), qualified_path.getName()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path).close()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _resolve_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted on application exit."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a temporary directory created by this run. Never pass a user-supplied path."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)
