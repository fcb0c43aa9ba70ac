"""Incremental Parquet tables with numbered commits, for restartable jobs.

A commit is a directory that becomes visible only once its marker file exists. Rewriting a commit
number replaces that commit, so retries are idempotent. Concurrent writers are not supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from rainmorrow import filesystem
from rainmorrow.operators.lookup import Lookup
from rainmorrow.sources.outputs import write_output
from rainmorrow.sources.tables import create_small_df

ROLL_UP_EVERY = 16

_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class CommitLog:
    """An append-only table with the columns of ``schema``, partitioned by ``commit_no``."""

    spark: SparkSession
    path: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def has(self, commit_no: int) -> bool:
        return filesystem.exists(self.spark, f"{self._folder(commit_no)}/{_MARKER}")

    def numbers(self) -> list[int]:
        """Return the numbers of the completed commits in ascending order."""
        markers = filesystem.glob(self.spark, f"{self._folder('*')}/{_MARKER}")
        return sorted(int(marker.split("/")[-2].split("=")[1]) for marker in markers)

    def write(self, commit_no: int, df: DataFrame) -> None:
        write_output(df.selectExpr(*self.columns), self._folder(commit_no), "parquet")
        filesystem.touch(self.spark, f"{self._folder(commit_no)}/{_MARKER}")

    def read(self, commits: Sequence[int] | None = None) -> DataFrame:
        """Read the given commits (all by default), including the ``commit_no`` column."""
        paths = list(map(self._folder, self.numbers() if commits is None else commits))
        schema = f"{self.schema}, commit_no bigint"
        if not paths:
            return create_small_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _folder(self, commit_no: int | str) -> str:
        return f"{self.path}/commit_no={commit_no}"


class CompactingTable:
    """A table with increasing commit numbers and tiered compaction, for jobs that reread it often.

    Every 16th commit compacts the previous 15, every 256th the previous 255, and so on. Readers
    therefore open few directories however long the job has run, and a row is rewritten only once
    per power of 16. Files are sorted by ``cluster_by`` so that filters on it can skip row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        cluster_by: Sequence[str] = (),
    ):
        self._log = CommitLog(spark, path, f"{schema}, added_in bigint")
        self._cluster_by = cluster_by

    def commit_numbers(self) -> list[int]:
        return self._log.numbers()

    def commit(self, commit_no: int, df: DataFrame) -> None:
        df = df.withColumn("added_in", lit(commit_no).cast("bigint"))
        if _commit_span(commit_no) > 1:
            to_compact = [
                n
                for n in self._live(commit_no)
                if n > commit_no - _commit_span(commit_no)
            ]
            existing_df = self._log.read(to_compact).drop("commit_no")
            df = self._condense(
                df.select(*existing_df.columns).unionByName(existing_df)
            )
        if self._cluster_by:
            df = df.sortWithinPartitions(*self._cluster_by)
        self._log.write(commit_no, df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those added prior to commit ``before``.

        The ``added_in`` column holds the number of the commit that originally added each row.
        """
        return self._log.read(self._live(before)).drop("commit_no")

    def added_in(self, commit_no: int) -> DataFrame:
        return (
            self._log.read([commit_no])
            .filter(col("added_in") == commit_no)
            .drop("commit_no")
        )

    def _condense(self, df: DataFrame) -> DataFrame:
        """Return the rows to retain when compacting commits. Keeps all rows by default."""
        return df

    def _live(self, before: int | None) -> list[int]:
        """Return the commits that have not been compacted into a later one, newest first.

        Iterating backwards from ``before`` lets a running job avoid listing every commit directory.
        """
        active_commits = []
        commit_no = (
            max(self._log.numbers(), default=-1) if before is None else before - 1
        )
        while commit_no >= 0:
            if self._log.has(commit_no):
                active_commits.append(commit_no)
                commit_no -= _commit_span(commit_no)
            else:
                commit_no -= 1
        return active_commits


class KeyedTable(CompactingTable):
    """A merge-on-read table with one row per key.

    Commits contain only changes, and reads return the latest version of each key. Keys must not
    be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key_cols: Sequence[str],
        cluster_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, f"{schema}, is_deleted boolean", cluster_by)
        self._keys = list(key_cols)

    def commit(self, commit_no: int, df: DataFrame) -> None:
        """Upsert one row per key. A row with ``is_deleted`` set to true deletes its key instead."""
        if "is_deleted" not in df.columns:
            df = df.withColumn("is_deleted", lit(False))
        super().commit(commit_no, df)

    def read(self, before: int | None = None, only: Lookup | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot prior to commit ``before``.

        If ``only`` is given, rows are filtered to its keys before any shuffle.
        """

        def scan(commits: Sequence[int]) -> DataFrame:
            commits_df = self._log.read(commits)
            return only.join(commits_df, "left_semi") if only else commits_df

        active_commits = self._live(before)
        df = scan(active_commits[-1:])
        deltas = active_commits[:-1]
        if deltas:
            # The base commit is often most of the table, so keep it out of the window function.
            delta_df = scan(deltas)
            unchanged_df = df.join(
                delta_df.select(*self._keys), self._keys, "left_anti"
            )
            df = (
                self._condense(delta_df) if len(deltas) > 1 else delta_df
            ).unionByName(unchanged_df)
        return df.filter("NOT is_deleted").drop("is_deleted", "added_in", "commit_no")

    def every_version(self, before: int | None = None) -> DataFrame:
        """Read current rows and some superseded ones as a plain scan, allowing filter pushdown."""
        return super().read(before)

    def _condense(self, df: DataFrame) -> DataFrame:
        latest_window = Window.partitionBy(*self._keys).orderBy(desc("added_in"))
        ranked_df = df.withColumn("_age", row_number().over(latest_window))
        return ranked_df.filter("_age = 1").drop("_age")


def _commit_span(commit_no: int) -> int:
    """Return the size of the commit range compacted into ``commit_no``, including itself."""
    span = 1
    while commit_no and commit_no % (span * ROLL_UP_EVERY) == 0:
        span *= ROLL_UP_EVERY
    return span
