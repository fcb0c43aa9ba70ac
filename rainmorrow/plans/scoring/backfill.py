"""Resumable, chunked backfill of stored forecasts with a different model version."""

from collections.abc import Iterator
from itertools import islice, pairwise

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from rainmorrow.model.forecaster import Forecaster
from rainmorrow.model.store import ModelStore
from rainmorrow.plans.inputs import CURRENT, PREVIOUS, SavedModel
from rainmorrow.schema import FORECAST_TYPES, FORECASTS, to_ddl
from rainmorrow.sources.commits import CommitLog, KeyedTable
from rainmorrow.sources.tables import read_requests, create_small_df
from rainmorrow.workspace import output_folder

NUM_CHUNKS = 4

_FORECAST_SCHEMA = f"request_id bigint, model_version string, {to_ddl(FORECAST_TYPES)}"
_PLAN_SCHEMA = (
    "first_id bigint, last_id bigint, model_version string, first_commit bigint"
)
_PROGRESS_SCHEMA = "stored_in bigint"
_LOWEST_ID, _HIGHEST_ID = -(2**63), 2**63 - 1


class ForecastArchive:
    """A table with one forecast per request and the model version that produced it."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.table = KeyedTable(
            spark, f"{folder}/forecasts", _FORECAST_SCHEMA, ["request_id"]
        )
        self._plans = CommitLog(spark, f"{folder}/backfills", _PLAN_SCHEMA)

    def store(self, requests_df: DataFrame, model: Forecaster, version: str) -> int:
        """Score the requests, upsert the forecasts in one commit and return the commit number."""
        commit_no = self._next_commit()
        forecasts_df = model.forecast_once(requests_df).withColumn(
            "model_version", lit(version)
        )
        self.table.commit(commit_no, forecasts_df)
        return commit_no

    def backfill(
        self,
        requests_df: DataFrame,
        model: Forecaster,
        version: str,
        num_chunks: int = NUM_CHUNKS,
    ) -> Iterator[Row]:
        """Rescore the requests one ID range at a time, yielding each chunk once it is committed.

        Completed chunks are tracked per backfill number. If the latest backfill targeted the same
        version it is resumed; otherwise a new one starts. A final pass rescores forecasts that
        another version has written in the meantime. Raises ``LookupError`` if stale forecasts
        remain because their requests are missing from ``requests_df``.
        """
        plan = self._latest_plan()
        if not plan or plan[0].model_version != version:
            plan = self._new_plan(requests_df, version, num_chunks)
        progress_dir = f"{self._folder}/progress/backfill_no={plan[0].commit_no}"
        progress = CommitLog(self._spark, progress_dir, _PROGRESS_SCHEMA)
        for chunk_no, chunk in enumerate(plan):
            if not progress.has(chunk_no):
                in_chunk = col("request_id").between(chunk.first_id, chunk.last_id)
                record = {
                    "stored_in": self.store(
                        requests_df.filter(in_chunk), model, version
                    )
                }
                progress.write(
                    chunk_no, create_small_df(self._spark, [record], _PROGRESS_SCHEMA)
                )
                yield chunk

        if not (stale_df := self._outdated(version)).isEmpty():
            self.store(
                requests_df.join(stale_df, "request_id", "left_semi"), model, version
            )
            if stale_count := self._outdated(version).count():
                raise LookupError(
                    f"{stale_count} stored forecasts have no request to rescore"
                )

    def before_latest_backfill(self) -> DataFrame:
        return self.table.read(before=self._latest_plan()[0].first_commit)

    def _outdated(self, version: str) -> DataFrame:
        return self.table.read().filter(col("model_version") != version)

    def _latest_plan(self) -> list[Row]:
        return sorted(self._plans.read(self._plans.numbers()[-1:]).collect())

    def _new_plan(
        self, requests_df: DataFrame, version: str, num_chunks: int
    ) -> list[Row]:
        fractions = [chunk_no / num_chunks for chunk_no in range(num_chunks)]
        quantiles = requests_df.agg(
            percentile_approx("request_id", fractions)
        ).collect()[0][0]
        bounds = sorted({_LOWEST_ID, *(quantiles or [])[1:], _HIGHEST_ID + 1})
        metadata = {"model_version": version, "first_commit": self._next_commit()}
        records = [
            {"first_id": lo, "last_id": hi - 1, **metadata}
            for lo, hi in pairwise(bounds)
        ]
        plan_df = create_small_df(self._spark, records, _PLAN_SCHEMA)
        self._plans.write(len(self._plans.numbers()), plan_df)
        return self._latest_plan()

    def _next_commit(self) -> int:
        return max(self.table.commit_numbers(), default=-1) + 1


def rescore_after_model_change(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    saved: SavedModel = CURRENT,
    previous: SavedModel = PREVIOUS,
) -> DataFrame:
    """Backfill the archive at ``output`` and return the old and new forecast for each request.

    The backfill is stopped halfway and then resumed. If the archive does not exist yet, it is
    first initialized with forecasts from ``previous``.
    """
    requests, new_model = saved.load_with(
        spark, data, read_requests, ModelStore.forecaster
    )
    archive_dir = output_folder(spark, output, "forecast_archive")
    archive = ForecastArchive(spark, archive_dir)
    if not archive.table.commit_numbers():
        archive.store(
            requests,
            previous.load(spark, data, ModelStore.forecaster),
            previous.version,
        )
    list(islice(archive.backfill(requests, new_model, saved.version), NUM_CHUNKS // 2))
    list(
        ForecastArchive(spark, archive_dir).backfill(requests, new_model, saved.version)
    )

    rename_map = {name: name.replace("pred_", "old_") for name in FORECASTS}
    old_df = (
        archive.before_latest_backfill()
        .withColumnsRenamed(rename_map)
        .drop("model_version")
    )
    return old_df.join(archive.table.read(), "request_id").selectExpr(
        "request_id",
        "model_version",
        *rename_map.values(),
        *FORECASTS,
        "old_rain IS DISTINCT FROM pred_rain AS label_changed",
    )
