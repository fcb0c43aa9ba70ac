"""Streaming jobs that score requests and uploads as they arrive."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, struct

from rainmorrow.model.forecaster import Forecaster
from rainmorrow.model.store import ModelStore
from rainmorrow.plans.inputs import CURRENT, SavedModel
from rainmorrow.plans.scoring.uploads import ScoredUploads
from rainmorrow.schema import FORECAST_TYPES, READINGS, UPLOAD_TYPES, YES, to_ddl
from rainmorrow.session import run_concurrently
from rainmorrow.sources.commits import CommitLog, KeyedTable
from rainmorrow.streaming.base import StreamJob
from rainmorrow.streaming.replay import replay, request_feed, upload_feed
from rainmorrow.workspace import output_folder


class RequestScorer(StreamJob):
    """Appends one forecast per request to the ``forecasts`` table.

    A request may be redelivered arbitrarily late, so ids are deduplicated without a watermark.
    """

    def __init__(self, requests: DataFrame, folder: str, model: Forecaster):
        locally_deduplicated = requests.mapInArrow(
            _drop_local_duplicates, requests.schema
        )
        super().__init__(locally_deduplicated.dropDuplicates(["request_id"]), folder)
        schema = f"request_id bigint, station string, obs_date date, {to_ddl(FORECAST_TYPES)}"
        self._forecasts = CommitLog(self.spark, f"{folder}/forecasts", schema)
        self._model = model

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._forecasts.write(batch_id, self._model.forecast(batch))

    def result(self) -> DataFrame:
        return self._forecasts.read().drop("commit_no")


def _drop_local_duplicates(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch so that a hot request id does not skew ``dropDuplicates``."""
    for batch in batches:
        _, first_indices = np.unique(batch["request_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)


class CurrentForecasts(StreamJob):
    """Upserts the forecast for the latest request per station and day into the ``current`` table.

    Streaming state holds each station-day's latest request, so an older one cannot overwrite it.
    """

    output_mode = "update"

    def __init__(self, requests: DataFrame, folder: str, model: Forecaster):
        latest_requests = (
            requests.dropna(subset=["station", "obs_date"])
            .groupBy("station", "obs_date")
            .agg(F.max(struct("received_at", "request_id", *READINGS)).alias("request"))
        )
        super().__init__(
            latest_requests.select("station", "obs_date", "request.*"), folder
        )
        schema = f"station string, forecast_date date, request_id bigint, {to_ddl(FORECAST_TYPES)}"
        keys = ["station", "forecast_date"]
        self._current = KeyedTable(self.spark, f"{folder}/current", schema, keys)
        self._model = model

    def process(self, batch: DataFrame, batch_id: int) -> None:
        dated_requests = batch.withColumn("forecast_date", date_add("obs_date", 1))
        self._current.commit(batch_id, self._model.forecast(dated_requests))

    def result(self) -> DataFrame:
        return self._current.read()


class UploadScorer(StreamJob):
    """Validates and scores CSV files into the ``forecasts``, ``quarantine`` and ``ledger`` tables."""

    def __init__(self, uploads: DataFrame, folder: str, model: Forecaster):
        super().__init__(uploads, folder)
        schemas = {
            "forecasts": (
                "file_id bigint, record_no int, station string, obs_date date,"
                f" {to_ddl(FORECAST_TYPES)}"
            ),
            "quarantine": (
                f"{to_ddl(UPLOAD_TYPES)},"
                " status string, malformed_count bigint, absent_readings string"
            ),
            "ledger": (
                "file_id bigint, status string, record_count bigint, written_records bigint,"
                " scored_records bigint, rain_records bigint"
            ),
        }
        self.forecasts, self.quarantine, self._ledger = (
            CommitLog(self.spark, f"{folder}/{name}", schema)
            for name, schema in schemas.items()
        )
        self._model = model

    def process(self, batch: DataFrame, batch_id: int) -> None:
        scored = ScoredUploads.of(batch, self._model)
        run_concurrently(
            self.spark,
            lambda: self.forecasts.write(batch_id, scored.forecasts),
            lambda: self.quarantine.write(batch_id, scored.rejected_files),
        )
        output_counts = (
            self.forecasts.read([batch_id])
            .groupBy("file_id")
            .agg(
                count("*").alias("written_records"),
                count("pred_rain").alias("scored_records"),
                count_if(col("pred_rain") == YES).alias("rain_records"),
            )
        )
        self._ledger.write(
            batch_id, scored.verdicts.join(output_counts, "file_id", "left").fillna(0)
        )

    def result(self) -> DataFrame:
        return self._ledger.read().drop("commit_no")


def stream_score_requests(
    spark: SparkSession, data: str, saved: SavedModel = CURRENT
) -> DataFrame:
    """Replay requests through ``RequestScorer`` and return one forecast per distinct request."""
    feed, model = saved.load_with(spark, data, request_feed, ModelStore.forecaster)
    folder = output_folder(spark, None, "request_stream")
    return replay(RequestScorer(feed.stream, folder, model), feed)


def stream_current_forecasts(
    spark: SparkSession, data: str, saved: SavedModel = CURRENT
) -> DataFrame:
    """Replay requests through ``CurrentForecasts`` and return one forecast per station and day."""
    feed, model = saved.load_with(spark, data, request_feed, ModelStore.forecaster)
    folder = output_folder(spark, None, "current_forecasts")
    return replay(CurrentForecasts(feed.stream, folder, model), feed)


def stream_score_uploads(
    spark: SparkSession, data: str, saved: SavedModel = CURRENT
) -> DataFrame:
    """Replay uploads through ``UploadScorer`` and return each file's status and record counts."""
    feed, model = saved.load_with(spark, data, upload_feed, ModelStore.forecaster)
    folder = output_folder(spark, None, "upload_stream")
    return replay(UploadScorer(feed.stream, folder, model), feed)
