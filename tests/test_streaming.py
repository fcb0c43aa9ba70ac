"""Test that streaming results are unaffected by arrival order and micro-batch retries."""

from dataclasses import replace
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, monotonically_increasing_id

from rainmorrow.functions.metrics import log_loss
from rainmorrow.model.store import ModelStore
from rainmorrow.operators.lookup import Lookup
from rainmorrow.plans.inputs import study_stations
from rainmorrow.schema import OBSERVATION_TYPES, REQUEST_TYPES
from rainmorrow.sources.tables import table_path
from rainmorrow.streaming import forecasting, learning, monitoring
from rainmorrow.streaming.base import StreamJob, read_inbox
from rainmorrow.streaming.replay import observation_feed, replay, upload_feed
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    make_report,
    make_reports_df,
)

BUILDERS = {
    "stream_score_requests": lambda requests, reports, folder, store: forecasting.RequestScorer(
        requests, folder, store.forecaster()
    ),
    "stream_current_forecasts": lambda requests, reports, folder, store: (
        forecasting.CurrentForecasts(requests, folder, store.forecaster())
    ),
    "stream_next_rainfall_target": lambda requests, reports, folder, store: (
        learning.TargetLabeller(reports, folder)
    ),
    "stream_refresh_fills": lambda requests, reports, folder, store: learning.FillRefresher(
        reports, folder
    ),
    "stream_input_monitor": lambda requests, reports, folder, store: monitoring.InputMonitor(
        requests, folder, store.known_stations()
    ),
    "stream_verify_forecasts": lambda requests, reports, folder, store: (
        monitoring.ForecastVerifier(requests, reports, folder, store.forecaster())
    ),
}


def crash_after_writing(job: StreamJob) -> None:
    """Complete all writes for the next micro-batch, then fail before Spark commits it."""
    original_process = job.process

    def process_and_crash(batch, batch_id):
        original_process(batch, batch_id)
        raise OSError("made-up power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, "process", process_and_crash)
        with pytest.raises(StreamingQueryException, match="made-up power cut"):
            job.catch_up()


@pytest.mark.parametrize("name", BUILDERS)
def test_result_is_unaffected_by_out_of_order_arrival_and_crash(
    spark, awkward_data, tmp_path, name
):
    schemas = {"score_requests": REQUEST_TYPES, "observations": OBSERVATION_TYPES}

    def write_input_batch(table: str, batch_no: int) -> None:
        source_df = spark.read.parquet(table_path(awkward_data, table))
        batch_df = source_df.filter(monotonically_increasing_id() % 2 == batch_no)
        batch_df.write.parquet(str(tmp_path / table / str(batch_no)))

    def create_job() -> StreamJob:
        streams = [
            read_inbox(spark, f"{tmp_path}/{table}", schemas[table])
            for table in schemas
        ]
        return BUILDERS[name](
            *streams, str(tmp_path / "job"), ModelStore(spark, awkward_data)
        )

    write_input_batch("score_requests", 0)
    write_input_batch("observations", 0)
    create_job().catch_up()
    write_input_batch("score_requests", 1)
    write_input_batch("observations", 1)
    crash_after_writing(create_job())
    restarted_job = create_job()
    restarted_job.catch_up()
    assert_matches_definition(restarted_job.result(), name, awkward_data)


def test_labeller_finds_adjacent_reports_outside_batch_date_range(
    as_if_huge, spark, tmp_path
):
    batches = [
        [
            make_report(1, day=2),
            make_report(2, day=3),
            make_report(3, day=30),
            make_report(4, "Bexley", day=1),
        ],
        [make_report(5, day=20), make_report(6, "Bexley", day=25)],
        [make_report(9, day=None), make_report(10, None)],
        [make_report(8, day=None), make_report(7, day=31)],
        [make_report(11, day=1), make_report(0, day=20)],
    ]
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = learning.TargetLabeller(
        read_inbox(spark, str(inbox), OBSERVATION_TYPES), str(tmp_path)
    )
    for batch_no, reports in enumerate(batches):
        make_reports_df(spark, reports).write.parquet(f"{inbox}/{batch_no}")
        job.catch_up()
    expected = [*pairwise([11, 1, 2, 0, 5, 3, 7, 8, 9]), (4, 6)]
    assert_same_rows(job.result().select("obs_id", "next_obs_id").collect(), expected)


def test_verifier_updates_outcome_from_single_report_batch(spark, small_data, tmp_path):
    schemas = {"requests": REQUEST_TYPES, "reports": OBSERVATION_TYPES}
    for inbox in schemas:
        (tmp_path / inbox).mkdir()
    streams = [
        read_inbox(spark, f"{tmp_path}/{inbox}", schemas[inbox]) for inbox in schemas
    ]
    always_rain_model = replace(
        ModelStore(spark, small_data).forecaster(), threshold=0.0
    )
    job = monitoring.ForecastVerifier(*streams, f"{tmp_path}/job", always_rain_model)

    def ingest_and_get_counts(inbox: str, row: dict) -> tuple[int, ...]:
        df = make_reports_df(spark, [row]).withColumn("request_id", col("obs_id"))
        df.write.mode("append").parquet(f"{tmp_path}/{inbox}")
        job.catch_up()
        return (
            job.result()
            .select("unscored", "unverified", "hits", "false_alarms")
            .first()
        )

    assert ingest_and_get_counts("requests", make_report(1, day=None)) == (1, 0, 0, 0)
    assert ingest_and_get_counts("requests", make_report(2, day=5)) == (1, 1, 0, 0)
    assert ingest_and_get_counts("reports", make_report(1, day=6, rainfall=9.0)) == (
        1,
        0,
        1,
        0,
    )
    assert ingest_and_get_counts("reports", make_report(2, day=6, rainfall=0.0)) == (
        1,
        0,
        0,
        1,
    )
    assert ingest_and_get_counts("requests", make_report(1, day=None)) == (1, 0, 0, 1)


def test_verifier_limits_lookups_to_days_with_a_forecast(
    spark, small_data, tmp_path, monkeypatch
):
    streams = [
        read_inbox(spark, str(tmp_path), schema)
        for schema in (REQUEST_TYPES, OBSERVATION_TYPES)
    ]
    always_rain_model = replace(
        ModelStore(spark, small_data).forecaster(), threshold=0.0
    )
    job = monitoring.ForecastVerifier(*streams, f"{tmp_path}/job", always_rain_model)
    original_store, lookup_sizes = Lookup.store, []

    def count_and_store(table, keys) -> Lookup:
        lookup_sizes.append(table.count())
        return original_store(table, keys)

    monkeypatch.setattr(Lookup, "store", count_and_store)
    reports_df = make_reports_df(
        spark, [make_report(day, day=day, rainfall=9.0) for day in range(1, 31)]
    )
    job.process_and_tidy(
        reports_df.selectExpr("*", "if(obs_id = 5, obs_id, NULL) AS request_id"), 0
    )
    assert job.result().first().hits == 1 and max(lookup_sizes) == 1


@pytest.mark.parametrize("huge", [False, True])
def test_verifier_handles_nulls_duplicates_and_empty_batch(
    spark, small_data, tmp_path, request, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")
    streams = [
        read_inbox(spark, str(tmp_path), schema)
        for schema in (REQUEST_TYPES, OBSERVATION_TYPES)
    ]
    always_rain_model = replace(
        ModelStore(spark, small_data).forecaster(), threshold=0.0
    )
    job = monitoring.ForecastVerifier(*streams, f"{tmp_path}/job", always_rain_model)

    def process_and_get_counts(
        batch_id: int, requests: list[dict], reports: list[dict]
    ) -> list[tuple]:
        requests_df = make_reports_df(spark, requests).withColumnRenamed(
            "obs_id", "request_id"
        )
        batch_df = requests_df.unionByName(
            make_reports_df(spark, reports), allowMissingColumns=True
        )
        job.process_and_tidy(batch_df, batch_id)
        return (
            job.result()
            .select("unscored", "unverified", "hits", "false_alarms")
            .collect()
        )

    requests = [
        make_report(1, day=None),
        make_report(2, day=5),
        make_report(3, day=5),
        make_report(4, day=8),
    ]
    wet_reports = [make_report(5, day=day, rainfall=9.0) for day in (6, 11)]
    reports_with_nulls = [
        make_report(6, day=6, rainfall=None),
        make_report(7, day=None),
        make_report(8, None, day=9),
    ]
    superseded_report = make_report(0, day=6, rainfall=0.0)
    dry_report = make_report(9, day=9, rainfall=0.0)
    assert process_and_get_counts(
        0, requests * 2, wet_reports + reports_with_nulls
    ) == [(1, 1, 2, 0)]
    assert process_and_get_counts(1, [], []) == [(1, 1, 2, 0)]
    later_requests = [*requests[:2], make_report(5, day=10)]
    assert process_and_get_counts(
        2,
        later_requests,
        [*reports_with_nulls, superseded_report, dry_report, dry_report],
    ) == [(1, 0, 3, 1)]


def test_upload_batch_retry_is_idempotent(spark, awkward_data, tmp_path):
    feed = upload_feed(spark, awkward_data, 1)
    model = ModelStore(spark, awkward_data).forecaster()
    job = forecasting.UploadScorer(feed.stream, str(tmp_path), model)
    feed.deliver(0)
    crash_after_writing(job)
    job.catch_up()
    upload_statuses = job.result().collect()
    assert (
        len(upload_statuses)
        == spark.read.parquet(table_path(awkward_data, "uploads")).count()
    )
    assert job.forecasts.read().count() == sum(
        row.written_records for row in upload_statuses
    )
    assert job.quarantine.read().count() == sum(
        row.status != "ok" for row in upload_statuses
    )


def test_classifier_trains_on_each_batch_exactly_once(spark, awkward_data, tmp_path):
    saved_predictor = ModelStore(spark, awkward_data).predictor()
    station_lookup = study_stations(spark, awkward_data)

    def run_classifier(folder: str, crash: bool) -> list:
        feed = observation_feed(spark, awkward_data, 2)
        job = learning.OnlineClassifier(
            feed.stream, str(tmp_path / folder), saved_predictor, station_lookup
        )
        if crash:
            feed.deliver(0)
            crash_after_writing(job)
        return replay(job, feed).collect()

    assert_same_rows(
        run_classifier("crashed", crash=True), run_classifier("unbroken", crash=False)
    )


def test_online_classifier_outperforms_saved_model(spark, medium_data):
    predictions_df = learning.stream_update_classifier(spark, medium_data)
    observations_df = spark.read.parquet(table_path(medium_data, "observations"))
    batch_stats = (
        predictions_df.join(observations_df, "obs_id")
        .groupBy("batch_no")
        .agg(
            count("*").alias("size"),
            F.min("received_at").alias("start"),
            F.max("received_at").alias("end"),
            every(col("saved_prob") == col("online_prob")).alias("unchanged"),
        )
        .orderBy("batch_no")
        .collect()
    )
    assert [batch.unchanged for batch in batch_stats] == [
        True,
        False,
        False,
        False,
        False,
    ]
    timestamps = [
        timestamp for batch in batch_stats for timestamp in (batch.start, batch.end)
    ]
    assert timestamps == sorted(timestamps)
    assert max(batch.size for batch in batch_stats) < 1.5 * min(
        batch.size for batch in batch_stats
    )
    loss_exprs = [
        log_loss(col("rained"), col(name)) for name in ("online_prob", "saved_prob")
    ]
    online_loss, saved_loss = predictions_df.agg(*loss_exprs).first()
    assert online_loss < saved_loss
