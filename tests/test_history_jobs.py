"""Tests for the persisted output and other side effects of the history jobs."""

import random

import pyarrow.parquet as pq

from rainmorrow.plans.history import audits, late_reports
from rainmorrow.plans.history.preparation import prepare_training_rows
from rainmorrow.plans.history.storage import sort_history
from rainmorrow.plans.inputs import study_stations
from rainmorrow.schema import NUMERIC_READINGS, OBSERVATION_TYPES
from rainmorrow.sources.tables import read_observations
from tests.support import (
    assert_matches_definition,
    bytes_shuffled,
    make_report,
    make_reports_df,
)


def test_output_is_globally_sorted_across_files(
    as_if_huge, spark, awkward_data, tmp_path
):
    row_count = sort_history(spark, awkward_data, str(tmp_path)).count()
    parts = [pq.read_table(file) for file in sorted(tmp_path.glob("*.parquet"))]
    assert len(parts) > 8 and parts[0].column_names == [*OBSERVATION_TYPES, "row_no"]
    row_nos = [row_no for part in parts for row_no in part["row_no"].to_pylist()]
    assert row_nos == list(range(1, row_count + 1))


def test_prepare_training_rows_writes_output_and_logs_row_count(
    spark, awkward_data, tmp_path, caplog
):
    with caplog.at_level("INFO", "rainmorrow"):
        prepare_training_rows(spark, awkward_data, str(tmp_path))
    assert f"prepared {pq.read_table(tmp_path).num_rows} rows" in caplog.text


def test_merge_matches_full_rebuild_and_is_idempotent(spark, awkward_data, tmp_path):
    late_reports.merge_late_observations(spark, awkward_data, str(tmp_path))
    table = late_reports.training_table(spark, str(tmp_path))
    assert_matches_definition(table.read(), "prepare_training_rows", awkward_data)

    reports_df = read_observations(spark, awkward_data)
    station_lookup = study_stations(spark, awkward_data)
    late_df = reports_df.filter(late_reports.is_late())
    table.commit(
        2, late_reports.compute_training_changes(reports_df, late_df, station_lookup)
    )
    assert_matches_definition(table.read(), "prepare_training_rows", awkward_data)


def test_duplicate_detection_does_not_shuffle_readings_of_unique_reports(
    spark, tmp_path
):
    rng = random.Random(1)
    reports = [
        make_report(
            n,
            f"Station {n % 2_000}",
            **{name: rng.random() for name in NUMERIC_READINGS},
        )
        for n in range(2_001)
    ]
    make_reports_df(spark, reports).write.parquet(f"{tmp_path}/observations.parquet")
    duplicates = []
    shuffle_bytes = bytes_shuffled(
        spark,
        lambda: duplicates.extend(
            audits.repeated_station_days(spark, str(tmp_path)).collect()
        ),
    )
    assert [(row.station, *row[2:5]) for row in duplicates] == [
        ("Station 0", 2, 2, 2_000)
    ]
    assert shuffle_bytes < 40 * len(reports)
