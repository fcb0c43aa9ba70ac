"""Tests for imputation, scaling and model persistence."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from rainmorrow.errors import (
    IncompleteModelError,
    MissingColumnError,
    NotEnoughDataError,
)
from rainmorrow.model.fills import Fills, filled
from rainmorrow.model.preprocessor import Preprocessor
from rainmorrow.model.scaler import Scaler
from rainmorrow.model.store import ModelStore
from rainmorrow.network.dense import Network
from rainmorrow.plans.evaluation.comparisons import compare_model_versions
from rainmorrow.sources.tables import read_requests
from tests.support import assert_same_rows, make_report, make_reports_df

TABLES = (
    "station_fills",
    "fallback_fills",
    "model_scaler",
    "model_layers",
    "model_config",
)


@pytest.fixture(scope="module")
def model(spark, small_data):
    return ModelStore(spark, small_data).forecaster()


def test_imputation_falls_back_through_tiers(spark):
    schema = "station string, month_no int, sunshine double, wind_dir_9am string"
    training_rows = [
        ("Ashby", 1, 10.0, "W"),
        ("Ashby", 1, 20.0, "E"),
        ("Bexley", 1, None, None),
        ("Corby", 1, 40.0, "W"),
        ("Corby", 2, None, None),
        ("Corby", 3, 100.0, "N"),
        ("Corby", 3, 200.0, "N"),
    ]
    expected = [
        ("Ashby", 1, 15.0, "E"),
        ("Bexley", 1, 20.0, "W"),
        ("Unseen", 1, 20.0, "W"),
        (None, 1, 20.0, "W"),
        ("Corby", 2, 40.0, "N"),
        ("Ashby", None, 40.0, "N"),
        ("Ashby", -3, 40.0, "N"),
    ]
    readings = ["sunshine", "wind_dir_9am"]
    fills = Fills.fit(spark.createDataFrame(training_rows, schema), readings)
    null_readings_df = spark.createDataFrame(
        [(*row[:2], None, None) for row in expected], schema
    )
    result_df = fills.attach(null_readings_df).select(
        "station", "month_no", *map(filled, readings)
    )
    assert_same_rows(result_df.collect(), expected)


def test_scaler_uses_population_stddev_and_only_centres_constant_columns(spark):
    df = spark.sql(
        "VALUES (1D, .1D), (2D, .1D), (3D, .1D), (NULL, NULL) AS rows(x, fixed)"
    )
    scaler = Scaler.fit(df, ["x", "fixed"])
    assert scaler.scales[1] == ("fixed", 0.1, 1.0, 3)
    scaled = scaler.apply({"fixed": lit(2.1), "x": lit(3.0)})
    assert spark.range(1).select(scaled).first()[0] == pytest.approx([1.224745, 2])


def test_fit_raises_on_all_null_columns(spark):
    reports_df = make_reports_df(
        spark, [make_report(1, sunshine=None, rain_today=None)]
    )
    with pytest.raises(NotEnoughDataError, match="sunshine, rain_today"):
        Preprocessor.fit(reports_df)


def test_forecast_raises_on_missing_column(spark, model):
    with pytest.raises(MissingColumnError, match="cloud_3pm"):
        model.forecast(make_reports_df(spark, [make_report(1)]).drop("cloud_3pm"))


def test_forecast_preserves_input_columns(spark, model):
    extra_columns = {name: lit("mine") for name in ("features", "rain_prob", "a.`b")}
    reports_df = make_reports_df(spark, [make_report(1)]).withColumns(extra_columns)
    forecast = model.forecast(reports_df).first()
    assert forecast[:-3] == reports_df.first() and None not in forecast[-3:]


def test_threshold_is_applied_before_rounding(spark, model):
    reports_df = make_reports_df(spark, [make_report(1)])
    probability = model.predictor.predict(reports_df).first().rain_prob
    labels = [
        replace(model, threshold=threshold).forecast(reports_df).first().pred_rain
        for threshold in (probability, probability + 1e-9)
    ]
    assert labels == ["Yes", "No"]


def test_overwritten_model_reloads_with_same_forecasts(
    spark, small_data, model, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    store.save("mine", replace(model, threshold=0.1))
    store.save("mine", model)
    requests_df = read_requests(spark, small_data)
    loaded = store.forecaster(store.latest_version())
    assert_same_rows(
        loaded.forecast(requests_df).collect(), model.forecast(requests_df).collect()
    )
    for table in TABLES:
        written_df = spark.read.parquet(f"{tmp_path}/{table}.parquet")
        original_df = spark.read.parquet(f"{small_data}/{table}.parquet")
        assert written_df.dtypes == original_df.dtypes


def test_saving_new_version_preserves_existing_versions(
    spark, small_data, model, tmp_path
):
    for table in Path(small_data).glob("*.parquet"):
        shutil.copyfile(table, tmp_path / table.name)
    store = ModelStore.for_saving(spark, str(tmp_path))
    assert store.next_version(after="v1") == "v3"
    store.save("v3", replace(model, threshold=0.1))
    for table in TABLES:
        updated_df, original_df = (
            spark.read.parquet(f"{root}/{table}.parquet")
            for root in (tmp_path, small_data)
        )
        assert_same_rows(
            updated_df.filter("model_version != 'v3'").collect(), original_df.collect()
        )
    _, v2_row, v3_row = sorted(compare_model_versions(spark, str(tmp_path)).collect())
    assert (
        v3_row.model_version == "v3"
        and v3_row.mse == v2_row.mse
        and v3_row.f1 != v2_row.f1
    )


def test_load_raises_on_missing_model_component(spark, small_data, model, tmp_path):
    with pytest.raises(IncompleteModelError, match="model v7"):
        ModelStore(spark, small_data).forecaster("v7")
    store = ModelStore(spark, str(tmp_path))
    store.save_preprocessor("v2", model.predictor.preprocessor)
    with pytest.raises(IncompleteModelError, match="no table model_layers"):
        store.forecaster()
    truncated_classifier = Network(model.predictor.classifier.layers[:2])
    store.save_networks(
        "v2", {**model.predictor.networks, "classifier": truncated_classifier}
    )
    with pytest.raises(IncompleteModelError, match="a whole classifier"):
        store.forecaster()


def test_versions_are_sorted_numerically(spark, awkward_data):
    assert ModelStore(spark, awkward_data).versions() == ["v1", "v2", "v10"]
