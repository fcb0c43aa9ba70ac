"""Calibration of predicted rain probabilities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rainmorrow.functions.values import round_half_even
from rainmorrow.model.calibration import Calibration
from rainmorrow.model.store import ModelStore
from rainmorrow.plans.evaluation.predictions import predict_usable_rows
from rainmorrow.plans.inputs import CURRENT, SavedModel, study_history
from rainmorrow.sources.tables import (
    read_requests,
    create_small_df,
    table_path,
    write_table,
)
from rainmorrow.workspace import output_folder

_MAP_SCHEMA = "model_version string, pred_rain_prob double, calibrated_prob double"


def recalibrate_forecasts(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    saved: SavedModel = CURRENT,
) -> DataFrame:
    """Calibrate each request's predicted probability against the observed frequency of rain.

    The classifier was trained on balanced classes, so it overpredicts rain. The calibration is
    fitted on historical data only and written to ``calibration_map``, alongside the calibrated
    ``forecasts``.
    """
    history, predictor = saved.load_with(
        spark, data, study_history, ModelStore.predictor
    )
    calibration = Calibration.fit(predict_usable_rows(predictor, *history))
    output_dir = output_folder(spark, output, "recalibrated")
    records = [
        {"model_version": saved.version, **record} for record in calibration.records()
    ]
    write_table(
        create_small_df(spark, records, _MAP_SCHEMA),
        table_path(output_dir, "calibration_map"),
    )

    forecasts_df = (
        predictor.predict(read_requests(spark, data))
        .select(
            "request_id", round_half_even(col("rain_prob"), 4).alias("pred_rain_prob")
        )
        .dropDuplicates(["request_id"])
        .withColumn("calibrated_prob", calibration.apply(col("pred_rain_prob")))
    )
    return write_table(forecasts_df, table_path(output_dir, "forecasts"))
