"""Unrounded predictions from the saved networks on historical data, with ground-truth labels."""

from pyspark.sql import DataFrame, SparkSession

from rainmorrow.model.forecaster import Predictor
from rainmorrow.model.store import ModelStore
from rainmorrow.operators.labelling import filter_usable, prepare_reports
from rainmorrow.operators.ordered import Cuts
from rainmorrow.plans.inputs import CURRENT, SavedModel, study_history


def predict_history(
    spark: SparkSession, data: str, saved: SavedModel = CURRENT
) -> DataFrame:
    """Return both networks' predictions for usable rows with complete features after imputation."""
    history, predictor = saved.load_with(
        spark, data, study_history, ModelStore.predictor
    )
    return predict_usable_rows(predictor, *history).select(
        "obs_id",
        "station",
        "obs_date",
        "rained",
        "rainfall_tomorrow",
        "predicted_mm",
        "rain_prob",
    )


def predictions_and_threshold(
    spark: SparkSession, data: str, saved: SavedModel = CURRENT
) -> tuple[DataFrame, float]:
    """Return the rows of ``predict_history`` and the saved model's decision threshold."""
    history, model = saved.load_with(spark, data, study_history, ModelStore.forecaster)
    return predict_usable_rows(model.predictor, *history), model.threshold


def predict_usable_rows(
    predictor: Predictor, reports: DataFrame, partition_bounds: Cuts
) -> DataFrame:
    """Score reports before labelling them, to shuffle two predictions instead of 20 readings."""
    return filter_usable(
        prepare_reports(predictor.predict(reports), partition_bounds)
    ).filter("rain_prob IS NOT NULL")
