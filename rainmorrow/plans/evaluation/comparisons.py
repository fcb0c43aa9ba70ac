"""Regressor and classifier metrics compared across stations, months, versions and features."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, expr, get, inline, lit, struct

from rainmorrow.functions import metrics
from rainmorrow.functions.values import non_null_count
from rainmorrow.model.forecaster import with_predictor_outputs
from rainmorrow.model.store import ModelStore
from rainmorrow.network.diagnostics import errors_by_muted_feature
from rainmorrow.operators.labelling import filter_usable, prepare_reports
from rainmorrow.operators.tiers import GROUP_KEYS, aggregate_by_tier
from rainmorrow.plans.evaluation.predictions import (
    predictions_and_threshold,
    predict_usable_rows,
)
from rainmorrow.plans.inputs import CURRENT, SavedModel, study_history, usable_rows
from rainmorrow.schema import READINGS, YES
from rainmorrow.session import run_concurrently


def _metric_aggregates(threshold: Column | float) -> list[Column]:
    actual_mm = col("rainfall_tomorrow")
    predicted_mm = col("predicted_mm")
    label = col("rained")
    probability = col("rain_prob")
    return [
        count("*").alias("row_count"),
        metrics.mean_squared_error(actual_mm, predicted_mm).alias("mse"),
        metrics.mean_absolute_error(actual_mm, predicted_mm).alias("mae"),
        metrics.log_loss(label, probability).alias("log_loss"),
        metrics.accuracy(label, probability).alias("accuracy"),
        metrics.f1_score(label, probability >= threshold).alias("f1"),
    ]


def station_month_scorecard(
    spark: SparkSession, data: str, saved: SavedModel = CURRENT
) -> DataFrame:
    """Compute the saved model's metrics by station and month, by month and overall."""
    predictions, threshold = predictions_and_threshold(spark, data, saved)
    return aggregate_by_tier(predictions, *_metric_aggregates(threshold)).select(
        "tier", *GROUP_KEYS, "row_count", "mse", "mae", "log_loss", "accuracy", "f1"
    )


def error_by_filled_readings(
    spark: SparkSession, data: str, saved: SavedModel = CURRENT
) -> DataFrame:
    """Compute the saved model's metrics by the number of imputed readings per row.

    Scoring accepts any number of missing readings; this shows how they affect forecast quality.
    """
    (reports, partition_bounds), model = saved.load_with(
        spark, data, study_history, ModelStore.forecaster
    )
    reports_with_counts = reports.withColumn(
        "filled_count", len(READINGS) - non_null_count(READINGS)
    )
    predictions = predict_usable_rows(
        model.predictor, reports_with_counts, partition_bounds
    )
    return predictions.groupBy("filled_count").agg(*_metric_aggregates(model.threshold))


def compare_model_versions(
    spark: SparkSession, data: str, saved: SavedModel | None = None
) -> DataFrame:
    """Compute metrics for each saved model version on the rows that all versions can score.

    ``only_right`` counts the rows that only that version classifies correctly. Versions are applied
    sequentially to the same rows to avoid a join. Pass ``saved`` to include a model stored
    elsewhere; it replaces any model with the same version.
    """
    versions = {
        version: SavedModel(version) for version in ModelStore(spark, data).versions()
    }
    if saved:
        versions[saved.version] = saved
    (df, partition_bounds), *models = run_concurrently(
        spark,
        lambda: study_history(spark, data),
        *(
            partial(model.load, spark, data, ModelStore.forecaster)
            for model in versions.values()
        ),
    )
    prediction_cols = [f"verdict_{index}" for index in range(len(versions))]
    predictors = {
        column: model.predictor
        for column, model in zip(prediction_cols, models, strict=True)
    }
    df = filter_usable(
        prepare_reports(with_predictor_outputs(predictors, df), partition_bounds)
    )
    for column, version, model in zip(prediction_cols, versions, models, strict=True):
        predicted_rain = col(f"{column}.rain_prob") >= model.threshold
        prediction = struct(
            lit(version).alias("model_version"),
            lit(model.threshold).alias("threshold"),
            f"{column}.predicted_mm",
            f"{column}.rain_prob",
            (predicted_rain == (col("rain_tomorrow") == YES)).alias("is_right"),
        )
        df = df.withColumn(column, prediction)
    # The sum is null if any version has no prediction.
    correct_version_count = expr(
        " + ".join(f"int({column}.is_right)" for column in prediction_cols)
    )
    uniquely_correct_count = expr(
        "count_if(is_right AND right_versions = 1) AS only_right"
    )
    return (
        df.withColumn("right_versions", correct_version_count)
        .filter("right_versions IS NOT NULL")
        .select(
            "rained",
            "rainfall_tomorrow",
            "right_versions",
            inline(array(*prediction_cols)),
        )
        .groupBy("model_version")
        .agg(*_metric_aggregates(col("threshold")), uniquely_correct_count)
        .drop("accuracy")
    )


def feature_importance(
    spark: SparkSession, data: str, saved: SavedModel = CURRENT
) -> DataFrame:
    """Compare both networks' baseline errors with their errors when each feature is set to its mean."""
    usable_df, model = saved.load_with(spark, data, usable_rows, ModelStore.predictor)
    features_df = model.preprocessor.transform_complete(usable_df)
    feature_name = get(lit(model.preprocessor.scaler.feature_names), "place")
    return errors_by_muted_feature(
        features_df, model.regressor, model.classifier
    ).select(
        feature_name.alias("feature"), "mse", "log_loss", "base_mse", "base_log_loss"
    )
