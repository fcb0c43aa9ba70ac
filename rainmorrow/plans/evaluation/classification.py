"""Evaluation metrics and threshold tuning for the saved rain classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from rainmorrow.functions import metrics
from rainmorrow.operators import curves
from rainmorrow.plans.evaluation.predictions import (
    predict_history,
    predictions_and_threshold,
)
from rainmorrow.plans.inputs import CURRENT, SavedModel
from rainmorrow.workspace import materialize

CALIBRATION_BINS = 10


def classifier_metrics(
    spark: SparkSession, data: str, saved: SavedModel = CURRENT
) -> DataFrame:
    """Compute log loss and accuracy, plus confusion counts and F1 at the saved threshold."""
    predictions, threshold = predictions_and_threshold(spark, data, saved)
    label = col("rained")
    probability = col("rain_prob")
    counts = metrics.confusion_counts(label, probability >= threshold)
    return predictions.agg(
        F.count("*").alias("row_count"),
        metrics.log_loss(label, probability).alias("log_loss"),
        metrics.accuracy(label, probability).alias("accuracy"),
        *(count.alias(name) for name, count in counts.items()),
        metrics.f1_score(label, probability >= threshold).alias("f1"),
    )


def roc_curve_auc(
    spark: SparkSession, data: str, saved: SavedModel = CURRENT
) -> DataFrame:
    """Compute the ROC curve at 200 thresholds, with the AUC repeated on every row."""
    counts = _counts_at_every_threshold(
        predict_history(spark, data, saved), curves.ROC_GRID
    )
    curve = curves.roc_curve(counts)
    return curve.select("threshold_no", "threshold", "tp", "fp", "tpr", "fpr", "auc")


def tune_threshold(
    spark: SparkSession, data: str, saved: SavedModel = CURRENT
) -> DataFrame:
    """Compute F1 at 100 candidate thresholds and flag the best one."""
    counts = _counts_at_every_threshold(
        predict_history(spark, data, saved), curves.F1_GRID
    )
    curve = curves.f1_curve(counts)
    return curve.select("threshold_no", "threshold", "tp", "fp", "fn", "f1", "is_best")


def _counts_at_every_threshold(
    predictions: DataFrame, grid: curves.ThresholdGrid
) -> DataFrame:
    return curves.with_empty_thresholds(
        curves.count_by_threshold(predictions, grid), grid
    )


def station_thresholds(
    spark: SparkSession, data: str, saved: SavedModel = CURRENT
) -> DataFrame:
    """Return each station's best threshold and its F1, along with F1 at the saved threshold."""
    predictions, threshold = predictions_and_threshold(spark, data, saved)
    saved = metrics.confusion_counts(col("rained"), col("rain_prob") >= threshold)
    threshold_no = curves.F1_GRID.last_cleared(col("rain_prob")).alias("threshold_no")
    counts = predictions.groupBy("station", threshold_no).agg(
        *curves.class_counts(),
        *(count.alias(f"saved_{name}") for name, count in saved.items()),
    )
    saved_f1 = metrics.f1_from_counts(
        F.sum("saved_tp"), F.sum("saved_fp"), F.sum("saved_fn")
    )
    return (
        curves.f1_curve(counts, ["station"])
        .groupBy("station")
        .agg(
            expr("sum(rain_rows + dry_rows) AS row_count"),
            expr("max(threshold) FILTER (WHERE is_best) AS best_threshold"),
            F.max("f1").alias("best_f1"),
            saved_f1.alias("saved_f1"),
        )
    )


def calibration_table(
    spark: SparkSession, data: str, saved: SavedModel = CURRENT
) -> DataFrame:
    """Compare predicted probability with observed rain frequency in ten bins.

    A classifier trained on balanced classes overpredicts rain; this table quantifies the bias.
    """
    bin_sql = f"int(least(floor(rain_prob * {CALIBRATION_BINS}), {CALIBRATION_BINS - 1})) AS bin_no"
    binned_df = predict_history(spark, data, saved).selectExpr(
        bin_sql, "rain_prob", "rained"
    )
    # Add one null row per bin so that empty bins appear in the result.
    all_bins = spark.range(CALIBRATION_BINS, numPartitions=1).selectExpr(
        "int(id) AS bin_no"
    )
    return (
        binned_df.unionByName(all_bins, allowMissingColumns=True)
        .groupBy("bin_no")
        .agg(
            F.count("rain_prob").alias("row_count"),
            avg("rain_prob").alias("mean_prob"),
            avg("rained").alias("rain_share"),
            metrics.mean_squared_error(col("rained"), col("rain_prob")).alias("brier"),
        )
    )


def approx_auc_by_station(
    spark: SparkSession,
    data: str,
    tolerance: float = 0.005,
    saved: SavedModel = CURRENT,
) -> DataFrame:
    """Approximate the rank-based AUC per station and overall (reported with a null station)."""
    predictions = predict_history(spark, data, saved).select(
        "station", "rained", "rain_prob"
    )
    scopes_sql = (
        "explode(array(struct(station), struct(string(NULL) AS station))) AS scope"
    )
    auc_df = curves.rank_auc(
        materialize(predictions).selectExpr("*", scopes_sql), ["scope"], tolerance
    )
    return auc_df.select("scope.station", "rain_rows", "dry_rows", "auc")
