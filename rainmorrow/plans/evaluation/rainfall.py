"""Evaluation metrics for the saved rainfall regressor."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    inline,
    lit,
    month,
    percentile_approx,
    posexplode,
    when,
)

from rainmorrow.plans.evaluation.predictions import predict_history
from rainmorrow.plans.inputs import CURRENT, SavedModel

# Approximate percentiles have a relative rank error of at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 5_000


def regression_metrics(
    spark: SparkSession, data: str, saved: SavedModel = CURRENT
) -> DataFrame:
    """Compute MSE, MAE and mean signed error overall and separately for rainy and dry days."""

    def build_segment_metrics(name: str, condition: str) -> Column:
        error = f"if({condition}, predicted_mm - rainfall_tomorrow, NULL)"
        return expr(
            f"struct('{name}' AS segment, count({error}) AS row_count, avg(pow({error}, 2)) AS mse,"
            f" avg(abs({error})) AS mae, avg({error}) AS mean_error)"
        )

    segments = array(
        build_segment_metrics("all", "true"),
        build_segment_metrics("rain", "rained = 1"),
        build_segment_metrics("dry", "rained = 0"),
    )
    metrics_df = predict_history(spark, data, saved).agg(segments.alias("segments"))
    return metrics_df.select(inline("segments"))


def approx_error_quantiles(
    spark: SparkSession,
    data: str,
    percentiles: Sequence[int] = (50, 90, 99),
    saved: SavedModel = CURRENT,
) -> DataFrame:
    """Approximate absolute error percentiles by month, since means mislead on long-tailed targets."""
    abs_error = expr("abs(predicted_mm - rainfall_tomorrow)")
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        predict_history(spark, data, saved)
        .groupBy(month("obs_date").alias("month_no"))
        .agg(
            F.count("*").alias("row_count"),
            percentile_approx(abs_error, quantiles, _SKETCH_ACCURACY).alias("errors"),
        )
        .select("month_no", "row_count", posexplode("errors").alias("pos", "abs_error"))
        .withColumn("quantile_pct", get(lit(list(percentiles)), "pos"))
        .select("month_no", "quantile_pct", "row_count", "abs_error")
    )


def skill_against_baselines(
    spark: SparkSession, data: str, saved: SavedModel = CURRENT
) -> DataFrame:
    """Compare the model's MSE per station with the always-dry and running-mean baselines."""
    daily_stats = (
        predict_history(spark, data, saved)
        .withColumnRenamed("rainfall_tomorrow", "rain")
        .groupBy("station", "obs_date")
        .agg(
            expr("count(*) AS reports"),
            expr("sum(rain) AS total"),
            expr("min(rain) AS least"),
            expr("max(rain) AS most"),
            expr("var_pop(rain) AS variance"),
            expr("sum(rain * rain) AS dry_error"),
            expr("sum(pow(predicted_mm - rain, 2)) AS model_error"),
        )
    )
    # One row per calendar day keeps window partitions small, even for high-volume stations.
    prior_days_window = (
        Window.partitionBy("station")
        .orderBy("obs_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregates = [F.sum("total"), F.sum("reports"), F.min("least"), F.max("most")]
    running_mean = _mean(
        *(aggregate.over(prior_days_window) for aggregate in aggregates)
    )
    daily_mean = _mean(*map(col, ("total", "reports", "least", "most")))
    return (
        daily_stats.withColumn("miss", daily_mean - running_mean)
        .filter("miss IS NOT NULL")
        .groupBy("station")
        .agg(
            expr("sum(reports) AS row_count"),
            expr("sum(model_error) / sum(reports) AS model_mse"),
            expr("sum(dry_error) / sum(reports) AS dry_mse"),
            expr(
                "sum(reports * (variance + miss * miss)) / sum(reports) AS running_mean_mse"
            ),
        )
        .withColumn("skill", expr("1 - try_divide(model_mse, running_mean_mse)"))
    )


def _mean(total: Column, count: Column, min_value: Column, max_value: Column) -> Column:
    """Compute a mean that is exact for constant values, so a perfect baseline has zero error."""
    return when(min_value == max_value, min_value).otherwise(total / count)
