"""Model monitoring: input data quality, feature drift and forecast verification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    lit,
    stddev_pop,
    struct,
)

from rainmorrow.functions.encoding import VOCABULARIES, encoding_error_conditions
from rainmorrow.model.fills import fill_value_sql
from rainmorrow.model.store import ModelStore
from rainmorrow.operators.lookup import Lookup
from rainmorrow.operators.tiers import TIERS
from rainmorrow.operators.verification import (
    STATION_DAY,
    get_verification_reports,
    classify_outcome,
)
from rainmorrow.plans.inputs import CURRENT, SavedModel
from rainmorrow.schema import NO, RAINY_DAY_MM, READINGS, YES
from rainmorrow.session import run_concurrently
from rainmorrow.sources.tables import read_observations, read_requests

OUTLIER_STDDEVS = 3


def unscorable_requests(spark: SparkSession, data: str) -> DataFrame:
    """Return each invalid value that prevents scoring a request, so the sender can correct it."""
    checks = [
        struct(
            lit(name).alias("column_name"),
            expr(name if name in VOCABULARIES else "string(NULL)").alias("bad_value"),
            is_invalid.alias("offends"),
        )
        for name, is_invalid in encoding_error_conditions().items()
    ]
    return (
        read_requests(spark, data)
        .select("request_id", "station", inline(array(*checks)))
        .filter("offends")
        .select("request_id", "column_name", "station", "bad_value")
        .distinct()
    )


def fill_tier_usage(
    spark: SparkSession, data: str, saved: SavedModel = CURRENT
) -> DataFrame:
    """For each reading, count the requests where it is present, imputed (by tier) or left null."""
    requests_df, fills = saved.load_with(spark, data, read_requests, ModelStore.fills)
    usage_exprs = []
    for name in READINGS:
        # Cumulative non-null counts after applying zero, one, two and all three imputation tiers.
        non_null = [f"count({name})"] + [
            f"count(coalesce({name}, {fill_value_sql(name, *TIERS[:depth])}))"
            for depth in (1, 2, 3)
        ]
        count_exprs = (
            f"{after} - {before} AS {source}_count"
            for source, before, after in zip(
                ("present", *TIERS, "unfilled"),
                ["0", *non_null],
                [*non_null, "count(*)"],
                strict=True,
            )
        )
        usage_exprs.append(f"struct('{name}' AS reading, {', '.join(count_exprs)})")
    totals_df = fills.attach(requests_df).agg(
        expr(f"array({', '.join(usage_exprs)}) AS usages")
    )
    return totals_df.select(inline("usages"))


def feature_drift(
    spark: SparkSession, data: str, saved: SavedModel = CURRENT
) -> DataFrame:
    """Compute the monthly mean, standard deviation and outlier count of each scaled feature.

    The training baseline is a mean of 0 and a standard deviation of 1.
    """
    requests_df, preprocessor = saved.load_with(
        spark, data, read_requests, ModelStore.preprocessor
    )
    dated_df = requests_df.filter("obs_date IS NOT NULL")
    return (
        preprocessor.transform(dated_df)
        .selectExpr("request_id", "trunc(obs_date, 'month') AS month_start", "features")
        .dropDuplicates(["request_id"])
        .selectExpr("month_start", "posexplode(features) AS (pos, value)")
        .groupBy("month_start", "pos")
        .agg(
            count("value").alias("value_count"),
            avg("value").alias("scaled_mean"),
            stddev_pop("value").alias("scaled_std"),
            count_if(F.abs("value") > OUTLIER_STDDEVS).alias("far_count"),
        )
        .withColumn("pos", get(lit(preprocessor.scaler.feature_names), "pos"))
        .withColumnRenamed("pos", "feature")
    )


def score_distinct_requests(
    spark: SparkSession, data: str, saved: SavedModel = CURRENT
) -> DataFrame:
    """Return the saved model's forecast for each distinct request."""
    requests_df, model = saved.load_with(
        spark, data, read_requests, ModelStore.forecaster
    )
    return model.forecast_once(requests_df)


def forecast_disagreement(
    spark: SparkSession, data: str, saved: SavedModel = CURRENT
) -> DataFrame:
    """Count the forecasts per station whose predicted label and predicted rainfall disagree."""
    pred_label = col("pred_rain")
    is_rainy = col("pred_rainfall_mm") > RAINY_DAY_MM
    return (
        score_distinct_requests(spark, data, saved)
        .groupBy("station")
        .agg(
            count("*").alias("request_count"),
            count(pred_label).alias("scored_count"),
            count_if((pred_label == NO) & is_rainy).alias("no_but_wet"),
            count_if((pred_label == YES) & ~is_rainy).alias("yes_but_dry"),
        )
        .withColumn(
            "disagree_share", expr("try_divide(no_but_wet + yes_but_dry, scored_count)")
        )
    )


def verify_forecasts(
    spark: SparkSession, data: str, saved: SavedModel = CURRENT
) -> DataFrame:
    """Compare each forecast with the station's observed rainfall for the next calendar day."""

    def build_rainfall_lookup() -> Lookup:
        request_keys_df = read_requests(spark, data).select(*STATION_DAY).distinct()
        reports_df = get_verification_reports(read_observations(spark, data))
        observed_df = reports_df.join(
            request_keys_df, STATION_DAY, "left_semi"
        ).selectExpr(*STATION_DAY, "report.rainfall AS observed_mm")
        return Lookup.store(observed_df, STATION_DAY)

    rainfall_lookup, forecasts_df = run_concurrently(
        spark,
        build_rainfall_lookup,
        lambda: score_distinct_requests(spark, data, saved),
    )
    return rainfall_lookup.join(forecasts_df).select(
        "request_id",
        *STATION_DAY,
        "pred_rainfall_mm",
        "pred_rain",
        "observed_mm",
        classify_outcome().alias("outcome"),
    )
