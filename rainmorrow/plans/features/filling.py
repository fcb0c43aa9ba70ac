"""Jobs that fit imputation values, apply them to historical data and evaluate their accuracy."""

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, inline

from rainmorrow.functions.values import non_null_count
from rainmorrow.model.fills import Fills, fill_value_sql, filled
from rainmorrow.operators.labelling import with_month
from rainmorrow.operators.tiers import GROUP_KEYS, TIERS, TierStatistics
from rainmorrow.plans.inputs import usable_rows
from rainmorrow.schema import NUMERIC_READINGS, TEXT_READINGS
from rainmorrow.sources.tables import read_observations, write_table
from rainmorrow.workspace import materialize, output_folder

FILL_TEST_START = datetime.date(2023, 1, 1)

_MEDIAN_COLUMNS = {"value_count": "_values", "fill_value": ""}


def fit_median_tiers(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write the exact median of each numeric reading by station and month, by month and overall."""
    statistics = TierStatistics(
        with_month(read_observations(spark, data)), NUMERIC_READINGS
    )
    medians = _unpivot_tier_statistics(
        statistics.all_tiers(), NUMERIC_READINGS, _MEDIAN_COLUMNS
    )
    return write_table(medians, output_folder(spark, output, "median_tiers"))


def fit_mode_tiers(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write the mode of each categorical reading by station and month, by month and overall."""
    statistics = TierStatistics(
        with_month(read_observations(spark, data)), texts=TEXT_READINGS
    )
    suffixes = {**_MEDIAN_COLUMNS, "fill_count": "_votes"}
    modes = _unpivot_tier_statistics(statistics.all_tiers(), TEXT_READINGS, suffixes)
    return write_table(modes, output_folder(spark, output, "mode_tiers"))


def approx_median_tiers(
    spark: SparkSession, data: str, rank_error: float = 0.002
) -> DataFrame:
    """Approximate ``fit_median_tiers`` with sketches of bounded size, regardless of cardinality.

    With high probability, each fill value's rank is within ``rank_error`` of its group's median.
    The sketches are randomized, so results may vary by that much between runs.
    """
    statistics = TierStatistics(
        with_month(read_observations(spark, data)), NUMERIC_READINGS
    )
    return _unpivot_tier_statistics(
        statistics.sketched(rank_error), NUMERIC_READINGS, _MEDIAN_COLUMNS
    )


def impute_numeric_cascade(spark: SparkSession, data: str) -> DataFrame:
    """Impute missing numeric readings with medians fitted on the same historical data."""
    return _fit_and_fill(read_observations(spark, data), NUMERIC_READINGS)


def impute_categorical_cascade(spark: SparkSession, data: str) -> DataFrame:
    """Impute missing categorical readings with modes fitted on the same historical data."""
    return _fit_and_fill(read_observations(spark, data), TEXT_READINGS)


def fill_error_by_tier(
    spark: SparkSession, data: str, test_start: datetime.date = FILL_TEST_START
) -> DataFrame:
    """Compute the MAE of median imputation on a time-based holdout, by reading and starting tier."""
    reports = read_observations(spark, data)
    imputer = Fills.fit(reports.filter(col("obs_date") < test_start), NUMERIC_READINGS)
    metric_exprs = []
    for name in NUMERIC_READINGS:
        for index, tier in enumerate(TIERS):
            abs_error = f"abs({name} - {fill_value_sql(name, *TIERS[index:])})"
            metric_exprs.append(
                f"struct('{name}' AS reading, '{tier}' AS start_tier,"
                f" count({abs_error}) AS value_count,"
                f" count({name} - {fill_value_sql(name, tier)}) AS start_tier_count,"
                f" avg({abs_error}) AS mae)"
            )
    test_df = imputer.attach(reports.filter(col("obs_date") >= test_start))
    return test_df.agg(expr(f"array({', '.join(metric_exprs)}) AS trials")).select(
        inline("trials")
    )


def station_month_rain_summary(spark: SparkSession, data: str) -> DataFrame:
    """Summarize next-day rain frequency and amount, and mean imputed readings, per station-month."""
    mean_cols = ("sunshine", "evaporation")
    columns = (*GROUP_KEYS, "rained", "rainfall_tomorrow", *mean_cols)
    usable_df = materialize(usable_rows(spark, data).select(*columns))
    return (
        Fills.fit(usable_df, mean_cols)
        .attach(usable_df)
        .groupBy(*GROUP_KEYS)
        .agg(
            count("*").alias("row_count"),
            avg("rained").alias("rain_share"),
            avg("rainfall_tomorrow").alias("mean_rainfall_tomorrow"),
            *(avg(filled(name)).alias(f"mean_{name}") for name in mean_cols),
        )
    )


def _fit_and_fill(reports: DataFrame, reading_cols: Sequence[str]) -> DataFrame:
    reports_with_fills = Fills.fit(reports, reading_cols).attach(reports)
    value_count = non_null_count(reading_cols)
    return reports_with_fills.select(
        "obs_id",
        *(filled(name).alias(name) for name in reading_cols),
        value_count.alias("present_before"),
    ).select(
        "obs_id",
        *reading_cols,
        (value_count - col("present_before")).alias("filled_count"),
    )


def _unpivot_tier_statistics(
    tier_stats: DataFrame, reading_cols: Sequence[str], suffixes: Mapping[str, str]
) -> DataFrame:
    """Unpivot tier statistics; ``suffixes`` maps each output column to its source column suffix."""
    struct_exprs = []
    for name in reading_cols:
        fields_sql = ", ".join(
            f"{name}{suffix} AS {column}" for column, suffix in suffixes.items()
        )
        struct_exprs.append(f"struct('{name}' AS reading, {fields_sql})")
    return tier_stats.selectExpr(
        "tier", *GROUP_KEYS, f"inline(array({', '.join(struct_exprs)}))"
    )
