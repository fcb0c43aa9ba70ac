"""Forecast verification: select the ground-truth report and classify the outcome."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, isnull, struct, when

from rainmorrow.schema import RAINY_DAY_MM, YES

STATION_DAY = ["station", "obs_date"]


def get_verification_reports(observations: DataFrame) -> DataFrame:
    """Return the most recently received next-day rainfall report per station and request date.

    ``report`` is a struct of ``received_at``, ``obs_id`` and ``rainfall``, so it sorts by arrival.
    """
    return (
        observations.dropna(subset=[*STATION_DAY, "rainfall"])
        .groupBy("station", date_sub("obs_date", 1).alias("obs_date"))
        .agg(F.max(struct("received_at", "obs_id", "rainfall")).alias("report"))
    )


def classify_outcome() -> Column:
    """Classify the forecast outcome by comparing ``pred_rain`` with ``observed_mm``."""
    predicted_rain = col("pred_rain") == YES
    observed_rain = col("observed_mm") > RAINY_DAY_MM
    return (
        when(isnull("pred_rain"), "unscored")
        .when(isnull("observed_mm"), "unverified")
        .when(observed_rain, when(predicted_rain, "hit").otherwise("miss"))
        .otherwise(when(predicted_rain, "false_alarm").otherwise("correct_dry"))
    )
