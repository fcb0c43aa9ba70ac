"""Data quality audits for missing, duplicate and out-of-range historical data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, inline, lead, struct, xxhash64

from rainmorrow.operators.lookup import Lookup
from rainmorrow.schema import READINGS
from rainmorrow.sources.tables import read_observations

_STATION_DAY = ["station", "obs_date"]

# Inclusive (min, max) range expected from a working instrument, in each reading's unit.
PLAUSIBLE_RANGES = {
    **dict.fromkeys(["min_temp", "max_temp", "temp_9am", "temp_3pm"], (-90, 57)),
    **dict.fromkeys(["wind_gust_speed", "wind_speed_9am", "wind_speed_3pm"], (0, 410)),
    **dict.fromkeys(["humidity_9am", "humidity_3pm"], (0, 100)),
    **dict.fromkeys(["pressure_9am", "pressure_3pm"], (870, 1085)),
    **dict.fromkeys(["cloud_9am", "cloud_3pm"], (0, 8)),
    "rainfall": (0, 1850),
    "evaporation": (0, 200),
    "sunshine": (0, 24),
}


def missing_value_profile(spark: SparkSession, data: str) -> DataFrame:
    """Return the null count, null rate and last reported date per station and reading."""
    profile_exprs = (
        f"struct('{name}' AS reading, count(*) - count({name}) AS missing_count,"
        f" max(nvl2({name}, obs_date, NULL)) AS last_reported)"
        for name in READINGS
    )
    return (
        read_observations(spark, data)
        .groupBy("station")
        .agg(
            count("*").alias("row_count"),
            expr(f"array({', '.join(profile_exprs)}) AS profiles"),
        )
        .select("station", "row_count", inline("profiles"))
        .selectExpr(
            "station",
            "reading",
            "row_count",
            "missing_count",
            "missing_count / row_count AS missing_share",
            "last_reported",
        )
    )


def implausible_readings(spark: SparkSession, data: str) -> DataFrame:
    """Summarize values outside ``PLAUSIBLE_RANGES`` and their date range per station and reading.

    Training applies no range checks, so a wrong unit or a stuck sensor distorts the scaler.
    """
    out_of_range_exprs = (
        f"struct('{name}' AS reading, if({name} BETWEEN {low} AND {high}, NULL, {name}) AS value)"
        for name, (low, high) in PLAUSIBLE_RANGES.items()
    )
    return (
        read_observations(spark, data)
        .selectExpr(*_STATION_DAY, f"inline(array({', '.join(out_of_range_exprs)}))")
        .filter("value IS NOT NULL")
        .groupBy("station", "reading")
        .agg(
            count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
        )
    )


def station_calendar_gaps(spark: SparkSession, data: str) -> DataFrame:
    """Find ranges of missing dates between each station's consecutive reports."""
    # Deduplicating limits each station to one row per calendar day, regardless of report volume.
    station_days = (
        read_observations(spark, data).select(*_STATION_DAY).dropna().distinct()
    )
    next_date = lead("obs_date").over(Window.partitionBy("station").orderBy("obs_date"))
    return (
        station_days.withColumn("following", next_date)
        .selectExpr(
            "station",
            "date_add(obs_date, 1) AS gap_start",
            "date_sub(following, 1) AS gap_end",
            "datediff(following, obs_date) - 1 AS missing_days",
        )
        .filter("missing_days > 0")
    )


def repeated_station_days(spark: SparkSession, data: str) -> DataFrame:
    """Find station-days with multiple reports. ``distinct_reports = 1`` means exact duplicates."""
    reports = (
        read_observations(spark, data)
        .dropna(subset=_STATION_DAY)
        .withColumn("day_hash", xxhash64(*_STATION_DAY))
    )
    # Prefilter on duplicate key hashes to avoid sorting the readings of unique reports. False
    # positives from hash collisions are removed by the exact count at the end.
    duplicate_hashes = (
        reports.groupBy("day_hash").count().filter("count > 1").select("day_hash")
    )
    distinct_reports = (
        Lookup.store(duplicate_hashes, ["day_hash"])
        .join(reports, "left_semi")
        .groupBy(*_STATION_DAY, *READINGS, "rain_tomorrow")
        .agg(
            count("*").alias("copies"),
            F.max(struct("received_at", "obs_id")).alias("latest"),
        )
    )
    return (
        distinct_reports.groupBy(*_STATION_DAY)
        .agg(
            F.sum("copies").alias("report_count"),
            count("*").alias("distinct_reports"),
            F.max("latest")["obs_id"].alias("latest_obs_id"),
            F.min("rainfall").alias("min_rainfall"),
            F.max("rainfall").alias("max_rainfall"),
        )
        .filter("report_count > 1")
    )
