"""Training data preparation: station filtering, target derivation and dropped-row audits."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr, when

from rainmorrow.operators import labelling
from rainmorrow.plans.inputs import load_prepared_rows, study_stations, usable_rows
from rainmorrow.schema import RAINY_DAY_MM
from rainmorrow.session import run_concurrently
from rainmorrow.sources.tables import read_observations, write_table
from rainmorrow.workspace import output_folder

log = logging.getLogger(__name__)


def filter_study_stations(spark: SparkSession, data: str) -> DataFrame:
    """Return the reports from the study stations, with a month column added."""
    study_df = study_stations(spark, data).join(
        read_observations(spark, data), "left_semi"
    )
    return labelling.with_month(study_df).select(
        "obs_id", "station", "obs_date", "month_no"
    )


def next_rainfall_target(spark: SparkSession, data: str) -> DataFrame:
    """For each report, return the rainfall of the station's next report and the gap in days."""
    return labelling.with_next_report(read_observations(spark, data)).select(
        "obs_id",
        "station",
        "obs_date",
        "next_obs_id",
        "rainfall_tomorrow",
        datediff("next_date", "obs_date").alias("days_ahead"),
    )


def prepare_training_rows(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write the labelled training table. ``usable`` flags the rows that are valid for training."""
    metrics = Observation()
    prepared_df = load_prepared_rows(spark, data).selectExpr(
        *labelling.PREPARED_COLUMNS
    )
    stored_df = write_table(
        prepared_df.observe(metrics, count("*").alias("rows")),
        output_folder(spark, output, "training_rows"),
    )
    log.info("prepared %d rows", metrics.get["rows"])
    return stored_df


def preparation_funnel(spark: SparkSession, data: str) -> DataFrame:
    """Count each station's reports by the first training filter they fail, if any."""
    labelled_df, station_lookup = run_concurrently(
        spark,
        lambda: labelling.label(read_observations(spark, data)),
        lambda: study_stations(spark, data),
    )
    status = (
        when(labelling.is_sparse(), "sparse")
        .when(~labelling.has_both_targets(), "unlabelled")
        .when(~col("usable"), "unusable")
        .otherwise("usable")
    )
    counts_df = labelled_df.groupBy("station", status.alias("fate")).count()
    statuses = ("unlisted", "sparse", "unlabelled", "unusable", "usable")
    return (
        station_lookup.join(counts_df)
        .withColumn("fate", expr("nvl2(listed, fate, 'unlisted')"))
        .groupBy("station")
        .agg(
            F.sum("count").alias("raw_rows"),
            *(
                expr(f"sum(if(fate = '{name}', count, 0)) AS {name}_rows")
                for name in statuses
            ),
        )
    )


def target_agreement_audit(spark: SparkSession, data: str) -> DataFrame:
    """Count mismatches between the reported label and derived rainfall, by station and gap type.

    The label refers to the next calendar day while the rainfall comes from the next report, so
    most mismatches occur at date gaps and duplicate dates.
    """
    days_ahead = datediff("next_date", "obs_date")
    gap_type = (
        when(days_ahead == 0, "same_day")
        .when(days_ahead == 1, "next_day")
        .when(days_ahead > 1, "gap")
        .otherwise("undated")
    )
    label_is_yes = col("rained") == 1
    is_rainy = col("rainfall_tomorrow") > RAINY_DAY_MM
    return (
        usable_rows(spark, data)
        .groupBy("station", gap_type.alias("step_kind"))
        .agg(
            count("*").alias("row_count"),
            count_if(label_is_yes & ~is_rainy).alias("yes_but_dry"),
            count_if(~label_is_yes & is_rainy).alias("no_but_wet"),
        )
        .withColumn("disagree_share", expr("(yes_but_dry + no_but_wet) / row_count"))
    )
