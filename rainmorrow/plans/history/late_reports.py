"""Merge late-arriving reports into the stored training table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, datediff, isnull, lit, when

from rainmorrow.functions.values import utc_day
from rainmorrow.operators import labelling
from rainmorrow.operators.lookup import Lookup
from rainmorrow.plans.inputs import study_stations
from rainmorrow.schema import READING_TYPES, to_ddl
from rainmorrow.session import run_concurrently
from rainmorrow.sources.commits import KeyedTable
from rainmorrow.sources.tables import read_observations
from rainmorrow.workspace import output_folder

GRACE_DAYS = 2

_SCHEMA = (
    f"obs_id bigint, obs_date date, station string, {to_ddl(READING_TYPES)}, rain_tomorrow string,"
    " rainfall_tomorrow double, month_no int, usable boolean"
)


def is_late() -> Column:
    """Return whether a report arrived over ``GRACE_DAYS`` after ``obs_date`` (false if undated)."""
    return coalesce(
        datediff(utc_day("received_at"), "obs_date") > GRACE_DAYS, lit(False)
    )


def training_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of prepared rows, keyed by ``obs_id`` for upserts and deletes."""
    return KeyedTable(spark, path, _SCHEMA, ["obs_id"])


def compute_training_changes(
    history: DataFrame, new_reports: DataFrame, stations: Lookup
) -> DataFrame:
    """Compute the upserts and deletes that bring the training table of ``history`` up to date.

    A new report also changes the preceding report's target, which may cause that row to be
    inserted or deleted even if the new report itself is filtered out.
    """
    affected_reports = labelling.relink_affected_reports(
        history, stations.join(new_reports, "left_semi")
    )
    return labelling.with_validation_columns(affected_reports).withColumn(
        "is_deleted", ~labelling.is_prepared()
    )


def merge_late_observations(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write the training table from on-time reports, merge in late ones and return the diff."""
    reports = read_observations(spark, data)
    stations = study_stations(spark, data)
    on_time_reports = reports.filter(~is_late())
    late_reports = reports.filter(is_late())
    table = training_table(spark, output_folder(spark, output, "training_table"))

    def commit_on_time_reports() -> None:
        known_station_reports = stations.join(on_time_reports, "left_semi")
        table.commit(
            0,
            labelling.prepare_reports(
                known_station_reports,
                labelling.series_partition_bounds(on_time_reports),
            ),
        )

    _, changes = run_concurrently(
        spark,
        commit_on_time_reports,
        lambda: compute_training_changes(on_time_reports, late_reports, stations),
    )
    table.commit(1, changes)

    old_snapshot = table.read(before=1).selectExpr(
        "obs_id", "station AS old_station", "rainfall_tomorrow AS old_target"
    )
    new_snapshot = table.read().selectExpr(
        "obs_id", "station", "rainfall_tomorrow AS new_target"
    )
    action = (
        when(isnull("old_target"), "insert")
        .when(isnull("new_target"), "delete")
        .when(col("old_target") != col("new_target"), "update")
        .otherwise("keep")
    )
    return old_snapshot.join(new_snapshot, "obs_id", "full").select(
        "obs_id",
        coalesce("station", "old_station").alias("station"),
        "old_target",
        "new_target",
        action.alias("action"),
    )
