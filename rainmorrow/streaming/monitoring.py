"""Streaming jobs that track scoring input quality and forecast accuracy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    unix_date,
)

from rainmorrow.functions.encoding import is_encodable
from rainmorrow.functions.values import non_null_count, utc_day
from rainmorrow.model.forecaster import Forecaster
from rainmorrow.model.store import ModelStore
from rainmorrow.operators.labelling import UNDATED
from rainmorrow.operators.lookup import Lookup
from rainmorrow.operators.verification import (
    STATION_DAY,
    get_verification_reports,
    classify_outcome,
)
from rainmorrow.plans.inputs import CURRENT, SavedModel
from rainmorrow.schema import READINGS, to_ddl
from rainmorrow.session import run_concurrently
from rainmorrow.sources.commits import KeyedTable, CompactingTable
from rainmorrow.streaming.base import StreamJob
from rainmorrow.streaming.footprint import build_day_pruning_filter
from rainmorrow.streaming.replay import rainfall_feed, replay, request_feed
from rainmorrow.workspace import checkpoint, output_folder

# Maps each forecast outcome to its count column.
_OUTCOME_COUNTS = {
    "unscored": "unscored",
    "unverified": "unverified",
    "hit": "hits",
    "miss": "misses",
    "false_alarm": "false_alarms",
    "correct_dry": "correct_dry",
}
# Errors are summed as decimals so that retracting one leaves no floating-point rounding error.
_ERROR_TYPE = "decimal(37, 12)"


class RunningTotalsTable:
    """A keyed table of running totals, incremented by each batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_types: dict[str, str],
        sum_types: dict[str, str],
    ):
        self._table = KeyedTable(
            spark, path, to_ddl(key_types | sum_types), list(key_types)
        )
        self._keys = list(key_types)
        self._sums = sum_types

    def add(self, batch_id: int, increments: DataFrame) -> None:
        """Add ``increments``, one row per key, to the totals committed before this batch."""
        previous_totals = self._table.read(before=batch_id).select(
            *self._keys, struct(*self._sums).alias("before")
        )
        total_exprs = (
            f"cast({name} + coalesce(before.{name}, 0) AS {data_type}) AS {name}"
            for name, data_type in self._sums.items()
        )
        updated_totals = increments.join(
            previous_totals, self._keys, "left"
        ).selectExpr(*self._keys, *total_exprs)
        self._table.commit(batch_id, updated_totals)

    def read(self) -> DataFrame:
        return self._table.read()


class InputMonitor(StreamJob):
    """Tracks scoring input volume and data quality by arrival date in the ``days`` table."""

    _COUNTS: Sequence[str] = (
        "row_count",
        "late_rows",
        "missing_values",
        "unknown_station_rows",
        "unscorable_rows",
    )

    def __init__(self, requests: DataFrame, folder: str, known_stations: Lookup):
        super().__init__(requests, folder)
        count_types = dict.fromkeys(self._COUNTS, "bigint")
        self._days = RunningTotalsTable(
            self.spark, f"{folder}/days", {"arrival_date": "date"}, count_types
        )
        self._known_stations = known_stations

    def process(self, batch: DataFrame, batch_id: int) -> None:
        daily_counts = (
            self._known_stations.join(batch)
            .withColumn("arrival_date", utc_day("received_at"))
            .groupBy("arrival_date")
            .agg(
                count("*").alias("row_count"),
                count_if(expr("obs_date < arrival_date")).alias("late_rows"),
                F.sum(len(READINGS) - non_null_count(READINGS)).alias("missing_values"),
                count_if(isnull("listed")).alias("unknown_station_rows"),
                count_if(~is_encodable()).alias("unscorable_rows"),
            )
        )
        self._days.add(batch_id, daily_counts)

    def result(self) -> DataFrame:
        return self._days.read()


class ForecastVerifier(StreamJob):
    """Joins requests to the next day's reports and counts the outcomes in the ``stations`` table.

    Either side may arrive arbitrarily late, and a report may be corrected, so both are persisted.
    When a forecast's verification report changes, its old outcome is retracted and the new one
    added. A batch reads back only the station-days it affects.
    """

    def __init__(
        self,
        requests: DataFrame,
        observations: DataFrame,
        folder: str,
        model: Forecaster,
    ):
        reports = observations.select("obs_id", "received_at", *STATION_DAY, "rainfall")
        combined_stream = requests.unionByName(reports, allowMissingColumns=True)
        super().__init__(combined_stream.dropna(subset="station"), folder)
        key_schema = "station string, obs_date date"
        forecast_schema = f"request_id bigint, {key_schema}, pred_rainfall_mm double, pred_rain string"
        report_schema = f"{key_schema}, report struct<received_at timestamp, obs_id bigint, rainfall double>"
        sum_types = {
            **dict.fromkeys(_OUTCOME_COUNTS.values(), "bigint"),
            "total_error": _ERROR_TYPE,
        }
        sort_cols = ["obs_date", "station"]
        self._forecasts = CompactingTable(
            self.spark, f"{folder}/forecasts", forecast_schema, sort_cols
        )
        self._reports = CompactingTable(
            self.spark, f"{folder}/reports", report_schema, sort_cols
        )
        self._stations = RunningTotalsTable(
            self.spark, f"{folder}/stations", {"station": "string"}, sum_types
        )
        self._model = model

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Filters are not pushed down into a batch, so each use scans all its files from both sources.
        requests = batch.filter("request_id IS NOT NULL")
        forecasts = checkpoint(
            self._model.forecast_once(requests).drop("pred_rain_prob")
        )
        reports = get_verification_reports(batch.filter("obs_id IS NOT NULL"))
        affected_days = checkpoint(_get_affected_days(forecasts, reports))
        stored_forecasts = self._forecasts.read(before=batch_id)
        if batch_id:
            stored_forecasts = checkpoint(
                _filter_by_station_days(stored_forecasts, affected_days)
            )
        new_forecasts = forecasts.join(
            stored_forecasts.select("request_id"), "request_id", "left_anti"
        )
        run_concurrently(
            self.spark,
            lambda: self._forecasts.commit(batch_id, new_forecasts),
            lambda: self._reports.commit(
                batch_id, affected_days.filter("report IS NOT NULL")
            ),
        )
        count_exprs = (
            expr(f"sum(if(outcome = '{outcome}', sign, 0)) AS {column}")
            for outcome, column in _OUTCOME_COUNTS.items()
        )
        error_expr = (
            f"cast(sign * abs(pred_rainfall_mm - observed_mm) AS {_ERROR_TYPE})"
        )
        increments = (
            self._revisions(batch_id, stored_forecasts, affected_days)
            .withColumn("outcome", classify_outcome())
            .groupBy("station")
            .agg(*count_exprs, expr(f"coalesce(sum({error_expr}), 0) AS total_error"))
        )
        self._stations.add(batch_id, increments)

    def _revisions(
        self, batch_id: int, stored_forecasts: DataFrame, affected_days: DataFrame
    ) -> DataFrame:
        """Return forecasts with an ``observed_mm`` to add (``sign`` 1) or retract (``sign`` -1)."""
        forecasts = stored_forecasts.unionByName(self._forecasts.added_in(batch_id))
        is_new = f"added_in = {batch_id}"
        return (
            Lookup.store(
                self._observed(batch_id, stored_forecasts, affected_days), STATION_DAY
            )
            .join(forecasts)
            .filter(f"{is_new} OR mm_now IS DISTINCT FROM mm_before")
            .selectExpr(
                "*", "stack(2, 1, mm_now, -1, mm_before) AS (sign, observed_mm)"
            )
            .filter(f"sign = 1 OR NOT {is_new}")
        )

    def _observed(
        self, batch_id: int, stored_forecasts: DataFrame, affected_days: DataFrame
    ) -> DataFrame:
        """Return the observed rainfall for each day with a forecast, before and after this batch."""
        if not batch_id:
            return affected_days.filter("requested AND report IS NOT NULL").selectExpr(
                *STATION_DAY, "report.rainfall AS mm_now", "double(NULL) AS mm_before"
            )
        forecast_days = checkpoint(
            _filter_days_with_forecast(affected_days, stored_forecasts)
        )
        stored_reports = _filter_by_station_days(
            self._reports.read(before=batch_id), forecast_days
        )
        new_reports = forecast_days.filter("report IS NOT NULL").select(
            *STATION_DAY, "report"
        )
        return (
            stored_reports.withColumn("report_before", col("report"))
            .unionByName(new_reports, allowMissingColumns=True)
            .groupBy(*STATION_DAY)
            .agg(
                expr("max(report).rainfall AS mm_now"),
                expr("max(report_before).rainfall AS mm_before"),
            )
        )

    def result(self) -> DataFrame:
        mae = expr(
            "try_divide(double(total_error), hits + misses + false_alarms + correct_dry)"
        )
        return self._stations.read().withColumn("mae", mae).drop("total_error")


def _get_affected_days(forecasts: DataFrame, reports: DataFrame) -> DataFrame:
    """Return one row per station-day that is ``requested`` or has a verification ``report``."""
    requested_days = (
        forecasts.select(*STATION_DAY).distinct().withColumn("requested", lit(True))
    )
    return reports.join(requested_days, STATION_DAY, "full")


def _filter_days_with_forecast(
    affected_days: DataFrame, stored_forecasts: DataFrame
) -> DataFrame:
    """Filter the output of ``_get_affected_days`` to days with a new or stored forecast."""
    stored_days = (
        stored_forecasts.select(*STATION_DAY).distinct().withColumn("known", lit(True))
    )
    return (
        Lookup.store(stored_days, STATION_DAY)
        .join(affected_days)
        .filter("requested OR known")
    )


def _filter_by_station_days(
    stored_rows: DataFrame, station_days: DataFrame
) -> DataFrame:
    """Filter stored rows to ``station_days``, which must be distinct and cheap to read again."""

    def overlaps(start_date: Column, end_date: Column) -> Column:
        return col("obs_date").between(start_date, end_date) | col(
            "obs_date"
        ).eqNullSafe(start_date)

    # Use a non-null join key so that undated requests also match.
    day_no = coalesce(unix_date("obs_date"), lit(UNDATED)).alias("day_no")
    days_lookup = Lookup.measure(
        station_days.select(*STATION_DAY, day_no), ["station", "day_no"]
    )
    candidate_rows = stored_rows.filter(
        build_day_pruning_filter(days_lookup.table, overlaps)
    )
    return days_lookup.join(candidate_rows.select("*", day_no), "left_semi").drop(
        "day_no"
    )


def stream_input_monitor(
    spark: SparkSession, data: str, saved: SavedModel = CURRENT
) -> DataFrame:
    """Replay requests through ``InputMonitor`` and return data quality metrics per arrival date."""
    feed, known_stations = saved.load_with(
        spark, data, request_feed, ModelStore.known_stations
    )
    folder = output_folder(spark, None, "input_monitor")
    return replay(InputMonitor(feed.stream, folder, known_stations), feed)


def stream_verify_forecasts(
    spark: SparkSession, data: str, saved: SavedModel = CURRENT
) -> DataFrame:
    """Replay requests and reports through ``ForecastVerifier`` and return outcomes per station."""
    requests, observations, model = run_concurrently(
        spark,
        lambda: request_feed(spark, data),
        lambda: rainfall_feed(spark, data),
        lambda: saved.load(spark, data, ModelStore.forecaster),
    )
    folder = output_folder(spark, None, "verification_stream")
    verifier = ForecastVerifier(requests.stream, observations.stream, folder, model)
    return replay(verifier, requests, observations)
