"""Build labelled training rows from raw reports.

The regression target is the rainfall of a station's next report, even when that report is days
later or on the same day. It is derived before any filtering, so a report that is too sparse to
train on still provides the label for the previous one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, month

from rainmorrow.functions.encoding import encode_flag, is_encodable
from rainmorrow.functions.values import non_null_count
from rainmorrow.operators.lookup import Lookup
from rainmorrow.operators.ordered import Cuts, with_next_row
from rainmorrow.schema import READINGS
from rainmorrow.workspace import checkpoint

# A row is dropped as sparse if fewer than half (rounded down) of these columns are non-null.
COUNTED_VALUES = (
    "obs_date",
    "station",
    *READINGS,
    "rain_tomorrow",
    "rainfall_tomorrow",
    "month_no",
)
PREPARED_COLUMNS = ("obs_id", *COUNTED_VALUES, "usable")

_SERIES_ORDER = ("obs_date", "obs_id")
_FROM_NEXT_REPORT = {
    "next_obs_id": "obs_id",
    "next_date": "obs_date",
    "rainfall_tomorrow": "rainfall",
}
# Sentinel day number that sorts reports with a null date last in a series.
UNDATED = 2**31 - 1
_DAY_NO = f"coalesce(unix_date(obs_date), {UNDATED})"


def with_month(reports_df: DataFrame) -> DataFrame:
    """Derive ``month_no`` from the date, unless the column already exists."""
    if "month_no" in reports_df.columns:
        return reports_df
    return reports_df.withColumn("month_no", month("obs_date"))


def station_lookup(stations_df: DataFrame) -> Lookup:
    """Build a lookup of distinct, non-null ``station`` values, each flagged as ``listed``."""
    station_names_df = stations_df.select("station").dropna().distinct()
    return Lookup.measure(station_names_df.withColumn("listed", lit(True)), ["station"])


def series_partition_bounds(history_df: DataFrame) -> Cuts:
    """Compute range boundaries for long series, reusable for any subset of whole stations."""
    return Cuts.balancing(history_df, ["station"], _SERIES_ORDER)


def with_next_report(reports_df: DataFrame, bounds: Cuts | None = None) -> DataFrame:
    """Add ``next_obs_id``, ``next_date`` and ``rainfall_tomorrow`` of the station's next report."""
    return with_next_row(
        reports_df, ["station"], _SERIES_ORDER, _FROM_NEXT_REPORT, bounds
    )


def with_validation_columns(reports_df: DataFrame) -> DataFrame:
    """Add the row-level columns ``month_no``, ``present_values`` and ``usable``."""
    report_cols = [name for name in COUNTED_VALUES if name not in _FROM_NEXT_REPORT]
    is_usable = is_encodable() & rained().isNotNull()
    validation_cols = {
        "present_values": non_null_count(report_cols),
        "usable": is_usable,
    }
    return with_month(reports_df).withColumns(validation_cols)


def label(reports_df: DataFrame, bounds: Cuts | None = None) -> DataFrame:
    """Validate and label reports. Validating first keeps unneeded readings out of the shuffle."""
    return with_next_report(with_validation_columns(reports_df), bounds)


def is_sparse() -> Column:
    present_count = col("present_values") + non_null_count(["rainfall_tomorrow"])
    return present_count < len(COUNTED_VALUES) // 2


def has_both_targets() -> Column:
    return expr("rain_tomorrow IS NOT NULL AND rainfall_tomorrow IS NOT NULL")


def is_prepared() -> Column:
    return ~is_sparse() & has_both_targets()


def rained() -> Column:
    """Encode the classification target as 0 or 1; null if the reported label is invalid."""
    return encode_flag(col("rain_tomorrow"))


def prepare_reports(reports_df: DataFrame, bounds: Cuts | None = None) -> DataFrame:
    """Label the reports, and keep those that have both targets and are not too sparse."""
    return label(reports_df, bounds).filter(is_prepared())


def filter_usable(prepared_df: DataFrame) -> DataFrame:
    """Keep the prepared rows usable for training, and add the classification target ``rained``."""
    return prepared_df.filter("usable").withColumn("rained", rained())


def relink_affected_reports(history_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Apply ``with_next_report`` incrementally, returning only rows affected by new reports.

    Those are the new reports and their immediate predecessors. The relevant days are found from
    dates alone, so only reports on those days are linked. New reports already in the history are
    not duplicated.
    """
    return link_new_reports(_adjacent_reports(history_df, new_df), new_df)


def link_new_reports(adjacent_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Add next-report columns to the new reports and their immediate predecessors.

    Like ``relink_affected_reports``, but the caller supplies ``adjacent_df``: distinct reports
    that include those immediately before and after each new report.
    """
    existing_df = adjacent_df.join(new_df.select("obs_id"), "obs_id", "left_anti")
    merged_df = existing_df.withColumn("_new", lit(False)).unionByName(
        new_df.withColumn("_new", lit(True))
    )
    lead_cols = {**_FROM_NEXT_REPORT, "_next_is_new": "_new"}
    linked_df = with_next_row(
        checkpoint(merged_df), ["station"], _SERIES_ORDER, lead_cols
    )
    return linked_df.filter("_new OR _next_is_new").drop("_new", "_next_is_new")


def _adjacent_reports(history_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each station's history for days with new reports and the adjacent reported days."""

    def select_days(reports_df: DataFrame, is_new: bool) -> DataFrame:
        return reports_df.selectExpr(
            "station", f"{_DAY_NO} AS _day", f"{is_new} AS _new"
        )

    dates_df = _reports_in_affected_ranges(
        history_df.select("station", "obs_date"), new_df
    )
    # The window has at most one row per station and calendar day, regardless of report volume.
    adjacent_window = Window.partitionBy("station").orderBy("_day").rowsBetween(-1, 1)
    affected_days_df = (
        select_days(dates_df, False)
        .unionByName(select_days(new_df, True))
        .groupBy("station", "_day")
        .agg(F.max("_new").alias("_new"))
        .withColumn("_wanted", F.max("_new").over(adjacent_window))
        .filter("_wanted")
        .groupBy("station")
        .agg(collect_list("_day").alias("_days"))
    )
    return (
        Lookup.store(affected_days_df, ["station"])
        .join(history_df, "inner")
        .filter(f"array_contains(_days, {_DAY_NO})")
        .drop("_days")
    )


def _reports_in_affected_ranges(history_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Filter each station's history to the date range around its new reports.

    The range runs from the last reported day before them to the first one after them, inclusive.
    """
    new_ranges_df = new_df.groupBy("station").agg(
        expr(f"min({_DAY_NO}) AS _first"), expr(f"max({_DAY_NO}) AS _last")
    )
    day_before = f"max({_DAY_NO}) FILTER (WHERE {_DAY_NO} < _first)"
    day_after = f"min({_DAY_NO}) FILTER (WHERE {_DAY_NO} > _last)"
    affected_ranges_df = (
        Lookup.measure(new_ranges_df, ["station"])
        .join(history_df.select("station", "obs_date"), "inner")
        .groupBy("station")
        .agg(
            expr(f"coalesce({day_before}, min(_first)) AS _from"),
            expr(f"coalesce({day_after}, max(_last)) AS _to"),
        )
    )
    return (
        Lookup.store(affected_ranges_df, ["station"])
        .join(history_df, "inner")
        .filter(f"{_DAY_NO} BETWEEN _from AND _to")
        .drop("_from", "_to")
    )
