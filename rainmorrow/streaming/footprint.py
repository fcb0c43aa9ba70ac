"""Pruning filters that skip stored row groups that a micro-batch cannot affect."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, floor, lit, pmod, unix_date

MAX_PRUNING_RANGES = 32
DAYS_PER_RANGE = 7


def build_day_pruning_filter(
    batch: DataFrame, overlaps: Callable[[Column, Column], Column]
) -> Column:
    """Build a predicate for stored rows that ``overlaps`` matches to a date range of the batch.

    The batch is summarized as a bounded number of min/max ranges over dates and stations, so a very
    late row adds its own narrow range instead of every day since. A range containing only undated
    rows has null for both date bounds.
    """
    day_no = unix_date("obs_date")
    ranges = batch.groupBy(
        pmod(floor(day_no / DAYS_PER_RANGE), lit(MAX_PRUNING_RANGES))
    ).agg(F.min("station"), F.max("station"), F.min(day_no), F.max(day_no))
    conditions = (
        col("station").between(min_station, max_station)
        & overlaps(*(date_from_unix_date(lit(day)) for day in day_bounds))
        for _, min_station, max_station, *day_bounds in ranges.collect()
    )
    return reduce(or_, conditions, lit(False))


def build_month_pruning_filter(batch: DataFrame) -> Column:
    """Build a predicate matching each ``month_no`` in the batch and that month's station range."""
    ranges = batch.groupBy("month_no").agg(F.min("station"), F.max("station"))
    conditions = (
        (col("month_no") == month_no) & col("station").between(min_station, max_station)
        for month_no, min_station, max_station in ranges.collect()
    )
    return reduce(or_, conditions, lit(False))
