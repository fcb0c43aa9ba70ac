"""Medians and modes at three aggregation tiers: station-month, month and global.

Exact statistics use two strategies. Small station-month groups are collected into arrays and
sorted. Skewed station-months, months and the full table are too large for that, so their
statistics are derived from distributed value counts.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    grouping,
    lit,
    sort_array,
    struct,
    when,
)

from rainmorrow.operators.lookup import Lookup
from rainmorrow.operators.ordered import with_running_total
from rainmorrow.session import run_concurrently
from rainmorrow.workspace import checkpoint

TIERS = STATION_MONTH, MONTH, GLOBAL = "station_month", "month", "global"
GROUP_KEYS = ("station", "month_no")
VALUE_KEYS = ("place", "number", "text")
_HAS_VALUE = "number IS NOT NULL OR text IS NOT NULL"

# Maximum number of rows per station-month to collect in a single task.
GATHER_LIMIT = 10_000


@dataclass(frozen=True)
class TierStatistics:
    """Exact medians of ``numbers`` and modes of ``texts`` over rows with a station and month.

    Results have one row per group with ``tier``, ``station``, ``month_no`` and ``row_count``. Each
    input column yields its statistic under the same name and its non-null count in
    ``<name>_values``. Text columns also yield ``<name>_votes``, the frequency of the mode. Nulls
    are ignored, the median of an even count averages the two middle values, and ties for the mode
    resolve to the smallest string.
    """

    rows: DataFrame
    numbers: Sequence[str] = ()
    texts: Sequence[str] = ()

    def all_tiers(self) -> DataFrame:
        return self._gathered().unionByName(self._counted())

    def stored_values(self) -> DataFrame:
        """Checkpoint the keys and statistics of ``all_tiers``, running both strategies in parallel."""
        return self._stored.select(*GROUP_KEYS, *self.numbers, *self.texts)

    def filled_counts(self) -> DataFrame:
        """Return value counts after imputing each null from the first tier that has a statistic.

        Each row holds the frequency (``weight``) of a value of one column, or of ``month_no``, with
        the other columns null. Uses the ``stored_values`` checkpoints without rescanning the input.
        """
        non_null_counts = self._counts.filter(f"tier = '{GLOBAL}' AND ({_HAS_VALUE})")
        value_counts = non_null_counts.select(*VALUE_KEYS, "weight").unionByName(
            self._filled_gaps()
        )
        columns = (
            f"if(place = {index}, {'number' if name in self.numbers else 'text'}, NULL) AS {name}"
            for index, name in enumerate([*self.numbers, *self.texts])
        )
        monthly_stats = self._stored.filter(f"tier = '{MONTH}'")
        return value_counts.selectExpr(*columns, "weight").unionByName(
            monthly_stats.selectExpr("month_no", "row_count AS weight"),
            allowMissingColumns=True,
        )

    def sketched(self, rank_error: float) -> DataFrame:
        """Approximate ``all_tiers`` for numeric columns, using a quantile sketch for every group.

        Each value is added to one KLL sketch (Karnin et al., 2016), and higher tiers merge them.
        Sketches are sized to keep the median within ``rank_error`` with 99% confidence.
        """
        sketch_size = math.ceil(3 / rank_error)
        sketch_exprs = ["count(*) AS row_count"]
        merge_exprs = ["sum(row_count) AS row_count"]
        median_exprs = []
        for name in self.numbers:
            sketch_exprs.append(
                f"kll_sketch_agg_double({name}, {sketch_size}) AS {name}"
            )
            merge_exprs.append(f"kll_merge_agg_double({name}, {sketch_size}) AS {name}")
            count_sql = f"kll_sketch_get_n_double({name})"
            median_exprs += [
                f"if({count_sql} > 0, kll_sketch_get_quantile_double({name}, 0.5), NULL) AS {name}",
                f"{count_sql} AS {name}_values",
            ]
        sketches_df = self.rows.groupBy(*GROUP_KEYS).agg(*map(expr, sketch_exprs))
        merged_df = aggregate_by_tier(sketches_df, *map(expr, merge_exprs))
        return merged_df.selectExpr("tier", *GROUP_KEYS, "row_count", *median_exprs)

    @cached_property
    def _crowded(self) -> Lookup:
        group_sizes = self.rows.dropna(subset=GROUP_KEYS).groupBy(*GROUP_KEYS).count()
        skewed_groups = group_sizes.filter(exceeds_collect_limit(col("count")))
        return Lookup.store(
            skewed_groups.selectExpr(*GROUP_KEYS, "true AS _crowded"), GROUP_KEYS
        )

    @cached_property
    def _marked_rows(self) -> DataFrame:
        df = self.rows.select(*GROUP_KEYS, *self.numbers, *self.texts)
        if self._crowded.is_empty():
            return df.withColumn("_crowded", lit(False))
        return self._crowded.join(df).fillna({"_crowded": False})

    @cached_property
    def _stored(self) -> DataFrame:
        # Build this plan first so that skewed groups are detected once for both strategies.
        small_group_stats = self._gathered()
        vote_cols = [f"{name}_votes" for name in self.texts]
        stats_from_rows, stats_from_counts = run_concurrently(
            self.rows.sparkSession,
            lambda: checkpoint(small_group_stats.drop(*vote_cols)),
            lambda: checkpoint(self._counted().drop(*vote_cols)),
        )
        return stats_from_rows.unionByName(stats_from_counts)

    @cached_property
    def _counts(self) -> DataFrame:
        """Value counts for skewed station-months and the higher tiers."""
        df = self._marked_rows
        masked_df = df.withColumn("station", expr("if(_crowded, station, NULL)"))
        base_counts = count_values(masked_df, self.numbers, self.texts)
        counts = aggregate_by_tier(
            base_counts, F.sum("weight").alias("weight"), also_by=VALUE_KEYS
        )
        return checkpoint(counts)

    def _gathered(self) -> DataFrame:
        """Compute statistics for station-months with at most ``GATHER_LIMIT`` rows."""
        df = self._marked_rows.filter("NOT _crowded").dropna(subset=GROUP_KEYS)
        # Partial aggregation does not shrink collected lists, so shuffle the raw rows instead.
        statistics = compute_statistics_from_rows(
            df.repartition(*GROUP_KEYS), self.numbers, self.texts
        )
        return statistics.selectExpr(f"'{STATION_MONTH}' AS tier", "*")

    def _counted(self) -> DataFrame:
        """Compute statistics for skewed station-months and the higher tiers from value counts."""
        return compute_statistics_from_counts(
            self._counts, ["tier", *GROUP_KEYS], self.numbers, self.texts
        )

    def _filled_gaps(self) -> DataFrame:
        """Return the number of imputed nulls per column and fill value as ``weight``.

        A group's statistic fills only the nulls not already filled by a finer tier.
        """
        null_counts_sql = ", ".join(
            f"row_count - {name}_values" for name in [*self.numbers, *self.texts]
        )
        unpivot_sql = _unpivot_cells_sql(self.numbers, self.texts)
        null_counts = (
            self._stored.selectExpr(
                "tier", "month_no", f"array({null_counts_sql}) AS nulls", unpivot_sql
            )
            .selectExpr("tier", "month_no", "place", "cell.*", "nulls[place] AS gaps")
            .filter(f"gaps > 0 AND ({_HAS_VALUE})")
        )
        is_station_month = col("tier") == STATION_MONTH
        parent_group = struct(
            when(is_station_month, MONTH).otherwise(GLOBAL).alias("tier"),
            when(is_station_month, col("month_no")).alias("month_no"),
            "place",
        )
        child_fill_counts = (
            null_counts.filter(col("tier") != GLOBAL)
            .groupBy(parent_group.alias("group"))
            .agg(F.sum("gaps").alias("filled_below"))
        )
        return (
            null_counts.withColumn("group", struct("tier", "month_no", "place"))
            .join(broadcast(child_fill_counts), "group", "left")
            .groupBy(*VALUE_KEYS)
            .agg(expr("sum(gaps - coalesce(filled_below, 0)) AS weight"))
            .filter("weight > 0")
        )


def compute_statistics_from_rows(
    df: DataFrame, numeric_cols: Sequence[str], text_cols: Sequence[str]
) -> DataFrame:
    """Compute ``TierStatistics`` columns for station-months of at most ``GATHER_LIMIT`` rows."""
    agg_exprs = ["count(*) AS row_count"]
    stat_exprs = []
    for name in numeric_cols:
        agg_exprs.append(f"sort_array(collect_list({name})) AS {name}")
        lower_index = f"shiftright(size({name}) - 1, 1)"
        upper_index = f"shiftright(size({name}), 1)"
        stat_exprs += [
            f"(get({name}, {lower_index}) + get({name}, {upper_index})) / 2 AS {name}",
            f"bigint(size({name})) AS {name}_values",
        ]
    for name in text_cols:
        agg_exprs += [
            f"mode({name}, true) AS {name}",
            f"count({name}) AS {name}_values",
            f"collect_list({name}) AS {name}_all",
        ]
        non_mode_count = f"coalesce(array_size(array_remove({name}_all, {name})), 0)"
        stat_exprs += [
            name,
            f"{name}_values",
            f"{name}_values - {non_mode_count} AS {name}_votes",
        ]
    aggregated_df = df.groupBy(*GROUP_KEYS).agg(*map(expr, agg_exprs))
    return aggregated_df.selectExpr(*GROUP_KEYS, "row_count", *stat_exprs)


def exceeds_collect_limit(row_count: Column) -> Column:
    """Return whether a station-month has too many rows to collect in a single task."""
    return row_count > GATHER_LIMIT


def count_values(
    df: DataFrame, numeric_cols: Sequence[str], text_cols: Sequence[str]
) -> DataFrame:
    """Count each value, including null, per column, station and month.

    ``weight`` is the count, ``place`` is the column index, and ``number`` or ``text`` is the value.
    """
    return (
        df.selectExpr(*GROUP_KEYS, _unpivot_cells_sql(numeric_cols, text_cols))
        .select(*GROUP_KEYS, "place", "cell.*")
        .groupBy(*GROUP_KEYS, *VALUE_KEYS)
        .agg(count("*").alias("weight"))
    )


def compute_statistics_from_counts(
    counts: DataFrame,
    group: Sequence[str],
    numeric_cols: Sequence[str],
    text_cols: Sequence[str],
) -> DataFrame:
    """Compute ``TierStatistics`` columns from materialized counts, one row per group and value."""

    def get_statistic(field: str, index: int, name: str) -> Column:
        return expr(f"by_place[{index}].{field} AS {name}")

    columns = [get_statistic("row_count", 0, "row_count")]
    for index, name in enumerate([*numeric_cols, *text_cols]):
        columns.append(
            get_statistic("median" if name in numeric_cols else "mode", index, name)
        )
        columns.append(get_statistic("value_count", index, f"{name}_values"))
        if name in text_cols:
            columns.append(get_statistic("votes", index, f"{name}_votes"))
    summary = struct("place", "row_count", "value_count", "median", "mode", "votes")
    return (
        _summarize_counts(counts, [*group, "place"])
        .groupBy(*group)
        .agg(sort_array(collect_list(summary)).alias("by_place"))
        .select(*group, *columns)
    )


def aggregate_by_tier(
    df: DataFrame, *aggregates: Column, also_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by station and month, by month and globally in one pass, adding ``tier``.

    Rows with a null station or month contribute only to tiers that do not group by that key.
    """
    grouping_sets = [[*GROUP_KEYS, *also_by], ["month_no", *also_by], list(also_by)]
    tier = (
        when(grouping("month_no") == 1, GLOBAL)
        .when(grouping("station") == 1, MONTH)
        .otherwise(STATION_MONTH)
    )
    has_required_keys = f"tier = '{GLOBAL}' OR month_no IS NOT NULL AND (tier = '{MONTH}' OR station IS NOT NULL)"
    return (
        df.groupingSets(grouping_sets, *GROUP_KEYS, *also_by)
        .agg(tier.alias("tier"), *aggregates)
        .filter(has_required_keys)
    )


def _unpivot_cells_sql(numeric_cols: Sequence[str], text_cols: Sequence[str]) -> str:
    """Build SQL to unpivot columns into ``place`` (index) and ``cell`` (``number`` or ``text``)."""
    cells = [
        f"struct(double({name}) AS number, string(NULL) AS text)"
        for name in numeric_cols
    ]
    cells += [f"struct(double(NULL) AS number, {name} AS text)" for name in text_cols]
    return f"posexplode(array({', '.join(cells)})) AS (place, cell)"


def _summarize_counts(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute the median of ``number`` and mode of ``text`` per group, weighted by ``weight``."""
    cumulative_df = with_running_total(
        counts, group, ["number"], expr("nvl2(number, weight, 0)")
    )
    lower_median = "min(number) FILTER (WHERE 2 * running_total >= group_total)"
    upper_median = "min(number) FILTER (WHERE 2 * running_total > group_total)"
    mode_struct = "min(struct(-weight AS rarity, text)) FILTER (WHERE text IS NOT NULL)"
    return cumulative_df.groupBy(*group).agg(
        expr("sum(weight) AS row_count"),
        expr("sum(if(number IS NULL AND text IS NULL, 0, weight)) AS value_count"),
        expr(f"({lower_median} + {upper_median}) / 2 AS median"),
        expr(f"({mode_struct}).text AS mode"),
        expr("max(nvl2(text, weight, 0)) AS votes"),
    )
