"""Imputation of missing readings by station and month, with monthly and then global fallbacks."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, lit, nullif

from rainmorrow.functions.values import json_literal
from rainmorrow.operators.labelling import with_month
from rainmorrow.operators.lookup import Lookup
from rainmorrow.operators.tiers import (
    GLOBAL,
    GROUP_KEYS,
    MONTH,
    STATION_MONTH,
    TIERS,
    TierStatistics,
)
from rainmorrow.schema import READING_TYPES, READINGS, TEXT_READINGS, to_ddl
from rainmorrow.session import run_concurrently

# Sentinel ``month_no`` for the global tier among the monthly fill values.
ALL_MONTHS = 0
MONTH_SLOTS = range(ALL_MONTHS, 13)


@dataclass(frozen=True)
class Fills:
    """Fill values for some or all readings.

    The station-month tier grows with the number of stations, so it remains a lookup table. The
    monthly and global tiers total at most 13 rows, keyed by ``month_no`` in ``fallback`` and
    inlined as literals. If ``join_large_fill_tables`` has already joined the station-month tier,
    ``carried_in`` names the struct column that holds it. Instances created by ``fit`` retain
    their source ``statistics``.
    """

    station_months: Lookup
    fallback: Mapping[int, Mapping[str, float | str | None]]
    carried_in: str | None = None
    statistics: TierStatistics | None = None

    @classmethod
    def from_tables(cls, station_months: DataFrame, fallback: DataFrame) -> "Fills":
        """Build from tier tables. ``fallback`` has one row per ``month_no``; month 0 is global."""
        monthly_df = fallback.filter(
            col("month_no").between(MONTH_SLOTS[0], MONTH_SLOTS[-1])
        )
        lookup, rows = run_concurrently(
            fallback.sparkSession,
            lambda: Lookup.measure(station_months, GROUP_KEYS),
            monthly_df.collect,
        )
        records = [row.asDict() for row in rows]
        return cls(lookup, {row.pop("month_no"): row for row in records})

    @classmethod
    def fit(cls, reports: DataFrame, readings: Sequence[str] = READINGS) -> "Fills":
        """Compute exact medians of the numeric readings and modes of the text readings."""
        text_cols = [name for name in readings if name in TEXT_READINGS]
        numeric_cols = [name for name in readings if name not in TEXT_READINGS]
        statistics = TierStatistics(with_month(reports), numeric_cols, text_cols)
        tiers = statistics.stored_values()
        fallback = (
            tiers.filter("station IS NULL")
            .drop("station")
            .fillna({"month_no": ALL_MONTHS})
        )
        fills = cls.from_tables(tiers.filter("station IS NOT NULL"), fallback)
        return replace(fills, statistics=statistics)

    @property
    def readings(self) -> list[str]:
        return [
            name for name in self.station_months.table.columns if name not in GROUP_KEYS
        ]

    def readings_without_default(self) -> list[str]:
        """Return the readings that have no global fill value and may therefore remain null."""
        global_values = self.fallback.get(ALL_MONTHS, {})
        return [name for name in self.readings if global_values.get(name) is None]

    def from_month_tier(self) -> "Fills":
        """Return a copy that uses only the monthly and global tiers, avoiding the join."""
        empty_lookup = Lookup(self.station_months.table.limit(0), GROUP_KEYS, 0)
        return Fills(empty_lookup, self.fallback)

    def attach(self, reports: DataFrame) -> DataFrame:
        """Add every tier's fill values to each row, for ``fill_value_sql`` and ``filled``."""
        aliases = {name: _column_name(STATION_MONTH, name) for name in self.readings}
        if self.carried_in:
            fill_cols = {
                alias: col(self.carried_in)[name] for name, alias in aliases.items()
            }
            joined = reports.withColumns(fill_cols)
        else:
            joined = self.station_months.renamed(aliases).join(_with_join_keys(reports))
        by_month = json_literal(
            json.dumps([self.fallback.get(month_no) for month_no in MONTH_SLOTS]),
            f"array<struct<{to_ddl({name: READING_TYPES[name] for name in self.readings})}>>",
        )
        return joined.withColumns(
            {
                f"_{MONTH}": get(by_month, nullif("month_no", lit(ALL_MONTHS))),
                f"_{GLOBAL}": get(by_month, ALL_MONTHS),
            }
        )


def join_large_fill_tables(
    all_fills: Sequence[Fills], reports: DataFrame
) -> tuple[DataFrame, list[Fills]]:
    """Join all station-month tables too large to broadcast, shuffling the reports only once.

    Returns the joined DataFrame and the fills to use with it in place of ``all_fills``.
    """
    large_lookups, updated = {}, list(all_fills)
    for i, fills in enumerate(all_fills):
        if not fills.station_months.is_broadcast():
            name = f"_fills_{i}"
            large_lookups[name], updated[i] = fills.station_months, replace(
                fills, carried_in=name
            )
    if len(large_lookups) < 2:
        return reports, list(all_fills)
    return Lookup.side_by_side(large_lookups).join(_with_join_keys(reports)), updated


def fill_value_sql(reading: str, *tiers: str) -> str:
    """Return SQL for the first non-null fill value in ``tiers``. Requires ``Fills.attach``."""
    return f"coalesce({', '.join(_column_name(tier, reading) for tier in tiers)})"


def filled(reading: str) -> Column:
    """Return the reading with nulls imputed. Requires ``Fills.attach``."""
    candidates = [reading, *(_column_name(tier, reading) for tier in TIERS)]
    return expr(f"coalesce({', '.join(candidates)})")


def _with_join_keys(reports: DataFrame) -> DataFrame:
    if "station" not in reports.columns:
        reports = reports.withColumn("station", lit(None).cast("string"))
    return with_month(reports)


def _column_name(tier: str, reading: str) -> str:
    return f"_{tier}_{reading}" if tier == STATION_MONTH else f"_{tier}.{reading}"
