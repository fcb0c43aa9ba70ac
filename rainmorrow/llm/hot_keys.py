"""Salted joins and aggregations that keep partitions balanced when keys are skewed."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, pmod, xxhash64

from rainmorrow.session import task_count

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def salt_by(df: DataFrame, column: str) -> Column:
    """Hash ``column`` into one salt bucket per task. Its values should vary within a hot key."""
    return pmod(xxhash64(column), lit(task_count(df.sparkSession)))


def with_salted_aggregates(
    df: DataFrame, key: str, salt_source: str, **aggs: AggregateSpec
) -> DataFrame:
    """Add per-``key`` aggregates, each given as ``F.min``, ``F.max`` or ``F.sum`` and a column.
    Unlike a plain window, this shuffles only one row per key and salt to the key's partition.
    """
    salted = df.withColumn("_salt", salt_by(df, salt_source))
    partial_aggs = salted.groupBy(key, "_salt").agg(
        *(agg_func(column).alias(name) for name, (agg_func, column) in aggs.items())
    )
    key_window = Window.partitionBy(key)
    final_aggs = {
        name: agg_func(name).over(key_window) for name, (agg_func, _) in aggs.items()
    }
    return salted.join(partial_aggs.withColumns(final_aggs), [key, "_salt"]).drop(
        "_salt"
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, salt: Column, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with unique keys, replicating rows only for the salts in use."""
    salted = df.withColumn("_salt", salt)
    replicated = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")
