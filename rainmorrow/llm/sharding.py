"""Assign records to weighted shards using rendezvous hashing.

Each (key, shard) pair gets a hash score scaled by the shard's weight, and the highest score wins
(Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005). A score depends only on its key
and shard, so adding, removing or reweighting a shard only moves records into or out of that shard.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    lit,
    ln,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from rainmorrow.llm.texts import Output, named
from rainmorrow.session import task_count
from rainmorrow.sources.tables import write_table
from rainmorrow.workspace import checkpoint

RANGES_PER_TASK = 64
# Each sampled range is its own partition, and a few per task are enough to hash evenly.
SAMPLED_RANGES_PER_TASK = 8
MIN_CROWDED_ROWS = 50_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard index for ``key``. Shard ``i`` gets keys in proportion to ``weights[i]``.

    A weight of 0 disables a shard without renumbering the others. Keys are hashed as strings, so
    changing their type does not reassign them. Null is treated as a regular key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "shard weights must be finite and not negative, and one must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        hash_value = shiftrightunsigned(xxhash64(key.cast("string"), shard), 12)
        return struct(
            (weight / -ln((hash_value + 0.5) / 2**52)).alias("lot"),
            shard.alias("shard"),
        )

    return array_max(
        transform(lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its contiguous zero-based index within the shard.

    Slots are ordered by key hash, so each shard is well shuffled. Rows with the same key, including
    null, share a shard and get consecutive slots. Existing ``shard`` and ``slot`` columns are
    replaced, and all other columns pass through unchanged.

    To avoid numbering a whole shard in one task, shards are split into hash ranges whose row counts
    give the slot offsets. If a skewed key makes a range exceed one task's share of the rows, the
    boundaries are recomputed and may split that key. The resulting slots are the same either way.
    """
    num_tasks = task_count(df.sparkSession)
    ranges_per_shard = math.ceil(RANGES_PER_TASK * num_tasks / len(weights))
    key_hash = xxhash64(named(key).cast("string"))
    output = Output.of(df, df.columns, "shard int, slot bigint")
    sharded_df = df.select(
        output.carried(),
        coalesce(rendezvous_shard(named(key), weights), lit(0)).alias("shard"),
        key_hash.alias("order"),
        shiftright(key_hash, 64 - ranges_per_shard.bit_length()).alias("range"),
    ).withColumn("content", xxhash64(col("carried").cast("string")))
    range_counts = checkpoint(sharded_df.groupBy("shard", "range").count())
    max_rows, total_rows = (
        count or 0 for count in range_counts.agg(F.max("count"), F.sum("count")).first()
    )
    if max_rows > max(total_rows / num_tasks, MIN_CROWDED_ROWS):
        sharded_df = _partition_by_range(
            sharded_df, SAMPLED_RANGES_PER_TASK * num_tasks
        )
        range_counts = sharded_df.groupBy("shard", "range").count()

    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("range"))
    offsets = range_counts.select(
        "shard", "range", (running_total - col("count")).alias("skip")
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "range").orderBy("order", "content")
    )
    slot = col("skip") + row_number - 1
    return output.flatten(
        sharded_df.join(offsets, ["shard", "range"]).withColumn("slot", slot)
    )


def _partition_by_range(sharded_df: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition on sampled boundaries, splitting exact duplicates by source partition id."""
    with_origin_df = sharded_df.withColumn("origin", spark_partition_id())
    partitioned_df = with_origin_df.repartitionByRange(
        num_partitions, "shard", "order", "content", "origin"
    )
    return checkpoint(
        partitioned_df.drop("origin").withColumn("range", spark_partition_id())
    )


def plan_rebalance(
    df: DataFrame,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the rows that move under the new weights, with ``from_shard`` and ``to_shard``."""
    shards = {
        "from_shard": rendezvous_shard(named(key), old_weights),
        "to_shard": rendezvous_shard(named(key), new_weights),
    }
    return df.withColumns(shards).filter("from_shard != to_shard")


def write_shards(
    df: DataFrame, weights: Sequence[float], path: str, key: str = "doc_id"
) -> DataFrame:
    """Write ``assign_shards`` output as Parquet partitioned by shard and return the saved table."""
    sharded_df = assign_shards(df, weights, key).sortWithinPartitions("shard", "slot")
    return write_table(sharded_df, path, partition_by=["shard"])
