"""Join a large DataFrame with possibly skewed keys to a lookup table with one row per key."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from rainmorrow.session import task_count
from rainmorrow.workspace import checkpoint

BROADCAST_LIMIT_BYTES = 64 * 2**20

# In any dataset, a key outside the 10,000 most frequent accounts for under 1/10,000 of the rows.
MAX_SALTED_KEYS = 10_000
ROWS_PER_SALT = 50_000


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most one row per join key, and its estimated in-memory size.

    Small tables use a broadcast join. Larger ones use a shuffle join, with hot keys salted to
    spread their rows over several tasks. Finding hot keys costs an extra pass over the input.
    """

    table: DataFrame
    keys: Sequence[str]
    size_in_bytes: int

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Build a lookup, estimating its size in one job. Supports nested arrays and structs."""
        row_size_sql = " + ".join(
            _value_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
        )
        return cls(
            df, keys, df.selectExpr(f"sum(32L + {row_size_sql})").collect()[0][0] or 0
        )

    @classmethod
    def store(cls, df: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Checkpoint and ``measure`` a table that is too expensive to recompute for every join."""
        return cls.measure(checkpoint(df), keys)

    @classmethod
    def side_by_side(cls, lookups: Mapping[str, "Lookup"]) -> "Lookup":
        """Full outer join lookups on shared keys. Each becomes a struct, null for missing keys."""
        keys = list(next(iter(lookups.values())).keys)
        struct_dfs = (
            lookup.table.select(
                *keys, struct(*lookup.table.drop(*keys).columns).alias(name)
            )
            for name, lookup in lookups.items()
        )
        joined_df = reduce(
            lambda left, right: left.join(right, keys, "full"), struct_dfs
        )
        return cls(
            joined_df, keys, sum(lookup.size_in_bytes for lookup in lookups.values())
        )

    def renamed(self, column_mapping: dict[str, str]) -> "Lookup":
        """Return a copy of this lookup with the given non-key columns renamed."""
        return replace(self, table=self.table.withColumnsRenamed(column_mapping))

    def is_empty(self) -> bool:
        return self.size_in_bytes == 0

    def is_broadcast(self) -> bool:
        return self.size_in_bytes <= BROADCAST_LIMIT_BYTES

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to the lookup table; ``how`` is inner, left, left_semi or left_anti."""
        if self.is_broadcast():
            return df.join(broadcast(self.table), list(self.keys), how)
        return self._salted_join(df, how)

    def _salted_join(self, df: DataFrame, how: str) -> DataFrame:
        key_hash = xxhash64(*self.keys).alias("_key_hash")
        hot_keys_df = find_hot_keys(df, self.keys)

        def with_salt_count(side_df: DataFrame) -> DataFrame:
            joined_df = side_df.select("*", key_hash).join(
                broadcast(hot_keys_df), "_key_hash", "left"
            )
            return joined_df.fillna({"_salts": 1}).drop("_key_hash")

        # Salt by partition id: it is stable across task retries and still spreads duplicate rows.
        row_salt = pmod(spark_partition_id(), "_salts")
        all_salts = explode(sequence(lit(0), col("_salts") - 1))
        left_df = with_salt_count(df).withColumn("_salt", row_salt).drop("_salts")
        right_df = (
            with_salt_count(self.table).withColumn("_salt", all_salts).drop("_salts")
        )
        return left_df.join(right_df.hint("merge"), [*self.keys, "_salt"], how).drop(
            "_salt"
        )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash and salt count for up to ``MAX_SALTED_KEYS`` hot keys."""
    required_salts = ceil(col("count") / ROWS_PER_SALT)
    num_salts = least(required_salts, lit(task_count(df.sparkSession))).cast("int")
    return checkpoint(
        df.groupBy(xxhash64(*keys).alias("_key_hash"))
        .count()
        .filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), "_key_hash")
        .limit(MAX_SALTED_KEYS)
        .select("_key_hash", num_salts.alias("_salts"))
    )


def _value_size_sql(expr: str, dtype: DataType) -> str:
    """Build a SQL expression that estimates a value's size in bytes in Spark's row format."""
    if isinstance(dtype, StringType | BinaryType):
        return f"16 + coalesce(octet_length({expr}), 0)"
    if isinstance(dtype, StructType):
        field_sizes = (
            _value_size_sql(f"{expr}.`{field.name}`", field.dataType) for field in dtype
        )
        return " + ".join(["16", *field_sizes])
    if isinstance(dtype, ArrayType):
        element_size = _value_size_sql("element", dtype.elementType)
        return f"24 + coalesce(aggregate({expr}, 0L, (sum, element) -> sum + {element_size}), 0)"
    return "8"
