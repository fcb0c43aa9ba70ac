"""Column helpers for nulls, literals, dates and deterministic random values."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    from_json,
    lit,
    pmod,
    rint,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import DataType

MICROS_PER_DAY = 86_400_000_000


def non_null_count(col_names: Iterable[str]) -> Column:
    """Count the non-null values in each row across the given columns."""
    return expr(" + ".join(f"int(`{name}` IS NOT NULL)" for name in col_names))


def json_literal(json_str: str, schema: DataType | str) -> Column:
    """Build a nested constant from JSON. Catalyst constant-folds it into a single literal."""
    return from_json(lit(json_str), schema)


def utc_day(col_name: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    micros = f"unix_micros(`{col_name}`)"
    days = f"({micros} - pmod({micros}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY}"
    return expr(f"date_from_unix_date(int({days}))")


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale, round half to even and scale back in binary floating point, matching NumPy."""
    return rint(value * 10**decimals) / 10**decimals


def random_bits(seed: int, salt: str, *keys: Column | str) -> Column:
    """Hash the seed, salt and row keys into 64 pseudorandom bits.

    Unlike ``rand``, the result is deterministic across partitionings and task retries. Distinct
    values of a single ``bigint`` key never collide.
    """
    return xxhash64(lit(f"{seed}:{salt}"), *keys)


def random_index(bits: Column, size: int) -> Column:
    """Map random bits to an integer from 0 to ``size - 1``."""
    return pmod(bits, lit(size))


def random_fraction(bits: Column) -> Column:
    """Map random bits to a double in [0, 1)."""
    return shiftrightunsigned(bits, 11) / float(2**53)
