"""Next rows, running totals and row numbers over groups of any size.

A plain window sorts a whole group in one task. When a group is too large for that, the sort order
is cut into ranges of about equal size, at keys sampled from the rows. Windows then run per group
and range, and the little that crosses a cut is carried over. Results are exact wherever the cuts
fall.

All orders are ascending with nulls last. The input is read more than once, so it should be a
table, a checkpoint or something cheap and repeatable on top of one.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    get,
    lead,
    lit,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from rainmorrow.functions.values import json_literal
from rainmorrow.session import task_count

MIN_ROWS_PER_RANGE = 4_096
# A task gets through this many rows in less time than it takes to find and apply cuts.
SMALL_INPUT_ROWS = 100_000
RANGES_PER_TASK = 4
MAX_RANGES = 32_768
SAMPLES_PER_RANGE = 32

_LOSSLESS_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class Cuts:
    """Sampled sort keys, in order. Cut ``n``, counted from 1, is the first key of range ``n``."""

    columns: Sequence[str]
    # The keys as JSON values, and the type of an array of them.
    keys: Sequence[dict] = ()
    kind: ArrayType | None = None

    @classmethod
    def balancing(
        cls, rows: DataFrame, group: Sequence[str], order: Sequence[str]
    ) -> "Cuts":
        """Cuts that give every task a few ranges, or none if no group would hold a task up."""
        sizes = rows.groupBy(*group).count().selectExpr("sum(count)", "max(count)")
        row_count, largest = (size or 0 for size in sizes.collect()[0])
        tasks = task_count(rows.sparkSession)
        ranges = min(RANGES_PER_TASK * tasks, MAX_RANGES)
        fits_a_range = largest <= max(row_count / ranges, 2 * MIN_ROWS_PER_RANGE)
        if fits_a_range or largest <= min(row_count / tasks, SMALL_INPUT_ROWS):
            return cls([*group, *order])
        ranges = min(ranges, row_count // MIN_ROWS_PER_RANGE)
        return cls.sample(rows, [*group, *order], row_count, ranges)

    @classmethod
    def sample(
        cls,
        rows: DataFrame,
        columns: Sequence[str],
        row_count: int,
        ranges: int,
        samples_per_range: int = SAMPLES_PER_RANGE,
    ) -> "Cuts":
        """Cut the order of ``columns`` into ``ranges`` parts of similar size."""
        share = min(1.0, ranges * samples_per_range / max(row_count, 1))
        sample = rows.select(_sort_key(columns).alias("key")).sample(
            fraction=share, seed=0
        )
        evenly_spaced = (
            f"transform(array_repeat(0, {ranges - 1}),"
            f" (_, n) -> get(keys, int((n + 1L) * size(keys) DIV {ranges})))"
        )
        cuts = sample.agg(sort_array(collect_list("key")).alias("keys")).select(
            array_compact(expr(evenly_spaced)).alias("cuts")
        )
        text = cuts.select(to_json("cuts", _LOSSLESS_JSON)).collect()[0][0]
        return cls(columns, json.loads(text), cuts.schema["cuts"].dataType)

    def place(self, rows: DataFrame, name: str) -> DataFrame:
        """Add each row's range: the number of cuts at or before it.

        This is a binary search written out as projections, each of which finds one more bit of
        the number, so that it stays in generated code.
        """
        placed = rows.withColumns({"_key": _sort_key(self.columns), name: lit(0)})
        for power in reversed(range(len(self.keys).bit_length())):
            midpoints = self._constant(self.keys[2**power - 1 :: 2 ** (power + 1)])
            next_bit = when(col("_key") >= get(midpoints, name), 1).otherwise(0)
            placed = placed.withColumn(name, 2 * col(name) + next_bit)
        return placed.drop("_key")

    def deal(self, placed: DataFrame, name: str) -> DataFrame:
        """Deal the ranges out to the tasks in turn, which is more even than hashing them."""
        tasks = min(task_count(placed.sparkSession), len(self.keys) + 1)
        return placed.repartitionById(tasks, name)

    def opens(self, range_no: Column) -> Column:
        """Whether a row is the very one at which its range was cut."""
        return _sort_key(self.columns).eqNullSafe(
            get(self._constant(self.keys), range_no - 1)
        )

    def _constant(self, keys: Sequence[dict]) -> Column:
        return json_literal(json.dumps(keys), self.kind)


def with_next_row(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    taken: Mapping[str, str],
    cuts: Cuts | None = None,
) -> DataFrame:
    """Add values of the group's following row; ``taken`` maps each new column to its source.

    ``order`` must not tie within a group. A group's last row gets nulls, and so does a row with
    a null in ``group``, which belongs to none. With ``cuts`` made beforehand the rows are read
    only once. Since then only whole groups may have been dropped, as a cut needs its own row.
    """
    cuts = cuts or Cuts.balancing(rows, group, order)
    if not cuts.keys:
        placed = rows.withColumns({"_copy_no": lit(0), "_range": lit(0)})
    else:
        # A copy of the row at each cut ends the range before, whose last row needs to see it.
        own = col("_own_range")
        homes = when(cuts.opens(own), array(own, own - 1)).otherwise(array(own))
        copies = posexplode_outer(homes).alias("_copy_no", "_range")
        placed = cuts.deal(cuts.place(rows, "_own_range").select("*", copies), "_range")
    series = Window.partitionBy(*group, "_range").orderBy(*map(asc_nulls_last, order))
    grouped = expr(" AND ".join(f"`{name}` IS NOT NULL" for name in group))
    following = {
        name: when(grouped, lead(source).over(series)) for name, source in taken.items()
    }
    linked = placed.withColumns(following).filter("_copy_no = 0")
    return linked.drop("_own_range", "_copy_no", "_range")


def with_running_total(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], weight: Column
) -> DataFrame:
    """Add ``running_total``, the group's ``weight`` up to and including a row, and ``group_total``.

    The weight must not be null. Nulls in ``group`` are values like any other, and rows that tie
    in ``order`` are added up in no particular order.
    """
    cuts = Cuts.balancing(rows, group, order)
    placed = cuts.place(rows, "_range")
    piece = Window.partitionBy(*group, "_range")
    so_far = piece.orderBy(*map(asc_nulls_last, order)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    within_pieces = placed.withColumns(
        {
            "running_total": F.sum(weight).over(so_far),
            "group_total": F.sum(weight).over(piece),
        }
    )
    if not cuts.keys:
        return within_pieces.drop("_range")

    # A struct is never null, so it joins even where a group column is.
    piece_key = struct(*group, "_range").alias("_piece")
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first and the last group of a range can reach beyond it: two rows a range at most.
    spanning = (
        placed.groupBy(*group, "_range")
        .agg(F.sum(weight).alias("_total"))
        .select(
            piece_key,
            F.sum("_total").over(earlier).alias("_earlier"),
            (F.sum("_total").over(whole) - col("_total")).alias("_elsewhere"),
            count("*").over(whole).alias("_pieces"),
        )
        .filter("_pieces > 1")
    )
    return (
        within_pieces.select("*", piece_key)
        .join(broadcast(spanning), "_piece", "left")
        .select(
            *rows.columns,
            expr("running_total + coalesce(_earlier, 0) AS running_total"),
            expr("group_total + coalesce(_elsewhere, 0) AS group_total"),
        )
    )


def sort_with_row_numbers(
    rows: DataFrame, order: Sequence[str], name: str
) -> DataFrame:
    """Sort all rows across partitions and number them from 1, in a single shuffle of the rows."""
    cuts = Cuts.balancing(rows, [], order)
    ranges = len(cuts.keys) + 1
    placed = cuts.place(rows, "_range")
    sizes = dict(placed.groupBy("_range").count().collect()) if cuts.keys else {}
    offsets = list(
        accumulate((sizes.get(number, 0) for number in range(ranges)), initial=0)
    )
    within_range = Window.partitionBy("_range").orderBy(*map(asc_nulls_last, order))
    offset = get(json_literal(str(offsets), "array<bigint>"), "_range")
    return (
        placed.repartitionById(ranges, "_range")
        .withColumn(name, offset + row_number().over(within_range))
        .sortWithinPartitions("_range", *map(asc_nulls_last, order))
        .drop("_range")
    )


def _sort_key(columns: Sequence[str]) -> Column:
    """One comparable value that orders like ``columns`` with nulls last."""
    fields = (
        f"'n{place}', if(`{name}` IS NULL, true, NULL), 'v{place}', `{name}`"
        for place, name in enumerate(columns)
    )
    return expr(f"named_struct({', '.join(fields)})")
