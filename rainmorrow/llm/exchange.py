"""Shuffle one small integer record per corpus word, batched into compressed messages.

As individual rows, these records would be several times larger than the source text. In a message,
sorted hashes are delta-encoded, so each takes little more than the bits needed for its delta.
"""

import marshal
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rainmorrow.llm.kernels import lengths_to_offsets, run_starts
from rainmorrow.session import task_count

MESSAGE_COLUMNS = "target int, sender int, body binary"
MESSAGE_SCHEMA = pa.schema(
    {"target": pa.int32(), "sender": pa.int32(), "body": pa.binary()}
)

FAN_OUT = 512
MAX_TARGETS_PER_TASK = 64


def apply_per_target(
    num_targets: int,
    func: Callable[..., pa.Table],
    schema: str | StructType,
    *dfs: DataFrame
) -> DataFrame:
    """Call ``func`` with each ``target`` ID and its rows from one or two cogrouped DataFrames."""
    num_tasks = max(
        task_count(dfs[0].sparkSession), math.ceil(num_targets / MAX_TARGETS_PER_TASK)
    )
    first, *rest = (
        df.repartitionById(min(num_targets, num_tasks), "target").groupBy("target")
        for df in dfs
    )
    if rest:
        cogrouped = first.cogroup(*rest)
        return cogrouped.applyInArrow(
            lambda key, lhs, rhs: func(key[0].as_py(), lhs, rhs), schema
        )
    return first.applyInArrow(lambda key, rows: func(key[0].as_py(), rows), schema)


def pack(fields: Sequence[np.ndarray], compress: Callable[[bytes], bytes]) -> bytes:
    """Compress each byte plane of each 64-bit field separately, delta-encoding sorted fields."""
    packed = []
    for values in fields:
        minimum = values.min()
        is_sorted = bool((values[1:] >= values[:-1]).all())
        deltas = np.diff(values, prepend=minimum) if is_sorted else values - minimum
        byte_width = (int(deltas.view(np.uint64).max()).bit_length() + 7) // 8
        planes = (
            deltas.astype("<i8", copy=False)
            .view(np.uint8)
            .reshape(-1, 8)
            .T[:byte_width]
        )
        packed.append(
            (int(minimum), is_sorted, [compress(plane.tobytes()) for plane in planes])
        )
    return marshal.dumps((len(fields[0]), packed))


def unpack(messages: pa.Table, num_fields: int = 0) -> np.ndarray:
    """Decode messages into one array row per field. ``num_fields`` sets the shape if empty."""
    bodies = [marshal.loads(body) for body in messages["body"].to_pylist()]
    offsets = lengths_to_offsets([count for count, _ in bodies])
    records = np.zeros(
        (len(bodies[0][1]) if bodies else num_fields, offsets[-1]), dtype="<i8"
    )
    decompress = zstandard.ZstdDecompressor().decompress
    for (start, end), (_, packed) in zip(pairwise(offsets), bodies, strict=True):
        for values, (minimum, is_sorted, planes) in zip(
            records[:, start:end], packed, strict=True
        ):
            for position, plane in enumerate(planes):
                values.view(np.uint8)[position::8] = np.frombuffer(
                    decompress(plane), np.uint8
                )
            if is_sorted and planes:
                np.cumsum(values, out=values)
            values += minimum
    return records


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes each record to the target ID in its first field.

    Fan-out per sender is capped at ``FAN_OUT`` so that messages do not shrink to single records.
    With more targets than that, intermediate relays merge the messages and repartition them.
    """

    targets: int

    def post(self, sender: int, fields: Sequence[np.ndarray]) -> pa.Table:
        """Build the messages for a task to emit, with schema ``MESSAGE_COLUMNS``."""
        return _build_messages(sender, fields, self._spans()[0])

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Relay the messages from ``post`` until each is addressed to a single target."""
        for span, next_span in pairwise(self._spans()):
            messages = _relay_messages(messages, self.targets, span, next_span)
        return messages

    def _spans(self) -> list[int]:
        """Return the number of targets that one message covers at each hop."""
        hops = 1
        while FAN_OUT**hops < self.targets:
            hops += 1
        return [
            math.ceil(self.targets ** (1 / hops)) ** hop
            for hop in reversed(range(hops))
        ]


def range_shard_ids(keys: np.ndarray, key_bits: int, num_shards: int) -> np.ndarray:
    """Range-partition keys into equal-width shards, preserving sort order."""
    return keys // -(-(2**key_bits) // num_shards)


def _build_messages(sender: int, fields: Sequence[np.ndarray], span: int) -> pa.Table:
    order = np.argsort(fields[0], kind="stable")
    targets = fields[0][order] // span * span
    starts = run_starts(targets)
    compress = zstandard.ZstdCompressor(1).compress
    bodies = [
        pack([values[order[start:end]] for values in fields], compress)
        for start, end in pairwise([*starts, len(order)])
    ]
    return pa.table(
        [targets[starts], [sender] * len(bodies), bodies], schema=MESSAGE_SCHEMA
    )


def _relay_messages(
    messages: DataFrame, num_targets: int, span: int, next_span: int
) -> DataFrame:
    """Run one hop with ``span`` relays per ``span`` targets, each with about one target's load."""
    return apply_per_target(
        num_targets,
        lambda relay_id, received: _build_messages(
            relay_id, unpack(received), next_span
        ),
        MESSAGE_COLUMNS,
        messages.withColumn("target", col("target") + col("sender") % span),
    )
