"""Partition documents into blocks of a few megabytes that support corpus-wide key lookups.

Each block sends one request per distinct key. Even a passage shared by a third of all documents
costs only one record per block, and no table that grows with the corpus is broadcast.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.types import StructType

from rainmorrow.llm.exchange import (
    MESSAGE_COLUMNS,
    ShuffleRouter,
    apply_per_target,
    range_shard_ids,
    unpack,
)
from rainmorrow.llm.kernels import group_values
from rainmorrow.llm.texts import prepare_for_python_worker, text_size
from rainmorrow.workspace import checkpoint

BLOCK_BYTES = 4 * 2**20
MIN_BLOCK_BYTES = 2**18
PACKED_BYTES_AT_ONCE = 24 * 2**20


def block_count(spark: SparkSession, size_in_bytes: int) -> int:
    """Choose a block count that averages at most ``BLOCK_BYTES`` per block and keeps cores busy."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, size_in_bytes // MIN_BLOCK_BYTES
    )
    return max(math.ceil(size_in_bytes / BLOCK_BYTES), parallelism, 1)


@dataclass(frozen=True)
class Blocks:
    """Compressed rows, assigned to blocks by the hash of ``doc_id`` plus the salt ``part``.

    Block contents are stable across recomputation, and each block holds at most one part of an
    id. A query that scans the blocks several times shuffles them only once.
    """

    packed: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, *columns: Column) -> "Blocks":
        """Build blocks containing ``text``, ``doc_id``, ``part`` and any additional columns.

        ``part`` is 0 unless the rows sharing an id, or those with a null id, would overflow a
        block. In that case rows are salted randomly and checkpointed to keep their parts stable.
        """
        sizes_df = docs.groupBy(col("doc_id").cast("bigint")).agg(
            F.sum(text_size()).alias("size"), F.max(text_size()).alias("longest")
        )
        total_bytes, skew_bytes = sizes_df.selectExpr(
            "sum(size)", "max(size - longest)"
        ).first()
        if (skew_bytes or 0) <= BLOCK_BYTES:
            return cls._pack(docs, total_bytes or 0, lit(0), columns)
        salted = cls._pack(
            docs, total_bytes, xxhash64(monotonically_increasing_id()), columns
        )
        return cls(checkpoint(salted.packed), salted.count)

    @classmethod
    def of_unique_ids(cls, docs: DataFrame, size_in_bytes: int) -> "Blocks":
        """Build blocks without the sizing pass of ``of``, given unique ids and a known size."""
        return cls._pack(docs, size_in_bytes, lit(0), ())

    @classmethod
    def _pack(
        cls, docs: DataFrame, size: int, salt: Column, columns: Sequence[Column]
    ) -> "Blocks":
        num_blocks = block_count(docs.sparkSession, size)
        doc_id = col("doc_id").cast("bigint").alias("doc_id")
        part = pmod(salt, lit(num_blocks)).cast("bigint").alias("part")
        prepared_df = prepare_for_python_worker(docs, doc_id, part, *columns)
        routed_df = prepared_df.select(
            "*", _block_id("doc_id", col("part"), num_blocks)
        )
        return cls(
            routed_df.mapInArrow(_pack_rows, "target int, body binary"), num_blocks
        )

    def target_of(self, id_col: str, part: Column) -> Column:
        """Return the ``target`` column that routes a row to the block with this document part."""
        return _block_id(id_col, part, self.count)

    def apply(
        self,
        block_fn: Callable[..., pa.Table],
        schema: str | StructType,
        *side_inputs: DataFrame,
    ) -> DataFrame:
        """Call ``block_fn`` with each block's rows and the ``side_inputs`` rows routed to it.

        A block's rows are sorted by ``doc_id`` (nulls last), then by text.
        """

        def process_block(_: int, packed: pa.Table, *side_tables: pa.Table) -> pa.Table:
            return block_fn(_unpack_rows(packed), *side_tables)

        return apply_per_target(
            self.count, process_block, schema, self.packed, *side_inputs
        )

    def consult(
        self,
        request_fn: Callable[[pa.Table], Sequence[np.ndarray]],
        response_fn: Callable[..., Sequence[np.ndarray]],
        key_bits: int,
        num_shards: int | None = None,
        *side_inputs: DataFrame,
    ) -> DataFrame:
        """Shuffle lookup requests by key and route the responses back to the requesting blocks.

        ``request_fn`` returns a block's sorted distinct keys and any additional per-key fields.
        ``response_fn`` receives these from all blocks for one key shard, followed by that shard's
        rows of ``side_inputs``, if any. It returns a mask of the requests that need a response,
        and response fields for every request.

        The result is meant to be passed to ``apply``. It unpacks to the block id, the key's index
        within the block's keys, and the response fields.
        """
        request_router = ShuffleRouter(num_shards or self.count)
        response_router = ShuffleRouter(self.count)

        def send_requests(block_id: int, packed: pa.Table) -> pa.Table:
            keys, *fields = request_fn(_unpack_rows(packed))
            reply_to = [np.full(len(keys), block_id), np.arange(len(keys))]
            shard_ids = range_shard_ids(keys, key_bits, request_router.targets)
            return request_router.post(block_id, [shard_ids, *reply_to, keys, *fields])

        def send_responses(
            shard_id: int, messages: pa.Table, *side_tables: pa.Table
        ) -> pa.Table:
            if not len(messages):
                return response_router.post(shard_id, unpack(messages, 1))
            _, block_ids, key_indices, *requests = unpack(messages)
            needs_response, *fields = response_fn(*requests, *side_tables)
            return response_router.post(
                shard_id,
                [
                    values[needs_response]
                    for values in (block_ids, key_indices, *fields)
                ],
            )

        requests_df = apply_per_target(
            self.count, send_requests, MESSAGE_COLUMNS, self.packed
        )
        inputs = (request_router.deliver(requests_df), *side_inputs)
        return response_router.deliver(
            apply_per_target(
                request_router.targets, send_responses, MESSAGE_COLUMNS, *inputs
            )
        )


def _block_id(id_col: str, part: Column, num_blocks: int) -> Column:
    return (
        pmod(xxhash64(id_col) % num_blocks + part, lit(num_blocks))
        .cast("int")
        .alias("target")
    )


def _pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= PACKED_BYTES_AT_ONCE:
            yield _pack_batch(pa.concat_batches(buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _pack_batch(pa.concat_batches(buffer))


def _pack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    targets, order, starts = group_values(batch["target"].to_numpy())
    compressor = zstandard.ZstdCompressor(1)
    payloads = []
    for start, end in pairwise([*starts, len(batch)]):
        stream = pa.BufferOutputStream()
        with pa.ipc.new_stream(stream, batch.schema) as writer:
            writer.write(batch.take(order[start:end]))
        payloads.append(compressor.compress(stream.getvalue()))
    return pa.record_batch({"target": targets, "body": pa.array(payloads, pa.binary())})


def _unpack_rows(packed: pa.Table) -> pa.Table:
    decompress = zstandard.ZstdDecompressor().decompress
    streams = (
        pa.ipc.open_stream(decompress(payload))
        for payload in packed["body"].to_pylist()
    )
    table = pa.concat_tables(stream.read_all() for stream in streams).combine_chunks()
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
