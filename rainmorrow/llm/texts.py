"""Apply Python functions to whole texts in size-limited batches, passing other columns through."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from rainmorrow.llm.kernels import slices_by_size

BATCH_BYTES = 4 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class _PickledByValue:
    """Wrapper that serializes a value with cloudpickle and unpickles as that value."""

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, so executors do not need this package."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_size() -> Column:
    """Return the text size in bytes, plus eight bytes of per-row overhead."""
    return octet_length(text_or_empty()) + 8


def total_text_bytes(docs: DataFrame) -> int:
    """Sum ``text_size`` over all rows. Triggers a Spark job."""
    return docs.agg(F.sum(text_size())).first()[0] or 0


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_strings(texts: Sequence[bytes | None]) -> pa.StringArray:
    """Convert bytes back to an Arrow string array. Like Spark, this does not validate UTF-8."""
    return pa.array(texts, pa.binary()).view(pa.string())


def prepare_for_python_worker(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select ``text`` and the given columns as input for a Python worker.

    Each task holds several off-heap copies of a batch, which is 64 MiB by default, so this lowers
    the session's batch size unless it is already configured. Batch size does not affect results.
    """
    conf = docs.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return docs.select(col("text").cast("string").alias("text"), *columns)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2 * BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_bytes`` of text each. An oversized row gets its own batch."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def rows_to_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows, strict=True))
    return pa.table(columns, schema=schema) if columns else schema.empty_table()


def row_struct(docs: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct(*map(named, docs.columns)).alias("row")


@dataclass(frozen=True)
class Output:
    """Output schema: passthrough columns in a ``carried`` struct, followed by the new columns.

    New columns replace passthrough columns of the same name.
    """

    schema: StructType
    arrow_schema: pa.Schema

    @classmethod
    def of(cls, docs: DataFrame, keep: Sequence[str], output_ddl: str) -> "Output":
        added_schema = StructType.fromDDL(output_ddl)
        passthrough_df = docs.select(
            *(named(name) for name in keep if name.lower() not in added_schema.names)
        )
        schema = StructType(
            [StructField("carried", passthrough_df.schema.toNullable()), *added_schema]
        )
        return cls(schema, to_arrow_schema(schema))

    def carried(self) -> Column:
        return struct(*map(named, self.schema["carried"].dataType.names)).alias(
            "carried"
        )

    def table(self, source: pa.RecordBatch | pa.Table, columns: Sequence) -> pa.Table:
        """Build an Arrow table from the source's ``carried`` struct and the new columns."""
        return pa.table([source["carried"], *columns], schema=self.arrow_schema)

    def flatten(self, df: DataFrame) -> DataFrame:
        return df.select("carried.*", *self.schema.names[1:])


def map_texts(
    docs: DataFrame,
    batch_fn: Callable[[list[bytes]], Sequence],
    output_ddl: str,
    keep: Sequence[str],
    batch_bytes: int = 2 * BATCH_BYTES,
) -> DataFrame:
    """Return one row per input row: the ``keep`` columns, then those computed by ``batch_fn``.

    ``output_ddl`` declares the new columns, which replace ``keep`` columns of the same name.
    """
    output = Output.of(docs, keep, output_ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, batch_bytes):
            yield from output.table(
                batch, batch_fn(as_bytes(batch["text"]))
            ).to_batches()

    return output.flatten(
        prepare_for_python_worker(docs, output.carried()).mapInArrow(
            process_batches, output.schema
        )
    )
