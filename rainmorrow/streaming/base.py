"""Shared infrastructure for streaming jobs: file source, output folder and checkpointing."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rainmorrow.schema import to_ddl
from rainmorrow.sources.tables import conform_to_schema
from rainmorrow.workspace import short_lived_scratch

# Late rows are never dropped, so state grows without bound and must be kept off the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_inbox(
    spark: SparkSession,
    inbox: str,
    column_types: Mapping[str, str],
    **options: int | str,
) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under ``inbox``, using an explicit schema.

    ``options`` are passed to Spark's file source, e.g. ``maxBytesPerTrigger`` to limit batch size.
    """
    reader = spark.readStream.schema(to_ddl(column_types)).options(
        recursiveFileLookup=True, **options
    )
    # By default Spark would ignore a file that is a week older than the newest one.
    return conform_to_schema(
        reader.option("maxFileAge", "36500d").parquet(inbox), column_types, inbox
    )


class StreamJob(ABC):
    """A streaming job that writes each micro-batch as a numbered commit to tables in ``folder``.

    Spark retries a batch if the job stopped before completing it. For exactly-once semantics,
    ``process`` must be idempotent: it reads only what earlier batches committed and overwrites its
    own commits.
    """

    output_mode = "append"

    def __init__(self, source: DataFrame, folder: str):
        self.spark = source.sparkSession
        self.folder = folder
        self._source = source

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and commit its output under ``batch_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start from the checkpoint, with a trigger such as ``processingTime="1 minute"``.

        State is kept in RocksDB, unless the session configures another state store.
        """
        writer = (
            self._source.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.process_and_tidy)
        )
        conf = self.spark.conf
        unset_keys = [
            key for key in STATE_STORE_SETTINGS if conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                conf.set(key, STATE_STORE_SETTINGS[key])
            return (writer.trigger(**trigger) if trigger else writer).start()
        finally:
            for key in unset_keys:
                conf.unset(key)

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()

    def process_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        """Run ``process`` on a batch, then clean up its intermediate results."""
        with short_lived_scratch(self.spark):
            self.process(batch, batch_id)
