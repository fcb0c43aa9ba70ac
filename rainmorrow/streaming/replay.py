"""Replay a stored table through a streaming job in its original arrival order.

This backfills a job's tables from an archive and also exercises recovery: the job is stopped
after every delivery and must resume from its checkpoint.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rainmorrow import filesystem
from rainmorrow.operators.ordered import Cuts
from rainmorrow.schema import OBSERVATION_TYPES, REQUEST_TYPES, UPLOAD_TYPES
from rainmorrow.sources.tables import read_observations, read_requests, read_uploads
from rainmorrow.streaming.base import StreamJob, read_inbox
from rainmorrow.workspace import scratch_folder

DELIVERIES = 3
_SAMPLES_PER_DELIVERY = 1_024


@dataclass(frozen=True)
class Feed:
    """Staged deliveries of similar size, to be moved into the inbox that ``stream`` reads."""

    stream: DataFrame
    folder: str
    deliveries: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        column_types: Mapping[str, str],
        deliveries: int = DELIVERIES,
    ) -> "Feed":
        """Range-partition rows by ``received_at``, then by id (the first of ``column_types``)."""
        spark = df.sparkSession
        folder = scratch_folder(df.sparkSession)
        sort_cols = ["received_at", next(iter(column_types))]
        range_bounds = Cuts.sample(
            df, sort_cols, df.count(), deliveries, _SAMPLES_PER_DELIVERY
        )
        partitioned = range_bounds.place(df.selectExpr(*column_types), "delivery")
        partitioned.write.partitionBy("delivery").parquet(f"{folder}/waiting")
        filesystem.make_folder(spark, f"{folder}/inbox")
        return cls(
            read_inbox(spark, f"{folder}/inbox", column_types), folder, deliveries
        )

    def deliver(self, delivery_no: int) -> None:
        spark = self.stream.sparkSession
        staging_path = f"{self.folder}/waiting/delivery={delivery_no}"
        if filesystem.exists(spark, staging_path):
            filesystem.move(spark, staging_path, f"{self.folder}/inbox/{delivery_no}")


def observation_feed(
    spark: SparkSession, data: str, deliveries: int = DELIVERIES
) -> Feed:
    return Feed.of(read_observations(spark, data), OBSERVATION_TYPES, deliveries)


def rainfall_feed(spark: SparkSession, data: str, deliveries: int = DELIVERIES) -> Feed:
    """Build an observation feed with rainfall as its only reading."""
    columns = ("obs_id", "received_at", "obs_date", "station", "rainfall")
    column_types = {name: OBSERVATION_TYPES[name] for name in columns}
    return Feed.of(read_observations(spark, data), column_types, deliveries)


def request_feed(spark: SparkSession, data: str, deliveries: int = DELIVERIES) -> Feed:
    return Feed.of(read_requests(spark, data), REQUEST_TYPES, deliveries)


def upload_feed(spark: SparkSession, data: str, deliveries: int = DELIVERIES) -> Feed:
    return Feed.of(read_uploads(spark, data), UPLOAD_TYPES, deliveries)


def replay(job: StreamJob, *feeds: Feed) -> DataFrame:
    """Run the job once after each delivery of its feeds, and return its final result."""
    for delivery_no in range(max(feed.deliveries for feed in feeds)):
        for feed in feeds:
            feed.deliver(delivery_no)
        job.catch_up()
    return job.result()
