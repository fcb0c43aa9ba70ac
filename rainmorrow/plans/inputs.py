"""Input data and model loaders shared across jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from rainmorrow.model.fitting import TRAINING_COLUMNS, TrainingSet
from rainmorrow.model.store import CURRENT_VERSION, PREVIOUS_VERSION, ModelStore
from rainmorrow.operators.labelling import (
    filter_usable,
    prepare_reports,
    series_partition_bounds,
    station_lookup,
)
from rainmorrow.operators.lookup import Lookup
from rainmorrow.operators.ordered import Cuts
from rainmorrow.session import run_concurrently
from rainmorrow.sources.tables import read_observations, read_study_stations
from rainmorrow.workspace import materialize

Rows, Piece = TypeVar("Rows"), TypeVar("Piece")
Loader = Callable[[ModelStore, str], Piece]


def study_stations(spark: SparkSession, data: str) -> Lookup:
    return station_lookup(read_study_stations(spark, data))


def study_history(
    spark: SparkSession, data: str, listed: bool = True
) -> tuple[DataFrame, Cuts]:
    """Return the study stations' reports and the partition bounds for their time series.

    If ``listed`` is false, return the reports of all other stations instead.
    """
    history_df = read_observations(spark, data)
    bounds, stations = run_concurrently(
        spark,
        lambda: series_partition_bounds(history_df),
        lambda: study_stations(spark, data),
    )
    return stations.join(history_df, "left_semi" if listed else "left_anti"), bounds


def load_prepared_rows(
    spark: SparkSession, data: str, listed: bool = True
) -> DataFrame:
    """Return the labelled ``study_history`` reports, excluding those with too many nulls."""
    return prepare_reports(*study_history(spark, data, listed))


def usable_rows(spark: SparkSession, data: str) -> DataFrame:
    """Return the prepared rows that can be encoded and have a valid label."""
    return filter_usable(load_prepared_rows(spark, data))


def materialize_usable_rows(spark: SparkSession, data: str) -> DataFrame:
    """Materialize ``usable_rows`` to avoid recomputation in jobs that run multiple fits."""
    return materialize(usable_rows(spark, data).selectExpr(*TRAINING_COLUMNS))


def build_training_set(spark: SparkSession, data: str, seed: int) -> TrainingSet:
    return TrainingSet.split_at_random(materialize_usable_rows(spark, data), seed)


@dataclass(frozen=True)
class SavedModel:
    """A reference to a saved model version. ``folder`` defaults to the job's data directory."""

    version: str = CURRENT_VERSION
    folder: str | None = None

    def load(self, spark: SparkSession, data: str, loader: Loader[Piece]) -> Piece:
        """Load a model component using ``loader``, a ``ModelStore`` method."""
        return loader(ModelStore(spark, self.folder or data), self.version)

    def load_with(
        self,
        spark: SparkSession,
        data: str,
        reader: Callable[[SparkSession, str], Rows],
        loader: Loader[Piece],
    ) -> tuple[Rows, Piece]:
        """Read the input data and load a model component concurrently."""
        input_data, component = run_concurrently(
            spark, lambda: reader(spark, data), lambda: self.load(spark, data, loader)
        )
        return input_data, component


PREVIOUS = SavedModel(PREVIOUS_VERSION)
CURRENT = SavedModel(CURRENT_VERSION)
