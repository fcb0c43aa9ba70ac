"""Test helpers for comparing results and building small inputs."""

import csv
import datetime
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from rainmorrow import sql_definitions
from rainmorrow.schema import (
    NUMERIC_READINGS,
    OBSERVATION_TYPES,
    WIND_DIRECTIONS,
    to_ddl,
)
from rainmorrow.sources.tables import create_small_df

TOLERANCE = 1e-9


def run_sql_definition(name: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL definition in DuckDB against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection.sql(sql_definitions.render_sql(name))


def assert_matches_definition(result_df: DataFrame, name: str, data_dir: str) -> None:
    expected = run_sql_definition(name, data_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and comparing floats within ``TOLERANCE``."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected, strict=True):
        assert len(got) == len(wanted) and all(
            map(_same_value, got, wanted)
        ), f"{got} != {wanted}"


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return got == wanted


def make_report(
    obs_id: int, station: str | None = "Ashby", day: int | None = 1, **overrides
) -> dict:
    """Build a fully populated synthetic report for the given day of January 2020."""
    return {
        "obs_id": obs_id,
        "received_at": datetime.datetime(2020, 2, 1, tzinfo=datetime.timezone.utc),
        "obs_date": None if day is None else datetime.date(2020, 1, day),
        "station": station,
        **dict.fromkeys(NUMERIC_READINGS, 1.0),
        **dict.fromkeys(WIND_DIRECTIONS, "N"),
        "rain_today": "No",
        "rain_tomorrow": "No",
        **overrides,
    }


def make_reports_df(spark: SparkSession, reports: Iterable[dict]) -> DataFrame:
    return create_small_df(spark, reports, to_ddl(OBSERVATION_TYPES))


def forward(layers: Iterable[dict], features: np.ndarray) -> np.ndarray:
    """Run a reference forward pass using the rows of a layer table."""
    activations = features
    for layer in sorted(layers, key=lambda layer: layer["layer_no"]):
        z = activations @ np.array(layer["weights"]) + np.array(layer["bias"])
        activations = (
            np.maximum(z, 0) if layer["activation"] == "relu" else 1 / (1 + np.exp(-z))
        )
    return activations[:, 0]


def pairwise_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    num_below = np.searchsorted(negatives, positives, "left")
    num_at_or_below = np.searchsorted(negatives, positives, "right")
    return (num_below + num_at_or_below).sum() / 2 / len(positives) / len(negatives)


def brute_force_neighbours(ids: np.ndarray, points: np.ndarray) -> list[tuple]:
    """Return (id, rank, neighbour id, distance) for each point's five nearest neighbours."""
    results = []
    for query_id, point in zip(ids.tolist(), points, strict=True):
        distances = np.sqrt(np.square(points - point).sum(axis=1))
        nearest = [
            idx for idx in np.lexsort((ids, distances))[:6] if ids[idx] != query_id
        ]
        for rank, idx in enumerate(nearest[:5], 1):
            results.append((query_id, rank, ids[idx].item(), distances[idx].item()))
    return results


def read_csv_folder(folder: Path) -> list[dict[str, str]]:
    records = []
    for part in sorted(folder.glob("*.csv")):
        with part.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


@contextmanager
def sql_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def bytes_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total shuffle write bytes across its stages."""
    return sum(stage.shuffleWriteBytes() for stage in _get_action_stages(spark, action))


def rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total number of input records across its stages."""
    return sum(stage.inputRecords() for stage in _get_action_stages(spark, action))


def _get_action_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    get_stage_info = spark.sparkContext.statusTracker().getStageInfo
    stage_ids = filter(
        get_stage_info, range(first_stage_id, context.dagScheduler().nextStageId())
    )
    return [context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
