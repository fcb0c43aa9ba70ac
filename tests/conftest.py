"""Shared pytest fixtures: a local SparkSession and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from rainmorrow.session import build_session
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            # Allow two attempts per task to mimic task retries on a cluster.
            "spark.master": "local[*, 2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # On tables this small, the optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            # Far from UTC, to expose any result that depends on the session's time zone.
            "spark.sql.session.timeZone": "Australia/Sydney",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


def get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    """Return the path to a dataset of about 2,600 reports."""
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Return the path to a dataset of about 26,000 reports, enough for model evaluation."""
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Write synthetic tables with skewed keys, ties, duplicates, nulls and edge-case text."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def as_if_huge(monkeypatch) -> None:
    """Lower the size thresholds so that small tables exercise the large-scale code paths."""
    limits = {
        "operators.lookup.BROADCAST_LIMIT_BYTES": 0,
        "operators.lookup.ROWS_PER_SALT": 10,
        "operators.ordered.MIN_ROWS_PER_RANGE": 4,
        "operators.tiers.GATHER_LIMIT": 10,
        "operators.neighbours.MAX_ROWS_PER_BLOCK": 30,
        "operators.neighbours.MIN_ROWS_PER_CELL": 8,
        "operators.neighbours.MAX_HALVINGS_PER_LEVEL": 2,
        "sources.commits.ROLL_UP_EVERY": 2,
        "network.shards.FAN_IN": 3,
    }
    for name, value in limits.items():
        monkeypatch.setattr(f"rainmorrow.{name}", value)
