"""Test that every job with a SQL definition returns the same rows as that SQL run in DuckDB."""

import pytest

from rainmorrow import sql_definitions
from rainmorrow.jobs import JOBS
from tests.support import assert_matches_definition, sql_settings

JOBS_WITH_SQL_DEFINITION = [name for name in JOBS if name in sql_definitions.names()]


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_sql_definition(spark, awkward_data, name):
    assert_matches_definition(JOBS[name](spark, awkward_data), name, awkward_data)


@pytest.mark.parametrize(
    "name",
    [
        "merge_late_observations",
        "predict_history",
        "verify_forecasts",
        "stream_score_requests",
        "stream_refresh_fills",
        "stream_verify_forecasts",
    ],
)
def test_large_table_code_paths_match_sql_definition(
    as_if_huge, spark, awkward_data, name
):
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_definition(JOBS[name](spark, awkward_data), name, awkward_data)
