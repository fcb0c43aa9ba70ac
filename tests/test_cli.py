"""End-to-end tests for the command-line interface."""

import pytest

from rainmorrow.cli import main
from rainmorrow.jobs import JOBS
from rainmorrow.model.store import ModelStore
from tests.support import run_sql_definition


def test_runs_job_by_name(spark, awkward_data, tmp_path):
    main(["run", "fill_tier_usage", awkward_data, "--result", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path)).count() == 20


def test_job_loads_model_from_separate_directory(spark, awkward_data, tmp_path):
    model_dir = str(tmp_path / "model")
    result_dir = str(tmp_path / "result")
    ModelStore(spark, model_dir).save(
        "mine", ModelStore(spark, awkward_data).forecaster("v1")
    )
    main(
        [
            "run",
            "classifier_metrics",
            awkward_data,
            "--model",
            model_dir,
            "--result",
            result_dir,
        ]
    )
    errors = run_sql_definition("history_errors", awkward_data).filter(
        "model_version = 'v1'"
    )
    (expected,) = errors.aggregate("count(*), avg(loss)").fetchall()
    assert spark.read.parquet(result_dir).first()[:2] == pytest.approx(expected)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)
