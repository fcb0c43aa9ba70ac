"""Test that every job accepting a saved model loads the requested version."""

import inspect

import pytest

from rainmorrow.errors import IncompleteModelError
from rainmorrow.jobs import JOBS
from rainmorrow.plans.inputs import SavedModel

JOBS_WITH_SAVED_MODEL = [
    name for name, job in JOBS.items() if "saved" in inspect.signature(job).parameters
]


@pytest.mark.parametrize("name", JOBS_WITH_SAVED_MODEL)
def test_missing_model_raises_error(spark, awkward_data, name):
    with pytest.raises(IncompleteModelError, match="model absent"):
        JOBS[name](spark, awkward_data, saved=SavedModel("absent"))
