"""Test reports against hand-computed results for nine synthetic observations and two toy models.

Both models predict that tomorrow's rainfall equals today's. Their probability of rain is 0.5 at 50%
afternoon humidity, 0.75 at 60% and 0.25 at 40%. The decision threshold is 0.6 for ``v1`` and 0.2
for ``v9``. No current version is set, so a job that ignored the requested model would fail.
"""

import datetime
import inspect
import math

import numpy as np
import pytest

from rainmorrow.jobs import JOBS
from rainmorrow.model.calibration import pool_adjacent_violators
from rainmorrow.model.store import TABLE_TYPES
from rainmorrow.plans.inputs import SavedModel
from rainmorrow.schema import (
    FEATURES,
    OBSERVATION_TYPES,
    READINGS,
    REQUEST_TYPES,
    to_ddl,
)
from rainmorrow.sources.tables import create_small_df
from tests.support import assert_same_rows, make_report


def january(day: int) -> datetime.date:
    return datetime.date(2020, 1, day)


# Reports 1 to 4 are usable. Their forecasts are 0, 4, 6 and 2 mm, and their targets 4, 6, 2 and 0.
OBSERVATIONS = [
    make_report(1, day=1, rainfall=0.0, humidity_3pm=60.0, rain_tomorrow="Yes"),
    make_report(2, day=2, rainfall=4.0, humidity_3pm=40.0),
    make_report(3, day=2, rainfall=6.0, humidity_3pm=60.0, sunshine=None),
    make_report(
        4, day=5, rainfall=2.0, humidity_3pm=60.0, rain_tomorrow="Yes", cloud_9am=9.0
    ),
    make_report(5, day=6, rainfall=0.0, wind_gust_dir="CALM", cloud_9am=12.0),
    make_report(6, day=7, rainfall=3.0, sunshine=None),
    make_report(7, day=8, **dict.fromkeys(READINGS)),
    make_report(8, "Bexley", day=1, rainfall=20.0),
    make_report(9, "Corby", day=9, rainfall=8.0),
]
REQUESTS = [
    make_report(0, request_id=1, rainfall=5.0, humidity_3pm=40.0, sunshine=None),
    make_report(0, request_id=1, rainfall=5.0, humidity_3pm=40.0, sunshine=None),
    make_report(0, request_id=2, rainfall=1.0, humidity_3pm=70.0),
    make_report(
        0, "Bexley", request_id=3, rainfall=0.0, humidity_3pm=50.0, sunshine=None
    ),
    make_report(0, "Bexley", None, request_id=4, sunshine=None, evaporation=None),
]


def make_toy_model(threshold: float) -> dict[str, list[dict]]:
    def make_layer(
        network: str, feature: str, weight: float, bias: float, activation: str
    ) -> dict:
        params = {
            "weights": [[weight * (name == feature)] for name in FEATURES],
            "bias": [bias],
        }
        return {"network": network, "layer_no": 1, "activation": activation, **params}

    return {
        "station_fills": [{"station": "Ashby", "month_no": 1, "sunshine": 7.0}],
        "fallback_fills": [
            {"month_no": 1, "sunshine": 4.0},
            {"month_no": 0, "sunshine": 2.0},
        ],
        "model_scaler": [
            {
                "feature_no": feature_no,
                "feature": name,
                "feature_mean": 0.0,
                "feature_scale": 1.0,
            }
            for feature_no, name in enumerate(FEATURES, 1)
        ],
        "model_layers": [
            make_layer("regressor", "rainfall", 1.0, 0.0, "relu"),
            make_layer(
                "classifier",
                "humidity_3pm",
                math.log(3) / 10,
                -5 * math.log(3),
                "sigmoid",
            ),
        ],
        "model_config": [{"threshold": threshold}],
    }


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    tables = {
        "observations": (OBSERVATIONS, OBSERVATION_TYPES),
        "score_requests": (REQUESTS, REQUEST_TYPES),
        "study_stations": ([{"station": "Ashby"}], {"station": "string"}),
    }
    models = {"v1": make_toy_model(0.6), "v9": make_toy_model(0.2)}
    for name in models["v1"]:
        rows = [
            {"model_version": v, **row}
            for v, model in models.items()
            for row in model[name]
        ]
        tables[name] = rows, {"model_version": "string", **TABLE_TYPES[name]}
    for name, (rows, schema) in tables.items():
        create_small_df(spark, rows, to_ddl(schema)).write.parquet(
            f"{data_dir}/{name}.parquet"
        )

    def run_job(name: str, **options):
        if "saved" in inspect.signature(JOBS[name]).parameters:
            options["saved"] = SavedModel("v1")
        return JOBS[name](spark, str(data_dir), **options)

    return run_job


RIGHT, WRONG = -math.log(0.75), -math.log(0.25)


def test_fill_error_by_tier(run):
    # Training medians: 4 mm at Ashby, 5 mm overall. Test values: 2, 0 and 3 at Ashby, 8 at Corby.
    errors_df = run("fill_error_by_tier", test_start=january(3)).filter(
        "reading = 'rainfall'"
    )
    expected = [
        ("station_month", 4, 3, 10 / 4),
        ("month", 4, 4, 13 / 4),
        ("global", 4, 4, 13 / 4),
    ]
    assert_same_rows(errors_df.drop("reading").collect(), expected)


def test_pool_adjacent_violators_matches_isotonic_min_max_formula():
    rng = np.random.default_rng(4)
    row_counts = rng.integers(1, 9, 25)
    positive_counts = rng.binomial(row_counts, np.linspace(0.1, 0.9, 25))

    def compute_positive_rate(first: int, last: int) -> float:
        return (
            positive_counts[first : last + 1].sum() / row_counts[first : last + 1].sum()
        )

    expected = [
        max(
            min(compute_positive_rate(first, last) for last in range(i, 25))
            for first in range(i + 1)
        )
        for i in range(25)
    ]
    assert pool_adjacent_violators(
        zip(positive_counts, row_counts, strict=True)
    ) == pytest.approx(expected)
