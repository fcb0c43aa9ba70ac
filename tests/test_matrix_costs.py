"""Tests that the training matrix is scaled identically without materializing the imputed rows."""

import random

import pytest
from pyspark.sql.functions import expr, lit

from rainmorrow.errors import NotEnoughDataError
from rainmorrow.model import preprocessor
from rainmorrow.model.preprocessor import Preprocessor, feature_columns
from rainmorrow.model.scaler import Scaler
from rainmorrow.schema import NUMERIC_READINGS, WIND_DIRECTIONS
from rainmorrow.workspace import materialize
from tests.support import assert_same_rows, make_report, make_reports_df


def make_edge_case_reports() -> list[dict]:
    """Build reports with null keys, unknown categories, duplicates and nulls for every fill tier."""
    rng, reports = random.Random(5), []
    for obs_id in range(200):
        station = rng.choice(["hot"] * 9 + ["a", "", None])
        month_no = rng.choice([1, 2, 7])
        row = make_report(obs_id, station, rng.choice([1] * 9 + [None]))
        row["obs_date"] = row["obs_date"] and row["obs_date"].replace(month=month_no)
        row |= {
            name: rng.choice([None, -0.0, rng.gauss(9, 3)]) for name in NUMERIC_READINGS
        }
        row |= {name: rng.choice([None, "N", "SW", "CALM"]) for name in WIND_DIRECTIONS}
        row |= {"rain_today": rng.choice([None, "Yes", "No", ""]), "cloud_9am": 0.1}
        row |= {"sunshine": None} if station == "a" else {}
        row |= {"evaporation": None, "rain_today": None} if month_no == 7 else {}
        reports.append(row)
    return reports + reports[:20]


@pytest.mark.parametrize("huge", [False, True])
def test_fitting_from_counts_matches_fitting_from_imputed_rows(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    reports_df = materialize(make_reports_df(spark, make_edge_case_reports()))
    fit_filter = expr("obs_id % 5 > 0")
    materialized_df, from_rows = Preprocessor.fit_transform(
        reports_df, ["obs_id"], fit_filter
    )
    lazy_df, from_counts = Preprocessor.fit_transform(
        reports_df, ["obs_id"], fit_filter, stored=False
    )
    assert_same_rows(from_counts.scaler.scales, from_rows.scaler.scales)
    assert_same_rows(
        lazy_df.select("obs_id", *feature_columns(lazy_df.columns)).collect(),
        materialized_df.select("obs_id", *feature_columns()).collect(),
    )


def test_scaler_treats_weights_as_frequencies(spark):
    schema = "far double, fixed double, blank double, n bigint"
    columns = ["far", "fixed", "blank"]
    df = spark.createDataFrame(
        [(1e9, 0.1, None, 3), (1e9 + 4, 0.1, None, 1), (None, 0.1, None, 7)], schema
    )
    expected = [
        ("far", 1e9 + 1, 3**0.5, 4),
        ("fixed", 0.1, 1.0, 11),
        ("blank", None, None, 0),
    ]
    assert_same_rows(Scaler.fit(df, columns, "n").scales, expected)


def test_fit_on_empty_input_raises_with_column_names(spark):
    with pytest.raises(NotEnoughDataError, match="sunshine"):
        Preprocessor.fit_transform(
            make_reports_df(spark, []), ["obs_id"], lit(True), stored=False
        )
