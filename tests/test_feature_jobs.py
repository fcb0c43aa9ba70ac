"""Tests comparing randomised or approximate jobs with brute-force results on edge-case data."""

import numpy as np
import pandas as pd
import pytest
from rainmorrow.plans.features.filling import approx_median_tiers
from rainmorrow.schema import (
    COMPASS_DEGREES,
    FEATURES,
    READINGS,
    TEXT_READINGS,
    WIND_DIRECTIONS,
)
from tests.support import assert_same_rows, run_sql_definition


def compute_features_with_pandas(
    pdf: pd.DataFrame, fit_mask: pd.Series
) -> pd.DataFrame:
    """Impute, encode and scale all rows using statistics from the rows in ``fit_mask``."""
    features = pd.DataFrame(index=pdf.index)
    for name in READINGS:
        agg_func = (
            (lambda s: min(s.mode(), default=None))
            if name in TEXT_READINGS
            else "median"
        )
        fit_values = pdf[name].where(fit_mask)
        values = pdf[name]
        for group_keys in (
            [pdf.station, pdf.month_no],
            pdf.month_no,
            np.zeros(len(pdf)),
        ):
            values = values.where(
                values.notna(), fit_values.groupby(group_keys).transform(agg_func)
            )
        features[name] = values
    angles = {name: features[name].map(COMPASS_DEGREES) for name in WIND_DIRECTIONS}
    for name, degrees in {**angles, "month": pdf.month_no * 30}.items():
        features[f"{name}_sin"] = np.sin(np.radians(degrees))
        features[f"{name}_cos"] = np.cos(np.radians(degrees))
    features["rain_today"] = features.rain_today == "Yes"
    features = features[list(FEATURES)].astype(float)
    return (features - features[fit_mask].mean()) / features[fit_mask].std(ddof=0)


def test_approximate_and_exact_medians_cover_same_groups(spark, awkward_data):
    exact = run_sql_definition("fit_median_tiers", awkward_data).fetchall()
    approximate = approx_median_tiers(spark, awkward_data).collect()
    groups = (
        [(*row[:-1], row[-1] is None) for row in rows] for rows in (approximate, exact)
    )
    assert_same_rows(*groups)
