"""Tests for threshold sweeps with probabilities at, just below and just above each threshold."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from rainmorrow.operators import curves
from rainmorrow.sources.tables import create_small_df
from tests.support import pairwise_auc


def make_scores_df(spark, rows):
    records = [
        dict(zip(("rained", "rain_prob", "name"), row, strict=False)) for row in rows
    ]
    return create_small_df(spark, records, "rained int, rain_prob double, name string")


@pytest.mark.parametrize("grid", [curves.F1_GRID, curves.ROC_GRID], ids=["f1", "roc"])
def test_threshold_index_is_exact_at_boundaries(spark, grid):
    thresholds = np.array(grid.thresholds)
    probabilities = np.clip(
        [*thresholds, *np.nextafter(thresholds, 2), *np.nextafter(thresholds, -1)], 0, 1
    )
    compare = np.greater if grid.strict else np.greater_equal
    expected = (compare(probabilities[:, None], thresholds).sum(axis=1) - 1).tolist()
    scores_df = make_scores_df(
        spark, [(0, probability) for probability in probabilities]
    )
    indices_df = scores_df.select(grid.last_cleared(col("rain_prob")))
    assert [row[0] for row in indices_df.collect()] == expected
    assert grid.last_cleared_in_task(probabilities).tolist() == expected


def test_ties_resolve_to_lowest_threshold(spark):
    scores_df = make_scores_df(spark, [(0, 0.10), (0, 0.40), (1, 0.35), (1, 0.80)])
    assert curves.best_threshold(scores_df) == (10 * (1 / 99), 0.8)
    assert curves.roc_auc(scores_df) == pytest.approx(0.75)


@pytest.mark.parametrize("rows", [[], [(0, 0.3), (0, 0.9)]], ids=["no rows", "no rain"])
def test_undefined_metrics_are_zero(spark, rows):
    assert curves.best_threshold(make_scores_df(spark, rows)) == (0, 0)
    assert curves.roc_auc(make_scores_df(spark, rows)) == 0


def test_rank_auc_stays_within_tolerance_when_bins_are_too_coarse(as_if_huge, spark):
    rng = np.random.default_rng(8)
    labels = rng.integers(0, 2, 400)
    base_scores = rng.random(400) * 0.7 + labels * 0.3
    groups = {
        "spread": base_scores,
        "bunched": 0.3 + base_scores * 1e-9,
        "tied": base_scores.round(1),
    }
    rows = [(1, 0.5, "only rain")] + [
        (label, score, name)
        for name, scores in groups.items()
        for label, score in zip(labels, scores, strict=True)
    ]
    auc_df = curves.rank_auc(make_scores_df(spark, rows), ["name"], tolerance=0.005)
    expected = {name: pairwise_auc(labels, scores) for name, scores in groups.items()}
    actual = dict(auc_df.select("name", "auc").collect())
    assert actual == pytest.approx({**expected, "only rain": None}, abs=0.005)
