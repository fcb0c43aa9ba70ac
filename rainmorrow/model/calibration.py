"""Rain probability calibration using isotonic regression on observed outcomes."""

import json
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, rint

from rainmorrow.functions.values import json_literal

# Forecast probabilities are rounded to four decimals, so finer bins are unnecessary.
PROBABILITY_BINS = 10_000


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing mapping from observed probability bins to calibrated probabilities."""

    steps: list[int]
    values: list[float]

    @classmethod
    def fit(cls, predictions: DataFrame) -> "Calibration":
        """Fit on ``rain_prob`` and ``rained``, collecting only two counts per bin to the driver."""
        counts = predictions.groupBy(_probability_bin(col("rain_prob"))).agg(
            F.sum("rained"), count("*")
        )
        rows = sorted(counts.collect())
        return cls(
            [row[0] for row in rows], pool_adjacent_violators(row[1:] for row in rows)
        )

    def apply(self, probability: Column) -> Column:
        """Interpolate linearly between fitted bins, clamping values outside their range.

        Returns null if no bins were fitted.
        """
        grid = (
            np.interp(range(PROBABILITY_BINS + 1), self.steps, self.values).tolist()
            if self.steps
            else []
        )
        return get(
            json_literal(json.dumps(grid), "array<double>"),
            _probability_bin(probability),
        )

    def records(self) -> list[dict]:
        pairs = zip(self.steps, self.values, strict=True)
        return [
            {"pred_rain_prob": bin_idx / PROBABILITY_BINS, "calibrated_prob": value}
            for bin_idx, value in pairs
        ]


def pool_adjacent_violators(counts: Iterable[tuple[int, int]]) -> list[float]:
    """Return the isotonic least-squares fit to ``positives / total``, weighted by ``total``."""
    pools: list[tuple[int, int, int]] = []
    for positives, total in counts:
        width = 1
        while pools and pools[-1][0] * total >= positives * pools[-1][1]:
            prev_positives, prev_total, prev_width = pools.pop()
            positives, total, width = (
                positives + prev_positives,
                total + prev_total,
                width + prev_width,
            )
        pools.append((positives, total, width))
    return [
        positives / total for positives, total, width in pools for _ in range(width)
    ]


def _probability_bin(probability: Column) -> Column:
    return rint(probability * PROBABILITY_BINS).cast("int")
