"""Feature standardization to zero mean and unit population standard deviation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, expr


class FeatureScale(NamedTuple):
    feature: str
    feature_mean: float
    feature_scale: float
    # Number of non-null values seen during fitting. Not persisted in saved models.
    value_count: int | None = None


@dataclass(frozen=True)
class Scaler:
    """The mean and scale of each feature, in network input order."""

    scales: tuple[FeatureScale, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], weight_col: str | None = None
    ) -> "Scaler":
        """Fit on ``columns``, ignoring nulls. Constant columns are centred but not scaled.

        ``weight_col`` supplies frequency weights and requires a second pass over the data.
        """
        unpivot_expr = f"posexplode(array({', '.join(columns)})) AS (place, value)"
        values = df.selectExpr(unpivot_expr, f"{weight_col or 1} AS weight")
        mean = "avg(value)"
        stddev = "stddev_pop(value)"
        count = "count(value)"
        if weight_col:
            count = "sum(nvl2(value, weight, 0))"
            mean = f"try_divide(sum(weight * value), {count})"
            stddev = f"sqrt(try_divide(sum(weight * pow(value - mean, 2)), {count}))"
            means = values.groupBy("place").agg(expr(f"{mean} AS mean"))
            values = values.join(broadcast(means), "place")
        is_constant = "min(value) = max(value)"
        moments = values.groupBy("place").agg(
            expr(f"if({is_constant}, min(value), {mean})"),
            expr(f"if({is_constant}, 1, {stddev})"),
            expr(count),
        )
        rows = sorted(moments.collect())
        return cls(tuple(FeatureScale(columns[i], *stats) for i, *stats in rows))

    @property
    def feature_names(self) -> list[str]:
        return [scale.feature for scale in self.scales]

    def scaled(self, features: Mapping[str, Column]) -> dict[str, Column]:
        """Return the standardized features in this scaler's order, preserving nulls."""
        return {
            name: (features[name] - mean) / scale
            for name, mean, scale, _ in self.scales
        }

    def apply(self, features: Mapping[str, Column]) -> Column:
        """Return the ``scaled`` features as a single array column."""
        return array(*self.scaled(features).values())

    def records(self) -> list[dict]:
        """Return one record per feature, numbered from 1."""
        return [
            {"feature_no": number, **scale._asdict()}
            for number, scale in enumerate(self.scales, 1)
        ]
