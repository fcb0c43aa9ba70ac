"""Threshold sweeps for a binary classifier: F1 curves, ROC curves and AUC.

Rows are binned and counted once, by the highest threshold at which they predict rain. A cumulative
sum over those few bins then gives the confusion counts at every threshold.

Inputs have the columns ``rained`` (0 or 1) and ``rain_prob``, plus any in ``group_cols``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    get,
    lag,
    rint,
    row_number,
    when,
)

from rainmorrow.functions.metrics import f1_from_counts, ratio_or_zero
from rainmorrow.functions.values import json_literal
from rainmorrow.operators.lookup import Lookup
from rainmorrow.operators.ordered import with_running_total
from rainmorrow.workspace import checkpoint

RANK_AREA_BINS = 4096


@dataclass(frozen=True)
class ThresholdGrid:
    """Evenly spaced thresholds from 0 to 1, compared with ``>`` if ``strict``, otherwise ``>=``."""

    thresholds: tuple[float, ...]
    strict: bool

    def threshold(self, threshold_no: Column) -> Column:
        return get(
            json_literal(str(list(self.thresholds)), "array<double>"), threshold_no
        )

    def last_cleared(self, probability: Column) -> Column:
        """Return the index of the highest threshold at which the probability predicts rain."""
        nearest = rint(probability * (len(self.thresholds) - 1)).cast("int")
        threshold = self.threshold(nearest)
        predicts_rain = (
            probability > threshold if self.strict else probability >= threshold
        )
        return when(predicts_rain, nearest).otherwise(nearest - 1)

    def last_cleared_in_task(self, probabilities: np.ndarray) -> np.ndarray:
        """Compute ``last_cleared`` on a NumPy array, for use inside a task."""
        nearest = np.rint(probabilities * (len(self.thresholds) - 1)).astype(np.intp)
        threshold = np.array(self.thresholds)[nearest]
        return nearest - (
            probabilities <= threshold if self.strict else probabilities < threshold
        )


F1_GRID = ThresholdGrid(tuple(i * (1 / 99) for i in range(100)), strict=False)
# The endpoints lie just outside [0, 1], so that the curve includes (0, 0) and (1, 1).
ROC_GRID = ThresholdGrid((-1e-7, *(i / 199 for i in range(1, 199)), 1 + 1e-7), True)


def class_counts() -> list[Column]:
    """Return the aggregate expressions for ``rain_rows`` and ``dry_rows``."""
    return [
        expr("count_if(rained = 1) AS rain_rows"),
        expr("count_if(rained = 0) AS dry_rows"),
    ]


def count_by_threshold(
    df: DataFrame, grid: ThresholdGrid, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rainy and dry rows by group and ``threshold_no``, the highest threshold they meet."""
    threshold_no = grid.last_cleared(col("rain_prob")).alias("threshold_no")
    return df.groupBy(*group_cols, threshold_no).agg(*class_counts())


def with_empty_thresholds(counts_df: DataFrame, grid: ThresholdGrid) -> DataFrame:
    """Zero-fill ungrouped counts, so that a curve has a row for every threshold."""
    zeros_df = counts_df.sparkSession.range(
        len(grid.thresholds), numPartitions=1
    ).selectExpr("int(id) AS threshold_no", "0L AS rain_rows", "0L AS dry_rows")
    sums = [F.sum(name).alias(name) for name in ("rain_rows", "dry_rows")]
    return counts_df.unionByName(zeros_df).groupBy("threshold_no").agg(*sums)


def f1_curve(counts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``threshold``, ``tp``, ``fp``, ``fn``, ``f1`` and ``is_best`` to ``F1_GRID`` counts.

    Thresholds missing from the counts give the same predictions as the next higher one. Each row
    reports the lowest of its equivalent thresholds. Ties on F1 also resolve to the lowest.
    """
    threshold_window = Window.partitionBy(*group_cols).orderBy("threshold_no")
    f1_window = Window.partitionBy(*group_cols).orderBy(desc("f1"), "threshold_no")
    min_threshold_no = lag("threshold_no", default=-1).over(threshold_window) + 1
    return (
        _with_confusion_counts(counts_df, group_cols)
        .withColumn("threshold", F1_GRID.threshold(min_threshold_no))
        .withColumn("fn", expr("all_rain - tp"))
        .withColumn("f1", f1_from_counts(col("tp"), col("fp"), col("fn")))
        .withColumn("is_best", row_number().over(f1_window) == 1)
    )


def best_threshold(df: DataFrame) -> tuple[float, float]:
    """Return the ``F1_GRID`` threshold that maximizes F1, and that F1; both 0 for empty input."""
    best_rows = f1_curve(count_by_threshold(df, F1_GRID)).filter("is_best").collect()
    return (best_rows[0].threshold, best_rows[0].f1) if best_rows else (0.0, 0.0)


def roc_curve(counts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``threshold``, ``tp``, ``fp``, ``tpr``, ``fpr`` and ``auc`` to ``ROC_GRID`` counts."""
    # Trapezoidal rule: from one threshold to the next, fp drops by dry_rows and tp by rain_rows.
    area = F.sum(expr("dry_rows * (tp - rain_rows / 2)")).over(
        Window.partitionBy(*group_cols)
    )
    return _with_confusion_counts(counts_df, group_cols).withColumns(
        {
            "threshold": ROC_GRID.threshold(col("threshold_no")),
            "tpr": ratio_or_zero(col("tp"), col("all_rain")),
            "fpr": ratio_or_zero(col("fp"), col("all_dry")),
            "auc": ratio_or_zero(area, expr("double(all_rain) * all_dry")),
        }
    )


def roc_auc(df: DataFrame) -> float:
    """Return the ROC AUC over ``ROC_GRID``, or 0 if either class has no rows."""
    curve_df = roc_curve(count_by_threshold(df, ROC_GRID))
    return curve_df.agg(F.max("auc")).collect()[0][0] or 0.0


def _with_confusion_counts(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``tp``, ``fp`` and class totals. Windows are small: at most one row per threshold."""
    running_window = Window.partitionBy(*group_cols).orderBy(desc("threshold_no"))
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_df.withColumns(
        {
            "tp": F.sum("rain_rows").over(running_window),
            "fp": F.sum("dry_rows").over(running_window),
            "all_rain": F.sum("rain_rows").over(group_window),
            "all_dry": F.sum("dry_rows").over(group_window),
        }
    )


def rank_auc(df: DataFrame, group_cols: Sequence[str], tolerance: float) -> DataFrame:
    """Compute ``auc`` per group: the fraction of rainy-dry pairs that are ranked correctly.

    Probabilities are counted in narrow bins, and a pair within one bin counts as a tie (0.5).
    Those pairs bound the error. Groups whose bound exceeds ``tolerance`` are recomputed from
    their exact probabilities. The columns in ``group_cols`` must not be null.
    """
    binned = df.groupBy(
        *group_cols, floor(col("rain_prob") * RANK_AREA_BINS).alias("level")
    )
    running_dry_count = F.sum("dry_rows").over(
        Window.partitionBy(*group_cols).orderBy("level")
    )
    levels_df = binned.agg(*class_counts()).withColumn(
        "running_total", running_dry_count
    )
    estimates_df = checkpoint(_auc_from_levels(levels_df, group_cols))

    exceeds_tolerance = col("error_bound") > tolerance
    imprecise_groups = Lookup.measure(
        estimates_df.filter(exceeds_tolerance).select(*group_cols), group_cols
    )
    auc_df = estimates_df.filter(~exceeds_tolerance)
    if not imprecise_groups.is_empty():
        exact_df = (
            imprecise_groups.join(df, "left_semi")
            .groupBy(*group_cols, "rain_prob")
            .agg(*class_counts())
        )
        levels_df = with_running_total(
            checkpoint(exact_df), group_cols, ["rain_prob"], col("dry_rows")
        )
        auc_df = auc_df.unionByName(_auc_from_levels(levels_df, group_cols))
    return auc_df.drop("error_bound")


def _auc_from_levels(levels_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's AUC and error bound from class counts per probability level.

    ``running_total`` must count the dry rows at or below each level.
    """
    total_pairs = "double(sum(rain_rows)) * sum(dry_rows)"
    u_statistic = "sum(rain_rows * (running_total - dry_rows / 2))"
    tie_contribution = "sum(rain_rows * (dry_rows / 2))"
    return levels_df.groupBy(*group_cols).agg(
        expr(f"try_divide({u_statistic}, {total_pairs}) AS auc"),
        expr(
            f"coalesce(try_divide({tie_contribution}, {total_pairs}), 0) AS error_bound"
        ),
        F.sum("rain_rows").alias("rain_rows"),
        F.sum("dry_rows").alias("dry_rows"),
    )
