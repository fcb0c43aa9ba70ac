"""Aggregate expressions for evaluation metrics. Labels are 0 or 1; an empty group yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count_if, lit, log, try_divide, when

# Clip probabilities this far from 0 and 1 so that a confident misprediction has a finite loss.
PROBABILITY_EPSILON = 1e-7


def mean_squared_error(actual: Column, prediction: Column | float) -> Column:
    error = actual - prediction
    return avg(error * error)


def mean_absolute_error(actual: Column, prediction: Column) -> Column:
    return avg(F.abs(actual - prediction))


def log_loss(label: Column, probability: Column) -> Column:
    """Compute the mean binary cross-entropy of the clipped probabilities."""
    lower_bound = PROBABILITY_EPSILON
    upper_bound = 1 - PROBABILITY_EPSILON
    clipped = (
        when(probability < lower_bound, lower_bound)
        .when(probability > upper_bound, upper_bound)
        .otherwise(probability)
    )
    return avg(-log(when(label == 1, clipped).when(label == 0, 1 - clipped)))


def accuracy(label: Column, probability: Column) -> Column:
    """Compute accuracy at a fixed 0.5 threshold, regardless of the forecast threshold."""
    return avg(((probability > 0.5) == (label == 1)).cast("double"))


def confusion_counts(label: Column, predicted: Column) -> dict[str, Column]:
    """Return the confusion matrix counts for a boolean prediction."""
    actual = label == 1
    return {
        "tp": count_if(predicted & actual),
        "fp": count_if(predicted & ~actual),
        "fn": count_if(~predicted & actual),
        "tn": count_if(~predicted & ~actual),
    }


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def f1_from_counts(tp: Column, fp: Column, fn: Column) -> Column:
    """Compute F1 for the positive class, or 0 if there are no actual or predicted positives."""
    return ratio_or_zero(2 * tp, 2 * tp + fp + fn)


def f1_score(label: Column, predicted: Column) -> Column:
    counts = confusion_counts(label, predicted)
    return f1_from_counts(counts["tp"], counts["fp"], counts["fn"])
