"""End-to-end model that turns reports into raw predictions and final forecasts."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rainmorrow.functions.encoding import decode_flag
from rainmorrow.functions.values import round_half_even
from rainmorrow.model.fills import join_large_fill_tables
from rainmorrow.model.preprocessor import Preprocessor
from rainmorrow.network.dense import Network
from rainmorrow.network.inference import predict_outputs
from rainmorrow.schema import FORECASTS

REGRESSOR, CLASSIFIER = "regressor", "classifier"


@dataclass(frozen=True)
class Predictor:
    """A preprocessor and two independent networks: a regressor and a classifier."""

    preprocessor: Preprocessor
    regressor: Network
    classifier: Network

    @property
    def networks(self) -> dict[str, Network]:
        return {REGRESSOR: self.regressor, CLASSIFIER: self.classifier}

    def predict(self, reports: DataFrame) -> DataFrame:
        """Add ``predicted_mm`` and ``rain_prob``. Both are null if any feature is null."""
        return (
            self.with_outputs(reports, "_outputs")
            .select("*", "_outputs.*")
            .drop("_outputs")
        )

    def with_outputs(self, reports: DataFrame, output_col: str) -> DataFrame:
        """Add the ``predict`` outputs as one struct, avoiding collisions with input columns."""
        outputs = predict_outputs(
            {"predicted_mm": self.regressor, "rain_prob": self.classifier}, "_features"
        )
        features_df = self.preprocessor.transform(reports, "_features")
        return features_df.withColumn(output_col, outputs).drop("_features")


def with_predictor_outputs(
    predictors: Mapping[str, Predictor], reports: DataFrame
) -> DataFrame:
    """Add each predictor's output struct under its name, shuffling the reports at most once."""
    df, all_fills = join_large_fill_tables(
        [p.preprocessor.fills for p in predictors.values()], reports
    )
    temp_cols = [name for name in df.columns if name not in reports.columns]
    for (name, predictor), fills in zip(predictors.items(), all_fills, strict=True):
        preprocessor = replace(predictor.preprocessor, fills=fills)
        df = replace(predictor, preprocessor=preprocessor).with_outputs(df, name)
    return df.drop(*temp_cols)


@dataclass(frozen=True)
class Forecaster:
    """A predictor and the probability threshold at or above which it forecasts rain."""

    predictor: Predictor
    threshold: float

    def forecast(self, reports: DataFrame) -> DataFrame:
        """Add ``pred_rainfall_mm``, ``pred_rain_prob`` and ``pred_rain`` to the input rows.

        The threshold is applied before the probability is rounded. Rows that cannot be encoded are
        kept, with nulls in all three columns.
        """
        rainfall = col("_outputs.predicted_mm")
        probability = col("_outputs.rain_prob")
        forecasts = {
            "pred_rainfall_mm": round_half_even(rainfall, 2),
            "pred_rain_prob": round_half_even(probability, 4),
            "pred_rain": decode_flag(probability >= self.threshold),
        }
        scored_df = self.predictor.with_outputs(reports, "_outputs")
        return scored_df.withColumns(forecasts).drop("_outputs")

    def forecast_once(self, requests: DataFrame) -> DataFrame:
        """Return the station, date and forecast per request, deduplicated by ``request_id``.

        Duplicates are rare, so they are dropped after scoring, when the rows to shuffle are narrow.
        """
        forecasts = self.forecast(requests).select(
            "request_id", "station", "obs_date", *FORECASTS
        )
        return forecasts.dropDuplicates(["request_id"])
