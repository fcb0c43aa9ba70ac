"""Imputation, encoding and scaling: the single pipeline from reports to network input."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from rainmorrow.errors import NotEnoughDataError
from rainmorrow.functions.encoding import VOCABULARIES, encode_readings
from rainmorrow.model.fills import Fills, filled
from rainmorrow.model.scaler import Scaler
from rainmorrow.schema import FEATURES, READINGS
from rainmorrow.sources.tables import require_columns
from rainmorrow.workspace import checkpoint, materialize


@dataclass(frozen=True)
class Preprocessor:
    """Transforms each report into features without dropping rows.

    Reports must have the 20 readings, with NaN replaced by null, and ``month_no`` or ``obs_date``.
    If ``station`` is missing or unknown, imputation starts at the month tier.
    """

    fills: Fills
    scaler: Scaler

    @classmethod
    def fit(cls, reports: DataFrame) -> "Preprocessor":
        """Fit the fills, then the scaler on imputed rows. Each reading needs a non-null value."""
        fills = _fit_complete_fills(reports)
        return cls(fills, Scaler.fit(_encode(fills, reports, ()), FEATURES))

    @classmethod
    def fit_transform(
        cls,
        reports: DataFrame,
        keep_cols: Sequence[str],
        fitting: Column,
        stored: bool = True,
    ) -> tuple[DataFrame, "Preprocessor"]:
        """Fit on rows matching ``fitting``; transform all rows to ``keep_cols`` and ``features``.

        By default, rows are imputed once and materialized, so they are cheap to reuse. ``fitting``
        may reference only ``keep_cols``.

        Set ``stored=False`` if the result is read only once. Rows are then imputed lazily, each
        feature also gets its own column, and the scaler is fitted on the fills' value counts.
        """
        fills = _fit_complete_fills(reports.filter(fitting))
        encoded_df = _encode(fills, reports, keep_cols)
        columns = list(keep_cols)
        features = {name: col(name) for name in FEATURES}
        if stored:
            encoded_df = materialize(encoded_df)
            scaler = Scaler.fit(encoded_df.filter(fitting), FEATURES)
        else:
            scaler = Scaler.fit(_feature_counts(fills), FEATURES, "weight")
            columns += [
                value.alias(name) for name, value in scaler.scaled(features).items()
            ]
        features_df = encoded_df.select(
            *columns, scaler.apply(features).alias("features")
        )
        return features_df, cls(fills, scaler)

    def transform(self, reports: DataFrame, output_col: str = "features") -> DataFrame:
        """Add the feature array in the scaler's order. Values that cannot be encoded are null."""
        require_columns(reports.columns, READINGS, "the input")
        return self._add_features(
            self.fills.attach(reports), reports.columns, output_col
        )

    def transform_to_columns(
        self, reports: DataFrame, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Return ``keep_cols`` followed by one column per scaled feature, in ``FEATURES`` order."""
        require_columns(reports.columns, READINGS, "the input")
        scaled = self.scaler.scaled(_filled_features())
        features = (scaled[name].alias(name) for name in FEATURES)
        return self.fills.attach(reports).select(*keep_cols, *features)

    def transform_complete(self, reports: DataFrame) -> DataFrame:
        """Apply ``transform``, dropping reports that would have a null feature."""
        conditions = [isnotnull("month_no")]
        conditions += [
            filled(name).isin(*vocabulary) for name, vocabulary in VOCABULARIES.items()
        ]
        conditions += [
            filled(name).isNotNull() for name in self.fills.readings_without_default()
        ]
        complete_df = self.fills.attach(reports).filter(reduce(and_, conditions))
        return self._add_features(complete_df, reports.columns, "features")

    def _add_features(
        self, df: DataFrame, keep_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        quoted_cols = (f"`{column.replace('`', '``')}`" for column in keep_cols)
        return df.withColumn(output_col, self._feature_array).selectExpr(
            *quoted_cols, output_col
        )

    @cached_property
    def _feature_array(self) -> Column:
        return self.scaler.apply(_filled_features())


def feature_columns(existing_cols: Sequence[str] = ()) -> list[Column]:
    """Unpack the ``features`` array into named columns, in ``FEATURES`` order.

    Features in ``existing_cols`` are selected directly to avoid building the array.
    """
    return [
        col(name) if name in existing_cols else expr(f"features[{i}] AS {name}")
        for i, name in enumerate(FEATURES)
    ]


def _fit_complete_fills(reports: DataFrame) -> Fills:
    fills = Fills.fit(reports)
    if all_null_cols := fills.readings_without_default():
        raise NotEnoughDataError(f"no value to fit on in {', '.join(all_null_cols)}")
    return fills


def _encode(fills: Fills, reports: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    features = (feature.alias(name) for name, feature in _filled_features().items())
    return fills.attach(reports).select(*keep_cols, *features)


def _feature_counts(fills: Fills) -> DataFrame:
    """Return the feature values of the data ``fills`` was fitted on, with counts as ``weight``.

    Per-column counts are sufficient because each feature depends on a single input column.
    """
    features = encode_readings({name: col(name) for name in READINGS}, col("month_no"))
    columns = (feature.alias(name) for name, feature in features.items())
    return checkpoint(fills.statistics.filled_counts()).select(*columns, "weight")


def _filled_features() -> dict[str, Column]:
    return encode_readings({name: filled(name) for name in READINGS}, col("month_no"))
