"""The preprocessing and network training pipeline shared by all training jobs."""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from rainmorrow.functions.metrics import mean_absolute_error, mean_squared_error
from rainmorrow.model.forecaster import CLASSIFIER, REGRESSOR, Predictor
from rainmorrow.model.preprocessor import Preprocessor
from rainmorrow.network.dense import RELU, SIGMOID, Network
from rainmorrow.network.inference import predict_outputs
from rainmorrow.network.learning import Schedule
from rainmorrow.network.shards import Shards
from rainmorrow.network.state_log import StateLog
from rainmorrow.network.training import train
from rainmorrow.operators.curves import best_threshold
from rainmorrow.operators.neighbours import EXACT, Search
from rainmorrow.operators.oversampling import ClassBalance, oversample
from rainmorrow.operators.splitting import TEST, TRAIN, VAL, with_stratified_split
from rainmorrow.schema import FEATURES, READINGS
from rainmorrow.session import run_concurrently
from rainmorrow.workspace import store_and_release_scratch

LAYER_WIDTHS = (len(FEATURES), 64, 32, 1)

# Columns required for training.
TARGETS = ("rained", "rainfall_tomorrow")
TRAINING_COLUMNS = ("obs_id", "obs_date", "station", "month_no", *READINGS, *TARGETS)


def initial_regressor(seed: int) -> Network:
    """Initialize the regressor with a ReLU output so predicted rainfall is never negative."""
    return Network.initial(LAYER_WIDTHS, RELU, seed)


def initial_classifier(seed: int) -> Network:
    return Network.initial(LAYER_WIDTHS, SIGMOID, seed)


def fit_features(df: DataFrame, stored: bool = True) -> tuple[DataFrame, Preprocessor]:
    """Fit the preprocessor on all rows outside the test split, then transform every row.

    See ``Preprocessor.fit_transform`` for ``stored``.
    """
    keep_cols = ("obs_id", "split", *TARGETS)
    return Preprocessor.fit_transform(
        df, keep_cols, fitting=col("split") != TEST, stored=stored
    )


@dataclass(frozen=True)
class TrainingSet:
    """Rows with ``obs_id``, ``split``, both targets and ``features``, and their preprocessor."""

    rows: DataFrame
    preprocessor: Preprocessor
    # Row count and total rainfall per split and class.
    totals: Sequence[Row]

    @classmethod
    def split_at_random(cls, df: DataFrame, seed: int) -> "TrainingSet":
        """Build a stratified 64/16/20 split from a materialized DataFrame of usable rows."""
        return cls.from_split_rows(with_stratified_split(df, "rained", "obs_id", seed))

    @classmethod
    def from_split_rows(cls, df: DataFrame) -> "TrainingSet":
        """Apply ``fit_features`` to rows that already have a ``split`` column."""
        features_df, preprocessor = fit_features(df)
        totals = features_df.groupBy("split", "rained").agg(
            count("*").alias("row_count"), F.sum("rainfall_tomorrow").alias("rainfall")
        )
        return cls(features_df, preprocessor, totals.collect())

    def split(self, name: str) -> DataFrame:
        return self.rows.filter(col("split") == name)

    def size(self, split: str) -> int:
        return sum(group.row_count for group in self.totals if group.split == split)

    @property
    def train_balance(self) -> ClassBalance:
        sizes = {
            group.rained: group.row_count
            for group in self.totals
            if group.split == TRAIN
        }
        return ClassBalance.of_sizes("rained", sizes.get(0, 0), sizes.get(1, 0))

    def shards(self, target: str, schedule: Schedule, split: str = TRAIN) -> Shards:
        """Pack a split into shards without resampling."""
        split_df = self.split(split)
        return Shards.pack(
            split_df, ["obs_id"], target, self.size(split), np.float32, schedule
        )

    def balanced_shards(self, schedule: Schedule, search: Search = EXACT) -> Shards:
        """Pack the train split into shards, balancing the classes by synthetic oversampling."""
        balance = self.train_balance
        keys = ["is_synthetic", "row_id"]
        row_count = 2 * balance.majority_rows
        return store_and_release_scratch(
            self.rows.sparkSession,
            lambda: oversample(
                self.split(TRAIN), "obs_id", balance, schedule.seed, search
            ),
            lambda df: Shards.pack(df, keys, "rained", row_count, np.float32, schedule),
        )

    def train_regressor(
        self, schedule: Schedule, checkpoint_dir: str | None = None
    ) -> Network:
        shards = self.shards("rainfall_tomorrow", schedule)
        return self._train(
            shards, initial_regressor(schedule.seed), schedule, checkpoint_dir
        )

    def train_classifier(
        self,
        schedule: Schedule,
        search: Search = EXACT,
        checkpoint_dir: str | None = None,
    ) -> Network:
        shards = self.balanced_shards(schedule, search)
        return self._train(
            shards, initial_classifier(schedule.seed), schedule, checkpoint_dir
        )

    def train_predictor(
        self,
        schedule: Schedule,
        search: Search = EXACT,
        checkpoint_dir: str | None = None,
    ) -> Predictor:
        """Train both networks concurrently.

        If ``checkpoint_dir`` is set, an interrupted run resumes from its last merge.
        """
        networks = run_concurrently(
            self.rows.sparkSession,
            lambda: self.train_regressor(schedule, checkpoint_dir),
            lambda: self.train_classifier(schedule, search, checkpoint_dir),
        )
        return Predictor(self.preprocessor, *networks)

    def tune_threshold(self, classifier: Network) -> tuple[float, float]:
        """Return the threshold that maximizes F1 on the validation split, and its F1 score."""
        return best_threshold(with_output(self.split(VAL), classifier, "rain_prob"))

    def rainfall_errors(self, regressor: Network, split: str) -> Row:
        """Return ``mse``, ``mae`` and ``baseline_mse`` (predicting the train mean) for a split."""
        return self.rainfall_errors_of_each([regressor], split)[0]

    def rainfall_errors_of_each(
        self, regressors: Sequence[Network], split: str
    ) -> list[Row]:
        """Compute ``rainfall_errors`` for several networks in one pass over the split."""
        train_total = sum(
            group.rainfall for group in self.totals if group.split == TRAIN
        )
        actual = col("rainfall_tomorrow")
        networks = {f"network_{i}": regressor for i, regressor in enumerate(regressors)}
        metrics = (
            struct(
                mean_squared_error(actual, col("predicted")[name]).alias("mse"),
                mean_absolute_error(actual, col("predicted")[name]).alias("mae"),
                mean_squared_error(actual, train_total / self.size(TRAIN)).alias(
                    "baseline_mse"
                ),
            ).alias(name)
            for name in networks
        )
        scored_df = self.split(split).withColumn(
            "predicted", predict_outputs(networks, "features")
        )
        return list(scored_df.agg(*metrics).collect()[0])

    def _train(
        self,
        shards: Shards,
        network: Network,
        schedule: Schedule,
        checkpoint_dir: str | None,
    ) -> Network:
        if checkpoint_dir is None:
            return train(shards, network, schedule)
        name = CLASSIFIER if network.is_classifier else REGRESSOR
        state_dir = f"{checkpoint_dir}/{name}-{self._fingerprint(schedule)}"
        return StateLog(self.rows.sparkSession, state_dir).train(
            shards, network, schedule
        )

    def _fingerprint(self, schedule: Schedule) -> str:
        """Hash the data statistics and settings to avoid resuming an incompatible checkpoint."""
        totals = sorted(self.totals)
        sums = [group.rainfall for group in totals]
        sums += [scale.feature_scale for scale in self.preprocessor.scaler.scales]
        # Round the sums, since their last digits depend on task completion order.
        stats = [group.row_count for group in totals], [
            f"{value:.8g}" for value in sums
        ]
        return f"{zlib.crc32(repr((stats, replace(schedule, epochs=1))).encode()):08x}"


def with_output(df: DataFrame, network: Network, output_col: str) -> DataFrame:
    """Add the network's prediction for ``features`` as ``output_col``."""
    return df.withColumn(
        output_col, predict_outputs({output_col: network}, "features")[output_col]
    )
