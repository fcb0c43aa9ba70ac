"""Streaming jobs that update targets, fill values and the classifier as labelled reports arrive."""

import math
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    flatten,
    inline,
    isnull,
    lit,
    min_by,
    size,
    struct,
    unix_date,
)

from rainmorrow.model.forecaster import Predictor
from rainmorrow.model.store import ModelStore
from rainmorrow.network.inference import predict_outputs
from rainmorrow.network.learning import FULL_SCHEDULE, Schedule
from rainmorrow.network.shards import Shards
from rainmorrow.network.state_log import StateLog
from rainmorrow.network.training import TrainingState, train_epochs
from rainmorrow.operators import labelling
from rainmorrow.operators.lookup import Lookup
from rainmorrow.operators.tiers import (
    GROUP_KEYS,
    VALUE_KEYS,
    count_values,
    exceeds_collect_limit,
    compute_statistics_from_counts,
    compute_statistics_from_rows,
)
from rainmorrow.plans.inputs import CURRENT, SavedModel, study_stations
from rainmorrow.schema import NUMERIC_READINGS, READING_TYPES, TEXT_READINGS, to_ddl
from rainmorrow.session import run_concurrently, task_count
from rainmorrow.sources.commits import CommitLog, KeyedTable, CompactingTable
from rainmorrow.streaming.base import StreamJob
from rainmorrow.streaming.footprint import (
    build_day_pruning_filter,
    build_month_pruning_filter,
)
from rainmorrow.streaming.replay import observation_feed, rainfall_feed, replay
from rainmorrow.workspace import checkpoint, output_folder

LEARNING_DELIVERIES = 5
# Target number of reports for one task to sort in memory.
REPORTS_PER_TASK = 250_000


class TargetLabeller(StreamJob):
    """Labels each report with the next report's rainfall in the ``labels`` table.

    A report may arrive arbitrarily late. It gets its own label and updates the previous report's.
    Each station's last report has no label yet and is stored in ``waiting``; its first is stored in
    ``earliest``. A batch reads only those, plus the consecutive report pairs that span its dates.
    """

    def __init__(self, observations: DataFrame, folder: str):
        reports = observations.select("obs_id", "station", "obs_date", "rainfall")
        super().__init__(reports.dropna(subset="station"), folder)
        report_schema = "obs_id bigint, station string, obs_date date, rainfall double"
        label_schema = f"{report_schema}, next_obs_id bigint, next_date date, rainfall_tomorrow double"
        self._labels = KeyedTable(
            self.spark,
            f"{folder}/labels",
            label_schema,
            ["obs_id"],
            ["next_date", "station"],
        )
        self._waiting = KeyedTable(
            self.spark, f"{folder}/waiting", report_schema, ["station"]
        )
        self._earliest = KeyedTable(
            self.spark, f"{folder}/earliest", report_schema, ["station"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        neighbours = checkpoint(self._possible_neighbours(batch, batch_id))
        affected_reports = checkpoint(labelling.link_new_reports(neighbours, batch))
        new_reports = batch.withColumn("is_new", lit(True))
        earliest_reports = (
            new_reports.unionByName(neighbours, allowMissingColumns=True)
            .groupBy("station")
            .agg(
                min_by(struct("*"), struct(_day_no("obs_date"), "obs_id")).alias(
                    "report"
                )
            )
            .select("report.*")
        )
        run_concurrently(
            self.spark,
            lambda: self._labels.commit(
                batch_id, affected_reports.filter("next_obs_id IS NOT NULL")
            ),
            lambda: self._waiting.commit(
                batch_id, affected_reports.filter("next_obs_id IS NULL")
            ),
            lambda: self._earliest.commit(batch_id, earliest_reports.filter("is_new")),
        )

    def _possible_neighbours(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return each station's first and last reports, and stored pairs that span a batch date.

        A stale pair only adds two more valid reports, so stale versions are not filtered out.
        """
        days_by_station = batch.groupBy("station").agg(
            collect_set(_day_no("obs_date")).alias("days")
        )
        days_lookup, pruning_filter = run_concurrently(
            self.spark,
            lambda: Lookup.store(days_by_station, ["station"]),
            lambda: build_day_pruning_filter(batch, _link_overlaps),
        )
        start = _day_no("obs_date")
        end = _day_no("next_date")
        pairs = days_lookup.join(
            self._labels.every_version(before=batch_id).filter(pruning_filter), "inner"
        )
        neighbours = pairs.filter(
            exists("days", lambda day: day.between(start, end))
        ).selectExpr(
            "station",
            "stack(2, obs_id, obs_date, rainfall, next_obs_id, next_date, rainfall_tomorrow)"
            " AS (obs_id, obs_date, rainfall)",
        )
        for table in (self._waiting, self._earliest):
            neighbours = neighbours.unionByName(
                table.read(before=batch_id, only=days_lookup)
            )
        return neighbours.distinct()

    def result(self) -> DataFrame:
        return self._labels.read().drop("rainfall", "next_date")


def _day_no(date_col: str) -> Column:
    return coalesce(unix_date(date_col), lit(labelling.UNDATED))


def _link_overlaps(first: Column, last: Column) -> Column:
    return isnull("next_date") | (col("next_date") >= first) & (col("obs_date") <= last)


class _ValueCounts(CompactingTable):
    """Stores each batch's ``count_values`` output. Compaction sums the counts per value."""

    def _condense(self, df: DataFrame) -> DataFrame:
        agg_exprs = F.sum("weight").alias("weight"), F.max("added_in").alias("added_in")
        return df.groupBy(*GROUP_KEYS, *VALUE_KEYS).agg(*agg_exprs)


class _ReadingLists(CompactingTable):
    """Stores each batch's readings as one list per station-month. Compaction concatenates them."""

    def _condense(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*GROUP_KEYS).agg(
            F.sum("row_count").alias("row_count"),
            flatten(collect_list("readings")).alias("readings"),
            F.max("added_in").alias("added_in"),
        )


class FillRefresher(StreamJob):
    """Maintains exact medians and modes per station and month in the ``fills`` table.

    A station-month's reports are stored in ``readings`` while the group is within the collect
    limit. After that, value frequencies are stored in ``counts``, so the cost of a large group
    scales with its number of distinct values. A batch recomputes only the groups it adds rows to.
    """

    def __init__(self, observations: DataFrame, folder: str):
        super().__init__(
            labelling.with_month(observations).dropna(subset=GROUP_KEYS), folder
        )
        key_schema = "station string, month_no int"
        sort_cols = ["month_no", "station"]
        count_schema = (
            f"{key_schema}, place int, number double, text string, weight bigint"
        )
        list_schema = f"{key_schema}, row_count bigint, readings array<struct<{to_ddl(READING_TYPES)}>>"
        fill_schema = f"{key_schema}, row_count bigint, {to_ddl(READING_TYPES)}"
        self._counts = _ValueCounts(
            self.spark, f"{folder}/counts", count_schema, sort_cols
        )
        self._lists = _ReadingLists(
            self.spark, f"{folder}/readings", list_schema, sort_cols
        )
        self._fills = KeyedTable(self.spark, f"{folder}/fills", fill_schema, GROUP_KEYS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        reading_cols = (NUMERIC_READINGS, TEXT_READINGS)
        pruning_filter = build_month_pruning_filter(batch)
        changed_groups = checkpoint(
            self._changed_groups(batch, batch_id, pruning_filter)
        )
        small_groups = changed_groups.filter("NOT crowded")
        large_groups = changed_groups.filter("crowded")
        small_group_keys, large_group_keys, small_group_row_count = run_concurrently(
            self.spark,
            lambda: Lookup.measure(small_groups.select(*GROUP_KEYS), GROUP_KEYS),
            lambda: Lookup.measure(large_groups.select(*GROUP_KEYS), GROUP_KEYS),
            lambda: small_groups.agg(F.sum("row_count")).collect()[0][0] or 0,
        )
        num_partitions = math.ceil(small_group_row_count / REPORTS_PER_TASK)

        def repartition_by_group(df: DataFrame) -> DataFrame:
            if num_partitions > task_count(self.spark):
                return df.repartition(num_partitions, *GROUP_KEYS)
            return df.repartition(*GROUP_KEYS)

        def read_groups(table: CompactingTable, groups: Lookup) -> DataFrame:
            return groups.join(
                table.read(batch_id + 1).filter(pruning_filter), "left_semi"
            )

        reading_lists = (
            repartition_by_group(large_group_keys.join(batch, "left_anti"))
            .groupBy(*GROUP_KEYS)
            .agg(collect_list(struct(*READING_TYPES)).alias("readings"))
            .withColumn("row_count", size("readings").cast("bigint"))
        )
        value_counts = count_values(
            large_group_keys.join(batch, "left_semi"), *reading_cols
        )
        run_concurrently(
            self.spark,
            lambda: self._lists.commit(batch_id, reading_lists),
            lambda: self._counts.commit(batch_id, value_counts),
        )
        fills = compute_statistics_from_rows(
            _explode_reading_lists(
                repartition_by_group(read_groups(self._lists, small_group_keys))
            ),
            *reading_cols,
        )
        if not large_group_keys.is_empty():
            total_counts = (
                count_values(
                    _explode_reading_lists(read_groups(self._lists, large_group_keys)),
                    *reading_cols,
                )
                .unionByName(
                    read_groups(self._counts, large_group_keys).drop("added_in")
                )
                .groupBy(*GROUP_KEYS, *VALUE_KEYS)
                .agg(F.sum("weight").alias("weight"))
            )
            large_group_fills = compute_statistics_from_counts(
                checkpoint(total_counts), GROUP_KEYS, *reading_cols
            )
            fills = fills.unionByName(large_group_fills)
        self._fills.commit(batch_id, fills)

    def _changed_groups(
        self, batch: DataFrame, batch_id: int, pruning_filter: Column
    ) -> DataFrame:
        """Return the batch's station-months; ``row_count`` is exact only when not ``crowded``."""
        new_rows = batch.selectExpr(
            *GROUP_KEYS, "1L AS row_count", "true AS is_new", "false AS counted"
        )
        stored_lists = self._lists.read(batch_id).filter(pruning_filter)
        stored_counts = self._counts.read(batch_id).filter(pruning_filter)
        return (
            new_rows.union(
                stored_lists.selectExpr(*GROUP_KEYS, "row_count", "false", "false")
            )
            .union(stored_counts.selectExpr(*GROUP_KEYS, "0L", "false", "true"))
            .groupBy(*GROUP_KEYS)
            .agg(
                F.sum("row_count").alias("row_count"),
                F.max("is_new").alias("is_new"),
                (F.max("counted") | exceeds_collect_limit(F.sum("row_count"))).alias(
                    "crowded"
                ),
            )
            .filter("is_new")
        )

    def result(self) -> DataFrame:
        return self._fills.read()


def _explode_reading_lists(reading_lists: DataFrame) -> DataFrame:
    return reading_lists.select(*GROUP_KEYS, inline("readings"))


class OnlineClassifier(StreamJob):
    """Evaluates the classifier on each batch of labelled reports, then trains on it for one epoch.

    The ``predictions`` table holds probabilities from both the saved and the current network, and
    ``states`` holds the weights and optimizer state after each batch. Fills and scaler are frozen.
    """

    def __init__(
        self,
        observations: DataFrame,
        folder: str,
        saved: Predictor,
        stations: Lookup,
        schedule: Schedule = FULL_SCHEDULE,
    ):
        labelled = observations.withColumn("rained", labelling.rained()).dropna(
            subset="rained"
        )
        super().__init__(labelled, folder)
        schema = "obs_id bigint, batch_no int, rained int, saved_prob double, online_prob double"
        self._predictions = CommitLog(self.spark, f"{folder}/predictions", schema)
        self.states = StateLog(self.spark, f"{folder}/states")
        self._saved = saved
        self._stations = stations
        self._schedule = schedule

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch_no = batch_id + 1
        initial_state = TrainingState.starting_from(self._saved.classifier)
        state = self.states.load(batch_id) if batch_id else initial_state
        known_station_reports = self._stations.join(batch, "left_semi")
        encoded = self._saved.preprocessor.transform_complete(known_station_reports)
        training_data = checkpoint(encoded.select("obs_id", "rained", "features"))
        probabilities = predict_outputs(
            {"saved_prob": initial_state.network, "online_prob": state.network},
            "features",
        )
        predictions = training_data.withColumns(
            {"both": probabilities, "batch_no": lit(batch_no)}
        ).select("*", "both.*")
        run_concurrently(
            self.spark,
            lambda: self._predictions.write(batch_id, predictions),
            lambda: self.states.save(self._learn(training_data, state)),
        )

    def _learn(self, training_data: DataFrame, state: TrainingState) -> TrainingState:
        epoch = state.epoch + 1
        row_count = training_data.count()
        if row_count == 0:
            return replace(state, epoch=epoch)
        shards = Shards.pack(
            training_data, ["obs_id"], "rained", row_count, np.float32, self._schedule
        )
        return next(train_epochs(shards, state, replace(self._schedule, epochs=epoch)))

    def result(self) -> DataFrame:
        return self._predictions.read().drop("commit_no")


def stream_next_rainfall_target(spark: SparkSession, data: str) -> DataFrame:
    """Replay observations through ``TargetLabeller`` and return the labelled reports."""
    feed = rainfall_feed(spark, data)
    return replay(
        TargetLabeller(feed.stream, output_folder(spark, None, "label_stream")), feed
    )


def stream_refresh_fills(spark: SparkSession, data: str) -> DataFrame:
    """Replay observations through ``FillRefresher`` and return fill values per station-month."""
    feed = observation_feed(spark, data)
    return replay(
        FillRefresher(feed.stream, output_folder(spark, None, "fill_stream")), feed
    )


def stream_update_classifier(
    spark: SparkSession, data: str, saved: SavedModel = CURRENT
) -> DataFrame:
    """Replay observations through ``OnlineClassifier`` and return test-then-train probabilities."""
    feed, model, stations = run_concurrently(
        spark,
        lambda: observation_feed(spark, data, LEARNING_DELIVERIES),
        lambda: saved.load(spark, data, ModelStore.predictor),
        lambda: study_stations(spark, data),
    )
    folder = output_folder(spark, None, "online_classifier")
    return replay(OnlineClassifier(feed.stream, folder, model, stations), feed)
