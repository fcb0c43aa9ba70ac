"""Model persistence: five Parquet tables in one folder, each with ``model_version`` first."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rainmorrow import filesystem
from rainmorrow.errors import IncompleteModelError
from rainmorrow.model.fills import Fills
from rainmorrow.model.forecaster import CLASSIFIER, REGRESSOR, Forecaster, Predictor
from rainmorrow.model.preprocessor import Preprocessor
from rainmorrow.model.scaler import FeatureScale, Scaler
from rainmorrow.network.dense import Network
from rainmorrow.operators.labelling import station_lookup
from rainmorrow.operators.lookup import Lookup
from rainmorrow.schema import (
    COMPASS_DEGREES,
    FEATURES,
    NUMERIC_READINGS,
    READING_TYPES,
    TEXT_READINGS,
    to_ddl,
)
from rainmorrow.session import run_concurrently
from rainmorrow.sources.outputs import require_replaceable, write_output
from rainmorrow.sources.tables import read_table, create_small_df, table_path

# Default model versions for jobs.
PREVIOUS_VERSION = "v1"
CURRENT_VERSION = "v2"
NEXT_VERSION = "v3"

TABLE_TYPES = {
    "station_fills": {"station": "string", "month_no": "int", **READING_TYPES},
    "fallback_fills": {"month_no": "int", **READING_TYPES},
    "model_scaler": {
        "feature_no": "int",
        "feature": "string",
        "feature_mean": "double",
        "feature_scale": "double",
    },
    "model_layers": {
        "network": "string",
        "layer_no": "int",
        "activation": "string",
        "weights": "array<array<double>>",
        "bias": "array<double>",
    },
    "model_config": {"threshold": "double"},
    # These two tables hold training metadata and are not read during scoring.
    "model_stations": {"station": "string"},
    "model_columns": {
        "numeric_readings": "array<string>",
        "text_readings": "array<string>",
        "compass_degrees": "map<string,double>",
    },
}


@dataclass(frozen=True)
class ModelStore:
    """A folder of versioned models. Loading an incomplete one fails, naming the missing part."""

    spark: SparkSession
    folder: str

    @classmethod
    def for_saving(cls, spark: SparkSession, folder: str) -> "ModelStore":
        """Open the store for writing, validating that a save would overwrite only model tables."""
        store = cls(spark, folder)
        if filesystem.is_file(spark, folder):
            raise FileExistsError(f"{folder} is a file, not a folder of models")
        for table in filter(store._has, TABLE_TYPES):
            require_replaceable(spark, table_path(folder, table), single_file=True)
            store._read_all(table)
        return store

    def next_version(self, after: str) -> str:
        """Return a version name numbered higher than ``after`` and every saved version."""
        names = [after, *(self.versions() if self._has("model_config") else ())]
        numbers = re.findall(r"\d+", " ".join(names))
        return f"v{max(map(int, numbers), default=0) + 1}"

    def versions(self) -> list[str]:
        """List the saved versions in natural sort order: ``v9`` comes before ``v10``."""
        names = [row.model_version for row in self._read_all("model_config").collect()]
        return sorted(
            names, key=lambda name: re.sub(r"\d+", lambda m: m[0].zfill(20), name)
        )

    def latest_version(self) -> str:
        versions = self.versions()
        if not versions:
            raise IncompleteModelError(f"{self.folder} has no row in model_config")
        return versions[-1]

    def forecaster(self, version: str = CURRENT_VERSION) -> Forecaster:
        components = run_concurrently(
            self.spark, lambda: self.predictor(version), lambda: self.threshold(version)
        )
        return Forecaster(*components)

    def predictor(self, version: str = CURRENT_VERSION) -> Predictor:
        preprocessor, networks = run_concurrently(
            self.spark,
            lambda: self.preprocessor(version),
            lambda: self.networks(version),
        )
        return Predictor(preprocessor, **networks)

    def preprocessor(self, version: str = CURRENT_VERSION) -> Preprocessor:
        components = run_concurrently(
            self.spark, lambda: self.fills(version), lambda: self.scaler(version)
        )
        return Preprocessor(*components)

    def fills(self, version: str = CURRENT_VERSION) -> Fills:
        tables = run_concurrently(
            self.spark,
            lambda: self._read("station_fills", version),
            lambda: self._read("fallback_fills", version),
        )
        fills = Fills.from_tables(*tables)
        self._require(bool(fills.fallback), version, "rows in fallback_fills")
        return fills

    def known_stations(self, version: str = CURRENT_VERSION) -> Lookup:
        """Return a lookup of the stations for which the model has fill values."""
        stations = station_lookup(self._read("station_fills", version))
        if stations.is_empty():
            self._require(
                version in self.versions(), version, "its row in model_config"
            )
        return stations

    def scaler(self, version: str = CURRENT_VERSION) -> Scaler:
        rows = sorted(self._read("model_scaler", version).collect())
        scaler = Scaler(tuple(FeatureScale(*row[1:]) for row in rows))
        is_complete = sorted(scaler.feature_names) == sorted(FEATURES)
        self._require(is_complete, version, "one row per feature in model_scaler")
        return scaler

    def networks(self, version: str = CURRENT_VERSION) -> dict[str, Network]:
        rows = self._read("model_layers", version).collect()
        networks = {}
        for name in (REGRESSOR, CLASSIFIER):
            networks[name] = Network.from_records(
                row for row in rows if row.network == name
            )
            self._require(
                _is_valid_network(networks[name]),
                version,
                f"a whole {name} in model_layers",
            )
        return networks

    def threshold(self, version: str = CURRENT_VERSION) -> float:
        rows = self._read("model_config", version).collect()
        self._require(len(rows) == 1, version, "its row in model_config")
        return rows[0].threshold

    def save(
        self, version: str, model: Forecaster, stations_df: DataFrame | None = None
    ) -> None:
        """Save a model, overwriting any version of the same name and preserving the others.

        The threshold acts as a commit marker: it is deleted first and written last, so a partial
        save cannot be loaded as a forecaster.
        """
        if self._has("model_config") and version in self.versions():
            self._write_records("model_config", version, [])
        column_metadata = {
            "numeric_readings": NUMERIC_READINGS,
            "text_readings": TEXT_READINGS,
            "compass_degrees": COMPASS_DEGREES,
        }
        writes = [
            lambda: self.save_preprocessor(version, model.predictor.preprocessor),
            lambda: self.save_networks(version, model.predictor.networks),
            lambda: self._write_records("model_columns", version, [column_metadata]),
        ]
        if stations_df is not None:
            station_names_df = stations_df.select("station").distinct()
            writes.append(
                lambda: self._write("model_stations", version, station_names_df)
            )
        run_concurrently(self.spark, *writes)
        self.save_threshold(version, model.threshold)

    def save_preprocessor(self, version: str, preprocessor: Preprocessor) -> None:
        fills = preprocessor.fills
        fallback = [
            {"month_no": month_no, **row} for month_no, row in fills.fallback.items()
        ]
        run_concurrently(
            self.spark,
            lambda: self._write("station_fills", version, fills.station_months.table),
            lambda: self._write_records("fallback_fills", version, fallback),
            lambda: self._write_records(
                "model_scaler", version, preprocessor.scaler.records()
            ),
        )

    def save_networks(self, version: str, networks: Mapping[str, Network]) -> None:
        layers = [
            {"network": name, **layer}
            for name, network in networks.items()
            for layer in network.records()
        ]
        self._write_records("model_layers", version, layers)

    def save_threshold(self, version: str, threshold: float) -> None:
        self._write_records("model_config", version, [{"threshold": threshold}])

    def _has(self, table: str) -> bool:
        return (
            filesystem.first_data_file(self.spark, table_path(self.folder, table))
            is not None
        )

    def _read_all(self, table: str) -> DataFrame:
        path = table_path(self.folder, table)
        if not filesystem.exists(self.spark, path):
            raise IncompleteModelError(f"{self.folder} has no table {table}")
        return read_table(
            self.spark, path, {"model_version": "string", **TABLE_TYPES[table]}
        )

    def _read(self, table: str, version: str) -> DataFrame:
        df = self._read_all(table).filter(col("model_version") == version)
        return df.selectExpr(*TABLE_TYPES[table])

    def _require(self, condition: bool, version: str, component: str) -> None:
        if not condition:
            raise IncompleteModelError(
                f"model {version} in {self.folder} lacks {component}"
            )

    def _write_records(
        self, table: str, version: str, records: Iterable[Mapping]
    ) -> None:
        self._write(
            table,
            version,
            create_small_df(self.spark, records, to_ddl(TABLE_TYPES[table])),
        )

    def _write(self, table: str, version: str, df: DataFrame) -> None:
        versioned_df = df.select(
            lit(version).alias("model_version"), *TABLE_TYPES[table]
        )
        if self._has(table):
            other_versions_df = self._read_all(table).filter(
                col("model_version") != version
            )
            versioned_df = other_versions_df.unionByName(
                versioned_df, allowMissingColumns=True
            )
        write_output(
            versioned_df, table_path(self.folder, table), "parquet", single_file=True
        )


def _is_valid_network(network: Network) -> bool:
    """Check that layer shapes map the features to one output and all parameters are finite."""
    width = len(FEATURES)
    for weights, bias, _ in network.layers:
        if weights.shape != (width, len(bias)):
            return False
        width = len(bias)
    return width == 1 and bool(np.isfinite(network.parameters()).all())
