"""Parquet table readers and writers, with required columns validated on read."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rainmorrow.errors import MissingColumnError
from rainmorrow.schema import OBSERVATION_TYPES, REQUEST_TYPES, UPLOAD_TYPES
from rainmorrow.sources.outputs import write_output


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in ``folder``: a single file or a directory of part files."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def require_columns(
    columns: Iterable[str], required_cols: Iterable[str], source_name: str
) -> None:
    """Raise ``MissingColumnError`` listing any required columns that are missing."""
    available_cols = set(columns)
    missing_cols = [name for name in required_cols if name not in available_cols]
    if missing_cols:
        raise MissingColumnError(
            f"{source_name} has no column for {', '.join(missing_cols)}"
        )


def conform_to_schema(
    df: DataFrame, column_types: Mapping[str, str], source_name: str
) -> DataFrame:
    """Check that the declared columns exist, cast them to their types and replace NaN with null.

    Other columns pass through unchanged.
    """
    require_columns(df.columns, column_types, source_name)
    actual_types = dict(df.dtypes)
    cast_exprs = {}
    for name, dtype in column_types.items():
        if dtype == "double":
            cast_exprs[name] = expr(f"nanvl(double({name}), NULL)")
        elif dtype != actual_types[name]:
            cast_exprs[name] = col(name).cast(dtype)
    return df.withColumns(cast_exprs)


def read_table(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    return conform_to_schema(spark.read.parquet(path), column_types, path)


def read_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labelled history, with one row per report received."""
    return read_table(spark, table_path(folder, "observations"), OBSERVATION_TYPES)


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the scoring requests. Redelivered requests are not deduplicated."""
    return read_table(spark, table_path(folder, "score_requests"), REQUEST_TYPES)


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files uploaded for scoring, with one row per file."""
    return read_table(spark, table_path(folder, "uploads"), UPLOAD_TYPES)


def read_study_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the names of the stations used for training. May contain duplicates."""
    return read_table(
        spark, table_path(folder, "study_stations"), {"station": "string"}
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to ``path``, replacing any existing table, and return the stored table."""
    write_output(df, path, "parquet", partition_by)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from driver-side fitted values or summary statistics."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)
