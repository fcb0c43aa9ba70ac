"""Jobs that sort the observation history and import or export it as CSV."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rainmorrow.operators.labelling import with_month
from rainmorrow.operators.ordered import sort_with_row_numbers
from rainmorrow.schema import READINGS
from rainmorrow.sources.csv_files import (
    HISTORY_TYPES,
    CsvCells,
    read_history_csv,
    write_history_csv,
)
from rainmorrow.sources.tables import read_observations, write_table
from rainmorrow.workspace import output_folder

HISTORY_ORDER = ("station", "obs_date", "obs_id")


def sort_history(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write all reports globally sorted by station, date and ID, with sequential row numbers."""
    sorted_df = sort_with_row_numbers(
        read_observations(spark, data), HISTORY_ORDER, "row_no"
    )
    stored_df = write_table(sorted_df, output_folder(spark, output, "sorted_history"))
    return stored_df.select("obs_id", "station", "obs_date", "row_no")


def export_history_csv(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Export the history as CSV with units in the headers, then read it back and return it."""
    output_dir = output_folder(spark, output, "history_csv")
    write_history_csv(read_observations(spark, data), output_dir)
    return read_history_csv(spark, output_dir)


def import_history(
    spark: SparkSession, sources: Sequence[tuple[str, str]], output: str
) -> DataFrame:
    """Import CSV histories into a single training input table and return the stored table.

    Each source is a ``(path, date_format)`` pair: a file or directory with any name, and a Spark
    date pattern such as ``MM/dd/yyyy``. An unparseable date fails the import. Every file needs an
    ``obs_id`` column to distinguish reports across sources. ``source_no`` is the zero-based index
    of the source.
    """
    source_dfs = (
        CsvCells.read(spark, path, date_format=date_format)
        .with_typed(HISTORY_TYPES)
        .withColumn("source_no", lit(source_no))
        for source_no, (path, date_format) in enumerate(sources)
    )
    history_df = with_month(reduce(DataFrame.unionByName, source_dfs)).select(
        "obs_id",
        "source_no",
        "obs_date",
        "month_no",
        "station",
        *READINGS,
        "rain_tomorrow"
    )
    return write_table(history_df, output)
