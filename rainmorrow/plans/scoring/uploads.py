"""Jobs that parse, validate and score uploaded CSV files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from rainmorrow.model.forecaster import Forecaster
from rainmorrow.model.store import ModelStore
from rainmorrow.operators.lookup import Lookup
from rainmorrow.plans.inputs import CURRENT, SavedModel
from rainmorrow.schema import FORECAST_HEADERS, FORECASTS
from rainmorrow.session import run_concurrently
from rainmorrow.sources.csv_files import HEADER_OF_COLUMN, write_csv
from rainmorrow.sources.tables import read_uploads, table_path, write_table
from rainmorrow.sources.uploads import (
    ACCEPTED,
    RECORD_TYPES,
    extra_cells,
    judge_uploads,
    parse_uploads,
)
from rainmorrow.workspace import checkpoint, output_folder


@dataclass(frozen=True)
class ScoredUploads:
    """Per-file validation results, forecasts for the accepted files, and the rejected files."""

    verdicts: DataFrame
    forecasts: DataFrame
    rejected_files: DataFrame

    @classmethod
    def of(cls, uploads_df: DataFrame, model: Forecaster) -> "ScoredUploads":
        """Validate and score the uploads, parsing each file only once.

        A single malformed record causes its whole file to be rejected.
        """
        parsed_df = checkpoint(parse_uploads(uploads_df))
        validation_df = checkpoint(judge_uploads(parsed_df))
        rejections = Lookup.measure(
            validation_df.filter(col("status") != ACCEPTED), ["file_id"]
        )
        forecasts_df = model.forecast(rejections.join(parsed_df, "left_anti"))
        return cls(validation_df, forecasts_df, rejections.join(uploads_df, "inner"))


def score_uploads(uploads_df: DataFrame, output: str, model: Forecaster) -> DataFrame:
    """Write scored records to ``forecasts`` as CSV and rejected files to the ``quarantine`` table.

    ``uploads_df`` is the uploads table or the result of ``read_upload_folder``. Records are written
    with their raw values and with units in the headers. Values from any other columns are kept in
    ``extra_columns``.
    """
    scored = ScoredUploads.of(uploads_df, model)
    raw_cols = {
        name: expr(f"texts[{index}]") for index, name in enumerate(RECORD_TYPES)
    }
    csv_df = scored.forecasts.withColumns(
        {**raw_cols, "extra_columns": extra_cells()}
    ).selectExpr(
        "file_id", "file_name", "record_no", *RECORD_TYPES, "extra_columns", *FORECASTS
    )
    renamed_df = csv_df.withColumnsRenamed({**HEADER_OF_COLUMN, **FORECAST_HEADERS})
    run_concurrently(
        uploads_df.sparkSession,
        lambda: write_csv(renamed_df, f"{output}/forecasts"),
        lambda: write_table(scored.rejected_files, table_path(output, "quarantine")),
    )
    return scored.forecasts.select("file_id", "record_no", *FORECASTS)


def score_uploaded_files(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    saved: SavedModel = CURRENT,
) -> DataFrame:
    """Score the uploads table with the saved model and quarantine invalid files."""
    uploads_df, model = saved.load_with(
        spark, data, read_uploads, ModelStore.forecaster
    )
    return score_uploads(
        uploads_df, output_folder(spark, output, "scored_uploads"), model
    )


def parse_uploaded_csv(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write valid records to a typed table and quarantine malformed ones with their raw values."""
    records_df = checkpoint(
        parse_uploads(read_uploads(spark, data)).filter("record_no IS NOT NULL")
    )
    typed_cols = ["file_id", "record_no", *RECORD_TYPES]
    valid_df = records_df.filter("NOT malformed").selectExpr(*typed_cols)
    invalid_df = records_df.filter("malformed").select(
        "file_id", "file_name", "record_no", "cells"
    )
    output_dir = output_folder(spark, output, "parsed_uploads")
    run_concurrently(
        spark,
        lambda: write_table(valid_df, table_path(output_dir, "records")),
        lambda: write_table(invalid_df, table_path(output_dir, "quarantine")),
    )
    return records_df.selectExpr(*typed_cols, "malformed")


def validate_uploads(spark: SparkSession, data: str) -> DataFrame:
    """Return the validation status of each uploaded file and the reason for any rejection."""
    return judge_uploads(parse_uploads(read_uploads(spark, data)))
