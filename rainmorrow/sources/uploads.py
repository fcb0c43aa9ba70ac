"""Parse uploaded CSV files, each with its own header, into one typed table and validate them.

Parsing never fails on file content: unparseable values become null and their record is flagged.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    regexp_replace,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from rainmorrow.functions import csv_text
from rainmorrow.functions.values import json_literal
from rainmorrow.schema import READING_TYPES, READINGS
from rainmorrow.session import task_count
from rainmorrow.sources.csv_files import COLUMN_OF_HEADER, with_typed_cells

RECORD_TYPES = {
    "obs_date": "date",
    "station": "string",
    "month_no": "int",
    **READING_TYPES,
}
ACCEPTED = "ok"

# Large files are distributed across partitions in chunks of this many consecutive records.
_RECORDS_PER_CHUNK = 256


def read_upload_folder(
    spark: SparkSession, folder: str, pattern: str = "*.csv"
) -> DataFrame:
    """Recursively read files matching ``pattern`` into the schema of the uploads table.

    ``file_id`` is a hash of the path, so it stays stable when other files are added or removed.
    """
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    file_contents = files.selectExpr(
        "_metadata.file_path AS file_name",
        "modificationTime AS received_at",
        "make_valid_utf8(string(content)) AS csv_text",
    )
    # Spark's scan skips zero-byte files, but they still appear in its file listing.
    empty_files = _list_file_names(files).join(
        file_contents.select("file_name"), "file_name", "left_anti"
    )
    all_files = file_contents.unionByName(empty_files, allowMissingColumns=True)
    return all_files.select(xxhash64("file_name").alias("file_id"), "*")


def _list_file_names(files: DataFrame) -> DataFrame:
    """Return the ``file_name`` of every input file, without collecting the names into Python."""
    spark = files.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    file_listing = DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    )
    return file_listing.select(
        regexp_replace("value", r"\A(\w+):///", "$1:/").alias("file_name")
    )


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse files into one row per record; a file with no records gets one with null ``record_no``.

    Each row has the ``RECORD_TYPES`` columns, their raw ``texts`` and a ``malformed`` flag. It also
    has the record's original ``cells``, the positions of the known columns in ``places`` (1-based,
    null if absent), and the name and position of each unmapped header field in ``extras``.

    Materialize the result before filtering on parsed values, or Catalyst inlines the parsing
    expression into the filter once per column.
    """
    records = _split_files(uploads).withColumn(
        "cells", csv_text.split_cells(col("record"))
    )
    cell_exprs = [f"try_element_at(cells, places.{name})" for name in RECORD_TYPES]
    month_no = expr("nvl2(places.month_no, month_no, month(obs_date))")
    return (
        with_typed_cells(records, cell_exprs, RECORD_TYPES)
        .withColumns({"malformed": _is_malformed(), "month_no": month_no})
        .drop("record", "field_count", "unreadable")
    )


def extra_cells() -> Column:
    """Return a parsed record's cells under unknown or duplicate headers as JSON, or null if none."""
    pair_expr = "struct(extra.name, try_element_at(cells, extra.place) AS value)"
    pairs_expr = f"transform(extras, extra -> {pair_expr})"
    return expr(f"if(size(extras) > 0, to_json({pairs_expr}), NULL)")


def judge_uploads(parsed_records: DataFrame) -> DataFrame:
    """Validate ``parse_uploads`` output, returning each file's ``status`` and supporting counts."""
    missing_readings_sql = ", ".join(
        f"nvl2(places.{name}, NULL, '{name}')" for name in READINGS
    )
    header_checks = [
        expr(f"concat_ws(',', {missing_readings_sql}) AS absent_readings"),
        expr("size(extras) AS extra_columns"),
        expr("coalesce(places.obs_date, places.month_no) IS NOT NULL AS has_month"),
    ]
    file_stats = parsed_records.groupBy("file_id", *header_checks).agg(
        count("record_no").alias("record_count"),
        count_if("malformed").alias("malformed_count"),
    )
    status = (
        when(col("record_count") == 0, "empty")
        .when(col("absent_readings") != "", "absent_reading")
        .when(~col("has_month"), "no_month")
        .when(col("malformed_count") > 0, "malformed")
        .otherwise(ACCEPTED)
    )
    return file_stats.withColumn("status", status).select(
        "file_id",
        "status",
        "record_count",
        "malformed_count",
        "absent_readings",
        "extra_columns",
    )


def _split_files(uploads: DataFrame) -> DataFrame:
    """Map each file's header to known columns once, then explode its data records into rows."""
    known_headers = {
        header: name
        for header, name in COLUMN_OF_HEADER.items()
        if name in RECORD_TYPES
    }
    header_map = json_literal(json.dumps(known_headers), "map<string, string>")
    header = coalesce(csv_text.split_cells(get("records", 0)), array())
    position_exprs = (
        f"int(nullif(array_position(bound, '{name}'), 0)) AS {name}"
        for name in RECORD_TYPES
    )
    fields_expr = "transform(header, (name, n) -> struct(name, n + 1 AS place))"
    is_mapped = "array_position(bound, bound[field.place - 1]) <=> field.place"
    files = (
        uploads.withColumn("records", csv_text.split_records(col("csv_text")))
        .withColumn("header", header)
        .withColumn(
            "bound", transform("header", lambda h: try_element_at(header_map, h))
        )
        .selectExpr(
            "file_id",
            "file_name",
            "records",
            "size(header) AS field_count",
            f"struct({', '.join(position_exprs)}) AS places",
            f"filter({fields_expr}, field -> NOT {is_mapped}) AS extras",
        )
    )
    data_records_expr = "slice(records, 2, size(records))"
    return (
        files.selectExpr(
            "*", f"posexplode_outer({data_records_expr}) AS (record_no, record)"
        )
        .drop("records")
        .withColumn("record_no", col("record_no") + 1)
        .repartition(
            task_count(uploads.sparkSession),
            "file_id",
            expr(f"record_no DIV {_RECORDS_PER_CHUNK}"),
        )
    )


def _is_malformed() -> Column:
    # The date is not needed when a Month column is present, so an invalid date is tolerated.
    allowed_errors = (
        "int(places.month_no IS NOT NULL AND array_contains(unreadable, 'obs_date'))"
    )
    has_errors = expr(
        f"size(unreadable) > {allowed_errors} OR array_size(cells) > field_count"
    )
    return has_errors | csv_text.has_unclosed_quote(col("record"))
