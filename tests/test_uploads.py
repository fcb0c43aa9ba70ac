"""Test upload parsing, validation and scoring record by record against Python's csv module."""

import csv
import datetime
import io
import json
import random
import re

import pytest
from rainmorrow.sources.uploads import read_upload_folder
from rainmorrow.streaming.forecasting import stream_score_uploads


def split_text(text: str | None) -> tuple[list[list[str]], bool]:
    """Return the parsed CSV records and whether the last one has an unterminated quote."""

    def parse_records(body: str) -> list[list[str]]:
        # The csv module treats a lone carriage return as a record terminator, but here it is data.
        lines = io.StringIO(re.sub("\r(?!\n)", "\1", body), newline="")
        return [
            [cell.replace("\1", "\r") for cell in row]
            for row in csv.reader(lines)
            if row
        ]

    body = (text or "").removeprefix("\ufeff")
    return parse_records(body), parse_records(body + "\nend")[-1] != ["end"]


def read_cell(cell: str, data_type: str):
    if data_type == "string":
        return cell
    try:
        if data_type == "date":
            return datetime.date.fromisoformat(cell) if len(cell) == 10 else None
        convert = {"int": int, "double": float}[data_type]
        return None if re.search("[^-+.eE0-9 ]", cell) else convert(cell)
    except ValueError:
        return None


@pytest.fixture(scope="module", params=["awkward_data", "medium_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_reads_upload_folder_in_uploads_table_format(spark, tmp_path):
    contents = {
        "a b%é.csv": "x,ü\r\n1,2".encode(),
        "empty.csv": b"",
        "sub/latin.csv": b"caf\xe9",
    }
    (tmp_path / "sub").mkdir()
    for name, content in {**contents, "notes.txt": b"skipped"}.items():
        (tmp_path / name).write_bytes(content)
    uploads = read_upload_folder(spark, str(tmp_path)).orderBy("file_name").collect()
    assert [row.csv_text for row in uploads] == ["x,ü\r\n1,2", None, "caf�"]
    all_file_ids = {
        row.file_id for row in read_upload_folder(spark, str(tmp_path), "*").collect()
    }
    assert len(all_file_ids) == 4 and all_file_ids > {row.file_id for row in uploads}
