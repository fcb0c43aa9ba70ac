"""Test that blocks stay close to their target size regardless of ID skew."""

import pyarrow as pa
import pytest

from rainmorrow.llm.blocks import Blocks


@pytest.mark.parametrize("hot_id", ["id", "7", "NULL"])
def test_duplicate_rows_do_not_skew_block_sizes(spark, monkeypatch, hot_id):
    monkeypatch.setattr("rainmorrow.llm.blocks.BLOCK_BYTES", 20_000)
    docs_df = spark.range(0, 3_000, 1, 4).selectExpr(
        f"if(id % 3 = 0, {hot_id}, id) AS doc_id", "repeat('x', 92) AS text"
    )
    counts_df = Blocks.of(docs_df).apply(
        lambda block: pa.table({"n": [len(block)]}), "n bigint"
    )
    sizes = [row.n for row in counts_df.collect()]
    assert sum(sizes) == 3_000 and len(sizes) == 15 and max(sizes) < 300
