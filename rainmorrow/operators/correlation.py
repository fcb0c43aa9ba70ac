"""Single-pass pairwise correlations for a few dozen variables."""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainmorrow.arrays import to_matrix
from rainmorrow.sources.tables import create_small_df

_SCHEMA = "variable_a string, variable_b string, row_count bigint, correlation double"


def correlations(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations between the elements of a single array column.

    The variables must be centred on 0. Each task accumulates a Gram matrix for its partition.
    Correlations are null for a variable that is always 0.
    """
    width = len(names) + 1

    def compute_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((width, width))
        for batch in filter(len, batches):
            matrix = np.column_stack([to_matrix(batch[0]), np.ones(len(batch))])
            partial_gram += matrix.T @ matrix
        yield pa.record_batch(
            {"cell": np.arange(partial_gram.size), "total": partial_gram.ravel()}
        )

    cells = (
        df.toDF("vector")
        .mapInArrow(compute_gram, "cell bigint, total double")
        .groupBy("cell")
    )
    gram = np.zeros((width, width))
    for cell, total in cells.agg(F.sum("total")).collect():
        gram.flat[cell] = total

    records = []
    for a, b in combinations(sorted(range(len(names)), key=names.__getitem__), 2):
        denominator = np.sqrt(gram[a, a] * gram[b, b])
        records.append(
            {
                "variable_a": names[a],
                "variable_b": names[b],
                "row_count": int(gram[-1, -1]),
                "correlation": (
                    np.clip(gram[a, b] / denominator, -1, 1) if denominator else None
                ),
            }
        )
    return create_small_df(df.sparkSession, records, _SCHEMA)
