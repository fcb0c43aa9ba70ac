"""Connected components using the alternating large-star/small-star method (Kiveris et al., 2014)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from rainmorrow.llm.hot_keys import with_salted_aggregates
from rainmorrow.workspace import checkpoint

LINKS_PER_TASK = 500_000


def component_roots(edges: DataFrame) -> DataFrame:
    """Map every non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two node ID columns. The result is itself an edge list with the same components.
    Each task first contracts a bounded partition of the edges. The rest is resolved iteratively:
    the iteration count is logarithmic in the component size, and the edge count never grows.
    """
    edges = checkpoint(_orient_edges(edges))
    partitioned = edges.repartition(math.ceil(edges.count() / LINKS_PER_TASK) or 1)
    edges = checkpoint(
        partitioned.mapInArrow(_contract_local_components, "node bigint, root bigint")
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_orient_edges(_small_stars(_large_stars(edges))))
    return edges


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Connect each node to the smallest node reachable through this partition's edges."""
    edges = np.hstack(
        [np.empty((2, 0), np.int64), *(np.stack(batch.columns) for batch in batches)]
    )
    nodes, node_indices = np.unique(edges, return_inverse=True)
    roots, (src, dst) = np.arange(len(nodes)), node_indices.reshape(edges.shape)
    while (src != dst).any():
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        src, dst = roots[src], roots[dst]
    yield pa.record_batch({"node": nodes, "root": nodes[roots]}).filter(
        nodes != nodes[roots]
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    columns = edges.columns
    oriented = edges.select(
        greatest(*columns).alias("node"), least(*columns).alias("root")
    )
    return oriented.filter("node != root").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("centre")
    node_stats = by_node.agg(
        F.min("neighbour").alias("least"), count("*").alias("degree")
    )
    return node_stats.filter("least < centre AND degree > 1").count() == 0


def _large_stars(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min = with_salted_aggregates(
        _symmetrize_edges(edges), "centre", "neighbour", least=(F.min, "neighbour")
    )
    larger_neighbours = with_min.filter("neighbour > centre")
    return larger_neighbours.selectExpr(
        "neighbour AS node", "least(least, centre) AS root"
    )


def _small_stars(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min = with_salted_aggregates(edges, "node", "root", least=(F.min, "root"))
    return with_min.selectExpr("if(root = least, node, root) AS node", "least")
