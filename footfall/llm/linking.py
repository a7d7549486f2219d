"""Cluster similar rows into connected components without enumerating all pairs in large groups."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count

from footfall.llm.tasks import map_stream
from footfall.operators.graphs import connected_components
from footfall.operators.skew import skew_join
from footfall.workspace import Scratch

EDGES_SCHEMA = "node long, other long"

_EDGES_PER_TASK = 500_000


def compute_spanning_edges(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Reduce the edges to one from each non-root node to the minimum node of its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    is_non_root = nodes != nodes[parent]
    return [nodes[is_non_root], nodes[parent[is_non_root]]]


def components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge, with the minimum node of its component as ``root``.

    Bounded partitions of the edges are first reduced to star graphs, which shortens every path and
    saves most iterations of the distributed connected components algorithm.
    """

    def reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        if batches := list(batches):
            yield compute_spanning_edges(
                *[column.to_numpy() for column in pa.concat_batches(batches).columns]
            )

    with Scratch(edges.sparkSession) as scratch:
        edges, metrics = scratch.keep_measured(
            edges.select("node", "other"), count=count("*")
        )
        partitioned_edges = edges.repartition(metrics["count"] // _EDGES_PER_TASK + 1)
        return connected_components(
            map_stream(partitioned_edges, reduce_to_stars, EDGES_SCHEMA)
        )


def with_component_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the component root of ``node_col`` as ``output_col``; an isolated node is its own root."""
    joined = skew_join(
        df, roots.select("node", "root").toDF(node_col, "_root"), [node_col], "left"
    )
    return joined.withColumn(output_col, coalesce("_root", node_col)).drop("_root")
