"""Distributed connected components for graphs too large to fit in a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    size,
)

from orderstrata.llm.workers import map_batches
from orderstrata.sources.folders import materialize

EDGES_AT_ONCE = 500_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` must have two non-null long columns. Each iteration contracts the edges within a
    task into stars, links roots that share a node, and repoints every edge to its root's own root
    (pointer jumping). The iteration count is logarithmic in the length of the longest path. Edges
    are grouped by their larger endpoint, so a star of any size stays distributed across all tasks,
    and a node gets at most one root per chunk of edges.
    """
    edges = input_edges.toDF("node", "root")
    while True:
        stars = map_batches(edges, _contract_partition, "node long, root long")
        node_roots = materialize(
            stars.groupBy("node").agg(collect_set("root").alias("roots"))
        )
        node_roots = node_roots.withColumn("root", array_min("roots"))
        next_roots = node_roots.select(
            col("node").alias("root"), col("root").alias("onward")
        )
        is_forest = node_roots.where(size("roots") > 1).count() == 0
        if is_forest and node_roots.join(next_roots, "root", "left_semi").count() == 0:
            return node_roots.select("node", "root")
        nodes_to_relink = array_append(array_remove("roots", col("root")), col("node"))
        edges = node_roots.join(next_roots, "root", "left").select(
            explode(nodes_to_relink).alias("node"),
            coalesce("onward", "root").alias("root"),
        )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition in chunks of about ``EDGES_AT_ONCE`` edges."""
    edge_buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        edge_buffer = np.hstack(
            [edge_buffer, [batch["node"].to_numpy(), batch["root"].to_numpy()]]
        )
        if edge_buffer.shape[1] >= EDGES_AT_ONCE:
            yield _contract_edges(edge_buffer)
            edge_buffer = edge_buffer[:, :0]
    yield _contract_edges(edge_buffer)


def _contract_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node in its component of ``edges``."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while (unmerged := endpoints[0] != endpoints[1]).any():
        endpoints = endpoints[:, unmerged]
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )
