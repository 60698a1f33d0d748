"""Cluster near-duplicates into connected components without materialising the full edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from orderline.llm.workers import ship_package
from orderline.operators.components import connected_components

_STAR_SCHEMA = "node long, root long"
_MAX_BUFFERED_EDGES = 1 << 20


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Contract a 2 x N edge array to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(edges.shape)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges to star graphs, using a bounded edge buffer."""
    empty_edges = np.empty((2, 0), np.int64)
    buffer, n_buffered = [empty_edges], 0
    for batch in batches:
        nodes, neighbours = batch.columns
        src_nodes = nodes.to_numpy().repeat(neighbours.value_lengths().to_numpy())
        buffer.append(np.stack([src_nodes, neighbours.flatten().to_numpy()]))
        n_buffered += len(src_nodes)
        if n_buffered >= _MAX_BUFFERED_EDGES:
            stars = contract_to_stars(np.hstack(buffer))
            if stars.shape[1] > _MAX_BUFFERED_EDGES // 2:
                yield pa.record_batch(list(stars), ["node", "root"])
                stars = empty_edges
            buffer, n_buffered = [stars], stars.shape[1]
    yield pa.record_batch(list(contract_to_stars(np.hstack(buffer))), ["node", "root"])


def find_connected_components(adjacency_df: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``component``, the smallest node ID reachable from it.

    Each input row has a node and an array of some of its neighbours, all longs. Root nodes are not
    returned. A cluster of n near-duplicates can have O(n^2) edges, so each partition is contracted
    before anything is shuffled or stored, and again after repartitioning by root.
    """
    ship_package(adjacency_df.sparkSession)
    stars_df = adjacency_df.mapInArrow(_contract_partition, _STAR_SCHEMA).hint(
        "rebalance", "root"
    )
    merged_df = stars_df.select("node", array("root")).mapInArrow(
        _contract_partition, _STAR_SCHEMA
    )
    return connected_components(merged_df, "node", "root")
