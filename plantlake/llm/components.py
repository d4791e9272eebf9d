"""Distributed connected components for graphs too large for one machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlake.llm.batches import map_partitions
from plantlake.operators.joins import join_dimension
from plantlake.sources.scratch import materialize

EDGES_PER_TASK = 2_000_000

_EDGE_SCHEMA = pa.schema([("node", pa.int64()), ("neighbour", pa.int64())])


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, computed in memory."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_to_stars(
    batches: Iterator[pa.RecordBatch], edges_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into star graphs with the same connectivity, in chunks of bounded size."""

    def contract_chunk(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.hstack(
            [[batch[0].to_numpy(), batch[1].to_numpy()] for batch in edge_batches]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[find_component_roots(len(nodes), *node_indices.reshape(2, -1))]
        return pa.record_batch(
            [nodes[nodes != roots], roots[nodes != roots]], _EDGE_SCHEMA
        )

    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= edges_per_chunk:
            yield contract_chunk(pending)
            pending = []
    if pending:
        yield contract_chunk(pending)


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` is a materialized edge list with two numeric columns. Root nodes get no output row.
    Each task first contracts its own edges into stars. In each iteration, a node then takes its smallest
    neighbour as its parent, redirects its parent edge to the grandparent, and reassigns its other edges
    to the parent (Liu and Tarjan, "Simple concurrent labeling algorithms", 2019). The edge count never
    increases, there are O(log^2 n) iterations in the worst case, and each iteration is materialized.
    """
    coalesced_edges = edges.coalesce(math.ceil((edges.count() + 1) / edges_per_task))
    edges = materialize(
        map_partitions(
            coalesced_edges,
            lambda batches: _contract_to_stars(batches, edges_per_task),
            _EDGE_SCHEMA,
        )
    )
    while True:
        parents = materialize(
            edges.groupBy("node").agg(F.min("neighbour").alias("parent"))
        )
        grandparents = parents.toDF("neighbour", "grandparent")
        with_ancestors = join_dimension(
            join_dimension(edges, parents, ["node"]),
            grandparents,
            ["neighbour"],
            "left",
        )
        if not with_ancestors.filter(
            "neighbour != parent OR grandparent IS NOT NULL"
        ).count():
            return parents.toDF("node", "root")
        endpoints = "IF(neighbour = parent, node, parent), nvl(grandparent, neighbour)"
        oriented_edges = with_ancestors.selectExpr(
            f"greatest({endpoints}) AS node", f"least({endpoints}) AS neighbour"
        )
        edges = materialize(oriented_edges.filter("node != neighbour").distinct())
