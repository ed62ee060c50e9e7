"""Distributed connected components for graphs too large for one machine."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.operators.skew import lookup_join
from tablescope.runtime.batches import to_numpy_columns
from tablescope.runtime.storage import materialize

EDGES_PER_TASK = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in the undirected `edges` (`a`, `b`) with its `component`, identified by a member node.

    Each task contracts its edges into local components. Local components that share a node form the next, smaller
    graph, until none overlap. Representatives are chosen by a new hash order in each iteration, so even a long path
    shrinks by a constant factor each time (Bögeholz et al. 2020). Edges partitioned by locality converge fastest.
    """
    levels = []
    for iteration in count():
        hashed_edges = edges.select(
            "a",
            "b",
            F.xxhash64("a", F.lit(iteration)),
            F.xxhash64("b", F.lit(iteration)),
        )
        local_labels = hashed_edges.mapInArrow(
            partial(_label_edge_chunks, chunk_size=2 * edges_per_task),
            "node bigint, piece bigint",
        )
        labels_by_node = materialize(
            local_labels.groupBy("node").agg(
                F.sort_array(F.collect_set("piece")).alias("pieces")
            ),
            "pieces",
        )
        levels.append(labels_by_node.selectExpr("node", "pieces[0] AS component"))
        contracted_edges = labels_by_node.selectExpr(
            "pieces[0] AS a", "explode(slice(pieces, 2, size(pieces))) AS b"
        )
        n_edges = contracted_edges.count()
        if n_edges == 0:
            break
        symmetric_edges = contracted_edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        ).distinct()
        edges = symmetric_edges.repartition(
            math.ceil(2 * n_edges / edges_per_task), "a"
        )

    components = levels.pop()
    for level in reversed(levels):
        joined_df = lookup_join(
            level, components.toDF("component", "merged"), "component"
        )
        components = materialize(
            joined_df.selectExpr("node", "coalesce(merged, component) AS component"),
            "components",
        )
    return components


def lowest_connected(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the minimum node ID in each node's component, computed locally within one task.

    Nodes are numbered from 0, and each column of `edges` holds the endpoints of one edge.
    """
    parent = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parent


def _label_edge_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Label local components one chunk of edges at a time, bounding memory regardless of partition size."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack(to_numpy_columns(batch)))
        n_buffered += batch.num_rows
        if n_buffered >= chunk_size:
            yield _label_local_components(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _label_local_components(np.hstack(buffer))


def _label_local_components(edges: np.ndarray) -> pa.RecordBatch:
    """Label each connected component in `edges` with its lowest-hash node."""
    _, first_indices, ranks = np.unique(
        edges[2:].ravel(), return_index=True, return_inverse=True
    )
    nodes = edges[:2].ravel()[first_indices]
    return pa.record_batch(
        {
            "node": nodes,
            "piece": nodes[lowest_connected(ranks.reshape(2, -1), len(nodes))],
        }
    )
