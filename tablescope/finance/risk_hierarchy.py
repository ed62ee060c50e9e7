"""Hierarchical risk parity (López de Prado 2016): cluster correlated members, then allocate risk top-down.

The method does not invert a covariance matrix, so it is stable for large or highly correlated baskets.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablescope.finance.panel import EPSILON, Returns
from tablescope.finance.solvers import solve_equal_weights
from tablescope.finance.weights import solve_baskets


def compute_hierarchical_weights(
    members_df: DataFrame, analysis_returns: Returns
) -> DataFrame:
    """Compute each member's `weight` and its one-based `position` in the basket's dendrogram leaf order.

    Falls back to equal weights and null positions if any member has zero variance or there are fewer than two dates.
    """
    return solve_baskets(
        members_df,
        analysis_returns,
        _compute_basket_weights,
        "symbol string, position int, weight double",
    )


def _compute_basket_weights(symbols: pa.ChunkedArray, returns: np.ndarray) -> pa.Table:
    positions = pa.nulls(len(returns), pa.int32())
    weights = solve_equal_weights(returns)
    if returns.shape[1] >= 2 and returns.std(axis=1).min() >= EPSILON:
        centered_returns = returns - returns.mean(axis=1, keepdims=True)
        order = _single_linkage_order(
            centered_returns / np.linalg.norm(centered_returns, axis=1, keepdims=True)
        )
        positions, weights[order] = np.argsort(order).astype(np.int32) + 1, _shares(
            centered_returns[order]
        )
    return pa.table({"symbol": symbols, "position": positions, "weight": weights})


def _single_linkage_order(unit_rows: np.ndarray) -> list[int]:
    """Return the leaf order of single-linkage clustering on correlation, using Prim's minimum spanning tree.

    When two clusters merge, the one containing the lowest member index comes first.
    """
    max_corr = np.full(len(unit_rows), -np.inf)
    parents = np.zeros(len(unit_rows), int)
    node = 0
    edges = []
    unvisited = np.ones(len(unit_rows), bool)
    for _ in range(len(unit_rows) - 1):
        unvisited[node], correlations = False, unit_rows @ unit_rows[node]
        parents[correlations > max_corr], max_corr = node, np.maximum(
            max_corr, correlations
        )
        node = np.where(unvisited, max_corr, -np.inf).argmax()
        edges.append((-max_corr[node], node, parents[node]))
    cluster_ids = np.arange(len(unit_rows))
    clusters = {member: [member] for member in range(len(unit_rows))}
    for _, *endpoints in sorted(edges):
        left, right = sorted(cluster_ids[endpoints])
        cluster_ids[clusters[right]] = left
        clusters[left] += clusters.pop(right)
    return clusters[0]


def _shares(centered_returns: np.ndarray) -> np.ndarray:
    """Allocate weights by recursive bisection, giving more weight to the lower-variance half."""
    if len(centered_returns) == 1:
        return np.ones(1)
    halves = np.split(centered_returns, [len(centered_returns) // 2])
    variances = []
    for half in halves:
        inverse_variances = 1 / np.square(half).sum(axis=1)
        variances.append(
            np.square(inverse_variances / inverse_variances.sum() @ half).sum()
        )
    left_weight = variances[1] / sum(variances) if any(variances) else 0.5
    return np.append(
        left_weight * _shares(halves[0]), (1 - left_weight) * _shares(halves[1])
    )
