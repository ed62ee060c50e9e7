"""Per-basket efficient frontiers: the minimum-variance portfolio for each target return."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablescope.finance.panel import DAYS_PER_YEAR, Returns
from tablescope.finance.solvers import solve_min_variance_for_targets
from tablescope.finance.weights import solve_baskets
from tablescope.runtime.batches import to_vectors

_FRONTIER_SCHEMA = "point int, target_return double, weights array<double>, expected_return double, volatility double"


def compute_efficient_frontier(
    members: DataFrame, analysis: Returns, n_points: int = 11
) -> DataFrame:
    """Compute each basket's efficient frontier at `n_points` evenly spaced target returns.

    Targets range from the lowest to the highest annualised mean return of the members. Each point has the long-only
    `weights`, in ascending symbol order, that minimize `volatility` subject to `expected_return` >= target. Returns
    no rows if there are fewer than two dates, since volatility is undefined.
    """
    if n_points < 2:
        raise ValueError(f"A frontier needs at least 2 points, not {n_points}")

    def solve(_: pa.ChunkedArray, returns: np.ndarray) -> pa.Table:
        means = returns.mean(axis=1)
        targets = np.linspace(means.min(), means.max(), n_points)
        weights = solve_min_variance_for_targets(returns, targets)
        return pa.table(
            {
                "point": np.arange(n_points, dtype=np.int32),
                "target_return": targets * DAYS_PER_YEAR,
                "weights": to_vectors(weights),
                "expected_return": weights @ means * DAYS_PER_YEAR,
                "volatility": (weights @ returns).std(axis=1, ddof=1)
                * np.sqrt(DAYS_PER_YEAR),
            }
        )

    return solve_baskets(
        members if len(analysis.dates) >= 2 else members.limit(0),
        analysis,
        solve,
        _FRONTIER_SCHEMA,
    )
