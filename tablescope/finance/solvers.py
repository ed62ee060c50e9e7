"""Numerical solvers for portfolio optimization, run on executors one basket at a time.

Each solver takes the basket's returns as a matrix with one row per member and one column per day. No solver
allocates a larger matrix, so baskets with far more members than days remain cheap to solve.
"""

import numpy as np

from tablescope.finance.panel import DAYS_PER_YEAR, EPSILON

_NEWTON_STEPS = 500
# Tolerance for the risk imbalance that rounding error can leave in an almost perfectly hedged basket.
_ROUNDING_IMBALANCE = 1e-4
# Penalty weight for the target mean. The error is about its inverse square, relative to the range of member means.
_FIRMNESS = 1e4


def solve_equal_weights(returns: np.ndarray) -> np.ndarray:
    """Return equal weights for all members."""
    return np.full(len(returns), 1 / len(returns))


def first_component(returns: np.ndarray) -> tuple[np.ndarray, None]:
    """Return weights proportional to the positive loadings of the first principal component.

    The component's sign is chosen so that its largest-magnitude loading is positive.
    """
    cov_factor = _covariance_factor(returns)
    if not cov_factor.any():
        return solve_equal_weights(returns), None
    component = np.linalg.svd(cov_factor, full_matrices=False).U[:, 0]
    raw_weights = np.maximum(
        component * np.sign(component[np.abs(component).argmax()]), 0
    )
    return raw_weights / raw_weights.sum(), None


def lowest_variance(returns: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the long-only minimum-variance weights and their annualized volatility."""
    cov_factor = _covariance_factor(returns)
    weights = _shortest_mix(cov_factor)
    return weights, np.linalg.norm(weights @ cov_factor) * np.sqrt(DAYS_PER_YEAR)


def solve_min_variance_for_targets(
    returns: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the long-only minimum-variance weights whose mean return meets each feasible target.

    A target is feasible if at least one member's mean reaches it. A penalty column enforces the target, and a slack
    row allows the mean to exceed it. Any remaining shortfall is removed by blending in the highest-mean member.
    """
    means = returns.mean(axis=1)
    cov_factor = np.linalg.qr(_covariance_factor(returns).T, mode="r").T
    max_mean_mask = np.arange(len(means)) == means.argmax()
    min_var_weights = _shortest_mix(cov_factor)
    frontier = np.zeros((len(targets), len(means)))
    for weights, surplus in zip(frontier, means - targets[:, None], strict=True):
        if min_var_weights @ surplus >= 0:
            weights[:] = min_var_weights
        elif surplus.max() <= 0:
            weights[surplus == surplus.max()] = _shortest_mix(
                cov_factor[surplus == surplus.max()]
            )
        else:
            scale = max(
                np.linalg.norm(
                    _blend_to_target(min_var_weights, max_mean_mask, surplus)
                    @ cov_factor
                ),
                EPSILON,
            )
            rows = np.column_stack(
                [
                    cov_factor / scale,
                    np.ones(len(means)),
                    _FIRMNESS * surplus / np.ptp(surplus),
                ]
            )
            *_, budget_target, slack_row = np.eye(rows.shape[1])
            raw_weights = _solve_nnls(np.vstack([rows, -slack_row]), budget_target)[:-1]
            weights[:] = _blend_to_target(
                raw_weights / raw_weights.sum(), max_mean_mask, surplus
            )
    return frontier


def highest_sharpe(excess: np.ndarray) -> tuple[np.ndarray, float | None]:
    """Return the long-only maximum-Sharpe weights and their Sharpe ratio.

    If any member has a positive mean, regressing a constant on the excess returns gives the optimal weights
    (Britten-Jones 1999). Otherwise the ratio is quasi-convex and a single-member portfolio is optimal.
    """
    member_ratios = _sharpe_ratios(excess)
    raw_weights = _solve_nnls(excess, np.ones(excess.shape[1]))
    candidates = [
        np.arange(len(excess)) == member_ratios.argmax(),
        *([raw_weights / raw_weights.sum()] if raw_weights.any() else []),
    ]
    candidates = np.array(candidates, dtype=float)
    ratios = _sharpe_ratios(candidates @ excess)
    if ratios.max() == -np.inf:
        return solve_equal_weights(excess), None
    return candidates[ratios.argmax()], ratios.max()


def equal_risk(returns: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the risk parity weights and each member's relative contribution to portfolio variance.

    Minimizes a convex objective with damped Newton steps (Spinu 2013). If a long-only portfolio with zero
    variance exists, the objective has no minimum and the solver falls back to equal weights.
    """
    cov_factor = _covariance_factor(returns)
    stddevs = np.linalg.norm(cov_factor, axis=1)
    if stddevs.min() < EPSILON:
        return solve_equal_weights(returns), None
    unit_rows = cov_factor / stddevs[:, None]
    if _has_zero_convex_combination(unit_rows):
        return solve_equal_weights(returns), None
    raw_weights = np.full(
        len(unit_rows), np.sqrt(len(unit_rows)) / np.linalg.norm(unit_rows.sum(axis=0))
    )
    for _ in range(_NEWTON_STEPS):
        scaled_rows = unit_rows * raw_weights[:, None]
        imbalance = scaled_rows @ scaled_rows.sum(axis=0) - 1
        if np.abs(imbalance).max() < 1e-9:
            break
        step = _solve_shifted_gram(scaled_rows, imbalance)
        raw_weights *= 1 - step / (1 + np.abs(step).max())
    else:
        if np.abs(imbalance).max() > _ROUNDING_IMBALANCE:
            raise RuntimeError(
                f"The shares of risk were still unequal after {_NEWTON_STEPS} steps"
            )
    weights = raw_weights / stddevs / (raw_weights / stddevs).sum()
    risk_contributions = weights * (cov_factor @ (weights @ cov_factor))
    return weights, risk_contributions / risk_contributions.sum()


def _covariance_factor(returns: np.ndarray) -> np.ndarray:
    """Return a matrix `A` such that `A @ A.T` is the sample covariance matrix."""
    return (returns - returns.mean(axis=1, keepdims=True)) / np.sqrt(
        returns.shape[1] - 1
    )


def _has_zero_convex_combination(unit_rows: np.ndarray) -> bool:
    """Check whether a convex combination of the unit rows has near-zero norm.

    Skips the search when the rows are clearly linearly independent.
    """
    if (
        len(unit_rows) <= unit_rows.shape[1]
        and np.linalg.eigvalsh(unit_rows @ unit_rows.T)[0]
        > 2 * len(unit_rows) * EPSILON
    ):
        return False
    return np.linalg.norm(_shortest_mix(unit_rows) @ unit_rows) < np.sqrt(EPSILON)


def _blend_to_target(
    weights: np.ndarray, max_mean_mask: np.ndarray, surplus: np.ndarray
) -> np.ndarray:
    """Shift just enough weight to the highest-mean member to make the portfolio's surplus non-negative."""
    shortfall = max(-(weights @ surplus), 0)
    return weights + (max_mean_mask - weights) * shortfall / (shortfall + surplus.max())


def _sharpe_ratios(excess: np.ndarray) -> np.ndarray:
    stddevs = excess.std(axis=1, ddof=1)
    ratios = excess.mean(axis=1) / np.maximum(stddevs, EPSILON) * np.sqrt(DAYS_PER_YEAR)
    return np.where(stddevs >= EPSILON, ratios, -np.inf)


def _solve_shifted_gram(rows: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve `(I + rows @ rows.T) x = target` in the smaller of the matrix's two dimensions."""
    n_rows, n_columns = rows.shape
    if n_rows <= n_columns:
        return np.linalg.solve(np.eye(n_rows) + rows @ rows.T, target)
    return target - rows @ np.linalg.solve(
        np.eye(n_columns) + rows.T @ rows, target @ rows
    )


def _shortest_mix(rows: np.ndarray) -> np.ndarray:
    """Return the weights of the minimum-norm convex combination of the rows.

    An extra column of ones encodes the constraint that the weights sum to 1.
    """
    scaled_rows = rows / max(np.median(np.linalg.norm(rows, axis=1)), 1e-6)
    raw_weights = _solve_nnls(
        np.column_stack([scaled_rows, np.ones(len(rows))]),
        np.append(np.zeros(rows.shape[1]), 1),
    )
    return raw_weights / raw_weights.sum()


def _solve_nnls(rows: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Fit `target` as a combination of the rows by non-negative least squares (Lawson and Hanson 1974)."""
    norms = np.linalg.norm(rows, axis=1)
    norms[norms == 0] = 1
    unit_rows = rows / norms[:, None]
    coefs, best_loss = np.zeros(len(rows)), np.inf
    # The loss strictly decreases until only rounding error remains, so no support set is revisited.
    while True:
        residual = target - coefs @ unit_rows
        neg_gradient = np.where(coefs > 0, 0, unit_rows @ residual)
        loss = residual @ residual
        if (
            neg_gradient.max() <= EPSILON * np.linalg.norm(target)
            or not loss < best_loss
        ):
            return coefs / norms
        best_loss = loss
        support = np.append(np.flatnonzero(coefs), neg_gradient.argmax())
        while (candidate := np.linalg.lstsq(unit_rows[support].T, target)[0]).min(
            initial=1
        ) <= 0:
            step_limits = np.where(
                candidate <= 0,
                coefs[support] / np.maximum(coefs[support] - candidate, 1e-300),
                np.inf,
            )
            coefs[support] += step_limits.min() * (candidate - coefs[support])
            coefs[support[step_limits.argmin()]] = 0
            support = np.delete(support, step_limits.argmin())
        coefs[support] = candidate
