"""Statistical inference for backtests: factor regressions and bootstrap confidence intervals.

All portfolios share the same dates, so inputs that depend only on the dates are precomputed, and each task processes
a batch of portfolios with a few matrix products. No shuffle is required.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.finance.panel import DAYS_PER_YEAR, EPSILON, Returns
from tablescope.functions.numeric import all_finite, finite
from tablescope.runtime.batches import to_matrix, to_vectors
from tablescope.runtime.sizing import collect_bounded

FACTORS = ("mkt_rf", "smb", "hml")
TERMS = ("const", *FACTORS)

_ESTIMATES = ("coef", "t_value", "p_value", "r_squared")
_PORTFOLIOS_PER_BATCH = 256


def estimate_factor_loadings(
    portfolios: Returns, factors: DataFrame, lags: int = 5
) -> DataFrame:
    """Regress each portfolio's excess return on an intercept and `FACTORS`, returning one row per `term`.

    `factors` holds the factors and `rf` in percent per `factor_date`; only dates with all four values are used.
    Uses Newey-West (1987) standard errors and two-sided normal p-values. All estimates are null if there are too
    few dates or the factors are collinear.
    """
    day_indices, factor_values = _get_complete_factor_days(portfolios, factors)
    design = np.column_stack([np.ones(len(day_indices)), factor_values[:, :-1]])
    is_solvable = len(day_indices) > len(TERMS) and np.linalg.matrix_rank(
        design
    ) == len(TERMS)

    @F.arrow_udf("array<double>")
    def fit_batch(returns: pa.Array) -> pa.Array:
        return to_vectors(
            _regress(
                to_matrix(returns)[:, day_indices] - factor_values[:, -1], design, lags
            )
        )

    fit = fit_batch("returns") if is_solvable else F.lit(None).cast("array<double>")
    terms = portfolios.table.select(*portfolios.keys, fit.alias("fit")).select(
        "*", F.posexplode(F.lit(list(TERMS))).alias("term_no", "term")
    )
    estimates = (
        finite(F.col("fit")[F.col("term_no") + i * len(TERMS)]).alias(name)
        for i, name in enumerate(_ESTIMATES)
    )
    return terms.select(
        *portfolios.keys, "term", F.lit(len(day_indices)).alias("n_days"), *estimates
    )


def bootstrap_sharpe_intervals(
    portfolios: Returns, rates: np.ndarray, n_resamples: int = 2000, seed: int = 42
) -> DataFrame:
    """Bootstrap each portfolio's Sharpe ratio and return its mean and its 2.5th and 97.5th percentiles.

    All portfolios use the same resampled days, so each result depends only on the seed and the portfolio's own
    returns, and comparisons between strategies are paired. Zero-variance resamples are skipped.
    """
    n_days = len(portfolios.dates)

    @F.arrow_udf("array<double>")
    def resample(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = (
            np.random.default_rng(seed)
            .multinomial(n_days, np.full(n_days, 1 / n_days), n_resamples)
            .T
            / n_days
        )
        for returns in batches:
            excess_returns = to_matrix(returns) - rates
            chunks = np.array_split(
                excess_returns, math.ceil(len(excess_returns) / _PORTFOLIOS_PER_BATCH)
            )
            yield to_vectors(
                np.vstack([_summarize_resamples(chunk, weights) for chunk in chunks])
            )

    summary = resample("returns") if n_days >= 2 else F.lit(None).cast("array<double>")
    stats = (
        finite(F.col("summary")[i]).alias(name)
        for i, name in enumerate(["mean_sharpe", "ci_lower", "ci_upper"])
    )
    summaries = portfolios.table.withColumn("summary", summary)
    return summaries.select(*portfolios.keys, F.lit(n_days).alias("n_days"), *stats)


def _get_complete_factor_days(
    portfolios: Returns, factors: DataFrame
) -> tuple[list[int], np.ndarray]:
    """Return the indices of dates that have all factors and a risk-free rate, and those values as fractions."""
    dates = portfolios.dates
    factor_cols = [*FACTORS, "rf"]
    values_by_date = {}
    if dates:
        valid = factors.filter(
            F.col("factor_date").between(dates[0], dates[-1]) & all_finite(factor_cols)
        )
        rows = collect_bounded(
            valid.select("factor_date", *factor_cols),
            (dates[-1] - dates[0]).days + 1,
            "factor days",
        )
        values_by_date = {row[0]: row[1:] for row in rows}
    indices = [i for i, day in enumerate(dates) if day in values_by_date]
    return (
        indices,
        np.array([values_by_date[dates[i]] for i in indices]).reshape(
            len(indices), len(factor_cols)
        )
        / 100,
    )


def _regress(targets: np.ndarray, design: np.ndarray, lags: int) -> np.ndarray:
    """Fit OLS to each row of `targets`. Return `_ESTIMATES` as blocks of one column per term, with NaN if undefined."""
    design_pinv = np.linalg.pinv(design)
    coefficients = targets @ design_pinv.T
    residuals = targets - coefficients @ design.T
    variances = residuals**2 @ (design_pinv**2).T
    for lag in range(1, lags + 1):
        lag_products = (residuals[:, lag:] * residuals[:, :-lag]) @ (
            design_pinv[:, lag:] * design_pinv[:, :-lag]
        ).T
        variances += 2 * (1 - lag / (lags + 1)) * lag_products
    std_errors = np.sqrt(np.maximum(variances, 0))
    t_values = coefficients / np.where(std_errors < EPSILON, np.nan, std_errors)
    p_values = np.vectorize(math.erfc)(np.abs(t_values) / math.sqrt(2))
    total_variance = np.where(np.ptp(targets, axis=1) > 0, targets.var(axis=1), np.nan)
    r_squared = 1 - (residuals**2).mean(axis=1) / total_variance
    return np.hstack(
        [
            coefficients,
            t_values,
            p_values,
            np.broadcast_to(r_squared[:, None], coefficients.shape),
        ]
    )


def _summarize_resamples(excess_returns: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the mean bootstrap Sharpe ratio and its 95% confidence bounds for each portfolio.

    `weights` holds each day's relative frequency in each resample, so moments can be computed as matrix products.
    """
    n_days = excess_returns.shape[1]
    median = np.median(excess_returns, axis=1, keepdims=True)
    first_moments = (excess_returns - median) @ weights
    second_moments = (excess_returns - median) ** 2 @ weights
    variances = (second_moments - first_moments**2) * n_days / (n_days - 1)
    has_variance = variances > np.maximum(EPSILON * second_moments, EPSILON**2)
    sharpe_ratios = (median + first_moments) / np.sqrt(
        np.where(has_variance, variances, 1) / DAYS_PER_YEAR
    )
    summaries = np.full((len(excess_returns), 3), np.nan)
    for summary, row, valid_mask in zip(
        summaries, sharpe_ratios, has_variance, strict=True
    ):
        if valid_mask.any():
            valid_ratios = np.sort(row[valid_mask])
            positions = np.array([0.025, 0.975]) * (len(valid_ratios) - 1)
            summary[:] = valid_ratios.mean(), *np.interp(
                positions, np.arange(len(valid_ratios)), valid_ratios
            )
    return summaries
