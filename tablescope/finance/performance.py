"""Portfolio return and risk analytics: growth curves, performance metrics and stress scenarios."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.finance.panel import DAYS_PER_YEAR, EPSILON, Returns
from tablescope.finance.weights import compound_return
from tablescope.functions.names import collection_literal
from tablescope.functions.numeric import divide_above
from tablescope.operators.row_order import RowOrder
from tablescope.operators.series import cumulative
from tablescope.operators.skew import lookup_join
from tablescope.runtime.batches import to_matrix
from tablescope.runtime.sizing import task_count

METRICS = (
    "total_return",
    "annual_return",
    "volatility",
    "sharpe",
    "sortino",
    "max_drawdown",
    "calmar",
)


@dataclass(frozen=True)
class Scenario:
    """A stress scenario that multiplies daily returns by `scale` and adds `first_day_shock` to the first one."""

    scale: float = 1.0
    first_day_shock: float = 0.0

    def apply(self, returns: Column) -> Column:
        """Apply the scenario to an array of daily returns."""
        return F.transform(
            returns,
            lambda x, i: x * self.scale
            + F.when(i == 0, self.first_day_shock).otherwise(0.0),
        )


# Default stress scenarios.
SCENARIOS = {
    "crash": Scenario(first_day_shock=-0.10),
    "boom": Scenario(scale=1.3),
    "unchanged": Scenario(),
}


def compute_portfolio_returns(weights_df: DataFrame, returns: Returns) -> Returns:
    """Compute the daily returns of constant-weight portfolios.

    `weights_df` has `symbol`, `weight` and the portfolio key columns, the first of which identifies the basket.
    Each member's series is shuffled once per basket, regardless of how many strategies use it, and summed as a vector.
    """
    keys = [name for name in weights_df.columns if name not in ("symbol", "weight")]
    basket_key, *variant_keys = keys
    allocations_df = (
        weights_df.filter(F.col("weight") != 0)
        .groupBy(basket_key, "symbol")
        .agg(F.collect_list(F.struct(*variant_keys, "weight")).alias("stakes"))
    )
    members_df = lookup_join(allocations_df, returns.table, "symbol", "inner")
    holdings_df = members_df.repartition(task_count(members_df), basket_key).select(
        basket_key, "returns", F.inline("stakes")
    )
    weighted_sum = F.first("returns")
    if returns.dates:
        signed_returns = F.expr(
            "if(weight < 0, transform(returns, daily -> -daily), returns)"
        )
        weighted_sum = vector_to_array(
            Summarizer.sum(array_to_vector(signed_returns), F.abs("weight"))
        )
    return Returns(
        holdings_df.groupBy(keys).agg(weighted_sum.alias("returns")), returns.dates
    )


def compute_growth_curves(portfolios: Returns) -> DataFrame:
    """Compute daily `growth`, `peak` and `drawdown`.

    The running peak starts at the end of the first day, so a first-day loss does not count as a drawdown.
    """
    order = RowOrder("day", portfolios.keys, small_groups=True)
    # Repartition before exploding the series so the window does not need to shuffle the daily rows.
    partitioned_df = portfolios.table.repartition(
        task_count(portfolios.table), *portfolios.keys
    )
    daily_df = (
        Returns(partitioned_df, portfolios.dates)
        .daily()
        .withColumn("factor", 1 + F.col("daily_return"))
    )
    growth_df = cumulative(
        cumulative(daily_df, order, products={"growth": "factor"}),
        order,
        peaks={"peak": "growth"},
    )
    return growth_df.withColumn("drawdown", F.try_divide("growth", "peak") - 1).drop(
        "factor"
    )


def compute_performance_metrics(
    portfolios: Returns, risk_free_rates: np.ndarray
) -> DataFrame:
    """Compute `n_days` and the `METRICS` for each portfolio, given the risk-free rate on each date.

    Uses sample standard deviations. Ratios with a near-zero denominator are null.
    """
    n_days = len(portfolios.dates)
    annualization_factor = math.sqrt(DAYS_PER_YEAR)
    returns = F.col("returns")
    drawdown = F.col("max_drawdown")

    @F.arrow_udf(
        "struct<gain: double, of_returns: double, of_excess: double, of_losses: double>"
    )
    def compute_moments(series: pa.Array) -> pa.Array:
        daily_returns = np.ascontiguousarray(to_matrix(series).T)
        excess = daily_returns - risk_free_rates[:, None]
        all_days = np.ones(daily_returns.shape, bool)
        stddevs = (
            _sample_stddev(daily_returns, all_days),
            _sample_stddev(excess, all_days),
            _sample_stddev(excess, excess < 0),
        )
        excess_sum = sum(excess, np.zeros(len(series)))
        return pa.StructArray.from_arrays(
            [excess_sum, *stddevs], ["gain", "of_returns", "of_excess", "of_losses"]
        )

    stats_df = portfolios.table.withColumns(
        {
            "moments": compute_moments(returns),
            "total_return": compound_return(returns),
            "max_drawdown": max_drawdown(returns),
        }
    )
    annual_return = (
        F.pow(
            1 + F.col("total_return"), F.try_divide(F.lit(DAYS_PER_YEAR), F.lit(n_days))
        )
        - 1
    )
    scaled_mean_excess = (
        F.try_divide("moments.gain", F.lit(n_days)) * annualization_factor
    )
    return stats_df.select(
        *portfolios.keys,
        F.lit(n_days).alias("n_days"),
        "total_return",
        annual_return.alias("annual_return"),
        (F.col("moments.of_returns") * annualization_factor).alias("volatility"),
        divide_above(scaled_mean_excess, F.col("moments.of_excess"), EPSILON).alias(
            "sharpe"
        ),
        divide_above(scaled_mean_excess, F.col("moments.of_losses"), EPSILON).alias(
            "sortino"
        ),
        drawdown,
        divide_above(annual_return, F.abs(drawdown), EPSILON).alias("calmar"),
    )


def max_drawdown(returns: Column) -> Column:
    """Return the most negative `drawdown`, as defined by `compute_growth_curves`, for an array of daily returns."""

    def update_drawdown(acc: Column, daily_return: Column) -> Column:
        growth = acc["growth"] * (1 + daily_return)
        peak = F.greatest(acc["peak"], growth)
        worst_drawdown = F.least(acc["worst"], F.try_divide(growth, peak) - 1)
        return F.struct(
            growth.alias("growth"), peak.alias("peak"), worst_drawdown.alias("worst")
        )

    initial_state = F.expr(
        "struct(1D AS growth, double(NULL) AS peak, double(NULL) AS worst)"
    )
    return F.aggregate(returns, initial_state, update_drawdown)["worst"]


def run_stress_scenarios(
    portfolios: Returns, scenarios: Mapping[str, Scenario] = SCENARIOS
) -> DataFrame:
    """Compute each portfolio's `total_return` under each named `scenario`, without a shuffle."""
    scenario_results = (
        F.struct(
            F.lit(name).alias("scenario"),
            compound_return(scenario.apply(F.col("returns"))).alias("total_return"),
        )
        for name, scenario in scenarios.items()
    )
    return portfolios.table.select(
        *portfolios.keys, F.inline(F.array(*scenario_results))
    )


def _sample_stddev(values: np.ndarray, include_mask: np.ndarray) -> pa.Array:
    """Compute each column's sample standard deviation using Welford's algorithm.

    Only values selected by `include_mask` are used. The result is null for columns with fewer than two.
    """
    n, mean, m2 = np.zeros((3, values.shape[1]))
    with np.errstate(all="ignore"):
        for row, row_mask in zip(values, include_mask, strict=True):
            delta = np.where(row_mask, row - mean, 0)
            n, mean, m2 = (
                n + row_mask,
                mean + delta / (n + 1),
                m2 + delta * delta * n / (n + 1),
            )
        return pa.array(np.sqrt(m2 / (n - 1)), mask=n < 2)
