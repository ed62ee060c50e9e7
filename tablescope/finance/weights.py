"""Portfolio weights for all baskets at once. Results have `basket_id`, `strategy`, `symbol` and `weight`.

A basket's members come from a single field of one input row, so groups keyed by basket are bounded in size.
Groups keyed by symbol are not, since a symbol can appear in any number of baskets.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.finance.baskets import get_distinct_basket_symbols
from tablescope.finance.panel import DAYS_PER_YEAR, EPSILON, ReturnPanel, Returns
from tablescope.finance.solvers import (
    equal_risk,
    solve_equal_weights,
    first_component,
    highest_sharpe,
    lowest_variance,
)
from tablescope.functions.numeric import finite
from tablescope.operators.skew import lookup_join
from tablescope.runtime.batches import to_matrix
from tablescope.runtime.sizing import task_count

# All strategies, in tie-breaking order.
STRATEGIES = (
    "eigen",
    "equal",
    "min_variance",
    "max_sharpe",
    "risk_parity",
    "market_cap",
    "momentum",
)
SOLVERS = {
    "eigen": first_component,
    "min_variance": lowest_variance,
    "max_sharpe": highest_sharpe,
    "risk_parity": equal_risk,
}


def get_basket_members(baskets_df: DataFrame, panel: ReturnPanel) -> DataFrame:
    """Return the distinct symbols in each basket that have return data.

    Repartitions by basket while the rows are still narrow, so downstream per-basket steps reuse the partitioning.
    """
    members_df = lookup_join(
        get_distinct_basket_symbols(baskets_df), panel.symbols, "symbol", "semi"
    )
    return members_df.repartition(task_count(baskets_df), "basket_id")


def compute_equal_weights(members_df: DataFrame) -> DataFrame:
    """Assign an equal `weight` to each member of a basket."""
    return members_df.withColumn(
        "weight", 1 / F.count("*").over(Window.partitionBy("basket_id"))
    )


def compound_return(returns: Column) -> Column:
    """Compound an array of daily returns into a total return."""
    return F.aggregate(returns, F.lit(1.0), lambda acc, x: acc * (1 + x)) - 1


def compute_rule_based_weights(
    members_df: DataFrame,
    analysis_returns: Returns,
    listings_df: DataFrame,
    lookback: int = DAYS_PER_YEAR,
) -> DataFrame:
    """Compute score-proportional weights for the `equal`, `market_cap` and `momentum` strategies.

    Missing market caps are imputed with the basket median, and all caps are floored at 1. Momentum is the return
    over the last `lookback` days, floored at 0. Baskets whose scores are all zero fall back to equal weights.
    """
    recent_returns = F.slice(
        "returns", max(len(analysis_returns.dates) - lookback, 0) + 1, lookback
    )
    momentum_df = analysis_returns.table.select(
        "symbol", compound_return(recent_returns).alias("gain")
    )
    market_caps_df = listings_df.select("symbol", finite("market_cap").alias("cap"))
    enriched_df = lookup_join(
        lookup_join(members_df, momentum_df, "symbol"), market_caps_df, "symbol"
    )

    basket_window = Window.partitionBy("basket_id")
    score_exprs = {
        "equal": F.lit(1.0),
        "market_cap": F.greatest(
            F.coalesce("cap", F.median("cap").over(basket_window)), F.lit(1.0)
        ),
        "momentum": F.when(F.col("gain") >= EPSILON, F.col("gain")).otherwise(0.0),
    }
    weight_exprs = {
        name: F.coalesce(
            F.try_divide(F.col(name), F.sum(name).over(basket_window)),
            1 / F.count("*").over(basket_window),
        )
        for name in score_exprs
    }
    weights_df = enriched_df.withColumns(score_exprs).withColumns(weight_exprs)
    unpivoted_df = weights_df.unpivot(
        ["basket_id", "symbol"], list(score_exprs), "strategy", "weight"
    )
    return unpivoted_df.select("basket_id", "strategy", "symbol", "weight")


def optimize_weights(
    members_df: DataFrame,
    analysis_returns: Returns,
    strategies: Sequence[str] = tuple(SOLVERS),
    rates: np.ndarray | float = 0.0,
) -> DataFrame:
    """Compute long-only weights for strategies in `SOLVERS`. `max_sharpe` needs the daily risk-free `rates`.

    `measure` holds a strategy-specific metric: the basket's volatility, its Sharpe ratio or the member's relative
    risk contribution. Where a strategy is undefined, the weights are equal and `measure` is null.
    """
    selected_solvers = {name: SOLVERS[name] for name in strategies}

    def run_solvers(symbols: pa.ChunkedArray, returns: np.ndarray) -> pa.Table:
        results = []
        for name, solver in selected_solvers.items():
            weights = solve_equal_weights(returns)
            metric = None
            if returns.shape[1] >= 2:
                weights, metric = solver(
                    returns - rates if name == "max_sharpe" else returns
                )
            metrics = np.full(len(weights), np.nan if metric is None else metric)
            columns = {
                "strategy": [name] * len(weights),
                "symbol": symbols,
                "weight": weights,
            }
            results.append(
                pa.table({**columns, "measure": pa.array(metrics, from_pandas=True)})
            )
        return pa.concat_tables(results)

    return solve_baskets(
        members_df,
        analysis_returns,
        run_solvers,
        "strategy string, symbol string, weight double, measure double",
    )


def solve_baskets(
    members_df: DataFrame,
    analysis_returns: Returns,
    solver: Callable[[pa.ChunkedArray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `solver` to each basket's sorted symbols and returns matrix, and prepend `basket_id` to its output."""

    def solve_basket(basket: pa.Table) -> pa.Table:
        basket = basket.sort_by("symbol")
        result = solver(basket["symbol"], to_matrix(basket["returns"]))
        return result.add_column(
            0, "basket_id", pa.repeat(basket["basket_id"][0], len(result))
        )

    id_type = members_df.schema["basket_id"].dataType.simpleString()
    member_returns_df = lookup_join(
        members_df, analysis_returns.table, "symbol", "inner"
    )
    return member_returns_df.groupBy("basket_id").applyInArrow(
        solve_basket, f"basket_id {id_type}, {schema}"
    )
