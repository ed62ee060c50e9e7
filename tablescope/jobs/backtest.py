"""Fit every strategy for every basket and evaluate it out of sample."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.finance.inference import (
    estimate_factor_loadings,
    bootstrap_sharpe_intervals,
)
from tablescope.finance.panel import EPSILON, Phases, ReturnPanel, Returns
from tablescope.finance.performance import (
    METRICS,
    compute_growth_curves,
    compute_performance_metrics,
    compute_portfolio_returns,
    run_stress_scenarios,
)
from tablescope.finance.weights import (
    STRATEGIES,
    get_basket_members,
    optimize_weights,
    compute_rule_based_weights,
)
from tablescope.operators.joins import anti_join
from tablescope.runtime.session import run_concurrently
from tablescope.runtime.storage import materialize
from tablescope.sources.outputs import write_table

PORTFOLIO_KEYS = ["basket_id", "strategy"]


def run_backtest(
    baskets: DataFrame,
    closes: DataFrame,
    factors: DataFrame,
    listings: DataFrame,
    output: str,
    phases: Phases = Phases(),
    seed: int = 42,
) -> DataFrame:
    """Write and return the `summary`: weights, backtest metrics and an `is_best` flag per basket and strategy.

    Also writes `weights`, `best_weights`, `growth`, `factor_regression`, `sharpe_intervals`, `stress` and
    `unusable_baskets`. Weights are fitted on the analysis phase only.
    """
    spark = baskets.sparkSession
    panel = ReturnPanel.build(closes, phases)
    rates = panel.rates(factors)
    members = get_basket_members(baskets, panel)
    optimized_weights = optimize_weights(
        members, panel.analysis, rates=rates["analysis"]
    ).drop("measure")
    weights = write_table(
        optimized_weights.unionByName(
            compute_rule_based_weights(members, panel.analysis, listings)
        ),
        f"{output}/weights",
    )
    returns_df = materialize(
        compute_portfolio_returns(weights, panel.backtest).table, "portfolio-returns"
    )
    portfolio_returns = Returns(returns_df, panel.backtest.dates)

    def write_summary() -> DataFrame:
        summary = write_table(
            _summarize(
                weights,
                compute_performance_metrics(portfolio_returns, rates["backtest"]),
            ),
            f"{output}/summary",
        )
        write_table(
            weights.join(summary.filter("is_best"), PORTFOLIO_KEYS, "semi"),
            f"{output}/best_weights",
        )
        return summary

    summary, *_ = run_concurrently(
        spark,
        write_summary,
        lambda: write_table(
            compute_growth_curves(portfolio_returns).drop("day"), f"{output}/growth"
        ),
        lambda: write_table(
            estimate_factor_loadings(portfolio_returns, factors),
            f"{output}/factor_regression",
        ),
        lambda: write_table(
            bootstrap_sharpe_intervals(portfolio_returns, rates["backtest"], seed=seed),
            f"{output}/sharpe_intervals",
        ),
        lambda: write_table(
            run_stress_scenarios(portfolio_returns), f"{output}/stress"
        ),
        lambda: write_table(
            anti_join(baskets, weights, "basket_id"), f"{output}/unusable_baskets"
        ),
    )
    return summary


def _summarize(weights: DataFrame, metrics: DataFrame) -> DataFrame:
    holdings = weights.groupBy(PORTFOLIO_KEYS).agg(
        F.count("*").cast("int").alias("n_members"),
        F.sort_array(F.collect_list(F.struct("symbol", "weight")))["weight"].alias(
            "weights"
        ),
    )
    basket_window = Window.partitionBy("basket_id")
    has_top_return = (
        F.col("total_return") >= F.max("total_return").over(basket_window) - EPSILON
    )
    ranked_df = holdings.join(metrics, PORTFOLIO_KEYS).withColumn(
        "rank",
        F.when(
            has_top_return, F.array_position(F.lit(list(STRATEGIES)), F.col("strategy"))
        ),
    )
    is_best = F.col("rank").eqNullSafe(F.min("rank").over(basket_window))
    return ranked_df.select(
        *PORTFOLIO_KEYS, "n_members", "weights", *METRICS, is_best.alias("is_best")
    )
