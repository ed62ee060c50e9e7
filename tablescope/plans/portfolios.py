"""Reports on portfolio weights and backtest performance for each basket."""

from pyspark.sql import DataFrame, SparkSession

from tablescope.finance.covariance import compute_covariances
from tablescope.finance.frontier import compute_efficient_frontier
from tablescope.finance.inference import (
    estimate_factor_loadings,
    bootstrap_sharpe_intervals,
)
from tablescope.finance.panel import ReturnPanel, Returns
from tablescope.finance.performance import (
    compute_growth_curves,
    compute_performance_metrics,
    compute_portfolio_returns,
    run_stress_scenarios,
)
from tablescope.finance.risk_hierarchy import compute_hierarchical_weights
from tablescope.finance.weights import (
    get_basket_members,
    compute_equal_weights,
    optimize_weights,
    compute_rule_based_weights,
)
from tablescope.jobs.backtest import run_backtest
from tablescope.plans.inputs import BASKET_ENTRIES_SQL
from tablescope.plans.prices import PANEL
from tablescope.runtime.storage import scratch_path
from tablescope.sources.tables import load_table

_MEMBERS = f"""{PANEL},
members AS (SELECT DISTINCT basket_id, symbol FROM {BASKET_ENTRIES_SQL} WHERE symbol IN (SELECT symbol FROM panel))"""

_GROWTH = f"""{_MEMBERS},
daily AS (
    SELECT basket_id, trade_date, avg(daily_return) AS basket_return
    FROM members JOIN panel USING (symbol) WHERE phase = 'backtest' GROUP BY ALL),
grown AS (SELECT *, product(1 + basket_return) OVER (PARTITION BY basket_id ORDER BY trade_date) AS growth FROM daily),
curves AS (
    SELECT *, max(growth) OVER (PARTITION BY basket_id ORDER BY trade_date) AS peak, growth / peak - 1 AS drawdown
    FROM grown)"""


def _members(spark: SparkSession, folder: str) -> tuple[DataFrame, ReturnPanel]:
    panel = ReturnPanel.build(load_table(spark, folder, "daily_closes"))
    return get_basket_members(load_table(spark, folder, "baskets"), panel), panel


def _equal_weight_returns(
    spark: SparkSession, folder: str
) -> tuple[Returns, ReturnPanel]:
    members, panel = _members(spark, folder)
    return (
        compute_portfolio_returns(compute_equal_weights(members), panel.backtest),
        panel,
    )


def portfolio_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily cumulative growth and drawdown for each equal-weighted basket over the backtest period."""
    returns, _ = _equal_weight_returns(spark, folder)
    return compute_growth_curves(returns).selectExpr(
        "basket_id",
        "trade_date",
        "daily_return AS basket_return",
        "growth",
        "peak",
        "drawdown",
    )


PORTFOLIO_GROWTH_SQL = f"WITH {_GROWTH} SELECT * FROM curves"


def portfolio_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute return and risk metrics for each equal-weighted basket over the backtest period."""
    returns, panel = _equal_weight_returns(spark, folder)
    return compute_performance_metrics(
        returns, panel.rates(load_table(spark, folder, "factor_days"))["backtest"]
    )


PORTFOLIO_PERFORMANCE_SQL = f"""
WITH {_GROWTH},
measured AS (
    SELECT basket_id, count(*) AS n_days, product(1 + basket_return) - 1 AS total_return,
           stddev_samp(basket_return) AS spread, avg(basket_return - rate) * sqrt(252) AS reward,
           stddev_samp(basket_return - rate) AS risk,
           stddev_samp(basket_return - rate) FILTER (basket_return < rate) AS downside, min(drawdown) AS max_drawdown
    FROM curves JOIN rates USING (trade_date) GROUP BY basket_id)
SELECT basket_id, n_days, total_return, (1 + total_return) ** (252 / n_days) - 1 AS annual_return,
       spread * sqrt(252) AS volatility, if(risk >= 1e-12, reward / risk, NULL) AS sharpe,
       if(downside >= 1e-12, reward / downside, NULL) AS sortino, max_drawdown,
       if(max_drawdown <= -1e-12, annual_return / -max_drawdown, NULL) AS calmar
FROM measured"""


def factor_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regress each equal-weighted basket's excess returns on the market, size and value factors."""
    returns, _ = _equal_weight_returns(spark, folder)
    return estimate_factor_loadings(returns, load_table(spark, folder, "factor_days"))


def bootstrap_sharpe(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap each equal-weighted basket's Sharpe ratio confidence interval from 2,000 resamples of daily returns."""
    returns, panel = _equal_weight_returns(spark, folder)
    return bootstrap_sharpe_intervals(
        returns, panel.rates(load_table(spark, folder, "factor_days"))["backtest"]
    )


def stress_test(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each equal-weighted basket's total return under the crash, boom and unchanged scenarios."""
    returns, _ = _equal_weight_returns(spark, folder)
    return run_stress_scenarios(returns)


STRESS_TEST_SQL = f"""
WITH {_GROWTH}
SELECT basket_id, unnest(['crash', 'boom', 'unchanged']) AS scenario, unnest([
    product(1 + basket_return - if(trade_date = (SELECT min(trade_date) FROM daily), 0.10, 0)),
    product(1 + 1.3 * basket_return), product(1 + basket_return)]) - 1 AS total_return
FROM daily GROUP BY basket_id"""


def rule_based_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute equal, market-cap and momentum weights for each basket."""
    members, panel = _members(spark, folder)
    return compute_rule_based_weights(
        members, panel.analysis, load_table(spark, folder, "listings")
    )


RULE_BASED_WEIGHTS_SQL = f"""
WITH {_MEMBERS},
gains AS (
    SELECT symbol, product(1 + daily_return) - 1 AS gain
    FROM (SELECT * FROM panel WHERE phase = 'analysis'
          QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) <= 252)
    GROUP BY symbol),
known AS (
    SELECT basket_id, symbol, gain, CASE WHEN isfinite(market_cap) THEN market_cap END AS cap,
           median(cap) OVER (PARTITION BY basket_id) AS usual_cap
    FROM members JOIN gains USING (symbol) LEFT JOIN listings USING (symbol)),
scores AS (
    SELECT basket_id, symbol, unnest(['equal', 'market_cap', 'momentum']) AS strategy,
           unnest([1, greatest(coalesce(cap, usual_cap, 1), 1), if(gain >= 1e-12, gain, 0)]) AS score
    FROM known)
SELECT basket_id, strategy, symbol, coalesce(score / nullif(sum(score) OVER w, 0), 1 / count(*) OVER w) AS weight
FROM scores WINDOW w AS (PARTITION BY basket_id, strategy)"""


def return_covariance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the annualised return covariance for each pair of symbols in a basket."""
    members, panel = _members(spark, folder)
    return compute_covariances(members, panel.analysis)


RETURN_COVARIANCE_SQL = f"""
WITH {_MEMBERS},
held AS (SELECT * FROM members JOIN panel USING (symbol) WHERE phase = 'analysis')
SELECT basket_id, a.symbol AS symbol_a, b.symbol AS symbol_b,
       252 * covar_samp(a.daily_return, b.daily_return) AS covariance
FROM held a JOIN held b USING (basket_id, trade_date) WHERE a.symbol <= b.symbol GROUP BY ALL"""


def eigen_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each basket's weights from the first principal component of its members' returns."""
    members, panel = _members(spark, folder)
    return optimize_weights(members, panel.analysis, ["eigen"]).select(
        "basket_id", "symbol", "weight"
    )


def min_variance_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute long-only minimum-variance weights for each basket."""
    members, panel = _members(spark, folder)
    weights = optimize_weights(members, panel.analysis, ["min_variance"])
    return weights.selectExpr("basket_id", "symbol", "weight", "measure AS volatility")


def max_sharpe_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the long-only weights that maximise each basket's Sharpe ratio."""
    members, panel = _members(spark, folder)
    rates = panel.rates(load_table(spark, folder, "factor_days"))
    weights = optimize_weights(
        members, panel.analysis, ["max_sharpe"], rates["analysis"]
    )
    return weights.selectExpr("basket_id", "symbol", "weight", "measure AS sharpe")


def risk_parity_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute risk parity (equal risk contribution) weights for each basket."""
    members, panel = _members(spark, folder)
    weights = optimize_weights(members, panel.analysis, ["risk_parity"])
    return weights.selectExpr("basket_id", "symbol", "weight", "measure AS risk_share")


def hierarchical_risk_parity_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hierarchical risk parity (HRP) weights for each basket, ordering correlated members together."""
    members, panel = _members(spark, folder)
    return compute_hierarchical_weights(members, panel.analysis)


def efficient_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each basket's long-only minimum-variance weights at 11 target returns."""
    members, panel = _members(spark, folder)
    return compute_efficient_frontier(members, panel.analysis)


def portfolio_backtest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full backtest and summarise seven strategies per basket, fitted on two years and tested on a third."""
    tables = (
        load_table(spark, folder, name)
        for name in ("baskets", "daily_closes", "factor_days", "listings")
    )
    return run_backtest(*tables, scratch_path(spark, "backtest"))
