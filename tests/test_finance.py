"""Test that optimised weights satisfy their optimality conditions and statistics match reference formulas."""

import math
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablescope.finance import solvers
from tablescope.finance.covariance import compute_covariances
from tablescope.finance.inference import (
    estimate_factor_loadings,
    bootstrap_sharpe_intervals,
)
from tablescope.finance.panel import Returns
from tablescope.finance.performance import (
    METRICS,
    compute_performance_metrics,
    compute_portfolio_returns,
)
from tablescope.finance.weights import STRATEGIES, optimize_weights
from tablescope.jobs.backtest import run_backtest
from tablescope.jobs.statements import compare_peer_groups, make_sheets
from tablescope.plans import portfolios, prices
from tablescope.sources.tables import SCHEMAS, load_table
from tests import brute_force
from tests.support import (
    query_duckdb,
    assert_rows,
    read_csv_export,
    group_by_first_column,
    read_records,
    collect_tuples,
    approx_equal,
)

ANNUALIZATION_FACTOR = math.sqrt(252)
DAYS = [date(2023, 1, day) for day in (3, 4, 5)]


class ReferenceMarketData:
    """Reference returns and risk-free rates computed with DuckDB and exposed as arrays."""

    def __init__(self, folder: str):
        panel = sorted(query_duckdb(folder, prices.RETURN_PANEL_SQL)[1])
        self.series = group_by_first_column(
            [((symbol, phase), value) for symbol, _, phase, value in panel]
        )
        rates = sorted(query_duckdb(folder, prices.ALIGNED_RISK_FREE_RATE_SQL)[1])
        rates_by_phase = group_by_first_column(
            [(phase, day, rate) for day, phase, rate, _ in rates]
        )
        self.dates = [day for day, _ in rates_by_phase["backtest"]]
        self.rates = {
            phase: np.array([rate for _, rate in rows])
            for phase, rows in rates_by_phase.items()
        }
        weights = query_duckdb(folder, portfolios.RULE_BASED_WEIGHTS_SQL)[1]
        self.members = {
            basket: sorted({row[1] for row in rows})
            for basket, rows in group_by_first_column(weights).items()
        }
        factors_by_date = {
            row.pop("factor_date"): list(row.values())
            for row in read_records(folder, "factor_days")
        }
        self.factors = (
            np.array(
                [factors_by_date.get(day, [None] * 4) for day in self.dates],
                dtype=float,
            )
            / 100
        )

    def regression(self, returns: np.ndarray):
        """Regress a portfolio's excess backtest returns on the factors and yield one row per term."""
        valid_mask = np.isfinite(self.factors).all(axis=1)
        design = np.column_stack(
            [np.ones(valid_mask.sum()), self.factors[valid_mask, :3]]
        )
        target = returns[valid_mask] - self.factors[valid_mask, 3]
        coefficients, std_errors, residuals = brute_force.newey_west(design, target)
        r_squared = 1 - residuals.var() / target.var()
        for term, coef, t in zip(
            ["const", "mkt_rf", "smb", "hml"],
            coefficients,
            coefficients / std_errors,
            strict=True,
        ):
            yield term, int(valid_mask.sum()), coef, t, math.erfc(
                abs(t) / math.sqrt(2)
            ), r_squared

    def returns(self, basket: int, phase: str) -> np.ndarray:
        return np.array(
            [np.ravel(self.series[symbol, phase]) for symbol in self.members[basket]]
        )

    def fitted(self, report_df):
        """Validate a report's weights and yield each basket's analysis returns, weights and any metric values."""
        baskets = group_by_first_column(
            sorted(collect_tuples(report_df), key=lambda row: row[:2])
        )
        assert {
            basket: [row[0] for row in rows] for basket, rows in baskets.items()
        } == self.members
        for basket, rows in baskets.items():
            weights = np.array([row[1] for row in rows])
            assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
            yield self.returns(basket, "analysis"), weights, [row[-1] for row in rows]


@pytest.fixture(scope="module")
def market(folder):
    return ReferenceMarketData(folder)


def assert_min_variance(returns, weights):
    marginal_risk = np.atleast_2d(np.cov(returns)) @ weights
    assert marginal_risk.min() >= weights @ marginal_risk - 1e-11


def assert_max_sharpe(excess, weights):
    portfolio_excess = weights @ excess
    if portfolio_excess.mean() > 0:
        marginal_risk = np.atleast_2d(np.cov(excess)) @ weights
        assert (
            excess.mean(axis=1)
            <= portfolio_excess.mean() * marginal_risk / portfolio_excess.var(ddof=1)
            + 1e-9
        ).all()
    candidates = (
        np.vstack(
            [
                np.eye(len(excess)),
                np.random.default_rng(0).dirichlet(np.ones(len(excess)), 50),
            ]
        )
        @ excess
    )
    candidates = candidates[candidates.std(axis=1) > 1e-12]
    assert (
        portfolio_excess.mean() / portfolio_excess.std()
        >= (candidates.mean(axis=1) / candidates.std(axis=1)).max() - 1e-9
    )


def risk_contributions(returns, weights):
    contributions = weights * (np.atleast_2d(np.cov(returns)) @ weights)
    return contributions / contributions.sum()


@settings(deadline=None, max_examples=60, database=None, derandomize=True)
@given(st.integers(1, 90), st.integers(0, 10_000), st.booleans())
def test_solvers_handle_duplicate_assets_and_more_assets_than_days(
    n_assets, seed, add_duplicate
):
    rng = np.random.default_rng(seed)
    returns = rng.normal(0, 0.004, (n_assets, 60)) * rng.uniform(
        0.2, 3, (n_assets, 1)
    ) + rng.normal(0, 0.01, 60)
    returns = np.vstack([returns, returns[:1]]) if add_duplicate else returns
    assert_min_variance(returns, solvers.lowest_variance(returns)[0])
    assert_max_sharpe(returns, solvers.highest_sharpe(returns)[0])
    assert np.allclose(
        risk_contributions(returns, solvers.equal_risk(returns)[0]) * len(returns),
        1,
        rtol=0,
        atol=1e-6,
    )


def test_risk_contributions_are_undefined_for_perfect_hedge():
    returns = np.random.default_rng(1).normal(0, 0.01, 30)
    hedged_returns = np.array([returns, -2 * returns])
    assert solvers.equal_risk(hedged_returns)[1] is None
    assert np.allclose(solvers.lowest_variance(hedged_returns)[0], [2 / 3, 1 / 3])


def test_eigen_weights(spark, folder, market):
    for returns, weights, _ in market.fitted(portfolios.eigen_weights(spark, folder)):
        component = np.linalg.eigh(np.atleast_2d(np.cov(returns))).eigenvectors[:, -1]
        raw_weights = (
            np.maximum(component / component[np.abs(component).argmax()], 0)
            if returns.any()
            else 1 + 0 * weights
        )
        assert np.allclose(weights, raw_weights / raw_weights.sum(), atol=1e-8)


def test_min_variance_weights(spark, folder, market):
    for returns, weights, volatility in market.fitted(
        portfolios.min_variance_weights(spark, folder)
    ):
        assert_min_variance(returns, weights)
        assert np.allclose(
            volatility, (weights @ returns).std(ddof=1) * ANNUALIZATION_FACTOR
        )


def test_max_sharpe_weights(spark, folder, market):
    for returns, weights, sharpe in market.fitted(
        portfolios.max_sharpe_weights(spark, folder)
    ):
        excess = returns - market.rates["analysis"]
        assert_max_sharpe(excess, weights)
        assert np.allclose(
            sharpe,
            (weights @ excess).mean()
            / (weights @ excess).std(ddof=1)
            * ANNUALIZATION_FACTOR,
        )


def test_risk_parity_weights(spark, folder, market):
    for returns, weights, contributions in market.fitted(
        portfolios.risk_parity_weights(spark, folder)
    ):
        if returns.any(axis=1).all():
            assert np.allclose(
                [contributions, risk_contributions(returns, weights)],
                1 / len(weights),
                rtol=1e-6,
                atol=0,
            )
        else:
            assert set(contributions) == {None} and np.allclose(
                weights, 1 / len(weights)
            )


def test_factor_regression(spark, folder, market):
    basket_returns = {
        basket: market.returns(basket, "backtest").mean(axis=0)
        for basket in market.members
    }
    expected = [
        (basket, *row)
        for basket, returns in basket_returns.items()
        for row in market.regression(returns)
    ]
    assert_rows(portfolios.factor_regression(spark, folder), expected, tolerance=1e-8)


def test_bootstrap_matches_numpy_resampling(spark, folder, market):
    actual = collect_tuples(portfolios.bootstrap_sharpe(spark, folder))
    assert {row[0] for row in actual} == set(market.members)
    sample_indices = np.random.default_rng(7).integers(
        len(market.dates), size=(6000, len(market.dates))
    )
    for basket, n_days, mean, lower, upper in actual:
        samples = (
            market.returns(basket, "backtest").mean(axis=0) - market.rates["backtest"]
        )[sample_indices]
        ratios = (
            samples.mean(axis=1) / samples.std(axis=1, ddof=1) * ANNUALIZATION_FACTOR
        )
        assert (
            n_days == len(market.dates)
            and abs(mean - ratios.mean()) < 0.15 * ratios.std()
        )
        assert (
            np.abs([lower, upper] - np.percentile(ratios, [2.5, 97.5])).max()
            < 0.4 * ratios.std()
        )


def test_backtest_outputs_match_each_strategys_weights(spark, folder, market, tmp_path):
    tables = [
        load_table(spark, folder, name)
        for name in ("baskets", "daily_closes", "factor_days", "listings")
    ]
    summary = group_by_first_column(
        collect_tuples(run_backtest(*tables, str(tmp_path)))
    )
    assert set(summary) == set(market.members)
    for basket, rows in summary.items():
        rows.sort(key=lambda row: STRATEGIES.index(row[0]))
        total_returns = [
            np.prod(1 + np.array(row[2]) @ market.returns(basket, "backtest")) - 1
            for row in rows
        ]
        assert [row[0] for row in rows] == list(STRATEGIES) and approx_equal(
            [row[3] for row in rows], total_returns
        )
        best_index = next(
            i
            for i, total in enumerate(total_returns)
            if total >= max(total_returns) - 1e-12
        )
        assert [row[-1] for row in rows] == [i == best_index for i in range(7)]

    def read_output(name: str, *columns: str) -> list[tuple]:
        return collect_tuples(
            spark.read.parquet(f"{tmp_path}/{name}").select("basket_id", *columns)
        )

    weights = {
        (basket, row[0]): row[2] for basket, rows in summary.items() for row in rows
    }
    daily_returns = {
        key: np.array(vector) @ market.returns(key[0], "backtest")
        for key, vector in weights.items()
    }
    holdings = [
        (*key, *pair)
        for key, vector in weights.items()
        for pair in zip(market.members[key[0]], vector)
    ]
    best_keys = {
        (basket, row[0]) for basket, rows in summary.items() for row in rows if row[-1]
    }
    assert_rows(read_output("weights", "strategy", "symbol", "weight"), holdings)
    assert_rows(
        read_output("best_weights", "strategy", "symbol", "weight"),
        [row for row in holdings if row[:2] in best_keys],
    )
    assert_rows(
        read_output("unusable_baskets"),
        [(basket,) for basket, _ in collect_tuples(tables[0]) if basket not in summary],
    )

    expected = {
        name: [] for name in ("summary", "growth", "stress", "factor_regression")
    }
    intervals = {
        row[:2]: row[2:]
        for row in collect_tuples(spark.read.parquet(f"{tmp_path}/sharpe_intervals"))
    }
    for key, returns in daily_returns.items():
        growth, excess = np.cumprod(1 + returns), returns - market.rates["backtest"]
        drawdowns, cagr = (
            growth / np.maximum.accumulate(growth) - 1,
            growth[-1] ** (252 / len(returns)) - 1,
        )
        sharpe, sortino = (
            excess.mean() / sample.std(ddof=1) * ANNUALIZATION_FACTOR
            for sample in (excess, excess[excess < 0])
        )
        calmar = cagr / -drawdowns.min() if drawdowns.min() < -1e-12 else None
        expected["summary"].append(
            (
                *key,
                cagr,
                returns.std(ddof=1) * ANNUALIZATION_FACTOR,
                sharpe,
                sortino,
                drawdowns.min(),
                calmar,
            )
        )
        expected["growth"] += [
            (*key, *row) for row in zip(market.dates, growth, drawdowns)
        ]
        crash_growth = growth[-1] * (0.9 + returns[0]) / (1 + returns[0])
        outcomes = {
            "crash": crash_growth,
            "boom": np.prod(1 + 1.3 * returns),
            "unchanged": growth[-1],
        }
        expected["stress"] += [
            (*key, scenario, value - 1) for scenario, value in outcomes.items()
        ]
        expected["factor_regression"] += [
            (*key, *row) for row in market.regression(returns)
        ]
        _, mean, lower, upper = intervals.pop(key)
        assert lower < sharpe < upper and abs(mean - sharpe) < 0.1 * (upper - lower)
    assert not intervals
    assert_rows(
        read_output("summary", "strategy", *METRICS[1:]), expected["summary"], 1e-8
    )
    assert_rows(
        read_output("growth", "strategy", "trade_date", "growth", "drawdown"),
        expected["growth"],
    )
    for name in ("stress", "factor_regression"):
        assert_rows(spark.read.parquet(f"{tmp_path}/{name}"), expected[name], 1e-7)


def test_tiled_covariance_computes_each_pair_once(table):
    values = np.random.default_rng(2).normal(size=(11, 3))
    symbols = [f"S{i:02}" for i in range(11)]
    returns = Returns(
        table(
            "symbol string, returns array<double>", list(zip(symbols, values.tolist()))
        ),
        DAYS,
    )
    actual_df = compute_covariances(
        returns.table.select(F.lit(1).alias("basket_id"), "symbol"),
        returns,
        tile_size=4,
    )
    expected_cov = np.cov(values) * 252
    assert_rows(
        actual_df,
        [
            (1, symbols[i], symbols[j], expected_cov[i, j])
            for i in range(11)
            for j in range(i, 11)
        ],
    )


def test_metrics_with_short_position_and_first_day_loss(table):
    returns_df = table(
        "symbol string, returns array<double>",
        [("A", [-0.1, 0.1, 0.0]), ("B", [0.1, 0.0, 0.0])],
    )
    weights_df = table(
        "id int, symbol string, weight double", [(1, "A", 2.0), (1, "B", -1.0)]
    )
    metrics_df = compute_performance_metrics(
        compute_portfolio_returns(weights_df, Returns(returns_df, DAYS)), np.zeros(3)
    )
    assert_rows(
        metrics_df.select("total_return", "max_drawdown", "calmar", "sortino"),
        [(-0.16, 0.0, None, None)],
    )


def test_insufficient_history_returns_nulls_and_equal_weights(table):
    one_day_returns = Returns(
        table("symbol string, returns array<double>", [("A", [0.1]), ("B", [0.2])]),
        DAYS[:1],
    )
    weights_df = optimize_weights(
        one_day_returns.table.select(F.lit(1).alias("basket_id"), "symbol"),
        one_day_returns,
    )
    assert_rows(weights_df.select("weight", "measure").distinct(), [(0.5, None)])
    loadings_df = estimate_factor_loadings(
        one_day_returns, table(SCHEMAS["factor_days"], [(DAYS[0], 1.0, 1.0, 1.0, 0.0)])
    )
    assert_rows(
        loadings_df.drop("symbol", "term").distinct(), [(1, None, None, None, None)]
    )
    constant_returns = Returns(
        table("id int, returns array<double>", [(1, [0.01] * 3)]), DAYS
    )
    assert_rows(
        bootstrap_sharpe_intervals(constant_returns, np.zeros(3)),
        [(1, 3, None, None, None)],
    )


def test_peer_comparison_reports_problems_and_exports_sheet(spark, table, tmp_path):
    prior_period = date(2021, 12, 31)
    latest_period = date(2022, 12, 31)
    rows = [
        ("A", prior_period, 1, "Total Assets", 50.0),
        ("A", latest_period, 1, "Total Assets", 70.0),
        ("A", prior_period, 2, "Cash", 10.0),
    ]
    rows += [("B", prior_period, 1, "Total Assets", -20.0)]
    lines_df = table(
        SCHEMAS["statement_lines"],
        [(symbol, "Balance Sheet", *rest) for symbol, *rest in rows],
    )
    baskets_df = table(SCHEMAS["baskets"], [(1, "a; b,x"), (2, " , ")])
    compare_peer_groups(
        baskets_df,
        lines_df,
        str(tmp_path),
        ["Balance Sheet"],
        ["common_size"],
        sheet_for=1,
    )
    sheet = read_csv_export(tmp_path / "sheet_common_size/balance_sheet")
    assert list(sheet.columns[1:]) == ["line_item", "A (2021-12-31)", "B (2021-12-31)"]
    assert sheet.values[:, 1:].tolist() == [
        ["Total Assets", "100.0", "-100.0"],
        ["Cash", "20.0", ""],
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/problems"),
        [("no statements", 1, "X"), ("empty ticker list", 2, None)],
    )


def test_sheets_preserve_input_ticker_order(spark, table, tmp_path):
    rows = [
        ("A", "Balance Sheet", "Cash", 1.0),
        ("B", "Balance Sheet", "cash", 2.0),
        ("A", "Notes", "Staff", None),
    ]
    lines_df = table(
        SCHEMAS["statement_lines"],
        [(symbol, statement, DAYS[0], 1, *rest) for symbol, statement, *rest in rows],
    )
    baskets_df = table(SCHEMAS["baskets"], [(1, "b, x, A, B"), (2, "x")])
    sheets_df = make_sheets(
        baskets_df, lines_df, str(tmp_path), views=["original"], sheet_for=1
    )
    assert_rows(
        sheets_df.select("line_item", "cells"),
        [("Cash", [None, 1.0]), ("cash", [2.0, None]), ("Staff", [None])],
    )
    assert list(
        read_csv_export(tmp_path / "sheet_original/balance_sheet").columns[2:]
    ) == ["B (2023-01-03)", "A (2023-01-03)"]
    assert list(read_csv_export(tmp_path / "sheet_original/notes").columns[2:]) == [
        "A (2023-01-03)"
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/without_sheets"), [(2, "x")])
