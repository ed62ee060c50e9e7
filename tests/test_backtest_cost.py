"""Tests for the expensive backtest steps: batched standard deviations and the zero-variance portfolio check."""

import numpy as np
import pytest

from tablescope.finance import solvers
from tablescope.finance.performance import _sample_stddev


def test_sample_stddev_uses_only_days_selected_by_mask():
    values = np.array(
        [[-1.0, -1.0, 1.0], [5.0, 2.0, 2.0], [-4.0, 3.0, 3.0], [-2.0, 4.0, 4.0]]
    )
    assert _sample_stddev(values, values < 0).to_pylist() == [
        pytest.approx(np.std([-1, -4, -2], ddof=1)),
        None,
        None,
    ]


def test_equal_risk_skips_zero_variance_search_for_independent_assets(monkeypatch):
    returns = np.random.default_rng(0).normal(size=(6, 100))
    assert solvers.equal_risk(np.vstack([returns, -returns[0]]))[1] is None
    monkeypatch.setattr(solvers, "_shortest_mix", lambda rows: pytest.fail("searched"))
    assert solvers.equal_risk(returns)[1] == pytest.approx([1 / 6] * 6)
