"""Test that reconciliation matches and numbers rows without shuffling full rows. All names are synthetic."""

import random

import pytest
from tablescope.operators.ordering import number_rows
from tablescope.operators.row_order import RowOrder
from tablescope.runtime.storage import materialize
from tests.support import assert_rows


@pytest.mark.parametrize(
    "others",
    [[-(2**63), 2**63 - 1], [7_000, 7_000], [None], range(10**6, 10**9, 10**6)],
)
def test_number_rows_handles_extreme_duplicate_null_and_sparse_keys(table, others):
    keys = [
        *random.Random(0).sample(range(-6_000, 6_000), 5_000),
        *range(8_000, 12_000, 300),
        *others,
    ]
    sorted_keys = sorted(keys, key=lambda key: (key is not None, key))
    numbered_df = number_rows(table("key bigint", keys), RowOrder("key"))
    assert numbered_df.dtypes == [("key", "bigint"), ("position", "bigint")]
    assert_rows(numbered_df, [(key, i + 1) for i, key in enumerate(sorted_keys)])
