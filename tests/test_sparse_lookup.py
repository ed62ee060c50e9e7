"""Tests that a sparse lookup join avoids shuffling unmatched rows."""

import pytest

from tablescope.operators.skew import sparse_lookup_join
from tablescope.runtime.storage import materialize
from tests.support import assert_rows, collect_tuples, measure_shuffle_bytes


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_sparse_lookup_join_matches_regular_join_with_less_shuffle(
    spark, table, no_broadcast, how
):
    df = materialize(
        spark.range(20_000).selectExpr(
            "sha2(string(id), 512) AS text", "nullif(id % 9000, 5) AS key"
        )
    )
    lookup_df = materialize(
        table(
            "key bigint, n int",
            [(None, 0), (7, -1), *((key, key) for key in range(100))],
        )
    )
    actual = []
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: actual.extend(
                collect_tuples(sparse_lookup_join(df, lookup_df, "key", how))
            ),
        )
        < 600_000
    )
    assert_rows(actual, collect_tuples(df.join(lookup_df, "key", how)))
