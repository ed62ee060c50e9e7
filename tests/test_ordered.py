"""Test that blockwise ordered calculations match standard window functions regardless of block boundaries."""

import random
import time
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescope.operators import ordering, series
from tablescope.operators.blocks import BLOCK_COLUMN, RangeBlocks
from tablescope.operators.row_order import RowOrder, descending
from tablescope.plans.summaries import approximate_quantiles
from tests.support import (
    INF,
    NAN,
    assert_rows,
    group_by_first_column,
    get_physical_plan,
    read_records,
    collect_tuples,
)


@pytest.fixture
def readings(table):
    """Return a skewed time series with about half the rows on one key and long runs of null values."""
    rng = random.Random(3)
    rows = [
        (
            datetime(2022, 3, 13, 2) + timedelta(microseconds=7 * i),
            rng.choice(["hot"] * 4 + [None, "", 'é"\\', f"rare{i}"]),
            None if i % 90 > 55 else rng.choice([0.0, -1.25, 0.5, 1.5, rng.random()]),
        )
        for i in range(700)
    ]
    return table(
        "at timestamp_ntz, key string, value double", rng.sample(rows, len(rows))
    )


CALCULATIONS = {
    "change": lambda df, order: series.percent_change(df, "value", order, "out"),
    "short average": lambda df, order: series.moving_average(
        df, "value", 1, order, "out"
    ),
    "average longer than a block": lambda df, order: series.moving_average(
        df, "value", 60, order, "out"
    ),
    "totals": lambda df, order: series.cumulative(
        df, order, {"s": "value"}, {"p": "value"}, {"m": "value"}
    ),
    "fill": lambda df, order: series.fill_gaps(df, "value", order, "source"),
}


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("name", CALCULATIONS)
def test_blockwise_results_match_window_functions(readings, name, keys):
    blockwise_df = CALCULATIONS[name](readings, RowOrder("at", keys))
    assert "SinglePartition" not in get_physical_plan(blockwise_df)
    assert_rows(
        blockwise_df,
        collect_tuples(
            CALCULATIONS[name](readings, RowOrder("at", keys, small_groups=True))
        ),
    )


def test_hot_key_is_split_into_balanced_blocks(spark):
    df = spark.range(60_000).withColumn("key", F.expr("if(id < 30000, 0, id)"))
    block_sizes_df = (
        RangeBlocks(df, RowOrder("id", "key")).assign(df).groupBy(BLOCK_COLUMN).count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] < 60_000 / 12


def test_block_assignment_is_deterministic(spark):
    df = spark.range(60_000)
    first_df, second_df = (
        RangeBlocks(df, RowOrder("id")).assign(df).groupBy(BLOCK_COLUMN).count()
        for _ in range(2)
    )
    assert_rows(first_df, collect_tuples(second_df))


def test_row_numbering_scales_to_large_cluster_block_counts(spark, monkeypatch):
    monkeypatch.setattr("tablescope.operators.blocks.task_count", lambda df: 5000)
    input_df = spark.range(100_000)
    order = RowOrder(descending("id"))
    assert RangeBlocks(input_df, order).count == 20_000
    start_time = time.monotonic()
    assert (
        ordering.number_rows(input_df, order).filter("position + id = 100000").count()
        == 100_000
    )
    assert time.monotonic() - start_time < 30


def test_long_strings_are_sorted_without_truncation(table):
    rows = [(("a" if i < 500 else "b") * 300 + f"{i:04}", -i) for i in range(1500)]
    numbered_df = ordering.number_rows(
        table("text string, n int", rows[::-1]), RowOrder(["text", "n"])
    )
    assert numbered_df.filter("position = 1 - n").count() == 1500


@pytest.mark.parametrize(
    "text",
    [
        "repeat('é', 3000) || string(id * 7919 % 6000)",
        "repeat('a', 256)",
        "CASE id % 3 WHEN 0 THEN repeat('a', 700) WHEN 1 THEN repeat('b', 300) || string(id) END",
    ],
    ids=["one long prefix", "copies", "copies, a prefix and nulls"],
)
def test_strings_with_common_prefix_are_split_into_balanced_blocks(spark, text):
    df = spark.range(6000).withColumn("text", F.expr(text))
    order = RowOrder([descending("text"), "id"])
    assigned_df = (
        RangeBlocks(df, order, count=24).assign(df).orderBy(F.desc("text"), "id")
    )
    block_ids = [
        row[BLOCK_COLUMN] for row in assigned_df.select(BLOCK_COLUMN).collect()
    ]
    assert block_ids == sorted(block_ids)
    assert np.bincount(block_ids).max() < 6000 / 10


def test_series_operators_on_short_price_series(table):
    prices_df = table(
        "day int, close bigint, note string",
        [(1, 100, "a"), (2, 95, "b"), (3, None, "c"), (4, 120, "d")],
    )
    order = RowOrder("day")
    actual_df = series.moving_average(
        series.percent_change(prices_df, "close", order, "change"),
        "close",
        3,
        order,
        "mean",
    )
    expected = [(1, None, None), (2, -0.05, None), (3, None, None), (4, None, 215 / 3)]
    assert_rows(actual_df.select("day", "change", "mean"), expected)
    assert_rows(
        series.cumulative_sums(prices_df, order),
        [(1, 100, "a"), (2, 195, "b"), (3, None, "c"), (4, 315, "d")],
    )
    assert series.cumulative_sums(prices_df.limit(0), order).count() == 0
    with pytest.raises(ValueError, match="at least 1"):
        series.moving_average(prices_df, "close", 0, order, "mean")


def test_align_series_ignores_rows_not_in_index(table):
    index_df = table("day int", [1, 3, 5])
    rates_df = table("day int, rate double", [(2, 9.0), (3, 1.0), (4, 9.0)])
    aligned_df = series.align_series(
        index_df, rates_df, "rate", RowOrder("day"), source="source"
    )
    assert_rows(aligned_df, [(1, 1.0, "later"), (3, 1.0, "own"), (5, 1.0, "earlier")])


@pytest.mark.parametrize("n_rows", [0, 40, 3000])
def test_row_numbers_follow_mixed_sort_directions(table, n_rows):
    rng = random.Random(n_rows)
    rows = [
        (rng.choice([None, "a", "B", "🙂"]), rng.choice([None, NAN, -INF, 0.5]), i)
        for i in range(n_rows)
    ]
    df = table("a string, b double, id int", rows)
    sort_keys = [descending("a"), "b"]
    expected = [
        (row[2], position)
        for position, row in enumerate(
            collect_tuples(ordering.sort_rows(df, sort_keys, "id")), start=1
        )
    ]
    assert_rows(
        ordering.number_rows(df, RowOrder([*sort_keys, "id"])).select("id", "position"),
        expected,
    )


def test_n_largest_and_n_smallest_sort_nulls_last(table):
    df = table("id int, v int", [(1, None), (2, 5), (3, 5), (4, 1)])
    assert [row[0] for row in collect_tuples(ordering.n_largest(df, 9, "v", "id"))] == [
        2,
        3,
        4,
        1,
    ]
    assert [
        row[0] for row in collect_tuples(ordering.n_smallest(df, 9, "v", "id"))
    ] == [4, 2, 3, 1]
    assert collect_tuples(ordering.tail(df, 2, "id")) == [(3, 5, 1), (4, 1, 2)]


def test_large_tail_is_numbered_without_collect_list(spark):
    tail_df = ordering.tail(spark.range(5000), 2000, "id")
    assert "collect_list" not in get_physical_plan(tail_df)
    assert tail_df.filter("position = id - 2999").count() == 2000


def test_approximate_quantiles_stay_within_rank_error_bound(spark, folder):
    deals = [
        (deal["office"], deal["revenue"]) for deal in read_records(folder, "deals")
    ]
    revenues_by_office = group_by_first_column(
        [deal for deal in deals if deal[1] is not None and np.isfinite(deal[1])]
    )
    actual = collect_tuples(approximate_quantiles(spark, folder))
    assert len(actual) == 5 * len(revenues_by_office)
    for office, percentile, revenue, n_values in actual:
        ranks = (
            np.flatnonzero(np.sort(np.ravel(revenues_by_office[office])) == revenue) + 1
        )
        assert n_values == len(revenues_by_office[office])
        assert np.abs(ranks - n_values * percentile / 100).min() <= 0.001 * n_values + 1
