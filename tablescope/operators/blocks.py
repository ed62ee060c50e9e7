"""Ordered window functions that scale to groups of any size, including the whole table.

A standard window processes each group in a single task. This module instead range-partitions the table into blocks
of roughly equal size and evaluates the window within each block. Only a block's last group can continue into the
next block, so only one partial aggregate, or that group's last few rows, is carried across a boundary.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tablescope.functions.names import (
    column,
    columns,
    pushdown_barrier,
    require_columns,
)
from tablescope.operators.columns import text_columns
from tablescope.operators.row_order import RowOrder, comes_after_sql, sort_columns
from tablescope.runtime.sizing import task_count

BLOCK_COLUMN = "_block"

Aggregate = Callable[[Column], Column]
WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]

_BLOCKS_PER_TASK = 4
_SAMPLES_PER_BLOCK = 16
_MAX_EXTRA_SAMPLES = 250_000
_FIRST_PREFIX, _PREFIX_GROWTH = 256, 4
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class RangeBlocks:
    """A range partitioner that splits a row order into consecutive blocks, numbered from 0.

    Boundaries are chosen from a sample of a few rows per block, as in Spark's own range partitioning. Sampling affects
    only balance, never results. The boundaries become literals in the plan, so task retries produce the same blocks.
    Blocks contain at least `wanted_rows` rows where the sample allows. `count` is the approximate number of blocks
    and defaults to a few per task.
    """

    def __init__(
        self,
        df: DataFrame,
        order: RowOrder,
        n_rows: int | None = None,
        wanted_rows: int = 0,
        count: int | None = None,
    ):
        self._order = order
        keys_df = df.select(columns(dict.fromkeys(key.name for key in order.keys)))
        # Without `wanted_rows`, boundaries need not be actual rows, so truncate long strings to keep the plan small.
        truncated_columns = (
            set()
            if wanted_rows
            else set(text_columns(keys_df)) - set(order.partition_by)
        )
        count = count or block_count(df)
        sample_size = max(
            count * _SAMPLES_PER_BLOCK, min(count * wanted_rows, _MAX_EXTRA_SAMPLES)
        )
        n_rows = keys_df.count() if n_rows is None else n_rows
        # PySpark ignores the `seed` keyword argument unless `fraction` is also passed by keyword.
        sampled_df = keys_df.sample(
            fraction=min(sample_size / max(n_rows, 1), 1.0), seed=0
        )
        sample = _sorted_sample(sampled_df, order, 2 * sample_size, truncated_columns)
        # With `wanted_rows`, every block but the last has at least this many rows, since it contains its sampled rows.
        self.least_rows = max(math.ceil(len(sample) / count), 1)
        self._last_rows = list(
            dict.fromkeys(sample[self.least_rows - 1 : -1 : self.least_rows])
        )
        self._key_types = keys_df.schema
        self.count = len(self._last_rows) + 1

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's block number using a binary search. Each step embeds only the boundaries it can reach."""
        is_after_boundary = F.expr(
            f"_boundary IS NOT NULL AND {comes_after_sql(self._order.keys, '', '_boundary.')}"
        )
        block = F.col(BLOCK_COLUMN)
        df = df.withColumn(BLOCK_COLUMN, F.lit(0))
        for bit in reversed(range((self.count - 1).bit_length())):
            step = 1 << bit
            boundaries = _rows_to_literal(
                self._last_rows[step - 1 :: 2 * step], self._key_types
            )
            df = df.withColumn(
                "_boundary", F.get(boundaries, F.shiftright(block, bit + 1))
            )
            df = df.withColumn(
                BLOCK_COLUMN, F.when(is_after_boundary, block + step).otherwise(block)
            )
        return df.drop("_boundary")

    def open_groups(self, df: DataFrame) -> DataFrame:
        """Filter the output of `assign` to each block's last group, which may continue into the next block."""
        if not self._order.partition_by:
            return df
        group_schema = StructType(
            [self._key_types[name] for name in dict.fromkeys(self._order.partition_by)]
        )
        boundary = F.get(
            _rows_to_literal(self._last_rows, group_schema), F.col(BLOCK_COLUMN)
        )
        is_boundary_group = F.struct(*columns(group_schema.names)) == boundary
        return df.withColumn(
            BLOCK_COLUMN, pushdown_barrier(F.col(BLOCK_COLUMN))
        ).filter(is_boundary_group)

    def window(
        self,
        df: DataFrame,
        carry_df: DataFrame,
        last_block: Column,
        build_columns: WindowColumns,
    ) -> DataFrame:
        """Evaluate a window per block, prepending each `carry_df` row to the later blocks up to `last_block`."""
        block = F.col(BLOCK_COLUMN)
        carry_df = (
            carry_df.withColumns(
                {"_origin": block, "_own": F.lit(False), "_until": last_block}
            )
            .withColumn(BLOCK_COLUMN, F.explode(F.sequence(block + 1, "_until")))
            .drop("_until")
        )
        base_df = df.withColumns({"_origin": block, "_own": F.lit(True)})
        window = Window.partitionBy(
            BLOCK_COLUMN, *columns(self._order.partition_by)
        ).orderBy("_origin", *sort_columns(self._order.order_by))
        windowed_df = base_df.unionByName(
            carry_df, allowMissingColumns=True
        ).withColumns(dict(build_columns(window)))
        return windowed_df.filter("_own").drop(BLOCK_COLUMN, "_origin", "_own")


def block_count(df: DataFrame) -> int:
    """Return the number of blocks needed to distribute `df` evenly across its tasks."""
    return _BLOCKS_PER_TASK * task_count(df)


def window_spec(order: RowOrder) -> WindowSpec:
    """Return the standard window spec for `order`, which processes each group in a single task."""
    return Window.partitionBy(*columns(order.partition_by)).orderBy(
        *sort_columns(order.order_by)
    )


def with_running_aggregates(
    df: DataFrame,
    order: RowOrder,
    agg_specs: Mapping[str, tuple[Aggregate, Column]],
    n_rows: int | None = None,
) -> DataFrame:
    """Add a running aggregate for each entry in `agg_specs`, from the start of the group through the current row.

    Each aggregate must give the same result when applied to its own partial results, as `sum`, `product`,
    `min` and `max` do. `df` is scanned several times, so materialize it first if it is expensive to compute.
    """
    require_columns(df, [key.name for key in order.keys])
    input_names = {name: f"_input_{index}" for index, name in enumerate(agg_specs)}
    input_df = df.withColumns(
        {input_names[name]: value for name, (_, value) in agg_specs.items()}
    )
    aggregates = {
        name: aggregate(F.col(input_names[name]))
        for name, (aggregate, _) in agg_specs.items()
    }

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            name: aggregate.over(running_window)
            for name, aggregate in aggregates.items()
        }

    if order.small_groups:
        return input_df.withColumns(build_columns(window_spec(order))).drop(
            *input_names.values()
        )
    blocks = RangeBlocks(df, order, n_rows)
    input_df = blocks.assign(input_df)
    partials_df = (
        blocks.open_groups(input_df)
        .groupBy(BLOCK_COLUMN, *columns(order.partition_by))
        .agg(
            *(
                aggregate.alias(input_names[name])
                for name, aggregate in aggregates.items()
            )
        )
    )
    # Each block has at most one partial aggregate row, so a single task can accumulate them into per-block carry rows.
    single_partition_key = F.col(BLOCK_COLUMN) < blocks.count
    group_window = Window.partitionBy(
        single_partition_key, *columns(order.partition_by)
    ).orderBy(BLOCK_COLUMN)
    carry_df = partials_df.withColumns(
        {
            input_names[name]: total
            for name, total in build_columns(group_window).items()
        }
    )
    next_partial_block = F.lead(BLOCK_COLUMN, default=blocks.count).over(
        Window.partitionBy(single_partition_key).orderBy(BLOCK_COLUMN)
    )
    return blocks.window(input_df, carry_df, next_partial_block, build_columns).drop(
        *input_names.values()
    )


def with_trailing_window(
    df: DataFrame,
    order: RowOrder,
    name: str,
    lookback: int,
    build_columns: WindowColumns,
) -> DataFrame:
    """Add window columns that read the column `name` from at most `lookback` preceding rows in the group."""
    require_columns(df, [key.name for key in order.keys])
    if order.small_groups:
        return df.withColumns(dict(build_columns(window_spec(order))))
    blocks = RangeBlocks(df, order, wanted_rows=lookback)
    assigned_df = blocks.assign(df)
    reverse_window = Window.partitionBy(BLOCK_COLUMN).orderBy(
        *sort_columns(order.reversed().order_by)
    )
    carry_df = (
        blocks.open_groups(assigned_df)
        .withColumn("_from_end", F.row_number().over(reverse_window))
        .filter(F.col("_from_end") <= lookback)
        .select(
            columns(
                dict.fromkeys([BLOCK_COLUMN, name, *(key.name for key in order.keys)])
            )
        )
    )
    lookback_blocks = min(max(math.ceil(lookback / blocks.least_rows), 1), blocks.count)
    return blocks.window(
        assigned_df, carry_df, F.col(BLOCK_COLUMN) + lookback_blocks, build_columns
    )


def _sorted_sample(
    sampled_df: DataFrame,
    order: RowOrder,
    max_rows: int,
    truncated_columns: Collection[str],
) -> list[str]:
    """Collect the sorted sample keys as JSON, trimming `truncated_columns` to prefixes that still separate blocks.

    Strings whose prefix occurs more than `_SAMPLES_PER_BLOCK` times are collected again with a longer prefix.
    """
    lengths, max_length = (
        dict.fromkeys(truncated_columns, F.lit(_FIRST_PREFIX)),
        _FIRST_PREFIX,
    )
    while True:
        keys_df = sampled_df.withColumns(
            {name: F.left(column(name), length) for name, length in lengths.items()}
        )
        keys_df = (
            keys_df.orderBy(sort_columns(order.keys))
            .limit(max_rows)
            .select(F.to_json(F.struct("*"), _MICROSECOND_TIMESTAMP_OPTIONS))
        )
        sample = [row[0] for row in keys_df.collect()]
        hot_prefixes = {
            name: prefixes
            for name in truncated_columns
            if (prefixes := _hot_prefixes(sample, name, max_length))
        }
        if not hot_prefixes:
            return sample
        for name, prefixes in hot_prefixes.items():
            has_hot_prefix = F.left(column(name), F.lit(max_length)).isin(prefixes)
            lengths[name] = F.when(
                has_hot_prefix, max_length * _PREFIX_GROWTH
            ).otherwise(lengths[name])
        max_length *= _PREFIX_GROWTH


def _hot_prefixes(sample: list[str], name: str, length: int) -> list[str]:
    counts = Counter(json.loads(row).get(name) or "" for row in sample)
    return [
        prefix
        for prefix, count in counts.items()
        if len(prefix) == length and count > _SAMPLES_PER_BLOCK
    ]


def _rows_to_literal(json_rows: list[str], schema: StructType) -> Column:
    return F.from_json(
        F.lit(f"[{','.join(json_rows)}]"),
        ArrayType(schema),
        _MICROSECOND_TIMESTAMP_OPTIONS,
    )
