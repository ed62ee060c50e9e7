"""Window calculations over ordered rows: percent change, moving averages, running totals and gap filling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tablescope.functions.names import column, columns, require_columns
from tablescope.functions.numeric import relative_change
from tablescope.operators.blocks import with_running_aggregates, with_trailing_window
from tablescope.operators.columns import numeric_columns, require_numeric
from tablescope.operators.row_order import RowOrder
from tablescope.operators.skew import lookup_join


def percent_change(
    df: DataFrame, name: str, order: RowOrder, output: str, zero_within: float = 0.0
) -> DataFrame:
    """Add `(value - previous) / previous`; null for a group's first row, a null operand or a zero denominator."""
    require_numeric(df, [name])
    value = column(name).cast("double")
    return with_trailing_window(
        df,
        order,
        name,
        1,
        lambda window: {
            output: relative_change(value, F.lag(value).over(window), zero_within)
        },
    )


def moving_average(
    df: DataFrame, name: str, length: int, order: RowOrder, output: str
) -> DataFrame:
    """Add the mean over a trailing window of `length` rows, treating preceding nulls as 0.

    The result is null until the window is full, and wherever the current row's value is null.
    """
    if length < 1:
        raise ValueError(f"A moving average needs a length of at least 1, not {length}")
    require_numeric(df, [name])
    value = column(name).cast("double")

    def compute_average(window: WindowSpec) -> dict[str, Column]:
        is_complete = value.isNotNull() & (F.row_number().over(window) >= length)
        return {
            output: F.when(
                is_complete,
                F.sum(value).over(window.rowsBetween(1 - length, 0)) / length,
            )
        }

    return with_trailing_window(df, order, name, length - 1, compute_average)


def cumulative(
    df: DataFrame,
    order: RowOrder,
    sums: Mapping[str, str] | None = None,
    products: Mapping[str, str] | None = None,
    peaks: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums, products and maxima in one shuffle; each mapping is from output to input column.

    A null input produces null for that row without resetting the running aggregate.
    """
    agg_specs = {
        output: (agg_func, name)
        for agg_func, outputs in ((F.sum, sums), (F.product, products), (F.max, peaks))
        for output, name in (outputs or {}).items()
    }
    require_numeric(df, [name for _, name in agg_specs.values()])
    if not agg_specs:
        return df
    temp_cols = {output: f"_running_{i}" for i, output in enumerate(agg_specs)}
    running_aggs = {
        temp_cols[output]: (agg_func, column(name))
        for output, (agg_func, name) in agg_specs.items()
    }
    masked = {
        output: F.when(column(name).isNotNull(), F.col(temp_cols[output]))
        for output, (_, name) in agg_specs.items()
    }
    return (
        with_running_aggregates(df, order, running_aggs)
        .withColumns(masked)
        .drop(*temp_cols.values())
    )


def cumulative_sums(df: DataFrame, order: RowOrder) -> DataFrame:
    """Replace each numeric column, except partition and sort keys, with its running sum; others are unchanged."""
    key_cols = {key.name for key in order.keys}
    return cumulative(
        df,
        order,
        sums={name: name for name in numeric_columns(df) if name not in key_cols},
    )


def fill_gaps(
    df: DataFrame, name: str, order: RowOrder, source: str | None = None
) -> DataFrame:
    """Forward-fill nulls within each group, then backward-fill any that remain.

    `source` names an optional column that records each value's origin: `own`, `earlier`, `later` or `none`.
    """
    require_columns(df, [name])
    if not all(key.ascending for key in order.order_by):
        raise ValueError("Gaps are filled along ascending columns only")
    value = column(name)
    position = F.struct(*columns(key.name for key in order.order_by))
    observation = F.when(
        value.isNotNull(), F.struct(position.alias("position"), value.alias("value"))
    )
    filled = with_running_aggregates(df, order, {"_earlier": (F.max, observation)})
    filled = with_running_aggregates(
        filled, order.reversed(), {"_later": (F.min, observation)}
    )
    candidates = {
        "own": value,
        "earlier": F.col("_earlier.value"),
        "later": F.col("_later.value"),
    }
    updates = {name: F.coalesce(*candidates.values())}
    if source:
        labels = (
            F.when(candidate.isNotNull(), label)
            for label, candidate in candidates.items()
        )
        updates[source] = F.coalesce(*labels, F.lit("none"))
    return filled.withColumns(updates).drop("_earlier", "_later")


def align_series(
    index: DataFrame,
    series: DataFrame,
    name: str,
    order: RowOrder,
    default: float | Column = 0.0,
    source: str | None = None,
) -> DataFrame:
    """Align `series` to `index` with an exact-match left join on the sort keys.

    Gaps are filled as in `fill_gaps` and then with `default`. This is not an as-of join: values whose
    keys are missing from `index` are never used. `series` must have at most one row per key.
    """
    join_keys = [key.name for key in order.order_by]
    joined = lookup_join(index, series.select(columns([*join_keys, name])), join_keys)
    return fill_gaps(joined, name, order, source).withColumn(
        name, F.coalesce(column(name), F.lit(default))
    )
