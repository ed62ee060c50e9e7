"""Grouped and global aggregations. All of them use map-side partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.names import as_name_list, column, columns, require_columns
from tablescope.operators.cleaning import keep_first
from tablescope.operators.columns import require_numeric
from tablescope.operators.ordering import head, number_rows
from tablescope.operators.row_order import RowOrder, SortKeys
from tablescope.runtime.storage import materialize

AGGREGATES = {
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "avg": F.avg,
    "std": F.stddev_pop,
}


def group_aggregate(
    df: DataFrame,
    keys: str | Sequence[str],
    values: str | Sequence[str],
    aggregates: Sequence[str] = tuple(AGGREGATES),
    count: str | None = None,
    empty_as_zero: bool = False,
) -> DataFrame:
    """Apply each aggregate to each value column per group, returning doubles named `<column>_<aggregate>`.

    Null values are ignored, null keys form their own group, and `std` is the population standard deviation. A group
    with no non-null values gets 0 for `sum` and null for the other aggregates, or 0 for all with `empty_as_zero`.
    If set, `count` names an output column for each group's row count.
    """
    keys, values = as_name_list(keys), as_name_list(values)
    require_columns(df, keys)
    require_numeric(df, values)
    unknown = [name for name in aggregates if name not in AGGREGATES]
    if unknown:
        raise ValueError(f"Unknown aggregates {unknown}; use any of {list(AGGREGATES)}")

    def build_aggregate(value: str, aggregate: str) -> Column:
        result = AGGREGATES[aggregate](column(value).cast("double"))
        if empty_as_zero or aggregate == "sum":
            result = F.coalesce(result, F.lit(0.0))
        return result.alias(f"{value}_{aggregate}")

    count_exprs = [F.count("*").alias(count)] if count else []
    return df.groupBy(columns(keys)).agg(
        *count_exprs,
        *(build_aggregate(value, name) for value in values for name in aggregates),
    )


def rank_groups(
    summary: DataFrame, order_by: SortKeys, within: str | Sequence[str] = ()
) -> DataFrame:
    """Add a `position` row number to a grouped summary. Scales to any number of groups."""
    return number_rows(materialize(summary, "groups"), RowOrder(order_by, within))


def column_totals(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one row per column with its row count (`n_rows`) and non-null count (`n_values`), in a single scan.

    The numeric `measures` also get a `total`, an `average` that ignores nulls, and an
    `average_all_rows` that treats nulls as 0.
    """
    require_numeric(df, measures)
    n_rows = F.count("*")

    def summarize_column(name: str) -> Column:
        n_values = F.count(column(name))
        total = average_all_rows = F.lit(None).cast("double")
        if name in measures:
            total = F.coalesce(F.sum(column(name).cast("double")), F.lit(0.0))
            average_all_rows = total / F.greatest(n_rows, F.lit(1))
        return F.struct(
            F.lit(name).alias("column_name"),
            n_rows.alias("n_rows"),
            n_values.alias("n_values"),
            total.alias("total"),
            F.try_divide(total, n_values).alias("average"),
            average_all_rows.alias("average_all_rows"),
        )

    return df.agg(
        F.array(*map(summarize_column, df.columns)).alias("summaries")
    ).select(F.inline("summaries"))


def unique_values(
    df: DataFrame,
    names: str | Sequence[str],
    order_by: str,
    first_seen_column: str = "first_seen",
) -> DataFrame:
    """Return the distinct values or tuples, including null, ranked by their minimum `order_by` value."""
    require_columns(df, [*as_name_list(names), order_by])
    return rank_groups(
        df.groupBy(columns(as_name_list(names))).agg(
            F.min(column(order_by)).alias(first_seen_column)
        ),
        first_seen_column,
    )


def modes(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each column's non-null modes, including ties, as `column_name`, `mode_value` and `frequency`."""
    require_columns(df, names)
    unpivoted_df = df.select(
        F.posexplode(F.array(*(value.cast("string") for value in columns(names))))
    )
    counts = (
        unpivoted_df.filter(F.col("col").isNotNull())
        .groupBy("pos", "col")
        .agg(F.count("*").alias("frequency"))
    )
    max_count_per_column = counts.groupBy("pos").agg(
        F.max("frequency").alias("frequency")
    )
    return counts.join(F.broadcast(max_count_per_column), ["pos", "frequency"]).select(
        F.lit(list(names))[F.col("pos")].alias("column_name"),
        F.col("col").alias("mode_value"),
        "frequency",
    )


def row_with_minimum(
    df: DataFrame, name: str, ties: str, per: str | Sequence[str] = ()
) -> DataFrame:
    """Return the row with the minimum non-null value, per group or overall, breaking ties by ascending `ties`."""
    non_null_df = df.filter(column(name).isNotNull())
    if not per:
        return head(non_null_df, 1, [name, ties], "_position").drop("_position")
    return keep_first(non_null_df, [name, ties], as_name_list(per))


def value_shares(df: DataFrame, name: str, count: str = "count") -> DataFrame:
    """Return the count of each non-null value and its `share` of all rows. The denominator includes nulls."""
    require_columns(df, [name])
    counts = df.groupBy(column(name)).agg(F.count("*").alias(count))
    total = counts.agg(F.sum(column(count))).scalar()
    return counts.filter(column(name).isNotNull()).withColumn(
        "share", column(count) / total
    )
