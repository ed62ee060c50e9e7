"""Sorting, row numbering and top-N selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablescope.functions.names import as_name_list, column, columns, require_columns
from tablescope.operators.blocks import window_spec, with_running_aggregates
from tablescope.operators.row_order import (
    RowOrder,
    SortKey,
    SortKeys,
    comes_after_sql,
    descending,
    sort_columns,
    sort_keys,
)
from tablescope.runtime.storage import materialize

# Tables known to have at most this many rows are numbered in a single task.
_MAX_SMALL_TABLE_ROWS = 1_000
# A bitmap page holds 64 words of 64 bits and takes 1 KB including their running counts.
_MOST_PAGES, _LEAST_ROWS_PER_PAGE = 1 << 17, 256


def sort_rows(
    df: DataFrame, keys: SortKeys, original_order: SortKeys = ()
) -> DataFrame:
    """Sort by multiple keys, each with its own direction, breaking ties by `original_order`."""
    keys = [*sort_keys(keys), *sort_keys(original_order)]
    require_columns(df, [key.name for key in keys])
    return df.orderBy(sort_columns(keys))


def number_rows(df: DataFrame, order: RowOrder, output: str = "position") -> DataFrame:
    """Add consecutive row numbers starting at 1, per group or across the whole table."""
    n_rows = None if order.small_groups else df.count()
    if n_rows is not None and n_rows > _MAX_SMALL_TABLE_ROWS:
        numbered = _number_by_bitmap(df, order, n_rows, output)
        return (
            with_running_aggregates(df, order, {output: (F.sum, F.lit(1))}, n_rows)
            if numbered is None
            else numbered
        )
    if order.partition_by:
        numbered = df.withColumn(output, F.row_number().over(window_spec(order)))
    else:
        numbered = _number_small_table(df, order.order_by, output)
    return numbered.withColumn(output, column(output).cast("bigint"))


def head(
    df: DataFrame, n: int, order_by: SortKeys, position_col: str = "position"
) -> DataFrame:
    """Return the first `n` rows, numbered from 1. Each task keeps only its local top `n`, avoiding a full sort."""
    return _number_top_n(
        _top_n(df, n, sort_keys(order_by)), n, sort_keys(order_by), position_col
    )


def tail(
    df: DataFrame, n: int, order_by: SortKeys, position_col: str = "position"
) -> DataFrame:
    """Return the last `n` rows, numbered from 1 in their original order."""
    keys = sort_keys(order_by)
    return _number_top_n(
        _top_n(df, n, [key.reversed() for key in keys]), n, keys, position_col
    )


def n_largest(
    df: DataFrame, n: int, name: str, tiebreakers: SortKeys = ()
) -> DataFrame:
    """Return the `n` rows with the highest values, numbered. Ties get distinct row numbers and nulls sort last."""
    return head(df, n, [descending(name), *sort_keys(tiebreakers)])


def n_smallest(
    df: DataFrame, n: int, name: str, tiebreakers: SortKeys = ()
) -> DataFrame:
    """Return the `n` rows with the lowest values, numbered. Ties get distinct row numbers and nulls sort last."""
    flagged = df.withColumn("_missing", column(name).isNull())
    return head(flagged, n, ["_missing", name, *sort_keys(tiebreakers)]).drop(
        "_missing"
    )


def head_per_group(
    df: DataFrame,
    n: int,
    keys: str | Sequence[str],
    order_by: SortKeys,
    position_col: str = "position",
) -> DataFrame:
    """Return the first `n` rows per group, numbered. Spark applies the group limit in each task before the shuffle."""
    window = window_spec(RowOrder(order_by, as_name_list(keys)))
    return df.withColumn(position_col, F.row_number().over(window)).filter(
        column(position_col) <= n
    )


def _top_n(df: DataFrame, n: int, keys: list[SortKey]) -> DataFrame:
    if n < 0:
        raise ValueError(f"Cannot take {n} rows")
    return sort_rows(df, keys).limit(n)


def _number_top_n(df: DataFrame, n: int, keys: list[SortKey], output: str) -> DataFrame:
    return (
        _number_small_table(df, keys, output)
        if n <= _MAX_SMALL_TABLE_ROWS
        else number_rows(materialize(df), RowOrder(keys), output)
    )


def _number_by_bitmap(
    df: DataFrame, order: RowOrder, n_rows: int, output: str
) -> DataFrame | None:
    """Number rows by an ascending integer key without shuffling them, using each key's rank in a bitmap of all keys.

    Returns None for any other ordering, or if keys are duplicated, null or too sparse to broadcast the bitmap.
    """
    require_columns(df, [key.name for key in order.keys])
    key = column(order.keys[0].name)
    if len(order.keys) > 1 or not order.keys[0].ascending:
        return None
    if not isinstance(df.select(key).schema[0].dataType, IntegralType):
        return None
    keyed = df.withColumn("_key", key.cast("bigint")).withColumn(
        "_page", F.expr("_key >> 12")
    )
    if keyed.agg(F.approx_count_distinct("_page")).first()[0] > min(
        n_rows // _LEAST_ROWS_PER_PAGE, _MOST_PAGES
    ):
        return None
    words = keyed.groupBy(F.expr("_key >> 6 AS word")).agg(
        F.expr("bit_or(1L << int(_key & 63)) AS bits")
    )
    words = materialize(words, "key-bitmap")
    if words.agg(F.sum(F.bit_count("bits"))).first()[0] != n_rows:
        return None
    pages = (
        with_running_aggregates(
            words, RowOrder("word"), {"total": (F.sum, F.bit_count("bits"))}
        )
        .groupBy(F.expr("word >> 6 AS _page"))
        .agg(
            F.expr("bit_or(1L << int(word & 63)) AS _filled"),
            F.sort_array(
                F.collect_list(F.struct("word", "bits", "total")), asc=False
            ).alias("words"),
        )
        .selectExpr("_page", "_filled", "words.bits AS _bits", "words.total AS _totals")
    )
    word_index = "bit_count(_filled >>> int((_key >> 6) & 63)) - 1"
    rank = F.expr(
        f"_totals[{word_index}] - bit_count(_bits[{word_index}] >>> int(_key & 63)) + 1"
    )
    ranked = keyed.join(
        F.broadcast(materialize(pages, "key-pages")), "_page"
    ).withColumn(output, rank)
    return ranked.drop("_key", *pages.columns)


def _number_small_table(df: DataFrame, keys: list[SortKey], output: str) -> DataFrame:
    """Number the rows of a table known to be small by collecting them into a single array and sorting it."""
    after = comes_after_sql(keys, "a.", "b.")
    before = comes_after_sql(keys, "b.", "a.")
    sorted_rows = F.expr(
        f"array_sort(_rows, (a, b) -> CASE WHEN {after} THEN 1 WHEN {before} THEN -1 ELSE 0 END)"
    )
    collected = df.agg(
        F.collect_list(
            F.struct(*columns(name for name in df.columns if name != output))
        ).alias("_rows")
    )
    return collected.select(F.posexplode(sorted_rows)).select(
        "col.*", (F.col("pos") + 1).alias(output)
    )
