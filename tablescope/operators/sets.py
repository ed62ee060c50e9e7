"""Table unions and key intersections."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.names import as_name_list, column, columns


def concat_tables(*tables: DataFrame) -> DataFrame:
    """Union tables by column name. Columns appear in first-seen order, and missing columns are filled with null."""
    if not tables:
        raise ValueError("There are no tables to stack")
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def concat_labelled(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables as in `concat_tables`, with a leading `label_col` column identifying each row's source table."""
    return concat_tables(
        *(
            table.select(F.lit(name).alias(label_col), "*")
            for name, table in tables.items()
        )
    )


def keys_in_all(
    df: DataFrame, keys: str | Sequence[str], subsets: Mapping[str, Column]
) -> DataFrame:
    """Return the keys that occur in every subset of the rows, with one row count column per subset.

    Uses a single scan and aggregation instead of intersecting the subsets one by one.
    """
    counts = [F.count_if(predicate).alias(name) for name, predicate in subsets.items()]
    key_counts = (
        df.filter(reduce(or_, subsets.values()))
        .groupBy(columns(as_name_list(keys)))
        .agg(*counts)
    )
    return key_counts.filter(reduce(and_, (column(name) > 0 for name in subsets)))
