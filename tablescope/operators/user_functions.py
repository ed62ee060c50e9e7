"""Python UDFs over values or rows, for logic that built-in column expressions cannot express."""

from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tablescope.functions.names import ColumnOrName, column, columns, require_columns
from tablescope.operators.columns import text_columns
from tablescope.runtime.batches import to_python


def cell_function(
    func: Callable[[Any], Any], col: ColumnOrName, result_type: str
) -> Column:
    """Return a UDF expression that calls `func` on each non-null value. Values are transferred in Arrow batches."""
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    @F.arrow_udf(data_type)
    def apply_to_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [None if value is None else func(value) for value in to_python(batch)],
            arrow_type,
        )

    return apply_to_batch(column(col))


def row_function(
    func: Callable[[dict], Any], col_names: Sequence[str], result_type: str
) -> Column:
    """Return a UDF expression that calls `func` on a dict of the given columns, passing nulls as None."""
    return cell_function(func, F.struct(*columns(col_names)), result_type)


def apply_to_text(
    df: DataFrame,
    col_name: str,
    func: Callable[[str], Any],
    result_type: str = "string",
    output: str | None = None,
) -> DataFrame:
    """Apply `func` to a string column's non-null values. Return `df` unchanged if there is no such string column."""
    if col_name not in text_columns(df):
        return df
    return df.withColumn(output or col_name, cell_function(func, col_name, result_type))


def apply_to_rows(
    df: DataFrame,
    output: str,
    func: Callable[[dict], Any],
    result_type: str,
    input_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Add a column by applying `func` to each row. Pass `input_cols` to avoid serializing other columns to Python."""
    input_cols = list(input_cols or df.columns)
    require_columns(df, input_cols)
    return df.withColumn(output, row_function(func, input_cols, result_type))
