"""Select, drop, rename, add and update columns."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from tablescope.functions.names import as_name_list, column, columns, require_columns
from tablescope.functions.numeric import finite


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def floating_columns(df: DataFrame) -> list[str]:
    """Return the names of the floating-point columns, which can contain NaN or infinity."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def require_numeric(df: DataFrame, names: Iterable[str]) -> None:
    """Raise `ValueError` if a column is missing, or `TypeError` if it is not numeric."""
    names = list(names)
    require_columns(df, names)
    non_numeric = sorted(set(names) - set(numeric_columns(df)))
    if non_numeric:
        raise TypeError(f"Columns {non_numeric} are not numeric")


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns in the given order, ignoring missing ones."""
    return df.select(columns(name for name in names if name in df.columns))


def drop_columns(df: DataFrame, *names: str | Iterable[str]) -> DataFrame:
    """Drop columns given as names or lists of names, ignoring missing ones."""
    names_to_drop = {name for group in names for name in as_name_list(group)}
    return select_columns(
        df, [name for name in df.columns if name not in names_to_drop]
    )


def drop_columns_containing(df: DataFrame, substring: str) -> DataFrame:
    """Drop every column whose name contains `substring`."""
    return drop_columns(df, [name for name in df.columns if substring in name])


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename a column. Unlike `withColumnRenamed`, raise if `old` is missing or another column is named `new`."""
    require_columns(df, [old])
    if new != old and new in df.columns:
        raise ValueError(f"The table already has a column {new!r}")
    return df.withColumnRenamed(old, new)


def add_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a computed column, replacing any existing column with the same name."""
    return df.withColumn(name, value)


def update_column(
    df: DataFrame, name: str, update: Callable[[Column], Column]
) -> DataFrame:
    """Replace an existing column with the result of applying `update` to it."""
    require_columns(df, [name])
    return df.withColumn(name, update(column(name)))


def add_constant(df: DataFrame, names: str | Iterable[str], amount: float) -> DataFrame:
    """Add `amount` to the named columns, leaving nulls and non-numeric columns unchanged."""
    return _update_numeric(df, as_name_list(names), lambda value: value + amount)


def multiply(df: DataFrame, names: str | Iterable[str], factor: float) -> DataFrame:
    """Multiply the named columns by `factor`, leaving nulls and non-numeric columns unchanged."""
    return _update_numeric(df, as_name_list(names), lambda value: value * factor)


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.withColumns({name: finite(name) for name in floating_columns(df)})


def _update_numeric(
    df: DataFrame, names: list[str], update: Callable[[Column], Column]
) -> DataFrame:
    require_columns(df, names)
    return df.withColumns(
        {name: update(column(name)) for name in numeric_columns(df) if name in names}
    )
