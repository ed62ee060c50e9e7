"""Helpers for referencing columns by exact name and embedding small collection literals in a query plan."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so dots and spaces in uploaded headers are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Convert an exact column name to a `Column`, passing expressions through unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def columns(values: Iterable[ColumnOrName]) -> list[Column]:
    """Apply `column` to each name or expression."""
    return [column(value) for value in values]


def as_name_list(names: str | Iterable[str]) -> list[str]:
    """Normalize a single name or an iterable of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise `ValueError` if `df` is missing any of the given columns."""
    available_cols = df.columns
    missing_cols = [name for name in names if name not in available_cols]
    if missing_cols:
        raise ValueError(
            f"Unknown columns {missing_cols}; the table has {available_cols}"
        )


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal that is sent to the JVM in a single call, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def pushdown_barrier(value: Column) -> Column:
    """Wrap an expression in a single-row generator to block predicate pushdown, for use in `withColumn`.

    Spark inlines an expression into every filter pushed below it. This repeats expensive work such as parsing,
    and the copies multiply across chained projections. Filters on a generator's output are not pushed down.
    """
    return F.explode(F.array(value))
