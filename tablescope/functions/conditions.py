"""Conditional expressions and row-wise null counts."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablescope.functions.names import ColumnOrName, column


def if_else(condition: Column | str, if_true: Any, if_false: Any) -> Column:
    """Return `if_true` where the condition (a column or SQL string) is true, and `if_false` where it is false or null."""
    predicate = F.expr(condition) if isinstance(condition, str) else condition
    return F.when(predicate, if_true).otherwise(if_false)


def bucketize(
    value: ColumnOrName, thresholds: Mapping[str, float], otherwise: str
) -> Column:
    """Return the label of the highest threshold the value exceeds, or `otherwise` if it exceeds none or is null."""
    label = F.lit(otherwise)
    for name in sorted(thresholds, key=thresholds.get):
        label = if_else(column(value) > thresholds[name], name, label)
    return label


def count_nulls(cols: Iterable[ColumnOrName]) -> Column:
    """Count the nulls in each row across the given columns."""
    return sum((column(col).isNull().cast("int") for col in cols), F.lit(0))
