"""Row filters. Comparisons with null never match, and invalid input raises instead of returning an empty result."""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.conditions import count_nulls
from tablescope.functions.dates import DateRange
from tablescope.functions.names import column, require_columns
from tablescope.functions.text import like_ignoring_case

# A filter validates itself against a DataFrame's schema and returns the predicate to apply.
RowFilter = Callable[[DataFrame], Column]

COMPARISONS = {
    "==": operator.eq,
    "!=": operator.ne,
    ">": operator.gt,
    "<": operator.lt,
    ">=": operator.ge,
    "<=": operator.le,
}


def filter_rows(df: DataFrame, row_filter: RowFilter) -> DataFrame:
    """Return the rows that match `row_filter`."""
    return df.filter(row_filter(df))


def tag_rows(
    df: DataFrame, label_col: str, filters: Mapping[str, RowFilter]
) -> DataFrame:
    """Emit each row once per matching filter, with the filter name in `label_col`. The input is scanned once."""
    conditions = {name: row_filter(df) for name, row_filter in filters.items()}
    labels = F.explode(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
    matched = df.filter(reduce(operator.or_, conditions.values(), F.lit(False)))
    return matched.select(labels.alias(label_col), "*").filter(
        column(label_col).isNotNull()
    )


def all_of(conditions: Iterable[tuple[str, str, Any]]) -> RowFilter:
    """Match rows that satisfy every (column, comparison, value) condition, such as `("price", "<", 30)`."""
    conditions = list(conditions)
    unknown = [
        comparison for _, comparison, _ in conditions if comparison not in COMPARISONS
    ]
    if unknown:
        raise ValueError(
            f"Unknown comparisons {unknown}; use any of {list(COMPARISONS)}"
        )
    predicates = (
        COMPARISONS[comparison](column(name), F.lit(value))
        for name, comparison, value in conditions
    )
    return _checked_filter(
        [name for name, _, _ in conditions],
        reduce(operator.and_, predicates, F.lit(True)),
    )


def sql_condition(condition: str) -> RowFilter:
    """Match rows that satisfy a Spark SQL condition, such as `price > 30 AND state == 'RI'`."""

    def build_predicate(df: DataFrame) -> Column:
        try:
            df.filter(condition)
        except AnalysisException as error:
            raise ValueError(
                f"Faulty condition {condition!r}: {error.getMessage()}"
            ) from error
        return F.expr(condition)

    return build_predicate


def text_like(name: str, pattern: str) -> RowFilter:
    """Match rows against a case-insensitive `LIKE` pattern on column `name`."""
    return _checked_filter([name], like_ignoring_case(name, pattern))


def is_null(name: str) -> RowFilter:
    """Match rows where column `name` is null."""
    return _checked_filter([name], column(name).isNull())


def dated_within(name: str, period: DateRange) -> RowFilter:
    """Match rows whose date or timestamp falls within `period`."""
    return _checked_filter([name], period.covers(name))


def not_null(how: str = "any", subset: Sequence[str] | None = None) -> RowFilter:
    """Exclude rows where `any` or `all` of the `subset` columns are null. Checks every column by default."""
    if how not in ("any", "all"):
        raise ValueError(f"Unknown rule {how!r}; use 'any' or 'all'")

    def build_predicate(df: DataFrame) -> Column:
        names = list(subset or df.columns)
        require_columns(df, names)
        if how == "all":
            return count_nulls(names) < len(names)
        return reduce(operator.and_, (column(name).isNotNull() for name in names))

    return build_predicate


def _checked_filter(required_cols: list[str], condition: Column) -> RowFilter:
    def build_predicate(df: DataFrame) -> Column:
        require_columns(df, required_cols)
        return condition

    return build_predicate
