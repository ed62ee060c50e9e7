"""Numeric expressions with well-defined handling of null, non-finite and zero values."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablescope.functions.names import ColumnOrName, column


def is_finite(value: ColumnOrName) -> Column:
    """Check whether the value is finite, preserving nulls. NaN yields false because Spark orders it above infinity."""
    return F.abs(column(value).cast("double")) < float("inf")


def all_finite(cols: Iterable[ColumnOrName]) -> Column:
    """Return true where all columns are non-null and finite, otherwise false."""
    return F.coalesce(reduce(and_, map(is_finite, cols), F.lit(True)), F.lit(False))


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), column(value))


def positive_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return F.when(is_finite(value) & (column(value) > 0), column(value))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, returning 0 where the denominator is 0."""
    return F.when(column(denominator) == 0, 0.0).otherwise(
        F.try_divide(column(numerator), column(denominator))
    )


def divide_above(
    numerator: ColumnOrName, denominator: ColumnOrName, threshold: float
) -> Column:
    """Divide, returning null where the denominator is below `threshold` to avoid dividing by floating-point noise."""
    return F.when(
        column(denominator) >= threshold,
        F.try_divide(column(numerator), column(denominator)),
    )


def relative_change(
    value: Column, previous: Column, zero_within: float = 0.0
) -> Column:
    """Return `(value - previous) / previous`, or null if `previous` is within `zero_within` of 0."""
    return F.when(
        F.abs(previous) > zero_within, F.try_divide(value - previous, previous)
    )


def clip_lower(value: ColumnOrName, lower_bound: float) -> Column:
    """Clip values to a minimum of `lower_bound`. Unlike `greatest`, this preserves nulls."""
    return F.when(column(value) <= lower_bound, lower_bound).otherwise(column(value))


def round_half_even(value: ColumnOrName, decimals: int = 0) -> Column:
    """Round to `decimals` places using half-even (banker's) rounding."""
    return F.rint(column(value)) if decimals == 0 else F.bround(column(value), decimals)


def to_money(value: ColumnOrName, whole_digits: int = 8) -> Column:
    """Cast to a decimal with scale 2, rounding half away from zero. Non-finite or overflowing values become null."""
    return finite(value).try_cast(f"decimal({whole_digits + 2},2)")


def format_decimals(value: ColumnOrName, decimals: int) -> Column:
    """Format a number as a string with a fixed number of decimal places, preserving nulls."""
    number = column(value).cast("double")
    return F.when(number.isNotNull(), F.format_string(f"%.{decimals}f", number))


def format_percent(share: ColumnOrName, decimals: int = 2) -> Column:
    """Format a fraction as a percentage string, such as `7.50%` for 0.075."""
    return F.concat(format_decimals(column(share) * 100, decimals), F.lit("%"))


def array_sum(values: ColumnOrName) -> Column:
    """Sum an array in element order, so the floating-point result is deterministic."""
    return F.aggregate(column(values), F.lit(0.0), lambda acc, value: acc + value)


def l2_normalize(vector: ColumnOrName) -> Column:
    """Scale a numeric array to unit L2 norm, leaving zero vectors unchanged."""
    values = column(vector).cast("array<double>")
    norm = F.sqrt(array_sum(F.transform(values, lambda value: value * value)))
    return F.zip_with(values, F.array_repeat(norm, F.size(values)), safe_divide)


def seeded_uniform(seed: int, *keys: ColumnOrName) -> Column:
    """Hash the seed and keys to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (
        F.shiftrightunsigned(F.xxhash64(*map(column, keys), F.lit(seed)), 12) + 0.5
    ) / 2.0**52
