"""Strict parsers for string cells. Spark's built-in casts trim whitespace and accept values such as `1d` or `yes`."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablescope.functions.names import ColumnOrName, column
from tablescope.functions.numeric import finite
from tablescope.functions.text import SPACE

# Recognized tokens for null and boolean values.
NULL_TOKENS = ("", "NA", "NaN")
TRUE_TOKENS = ("1", "t", "T", "true", "True", "TRUE")
FALSE_TOKENS = ("0", "f", "F", "false", "False", "FALSE")

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?\z"
_NUMBER_PATTERN = r"\A[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:inf(?:inity)?|nan))\z"
_CSV_FIELD_PATTERN = rf'{SPACE}*+("(?:[^"]++|"")*+"|[^",]*+),'


def null_if_missing(
    cell: ColumnOrName, null_tokens: Sequence[str] = NULL_TOKENS
) -> Column:
    """The cell, or null if it is one of the spellings of a missing value."""
    return (
        F.when(~column(cell).isin(*null_tokens), column(cell))
        if null_tokens
        else column(cell)
    )


def parse_int(cell: ColumnOrName) -> Column:
    """Parse optionally signed digits as a 64-bit integer, or return null if invalid."""
    return F.when(column(cell).rlike(_INTEGER_PATTERN), column(cell).try_cast("bigint"))


def parse_float(cell: ColumnOrName) -> Column:
    """Parse a finite number in decimal or scientific notation, or return null if invalid."""
    return F.when(
        column(cell).rlike(_DECIMAL_PATTERN), finite(column(cell).try_cast("double"))
    )


def parse_whole(cell: ColumnOrName) -> Column:
    """Parse like `parse_int`, but also accept integers written as `12.0` or `2.5e4`.

    The integer check uses the digits, because a double cannot distinguish `1.00000000000000000001` from 1.
    """
    text = column(cell)
    integer_part, fractional_part, exponent = (
        F.regexp_extract(text, _DECIMAL_PATTERN, group) for group in (1, 2, 3)
    )
    n_significant_digits = F.length(
        F.rtrim(F.concat(integer_part, fractional_part), F.lit("0"))
    )
    n_integer_digits = F.length(integer_part) + F.coalesce(
        exponent.try_cast("double"), F.lit(0.0)
    )
    integer_value = F.when(n_significant_digits == 0, 0).when(
        n_significant_digits <= n_integer_digits,
        text.try_cast("decimal(38,0)").try_cast("bigint"),
    )
    return F.coalesce(
        parse_int(text), F.when(parse_float(text).isNotNull(), integer_value)
    )


def parse_bool(cell: ColumnOrName) -> Column:
    """Parse a true or false token as a boolean, or return null if unrecognized."""
    return F.when(column(cell).isin(*TRUE_TOKENS), True).when(
        column(cell).isin(*FALSE_TOKENS), False
    )


def is_number(cell: ColumnOrName) -> Column:
    """Check whether the cell is a decimal number, or an infinity or NaN token as found in floating-point exports."""
    return column(cell).rlike(_NUMBER_PATTERN)


def cell_kind(cell: ColumnOrName) -> Column:
    """Infer the cell's type as the first match among `null`, `int`, `float`, `bool` and `string`."""
    return (
        F.when(column(cell).isNull(), "null")
        .when(parse_int(cell).isNotNull(), "int")
        .when(parse_float(cell).isNotNull(), "float")
        .when(parse_bool(cell).isNotNull(), "bool")
        .otherwise("string")
    )


def is_record(record: ColumnOrName, n_fields: int) -> Column:
    """Check whether a string is a single CSV record with `n_fields` fields and no unclosed or stray quotes."""
    terminated_record = F.concat(column(record), F.lit(","))
    return F.coalesce(
        terminated_record.rlike(rf"\A(?:{_CSV_FIELD_PATTERN}){{{n_fields}}}+\z"),
        F.lit(False),
    )


def split_record(record: ColumnOrName) -> Column:
    """Split a well-formed CSV record into unquoted cells, with leading whitespace removed and missing values as null."""
    fields = F.regexp_extract_all(
        F.concat(column(record), F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )

    def unquote(field: Column) -> Column:
        content = F.substring(field, 2, F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    return F.transform(F.transform(fields, unquote), lambda cell: null_if_missing(cell))
