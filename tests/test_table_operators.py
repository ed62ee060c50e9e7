"""Tests for column operations, filters, cleaning, aggregates, types, constraints and UDFs."""

import pytest
from pyspark.sql import functions as F

from tablescope.operators import aggregates, columns, filters
from tablescope.operators.constraints import (
    ConstraintError,
    ForeignKey,
    UniqueKey,
    NotNull,
    audit_constraints,
    enforce_constraints,
)
from tablescope.operators.user_functions import apply_to_rows, apply_to_text
from tests.support import assert_rows, collect_tuples


@pytest.fixture
def purchases(table):
    rows = [(1, "Ann", 100), (2, None, 225), (3, "Cy", None), (4, "Ann", 300)]
    return table("id int, `buyer.name` string, amount bigint", rows)


@pytest.mark.parametrize(
    "misuse",
    [
        lambda df: columns.rename_column(df, "colour", "hue"),
        lambda df: columns.rename_column(df, "id", "amount"),
        lambda df: columns.update_column(df, "colour", F.abs),
        lambda df: filters.filter_rows(df, filters.all_of([("colour", "==", 1)])),
        lambda df: filters.all_of([("id", "=>", 1)]),
        lambda df: filters.filter_rows(df, filters.sql_condition("id >")),
        lambda df: filters.filter_rows(df, filters.sql_condition("colour = 1")),
        lambda df: aggregates.group_aggregate(df, "id", "amount", ["median"]),
    ],
)
def test_invalid_arguments_raise_value_error(purchases, misuse):
    with pytest.raises(ValueError):
        misuse(purchases)


def test_columns_are_selected_dropped_and_replaced_by_exact_name(purchases):
    assert columns.select_columns(
        purchases, ["amount", "colour", "buyer.name"]
    ).columns == ["amount", "buyer.name"]
    assert columns.drop_columns(purchases, "colour", ["id", "buyer.name"]).columns == [
        "amount"
    ]
    assert columns.drop_columns_containing(purchases, "name").columns == [
        "id",
        "amount",
    ]
    assert columns.add_column(purchases, "id", F.lit(0)).columns == purchases.columns


def test_arithmetic_widens_numeric_types_and_preserves_strings_and_nulls(purchases):
    result_df = columns.multiply(
        columns.add_constant(purchases, ["amount", "buyer.name"], 0.5), "amount", 2
    )
    assert_rows(
        result_df,
        [(1, "Ann", 201.0), (2, None, 451.0), (3, "Cy", None), (4, "Ann", 601.0)],
    )


def test_not_equal_filter_excludes_nulls(purchases):
    assert_rows(
        filters.filter_rows(purchases, filters.all_of([("buyer.name", "!=", "Ann")])),
        [(3, "Cy", None)],
    )


def test_totals_skip_nulls_or_count_them_as_zero(purchases):
    totals_df = aggregates.column_totals(purchases, ["amount"]).filter(
        "column_name = 'amount'"
    )
    assert_rows(totals_df, [("amount", 4, 3, 625.0, 625 / 3, 156.25)])
    empty_input_totals_df = aggregates.column_totals(
        purchases.select("amount").limit(0), ["amount"]
    )
    assert_rows(empty_input_totals_df, [("amount", 0, 0, 0.0, None, 0.0)])
    with pytest.raises(TypeError):
        aggregates.column_totals(purchases, ["buyer.name"])


def test_group_aggregate_handles_all_null_group(purchases):
    null_amount_df = purchases.filter("id = 3")
    assert_rows(
        aggregates.group_aggregate(null_amount_df, "id", "amount"),
        [(3, 0.0, None, None, None, None)],
    )
    assert_rows(
        aggregates.group_aggregate(null_amount_df, "id", "amount", empty_as_zero=True),
        [(3, *[0.0] * 5)],
    )


def test_modes_include_ties_and_skip_all_null_columns(table):
    df = table(
        "a int, b string", [(1, None), (1, None), (2, None), (2, None), (3, None)]
    )
    assert_rows(aggregates.modes(df, ["a", "b"]), [("a", "1", 2), ("a", "2", 2)])


def test_row_with_minimum_ignores_nulls(purchases):
    assert_rows(
        aggregates.row_with_minimum(purchases, "amount", ties="id"), [(1, "Ann", 100)]
    )


def test_constraints_other_than_not_null_ignore_nulls(table):
    tables = {
        "links": table(
            "a int, b int", [(1, 1), (1, 1), (1, None), (1, None), (9, 2), (None, 3)]
        ),
        "ends": table("id int", [1, 1]),
    }
    constraints = {
        "r": NotNull("links", "b"),
        "k": UniqueKey("links", ["a", "b"]),
        "f": ForeignKey("links", "a", "ends", "id"),
    }
    assert_rows(
        audit_constraints(tables, constraints),
        [("r", 6, 2, False), ("k", 6, 1, False), ("f", 6, 1, False)],
    )
    with pytest.raises(ConstraintError):
        enforce_constraints(tables, constraints)


def test_udfs_skip_null_text_and_use_declared_return_type(purchases):
    assert [
        row[1]
        for row in collect_tuples(apply_to_text(purchases, "buyer.name", len, "int"))
    ] == [3, None, 2, 3]
    assert apply_to_text(purchases, "colour", len) is purchases
    assert apply_to_text(purchases, "amount", len) is purchases
    null_columns_df = apply_to_rows(
        purchases,
        "gaps",
        lambda row: [name for name in row if row[name] is None],
        "array<string>",
    )
    assert [row[-1] for row in collect_tuples(null_columns_df)] == [
        [],
        ["buyer.name"],
        ["amount"],
        [],
    ]
