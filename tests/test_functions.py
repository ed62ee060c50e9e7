"""Test column expressions on edge cases where they differ from Spark's built-in functions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablescope.functions import cells, dates, numeric, text
from tablescope.functions.conditions import bucketize, if_else
from tests.support import INF, NAN, collect_tuples, approx_equal

CASES = {
    "finite": (numeric.finite, "double", {1.5: 1.5, NAN: None, -INF: None, None: None}),
    "clip_lower": (
        lambda v: numeric.clip_lower(v, 0.0),
        "double",
        {-2.0: 0.0, 2.0: 2.0, None: None},
    ),
    "round_half_even": (numeric.round_half_even, "double", {2.5: 2.0, 3.5: 4.0}),
    "to_money": (
        numeric.to_money,
        "double",
        {1.005: Decimal("1.01"), -0.125: Decimal("-0.13"), 1e8: None, NAN: None},
    ),
    "format_percent": (numeric.format_percent, "double", {0.075: "7.50%", None: None}),
    "safe_divide": (
        lambda v: numeric.safe_divide(F.lit(6), v),
        "double",
        {0.0: 0.0, 4.0: 1.5, None: None},
    ),
    "band": (
        lambda v: bucketize(v, {"mid": 1, "top": 5}, "low"),
        "int",
        {6: "top", 5: "mid", 1: "low", None: "low"},
    ),
    "choose": (
        lambda v: if_else("v > 1", "big", F.lit("small")),
        "int",
        {2: "big", None: "small"},
    ),
    "normalize": (
        text.normalize,
        "string",
        {"\xa0\t É  b\N{IDEOGRAPHIC SPACE}": "é  b", None: "", "\x1fa": "\x1fa"},
    ),
    "sort_words": (text.sort_words, "string", {"b\xa0 é a": "a b é"}),
    "split_list": (
        text.split_list,
        "string",
        {" a;;b ,\n,a": ["A", "B", "A"], "": [], None: None},
    ),
    "map_labels": (
        lambda v: text.map_labels(v, {1: "one"}),
        "int",
        {1: "one", 2: None, None: None},
    ),
    "parse_int": (
        cells.parse_int,
        "string",
        {"+7": 7, "7 ": None, "7\n": None, "1.0": None, str(2**63): None},
    ),
    "parse_float": (
        cells.parse_float,
        "string",
        {".5": 0.5, "5.": 5.0, "1e3": 1e3, "1e999": None, "1d": None},
    ),
    "parse_whole": (
        cells.parse_whole,
        "string",
        {
            "12.0": 12,
            "2.5e4": 25000,
            "-0.0": 0,
            "1.5": None,
            "1e19": None,
            "1." + "0" * 40 + "1": None,
            "10e-1": 1,
        },
    ),
    "cell_kind": (
        cells.cell_kind,
        "string",
        {"1": "int", "1.0": "float", "T": "bool", "yes": "string", None: "null"},
    ),
    "is_record": (
        lambda v: cells.is_record(v, 2),
        "string",
        {'"a,b",c': True, 'a"b,c': False, "a": False, None: False},
    ),
    "split_record": (
        cells.split_record,
        "string",
        {' "a""b",NA, c ': ['a"b', None, "c "]},
    ),
    "parse_local_time": (
        dates.parse_local_time,
        "string",
        {"2022-03-13T02:30:00+09:00": datetime(2022, 3, 13, 2, 30), "soon": None},
    ),
    "dated_label": (
        lambda v: dates.dated_label(F.lit("x"), v),
        "date",
        {date(2022, 1, 2): "x (2022-01-02)"},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression(table, name):
    function, data_type, expected = CASES[name]
    actual = [
        row[0]
        for row in collect_tuples(
            table(f"v {data_type}", list(expected)).select(function("v"))
        )
    ]
    assert approx_equal(actual, list(expected.values())), actual


def test_long_quoted_field_does_not_cause_stack_overflow(table):
    record = '"' + 'ab""' * 50_000 + '",1'
    assert collect_tuples(
        table("v string", [record]).select(cells.is_record("v", 2))
    ) == [(True,)]


def test_l2_normalize_preserves_zero_vector(table):
    vectors_df = table("v array<double>", [[3.0, 4.0], [0.0, 0.0]])
    assert collect_tuples(vectors_df.select(numeric.l2_normalize("v"))) == [
        ([0.6, 0.8],),
        ([0.0, 0.0],),
    ]


def test_date_range_requires_end_after_start():
    with pytest.raises(ValueError, match="must be after"):
        dates.DateRange.of("2022-01-01", "2022-01-01")
