"""Tests for strict parallel CSV reads and the imports that use them. All files, valid or malformed, are synthetic."""

import csv
import random
from datetime import date

import pytest

from tablescope.jobs.price_sheets import import_price_sheets
from tablescope.jobs.typed_import import Cast, import_records
from tablescope.sources.csv_files import CsvOptions, read_csv, read_csv_lines
from tests.support import assert_rows, get_physical_plan, collect_tuples

VALID_LINES = "".join(f"{index},x\n" for index in range(1000))
MALFORMED_CASES = {
    "unclosed quote": f'a,b\n1,A\n2,"B\n{VALID_LINES}',
    "stray quote": f'a,b\n1,5" nail\n{VALID_LINES}',
    "two stray quotes": f'a,b\n1,5" nail\n{VALID_LINES}2,6" nail\n',
    "text after a closing quote": 'a,b\n1,"x"y\n',
    "too few fields": "a,b\n1\n",
    "bare carriage return": "a,b\r1,2\r",
}


@pytest.mark.parametrize("fault", MALFORMED_CASES)
def test_malformed_csv_raises_even_on_count(spark, tmp_path, fault):
    (tmp_path / "a.csv").write_bytes(MALFORMED_CASES[fault].encode())
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv(spark, str(tmp_path)).count()


@pytest.mark.parametrize("headers", [("id,x,y", "id,y,x"), (",x,y", ",y,x")])
def test_rejects_mismatched_headers_across_files(spark, tmp_path, headers):
    for index, header in enumerate(headers):
        (tmp_path / f"{index}.csv").write_text(f"{header}\n1,2,3\n")
    with pytest.raises(ValueError, match="does not conform"):
        read_csv(spark, str(tmp_path))
    with pytest.raises(ValueError, match="does not conform"):
        read_csv_lines(spark, str(tmp_path), dict.fromkeys("abc", "int"))


def test_handles_header_edge_cases_blank_lines_and_empty_files(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        '\N{BYTE ORDER MARK}\r\n"two\r\nlines",x,X\r\n\r\n1,2,"3\r"'.encode()
    )
    (tmp_path / "b.csv").write_bytes(b"")
    df = read_csv(spark, str(tmp_path))
    assert (df.columns, collect_tuples(df)) == (
        ["two\r\nlines", "x1", "X2"],
        [("1", "2", "3\r")],
    )


def test_import_records_infers_types_and_reports_failed_casts(spark, table, tmp_path):
    lines_df = table(
        "line int, record string", [(1, "1,2.5e1,T"), (2, "NA,1.5,false"), (3, '3,"4')]
    )
    casts = {
        "id_f": Cast("id", "float"),
        "sum_i": Cast("sum", "int"),
        "flag_s": Cast("flag", "string"),
    }
    typed_df = import_records(
        lines_df, "record", ["id", "sum", "flag"], casts, str(tmp_path)
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "int",
        "bigint",
        "double",
        "boolean",
        "double",
        "string",
    ]
    assert_rows(
        typed_df,
        [(1, 1, 25.0, True, 1.0, "true"), (2, None, 1.5, False, None, "false")],
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/set_aside"), [(3, '3,"4')])
    assert "'1.5'" in spark.read.parquet(f"{tmp_path}/failed_casts").first()["problem"]
    for cast, message in [
        (Cast("colour", "int"), "Unknown columns"),
        (Cast("id", "date"), "Unknown types"),
    ]:
        with pytest.raises(ValueError, match=message):
            import_records(
                lines_df, "record", ["id", "sum", "flag"], {"new": cast}, str(tmp_path)
            )


def test_imports_price_sheets_with_different_ticker_columns(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        "Date,B.A,b.a\n3-13-2022,0,\n1-5-2022,8,2\n12-1-2022,1,3\n"
    )
    (tmp_path / "in/b.csv").write_text(",C\n1-5-2022,-4\n")
    expected = [
        ("B.A", date(2022, 1, 5), 8.0, None, None),
        ("B.A", date(2022, 3, 13), 0.0, -100.0, 0.0),
        ("B.A", date(2022, 12, 1), 1.0, None, None),
        ("b.a", date(2022, 1, 5), 2.0, None, None),
        ("b.a", date(2022, 12, 1), 3.0, 50.0, 1.5),
        ("C", date(2022, 1, 5), -4.0, None, None),
    ]
    assert_rows(
        import_price_sheets(spark, f"{tmp_path}/in", "M-d-yyyy", f"{tmp_path}/out"),
        expected,
    )
    for line, message in [
        ("2-30-2022,", "a date from"),
        ("1-5-2022,1d", "a price from"),
        ("1-5-2022,5", "Different"),
    ]:
        (tmp_path / "in/c.csv").write_text(f"Date,C\n{line}\n")
        with pytest.raises(Exception, match=message):
            import_price_sheets(spark, f"{tmp_path}/in", "M-d-yyyy", f"{tmp_path}/out")


def test_rejects_bytes_invalid_for_the_encoding(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("name\nMüller\nMöller\n".encode("latin-1"))
    with pytest.raises(ValueError, match="not UTF-8"):
        read_csv(spark, str(tmp_path))
    assert_rows(
        read_csv(spark, str(tmp_path), layout=CsvOptions(encoding="iso-8859-1")),
        [("Müller",), ("Möller",)],
    )


def test_reads_simple_files_in_jvm_and_keeps_rows_equal_to_header(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text('\na,b\r\n1,"x,""y"""\r\n\n')
    df = read_csv(spark, str(tmp_path))
    assert (
        "Arrow" not in get_physical_plan(df)
        and collect_tuples(df) == [("1", 'x,"y"')] * 2
    )
    (tmp_path / "c.csv").write_text("a,b\r\na,b\r\n")
    assert_rows(read_csv(spark, str(tmp_path)), [("1", 'x,"y"')] * 2 + [("a", "b")])
