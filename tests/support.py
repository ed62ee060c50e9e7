"""Test helpers for comparing DataFrames and validating results against DuckDB."""

import math
from collections import defaultdict
from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

NAN, INF = math.nan, math.inf


def read_records(data_dir: str, table_name: str) -> list[dict]:
    """Read a standard Parquet table as a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_csv_export(export_dir: Path) -> pd.DataFrame:
    """Read a CSV export with pandas, keeping every column as a string."""
    parts = [
        pd.read_csv(path, dtype=str, keep_default_na=False)
        for path in sorted(export_dir.glob("*.csv"))
    ]
    return pd.concat(parts, ignore_index=True)


def group_by_first_column(rows: list[tuple]) -> dict:
    """Group rows by their first column, mapping each key to a list of tuples of the remaining values."""
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(tuple(values))
    return dict(groups)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the size in bytes of the shuffle files it leaves on disk. Requires a local session."""

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for local_dir in spark._jsc.sc().env().blockManager().getLocalDiskDirs():
            for path in Path(local_dir).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    sizes[path] = path.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    action()
    return sum(
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in existing_files
    )


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def query_duckdb(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB against the Parquet tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                parquet_path = f"{path}/*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{parquet_path}')"
                )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def approx_equal(actual, expected, tolerance: float = 1e-9) -> bool:
    """Compare two values recursively, allowing floating-point differences within `tolerance`."""
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            approx_equal(actual[k], expected[k], tolerance) for k in actual
        )
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected, strict=False)
        return len(actual) == len(expected) and all(
            approx_equal(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_rows(
    actual: DataFrame | list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that `actual` and `expected` contain the same rows, ignoring order."""
    actual_rows = sorted(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual,
        key=_sort_key,
    )
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert row == expected_row or approx_equal(
            row, expected_row, tolerance
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` has the same columns and rows as the result of running `sql` in DuckDB."""
    expected_columns, expected_rows = query_duckdb(data_dir, sql)
    assert df.columns == expected_columns
    assert_rows(df, expected_rows)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
