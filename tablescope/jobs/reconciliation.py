"""Reconcile names between two files using fuzzy matching."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.names import column
from tablescope.operators.matching import (
    DEFAULT_THRESHOLD,
    NamedRows,
    fuzzy_match,
    match_details,
    unmatched_rows,
)
from tablescope.operators.ordering import number_rows
from tablescope.operators.row_order import RowOrder
from tablescope.runtime.session import run_concurrently, session_settings
from tablescope.sources.files import read_file, read_with_row_numbers
from tablescope.sources.outputs import write_table

ROW_NUMBER = "Row_Number"

# Use zstd because every source row is written to several outputs.
_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


@dataclass(frozen=True)
class NameFile:
    """An input file and its name column. `row` is a unique integer column; if unset, rows are numbered in file order."""

    path: str
    name: str
    row: str | None = None

    def read(self, spark: SparkSession) -> NamedRows:
        """Read the file, raising `ValueError` if it has no rows."""
        df = (
            read_file(spark, self.path)
            if self.row
            else read_with_row_numbers(spark, self.path, ROW_NUMBER)
        )
        if df.isEmpty():
            raise ValueError(f"{self.path} has no rows")
        return NamedRows(df, self.name, self.row or ROW_NUMBER)


def reconcile_files(
    spark: SparkSession,
    source_file: NameFile,
    target_file: NameFile,
    output: str,
    threshold: int = DEFAULT_THRESHOLD,
    partial: bool = False,
) -> DataFrame:
    """Run `reconcile_tables` on two files. Both must be non-empty."""
    return reconcile_tables(
        source_file.read(spark), target_file.read(spark), output, threshold, partial
    )


def reconcile_tables(
    source: NamedRows,
    target: NamedRows,
    output: str,
    threshold: int = DEFAULT_THRESHOLD,
    partial: bool = False,
) -> DataFrame:
    """Return every source row that has a name, with its fuzzy match if any. Set `partial` to allow partial matches.

    Writes `matches`, `unmatched` and `details`, plus both inputs with 1-based row numbers as `source` and `target`.
    """
    spark = source.table.sparkSession
    with session_settings(spark, _COMPRESSION_SETTINGS):
        match_results, *_ = run_concurrently(
            spark,
            lambda: fuzzy_match(source, target, threshold, partial, with_partners=True),
            lambda: write_table(_with_row_number(source), f"{output}/source"),
            lambda: write_table(_with_row_number(target), f"{output}/target"),
        )
        match_summary = match_results.select(
            column(source.row), "source_name", "match_name", "similarity", "match_row"
        )
        run_concurrently(
            spark,
            lambda: write_table(
                match_summary.filter(F.col("match_row").isNotNull()),
                f"{output}/matches",
            ),
            lambda: write_table(unmatched_rows(match_results), f"{output}/unmatched"),
            lambda: write_table(
                match_details(match_results, source, target), f"{output}/details"
            ),
        )
    return match_summary


def _with_row_number(rows: NamedRows) -> DataFrame:
    return (
        rows.table
        if rows.row == ROW_NUMBER
        else number_rows(rows.table, RowOrder(rows.row), ROW_NUMBER)
    )
