"""Read an input file or directory, choosing the format from its extension."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators.cell_types import infer_types
from tablescope.operators.ordering import number_rows
from tablescope.operators.row_order import RowOrder
from tablescope.runtime.storage import materialize
from tablescope.sources.csv_files import read_csv
from tablescope.sources.csv_records import PLACE
from tablescope.sources.json_files import read_json_arrays, read_json_lines

_READERS = {
    "parquet": lambda spark, path: spark.read.parquet(path),
    "json": read_json_arrays,
    "jsonl": read_json_lines,
}


def read_file(spark: SparkSession, path: str) -> DataFrame:
    """Read `.parquet`, `.json` or `.jsonl` input; anything else is read as CSV with inferred column types."""
    reader = _get_reader(path)
    return (
        reader(spark, path)
        if reader
        else infer_types(materialize(read_csv(spark, path), "cells"))
    )


def read_with_row_numbers(spark: SparkSession, path: str, output_col: str) -> DataFrame:
    """Like `read_file`, but keep CSV columns as strings and number rows from 1 by file name, then position in file."""
    if reader := _get_reader(path):
        position_exprs = (
            F.input_file_name(),
            F.input_file_block_start(),
            F.monotonically_increasing_id(),
        )
        df = (
            read_json_arrays(spark, path, in_order=True)
            if reader is read_json_arrays
            else reader(spark, path)
        )
        positioned_df = df.withColumns(dict(zip(PLACE, position_exprs, strict=True)))
    else:
        positioned_df = read_csv(spark, path, with_place=True)
    numbered_df = number_rows(
        materialize(positioned_df, "placed-rows"), RowOrder(PLACE), output_col
    )
    return materialize(numbered_df.drop(*PLACE), "numbered-rows")


def _get_reader(path: str) -> Callable[[SparkSession, str], DataFrame] | None:
    return _READERS.get(path.rstrip("/").rpartition(".")[2].lower())
