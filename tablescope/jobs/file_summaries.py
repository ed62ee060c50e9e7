"""Profile CSV files with filtered, ranked summaries and descriptive statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablescope.functions.names import as_name_list
from tablescope.operators.aggregates import group_aggregate, rank_groups
from tablescope.operators.cell_types import store_numeric_text
from tablescope.operators.filters import filter_rows, sql_condition
from tablescope.operators.quantiles import describe
from tablescope.sources.csv_files import CsvOptions, read_csv, read_csv_lines
from tablescope.sources.outputs import write_table


def summarize_file(
    spark: SparkSession,
    folder: str,
    fields: Mapping[str, str],
    condition: str,
    keys: str | Sequence[str],
    values: str | Sequence[str],
    aggregates: Sequence[str],
    quarantine_folder: str | None = None,
) -> DataFrame:
    """Filter the rows, compute the aggregates and a `count` per key, and rank the groups by the first aggregate.

    Malformed lines are written to `quarantine_folder`. If it is not set, the read is strict and they raise an error.
    """
    parsed = read_csv_lines(spark, folder, fields, strict=quarantine_folder is None)
    filtered_df = filter_rows(parsed.rows, sql_condition(condition))
    summary = group_aggregate(filtered_df, keys, values, aggregates, count="count")
    if quarantine_folder:
        write_table(parsed.set_aside, quarantine_folder)
    return rank_groups(
        summary, [f"{as_name_list(values)[0]}_{aggregates[0]}", *as_name_list(keys)]
    )


def describe_file(
    spark: SparkSession, folder: str, layout: CsvOptions = CsvOptions()
) -> DataFrame:
    """Return descriptive statistics for every column that contains only numeric values."""
    numeric_df = store_numeric_text(read_csv(spark, folder, layout=layout))
    if not numeric_df.columns:
        raise ValueError(f"No column of {folder} holds only numbers")
    return describe(numeric_df)
