"""Unpivot wide price sheets into a single long-format price table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.finance.prices import BY_SYMBOL, PRICE_KEYS
from tablescope.functions.cells import null_if_missing, parse_float
from tablescope.functions.dates import parse_date
from tablescope.functions.names import pushdown_barrier
from tablescope.operators.columns import add_constant, multiply
from tablescope.operators.series import percent_change
from tablescope.sources.csv_files import read_csv_with_file_headers
from tablescope.sources.outputs import write_table


def import_price_sheets(
    spark: SparkSession, folder: str, date_format: str, output: str
) -> DataFrame:
    """Write and return `symbol`, `trade_date`, `close_price`, `change_percent` and `growth_factor` per populated cell.

    Each CSV file has dates in its first column, in the Spark pattern `date_format`, and its own tickers as the
    remaining headers. Changes are relative to the symbol's previous close, and are null if that is missing or zero.
    The job fails on an unparseable date or price, or on conflicting prices for the same symbol and date.
    """
    raw_df = read_csv_with_file_headers(spark, folder).selectExpr(
        "cells[0] AS day", "arrays_zip(header, cells) AS labelled"
    )
    trade_date = F.coalesce(
        parse_date("day", date_format), _raise_parse_error("date", "day")
    )
    dated_df = raw_df.withColumn("trade_date", pushdown_barrier(trade_date))
    cells = dated_df.select("trade_date", F.posexplode("labelled"))
    cells = cells.filter("pos > 0").select(
        F.col("col.header").alias("symbol"), "trade_date", "col.cells"
    )
    populated_cells = cells.filter(null_if_missing("cells").isNotNull())
    price = F.coalesce(parse_float("cells"), _raise_parse_error("price", "cells"))
    conflict_error = F.raise_error(
        F.concat_ws(" ", F.lit("Different prices are given for"), *PRICE_KEYS)
    )
    unique_price = F.when(F.min("price") == F.max("price"), F.min("price")).otherwise(
        conflict_error
    )
    closes = (
        populated_cells.withColumn("price", price)
        .groupBy(PRICE_KEYS)
        .agg(unique_price.alias("close_price"))
    )
    changes = percent_change(closes, "close_price", BY_SYMBOL, "change_percent")
    growth = add_constant(
        changes.withColumn("growth_factor", F.col("change_percent")), "growth_factor", 1
    )
    return write_table(multiply(growth, "change_percent", 100), output)


def _raise_parse_error(kind: str, column_name: str) -> Column:
    return F.raise_error(
        F.concat(
            F.lit(f"Cannot read a {kind} from '"),
            F.ifnull(column_name, F.lit("")),
            F.lit("'"),
        )
    )
