"""Parsing of baskets: manually entered ticker lists (`basket_id`, `tickers`) used as portfolios and peer groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.text import split_list


def explode_basket_entries(baskets: DataFrame) -> DataFrame:
    """Explode each basket into one row per cleaned `symbol` with its 1-based `position`, keeping duplicates."""
    entries = baskets.select(
        "basket_id", F.posexplode(split_list("tickers")).alias("position", "symbol")
    )
    return entries.withColumn("position", F.col("position") + 1)


def get_distinct_basket_symbols(baskets: DataFrame) -> DataFrame:
    """Return the distinct symbols of each basket, deduplicating within each row to avoid a shuffle."""
    return baskets.select(
        "basket_id", F.explode(F.array_distinct(split_list("tickers"))).alias("symbol")
    )


def find_empty_baskets(baskets: DataFrame) -> DataFrame:
    """Return the baskets whose ticker list is null or empty."""
    return baskets.filter(
        F.coalesce(F.array_size(split_list("tickers")), F.lit(0)) == 0
    )
