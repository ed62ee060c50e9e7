"""Shared input views over the standard tables, and their SQL equivalents."""

from pyspark.sql import DataFrame, SparkSession

from tablescope.operators.columns import null_non_finite
from tablescope.sources.tables import load_table

SPACE_CLASS = r"[\s\p{Z}\x{0B}\x{85}]"

CLEAN_DEALS_SQL = "(SELECT * REPLACE (CASE WHEN isfinite(revenue) THEN revenue END AS revenue) FROM deals)"


def strip_whitespace_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace from `expr`."""
    return f"regexp_replace({expr}, '^{SPACE_CLASS}+|{SPACE_CLASS}+$', '', 'g')"


BASKET_ENTRIES_SQL = f"""(
    SELECT basket_id, generate_subscripts(symbols, 1) AS position, unnest(symbols) AS symbol
    FROM (SELECT basket_id, list_filter(
        list_transform(regexp_split_to_array(tickers, '[,;]'), lambda e: upper({strip_whitespace_sql("e")})),
        lambda e: e <> '') AS symbols FROM baskets))"""


def load_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Load the deals table, replacing non-finite revenue with null."""
    return null_non_finite(load_table(spark, folder, "deals"))


def load_distinct_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Load reviews deduplicated by `review_id`. Rows with the same ID are assumed to be identical."""
    return load_table(spark, folder, "reviews").dropDuplicates(["review_id"])
