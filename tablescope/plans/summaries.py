"""Reports that summarise columns and groups."""

from pyspark.sql import DataFrame, SparkSession

from tablescope.jobs.sentiment import score_distribution
from tablescope.operators import aggregates, quantiles
from tablescope.plans.inputs import CLEAN_DEALS_SQL, load_deals
from tablescope.sources.tables import load_table

MODE_COLUMNS = (
    "transaction_id",
    "type_code",
    "company_name",
    "salesperson_email",
    "cancelled",
    "office",
)


def group_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the sum, min, max, mean and population standard deviation of revenue per salesperson and office."""
    return aggregates.group_aggregate(
        load_deals(spark, folder), ["salesperson_email", "office"], "revenue"
    )


GROUP_STATISTICS_SQL = f"""
SELECT salesperson_email, office, coalesce(sum(revenue), 0) AS revenue_sum, min(revenue) AS revenue_min,
       max(revenue) AS revenue_max, avg(revenue) AS revenue_avg, stddev_pop(revenue) AS revenue_std
FROM {CLEAN_DEALS_SQL} GROUP BY ALL"""


def column_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return row and non-null counts for each deals column, with sums and averages for `revenue` and `type_code`."""
    return aggregates.column_totals(load_deals(spark, folder), ["revenue", "type_code"])


COLUMN_TOTALS_SQL = f"""
SELECT column_name, count(*) AS n_rows, count(cell) AS n_values,
       CASE WHEN column_name IN ('revenue', 'type_code') THEN coalesce(sum(try_cast(cell AS DOUBLE)), 0) END AS total,
       total / nullif(n_values, 0) AS average, total / n_rows AS average_all_rows
FROM (SELECT COLUMNS(*)::VARCHAR FROM {CLEAN_DEALS_SQL}) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name"""


def unique_values_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct raw company names in order of first appearance in the export."""
    return aggregates.unique_values(
        load_table(spark, folder, "deals"), "company_name", "row_no", "first_row_no"
    )


UNIQUE_VALUES_FIRST_SEEN_SQL = """
SELECT company_name, min(row_no) AS first_row_no, row_number() OVER (ORDER BY min(row_no)) AS position
FROM deals GROUP BY company_name"""


def column_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent values of each deals column in `MODE_COLUMNS`, including ties."""
    return aggregates.modes(load_table(spark, folder, "deals"), MODE_COLUMNS)


COLUMN_MODES_SQL = f"""
SELECT column_name, mode_value, count(*) AS frequency
FROM (SELECT COLUMNS({list(MODE_COLUMNS)})::VARCHAR FROM deals) UNPIVOT (mode_value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, mode_value QUALIFY count(*) = max(count(*)) OVER (PARTITION BY column_name)"""


def exact_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact min, max, quartiles, and 1st and 99th percentiles of revenue."""
    result = quantiles.exact_quantiles(
        load_table(spark, folder, "deals"), "revenue", [0, 1, 25, 50, 75, 99, 100]
    )
    return result.selectExpr(
        "int(percent) AS percent", "value AS revenue", "n_values"
    ).orderBy("percent")


EXACT_QUANTILES_SQL = f"""
SELECT unnest([0, 1, 25, 50, 75, 99, 100]) AS percent,
       unnest(quantile_cont(revenue, [0, 0.01, 0.25, 0.5, 0.75, 0.99, 1])) AS revenue, count(revenue) AS n_values
FROM {CLEAN_DEALS_SQL}"""


def approximate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate revenue percentiles per office, with a relative rank error of at most 0.001."""
    deals = load_table(spark, folder, "deals")
    result = quantiles.approximate_quantiles(
        deals, "revenue", [1, 25, 50, 75, 99], "office", rank_error=0.001
    )
    return result.selectExpr(
        "office", "int(percent) AS percent", "value AS revenue", "n_values"
    )


def smallest_deal_per_salesperson(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lowest-revenue deal for each salesperson."""
    deals = load_deals(spark, folder).select(
        "salesperson_email", "row_no", "company_name", "revenue"
    )
    return aggregates.row_with_minimum(
        deals, "revenue", ties="row_no", per="salesperson_email"
    )


SMALLEST_DEAL_PER_SALESPERSON_SQL = f"""
SELECT salesperson_email, row_no, company_name, revenue FROM {CLEAN_DEALS_SQL} WHERE revenue IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY salesperson_email ORDER BY revenue, row_no) = 1"""


def rating_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return the review count and share of all reviews for each star rating."""
    return score_distribution(
        load_table(spark, folder, "reviews"), "stars", count="n_reviews"
    )


RATING_SHARES_SQL = """
SELECT stars,
       CASE WHEN stars > 0 THEN ['Very Negative', 'Negative', 'Neutral', 'Positive', 'Very Positive'][stars]
       END AS sentiment,
       n_reviews, n_reviews / total AS share, printf('%.2f%%', 100 * n_reviews / total) AS percentage
FROM (SELECT stars, count(*) AS n_reviews, sum(count(*)) OVER () AS total FROM reviews GROUP BY stars)
WHERE stars IS NOT NULL"""
