"""Reports that depend on row order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.numeric import to_money
from tablescope.operators.cleaning import drop_nulls, fill_nulls, keep_first
from tablescope.operators.columns import null_non_finite
from tablescope.operators.ordering import head, n_largest, n_smallest, number_rows, tail
from tablescope.operators.row_order import RowOrder, descending
from tablescope.operators.series import (
    cumulative,
    cumulative_sums,
    moving_average,
    percent_change,
)
from tablescope.operators.sets import concat_labelled
from tablescope.plans.inputs import CLEAN_DEALS_SQL, load_deals
from tablescope.sources.tables import load_table

# Row orderings for the revenue window calculations, keyed by output column suffix.
ORDERS = {
    "overall": RowOrder("row_no"),
    "by_seller": RowOrder("row_no", "salesperson_email"),
}

_WINDOWS = "WINDOW overall AS (ORDER BY row_no), seller AS (PARTITION BY salesperson_email ORDER BY row_no)"


def _load_revenues(spark: SparkSession, folder: str) -> DataFrame:
    return load_deals(spark, folder).select("row_no", "salesperson_email", "revenue")


def revenue_percent_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the relative change in revenue from the previous deal, overall and per salesperson."""
    deals = _load_revenues(spark, folder)
    for suffix, order in ORDERS.items():
        deals = percent_change(deals, "revenue", order, f"change_{suffix}")
    return deals.drop("salesperson_email", "revenue")


REVENUE_PERCENT_CHANGE_SQL = f"""
SELECT row_no, (revenue - lag(revenue) OVER overall) / nullif(lag(revenue) OVER overall, 0) AS change_overall,
       (revenue - lag(revenue) OVER seller) / nullif(lag(revenue) OVER seller, 0) AS change_by_seller
FROM {CLEAN_DEALS_SQL} {_WINDOWS}"""


def revenue_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trailing five-deal moving average of revenue, overall and per salesperson."""
    deals = _load_revenues(spark, folder)
    for suffix, order in ORDERS.items():
        deals = moving_average(deals, "revenue", 5, order, f"average_{suffix}")
    return deals.drop("salesperson_email", "revenue")


REVENUE_MOVING_AVERAGE_SQL = f"""
SELECT row_no,
       CASE WHEN revenue IS NOT NULL AND row_number() OVER overall >= 5
            THEN sum(revenue) OVER (overall ROWS 4 PRECEDING) / 5 END AS average_overall,
       CASE WHEN revenue IS NOT NULL AND row_number() OVER seller >= 5
            THEN sum(revenue) OVER (seller ROWS 4 PRECEDING) / 5 END AS average_by_seller
FROM {CLEAN_DEALS_SQL} {_WINDOWS}"""


def revenue_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the running total and running maximum of revenue, overall and per salesperson."""
    deals = _load_revenues(spark, folder)
    for suffix, order in ORDERS.items():
        deals = cumulative(
            deals,
            order,
            sums={f"total_{suffix}": "revenue"},
            peaks={f"peak_{suffix}": "revenue"},
        )
    return deals.drop("salesperson_email", "revenue")


REVENUE_RUNNING_TOTAL_SQL = f"""
SELECT row_no, if(revenue IS NULL, NULL, sum(revenue) OVER overall) AS total_overall,
       if(revenue IS NULL, NULL, max(revenue) OVER overall) AS peak_overall,
       if(revenue IS NULL, NULL, sum(revenue) OVER seller) AS total_by_seller,
       if(revenue IS NULL, NULL, max(revenue) OVER seller) AS peak_by_seller
FROM {CLEAN_DEALS_SQL} {_WINDOWS}"""


def table_running_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each measurement column in the specimens table with its cumulative sum."""
    return cumulative_sums(
        null_non_finite(load_table(spark, folder, "specimens")), RowOrder("specimen_id")
    )


_RUNNING_SUMS = ", ".join(
    f"if(isfinite({name}), sum({name}) FILTER (isfinite({name})) OVER (ORDER BY specimen_id), NULL) AS {name}"
    for name in "length_mm width_mm mass_g pos_x pos_y x1 x2 x3 x4 response wear".split()
)
TABLE_RUNNING_SUMS_SQL = f"SELECT * REPLACE ({_RUNNING_SUMS}) FROM specimens"


def stable_sort_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Assign row numbers to deals sorted by office and descending revenue, breaking ties by export order."""
    deals = load_deals(spark, folder).select("row_no", "office", "revenue")
    return number_rows(deals, RowOrder(["office", descending("revenue"), "row_no"]))


STABLE_SORT_POSITIONS_SQL = f"""
SELECT row_no, office, revenue,
       row_number() OVER (ORDER BY office NULLS FIRST, revenue DESC NULLS LAST, row_no) AS position
FROM {CLEAN_DEALS_SQL}"""


def stock_worth_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by inventory value, using exact decimal arithmetic."""
    products = load_table(spark, folder, "part").withColumn(
        "unit_cost", to_money("p_retailprice")
    )
    inventory_value = (
        (F.col("unit_cost") * F.col("p_size"))
        .cast("decimal(21,2)")
        .alias("total_worth")
    )
    order = RowOrder([descending("total_worth"), "p_partkey"])
    return number_rows(
        products.select("p_partkey", "unit_cost", inventory_value), order
    )


STOCK_WORTH_RANKING_SQL = """
SELECT *, row_number() OVER (ORDER BY total_worth DESC NULLS LAST, p_partkey) AS position
FROM (SELECT p_partkey, try_cast(p_retailprice::VARCHAR AS DECIMAL(10, 2)) AS unit_cost,
             unit_cost::DECIMAL(21, 2) * p_size AS total_worth FROM part)"""


def head_and_tail_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five and last five deals in export order."""
    columns = ["row_no", "transaction_id", "company_name"]
    deals = load_table(spark, folder, "deals").select(columns)
    subsets = {"head": head(deals, 5, "row_no"), "tail": tail(deals, 5, "row_no")}
    return concat_labelled("side", subsets).select("side", "position", *columns)


HEAD_AND_TAIL_ROWS_SQL = """
SELECT side, row_number() OVER (PARTITION BY side ORDER BY row_no) AS position, row_no, transaction_id, company_name
FROM ((SELECT 'head' AS side, * FROM deals ORDER BY row_no LIMIT 5)
      UNION ALL (SELECT 'tail', * FROM deals ORDER BY row_no DESC LIMIT 5))"""


def extreme_revenues(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five and bottom five deals by revenue."""
    deals = load_deals(spark, folder).select("row_no", "revenue")
    subsets = {
        "largest": n_largest(deals, 5, "revenue", "row_no"),
        "smallest": n_smallest(deals, 5, "revenue", "row_no"),
    }
    return concat_labelled("side", subsets).select(
        "side", "position", "row_no", "revenue"
    )


EXTREME_REVENUES_SQL = f"""
SELECT * FROM (
    SELECT 'largest' AS side, row_number() OVER (ORDER BY revenue DESC NULLS LAST, row_no) AS position, row_no, revenue
    FROM {CLEAN_DEALS_SQL}
    UNION ALL SELECT 'smallest', row_number() OVER (ORDER BY revenue NULLS LAST, row_no), row_no, revenue
    FROM {CLEAN_DEALS_SQL})
WHERE position <= 5"""


def monthly_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Sum deduplicated deal revenue by office and month, with relative change, moving average and running total."""
    deals = load_deals(spark, folder).select(
        "row_no", "transaction_id", "deal_ts", "office", "revenue"
    )
    by_month = RowOrder("month_start", "office", small_groups=True)
    return (
        deals.transform(drop_nulls, subset=["transaction_id", "deal_ts"])
        .transform(keep_first, "row_no", ["transaction_id"])
        .transform(fill_nulls, {"office": "Unknown", "revenue": 0.0})
        .groupBy(
            "office",
            F.trunc(F.col("deal_ts").cast("date"), "month").alias("month_start"),
        )
        .agg(F.sum("revenue").alias("revenue"))
        .transform(
            percent_change, "revenue", by_month, "revenue_change", zero_within=1e-6
        )
        .transform(moving_average, "revenue", 5, by_month, "moving_average")
        .transform(cumulative, by_month, sums={"running_total": "revenue"})
    )


MONTHLY_REVENUE_TREND_SQL = f"""
WITH firsts AS (
    SELECT * FROM {CLEAN_DEALS_SQL} WHERE transaction_id IS NOT NULL AND deal_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY row_no) = 1),
months AS (
    SELECT coalesce(office, 'Unknown') AS office, date_trunc('month', deal_ts)::DATE AS month_start,
           sum(coalesce(revenue, 0)) AS revenue
    FROM firsts GROUP BY 1, 2)
SELECT *, CASE WHEN abs(lag(revenue) OVER w) > 1e-6 THEN revenue / lag(revenue) OVER w - 1 END AS revenue_change,
       CASE WHEN row_number() OVER w >= 5 THEN avg(revenue) OVER (w ROWS 4 PRECEDING) END AS moving_average,
       sum(revenue) OVER w AS running_total
FROM months WINDOW w AS (PARTITION BY office ORDER BY month_start)"""
