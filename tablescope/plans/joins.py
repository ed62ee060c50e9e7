"""Reports that combine tables with joins and set operations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.dates import DateRange
from tablescope.operators.aggregates import rank_groups
from tablescope.operators.joins import (
    JOIN_TYPES,
    attach_columns,
    bridge_join,
    merge,
    anti_join,
)
from tablescope.operators.row_order import descending
from tablescope.operators.sets import concat_labelled, concat_tables, keys_in_all
from tablescope.operators.skew import lookup_join
from tablescope.plans.inputs import CLEAN_DEALS_SQL, load_deals
from tablescope.runtime.storage import materialize
from tablescope.sources.tables import load_table


def enrich_deals_with_staff(spark: SparkSession, folder: str) -> DataFrame:
    """Left-join each deal to its salesperson's staff record, handling skew in the join key."""
    deals = load_table(spark, folder, "deals").select("row_no", "salesperson_email")
    staff = load_table(spark, folder, "personnel").select(
        F.col("email").alias("salesperson_email"), "person_id", "dept_name", "active"
    )
    return attach_columns(deals, staff, "salesperson_email")


ENRICH_DEALS_WITH_STAFF_SQL = """
SELECT row_no, salesperson_email, person_id, dept_name, active
FROM deals LEFT JOIN personnel ON email = salesperson_email"""


def null_safe_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Join deal counts per company and office to listings using null-safe inner, left and outer joins."""
    counts = (
        load_table(spark, folder, "deals")
        .groupBy("company_name", "office")
        .agg(F.count("*").alias("n_deals"))
    )
    buyers = materialize(counts, "buyers")
    listings = load_table(spark, folder, "listings").select(
        F.col("long_name").alias("company_name"), "listing_no"
    )
    merged = concat_labelled(
        "join_type",
        {how: merge(buyers, listings, "company_name", how) for how in JOIN_TYPES},
    )
    return merged.select("join_type", "company_name", "office", "listing_no", "n_deals")


NULL_SAFE_MERGE_SQL = """
WITH merged AS (
    SELECT coalesce(company_name, long_name) AS company_name, office, listing_no, n_deals
    FROM (SELECT company_name, office, count(*) AS n_deals FROM deals GROUP BY ALL)
    FULL JOIN listings ON company_name IS NOT DISTINCT FROM long_name)
SELECT 'outer' AS join_type, * FROM merged
UNION ALL SELECT 'left', * FROM merged WHERE n_deals IS NOT NULL
UNION ALL SELECT 'inner', * FROM merged WHERE n_deals IS NOT NULL AND listing_no IS NOT NULL"""


def bridge_table_join(spark: SparkSession, folder: str) -> DataFrame:
    """Count line items per supplier and product, flagging the supplier with the lowest key for each product."""
    suppliers = load_table(spark, folder, "supplier").select("s_suppkey", "s_name")
    products = load_table(spark, folder, "part").select("p_partkey", "p_name")
    links = load_table(spark, folder, "lineitem").selectExpr(
        "l_suppkey AS s_suppkey", "l_partkey AS p_partkey"
    )
    min_keys = (
        lookup_join(links, suppliers, "s_suppkey", "semi")
        .groupBy("p_partkey")
        .agg(F.min("s_suppkey").alias("first"))
    )
    supplied_products = materialize(
        products.join(min_keys, "p_partkey"), "supplied-products"
    )
    return bridge_join(
        suppliers, links, supplied_products, "s_suppkey", "p_partkey"
    ).selectExpr(
        "s_suppkey",
        "p_partkey",
        "s_name",
        "p_name",
        "n_links",
        "s_suppkey = first AS is_first",
    )


BRIDGE_TABLE_JOIN_SQL = """
SELECT s_suppkey, p_partkey, s_name, p_name, count(*) AS n_links,
       s_suppkey = min(s_suppkey) OVER (PARTITION BY p_partkey) AS is_first
FROM supplier, lineitem, part WHERE l_suppkey = s_suppkey AND l_partkey = p_partkey
GROUP BY s_suppkey, p_partkey, s_name, p_name"""


def staff_without_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Return staff whose email does not appear on any deal."""
    staff = load_table(spark, folder, "personnel")
    deals = load_table(spark, folder, "deals")
    unmatched_staff = anti_join(staff, deals, "email", "salesperson_email")
    return unmatched_staff.select("person_id", "person_name", "dept_name", "active")


STAFF_WITHOUT_DEALS_SQL = """
SELECT person_id, person_name, dept_name, active FROM personnel
WHERE NOT EXISTS (FROM deals WHERE salesperson_email = email)"""


def joined_count_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank departments by deal count. Deals are aggregated per salesperson before the join."""
    seller_totals = (
        load_deals(spark, folder)
        .groupBy(F.col("salesperson_email").alias("email"))
        .agg(
            F.count("transaction_id").alias("deals"),
            F.sum("revenue").alias("total"),
            F.count("revenue").alias("n"),
        )
    )
    departments = (
        seller_totals.join(load_table(spark, folder, "personnel"), "email")
        .groupBy("dept_name")
        .agg(
            F.sum("deals").alias("n_deals"),
            F.try_divide(F.sum("total"), F.sum("n")).alias("avg_revenue"),
        )
    )
    ranked = rank_groups(departments, [descending("n_deals"), "dept_name"])
    return ranked.withColumn("position", F.col("position").cast("int"))


JOINED_COUNT_RANKING_SQL = f"""
SELECT dept_name, count(transaction_id) AS n_deals, avg(revenue) AS avg_revenue,
       row_number() OVER (ORDER BY count(transaction_id) DESC, dept_name) AS position
FROM {CLEAN_DEALS_SQL} JOIN personnel ON email = salesperson_email GROUP BY dept_name"""


def concat_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Union the companies from deals and listings, matching columns by name."""
    deals = load_table(spark, folder, "deals").select(
        "row_no", "company_name", "office"
    )
    listings = load_table(spark, folder, "listings").selectExpr(
        "symbol", "long_name AS company_name", "listing_no"
    )
    return concat_tables(deals, listings)


CONCAT_BY_NAME_SQL = """
SELECT row_no, company_name, office FROM deals
UNION ALL BY NAME SELECT symbol, long_name AS company_name, listing_no FROM listings"""


def companies_in_both_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return companies with deals in both 2021-2022 and 2023, with their deal count for each period."""
    periods = {
        "n_earlier": DateRange.of("2021-01-01", "2022-12-31").covers("deal_ts"),
        "n_later": DateRange.of("2023-01-01", "2023-12-31").covers("deal_ts"),
    }
    deals_with_company = load_table(spark, folder, "deals").filter(
        F.col("company_name").isNotNull()
    )
    return keys_in_all(deals_with_company, "company_name", periods)


COMPANIES_IN_BOTH_PERIODS_SQL = """
SELECT company_name, count(*) FILTER (year(deal_ts) IN (2021, 2022)) AS n_earlier,
       count(*) FILTER (year(deal_ts) = 2023) AS n_later
FROM deals WHERE company_name IS NOT NULL GROUP BY company_name HAVING n_earlier > 0 AND n_later > 0"""
