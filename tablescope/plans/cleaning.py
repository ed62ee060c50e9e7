"""Reports that reshape, filter and clean single tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.finance.baskets import explode_basket_entries
from tablescope.functions.conditions import bucketize, if_else, count_nulls
from tablescope.functions.dates import DateRange, dated_label
from tablescope.functions.numeric import clip_lower, round_half_even, safe_divide
from tablescope.functions.text import equals_ignoring_case, normalize
from tablescope.operators import columns
from tablescope.operators.cleaning import fill_nulls, keep_first
from tablescope.operators.filters import (
    all_of,
    dated_within,
    is_null,
    not_null,
    sql_condition,
    tag_rows,
    text_like,
)
from tablescope.operators.sets import concat_labelled
from tablescope.operators.skew import lookup_join
from tablescope.operators.user_functions import apply_to_rows, apply_to_text
from tablescope.plans.inputs import (
    BASKET_ENTRIES_SQL,
    CLEAN_DEALS_SQL,
    load_deals,
    strip_whitespace_sql,
)
from tablescope.runtime.sizing import repartition_small_input
from tablescope.sources.tables import load_table


def derive_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each specimen's mass in kilograms, area and `x1 / x2` ratio, guarding against division by zero."""
    specimens = load_table(spark, folder, "specimens")
    return (
        specimens.transform(columns.select_columns, columns.numeric_columns(specimens))
        .transform(columns.null_non_finite)
        .transform(
            columns.add_column, "area_mm2", F.col("length_mm") * F.col("width_mm")
        )
        .transform(columns.add_column, "ratio", safe_divide("x1", "x2"))
        .transform(columns.update_column, "mass_g", lambda grams: grams * 0.001)
        .transform(columns.rename_column, "mass_g", "mass_kg")
        .transform(columns.drop_columns, "x3", "x4", "colour")
        .transform(
            columns.select_columns,
            ["specimen_id", "mass_kg", "height", "area_mm2", "ratio"],
        )
    )


RESHAPE_COLUMNS_SQL = """
SELECT specimen_id,
       CASE WHEN isfinite(mass_g) THEN mass_g * 0.001 END AS mass_kg,
       CASE WHEN isfinite(length_mm) AND isfinite(width_mm) THEN length_mm * width_mm END AS area_mm2,
       CASE WHEN x2 = 0 THEN 0 WHEN isfinite(x1) AND isfinite(x2) THEN x1 / x2 END AS ratio
FROM specimens"""


def filter_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deals matching each of four predefined filters, tagged with the filter name."""
    filters = {
        "conditions": all_of(
            [
                ("office", "==", "Kestrava"),
                ("cancelled", "!=", "Yes"),
                ("revenue", "<", 500_000),
            ]
        ),
        "expression": sql_condition(
            "(type_code == 2 AND revenue >= 500000) OR revenue <= 0"
        ),
        "date_range": dated_within("deal_ts", DateRange.of("2022-01-01", "2022-12-31")),
        "no_revenue": is_null("revenue"),
    }
    return tag_rows(load_deals(spark, folder), "filter_name", filters).select(
        "filter_name", "row_no", "revenue"
    )


FILTER_DEALS_SQL = f"""
WITH d AS {CLEAN_DEALS_SQL}
SELECT 'conditions' AS filter_name, row_no, revenue FROM d
WHERE office = 'Kestrava' AND cancelled <> 'Yes' AND revenue < 500000
UNION ALL SELECT 'expression', row_no, revenue FROM d WHERE (type_code = 2 AND revenue >= 500000) OR revenue <= 0
UNION ALL SELECT 'date_range', row_no, revenue FROM d WHERE year(deal_ts) = 2022
UNION ALL SELECT 'no_revenue', row_no, revenue FROM d WHERE revenue IS NULL"""


def revenue_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each deal a revenue band and compute its revenue net of cancellations."""
    return load_deals(spark, folder).select(
        "row_no",
        bucketize(
            "revenue", {"High": 500_000, "Medium": 250_000}, otherwise="Low"
        ).alias("band"),
        if_else(equals_ignoring_case("cancelled", "yes"), 0.0, F.col("revenue")).alias(
            "net_revenue"
        ),
    )


REVENUE_BANDS_SQL = f"""
SELECT row_no, CASE WHEN revenue > 500000 THEN 'High' WHEN revenue > 250000 THEN 'Medium' ELSE 'Low' END AS band,
       CASE WHEN lower(cancelled) = 'yes' THEN 0 ELSE revenue END AS net_revenue
FROM {CLEAN_DEALS_SQL}"""


def staff_text_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find scientists, entry-level staff and seniority levels containing "president", ignoring case."""
    searches = {
        "scientists": text_like("scientist_bool", "True"),
        "entry": text_like("seniority_level", "Entry"),
        "presidents": text_like("seniority_level", "%PRESIDENT%"),
    }
    matches = tag_rows(load_table(spark, folder, "personnel"), "search_name", searches)
    return matches.select("search_name", "person_id", "person_name", "seniority_level")


STAFF_TEXT_SEARCH_SQL = """
SELECT search_name, person_id, person_name, seniority_level FROM (
    SELECT 'scientists' AS search_name, * FROM personnel WHERE scientist_bool ILIKE 'true'
    UNION ALL SELECT 'entry', * FROM personnel WHERE seniority_level ILIKE 'entry'
    UNION ALL SELECT 'presidents', * FROM personnel WHERE seniority_level ILIKE '%president%')"""


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The deals that lack no value, and those that do not lack all, with their count of missing values."""
    deals = load_deals(spark, folder)
    value_cols = deals.drop("row_no").columns
    retained = tag_rows(
        deals, "drop_rule", {how: not_null(how, value_cols) for how in ("any", "all")}
    )
    return retained.select(
        "drop_rule", "row_no", count_nulls(value_cols).alias("n_nulls")
    )


DROP_INCOMPLETE_ROWS_SQL = f"""
WITH counted AS (
    SELECT row_no, list_sum([transaction_id IS NULL, type_code IS NULL, deal_ts IS NULL, company_name IS NULL,
        revenue IS NULL, salesperson_name IS NULL, salesperson_email IS NULL, cancelled IS NULL,
        office IS NULL]::INT[])::INT AS n_nulls
    FROM {CLEAN_DEALS_SQL})
SELECT 'any' AS drop_rule, * FROM counted WHERE n_nulls = 0
UNION ALL SELECT 'all', * FROM counted WHERE n_nulls < 9"""


def fill_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Fill nulls in each deal's revenue, type code, office and cancellation flag with default values."""
    defaults = {"revenue": 0.0, "type_code": 0, "office": "Unknown", "cancelled": "No"}
    return fill_nulls(load_deals(spark, folder), defaults).select(
        "row_no", *defaults, "company_name"
    )


FILL_MISSING_VALUES_SQL = f"""
SELECT row_no, coalesce(revenue, 0) AS revenue, coalesce(type_code, 0) AS type_code,
       coalesce(office, 'Unknown') AS office, coalesce(cancelled, 'No') AS cancelled, company_name
FROM {CLEAN_DEALS_SQL}"""


def dedupe_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate deals by transaction ID and by all columns, keeping the first row and counting occurrences."""
    deals = load_deals(spark, folder)
    output_cols = ["row_no", "transaction_id", "cancelled"]
    deduplicated = {
        "transaction": keep_first(
            deals.select(output_cols), "row_no", ["transaction_id"], copies="n_copies"
        ),
        "all_columns": keep_first(deals, "row_no", copies="n_copies"),
    }
    return concat_labelled("compared_on", deduplicated).select(
        "compared_on", *output_cols, "n_copies"
    )


DEDUPE_KEEP_FIRST_SQL = f"""
SELECT 'transaction' AS compared_on, row_no, transaction_id, cancelled, count(*) OVER same AS n_copies FROM deals
WINDOW same AS (PARTITION BY transaction_id) QUALIFY row_no = min(row_no) OVER same
UNION ALL
SELECT 'all_columns', min(row_no), transaction_id, cancelled, count(*) FROM {CLEAN_DEALS_SQL}
GROUP BY transaction_id, type_code, deal_ts, company_name, revenue, salesperson_name, salesperson_email, cancelled,
         office"""


def _seller_tag(deal: dict) -> str | None:
    if deal["salesperson_name"] is None:
        return None
    initials = "".join(word[:1] for word in deal["salesperson_name"].split(" "))
    return f"{initials}@{'?' if deal['office'] is None else deal['office']}"


def apply_user_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Uppercase each deal's company name and build a short seller tag using Python UDFs."""
    deals = repartition_small_input(load_table(spark, folder, "deals"))
    deals = apply_to_text(deals, "company_name", str.upper, output="company_upper")
    deals = apply_to_rows(
        deals, "seller_tag", _seller_tag, "string", ["salesperson_name", "office"]
    )
    return deals.select("row_no", "company_upper", "seller_tag")


def split_ticker_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Explode free-text ticker lists into normalised symbols and flag whether each symbol is listed."""
    listings = load_table(spark, folder, "listings").select(
        "symbol", F.lit(True).alias("listed")
    )
    entries = lookup_join(
        explode_basket_entries(load_table(spark, folder, "baskets")), listings, "symbol"
    )
    return entries.select(
        "basket_id", "position", "symbol", F.col("listed").isNotNull().alias("listed")
    )


SPLIT_TICKER_LISTS_SQL = f"SELECT *, symbol IN (SELECT symbol FROM listings) AS listed FROM {BASKET_ENTRIES_SQL}"


def format_report_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each deal's normalised company name, dated label and revenue rounded to a non-negative whole amount."""
    return (
        load_deals(spark, folder)
        .withColumn("company", normalize("company_name"))
        .select(
            "row_no",
            "company",
            F.col("deal_ts").cast("date").alias("deal_date"),
            dated_label("company", "deal_ts").alias("label"),
            round_half_even(clip_lower("revenue", 0.0)).alias("amount"),
        )
    )


FORMAT_REPORT_LABELS_SQL = f"""
SELECT row_no, {strip_whitespace_sql("lower(coalesce(company_name, ''))")} AS company, deal_ts::DATE AS deal_date,
       company || ' (' || strftime(deal_ts, '%Y-%m-%d') || ')' AS label,
       CASE WHEN revenue IS NOT NULL THEN round_even(greatest(revenue, 0), 0) END AS amount
FROM {CLEAN_DEALS_SQL}"""
