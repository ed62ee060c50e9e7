"""Reports on financial statements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.finance.baskets import get_distinct_basket_symbols
from tablescope.finance.statements import (
    get_base_values,
    common_size,
    select_comparison_dates,
)
from tablescope.jobs.statements import compare_peer_groups, make_sheets
from tablescope.plans.inputs import BASKET_ENTRIES_SQL
from tablescope.runtime.storage import scratch_path
from tablescope.sources.tables import load_table

_SIZED = """lines AS (
    SELECT DISTINCT * REPLACE (CASE WHEN isfinite(amount) THEN amount END AS amount) FROM statement_lines),
hits AS (
    SELECT *, list_position(CASE statement_type
        WHEN 'Balance Sheet' THEN [line_item = 'Total Assets', line_item = 'Total assets', line_item ILIKE '%asset%']
        WHEN 'Income Statement' THEN [line_item = 'Total Revenue', line_item = 'Revenue',
                                      line_item ILIKE '%revenue%' OR line_item ILIKE '%sales%']
        ELSE [line_item = 'Operating Cash Flow', line_item = 'Cash from Operations',
              line_item ILIKE '%operating%' AND line_item ILIKE '%cash%'] END, true) AS rule
    FROM lines),
bases AS (
    SELECT symbol, statement_type, period_end, if(rule IS NULL, NULL, line_item) AS base_item,
           if(rule IS NULL, 1, amount) AS base_value
    FROM hits QUALIFY row_number() OVER (
        PARTITION BY symbol, statement_type, period_end ORDER BY rule NULLS LAST, line_no, line_item) = 1),
sized AS (
    SELECT symbol, statement_type, period_end, line_item, amount, base_item,
           if(base_value = 0, amount, round_even(amount / abs(base_value) * 100, 2)) AS common_size
    FROM lines JOIN bases USING (symbol, statement_type, period_end))"""

_CHOSEN = f"""periods AS (
    SELECT DISTINCT basket_id, statement_type, symbol, period_end
    FROM {BASKET_ENTRIES_SQL} JOIN statement_lines USING (symbol)),
shared AS (
    SELECT basket_id, statement_type, max(period_end) AS shared_end
    FROM (SELECT basket_id, statement_type, period_end FROM periods GROUP BY ALL HAVING count(*) >= 2) GROUP BY ALL),
chosen AS (
    SELECT basket_id, statement_type, symbol,
           coalesce(max(period_end) FILTER (period_end = shared_end), max(period_end)) AS period_end
    FROM periods LEFT JOIN shared USING (basket_id, statement_type) GROUP BY basket_id, statement_type, symbol)"""


def statement_base_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return each statement's common-size base value, allowing for company-specific line item names."""
    return get_base_values(load_table(spark, folder, "statement_lines"))


STATEMENT_BASE_VALUES_SQL = f"WITH {_SIZED} SELECT * FROM bases"


def common_size_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Express each line item as a percentage of its statement's base value."""
    return common_size(load_table(spark, folder, "statement_lines")).drop("line_no")


COMMON_SIZE_STATEMENTS_SQL = f"WITH {_SIZED} SELECT * FROM sized"


def statement_comparison_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the period used for each company in its peer comparison, to help spot stale or misaligned periods."""
    peers = get_distinct_basket_symbols(load_table(spark, folder, "baskets"))
    return select_comparison_dates(peers, load_table(spark, folder, "statement_lines"))


STATEMENT_COMPARISON_DATES_SQL = f"WITH {_CHOSEN} SELECT * FROM chosen"


def statement_comparison_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each peer group's as-reported and common-size statements at a shared period end."""
    baskets = load_table(spark, folder, "baskets")
    lines = load_table(spark, folder, "statement_lines")
    return compare_peer_groups(
        baskets, lines, scratch_path(spark, "peer-comparison")
    ).drop("line_no")


STATEMENT_COMPARISON_REPORT_SQL = f"""
WITH {_SIZED}, {_CHOSEN},
items AS (
    SELECT DISTINCT basket_id, statement_type, line_item
    FROM chosen JOIN sized USING (symbol, statement_type, period_end))
SELECT basket_id, statement_type, symbol, line_item, period_end, symbol || ' (' || period_end || ')' AS label,
       amount, common_size
FROM chosen JOIN items USING (basket_id, statement_type)
LEFT JOIN sized USING (symbol, statement_type, period_end, line_item)"""


def statement_side_by_side_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Export the first peer group's sheets and return the sheet rows for all groups, with one cell per company."""
    baskets = load_table(spark, folder, "baskets")
    lines = load_table(spark, folder, "statement_lines")
    (first_basket_id,) = (
        get_distinct_basket_symbols(baskets)
        .join(lines.select("symbol").distinct(), "symbol")
        .agg(F.min("basket_id"))
        .first()
    )
    return make_sheets(
        baskets, lines, scratch_path(spark, "peer-sheets"), sheet_for=first_basket_id
    ).drop("line_no")


STATEMENT_SIDE_BY_SIDE_SHEETS_SQL = f"""
SELECT basket_id, statement_type, unnest(['Original', 'Common Size']) AS analysis_type, line_item,
       list(label ORDER BY typed) AS headers,
       unnest([list(amount ORDER BY typed), list(common_size ORDER BY typed)]) AS cells
FROM ({STATEMENT_COMPARISON_REPORT_SQL})
JOIN (SELECT basket_id, symbol, min(position) AS typed FROM {BASKET_ENTRIES_SQL} GROUP BY ALL) USING (basket_id, symbol)
GROUP BY basket_id, statement_type, line_item"""
