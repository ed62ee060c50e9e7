"""Common-size statements and peer comparisons.

Statements are in long format: `symbol`, `statement_type`, `period_end`, `line_no`, `line_item`, `amount`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.dates import dated_label
from tablescope.functions.numeric import finite, round_half_even
from tablescope.operators.skew import lookup_join
from tablescope.runtime.sizing import task_count
from tablescope.runtime.storage import materialize

STATEMENT_KEYS = ["symbol", "statement_type", "period_end"]
COMPARISON_KEYS = ["basket_id", "statement_type"]
MAX_COMPANY_COLUMNS = 10_000

_BASE_EXPRS = (
    "base.line_item AS base_item",
    "if(base IS NULL, 1D, base.amount) AS base_value",
)


@dataclass(frozen=True)
class BaseRule:
    """A rule for finding a statement's base line item: exact names in priority order, then keyword matches."""

    exact_names: Sequence[str]
    word_sets: Sequence[Sequence[str]]

    def rank(self, line_item: Column) -> Column:
        """Return the index of the first condition the line item matches, or null if none match."""
        keyword_matches = (
            reduce(and_, (F.lower(line_item).contains(word) for word in words))
            for words in self.word_sets
        )
        conditions = [
            *(line_item == name for name in self.exact_names),
            reduce(or_, keyword_matches),
        ]
        return F.coalesce(
            *(F.when(condition, i) for i, condition in enumerate(conditions))
        )


# Rules for selecting the common-size base item of each statement type.
BASE_RULES = {
    "Balance Sheet": BaseRule(["Total Assets", "Total assets"], [["asset"]]),
    "Income Statement": BaseRule(
        ["Total Revenue", "Revenue"], [["revenue"], ["sales"]]
    ),
}
CASH_FLOW_RULE = BaseRule(
    ["Operating Cash Flow", "Cash from Operations"], [["operating", "cash"]]
)


def get_base_values(lines_df: DataFrame) -> DataFrame:
    """Return each statement's `base_item` and `base_value`, defaulting to null and 1 if no line item matches."""
    base_df = (
        _with_base_candidates(lines_df)
        .groupBy(STATEMENT_KEYS)
        .agg(F.min("candidate").alias("base"))
    )
    return base_df.selectExpr(*STATEMENT_KEYS, *_BASE_EXPRS)


def common_size(lines_df: DataFrame) -> DataFrame:
    """Deduplicate line items and add `common_size`, the amount as a percentage of the absolute base value.

    Percentages are rounded to two decimals. If the base value is 0, the amount is used unchanged.
    """
    amount = F.col("amount")
    base_value = F.col("base_value")
    deduped_df = lines_df.groupBy(*STATEMENT_KEYS, "line_item").agg(
        F.min("line_no").alias("line_no"), F.max(finite("amount")).alias("amount")
    )
    percentage = F.when(base_value == 0, amount).otherwise(
        round_half_even(F.try_divide(amount, F.abs(base_value)) * 100, 2)
    )
    with_base_df = _with_base_candidates(deduped_df).withColumn(
        "base", F.min("candidate").over(Window.partitionBy(STATEMENT_KEYS))
    )
    return (
        with_base_df.selectExpr(*deduped_df.columns, *_BASE_EXPRS)
        .withColumn("common_size", percentage)
        .drop("base_value")
    )


def select_comparison_dates(peers_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Select the `period_end` to compare for each company in a peer group (`basket_id`, `symbol`).

    Uses the latest period shared by at least two companies in the group. If there is none, or a company did not
    report it, that company's own latest period is used.
    """
    # A company has at most one period per calendar day, so the collected set stays small.
    periods_df = lines_df.groupBy("symbol", "statement_type").agg(
        F.collect_set("period_end").alias("periods")
    )
    companies_df = lookup_join(peers_df, periods_df, "symbol", "inner")
    latest_shared_df = (
        companies_df.select(*COMPARISON_KEYS, F.explode("periods").alias("shared"))
        .groupBy(*COMPARISON_KEYS, "shared")
        .count()
        .filter(F.col("count") >= 2)
        .groupBy(COMPARISON_KEYS)
        .agg(F.max("shared").alias("shared"))
    )
    return companies_df.join(latest_shared_df, COMPARISON_KEYS, "left").selectExpr(
        *COMPARISON_KEYS,
        "symbol",
        "if(array_contains(periods, shared), shared, array_max(periods)) AS period_end",
    )


def compare_statements(peers_df: DataFrame, common_size_df: DataFrame) -> DataFrame:
    """Return one row per peer group, statement type, company and line item reported by any company in the group.

    `common_size_df` is the output of `common_size`. Amounts are null for items a company does not report.
    """
    companies_df = materialize(
        select_comparison_dates(peers_df, common_size_df), "comparison-dates"
    )
    # Each row fans out to a full statement downstream, so set the partition count rather than rely on input size.
    companies_df = companies_df.repartition(task_count(peers_df), *COMPARISON_KEYS)
    values_by_symbol = F.map_from_entries(
        F.collect_list(F.struct("symbol", F.struct("amount", "common_size")))
    )
    items_df = lookup_join(
        companies_df, common_size_df, STATEMENT_KEYS, "inner"
    ).groupBy(*COMPARISON_KEYS, "line_item")
    items_df = items_df.agg(
        F.min("line_no").alias("line_no"), values_by_symbol.alias("reported")
    )
    groups_df = companies_df.groupBy(COMPARISON_KEYS).agg(
        F.collect_list(F.struct("symbol", "period_end")).alias("companies")
    )
    comparison_df = items_df.join(groups_df, COMPARISON_KEYS).select(
        "*", F.inline("companies")
    )
    label = dated_label("symbol", "period_end").alias("label")
    company_values = F.try_element_at("reported", "symbol")
    value_cols = (
        company_values[name].alias(name) for name in ("amount", "common_size")
    )
    return comparison_df.select(
        *COMPARISON_KEYS,
        "symbol",
        "line_item",
        "line_no",
        "period_end",
        label,
        *value_cols,
    )


def build_sheet_rows(
    comparison_df: DataFrame, entries_df: DataFrame, analysis_cols: Mapping[str, str]
) -> DataFrame:
    """Build each peer group's sheet rows: one per `analysis_type` and line item, with company `headers` and `cells`.

    `analysis_cols` maps each analysis type to its value column. Companies are ordered by their lowest `position`
    in `entries_df`.
    """
    positions_df = entries_df.groupBy("basket_id", "symbol").agg(
        F.min("position").alias("position")
    )
    sorted_companies = F.sort_array(
        F.collect_list(F.struct("position", "label", *analysis_cols.values()))
    )
    grouped_items = comparison_df.join(positions_df, ["basket_id", "symbol"]).groupBy(
        *COMPARISON_KEYS, "line_no", "line_item"
    )
    sheet_structs = (
        F.struct(
            F.lit(analysis_type).alias("analysis_type"),
            F.col(f"companies.{name}").alias("cells"),
        )
        for analysis_type, name in analysis_cols.items()
    )
    sheets_df = grouped_items.agg(sorted_companies.alias("companies")).select(
        "*", F.inline(F.array(*sheet_structs))
    )
    return sheets_df.selectExpr(
        *COMPARISON_KEYS,
        "analysis_type",
        "line_no",
        "line_item",
        "companies.label AS headers",
        "cells",
    )


def pivot_companies(sheet_df: DataFrame) -> DataFrame:
    """Pivot a sheet to one column per company, named by its label, with rows in statement order."""
    (headers,) = sheet_df.select("headers").first()
    if len(headers) > MAX_COMPANY_COLUMNS:
        raise ValueError(
            f"A sheet can have at most {MAX_COMPANY_COLUMNS:,} columns, not {len(headers):,}"
        )
    company_cols = (F.col("cells")[i].alias(header) for i, header in enumerate(headers))
    return sheet_df.orderBy("line_no", "line_item").select(
        "statement_type", "line_item", *company_cols
    )


def _with_base_candidates(lines_df: DataFrame) -> DataFrame:
    """Add a `candidate` struct whose minimum per statement is the base item. It is null for non-matching lines."""
    line_item = F.col("line_item")
    rank = CASH_FLOW_RULE.rank(line_item)
    for statement_type, rule in BASE_RULES.items():
        rank = F.when(
            F.col("statement_type") == statement_type, rule.rank(line_item)
        ).otherwise(rank)
    candidate = F.when(
        F.col("rank").isNotNull(),
        F.struct("rank", "line_no", line_item, finite("amount").alias("amount")),
    )
    return lines_df.withColumn("rank", rank).withColumn("candidate", candidate)
