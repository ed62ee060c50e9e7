"""Test that every report with a SQL equivalent matches DuckDB on tables containing edge-case rows."""

import re
import sys

import pytest

from tablescope.plans.index import discover_reports
from tablescope.runtime.session import session_settings
from tests.support import assert_matches_sql, get_physical_plan

# Matches joins without a join key, row-at-a-time Python UDFs and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|windowspecdefinition\([^,]+ (ASC|DESC)"

REPORTS = discover_reports()
SQL = {
    name: getattr(sys.modules[report.__module__], f"{name.upper()}_SQL", None)
    for name, report in REPORTS.items()
}


@pytest.mark.parametrize("name", [name for name in SQL if SQL[name]])
def test_report_matches_reference_sql(spark, folder, name):
    result_df = REPORTS[name](spark, folder)
    assert not re.search(UNSCALABLE_PLAN_PATTERN, get_physical_plan(result_df))
    assert_matches_sql(result_df, folder, SQL[name])


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, folder):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(REPORTS["companies_in_both_periods"](spark, folder))
    assert "GreaterThanOrEqual(deal_ts,2021-01-01" in plan
    assert "ReadSchema: struct<deal_ts:timestamp_ntz,company_name:string>" in plan
