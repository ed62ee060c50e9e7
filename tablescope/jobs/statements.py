"""Compare financial statements within each peer group."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.finance.baskets import (
    explode_basket_entries,
    get_distinct_basket_symbols,
    find_empty_baskets,
)
from tablescope.finance.statements import (
    pivot_companies,
    common_size,
    compare_statements,
    build_sheet_rows,
)
from tablescope.operators.joins import anti_join
from tablescope.operators.sets import concat_labelled
from tablescope.runtime.session import run_concurrently
from tablescope.runtime.sizing import collect_bounded
from tablescope.runtime.storage import materialize
from tablescope.sources.csv_files import write_csv
from tablescope.sources.outputs import write_table

# The source column and sheet title for each statement view.
VIEWS = {"original": "amount", "common_size": "common_size"}
TITLES = {"original": "Original", "common_size": "Common Size"}

_MAX_FOLDER_NAME_LENGTH = 100
_MAX_EXPORTED_SHEETS = 1_000


def compare_peer_groups(
    baskets: DataFrame,
    line_items: DataFrame,
    output: str,
    statement_types: Sequence[str] | None = None,
    views: Sequence[str] = tuple(VIEWS),
    sheet_for: int | None = None,
) -> DataFrame:
    """Return a comparison of each basket's companies at a common date, in the selected `views`.

    Writes `comparisons` and `statements` (every company's line items for all periods), both partitioned by
    statement type, and `problems` (empty ticker lists and tickers without statements). If `sheet_for` is set,
    that basket's sheets are also exported as CSV, as in `make_sheets`.
    """
    analysis_columns, line_items, peers = (
        _get_analysis_columns(views),
        _filter_statement_types(line_items, statement_types),
        get_distinct_basket_symbols(baskets),
    )

    def write_problems() -> None:
        problems = {
            "empty ticker list": find_empty_baskets(baskets).select("basket_id"),
            "no statements": anti_join(peers, line_items, "symbol"),
        }
        write_table(concat_labelled("problem", problems), f"{output}/problems")

    write_statements = partial(
        _write_by_type, common_size(line_items), f"{output}/statements"
    )
    common_size_df, _ = run_concurrently(
        baskets.sparkSession, write_statements, write_problems
    )
    unused_columns = [name for view, name in VIEWS.items() if view not in views]
    comparison = _write_by_type(
        compare_statements(peers, common_size_df).drop(*unused_columns),
        f"{output}/comparisons",
    )
    if sheet_for is not None:
        basket_comparison = comparison.filter(F.col("basket_id") == sheet_for)
        _export_sheets(
            materialize(
                build_sheet_rows(
                    basket_comparison, explode_basket_entries(baskets), analysis_columns
                ),
                "sheets",
            ),
            output,
        )
    return comparison


def make_sheets(
    baskets: DataFrame,
    line_items: DataFrame,
    output: str,
    statement_types: Sequence[str] | None = None,
    views: Sequence[str] = tuple(VIEWS),
    sheet_for: int | None = None,
) -> DataFrame:
    """Write and return the `sheets` for all peer groups. Groups with no sheets are written to `without_sheets`.

    Each sheet of the basket `sheet_for` is also exported as CSV, with one column per company, to a folder such as
    `sheet_original/balance_sheet`.
    """
    analysis_columns = _get_analysis_columns(views)
    common_size_df = materialize(
        common_size(_filter_statement_types(line_items, statement_types)), "statements"
    )
    comparison = compare_statements(
        get_distinct_basket_symbols(baskets), common_size_df
    )
    sheets = write_table(
        build_sheet_rows(comparison, explode_basket_entries(baskets), analysis_columns),
        f"{output}/sheets",
    )
    run_concurrently(
        baskets.sparkSession,
        lambda: write_table(
            anti_join(baskets, sheets, "basket_id"), f"{output}/without_sheets"
        ),
        lambda: _export_sheets(sheets.filter(F.col("basket_id") == sheet_for), output),
    )
    return sheets


def _get_analysis_columns(views: Sequence[str]) -> dict[str, str]:
    if not views or set(views) - set(VIEWS):
        raise ValueError(f"Choose views among {list(VIEWS)}, not {list(views)}")
    return {TITLES[view]: VIEWS[view] for view in views}


def _filter_statement_types(
    line_items: DataFrame, statement_types: Sequence[str] | None
) -> DataFrame:
    return (
        line_items
        if statement_types is None
        else line_items.filter(F.col("statement_type").isin(*statement_types))
    )


def _export_sheets(sheets: DataFrame, output: str) -> None:
    """Write one peer group's sheets as CSV."""
    sheet_keys = sheets.select(
        "analysis_type", "statement_type", _folder_name()
    ).distinct()
    views_by_title = {title: view for view, title in TITLES.items()}
    sheets_by_path = {}
    for analysis_type, statement_type, folder_name in sorted(
        collect_bounded(sheet_keys, _MAX_EXPORTED_SHEETS, "sheets")
    ):
        path = f"{output}/sheet_{views_by_title[analysis_type]}/{folder_name.strip('_') or 'statement'}"
        while path in sheets_by_path:
            path += "_"
        sheets_by_path[path] = sheets.filter(
            (F.col("analysis_type") == analysis_type)
            & (F.col("statement_type") == statement_type)
        )

    def export_sheet(path: str) -> None:
        write_csv(pivot_companies(sheets_by_path[path]), path)

    run_concurrently(
        sheets.sparkSession, *(partial(export_sheet, path) for path in sheets_by_path)
    )


def _folder_name() -> Column:
    return F.left(
        F.regexp_replace(F.lower("statement_type"), "[^a-z0-9]+", "_"),
        F.lit(_MAX_FOLDER_NAME_LENGTH),
    )


def _write_by_type(rows: DataFrame, path: str) -> DataFrame:
    """Write rows partitioned by sanitized statement type, e.g. `type=balance_sheet`.

    The original type stays in the data because not every string is a valid folder name.
    """
    return write_table(rows.withColumn("type", _folder_name()), path, ["type"]).drop(
        "type"
    )
