"""Assemble and split documents stored as pages (`doc_id`, 1-based `page_no`, `text`).

Rows with the same page number are ordered by text.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.text import or_empty
from tablescope.operators.blocks import with_running_aggregates
from tablescope.operators.row_order import RowOrder
from tablescope.runtime.storage import materialize


@dataclass(frozen=True)
class PageRange:
    """An inclusive range of page numbers from `first` to `last`."""

    first: int
    last: int

    def __post_init__(self):
        if not 1 <= self.first <= self.last:
            raise ValueError(
                f"Invalid page range {self.first}-{self.last}: pages count from 1 and must not run back"
            )

    def select(self, pages: DataFrame) -> DataFrame:
        """Filter `pages` to this range."""
        return pages.filter(F.col("page_no").between(self.first, self.last))


def assemble_pages(pages: DataFrame, page_range: PageRange) -> DataFrame:
    """Concatenate each document's pages in `page_range` without a separator, returning `n_pages` and `text`."""
    selected_df = page_range.select(pages).withColumn("text", or_empty("text"))
    return selected_df.groupBy("doc_id").agg(
        F.count("*").cast("int").alias("n_pages"),
        _concat_ordered_text("page_no").alias("text"),
    )


def split_documents(pages: DataFrame, separator: str = ".") -> DataFrame:
    """Split each document's full text on `separator`, returning `doc_id`, 1-based `piece_no` and `text`.

    Full documents are never assembled. Each page is split separately, a running count of separators assigns
    the piece numbers, and only fragments of a piece that spans pages are concatenated.
    """
    if not separator:
        raise ValueError("The separator must not be empty")
    texts = pages.select("doc_id", "page_no", "text").dropna(subset=["page_no", "text"])
    if len(separator) > 1:
        texts = _realign_page_breaks(texts, separator)
    fragments = F.split("text", re.escape(separator))
    cumulative_df = with_running_aggregates(
        texts.withColumn("cuts", F.size(fragments) - 1),
        RowOrder(["page_no", "text"], "doc_id"),
        {"row_no": (F.sum, F.lit(1)), "cuts_through": (F.sum, F.col("cuts"))},
    )
    fragments_df = cumulative_df.select(
        "doc_id",
        "row_no",
        F.expr("cuts_through - cuts AS cuts_before"),
        F.posexplode(fragments).alias("place", "text"),
    ).withColumn("piece_no", F.expr("cuts_before + place + 1"))
    return fragments_df.groupBy("doc_id", "piece_no").agg(
        _concat_ordered_text("row_no").alias("text")
    )


def _realign_page_breaks(pages: DataFrame, separator: str) -> DataFrame:
    """Shift page breaks so that no separator spans a page boundary.

    Trailing characters that occur in the separator are moved to the next page that contains other text.
    """
    body = F.rtrim("text", F.lit(separator))
    aggregates = {
        "row_no": (F.sum, F.lit(1)),
        "bodies": (F.sum, (body != "").cast("int")),
    }
    cumulative_df = with_running_aggregates(
        pages, RowOrder(["page_no", "text"], "doc_id"), aggregates
    ).withColumn("body", body)
    stack_expr = "stack(2, bodies, body, bodies + 1, substr(text, length(body) + 1)) AS (page_no, text)"
    realigned_df = cumulative_df.selectExpr("doc_id", "row_no", stack_expr)
    return materialize(
        realigned_df.groupBy("doc_id", "page_no").agg(
            _concat_ordered_text("row_no").alias("text")
        ),
        "pages",
    )


def _concat_ordered_text(order_by: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_by, "text")))["text"], ""
    )
