"""Closing prices with columns `symbol`, `trade_date`, `close_price` and `fetched_at` (the download timestamp).

After deduplicating to one row per symbol and date, a symbol's history is bounded by the calendar length. This
makes it safe, at any scale, to process one history in a window partition or collect it into an array.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.names import collection_literal, pushdown_barrier
from tablescope.functions.numeric import finite, positive_or_null
from tablescope.operators.row_order import RowOrder
from tablescope.operators.series import cumulative, percent_change
from tablescope.runtime.sizing import collect_bounded
from tablescope.sources.keyed_tables import KeyedTable, newest_per_key
from tablescope.sources.tables import SCHEMAS

PRICE_KEYS = ["symbol", "trade_date"]
QUARTER = "year(trade_date) * 10 + quarter(trade_date)"
BY_SYMBOL = RowOrder("trade_date", "symbol", small_groups=True)


class PriceStore:
    """A persistent table of the latest record per symbol and date, sorted by quarter and symbol."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(
            spark,
            folder,
            SCHEMAS["daily_closes"],
            PRICE_KEYS,
            "fetched_at",
            [F.expr(QUARTER), *PRICE_KEYS],
        )

    def merge(self, raw_prices_df: DataFrame) -> None:
        """Upsert a batch of prices. Merges are idempotent, and batches may be applied in any order."""
        self._table.merge(
            raw_prices_df.withColumn("close_price", finite("close_price"))
        )

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read prices as of the last completed merge, optionally filtered by a predicate on symbol and date."""
        return self._table.read(predicate)


def get_latest_closes(raw_prices_df: DataFrame) -> DataFrame:
    """Return the latest record per symbol and date, even if its close price is null."""
    return newest_per_key(raw_prices_df, PRICE_KEYS, "fetched_at")


def get_trading_calendar(raw_prices_df: DataFrame) -> list[date]:
    """Return the sorted distinct trade dates across all symbols."""
    date_rows = collect_bounded(
        raw_prices_df.select("trade_date").distinct(),
        date.max.toordinal(),
        "trading days",
    )
    return sorted(row["trade_date"] for row in date_rows)


def date_at_index(day_index: Column, calendar: list[date]) -> Column:
    """Return the date at a zero-based index in the calendar."""
    return F.get(collection_literal(calendar, "array<date>"), day_index)


def build_price_spans(raw_prices_df: DataFrame, calendar: list[date]) -> DataFrame:
    """Build a `spans` array per symbol: each valid `close` and the calendar indices it covers, `day` to `last_day`."""
    index_by_date = {trade_date: i for i, trade_date in enumerate(calendar)}
    start, end = (calendar[0], calendar[-1]) if calendar else (date.max, date.max)
    index_by_offset = [
        index_by_date.get(date.fromordinal(ordinal))
        for ordinal in range(start.toordinal(), end.toordinal() + 1)
    ]
    day_index = F.get(
        collection_literal(index_by_offset, "array<int>"),
        F.datediff("trade_date", F.lit(start)),
    )
    point = F.when(
        positive_or_null("close_price").isNotNull(),
        F.struct(day_index.alias("day"), F.col("close_price").alias("close")),
    )
    points_df = (
        get_latest_closes(raw_prices_df)
        .groupBy("symbol")
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
    )
    spans = F.expr(
        f"""transform(points, (point, i) -> struct(
            point.day, point.close, coalesce(get(points, i + 1).day, {len(calendar)}) - 1 AS last_day))"""
    )
    return points_df.select("symbol", pushdown_barrier(spans).alias("spans"))


def fill_missing_prices(raw_prices_df: DataFrame) -> DataFrame:
    """Return a close for every symbol and date in the shared calendar, with its source in `filled_from`.

    Dates without a positive close are forward-filled, or back-filled if there is no earlier close. Each valid
    close is exploded over the dates it covers, which avoids joining symbols to the calendar.
    """
    calendar = get_trading_calendar(raw_prices_df)
    spans_df = build_price_spans(raw_prices_df, calendar).select(
        "symbol", F.posexplode_outer("spans").alias("number", "span")
    )
    daily_df = spans_df.selectExpr(
        "*",
        f"explode(sequence(if(number > 0, span.day, 0), coalesce(span.last_day, {len(calendar) - 1}))) AS day",
    )
    fill_source = F.expr(
        """CASE WHEN span IS NULL THEN 'none' WHEN day = span.day THEN 'own'
                WHEN day > span.day THEN 'earlier' ELSE 'later' END"""
    )
    return daily_df.select(
        "symbol",
        date_at_index(F.col("day"), calendar).alias("trade_date"),
        F.col("span.close").alias("close_price"),
        fill_source.alias("filled_from"),
    )


def compute_growth_index(raw_prices_df: DataFrame) -> DataFrame:
    """Compute each symbol's `daily_change` from its previous row and the compounded `growth`."""
    closes_df = get_latest_closes(raw_prices_df).withColumn(
        "close_price", finite("close_price")
    )
    changes_df = percent_change(closes_df, "close_price", BY_SYMBOL, "daily_change")
    factors_df = changes_df.withColumn("factor", 1 + F.col("daily_change"))
    return cumulative(factors_df, BY_SYMBOL, products={"growth": "factor"}).select(
        *PRICE_KEYS, "daily_change", "growth"
    )
