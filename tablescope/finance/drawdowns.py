"""Total return and maximum drawdown per symbol, computed from its full history or from quarterly summaries.

Only days with a positive close are used. The running peak starts on the second day, so a first-day loss does not
count as a drawdown.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.numeric import positive_or_null
from tablescope.operators.row_order import RowOrder
from tablescope.operators.series import cumulative

PERIOD_SCHEMA = """n_days bigint, first_close double, last_date date, last_close double, peak double, low double,
    drawdown double"""
METRICS_SCHEMA = "n_days bigint, last_date date, last_close double, total_return double, max_drawdown double"


def summarize_periods(
    closes: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Return one `PERIOD_SCHEMA` row per period of consecutive days, including periods with no valid close.

    `closes` has one row per symbol and day. `peak`, `low` and `drawdown` exclude the period's first day.
    """
    order = RowOrder("trade_date", keys, small_groups=True)
    close = positive_or_null("close_price")
    daily = cumulative(
        closes.withColumn("one", F.when(close.isNotNull(), 1)),
        order,
        sums={"day": "one"},
    )
    daily = cumulative(
        daily.withColumn("later", F.when(F.col("day") > 1, close)),
        order,
        peaks={"peak": "later"},
    )
    return daily.groupBy(*keys).agg(
        F.count("day").alias("n_days"),
        F.min_by("close_price", "day").alias("first_close"),
        F.max_by("trade_date", "day").alias("last_date"),
        F.max_by("close_price", "day").alias("last_close"),
        F.max("later").alias("peak"),
        F.min("later").alias("low"),
        F.min(F.col("later") / F.col("peak") - 1).alias("drawdown"),
    )


def combine_periods(periods: DataFrame) -> DataFrame:
    """Combine period summaries into one `METRICS_SCHEMA` row per symbol with at least one valid close.

    The maximum drawdown either lies within a period or runs from an earlier peak to a period's first or lowest close.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("last_date")
    preceding_window = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    first_close = F.min_by("first_close", "last_date")
    last_close = F.max_by("last_close", "last_date")
    return (
        periods.filter(F.col("n_days") > 0)
        .withColumn(
            "opening",
            F.when(F.row_number().over(symbol_window) > 1, F.col("first_close")),
        )
        .withColumn(
            "peak_before",
            F.greatest(
                "opening", F.max(F.greatest("opening", "peak")).over(preceding_window)
            ),
        )
        .groupBy("symbol")
        .agg(
            F.sum("n_days").alias("n_days"),
            F.max("last_date").alias("last_date"),
            last_close.alias("last_close"),
            (last_close / first_close - 1).alias("total_return"),
            F.min(
                F.least(
                    "drawdown", F.least("opening", "low") / F.col("peak_before") - 1
                )
            ).alias("max_drawdown"),
        )
    )
