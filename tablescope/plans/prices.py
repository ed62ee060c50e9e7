"""Reports on price series."""

from datetime import MAXYEAR

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.finance.drawdowns import combine_periods, summarize_periods
from tablescope.finance.panel import Phases, ReturnPanel, get_risk_free_rates
from tablescope.finance.prices import (
    PriceStore,
    fill_missing_prices,
    compute_growth_index,
    get_latest_closes,
    get_trading_calendar,
)
from tablescope.runtime.sizing import collect_bounded
from tablescope.runtime.storage import scratch_path
from tablescope.sources.tables import load_table

_LATEST = """latest AS (
    SELECT * REPLACE (CASE WHEN isfinite(close_price) THEN close_price END AS close_price) FROM daily_closes
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC) = 1),
usable AS (SELECT symbol, trade_date, close_price FROM latest WHERE close_price > 0)"""

PANEL = f"""{_LATEST},
calendar AS (
    SELECT DISTINCT trade_date, if(year(trade_date) < 2023, 'analysis', 'backtest') AS phase
    FROM daily_closes WHERE year(trade_date) BETWEEN 2021 AND 2023),
filled AS (
    SELECT symbol, trade_date, phase,
           last_value(close_price IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date) AS price
    FROM (SELECT symbol, unnest((SELECT list(trade_date) FROM calendar)) AS trade_date FROM usable u
          WHERE u.trade_date = (SELECT min(trade_date) FROM calendar))
    JOIN calendar USING (trade_date) LEFT JOIN usable USING (symbol, trade_date)),
panel AS (
    SELECT symbol, trade_date, phase,
           price / lag(price) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS daily_return
    FROM filled QUALIFY daily_return IS NOT NULL),
published AS (
    SELECT trade_date, phase, CASE WHEN isfinite(rf) THEN rf / 100 END AS own,
           last_value(own IGNORE NULLS) OVER (PARTITION BY phase ORDER BY trade_date) AS earlier,
           last_value(own IGNORE NULLS) OVER (PARTITION BY phase ORDER BY trade_date DESC) AS later
    FROM calendar LEFT JOIN factor_days ON factor_date = trade_date
    WHERE trade_date > (SELECT min(trade_date) FROM calendar)),
rates AS (
    SELECT trade_date, phase, coalesce(earlier, later,
               if(EXISTS (FROM factor_days WHERE year(factor_date) BETWEEN 2021 AND 2023), 0, 0.02 / 252)) AS rate,
           CASE WHEN own IS NOT NULL THEN 'own' WHEN earlier IS NOT NULL THEN 'earlier'
                WHEN later IS NOT NULL THEN 'later' ELSE 'none' END AS filled_from
    FROM published)"""


def daily_close_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build a price table by upserting daily closes in chronological batches, one per fetch year."""
    closes = load_table(spark, folder, "daily_closes")
    store = PriceStore(spark, scratch_path(spark, "prices"))
    fetched_at = F.col("fetched_at")
    for (year,) in sorted(
        collect_bounded(closes.select(F.year(fetched_at)).distinct(), MAXYEAR, "years")
    ):
        start, end = (
            F.expr(f"make_timestamp_ntz({year + offset}, 1, 1, 0, 0, 0)")
            for offset in (0, 1)
        )
        store.merge(closes.filter((fetched_at >= start) & (fetched_at < end)))
    return store.read()


DAILY_CLOSE_UPSERT_SQL = f"WITH {_LATEST} SELECT * FROM latest"


def price_growth_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's daily returns and cumulative growth index since its first trading day."""
    return compute_growth_index(load_table(spark, folder, "daily_closes"))


PRICE_GROWTH_INDEX_SQL = f"""
WITH {_LATEST},
changes AS (
    SELECT symbol, trade_date,
           (close_price - lag(close_price) OVER w) / nullif(lag(close_price) OVER w, 0) AS daily_change
    FROM latest WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
SELECT *, CASE WHEN daily_change IS NOT NULL
               THEN product(1 + daily_change) OVER (PARTITION BY symbol ORDER BY trade_date) END AS growth
FROM changes"""


def fill_price_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return a close for every symbol and trading day, forward-filling and then backward-filling gaps."""
    return fill_missing_prices(load_table(spark, folder, "daily_closes"))


FILL_PRICE_GAPS_SQL = f"""
WITH {_LATEST},
grid AS (
    SELECT symbol, trade_date, close_price AS own,
           last_value(close_price IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date) AS earlier,
           last_value(close_price IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS later
    FROM (SELECT symbol, unnest((SELECT list(DISTINCT trade_date) FROM latest)) AS trade_date
          FROM (SELECT DISTINCT symbol FROM latest))
    LEFT JOIN usable USING (symbol, trade_date))
SELECT symbol, trade_date, coalesce(earlier, later) AS close_price,
       CASE WHEN own IS NOT NULL THEN 'own' WHEN earlier IS NOT NULL THEN 'earlier'
            WHEN later IS NOT NULL THEN 'later' ELSE 'none' END AS filled_from
FROM grid"""


def symbol_drawdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's latest close, total return and maximum drawdown over its full history."""
    return combine_periods(
        summarize_periods(get_latest_closes(load_table(spark, folder, "daily_closes")))
    )


SYMBOL_DRAWDOWNS_SQL = f"""
WITH {_LATEST},
days AS (SELECT *, if(row_number() OVER (PARTITION BY symbol ORDER BY trade_date) > 1, close_price, NULL) AS counted
         FROM usable),
falls AS (SELECT *, counted / max(counted) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS fall FROM days)
SELECT symbol, count(*) AS n_days, max(trade_date) AS last_date, arg_max(close_price, trade_date) AS last_close,
       last_close / arg_min(close_price, trade_date) - 1 AS total_return, min(fall) AS max_drawdown
FROM falls GROUP BY symbol"""


def return_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Build a balanced panel of daily returns for eligible symbols, split into analysis and backtest phases."""
    return ReturnPanel.build(load_table(spark, folder, "daily_closes")).daily()


RETURN_PANEL_SQL = f"WITH {PANEL} SELECT * FROM panel"


def aligned_risk_free_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Align the risk-free rate to the return dates, filling gaps in the published series."""
    phases = Phases()
    calendar = get_trading_calendar(
        load_table(spark, folder, "daily_closes").filter(
            phases.span.covers("trade_date")
        )
    )
    return get_risk_free_rates(
        phases.return_dates(calendar),
        load_table(spark, folder, "factor_days"),
        phases.span,
    )


ALIGNED_RISK_FREE_RATE_SQL = f"WITH {PANEL} SELECT * FROM rates"
