"""Daily return series aligned to a common trading calendar and split into analysis and backtest phases.

Each series is stored as an array in a single row, which is several times smaller to join and shuffle than daily rows.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.finance.prices import (
    date_at_index,
    build_price_spans,
    get_trading_calendar,
)
from tablescope.functions.dates import DateRange
from tablescope.functions.numeric import finite
from tablescope.operators.row_order import RowOrder
from tablescope.operators.series import align_series
from tablescope.operators.sets import concat_labelled
from tablescope.runtime.sizing import collect_bounded, create_small_dataframe
from tablescope.runtime.storage import materialize

# Trading days in a year, and the daily risk-free rate assumed when none is published.
DAYS_PER_YEAR = 252
FALLBACK_RATE = 0.02 / DAYS_PER_YEAR

# Standard deviations and divisors below this tolerance are floating-point noise and are treated as zero.
EPSILON = 1e-12


@dataclass(frozen=True)
class Phases:
    """Date ranges for fitting portfolio weights (`analysis`) and evaluating them (`backtest`)."""

    analysis: DateRange = DateRange.of("2021-01-01", "2022-12-31")
    backtest: DateRange = DateRange.of("2023-01-01", "2023-12-31")

    @property
    def span(self) -> DateRange:
        """The smallest date range covering both phases."""
        return DateRange(
            min(self.analysis.start, self.backtest.start),
            max(self.analysis.end, self.backtest.end),
        )

    def return_dates(self, calendar: list[date]) -> dict[str, list[date]]:
        """Return each phase's trading dates, excluding the calendar's first day, which has no daily return."""
        periods = {"analysis": self.analysis, "backtest": self.backtest}
        return {
            phase: [day for day in calendar[1:] if day in period]
            for phase, period in periods.items()
        }


@dataclass(frozen=True)
class Returns:
    """A table of return series, with key columns and a `returns` array aligned to `dates`."""

    table: DataFrame
    dates: list[date]

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a series."""
        return [name for name in self.table.columns if name != "returns"]

    def daily(self) -> DataFrame:
        """Explode to one row per series and date, with a zero-based `day` index, `trade_date` and `daily_return`."""
        daily_returns = self.table.select(
            *self.keys, F.posexplode("returns").alias("day", "daily_return")
        )
        return daily_returns.withColumn(
            "trade_date", date_at_index(F.col("day"), self.dates)
        )


@dataclass(frozen=True)
class ReturnPanel:
    """Daily returns of every eligible symbol in both phases."""

    phases: Phases
    analysis: Returns
    backtest: Returns

    @classmethod
    def build(cls, prices: DataFrame, phases: Phases = Phases()) -> "ReturnPanel":
        """Build the panel from symbols with a close on the first day. Later days with no close get a return of 0."""
        prices = prices.filter(phases.span.covers("trade_date"))
        calendar = get_trading_calendar(prices)
        daily_returns = (
            build_price_spans(prices, calendar)
            .filter("get(spans, 0).day = 0")
            .selectExpr(
                "symbol",
                """flatten(transform(spans, (span, i) -> array_prepend(
                array_repeat(0D, span.last_day - span.day), span.close / get(spans, i - 1).close - 1))) AS by_day""",
            )
        )
        dates = phases.return_dates(calendar)
        phase_slices = (
            F.slice(
                "by_day", calendar.index(days[0]) + 1 if days else 1, len(days)
            ).alias(phase)
            for phase, days in dates.items()
        )
        panel_df = materialize(daily_returns.select("symbol", *phase_slices), "returns")
        series = {
            phase: Returns(
                panel_df.selectExpr("symbol", f"{phase} AS returns"), dates[phase]
            )
            for phase in dates
        }
        return cls(phases, **series)

    @property
    def symbols(self) -> DataFrame:
        """The symbols included in the panel."""
        return self.analysis.table.select("symbol")

    def daily(self) -> DataFrame:
        """Return one row per symbol and date, labelled with its `phase`."""
        daily_returns = concat_labelled(
            "phase",
            {"analysis": self.analysis.daily(), "backtest": self.backtest.daily()},
        )
        return daily_returns.select("symbol", "trade_date", "phase", "daily_return")

    def rates(self, factors: DataFrame) -> dict[str, np.ndarray]:
        """Collect the daily risk-free rates into one array per phase, aligned to that phase's dates."""
        dates = {"analysis": self.analysis.dates, "backtest": self.backtest.dates}
        df = get_risk_free_rates(dates, factors, self.phases.span).select(
            "phase", "trade_date", "rate"
        )
        lookup = {
            (phase, day): rate
            for phase, day, rate in collect_bounded(
                df, 2 * self.phases.span.days, "rates"
            )
        }
        return {
            phase: np.array([lookup[phase, day] for day in days])
            for phase, days in dates.items()
        }


def get_risk_free_rates(
    dates: dict[str, list[date]], factors: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return the daily risk-free `rate` for each phase's dates, with the fill source in `filled_from`.

    `factors` holds `rf` in percent per `factor_date`. Missing rates are filled within each phase, then default to 0.
    `FALLBACK_RATE` is used if `factors` has no rows in `date_range`.
    """
    index_rows = [(day, phase) for phase in dates for day in dates[phase]]
    date_index = create_small_dataframe(
        factors.sparkSession, index_rows, "trade_date date, phase string"
    )
    published_rates = factors.filter(date_range.covers("factor_date")).select(
        F.col("factor_date").alias("trade_date"), (finite("rf") / 100).alias("rate")
    )
    order = RowOrder("trade_date", "phase", small_groups=True)
    default_rate = F.when(
        published_rates.agg(F.count("*")).scalar() == 0, FALLBACK_RATE
    ).otherwise(0.0)
    return align_series(
        date_index, published_rates, "rate", order, default_rate, source="filled_from"
    )
