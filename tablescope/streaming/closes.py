"""Maintain each symbol's return and maximum drawdown from a stream of closing prices and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablescope.finance.drawdowns import (
    METRICS_SCHEMA,
    PERIOD_SCHEMA,
    combine_periods,
    summarize_periods,
)
from tablescope.finance.prices import QUARTER, PriceStore
from tablescope.sources.keyed_tables import StreamingUpsertTable
from tablescope.sources.tables import SCHEMAS
from tablescope.streaming.feeds import FileStreamSource

_SEGMENT_KEYS = ["symbol", "quarter"]
_DAYS_PER_QUARTER = 92
_MAX_LISTED_SYMBOLS = 200


class DrawdownStream:
    """Merges each micro-batch into a price table and recomputes metrics for the affected symbols.

    A correction can change any past day, so fixed-size state per symbol is not enough. Instead, a summary is stored
    per symbol and quarter, and each batch rereads only the affected quarters rather than the full history.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.prices = PriceStore(spark, f"{folder}/prices")
        quarter_schema = f"symbol string, quarter int, {PERIOD_SCHEMA}"
        self._quarters = StreamingUpsertTable(
            spark, f"{folder}/quarters", quarter_schema, _SEGMENT_KEYS
        )
        self._symbols = StreamingUpsertTable(
            spark, f"{folder}/symbols", f"symbol string, {METRICS_SCHEMA}", ["symbol"]
        )

    def start(self, source: FileStreamSource) -> list[StreamingQuery]:
        """Start the streaming query. Every step is idempotent, so batches can be safely replayed."""
        closes_df = source.read(self._spark, SCHEMAS["daily_closes"])
        return [
            source.start(
                self._spark,
                closes_df.writeStream.foreachBatch(self._apply),
                f"{self._folder}/progress",
            )
        ]

    def symbols(self) -> DataFrame:
        """Return the stored metrics for every symbol with at least one valid closing price."""
        return self._symbols.read().filter(F.col("n_days") > 0)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        segments_df = batch_df.select(
            "symbol", F.expr(QUARTER).alias("quarter")
        ).distinct()
        affected_symbols_df = segments_df.select("symbol").distinct()
        symbols = [
            row["symbol"]
            for row in affected_symbols_df.limit(_MAX_LISTED_SYMBOLS + 1).collect()
        ]
        first_day, last_day = batch_df.agg(
            F.trunc(F.min("trade_date"), "quarter"), F.max("trade_date")
        ).first()
        # These predicates are pushed down to the sorted files, so scans can skip other symbols and quarters.
        symbol_filter = (
            F.col("symbol").isin(symbols)
            if len(symbols) <= _MAX_LISTED_SYMBOLS
            else F.lit(True)
        )
        date_filter = F.col("trade_date").between(
            F.lit(first_day), F.date_add(F.lit(last_day), _DAYS_PER_QUARTER)
        )

        self.prices.merge(batch_df)
        closes_df = self.prices.read(symbol_filter & date_filter).withColumn(
            "quarter", F.expr(QUARTER)
        )
        self._quarters.update(
            summarize_periods(
                closes_df.join(segments_df, _SEGMENT_KEYS, "semi"), _SEGMENT_KEYS
            ),
            batch_id,
        )
        metrics_df = combine_periods(
            self._quarters.read(symbol_filter).join(
                affected_symbols_df, "symbol", "semi"
            )
        )
        # A symbol whose closes have all been retracted gets a null row (a tombstone) that replaces its old metrics.
        self._symbols.update(
            affected_symbols_df.join(metrics_df, "symbol", "left"), batch_id
        )
