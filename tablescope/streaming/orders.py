"""Per-user spending metrics, updated incrementally from a stream of order messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablescope.operators.orders import validate_orders
from tablescope.runtime.session import run_concurrently
from tablescope.sources.keyed_tables import AggregatingTable
from tablescope.sources.tables import SCHEMAS
from tablescope.streaming.feeds import FileStreamSource

TOTALS_SCHEMA = (
    "user_id bigint, num_orders bigint, total_spent double, last_order_at timestamp_ntz"
)
QUARANTINE_SCHEMA = f"{SCHEMAS['order_feed']}, error string"


class OrderMetricsStream:
    """Validates incoming orders and deduplicates them by message ID, however late a duplicate arrives.

    The only streaming state is the set of seen message IDs. Each micro-batch is merged into the stored totals.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._totals = AggregatingTable(
            spark,
            f"{folder}/totals",
            TOTALS_SCHEMA,
            ["user_id"],
            _aggregate_user_totals,
        )
        self._quarantine = AggregatingTable(
            spark, f"{folder}/quarantine", QUARANTINE_SCHEMA, ["message_id"]
        )

    def start(self, source: FileStreamSource) -> list[StreamingQuery]:
        """Start a single streaming query, so each message is read and parsed only once."""
        messages = source.read(self._spark, SCHEMAS["order_feed"])
        orders = validate_orders(messages).selectExpr(
            "message_id",
            "sent_at",
            "if(error IS NULL, NULL, payload) AS payload",
            "error",
            "user_id",
            "total",
        )
        writer = orders.dropDuplicates(["message_id"]).writeStream.foreachBatch(
            self._store
        )
        return [source.start(self._spark, writer, f"{self._folder}/progress/orders")]

    def users(self) -> DataFrame:
        """Return the stored metrics for each user with at least one valid order."""
        average_expr = "total_spent / num_orders AS average_order"
        return self._totals.read().selectExpr(
            "user_id", "num_orders", "total_spent", average_expr, "last_order_at"
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected messages with their validation errors."""
        return self._quarantine.read()

    def _store(self, orders: DataFrame, batch_id: int) -> None:
        valid_df = orders.filter("error IS NULL").selectExpr(
            "user_id",
            "1L AS num_orders",
            "total AS total_spent",
            "sent_at AS last_order_at",
        )
        rejected_df = orders.filter("error IS NOT NULL").drop("user_id", "total")
        orders.persist()
        try:
            # Force full evaluation even if both tables already contain this batch. Spark only commits
            # the message IDs to the deduplication state once the whole batch has been computed.
            orders.write.format("noop").mode("append").save()
            run_concurrently(
                self._spark,
                lambda: self._totals.merge_once(valid_df, batch_id),
                lambda: self._quarantine.merge_once(rejected_df, batch_id),
            )
        finally:
            orders.unpersist()


def _aggregate_user_totals(totals: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("num_orders", "total_spent"))
    return totals.groupBy("user_id").agg(
        *sums, F.max("last_order_at").alias("last_order_at")
    )
