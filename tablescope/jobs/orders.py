"""Ingest a batch of order messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.operators.orders import validate_orders
from tablescope.runtime.sizing import repartition_small_input
from tablescope.sources.outputs import write_table


def read_orders(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed by `message_id`, then parse and validate each message."""
    return validate_orders(repartition_small_input(feed.dropDuplicates(["message_id"])))


def ingest_orders(feed: DataFrame, output: str) -> DataFrame:
    """Write valid orders to `status=accepted` and invalid ones, with their payload and error, to `status=rejected`.

    A single job writes both partitions and overwrites any previous attempt, so reruns do not create duplicates.
    """
    is_rejected = F.col("error").isNotNull()
    output_columns = {
        "status": F.when(is_rejected, "rejected").otherwise("accepted"),
        "payload": F.when(is_rejected, F.col("payload")),
    }
    return write_table(
        read_orders(feed).withColumns(output_columns), output, ["status"]
    )
