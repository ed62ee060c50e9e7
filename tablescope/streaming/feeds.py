"""Read a directory of Parquet files as a stream, and start and await streaming queries."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablescope.runtime.session import session_settings

# Use RocksDB: the streams keep every ID they have seen in state, which would outgrow an on-heap state store.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming input directory and its trigger settings.

    With a trigger `interval`, such as `1 minute`, queries run until stopped. Without one, they process the
    available files, at most `files_per_batch` at a time, and terminate. `state_partitions` defaults to the
    session's shuffle partition count and cannot be changed after a job's first start.
    """

    path: str
    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the files as a streaming DataFrame with the given schema."""
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.path)

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
    ) -> StreamingQuery:
        """Start a query with this source's trigger, storing its offsets and state in `checkpoint_dir`."""
        triggered_writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        settings = {
            key: spark.conf.get(key, None) or value
            for key, value in STATE_STORE_DEFAULTS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with session_settings(spark, settings):
            return triggered_writer.option("checkpointLocation", checkpoint_dir).start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. As soon as one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
