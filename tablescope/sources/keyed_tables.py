"""Incrementally updated Parquet tables with one row per key.

Each update writes a new data directory and then commits a small manifest listing the active directories. A failure
before the commit leaves the table unchanged. Each table supports one writer at a time.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.names import ColumnOrName, column, columns
from tablescope.runtime.sizing import estimate_size_bytes, create_small_dataframe
from tablescope.runtime.storage import ManagedDirectories
from tablescope.sources.versions import VersionStore

_FEWEST_FOLDERS, _MOST_FOLDERS = 5, 200


def newest_per_key(rows: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Return the row with the highest `version` per key. Rows with the same key and version must be identical."""
    latest_values = (
        F.max_by(column(name), column(version)).alias(name)
        for name in rows.columns
        if name not in keys
    )
    return rows.groupBy(columns(keys)).agg(*latest_values).select(columns(rows.columns))


class AggregatingTable:
    """A merge-on-read table reduced to one row per key by `combine`, which must also accept its own output.

    Each merge writes only its batch to a new delta directory, and reads aggregate all directories. Once the deltas
    are as large as the base data, or too numerous, the table is compacted into one directory. Files are sorted
    by `layout` so that filtered reads can skip most of the data.

    Superseded directories are retained until the next compaction for in-flight readers, then deleted if this instance
    wrote them. The few left behind by a previous run are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        layout: Sequence[ColumnOrName],
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self._spark = spark
        self._schema = schema
        self._layout = columns(layout)
        self._combine = combine
        self._versions = VersionStore(spark, f"{folder}/versions")
        self._data = ManagedDirectories(spark, f"{folder}/data")
        self._superseded: list[str] = []

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Read the table as of the last committed merge, optionally filtered by a predicate on its keys."""
        df = self._scan(list(self._versions.current() or {}))
        return self._combine(df if key_filter is None else df.filter(key_filter))

    def merge_once(self, updates_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch, skipping replays. Every batch must go through this method, with no other merges."""
        if batch_id >= self._versions.count():
            self.merge(updates_df)

    def merge(self, updates_df: DataFrame) -> None:
        """Add rows to be combined with existing rows that have the same key, compacting the table if needed."""
        dir_sizes = (self._versions.current() or {}) | self._write(updates_df)
        base_size, *delta_sizes = dir_sizes.values()
        if len(dir_sizes) < (
            _FEWEST_FOLDERS if sum(delta_sizes) >= base_size else _MOST_FOLDERS
        ):
            self._versions.publish(dir_sizes)
            return
        self._versions.publish(self._write(self._scan(list(dir_sizes))))
        self._data.remove(self._superseded)
        self._superseded = list(dir_sizes)

    def _write(self, rows: DataFrame) -> dict[str, int]:
        """Write rows to a new directory and return its name mapped to its size in bytes."""
        name = self._data.new_name()
        self._combine(rows).sortWithinPartitions(self._layout).write.parquet(
            self._data.path(name)
        )
        return {name: estimate_size_bytes(self._scan([name]))}

    def _scan(self, dir_names: list[str]) -> DataFrame:
        if not dir_names:
            return create_small_dataframe(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *map(self._data.path, dir_names)
        )


class KeyedTable(AggregatingTable):
    """An upsert table that keeps the highest `version` per key, making merges idempotent and order-independent."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        version: str,
        layout: Sequence[ColumnOrName] = (),
    ):
        super().__init__(
            spark,
            folder,
            schema,
            layout or keys,
            partial(newest_per_key, keys=keys, version=version),
        )


class StreamingUpsertTable:
    """A streaming sink backed by a `KeyedTable`, where rows from later batches replace those from earlier ones."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        self._table = KeyedTable(
            spark, folder, f"{schema}, _batch bigint", keys, "_batch"
        )

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Read the table as of the last committed batch, optionally filtered by a predicate on its keys."""
        return self._table.read(key_filter).drop("_batch")

    def update(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch with at most one row per key. Intended for `foreachBatch` and idempotent on replay."""
        self._table.merge(
            updates_df.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        )
