"""Size checks for guarding collects and broadcasts and for choosing partition counts."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BYTES_PER_SCAN_TASK = 64 * 1024 * 1024
_BYTES_PER_SHUFFLE_TASK = 4 * 1024 * 1024


def task_count(df: DataFrame) -> int:
    """Choose a task count: at least one per core, scaling with input size up to `spark.sql.shuffle.partitions`."""
    spark = df.sparkSession
    tasks_by_size = min(
        estimate_input_bytes(df) // _BYTES_PER_SHUFFLE_TASK,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(spark.sparkContext.defaultParallelism, tasks_by_size)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate for `df`: file sizes for scans, and typically an overestimate for joins."""
    return _plan_bytes(df._jdf.queryExecution().optimizedPlan())


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source tables that `df` reads."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_plan_bytes(scans.apply(i)) for i in range(scans.size()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input with few files across all cores before expensive per-row processing.

    Any other input is returned unchanged, so this never adds a large shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or estimate_input_bytes(df) >= cores * _BYTES_PER_SCAN_TASK
        or len(df.inputFiles()) >= cores
    ):
        return df
    return df.repartition(cores)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect `df`, raising `ValueError` if it exceeds `limit` rows to avoid exhausting driver memory."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"Too many {description}: at most {limit:,} can be held in memory"
        )
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, with exact size statistics available to the planner."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
