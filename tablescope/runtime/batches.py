"""Arrow/NumPy conversions and aggregation of per-batch statistics over a cached DataFrame."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTIAL_SCHEMA = "slice bigint, task bigint, total binary"
_SLICE_LENGTH = 1 << 17
_FAN_IN = 128
_MAX_COLLECTED_VALUES = 1 << 20


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a float64 matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = (
        vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    )
    return values.reshape(len(vectors), len(values) // len(vectors))


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_python(values: pa.Array) -> list:
    """Convert an Arrow array to a list, like `to_pylist` but much faster for strings and structs of strings."""
    if pa.types.is_string(values.type):
        return values.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_struct(values.type) and not values.null_count:
        names = values.type.names
        return [
            dict(zip(names, row, strict=True))
            for row in zip(*map(to_python, values.flatten()), strict=True)
        ]
    return values.to_pylist()


def to_numpy_columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Convert each column of a numeric record batch to a NumPy array."""
    return [column.to_numpy(zero_copy_only=False) for column in batch.columns]


class CachedRows:
    """Context manager that persists a narrow DataFrame on the executors during an iterative fit.

    Lineage is preserved, so partitions lost to an executor failure are recomputed. Use `keep=False` to skip
    caching for a single-pass fit.
    """

    def __init__(self, df: DataFrame, keep: bool = True):
        self.rows = df
        self._keep = keep

    def __enter__(self) -> "CachedRows":
        if self._keep:
            self.rows.persist()
        max_tasks = 4 * self.rows.sparkSession.sparkContext.defaultParallelism
        self._tasks = min(self.rows.rdd.getNumPartitions(), max_tasks)
        self._scan = self.rows.coalesce(max_tasks)
        return self

    def __exit__(self, *exc_info) -> None:
        if self._keep:
            self.rows.unpersist()

    def total(
        self, statistic: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Sum `statistic` over all batches in one pass.

        Each task produces one partial sum. If the partial sums are too large or too numerous to collect, they are
        tree-aggregated by slice on the executors. They are always added in task order, so the result is deterministic.
        """

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            with np.errstate(all="ignore"):
                for batch in filter(len, batches):
                    total += statistic(batch)
            partition_id = TaskContext.get().partitionId()
            for start in range(0, total.size, _SLICE_LENGTH):
                chunk = total.ravel()[start : start + _SLICE_LENGTH]
                yield pa.record_batch(
                    {
                        "slice": [start],
                        "task": [partition_id],
                        "total": [chunk.tobytes()],
                    }
                )

        def merge_partials(
            key: tuple[pa.Scalar, pa.Scalar], group: pa.Table
        ) -> pa.Table:
            return pa.table(
                {
                    "slice": [key[0]],
                    "task": [key[1]],
                    "total": [_sum_and_concat_slices(group).tobytes()],
                }
            )

        partials = self._scan.mapInArrow(sum_partition, _PARTIAL_SCHEMA)
        n_partials = self._tasks
        while n_partials > 1 and n_partials * np.prod(shape) > _MAX_COLLECTED_VALUES:
            groups = partials.withColumn(
                "group", F.floor(F.col("task") / _FAN_IN)
            ).groupBy("slice", "group")
            partials = groups.applyInArrow(merge_partials, _PARTIAL_SCHEMA)
            n_partials = math.ceil(n_partials / _FAN_IN)
        collected = partials.toArrow()
        return (
            _sum_and_concat_slices(collected).reshape(shape)
            if len(collected)
            else np.zeros(shape)
        )


def _sum_and_concat_slices(partials: pa.Table) -> np.ndarray:
    """Sum each slice across tasks, then concatenate the slices in order."""
    totals = {}
    with np.errstate(all="ignore"):
        for row in partials.sort_by(
            [("slice", "ascending"), ("task", "ascending")]
        ).to_pylist():
            totals[row["slice"]] = totals.get(row["slice"], 0) + np.frombuffer(
                row["total"]
            )
    return np.concatenate(list(totals.values()))
