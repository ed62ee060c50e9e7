"""Count how many of each document's n-grams occur in any other document.

Most documents share too few n-grams to have a near-duplicate, so a single pass over compact postings can prune them.
The count is an upper bound, so pruning causes no false negatives.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablescope.llm.shingles import ShingleSets, assign_hash_ranges
from tablescope.llm.texts import splitmix64, slice_batches

_POSTINGS_PER_FRAGMENT = 1_000_000
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)
# Sentinel key for postings that are already known to be shared.
_SETTLED = 0


def shared_shingle_counts(texts: DataFrame, n_words: int, n_postings: int) -> DataFrame:
    """Return `id` and `n_shared`, an upper bound on the shared n-gram count, for each (`id`, `text`) row that shares any.

    N-grams are partitioned into fragments by hash range. Each fragment finds its duplicates independently, and the
    partial counts are summed per document. `n_postings`, the total size of all shingle sets, determines the number of
    fragments so that each fits in memory.
    """
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_fragments = max(n_partitions, math.ceil(n_postings / _POSTINGS_PER_FRAGMENT))

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles = ShingleSets.of(batch["text"], n_words)
            ids = np.repeat(batch["id"].to_numpy(), shingles.sizes)
            # Two occurrences prove that an n-gram is shared. Partition the rest by document id to avoid skew.
            hashes = np.where(
                _excess_duplicate_mask(shingles.hashes),
                splitmix64(ids.view(np.uint64)) & _HIGH_32_BITS_MASK,
                shingles.hashes,
            )
            yield _pack_by_partition(
                assign_hash_ranges(hashes, n_fragments),
                keys=hashes.astype(np.int32),
                ids=ids,
            )

    def find_shared_postings(fragment: pa.Table) -> pa.Table:
        keys, ids = (
            pc.list_flatten(fragment[name]).to_numpy() for name in ("keys", "ids")
        )
        order = _stable_argsort(keys)
        keys = keys[order]
        is_duplicate = np.concatenate([[False], keys[1:] == keys[:-1], [False]])
        doc_ids = np.sort(
            ids[order[is_duplicate[1:] | is_duplicate[:-1] | (keys == _SETTLED)]]
        )
        return pa.table(
            _pack_by_partition(
                assign_hash_ranges(splitmix64(doc_ids.view(np.uint64)), n_fragments),
                ids=doc_ids,
            )
        )

    def count_per_document(packed_ids: pa.Table) -> pa.Table:
        counts = pc.value_counts(pc.list_flatten(packed_ids["ids"]))
        return pa.table(
            {"id": counts.field("values"), "n_shared": counts.field("counts")}
        )

    postings = texts.mapInArrow(
        emit_postings, "part bigint, keys array<int>, ids array<bigint>"
    )
    shared_postings = postings.groupBy("part").applyInArrow(
        find_shared_postings, "part bigint, ids array<bigint>"
    )
    return shared_postings.groupBy("part").applyInArrow(
        count_per_document, "id bigint, n_shared bigint"
    )


def _excess_duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask selecting all but two occurrences of each value."""
    order = np.argsort(values)
    sorted_values = values[order]
    mask = np.zeros(len(values), bool)
    mask[order[2:][sorted_values[2:] == sorted_values[:-2]]] = True
    return mask


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable `argsort` of 32-bit keys by sorting packed (key, index) values, which is several times faster."""
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def _pack_by_partition(
    partition_ids: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Group values into lists, one row per non-empty partition, which is far cheaper to shuffle than a row per value."""
    order = _stable_argsort(partition_ids)
    partition_ids = partition_ids[order]
    offsets = np.flatnonzero(np.diff(partition_ids, prepend=-1, append=-2))
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, column[order])
        for name, column in columns.items()
    }
    return pa.record_batch({"part": partition_ids[offsets[:-1]], **list_columns})
