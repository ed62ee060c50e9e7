"""Aggregate a corpus into weighted cases: distinct (context, byte) pairs and their occurrence counts.

The predictors' input for a byte is determined by the word prefix or the longest fixed-length context, whichever is
longer. Counts of words and short windows therefore represent every byte of the corpus exactly, in much less space.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.bit_predictors import (
    HISTORY_BYTES,
    PADDING,
    SPACE,
    Contexts,
    is_word_end,
    encode_texts,
    sliding_windows,
)
from tablescope.llm.packs import (
    TALLY_SCHEMA,
    partition_by_shard,
    pack,
    pack_tally,
    unpack_tally,
)
from tablescope.llm.tallies import (
    KeyCounts,
    iter_partial_counts,
    merge_counts,
    count_keys,
)
from tablescope.llm.texts import (
    SLICE_BYTES,
    positions_in_runs,
    splitmix64,
    slice_batches,
    utf8_bytes,
)
from tablescope.runtime.sizing import repartition_small_input

# A block's packed bytes, the number of corpus bytes that each represents, and the number with a non-zero weight.
CASE_SCHEMA = "data binary, weights binary, n_cases bigint"

_TEXT_BYTES_PER_SHARD = 1 << 22


def build_weighted_cases(
    texts: DataFrame, word_counts: DataFrame, contexts: Contexts
) -> DataFrame:
    """Build `CASE_SCHEMA` blocks covering every byte of the `text` column, given the `count` of each `word` in it."""
    reach = max(contexts.orders)
    n_bytes = (
        word_counts.agg(F.sum((F.octet_length("word") + 1) * F.col("count"))).first()[0]
        or 1
    )
    n_shards = math.ceil(n_bytes / _TEXT_BYTES_PER_SHARD)
    window_counts = repartition_small_input(texts).mapInArrow(
        partial(_count_windows, reach, n_shards), TALLY_SCHEMA
    )
    long_words = word_counts.filter(F.octet_length("word") >= reach).selectExpr(
        "word AS text", "count"
    )
    word_cases = long_words.sortWithinPartitions("text").mapInArrow(
        partial(_word_cases, reach), CASE_SCHEMA
    )
    return (
        window_counts.groupBy("shard")
        .applyInArrow(_window_cases, CASE_SCHEMA)
        .union(word_cases)
    )


def merge_shard_tallies(batches: Iterator[pa.RecordBatch]) -> KeyCounts:
    """Merge the counts in one shard's `TALLY_SCHEMA` rows, holding only a few rows in memory at a time."""
    merged = []
    for partial_counts in iter_partial_counts(
        unpack_tally(batch, row) for batch in batches for row in range(len(batch))
    ):
        merged = [merge_counts([*merged, partial_counts])]
    return merged[0]


def _count_windows(
    reach: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count windows of one byte plus `reach` bytes of context, for the first `reach` bytes of each word."""

    def count_batch(texts: pa.Array) -> KeyCounts:
        windows, counts = count_keys(
            sliding_windows(encode_texts(texts))
            & ~np.uint64(0) << 8 * (HISTORY_BYTES - reach)
        )
        is_near_start = is_word_end(windows.view(np.uint8)).view(np.uint64) << 8 != 0
        mask = is_near_start & (windows >> 56 != PADDING)
        return windows[mask], counts[mask]

    for windows, counts in iter_partial_counts(
        count_batch(batch["text"]) for batch in slice_batches(batches, 2 * SLICE_BYTES)
    ):
        yield pack_tally(
            windows, counts, partition_by_shard(splitmix64(windows), n_shards)
        )


def _window_cases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    windows, counts = merge_shard_tallies(batches)
    for start in range(0, len(windows), step := SLICE_BYTES // windows.itemsize):
        weights = np.pad(
            counts[start : start + step, None], [(0, 0), (HISTORY_BYTES, 0)]
        )
        yield _pack_block(windows[start : start + step].view(np.uint8), weights.ravel())


def _word_cases(
    reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for words in slice_batches(batches, SLICE_BYTES // 2):
        data, offsets = utf8_bytes(words["text"])
        rows, positions = positions_in_runs(np.diff(offsets) + 1)
        is_word_case = (positions >= reach) & ~is_word_end(data[offsets[:-1]])[rows]
        yield _pack_block(
            np.insert(data, offsets[1:], SPACE),
            words["count"].to_numpy()[rows] * is_word_case,
        )


def _pack_block(data: np.ndarray, weights: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "data": [pack(data)],
            "weights": [pack(weights)],
            "n_cases": [np.count_nonzero(weights)],
        }
    )
