"""A frequency table of every (context, next byte) pair in the corpus.

The table is range-partitioned by key into compressed shards, and its most frequent keys are broadcast. Each text block
looks up its remaining distinct keys in the shards and receives their odds in the same order. The number of shards and
blocks scales with the corpus, so their size stays bounded.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from operator import getitem
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.bit_predictors import (
    END,
    HISTORY_BYTES,
    ByteKeys,
    Contexts,
    Evidence,
    Keys,
    compute_log_odds,
)
from tablescope.llm.byte_cases import merge_shard_tallies
from tablescope.llm.packs import (
    TALLY_SCHEMA,
    partition_by_shard,
    pack,
    pack_sorted,
    pack_tally,
    unpack,
    unpack_sorted,
    unpack_tally,
)
from tablescope.llm.tallies import (
    KeyCounts,
    iter_partial_counts,
    merge_counts,
    count_keys,
)
from tablescope.llm.texts import (
    to_binary_array,
    positions_in_runs,
    release_memory,
    run_starts,
    utf8_bytes,
)
from tablescope.runtime.storage import materialize

# Keeps the `Evidence` tables within 150 MB.
MAX_BROADCAST_KEYS = 3_000_000

_CASES_PER_SHARD = 1 << 18
_LEVELS_PER_OCTAVE = 4


class Predictions(NamedTuple):
    """A block's `data`, with each predicted byte's per-predictor `odds`, gate and (for training cases) weight."""

    data: np.ndarray
    odds: list[np.ndarray]
    gates: np.ndarray
    weights: np.ndarray | None


@dataclass(frozen=True)
class ContextTable:
    """Sharded context counts: one `TALLY_SCHEMA` row per shard, with a histogram of its quantized counts (`levels`)."""

    contexts: Contexts
    shards: DataFrame
    n_shards: int

    @classmethod
    def count(cls, cases_df: DataFrame, contexts: Contexts) -> "ContextTable":
        """Aggregate key counts from the materialized output of `build_weighted_cases`."""
        n_shards = math.ceil(
            (cases_df.agg(F.sum("n_cases")).first()[0] or 1) / _CASES_PER_SHARD
        )

        def count_block(block: pa.RecordBatch) -> KeyCounts:
            data, weights = _unpack_block(block)
            return merge_counts(
                (keys, weights[weights > 0])
                for keys in ByteKeys(contexts, data, weights).keys
            )

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for keys, counts in iter_partial_counts(
                map(count_block, _iter_single_rows(batches))
            ):
                yield pack_tally(keys, counts, partition_by_shard(keys, n_shards))

        def merge_shard(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            keys, counts = merge_shard_tallies(batches)
            row = pack_tally(keys, counts, {key[0].as_py(): slice(None)})
            yield row.append_column(
                "levels", pa.array([np.bincount(_quantize_counts(counts))])
            )

        by_shard = cases_df.mapInArrow(count_partition, TALLY_SCHEMA).groupBy("shard")
        return cls(
            contexts,
            materialize(
                by_shard.applyInArrow(
                    merge_shard, f"{TALLY_SCHEMA}, levels array<bigint>"
                )
            ),
            n_shards,
        )

    def keys_by_level(self) -> dict[int, int]:
        """Return the number of keys at each quantized count level, highest level first."""
        histogram_df = (
            self.shards.select(F.posexplode("levels")).groupBy("pos").sum("col")
        )
        return dict(sorted(histogram_df.collect(), reverse=True))

    def commonest(self, max_keys: int, left_out: int = 0) -> Evidence:
        """Return `Evidence` for up to `max_keys` of the most frequent keys, including only whole count levels."""
        sizes = self.keys_by_level() if max_keys else {}
        top_levels = [
            level
            for level, total in zip(sizes, np.cumsum(list(sizes.values())), strict=True)
            if total <= max_keys
        ]
        if not top_levels:
            return Evidence.of(np.empty(0, np.uint64), np.empty(0, np.uint64))

        def select_common_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for keys, counts in (
                unpack_tally(shard, 0) for shard in _iter_single_rows(batches)
            ):
                fields = {
                    "keys": keys,
                    "odds": compute_log_odds(keys, counts, left_out),
                    "levels": _quantize_counts(counts),
                }
                is_common = fields["levels"] >= top_levels[-1]
                yield pa.record_batch(
                    {name: [pack(values[is_common])] for name, values in fields.items()}
                )

        selected = self.shards.mapInArrow(
            select_common_keys, "keys binary, odds binary, levels binary"
        ).toArrow()
        order = np.argsort(
            _unpack_and_concat(selected["levels"], np.uint8), stable=True
        )[::-1]
        return Evidence.of(
            _unpack_and_concat(selected["keys"], np.uint64)[order],
            _unpack_and_concat(selected["odds"], np.uint64)[order],
        )

    def map_blocks(
        self,
        blocks_df: DataFrame,
        func: Callable[[pa.Table, Predictions], pa.Table],
        schema: str,
        most_broadcast: int = MAX_BROADCAST_KEYS,
        left_out: int = 0,
    ) -> DataFrame:
        """Apply `func` to each row of `blocks_df` and its byte predictions, and materialize the result.

        `blocks_df` must be materialized, with a unique `block` ID, packed `data` and, for training cases, `weights`.
        Text blocks may list the positions of texts to exclude in `skipped`. Each byte is predicted with `left_out` of
        its occurrences excluded from the counts.
        """
        contexts, n_shards = self.contexts, self.n_shards
        evidence_bc = blocks_df.sparkSession.sparkContext.broadcast(
            self.commonest(most_broadcast, left_out).tables
        )

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            evidence = Evidence.received(evidence_bc.value)
            for block in _iter_single_rows(batches):
                rare_keys = _get_lookup_keys(
                    ByteKeys(contexts, *_unpack_block(block)), contexts, evidence
                )
                if shards := partition_by_shard(rare_keys, n_shards):
                    keys = [
                        pack_sorted(rare_keys[shard_slice])
                        for shard_slice in shards.values()
                    ]
                    block_ids = pa.repeat(block["block"][0], len(keys))
                    yield pa.record_batch(
                        {"shard": list(shards), "block": block_ids, "keys": keys}
                    )

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            rare_odds = _unpack_and_concat(
                responses.sort_by("shard")["odds"], np.uint64
            )
            return func(
                block,
                _build_predictions(
                    block, contexts, Evidence.received(evidence_bc.value), rare_odds
                ),
            )

        requests_df = blocks_df.mapInArrow(
            build_requests, "shard bigint, block bigint, keys binary"
        )
        combined_df = (
            self.shards.drop("levels")
            .unionByName(requests_df, allowMissingColumns=True)
            .repartition("shard")
        )
        responses_df = combined_df.sortWithinPartitions(
            "shard", F.asc_nulls_first("block")
        ).mapInArrow(
            lambda batches: _lookup_shard_keys(batches, left_out),
            "shard bigint, block bigint, odds binary",
        )
        # Both sides derive from `blocks_df`, so re-alias one side's columns to avoid an ambiguous self-join.
        cogrouped = (
            blocks_df.toDF(*blocks_df.columns)
            .groupBy("block")
            .cogroup(responses_df.groupBy("block"))
        )
        result_df = materialize(cogrouped.applyInArrow(process_block, schema), "blocks")
        evidence_bc.destroy()
        return result_df


def drop_indices(values: pa.Array, indices: pa.Array) -> pa.Array:
    """Return `values` without the elements at `indices`."""
    return values.take(np.delete(np.arange(len(values)), indices.to_numpy()))


class _ShardIndex:
    """A lookup index over one shard's keys, reusable across blocks."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, left_out: int):
        self._keys = np.append(keys, ~np.uint64(0))
        self._counts = np.append(counts, 0)
        self._odds = compute_log_odds(self._keys, self._counts, left_out)

    def odds(self, keys: np.ndarray) -> np.ndarray:
        """Look up the odds of `keys`. For an unseen key, derive them from the other keys with the same context."""
        indices = np.searchsorted(self._keys, keys)
        odds = self._odds[indices]
        is_unseen = self._keys[indices] != keys
        if len(unseen := keys[is_unseen]):
            contexts, _ = count_keys(unseen >> 8 << 8)
            starts = np.searchsorted(self._keys, contexts)
            stops = np.searchsorted(self._keys, contexts | 255, "right")
            run_ids, offsets = positions_in_runs(stops - starts)
            seen_idx = starts[run_ids] + offsets
            merged_keys, counts = merge_counts(
                [
                    (self._keys[seen_idx], self._counts[seen_idx]),
                    (unseen, np.zeros(len(unseen), np.int64)),
                ]
            )
            odds[is_unseen] = compute_log_odds(merged_keys, counts)[
                np.searchsorted(merged_keys, unseen)
            ]
        return odds


def _lookup_shard_keys(
    batches: Iterator[pa.RecordBatch], left_out: int
) -> Iterator[pa.RecordBatch]:
    """Stream lookup requests against their shard's counts row, which sorts first. Without it, all keys are unseen."""
    shard = _ShardIndex(np.empty(0, np.uint64), np.empty(0, np.int64), left_out)
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        for start, stop in pairwise([*run_starts(shard_ids), len(shard_ids)]):
            rows = batch[start:stop]
            if not rows["block"][0].is_valid:
                shard = _ShardIndex(*unpack_tally(rows, 0), left_out)
                rows = rows[1:]
            if len(rows):
                requests = list(map(unpack_sorted, rows["keys"]))
                odds = np.split(
                    shard.odds(np.concatenate(requests)),
                    np.cumsum(list(map(len, requests)))[:-1],
                )
                yield rows.select(["shard", "block"]).append_column(
                    "odds", pa.array(list(map(pack, odds)))
                )


def _get_lookup_keys(
    byte_keys: ByteKeys, contexts: Contexts, evidence: Evidence
) -> np.ndarray:
    """Return a block's sorted, distinct keys that are missing from the broadcast `evidence`."""
    *fixed_keys, word_keys = byte_keys.lazy_keys
    candidates = _rare_word_key_indices(
        byte_keys.edges,
        evidence.find(len(fixed_keys), word_keys[byte_keys.edges[1:] - 1]),
    )
    return count_keys(
        _rare_keys([*fixed_keys, word_keys[candidates]], contexts, evidence)
    )[0]


def _rare_word_key_indices(boundaries: np.ndarray, last_odds: np.ndarray) -> np.ndarray:
    """Return the key indices of words whose last key is rare. If the last key is common, so are the earlier ones."""
    rare_words = np.flatnonzero(last_odds == 0)
    run_ids, offsets = positions_in_runs(np.diff(boundaries)[rare_words])
    return boundaries[rare_words][run_ids] + offsets


def _rare_keys(keys: list[Keys], contexts: Contexts, evidence: Evidence) -> np.ndarray:
    """Return keys that need a shard lookup. If the longest context is common, shorter ones are too and are skipped."""
    indices = np.flatnonzero(
        evidence.find(contexts.longest, keys[contexts.longest]) == 0
    )
    candidates = enumerate([*(ctx_keys[indices] for ctx_keys in keys[:-1]), keys[-1]])
    return np.concatenate(
        [
            (
                ctx_keys
                if i == contexts.longest
                else ctx_keys[evidence.find(i, ctx_keys) == 0]
            )
            for i, ctx_keys in candidates
        ]
    )


def _build_predictions(
    block: pa.Table, contexts: Contexts, evidence: Evidence, rare_odds: np.ndarray
) -> Predictions:
    """Combine the broadcast `evidence` with `rare_odds`, which holds the odds of the remaining keys in key order."""
    data, weights = _unpack_block(block)
    byte_keys = ByteKeys(contexts, data, weights)
    odds = [
        evidence.find(predictor, keys)
        for predictor, keys in enumerate(byte_keys.lazy_keys)
    ]
    candidates = np.flatnonzero(odds[contexts.longest] == 0)
    candidates = [
        *[candidates] * len(contexts.orders),
        _rare_word_key_indices(byte_keys.edges, odds[-1][byte_keys.edges[1:] - 1]),
    ]
    rare_idx = [
        idx[ctx_odds[idx] == 0] for ctx_odds, idx in zip(odds, candidates, strict=True)
    ]
    _, inverse = np.unique(
        np.concatenate(list(map(getitem, byte_keys.lazy_keys, rare_idx))),
        return_inverse=True,
    )
    for ctx_odds, idx, lookup_idx in zip(
        odds,
        rare_idx,
        np.split(inverse, np.cumsum(list(map(len, rare_idx)))),
        strict=False,
    ):
        ctx_odds[idx] = rare_odds[lookup_idx]
    return Predictions(
        data,
        byte_keys.per_byte(odds),
        byte_keys.gates(),
        None if weights is None else weights[weights > 0],
    )


def _unpack_block(
    block: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray | None]:
    weights = (
        unpack(block["weights"][0], np.int64)
        if "weights" in block.schema.names
        else None
    )
    data = unpack(block["data"][0], np.uint8)
    if "skipped" in block.schema.names and len(skipped := block["skipped"][0].values):
        texts = to_binary_array(
            data, np.r_[0, np.flatnonzero(data == END) + 1 + HISTORY_BYTES]
        )
        data, _ = utf8_bytes(drop_indices(texts, skipped))
    return data, weights


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch[i : i + 1] for i in range(len(batch)))
    release_memory()


def _unpack_and_concat(packed_column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, dtype), *(unpack(value, dtype) for value in packed_column)]
    )


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    return (_LEVELS_PER_OCTAVE * np.log2(counts)).astype(np.uint8)
