"""Compress numeric arrays into binary cells, so millions of small values are shuffled and stored as a few rows."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tablescope.llm.tallies import KeyCounts
from tablescope.llm.texts import run_starts

TALLY_SCHEMA = "shard bigint, keys binary, counts binary"

_SIZE_BYTES = 8


def pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress a flat array. Grouping bytes from low to high makes mostly zero high bytes cheap."""
    byte_planes = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T.tobytes()
    )
    return len(byte_planes).to_bytes(_SIZE_BYTES) + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def unpack(cell: pa.Scalar, dtype: type) -> np.ndarray:
    """Decode an array encoded by `pack`."""
    packed = cell.as_buffer()
    byte_planes = pa.decompress(
        packed[_SIZE_BYTES:], int.from_bytes(packed[:_SIZE_BYTES]), "zstd"
    )
    return (
        np.frombuffer(byte_planes, np.uint8)
        .reshape(np.dtype(dtype).itemsize, -1)
        .T.ravel()
        .view(dtype)
    )


def pack_sorted(keys: np.ndarray) -> bytes:
    """Delta-encode ascending 64-bit keys and compress them with `pack`."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(cell: pa.Scalar) -> np.ndarray:
    """Decode keys encoded by `pack_sorted`."""
    return np.cumsum(unpack(cell, np.uint64))


def partition_by_shard(hashes: np.ndarray, n_shards: int) -> dict[int, np.ndarray]:
    """Partition 64-bit hashes into `n_shards` equal ranges and return the indices for each non-empty shard."""
    shards = ((hashes >> 32) * np.uint64(n_shards) >> 32).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(shards, stable=True)
    bounds = pairwise([*run_starts(shards[order]), len(order)])
    return {int(shards[order[start]]): order[start:stop] for start, stop in bounds}


def pack_tally(
    keys: np.ndarray, counts: np.ndarray, shards: dict[int, np.ndarray | slice]
) -> pa.RecordBatch:
    """Encode sorted keys and their counts as one `TALLY_SCHEMA` row per shard."""
    packed_keys = pa.array(
        [pack_sorted(keys[indices]) for indices in shards.values()], pa.binary()
    )
    packed_counts = pa.array(
        [pack(counts[indices]) for indices in shards.values()], pa.binary()
    )
    return pa.record_batch(
        {
            "shard": pa.array(list(shards), pa.int64()),
            "keys": packed_keys,
            "counts": packed_counts,
        }
    )


def unpack_tally(batch: pa.RecordBatch | pa.Table, row_index: int) -> KeyCounts:
    """Decode the keys and counts of one `TALLY_SCHEMA` row."""
    return unpack_sorted(batch["keys"][row_index]), unpack(
        batch["counts"][row_index], np.int64
    )
