"""Executor-side helpers for Arrow text columns: slicing, byte access and word splitting. Null is treated as empty."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 21


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split rows into slices of about `slice_bytes` bytes, so that memory use is independent of Spark's batch size."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(starts // slice_bytes)) + 1).tolist(),
        len(texts),
    ]
    return [slice(start, stop) for start, stop in pairwise(boundaries) if stop > start]


def slice_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that the `text` column of each holds about `slice_bytes` bytes."""
    for batch in batches:
        for rows in text_slices(batch["text"], slice_bytes):
            yield batch[rows]
        release_memory()


def map_slices(
    function: Callable[[pa.Array], pa.Array],
    texts: pa.Array,
    slice_bytes: int = SLICE_BYTES,
) -> pa.Array:
    """Apply `function`, which returns one value per text, to each slice and concatenate the results."""
    results = pa.concat_arrays(
        [function(texts[rows]) for rows in text_slices(texts, slice_bytes)]
    )
    release_memory()
    return results


def release_memory() -> None:
    """Return unused Arrow memory to the OS. Reused workers would otherwise retain the peak memory of earlier stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their start offsets, including a final end offset."""
    _, offsets, data = (
        texts.fill_null("")
        .cast(pa.large_binary())
        .take(np.arange(len(texts)))
        .buffers()
    )
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array with one element per slice of `values` between consecutive `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def is_in(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that occur in `members`."""
    return np.frombuffer(
        data.tobytes().translate(bytes(value in members for value in range(256))), bool
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 starting at each byte offset along the last axis."""
    return np.ndarray(
        (*data.shape[:-1], data.shape[-1] - 7), "<u8", data, strides=data.strides
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def positions_in_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, split on ASCII whitespace with A-Z lowercased.

    `codes` holds each word's index into `distinct`, in text order; `counts` holds the number of words per text.
    """

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split a text column into words."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        rows = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.bincount(rows, minlength=len(texts)),
        )

    def rows(self) -> np.ndarray:
        """Return the row index of each word's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocabulary = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.codes]
