"""Sets of word n-grams (shingles) and their partitioning into fragments by hash range."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tablescope.llm.texts import (
    Words,
    lengths_to_offsets,
    positions_in_runs,
    splitmix64,
)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingleSets:
    """The distinct n-grams of a batch of texts as 64-bit hashes, sorted in ascending order within each text."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_words: int) -> "ShingleSets":
        """Build each text's shingle set. A text with fewer than `n_words` words yields one shingle, or none if blank."""
        words = Words.of(texts)
        padding = n_words - 1
        padded_hashes = np.zeros(len(words.codes) + padding * len(texts), np.uint64)
        padded_hashes[np.arange(len(words.codes)) + padding * words.rows()] = (
            words.hashes()
        )
        window_hashes = np.zeros(len(padded_hashes) - padding, np.uint64)
        for shift in range(n_words):
            window_hashes = (
                window_hashes * _GOLDEN_RATIO
                + padded_hashes[shift : shift + len(window_hashes)]
            )

        n_windows = np.maximum(words.counts - padding, words.counts > 0)
        rows, positions = positions_in_runs(n_windows)
        hashes = splitmix64(
            window_hashes[lengths_to_offsets(words.counts + padding)[rows] + positions]
        )
        for start, stop in pairwise(lengths_to_offsets(n_windows).tolist()):
            hashes[start:stop].sort()
        is_first_occurrence = (positions == 0) | (hashes != np.roll(hashes, 1))
        return cls(
            hashes[is_first_occurrence],
            np.bincount(rows[is_first_occurrence], minlength=len(texts)),
        )

    def digests(self) -> pa.Array:
        """Return a 128-bit hash of each shingle set."""
        ranges = pairwise(lengths_to_offsets(self.sizes).tolist())
        return pa.array(
            [xxhash.xxh3_128_digest(self.hashes[start:stop]) for start, stop in ranges],
            pa.binary(),
        )

    def segments(self, n_fragments: int) -> pa.ListArray:
        """Split each set into a list of `n_fragments` segments, one per hash range."""
        rows = np.repeat(np.arange(len(self.sizes)), self.sizes)
        segment_ids = rows * n_fragments + assign_hash_ranges(self.hashes, n_fragments)
        lengths = np.bincount(segment_ids, minlength=len(self.sizes) * n_fragments)
        segments = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), self.hashes.view(np.int64)
        )
        return pa.ListArray.from_arrays(
            np.arange(len(self.sizes) + 1) * n_fragments, segments
        )


def assign_hash_ranges(hashes: np.ndarray, n_fragments: int) -> np.ndarray:
    """Split the hash space into `n_fragments` equal ranges and return the range index of each hash."""
    return ((hashes >> 32) * np.uint64(n_fragments) >> 32).view(np.int64)
