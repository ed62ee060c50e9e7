"""Hashed-context predictors for the bits of a text.

A context and the next byte form a 64-bit key: a 53-bit context hash, a 3-bit predictor index, and the byte itself.
The counts of a context's keys give the odds of each bit of the byte, conditioned on the preceding bits, so a single
lookup covers all eight bits.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tablescope.llm.texts import (
    to_binary_array,
    sliding_uint64_view,
    lengths_to_offsets,
    splitmix64,
    utf8_bytes,
)

NUM_GATES = 8
HISTORY_BYTES = 7
LOGIT_STEPS = 12
# Words never contain whitespace, so these can serve as word terminator, text terminator and padding between texts.
SPACE, END, PADDING = b" \n\t"

# Lowercases A-Z and maps all ASCII whitespace to spaces.
_NORMALIZATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A random value for each byte at each of the first 32 positions in a word; their sum is the hash of the word prefix.
_LETTER_HASHES = splitmix64(np.arange(1, 32 * 256 + 1, dtype=np.uint64))
# Number of leading bytes used to compare words. Row n of the masks keeps the first n bytes.
_COMPARED_BYTES = 16
_WORD_MASKS = (np.tri(_COMPARED_BYTES + 1, _COMPARED_BYTES, -1, np.uint8) * 255).view(
    np.uint64
)
_PRIOR_COUNT = 0.05
# Batch sizes that fit in the CPU cache.
_WORDS_AT_ONCE, _KEYS_AT_ONCE = 1 << 12, 1 << 14


def encode_texts(texts: pa.Array, padding: int = HISTORY_BYTES) -> np.ndarray:
    """Encode each text as lowercased words, each followed by one space, then `END` and `padding` bytes of padding."""
    data, offsets = utf8_bytes(texts)
    suffix = np.array([SPACE, END, *[PADDING] * padding], np.uint8)
    normalized = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    data = np.insert(
        normalized, np.repeat(offsets[1:], len(suffix)), np.tile(suffix, len(texts))
    )
    is_space = data == SPACE
    return data[~(is_space & np.roll(is_space | (data == suffix[-1]), 1))]


def sliding_windows(data: np.ndarray) -> np.ndarray:
    """Return a uint64 view with each byte as the most significant byte and the preceding `HISTORY_BYTES` below it."""
    return sliding_uint64_view(
        np.concatenate([np.full(HISTORY_BYTES, PADDING, np.uint8), data])
    )


def is_word_end(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that end a word. Each `END` or `PADDING` byte counts as a separate word."""
    return (data == SPACE) | (data == END) | (data == PADDING)


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the start offset of each word in the encoded texts, followed by the end offset of the last word."""
    return np.flatnonzero(np.concatenate([[True], is_word_end(data[:-1]), [True]]))


def deduplicate_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of representative words and an inverse index that maps each word to its representative.

    Each word is compared only with the word in its hash table slot, which is much cheaper than a full search.
    A word that differs from it or is too long to compare represents itself, so a few duplicates may remain.
    """
    lengths = np.diff(offsets)
    word_ids = np.arange(len(offsets) - 1)
    windows = np.ndarray(
        len(data), f"V{_COMPARED_BYTES}", np.pad(data, (0, _COMPARED_BYTES)), strides=1
    )
    prefixes = np.empty((len(word_ids), 2), np.uint64)
    slots = np.empty(len(word_ids), np.int64)
    n_bits = len(word_ids).bit_length()
    batches = [
        slice(start, start + _KEYS_AT_ONCE)
        for start in range(0, len(word_ids), _KEYS_AT_ONCE)
    ]
    for batch in batches:
        masks = _WORD_MASKS.take(lengths[batch], axis=0, mode="clip")
        head, tail = np.bitwise_and(
            windows[offsets[:-1][batch]].view(np.uint64).reshape(-1, 2),
            masks,
            prefixes[batch],
        ).T
        slots[batch] = (head ^ head >> 29) * _MULTIPLIER + tail * _LETTER_HASHES[
            0
        ] >> 64 - n_bits
    hash_table = np.empty(1 << n_bits, np.min_scalar_type(len(word_ids)))
    hash_table[slots] = word_ids.astype(hash_table.dtype)
    canonical_ids = hash_table.take(slots).astype(np.int64)
    for batch in batches:
        is_collision = (
            prefixes.take(canonical_ids[batch], axis=0) != prefixes[batch]
        ).view(np.uint16).ravel() != 0
        np.copyto(
            canonical_ids[batch],
            word_ids[batch],
            where=is_collision | (lengths[batch] > _COMPARED_BYTES),
        )
    representatives = np.flatnonzero(canonical_ids == word_ids)
    positions = np.empty(len(word_ids), hash_table.dtype)
    positions[representatives] = word_ids[: len(representatives)]
    return representatives, positions.take(canonical_ids)


@dataclass(frozen=True)
class Contexts:
    """Predictor configuration: one over the last `n` bytes for each `n` in `orders`, plus one over the word prefix."""

    orders: tuple[int, ...] = (3, 6)

    def __post_init__(self):
        if not self.orders or len(
            set(self.orders) & set(range(1, HISTORY_BYTES + 1))
        ) < len(self.orders):
            raise ValueError(
                f"Give one or more different orders from 1 to {HISTORY_BYTES}"
            )

    @property
    def n_predictors(self) -> int:
        """The number of predictors, including the word predictor."""
        return len(self.orders) + 1

    @property
    def longest(self) -> int:
        """The index of the highest-order predictor."""
        return self.orders.index(max(self.orders))


@dataclass(frozen=True)
class OrderKeys:
    """The keys of a fixed-order predictor, computed lazily from the byte `windows` when indexed."""

    predictor: int
    order: int
    windows: np.ndarray

    def __len__(self) -> int:
        return len(self.windows)

    def __getitem__(self, indices: slice | np.ndarray) -> np.ndarray:
        windows = np.ascontiguousarray(self.windows[indices])
        contexts = windows << 8 >> 64 - 8 * self.order
        return _keys(
            self.predictor,
            splitmix64(contexts) if self.order > 6 else contexts,
            windows >> 56,
        )


Keys = OrderKeys | np.ndarray


class ByteKeys:
    """Predictor `keys` and gates for the bytes of complete words, optionally filtered by `mask`.

    A byte's gate indicates its position within its word. Words repeat in running text, so without a mask the last
    predictor has keys only for the words kept by `deduplicate_words`; `per_byte` expands their lookup results to all
    bytes. `edges` splits that predictor's keys into segments in which no key is less frequent than the last one.
    `lazy_keys` provides the same keys for callers that need only a few at a time.
    """

    def __init__(
        self, contexts: Contexts, data: np.ndarray, mask: np.ndarray | None = None
    ):
        selection = slice(None) if mask is None else np.flatnonzero(mask)
        windows = sliding_windows(data)[selection]
        offsets = find_word_boundaries(data)
        self.lazy_keys: list[Keys] = [
            OrderKeys(*indexed_order, windows)
            for indexed_order in enumerate(contexts.orders)
        ]
        self._data = data
        self._chosen = selection
        self._codes = None
        if mask is None:
            word_ids, self._codes = deduplicate_words(data, offsets)
            data, offsets = utf8_bytes(to_binary_array(data, offsets).take(word_ids))
        batches = (
            offsets[start : start + _WORDS_AT_ONCE + 1]
            for start in range(0, len(offsets) - 1, _WORDS_AT_ONCE)
        )
        self.lazy_keys.append(
            np.concatenate(
                [_word_keys(len(contexts.orders), data, batch) for batch in batches]
            )[selection]
        )
        self.edges = offsets if mask is None else np.arange(len(windows) + 1)

    @property
    def keys(self) -> list[np.ndarray]:
        """The materialized keys of each predictor."""
        return [predictor_keys[:] for predictor_keys in self.lazy_keys]

    def per_byte(self, values: list[np.ndarray]) -> list[np.ndarray]:
        """Expand each predictor's values from one per entry in `keys` to one per byte."""
        return [*values[:-1], self._spelled_out(values[-1])]

    def gates(self) -> np.ndarray:
        """Return the gate of each selected byte."""
        gates = np.zeros(len(self._data), np.uint8)
        in_word = ~is_word_end(self._data[:-1])
        for position in range(1, NUM_GATES):
            gates[position:] += in_word.view(np.uint8)
            in_word = in_word[1:] & in_word[:-1]
        return gates[self._chosen]

    def _spelled_out(self, values: np.ndarray) -> np.ndarray:
        if self._codes is None:
            return values
        words = to_binary_array(values, self.edges).take(self._codes)
        return np.frombuffer(
            words.buffers()[2],
            values.dtype,
            words.total_values_length // values.itemsize,
        )


@dataclass(frozen=True)
class Evidence:
    """A lookup from distinct keys to packed log odds, using a multi-level hash table per predictor.

    Each slot holds one entry, and colliding keys overflow to the next, smaller table. Earlier keys take priority, so
    pass the most frequent keys first.
    """

    tables: list[list[np.ndarray]]

    @classmethod
    def of(cls, keys: np.ndarray, odds: np.ndarray) -> "Evidence":
        """Build the hash tables as plain arrays so they can be broadcast."""
        predictors = (keys >> 8).astype(np.uint8) & HISTORY_BYTES
        groups = (
            np.flatnonzero((predictors == predictor) & (odds != 0))
            for predictor in range(HISTORY_BYTES + 1)
        )
        return cls([cls._filled(keys[indices], odds[indices]) for indices in groups])

    @classmethod
    def received(cls, tables: list[list[np.ndarray]]) -> "Evidence":
        """Wrap broadcast `tables`, replacing each array with a copy once per worker.

        Unpickled arrays are backed by small memory pages. Arrays allocated by NumPy use huge pages, which speeds up
        random access.
        """
        for levels in tables:
            for level, table in enumerate(levels):
                levels[level] = np.require(table, requirements="O")
        return cls(tables)

    def find(self, predictor: int, keys: Keys, level: int = 0) -> np.ndarray:
        """Look up the packed log odds of a predictor's keys, returning 0 for missing keys."""
        if level == len(self.tables[predictor]) or not len(keys):
            return np.zeros(len(keys), np.uint64)
        table = self.tables[predictor][level]
        odds = np.empty(len(keys), np.uint64)
        retry_indices = []
        retry_keys = []
        for start in range(0, len(keys), _KEYS_AT_ONCE):
            batch_keys = keys[batch := slice(start, start + _KEYS_AT_ONCE)]
            stored_keys, odds[batch] = table.take(
                self._slots(batch_keys, table, level), axis=0, mode="clip"
            ).T
            (misses,) = (stored_keys.copy() != batch_keys).nonzero()
            misses = misses.compress(odds[batch].take(misses) != 0)
            retry_indices.append(start + misses)
            retry_keys.append(batch_keys.take(misses))
        odds[np.concatenate(retry_indices)] = self.find(
            predictor, np.concatenate(retry_keys), level + 1
        )
        return odds

    @classmethod
    def _filled(cls, keys: np.ndarray, odds: np.ndarray) -> list[np.ndarray]:
        tables = []
        while len(keys):
            table = np.zeros((1 << len(keys).bit_length(), 2), np.uint64)
            slots = cls._slots(keys, table, len(tables))
            table[slots[::-1], 0] = keys[::-1]
            is_inserted = table[slots, 0] == keys
            table[slots[is_inserted], 1] = odds[is_inserted]
            tables.append(table)
            keys = keys[~is_inserted]
            odds = odds[~is_inserted]
        return tables

    @staticmethod
    def _slots(keys: np.ndarray, table: np.ndarray, level: int) -> np.ndarray:
        slots = keys * (_LETTER_HASHES[level] | 1)
        slots >>= 65 - len(table).bit_length()
        return slots.view(np.int64)


def compute_log_odds(
    keys: np.ndarray, counts: np.ndarray, n_held_out: int = 0
) -> np.ndarray:
    """Compute the log odds of the eight bits of each key's byte, packed as signed bytes into one uint64.

    `keys` must be sorted and include every key of each context. Each key's odds exclude up to `n_held_out` of its own
    occurrences.
    """
    logits = np.empty((len(keys), 8), np.int8)
    cumulative_counts = lengths_to_offsets(counts)
    diff_bits = keys[1:] ^ keys[:-1]
    match_counts = counts
    held_out_counts = np.minimum(counts, n_held_out)
    for bit in reversed(range(8)):
        offsets = np.concatenate(
            [[0], np.flatnonzero(diff_bits >= 1 << 8 - bit) + 1, [len(keys)]]
        )
        prefix_counts = np.repeat(np.diff(cumulative_counts[offsets]), np.diff(offsets))
        ratios = (match_counts - held_out_counts + _PRIOR_COUNT) / (
            prefix_counts - match_counts + _PRIOR_COUNT
        )
        logits[:, bit] = np.rint(np.log(ratios) * LOGIT_STEPS).clip(-127, 127)
        match_counts = prefix_counts
    return logits.view(np.uint64).ravel()


def unpack_log_odds(odds: np.ndarray) -> np.ndarray:
    """Unpack log odds, scaled by `LOGIT_STEPS`, along a new last axis with one entry for each of the eight bits."""
    return np.ascontiguousarray(odds)[..., None].view(np.int8).astype(np.float32)


def _word_keys(predictor: int, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the word-prefix key for each byte of the words delimited by `offsets`."""
    data = data[offsets[0] : offsets[-1]]
    starts = np.repeat(offsets[:-1] - offsets[0], np.diff(offsets))
    positions = np.arange(len(data)) - starts
    hashes = _LETTER_HASHES.take((positions & 31) << 8 | data)
    if len(overflow := np.flatnonzero(positions > 31)):
        hashes[overflow] = splitmix64(
            hashes[overflow] + positions[overflow].astype(np.uint64)
        )
    prefix_sums = np.cumsum(hashes) - hashes
    return _keys(predictor, prefix_sums - prefix_sums.take(starts), data)


def _keys(predictor: int, contexts: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
    """Build 64-bit keys. The multiplication is bijective on 53 bits, so contexts of up to six bytes never collide."""
    keys = contexts * (_MULTIPLIER << 11)
    keys |= np.uint64(predictor << 8)
    keys |= next_bytes
    return keys
