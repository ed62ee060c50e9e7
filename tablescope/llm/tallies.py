"""Map-side counting of 64-bit keys in bounded memory, so that only partial counts are shuffled."""

from collections.abc import Iterable, Iterator

import numpy as np

from tablescope.llm.texts import run_starts

# Parallel arrays of keys and their counts.
KeyCounts = tuple[np.ndarray, np.ndarray]

_MAX_BUFFERED_KEYS = 1 << 21


def count_keys(keys: np.ndarray) -> KeyCounts:
    """Return the sorted distinct keys and their counts. Sorts `keys` in place."""
    keys.sort()
    starts = run_starts(keys)
    return keys[starts], np.diff(starts, append=len(keys))


def merge_counts(partial_counts: Iterable[KeyCounts]) -> KeyCounts:
    """Merge one or more partial counts into sorted distinct keys and their totals."""
    keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    order = np.argsort(keys, stable=True)
    starts = run_starts(keys := keys[order])
    return keys[starts], np.add.reduceat(counts[order], starts)


def iter_partial_counts(batches: Iterable[KeyCounts]) -> Iterator[KeyCounts]:
    """Aggregate a stream of key counts, flushing the totals whenever the buffer holds too many distinct keys."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(len(keys) for keys, _ in buffer) > _MAX_BUFFERED_KEYS:
            buffer = [merge_counts(buffer)]
            if len(buffer[0][0]) > 0.75 * _MAX_BUFFERED_KEYS:
                yield buffer.pop()
    if buffer:
        yield merge_counts(buffer)
