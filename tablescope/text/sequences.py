"""N-gram extraction and sharding. Text yields about two n-grams per word, so they are built and shuffled in bulk.

Within a task, n-grams are dictionary-encoded so each distinct string is built once. N-grams assigned to the same
shard are shuffled as a single row, called a pack.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.runtime.sizing import estimate_input_bytes, task_count

# Words are runs of letters, and they form an n-gram only when separated by a single space.
_RUN_OF_WORDS = r"\p{L}++(?: \p{L}++)*+"
_STORED_BYTES_PER_SHARD = 2 << 20
# The planner's default estimate for a table of unknown size.
_UNKNOWN_SIZE_BYTES = (1 << 63) - 1
_TEXT_BYTES_PER_BATCH = 6 << 20


class NGrams(NamedTuple):
    """Dictionary-encoded n-grams of length `n_words`.

    `texts` holds the distinct n-grams. `at` maps each word position to the index of the n-gram starting there, or -1.
    """

    n_words: int
    texts: pa.Array
    at: np.ndarray


def normalize_words(text_col: str) -> Column:
    """Normalize text to lowercase, space-separated words. An empty token marks the end of each run of words."""
    return F.concat(
        F.lower(
            F.array_join(F.regexp_extract_all(text_col, F.lit(_RUN_OF_WORDS), 0), "  ")
        ),
        F.lit(" "),
    )


def extract_ngrams(normalized_texts: pa.Array, max_words: int) -> Iterator[NGrams]:
    """Yield n-grams of 1 to `max_words` words from `normalize_words` output. Positions index the flattened tokens."""
    encoded = pc.split_pattern(normalized_texts, " ").flatten().dictionary_encode()
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    word_ids = np.where(
        pc.binary_length(vocabulary).to_numpy()[word_ids] > 0, word_ids, -1
    )
    ngrams = NGrams(1, vocabulary, word_ids)
    yield ngrams
    for n_words in range(2, max_words + 1):
        next_word_ids = word_ids[n_words - 1 :]
        starts = np.flatnonzero(
            (ngrams.at[: len(next_word_ids)] >= 0) & (next_word_ids >= 0)
        )
        pairs = pa.array(
            ngrams.at[starts].astype(np.int64) * len(vocabulary) + next_word_ids[starts]
        ).dictionary_encode()
        prefix_ids, suffix_ids = np.divmod(pairs.dictionary.to_numpy(), len(vocabulary))
        texts = pc.binary_join_element_wise(
            ngrams.texts.take(prefix_ids), vocabulary.take(suffix_ids), " "
        )
        ngrams = NGrams(n_words, texts, np.full_like(word_ids, -1))
        ngrams.at[starts] = pairs.indices
        yield ngrams


def iter_text_batches(rows: pa.RecordBatch | pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield `rows` in batches that each hold a few megabytes of the `words` column."""
    for batch in filter(
        len,
        rows.combine_chunks().to_batches() if isinstance(rows, pa.Table) else [rows],
    ):
        chunk_ids = (
            pc.binary_length(batch["words"]).to_numpy().cumsum()
            // _TEXT_BYTES_PER_BATCH
        )
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(batch)]
        ):
            yield batch[start:stop]


def shard_count(df: DataFrame) -> int:
    """Return the number of shards needed for each shard of the texts in `df`, or their n-grams, to fit in a task."""
    size_bytes = estimate_input_bytes(df)
    return max(
        (
            size_bytes // _STORED_BYTES_PER_SHARD
            if size_bytes < _UNKNOWN_SIZE_BYTES
            else 0
        ),
        task_count(df),
    )


def pack_ngrams(
    texts: pa.Array, n_shards: int, counts: np.ndarray | None = None
) -> pa.RecordBatch:
    """Hash-partition n-grams into one newline-delimited `pack` per `shard`, serializing any `counts` as `tallies`."""
    hashes = map(zlib.crc32, texts.cast(pa.binary()).to_numpy(zero_copy_only=False))
    shards = np.fromiter(hashes, np.int64, len(texts)) % n_shards
    order = shards.astype(np.min_scalar_type(n_shards)).argsort(kind="stable")
    offsets = np.append(np.flatnonzero(np.diff(shards[order], prepend=-1)), len(order))
    packs = pc.binary_join(pa.ListArray.from_arrays(offsets, texts.take(order)), "\n")
    batch = pa.record_batch({"shard": shards[order[offsets[:-1]]], "pack": packs})
    if counts is None:
        return batch
    sorted_counts = counts[order].astype(np.int32)
    return batch.append_column(
        "tallies",
        pa.array(
            [sorted_counts[start:stop].tobytes() for start, stop in pairwise(offsets)],
            pa.binary(),
        ),
    )


def unpack_ngrams(packs: pa.Table) -> pa.ListArray:
    """Split each pack into a list of n-grams."""
    return pc.split_pattern(
        packs["pack"].cast(pa.large_string()).combine_chunks(), "\n"
    )


def sum_ngram_counts(packs: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct n-grams in `packs` and a row of summed counts for each."""
    encoded = unpack_ngrams(packs).flatten().dictionary_encode()
    counts = np.frombuffer(b"".join(packs["tallies"].to_pylist()), np.int32).reshape(
        len(encoded), -1
    )
    sums = [np.bincount(encoded.indices, weights) for weights in counts.T]
    return encoded.dictionary, np.column_stack(sums).astype(np.int64)
