"""Best-fit bin packing with the sum-of-squares heuristic (Csirik et al. 2006).

Only documents longer than a sequence are split. Open sequences are counted by remaining capacity (gap), and each chunk
is placed to minimise the sum of the squared counts. This keeps many gap sizes available, so most later chunks find an
exact fit.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.names import column, require_columns
from tablescope.llm.texts import to_binary_array, positions_in_runs, slice_batches
from tablescope.llm.tokens import Encoder
from tablescope.runtime.sizing import repartition_small_input

_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
PACKED_SCHEMA = f"{_CHUNK_SCHEMA}, sequence_id bigint, offset bigint"

_NO_FIT = np.iinfo(np.int32).max


def pack_by_sum_of_squares(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    docs_per_shard: int = 12_000,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, returning one `PACKED_SCHEMA` row per chunk.

    Each document is tokenized and terminated with `end_id`. Documents over capacity are split into full-length chunks,
    with the remainder in the first chunk. `ids` holds little-endian 32-bit token ids, `start` is their position in the
    document and `offset` their position in the sequence; `packing.build_padded_sequences` assembles the sequences.
    Every row is packed: a null or empty text yields only the end token, a null id stays null and duplicate rows are
    packed separately. Chunks of equal length are placed in id order. Extra columns are ignored, and empty input
    returns no rows.

    Chunks are shuffled once, into shards that are packed in parallel. A task buffers only the partial chunks of about
    `docs_per_shard` documents. Shard assignment depends only on the data, unless one id has more than `docs_per_shard`
    rows, in which case the shard key is salted with the source partition id.
    """
    require_columns(docs, [id_column, text_column])
    if min(capacity, docs_per_shard) < 1:
        raise ValueError(
            "The capacity and the number of documents per shard must be at least 1"
        )
    text = F.make_valid_utf8(column(text_column)).alias("text")
    texts = docs.select(column(id_column).cast("bigint").alias("doc_id"), text)
    n_docs, max_rows_per_id = (
        texts.groupBy("doc_id")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .fillna(1)
        .first()
    )
    n_shards = math.ceil(n_docs / docs_per_shard)
    salt = F.spark_partition_id() if max_rows_per_id > docs_per_shard else F.lit(0)

    chunk_docs = partial(
        _tokenize_and_chunk,
        Encoder(docs.sparkSession, tokenizer_path),
        capacity,
        end_id,
    )
    shard = F.pmod(F.xxhash64("doc_id", "piece", salt), F.lit(n_shards)).cast("int")
    sharded = (
        repartition_small_input(texts)
        .mapInArrow(chunk_docs, _CHUNK_SCHEMA)
        .withColumn("shard", shard)
        .repartitionById(n_shards, "shard")
    )
    sorted_chunks = sharded.sortWithinPartitions(
        F.desc("length"), "doc_id", "piece", "ids"
    )
    return sorted_chunks.mapInArrow(
        partial(_pack_shard, capacity, 2 * docs_per_shard), PACKED_SCHEMA
    )


def place_by_sum_of_squares(
    lengths: np.ndarray, capacity: int, opens_freely: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Place chunks in input order and return their sequence indices and offsets. Ties go to the smallest gap.

    If `opens_freely` is true, a new sequence is scored alongside the open ones; otherwise it is used only if none fits.
    """
    gap_counts = np.zeros(capacity, np.int32)
    sequences_by_gap = defaultdict(list)
    sequences, offsets, n_sequences = [], [], 0
    for length in lengths.tolist():
        # Using a gap decrements its count and increments the count of the remaining gap, unless the fit is exact.
        cost_deltas = np.empty(capacity - length + 1, np.int32)
        cost_deltas[:-1] = np.where(
            gap_counts[length:],
            2 * (gap_counts[:-length] - gap_counts[length:]) + 2,
            _NO_FIT,
        )
        cost_deltas[-1] = 2 * gap_counts[-length] + 1 if opens_freely else _NO_FIT - 2
        cost_deltas[0] -= 1
        remaining = int(cost_deltas.argmin())
        gap = remaining + length
        if gap == capacity:
            sequence = n_sequences
            n_sequences = n_sequences + 1
        else:
            sequence = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if remaining:
            sequences_by_gap[remaining].append(sequence)
            gap_counts[remaining] += 1
        sequences.append(sequence)
        offsets.append(capacity - gap)
    return np.array(sequences, np.int64), np.array(offsets, np.int64)


def fill_sequences(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Run `place_by_sum_of_squares`, then repack the partially filled sequences if that reduces their number.

    No more chunks will arrive to fill the remaining gaps, so the second pass opens a sequence only when necessary.
    """
    sequences, offsets = place_by_sum_of_squares(lengths, capacity)
    is_open = np.bincount(sequences, lengths) < capacity
    repack_mask = is_open[sequences]
    new_sequences, new_offsets = place_by_sum_of_squares(
        lengths[repack_mask], capacity, opens_freely=False
    )
    if new_sequences.max(initial=0) + 1 < is_open.sum():
        sequences[repack_mask], offsets[repack_mask] = (
            np.flatnonzero(is_open)[new_sequences],
            new_offsets,
        )
    return sequences, offsets


def _tokenize_and_chunk(
    encoder: Encoder, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in slice_batches(batches):
        token_ids, offsets = encoder.encode(docs["text"])
        token_stream = np.insert(token_ids, offsets[1:], end_id).astype(
            "<u4", copy=False
        )
        doc_offsets = offsets + np.arange(len(offsets))
        n_chunks = -(-np.diff(doc_offsets) // capacity)
        rows, chunk_indices = positions_in_runs(n_chunks)
        chunk_offsets = np.append(
            0, doc_offsets[rows + 1] - (n_chunks[rows] - 1 - chunk_indices) * capacity
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(rows),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_offsets[:-1] - doc_offsets[rows],
                "length": np.diff(chunk_offsets),
                "ids": to_binary_array(token_stream, chunk_offsets).cast(pa.binary()),
            }
        )


def _pack_shard(
    capacity: int, most_held: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_sequences = 0
    for chunks in _group_chunks(batches, capacity, most_held):
        lengths = chunks["length"].to_numpy()
        is_full = lengths[0] == capacity
        sequences, offsets = (
            (np.arange(len(lengths)), 0 * lengths)
            if is_full
            else fill_sequences(lengths, capacity)
        )
        base_sequence_id = (chunks["shard"][0].as_py() << 32) + n_sequences
        n_sequences += int(sequences.max()) + 1
        packed = chunks.drop_columns("shard").append_column(
            "sequence_id", [base_sequence_id + sequences]
        )
        yield from packed.append_column("offset", [offsets]).to_batches(1 << 10)


def _group_chunks(
    batches: Iterator[pa.RecordBatch], capacity: int, most_held: int
) -> Iterator[pa.Table]:
    """Yield full chunks immediately and buffer partial ones, flushing above `most_held` rows and at the end."""
    buffer = []
    for batch in batches:
        n_full = pc.sum(pc.equal(batch["length"], capacity), min_count=0).as_py()
        if n_full:
            yield pa.table(batch[:n_full])
        if n_full < len(batch):
            buffer.append(batch[n_full:])
        if sum(map(len, buffer)) > most_held:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
