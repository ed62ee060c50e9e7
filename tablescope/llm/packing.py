"""Pack tokenized documents into training sequences, in order, choosing cut points by dynamic programming.

Documents are concatenated into one token stream. A cut has no penalty at a document boundary, a small penalty at a
sentence boundary and a larger one mid-sentence. The chosen cuts minimise total padding plus penalties.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.names import column, require_columns
from tablescope.functions.numeric import seeded_uniform
from tablescope.llm.texts import release_memory
from tablescope.llm.tokens import Encoder
from tablescope.operators.blocks import BLOCK_COLUMN, RangeBlocks, block_count
from tablescope.operators.row_order import RowOrder
from tablescope.runtime.storage import materialize, release

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"

_ID_BYTES = 4
# Each run is packed independently and pads its last sequence, so runs are sized to make that overhead negligible.
_RUN_BYTES_PER_TOKEN_OF_CAPACITY = 2048
_MAX_RUN_BYTES = 1 << 25
# Once every core has a block, blocks grow to this many runs to amortise task startup overhead.
_RUNS_PER_BLOCK = 6


@dataclass(frozen=True)
class PackingRules:
    """Packing settings: each sequence holds `capacity` tokens, and `end_id` is appended to each document.

    Penalties are measured in padding tokens. Mid-sentence cuts are allowed every `inner_step` tokens of the stream.
    """

    capacity: int = 1024
    end_id: int = 0
    sentence_penalty: int = 8
    truncation_penalty: int = 24
    inner_step: int = 16

    def __post_init__(self):
        if (
            min(self.capacity, self.inner_step) < 1
            or min(self.sentence_penalty, self.truncation_penalty) < 0
        ):
            raise ValueError(
                "The capacity and the step must be at least 1, and no penalty may be negative"
            )


def pack_documents(
    docs: DataFrame,
    rules: PackingRules = PackingRules(),
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into sequences and return one `PIECE_SCHEMA` row per document piece.

    `ids` holds the piece's tokens as little-endian 32-bit integers, `start` is its position in the document and
    `offset` its position in the sequence. Sorting by `sequence_id` and `offset` orders documents by id, then text;
    sequence ids are not contiguous. Every row is packed: a null or empty text produces only the end token, a long text
    spans multiple sequences, null ids sort first and duplicate rows are kept. Other columns are ignored.

    Texts are shuffled once, into id ranges that are packed in parallel. The sequences depend only on the input rows;
    only the gaps between their ids depend on the cluster.
    """
    require_columns(docs, [id_column, text_column])
    texts = docs.select(
        column(id_column).cast("bigint").alias("doc_id"),
        column(text_column).alias("text"),
    )
    run_bytes = min(rules.capacity * _RUN_BYTES_PER_TOKEN_OF_CAPACITY, _MAX_RUN_BYTES)
    # An id ends a run with probability proportional to its text size. Block boundaries align with run boundaries.
    closes_run = (
        seeded_uniform(0, F.col("doc_id")) * run_bytes
        < F.ifnull(F.octet_length("text"), F.lit(0)) + 1
    )
    texts = texts.withColumn("closes_run", closes_run)
    run_end_ids = materialize(texts.filter("closes_run").select("doc_id"), "runs")
    n_runs = run_end_ids.count() + 1
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = min(n_runs, max(n_runs // _RUNS_PER_BLOCK, n_cores), block_count(texts))
    encoder = Encoder(docs.sparkSession, tokenizer_path)

    def pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for run in _rebatch_into_runs(batches, run_bytes):
            pieces, n_run_sequences = _pack_run(
                run, encoder, rules, (run[BLOCK_COLUMN][0].as_py() << 32) + n_sequences
            )
            n_sequences += n_run_sequences
            yield pieces

    blocks = RangeBlocks(run_end_ids, RowOrder("doc_id"), n_runs - 1, count=n_blocks)
    release(run_end_ids)
    partitioned = blocks.assign(
        texts.withColumn("text", F.make_valid_utf8("text"))
    ).repartitionById(blocks.count, BLOCK_COLUMN)
    return partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_block, PIECE_SCHEMA
    )


def build_padded_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id`, with `ids` padded to `capacity` and its pieces' `doc_ids` and `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(
        ids, capacity * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    output_columns = {
        "ids": padded,
        "doc_ids": F.col("pieces.doc_id"),
        "lengths": F.col("pieces.length"),
    }
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .withColumns(output_columns)
        .drop("pieces")
    )


def find_min_cost_cuts(
    positions: list[int], penalties: list[int], capacity: int
) -> list[int]:
    """Select the cuts from ascending `positions` that minimise padding plus penalties, including the first and last.

    Cutting at `j` after `i` costs `cost[i] + capacity - (positions[j] - positions[i]) + penalties[j]`. The best `i`
    therefore minimises `cost[i] + positions[i]` over a sliding window, which a monotonic queue tracks. Ties go to the
    later cut. Adjacent positions must be at most `capacity` apart.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, positions[0] + capacity, 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position:
            queue.popleft()
        key, _, predecessors[index] = queue[0]
        key += capacity + penalties[index]
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, position + capacity, index))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _rebatch_into_runs(
    batches: Iterator[pa.RecordBatch], run_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows into runs ending at `run_bytes` or after a `closes_run` id, regardless of input batching."""
    buffered = []
    n_bytes = 0
    is_closing = False
    last_id = None
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["text"]).fill_null(0)
        start = 0
        rows = zip(
            batch["doc_id"].to_pylist(),
            sizes.to_pylist(),
            batch["closes_run"].to_pylist(),
            strict=True,
        )
        for row, (doc_id, size, closes_run) in enumerate(rows):
            if n_bytes >= run_bytes or (is_closing and doc_id != last_id):
                yield pa.concat_batches([*buffered, batch[start:row]])
                buffered = []
                n_bytes = 0
                is_closing = False
                start = row
            n_bytes = n_bytes + size + 1
            is_closing = is_closing or closes_run
            last_id = doc_id
        buffered.append(batch[start:])
        release_memory()
    if buffered:
        yield pa.concat_batches(buffered)


def _pack_run(
    docs: pa.RecordBatch, encoder: Encoder, rules: PackingRules, first_sequence_id: int
) -> tuple[pa.RecordBatch, int]:
    """Pack a run of consecutive documents and return the pieces and the number of sequences."""
    ids, offsets = encoder.encode(docs["text"])
    is_sentence_start = np.zeros(len(ids), bool)
    is_sentence_start[1:] = encoder.sentence_ends(ids)
    stream = np.insert(ids, offsets[1:], rules.end_id).astype("<u4", copy=False)
    doc_starts = offsets + np.arange(len(offsets))

    penalties = np.full(len(stream) + 1, -1, np.int32)
    penalties[:: min(rules.inner_step, rules.capacity)] = rules.truncation_penalty
    penalties[:-1][
        np.insert(is_sentence_start, offsets[1:], False)
    ] = rules.sentence_penalty
    penalties[doc_starts] = 0
    positions = np.flatnonzero(penalties >= 0)
    cuts = np.array(
        find_min_cost_cuts(
            positions.tolist(), penalties[positions].tolist(), rules.capacity
        )
    )

    piece_bounds = np.union1d(cuts, doc_starts)
    starts = piece_bounds[:-1]
    doc_indices, sequence_indices = (
        np.searchsorted(bounds, starts, side="right") - 1
        for bounds in (doc_starts, cuts)
    )
    buffers = [None, pa.py_buffer(piece_bounds * _ID_BYTES), pa.py_buffer(stream)]
    pieces = {
        "doc_id": docs["doc_id"].take(doc_indices),
        "start": starts - doc_starts[doc_indices],
        "length": np.diff(piece_bounds),
        "ids": pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
            pa.binary()
        ),
        "doc_tokens": np.diff(doc_starts)[doc_indices],
        "sequence_id": first_sequence_id + sequence_indices,
        "offset": starts - cuts[sequence_indices],
    }
    return pa.record_batch(pieces), len(cuts) - 1
