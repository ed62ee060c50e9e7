"""Format conversations with typed content parts for training, and audit the formatted output."""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from tablescope.functions.names import ColumnOrName, column, require_columns
from tablescope.llm.chat_parts import (
    PART_SCHEMA,
    Flattener,
    TokenRates,
    parse_turns,
    parse_parts,
    unescape,
)
from tablescope.llm.texts import lengths_to_offsets
from tablescope.llm.tokens import Encoder
from tablescope.operators.blocks import with_running_aggregates
from tablescope.operators.row_order import RowOrder
from tablescope.operators.skew import lookup_join
from tablescope.runtime.storage import materialize

FORMATTED_SCHEMA = """formatted string, loss_spans array<struct<start: bigint, end: bigint>>,
    attachments array<struct<number: bigint, kind: string, uri: string, at: bigint, n_tokens: bigint>>,
    n_tokens bigint"""
DIGEST_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, n_attachments bigint, n_tokens bigint"""

_TURN_ORDER = ("unnumbered", "turn", "role", "wording", "content")
_BYTES_PER_PART = 64
_CHUNKS_PER_BATCH = 256


def content_part(kind: str, **fields: ColumnOrName) -> Column:
    """Build a struct column for one message part, e.g. `content_part("image", uri="path", width="w", height="h")`."""
    columns = {"kind": F.lit(kind)} | {
        name: column(value) for name, value in fields.items()
    }
    schema = StructType.fromDDL(PART_SCHEMA)
    if unknown := set(columns) - set(schema.names):
        raise ValueError(f"A part has no fields {sorted(unknown)}")
    return F.struct(
        *(
            columns.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def format_chats(
    messages: DataFrame,
    rates: TokenRates = TokenRates(),
    trained_roles: Sequence[str] = ("assistant",),
    chunk_bytes: int = 1 << 18,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Apply the chat template to `messages` (`conv_id`, `turn`, `role`, and `parts`, an array of `content_part`).

    The result has `conv_id`, `chunk`, `is_split` and the `FORMATTED_SCHEMA` columns. The loss mask covers the text of
    `trained_roles`, and `n_tokens` is the token count with all placeholders expanded. Each conversation produces one
    row unless it exceeds `chunk_bytes`, in which case it is split at turn boundaries into chunks that are formatted in
    parallel. Concatenating their strings in `chunk` order gives the full conversation.

    Each input row is a turn, and duplicates are kept. Turns are sorted by number (nulls last), then by role and full
    text. A null role, text or parts list is treated as empty, and rows with a null ID form one conversation. Parts with
    no kind are treated as text, and parts of an unknown kind as documents. A missing or invalid size defaults to one
    pixel, second or page. Other columns are ignored.
    """
    require_columns(messages, ["conv_id", "turn", "role", "parts"])
    encoder = Encoder(messages.sparkSession, tokenizer_path)
    result_type = to_arrow_type(StructType.fromDDL(FORMATTED_SCHEMA))

    def flatten_batch(chunks: pa.Array, attachments_before: pa.Array) -> pa.Array:
        visitors = [
            Flattener(rates, trained_roles, offset)
            for offset in attachments_before.to_pylist()
        ]
        for visitor, turns in zip(visitors, chunks.to_pylist(), strict=True):
            for turn in turns:
                visitor.visit_turn(turn["role"], parse_parts(turn["parts"]))
        _, token_ends = encoder.encode(
            pa.array([text for v in visitors for text in v.plain_texts], pa.string())
        )
        plain_token_counts = np.diff(
            token_ends[
                lengths_to_offsets([len(visitor.plain_texts) for visitor in visitors])
            ]
        )
        rows = [
            (
                "".join(visitor.pieces),
                visitor.loss_spans,
                visitor.attachments,
                visitor.n_marker_tokens + n_plain,
            )
            for visitor, n_plain in zip(
                visitors, plain_token_counts.tolist(), strict=True
            )
        ]
        return pa.array(rows, result_type)

    @F.arrow_udf(FORMATTED_SCHEMA)
    def flatten_all(chunks: pa.Array, attachments_before: pa.Array) -> pa.Array:
        slices = (
            slice(start, start + _CHUNKS_PER_BATCH)
            for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
        )
        return pa.concat_arrays(
            [flatten_batch(chunks[rows], attachments_before[rows]) for rows in slices]
        )

    def with_sort_key(turn: Column) -> Column:
        """Add a sort key to a turn. `wording` is recomputed after the shuffle to avoid shuffling the text twice."""
        keys = (
            F.array_join(turn.parts.text, "") if name == "wording" else turn[name]
            for name in _TURN_ORDER
        )
        return F.struct(
            F.struct(*keys).alias("order"),
            turn.role.alias("role"),
            turn.parts.alias("parts"),
        )

    turns = F.sort_array(
        F.transform(
            F.collect_list(F.struct(*_TURN_ORDER, "parts").dropFields("wording")),
            with_sort_key,
        )
    )
    chunks = _assign_chunks(messages, chunk_bytes).groupBy(
        "conv_id", "chunk", "is_split"
    )
    chunks = chunks.agg(
        turns.alias("turns"), F.min("attachments_before").alias("attachments_before")
    )
    flattened = chunks.withColumn("result", flatten_all("turns", "attachments_before"))
    return flattened.select("conv_id", "chunk", "is_split", "result.*")


def audit_formatted_chats(chats: DataFrame) -> DataFrame:
    """Parse the output of `format_chats` and return one `DIGEST_SCHEMA` row per conversation.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_sha256` and `loss_chars` cover
    the unescaped text under the loss mask. SHA-256 is sequential, so the chunks of a split conversation are streamed
    through a single task in order. Unsplit conversations are not shuffled.
    """
    schema = to_arrow_schema(StructType.fromDDL(DIGEST_SCHEMA))

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            part
            for batch in batches
            for part in pa.table(batch).to_batches(_CHUNKS_PER_BATCH)
        )
        conversations = groupby(
            (row for part in slices for row in part.to_pylist()),
            lambda row: row["conv_id"],
        )
        for rows in batched(
            (
                _digest_conversation(conv_id, chunks)
                for conv_id, chunks in conversations
            ),
            _CHUNKS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(list(rows), schema)

    split_chats = (
        chats.where("is_split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "chunk")
    )
    return (
        chats.where("NOT is_split")
        .mapInArrow(digest_partition, DIGEST_SCHEMA)
        .union(split_chats.mapInArrow(digest_partition, DIGEST_SCHEMA))
    )


def _assign_chunks(messages: DataFrame, chunk_bytes: int) -> DataFrame:
    """Assign each turn a `chunk`. In split conversations, `attachments_before` counts attachments in earlier turns."""
    part_bytes = f"{_BYTES_PER_PART} + ifnull(octet_length(part.text), 0) + ifnull(octet_length(part.uri), 0)"
    turns = messages.selectExpr(
        "CAST(conv_id AS bigint) AS conv_id",
        "xxhash64(conv_id) AS key",
        "turn IS NULL AS unnumbered",
        "turn",
        "ifnull(role, '') AS role",
        f"ifnull(array_compact(CAST(parts AS array<{PART_SCHEMA}>)), array()) AS parts",
    ).selectExpr(
        "*",
        "array_join(parts.text, '') AS wording",
        "xxhash64(parts) AS content",
        f"aggregate(parts, {_BYTES_PER_PART}L, (total, part) -> total + {part_bytes}) AS bytes",
    )
    sizes = turns.groupBy("key").agg(F.sum("bytes").alias("bytes"))
    oversized_keys = materialize(
        sizes.where(F.col("bytes") > chunk_bytes).select("key"), "long"
    )
    unsplit_columns = {
        "chunk": F.expr("0L"),
        "is_split": F.lit(False),
        "attachments_before": F.expr("0L"),
    }
    if oversized_keys.isEmpty():
        return turns.withColumns(unsplit_columns)

    n_attachments = F.size(F.filter("parts", lambda part: part["kind"] != "text"))
    running_totals = {
        "bytes_so_far": (F.sum, F.col("bytes")),
        "attachments_so_far": (F.sum, n_attachments),
    }
    order = RowOrder(_TURN_ORDER, "conv_id")
    split_turns = with_running_aggregates(
        materialize(lookup_join(turns, oversized_keys, "key", "semi"), "turns"),
        order,
        running_totals,
    ).withColumns(
        {
            "chunk": F.expr(f"(bytes_so_far - bytes) DIV {chunk_bytes}"),
            "is_split": F.lit(True),
            "attachments_before": F.col("attachments_so_far") - n_attachments,
        }
    )
    return (
        lookup_join(turns, oversized_keys, "key", "anti")
        .withColumns(unsplit_columns)
        .unionByName(split_turns.drop(*running_totals))
    )


def _digest_conversation(conv_id: int | None, chunks: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "n_attachments", "n_tokens"), 0
    )
    for chunk in chunks:
        for role, text in parse_turns(chunk["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in chunk["loss_spans"]:
            text = unescape(chunk["formatted"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            counts["loss_chars"] += len(text)
        counts["formatted_chars"] += len(chunk["formatted"])
        counts["n_attachments"] += len(chunk["attachments"])
        counts["n_tokens"] += chunk["n_tokens"]
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }
