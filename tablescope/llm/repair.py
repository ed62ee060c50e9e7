"""Repair conversation structure with a minimum-cost sequence of turn edits.

Spark flags the faults and applies the edits; the solver that selects them receives only a short signature of the turns.
Long conversations are split into segments, each summarized by its transition cost between every pair of states. The
same solver runs hierarchically over those summaries to assign each segment its entry and exit states.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tablescope.functions.names import pushdown_barrier, require_columns
from tablescope.llm.repair_lattice import (
    END,
    START,
    UNUSABLE,
    EditCosts,
    find_best_edits,
    find_best_states,
    find_best_crossings,
    build_segment_lattice,
    build_turn_lattice,
)
from tablescope.operators.ordering import number_rows
from tablescope.operators.row_order import RowOrder
from tablescope.operators.skew import lookup_join
from tablescope.runtime.storage import materialize, replace_materialized

SUMMARY_SCHEMA = """conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint,
    audit string, repaired_sha256 string"""

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_CROSSINGS_SCHEMA = "array<struct<entry: int, exit: int, cost: bigint>>"
_STATES_SCHEMA = "array<struct<entry: int, exit: int>>"
_EDITS_SCHEMA = "array<struct<edit: string, cost: bigint, turn: int, role: string>>"
_STEPS_EXPR = """transform(edits, e -> named_struct(
    'edit', e.edit, 'cost', e.cost, 'turn', get(turns, e.turn).turn, 'fault', get(turns, e.turn).fault,
    'given_role', get(turns, e.turn).role, 'role', ifnull(e.role, get(turns, e.turn).role),
    'text', ifnull(get(turns, e.turn).text, '')))"""
_ROWS_PER_BATCH = 256
_MAX_COUNT = (1 << 63) - 1


def repair_conversations(
    messages: DataFrame, costs: EditCosts = EditCosts(), segment_turns: int = 48
) -> DataFrame:
    """Edit `messages` (`conv_id`, `turn`, `role`, `text`) so each conversation's role initials match `(s?(ua)+)?`.

    A turn's fault is the first that applies: `blank`, `duplicate` (same role and text as an earlier turn) or
    `truncated` (not ending in `.`, `!` or `?`). Blank and duplicate turns are deleted. Other turns may be kept,
    relabelled as user or assistant, or deleted, and empty turns may be inserted. The minimum-cost edits are selected,
    with ties broken alphabetically by their initials.

    The result has `conv_id`, `segment`, `is_split` and `steps`. `steps` lists, in order, each `edit` and its `cost`,
    the source row's `turn`, `fault` and `given_role`, and the resulting `role` and `text`. Conversations longer than
    `segment_turns` rows are split into ascending segments; splitting does not change the edits.

    Rows are ordered by turn (nulls first), role and text, so a repeated row is flagged as a duplicate. A null role or
    text is replaced with a single space, and null ids are grouped as one conversation. Texts may be of any length,
    other columns are ignored, and empty input returns no rows.
    """
    require_columns(messages, ["conv_id", "turn", "role", "text"])
    if segment_turns < 2:
        raise ValueError(f"A segment needs at least 2 turns, not {segment_turns}")
    # Use a struct as a null-safe join key: structs compare equal even when their fields are null.
    turns = messages.selectExpr(
        "struct(bigint(conv_id) AS conv_id) AS key",
        "bigint(turn) AS turn",
        "ifnull(make_valid_utf8(role), ' ') AS role",
        "ifnull(make_valid_utf8(text), ' ') AS text",
    )
    turn_counts = turns.groupBy("key").agg(F.count("*").alias("n_turns"))
    long_conversations = materialize(
        turn_counts.where(F.col("n_turns") > segment_turns), "long"
    )
    if long_conversations.isEmpty():
        return _compute_segment_edits(
            _segment_short_conversations(turns), costs, is_split=False
        )
    unsplit = _segment_short_conversations(
        lookup_join(turns, long_conversations, "key", "anti")
    )
    split = _segment_long_conversations(
        lookup_join(turns, long_conversations, "key", "inner"), costs, segment_turns
    )
    return _compute_segment_edits(unsplit, costs, is_split=False).union(
        _compute_segment_edits(split, costs, is_split=True)
    )


def get_repaired_messages(repairs: DataFrame) -> DataFrame:
    """Return the turns left by `repair_conversations`: `conv_id`, `turn` (renumbered from 0), `role`, `text`, `edit`."""
    steps = repairs.select("conv_id", "segment", F.posexplode("steps")).where(
        "col.edit != 'D'"
    )
    repaired = materialize(
        steps.select("conv_id", "segment", "pos", "col.role", "col.text", "col.edit"),
        "kept-turns",
    )
    numbered = number_rows(repaired, RowOrder(["segment", "pos"], "conv_id"))
    return numbered.selectExpr(
        "conv_id", "position - 1 AS turn", "role", "text", "edit"
    )


def summarize_repairs(repairs: DataFrame) -> DataFrame:
    """Summarize the output of `repair_conversations` as one `SUMMARY_SCHEMA` row per conversation.

    `gaps` counts missing turn numbers and `illegal` counts invalid role transitions in the input. `audit` concatenates
    the edit codes, and `repaired_sha256` hashes the repaired turns as `role:text` lines. SHA-256 is sequential, so all
    segments of a split conversation stream through one task. Other conversations are not shuffled.
    """
    schema = to_arrow_schema(StructType.fromDDL(SUMMARY_SCHEMA))

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_ROWS_PER_BATCH)
        )
        conversations = groupby(
            (row for chunk in chunks for row in chunk.to_pylist()),
            lambda row: row["conv_id"],
        )
        summaries = (
            _summarize_conversation(
                key, (step for row in rows for step in row["steps"])
            )
            for key, rows in conversations
        )
        for rows in batched(summaries, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows), schema)

    split = (
        repairs.where("is_split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    return (
        repairs.where("NOT is_split")
        .mapInArrow(summarize, SUMMARY_SCHEMA)
        .union(split.mapInArrow(summarize, SUMMARY_SCHEMA))
    )


def _segment_short_conversations(turns: DataFrame) -> DataFrame:
    """Collect each short conversation into a single segment."""

    def flag_fault(turn: Column, index: Column) -> Column:
        earlier_turns = F.slice("turns", 1, index)
        is_duplicate = F.exists(
            earlier_turns,
            lambda other: (other.role == turn.role) & (other.text == turn.text),
        )
        return turn.withField("fault", _classify_fault(turn.text, is_duplicate))

    grouped = turns.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )
    defaults = {
        "segment": F.expr("0L"),
        "is_last": F.lit(True),
        "entry": F.lit(START),
        "exit": F.lit(START),
    }
    segments = grouped.withColumn(
        "turns", pushdown_barrier(F.transform("turns", flag_fault))
    )
    return segments.withColumns(defaults).withColumn(
        "signature", pushdown_barrier(_signature())
    )


def _segment_long_conversations(
    turns: DataFrame, costs: EditCosts, segment_turns: int
) -> DataFrame:
    """Split long conversations into segments, distributing row numbering and duplicate detection across all tasks."""
    materialized = materialize(
        turns.withColumn("copy", F.monotonically_increasing_id()), "turns"
    )
    numbered = number_rows(
        materialized, RowOrder(["turn", "role", "text", "copy"], "key")
    )
    content_hash = F.unhex(
        F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    )
    numbered = replace_materialized(
        materialized, numbered.withColumn("said", content_hash), "turns"
    )
    occurrences = numbered.groupBy("key", "said").agg(
        F.min("position").alias("first"), F.count("*").alias("n")
    )
    duplicates = materialize(occurrences.where("n > 1").drop("n"), "repeats")
    fault = _classify_fault(F.col("text"), F.col("position") > F.col("first")).alias(
        "fault"
    )
    joined = lookup_join(numbered, duplicates, ["key", "said"]).withColumn(
        "segment", F.expr(f"(position - 1) DIV {segment_turns}")
    )
    segments = joined.groupBy("key", "segment").agg(
        _collect_ordered("position", F.struct("turn", "role", "text", fault)).alias(
            "turns"
        ),
        F.bool_or(F.col("position") == F.col("n_turns")).alias("is_last"),
    )
    segments = replace_materialized(
        numbered, segments.withColumn("signature", _signature()), "segments"
    )
    transitions = _apply_solver(
        lambda signature: find_best_crossings(build_turn_lattice(signature, costs)),
        _CROSSINGS_SCHEMA,
        "signature",
    )
    return segments.join(
        _resolve_segment_states(
            segments.select("key", "segment", transitions.alias("ways")), segment_turns
        ),
        ["key", "segment"],
    )


def _resolve_segment_states(segments: DataFrame, fan_in: int) -> DataFrame:
    """Resolve each segment's `entry` and `exit` states from the transition costs in `ways`.

    Segments are combined recursively, so no task solves more than `fan_in` of them at once.
    """
    grouped = segments.groupBy("key", F.expr(f"segment DIV {fan_in}"))
    groups = materialize(
        grouped.agg(_collect_ordered("segment", F.col("ways"))).toDF(
            "key", "segment", "parts"
        ),
        "crossings",
    )
    if groups.where("segment > 0").isEmpty():
        resolved = groups.withColumns({"entry": F.lit(START), "exit": F.lit(START)})
    else:
        transitions = _apply_solver(
            lambda parts: find_best_crossings(build_segment_lattice(parts)),
            _CROSSINGS_SCHEMA,
            "parts",
        )
        resolved = groups.join(
            _resolve_segment_states(
                groups.select("key", "segment", transitions.alias("ways")), fan_in
            ),
            ["key", "segment"],
        )
    states = _apply_solver(
        lambda parts, *endpoints: find_best_states(
            build_segment_lattice(parts), *endpoints
        ),
        _STATES_SCHEMA,
        "parts",
        "entry",
        "exit",
    )
    exploded = resolved.select("key", "segment", F.posexplode(states))
    return exploded.selectExpr("key", f"segment * {fan_in} + pos AS segment", "col.*")


def _compute_segment_edits(
    segments: DataFrame, costs: EditCosts, is_split: bool
) -> DataFrame:
    def solve_segment(signature: str, entry_state: int, exit_state: int) -> list[tuple]:
        return find_best_edits(
            build_turn_lattice(signature, costs), entry_state, exit_state
        )

    edited = segments.withColumn(
        "edits",
        _apply_solver(solve_segment, _EDITS_SCHEMA, "signature", "entry", "exit"),
    )
    return edited.select(
        "key.conv_id",
        "segment",
        F.lit(is_split).alias("is_split"),
        F.expr(_STEPS_EXPR).alias("steps"),
    )


def _classify_fault(text: Column, is_duplicate: Column) -> Column:
    last_char = F.right(F.btrim(text, F.lit(_WHITE_SPACE)), F.lit(1))
    return (
        F.when(last_char == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~last_char.isin(*_SENTENCE_ENDS), "truncated")
    )


def _signature() -> Column:
    def encode_turn(turn: Column) -> Column:
        initial = F.left(turn.role, F.lit(1))
        code = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
        return (
            F.when(turn.fault.isNull(), code)
            .when(turn.fault == "truncated", F.upper(code))
            .otherwise(UNUSABLE)
        )

    return F.concat_ws(
        "", F.transform("turns", encode_turn), F.when(F.col("is_last"), END)
    )


def _collect_ordered(order_column: str, value: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_column, value.alias("value"))))[
        "value"
    ]


def _apply_solver(
    solve: Callable[..., list], return_type: str, *arguments: Column | str
) -> Column:
    """Apply `solve` to each row's arguments. Inputs repeat often, so each distinct one is solved once per batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def solve_batch(inputs: pa.Array, json_keys: pa.Array) -> pa.Array:
        codes = json_keys.dictionary_encode().indices
        row_by_code = dict(
            zip(codes.to_numpy().tolist(), range(len(codes)), strict=True)
        )
        solutions = [
            solve(*inputs[row].as_py().values()) for row in row_by_code.values()
        ]
        return pa.array(solutions, arrow_type).take(codes)

    return solve_batch(F.struct(*arguments), F.to_json(F.struct(*arguments)))


def _summarize_conversation(conv_id: int | None, steps: Iterable[dict]) -> dict:
    counts = Counter()
    audit = bytearray()
    hasher = hashlib.sha256()
    separator = ""
    previous = None
    for step in steps:
        audit += step["edit"].encode()
        counts["cost"] += step["cost"]
        if step["edit"] != "D":
            hasher.update(f"{separator}{step['role']}:{step['text']}".encode())
            separator = "\n"
        if step["edit"] == "I":
            continue
        counts[step["fault"]] += 1
        if previous:
            counts["illegal"] += (
                previous["given_role"][:1] + step["given_role"][:1]
                not in _VALID_ROLE_TRANSITIONS
            )
            counts["gaps"] += (
                0
                if previous["turn"] is None
                else max(step["turn"] - previous["turn"] - 1, 0)
            )
        previous = step
    metric_names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    totals = {name: min(counts[name], _MAX_COUNT) for name in metric_names}
    return {
        "conv_id": conv_id,
        **totals,
        "audit": audit.decode(),
        "repaired_sha256": hasher.hexdigest(),
    }
