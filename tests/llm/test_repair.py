"""Tests for the auction shortest-path algorithm and conversation repair. All turns are synthetic test data."""

import math
import random

import pytest

from tablescope.llm.auction import Arc, Auction
from tablescope.llm.repair import (
    repair_conversations,
    get_repaired_messages,
    summarize_repairs,
)
from tablescope.llm.repair_lattice import EditCosts
from tests.llm.plain_repair import WELL_FORMED, reference_summaries
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_rows, group_by_first_column, collect_tuples

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def generate_malformed_turns(
    conv_id: int | None, n_turns: int, seed: int
) -> list[tuple]:
    rng = random.Random(seed)
    roles = rng.choices(
        ["user", "assistant", "system", "tool", "agent", "", None],
        [8, 8, 3, 1, 1, 1, 1],
        k=n_turns,
    )
    texts = [
        rng.choice([f"Said {n}.", f"Asked {n}? ", f"{n}!", f"cut {n}", "Same.", "\t"])
        for n in range(n_turns)
    ]
    turns = [rng.choice([n, n, n, n, n + 2, None]) for n in range(n_turns)]
    return [(conv_id, *row) for row in zip(turns, roles, texts)]


@pytest.mark.parametrize("seed", range(20))
def test_auction_finds_lexicographically_first_shortest_path_and_keeps_prices_feasible(
    seed,
):
    def enumerate_paths(node: int, visited: set):
        if node == 7:
            yield []
        else:
            next_arcs = (arc for arc in arcs[node] if arc.head not in visited)
            yield from (
                [arc, *suffix]
                for arc in next_arcs
                for suffix in enumerate_paths(arc.head, visited | {arc.head})
            )

    rng = random.Random(seed)
    arcs = [
        [Arc(n, rng.randrange(8), rng.randint(1, 3)) for n in range(rng.randint(1, 4))]
        for _ in range(8)
    ]
    auction = Auction(arcs, target=7)
    for origin in range(8):
        shortest_path = min(
            enumerate_paths(origin, {origin}),
            key=lambda path: (sum(arc.cost for arc in path), path),
            default=None,
        )
        assert auction.cheapest_path(origin) == shortest_path
        assert auction.prices[origin] == (
            math.inf
            if shortest_path is None
            else sum(arc.cost for arc in shortest_path)
        )
        assert all(
            auction.prices[n] <= arc.cost + auction.prices[arc.head]
            for n in range(8)
            for arc in arcs[n]
        )


def test_applies_each_edit_type(table):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
        ("user", "Why"),
        ("x", " "),
    ]
    messages = table(
        MESSAGES_SCHEMA, [(1, 2 * index, *turn) for index, turn in enumerate(turns)]
    )
    repairs = repair_conversations(messages)
    assert collect_tuples(summarize_repairs(repairs))[0][:-1] == (
        1,
        5,
        1,
        1,
        1,
        4,
        7,
        "KKDRDD",
    )
    expected = [
        (1, 0, "system", "Be brief.", "K"),
        (1, 1, "user", "Hi!", "K"),
        (1, 2, "assistant", "Hello.", "R"),
    ]
    assert_rows(get_repaired_messages(repairs), expected)
    lenient_repairs = repair_conversations(
        messages, EditCosts(rerole=2, delete=9, insert=3, truncated=0)
    )
    expected_suffix = [
        (1, 2, "assistant", "", "I"),
        (1, 3, "user", "Hello.", "K"),
        (1, 4, "assistant", "Why", "R"),
    ]
    assert_rows(get_repaired_messages(lenient_repairs), expected[:2] + expected_suffix)


def test_short_conversation_repairs_match_exhaustive_search(table):
    messages = [
        row
        for conv_id in range(400)
        for row in generate_malformed_turns(conv_id, conv_id % 4 + 1, conv_id)
    ]
    repairs = repair_conversations(table(MESSAGES_SCHEMA, messages))
    assert_rows(
        summarize_repairs(repairs), reference_summaries(messages, exhaustive=True)
    )


@pytest.mark.parametrize("segment_turns", [6, 48])
def test_segmented_repair_matches_unsegmented_reference(
    table, no_broadcast, segment_turns
):
    messages = [
        row
        for conv_id in range(60)
        for row in generate_malformed_turns(conv_id, conv_id + 1, conv_id)
    ] + generate_malformed_turns(None, 700, 0)
    messages += [(99, turn, "user", "") for turn in range(100)] + [
        (99, 100, "system", "Late."),
        (99, 101, "user", "?"),
    ]
    repairs = repair_conversations(
        table(MESSAGES_SCHEMA, messages), segment_turns=segment_turns
    )
    assert_rows(summarize_repairs(repairs), reference_summaries(messages))
    assert repairs.filter(
        f"size(filter(steps, step -> step.edit != 'I')) > {segment_turns}"
    ).isEmpty()
    for turns in group_by_first_column(
        collect_tuples(get_repaired_messages(repairs))
    ).values():
        assert sorted(turn for turn, *_ in turns) == list(range(len(turns)))
        assert WELL_FORMED.fullmatch("".join(role[0] for _, role, *_ in sorted(turns)))


def test_handles_edge_case_rows_and_column_name_collisions(table):
    messages = [
        (n % 3 or None, n // 4 or None, "ua"[n % 2], text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    messages_df = table(
        f"{MESSAGES_SCHEMA}, key int, steps int, turns int",
        [(*row, 1, 2, 3) for row in messages],
    )
    assert_rows(
        summarize_repairs(repair_conversations(messages_df)),
        reference_summaries(messages),
    )


def test_handles_empty_input_and_rejects_invalid_settings(table):
    empty_df = table(MESSAGES_SCHEMA, [])
    assert summarize_repairs(repair_conversations(empty_df)).count() == 0
    with pytest.raises(ValueError, match="at least 2"):
        repair_conversations(empty_df, segment_turns=1)
    with pytest.raises(ValueError, match="cannot be free"):
        EditCosts(insert=0)
