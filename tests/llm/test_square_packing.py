"""Tests for best-fit sequence packing with the sum-of-squares bin-packing heuristic."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablescope.llm.packing import build_padded_sequences
from tablescope.llm.reports import best_fit_chunks
from tablescope.llm.square_packing import (
    fill_sequences,
    pack_by_sum_of_squares,
    place_by_sum_of_squares,
)
from tablescope.llm.tokens import resolve_vocabulary_path
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_words
from tests.support import (
    assert_rows,
    group_by_first_column,
    read_records,
    collect_tuples,
)


def expected_pieces(docs: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(None)))
    chunks = []
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    token_ids[start:end].tobytes(),
                )
            )
    return chunks


def sequence_lengths(chunks) -> list[int]:
    totals = []
    for spans in group_by_first_column(
        collect_tuples(chunks.select("sequence_id", "offset", "length"))
    ).values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == [0, *np.cumsum(lengths)[:-1]]
        totals.append(sum(lengths))
    return totals


@pytest.mark.parametrize("opens_freely", [True, False])
@pytest.mark.parametrize("capacity", [1, 2, 9, 30])
def test_each_placement_minimizes_sum_of_squares(capacity, opens_freely):
    def compute_placement_cost(sequence_id: int, length: int) -> int:
        updated_gaps = gaps | {sequence_id: gaps.get(sequence_id, capacity) - length}
        return sum(
            count**2 for gap, count in Counter(updated_gaps.values()).items() if gap
        )

    lengths = np.random.default_rng(capacity).integers(1, capacity + 1, 150)
    gaps = {}
    for length, sequence_id, offset in zip(
        lengths, *place_by_sum_of_squares(lengths, capacity, opens_freely)
    ):
        candidates = [candidate for candidate, gap in gaps.items() if gap >= length]
        candidates += [len(gaps)] * (opens_freely or not candidates)
        costs = {
            candidate: (
                compute_placement_cost(candidate, length),
                gaps.get(candidate, capacity),
            )
            for candidate in candidates
        }
        assert costs[sequence_id] == min(costs.values())
        assert offset == capacity - gaps.get(sequence_id, capacity)
        gaps[sequence_id] = capacity - offset - length


def test_second_pass_reduces_sequence_count_and_never_increases_it():
    savings = []
    for seed in range(10):
        lengths = np.sort(
            np.random.default_rng(seed).lognormal(4, 0.7, 400).astype(int) % 255 + 1
        )[::-1]
        savings.append(
            len(set(place_by_sum_of_squares(lengths, 256)[0]))
            - len(set(fill_sequences(lengths, 256)[0]))
        )
    assert min(savings) >= 0 and sum(savings) > 0


def test_corpus_packing_preserves_tokens_with_near_optimal_sequence_count(
    spark, corpus
):
    expected = expected_pieces(
        [(doc["doc_id"], doc["text"]) for doc in read_records(corpus, "documents")],
        2048,
    )
    chunks = best_fit_chunks(spark, corpus).cache()
    assert_rows(
        chunks.select(chunks.columns[:5]),
        [(*metadata, zlib.crc32(token_ids)) for *metadata, token_ids in expected],
    )
    lengths = sequence_lengths(chunks)
    assert max(lengths) == 2048 and len(lengths) <= 1.005 * math.ceil(
        sum(lengths) / 2048
    )
    chunks.unpersist()


def test_packs_all_edge_case_and_duplicate_rows(table):
    docs = [
        (None if index % 5 == 0 else index, text)
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    docs_df = table(
        f"{DOCS_SCHEMA}, shard string, length int",
        [(*doc, "clash", -1) for doc in docs],
    )
    chunks = pack_by_sum_of_squares(docs_df, capacity=64, docs_per_shard=5)
    assert_rows(chunks.select(chunks.columns[:5]), expected_pieces(docs, 64))
    assert max(sequence_lengths(chunks)) == 64
    assert {
        len(token_ids)
        for (token_ids,) in collect_tuples(
            build_padded_sequences(chunks, 64).select("ids")
        )
    } == {256}


def test_packing_is_independent_of_row_order(table):
    docs = [
        (doc_id, " ".join(generate_words(doc_id, doc_id % 17))) for doc_id in range(200)
    ]
    ordered_df, shuffled_df = (
        table(DOCS_SCHEMA, rows)
        for rows in (docs, random.Random(0).sample(docs, len(docs)))
    )
    assert_rows(
        pack_by_sum_of_squares(ordered_df, 32, docs_per_shard=50),
        collect_tuples(pack_by_sum_of_squares(shuffled_df, 32, docs_per_shard=50)),
    )


def test_duplicate_rows_are_distributed_across_shards(table):
    chunks = pack_by_sum_of_squares(
        table(DOCS_SCHEMA, [(7, "the same again")] * 400), 32, docs_per_shard=20
    )
    assert (
        len(
            {
                sequence_id >> 32
                for (sequence_id,) in collect_tuples(chunks.select("sequence_id"))
            }
        )
        > 1
    )


def test_handles_empty_input_and_rejects_invalid_settings(table):
    assert pack_by_sum_of_squares(table(DOCS_SCHEMA, [])).count() == 0
    with pytest.raises(ValueError, match="at least 1"):
        pack_by_sum_of_squares(table(DOCS_SCHEMA, []), capacity=0)
