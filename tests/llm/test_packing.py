"""Tests that sequence packing preserves every token in order and chooses optimal cut points."""

import os
import zlib
from itertools import accumulate, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablescope.llm.packing import (
    PackingRules,
    find_min_cost_cuts,
    pack_documents,
    build_padded_sequences,
)
from tablescope.llm.reports import packed_chunks
from tablescope.llm.tokens import DEFAULT_VOCABULARY, Encoder
from tablescope.runtime.session import session_settings
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS
from tests.support import read_records, collect_tuples

FRAGMENTS = [*"  \n\t\xa0\u2003\u3000\x1caé7.,", "The", "'s", "<|endoftext|>"]


def vocabulary_path(name=DEFAULT_VOCABULARY):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_tokenization(spark, name):
    encoder = Encoder(spark, vocabulary_path(name))
    tokenizer = Tokenizer.from_file(vocabulary_path(name))

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
            min_size=1,
        )
    )
    @example(["\n\n", "0"])
    def assert_matches_tokenizer(texts):
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == expected

    assert_matches_tokenizer()


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=40)
)
def test_min_cost_cuts_match_naive_dynamic_programming(steps):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = [0, *(penalty for _, penalty in steps)]
    min_costs = {0: 0}
    for position, penalty in zip(positions[1:], penalties[1:], strict=True):
        min_costs[position] = penalty + min(
            cost + 10 - (position - cut)
            for cut, cost in min_costs.items()
            if position - cut <= 10
        )
    windows = list(pairwise(find_min_cost_cuts(positions, penalties, 10)))
    assert all(0 < end - start <= 10 for start, end in windows)
    assert (
        sum(
            10 - (end - start) + penalties[positions.index(end)]
            for start, end in windows
        )
        == min_costs[positions[-1]]
    )


def test_corpus_packing_preserves_tokens_and_order_with_high_utilization(spark, corpus):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    texts = {
        doc["doc_id"]: doc["text"] or "" for doc in read_records(corpus, "documents")
    }
    encodings = {
        doc_id: tokenizer.encode(text, add_special_tokens=False)
        for doc_id, text in texts.items()
    }
    token_ids = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in encodings.items()
    }
    chunks = packed_chunks(spark, corpus).orderBy("sequence_id", "offset").collect()
    documents = [
        (doc_id, list(group))
        for doc_id, group in groupby(chunks, lambda chunk: chunk.doc_id)
    ]
    assert [doc_id for doc_id, _ in documents] == sorted(token_ids)
    for doc_id, group in documents:
        assert [chunk.start for chunk in group] + [len(token_ids[doc_id])] == [
            0,
            *accumulate(chunk.length for chunk in group),
        ]
        for chunk in group:
            assert chunk.ids_crc32 == zlib.crc32(
                token_ids[doc_id][chunk.start : chunk.start + chunk.length]
            )
            assert chunk.doc_tokens == len(token_ids[doc_id])
    sequences = [
        list(group) for _, group in groupby(chunks, lambda chunk: chunk.sequence_id)
    ]
    for group in sequences:
        *offsets, length = [0, *accumulate(chunk.length for chunk in group)]
        assert offsets == [chunk.offset for chunk in group]
        assert length <= 1024
    assert sum(map(len, token_ids.values())) > 0.985 * 1024 * len(sequences)


def test_sequences_are_independent_of_parallelism_and_batch_size(
    spark, table, monkeypatch
):
    docs = table(
        DOCS_SCHEMA,
        [
            (i // 2 or None, f"Line {i} of a made-up text. " * (i % 9))
            for i in range(3000)
        ],
    )
    packings, n_blocks = [], []
    for n_cores, batch_size in ((2, "10000"), (8, "37")):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
        ):
            chunks = pack_documents(
                docs.repartition(n_cores), PackingRules(capacity=16)
            ).collect()
        chunks.sort(key=lambda chunk: (chunk.sequence_id, chunk.offset))
        packings.append(
            [(chunk.doc_id, chunk.start, chunk.offset, chunk.ids) for chunk in chunks]
        )
        n_blocks.append(len({chunk.sequence_id >> 32 for chunk in chunks}))
    assert n_blocks[0] < n_blocks[1]
    assert packings[0] == packings[1]


def test_cuts_prefer_document_then_sentence_boundaries(table):
    docs = table(
        DOCS_SCHEMA,
        [(1, "One two three."), (2, "Four five six. Seven eight nine ten. The end.")],
    )
    chunks = pack_documents(docs, PackingRules(capacity=8, inner_step=1)).orderBy(
        "sequence_id", "offset"
    )
    assert collect_tuples(chunks.select("doc_id", "start", "length")) == [
        (1, 0, 5),
        (2, 0, 4),
        (2, 4, 5),
        (2, 9, 4),
    ]


def test_packs_edge_case_rows_into_padded_sequences(table):
    rows = [(None, "no id"), (1, "twice"), (1, "twice"), *enumerate(EDGE_CASE_TEXTS)]
    docs = table(f"{DOCS_SCHEMA}, ids int, _block int", [(*row, 1, 2) for row in rows])
    chunks = pack_documents(docs, PackingRules(capacity=50, end_id=60_000))
    sequences = build_padded_sequences(chunks, 50, pad_id=70_000).collect()
    token_ids = np.array([np.frombuffer(sequence.ids, "<u4") for sequence in sequences])
    assert token_ids.shape[1] == 50
    assert np.count_nonzero(token_ids == 60_000) == len(rows)
    assert np.count_nonzero(token_ids != 70_000) == sum(
        sum(sequence.lengths) for sequence in sequences
    )
    assert pack_documents(docs.limit(0)).count() == 0
