"""Tests for tokenizer alignment, checked against full texts encoded directly by the tokenizer libraries."""

import hashlib
import json
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablescope.llm.alignment import align_tokens, link_counts, compute_link_statistics
from tablescope.llm.rank_merges import token_to_bytes
from tablescope.llm.reports import tokenizer_alignments
from tablescope.llm.token_spans import DEFAULT_PIECE_MODEL, SpanAligner
from tablescope.llm.tokens import resolve_vocabulary_path
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS
from tests.support import assert_rows, read_records

# Synthetic cases: a space marker that tokenizer B cannot round-trip, byte fallback, and runs with misaligned boundaries.
HARD_TEXTS = [
    "lost ▁ mark",
    "▁",
    " ",
    "\U00013000ༀ <s> </s><unk> <0x41>",
    "bc" * 3000,
    "in" * 900 + "!",
]


def reference_groups(
    texts: list[str | None],
) -> list[list[tuple[list[int], list[int], int]]]:
    """Return each text's expected alignment groups as (A token ids, B token ids, byte length)."""
    tokenizer_a = Tokenizer.from_file(str(resolve_vocabulary_path(None)))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(None, DEFAULT_PIECE_MODEL))
    )

    def piece_to_bytes(token_id: int) -> bytes:
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text: str) -> list:
        ids = tokenizer_a.encode(
            f" {text}", add_special_tokens=False
        ).ids, tokenizer_b.encode(text)
        decoded = [
            token_to_bytes(tokenizer_a.id_to_token(token_id)) for token_id in ids[0]
        ], list(map(piece_to_bytes, ids[1]))
        if any(b"".join(tokens) != f" {text}".encode() for tokens in decoded):
            return []
        end_offsets = [list(accumulate(map(len, tokens))) for tokens in decoded]
        boundaries = sorted(set(end_offsets[0]) & set(end_offsets[1]))
        groups = [([], [], int(n_bytes)) for n_bytes in np.diff([0, *boundaries])]
        for side in (0, 1):
            for token_id, group_index in zip(
                ids[side], np.searchsorted(boundaries, end_offsets[side])
            ):
                groups[group_index][side].append(token_id)
        return groups

    return [align_text(text) if text else [] for text in texts]


def plain_links(groups: list) -> Counter:
    links = Counter()
    for ids_a, ids_b, _ in groups:
        for a, count_a in Counter(ids_a).items():
            for b in ids_b:
                links[a, b] += count_a
    return links


def reference_statistics(docs: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Return the expected rows of `compute_link_statistics` and `link_counts`."""
    doc_groups = reference_groups([text for _, text in docs])
    doc_links = list(map(plain_links, doc_groups))
    counts = Counter(pair for links in doc_links for pair in links)
    max_counts = Counter()
    rows = []
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    for (doc_id, _), groups, links in zip(docs, doc_groups, doc_links):
        serialised = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group[:2]) for group in groups
        )
        n_best = sum(
            frequency
            for pair, frequency in links.items()
            if counts[pair] == max_counts[pair[0]]
        )
        count_sum = sum(frequency * counts[pair] for pair, frequency in links.items())
        digest = hashlib.sha256(serialised.encode()).hexdigest() if groups else ""
        n_tokens = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        rows.append(
            (doc_id, *n_tokens, len(groups), links.total(), n_best, count_sum, digest)
        )
    return rows, [
        (a, b, count, count == max_counts[a]) for (a, b), count in counts.items()
    ]


@pytest.mark.parametrize("by_words", [True, False])
def test_alignment_groups_match_byte_level_reference(spark, tmp_path, by_words):
    config = json.loads(resolve_vocabulary_path(None).read_text(encoding="utf-8"))
    # Even a no-op normalizer prevents texts from being split into words.
    config["normalizer"] = None if by_words else {"type": "Sequence", "normalizers": []}
    (path := tmp_path / "tokenizer.json").write_text(json.dumps(config))
    rng = random.Random(0)
    parts = [
        *"   \n\n\r\t.,!'\"(-1aZé全🙂\xa0　́\U00013000",
        "'s",
        "the",
        " word",
        "...",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *HARD_TEXTS,
        *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3000)),
    ]
    aligner = SpanAligner(spark, str(path))
    for batch in (texts[:1500], texts[1500:], texts[::7], [None, ""]):
        for groups, *fields in zip(
            reference_groups(batch),
            *(column.to_pylist() for column in aligner.align(pa.array(batch))),
        ):
            ids = [
                [token_id for group in groups for token_id in group[side]]
                for side in (0, 1)
            ]
            sizes = [[len(group[side]) for group in groups] for side in (0, 1)]
            assert [np.frombuffer(field, "<u4").tolist() for field in fields] == [
                *ids,
                *sizes,
                [g[2] for g in groups],
            ]


def test_corpus_statistics_match_reference(spark, corpus):
    expected, _ = reference_statistics(
        [(doc["doc_id"], doc["text"]) for doc in read_records(corpus, "documents")]
    )
    assert_rows(tokenizer_alignments(spark, corpus), expected)


@pytest.mark.parametrize("most_broadcast", [0, 20])
def test_edge_case_counts_match_reference_with_and_without_broadcast(
    table, no_broadcast, most_broadcast
):
    docs = [
        (i % 9 or None, text) for i, text in enumerate([*EDGE_CASE_TEXTS, *HARD_TEXTS])
    ] + [(4, "one")] * 3
    expected_stats, expected_counts = reference_statistics(docs)
    assert max(row[4] for row in expected_stats) > 500_000
    aligned_df = align_tokens(
        table(f"{DOCS_SCHEMA}, ids_a int, row int", [(*doc, 1, 2) for doc in docs])
    )
    assert_rows(compute_link_statistics(aligned_df, most_broadcast), expected_stats)
    assert_rows(link_counts(aligned_df), expected_counts)


def test_handles_empty_input_and_rejects_unsupported_tokenizer(table, tmp_path):
    assert compute_link_statistics(align_tokens(table(DOCS_SCHEMA, []))).count() == 0
    (path := tmp_path / "words.json").write_text("{}")
    with pytest.raises(ValueError, match="byte-level"):
        align_tokens(table(DOCS_SCHEMA, []), str(path))
