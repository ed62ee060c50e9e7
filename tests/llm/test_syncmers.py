"""Tests for closed syncmer selection, fingerprint similarity and repeated passage detection."""

from collections import Counter

import pyarrow as pa
import pytest

from tablescope.llm.syncmers import Fingerprint, Syncmers, repeated_passages
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_words
from tests.support import collect_tuples


def generate_text(seed, n_words=200):
    return " ".join(generate_words(seed, n_words))


def reference_anchors(text, k, s):
    data = (text or "").encode()
    smer_hashes = [
        int.from_bytes(data[pos : pos + s], "little") * 0x9E3779B97F4A7C15 % 2**64 >> 32
        for pos in range(len(data))
    ]
    windows = (
        (pos, smer_hashes[pos : pos + k - s + 1]) for pos in range(len(data) - k + 1)
    )
    return [
        pos for pos, window in windows if min(window) in (window[0], window[-1])
    ] or [0]


@pytest.mark.parametrize(("k", "s"), [(24, 8), (13, 3), (2, 1)])
def test_anchors_match_closed_syncmer_definition(table, k, s):
    texts = table("text string", [*EDGE_CASE_TEXTS, generate_text(0)])
    for text, anchors in collect_tuples(
        texts.withColumn("anchors", Syncmers(k, s).anchors("text"))
    ):
        assert [anchor["position"] for anchor in anchors] == reference_anchors(
            text, k, s
        )


def test_anchors_are_context_independent_with_bounded_gaps():
    passage = generate_text(1)
    prefix = generate_text(2, 9)
    standalone, embedded = Syncmers().fingerprints(
        pa.array([passage, prefix + passage + generate_text(3)])
    )
    assert set(
        zip(standalone.positions + len(prefix), standalone.hashes, strict=True)
    ) < set(zip(*embedded, strict=True))
    assert max(standalone.positions[1:] - standalone.positions[:-1]) <= 24 - 8


def test_similarity_approximates_text_overlap(table):
    text = generate_text(4, 2000)
    unrelated = generate_text(5, 2000)
    pairs = [
        (text, second)
        for second in (text, "moved " + text, text[:6500] + unrelated[:6500], unrelated)
    ]
    pairs += [(None, ""), ("a", "b")]
    results = [
        row[0]
        for row in collect_tuples(
            table("a string, b string", pairs).select(Syncmers().compare("a", "b"))
        )
    ]
    assert [second["likeness"] for _, second in results] == pytest.approx(
        [1, 1, 0.5, 0, 1, 0], abs=0.03
    )
    assert [first["digest"] == second["digest"] for first, second in results] == [
        True,
        False,
        False,
        False,
        True,
        False,
    ]


def test_repeated_passage_is_attributed_to_its_first_document(table):
    passage = generate_text(6, 60)
    prefix = generate_text(7, 40)
    rows = [
        (3, passage + generate_text(8)),
        *[(5, prefix + passage)] * 2,
        (4, generate_text(9)),
        (None, passage),
        (6, None),
    ]
    docs = table(f"{DOCS_SCHEMA}, hash int, start int", [(*row, 1, 2) for row in rows])
    ((doc_id, start, end, first_doc_id, first_start),) = collect_tuples(
        repeated_passages(docs)
    )
    assert (doc_id, first_doc_id, start - first_start) == (5, 3, len(prefix))
    assert len(passage) - 32 <= end - start <= len(passage)
    assert repeated_passages(docs.limit(0)).count() == 0


def test_similarity_can_be_recomputed_from_encoded_fingerprints(table):
    def decode_anchor_positions(encoded: str) -> dict:
        occurrences, positions = Counter(), {}
        for position, anchor_hash in zip(*Fingerprint.decode(encoded), strict=True):
            occurrences[anchor_hash] += 1
            positions[anchor_hash, occurrences[anchor_hash]] = position
        return positions

    texts = [*EDGE_CASE_TEXTS, generate_text(6) * 2]
    pairs = table(
        "a string, b string",
        [(text, f"{generate_text(7, 20)}{text}"[: len(text or "")]) for text in texts],
    )
    for text, (first, second) in collect_tuples(
        pairs.select("a", Syncmers().compare("a", "b", n_encoded=2))
    ):
        anchors_a, anchors_b = decode_anchor_positions(
            first["encoded"]
        ), decode_anchor_positions(second["encoded"])
        shifts = [
            None,
            *(
                anchors_b[anchor] - position
                for anchor, position in anchors_a.items()
                if anchor in anchors_b
            ),
            None,
        ]
        n_aligned = sum(
            shifts[n] in (0, shifts[n - 1], shifts[n + 1])
            for n in range(1, len(shifts) - 1)
        )
        assert second["likeness"] == 2 * n_aligned / (len(anchors_a) + len(anchors_b))
        assert list(anchors_a.values()) == reference_anchors(text, 24, 8)
