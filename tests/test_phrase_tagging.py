"""Test that phrases are tagged in text segments without shuffling one row per word. All text is synthetic."""

import random

from tablescope.runtime.storage import materialize
from tablescope.text.phrases import tag_phrases
from tests.support import collect_tuples, measure_shuffle_bytes

PIECES_SCHEMA = "doc_id int, piece_no int, text string"


def test_tagging_extracts_leftmost_longest_matches(table):
    texts = ["A b c d e", " a b, c d", "a  b", "", None, "?!", "1İ ΟΔΟΣ🙂b c d", "b"]
    phrases_df = materialize(
        table(
            "phrase string", ["a b", "a b c", "b c d", "c d", "d e", "İ ΟΔΟΣ".lower()]
        )
    )
    segments_df = table(
        PIECES_SCHEMA, [(1, piece_no, text) for piece_no, text in enumerate(texts)]
    )
    assert {
        piece_no: tuple(matches.values())
        for _, piece_no, matches in collect_tuples(tag_phrases(segments_df, phrases_df))
    } == {
        0: (["A b c", "d e"], ["", " ", ""]),
        1: (["a b", "c d"], [" ", ", ", ""]),
        6: (["İ ΟΔΟΣ", "b c d"], ["1", "🙂", ""]),
    }
    assert (
        collect_tuples(tag_phrases(segments_df, phrases_df.limit(0)))
        == collect_tuples(tag_phrases(segments_df.limit(0), phrases_df))
        == []
    )


def test_tagging_shuffle_size_stays_close_to_text_size(spark, table, no_broadcast):
    texts = [
        " ".join(random.Random(n).choices(["ash", "elm", "fir", "oak", "yew"], k=200))
        for n in range(500)
    ]
    segments_df = materialize(
        table(PIECES_SCHEMA, [(doc_id, 1, text) for doc_id, text in enumerate(texts)])
    )
    tagged_df = tag_phrases(
        segments_df, materialize(table("phrase string", ["oak yew"]))
    )
    assert measure_shuffle_bytes(spark, tagged_df.collect) < 1.5 * sum(map(len, texts))
