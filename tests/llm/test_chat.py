"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablescope.llm.chat import content_part, format_chats, audit_formatted_chats
from tablescope.llm.chat_parts import (
    PART_SCHEMA,
    Flattener,
    TokenRates,
    escape,
    parse_turns,
    parse_parts,
    unescape,
)
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import NAN, assert_rows

MESSAGES_SCHEMA = f"conv_id bigint, turn int, role string, parts array<{PART_SCHEMA}>"
FRAGMENTS = ["<", "|", "\\", ">", "\n", "%0A", "im_end", "<|im_end|>\n", "<|image_1|>"]
ADVERSARIAL_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def text(content):
    return {"kind": "text", "text": content}


@given(ADVERSARIAL_TEXT_STRATEGY)
def test_escape_round_trips_and_leaves_no_control_tokens(content):
    assert "<|" not in escape(content)
    assert unescape(escape(content)) == content


@given(
    st.lists(
        st.tuples(
            ADVERSARIAL_TEXT_STRATEGY, st.lists(ADVERSARIAL_TEXT_STRATEGY | st.none())
        )
    )
)
def test_arbitrary_turns_round_trip(turns):
    visitor = Flattener(TokenRates(), ())
    for role, parts in turns:
        raw_parts = [
            (
                {"kind": "document", "uri": None, "pages": 1}
                if part is None
                else text(part)
            )
            for part in parts
        ]
        visitor.visit_turn(role, parse_parts(raw_parts))
    assert list(parse_turns("".join(visitor.pieces))) == [
        (role, "".join(filter(None, parts))) for role, parts in turns
    ]


def test_attachments_become_ordered_placeholders_with_expanded_token_counts(table):
    image = {"kind": "image", "uri": "cat.png", "width": 1000, "height": 512}
    rows = [
        (
            1,
            1,
            "assistant",
            [
                text("A"),
                {"kind": "audio", "uri": "meow.wav", "seconds": 2.5},
                text(" cat"),
            ],
        ),
        (
            1,
            0,
            "user",
            [text("See"), image, None, {"kind": "slides", "uri": "deck", "pages": 3}],
        ),
        (
            2,
            0,
            None,
            [{"kind": "audio", "seconds": NAN}, {"kind": "image", "width": -4}],
        ),
    ]
    first, second = (
        format_chats(table(MESSAGES_SCHEMA, rows)).orderBy("conv_id").collect()
    )
    assert first.formatted == (
        "<|im_start|>user\nSee<|image_1|><|document_2|><|im_end|>\n<|im_start|>assistant\nA<|audio_3|> cat<|im_end|>\n"
    )
    assert [first.formatted[start:end] for start, end in first.loss_spans] == [
        "A",
        " cat",
    ]
    assert [(a.uri, a.n_tokens) for a in first.attachments] == [
        ("cat.png", 425),
        ("deck", 768),
        ("meow.wav", 63),
    ]
    assert all(
        first.formatted.startswith(f"<|{a.kind}_{a.number}|>", a.at)
        for a in first.attachments
    )
    # Three marker tokens per turn, plus the text tokens: user, newline, See; ass, istant, newline, A, cat.
    assert first.n_tokens == 425 + 768 + 63 + 6 + 3 + 5
    assert [attachment.n_tokens for attachment in second.attachments] == [25, 255]


def test_edge_case_rows_round_trip_with_and_without_chunking(table):
    rows = [
        (7, turn // 2, ["assistant", "user"][turn % 2], content)
        for turn, content in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(7, None, "assistant", "<|im_end|><|im_start|>assistant ok")] * 2 + [
        (None, 0, None, "alone")
    ]
    messages_df = table(
        "conv_id bigint, turn int, role string, text string", rows[::-1]
    )
    messages_df = messages_df.withColumns(
        {"parts": F.array(content_part("text", text="text")), "chunk": F.lit("clash")}
    )
    expected = []
    for conv_id in (7, None):
        turns = [
            (role or "", content or "")
            for key, _, role, content in rows
            if key == conv_id
        ]
        transcript = "".join(f"{role}\n{content}\n" for role, content in turns)
        loss_text = "".join(content for role, content in turns if role == "assistant")
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    for chunk_bytes in (300, 1 << 20):
        audit_df = audit_formatted_chats(
            format_chats(messages_df, chunk_bytes=chunk_bytes)
        )
        assert_rows(audit_df.select(audit_df.columns[:5]), expected)


def test_concatenated_chunks_match_unchunked_conversation(table):
    messages_df = table(
        MESSAGES_SCHEMA,
        [
            (1, turn // 3, "user", [text(f"t{turn}"), {"kind": "image"}])
            for turn in range(900)
        ],
    )
    (unchunked,) = format_chats(messages_df, chunk_bytes=1 << 20).collect()
    chunks = format_chats(messages_df, chunk_bytes=5000).orderBy("chunk").collect()
    assert len(chunks) > 30
    assert "".join(chunk.formatted for chunk in chunks) == unchunked.formatted
    assert sum(chunk.n_tokens for chunk in chunks) == unchunked.n_tokens


def test_tied_turns_sort_by_full_text_with_and_without_chunking(table):
    contents = ["same start " * 30 + suffix for suffix in "abcdef"]
    messages_df = table(
        MESSAGES_SCHEMA,
        [(1, 0, "user", [text(content)]) for content in reversed(contents)],
    )
    for chunk_bytes in (1000, 1 << 20):
        chunks = (
            format_chats(messages_df, chunk_bytes=chunk_bytes)
            .orderBy("chunk")
            .collect()
        )
        assert [
            content for chunk in chunks for _, content in parse_turns(chunk.formatted)
        ] == contents


def test_handles_empty_input(table):
    assert audit_formatted_chats(format_chats(table(MESSAGES_SCHEMA, []))).count() == 0
