"""Tests that rank-based (tiktoken) encoding is used only when it reproduces the tokenizer's token IDs."""

import json
import os
from pathlib import Path

from tokenizers import Tokenizer, models, pre_tokenizers

from tablescope.llm.rank_merges import to_tiktoken_encoding
from tablescope.llm.tokens import DEFAULT_VOCABULARY


def build_rank_encoding(tokenizer):
    return to_tiktoken_encoding(tokenizer, json.loads(tokenizer.to_str())["model"])


def build_tokenizer(tokens, merges, **options):
    vocabulary = [*sorted(pre_tokenizers.ByteLevel.alphabet()), *tokens]
    return Tokenizer(
        models.BPE(
            {token: token_id for token_id, token in enumerate(vocabulary)},
            merges,
            **options
        )
    )


def test_rank_encoding_matches_tokenizer_on_latin_greek_and_cyrillic_characters():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    encoding = build_rank_encoding(tokenizer)
    for char in map(chr, range(0x500)):
        text = char.join(["", "the", "n ", "'s 1", "", "0 .", ".  ", "\n\n", " ", ""])
        assert (
            encoding.encode_ordinary(text)
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_rejects_vocabularies_incompatible_with_rank_encoding():
    merges = [("a", "b"), ("b", "c")]
    assert build_rank_encoding(
        build_tokenizer(["ab", "bc", "abc"], [*merges, ("ab", "c")])
    ).encode_ordinary("abc") == [258]
    assert (
        build_rank_encoding(
            build_tokenizer(["ab", "bc", "abc"], [*merges, ("a", "bc")])
        )
        is None
    )
    assert build_rank_encoding(build_tokenizer(["bc", "ab"], merges)) is None
    assert (
        build_rank_encoding(build_tokenizer(["ab", "bc"], merges, ignore_merges=True))
        is None
    )
