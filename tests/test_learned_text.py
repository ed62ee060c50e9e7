"""Test the calibrated sentiment model, learned word embeddings and key phrase extraction."""

import math
import random

import numpy as np
import pytest
import regex
from tablescope.jobs.flashcards import make_phrase_decks
from tablescope.plans.features import learned_review_embeddings
from tablescope.text.phrases import mine_phrases
from tests.support import assert_rows, collect_tuples


def split_words(text: str | None) -> list[str]:
    return [word.lower() for word in regex.findall(r"\p{L}+", text or "")]


def test_masks_frequent_phrases_except_those_with_pronouns(
    table, tmp_path, no_broadcast
):
    def generate_filler(seed: int) -> str:
        return " ".join(
            "".join(random.Random(f"{seed} {n}").choices("abcdefgh", k=7))
            for n in range(3)
        )

    texts = [
        f"{generate_filler(n)} they said, Navier Stokes Équation {generate_filler(-n)}|{generate_filler(n + 99)}"
        for n in range(1, 9)
    ]
    docs_df = table("doc_id int, text string", [*enumerate(texts), (50, None)])
    mined_phrases = {
        phrase for phrase, *_ in collect_tuples(mine_phrases(docs_df, "text"))
    }
    assert mined_phrases == {
        "navier stokes",
        "stokes équation",
        "navier stokes équation",
    }
    questions = [
        text.partition("|")[0].replace("Navier Stokes Équation", "___")
        for text in texts
    ]
    expected = [
        (doc_id, question, "Navier Stokes Équation", f"Deck {doc_id}")
        for doc_id, question in enumerate(questions)
    ]
    assert_rows(make_phrase_decks(docs_df, str(tmp_path), separator="|"), expected)
    assert mine_phrases(docs_df.limit(0), "text").count() == 0
