"""Tests for word models, page extraction, sentiment and flashcards. All texts and pages are synthetic."""

import random

import numpy as np
import pytest

from tablescope.jobs.flashcards import make_decks
from tablescope.plans.cleaning import apply_user_functions
from tablescope.text.cards import python_phrase_finder
from tablescope.text.documents import PageRange, split_documents
from tablescope.text.pages import Rule, extract_reviews
from tablescope.text.word_model import WordModel
from tests.support import assert_rows, read_records

SHOP_RULE = Rule("data-role", "equals", ["opinion"], tag="div", site="shop.example")
PAGES = {
    "site rule": ('<div data-role="opinion">A</div><p class="comment">B</p>', 0, ["A"]),
    "blank site element": (
        '<div data-role="opinion"> </div><p class="comment">B</p>',
        1,
        ["B"],
    ),
    "blank common element still decides": (
        '<p class="comment">&nbsp;</p><div class="review">B</div>',
        1,
        [],
    ),
    "case": ("<P CLASS=Comment>A</P><DIV CLASS=my-review>B</DIV>", 5, ["B"]),
    "nested and repeated": (
        "<div class=review>A<div class=review>B</div></div><div class=review>B",
        5,
        ["AB", "B"],
    ),
    "unclosed": (
        '<ul><p class="feedback">A<p class="feedback">B<br>C</ul>D',
        7,
        ["ABC", "BC"],
    ),
    "stray end tag": (
        '<b id="testimonial-1">A</i> &amp; <img id=x>B</b>C',
        12,
        ["A & B"],
    ),
    "code": (
        '<!-- <p class="comment">A</p> --><i id="review">B<script>"<p class=comment>"</script></i>',
        6,
        ["B"],
    ),
    "whole class name": (
        '<span class="review-texts">A</span><span class="x review-text">B</span>',
        13,
        ["B"],
    ),
    "nothing": ("<p>A</p>", None, []),
}


def by_last_digit():
    """Return a stub model that predicts a text's last digit with probability 1 and raises on any other ending."""
    return lambda texts: np.eye(5)[[int(text[-1]) - 1 for text in texts]]


def test_extract_reviews_uses_first_matching_rule(table):
    rows = [
        (name, "https://SHOP.example/1", html) for name, (html, _, _) in PAGES.items()
    ]
    rows.append(("other site", "https://other.example", PAGES["site rule"][0]))
    reviews_df = extract_reviews(
        table("name string, url string, html string", rows), [SHOP_RULE]
    )
    expected = [
        (name, *expected_match) for name, (_, *expected_match) in PAGES.items()
    ] + [("other site", 1, ["B"])]
    assert_rows(reviews_df.select("name", "rule_no", "reviews"), expected)


def test_word_model_limits_training_rows_and_keeps_all_informative_terms(spark):
    terms_expr = "concat_ws(' ', id, transform(sequence(1, 40), n -> concat('w', id % 1500, 'x', n))) AS t"
    reviews_df = spark.range(7500).selectExpr(terms_expr, "id % 5 + 1 AS s")
    assert len(WordModel.fit(reviews_df, "t", "s").term_counts) == 60_000
    assert sum(
        WordModel.fit(reviews_df, "t", "s", max_rows=1000).texts_per_score
    ) == pytest.approx(1000, abs=100)


def test_word_model_predicts_uniform_probabilities_without_training_data(table):
    assert np.allclose(
        WordModel.fit(table("t string, stars int", []), "t", "stars").load()(
            ["any text"]
        ),
        0.2,
    )


@pytest.mark.parametrize("separator", [". ", "..", ". ."])
def test_split_documents_handles_separators_across_page_boundaries(table, separator):
    rng = random.Random(0)
    documents = [
        ["".join(rng.choices(".. a", k=rng.randint(0, 4))) for _ in range(8)]
        for _ in range(60)
    ]
    documents.append(["one.", " two. three"])
    pages = [
        (doc_id, *page)
        for doc_id, texts in enumerate(documents)
        for page in enumerate(texts, start=1)
    ]
    segments_by_doc = (
        (doc_id, "".join(texts).split(separator))
        for doc_id, texts in enumerate(documents)
    )
    expected = [
        (doc_id, *segment)
        for doc_id, segments in segments_by_doc
        for segment in enumerate(segments, start=1)
    ]
    assert_rows(
        split_documents(
            table("doc_id int, page_no int, text string", pages), separator
        ),
        expected,
    )


def test_make_decks_accepts_page_range_separator_and_phrase_finder(table, tmp_path):
    pages = [
        (7, 1, "Left out Page|"),
        (7, 2, "so Ann met B"),
        (7, 3, "ob and Cy|then Di met Ed and Flo"),
    ]

    def find_title_case_spans(sentence: str) -> list[tuple[int, int]]:
        return [
            (sentence.index(w), sentence.index(w) + len(w))
            for w in sentence.split()
            if w.istitle()
        ]

    pages_df = table("doc_id int, page_no int, text string", pages)
    cards_df = make_decks(
        pages_df,
        str(tmp_path),
        "Names",
        PageRange(2, 3),
        "|",
        0.5,
        python_phrase_finder(find_title_case_spans),
    )
    expected = [
        ("so ___ met ___ and Cy", "Ann,   Bob"),
        ("then Di met ___ and ___", "Ed,   Flo"),
    ]
    assert_rows(cards_df, [(7, *card, "Names 7") for card in expected])
    for first_page, last_page in [(0, 2), (3, 2)]:
        with pytest.raises(ValueError, match="Invalid page range"):
            PageRange(first_page, last_page)


def test_udfs_are_applied_to_every_deal(spark, folder):
    expected = []
    for deal in read_records(folder, "deals"):
        company, salesperson, office = (
            deal["company_name"],
            deal["salesperson_name"],
            deal["office"],
        )
        initials = [word[0] for word in (salesperson or "").split(" ") if word]
        tag = (
            None
            if salesperson is None
            else "".join([*initials, "@", "?" if office is None else office])
        )
        expected.append((deal["row_no"], company and company.upper(), tag))
    assert_rows(apply_user_functions(spark, folder), expected)
