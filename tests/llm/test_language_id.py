"""Tests for the byte-level CNN's gradients and for language identification on held-out text."""

from collections import Counter

import numpy as np
import pytest

from tablescope.llm.byte_cnn import ByteCnn
from tablescope.llm.language_id import LanguageModel
from tablescope.llm.reports import document_languages
from tablescope.sources.tables import load_table
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_rows, read_records, collect_tuples


@pytest.fixture(scope="module")
def model(spark, corpus):
    return LanguageModel.fit(
        load_table(spark, corpus, "documents"), max_training_rows=400
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCnn(3, (1, 3), 2, rng)
    network.output = rng.normal(size=network.output.shape).astype(np.float32)
    windows = rng.integers(4, size=(5, 9))
    labels = rng.integers(3, size=5)

    def compute_perturbed_loss(weight, delta):
        weight += delta
        loss = -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()
        weight -= delta
        return loss

    for weight, gradient in zip(
        network.weights, network.gradients(windows, labels), strict=True
    ):
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        slope = (
            compute_perturbed_loss(weight, step) - compute_perturbed_loss(weight, -step)
        ) / 2e-3
        assert slope == pytest.approx(np.linalg.norm(gradient), rel=0.02)


def test_held_out_accuracy(spark, corpus):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_records(corpus, "documents")}
    predictions = collect_tuples(document_languages(spark, corpus))
    assert sorted(row[0] for row in predictions) == sorted(labels)
    assert all(0 <= score <= 1 for *_, score in predictions)
    is_correct = [
        predicted == labels[key]
        for key, held_out, predicted, _ in predictions
        if held_out and labels[key]
    ]
    assert len(is_correct) > 200
    assert np.mean(is_correct) > 0.97


def test_prediction_uses_full_text_of_long_document(table, model, corpus):
    docs = read_records(corpus, "documents")
    text_by_lang = {
        lang: " ".join(doc["text"] for doc in docs if doc["lang"] == lang)
        for lang in ("en", "de")
    }
    prediction = model.transform(
        table(
            "text string", [text_by_lang["en"][:30_000] + text_by_lang["de"][:90_000]]
        )
    ).first()
    assert prediction.lang_pred == "de"
    assert prediction.score == pytest.approx(0.75, abs=0.08)


def test_handles_edge_case_texts_and_column_name_collisions(table, model):
    docs_df = table(
        "text string, score string, lang_pred int",
        [(text, "x", 1) for text in EDGE_CASE_TEXTS],
    )
    for text, language, score in collect_tuples(model.transform(docs_df)):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (language in model.languages and score >= 0.25)
            if has_letter
            else (language, score) == ("und", 0)
        )
    assert model.transform(docs_df.limit(0)).count() == 0


def test_filter_keeps_prose_and_drops_unidentified_text(spark, model, corpus):
    docs_df = load_table(spark, corpus, "documents")
    identified_df = model.keep_identified(docs_df)
    assert identified_df.columns == docs_df.columns
    assert (
        identified_df.filter("lang IS NOT NULL").count()
        > 0.99 * docs_df.filter("lang IS NOT NULL").count()
    )
    assert identified_df.filter("text IS NULL OR text LIKE '12345%'").count() == 0
    french_df = model.keep_identified(docs_df, languages=["fr"]).filter(
        "lang IS NOT NULL"
    )
    assert french_df.filter("lang = 'fr'").count() > 0.95 * french_df.count() > 100


def test_predicts_undetermined_without_usable_training_data(table):
    docs_df = table(
        "text string, lang string", [("words", None), (None, "en"), ("123", "en")]
    )
    assert_rows(
        LanguageModel.fit(docs_df).transform(docs_df).select("lang_pred", "score"),
        [("und", 0.0)] * 3,
    )


def test_training_uses_full_text_of_sampled_documents_only(table, monkeypatch):
    training_rows = []
    monkeypatch.setattr(
        LanguageModel,
        "_learn_from_all",
        lambda _, windows, seed: training_rows.extend(collect_tuples(windows)),
    )
    texts = [f"{letter} " * 5_001 for letter in "abcdef"] * 2
    LanguageModel.fit(
        table("text string, lang string", zip(texts, "xy" * 6)),
        max_training_rows=4,
        n_steps=1,
    )
    assert (
        sorted(
            Counter(b"".join(window for *_, window in training_rows).split()).values()
        )
        == [5_001] * 4
    )


def test_network_matches_reference_forward_pass(model):
    network = model.network
    windows = np.random.default_rng(0).integers(257, size=(3, 64))
    for window, actual in zip(windows, network.probabilities(windows), strict=True):
        activations = [
            network.embedding[window[start : start + 5]].ravel() @ network.filters
            for start in range(60)
        ]
        logits = (
            np.maximum(np.max(activations, axis=0) + network.filter_bias, 0)
            @ network.output
            + network.output_bias
        )
        assert actual == pytest.approx(
            np.exp(logits - np.logaddexp.reduce(logits)), abs=1e-4
        )
