"""Tests that the context-mixing model avoids redundant lookups."""

import random
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tablescope.llm.bit_mixer import Mixer, _log2_sums
from tablescope.llm.bit_predictors import (
    ByteKeys,
    Contexts,
    Evidence,
    encode_texts,
    compute_log_odds,
    deduplicate_words,
    find_word_boundaries,
)
from tablescope.llm.context_mixing import ContextMixingModel
from tablescope.llm.context_tables import _get_lookup_keys, _rare_keys
from tests.llm.support import EDGE_CASE_TEXTS, generate_words
from tests.support import assert_rows, collect_tuples


def generate_texts() -> list[str]:
    rng = random.Random(0)
    words = generate_words(0, 30_000)
    return [
        " ".join(rng.choices(words, 1 / np.arange(1, len(words) + 1), k=20_000))
        for _ in range(12)
    ]


def test_short_contexts_are_looked_up_only_when_longest_context_is_rare(monkeypatch):
    keys = ByteKeys(Contexts(), encode_texts(pa.array(generate_texts()))).keys
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    common = Evidence.of(
        unique_keys[counts > 1], compute_log_odds(unique_keys, counts)[counts > 1]
    )
    original_find = Evidence.find
    lookup_counts = {}

    def find_spy(evidence, predictor, query_keys, level=0):
        lookup_counts.setdefault(predictor, len(query_keys))
        return original_find(evidence, predictor, query_keys, level)

    monkeypatch.setattr(Evidence, "find", find_spy)
    assert np.array_equal(
        np.unique(_rare_keys(keys, Contexts(), common)), unique_keys[counts == 1]
    )
    assert lookup_counts[0] < len(keys[0]) / 2


def test_per_byte_keys_are_looked_up_only_for_rare_words(monkeypatch):
    byte_keys = ByteKeys(
        Contexts(), encode_texts(pa.array([*generate_texts(), "unheard-of " * 3]))
    )
    known_keys = np.unique(
        np.concatenate(
            ByteKeys(Contexts(), encode_texts(pa.array(generate_texts()))).keys
        )
    )
    common = Evidence.of(known_keys, np.ones_like(known_keys))
    original_find = Evidence.find
    lookup_counts = [0, 0, 0]

    def find_spy(evidence, predictor, query_keys, level=0):
        lookup_counts[predictor] += len(query_keys) * (level == 0)
        return original_find(evidence, predictor, query_keys, level)

    monkeypatch.setattr(Evidence, "find", find_spy)
    assert np.array_equal(
        _get_lookup_keys(byte_keys, Contexts(), common),
        np.setdiff1d(np.concatenate(byte_keys.keys), known_keys),
    )
    assert lookup_counts[-1] < len(byte_keys.keys[-1]) / 2


def test_deduplicate_words_maps_each_word_to_an_identical_representative():
    near_duplicates = [
        " ".join(
            "x" * n + suffix for n in range(40) for suffix in ("a", "b", "\0", "\0\0")
        )
    ] * 2
    boundaries = find_word_boundaries(
        data := encode_texts(
            pa.array([*generate_texts(), *near_duplicates, *EDGE_CASE_TEXTS])
        )
    )
    words, (representatives, inverse) = [
        data[start:stop].tobytes() for start, stop in pairwise(boundaries)
    ], deduplicate_words(data, boundaries)
    assert [words[index] for index in representatives[inverse]] == words
    assert len(representatives) < 1.5 * len(set(words))


def test_log2_sums_does_not_overflow_on_low_probability_bits():
    assert _log2_sums(np.float32([[2**100] * 64, [2] * 64])) == pytest.approx(
        [6400, 64]
    )


@pytest.mark.parametrize("joins", ["spark", "no_broadcast"])
def test_duplicate_texts_are_scored_once(spark, table, request, joins):
    request.getfixturevalue(joins)
    n_scored = spark.sparkContext.accumulator(0)
    texts = ["the cat sat", "the car", "a cab " * 99, None]

    class CountingMixer(Mixer):
        def code_lengths(self, predictions, rate):
            bits, n_bytes = super().code_lengths(predictions, rate)
            n_scored.add(len(bits))
            return bits, n_bytes

    model = ContextMixingModel.fit(table("text string", texts))
    counting_model = replace(
        model, mixer=CountingMixer(model.mixer.weights, model.mixer.gains)
    )
    scores = counting_model.text_scores(
        table("text string", texts[:2] * 50 + texts * 50)
    )
    assert_rows(scores, collect_tuples(model.text_scores(table("text string", texts))))
    assert n_scored.value == len(texts)
