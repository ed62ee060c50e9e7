"""Tests for the unigram baseline and the context-mixing model."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablescope.llm.bit_predictors import (
    ByteKeys,
    Contexts,
    encode_texts,
    compute_log_odds,
)
from tablescope.llm.context_mixing import ContextMixingModel
from tablescope.llm.context_tables import Predictions
from tablescope.llm.packs import pack, unpack_tally
from tablescope.llm.reports import UNIGRAM_SCORES_SQL, compression_scores
from tablescope.llm.tallies import merge_counts
from tablescope.llm.unigrams import UnigramModel
from tablescope.sources.tables import load_table
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_words, split_words
from tests.support import query_duckdb, assert_rows, read_records, collect_tuples

KNOTS = np.array([1, 3, 7, 16])
SAMPLE_TEXTS = [
    "the cat sat",
    "The cat sat",
    "the car set caf\xe9",
    None,
    "ab" * 200,
    "categorically the cat",
]


def bit_contexts(text: str | None) -> list[list[tuple]]:
    """Return one list per predictor with a (context key, bit value) pair for each bit of the text."""
    data = b"".join(word + b" " for word in split_words(text)) + b"\n"
    bits_by_order = {3: [], 6: [], 0: []}
    for order, bits in bits_by_order.items():
        for position, byte in enumerate(data):
            context = (
                data[:position][-order:] if order else data[:position].split(b" ")[-1]
            )
            bits += [
                ((order, context, bit, byte >> 8 - bit), byte >> 7 - bit & 1)
                for bit in range(8)
            ]
    return list(bits_by_order.values())


def reference_log_odds(
    text: str | None, training_texts: list, left_out: int = 0
) -> np.ndarray:
    """Return the log odds of each bit per predictor, scaled by 12, rounded and clipped to [-127, 127]."""
    counts = Counter(
        pair
        for sample in training_texts
        for bits in bit_contexts(sample)
        for pair in bits
    )
    ratios = [
        [
            (counts[context, bit] - left_out + 0.05) / (counts[context, 1 - bit] + 0.05)
            for context, bit in bits
        ]
        for bits in bit_contexts(text)
    ]
    return np.rint(12 * np.log(ratios)).clip(-127, 127)


def bit_gates(text: str | None) -> list[tuple[int, int]]:
    """Return each bit's mixer gate and its position within the byte."""
    return [(min(len(word), 7), bit) for (_, word, bit, _), _ in bit_contexts(text)[-1]]


@pytest.fixture(scope="module")
def small_model(spark):
    return ContextMixingModel.fit(
        spark.createDataFrame(pa.table({"text": SAMPLE_TEXTS}))
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    return ContextMixingModel.fit(
        load_table(spark, corpus, "documents").filter("doc_id BETWEEN 100 AND 999")
    )


def test_baseline_matches_sql_and_mixing_outperforms_it_on_held_out_text(spark, corpus):
    doc_ids = [doc["doc_id"] for doc in read_records(corpus, "documents")]
    folds = ", ".join(
        f"({doc_id}, {zlib.crc32(str(doc_id).encode()) % 10 == 0})"
        for doc_id in doc_ids
    )
    sql = f"CREATE TABLE folds AS FROM (VALUES {folds}) AS listed(doc_id, held_out); {UNIGRAM_SCORES_SQL}"
    columns, expected = query_duckdb(corpus, sql)
    scores = compression_scores(spark, corpus)
    assert_rows(scores.select(columns), expected)
    assert scores.filter("score < 0 AND bits_per_byte > 0").count() == len(doc_ids)
    mixing_score, base_score = (
        scores.filter("held_out AND doc_id < 1000")
        .agg(F.sum("score"), F.sum("base_score"))
        .first()
    )
    assert mixing_score > base_score


@pytest.mark.parametrize("most_broadcast", [0, 3, 1000])
def test_unigram_scores_are_independent_of_broadcast_limit(
    table, no_broadcast, most_broadcast
):
    training_texts = ["a b a", "A c", "A c", None]
    texts = [*EDGE_CASE_TEXTS, "a B", "a B", "c d"]
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), "end"]
    )
    expected = []
    for tokens in ([*split_words(text), "end"] for text in texts):
        log_probs = [
            math.log10(
                (counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
            )
            for token in tokens
        ]
        expected.append(
            (
                None,
                5,
                len(tokens),
                sum(token in counts for token in tokens),
                sum(log_probs),
            )
        )
    docs = table(
        f"{DOCS_SCHEMA}, row int, n_known int", [(None, text, 5, 6) for text in texts]
    )
    assert_rows(
        UnigramModel.fit(table("text string", training_texts)).score(
            docs, most_broadcast=most_broadcast
        ),
        expected,
    )


def test_encode_texts_emits_space_delimited_words():
    expected = [
        b"".join(word + b" " for word in split_words(text)) + b"\n"
        for text in EDGE_CASE_TEXTS
    ]
    assert encode_texts(pa.array(EDGE_CASE_TEXTS)).tobytes().split(b"\t" * 7) == [
        *expected,
        b"",
    ]


def test_next_byte_probabilities_sum_to_one(model, corpus):
    data = encode_texts(
        pa.array(
            [
                b" ".join(
                    split_words(read_records(corpus, "documents")[0]["text"]) * 99
                )[:511]
            ]
            * 257
        )
    )
    byte_keys = ByteKeys(model.table.contexts, data)
    keys = np.stack(byte_keys.per_byte(byte_keys.keys))
    gates = byte_keys.gates()
    text_ends = np.flatnonzero(data == 10)
    keys[:, text_ends[:256]] = keys[:, text_ends[:256]] >> 8 << 8 | np.arange(
        256, dtype=np.uint64
    )
    shards = model.table.shards.toArrow()
    zero_counts = keys.ravel(), np.zeros(keys.size, np.int64)
    merged_keys, counts = merge_counts(
        [zero_counts, *(unpack_tally(shards, row) for row in range(len(shards)))]
    )
    log_odds = compute_log_odds(merged_keys, counts)[np.searchsorted(merged_keys, keys)]
    log_odds[:, text_ends[256]] = 0
    bits, _ = model.mixer.code_lengths(Predictions(data, log_odds, gates, None), 0.01)
    assert np.exp2(bits[256] - 8 - bits[:256]).sum() == pytest.approx(1, abs=1e-6)


def test_prose_compresses_better_than_noise_and_online_learning_improves_score(
    spark, table, model, corpus
):
    held_out = load_table(spark, corpus, "documents").filter("doc_id < 100")
    online_score, frozen_score = (
        model.transform(held_out, rate).agg(F.sum("score")).first()[0]
        for rate in (0.008, 0)
    )
    assert online_score > frozen_score
    assert model.transform(held_out).agg(F.median("bits_per_byte")).first()[0] < 2.4
    assert (
        model.transform(table("text string", [" ".join(generate_words(0, 300))]))
        .first()
        .bits_per_byte
        > 4
    )


def test_score_is_independent_of_other_rows(table, model):
    docs = table(
        "text string, score string", [(text, "clash") for text in EDGE_CASE_TEXTS * 2]
    )
    batch_scores = dict(collect_tuples(model.transform(docs).select("text", "score")))
    assert (
        batch_scores[None]
        == batch_scores[""]
        > batch_scores["one"]
        == batch_scores["ONE"]
    )
    for text in EDGE_CASE_TEXTS[-2:]:
        assert model.transform(
            table("text string", [text])
        ).first().score == pytest.approx(batch_scores[text], rel=1e-6)


def test_unrelated_contexts_do_not_share_counts(table):
    # The random digits contain about 400,000 contexts and share only the start-of-text context with the letters.
    digits = "".join(random.Random(0).choices("0123456789", k=500_000))
    letters = "".join(random.Random(1).choices("abcdefgh", k=2_000))
    base_model, large_model = (
        ContextMixingModel.fit(table("text string", [letters, noise]))
        for noise in (digits[:9], digits)
    )
    docs = table("text string", [letters, letters[::-1]])
    assert_rows(
        replace(large_model, mixer=base_model.mixer).transform(docs),
        collect_tuples(base_model.transform(docs)),
    )
    assert sum(large_model.table.keys_by_level().values()) > 900_000


@pytest.mark.parametrize("most_broadcast", [0, 40, 10_000])
def test_broadcast_and_joined_contexts_match_reference_log_odds(
    table, small_model, most_broadcast
):
    def extract_log_odds(block, predictions):
        return pa.table(
            {
                "block": block["block"],
                "odds": [np.stack(predictions.odds)[:, :-7].tobytes()],
            }
        )

    texts = [*SAMPLE_TEXTS, "the cab sits", "zzz", "ab" * 150 + "c"]
    blocks = table(
        "block bigint, data binary",
        enumerate(pack(encode_texts(pa.array([text], "string"))) for text in texts),
    )
    actual = small_model.table.map_blocks(
        blocks, extract_log_odds, "block bigint, odds binary", most_broadcast
    )
    assert_rows(
        actual,
        list(
            enumerate(
                reference_log_odds(text, SAMPLE_TEXTS).astype(np.int8).tobytes()
                for text in texts
            )
        ),
    )


def test_scores_match_reference_with_online_weight_and_gain_updates(table, small_model):
    def reference_score(text: str | None, rate: float) -> float:
        weights = small_model.mixer.weights.astype(float)
        gains = small_model.mixer.gains.astype(float)
        weight_grads = 0 * weights
        gain_grads = 0 * gains
        score = 0.0
        start = 0
        for n_bits, (inputs, (gate, bit)) in enumerate(
            zip(reference_log_odds(text, SAMPLE_TEXTS).T / 12, bit_gates(text)), 1
        ):
            clipped_logits = np.clip(weights[:, gate, bit] @ inputs, -KNOTS, KNOTS)
            probability = 1 / (1 + math.exp(-gains @ clipped_logits))
            score += math.log10(probability)
            weight_grads[:, gate, bit] += (1 - probability) * inputs
            gain_grads += (1 - probability) * clipped_logits
            if n_bits == 8 * (start + min(max(start, 8), 256)):
                step_size = rate * max((1 + start / 256) ** -0.5, 0.25)
                weights += np.clip(step_size * weight_grads, -0.1, 0.1)
                gains = np.clip(
                    gains + np.clip(step_size / 64 * gain_grads, -0.1, 0.1), -3, 3
                )
                weight_grads = 0 * weights
                gain_grads = 0 * gains
                start = n_bits // 8
        return score

    texts = [
        None,
        "the cab sits in the car " * 4,
        "The cat sat, the car set. " * 40 + "ab" * 90,
    ]
    scores_by_rate = {
        rate: small_model.transform(table("text string", texts), rate)
        for rate in (0, 0.05)
    }
    for rate, scores in scores_by_rate.items():
        assert_rows(
            scores.select("text", "score"),
            [(text, reference_score(text, rate)) for text in texts],
            1e-4,
        )
    assert abs(reference_score(texts[1], 0) - reference_score(texts[1], 0.05)) > 0.01


def test_initial_weights_minimize_regularized_training_loss(small_model):
    weights = small_model.mixer.weights
    gradients = -50 * (weights - 1 / 3)
    for text in SAMPLE_TEXTS:
        for inputs, (gate, bit) in zip(
            reference_log_odds(text, SAMPLE_TEXTS, left_out=1).T / 12, bit_gates(text)
        ):
            gradients[:, gate, bit] += inputs / (
                1 + math.exp(weights[:, gate, bit] @ inputs)
            )
    assert np.abs(gradients).max() < 0.05 < np.abs(weights - 1 / 3).max()


def test_mixer_trains_on_long_texts_independently_of_partitioning(table):
    rng = random.Random(0)
    words = generate_words(0, 500)
    docs = table(
        "text string", [" ".join(rng.choices(words, k=20_000)) for _ in range(12)]
    )
    mixer, refit_mixer = (
        ContextMixingModel.fit(df).mixer for df in (docs, docs.orderBy(F.desc("text")))
    )
    logits = np.linspace(-16, 16, 513)
    losses = np.log2(1 + np.exp(-logits[:, None].clip(-KNOTS, KNOTS) @ mixer.gains))
    assert np.abs(mixer.weights - 1 / 3).max() > 0.1
    assert np.abs(losses - np.log2(1 + np.exp(-logits))).max() > 0.1
    assert refit_mixer.weights == pytest.approx(
        mixer.weights
    ) and refit_mixer.gains == pytest.approx(mixer.gains)


def test_models_handle_empty_input(table):
    empty_df = table(DOCS_SCHEMA, [])
    docs = table(DOCS_SCHEMA, [(1, "ab")])
    untrained = ContextMixingModel.fit(empty_df, Contexts())
    assert untrained.transform(docs).first().bits_per_byte == pytest.approx(8)
    assert_rows(UnigramModel.fit(empty_df).score(docs), [(1, 2, 0, 0.0)])
    assert UnigramModel.fit(docs).score(untrained.transform(empty_df)).count() == 0
