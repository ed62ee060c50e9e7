"""Tests that raking (iterative proportional fitting) yields sampling probabilities that match all target marginals."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescope.llm.mixing import Mixture, TemperedTarget
from tablescope.llm.reports import raked_mixture
from tests.llm.support import split_words
from tests.support import NAN, assert_rows, read_records, collect_tuples

PROFILES_SCHEMA = "doc_id bigint, source string, lang string, n_tokens double"
TARGETS = {
    "source": {"0": 0.2, "1": 0.3, "2": 0.5},
    "lang": {"0": 1, None: 1},
    "topic": TemperedTarget(0),
}


@pytest.fixture
def skewed(spark):
    """Return document profiles with one dominant source and correlated dimensions."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "if(id % 10 < 6, 0, id % 2 + 1) AS source",
        "if(id % 10 < 2 OR id % 3 = 0, NULL, 0) AS lang",
        "least(id % 7, 3) AS topic",
        "10 + id % 13 AS n_tokens",
    )


def test_expected_and_sampled_tokens_match_target_marginals(skewed):
    mixed_pdf = (
        Mixture.fit(skewed, TARGETS, keep_share=0.3)
        .transform(skewed)
        .toPandas()
        .fillna({"lang": -1})
    )
    token_budget = 0.3 * mixed_pdf.n_tokens.sum()
    assert mixed_pdf.probability.max() == 1
    for dimension, shares in {
        "source": [0.2, 0.3, 0.5],
        "lang": [0.5] * 2,
        "topic": [0.25] * 4,
    }.items():
        for weight_col, tolerance in (("probability", 1e-5), ("selected", 0.015)):
            tokens = (
                (mixed_pdf[weight_col] * mixed_pdf.n_tokens)
                .groupby(mixed_pdf[dimension])
                .sum()
            )
            assert list(tokens / token_budget) == pytest.approx(shares, abs=tolerance)


def test_distributed_raking_matches_driver_side_raking(skewed):
    mixtures = (
        Mixture.fit(skewed, TARGETS, 0.1, tolerance=1e-3, max_collected_cells=max_cells)
        for max_cells in (0, 100)
    )
    for distributed, collected in zip(
        *(mixture.margins for mixture in mixtures), strict=True
    ):
        assert distributed.factors == pytest.approx(collected.factors)


def test_probabilities_match_hand_computed_example(table):
    docs = table(
        PROFILES_SCHEMA,
        [
            (1, "a", "x", 100.0),
            (2, "a", "y", 100.0),
            (3, "b", "x", 100.0),
            (4, "b", "y", 100.0),
        ],
    )
    mixture = Mixture.fit(
        docs,
        {"source": {"a": 3, "b": 1}, "lang": {"x": 0.6, "y": 0.4}},
        keep_share=0.25,
    )
    assert_rows(
        mixture.transform(docs).select("doc_id", "probability"),
        [(1, 0.45), (2, 0.3), (3, 0.15), (4, 0.1)],
    )


def test_handles_rare_sources_unlisted_sources_and_edge_case_rows(table):
    rows = [
        (1, "rare", None, 10.0),
        (2, "big", None, 95.0),
        (2, "big", None, 95.0),
        (3, "junk", None, 200.0),
    ]
    rows += [(None, "big", None, n_tokens) for n_tokens in (None, NAN, -5.0)]
    docs = table(PROFILES_SCHEMA, rows).withColumns(
        {"probability": F.lit("clash"), "row": F.lit(0), "key_0": F.lit(0)}
    )
    mixed_df = Mixture.fit(
        docs, {"source": {"rare": 1, "big": 1, "absent": 1}}, keep_share=0.12
    ).transform(docs)
    assert_rows(
        mixed_df.select("source", "probability"),
        [("rare", 1.0), ("junk", 0.0)] + [("big", 0.2)] * 5,
    )
    assert (
        Mixture.fit(docs.limit(0), {"source": TemperedTarget(0.5)})
        .transform(docs)
        .where("selected")
        .count()
        == 0
    )


def test_warns_on_infeasible_targets(table):
    docs = table(PROFILES_SCHEMA, [(1, "a", "x", 100.0), (2, "b", "y", 100.0)])
    with pytest.warns(UserWarning, match="cannot all be met"):
        mixture = Mixture.fit(
            docs, {"source": {"a": 0.9, "b": 0.1}, "lang": {"x": 0.5, "y": 0.5}}
        )
    assert mixture.gap > 0.1


def test_cell_probabilities_match_reference_iterative_proportional_fitting(table):
    tokens = np.random.default_rng(0).uniform(10, 100, (4, 3, 5))
    dimensions = ["source", "lang", "topic"]
    fitted = tokens.copy()
    for axis in [0, 1, 2] * 200:
        other_axes = tuple({0, 1, 2} - {axis})
        shares = tokens.sum(other_axes, keepdims=True) ** 0.3
        fitted *= (
            0.2
            * tokens.sum()
            * shares
            / shares.sum()
            / fitted.sum(other_axes, keepdims=True)
        )
    rows = [
        (doc_id, *cell, float(tokens[cell]))
        for doc_id, cell in enumerate(np.ndindex(tokens.shape))
    ]
    docs = table(
        "doc_id bigint, source int, lang int, topic int, n_tokens double", rows
    )
    mixed_df = Mixture.fit(
        docs, dict.fromkeys(dimensions, TemperedTarget(0.3)), 0.2, tolerance=1e-13
    ).transform(docs)
    assert_rows(
        mixed_df.select("doc_id", "probability"),
        list(enumerate((fitted / tokens).ravel().tolist())),
    )


def test_nested_topics_are_tempered_within_each_language(table):
    rows = [
        (1, "x", "a", 900.0),
        (2, "x", "b", 100.0),
        (3, "y", "c", 1000.0),
        (4, "y", None, 0.0),
    ]
    docs = table("doc_id bigint, lang string, topic string, n_tokens double", rows)
    targets = {
        "lang": {"x": 0.8, "y": 0.2},
        "topic": TemperedTarget(0.5, within="lang"),
    }
    mixed_df = Mixture.fit(docs, targets, keep_share=0.1).transform(
        docs, with_shares=True
    )
    shares = [
        (1, 0.8, 0.6, 0.6),
        (2, 0.8, 0.2, 0.2),
        (3, 0.2, 0.2, 0.2),
        (4, 0.2, 0.0, 0.0),
    ]
    assert_rows(
        mixed_df.select("doc_id", "lang_expected", "topic_wanted", "topic_expected"),
        shares,
    )
    with pytest.raises(ValueError, match="earlier dimension"):
        Mixture.fit(docs, dict(reversed(targets.items())))


def test_corpus_mixture_retains_half_of_the_tokens(spark, corpus):
    mixed_pdf = raked_mixture(spark, corpus).toPandas()
    n_words = sum(
        len(split_words(doc["text"])) for doc in read_records(corpus, "documents")
    )
    assert (mixed_pdf.probability * mixed_pdf.n_tokens).sum() == pytest.approx(
        n_words / 2, rel=1e-3
    )
    assert (
        mixed_pdf.probability[mixed_pdf.lang == "en"].mean()
        < mixed_pdf.probability[mixed_pdf.lang == "es"].mean()
    )
    for dimension in ("source", "lang", "topic"):
        retained_tokens = (
            (mixed_pdf.probability * mixed_pdf.n_tokens)
            .groupby(mixed_pdf[dimension], dropna=False)
            .transform("sum")
        )
        assert list(retained_tokens / (n_words / 2)) == pytest.approx(
            list(mixed_pdf[f"{dimension}_expected"]), abs=1e-3
        )
