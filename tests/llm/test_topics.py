"""Tests that the topic model recovers synthetic topics and matches a dense TF-IDF reference."""

import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tablescope.llm.topics import N_TERMS, TopicModel, bag_of_words
from tablescope.runtime.storage import materialize
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, split_words
from tests.support import assert_rows, collect_tuples

TOPIC_SIZES = (400, 200, 100, 60, 40)


def generate_topic_corpus():
    """Generate documents of two-thirds common words and one-third topic words. The true topic is `doc_id // 1000`."""
    rng = random.Random(0)
    zipf_weights = [1 / rank for rank in range(1, 301)]

    def sample_words(prefix, count):
        return [
            f"{prefix}w{rank}"
            for rank in rng.choices(range(300), zipf_weights, k=count)
        ]

    doc_ids = [
        1000 * topic + index
        for topic, size in enumerate(TOPIC_SIZES)
        for index in range(size)
    ]
    return [
        (
            doc_id,
            " ".join(
                sample_words("common", 100) + sample_words(f"topic{doc_id // 1000}", 50)
            ),
        )
        for doc_id in doc_ids
    ]


def materialize_word_bags(docs):
    return materialize(
        docs.select("doc_id", bag_of_words("text").alias("words")).select(
            "doc_id", "words.*"
        )
    )


def test_recovers_synthetic_topics_independently_of_partitioning(table):
    assignments = []
    for n_partitions in (1, 5):
        bags = materialize_word_bags(
            table(DOCS_SCHEMA, generate_topic_corpus()).repartition(n_partitions)
        )
        assignments.append(
            dict(
                collect_tuples(
                    bags.select("doc_id", TopicModel.fit(bags, 5).topic("bag"))
                )
            )
        )
    assert assignments[0] == assignments[1]
    assert (
        len({(doc_id // 1000, topic) for doc_id, topic in assignments[0].items()})
        == len(set(assignments[0].values()))
        == 5
    )


def test_centroids_and_topics_match_dense_tf_idf(table):
    rows = generate_topic_corpus()[::4]
    bags = materialize_word_bags(table(DOCS_SCHEMA, rows))
    model = TopicModel.fit(bags, 5)
    vectors = np.zeros((len(rows), N_TERMS))
    for vector, (_, text) in zip(vectors, rows, strict=True):
        for term, count in Counter(
            xxhash.xxh3_64_intdigest(word.encode()) % N_TERMS for word in text.split()
        ).items():
            vector[term] = 1 + math.log(count)
    vectors *= np.log((len(rows) + 1) / np.count_nonzero(vectors, axis=0).clip(min=1))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    topics = (vectors @ model.centres.T).argmax(axis=1)
    assert_rows(
        bags.select("doc_id", model.topic("bag")),
        list(zip(dict(rows), topics.tolist(), strict=True)),
    )
    for topic, centroid in enumerate(model.centres):
        vector_sum = vectors[topics == topic].sum(axis=0)
        np.testing.assert_allclose(
            centroid, vector_sum / np.linalg.norm(vector_sum), atol=1e-3
        )


def test_edge_case_texts_get_a_topic_only_if_they_contain_words(table):
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, "twice", "twice", " ".join(map(str, range(200_000)))]
        )
    )
    bags = materialize_word_bags(table(DOCS_SCHEMA, rows))
    actual = bags.select(
        "doc_id", "n_tokens", TopicModel.fit(bags).topic("bag").isNotNull()
    )
    assert_rows(
        actual,
        [
            (doc_id, len(split_words(text)), bool(split_words(text)))
            for doc_id, text in rows
        ],
    )


def test_empty_training_data_yields_no_topics(table):
    model = TopicModel.fit(materialize_word_bags(table(DOCS_SCHEMA, [])), 2, 1, 1)
    assert_rows(
        materialize_word_bags(table(DOCS_SCHEMA, [(1, "word")])).select(
            model.topic("bag")
        ),
        [(None,)],
    )
    with pytest.raises(ValueError, match="topics"):
        TopicModel.fit(table("bag binary", []), 0)
