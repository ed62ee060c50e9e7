"""Tests that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tablescope.llm import link_tiles
from tablescope.llm.jaccard import JaccardJoin
from tablescope.llm.reports import near_duplicate_groups
from tablescope.llm.selection import filter_by_ids
from tests.llm.support import (
    DOCS_SCHEMA,
    generate_words,
    connected_components,
    split_words,
)
from tests.support import assert_rows, get_physical_plan, read_records


def brute_force_similar_pairs(rows, percent=75, n=5):
    """Return each document's shingle set and all id pairs that meet the Jaccard threshold."""
    words = {doc_id: split_words(text) for doc_id, text in rows}
    shingles = {
        key: {tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, bool(w)))}
        for key, w in words.items()
    }
    pairs = combinations(sorted(key for key in shingles if shingles[key]), 2)
    overlaps = ((a, b, len(shingles[a] & shingles[b])) for a, b in pairs)
    return shingles, [
        (a, b)
        for a, b, overlap in overlaps
        if 100 * overlap >= percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]


def expected_components(shingles, links):
    return [
        (key, len(shingles[key]), label)
        for key, label in connected_components(shingles, links).items()
    ]


def expected_components_with_degrees(shingles, links):
    degrees = Counter(node for link in links for node in link)
    return [(*row, degrees[row[0]]) for row in expected_components(shingles, links)]


def generate_near_duplicates(n_copies, max_edits, seed=0):
    """Generate near-duplicates by mutating earlier documents, producing both chains and dense clusters."""
    rng = random.Random(seed)
    variants = [generate_words(seed, 120)]
    for i in range(n_copies):
        words = list(rng.choice(variants[:1] + variants[-2:]))
        for _ in range(rng.randint(0, max_edits)):
            words[rng.randrange(len(words))] = f"edit{i}"
        variants.append(words[rng.choice([0, 0, 0, 6]) :])
    return list(
        zip(
            rng.sample(range(-50, 10**6), len(variants)),
            map(" ".join, variants),
            strict=True,
        )
    )


def test_corpus_groups_match_brute_force(spark, corpus):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_records(corpus, "documents")]
    shingles, links = brute_force_similar_pairs(rows)
    assert sum(shingles[a] != shingles[b] for a, b in links) > 20
    assert_rows(
        near_duplicate_groups(spark, corpus),
        expected_components_with_degrees(shingles, links),
    )


def test_counts_links_across_tiles_of_large_component(table):
    rows = [*generate_near_duplicates(900, 2), (-60, None), (-61, "")]
    shingles, links = brute_force_similar_pairs(rows)
    expected = expected_components_with_degrees(shingles, links)
    assert (
        max(
            Counter(
                label
                for label, _ in {
                    (row[2], frozenset(shingles[row[0]])) for row in expected
                }
            ).values()
        )
        > 512
    )
    assert_rows(
        JaccardJoin(table(DOCS_SCHEMA, rows)).components_with_link_counts(), expected
    )


@pytest.fixture
def shipped(monkeypatch):
    """Record how many shingle sets each link count computation shuffles for tile-pair comparisons."""
    counts, original_visits = [], link_tiles._visits

    def spy_visits(*dfs):
        visits_df = original_visits(*dfs)
        counts.append(visits_df.count())
        return visits_df

    monkeypatch.setattr(link_tiles, "_visits", spy_visits)
    return counts


def generate_duplicate_cluster(size, n_words=120):
    """Generate near-duplicates of one text, each with a single word replaced by a unique one."""
    words = generate_words(4, n_words)
    return [
        (
            key,
            " ".join(
                [*words[: key % n_words], f"own{key}", *words[key % n_words + 1 :]]
            ),
        )
        for key in range(size)
    ]


def test_counts_dense_cluster_links_without_tile_comparisons(table, shipped):
    rows = [
        *generate_duplicate_cluster(4000),
        *((-1 - key, text) for key, text in generate_duplicate_cluster(10)),
    ]
    assert_rows(
        JaccardJoin(table(DOCS_SCHEMA, rows)).link_counts(),
        [(key, 4009) for key, _ in rows],
    )
    assert shipped == [0]


def test_dense_cluster_is_compared_only_with_outliers(table, no_broadcast, shipped):
    rows = [
        *generate_duplicate_cluster(1200),
        (-1, " ".join(generate_words(4, 120)[:95])),
    ]
    expected = expected_components_with_degrees(*brute_force_similar_pairs(rows))
    assert 0 < min(row[3] for row in expected) < 600
    assert_rows(
        JaccardJoin(table(DOCS_SCHEMA, rows)).components_with_link_counts(), expected
    )
    assert 0 < shipped[0] < 1.1 * len(rows)


@pytest.mark.parametrize(("percent", "n"), [(75, 5), (90, 2)])
def test_links_near_threshold_match_brute_force(table, no_broadcast, percent, n):
    rows = generate_near_duplicates(150, 5)
    shingles, links = brute_force_similar_pairs(rows, percent, n)
    join = JaccardJoin(table(DOCS_SCHEMA, rows), percent / 100, n, n_fragments=3)
    assert 5 < len(set(connected_components(shingles, links).values())) < 100
    assert_rows(join.components(), expected_components(shingles, links))
    degrees = Counter(node for link in links for node in link)
    assert_rows(join.link_counts(), [(key, degrees[key]) for key in shingles])


def test_similarity_threshold_is_inclusive(table):
    words = generate_words(1, 12)
    rows = [(1, " ".join(words)), (2, " ".join(words[:10])), (3, " ".join(words[3:]))]
    assert_rows(JaccardJoin(table(DOCS_SCHEMA, rows)).pairs(), [(1, 2, 6, 0.75)])


def test_groups_dense_cluster_without_enumerating_all_pairs(table, monkeypatch):
    shared_text = " ".join(generate_words(2, 80))
    pair_counts = []
    original_links = JaccardJoin._links

    def spy_links(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_links(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_links", spy_links)
    components_df = JaccardJoin(
        table(DOCS_SCHEMA, [(i, f"{shared_text} own{i}") for i in range(3000)])
    ).components()
    assert components_df.filter("component_id = 0").count() == 3000
    assert sum(pair_counts) < 15 * 3000


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(table):
    text = " ".join(generate_words(3, 30))
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (5, "short"),
        (7, text.upper()),
        (8, None),
        (9, None),
        (9, None),
    ]
    join = JaccardJoin(
        table(
            f"id string, {DOCS_SCHEMA}, size int, component_id int",
            [("x", *row, 1, 2) for row in rows],
        )
    )
    assert_rows(join.members(), [(5, 26, 5), (7, 26, 5), (8, 0, 8), (9, 0, 9)])
    assert_rows(
        join.representatives().drop("text"),
        [("x", doc_id, 1, 2) for doc_id in (5, 8, 9)],
    )


def test_handles_empty_input_and_rejects_invalid_threshold(table):
    assert JaccardJoin(table(DOCS_SCHEMA, [])).components().count() == 0
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(table(DOCS_SCHEMA, []), threshold=0)


def test_filter_by_ids_skips_broadcast_above_limit(table, no_broadcast):
    filtered_df = filter_by_ids(
        table(DOCS_SCHEMA, [(1, "a"), (2, "b"), (None, "c")]),
        table("doc_id bigint", [2, 2, 3]),
        most_broadcast=2,
    )
    assert "Broadcast" not in get_physical_plan(filtered_df)
    assert_rows(filtered_df, [(2, "b")])
