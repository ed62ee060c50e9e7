"""Tests comparing the approximate nearest-neighbour graph index with brute-force search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescope.llm.neighbours import GraphIndex
from tablescope.llm.pruned_graph import NO_NODE, GraphSettings, PrunedGraph
from tablescope.llm.reports import nearest_embeddings
from tablescope.runtime.session import session_settings
from tests.support import (
    INF,
    NAN,
    assert_rows,
    group_by_first_column,
    read_records,
    collect_tuples,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def compute_recall(results, ids, points):
    """Return recall@10 against brute-force search, asserting that results are ranked by exact distance."""
    index_by_id = {vec_id: index for index, vec_id in enumerate(ids)}
    hits = []
    for query_id, neighbours in group_by_first_column(
        sorted(collect_tuples(results))
    ).items():
        distances = np.linalg.norm(points - points[index_by_id[query_id]], axis=1)
        distances[index_by_id[query_id]] = INF
        ranks, neighbour_ids, scores = zip(*neighbours, strict=True)
        assert ranks == tuple(range(1, 11))
        assert (
            list(scores)
            == sorted(scores)
            == pytest.approx(
                [distances[index_by_id[vec_id]] for vec_id in neighbour_ids], rel=1e-12
            )
        )
        hits += [
            vec_id in ids[np.lexsort([ids, distances])[:10]] for vec_id in neighbour_ids
        ]
    return np.mean(hits)


def test_recall_on_standard_embeddings(spark, data_root):
    rows = read_records(data_root / "sf0.1", "embeddings")
    ids = np.array([row["vec_id"] for row in rows])
    points = np.array([row["embedding"] for row in rows])
    results = nearest_embeddings(spark, str(data_root / "sf0.1"))
    assert results.count() == 10 * np.count_nonzero(ids % 100 == 0)
    assert compute_recall(results, ids, points) >= 0.98


def test_recall_in_large_shards_with_dense_clusters_and_duplicates(table):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(9000, 48))
    points[:3000] = points[np.arange(3000) % 4] + rng.normal(size=(3000, 48)) / 50
    points[3000:4000] = points[3000]
    points = points.astype(np.float32).astype(float)
    vectors = table(VECTORS_SCHEMA, list(enumerate(points.tolist())))
    index = GraphIndex.build(vectors, min_shards=2)
    queries = vectors.filter("vec_id % 20 = 0")
    assert index.nodes.agg(F.sum(F.size("ids"))).first()[0] == 9000
    recall = compute_recall(index.search(queries), np.arange(9000), points)
    assert recall >= 0.95
    assert index.recall(queries) == pytest.approx(recall)
    assert index.recall(queries, beam=11) < recall


def test_search_with_multiple_query_blocks_shuffles_each_node_once(
    spark, table, monkeypatch
):
    points = np.random.default_rng(1).normal(size=(1500, 12))
    vectors = table(
        "vec_id bigint, embedding array<double>", list(enumerate(points.tolist()))
    )
    index = GraphIndex.build(vectors, shard_rows=300, min_shards=1)
    shuffled_dfs = []
    original_method = GraphIndex._meetings
    monkeypatch.setattr(
        GraphIndex,
        "_meetings",
        lambda *args: shuffled_dfs.append(original_method(*args)) or shuffled_dfs[-1],
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        results = index.search(vectors)
        assert results.count() == 15_000
        assert compute_recall(results, np.arange(1500), points) >= 0.99
    n_blocks, n_tasks = 6, 2
    assert_rows(
        shuffled_dfs[0].groupBy(F.isnull("node")).count(),
        [(False, 1500), (True, n_blocks * n_tasks)],
    )


def test_pruning_drops_candidates_occluded_by_a_closer_neighbour():
    points = np.array([[0.0], [1.0], [2.0], [-3.0], [40.0]])
    for alpha, expected in ((1.0, [1, 3, NO_NODE]), (1.2, [1, 3, 4])):
        graph = PrunedGraph(points, np.full((5, 3), NO_NODE), np.array([0]))
        graph._prune(
            np.array([0]),
            np.array([[4, 3, NO_NODE, 2, 1]]),
            GraphSettings(degree=3, alpha=alpha),
        )
        assert graph.edges[0].tolist() == expected


def test_distinguishes_near_duplicates_in_a_distant_cluster(table):
    rng = np.random.default_rng(0)
    points = np.vstack(
        [rng.normal(size=(700, 8)), 1e6 + rng.normal(size=(300, 8)) / 1e4]
    )
    vectors = table(
        "vec_id bigint, embedding array<double>", list(enumerate(points.tolist()))
    )
    index = GraphIndex.build(vectors, min_shards=1)
    queries = vectors.filter("vec_id >= 700 AND vec_id % 10 = 0")
    assert compute_recall(index.search(queries, beam=48), np.arange(1000), points) == 1
    assert index.recall(queries, beam=48) == 1


def test_handles_ties_duplicates_and_invalid_vectors(table):
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (9, [1, 1]),
        (4, [1, -1]),
        (7, [1, 0]),
        (20, [1, 0, 0]),
        (None, [1, 0]),
    ]
    rows += list(
        enumerate([None, [], [0, 0], [1, None], [1, NAN], [1, -INF]], start=30)
    )
    vectors = table(VECTORS_SCHEMA, rows).withColumns(
        {"shard": F.lit("clash"), "score": F.lit(0)}
    )
    results = GraphIndex.build(vectors).search(
        vectors.filter("vec_id = 1 OR vec_id >= 20")
    )
    assert_rows(results, [(1, 1, 7, 0.0), (1, 2, 4, 1.0), (1, 3, 9, 1.0)])
    assert GraphIndex.build(vectors.limit(0)).search(vectors).count() == 0
